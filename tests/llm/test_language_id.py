import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from wakeline.llm import queries
from wakeline.llm.batches import flatten_texts
from wakeline.llm.corpus import read_documents
from wakeline.llm.language_id import train_language_model
from wakeline.llm.suffix_automaton import Sections, SuffixAutomaton

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten"),
    "bb": ("ak", "ol", "im", "net"),
    "cc": ("жи", "ко", "ла", "ну"),
}


def greedy_phrases(text, sample):
    num_phrases, start = 0, 0
    while start < len(text):
        match_length = max(
            length
            for length in range(len(text) - start + 1)
            if text[start : start + length] in sample
        )
        num_phrases, start = num_phrases + 1, start + max(1, match_length)
    return num_phrases


def make_sections(texts, *section_bytes):
    return Sections.of(
        *flatten_texts(pa.array(texts, pa.large_binary())), *section_bytes
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), max_size=5),
    st.integers(1, 32),
)
def test_automaton_finds_longest_matches_for_any_section_size(
    sample, texts, section_bytes
):
    automaton = SuffixAutomaton.of(sample.encode())
    phrase_counts = automaton.count_phrases(make_sections(texts, section_bytes))
    assert phrase_counts.tolist() == [greedy_phrases(text, sample) for text in texts]
    assert automaton.targets.max(initial=0) <= 2 * len(sample)


def test_phrase_count_is_exact_for_periodic_text_with_misaligned_parses():
    phrase_counts = SuffixAutomaton.of(b"a" * 7).count_phrases(
        make_sections(["a" * 700_000, "", "a" * 7001])
    )
    assert phrase_counts.tolist() == [100_000, 0, 1001]


def test_phrase_can_span_multiple_sections():
    text = generate_text(1, 1000)
    assert SuffixAutomaton.of(text.encode()).count_phrases(
        make_sections([text, text + text])
    ).tolist() == [1, 2]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(read_documents(spark, sample_dir), "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(is_correct) > 150 and np.mean(is_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_class_imbalance_and_scores_full_text(spark):
    doc_counts = {"aa": 300, "bb": 3, "cc": 20}
    rows = [
        (n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    model = train_language_model(documents(spark, rows), sample_docs=50)
    mostly_bb = (
        generate_text(-1, 400, SYLLABLES["aa"])
        + " "
        + generate_text(-2, 4000, SYLLABLES["bb"])
    )
    texts = [
        *(generate_text(-9, 30, syllables).upper() for syllables in SYLLABLES.values()),
        mostly_bb,
    ]
    predictions = sorted(model.identify(documents(spark, enumerate(texts))).collect())
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb"]


def test_ties_are_broken_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    assert to_multiset(train_language_model(docs).identify(docs)) == to_multiset(
        [(1, "yy", 0.5), (2, "yy", 0.5)]
    )


def test_only_texts_without_letters_are_undetermined(odd_docs):
    predictions = train_language_model(odd_docs).identify(odd_docs).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row[1:] == ("und", 0)) for row in predictions
    ) == to_multiset(expected)
    assert {row.lang_pred for row in predictions} <= {"und", "en", "fr", "de"}


def test_handles_empty_training_set_and_empty_input(odd_docs, no_docs):
    model = train_language_model(no_docs)
    assert {row[1:] for row in model.identify(odd_docs).collect()} == {("und", 0)}
    assert model.identify(no_docs).collect() == []
