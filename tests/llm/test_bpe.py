import hashlib
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, get_tokenizer_path
from tests.rows import make_df
from wakeline.llm import queries
from wakeline.llm.bpe import Vocabulary, compile_codec
from wakeline.llm.corpus import read_documents
from wakeline.llm.lexicon import Lexicon

WORDS = st.text("abc", max_size=6).map(str.encode)
FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|EndOfText|>",
        "'ll",
        "aaaa" * 9,
        "Σ",
        "ing",
        "!!",
    ]
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(get_tokenizer_path(queries.BPE_FILE))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None)
@given(st.dictionaries(WORDS, st.lists(st.integers(0, 3), max_size=4)), st.lists(WORDS))
def test_lexicon_accepts_exactly_the_compiled_words(encodings, extra_words):
    words = [*extra_words, *encodings]
    accepted, ids = Lexicon.compile(encodings).look_up(
        pa.array(words, pa.large_binary())
    )
    assert accepted.tolist() == [word in encodings for word in words]
    assert ids.to_pylist() == [encodings[word] for word in words if word in encodings]


def test_lexicon_shares_suffixes_and_is_memory_mapped(tmp_path):
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"ing": 7, b"ed": 8}
    lexicon = Lexicon.compile(
        {p + b"alk" + s: [prefixes[p], suffixes[s]] for p in prefixes for s in suffixes}
    )
    # One start state, four for the stem, three inside the suffixes, one after them, and one final state.
    assert lexicon.states == 10
    (tmp_path / "lexicon").write_bytes(lexicon.to_bytes())
    mmap_lexicon = Lexicon.open(str(tmp_path / "lexicon"))
    assert not mmap_lexicon.keys.flags.owndata and not mmap_lexicon.keys.flags.writeable
    assert mmap_lexicon.look_up(pa.array([b"talked", b"talk"], pa.large_binary()))[
        1
    ].to_pylist() == [[2, 8]]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aeinst", max_size=90) | FRAGMENTS, max_size=8
    ).map("".join)
)
def test_unseen_word_encoding_matches_reference_tokenizer(library, vocabulary, text):
    encoded = vocabulary.encode_words(pa.array(text.encode().split(), pa.binary()))
    assert encoded.flatten().to_pylist() == round_trip(library, text)[0]


@pytest.mark.parametrize("lexicon_words", [0, 200, 100_000])
def test_edge_cases_match_reference_tokenizer_for_any_lexicon_size(
    library, odd_docs, lexicon_words
):
    codec = compile_codec(odd_docs, get_tokenizer_path(queries.BPE_FILE), lexicon_words)
    expected = [
        (doc_id, *round_trip(library, text)) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(codec.encode(odd_docs, decode_too=True)) == to_multiset(expected)


def test_digests_match_reference_tokenizer(spark, library, sample_dir):
    expected = []
    for row in read_documents(spark, sample_dir).collect():
        ids, decoded = round_trip(library, row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert to_multiset(queries.token_digests(spark, sample_dir)) == to_multiset(
        expected
    )


def test_codec_from_empty_corpus_encodes_and_decodes(spark, library, no_docs):
    codec = compile_codec(no_docs, get_tokenizer_path(queries.BPE_FILE))
    assert codec.encode(no_docs).collect() == []
    ids, decoded = round_trip(library, "Hi<|endoftext|>there")
    assert codec.encode(documents(spark, [(1, "Hi<|endoftext|>there")])).collect() == [
        (1, ids)
    ]
    ids_df = make_df(
        spark, "ids array<int>", [([-1, *ids, None, 10**6],), (None,), ([],)]
    )
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        decoded,
        "",
        "",
    ]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))


def test_tokenizer_file_is_parsed_on_executor(spark):
    docs = documents(spark, [(1, "a few words")])
    tracemalloc.start()
    try:
        compile_codec(docs, get_tokenizer_path(queries.BPE_FILE))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 15e6
    with pytest.raises(ValueError, match="only plain byte-level BPE"):
        compile_codec(docs, get_tokenizer_path("byte_bpe_50k.json"))
