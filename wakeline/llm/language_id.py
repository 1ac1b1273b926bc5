"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language is represented by a suffix automaton built from a sample of its labeled text. A document is greedily
parsed into the longest phrases that occur in the sample. Encoding a phrase costs about ``log2(sample length)`` bits,
so the total cost estimates the document's cross-entropy. The language with the lowest cost is predicted.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    regexp_like,
    when,
    xxhash64,
)

from wakeline.llm.batches import flatten_texts, map_texts
from wakeline.llm.suffix_automaton import Sections, SuffixAutomaton
from wakeline.operators.skew import spread
from wakeline.sources.scratch import materialize

UNDETERMINED = "und"

# Sample passages of this many characters so that no single document dominates a language's sample.
PASSAGE_CHARS = 256

_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class LanguageModel:
    """The suffix automaton and per-phrase cost in bits for each language."""

    automata: Mapping[str, SuffixAutomaton]
    bits_per_phrase: Mapping[str, float]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full text. Does not shuffle.

        The score is the predicted language's normalized likelihood. Likelihoods are first raised to the power
        ``1 / sqrt(text length)``, since a text's bytes are far from independent. Ties go to the first language in code
        point order. Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has
        no languages.
        """
        valid_text = when(has_letter("text"), col("text"))
        prediction = map_texts(
            valid_text, self._guess, "lang_pred string, score double", _SLICE_BYTES
        )
        return docs.select("doc_id", prediction.alias("guess")).select(
            "doc_id", "guess.*"
        )

    def _guess(self, texts: pa.LargeBinaryArray) -> pa.StructArray:
        data, offsets = normalize_texts(texts)
        lengths = np.diff(offsets)
        languages = sorted(self.automata)
        lang_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        if languages:
            non_empty = lengths > 0
            bits = self._bits(data, offsets, languages)[:, non_empty]
            lang_indices[non_empty] = bits.argmin(axis=0)
            scores[non_empty] = 1 / np.exp2(
                (bits.min(axis=0) - bits) / np.sqrt(lengths[non_empty])
            ).sum(axis=0)
        predicted_langs = pa.array([*languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
        )

    def _bits(
        self, data: np.ndarray, offsets: np.ndarray, languages: list[str]
    ) -> np.ndarray:
        """Return the encoding costs in bits, with one row per language and one column per text."""
        sections = Sections.of(data, offsets)
        return np.array(
            [
                self.automata[lang].count_phrases(sections) * self.bits_per_phrase[lang]
                for lang in languages
            ]
        )


def train_language_model(
    labeled_docs: DataFrame,
    sample_docs: int = 500,
    sample_chars: int = 1 << 17,
    model_chars: int = 1 << 22,
) -> LanguageModel:
    """Train a model on documents with a ``lang`` column, ignoring those with a null language or no letters.

    Each language is fitted on a bounded sample: up to ``sample_chars`` characters of distinct passages from at most
    ``sample_docs`` distinct texts, selected by hash. With many languages, the total budget ``model_chars`` is split
    evenly instead. This bounds the size of the model sent to tasks, which uses at most 36 bytes per sample byte.
    """
    valid_docs = labeled_docs.filter(
        col("lang").isNotNull() & has_letter("text")
    ).select("doc_id", "lang", "text")
    lang_counts = materialize(valid_docs.groupBy("lang").count(), "language_sizes")
    candidates = valid_docs.join(lang_counts, "lang").filter(
        pmod(xxhash64("doc_id", "text"), "count") < 2 * sample_docs
    )
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    sample = _sample_per_language(candidates, "text", sample_docs)
    passages = sample.select("lang", explode(passage_array).alias("passage")).filter(
        has_letter("passage")
    )
    max_passages = max(
        1,
        min(sample_chars, model_chars // max(1, lang_counts.count())) // PASSAGE_CHARS,
    )

    def build_automaton(table: pa.Table) -> pa.Table:
        text = " ".join(sorted(table["passage"].to_pylist()))
        data, _ = normalize_texts(pa.array([text.encode()], pa.large_binary()))
        arcs = np.stack(SuffixAutomaton.of(data.tobytes())).tobytes()
        return pa.table(
            {"lang": table["lang"][:1], "length": [len(data)], "arcs": [arcs]}
        )

    by_language = spread(
        _sample_per_language(passages, "passage", max_passages), "lang"
    ).groupBy("lang")
    model_rows = by_language.applyInArrow(
        build_automaton, "lang string, length long, arcs binary"
    ).collect()
    return LanguageModel(
        {
            row.lang: SuffixAutomaton(*np.frombuffer(row.arcs, np.int32).reshape(3, -1))
            for row in model_rows
        },
        # A phrase is encoded as either an offset into the sample or a literal byte.
        {row.lang: math.log2(row.length + 256) for row in model_rows},
    )


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains any Unicode letter, or null for null input."""
    return regexp_like(text, lit(r"\p{L}"))


def normalize_texts(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse the ASCII non-letters after each word to one space. Return bytes and offsets."""
    data, offsets = flatten_texts(pc.utf8_lower(texts.cast(pa.large_string())))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    normalized = np.where(is_letter, data, np.uint8(ord(" ")))
    return normalized[keep_mask], offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), offsets
    )


def _sample_per_language(df: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Select the ``sample_size`` distinct values of ``column`` with the smallest hashes for each language."""
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(xxhash64(column), column)
    )
    return (
        df.select("lang", column)
        .distinct()
        .withColumn("place", row_number)
        .filter(col("place") <= sample_size)
    )
