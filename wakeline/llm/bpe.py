"""Encode and decode text with an end-of-word BPE tokenizer, using a precompiled lexicon of frequent words.

The tokenizer drops whitespace and never merges across it, so a text's token ids are the concatenation of its words'
ids. Spark counts the words, and the frequent ones are encoded once into a :class:`~wakeline.llm.lexicon.Lexicon` that
every executor memory-maps. Lexicon misses fall back to regular BPE merging, so the lexicon never affects the result.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from wakeline.llm.batches import to_list_array, lengths_to_offsets, iter_text_slices
from wakeline.llm.lexicon import Lexicon
from wakeline.llm.merges import MergeRules
from wakeline.llm.word_counts import (
    count_words,
    dictionary_encode_words,
    select_most_frequent,
)
from wakeline.sources.filesystem import Storage
from wakeline.sources.scratch import new_scratch_path, workspace

_SLICE_BYTES = 1 << 23
_WORDS_PER_MERGE = 20_000
_TEXTS_PER_OUTPUT = 256


class Vocabulary:
    """Tokens and merge rules loaded from a ``tokenizers`` JSON file, given as a path or as raw bytes.

    Normalization and pre-tokenization of each word are delegated to ``tokenizers`` so that its Unicode tables apply.
    """

    def __init__(self, file: str | bytes):
        content = (
            file.decode()
            if isinstance(file, bytes)
            else Path(file).read_text(encoding="utf-8")
        )
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _validate_word_end_bpe(spec, tokenizer)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        vocab = tokenizer.get_vocab()
        eow_suffix = spec["model"]["end_of_word_suffix"]
        rules = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in spec["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in rules]
        )
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(vocab.values()) + 1)), pa.string()
        )

        # Pre-tokens use one character per byte. Each special token maps to one extra placeholder character.
        alphabet = {
            token: (vocab[token], vocab[token + eow_suffix])
            for token in vocab
            if len(token) == 1
        }
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._stand_ins = {
            token: chr(code)
            for code, token in enumerate(special_tokens, ord(max(alphabet)) + 1)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        alphabet |= {
            char: (vocab[token], vocab[token])
            for token, char in self._stand_ins.items()
        }
        self._inner_ids, self._final_ids = np.zeros(
            (2, ord(max(alphabet)) + 1), np.int32
        )
        for char, (inner_id, final_id) in alphabet.items():
            self._inner_ids[ord(char)], self._final_ids[ord(char)] = inner_id, final_id

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word to token ids by applying the BPE merge rules."""
        starts = range(0, max(1, len(words)), _WORDS_PER_MERGE)
        return pa.concat_arrays(
            [
                self._merge(words.slice(start, _WORDS_PER_MERGE).to_pylist())
                for start in starts
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list to space-separated tokens, skipping unknown and null ids. Null lists count as empty."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown = np.flatnonzero((flat_ids < 0) | (flat_ids >= len(self._tokens)))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = to_list_array(
            self._tokens.take(np.delete(flat_ids, unknown)),
            offsets - np.searchsorted(unknown, offsets),
        )
        return pc.binary_join(tokens, " ")

    def _merge(self, words: list[bytes]) -> pa.ListArray:
        pieces, piece_offsets = [], [0]
        for word in words:
            for part in self._special.split(word.decode(errors="replace")):
                if part in self._stand_ins:
                    pieces.append(self._stand_ins[part])
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    pieces += [
                        piece
                        for piece, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            piece_offsets.append(len(pieces))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._final_ids[code_points[offsets[1:] - 1]]
        tokens, offsets = self._merges.apply(symbols, offsets)
        return to_list_array(tokens, offsets[piece_offsets])


@dataclass(frozen=True)
class BpeCodec:
    """A pickled vocabulary and the name of a lexicon file that Spark ships to all current and future executors."""

    packed_vocabulary: bytes
    lexicon_file: str

    @cached_property
    def vocabulary(self) -> Vocabulary:
        """The vocabulary, lazily deserialized on first access."""
        return cloudpickle.loads(self.packed_vocabulary)

    def encode(self, docs: DataFrame, decode_too: bool = False) -> DataFrame:
        """Return ``(doc_id, ids)`` per row, plus ``decoded`` if ``decode_too``. Preserves order and does not shuffle.

        Texts are never truncated or padded. Special tokens are not added, but any that appear literally in a text are
        recognized. Null or blank text produces an empty list of ids.
        """

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon.open(SparkFiles.get(self.lexicon_file))
            for batch in batches:
                for rows, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                    encoded = pa.table(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "ids": self._ids_of(texts, lexicon),
                        }
                    )
                    for chunk in encoded.to_batches(_TEXTS_PER_OUTPUT):
                        yield (
                            chunk.append_column(
                                "decoded", self.vocabulary.decode(chunk["ids"])
                            )
                            if decode_too
                            else chunk
                        )

        schema = "doc_id long, ids array<int>" + (
            ", decoded string" if decode_too else ""
        )
        return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
            encode_batches, schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text. See :meth:`Vocabulary.decode`."""

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return self.vocabulary.decode(id_lists)

        return arrow_udf(decode_batch, "string")(ids)

    def _ids_of(self, texts: pa.LargeBinaryArray, lexicon: Lexicon) -> pa.ListArray:
        unique_words, word_indices, offsets = dictionary_encode_words(texts)
        in_lexicon, lexicon_ids = lexicon.look_up(unique_words)
        encodings = pa.concat_arrays(
            [
                lexicon_ids,
                self.vocabulary.encode_words(unique_words.filter(~in_lexicon)),
            ]
        )
        encoding_indices = (
            np.where(
                in_lexicon,
                in_lexicon.cumsum(),
                len(lexicon_ids) + (~in_lexicon).cumsum(),
            )
            - 1
        )
        ids_per_word = encodings.take(encoding_indices[word_indices])
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )


def compile_codec(
    docs: DataFrame, tokenizer_path: str, max_lexicon_words: int = 250_000
) -> BpeCodec:
    """Build a codec, compiling the ``max_lexicon_words`` most frequent words in ``docs`` in a single task."""
    spark = docs.sparkSession
    pickled_vocab = _load_pickled_vocabulary(docs.sparkSession, tokenizer_path)

    def compile_lexicon(table: pa.Table) -> pa.Table:
        words = table["word"].combine_chunks()
        vocabulary = cloudpickle.loads(pickled_vocab)
        encodings = zip(
            words.to_pylist(),
            vocabulary.encode_words(words).to_numpy(zero_copy_only=False),
            strict=True,
        )
        return pa.table(
            {
                "file": [
                    Lexicon.compile(
                        {word: tuple(ids.tolist()) for word, ids in encodings}
                    ).to_bytes()
                ]
            }
        )

    with workspace(spark) as materialize:
        top_words = select_most_frequent(
            materialize(count_words(docs)), max_lexicon_words
        ).select("word")
        lexicon_rows = (
            top_words.groupBy().applyInArrow(compile_lexicon, "file binary").collect()
        )
    path = new_scratch_path(spark, "lexicon")
    Storage(spark).write_bytes(
        path, lexicon_rows[0].file if lexicon_rows else Lexicon.compile({}).to_bytes()
    )
    spark.sparkContext.addFile(path)
    return BpeCodec(pickled_vocab, path.rpartition("/")[2])


def _load_pickled_vocabulary(spark: SparkSession, tokenizer_path: str) -> bytes:
    """Parse the tokenizer file on an executor and return the pickled vocabulary.

    Parsing needs about 30 times the memory of the result, and the process does not release it back to the OS.
    """

    def pickle_vocabulary(content: bytes) -> bytes | ValueError:
        try:
            return cloudpickle.dumps(Vocabulary(content))
        except ValueError as error:
            return error

    (result,) = (
        spark.sparkContext.parallelize([Path(tokenizer_path).read_bytes()], 1)
        .map(pickle_vocabulary)
        .collect()
    )
    if isinstance(result, ValueError):
        raise result
    return result


def _validate_word_end_bpe(spec: dict, tokenizer: Tokenizer) -> None:
    model = spec["model"]
    unsupported = [
        spec["decoder"],
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "normalized")
        ),
    ]
    is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"])
    drops_whitespace = (
        is_byte_level and not tokenizer.encode(" \t\n", add_special_tokens=False).ids
    )
    if (
        model["type"] != "BPE"
        or not model["end_of_word_suffix"]
        or not drops_whitespace
        or any(unsupported)
    ):
        raise ValueError(
            "only plain byte-level BPE that marks word ends and drops white space is supported"
        )
