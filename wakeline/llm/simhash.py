"""Near-duplicate detection with 64-bit SimHash fingerprints and a meet-in-the-middle Hamming distance search.

Two fingerprints are within a given Hamming distance only if flipping at most half that many bits in each can make them
equal. Each distinct fingerprint therefore emits all variants within half the distance, and equal variants are grouped.
Fingerprints that share a variant are linked to one representative rather than pairwise, and the edges are verified.

At distance 4 a fingerprint has 2,081 variants. Variants with the same 16-bit prefix are shuffled as a single row, a
*stem*, and the receiving task enumerates the flips in the remaining bits, which reduces the shuffle to 137 rows. Skewed
prefixes with too many variants are extended by 16 bits at a time, up to all 64.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
)

from wakeline.llm.batches import (
    map_texts,
    is_run_start,
    run_start_indices,
    rebatch_by_key,
)
from wakeline.llm.corpus import document_key
from wakeline.operators.components import connected_components
from wakeline.operators.skew import HotKeys, join_salted, spread
from wakeline.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
# Approximate maximum number of variants that a task holds in memory at once.
VARIANTS_PER_BLOCK = 1_000_000

_KEY_BITS = 16
_SHINGLES_PER_STEP = 1 << 16


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's SimHash as a bigint. A bit is set if it is set in the XXH64 of more than half of the shingles.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Duplicate shingles are
    counted. A text with fewer words is a single shingle, and a null text or one with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.LargeBinaryArray) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text.lower().split(), shingle_words)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. Duplicate rows share a group, as do all texts with no words. Rows
    with a null ``doc_id`` are included, but ``component_id`` is null only if every ``doc_id`` in the group is.
    """
    return _cluster_fingerprints(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row, with the minimum ``doc_id``, per :func:`group_near_duplicates` group."""
    members = _cluster_fingerprints(docs, shingle_words, max_distance)
    representatives = members.filter(col("key.doc_id").eqNullSafe(col("component_id")))
    representatives = representatives.groupBy("component").agg(
        F.min("key").alias("key")
    )
    return (
        docs.select(document_key().alias("key"), struct("*").alias("row"))
        .join(representatives, "key", "left_semi")
        .withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between fingerprints that differ in at most ``max_distance`` bits.

    The ``fingerprint`` column must be distinct. Not every matching pair is returned, but each is connected by a path.
    """
    if max_distance < 0:
        raise ValueError("max_distance cannot be negative")
    radius = (max_distance + 1) // 2
    flip_count = bit_count(col("stem").bitwiseXOR(col("fingerprint")))
    stems = fingerprints.select("fingerprint", col("fingerprint").alias("stem"))
    candidates = []
    for suffix_bits in range(BITS - _KEY_BITS, -1, -_KEY_BITS):
        key_bits = range(suffix_bits, suffix_bits + _KEY_BITS)
        masks = array(
            *(lit(_bit_flip_masks(key_bits, radius - n)) for n in range(radius + 1))
        )
        stems = (
            spread(stems, "fingerprint", "stem")
            .withColumn("mask", explode(masks[flip_count]))
            .select("fingerprint", col("stem").bitwiseXOR(col("mask")).alias("stem"))
        )
        prefix = shiftrightunsigned("stem", suffix_bits)
        variant_count = lit(
            [
                len(_bit_flip_masks(range(suffix_bits), radius - n))
                for n in range(radius + 1)
            ]
        )[flip_count]
        prefix_counts = stems.groupBy(prefix.alias("cell")).agg(
            F.sum(variant_count).alias("variants")
        )
        skewed = materialize(
            prefix_counts.filter(col("variants") > VARIANTS_PER_BLOCK), "crowded_cells"
        )
        if not suffix_bits or skewed.isEmpty():
            candidates.append(_link_by_shared_variant(stems, suffix_bits, radius))
            break
        candidates.append(
            _link_by_shared_variant(
                stems.join(skewed, prefix == skewed.cell, "left_anti"),
                suffix_bits,
                radius,
            )
        )
        stems = materialize(
            stems.join(skewed, prefix == skewed.cell, "left_semi"), "crowded_stems"
        )
    pairs = reduce(DataFrame.union, candidates).distinct()
    return pairs.filter(bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance)


def _fingerprint(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_STEP):
        stop = min(start + _SHINGLES_PER_STEP, num_shingles)
        shingles = map(
            b" ".join,
            zip(
                *(words[start + shift : stop + shift] for shift in range(width)),
                strict=True,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            ">u8",
            stop - start,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``(key, fingerprint, component, component_id)``. Fingerprints are deduplicated before matching."""
    members = docs.select(
        document_key().alias("key"), simhash("text", shingle_words).alias("fingerprint")
    )
    members = materialize(members, "simhashes")
    fingerprints = members.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("least_id"), F.count("*").alias("rows")
    )
    fingerprints = materialize(fingerprints, "distinct_simhashes")
    components = connected_components(
        find_hamming_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    nodes = fingerprints.join(components, "fingerprint", "left").withColumn(
        "component", coalesce("component", "fingerprint")
    )
    nodes = materialize(nodes, "simhash_components")
    component_ids = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = join_salted(
        nodes, component_ids, ["component"], HotKeys.find(nodes, ["component"])
    ).drop("least_id", "rows")
    return join_salted(
        members,
        labelled,
        ["fingerprint"],
        HotKeys.find(fingerprints, ["fingerprint"], "rows"),
    )


def _bit_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return every XOR mask that flips at most ``max_flips`` of the given bit positions."""
    subsets = (
        subset for count in range(max_flips + 1) for subset in combinations(bits, count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _link_by_shared_variant(
    stems: DataFrame, suffix_bits: int, radius: int
) -> DataFrame:
    """Partition variants by prefix (all but the low ``suffix_bits``) and link fingerprints that share a variant.

    Each is linked to the fingerprint nearest to the variant. With an odd maximum distance, sharing a variant does not
    guarantee a match, and this choice keeps true matches connected after the edges are verified.
    """
    suffix_masks = [
        _bit_flip_masks(range(suffix_bits), radius - n) for n in range(radius + 1)
    ]
    mask_counts = np.array([len(masks) for masks in suffix_masks])
    max_variants = VARIANTS_PER_BLOCK

    def count_flips(batch: pa.RecordBatch) -> np.ndarray:
        return np.bitwise_count(
            (batch["stem"].to_numpy() ^ batch["fingerprint"].to_numpy()).view(np.uint64)
        )

    def generate_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(
            batches, "cell", lambda batch: mask_counts[count_flips(batch)], max_variants
        ):
            flips, stems, fingerprints = (
                count_flips(block),
                block["stem"].to_numpy(),
                block["fingerprint"].to_numpy(),
            )
            variants = np.concatenate(
                [
                    (stems[flips == n, None] ^ masks).ravel()
                    for n, masks in enumerate(suffix_masks)
                ]
            )
            sources = np.concatenate(
                [
                    fingerprints[flips == n].repeat(len(masks))
                    for n, masks in enumerate(suffix_masks)
                ]
            )
            order = variants.argsort()
            is_start = is_run_start(variants[order])
            shared_idx = order[~(is_start & np.append(is_start[1:], True))]
            variants = variants[shared_idx]
            sources = sources[shared_idx]
            sources = sources[
                np.lexsort(
                    (
                        sources,
                        np.bitwise_count((variants ^ sources).view(np.uint64)),
                        variants,
                    )
                )
            ]
            nearest = sources[run_start_indices(variants)]
            pairs = pa.table(
                {"a": np.minimum(sources, nearest), "b": np.maximum(sources, nearest)}
            ).filter(sources != nearest)
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate(
                []
            ).to_batches()

    partitioned = spread(
        stems.withColumn("cell", shiftrightunsigned("stem", suffix_bits)), "cell"
    )
    return partitioned.sortWithinPartitions("cell").mapInArrow(
        generate_edges, "a long, b long"
    )
