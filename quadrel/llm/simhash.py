"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering (Qin and Xiao, 2018).

The 64 bits are split into a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which *every* chain of l consecutive segments differs in at most l * d / m bits. This leaves few enough
patterns of matching segments at the start of the chain to enumerate, and each becomes a 32-bit grouping key. Candidate
pairs that share a key are filtered by the distance budgets of the longer chains before their full Hamming distance is
computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.components import connected_components, union_sets
from quadrel.llm.documents import deduplicate_by_verdict, materialize_lookup, map_texts
from quadrel.llm.words import LOWER_CASE, Words
from quadrel.scaling import stage

BITS = 64
SEED = 42
_TILE_KEY = ("probe", "key", "tile")


@dataclass(frozen=True)
class HammingSearchConfig:
    """Settings for matching fingerprints within Hamming distance `max_distance`.

    `segments` and `key_segments` only affect performance.
    """

    max_distance: int = 3
    segments: int = 8
    key_segments: int = 4

    def __post_init__(self) -> None:
        if self.max_distance < 0 or BITS % self.segments:
            raise ValueError(
                "The distance must not be negative, and the segments must divide 64 bits evenly."
            )
        if not 1 <= self.key_segments <= self.segments - self.max_distance:
            raise ValueError(
                "A key can hold at most the segments that max_distance differing bits leave untouched."
            )

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def probes(self) -> list[tuple[int, int]]:
        """Return a (chain start, key mask) pair for each set of segments that can be a chain's first exact matches."""
        patterns = [
            matching
            for matching in combinations(
                range(self.key_segments + self.max_distance), self.key_segments
            )
            if all(
                n - sum(offset < n for offset in matching) <= self.budget(n)
                for n in range(1, matching[-1] + 1)
            )
        ]
        return [
            (start, self._mask(start, matching))
            for start in range(self.segments)
            for matching in patterns
        ]

    def chains(self) -> list[tuple[np.ndarray, int]]:
        """Return (per-probe masks, budget) for the longest chain at each budget below `max_distance`.

        Shorter chains with the same budget are implied and need no separate check.
        """
        lengths = [
            n for n in range(1, self.segments) if self.budget(n) < self.budget(n + 1)
        ]
        starts = [start for start, _ in self.probes()]
        masks = (
            np.array([self._mask(start, range(n)) for start in starts]).view(np.uint64)
            for n in lengths
        )
        return list(zip(masks, map(self.budget, lengths)))

    def _mask(self, start: int, offsets: tuple[int, ...] | range) -> int:
        width = BITS // self.segments
        bits = sum(
            ((1 << width) - 1) << (start + offset) % self.segments * width
            for offset in offsets
        )
        return int.from_bytes(bits.to_bytes(8), signed=True)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute the SimHash of each row's full text, returning `doc_id`, `text_hash` and a signed long `fingerprint`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including duplicates. A text with fewer than `shingle_words` words is a single shingle,
    and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    return map_texts(
        docs,
        lambda texts: {"fingerprint": _compute_fingerprints(texts, shingle_words)},
        "fingerprint long",
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: HammingSearchConfig = HammingSearchConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row: `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept`. A component's ID
    is its smallest `doc_id`, and that row is kept. A null ID is chosen only if the component has no other. Ties on
    `doc_id` are broken by `text_hash`, so identical rows get the same `kept` value.

    Null and empty texts have fingerprint zero and are matched like any other. Long texts are not truncated, other
    columns are ignored, and empty input returns an empty result.
    """
    return group_fingerprints(
        stage(fingerprint_documents(docs, shingle_words), "fingerprints"),
        config,
        tile_rows,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    config: HammingSearchConfig = HammingSearchConfig(),
) -> DataFrame:
    """Keep exactly one row per `near_duplicates` component, preserving all columns."""
    return deduplicate_by_verdict(docs, near_duplicates(docs, shingle_words, config))


def group_fingerprints(
    fingerprints: DataFrame,
    config: HammingSearchConfig = HammingSearchConfig(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Compute `near_duplicates` from materialized `fingerprint_documents` output.

    Fingerprints are deduplicated before the search.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct-fingerprints",
    )
    components = connected_components(
        link_fingerprints(distinct, config, tile_rows)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(components, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = stage(
        with_roots.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
    )
    labels = with_roots.join(representatives, "root").select("fingerprint", "leader")
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("kept"),
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, config: HammingSearchConfig, tile_rows: int
) -> DataFrame:
    """Return edges from `node` to a smaller `root` with the same connected components as the full similarity graph.

    To handle skew, a bucket with more than `tile_rows` fingerprints is hash-partitioned into parts, and each pair of
    parts is compared in its own *tile*. No task has to hold an entire hot bucket, and no pair is missed. Each tile
    emits a spanning forest instead of all matching pairs.
    """
    keys = F.array(
        *(
            F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long"))
            for _, mask in config.probes()
        )
    )
    keyed = distinct_fingerprints.select(
        "fingerprint", F.posexplode(keys).alias("probe", "key")
    )
    hot_counts = (
        keyed.groupBy("probe", "key").count().filter(F.col("count") > tile_rows)
    )
    hot_buckets = materialize_lookup(
        hot_counts.select(
            "probe", "key", F.ceil(2 * F.col("count") / tile_rows).alias("parts")
        ),
        "buckets",
    )
    tiles = (
        keyed.join(hot_buckets, ["probe", "key"], "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn(
            "other",
            F.explode_outer(F.expr("array_remove(sequence(0, parts - 1), part)")),
        )
        .selectExpr(
            "probe",
            "key",
            "nvl(least(part, other) * parts + greatest(part, other), 0) AS tile",
            "fingerprint",
        )
    )

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chains = config.chains()
        return (
            _spanning_forest(rows, chains, config.max_distance)
            for rows in _rebatch_by_tile(batches)
        )

    return (
        tiles.repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(find_tile_edges, "node long, root long")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.split(texts, LOWER_CASE)
    widths = np.clip(words.counts, 1, shingle_words)
    n_shingles = words.counts - widths + 1
    first_words = arrays.expand_ranges(words.text_offsets[:-1], n_shingles)
    starts = words.byte_offsets[first_words]
    ends = words.byte_offsets[first_words + np.repeat(widths, n_shingles)] - 1
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], SEED) for a, b in zip(starts.data, ends.data)),
        np.uint64,
        len(first_words),
    )
    non_empty = n_shingles > 0
    offsets = arrays.lengths_to_offsets(n_shingles[non_empty])[:-1]
    thresholds = n_shingles[non_empty] // 2
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS):
        fingerprints[non_empty] |= (
            np.add.reduceat(hashes >> bit & 1, offsets) > thresholds
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted rows into arrays of shape (4, n), splitting only at tile boundaries."""
    pending = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.flatnonzero(arrays.run_starts(*rows[:3])).max(initial=0)
        yield rows[:, :last_tile_start]
        pending = rows[:, last_tile_start:]
    yield pending


def _spanning_forest(
    rows: np.ndarray, chains: list[tuple[np.ndarray, int]], max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of each tile's matches by comparing rows 1, 2, ... apart, vectorized across tiles."""
    probes = rows[0]
    fingerprints = rows[3].view(np.uint64)
    tile_ids = np.append(np.cumsum(arrays.run_starts(*rows[:3])), -1)
    nodes, node_indices = np.unique(rows[3], return_inverse=True)
    roots = np.arange(len(nodes))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        left = active = active[tile_ids[active] == tile_ids[active + offset]]
        if not len(active):
            break
        diff_bits = fingerprints[left] ^ fingerprints[left + offset]
        for masks, budget in chains:
            within_budget = np.bitwise_count(diff_bits & masks[probes[left]]) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        union_sets(roots, node_indices[left], node_indices[left + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "root": nodes[roots[has_parent]]}
    )
