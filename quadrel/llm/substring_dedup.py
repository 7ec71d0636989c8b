"""Substring deduplication: remove passages that occur earlier in the corpus, using difference-cover sampling.

A *difference cover* modulo a period is a set of residues whose pairwise differences include every residue. For any two
window starts, some common offset smaller than the period therefore moves both to cover positions. Equal windows always
share an aligned *anchor*, a short n-gram at a cover position, so only anchors need to be hashed at first (4 of every 13
positions for 20-word windows). Duplicate anchors are then extended to full candidate windows, whose hashes confirm the
match.

Occurrences are never compared pairwise. Texts are materialized once in compressed *blocks*. Each block deduplicates its
hashes locally and sends each distinct hash once to that hash's *bucket*, so even a passage found in every document
costs one entry per block. All entries from one block to one bucket are shuffled as a single row. Fewer buckets mean
more entries per row, so each bucket is sized to hold the output of a few blocks: a few dozen megabytes, regardless of
corpus size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.documents import text_chunks, select_text_columns
from quadrel.llm.words import VERBATIM, Words
from quadrel.scaling import get_shuffle_partition_count, stage

# Perfect difference sets by period: every non-zero residue is the difference of exactly one pair of members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_HASH_SHUFFLE_SCHEMA = "bucket long, block long, hashes binary, doc_ids binary, places binary, settled binary"
_RESULT_SCHEMA = f"doc_id long, text_hash long, n_words long, n_removed long, text string, removed {arrays.SPANS_TYPE}"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NULL_ID_RANK = np.iinfo(np.int64).max
_BUCKETS_PER_TASK = 4


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    min_anchor_words: int = 8,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered by `doc_id`, then
    by start position. All windows are evaluated against the original input. `min_anchor_words` (the minimum anchor
    length) and `block_bytes` only affect performance. Windows are compared by a 64-bit hash that is independent of
    the bucketing hash, so the false positive probability per window stays near 1e-13 at any corpus size.

    Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `n_removed`, `text` (the remaining words, joined
    by single spaces) and `removed` (end-exclusive word ranges). Other columns are ignored.

    Null and empty texts have no words, and nothing is removed from texts shorter than the window. Null IDs sort last.
    Ties on `doc_id` are broken by read order, so the first copy of a duplicate row is kept and the others are emptied.
    Long texts are not truncated. Empty input returns an empty result.
    """
    if window_words < 1 or min_anchor_words < 1:
        raise ValueError("Windows and anchors need at least one word.")
    period = max(
        p
        for p in DIFFERENCE_COVERS
        if p == 1 or window_words - p + 1 >= min_anchor_words
    )
    serialized = select_text_columns(docs).mapInArrow(
        lambda batches: _serialize_blocks(batches, block_bytes), "rows binary"
    )
    blocks = stage(
        serialized.withColumn("block", F.monotonically_increasing_id()), "text-blocks"
    )
    n_blocks = blocks.count()
    n_tasks = get_shuffle_partition_count(docs.sparkSession)
    search = _DuplicateSearch(
        window_words,
        period,
        _ANCHORS.n_buckets(n_blocks, n_tasks),
        _WINDOWS.n_buckets(n_blocks, n_tasks),
    )

    def apply_to_blocks(
        duplicates: DataFrame,
        transform: Callable[["_Block", np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        def process_block(
            block_table: pa.Table, block_duplicates: pa.Table
        ) -> pa.Table:
            _, positions = arrays.read_binary_column(
                block_duplicates["places"], np.int32
            )
            return pa.table(
                transform(
                    _Block.unpack(**block_table.to_pylist()[0]),
                    positions.astype(np.int64),
                )
            )

        return (
            blocks.groupBy("block")
            .cogroup(duplicates.groupBy("marked_block"))
            .applyInArrow(process_block, schema)
        )

    duplicate_anchors = _ANCHORS.mark_repeats(
        blocks.mapInArrow(search.anchors, _HASH_SHUFFLE_SCHEMA)
    )
    duplicate_windows = _WINDOWS.mark_repeats(
        apply_to_blocks(duplicate_anchors, search.extend, _HASH_SHUFFLE_SCHEMA)
    )
    return apply_to_blocks(duplicate_windows, search.cut, _RESULT_SCHEMA)


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for chunk in text_chunks(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
            writer.write_batch(chunk)
        yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


@dataclass(frozen=True)
class _Block:
    """A deserialized block of texts. Positions (the `places` column) are word indices within the block."""

    number: int
    rows: pa.RecordBatch
    words: Words

    @classmethod
    def unpack(cls, block: int, rows: bytes) -> "_Block":
        batch = pa.ipc.open_stream(
            rows, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        return cls(block, batch, Words.split(batch["text"], VERBATIM))

    def hash_runs(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Compute two independent 64-bit hashes of the `width` words starting at each position."""
        word_ids, vocabulary = self.words.encode()
        digests = b"".join(map(xxhash.xxh3_128_digest, vocabulary.to_pylist()))
        word_hashes = (
            np.frombuffer(digests, np.uint64).reshape(-1, 2).take(word_ids, axis=0)
        )
        hashes = np.zeros((len(positions), 2), np.uint64)
        for offset in range(width):
            hashes += word_hashes.take(positions + offset, axis=0)
            hashes *= _MULTIPLIER
            hashes ^= hashes >> 29
        return hashes


@dataclass(frozen=True)
class _HashComparison:
    """A corpus-wide search for duplicate hashes that flags either all occurrences or all but the earliest."""

    hash_type: type
    spare_earliest: bool
    blocks_per_bucket: int

    def n_buckets(self, n_blocks: int, n_tasks: int) -> int:
        """Choose a bucket count that bounds bucket size and, given enough blocks, balances load across tasks."""
        return max(
            -(-n_blocks // self.blocks_per_bucket),
            min(n_blocks, _BUCKETS_PER_TASK * n_tasks),
            1,
        )

    def parcels(
        self, block: _Block, positions: np.ndarray, width: int, n_buckets: int
    ) -> pa.RecordBatch:
        """Pack the block's first occurrence of each hash into one shuffle row per bucket.

        Positions already flagged as duplicates within the block are passed through in `settled`.
        """
        bucket_hashes, hashes = block.hash_runs(positions, width).T
        buckets = (bucket_hashes % n_buckets).astype(np.int64)
        doc_ids = (
            block.rows["doc_id"]
            .fill_null(_NULL_ID_RANK)
            .to_numpy()[block.words.text_of(positions)]
        )
        is_first, is_duplicate = self._classify(hashes, doc_ids)
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        first_indices = order[is_first[order]]
        duplicate_indices = order[is_duplicate[order]]
        used_buckets = np.unique(buckets)

        def pack_by_bucket(values: np.ndarray, indices: np.ndarray) -> pa.BinaryArray:
            return arrays.binary_column(
                np.append(
                    np.searchsorted(buckets[indices], used_buckets), len(indices)
                ),
                values[indices],
            )

        positions = positions.astype(np.int32)
        return pa.record_batch(
            {
                "bucket": used_buckets,
                "block": np.full(len(used_buckets), block.number),
                "hashes": pack_by_bucket(hashes.astype(self.hash_type), first_indices),
                "doc_ids": pack_by_bucket(
                    doc_ids, first_indices if self.spare_earliest else first_indices[:0]
                ),
                "places": pack_by_bucket(positions, first_indices),
                "settled": pack_by_bucket(positions, duplicate_indices),
            }
        )

    def mark_repeats(self, shuffle_rows: DataFrame) -> DataFrame:
        """Return the positions of duplicates (`places`) with the ID of their block (`marked_block`)."""

        def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
            bucket = bucket.sort_by("block")
            lengths, hashes = arrays.read_binary_column(
                bucket["hashes"], self.hash_type
            )
            _, doc_ids = arrays.read_binary_column(bucket["doc_ids"], np.int64)
            _, positions = arrays.read_binary_column(bucket["places"], np.int32)
            _, is_duplicate = self._classify(hashes, doc_ids)
            duplicate_positions = arrays.binary_column(
                arrays.lengths_to_offsets(is_duplicate)[
                    arrays.lengths_to_offsets(lengths)
                ],
                positions[is_duplicate],
            )
            return pa.table(
                {
                    "marked_block": bucket["block"],
                    "found": duplicate_positions,
                    "settled": bucket["settled"],
                }
            )

        duplicates = shuffle_rows.groupBy("bucket").applyInArrow(
            find_bucket_duplicates, "marked_block long, found binary, settled binary"
        )
        return duplicates.select(
            "marked_block", F.concat("found", "settled").alias("places")
        ).filter("length(places) > 0")

    def _classify(
        self, hashes: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the first occurrence of each hash and for the entries to flag as duplicates."""
        order = (
            np.lexsort((doc_ids, hashes)) if self.spare_earliest else np.argsort(hashes)
        )
        is_run_start = arrays.run_starts(hashes[order])
        is_first, is_duplicate = np.empty((2, len(order)), bool)
        is_first[order] = is_run_start
        is_duplicate[order] = (
            ~is_run_start
            if self.spare_earliest
            else arrays.duplicate_mask(is_run_start)
        )
        return is_first, is_duplicate


# An anchor hash collision only adds candidates, so anchors need fewer hash bits than the final window comparison.
_ANCHORS = _HashComparison(np.uint32, spare_earliest=False, blocks_per_bucket=16)
_WINDOWS = _HashComparison(np.uint64, spare_earliest=True, blocks_per_bucket=4)


@dataclass(frozen=True)
class _DuplicateSearch:
    """The three passes over the blocks: hash anchors, hash candidate windows and remove duplicate windows."""

    window: int
    period: int
    n_anchor_buckets: int
    n_window_buckets: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the anchors at the cover positions of each text that is at least one window long."""
        width = self.window - self.period + 1
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        for block in (
            _Block.unpack(**row) for batch in batches for row in batch.to_pylist()
        ):
            counts = block.words.counts
            n_starts = np.where(counts >= self.window, counts - width + 1, 0)
            positions_in_text = arrays.expand_ranges(np.zeros_like(n_starts), n_starts)
            anchor_starts = arrays.expand_ranges(
                block.words.text_offsets[:-1], n_starts
            )[in_cover[positions_in_text % self.period]]
            yield _ANCHORS.parcels(block, anchor_starts, width, self.n_anchor_buckets)

    def extend(self, block: _Block, anchor_starts: np.ndarray) -> pa.RecordBatch:
        """Hash every candidate window that contains a duplicate anchor."""
        words = block.words
        text_indices = block.words.text_of(anchor_starts)
        min_starts = np.maximum(
            anchor_starts - self.period + 1, words.text_offsets[text_indices]
        )
        max_starts = np.minimum(
            anchor_starts, words.text_offsets[text_indices + 1] - self.window
        )
        window_starts = np.flatnonzero(
            _coverage_mask(len(words), min_starts, max_starts + 1)
        )
        return _WINDOWS.parcels(
            block, window_starts, self.window, self.n_window_buckets
        )

    def cut(self, block: _Block, window_starts: np.ndarray) -> pa.RecordBatch:
        words = block.words
        text_indices = block.words.text_of(window_starts)
        is_removed = _coverage_mask(
            len(words), window_starts, window_starts + self.window
        )
        span_starts = window_starts - words.text_offsets[text_indices]
        return pa.record_batch(
            {
                "doc_id": block.rows["doc_id"],
                "text_hash": block.rows["text_hash"],
                "n_words": words.counts,
                "n_removed": np.diff(
                    arrays.lengths_to_offsets(is_removed)[words.text_offsets]
                ),
                "text": words.join(~is_removed),
                "removed": arrays.merge_spans(
                    text_indices,
                    span_starts,
                    span_starts + self.window,
                    len(block.rows),
                ),
            }
        )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the positions covered by any range `[start, end)`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
