"""Benchmark decontamination: search for every benchmark n-gram in an FM-index of each training corpus shard.

The index is a regular DataFrame with one row per shard. It is built without a shuffle and does not depend on the
benchmark, so it can be saved and reused for new benchmarks. Words are sequences of ASCII letters, digits and
non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.llm import arrays
from quadrel.llm.documents import (
    drop_rows,
    row_key,
    scratch_column,
    text_chunks,
    select_text_columns,
)
from quadrel.llm.fm_index import FMIndex, RankedBits
from quadrel.llm.words import ALPHANUMERIC, Words
from quadrel.scaling import fits_broadcast, stage

_INDEX_SCHEMA = (
    "doc_ids array<long>, text_hashes array<long>, word_counts array<long>, vocabulary array<binary>,"
    " levels array<binary>, sampled binary, samples binary"
)
_DOCUMENT_COLUMNS = ("shard", "row", "doc_id", "text_hash", "n_words")
_MATCHES_SCHEMA = f"{' long, '.join(_DOCUMENT_COLUMNS)} long, spans {arrays.SPANS_TYPE}, item_ids array<string>"
_ITEM_OVERHEAD_BYTES = 48


def build_index(
    docs: DataFrame, shard_bytes: int = 4 << 20, sample_every: int = 16
) -> DataFrame:
    """Build an FM-index for each shard of about `shard_bytes` and write it to the shared checkpoint directory.

    Texts are never split across shards. `sample_every` is the suffix array sampling interval: larger values shrink
    the index but make locating matches slower.
    """

    def index_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_index_row(chunk, sample_every)
            for chunk in text_chunks(batches, shard_bytes)
        )

    shards = select_text_columns(docs).mapInArrow(index_chunks, _INDEX_SCHEMA)
    return stage(
        shards.withColumn("shard", F.monotonically_increasing_id()), "fm-index"
    )


def search_index(
    index: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 4 << 20
) -> DataFrame:
    """Search a prebuilt index and return the same result as `find_contamination`.

    The benchmark is split into blocks of about `block_bytes`, and every shard is joined with every block.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.selectExpr(
        "nvl(string(item_id), '') AS item_id", "nvl(string(text), '') AS text"
    ).distinct()
    item_bytes = (
        F.octet_length("item_id") + F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    )
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    by_block = items.groupBy(
        F.pmod(F.hash("item_id", "text"), F.lit(n_blocks)).alias("block")
    )
    blocks = by_block.agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    shards = index.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    if fits_broadcast(1, total_bytes):
        pairs = shards.join(F.broadcast(blocks), "block", "left")
    else:
        n_salts = F.lit(index.sparkSession.sparkContext.defaultParallelism)
        salted_df = blocks.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        pairs = shards.withColumn("lane", F.pmod(F.hash("shard"), n_salts)).join(
            salted_df, ["block", "lane"], "left"
        )

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _search_shard(pair, window)
            for batch in batches
            for pair in batch.to_struct_array()
        )

    matches = pairs.mapInArrow(search_pairs, _MATCHES_SCHEMA)
    merged = _merge_blocks(matches) if n_blocks > 1 else matches
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return merged.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"), "spans", "item_ids"
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find every occurrence of `window` consecutive words from a benchmark item (`item_id`, `text`) in the documents.

    Shorter items must match in full. Returns one row per input row: `doc_id`, `text_hash`, `n_words`, `n_hit` (number
    of words covered by a match), `spans` (merged word ranges, end-exclusive) and `item_ids` (sorted strings).

    Null and empty texts have no words, so they never match. Null and duplicate `doc_id`s are passed through, and each
    row is evaluated independently. `item_ids` is deduplicated, and a null ID becomes the empty string. Long texts are
    not truncated and other columns are ignored. An empty benchmark gives no matches; an empty corpus gives no rows.
    """
    return search_index(build_index(docs), benchmark, window)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match, preserving all columns."""
    return drop_rows(
        docs, find_contamination(docs, benchmark, window).filter("n_hit > 0")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Remove contaminated spans from `text`, preserving the remaining text and all rows and columns."""
    key_col = scratch_column("key")
    spans_col = scratch_column("spans")
    matches = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    spans_df = matches.select(
        F.struct("doc_id", "text_hash").alias(key_col), F.col("spans").alias(spans_col)
    ).distinct()

    @F.arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    joined_df = docs.join(
        stage(spans_df, "contaminated-spans"), row_key() == F.col(key_col), "left"
    )
    return joined_df.withColumn("text", remove_spans_udf("text", spans_col)).drop(
        key_col, spans_col
    )


def _build_index_row(chunk: pa.RecordBatch, sample_every: int) -> pa.RecordBatch:
    words = Words.split(chunk["text"], ALPHANUMERIC)
    word_ids, vocabulary = words.encode()
    index = FMIndex.build(word_ids + 1, words.counts, sample_every)
    list_fields = {
        "doc_ids": chunk["doc_id"],
        "text_hashes": chunk["text_hash"],
        "word_counts": words.counts,
        "vocabulary": vocabulary,
        "levels": pa.array([level.packed for level in index.levels], pa.binary()),
    }
    columns = {
        name: arrays.list_column(np.array([0, len(values)]), values)
        for name, values in list_fields.items()
    }
    return pa.record_batch(
        columns
        | {"sampled": [index.sampled.packed], "samples": [index.samples.tobytes()]}
    )


def _search_shard(pair: pa.StructScalar, window: int) -> pa.RecordBatch:
    """Search one shard for one block of benchmark items. Unmatched documents are emitted only for the first block."""
    word_counts = pair["word_counts"].values.to_numpy()
    index = FMIndex(
        [RankedBits(level) for level in pair["levels"].as_py()],
        RankedBits(pair["sampled"].as_py()),
        np.frombuffer(pair["samples"].as_py(), np.int32),
        arrays.lengths_to_offsets(word_counts + 1),
    )
    items = (
        pair["items"].values
        if pair["items"].is_valid
        else pa.array([], pair["items"].type.value_type)
    )
    item_ids, item_indices = np.unique(
        items.field("item_id").to_numpy(zero_copy_only=False), return_inverse=True
    )

    words = Words.split(items.field("text"), ALPHANUMERIC)
    word_ids, vocabulary = words.encode()
    symbols = (
        pc.index_in(vocabulary, pair["vocabulary"].values).fill_null(-1).to_numpy() + 1
    )[word_ids]
    window_sizes = np.clip(words.counts, 1, window)
    n_windows = words.counts - window_sizes + 1
    lengths = np.repeat(window_sizes, n_windows)
    low, high = index.search(
        symbols,
        arrays.expand_ranges(words.text_offsets[:-1], n_windows) + lengths,
        lengths,
    )

    # Identical n-grams have the same suffix array interval and length, so locate each distinct n-gram only once.
    matches = np.unique(
        np.stack([low, high, lengths, np.repeat(item_indices, n_windows)])[
            :, low < high
        ],
        axis=1,
    )
    ngram_starts = np.flatnonzero(arrays.run_starts(*matches[:3]))
    low, high, lengths, _ = matches[:, ngram_starts]
    ngram_indices = arrays.parent_indices(high - low)
    text_indices, starts = index.locate(arrays.expand_ranges(low, high - low))
    spans = arrays.merge_spans(
        text_indices, starts, starts + lengths[ngram_indices], len(word_counts)
    )

    text_indices, ngram_indices = _distinct_pairs(text_indices, ngram_indices)
    n_items = np.diff(ngram_starts, append=matches.shape[1])[ngram_indices]
    hit_items = matches[3, arrays.expand_ranges(ngram_starts[ngram_indices], n_items)]
    text_indices, hit_items = _distinct_pairs(
        np.repeat(text_indices, n_items), hit_items
    )
    items_per_text = np.bincount(text_indices, minlength=len(word_counts))
    result = pa.record_batch(
        {
            "shard": np.full(len(word_counts), pair["shard"].as_py()),
            "row": np.arange(len(word_counts)),
            "doc_id": pair["doc_ids"].values,
            "text_hash": pair["text_hashes"].values,
            "n_words": word_counts,
            "spans": spans,
            "item_ids": arrays.list_column(
                arrays.lengths_to_offsets(items_per_text),
                pa.array(item_ids[hit_items], pa.utf8()),
            ),
        }
    )
    return result.filter(items_per_text > 0) if pair["block"].as_py() else result


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def _merge_blocks(matches: DataFrame) -> DataFrame:
    @F.arrow_udf(arrays.SPANS_TYPE)
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
        return arrays.merge_spans(
            arrays.parent_indices(spans.value_lengths().to_numpy()),
            starts,
            ends,
            len(spans),
        )

    matches_by_doc = matches.groupBy(*_DOCUMENT_COLUMNS).agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
    return matches_by_doc.withColumn("spans", merge_spans_udf("spans"))


def _remove_spans(text: str | None, spans: list[dict[str, int]] | None) -> str | None:
    if not spans:
        return text
    data = text.encode()
    words = [
        word.span() for word in re.finditer(rb"[^ ]+", data.translate(ALPHANUMERIC))
    ]
    bounds = [
        0,
        *(
            pos
            for span in spans
            for pos in (words[span["start"]][0], words[span["end"] - 1][1])
        ),
        len(data),
    ]
    return b"".join(
        data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).decode()
