"""Shared helpers for document DataFrames, which have `doc_id` and `text` columns.

IDs may be null or duplicated, so results identify rows by the composite key (`doc_id`, `text_hash`). Rows with the
same key are duplicates of one document.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.scaling import broadcast_if_small, stage
from quadrel.storage import generate_unique_name

CHUNK_BYTES = 2 << 20
_KEY_ROW_BYTES = 96
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks instead of the default 64 MB, unless the limit is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, 4 * CHUNK_BYTES)


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, replacing null text with an empty string."""
    return docs.select(
        *_key_columns(),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def row_key() -> Column:
    """Return the composite key of a document row. The key is a struct so that joins are null-safe."""
    return F.struct(*_key_columns())


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"),
    ]


def scratch_column(purpose: str) -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{purpose}_{generate_unique_name()}"


def chunk_ranges(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into chunks, each exceeding `max_bytes` by less than its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by text size to bound a task's memory usage."""
    for batch in batches:
        for row_slice in chunk_ranges(batch["text"], max_bytes):
            # NumPy cannot reuse freed memory that Arrow's pool still retains, such as an earlier task's buffers.
            pa.default_memory_pool().release_unused()
            yield batch[row_slice]


def map_texts(
    docs: DataFrame, map_fn: Callable[[pa.Array], dict[str, Any]], schema: str
) -> DataFrame:
    """Apply `map_fn` to chunks of texts and return `doc_id`, `text_hash` and the `schema` columns for each row."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            key_columns = {"doc_id": chunk["doc_id"], "text_hash": chunk["text_hash"]}
            yield pa.record_batch(key_columns | map_fn(chunk["text"]))

    return select_text_columns(docs).mapInArrow(
        map_chunks, f"doc_id long, text_hash long, {schema}"
    )


def materialize_lookup(
    df: DataFrame, purpose: str, row_bytes: int = _KEY_ROW_BYTES
) -> DataFrame:
    """Materialize a lookup table that has one row per join key and a fixed row width of at most `row_bytes`.

    The table is broadcast if its row count is small enough. Otherwise both sides of the join are plain shuffles, the
    only plan in which adaptive query execution splits the other side's skewed keys across tasks.
    """
    staged_df = stage(df, purpose)
    return broadcast_if_small(staged_df, staged_df.count(), row_bytes)


def drop_rows(docs: DataFrame, to_drop: DataFrame) -> DataFrame:
    """Anti-join `docs` with `to_drop` on `doc_id` and `text_hash`, preserving all columns of `docs`."""
    key_col = scratch_column("key")
    keys = materialize_lookup(
        to_drop.select(F.struct("doc_id", "text_hash").alias(key_col)).distinct(),
        "unwanted",
    )
    return docs.join(keys, row_key() == F.col(key_col), "left_anti")


def deduplicate_by_verdict(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept`, deduplicated by key. `verdicts` must have one row per input row."""
    key_col = scratch_column("key")
    kept_col = scratch_column("kept")
    by_document = verdicts.groupBy(F.struct("doc_id", "text_hash").alias(key_col))
    doc_stats = by_document.agg(
        F.max("kept").alias(kept_col), F.count("*").alias("n_rows")
    )
    duplicates = materialize_lookup(
        doc_stats.filter(~F.col(kept_col) | (F.col("n_rows") > 1)).drop("n_rows"),
        "verdicts",
    )
    joined_df = docs.withColumn(key_col, row_key()).join(duplicates, key_col, "left")
    return (
        joined_df.filter(F.isnull(kept_col))
        .union(joined_df.filter(kept_col).dropDuplicates([key_col]))
        .drop(key_col, kept_col)
    )
