"""Exact deduplication using a sharded cuckoo filter index.

A text's *content* is the text with A-Z lower-cased, and its *digest* is the first 64 bits of the content's SHA-256.
The index handles only digests. A miss guarantees that a text is new. Rows that hit the index are grouped by digest
and compared by content, so only candidate duplicates are compared, and digest collisions never merge distinct texts.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from quadrel.llm.cuckoo import SLOTS, CuckooFilter, LiveDigests
from quadrel.llm.documents import (
    drop_rows,
    deduplicate_by_verdict,
    materialize_lookup,
    map_texts,
    row_key,
)
from quadrel.scaling import stage

DIGESTS_PER_SHARD = 250_000
_INSERT_BATCH_SIZE = 4096
_SHARD_SCHEMA = "shard int, filter binary, keys binary, copies binary"
_GROUP_ROW_BYTES = 224


@dataclass(frozen=True)
class DigestIndex:
    """A reference-counted index of row digests. `shards` has one row per shard and can be saved as Parquet.

    A digest is live while it has more inserts than deletes. Updates return a new index, staged in the shared
    checkpoint directory. Methods take DataFrames with a `digest` column, as produced by `digest_documents`.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_rows: int) -> "DigestIndex":
        """Create an empty index. `expected_rows` fixes the shard count; filters start small and double on overflow."""
        empty_df = (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{_SHARD_SCHEMA}>").alias("row"))
            .select("row.*")
        )
        return cls(
            empty_df,
            max(
                spark.sparkContext.defaultParallelism,
                -(-expected_rows // DIGESTS_PER_SHARD),
            ),
        )

    def insert(self, df: DataFrame) -> tuple["DigestIndex", DataFrame]:
        """Return the updated index and the hits: each `digest` that was already live or is duplicated in `df`."""
        updated = self._change(df, 1)
        return replace(self, shards=updated.drop("hits")), updated.select(
            F.explode("hits").alias("digest")
        )

    def delete(self, df: DataFrame) -> "DigestIndex":
        """Return a new index with the given rows removed. Digests that are not live are ignored."""
        return replace(self, shards=self._change(df, -1).drop("hits"))

    def probe(self, df: DataFrame) -> DataFrame:
        """Return each `digest` in `df` that may be live, with no false negatives. Reads only the filters."""

        def probe_shard(shard: pa.Table, incoming: pa.Table) -> pa.Table:
            digests = np.unique(incoming["digest"].to_numpy())
            return pa.table({"digest": digests[_load_filter(shard).contains(digests)]})

        return self._meet(self.shards.select("shard", "filter"), df).applyInArrow(
            probe_shard, "digest long"
        )

    def _change(self, df: DataFrame, sign: int) -> DataFrame:
        def update_shard(
            key: tuple[pa.Scalar, ...], shard: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            live = LiveDigests(
                _load_filter(shard),
                _load_shard_array(shard, "keys", np.int64),
                _load_shard_array(shard, "copies", np.int64),
            )
            hits = [np.empty(0, np.int64)]
            for batch in incoming.to_batches(_INSERT_BATCH_SIZE):
                digests, inverse = np.unique(
                    batch["digest"].to_numpy(), return_inverse=True
                )
                counts = np.bincount(inverse, batch["copies"].to_numpy()).astype(
                    np.int64
                )
                hits.append(digests[live.change(digests, sign * counts) | (counts > 1)])
            state = {
                "filter": live.filter.table,
                "keys": live.keys,
                "copies": live.copies,
            }
            serialized = {name: [values.tobytes()] for name, values in state.items()}
            return pa.table(
                {
                    "shard": [key[0]],
                    **serialized,
                    "hits": [np.unique(np.concatenate(hits))],
                }
            )

        updated = self._meet(self.shards, df).applyInArrow(
            update_shard, f"{_SHARD_SCHEMA}, hits array<long>"
        )
        return stage(updated, "digest-index")

    def _meet(self, shards: DataFrame, df: DataFrame) -> PandasCogroupedOps:
        """Cogroup digests with their shards. Counts are pre-aggregated per batch to reduce skew from hot digests."""
        digest_counts = df.select("digest").mapInArrow(
            _count_digests, "digest long, copies long"
        )
        sharded = digest_counts.withColumn(
            "shard", F.pmod(F.xxhash64("digest"), F.lit(self.n_shards)).cast("int")
        )
        return shards.groupBy("shard").cogroup(sharded.groupBy("shard"))


def digest_documents(
    docs: DataFrame, digest_bits: int = 64, with_content: bool = False
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `digest`, `text_sha256` and optionally `content` for each row."""
    if not 1 <= digest_bits <= 64:
        raise ValueError("A digest has 1 to 64 bits.")

    def compute_digests(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        contents = pc.ascii_lower(texts)
        hashes = [
            hashlib.sha256(content).digest()
            for content in contents.cast(pa.large_binary()).to_pylist()
        ]
        digests = (
            np.frombuffer(b"".join(hashes), ">i8")[::4].astype(np.int64)
            >> 64 - digest_bits
        )
        columns = {
            "digest": digests,
            "text_sha256": pa.array([value.hex() for value in hashes]),
        }
        return columns | {"content": contents} if with_content else columns

    return map_texts(
        docs,
        compute_digests,
        "digest long, text_sha256 string"
        + (", content string" if with_content else ""),
    )


def exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return `doc_id`, `text_hash`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among rows with equal content, the one with the largest `doc_id` is kept. `digest_bits` affects only performance.

    Null text is treated as empty. Null ids rank lowest. Ties on id are broken by `text_hash`, so identical rows all
    count towards `group_size` and get the same `kept` value. Long texts are compared in full, other columns are
    ignored, and empty input returns an empty result.
    """
    digests = stage(digest_documents(docs, digest_bits), "digests")
    _, hits = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    doc_key = F.struct("doc_id", "text_hash")
    verified_groups = (
        _fetch_matched_contents(hits, digests, docs, digest_bits)
        .groupBy("digest", "text_sha256", "content")
        .agg(F.max(doc_key).alias("keeper"), F.count("*").alias("group_size"))
        .drop("digest", "content")
    )
    canonical_key = F.coalesce("keeper", doc_key)
    return digests.join(
        materialize_lookup(verified_groups, "copies", _GROUP_ROW_BYTES),
        "text_sha256",
        "left",
    ).select(
        "doc_id",
        "text_hash",
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == doc_key).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per `exact_duplicates` group, preserving all columns."""
    return deduplicate_by_verdict(docs, exact_duplicates(docs))


def deduplicate_against_index(
    docs: DataFrame, index: DigestIndex, contents: DataFrame, digest_bits: int = 64
) -> DataFrame:
    """Return the rows of a new batch whose content is not already in the indexed corpus.

    `contents` holds the `digest` and `content` of the indexed rows, and is used only to verify filter hits.
    """
    digests = stage(digest_documents(docs, digest_bits), "digests")
    hits = materialize_lookup(index.probe(digests), "hits")
    existing = (
        contents.select("digest", "content")
        .join(hits, "digest", "left_semi")
        .distinct()
    )
    candidates = _fetch_matched_contents(hits, digests, docs, digest_bits)
    return drop_rows(
        docs,
        candidates.join(
            stage(existing, "known-contents"), ["digest", "content"], "left_semi"
        ),
    )


def _fetch_matched_contents(
    hits: DataFrame, digests: DataFrame, docs: DataFrame, digest_bits: int
) -> DataFrame:
    """Re-read the documents whose digest is in `hits`, including their content."""
    keys = digests.join(hits, "digest", "left_semi").select(
        F.struct("doc_id", "text_hash").alias("suspect")
    )
    candidate_keys = materialize_lookup(keys, "suspects")
    candidates = docs.select("doc_id", "text").join(
        candidate_keys, row_key() == F.col("suspect"), "left_semi"
    )
    return digest_documents(candidates, digest_bits, with_content=True)


def _count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(np.unique(batch["digest"].to_numpy(), return_counts=True)),
            ["digest", "copies"],
        )


def _load_shard_array(shard: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Deserialise a shard's binary column into an array, which is empty if the shard has no row yet."""
    return np.frombuffer(bytearray().join(shard[column].to_pylist()), dtype)


def _load_filter(shard: pa.Table) -> CuckooFilter:
    table = _load_shard_array(shard, "filter", np.uint16).reshape(-1, SLOTS)
    return (
        CuckooFilter(table)
        if len(table)
        else CuckooFilter.of(np.empty(0, np.int64), 64)
    )
