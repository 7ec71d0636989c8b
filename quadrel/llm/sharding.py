"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no hash ring or lookup table is needed. Going from n to
n + 1 shards moves about 1 / (n + 1) of the rows, all of them to the new shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadrel.llm.documents import scratch_column
from quadrel.scaling import broadcast_if_small

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key. Each key takes about ln(n_shards) iterations."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _MULTIPLIER + 1
        targets = np.floor(
            (shards[active_indices] + 1.0) * (2.0**31 / ((states >> 33) + 1))
        )
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def compute_shard_id(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard ID for a key of any type.

    The key is hashed as a string, so widening an ID column's type does not change shard assignments.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(
        F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))
    )


def assign_shards(
    docs: DataFrame, n_shards: int, key: str = "doc_id", stripe_bits: int = 10
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and text, giving a deterministic shuffle that spreads out duplicates. To
    avoid ranking a whole shard in one task, the top `stripe_bits` of the hash split it into stripes. Each stripe is
    ranked independently and offset by the row count of the preceding stripes. More bits give smaller tasks without
    changing the slots.

    Null keys are allowed. Rows with equal keys get the same shard and distinct slots. Text is passed through
    unchanged, including null, empty and long values. Existing `shard` and `slot` columns are overwritten. Empty input
    returns an empty result.
    """
    shard_col, order_col, stripe_col, offset_col = map(
        scratch_column, ("shard", "order", "stripe", "first_slot")
    )
    sharded = docs.withColumns(
        {shard_col: compute_shard_id(key, n_shards), order_col: F.xxhash64(key, "text")}
    )
    striped = sharded.withColumn(
        stripe_col, F.shiftright(order_col, 64 - max(1, stripe_bits))
    )
    running_total = F.sum("count").over(
        Window.partitionBy(shard_col).orderBy(stripe_col)
    )
    offsets = (
        striped.groupBy(shard_col, stripe_col)
        .count()
        .select(
            shard_col, stripe_col, (running_total - F.col("count")).alias(offset_col)
        )
    )
    index_in_stripe = (
        F.row_number().over(
            Window.partitionBy(shard_col, stripe_col).orderBy(order_col, key)
        )
        - 1
    )
    return (
        striped.join(
            broadcast_if_small(offsets, n_shards << stripe_bits),
            [shard_col, stripe_col],
        )
        .withColumns(
            {"shard": F.col(shard_col), "slot": F.col(offset_col) + index_in_stripe}
        )
        .drop(shard_col, order_col, stripe_col, offset_col)
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, key: str = "doc_id"
) -> None:
    """Write the output of `assign_shards` to a new Parquet directory, one `shard=N` partition per non-empty shard."""
    assign_shards(docs, n_shards, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_rows_to_reshard(
    sharded: DataFrame, n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose `shard` changes when resharding to `n_shards`, with the target in `new_shard`."""
    return sharded.withColumn("new_shard", compute_shard_id(key, n_shards)).filter(
        "new_shard != shard"
    )
