from collections import Counter

import numpy as np
import pytest

from quadrel.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.corpus import collect_row_counts, make_df, make_edge_case_rows

KEYS = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 40_000)


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000])
def test_vectorised_jump_hash_matches_scalar_reference(n_shards):
    assert jump_hash(KEYS[:500], n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in KEYS[:500].tolist()
    ]


def test_adding_shard_keeps_balance_and_moves_keys_only_to_new_shard():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert set(after[before != after]) == {40}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 41, rel=0.15)


def test_slots_are_contiguous_and_independent_of_partitions_and_stripes(spark):
    rows = (
        [(n, f"text {n}") for n in range(300)]
        + [(None, f"hot {n}") for n in range(150)]
        + make_edge_case_rows()
    )
    docs = make_df(spark, rows)
    sharded_df = assign_shards(docs, 7)
    sharded_rows = sharded_df.collect()
    assert sharded_df.columns == docs.columns
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == len(
        {doc_id for doc_id, _ in rows}
    )
    for shard, size in Counter(row.shard for row in sharded_rows).items():
        assert sorted(row.slot for row in sharded_rows if row.shard == shard) == list(
            range(size)
        )
    repartitioned_df = assign_shards(docs.repartition(5), 7, stripe_bits=2)
    assert collect_row_counts(
        repartitioned_df, "doc_id", "text", "shard", "slot"
    ) == collect_row_counts(sharded_df, "doc_id", "text", "shard", "slot")


def test_resharding_moves_stored_rows_only_to_new_shards(spark, tmp_path):
    write_shards(
        make_df(spark, [(n, str(n)) for n in range(400)]), str(tmp_path / "shards"), 3
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    move_counts = collect_row_counts(find_rows_to_reshard(stored_df, 4), "new_shard")
    assert stored_df.count() == 400
    assert set(move_counts) == {(3,)} and 70 < move_counts.total() < 130


def test_handles_empty_input(spark):
    assert assign_shards(make_df(spark, []), 3).count() == 0
