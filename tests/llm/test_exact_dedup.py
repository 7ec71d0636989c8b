import hashlib
from collections import Counter

import numpy as np
import pytest

from quadrel.llm.cuckoo import CuckooFilter, LiveDigests
from quadrel.llm.exact_dedup import (
    DigestIndex,
    digest_documents,
    drop_exact_duplicates,
    deduplicate_against_index,
    exact_duplicates,
)
from tests.llm.corpus import (
    collect_row_counts,
    make_df,
    lower,
    make_edge_case_rows,
    generate_text,
)

NO_KEYS = np.empty(0, np.int64)
ROWS = [
    *((n, "The Same" if n % 2 else "the same") for n in range(300)),
    *((1000 + n, generate_text(n % 150, 5)) for n in range(200)),
    (2001, "É"),
    (2002, "é"),
    (2003, "the same "),
    (None, "THE SAME"),
    *make_edge_case_rows(),
]


def test_cuckoo_filter_deletes_only_requested_keys():
    keys = np.arange(60_000)
    cuckoo = CuckooFilter.of(keys, 1)
    assert cuckoo.table.size == 65_536
    assert cuckoo.contains(keys).all()
    assert cuckoo.contains(keys + 60_000).mean() < 0.001
    cuckoo.delete(keys[::2])
    assert cuckoo.contains(keys[1::2]).all()
    assert np.count_nonzero(cuckoo.table) == 30_000


def test_shard_counts_match_counter_after_inserts_and_deletes():
    rng, expected = np.random.default_rng(1), Counter()
    shard = LiveDigests(CuckooFilter.of(NO_KEYS, 1), NO_KEYS, NO_KEYS)
    for _ in range(60):
        digests = np.unique(rng.integers(-3000, 3000, 500))
        deltas = rng.choice([-2, -1, 1, 2], len(digests))
        assert shard.change(digests, deltas).tolist() == [
            digest in expected for digest in digests
        ]
        expected += Counter(dict(zip(digests, deltas)))
        assert dict(zip(shard.keys, shard.copies)) == expected
        assert np.count_nonzero(shard.filter.table) == len(expected)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_groups_match_brute_force_even_if_digests_collide(spark, digest_bits):
    expected = Counter()
    for doc_id, text in ROWS:
        member_ids = [
            other_id
            for other_id, other_text in ROWS
            if lower(other_text) == lower(text)
        ]
        keep_id = max((n for n in member_ids if n is not None), default=None)
        expected[
            doc_id,
            keep_id,
            len(member_ids),
            doc_id == keep_id,
            hashlib.sha256(lower(text).encode()).hexdigest(),
        ] += 1
    result_df = exact_duplicates(make_df(spark, ROWS), digest_bits)
    assert (
        collect_row_counts(
            result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_keeps_one_row_per_normalised_text(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("quadrel.scaling.BROADCAST_BYTES", broadcast_bytes)
    rows = [*ROWS, (3000, "Tie"), (3000, "tie")]
    docs = make_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(lower(row.text) for row in deduplicated_df.collect()) == sorted(
        {lower(text) for _, text in rows}
    )


def test_saved_index_deduplicates_new_batch_and_reflects_deletes(spark, tmp_path):
    existing_df = digest_documents(
        make_df(spark, [(1, "a"), (2, "b"), (3, "B"), (4, "c")]), with_content=True
    )
    index, hits = DigestIndex.empty(spark, 4).insert(existing_df)
    assert hits.count() == 1
    index.delete(
        digest_documents(make_df(spark, [(2, "b"), (4, "c"), (9, "never")]))
    ).shards.write.parquet(str(tmp_path / "index"))
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")), index.n_shards)
    batch_df = make_df(spark, [(11, "A"), (12, "b"), (13, "c"), (14, None)])
    assert set(
        collect_row_counts(
            deduplicate_against_index(batch_df, index, existing_df), "doc_id"
        )
    ) == {(13,), (14,)}


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_df(spark, [])).count() == 0
