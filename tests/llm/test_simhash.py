import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from quadrel.llm.components import connected_components
from quadrel.llm.simhash import (
    HammingSearchConfig,
    drop_near_duplicates,
    group_fingerprints,
    near_duplicates,
)
from tests.llm.corpus import (
    collect_row_counts,
    components,
    fingerprint,
    make_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize(
    "ring",
    [
        HammingSearchConfig(),
        HammingSearchConfig(3, 4, 1),
        HammingSearchConfig(3, 16, 8),
        HammingSearchConfig(2, 8, 5),
    ],
)
def test_probes_cover_all_differences_within_max_hamming_distance(ring):
    bit_sets = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    )[:, None]
    is_candidate = (
        differences & np.array([mask for _, mask in ring.probes()]).view(np.uint64) == 0
    )
    for masks, max_differing_bits in ring.chains():
        is_candidate &= np.bitwise_count(differences & masks) <= max_differing_bits
    assert is_candidate.any(axis=1).all()


def test_fingerprints_and_components_match_brute_force(spark):
    base_text = generate_text(1, 600)
    rows = [(n, f"{base_text} {generate_text(n, n % 6)}") for n in range(20)] + [
        (50, base_text.upper()),
        (51, "a b"),
        (52, "a b c d"),
    ]
    rows += [
        (100 + n, generate_text(100 + n, 80)) for n in range(20)
    ] + make_edge_case_rows()
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components(value for _, value in fingerprints)
    expected = Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if other in groups[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )
    results = near_duplicates(make_df(spark, rows)).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
        )
        == expected
    )
    assert max(map(len, groups.values())) > 3


@pytest.mark.parametrize("ring", [HammingSearchConfig(), HammingSearchConfig(6, 8, 2)])
def test_groups_match_brute_force_with_skewed_buckets_and_long_chains(
    spark, settings, ring
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(10)))
        for _ in range(200)
    ]
    for _ in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([3] * 15 + [4])))
        )
    fingerprints = cluster + chain
    rows = [
        (n, 0, (value + 2**63) % 2**64 - 2**63) for n, value in enumerate(fingerprints)
    ]
    result_df = group_fingerprints(
        spark.createDataFrame(rows, "doc_id long, text_hash long, fingerprint long"),
        ring,
        40,
    )
    groups = components(fingerprints, ring.max_distance)
    expected = {
        (n, min(map(fingerprints.index, groups[value]))): 1
        for n, value in enumerate(fingerprints)
    }
    assert collect_row_counts(result_df, "doc_id", "component_id") == expected


def test_connected_components_maps_path_and_star_graphs_to_min_node(spark):
    edges = [(n + 1, n) for n in range(20)] + [(500, n) for n in range(100, 140)]
    components_df = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 21), 0
    ) | dict.fromkeys([500, *range(101, 140)], 100)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_df(spark, make_edge_case_rows())
    deduplicated_df = drop_near_duplicates(docs)
    blank_duplicates = {(9002, ""), (9003, " \t\r\n\x0b\x0c"), (None, None)}
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        set(make_edge_case_rows()) - blank_duplicates
    )


def test_handles_empty_input(spark):
    assert near_duplicates(make_df(spark, [])).count() == 0
