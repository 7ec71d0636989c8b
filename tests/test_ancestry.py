from itertools import combinations_with_replacement

import numpy as np
import pytest

from quadrel.operators import blocks
from quadrel.operators.ancestry import cluster_samples
from quadrel.operators.blocks import pack_dosages
from quadrel.operators.genetic_score import GeneticScore
from quadrel.operators.linkage import prune_linked_variants
from quadrel.operators.pca import principal_components
from quadrel.operators.relatedness import compute_relatedness
from quadrel.plans import ancestry, quality
from quadrel.sources.matrix_store import read_matrix
from tests.awkward_tables import make_edge_case_tables
from tests.brute_force import DenseMatrix
from tests.helpers import (
    assert_same_rows,
    make_matrix_tables,
    collect_sorted_rows,
    write_tables,
)


def pad_with_nulls(values, width: int) -> list:
    return [*values, *[None] * (width - len(values))]


def test_scores_and_eigenvalues_match_dense_decomposition(spark, data_dir):
    dense = DenseMatrix.read(data_dir)
    eigenvalues, scores, _ = dense.components(10)
    expected = [
        (sample_id, pc_index + 1, eigenvalues[pc_index], score)
        for sample_id, row in zip(dense.sample_ids, scores)
        for pc_index, score in enumerate(row)
    ]
    assert_same_rows(ancestry.genotype_pca(spark, data_dir), expected)


def test_loadings_match_dense_decomposition(spark, data_dir):
    dense = DenseMatrix.read(data_dir)
    variant_indices, frequencies, _ = dense.normalised()
    expected = [
        (*dense.keys[i], p, *pad_with_nulls(row, 3))
        for i, p, row in zip(variant_indices, frequencies, dense.components(3)[2])
    ]
    assert_same_rows(ancestry.pca_variant_loadings(spark, data_dir), expected)


def test_pca_scatter_uses_cleaned_matrix(spark, data_dir):
    dense = DenseMatrix.read(data_dir, cleaned=True)
    expected = [
        (sample["sample_id"], sample["super_population"], *pad_with_nulls(scores, 2))
        for sample, scores in zip(dense.samples, dense.components(2)[1])
    ]
    assert_same_rows(ancestry.pca_population_scatter(spark, data_dir), expected)


def test_pca_converges_when_small_block_width_forces_restart(spark, awkward_dir):
    eigenvalues, scores, _ = DenseMatrix.read(awkward_dir).components(4)
    pca = principal_components(read_matrix(spark, awkward_dir), k=4, block_width=8)
    assert pca.eigenvalues == pytest.approx(eigenvalues, rel=1e-9)
    assert pca.vectors * np.sqrt(pca.eigenvalues) == pytest.approx(scores, abs=1e-5)


@pytest.mark.parametrize("block_width", [1, 64])
def test_low_rank_matrix_yields_fewer_components(spark, tmp_path, block_width):
    dosages = [[0, 1, 2] * 10, [2, 1, 0] * 10, [0, 2] * 15, [0] * 30, [2] * 30]
    matrix = read_matrix(spark, write_tables(tmp_path, **make_matrix_tables(dosages)))
    assert (
        len(principal_components(matrix, k=10, block_width=block_width).eigenvalues)
        == 2
    )


def test_large_cohort_pca_scores_are_orthogonal_eigenvectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    dosages = rng.binomial(2, rng.uniform(0.1, 0.9, (300, 4))[:, np.arange(2100) % 4])
    pca = principal_components(
        read_matrix(
            spark, write_tables(tmp_path, **make_matrix_tables(dosages.tolist()))
        )
    )
    scores = np.array([row.scores for row in sorted(pca.scores.collect())])
    p = dosages.mean(axis=1, keepdims=True) / 2
    z = (dosages - 2 * p) / np.sqrt(2 * p * (1 - p) * len(p))
    assert pca.eigenvalues == pytest.approx(
        np.linalg.svd(z, compute_uv=False)[:10] ** 2
    )
    assert scores.T @ scores == pytest.approx(np.diag(pca.eigenvalues), abs=1e-8)
    assert z.T @ (z @ scores) == pytest.approx(scores * pca.eigenvalues, abs=1e-5)


def brute_force_relatedness(data_dir: str) -> list[tuple]:
    dense = DenseMatrix.read(data_dir)
    variant_indices, _, z = dense.normalised()
    is_called = np.isfinite(dense.dosages[variant_indices])
    sample_ids = dense.sample_ids
    return [
        (
            sample_ids[a],
            sample_ids[b],
            int((is_called[:, a] & is_called[:, b]).sum()),
            z[:, a] @ z[:, b],
        )
        for a, b in combinations_with_replacement(range(len(sample_ids)), 2)
    ]


def test_relatedness_matches_dense_products(spark, data_dir):
    expected = brute_force_relatedness(data_dir)
    assert_same_rows(ancestry.sample_relatedness(spark, data_dir), expected)
    dense = DenseMatrix.read(data_dir)
    z = dict(zip(dense.sample_ids, dense.normalised()[2].T))
    pairs = (
        (*row, z[row[0]] * z[row[1]])
        for row in expected
        if row[0] != row[1] and row[3] >= 0.35
    )
    with_standard_errors = [
        (*row, terms.std() * len(terms) ** 0.5) for *row, terms in pairs
    ]
    related_pairs = [
        row for row in with_standard_errors if row[3] - 1.645 * row[4] >= 0.35
    ]
    assert_same_rows(ancestry.related_samples(spark, data_dir), related_pairs)


@pytest.mark.parametrize(
    ("n_variants", "relatives"), [(60, {(0, 1)}), (1200, {(0, 1), (2, 3)})]
)
def test_detects_simulated_relatives_without_false_positives(
    spark, tmp_path, n_variants, relatives
):
    rng = np.random.default_rng(4)
    haplotypes = rng.random((2, n_variants, 100)) < rng.uniform(
        0.01, 0.5, (n_variants, 1)
    )
    haplotypes[:, :, 1], haplotypes[0, :, 3] = haplotypes[:, :, 0], haplotypes[0, :, 2]
    input_dir = write_tables(
        tmp_path, **make_matrix_tables(haplotypes.sum(axis=0).tolist())
    )
    detected_pairs = {
        (int(row[0][1:]), int(row[1][1:]))
        for row in ancestry.related_samples(spark, input_dir).collect()
    }
    assert relatives <= detected_pairs <= {(0, 1), (2, 3)}


def test_sex_check_flags_only_swapped_samples(spark, tmp_path):
    tables = make_matrix_tables(
        np.random.default_rng(5).binomial(2, 0.4, (120, 12)).tolist()
    )
    is_female = {sample: i % 2 == 0 for i, (sample,) in enumerate(tables["cohort"])}
    tables["variants"] = [
        ("X", *row[1:]) if row[1] > 60 else row for row in tables["variants"]
    ]
    tables["genotypes"] = [
        (
            ("X", *row[1:5], row[5] if is_female[row[4]] else row[5][:1], *row[6:])
            if row[1] > 60
            else row
        )
        for row in tables["genotypes"]
    ]
    reported_is_female = is_female | {"S0004": False, "S0007": True}
    input_dir = write_tables(
        tmp_path,
        phenotypes=[
            (s, None, sex, None, None) for s, sex in reported_is_female.items()
        ],
        **tables,
    )
    rows = quality.sample_sex_check(spark, input_dir).collect()
    assert {row.sample_id: row.inferred_female for row in rows} == is_female
    assert {row.sample_id for row in rows if row.mismatch} == {"S0004", "S0007"}


def assert_pruned(report, dense: DenseMatrix, max_distance: int, max_r2: float) -> None:
    rows = {row[:4]: row for row in report.collect()}
    called = {
        key: x for key, x in zip(dense.keys, dense.dosages) if np.isfinite(x).any()
    }
    imputed = {
        key: np.where(np.isnan(x), np.nanmean(x), x) for key, x in called.items()
    }
    assert set(rows) == set(imputed)
    for key, x in imputed.items():
        neighbours = [
            other
            for other in imputed
            if other != key
            and other[0] == key[0]
            and abs(other[1] - key[1]) <= max_distance
        ]
        r2 = [
            (
                np.corrcoef(x, imputed[other])[0, 1] ** 2
                if x.std() * imputed[other].std()
                else 0
            )
            for other in neighbours
        ]
        linked = [other for other, value in zip(neighbours, r2) if value > max_r2]
        assert rows[key][4:7] == (
            len(neighbours),
            len(linked),
            pytest.approx(max(r2, default=None), abs=1e-9),
        )
        assert rows[key].retained != any(rows[other].retained for other in linked)


def test_ld_pruning_retains_maximal_independent_set(spark, data_dir):
    assert_pruned(
        ancestry.linkage_pruning(spark, data_dir),
        DenseMatrix.read(data_dir, cleaned=True),
        500_000,
        0.1,
    )


def test_ld_pruning_spans_block_boundaries_and_filters_matrix(spark, awkward_dir):
    pruning = prune_linked_variants(
        read_matrix(spark, awkward_dir), distance=140, max_r2=0.02, block_variants=3
    )
    assert_pruned(pruning.report, DenseMatrix.read(awkward_dir), 140, 0.02)
    retained = {row[:4] for row in pruning.report.where("retained").collect()}
    assert 10 < len(retained) < 80
    matrix = pruning.matrix()
    assert (
        {row[:4] for row in matrix.variants.collect()}
        == {row[:4] for row in matrix.entries.collect()}
        == retained
    )


@pytest.mark.parametrize("at_least", [None, 0.2])
def test_relatedness_is_independent_of_tile_size(spark, awkward_dir, at_least):
    expected = [
        row
        for row in brute_force_relatedness(awkward_dir)
        if at_least is None or row[3] >= at_least
    ]
    result_df = compute_relatedness(
        read_matrix(spark, awkward_dir), at_least, tile_words=1
    )
    assert_same_rows(result_df.drop("standard_error"), expected)


def test_samples_without_polymorphic_variants_are_unrelated_and_form_one_cluster(
    spark, tmp_path
):
    input_dir = write_tables(tmp_path, **make_matrix_tables([[0, 0], [2, None]]))
    assert [
        row[2:]
        for row in collect_sorted_rows(ancestry.sample_relatedness(spark, input_dir))
    ] == [(0, 0.0)] * 3
    assert collect_sorted_rows(ancestry.ancestry_clusters(spark, input_dir)) == [
        ("S0000", 1, 0.0),
        ("S0001", 1, 0.0),
    ]


def compute_best_kmeans_cost(points: np.ndarray, k: int) -> float:
    rng, costs = np.random.default_rng(1), []
    for _ in range(100):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(20):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_kmeans_converges_to_near_optimal_clusters(spark, data_dir):
    dense = DenseMatrix.read(data_dir)
    rows = sorted(ancestry.ancestry_clusters(spark, data_dir).collect())
    assert [row.sample_id for row in rows] == dense.sample_ids
    if rows:
        points = dense.components(3)[1]
        labels = np.array([row.cluster_no for row in rows])
        assert list(dict.fromkeys(labels)) == [1, 2, 3, 4, 5]
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in range(1, 6)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert list(distances.argmin(axis=1) + 1) == list(labels)
        assert [row.centre_distance for row in rows] == pytest.approx(
            distances.min(axis=1), abs=1e-6
        )
        assert (distances.min(axis=1) ** 2).sum() <= 1.02 * compute_best_kmeans_cost(
            points, 5
        )


def test_near_identical_points_with_outlier_leave_no_empty_clusters(spark):
    points = [
        ("a", [0.0]),
        ("b", [1e-7]),
        ("c", [2e-7]),
        ("d", [2e-7]),
        ("e", [1000.0]),
    ]
    clusters = cluster_samples(
        spark.createDataFrame(points, "sample_id string, scores array<double>"),
        dimensions=3,
    )
    assert [row[1] for row in collect_sorted_rows(clusters)] == [1, 2, 3, 3, 4]


def test_ancestry_classifier_is_accurate_on_held_out_samples(spark, shared_tables):
    rows = ancestry.ancestry_classifier(spark, str(shared_tables / "sf0.01")).collect()
    assert [row.held_out for row in sorted(rows)] == [
        row_number % 5 == 0 for row_number in range(1, len(rows) + 1)
    ]
    test_set = [row for row in rows if row.held_out and row.super_population]
    assert (
        np.mean([row.predicted_population == row.super_population for row in test_set])
        >= 0.95
    )


def test_genetic_score_beats_mean_baseline_and_reproduces_predictions_after_reload(
    spark, shared_tables, tmp_path
):
    input_dir = str(shared_tables / "sf0.01")
    predictions = ancestry.trait_predictor(spark, input_dir, str(tmp_path))
    labelled_pdf = predictions.dropna().toPandas()
    test_set = labelled_pdf[labelled_pdf.held_out]
    baseline = labelled_pdf[~labelled_pdf.held_out].caffeine_consumption.mean()
    mse = ((test_set.predicted - test_set.caffeine_consumption) ** 2).mean()
    assert mse <= 0.7 * ((baseline - test_set.caffeine_consumption) ** 2).mean()

    held_out_df = predictions.where("held_out")
    matrix = read_matrix(spark, input_dir).keep_samples(held_out_df.select("sample_id"))
    scored_df = GeneticScore.load(spark, str(tmp_path)).predict(pack_dosages(matrix))
    assert_same_rows(scored_df, held_out_df.select("sample_id", "predicted"))


@pytest.mark.parametrize(
    "query", [ancestry.ancestry_classifier, ancestry.trait_predictor]
)
def test_held_out_traits_do_not_affect_predictions(spark, awkward_dir, tmp_path, query):
    tables = make_edge_case_tables()
    held_out = {sample for (sample,) in sorted(tables["cohort"])[4::5]}
    tables["phenotypes"] = [
        (row[0], "X", True, True, 99) if row[0] in held_out else row
        for row in tables["phenotypes"]
    ]
    expected, actual = (
        [(row[0], row[-1]) for row in query(spark, input_dir).collect()]
        for input_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert all(prediction is not None for _, prediction in expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("phenotypes", [[], [("S0001", "ALDA", True, True, 4)]])
def test_models_handle_zero_or_one_training_sample(spark, tmp_path, phenotypes):
    dosages = [[0, 0, 0]] if phenotypes else [[0, 1, 2], [1, 1, None]]
    input_dir = write_tables(
        tmp_path, phenotypes=phenotypes, **make_matrix_tables(dosages)
    )
    populations = [
        row.predicted_population
        for row in ancestry.ancestry_classifier(spark, input_dir).collect()
    ]
    traits = [
        row.predicted for row in ancestry.trait_predictor(spark, input_dir).collect()
    ]
    assert (populations, traits) == (
        (["ALDA"] * 3, [4.0] * 3) if phenotypes else ([None] * 3, [None] * 3)
    )


def test_eigenvalues_are_independent_of_block_and_chunk_size(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(blocks, "_BLOCK_CELLS", 500)
    monkeypatch.setattr(blocks, "_CHUNK_CELLS", 999)
    pca = principal_components(read_matrix(spark, awkward_dir), k=3)
    assert pca.eigenvalues == pytest.approx(
        DenseMatrix.read(awkward_dir).components(3)[0]
    )
