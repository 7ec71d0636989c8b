"""Cohort ancestry and relatedness queries, and models trained on the cohort's genotypes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.functions.literals import nested_literal
from quadrel.operators.ancestry import cluster_samples, predict_populations
from quadrel.operators.genetic_score import fit_genetic_score
from quadrel.operators.linkage import prune_linked_variants
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.pca import Components, principal_components
from quadrel.operators.quality_filters import apply_quality_filters
from quadrel.operators.relatedness import compute_relatedness
from quadrel.plans.inputs import load_cleaned_matrix, load_matrix_with_traits
from quadrel.sources.matrix_store import read_matrix
from quadrel.storage import create_scratch_folder

HOLD_OUT_EVERY = 5


def genotype_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's scores on the top ten principal components, with their eigenvalues."""
    components = principal_components(read_matrix(spark, data_dir), k=10)
    eigenvalues = nested_literal(components.eigenvalues.tolist(), "array<double>")
    return components.scores.selectExpr(
        "sample_id", "posexplode(scores) AS (index, score)"
    ).select(
        "sample_id",
        F.expr("index + 1 AS component"),
        F.get(eigenvalues, "index").alias("eigenvalue"),
        "score",
    )


def pca_variant_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variant loadings on the top three principal components, for interpretation and projecting new samples."""
    variants = principal_components(read_matrix(spark, data_dir), k=3).loadings()
    loadings = (f"get(loadings, {i}) AS loading_{i + 1}" for i in range(3))
    return variants.selectExpr(*VARIANT_KEY, "dosage_freq", *loadings)


def pca_population_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two PCA scores and the recorded population for each sample in the cleaned matrix."""
    matrix = load_cleaned_matrix(spark, data_dir)
    samples = matrix.annotate_samples(principal_components(matrix, k=2).scores).samples
    return samples.selectExpr(
        "sample_id",
        "super_population",
        "get(scores, 0) AS pc1",
        "get(scores, 1) AS pc2",
    )


def sample_relatedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's genetic relationship matrix, with one row per cell of its upper triangle."""
    return compute_relatedness(read_matrix(spark, data_dir)).drop("standard_error")


def related_samples(
    spark: SparkSession, data_dir: str, at_least: float = 0.35, margin: float = 1.645
) -> DataFrame:
    """Return pairs of distinct samples that are duplicates or first-degree relatives, at 95% confidence by default."""
    return compute_relatedness(read_matrix(spark, data_dir), at_least, margin).filter(
        "sample_a != sample_b"
    )


def linkage_pruning(
    spark: SparkSession, data_dir: str, distance: int = 500_000, max_r2: float = 0.1
) -> DataFrame:
    """Report each cleaned variant's correlation with nearby variants and whether LD pruning retains it."""
    return prune_linked_variants(
        apply_quality_filters(read_matrix(spark, data_dir)), distance, max_r2
    ).report


def ancestry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the samples into five clusters by their first three PCA scores."""
    return cluster_samples(
        principal_components(read_matrix(spark, data_dir), k=3).scores,
        dimensions=3,
        k=5,
    )


def _with_pca_scores_and_holdout(
    matrix: GenotypeMatrix,
) -> tuple[GenotypeMatrix, Components]:
    """Annotate samples with PCA `scores` and flag every fifth sample in ID order as `held_out` for evaluation."""
    components = principal_components(matrix, k=10)
    scores = components.scores.selectExpr(
        "sample_id", "scores", f"(sample_no + 1) % {HOLD_OUT_EVERY} = 0 AS held_out"
    )
    return matrix.annotate_samples(scores).with_saved_samples(), components


def ancestry_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sample's population from its genotypes, excluding held-out labels from training."""
    matrix, components = _with_pca_scores_and_holdout(
        load_matrix_with_traits(spark, data_dir)
    )
    training_label = F.expr("if(held_out, NULL, super_population)")
    predictions = predict_populations(
        matrix.samples, training_label, len(components.eigenvalues)
    )
    return predictions.select(
        "sample_id", "super_population", "held_out", "predicted_population"
    )


def trait_predictor(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Fit and save a genetic score without the held-out labels, then predict each sample's caffeine consumption."""
    matrix, components = _with_pca_scores_and_holdout(
        load_matrix_with_traits(spark, data_dir)
    )
    model = fit_genetic_score(
        matrix.samples, components, "if(held_out, NULL, caffeine_consumption)"
    )
    predictions = model.publish(
        model_folder or create_scratch_folder(spark, "genetic-score")
    ).predict(components.packed)
    samples = matrix.annotate_samples(predictions).samples
    return samples.select("sample_id", "caffeine_consumption", "held_out", "predicted")
