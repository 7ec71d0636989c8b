"""Genetic scores, which predict a trait as an intercept plus a weighted sum of centred variant dosages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.blocks import (
    PackedDosages,
    centre_dosages,
    sum_over_blocks,
    unpack,
)
from quadrel.operators.linear_regression import packed_linear_scan
from quadrel.operators.moments import compute_moments
from quadrel.operators.pca import Components
from quadrel.scaling import materialize, save
from quadrel.storage import VersionedFolder


@dataclass(frozen=True)
class GeneticScore:
    """A linear model of a trait over variant dosages.

    `weights` holds the variant key, the `dosage_freq` used for centring and `weight`. `intercept` is None if untrained.
    """

    weights: DataFrame
    intercept: float | None

    def predict(self, packed: PackedDosages) -> DataFrame:
        """Return each `sample_id` with its `predicted` trait value. Missing calls contribute 0."""
        n_samples = packed.n_samples

        def score_block(block: pa.RecordBatch) -> np.ndarray:
            return (
                centre_dosages(*unpack(block, n_samples)).T
                @ block["weight"].to_numpy()[:, None]
            )

        weighted = (
            packed.rows.drop("dosage_freq")
            .join(self.weights, VARIANT_KEY)
            .drop(*VARIANT_KEY)
        )
        sums = packed.samples(
            sums=sum_over_blocks(weighted, score_block, (n_samples, 1))
        )
        return sums.select(
            "sample_id", (F.get("sums", 0) + F.lit(self.intercept)).alias("predicted")
        )

    def publish(self, root: str) -> "GeneticScore":
        """Replace the model under `root` and return the stored copy."""
        spark = self.weights.sparkSession
        with VersionedFolder(spark, root).publish() as folder:
            intercept = F.lit(self.intercept).cast("double").alias("intercept")
            spark.range(1, numPartitions=1).select(intercept).write.parquet(
                f"{folder}/intercept"
            )
            return GeneticScore(save(self.weights, f"{folder}/weights"), self.intercept)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "GeneticScore":
        folder = VersionedFolder(spark, root).current()
        return cls(
            spark.read.parquet(f"{folder}/weights"),
            spark.read.parquet(f"{folder}/intercept").first().intercept,
        )


def fit_genetic_score(
    samples: DataFrame,
    components: Components,
    trait: str,
    expected_causal: float = 2,
    effect_size: float = 0.4,
    samples_per_component: int = 20,
) -> GeneticScore:
    """Fit a genetic score on the samples for which the SQL expression `trait` is not null.

    `samples` must include the `scores` from `components`. Each variant's effect is its ancestry-adjusted coefficient,
    shrunk to its posterior mean under a prior of `expected_causal` variants whose effects have a standard deviation of
    `effect_size` times that of the trait (Wakefield 2009). The trait is then regressed on the summed effects and
    ancestry. The ancestry terms are absorbed into the weights, so scoring new samples does not require the components.
    To avoid overfitting, one leading component is used for every `samples_per_component` training samples.
    """
    packed = components.packed
    n_training, variance = samples.selectExpr(
        f"count({trait})", f"var_pop(double({trait}))"
    ).first()
    k = min(len(components.eigenvalues), n_training // samples_per_component)
    ancestry = [f"scores[{i}]" for i in range(k)]

    prior_variance = effect_size**2 * (variance or 0.0)
    prior_log_odds = np.log(
        expected_causal / max(expected_causal, packed.n_polymorphic)
    )
    shrinkage = f"({prior_variance}D / ({prior_variance}D + pow(standard_error, 2)))"
    log_odds = (
        f"{prior_log_odds}D + (log1p(-{shrinkage}) + {shrinkage} * t_stat * t_stat) / 2"
    )
    effects = packed_linear_scan(packed, samples, trait, ancestry).selectExpr(
        *VARIANT_KEY,
        f"coalesce(beta * {shrinkage} / (1 + exp(-({log_odds}))), 0) AS weight",
    )
    variants = materialize(components.loadings().join(effects, VARIANT_KEY))
    effect_sums = GeneticScore(variants.drop("loadings"), 0.0).predict(packed)

    training = samples.filter(f"({trait}) IS NOT NULL").join(effect_sums, "sample_id")
    intercept, slopes = (
        _calibrate(training, [trait, "predicted", *ancestry])
        if n_training
        else (None, [0.0])
    )
    ancestry_term = " + ".join(
        ["0", *(f"{slope}D * loadings[{i}]" for i, slope in enumerate(slopes[1:]))]
    )
    normaliser = f"sqrt(2 * dosage_freq * (1 - dosage_freq) * {packed.n_polymorphic})"
    weight = f"{slopes[0]}D * weight + ({ancestry_term}) / {normaliser} AS weight"
    return GeneticScore(
        variants.selectExpr(*VARIANT_KEY, "dosage_freq", weight), intercept
    )


def _calibrate(training: DataFrame, variables: list[str]) -> tuple[float, list[float]]:
    """Regress the trait on the summed effects and ancestry, given in that order, and return the intercept and slopes.

    The effect slope is clipped to [0, 1]. This lets it correct for double-counting of linked variants without
    undoing the shrinkage, which would always appear to improve the fit on the training samples.
    """
    _, means, scatter = compute_moments(training, variables)[()]
    effect_slope = np.linalg.lstsq(scatter[1:, 1:], scatter[1:, 0], rcond=1e-10)[0][
        0
    ].clip(0, 1)
    ancestry_slopes = np.linalg.lstsq(
        scatter[2:, 2:], scatter[2:, 0] - effect_slope * scatter[2:, 1], rcond=1e-10
    )[0]
    slopes = np.append(effect_slope, ancestry_slopes)
    return float(means[0] - slopes @ means[1:]), slopes.tolist()
