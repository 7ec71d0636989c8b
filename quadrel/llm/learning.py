"""Training utilities shared by the two classifiers: bounded sampling and the optimiser."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrel.scaling import broadcast_if_small, materialize

_SAMPLE_HASH_BITS = 53


def assign_fold(id_column: str, n_folds: int) -> Column:
    """Assign a deterministic, zero-based fold: CRC-32 of the id as a string, modulo `n_folds`. Null ids yield null."""
    return F.crc32(F.col(id_column).cast("string")) % n_folds


def balanced_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by hash, roughly balanced across `label` values that have enough rows.

    `weight` is the number of distinct rows each sampled row represents. Any prefix in `draw` order is also balanced.
    """
    row_hash = F.xxhash64(*labelled.columns)
    counts = materialize(
        labelled.groupBy("label").agg(F.count_distinct(row_hash).alias("count"))
    )
    n_labels, max_label_bytes = counts.agg(
        F.count("*"), F.max(F.octet_length(F.col("label").cast("string")))
    ).first()
    downsample_factor = F.col("count") * n_labels / max_rows
    uniform = F.shiftrightunsigned(row_hash, 64 - _SAMPLE_HASH_BITS) / float(
        1 << _SAMPLE_HASH_BITS
    )
    weights = counts.select(
        "label", F.greatest(downsample_factor, F.lit(1.0)).alias("weight")
    )
    weighted = labelled.join(
        broadcast_if_small(weights, n_labels, 48 + (max_label_bytes or 0)), "label"
    )
    sampled = weighted.withColumn("draw", uniform * F.col("weight")).filter("draw < 1")
    return sampled.distinct().orderBy("draw").limit(max_rows)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam (Kingma and Ba, 2015) with in-place updates. The learning rate decays linearly to zero over `n_steps`."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, n_steps: int
    ) -> None:
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0
        self._moments = [
            np.zeros((2, *parameter.shape), parameter.dtype) for parameter in parameters
        ]

    def step(self, gradients: list[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._done / self._n_steps)
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for parameter, (exp_avg, exp_avg_sq), gradient in zip(
            self._parameters, self._moments, gradients, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            parameter -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
