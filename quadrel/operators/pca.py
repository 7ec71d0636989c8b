"""Principal component analysis (PCA) of normalised genotypes, used to capture sample ancestry.

Z has one row for each of the m polymorphic variants and one column per sample. Each element is the standardised dosage
divided by sqrt(m), or 0 if there is no call. Z stays distributed: Spark multiplies Z'Z by blocks of vectors over the
samples, and only those vectors are held on the driver. They take 2 kB per sample, regardless of the variant count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.blocks import (
    VARIANT_KEY_SCHEMA,
    PackedDosages,
    list_array,
    pack_dosages,
    row_blocks,
    standardise_dosages,
    sum_over_blocks,
    unpack,
)
from quadrel.operators.matrix import GenotypeMatrix

_ZERO_EIGENVALUE = 1e-10
_RESIDUAL_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-12
_BASIS_BLOCKS = 4
_MAX_PASSES = 300


@dataclass(frozen=True)
class Components:
    """The `eigenvalues` of Z'Z in descending order and the corresponding unit eigenvectors.

    Each eigenvector's sign is chosen so that its largest-magnitude element is positive.
    """

    packed: PackedDosages
    eigenvalues: np.ndarray
    vectors: np.ndarray

    @cached_property
    def scores(self) -> DataFrame:
        """One row per sample with `sample_id`, `sample_no` and `scores`, an array with one element per component."""
        return self.packed.samples(scores=self.vectors * np.sqrt(self.eigenvalues))

    def eigenvalue_table(self) -> DataFrame:
        component_numbers = np.arange(1, len(self.eigenvalues) + 1, dtype=np.int32)
        spark = self.packed.rows.sparkSession
        return spark.createDataFrame(
            pa.table({"component": component_numbers, "eigenvalue": self.eigenvalues})
        )

    def loadings(self) -> DataFrame:
        """Return each polymorphic variant with `dosage_freq` and `loadings`, its row of Z's left singular vectors."""
        n_samples = self.packed.n_samples
        passthrough_columns = [*VARIANT_KEY, "dosage_freq"]
        projection = self.vectors / np.sqrt(
            self.eigenvalues * self.packed.n_polymorphic
        )
        projection_broadcast = self.packed.rows.sparkSession.sparkContext.broadcast(
            projection
        )

        def compute_loadings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in row_blocks(batches, cells_per_row=n_samples):
                loadings = (
                    standardise_dosages(*unpack(block, n_samples))
                    @ projection_broadcast.value
                )
                yield block.select(passthrough_columns).append_column(
                    "loadings", list_array(loadings)
                )

        schema = f"{VARIANT_KEY_SCHEMA}, dosage_freq double, loadings array<double>"
        return self.packed.polymorphic.mapInArrow(compute_loadings, schema)


def principal_components(
    matrix: GenotypeMatrix, k: int = 10, block_width: int = 64
) -> Components:
    """Compute the top `k` principal components, or fewer if the rank of Z is lower.

    Each pass over the packed rows multiplies `block_width` vectors (at least `k`). Unpacking dominates the cost, so a
    wide block costs little more than one vector and needs far fewer passes. A narrower block uses less memory.
    """
    packed = pack_dosages(matrix)
    if packed.n_polymorphic == 0:
        return Components(packed, np.zeros(0), np.zeros((packed.n_samples, 0)))
    eigenvalues, vectors = _leading_eigenpairs(
        partial(_multiply_by_gram_matrix, packed),
        packed.n_samples,
        k,
        max(k, block_width),
    )
    n_components = np.count_nonzero(
        eigenvalues > _ZERO_EIGENVALUE * eigenvalues.max(initial=1)
    )
    eigenvalues = eigenvalues[:n_components]
    vectors = vectors[:, :n_components]
    return Components(
        packed,
        eigenvalues,
        vectors
        * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(n_components)]),
    )


def _multiply_by_gram_matrix(packed: PackedDosages, vectors: np.ndarray) -> np.ndarray:
    """Multiply Z'Z by `vectors` in one pass over the packed rows."""
    n_samples = packed.n_samples
    vectors_broadcast = packed.rows.sparkSession.sparkContext.broadcast(vectors)

    def multiply_block(block: pa.RecordBatch) -> np.ndarray:
        z = standardise_dosages(*unpack(block, n_samples))
        return z.T @ (z @ vectors_broadcast.value)

    product = sum_over_blocks(
        packed.polymorphic.drop(*VARIANT_KEY), multiply_block, vectors.shape
    )
    vectors_broadcast.destroy()
    return product / packed.n_polymorphic


def _leading_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray],
    dimension: int,
    k: int,
    block_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top `k` eigenpairs using block Lanczos with thick restarts (Wu and Simon, 2000).

    `projected` is the matrix projected onto `basis`. The component of the latest product that is orthogonal to the
    basis gives both the next block and the residual of every eigenpair.
    """
    basis, projected = np.empty((dimension, 0)), np.empty((0, 0))
    block = np.linalg.qr(
        np.random.default_rng(0).standard_normal(
            (dimension, min(dimension, block_width))
        )
    ).Q
    for _ in range(_MAX_PASSES):
        basis = np.hstack([basis, block])
        residual = multiply(block)
        n_added = block.shape[1]
        projected = np.pad(projected, (0, n_added))
        projected[-n_added:] = residual.T @ basis
        residual -= basis @ projected[-n_added:].T
        eigenvalues, rotation = (
            np.flip(part, axis=-1) for part in np.linalg.eigh(projected, UPLO="L")
        )
        residual_norms = np.linalg.norm(residual @ rotation[-n_added:, :k], axis=0)
        if (
            residual_norms
            <= _RESIDUAL_TOLERANCE * eigenvalues[:k] + _ZERO_EIGENVALUE * eigenvalues[0]
        ).all():
            return eigenvalues[:k], basis @ rotation[:, :k]
        directions, singular_values, _ = np.linalg.svd(residual, full_matrices=False)
        directions = directions[
            :, singular_values > _ROUNDING_TOLERANCE * eigenvalues[0]
        ]
        block = np.linalg.qr(directions - basis @ (basis.T @ directions)).Q
        if basis.shape[1] + block.shape[1] > _BASIS_BLOCKS * block_width:
            n_retained = _BASIS_BLOCKS // 2 * block_width
            basis, projected = basis @ rotation[:, :n_retained], np.diag(
                eigenvalues[:n_retained]
            )
    raise ArithmeticError(
        f"The principal components did not converge in {_MAX_PASSES} passes."
    )
