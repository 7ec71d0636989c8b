"""The genetic relationship matrix Z'Z, computed as a tiled matrix product.

Samples are split into tiles, and each tile pair is multiplied independently from packed dosages. A task therefore holds
three tile-by-tile matrices regardless of cohort size, and sample pairs are expanded into rows only in the output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.blocks import (
    SAMPLES_PER_WORD,
    decode,
    dense_words,
    pack_dosages,
    row_blocks,
    standardise_dosages,
)
from quadrel.operators.matrix import GenotypeMatrix

Batches = Iterator[pa.RecordBatch]

_TILE_PAIR_KEY = ["tile_a", "tile_b"]
_STRIP_KEY = [*_TILE_PAIR_KEY, "first_row"]
_STRIP_ROWS = 64

_SLAB_SCHEMA = (
    "tile_a bigint, tile_b bigint, frequencies binary, words_a binary, words_b binary"
)
_STRIP_SCHEMA = "tile_a bigint, tile_b bigint, first_row bigint, cells binary"
_PAIR_SCHEMA = "no_a bigint, no_b bigint, n_shared bigint, relatedness double, standard_error double"


def compute_relatedness(
    matrix: GenotypeMatrix,
    min_relatedness: float | None = None,
    margin: float = 0,
    tile_words: int = 64,
) -> DataFrame:
    """Compute `relatedness` and `n_shared` (variants called in both) for each pair with `sample_a` <= `sample_b`.

    Relatedness is about 1 for self-pairs and duplicates, 0.5 for first-degree relatives and 0 for unrelated samples. It
    is a mean over variants, and its `standard_error` is large if there are few variants or a rare one dominates. The
    full output is quadratic in cohort size; set `min_relatedness` to keep only pairs that exceed that threshold by at
    least `margin` standard errors.
    """
    packed, spark = pack_dosages(matrix), matrix.spark
    product = _TiledProduct(
        packed.n_samples, packed.n_polymorphic, tile_words, min_relatedness, margin
    )
    n_tiles = -(-packed.n_samples // product.tile_size)
    n_tile_pairs = max(1, n_tiles * (n_tiles + 1) // 2)
    # With fewer tile pairs than cores, split each pair's variants across tasks and sum the partial products.
    n_splits = max(1, spark.sparkContext.defaultParallelism // n_tile_pairs)

    if packed.n_polymorphic:
        slabs = packed.polymorphic.drop(*VARIANT_KEY).mapInArrow(
            product.cut_slabs, _SLAB_SCHEMA
        )
    else:
        slabs = spark.range(n_tiles).selectExpr(
            "id AS tile_a", f"explode(sequence(id, {n_tiles - 1})) AS tile_b"
        )
    slabs = (
        slabs.withColumn("share", F.spark_partition_id() % n_splits)
        .repartition(n_tile_pairs * n_splits, *_TILE_PAIR_KEY, "share")
        .sortWithinPartitions(_TILE_PAIR_KEY)
    )
    if n_splits == 1:
        pairs = slabs.mapInArrow(
            lambda batches: product.list_pairs(product.multiply(batches)), _PAIR_SCHEMA
        )
    else:
        strips = slabs.mapInArrow(product.multiply, _STRIP_SCHEMA).repartition(
            *_STRIP_KEY
        )
        pairs = strips.sortWithinPartitions(_STRIP_KEY).mapInArrow(
            product.list_pairs, _PAIR_SCHEMA
        )

    for side in "ab":
        sample_ids = packed.numbers.selectExpr(
            f"sample_no AS no_{side}", f"sample_id AS sample_{side}"
        )
        pairs = pairs.join(sample_ids, f"no_{side}")
    return pairs.select(
        "sample_a", "sample_b", "n_shared", "relatedness", "standard_error"
    )


@dataclass(frozen=True)
class _TiledProduct:
    """The three executor-side steps of the tiled matrix product."""

    n_samples: int
    n_variants: int
    tile_words: int
    at_least: float | None
    margin: float

    @property
    def tile_size(self) -> int:
        return self.tile_words * SAMPLES_PER_WORD

    def cut_slabs(self, batches: Batches) -> Batches:
        """Yield one *slab* per variant block and tile pair: the block's frequencies and both tiles' packed dosages."""
        max_width = max(
            self.n_samples // SAMPLES_PER_WORD, min(self.n_samples, self.tile_size)
        )
        for block in row_blocks(batches, cells_per_row=max_width):
            words, frequencies = (
                dense_words(block, self.n_samples),
                block["dosage_freq"].to_numpy().tobytes(),
            )
            starts = range(0, words.shape[1], self.tile_words)
            tiles = [
                words[:, start : start + self.tile_words].tobytes() for start in starts
            ]
            for a, b in combinations_with_replacement(range(len(tiles)), 2):
                yield _make_single_row_batch(
                    tile_a=a,
                    tile_b=b,
                    frequencies=frequencies,
                    words_a=tiles[a],
                    words_b=tiles[b],
                )

    def multiply(self, sorted_slabs: Batches) -> Batches:
        """Sum each tile pair's products, squared products and shared call counts, and yield them in row *strips*."""
        for (tile_a, tile_b), slabs in _group_consecutive_rows(
            sorted_slabs, _TILE_PAIR_KEY
        ):
            widths = {
                "words_a": len(self._sample_nos(tile_a)),
                "words_b": len(self._sample_nos(tile_b)),
            }
            sums = np.zeros((3, *widths.values()))
            for slab in slabs if self.n_variants else ():
                frequencies = np.frombuffer(slab["frequencies"])
                codes_a, codes_b = (
                    decode(
                        np.frombuffer(slab[side], dtype="<i8").reshape(
                            len(frequencies), -1
                        ),
                        width,
                    )
                    for side, width in widths.items()
                )
                z_a = standardise_dosages(codes_a, frequencies)
                z_b = standardise_dosages(codes_b, frequencies)
                sums[0] += z_a.T @ z_b / self.n_variants
                sums[1] += (z_a**2).T @ z_b**2 / self.n_variants
                sums[2] += (codes_a > 0).astype(np.float32).T @ (codes_b > 0).astype(
                    np.float32
                )
            for first_row in range(0, sums.shape[1], _STRIP_ROWS):
                cells = sums[:, first_row : first_row + _STRIP_ROWS].tobytes()
                yield _make_single_row_batch(
                    tile_a=tile_a, tile_b=tile_b, first_row=first_row, cells=cells
                )

    def list_pairs(self, sorted_strips: Batches) -> Batches:
        """Merge each strip's partial sums and yield the upper-triangle sample pairs that meet the threshold, if set."""
        for (tile_a, tile_b, first_row), strips in _group_consecutive_rows(
            sorted_strips, _STRIP_KEY
        ):
            samples_a = self._sample_nos(tile_a)[first_row : first_row + _STRIP_ROWS]
            samples_b = self._sample_nos(tile_b)
            means, mean_squares, n_shared = sum(
                np.frombuffer(strip["cells"]) for strip in strips
            ).reshape(3, len(samples_a), -1)
            std_errors = np.sqrt(
                (mean_squares - means**2).clip(0) / max(1, self.n_variants)
            )
            mask = samples_a[:, None] <= samples_b
            if self.at_least is not None:
                mask &= means - self.margin * std_errors >= self.at_least
            a, b = np.nonzero(mask)
            columns = [
                samples_a[a],
                samples_b[b],
                n_shared[a, b].astype(int),
                means[a, b],
                std_errors[a, b],
            ]
            yield pa.record_batch(
                columns, ["no_a", "no_b", "n_shared", "relatedness", "standard_error"]
            )

    def _sample_nos(self, tile: int) -> np.ndarray:
        return np.arange(
            tile * self.tile_size, min((tile + 1) * self.tile_size, self.n_samples)
        )


def _make_single_row_batch(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values])


def _group_consecutive_rows(
    batches: Batches, key_cols: list[str]
) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """Group consecutive rows by key. Rows are streamed, so a group never has to fit in memory."""
    return groupby(
        (row for batch in batches for row in batch.to_pylist()),
        key=itemgetter(*key_cols),
    )
