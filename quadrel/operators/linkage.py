"""Linkage disequilibrium (LD) pruning: select variants so that no two neighbours are strongly correlated.

Variants are ranked by genomic position and split into fixed-size blocks, so dense regions produce more blocks rather
than larger ones. Each block is multiplied only with the blocks that start close enough to contain its neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.blocks import (
    rows_per_block,
    centre_dosages,
    pack_dosages,
    unpack,
)
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.ranking import rank
from quadrel.scaling import materialize, stage

_NEIGHBOURS_SCHEMA = "place bigint, n_near bigint, max_r2 double, linked array<bigint>"


@dataclass(frozen=True)
class PruningResult:
    """LD pruning output. `report` has `n_near`, `n_linked`, `max_r2` and `retained` for each variant with calls."""

    source: GenotypeMatrix
    report: DataFrame

    def matrix(self) -> GenotypeMatrix:
        """Return the source matrix filtered to the retained variants and their entries."""
        retained = self.source.variants.join(
            self.report.filter("retained"), VARIANT_KEY, "left_semi"
        )
        return self.source.keep_variants(materialize(retained))


def prune_linked_variants(
    matrix: GenotypeMatrix,
    distance: int = 500_000,
    max_r2: float = 0.1,
    block_variants: int = 512,
) -> PruningResult:
    """Prune variants so that no two retained variants are linked and every dropped variant is linked to a retained one.

    Two variants are *near* if they are on the same contig and within `distance`, and *linked* if the squared
    correlation of their dosages also exceeds `max_r2`. Missing calls are mean-imputed. The result is deterministic.
    """
    packed = pack_dosages(matrix)
    n_samples = packed.n_samples
    block_size = min(block_variants, rows_per_block(packed.n_samples))
    variants = rank(packed.rows, VARIANT_KEY).rows.withColumn(
        "block", F.expr(f"(place - 1) div {block_size}")
    )
    variant_struct = F.struct(
        "place", "contig", "pos", "dosage_freq", "word_nos", "words"
    )
    blocks = variants.groupBy("block").agg(F.collect_list(variant_struct).alias("rows"))
    pairs = _candidate_block_pairs(variants, distance).join(blocks, "block")
    pairs = pairs.join(
        blocks.selectExpr("block AS other", "rows AS other_rows"), "other"
    )

    def correlate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_struct_array()):
            left, right = (
                pa.RecordBatch.from_struct_array(pair[side].values)
                for side in ("rows", "other_rows")
            )
            r2 = _windowed_r2(left, right, n_samples, distance)
            yield _summarise_neighbours(left, right, r2, max_r2)
            if pair["block"] != pair["other"]:
                yield _summarise_neighbours(right, left, r2.T, max_r2)

    neighbours = stage(
        pairs.mapInArrow(correlate_blocks, _NEIGHBOURS_SCHEMA), "linkage"
    )
    dropped = _outside_independent_set(
        neighbours.select("place", F.explode("linked").alias("other"))
    )
    totals = neighbours.groupBy("place").agg(
        F.sum("n_near").alias("n_near"),
        F.sum(F.size("linked")).alias("n_linked"),
        F.max("max_r2").alias("max_r2"),
    )
    report = variants.join(totals, "place").join(
        dropped.withColumn("dropped", F.lit(True)), "place", "left"
    )
    return PruningResult(
        matrix,
        report.selectExpr(
            *VARIANT_KEY, *totals.columns[1:], "dropped IS NULL AS retained"
        ),
    )


def _candidate_block_pairs(variants: DataFrame, distance: int) -> DataFrame:
    """Pair each `block` with itself and every later block (`other`) with a variant in the same or next position bin."""
    block_bins = variants.selectExpr(
        "contig", f"pos div {distance + 1} AS stretch", "block"
    ).distinct()
    expanded_bins = block_bins.withColumn(
        "stretch", F.expr("explode(array(stretch, stretch - 1))")
    )
    last_blocks = expanded_bins.groupBy("contig", "stretch").agg(
        F.max("block").alias("last")
    )
    block_ranges = (
        block_bins.join(last_blocks, ["contig", "stretch"])
        .groupBy("block")
        .agg(F.max("last").alias("last"))
    )
    return block_ranges.selectExpr("block", "explode(sequence(block, last)) AS other")


def _windowed_r2(
    left: pa.RecordBatch, right: pa.RecordBatch, n_samples: int, distance: int
) -> np.ndarray:
    """Return the squared correlations between two blocks, with -1 for self-pairs and pairs outside the window."""

    def normalise_rows(block: pa.RecordBatch) -> np.ndarray:
        centred = centre_dosages(*unpack(block, n_samples))
        return centred / np.linalg.norm(centred, axis=1, keepdims=True).clip(1e-9)

    def apply_pairwise(column: str, ufunc: np.ufunc) -> np.ndarray:
        return ufunc.outer(
            *(block[column].to_numpy(zero_copy_only=False) for block in (left, right))
        )

    in_window = apply_pairwise("contig", np.equal) & (
        np.abs(apply_pairwise("pos", np.subtract)) <= distance
    )
    return np.where(
        in_window & apply_pairwise("place", np.not_equal),
        (normalise_rows(left) @ normalise_rows(right).T) ** 2,
        -1,
    )


def _summarise_neighbours(
    left: pa.RecordBatch, right: pa.RecordBatch, r2: np.ndarray, max_r2: float
) -> pa.RecordBatch:
    row_indices, column_indices = np.nonzero(r2 > max_r2)
    offsets = np.searchsorted(row_indices, np.arange(len(left) + 1)).astype(np.int32)
    return pa.record_batch(
        {
            "place": left["place"],
            "n_near": (r2 >= 0).sum(axis=1),
            "max_r2": pa.array(r2.max(axis=1).clip(0, 1), mask=r2.max(axis=1) < 0),
            "linked": pa.ListArray.from_arrays(
                offsets, right["place"].take(column_indices)
            ),
        }
    )


def _outside_independent_set(edges: DataFrame) -> DataFrame:
    """Return the `place` of each variant outside a maximal independent set. `edges` must include both directions.

    Each iteration selects the variants whose hash is lower than that of every undecided neighbour and drops those
    neighbours (Luby, 1986). On average, this removes half of the edges.
    """
    dropped = edges.select("place").limit(0)
    while not edges.isEmpty():
        is_local_minimum = F.expr(
            "every((xxhash64(place), place) < (xxhash64(other), other)) AS stays"
        )
        selected = edges.groupBy("place").agg(is_local_minimum).filter("stays")
        to_drop = materialize(
            edges.join(selected, "place").selectExpr("other AS place").distinct()
        )
        edges = materialize(
            edges.join(to_drop, "place", "left_anti").join(
                to_drop.toDF("other"), "other", "left_anti"
            )
        )
        dropped = dropped.union(to_drop)
    return dropped
