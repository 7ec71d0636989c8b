"""Process genotypes as dense NumPy blocks within tasks, for operators that need matrix products.

Entries are bit-packed once into one row per variant, at two bits per sample. Packing uses partial aggregation, so
only one 64-bit word is shuffled per 32 entries, and later passes read only the packed rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.calls import dosage
from quadrel.functions.genome import VARIANT_KEY
from quadrel.operators.matrix import GenotypeMatrix
from quadrel.operators.ranking import rank
from quadrel.scaling import materialize

VARIANT_KEY_SCHEMA = "contig string, pos bigint, ref_allele string, alt_alleles string"

SAMPLES_PER_WORD = 32

_BLOCK_CELLS = 1 << 23
_CHUNK_CELLS = 1 << 16
_TASKS_PER_CORE = 2
_CODES_OF_BYTE = (
    np.arange(256, dtype=np.uint8)[:, None] >> np.arange(0, 8, 2, dtype=np.uint8)
) & 3


@dataclass(frozen=True)
class PackedDosages:
    """Bit-packed dosages, with one row per variant that has calls.

    `rows` holds the variant key, `dosage_freq` (half the mean dosage), `word_nos` and `words`. A call is encoded as
    its dosage plus 1, or 0 if missing. Codes are ordered by `sample_no`, the zero-based rank that `numbers` assigns to
    each `sample_id`. Sample ids are never collected from Spark; only numeric per-sample vectors are.
    """

    rows: DataFrame
    numbers: DataFrame
    n_samples: int

    @cached_property
    def polymorphic(self) -> DataFrame:
        """The rows with `dosage_freq` strictly between 0 and 1, which can be standardised."""
        return self.rows.filter("dosage_freq > 0 AND dosage_freq < 1")

    @cached_property
    def n_polymorphic(self) -> int:
        return self.polymorphic.count()

    def samples(self, **matrices: np.ndarray) -> DataFrame:
        """Return each `sample_id` with its zero-based `sample_no` and its row of each matrix as an array column."""
        arrays = {name: list_array(values) for name, values in matrices.items()}
        vectors = self.rows.sparkSession.createDataFrame(
            pa.table({"sample_no": np.arange(self.n_samples), **arrays})
        )
        return vectors.join(self.numbers, "sample_no").select(
            "sample_id", "sample_no", *matrices
        )

    def sample_values(
        self, samples: DataFrame, expressions: Sequence[str]
    ) -> np.ndarray:
        """Evaluate SQL expressions and collect the results as a matrix ordered by `sample_no`.

        `samples` must have one row per packed sample. Nulls become NaN.
        """
        columns = (
            f"double({expression}) AS var_{i}"
            for i, expression in enumerate(expressions)
        )
        indexed = samples.selectExpr("sample_id", *columns).join(
            self.numbers, "sample_id"
        )
        return collect_numeric_matrix(indexed.drop("sample_id"), order="sample_no")


def collect_numeric_matrix(df: DataFrame, order: str) -> np.ndarray:
    """Collect a numeric DataFrame as a matrix via Arrow, sorting by the `order` column and then dropping it."""
    table = df.toArrow().sort_by(order).drop_columns(order)
    return np.column_stack(
        [column.to_numpy().astype(float) for column in table.columns]
    )


def pack_dosages(matrix: GenotypeMatrix) -> PackedDosages:
    ranking = rank(matrix.samples.select("sample_id"), ["sample_id"])
    sample_index = ranking.rows.selectExpr("sample_id", "place - 1 AS sample_no")
    slots = sample_index.selectExpr(
        "sample_id",
        f"int(sample_no div {SAMPLES_PER_WORD}) AS word_no",
        f"int(sample_no % {SAMPLES_PER_WORD} * 2) AS shift",
    )
    x = dosage()
    code = F.call_function("shiftleft", (x + 1).cast("bigint"), F.col("shift"))
    rows = (
        matrix.summarise_groups(
            {"word": F.bit_or(code), "n_x": F.count("gt"), "x": F.sum(x)},
            slots,
            ["word_no"],
        )
        .filter("word IS NOT NULL")
        .groupBy(VARIANT_KEY)
        .agg(
            F.expr("sum(x) / sum(n_x) / 2 AS dosage_freq"),
            F.expr("collect_list(struct(word_no, word)) AS packed"),
        )
        .selectExpr(
            *VARIANT_KEY,
            "dosage_freq",
            "packed.word_no AS word_nos",
            "packed.word AS words",
        )
    )
    return PackedDosages(
        materialize(rows), matrix.sample_side(sample_index), ranking.count
    )


def rows_per_block(cells_per_row: int) -> int:
    """Return the number of rows that fit in a fixed-size dense block, with a minimum of 1."""
    return max(1, _BLOCK_CELLS // max(1, cells_per_row))


def row_blocks(
    batches: Iterable[pa.RecordBatch], cells_per_row: int
) -> Iterator[pa.RecordBatch]:
    n_rows = rows_per_block(cells_per_row)
    for batch in batches:
        for start in range(0, len(batch), n_rows):
            yield batch.slice(start, n_rows)


def dense_words(block: pa.RecordBatch, n_samples: int) -> np.ndarray:
    """Convert packed rows to a dense matrix of 64-bit words, zero-filling words that have no calls."""
    words = np.zeros((len(block), -(-n_samples // SAMPLES_PER_WORD)), dtype="<i8")
    word_nos = block["word_nos"]
    words[word_nos.value_parent_indices().to_numpy(), word_nos.flatten().to_numpy()] = (
        block["words"].flatten()
    )
    return words


def decode(words: np.ndarray, n_samples: int) -> np.ndarray:
    """Decode packed words into a variants-by-samples matrix of genotype codes."""
    return _CODES_OF_BYTE[words.view(np.uint8)].reshape(len(words), -1)[:, :n_samples]


def centre_dosages(codes: np.ndarray, dosage_freq: np.ndarray) -> np.ndarray:
    """Subtract each variant's mean from its dosages, setting missing calls to 0."""
    return (codes - (1 + 2 * dosage_freq[:, None])) * (codes > 0)


def standardise_dosages(codes: np.ndarray, dosage_freq: np.ndarray) -> np.ndarray:
    """Divide centred dosages by the standard deviation expected under Hardy-Weinberg equilibrium (Patterson 2006)."""
    return (
        centre_dosages(codes, dosage_freq)
        / np.sqrt(2 * dosage_freq * (1 - dosage_freq))[:, None]
    )


def unpack(block: pa.RecordBatch, n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the genotype codes and dosage frequencies of a block of packed rows."""
    return (
        decode(dense_words(block, n_samples), n_samples),
        block["dosage_freq"].to_numpy(),
    )


def list_array(values: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = values.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, values.ravel()
    )


def sum_over_blocks(
    rows: DataFrame,
    block_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `block_fn` to each block of packed rows and sum the resulting samples-by-columns matrices.

    Each task computes a partial sum. Unless their combined size is small, the partial sums are chunked and reduced on
    the executors, so the driver collects only the final matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for block in row_blocks(batches, cells_per_row=shape[0]):
            total += block_fn(block)
        for start in range(0, total.size, _CHUNK_CELLS):
            yield _serialize_chunk(start, total.ravel()[start : start + _CHUNK_CELLS])

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for start, values in _deserialize_chunks(batches):
            totals[start] += values
        yield from (_serialize_chunk(start, values) for start, values in totals.items())

    result = np.zeros(shape)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    schema = "start bigint, cells binary"
    summed = rows.coalesce(_TASKS_PER_CORE * cores).mapInArrow(sum_partition, schema)
    if _TASKS_PER_CORE * cores * result.size > _BLOCK_CELLS:
        n_reducers = min(cores, result.size // _CHUNK_CELLS + 1)
        summed = summed.repartition(n_reducers, "start").mapInArrow(
            reduce_chunks, schema
        )
    for start, values in _deserialize_chunks(summed.toArrow().to_batches()):
        result.ravel()[start : start + len(values)] += values
    return result


def _serialize_chunk(start: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "cells": [values.tobytes()]})


def _deserialize_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, cells in zip(batch["start"], batch["cells"]):
            yield start.as_py(), np.frombuffer(cells.as_buffer())
