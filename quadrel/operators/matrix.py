"""A variant-by-sample genotype matrix, stored as three DataFrames in long format."""

import copy
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame

from quadrel.functions.genome import VARIANT_KEY
from quadrel.scaling import (
    DataFrameSize,
    broadcast_measured,
    broadcast_subset_if_small,
    materialize,
    measure_size,
    run_concurrently,
)

Aggregates = Mapping[str, Column]


def alias_columns(columns: Aggregates) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


class GenotypeMatrix:
    """Genotype data with `variants` keyed by variant key, `samples` by `sample_id`, and `entries` by both.

    A *missing* call is an entry whose `gt` is null; a *filtered* call has no entry. Filtering an axis also removes
    its entries, while filtering entries leaves both axes unchanged.

    Entries outnumber both axes by orders of magnitude, so the methods here avoid shuffling them: sample fields are
    broadcast when small enough, and variant fields are joined after aggregation. A published matrix is bucketed by
    variant, so its entries need no shuffle even when the variants are too large to broadcast.
    """

    def __init__(
        self,
        variants: DataFrame,
        samples: DataFrame,
        entries: DataFrame,
        *,
        sample_size: DataFrameSize | None = None,
        has_other_samples: bool = False,
    ):
        """Create a matrix from its variants, samples and entries.

        Pass `sample_size`, if known, to avoid a scan. Set `has_other_samples` to ignore entries whose sample is not
        in `samples`.
        """
        self.spark = entries.sparkSession
        self.variants = variants
        self.samples = samples
        self._entries = entries
        self._sample_size = sample_size
        self._has_other_samples = has_other_samples
        self._samples_are_saved = False

    @cached_property
    def entries(self) -> DataFrame:
        if not self._has_other_samples:
            return self._entries
        return self.entries_with(self.samples.select("sample_id")).select(
            self._entries.columns
        )

    @cached_property
    def n_variants(self) -> int:
        return self.variants.count()

    @property
    def sample_size(self) -> DataFrameSize:
        if self._sample_size is None:
            (self._sample_size,) = measure_size(self.samples)
        return self._sample_size

    @property
    def n_samples(self) -> int:
        return self.sample_size.n_rows

    def sample_side(self, per_sample_df: DataFrame) -> DataFrame:
        """Mark a DataFrame with at most one row per sample for a broadcast join, if it is small enough."""
        return broadcast_subset_if_small(per_sample_df, self.sample_size)

    def with_samples(self, samples: DataFrame) -> Self:
        """Return a copy with a new `samples` DataFrame, which must contain the same samples."""
        updated = copy.copy(self)
        updated.samples, updated._samples_are_saved, updated._sample_size = (
            samples,
            False,
            None,
        )
        return updated

    def annotate_samples(self, annotations: DataFrame) -> Self:
        """Left join annotations with at most one row per `sample_id` to the samples. Unmatched samples get nulls."""
        return self.with_samples(self.samples.join(annotations, "sample_id", "left"))

    def with_saved_samples(self) -> Self:
        """Return the matrix with its samples materialized and their size cached, for operators that reread them."""
        if self._samples_are_saved:
            return self
        samples, size = run_concurrently(
            self.spark, lambda: materialize(self.samples), lambda: self.sample_size
        )
        materialized = self.with_samples(samples)
        materialized._samples_are_saved, materialized._sample_size = True, size
        return materialized

    def keep_samples(
        self, samples: DataFrame, size: DataFrameSize | None = None
    ) -> "GenotypeMatrix":
        """Return the matrix filtered to a subset of its samples."""
        return GenotypeMatrix(
            self.variants,
            samples,
            self._entries,
            sample_size=size,
            has_other_samples=True,
        )

    def keep_entries(self, condition: Column) -> "GenotypeMatrix":
        """Return the matrix with only the entries that satisfy `condition`."""
        return self._with_same_samples(self.variants, self._entries.filter(condition))

    def keep_variants(self, variants: DataFrame) -> "GenotypeMatrix":
        """Return the matrix filtered to a subset of its variants."""
        keys = broadcast_measured(variants.select(VARIANT_KEY))
        return self._with_same_samples(
            variants, self._entries.join(keys, VARIANT_KEY, "left_semi")
        )

    def _with_same_samples(
        self, variants: DataFrame, entries: DataFrame
    ) -> "GenotypeMatrix":
        return GenotypeMatrix(
            variants,
            self.samples,
            entries,
            sample_size=self._sample_size,
            has_other_samples=self._has_other_samples,
        )

    def entries_with(self, sample_fields: DataFrame | None) -> DataFrame:
        """Join the entries to `sample_fields`, if given, which must have exactly one row per sample in the matrix."""
        if sample_fields is None:
            return self.entries
        return self._entries.join(self.sample_side(sample_fields), "sample_id")

    def flatten(
        self,
        variant_fields: Sequence[Column | str],
        sample_fields: Sequence[Column | str],
    ) -> DataFrame:
        """Return one row per entry, joined with the selected variant and sample fields."""
        variants = broadcast_measured(
            self.variants.select(*VARIANT_KEY, *variant_fields)
        )
        samples = self.sample_side(self.samples.select("sample_id", *sample_fields))
        return self._entries.join(variants, VARIANT_KEY, "left").join(
            samples, "sample_id"
        )

    def summarise_samples(self, aggregates: Aggregates) -> DataFrame:
        """Aggregate the entries by sample. Samples without entries get null aggregates."""
        summary = self._entries.groupBy("sample_id").agg(*alias_columns(aggregates))
        return self.samples.drop(*aggregates).join(summary, "sample_id", "left")

    def summarise_variants(
        self, aggregates: Aggregates, sample_fields: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate `entries_with(sample_fields)` by variant. Variants without entries get null aggregates."""
        summary = (
            self.entries_with(sample_fields)
            .groupBy(VARIANT_KEY)
            .agg(*alias_columns(aggregates))
        )
        return self.variants.drop(*aggregates).join(summary, VARIANT_KEY, "left")

    def summarise_groups(
        self, aggregates: Aggregates, sample_fields: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Aggregate the entries by variant and the `by` columns of `sample_fields`. Empty groups are omitted."""
        return (
            self.entries_with(sample_fields)
            .groupBy(*VARIANT_KEY, *by)
            .agg(*alias_columns(aggregates))
        )
