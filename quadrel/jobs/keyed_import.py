"""Import an arbitrary TSV table with a single-column or composite key."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrel.functions.text import TYPES_BY_WIDTH, type_width
from quadrel.operators.keyed import deduplicate_by_key
from quadrel.scaling import run_concurrently, save_all
from quadrel.sources.delimited import read_tsv_text
from quadrel.storage import VersionedFolder


class KeyedImport(NamedTuple):
    """Import result. `description` has one row per column, with its key position, inferred type and output counts."""

    rows: DataFrame
    rejected: DataFrame
    description: DataFrame


def import_keyed_table(
    spark: SparkSession,
    tsv_path: str,
    key: Sequence[str],
    output: str,
    multiline: bool = False,
) -> KeyedImport:
    """Import TSV files with headers into the typed, deduplicated `rows` table. Invalid rows go to `rejected`.

    `NA` and empty fields are read as null. Rows with a null key column, or conflicting rows that share a key, are
    rejected as strings with a `reason`. Values are compared as raw strings, so a key column stays a string if casting
    would change any value's representation.
    """
    raw_df = read_tsv_text(spark, tsv_path, multiline)
    names = raw_df.columns
    if not key or not set(key) <= set(names):
        raise ValueError(f"The key {list(key)} must be among the columns {names}.")
    # Use positional column names to support arbitrary headers.
    raw_df = raw_df.toDF(*(f"column_{index}" for index in range(len(names))))
    key_columns = [raw_df.columns[names.index(name)] for name in key]
    profiles, (valid_df, rejected_df) = run_concurrently(
        spark,
        raw_df.select(*map(_profile_column, raw_df.columns)).first,
        lambda: deduplicate_by_key(raw_df, *key_columns),
    )
    typed_columns = (
        F.col(column)
        .cast(
            "string" if column in key_columns and not profile.is_plain else profile.type
        )
        .alias(name)
        for column, name, profile in zip(raw_df.columns, names, profiles)
    )
    record = F.struct(
        *(F.col(column).alias(name) for column, name in zip(raw_df.columns, names))
    )
    with VersionedFolder(spark, output).publish() as folder:
        tables = save_all(
            folder,
            rows=valid_df.select(*typed_columns),
            rejected=rejected_df.select(record.alias("row"), "reason"),
        )

    n_rows, *n_values = (
        tables["rows"]
        .toDF(*raw_df.columns)
        .select(*map(F.count, ["*", *raw_df.columns]))
        .first()
    )
    description = {
        "column_name": names,
        "key_place": pa.array(
            [key.index(name) + 1 if name in key else None for name in names], pa.int32()
        ),
        "inferred_type": [profile.type for profile in profiles],
        "n_rows": [n_rows] * len(names),
        "n_values": n_values,
        "n_rejected": [tables["rejected"].count()] * len(names),
    }
    return KeyedImport(
        **tables, description=spark.createDataFrame(pa.table(description))
    )


def _profile_column(column: str) -> Column:
    """Build an aggregate that infers the column's narrowest `type`.

    `is_plain` is true if every non-null value is a boolean or an integer in canonical form.
    """
    text = F.col(column)
    is_boolean = text.isin("true", "false")
    narrowest_type = F.elt(
        F.coalesce(F.max(type_width(text)), F.lit(len(TYPES_BY_WIDTH))),
        *map(F.lit, TYPES_BY_WIDTH),
    )
    return F.struct(
        F.when(F.every(is_boolean), "boolean").otherwise(narrowest_type).alias("type"),
        F.every(
            is_boolean | text.try_cast("bigint").cast("string").eqNullSafe(text)
        ).alias("is_plain"),
    )
