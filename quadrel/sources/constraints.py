"""Enforce column types and `NOT NULL` on write. Parquet tables accept the constraint but never check it."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast `df` to a DDL schema. A null in a `NOT NULL` column fails the job when the result is evaluated."""
    columns = []
    for field in StructType.fromDDL(schema):
        expr = f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('Required column {field.name} is null.'))"
        columns.append(f"{expr} AS `{field.name}`")
    return df.selectExpr(*columns)
