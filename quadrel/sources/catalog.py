"""Register Parquet folders in the Spark catalog. The tables are external, so dropping one never deletes its files."""

import atexit
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, suppress

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from quadrel.session import temporary_settings
from quadrel.storage import (
    escape_glob,
    make_folder,
    create_scratch_folder,
    generate_unique_name,
)


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _validate_identifier(name: str) -> str:
    if not all(part.isidentifier() for part in name.split(".")):
        raise ValueError(f"{name!r} is not a plain catalog name.")
    return name


def ensure_namespace(spark: SparkSession, namespace: str, parent_folder: str) -> None:
    """Create a namespace if it does not exist, with its own folder under `parent_folder`."""
    location = (
        f"{make_folder(spark, parent_folder)}/{_validate_identifier(namespace)}.db"
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(location)}"
    )


def create_scratch_namespace(spark: SparkSession) -> tuple[str, str]:
    """Create a namespace and a scratch folder for its tables. Both are cleaned up when the application exits."""
    namespace = f"scratch_{generate_unique_name()}"
    folder = create_scratch_folder(spark, "tables")
    ensure_namespace(spark, namespace, folder)

    @atexit.register
    def drop_namespace() -> None:
        # The catalog is unreachable if the session has already been stopped.
        with suppress(Py4JError, PySparkException, OSError):
            spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")

    return namespace, folder


def replace_table(
    spark: SparkSession,
    name: str,
    schema: str,
    folder: str,
    partitioned_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace table `name` over the Parquet files in `folder`. Only external tables can be replaced."""
    if spark.catalog.tableExists(_validate_identifier(name)):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table, so replacing it would destroy it."
            )
        spark.sql(f"DROP TABLE {name}")
    # Pass a fully qualified URI because the catalog resolves relative paths against the warehouse directory.
    clauses = [
        f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {quote_sql_string(make_folder(spark, folder))}"
    ]
    if partitioned_by:
        clauses.append(f"PARTITIONED BY ({', '.join(partitioned_by)})")
    if properties:
        pairs = (
            f"{quote_sql_string(key)} = {quote_sql_string(value)}"
            for key, value in properties.items()
        )
        clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
    spark.sql(" ".join(clauses))


def write_bucketed(
    df: DataFrame, folder: str, bucket_columns: Sequence[str], n_buckets: int
) -> None:
    """Write a new Parquet folder with one sorted file per bucket. Spark requires a table, which is dropped afterwards."""
    spark = df.sparkSession
    table_name = f"bucketed_{generate_unique_name()}"
    writer = (
        df.repartition(n_buckets, *bucket_columns)
        .write.bucketBy(n_buckets, *bucket_columns)
        .sortBy(*bucket_columns)
    )
    try:
        writer.saveAsTable(table_name, "parquet", path=make_folder(spark, folder))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_bucketed(
    spark: SparkSession,
    folder: str,
    bucket_columns: Sequence[str],
    n_buckets: int,
    schema: str | None = None,
) -> DataFrame:
    """Read the output of `write_bucketed` so that joins and aggregations on `bucket_columns` avoid a shuffle."""
    table_name = f"bucketed_{generate_unique_name()}"
    columns_sql = ", ".join(bucket_columns)
    spark.sql(f"""
        CREATE TABLE {table_name} ({schema or spark.read.parquet(escape_glob(folder)).schema.toDDL()}) USING parquet
        CLUSTERED BY ({columns_sql}) SORTED BY ({columns_sql}) INTO {n_buckets} BUCKETS
        LOCATION {quote_sql_string(make_folder(spark, folder))}""")
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def force_bucketed_scan(spark: SparkSession) -> AbstractContextManager[None]:
    """Scan bucketed tables with one task per bucket. By default Spark does this only for joins and aggregations."""
    return temporary_settings(
        spark, {"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}
    )
