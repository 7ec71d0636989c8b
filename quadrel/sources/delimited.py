"""Readers for delimited files with a header row: the phenotype registry and the player roster."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# TSV with a header row, `NA` as the null marker, and embedded quotes escaped by doubling.
TSV_OPTIONS = {"sep": "\t", "header": True, "nullValue": "NA", "escape": '"'}


def read_tsv(
    spark: SparkSession,
    path: str,
    string_columns: Collection[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Read TSV files with schema inference. Empty fields and `NA` become null; other strings are unchanged.

    `string_columns` stay strings even if they look numeric, which preserves IDs such as `007`. `multiline` allows
    line breaks inside quoted values, but limits parallelism to one task per file.
    """

    def read(**options) -> DataFrame:
        return spark.read.csv(path, **TSV_OPTIONS, multiLine=multiline, **options)

    inferred_schema = read(inferSchema=True).schema
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in string_columns else f
            for f in inferred_schema
        ]
    )
    all_string_columns = [
        field.name for field in schema if field.dataType == StringType()
    ]
    # Validate each file's header to reject files with a different column order.
    df = read(schema=schema, enforceSchema=False)
    return df.withColumns(
        {name: F.expr(f"nullif(`{name}`, '')") for name in all_string_columns}
    )


def read_tsv_text(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Like `read_tsv`, but read every column as a string."""
    df = spark.read.csv(path, **TSV_OPTIONS, multiLine=multiline, enforceSchema=False)
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return renamed_df.replace("", None).toDF(*df.columns)


def read_phenotypes(
    spark: SparkSession, path: str, key: str = "sample_id", multiline: bool = False
) -> DataFrame:
    """Read a phenotype registry and rename its sample ID column, `key`, to `sample_id`."""
    return read_tsv(
        spark, path, (key, "super_population"), multiline
    ).withColumnRenamed(key, "sample_id")


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read `name_alias` and `name_canonical` as untrimmed strings from a UTF-8 CSV with a header row."""
    # Use a null marker that never occurs, so unquoted empty fields are null and quoted ones stay empty strings.
    df = spark.read.csv(
        path, header=True, encoding="UTF-8", escape='"', multiLine=True, nullValue="\0"
    )
    return df.select("name_alias", "name_canonical")
