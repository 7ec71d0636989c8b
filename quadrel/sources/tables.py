"""Schemas and readers for the tables in a data folder. Each is a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_VARIANT_KEY_SCHEMA = "contig string, pos bigint, ref_allele string, alt_alleles string"
_LINES_SCHEMA = "file_id bigint, line_no bigint, raw_line string"

BATCH_BYTES_PER_CORE = 256 << 20

SCHEMAS = {
    "cohort": "sample_id string",
    "variants": (
        f"{_VARIANT_KEY_SCHEMA}, rsid string, qual double, filters array<string>, info struct<af: array<double>, mq: double>"
    ),
    "genotypes": f"{_VARIANT_KEY_SCHEMA}, sample_id string, gt array<int>, ad array<int>, dp int, gq int",
    "phenotypes": (
        "sample_id string, super_population string, is_female boolean, purple_hair boolean, caffeine_consumption int"
    ),
    "vcf_lines": _LINES_SCHEMA,
    "posts": "line_id bigint, received_at timestamp, raw_line string",
    "roster": "name_alias string, name_canonical string",
    "person_names": "person string",
    "post_labels": "label_id bigint, post_text string, labelled_person string",
    "flights": "file_id bigint, flight_date int, delay int, distance int, origin string, destination string",
    "flight_lines": _LINES_SCHEMA,
    "task_runs": "run_id bigint, started_at timestamp, my_int int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_reader(spark: SparkSession, bounded: bool = True) -> DataStreamReader:
    """Return a stream reader that ingests every new file. By default Spark skips files a week older than the newest.

    As a result, the stream tracks every file it has seen. To limit memory use, set `spark.quadrel.maxFileAge` to a
    duration longer than the maximum file arrival delay.

    A `bounded` stream processes a backlog in size-limited micro-batches, so a failure reprocesses only one of them. A
    stream with a watermark must read all available files in one batch, because they may be out of event-time order.
    """
    reader = spark.readStream.option(
        "maxFileAge", spark.conf.get("spark.quadrel.maxFileAge", "36500d")
    )
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes) if bounded else reader


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bounded: bool = True
) -> DataFrame:
    """Read a table as a stream. The name is wrapped in a glob because the file source rejects a plain file path."""
    return (
        stream_reader(spark, bounded)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )
