"""Parquet sinks for one-off or long-running streaming queries, with per-query settings and data quality rules."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quadrel.sources.catalog import replace_table
from quadrel.sources.tables import stream_reader
from quadrel.storage import generate_unique_name

# Use RocksDB for state that grows with the input, to keep it on executor disk instead of the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_CORES_PER_SMALL_STATE_PARTITION = 4


def get_small_state_settings(spark: SparkSession) -> Mapping[str, str]:
    """Return settings for a query with only a few state rows per open window.

    The shuffle partition count is kept low because each partition commits its own state files in every batch.
    """
    n_partitions = max(
        1, spark.sparkContext.defaultParallelism // _CORES_PER_SMALL_STATE_PARTITION
    )
    return {"spark.sql.shuffle.partitions": str(n_partitions)}


def with_settings(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the stream in an isolated session, so that `settings` do not affect other jobs."""
    spark = stream.sparkSession
    view_name = f"stream_{generate_unique_name()}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        # A session builder can leave application-level settings in the session, which cannot be set at runtime.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def catch_up(writer: DataStreamWriter) -> None:
    """Process all input available since the writer's last checkpoint, then stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table with an optional data quality `rule`. Failing rows go to a partition that is excluded on read.

    Passing and failing rows are committed together, so a restart cannot lose or double-count failures.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rule: str | None = None

    def read(self) -> DataFrame:
        return self._passed(self._all_rows())

    def stream(self, bounded: bool = True) -> DataFrame:
        return self._passed(
            stream_reader(self.spark, bounded).schema(self.schema).parquet(self.path)
        )

    def rule_counts(
        self, *group_cols: Column | str, where: Column | str = "true"
    ) -> DataFrame:
        """Return the `rule` name, `n_passed` and `n_dropped`, overall or per group (e.g. by batch timestamp)."""
        groups = self._all_rows().filter(where).groupBy(*group_cols)
        passed = F.col(self.rule)
        return groups.agg(
            F.lit(self.rule).alias("rule"),
            F.count_if(passed).alias("n_passed"),
            F.count_if(~passed).alias("n_dropped"),
        )

    def register(self, name: str) -> None:
        """Register the table in the catalog. With a rule, `name` is a view of the passing rows in `<name>_checked`."""
        replace_table(
            self.spark,
            f"{name}_checked" if self.rule else name,
            self.schema.toDDL(),
            self.path,
        )
        if self.rule:
            view_sql = f"SELECT * EXCEPT ({self.rule}) FROM {name}_checked WHERE boolean({self.rule})"
            self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {view_sql}")

    def _all_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def _passed(self, df: DataFrame) -> DataFrame:
        return df.filter(self.rule).drop(self.rule) if self.rule else df


def create_table_writer(
    stream: DataFrame, folder: str, rule: tuple[str, str] | None = None
) -> tuple[StoredTable, DataStreamWriter]:
    """Return a table and its exactly-once append writer. The data and checkpoint are both stored under `folder`.

    `rule` is a (name, SQL condition) pair. Rows where the condition is false or null are counted but excluded on read.
    """
    rule_name, condition = rule or (None, None)
    output_df = (
        stream.withColumn(rule_name, F.expr(f"({condition}) IS TRUE"))
        if rule
        else stream
    )
    table = StoredTable(
        stream.sparkSession, f"{folder}/rows", output_df.schema, rule_name
    )
    writer = output_df.writeStream.format("parquet").options(
        path=table.path, checkpointLocation=f"{folder}/checkpoint"
    )
    return table, writer.partitionBy(rule_name) if rule else writer


def append_new_rows(
    stream: DataFrame, folder: str, rule: tuple[str, str] | None = None
) -> StoredTable:
    """Append the stream's unprocessed rows to the table from `create_table_writer` and return the table."""
    table, writer = create_table_writer(stream, folder, rule)
    catch_up(writer)
    return table
