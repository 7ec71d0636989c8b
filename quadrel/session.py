"""SparkSession setup for the CLI and tests, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many small steps generate identical code. These settings let the codegen cache avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    # A genotype takes about three bytes in Parquet, so the default 4 MB minimum split size leaves cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    # On a local disk, single-threaded file listing is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # The default manager spawns a `readlink` process for every rename on a local disk.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # By default Spark zeroes a page of up to 64 MB for every hash table and sorter, regardless of row count.
    "spark.buffer.pageSize": "2m",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session in local mode if `cores` is given, otherwise on the master set by `spark-submit`."""
    conf = dict(SETTINGS)
    if cores is not None:
        conf |= LOCAL_SETTINGS | {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
        }
    return (
        SparkSession.builder.appName("quadrel")
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for actions run inside the context, and restore them on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
