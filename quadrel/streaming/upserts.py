"""Keyed Parquet tables that support streaming upserts using merge-on-read.

Rewriting a table for every micro-batch would cost time proportional to its size. Instead, each batch publishes only
its changed rows, readers merge them by key, and periodic compaction saves the merged rows as a new base snapshot.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrel.storage import VersionedFolder
from quadrel.streaming.runs import catch_up

MergeFunction = Callable[[DataFrame], DataFrame]

COMPACTION_INTERVAL = 32


def merge_by_max_version(key_cols: Sequence[str], version_col: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest `version_col` per key, in any arrival order."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(
            version_col,
            *(name for name in df.columns if name not in [*key_cols, version_col]),
        )
        latest_df = df.groupBy(*key_cols).agg(F.max(values).alias("latest"))
        return latest_df.select(*key_cols, "latest.*").select(df.columns)

    return merge


def merge_by_sum(
    key_cols: Sequence[str], *sum_cols: str, also: Sequence[Column] = ()
) -> MergeFunction:
    """Return a merge function that sums `sum_cols` per key and computes any additional aggregates in `also`."""
    return lambda df: df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols), *also
    )


@dataclass(frozen=True)
class BatchFolders:
    """Storage layout with one folder per micro-batch, plus base snapshots that compact all batches up to their ID.

    Folders are versioned by batch ID, so replaying a batch after a failure is idempotent.
    """

    spark: SparkSession
    root: str
    compact_every: int = COMPACTION_INTERVAL

    @property
    def _changes(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/changes")

    @property
    def _bases(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/bases")

    def live(self) -> list[str]:
        """Return the paths of the latest base snapshot and all subsequent batches, oldest first."""
        base = sorted(self._bases.versions().items())[-1:]
        deltas = [
            (batch, path)
            for batch, path in self._changes.versions().items()
            if not base or batch > base[0][0]
        ]
        return [path for _, path in base + sorted(deltas)]

    def superseded(self) -> list[str]:
        """Return the batch and snapshot paths superseded by a newer snapshot. A retention policy may delete them."""
        committed_paths = {
            *self._changes.versions().values(),
            *self._bases.versions().values(),
        }
        return sorted(committed_paths - set(self.live()))

    def add(
        self,
        batch_id: int,
        write_changes: Callable[[str], object],
        write_base: Callable[[str], object],
    ) -> None:
        with self._changes.publish(batch_id) as folder:
            write_changes(folder)
        if len(self.live()) > self.compact_every:
            with self._bases.publish(batch_id) as folder:
                write_base(folder)


@dataclass(frozen=True)
class UpsertTable:
    folders: BatchFolders
    schema: StructType | str
    merge: MergeFunction

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        self.folders.add(
            batch_id,
            changes_df.write.parquet,
            lambda folder: self.read().write.parquet(folder),
        )

    def read(self) -> DataFrame:
        """Return the current state of the table, with one row per key."""
        live_paths = self.folders.live()
        df = self.folders.spark.read.schema(self.schema).parquet(*live_paths)
        return self.merge(df) if len(live_paths) > 1 else df


def upsert_new_rows(
    stream: DataFrame,
    table_dir: str,
    merge: MergeFunction,
    prepare: Callable[[DataFrame], DataFrame],
    compact_every: int = COMPACTION_INTERVAL,
) -> UpsertTable:
    """Upsert the stream's unprocessed rows into the keyed table in `table_dir`, which also holds the checkpoint.

    `prepare` transforms a micro-batch into its changes, with at most one row per key. The query is stateless.
    """
    table = UpsertTable(
        BatchFolders(stream.sparkSession, table_dir, compact_every),
        prepare(stream).schema,
        merge,
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.upsert(prepare(batch_df), batch_id)
    )
    catch_up(writer.option("checkpointLocation", f"{table_dir}/checkpoint"))
    return table
