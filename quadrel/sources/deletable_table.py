"""Catalog tables on plain Parquet that support validated appends and row-level deletes.

The `delete.mode` property selects the delete strategy:

- `rewrite` (copy-on-write) rewrites each affected file without the matching rows.
- `mark` (merge-on-read) records matching row positions as delete marks in `<name>_marks`, and readers skip those rows.

Every operation writes new files, then commits by pointing `<name>_files` at a new manifest of active files. That single
statement makes the change visible atomically, so an interrupted operation is safe to retry. File sets are DataFrames
throughout, and dynamic partition pruning limits joins with them to scanning only the listed files.

After the commit, superseded data and mark files are removed if this process wrote them. Those from earlier runs are only
reported, by `superseded`. A `file_id` written by several tasks is stored as several part files, which are replaced
together. SQL readers use the `<name>_live` view. Concurrent writers are not supported.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quadrel.scaling import broadcast_if_small, fits_broadcast, materialize
from quadrel.sources.catalog import ensure_namespace, replace_table, quote_sql_string
from quadrel.sources.constraints import enforce_schema
from quadrel.storage import (
    VersionedFolder,
    resolve_hadoop_path,
    escape_glob,
    make_folder,
    generate_unique_name,
)

REWRITE, MARK = "rewrite", "mark"
DELETE_MODES = (REWRITE, MARK)
DATA, MARKS = "data", "marks"

_PARTITION_COLUMNS = ["write_id", "file_id"]
_PARTITION_SCHEMA = "write_id string, file_id bigint"
_FILE_KEY = ["file_kind", *_PARTITION_COLUMNS, "file_name"]
_FILE_SCHEMA = f"file_kind string, {_PARTITION_SCHEMA}, file_name string"
_FILE_PATH_PATTERN = (
    rf"/({DATA}|{MARKS})/write_id=(\w+)/file_id=(-?\d+)/(part-[\w.-]+\.parquet)$"
)
_ROW_ID_COLUMNS = ["row_position", "data_file", "file_id"]
_BYTES_PER_KEY = 128

# Maps each table folder to the `write_id` partitions created by this process.
_own_writes: dict[str, set[str]] = defaultdict(set)


class DeletableTable:
    def __init__(self, spark: SparkSession, name: str):
        """Open an existing table."""
        self.spark = spark
        self.name = name
        self._tables = {DATA: name, MARKS: f"{name}_marks"}
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        self.delete_mode = properties["delete.mode"]
        self.folder = properties["table.folder"]
        self._schema = properties["declared.columns"]
        self.columns = StructType.fromDDL(self._schema).names

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        location: str,
        delete_mode: str,
    ) -> "DeletableTable":
        """Create or replace `namespace.table` as an empty table, creating the namespace if needed.

        `schema` is a DDL string, with `NOT NULL` on required columns. Data is stored in a new folder under `location`.
        """
        with _get_table_folder(spark, name, location).publish() as folder:
            return cls._register(
                spark, name, schema, location, delete_mode, make_folder(spark, folder)
            )

    @classmethod
    def attach(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        location: str,
        delete_mode: str,
    ) -> "DeletableTable":
        """Register a table made by `create` in a catalog that lacks it, such as that of a new local session."""
        folder = _get_table_folder(spark, name, location).current()
        table = cls._register(spark, name, schema, location, delete_mode, folder)
        table._sync_partitions(DATA, MARKS)
        return table

    @classmethod
    def _register(
        cls,
        spark: SparkSession,
        name: str,
        schema: str,
        location: str,
        delete_mode: str,
        folder: str,
    ) -> "DeletableTable":
        if delete_mode not in DELETE_MODES:
            raise ValueError(
                f"The delete mode must be one of {DELETE_MODES}, not {delete_mode!r}."
            )
        ensure_namespace(spark, name.rpartition(".")[0], location)
        properties = {
            "delete.mode": delete_mode,
            "table.folder": folder,
            "declared.columns": schema,
        }
        replace_table(
            spark,
            name,
            f"{schema}, {_PARTITION_SCHEMA}",
            f"{folder}/{DATA}",
            _PARTITION_COLUMNS,
            properties,
        )
        marks_schema = f"row_position bigint, data_file string, {_PARTITION_SCHEMA}"
        replace_table(
            spark,
            f"{name}_marks",
            marks_schema,
            f"{folder}/{MARKS}",
            _PARTITION_COLUMNS,
        )
        replace_table(
            spark,
            f"{name}_files",
            _FILE_SCHEMA,
            _get_latest_manifest_path(spark, folder),
        )
        spark.sql(
            f"""
            CREATE OR REPLACE VIEW {name}_live AS
            SELECT * EXCEPT (write_id, data_file, row_position)
            FROM (SELECT *, _metadata.file_name AS data_file, _metadata.row_index AS row_position FROM {name}) AS stored
            SEMI JOIN {name}_files AS used ON used.write_id = stored.write_id AND used.file_id = stored.file_id
            ANTI JOIN (SELECT * FROM {name}_marks SEMI JOIN {name}_files USING (write_id, file_id)) AS marks
            ON {" AND ".join(f"marks.{column} = stored.{column}" for column in _ROW_ID_COLUMNS)}"""
        )
        return cls(spark, name)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. A null in a required column fails the write and leaves the table unchanged.

        `df` may supply `file_id` values that are not yet in the table. Otherwise each partition is assigned a new one.
        """
        manifest_df = self._in_use()
        has_file_ids = "file_id" in df.columns
        (max_file_id,) = manifest_df.agg(F.max("file_id")).first()
        if not has_file_ids:
            df = df.withColumn(
                "file_id",
                F.spark_partition_id().cast("bigint") + (max_file_id or 0) + 1,
            )
        new_files_df = self._write(
            DATA, enforce_schema(df, f"{self._schema}, file_id bigint NOT NULL")
        )
        if (
            has_file_ids
            and max_file_id is not None
            and (
                conflict := new_files_df.join(
                    manifest_df, "file_id", "left_semi"
                ).first()
            )
        ):
            self._remove_own_superseded()
            raise ValueError(f"{self.name} already has the file_id {conflict.file_id}.")
        self._use(manifest_df.union(new_files_df))

    def read(self) -> DataFrame:
        """Return the live rows with their `file_id`. Re-read after a rewrite or purge, which may remove their files."""
        return self._live().select(*self.columns, "file_id")

    def delete(self, condition: Column | str) -> None:
        """Delete rows where `condition` is true. Rows where it is null are kept."""
        condition = F.expr(condition) if isinstance(condition, str) else condition
        live_df = self._live()
        if self.delete_mode == MARK:
            self._use(
                self._in_use().union(
                    self._write(
                        MARKS, live_df.filter(condition).select(_ROW_ID_COLUMNS)
                    )
                )
            )
        else:
            matched_files_df = live_df.filter(condition).select("file_id").distinct()
            self._replace_files(
                matched_files_df, live_df.filter(~condition.eqNullSafe(True))
            )

    def purge(self, min_marked_share: float = 0.01) -> None:
        """Rewrite files with a deleted-row ratio of at least `min_marked_share`, dropping those rows and their marks."""
        mark_files_df = self._in_use().filter(f"file_kind = '{MARKS}'")
        row_counts_df = (
            self._rows(DATA)
            .join(mark_files_df, "file_id", "left_semi")
            .groupBy("file_id")
            .agg(F.count("*").alias("n"))
        )
        stats_df = (
            self._rows(MARKS).groupBy("file_id").count().join(row_counts_df, "file_id")
        )
        self._replace_files(
            stats_df.filter(F.col("count") / F.col("n") >= min_marked_share),
            self._live(),
        )

    def listing(self) -> DataFrame:
        """List all files in the table folder, active or not: `path`, `n_bytes`, `file_kind` (`data`, `marks` or `other`).

        Like `files` and `statistics`, this reflects the folder's current state, so save it before the next operation.
        """
        files_df = self.spark.read.load(
            escape_glob(self.folder), "binaryFile", recursiveFileLookup=True
        )
        kind, write_id, file_id, name = (
            F.regexp_extract("path", _FILE_PATH_PATTERN, group) for group in range(1, 5)
        )
        return files_df.select(
            "path",
            F.col("length").alias("n_bytes"),
            F.when(kind != "", kind).otherwise("other").alias("file_kind"),
            write_id.alias("write_id"),
            file_id.try_cast("bigint").alias("file_id"),
            name.alias("file_name"),
        )

    def files(self) -> DataFrame:
        """Return the active data files from `listing`."""
        return (
            self.listing()
            .filter(f"file_kind = '{DATA}'")
            .join(self._in_use(), _FILE_KEY, "left_semi")
        )

    def superseded(self) -> DataFrame:
        """Return the unreferenced data and mark files from `listing`, which a retention policy may remove."""
        # An interrupted commit can leave the latest manifest unregistered. `attach` would use it, so keep its files too.
        latest_manifest_df = self.spark.read.schema(_FILE_SCHEMA).parquet(
            escape_glob(_get_latest_manifest_path(self.spark, self.folder))
        )
        return (
            self.listing()
            .filter("file_id IS NOT NULL")
            .join(self._in_use().union(latest_manifest_df), _FILE_KEY, "left_anti")
        )

    def storage(self) -> DataFrame:
        """Return total `n_rows`, `n_files` and `n_bytes` for data and for marks, including inactive files."""
        listing_df = self.listing()
        data_stats_df, mark_stats_df = (
            self.spark.read.schema("file_id bigint")
            .parquet(
                escape_glob(f"{self.folder}/{kind}"),
                pathGlobFilter="part-*.parquet",
                recursiveFileLookup=True,
            )
            .selectExpr("count(*) AS n_rows", "0L AS n_files", "0L AS n_bytes")
            .union(
                listing_df.filter(f"file_kind = '{kind}'").selectExpr(
                    "0L", "1L", "n_bytes"
                )
            )
            .selectExpr(
                f"'{kind}' AS file_kind",
                *(
                    f"sum({metric}) AS {metric}"
                    for metric in ("n_rows", "n_files", "n_bytes")
                ),
            )
            for kind in (DATA, MARKS)
        )
        return data_stats_df.union(mark_stats_df)

    def statistics(self) -> DataFrame:
        """Return `data_files` (normally one), `n_bytes`, `n_marks` and `n_rows` (including marked rows) per `file_id`."""
        mark_counts_df = (
            self._rows(MARKS).groupBy("file_id").agg(F.expr("count(*) AS n_marks"))
        )
        row_counts_df = (
            self._rows(DATA).groupBy("file_id").agg(F.expr("count(*) AS n_rows"))
        )
        return (
            self.files()
            .unionByName(mark_counts_df, allowMissingColumns=True)
            .unionByName(row_counts_df, allowMissingColumns=True)
            .groupBy("file_id")
            .agg(
                F.expr("sort_array(collect_list(file_name)) AS data_files"),
                *(
                    F.expr(f"coalesce(sum({metric}), 0) AS {metric}")
                    for metric in ("n_bytes", "n_marks", "n_rows")
                ),
            )
        )

    def marked_rows(self) -> DataFrame:
        """Return the row referenced by each delete mark, with its `file_id` and `row_position`."""
        marks_df = broadcast_if_small(
            self._rows(MARKS), self._n_stored_marks(), _BYTES_PER_KEY
        )
        return (
            self._rows(DATA)
            .join(marks_df, _ROW_ID_COLUMNS)
            .select("file_id", "row_position", *self.columns)
        )

    def _in_use(self) -> DataFrame:
        return self.spark.table(f"{self.name}_files")

    def _rows(self, kind: str) -> DataFrame:
        """Read the active files of the given kind, including the columns that identify a data row."""
        df = self.spark.table(self._tables[kind])
        if kind == DATA:
            df = df.selectExpr(
                "*",
                "_metadata.file_name AS data_file",
                "_metadata.row_index AS row_position",
            )
        return df.join(
            self._in_use().filter(f"file_kind = '{kind}'"),
            _PARTITION_COLUMNS,
            "left_semi",
        ).drop("write_id")

    def _n_stored_marks(self) -> int:
        return (
            self.spark.table(self._tables[MARKS]).count()
            if self.delete_mode == MARK
            else 0
        )

    def _live(self) -> DataFrame:
        """Return rows without a delete mark. If there are too many marks to broadcast, shuffle only the affected files."""
        data_df = self._rows(DATA)
        n_marks = self._n_stored_marks()
        if not n_marks:
            return data_df
        if fits_broadcast(n_marks, _BYTES_PER_KEY):
            return data_df.join(
                F.broadcast(self._rows(MARKS)), _ROW_ID_COLUMNS, "left_anti"
            )
        mark_files_df = self._in_use().filter(f"file_kind = '{MARKS}'")
        retained_df = data_df.join(mark_files_df, "file_id", "left_semi").join(
            self._rows(MARKS), _ROW_ID_COLUMNS, "left_anti"
        )
        return data_df.join(mark_files_df, "file_id", "left_anti").unionByName(
            retained_df
        )

    def _replace_files(
        self, target_files_df: DataFrame, retained_df: DataFrame
    ) -> None:
        target_files_df = materialize(target_files_df.select("file_id"))
        n_files, min_file_id = target_files_df.agg(
            F.count("*"), F.min("file_id")
        ).first()
        if n_files:
            # Dynamic partition pruning only applies if the other side of the join has a filter.
            target_files_df = broadcast_if_small(
                target_files_df.filter(F.col("file_id") >= min_file_id), n_files
            )
            new_files_df = self._write(
                DATA,
                retained_df.join(target_files_df, "file_id", "left_semi").select(
                    *self.columns, "file_id"
                ),
            )
            self._use(
                self._in_use()
                .join(target_files_df, "file_id", "left_anti")
                .unionByName(new_files_df)
            )
        self._remove_own_superseded()

    def _write(self, kind: str, df: DataFrame) -> DataFrame:
        """Write `df` to uncommitted files and return their manifest entries. Its last column must be `file_id`."""
        write_id = f"w{generate_unique_name()}"
        _own_writes[self.folder].add(write_id)
        df.select(*df.columns[:-1], F.lit(write_id), "file_id").write.insertInto(
            self._tables[kind]
        )
        return self.listing().filter(F.col("write_id") == write_id).select(_FILE_KEY)

    def _use(self, manifest_df: DataFrame) -> None:
        with VersionedFolder(self.spark, f"{self.folder}/files").publish() as folder:
            manifest_df.select(_FILE_KEY).hint("rebalance").write.parquet(folder)
        self.spark.sql(
            f"ALTER TABLE {self.name}_files SET LOCATION {quote_sql_string(folder)}"
        )
        self.spark.catalog.refreshTable(f"{self.name}_files")

    def _remove_own_superseded(self) -> None:
        """Remove unreferenced files written by this process, and any partition folders left empty."""
        file_system, _ = resolve_hadoop_path(self.spark, self.folder)
        affected_kinds = set()
        for kind, write_id, file_id, name in (
            self.superseded().select(_FILE_KEY).hint("rebalance").toLocalIterator()
        ):
            if write_id in _own_writes[self.folder]:
                _, path = resolve_hadoop_path(
                    self.spark,
                    f"{self.folder}/{kind}/write_id={write_id}/file_id={file_id}/{name}",
                )
                file_system.delete(path, False)
                if not file_system.listStatus(path.getParent()):
                    file_system.delete(path.getParent(), False)
                affected_kinds.add(kind)
        self._sync_partitions(*affected_kinds)

    def _sync_partitions(self, *kinds: str) -> None:
        for kind in kinds:
            self.spark.sql(f"REPAIR TABLE {self._tables[kind]} SYNC PARTITIONS")


def _get_table_folder(spark: SparkSession, name: str, location: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{location}/{name.rpartition('.')[2]}")


def _get_latest_manifest_path(spark: SparkSession, folder: str) -> str:
    manifests = VersionedFolder(spark, f"{folder}/files")
    return (
        manifests.current()
        if manifests.versions()
        else make_folder(spark, f"{manifests.root}/none")
    )
