"""Read text files as numbered lines: `file_id`, `line_no` (1-based) and `raw_line`.

All text parsers take this schema, so they work on both files and stored tables of lines, and can report the source
location of a bad record. For files, `file_id` is the path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from quadrel.scaling import broadcast_measured, materialize, stage
from quadrel.sources.block_gzip import BLOCK_GZIP_SUFFIX, SPLIT_BYTES, decompress_files

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_SPLIT_KEY = ["file_id", "split_start"]


def read_lines(
    spark: SparkSession, path: str, pattern: str = "*", split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read numbered lines from files at or under `path` whose names match the glob `pattern`. Raise if none match."""
    lines_df = read_lines_by_split(lambda: spark.read, path, pattern, split_bytes)
    if not lines_df.inputFiles():
        raise FileNotFoundError(f"No file in {path} matches {pattern}.")
    return add_line_numbers(lines_df)


def read_lines_by_split(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    path: str,
    pattern: str,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read a batch or stream of `file_id`, `split_start` and `raw_line`. Each split's lines are contiguous and in order."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": pattern}
    is_block_gzip = F.col("_metadata.file_name").endswith(BLOCK_GZIP_SUFFIX)
    bgzf_files_df = (
        reader_factory()
        .load(path, "binaryFile", _FILE_LISTING_SCHEMA, **options)
        .filter(is_block_gzip)
    )
    decompressed_df = decompress_files(bgzf_files_df, split_bytes).selectExpr(
        "*", r"explode(split(string(text), '\n')) AS line"
    )
    strip_cr_expr = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
    text_df = reader_factory().load(path, "text", **options).filter(~is_block_gzip)
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_id",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    ).union(decompressed_df.selectExpr(*_SPLIT_KEY, strip_cr_expr))


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no` to a batch from `read_lines_by_split`: position in the split plus the line count of earlier splits.

    The lines are staged so that later passes do not repeat the decompression.
    """
    staged_df = stage(
        lines_df.withColumn("serial", F.monotonically_increasing_id()), "lines"
    )
    split_stats_df = staged_df.groupBy(_SPLIT_KEY).agg(
        F.max("serial").alias("last_serial"), F.count("*").alias("n_lines")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets_df = materialize(
        split_stats_df.select(
            *_SPLIT_KEY, (last_line_no - F.col("last_serial")).alias("shift")
        )
    )
    joined_df = staged_df.join(broadcast_measured(offsets_df), _SPLIT_KEY)
    return joined_df.selectExpr("file_id", "serial + shift AS line_no", "raw_line")
