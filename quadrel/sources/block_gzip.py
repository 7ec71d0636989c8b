"""Decompress byte ranges of `.bgz` files, which Spark's text source does not decode.

These files are normally block gzip (BGZF): a sequence of small gzip members that each record their own size. This makes
them splittable, with one byte range per task. Plain gzip with the same suffix must be read by a single task.
"""

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from quadrel.scaling import get_shuffle_partition_count

BLOCK_GZIP_SUFFIX = ".bgz"
SPLIT_BYTES = 16 << 20

# BGZF member header: the gzip magic bytes and an extra field whose `BC` subfield holds the member size minus one.
_BLOCK_HEADER = re.compile(rb"\x1f\x8b\x08\x04.{6}\x06\x00BC\x02\x00(..)", re.DOTALL)
_HEADER_BYTES = 18
_MAX_BLOCK_BYTES = 1 << 16
_READ_BYTES = 1 << 18
# Cap the decompressed chunk size: plain gzip members are unbounded, so a single read can expand 1000x.
_CHUNK_BYTES = 1 << 20


def decompress_files(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Decompress a batch or stream of files (`path`, `length`) into `file_id`, `split_start` and line-aligned `text`."""

    def decompress_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            with _open(split["file_id"]) as stream:
                for text in _read_split(
                    stream, split["split_start"], split["split_start"] + split_bytes
                ):
                    yield pa.RecordBatch.from_pylist([split | {"text": text}])

    offsets_expr = (
        f"explode(sequence(0L, greatest(length - 1, 0), {split_bytes}L)) AS split_start"
    )
    splits_df = files_df.selectExpr("path AS file_id", offsets_expr).repartition(
        get_shuffle_partition_count(files_df.sparkSession)
    )
    return splits_df.mapInArrow(
        decompress_splits, "file_id string, split_start bigint, text binary"
    )


def _open(path: str) -> pa.NativeFile:
    """Open a Hadoop path with Arrow, converting local and S3 URIs to the form Arrow expects."""
    file_system, location = FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:(//)?", "", path))
    )
    return file_system.open_input_file(location)


def _read_split(stream: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield text from blocks starting in `[start, end)`, aligning both ends to the next newline like a text split."""
    if not _BLOCK_HEADER.match(stream.read_at(_HEADER_BYTES, 0)):
        if start > 0:
            return
        end = stream.size()
    pending, found_line_start = [], start == 0
    for member_start, text in _decompress_chunks(
        stream, _find_next_block(stream, start) if start else 0
    ):
        if not found_line_start:
            if member_start >= end:
                return
            _, found_line_start, text = text.partition(b"\n")
        head, line_break, tail = (
            text.partition(b"\n") if member_start >= end else text.rpartition(b"\n")
        )
        if not line_break:
            pending.append(text)
            continue
        yield b"".join([*pending, head])
        if member_start >= end:
            return
        pending = [tail]
    if any(pending):
        yield b"".join(pending)


def _find_next_block(stream: pa.NativeFile, offset: int) -> int:
    """Return the first block offset at or after `offset`. A valid block must be followed by another header or EOF."""
    buffer = stream.read_at(2 * _MAX_BLOCK_BYTES + _HEADER_BYTES, offset)
    for header in _BLOCK_HEADER.finditer(buffer):
        block_end = header.start() + int.from_bytes(header[1], "little") + 1
        if offset + block_end == stream.size() or _BLOCK_HEADER.match(
            buffer, block_end
        ):
            return offset + header.start()
    if len(buffer) >= _MAX_BLOCK_BYTES:
        raise ValueError(f"The block gzip file is damaged after byte {offset}.")
    return stream.size()


def _decompress_chunks(
    stream: pa.NativeFile, offset: int
) -> Iterator[tuple[int, bytes]]:
    """Yield (gzip member offset, decompressed chunk) pairs, starting at `offset`."""
    stream.seek(offset)
    member_start = offset
    decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    while data := stream.read(_READ_BYTES):
        offset += len(data)
        while data:
            yield member_start, decompressor.decompress(data, _CHUNK_BYTES)
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            if decompressor.eof:
                member_start = offset - len(data)
                decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
    if member_start != offset:
        raise EOFError("The compressed file is cut short.")
