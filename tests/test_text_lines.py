import gzip
from random import Random

import pytest
from pyspark.errors import PySparkException

from quadrel.sources.block_gzip import decompress_files
from quadrel.sources.text_lines import read_lines
from tests.helpers import compress_bgzf

_random = Random(11)
LINES = [
    "",
    *(
        "".join(_random.choices("ab\t朧𠮷", k=_random.choice([0, 1, 30, 3000])))
        for _ in range(150)
    ),
    "last",
]
TEXT = "\n".join(LINES).encode()


def collect_lines(spark, path, **options) -> list[str]:
    rows = sorted(
        read_lines(spark, str(path), **options).select("line_no", "raw_line").collect()
    )
    assert [row.line_no for row in rows] == list(range(1, len(rows) + 1))
    return [row.raw_line for row in rows]


@pytest.mark.parametrize("split_bytes", [211, 5000, 1 << 20])
def test_bgzf_returns_same_lines_for_any_split_size(spark, tmp_path, split_bytes):
    lines = LINES[:30] if split_bytes < 1000 else LINES
    (tmp_path / "a.bgz").write_bytes(compress_bgzf("\n".join(lines).encode() + b"\n"))
    assert collect_lines(spark, tmp_path, split_bytes=split_bytes) == lines


def test_lines_ending_on_block_boundaries_are_read_once(spark, tmp_path):
    lines = [f"{number:04d}" for number in range(20)]
    (tmp_path / "a.bgz").write_bytes(
        compress_bgzf("\n".join(lines).encode(), block_size=5)
    )
    assert collect_lines(spark, tmp_path, split_bytes=66) == lines


def test_multi_member_gzip_with_bgz_extension_is_read_in_full(spark, tmp_path):
    (tmp_path / "a.bgz").write_bytes(
        gzip.compress(TEXT[:999]) + gzip.compress(TEXT[999:])
    )
    assert collect_lines(spark, tmp_path, split_bytes=4000) == LINES


def test_highly_compressed_plain_gzip_is_decompressed_in_bounded_chunks(
    spark, tmp_path
):
    # Synthetic genotype calls. Like rare-variant rows, they compress by a factor of several hundred.
    lines = [f"{number}朧" + "\t0|0" * 10_000 for number in range(200)]
    text = "\n".join(lines).encode()
    (tmp_path / "a.bgz").write_bytes(
        gzip.compress(text[: 4 << 20]) + gzip.compress(text[4 << 20 :])
    )
    chunks_df = decompress_files(spark.read.load(str(tmp_path), "binaryFile"))
    assert chunks_df.selectExpr("max(octet_length(text))").first()[0] < 2 << 20
    assert collect_lines(spark, tmp_path) == lines


def test_plain_text_line_numbers_are_consecutive_across_splits(
    spark, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "20000"})
    (tmp_path / "a.txt").write_bytes(TEXT)
    assert collect_lines(spark, tmp_path) == LINES


def test_reads_mixed_formats_and_identifies_files_by_path(spark, tmp_path):
    folder = tmp_path / "a b+c%20"
    folder.mkdir()
    contents = {
        "1[x].vcf": b"x\r\ny",
        "2.gz": gzip.compress(b"x\r\ny"),
        "3.bgz": compress_bgzf(b"x\r\ny"),
    }
    for name, content in (contents | {"4.bgz": b""}).items():
        (folder / name).write_bytes(content)
    rows = sorted(map(tuple, read_lines(spark, str(folder)).collect()))
    assert rows == [
        (f"file:{folder}/{name}", line_no, line)
        for name in contents
        for line_no, line in ((1, "x"), (2, "y"))
    ]


def test_truncated_file_raises_on_read(spark, tmp_path):
    (tmp_path / "a.bgz").write_bytes(compress_bgzf(TEXT)[:-100])
    with pytest.raises(PySparkException, match="cut short"):
        read_lines(spark, str(tmp_path))
