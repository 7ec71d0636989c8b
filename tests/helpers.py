"""Helpers for building small test datasets, querying them with DuckDB and comparing results."""

import json
import math
import struct
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_VARIANT_KEY_TYPES = {
    "contig": _TEXT,
    "pos": _LONG,
    "ref_allele": _TEXT,
    "alt_alleles": _TEXT,
}
_LINE_TYPES = {"file_id": _LONG, "line_no": _LONG, "raw_line": _TEXT}
_INFO_TYPE = pa.struct({"af": pa.list_(_DOUBLE), "mq": _DOUBLE})
_TABLE_SCHEMAS = {
    "cohort": {"sample_id": _TEXT},
    "variants": _VARIANT_KEY_TYPES
    | {"rsid": _TEXT, "qual": _DOUBLE, "filters": pa.list_(_TEXT), "info": _INFO_TYPE},
    "genotypes": _VARIANT_KEY_TYPES
    | {
        "sample_id": _TEXT,
        "gt": pa.list_(_INT),
        "ad": pa.list_(_INT),
        "dp": _INT,
        "gq": _INT,
    },
    "phenotypes": {
        "sample_id": _TEXT,
        "super_population": _TEXT,
        "is_female": pa.bool_(),
        "purple_hair": pa.bool_(),
        "caffeine_consumption": _INT,
    },
    "vcf_lines": _LINE_TYPES,
    "posts": {"line_id": _LONG, "received_at": _TIME, "raw_line": _TEXT},
    "roster": {"name_alias": _TEXT, "name_canonical": _TEXT},
    "person_names": {"person": _TEXT},
    "post_labels": {"label_id": _LONG, "post_text": _TEXT, "labelled_person": _TEXT},
    "flights": {
        "file_id": _LONG,
        "flight_date": _INT,
        "delay": _INT,
        "distance": _INT,
        "origin": _TEXT,
        "destination": _TEXT,
    },
    "flight_lines": _LINE_TYPES,
    "task_runs": {"run_id": _LONG, "started_at": _TIME, "my_int": _INT},
}

FLIGHT_HEADER = "date,delay,distance,origin,destination"


def timestamp_at_minute(minutes: float) -> datetime:
    """Return the UTC timestamp `minutes` after midnight on an arbitrary fixed date."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_post_line(
    text: str | None,
    created_at: datetime | None = None,
    tags: tuple = ("match",),
    **data,
) -> str:
    if created_at:
        data["created_at"] = created_at.isoformat(timespec="milliseconds").replace(
            "+00:00", "Z"
        )
    return json.dumps(
        {
            "data": {"text": text, **data},
            "matching_rules": [{"id": "1", "tag": tag} for tag in tags],
        }
    )


def make_vcf_header(samples) -> list[str]:
    return [
        "##fileformat=VCFv4.2",
        "\t".join([*"#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT".split(), *samples]),
    ]


def make_numbered_lines(files: dict[int, list[str]]) -> list[tuple]:
    return [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def add_rows(data_dir: Path | str, table_name: str, rows: list[tuple]) -> None:
    """Append `rows` to a table in `data_dir` as a new Parquet part file."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(_TABLE_SCHEMAS[table_name], row, strict=True)) for row in rows]
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(_TABLE_SCHEMAS[table_name])), part_path
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table to `data_dir`, splitting its rows round-robin across two files. Omitted tables are empty."""
    for name in _TABLE_SCHEMAS:
        for part in range(2):
            add_rows(data_dir, name, tables.get(name, [])[part::2])
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in _TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as tuples with UTC timestamps, sorted deterministically by non-float values, then by floats."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def to_utc(value):
        return (
            value.replace(tzinfo=value.tzinfo or UTC).astimezone(UTC)
            if isinstance(value, datetime)
            else value
        )

    def sort_key(row):
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted((tuple(map(to_utc, row)) for row in result), key=sort_key)


def assert_same_rows(
    actual, expected, rel: float = 1e-7, absolute: float = 1e-10
) -> None:
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert actual.columns == expected.column_names
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=rel, abs_tol=absolute)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def make_matrix_tables(dosages: list[list[int | None]]) -> dict[str, list[tuple]]:
    """Build genotype matrix tables from variants-by-samples dosages. None represents a missing call."""
    samples = [f"S{column:04d}" for column in range(len(dosages[0]))]
    keys = [("1", row + 1, "A", "G") for row in range(len(dosages))]
    gt_by_dosage = {None: None, 0: [0, 0], 1: [0, 1], 2: [1, 1]}
    return {
        "cohort": [(sample,) for sample in samples],
        "variants": [(*key, None, None, None, None) for key in keys],
        "genotypes": [
            (*key, sample, gt_by_dosage[dosage], None, None, None)
            for key, row in zip(keys, dosages)
            for sample, dosage in zip(samples, row)
        ],
    }


def write_lines(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    text = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(compress_bgzf(text) if path.suffix == ".bgz" else text)
    return str(path)


def compress_bgzf(data: bytes, block_size: int = 997) -> bytes:
    """Compress `data` into small BGZF blocks, followed by the standard empty EOF block."""
    blocks = []
    for chunk in [
        *(
            data[start : start + block_size]
            for start in range(0, len(data), block_size)
        ),
        b"",
    ]:
        body = zlib.compress(chunk, wbits=-zlib.MAX_WBITS)
        header = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x06\0BC\x02\0" + struct.pack(
            "<H", len(body) + 25
        )
        blocks.append(header + body + struct.pack("<II", zlib.crc32(chunk), len(chunk)))
    return b"".join(blocks)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def make_recorded_line(received_at: datetime, raw_line: str) -> str:
    return json.dumps(
        {"line_id": 0, "received_at": received_at.isoformat(), "raw_line": raw_line}
    )
