"""Parse flight records from numbered CSV lines.

Line 1 is the header and any later non-empty line is a record. There is no quoting, and an empty field is null.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.functions.text import TYPES_BY_WIDTH, parse_integer, type_width
from quadrel.scaling import with_column_evaluated_once

FLIGHT_TYPES = {
    "flight_date": "int",
    "delay": "int",
    "distance": "int",
    "origin": "string",
    "destination": "string",
}
FLIGHT_COLUMNS = list(FLIGHT_TYPES)
FLIGHT_SCHEMA = ", ".join(
    f"{name} {data_type} NOT NULL" for name, data_type in FLIGHT_TYPES.items()
)

IS_RECORD = "line_no > 1 AND raw_line != ''"


def parse_flights(lines_df: DataFrame) -> DataFrame:
    """Parse records into typed columns. Invalid records get a `reason`: `field_count`, `empty_field` or `bad_number`."""
    fields = {
        name: F.expr(f"get(fields, {index})")
        for index, name in enumerate(FLIGHT_COLUMNS)
    }
    typed_columns = (
        (parse_integer(text) if FLIGHT_TYPES[name] == "int" else text).alias(name)
        for name, text in fields.items()
    )
    split_df = lines_df.filter(IS_RECORD).selectExpr(
        "*", "split(raw_line, ',') AS fields"
    )
    reason_expr = f"""
        CASE WHEN size(fields) != {len(FLIGHT_COLUMNS)} THEN 'field_count'
             WHEN array_contains(fields, '') THEN 'empty_field'
             WHEN flight.flight_date IS NULL OR flight.delay IS NULL OR flight.distance IS NULL THEN 'bad_number' END"""
    return with_column_evaluated_once(
        split_df, "flight", F.struct(*typed_columns)
    ).selectExpr(*lines_df.columns, "flight.*", f"{reason_expr} AS reason")


def select_valid_flights(parsed_df: DataFrame, *extra_columns: str) -> DataFrame:
    return parsed_df.filter("reason IS NULL").select(*extra_columns, *FLIGHT_COLUMNS)


def select_rejected_flights(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "raw_line"
    )


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type (int, bigint, double or string) that fits all values, per file and column."""
    column_indices = range(len(FLIGHT_COLUMNS))
    widths = (
        type_width(F.get("fields", index)).alias(f"width_{index}")
        for index in column_indices
    )
    profiles_sql = ", ".join(
        f"struct(max(width_{i}) AS width, count(width_{i}) AS n_values)"
        for i in column_indices
    )
    type_names = ", ".join(f"'{name}'" for name in TYPES_BY_WIDTH)
    headers_df = lines_df.filter("line_no = 1").selectExpr(
        "file_id", "split(raw_line, ',') AS names"
    )
    return (
        lines_df.selectExpr(
            "file_id", f"if({IS_RECORD}, split(raw_line, ','), NULL) AS fields"
        )
        .select("file_id", "fields", *widths)
        .groupBy("file_id")
        .agg(
            F.expr("count(fields) AS n_records"),
            F.expr(f"array({profiles_sql}) AS profiles"),
        )
        .join(headers_df, "file_id")
        .selectExpr(
            "*", "posexplode(slice(profiles, 1, size(names))) AS (index, profile)"
        )
        .selectExpr(
            "file_id",
            "names[index] AS column_name",
            f"coalesce(elt(profile.width, {type_names}), 'string') AS inferred_type",
            "profile.n_values",
            "n_records - profile.n_values AS n_nulls",
        )
    )
