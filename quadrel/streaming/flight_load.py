"""Incremental ingestion of flight records."""

from functools import partial

from pyspark.sql import DataFrame

from quadrel.scaling import run_concurrently
from quadrel.sources.constraints import enforce_schema
from quadrel.sources.flight_csv import (
    FLIGHT_SCHEMA,
    parse_flights,
    select_rejected_flights,
    select_valid_flights,
)
from quadrel.streaming.runs import StoredTable, append_new_rows


def load_arriving_flights(
    lines: DataFrame, folder: str
) -> tuple[StoredTable, StoredTable]:
    """Append a stream's valid records to a typed table and invalid ones to a quarantine table, and return both.

    Each sink has its own checkpoint and commit log, so neither loses or duplicates rows if the other fails.
    """
    records = parse_flights(lines)
    flights, quarantine = run_concurrently(
        lines.sparkSession,
        partial(
            append_new_rows,
            enforce_schema(select_valid_flights(records), FLIGHT_SCHEMA),
            f"{folder}/flights",
        ),
        partial(
            append_new_rows, select_rejected_flights(records), f"{folder}/quarantine"
        ),
    )
    return flights, quarantine
