"""DuckDB reference queries for `branches`."""

ROUTE_BY_PARITY = "SELECT *, my_int % 2 != 0 AS is_odd, if(is_odd, 'odd', 'even') AS branch FROM task_runs"

ROUTE_BY_PARITY_STREAM = """
    SELECT *, if(my_int % 2 != 0, 'odd', 'even') AS branch FROM task_runs WHERE my_int IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY started_at DESC) = 1"""
