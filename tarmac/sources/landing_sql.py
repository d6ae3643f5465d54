"""DuckDB SQL that states the typed flights table, for checking the Spark jobs.

``TYPED_FLIGHTS_SQL`` is a SELECT over views named ``flight_records``,
``flight_records_legacy`` and ``landed_files``; queries wrap it in a CTE named
``flights``. It applies the same rules as ``landing.ingest_flights``: latest
delivery per file, repeated lines once, integer text read by the same pattern.
"""

from tarmac.schema import FIELDS, INT_FIELDS, LEGACY_INT_FIELDS

_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_int_sql(col: str) -> str:
    t = f"trim({col}, ' ')"
    whole = (
        f"concat(regexp_extract({t}, '^([+-]?)', 1), "
        f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0'))"
    )
    return (
        f"CASE WHEN {col} <> 'NA' AND regexp_matches({t}, '{_PATTERN}') "
        f"THEN TRY_CAST({whole} AS INTEGER) END"
    )


def _typed_select(table: str, int_typed) -> str:
    cols = ["delivery_id", "source_file", "line_number"]
    for f in FIELDS:
        if f in INT_FIELDS:
            cols.append(f"CAST({f} AS INTEGER) AS {f}" if f in int_typed else f"{parse_int_sql(f)} AS {f}")
        else:
            cols.append(f"CASE WHEN {f} <> 'NA' THEN {f} END AS {f}")
    return f"SELECT {', '.join(cols)} FROM {table}"


# Typed lines of both layouts, latest delivery per file, one row per (delivery_id, line_number).
TYPED_FLIGHTS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, line_number) AS __copy
  FROM ({_typed_select('flight_records', ())}
        UNION ALL BY NAME
        {_typed_select('flight_records_legacy', LEGACY_INT_FIELDS)}) lines
  WHERE delivery_id IN (
    SELECT arg_max(delivery_id, (delivered_at, delivery_id)) FROM landed_files GROUP BY source_file)
) WHERE __copy = 1
"""


def with_flights(sql: str) -> str:
    """Prefix a query over ``flights`` with the typed flights CTE."""
    cols = ", ".join(["delivery_id", "source_file", "line_number", *FIELDS])
    return f"WITH flights AS (SELECT {cols} FROM ({TYPED_FLIGHTS_SQL}))\n{sql}"
