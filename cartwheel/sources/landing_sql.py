"""Reference SQL (DuckDB) for the typed staging rows of landed batch files."""

from cartwheel.schemas import EVENT_FIELDS

_DUCK_TYPES = {"LongType()": "BIGINT", "IntegerType()": "INTEGER", "DecimalType(18,2)": "DECIMAL(18,2)",
               "StringType()": "VARCHAR", "DoubleType()": "DOUBLE", "TimestampNTZType()": "TIMESTAMP",
               "BooleanType()": "BOOLEAN"}


def duck_type(dtype) -> str:
    return _DUCK_TYPES[repr(dtype)]


# The 19 event fields of landed records, typed as the loader types them.
TYPED_EVENT_COLUMNS_SQL = ",\n  ".join(f"CAST({n} AS {duck_type(t)}) AS {n}" for n, t in EVENT_FIELDS)

# Records of files whose last path segment matches enriched_carts_*.json.
BATCH_FILE_FILTER_SQL = r"regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^enriched_carts_.*\.json$')"

STAGED_ROWS_SQL = f"""SELECT
  {TYPED_EVENT_COLUMNS_SQL}
FROM landed_cart_events
WHERE {BATCH_FILE_FILTER_SQL}"""

LOADED_STAGING_SQL = f"""SELECT *, TIMESTAMP '2025-04-01 00:00:00' AS staging_load_date FROM ({STAGED_ROWS_SQL})"""

ALL_LANDED_EVENTS_SQL = f"""SELECT
  {TYPED_EVENT_COLUMNS_SQL}
FROM landed_cart_events"""
