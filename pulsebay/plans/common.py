"""Pieces shared by the jobs and their reference SQL."""

from __future__ import annotations

# Reference-SQL form of the stored event-time rule (yyyy-MM-dd, T or space, HH:mm:ss,
# optional fraction, optional Z or +00:00; zone-less is UTC), for DuckDB.
EVENT_TS_SQL = (
    r"(CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}:\d{{2}}(\.\d+)?(Z|\+00:00)?') "
    r"THEN try_cast(regexp_replace({c}, '(Z|\+00:00)$', '') AS TIMESTAMP) END)"
)

# Reference-SQL purchase amount in either dialect.
AMOUNT_SQL = "coalesce(amount, total_amount)"


def event_ts_sql(column: str = '"timestamp"') -> str:
    return EVENT_TS_SQL.format(c=column)


def pct_sql(part: str, whole: str) -> str:
    return f"(CASE WHEN {whole} = 0 THEN 0.0 ELSE 100.0::DOUBLE * {part} / {whole} END)"


# Reference-SQL body of a message: the value when it is valid JSON, else NULL, so that
# JSON functions never see malformed text.
JSON_BODY_SQL = "(CASE WHEN json_valid(value) THEN value END)"

# Reference-SQL JSON number types.
NUMBER_TYPES_SQL = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'UHUGEINT')"


def is_string_sql(doc: str, key: str) -> str:
    return f"coalesce(json_type({doc}, '$.{key}') = 'VARCHAR', false)"


def string_sql(doc: str, key: str) -> str:
    return f"(CASE WHEN {is_string_sql(doc, key)} THEN json_extract_string({doc}, '$.{key}') END)"


def number_sql(doc: str, key: str, to: str = "DOUBLE") -> str:
    return (f"(CASE WHEN json_type({doc}, '$.{key}') IN {NUMBER_TYPES_SQL} "
            f"THEN json_extract({doc}, '$.{key}')::{to} END)")


def optional_sql(doc: str, key: str, types: str) -> str:
    return f"(json_type({doc}, '$.{key}') IS NULL OR json_type({doc}, '$.{key}') IN {types})"
