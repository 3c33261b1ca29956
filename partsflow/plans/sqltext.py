"""DuckDB spellings of the shared column rules.

The jobs' DuckDB statements are built from these, so a statement and its
Spark job apply the same text-time, money and trimming rules.
"""

from partsflow.functions.text import ASCII_DIGITS, UNICODE_DIGITS

_WS = r"[ \t\n\r\f\x0B]"


def trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


def ts(col: str) -> str:
    """Text time to TIMESTAMP (local wall clock), NULL when malformed."""
    t = trim(col)
    return (
        f"(CASE WHEN regexp_matches({t}, "
        r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(\+05:30)?$') "
        f"THEN try_cast(regexp_replace({t}, '\\+05:30$', '') AS TIMESTAMP) END)"
    )


def money(col: str) -> str:
    return f"CAST({col} AS DECIMAL(18,2))"


def form_int(col: str) -> str:
    t = trim(f"translate({col}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')")
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN try_cast({t} AS INTEGER) END)"


def form_long(col: str) -> str:
    t = trim(f"translate({col}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')")
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN try_cast({t} AS BIGINT) END)"


def decimal_number(col: str) -> str:
    t = trim(col)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN try_cast({t} AS DOUBLE) END)"
    )


def report_day(ts_expr: str) -> str:
    return f"CAST({ts_expr} - INTERVAL '330 minutes' AS DATE)"


def extension(col: str) -> str:
    return f"(CASE WHEN strpos({col}, '.') > 0 THEN lower(regexp_extract({col}, '[^.]*$')) END)"
