"""Text helpers: trimming, pattern search, file extensions and form numbers."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around names, comments and form values.
WHITE_SPACE = r"[ \t\n\r\f\x0B]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(col) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks."""
    return F.regexp_replace(_col(col), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def like_pattern(q: str) -> str:
    """``%q%`` as a LIKE pattern; ``%`` and ``_`` inside q stay wildcards.

    A backslash in q is the LIKE escape character, so it is doubled to stay
    literal.
    """
    return "%" + q.replace("\\", "\\\\") + "%"


def like_contains(col, q: str, ignore_case: bool = True) -> Column:
    """SQL ``LIKE '%q%'`` (``ILIKE`` when ignore_case); NULL never matches."""
    c = _col(col)
    pattern = like_pattern(q)
    if ignore_case:
        return F.lower(c).like(pattern.lower())
    return c.like(pattern)


def file_extension(col) -> Column:
    """Lower-cased text after the last '.', NULL when the name has no '.'."""
    c = _col(col)
    return F.when(F.instr(c, ".") > 0, F.lower(F.substring_index(c, ".", -1)))


def _digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, built from the
    Unicode database, so that form numbers in any script read as numbers."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _digit_tables()

# An integer form field: optional sign and decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def form_int(col) -> Column:
    """A form field read as INT: after trimming, an optional sign and decimal
    digits of any script; anything else (or an INT overflow) is NULL."""
    text = trim_ws(F.translate(_col(col), UNICODE_DIGITS, ASCII_DIGITS))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def form_long(col) -> Column:
    """As form_int, for BIGINT ids."""
    text = trim_ws(F.translate(_col(col), UNICODE_DIGITS, ASCII_DIGITS))
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def decimal_number(col) -> Column:
    """A text read as DOUBLE when, after trimming, it is a decimal number."""
    text = trim_ws(_col(col))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def safe_filename(col) -> Column:
    """A file name made safe for storage keys: Unicode folded to ASCII
    (NFKD, other characters dropped), path separators and runs of white
    space turned into '_', anything but letters, digits, '_', '.' and '-'
    removed, and leading or trailing '.' and '_' stripped.

    The Unicode folding has no built-in Spark function, so it runs as a
    vectorised pandas UDF over the names only.
    """
    def fold(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        def one(name):
            if name is None:
                return None
            text = _ud.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
            text = text.replace("/", " ").replace("\\", " ")
            text = _re.sub(r"[^A-Za-z0-9_.-]", "", "_".join(text.split()))
            return text.strip("._")
        return names.map(one)

    return F.pandas_udf(fold, "string")(_col(col))
