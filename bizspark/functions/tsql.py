"""Column helpers for calendar and text rules of classic SQL reporting.

They reproduce the semantics that business reports written in T-SQL rely on
(month-boundary differences, Sunday-start week numbers, bracket patterns in
LIKE, integer averages) with built-in Spark expressions only, so everything
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(ts: Column) -> Column:
    """year*12 + month: calendar months as a running integer."""
    return F.year(ts) * 12 + F.month(ts)


def month_diff(start: Column, end: Column) -> Column:
    """Number of month boundaries crossed from start to end (31 Jan -> 1 Feb is 1)."""
    return month_index(end) - month_index(start)


def week_of_year_sunday(ts: Column) -> Column:
    """Week number where weeks start on Sunday and week 1 contains 1 January.

    1 January is always week 1; 31 December can be week 53 or 54.  ISO weeks
    (``weekofyear``) differ at year ends, so they are not used.
    """
    d = F.to_date(ts)
    jan1_dow = F.dayofweek(F.trunc(d, "year"))  # 1 = Sunday .. 7 = Saturday
    return (F.floor((F.dayofyear(d) + jan1_dow - 2) / 7) + 1).cast("int")


# White space as Python's str.isspace() sees it (ASCII controls, the
# separators U+001C-U+001F, NEL, no-break space and the Unicode space range).
_WS = r"[\t\n\x0B\f\r \x1c-\x1f\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def rstrip_ws(c: Column) -> Column:
    """Remove trailing white space (any Unicode white space)."""
    return F.regexp_replace(c, _WS + "+$", "")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware like Python's str.strip."""
    return F.regexp_replace(c, "^" + _WS + "+|" + _WS + "+$", "")


def like_brackets(c: Column, pattern: str) -> Column:
    """T-SQL LIKE with bracket classes (``'[3-4]2[1-4]'``) as an anchored regex."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "[":
            j = pattern.index("]", i)
            out.append("[" + pattern[i + 1:j] + "]")
            i = j + 1
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return c.rlike("^" + "".join(out) + "$")


def int_avg(total: Column, count: Column) -> Column:
    """Average of integers truncated toward zero, as AVG over an int column."""
    return F.when(count > 0, (total / count).cast("long"))


def in_year(ts: Column, year: int) -> Column:
    """``year(ts) = year`` written as a range, so parquet min/max stats can skip files."""
    lo = _dt.datetime(year, 1, 1)
    hi = _dt.datetime(year + 1, 1, 1)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def in_years(ts: Column, first: int, last: int) -> Column:
    return (ts >= F.lit(_dt.datetime(first, 1, 1))) & (ts < F.lit(_dt.datetime(last + 1, 1, 1)))


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(c, scale)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double; null on a zero or null denominator."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
