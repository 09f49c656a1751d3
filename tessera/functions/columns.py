"""Column expressions for typing raw text.

Every function takes and returns a ``Column`` and stays inside Spark's
generated code: no Python runs per row.  Malformed input gives NULL rather
than an error, so one bad value never fails a job (Spark 4 runs in ANSI mode,
where a plain ``cast`` would throw).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# A plain decimal number: optional sign, digits with an optional fraction, or
# a bare fraction.  No exponent, no hexadecimal, no 'NaN' or 'Infinity'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A date yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss.
DATE_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([0-9]{2}:[0-9]{2}:[0-9]{2}))?$"

# A month/day/two-digit-year label such as 3/1/20 or 03/01/20.
SHORT_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"

# The greatest epoch second that a timestamp (microseconds in 64 bits) holds.
_MAX_EPOCH_SECOND = (2**63 - 1) // 10**6


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around values: space, tab, line breaks, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def as_double(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number gives NULL, as
    does a number too large for a double."""
    s = strip_ws(c)
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def as_int(c: Column | str) -> Column:
    """Number to a 32-bit integer; out-of-range values give NULL.

    Numeric input is truncated toward zero.  Text input goes through double
    first, so the text ``3.9`` gives 3 rather than NULL.
    """
    col = _col(c)
    return F.when(col.try_cast("double").isNotNull(), col.try_cast("double").try_cast("int"))


def as_timestamp(c: Column | str) -> Column:
    """Date or date-time text to a timestamp, in the session time zone.

    Accepts ``yyyy-MM-dd`` alone (midnight) or followed by a space or ``T``
    and ``HH:mm:ss``, after removing surrounding white space.  Impossible
    dates and times (``2021-02-30``, ``25:00:00``) and other shapes give NULL.
    """
    s = strip_ws(c)
    text = F.when(F.length(s) == 10, F.concat(s, F.lit(" 00:00:00"))).otherwise(F.translate(s, "T", " "))
    return F.when(s.rlike(DATE_TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of plain decimal text (fraction dropped, toward zero), else NULL."""
    s = strip_ws(c)
    whole = F.substring_index(s, ".", 1)
    seconds = F.coalesce(whole.try_cast("bigint"), F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")))
    return F.when(s.rlike(DECIMAL_PATTERN), seconds)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch-second text to a timestamp instant; the fraction is dropped.

    The text must be a plain decimal number (surrounding white space ignored);
    anything else, or a value too large for a timestamp, gives NULL.  The
    result does not depend on the session time zone.
    """
    seconds = epoch_seconds(c)
    return F.when(seconds.between(-_MAX_EPOCH_SECOND, _MAX_EPOCH_SECOND), F.timestamp_seconds(seconds))


def split_field(c: Column | str, sep: str, i: int) -> Column:
    """Split text on a literal delimiter and take the field at 0-based ``i``."""
    import re

    return F.get(F.split(_col(c), re.escape(sep)), i)


def format_iso_date(yy: Column | str, m: Column | str, d: Column | str, century: str = "20") -> Column:
    """Join a two-digit year, month and day as ``yyyy-MM-dd``.

    Month and day are zero-padded.  Uses ``concat`` so that any NULL part
    makes the whole result NULL.
    """
    return F.concat(
        F.lit(century), _col(yy), F.lit("-"), F.lpad(_col(m), 2, "0"), F.lit("-"), F.lpad(_col(d), 2, "0")
    )


def parse_timestamp(c: Column | str, pattern: str, strict: bool = False) -> Column:
    """Parse text against a datetime pattern.

    By default an invalid value gives NULL; with ``strict=True`` it raises an
    error, as ANSI mode does for ``to_timestamp``.
    """
    if strict:
        return F.to_timestamp(_col(c), F.lit(pattern))
    return F.try_to_timestamp(_col(c), F.lit(pattern))


def parse_short_date(c: Column | str, strict: bool = False) -> Column:
    """A ``M/d/yy`` label to a midnight timestamp in year 2000 + yy.

    Parts may carry zero padding (``03/01/20``).  Impossible dates, other
    shapes and extra fields give NULL (or raise with ``strict=True``).
    """
    col = _col(c)
    m = F.regexp_extract(col, SHORT_DATE_PATTERN, 1)
    d = F.regexp_extract(col, SHORT_DATE_PATTERN, 2)
    yy = F.regexp_extract(col, SHORT_DATE_PATTERN, 3)
    iso = parse_timestamp(format_iso_date(yy, m, d), "yyyy-MM-dd", strict=strict)
    if strict:
        return iso
    return F.when(col.rlike(SHORT_DATE_PATTERN), iso)


def difference(a: Column | str, b: Column | str) -> Column:
    """``a - b``; NULL if either side is NULL or the result overflows."""
    return F.try_subtract(_col(a), _col(b))


def apply_scalar_udf(df, col: str, fn: Callable, return_type: DataType | str):
    """Apply a user's Python function to one column, batched through Arrow.

    This is the slow path, kept for functions that have no Spark expression;
    the jobs in this package do not use it.  ``return_type`` is required.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(col, udf(F.col(col)))
