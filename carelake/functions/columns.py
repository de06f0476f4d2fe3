"""Column expressions used by the conforming steps and the analyses.

Every function returns a built-in Spark ``Column`` so that the work stays inside
whole-stage code generation; none of them evaluates Python per row.  Spark runs
with ANSI mode on, so every cast that can meet bad text is a ``try_`` form and
turns unreadable values into null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text forms accepted as timestamps in the exports: an ISO instant in UTC with a
# trailing Z, or a bare calendar date meaning midnight UTC.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

# An integer written in plain digits, with an optional sign.
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_digits(c: ColumnOrName) -> Column:
    """Delete every run of the digits 0-9; nothing else changes, no trimming."""
    return F.regexp_replace(_col(c), "[0-9]+", "")


def lower_key(c: ColumnOrName) -> Column:
    """Lower-case an identifier so ids that differ only in letter case match."""
    return F.lower(_col(c))


def to_bigint_code(c: ColumnOrName) -> Column:
    """Read a code as a decimal number and truncate it toward zero to a bigint.

    Text such as ``'764081857.0'`` gives 764081857 and 17-digit codes stay exact,
    because the value goes through a wide decimal rather than a double.  Empty,
    non-numeric, NaN, infinite or out-of-range values give null.  Numeric input
    (for example a double column) is truncated directly.
    """
    return _col(c).try_cast("decimal(38,18)").try_cast("bigint")


def double_to_bigint(c: ColumnOrName) -> Column:
    """Truncate a double toward zero to a bigint; NaN, infinities and values
    outside the 64-bit range give null."""
    # 2^63 itself would become the largest bigint; NaN counts as larger than any number.
    return F.when(_col(c) < F.lit(2.0**63), _col(c).try_cast("bigint"))


def to_double(c: ColumnOrName) -> Column:
    """Number text as a double; type suffixes (``12d``) and hexadecimal text give null."""
    return F.when(~_col(c).rlike(r"(?i)[0-9.][df]\s*$|0x"), _col(c).try_cast("double"))


def parse_utc_timestamp(c: ColumnOrName) -> Column:
    """Parse export timestamps independently of the session time zone.

    ``'YYYY-MM-DDTHH:MM:SSZ'`` is that UTC instant and ``'YYYY-MM-DD'`` is
    midnight UTC; the date and time must be real (``2021-02-30`` is null).  Any
    other text, including ``'MM/DD/YYYY HH:MM'`` and ``'unknown'``, gives null.
    """
    text = _col(c)
    return (
        F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text, F.lit(_INSTANT_FORMAT)))
        .when(
            text.rlike(ISO_DATE_PATTERN),
            F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")), F.lit(_INSTANT_FORMAT)),
        )
    )


def utc_day(text: ColumnOrName) -> Column:
    """The UTC calendar day of an export timestamp, null when it does not parse.

    The date part of an accepted text already is the UTC day, so this does not
    depend on the session time zone.
    """
    t = _col(text)
    return F.when(parse_utc_timestamp(t).isNotNull(), F.to_date(F.substring(t, 1, 10)))


def value_hash(c: ColumnOrName) -> Column:
    """A 64-bit hash for distinct-count sketches, which would pass over empty text; null stays null."""
    return F.when(_col(c).isNotNull(), F.xxhash64(_col(c)))


def to_money(c: ColumnOrName, precision: int = 12, scale: int = 2) -> Column:
    """Money text as a decimal; unreadable text or overflow gives null."""
    return _col(c).try_cast(f"decimal({precision},{scale})")


def to_whole_number(c: ColumnOrName) -> Column:
    """Integer text as a bigint; text that is not a plain integer gives null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """``part * 100 / total`` as a double, null when the total is zero."""
    return F.try_divide(_col(part) * F.lit(100), _col(total)).cast("double")


def category_label(*cols: ColumnOrName, sep: str = " - ", null_text: str = "None") -> Column:
    """Join category values into a chart label, writing a missing part as 'None'."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit(null_text)) for c in cols])


def percent_text(pct: ColumnOrName, decimals: int = 1) -> Column:
    """A percentage rounded half-up to ``decimals`` places, followed by '%';
    null when the percentage is null."""
    p = _col(pct)
    return F.when(p.isNotNull(), F.format_string(f"%.{decimals}f%%", F.round(p, decimals)))


def column_prefix(c: ColumnOrName) -> Column:
    """The warehouse column prefix of a pathology value: lower case, spaces and '-'
    as '_', parentheses removed; a null value is named 'null'."""
    cleaned = F.regexp_replace(F.regexp_replace(F.lower(_col(c)), "[ -]", "_"), "[()]", "")
    return F.coalesce(cleaned, F.lit("null"))


def normalize_name(name: str | None) -> str:
    """Python twin of :func:`column_prefix`, used to name pivoted columns."""
    if name is None:
        return "null"
    out = name.lower().replace(" ", "_").replace("-", "_")
    return out.replace("(", "").replace(")", "")
