"""Column expressions shared by the staging, model and report layers.

Each function takes and returns a ``Column`` built from Spark's own functions,
so it runs inside whole-stage code generation and Catalyst can fold, prune and
push it down like any other expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkline.schemas import EMAIL_MASK, TRIM_CHARACTERS

ColumnOrName = Column | str

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_string(c: ColumnOrName) -> Column:
    """Trim spaces (including Unicode space separators, not tabs) from both ends.

    NULL stays NULL and a blank value becomes ``''``. Every trimmed character is
    either an ASCII space or outside ASCII, so a value can only change when it
    starts or ends with a space or holds a non-ASCII character (its byte length
    then exceeds its character length). Only those values take the full trim;
    the byte comparisons in the test allocate nothing, which keeps the common
    case close to the cost of a plain scan.
    """
    value = _col(c)
    may_change = value.startswith(" ") | value.endswith(" ") | (F.octet_length(value) != F.length(value))
    return F.when(may_change, F.btrim(value, F.lit(TRIM_CHARACTERS))).otherwise(value)


def normalize_code(c: ColumnOrName) -> Column:
    """Trim, then lower-case: the canonical form of codes such as status or type."""
    return F.lower(clean_string(c))


def safe_cast_numeric(c: ColumnOrName) -> Column:
    """Cast to double, or NULL when the value does not parse."""
    return _col(c).try_cast("double")


def utc_wall_clock(c: ColumnOrName) -> Column:
    """Turn an instant into a zone-free timestamp holding its UTC wall-clock time.

    Computed from microseconds since the epoch, so the result does not depend on
    the session time zone.
    """
    epoch = F.lit(_EPOCH_NTZ).cast("timestamp_ntz")  # parsed from text, so no zone is involved
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def normalize_date(c: ColumnOrName) -> Column:
    """Cast to date; under ANSI mode a malformed value fails the job."""
    return _col(c).cast("date")


def mask_pii(c: ColumnOrName, enabled: bool = True) -> Column:
    """Replace an email's local part with the mask.

    The result is the mask followed by the second ``@``-separated piece of the
    untrimmed value, so ``ab`` gives ``****@`` and ``a@b@c`` gives ``****@b``.
    NULL stays NULL. With ``enabled=False`` the value passes through.
    """
    value = _col(c)
    if not enabled:
        return value
    return F.concat(F.lit(EMAIL_MASK), F.split_part(value, F.lit("@"), F.lit(2)))


def is_terminated(status: ColumnOrName) -> Column:
    """True when the normalized status is ``terminated``; NULL for a NULL status."""
    return normalize_code(status) == F.lit("terminated")


def build_flags(flags: Sequence[tuple[str, Column]]) -> Column:
    """Names of all true conditions, in order; an empty array when none holds.

    A NULL condition counts as false, so the result is never NULL. Each name is a slice of
    length 1 or 0, which Spark compiles; a filter over the array would be interpreted per row.
    """
    if not flags:
        return F.array().cast("array<string>")
    names = [F.slice(F.array(F.lit(name)), 1, F.when(cond, 1).otherwise(0)) for name, cond in flags]
    return names[0] if len(names) == 1 else F.concat(*names)


def has_flags(c: ColumnOrName) -> Column:
    """True when the flag array is not empty."""
    return F.size(_col(c)) > 0


def tenure_days(hire_date: ColumnOrName, as_of: str | dt.date | Column | None = None) -> Column:
    """Whole days from the hire date to ``as_of`` (today when None); negative for a future hire."""
    if as_of is None:
        end = F.current_date()
    elif isinstance(as_of, Column):
        end = as_of
    else:
        end = F.lit(str(as_of)).cast("date")
    return F.datediff(end, _col(hire_date)).cast("int")


def concat_fields(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with a separator; NULL when any part is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c))
    return F.concat(*parts)


def zero_if_null(c: ColumnOrName) -> Column:
    """Replace NULL with 0."""
    return F.coalesce(_col(c), F.lit(0))


def rounded_ratio(num: ColumnOrName, den: ColumnOrName, places: int, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half up to ``places`` decimals, from the exact ratio.

    Works on whole counts with integer arithmetic,
    ``floor((2 * scale * num * 10^p + den) / (2 * den)) / 10^p``, so a tie such
    as 0.285 rounds to 0.29 exactly. NULL when the denominator is 0 or NULL.
    """
    n = _col(num).cast("decimal(38,0)")
    d = _col(den).cast("decimal(38,0)")
    power = 10**places
    top = n * F.lit(2 * scale * power).cast("decimal(38,0)") + d
    twice = d * F.lit(2).cast("decimal(38,0)")
    quotient = ((top - F.pmod(top, twice)) / twice).cast("long")
    return F.when(d > 0, quotient.cast("double") / F.lit(float(power)))


# --- money ---------------------------------------------------------------
#
# Amounts are whole cents held in doubles. Summing the doubles directly makes
# the last digits depend on the order rows arrive in, which differs between
# runs and partitionings. Sums are therefore taken over whole cents as longs,
# which is exact and associative, and turned back into currency at the end.


def cents(amount: ColumnOrName) -> Column:
    """The amount as a whole number of cents (long)."""
    return F.round(_col(amount) * F.lit(100)).cast("long")


def from_cents(total: ColumnOrName) -> Column:
    """A sum of cents back to a currency double; NULL stays NULL."""
    return _col(total).cast("double") / F.lit(100.0)


def money_sum(amount: ColumnOrName) -> Column:
    """Exact sum of amounts, ignoring NULLs; NULL when no amount is present."""
    return from_cents(F.sum(cents(amount)))


def month_start(ts: ColumnOrName) -> Column:
    """First day of the timestamp's month, as a date; NULL for NULL."""
    return F.trunc(_col(ts).cast("date"), "month")


def sorted_distinct(values: ColumnOrName) -> Column:
    """Aggregate: distinct non-NULL values in ascending order."""
    return F.array_sort(F.collect_set(_col(values)))


def in_list(c: ColumnOrName, values: Iterable[str]) -> Column:
    """True when the value is one of ``values``; NULL for NULL."""
    return _col(c).isin(list(values))
