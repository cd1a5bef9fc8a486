"""Column expressions for reading comma-separated text held in a string column.

Fields split at commas outside double quotes; a field wrapped in quotes loses
them and its doubled quotes read as one. Lines without any quote take a plain
split, so quotes are only looked at where there are some.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands for a comma between fields while a line is split; no text file holds it.
_BETWEEN_FIELDS = "\x00"

# Plain decimal number with an optional sign, e.g. -12.50 or 7.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ISO date, YYYY-MM-DD.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO date-time with 'T', followed by 'Z' or a +HH:MM / -HH:MM offset.
ZONED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"
# ISO date-time with 'T' or a space and no zone, read as UTC.
LOCAL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """The raw fields of a CSV line (quotes still in place), trailing empty fields kept."""
    plain = F.split(line, ",", -1)
    # Of the pieces between quotes, the first, third and so on lie outside them.
    marked = F.transform(
        F.split(line, '"', -1),
        lambda piece, at: F.when(at % 2 == 0, F.replace(piece, F.lit(","), F.lit(_BETWEEN_FIELDS))).otherwise(piece),
    )
    quoted = F.split(F.array_join(marked, '"'), _BETWEEN_FIELDS, -1)
    return F.when(F.instr(line, '"') == 0, plain).otherwise(quoted)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and read doubled quotes as one; other fields are unchanged."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    wrapped = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def empty_as_null(field: Column) -> Column:
    """An empty field is NULL."""
    return F.when(field != "", field)


def strip_spaces(field: Column) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.btrim(field, F.lit(" "))


def parse_decimal(field: Column) -> Column:
    """A plain decimal number (spaces around allowed) as a double, else NULL."""
    v = strip_spaces(field)
    return F.when(v.rlike(DECIMAL_PATTERN), v.try_cast("double"))


def parse_integer(field: Column) -> Column:
    """A whole number (spaces around allowed) as a long, else NULL."""
    v = strip_spaces(field)
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("long"))


def parse_iso_date(field: Column) -> Column:
    """A valid YYYY-MM-DD calendar date, else NULL."""
    return F.when(field.rlike(DATE_PATTERN), F.try_to_date(field, "yyyy-MM-dd"))


def parse_instant(field: Column) -> Column:
    """An ISO date-time with a zone as that instant, or without a zone as UTC; else NULL.

    The zone is always written into the parsed text, so the result does not
    depend on the session time zone.
    """
    zoned = F.try_to_timestamp(field, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    local = F.try_to_timestamp(
        F.concat(F.translate(field, " ", "T"), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")
    )
    return F.when(field.rlike(ZONED_TIMESTAMP_PATTERN), zoned).when(field.rlike(LOCAL_TIMESTAMP_PATTERN), local)
