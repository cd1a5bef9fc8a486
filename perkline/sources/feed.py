"""Delivered CSV files held as lines: parsing by header name, bad lines and schema drift.

``feed_lines`` has one row per line of a delivered file (``file_name``,
``line_number``, ``line``). Line 1 of each file is its header. Each data line is
joined to its file's header (one row per file, so the join is broadcast when the
file list is small and skew-split when one file is huge), split into fields,
and bound to the contract's columns by exact header name.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkline.functions.csv_text import (
    empty_as_null,
    parse_decimal,
    parse_instant,
    parse_integer,
    parse_iso_date,
    split_fields,
    unquote,
)
from perkline.schemas import FEED_CONTRACTS

# Delivery time written in file names: ..._<YYYYMMDDTHHMM>Z_...
_DELIVERY_STAMP = r"_([0-9]{8}T[0-9]{4})Z_"

Parser = Callable[[Column], Column]


def _parser(data_type: T.DataType) -> Parser | None:
    """How a typed contract column is read from its text field; None for text columns."""
    if isinstance(data_type, T.DoubleType):
        return parse_decimal
    if isinstance(data_type, T.LongType):
        return parse_integer
    if isinstance(data_type, T.DateType):
        return parse_iso_date
    if isinstance(data_type, T.TimestampType):
        return parse_instant
    return None


def delivered_at(file_name: Column) -> Column:
    """The UTC delivery time written in a delivered file's name."""
    stamp = F.regexp_extract(file_name, _DELIVERY_STAMP, 1)
    return F.when(stamp != "", F.try_to_timestamp(F.concat(stamp, F.lit("Z")), F.lit("yyyyMMdd'T'HHmmX")))


def file_kind(file_name: Column) -> Column:
    """The folder after ``landing/``: the kind of records a file holds."""
    return F.regexp_extract(file_name, r"^landing/([^/]+)/", 1)


def _kind_lines(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(F.col("file_name").startswith(f"landing/{kind}/"))


def file_headers(lines: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: its header fields and, for each of ``columns``, its 1-based position (0 if absent)."""
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), unquote).alias("header")
    )
    return headers.select(
        "file_name",
        "header",
        F.size("header").alias("n_header"),
        *[F.array_position(F.col("header"), F.lit(c)).cast("int").alias(f"_pos_{c}") for c in columns],
    )


def with_headers(lines: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Data lines (line_number > 1) with their fields, joined to their file's header row.

    Header work (splitting, finding each column's position) happens once per
    file; each data line only splits itself and indexes its fields.
    """
    data = lines.where(F.col("line_number") > 1).select(
        "file_name", "line_number", "line", split_fields(F.col("line")).alias("fields")
    )
    return data.join(file_headers(lines, columns), on="file_name", how="inner")


def _bound(field_name: str) -> Column:
    """The unquoted field under header name ``field_name``, NULL if absent or empty."""
    pos = F.col(f"_pos_{field_name}")
    raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return empty_as_null(unquote(raw))


def is_record() -> Column:
    """A data line: not empty and with as many fields as its header."""
    return (F.col("line") != "") & (F.size("fields") == F.col("n_header"))


def bound_records(lines: DataFrame, kind: str) -> DataFrame:
    """Data lines of ``kind`` files bound to the contract's columns as text (``_raw_<name>``)."""
    contract = FEED_CONTRACTS[kind]
    names = tuple(f.name for f in contract.fields)
    rows = with_headers(_kind_lines(lines, kind), names).where(is_record())
    return rows.select(
        "file_name",
        "line_number",
        *[_bound(name).alias(f"_raw_{name}") for name in names],
    )


def ingest_feed(lines: DataFrame, kind: str) -> DataFrame:
    """Typed rows of delivered ``kind`` files, with each row's delivery time and position.

    Columns bind by exact header name; absent columns and empty fields are NULL;
    extra columns are ignored. Text keeps the field exactly; typed columns that
    do not parse are NULL.
    """
    contract = FEED_CONTRACTS[kind]
    bound = bound_records(lines, kind)
    cols = []
    for f in contract.fields:
        raw = F.col(f"_raw_{f.name}")
        parse = _parser(f.dataType)
        cols.append((parse(raw) if parse else raw).cast(f.dataType).alias(f.name))
    return bound.select(
        "file_name", "line_number", delivered_at(F.col("file_name")).alias("delivered_at"), *cols
    )


def feed_bad_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are empty or whose field count differs from the header."""
    rows = with_headers(lines)
    reason = F.when(F.col("line") == "", F.lit("blank_line")).when(
        F.size("fields") != F.col("n_header"), F.lit("field_count")
    )
    return rows.select("file_name", "line_number", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_schema_drift(lines: DataFrame, kinds: Sequence[str] = tuple(FEED_CONTRACTS)) -> DataFrame:
    """Per file of ``kinds``: missing contract columns and unparsable typed values (errors), extra columns (warnings)."""
    parts = []
    for kind in kinds:
        contract = FEED_CONTRACTS[kind]
        names = F.array(*[F.lit(f.name) for f in contract.fields])
        kind_lines = _kind_lines(lines, kind)
        headers = file_headers(kind_lines)
        missing = headers.select(
            "file_name",
            F.lit("missing_column").alias("check_name"),
            F.explode(F.array_except(names, F.col("header"))).alias("column_name"),
            F.lit("error").alias("severity"),
        )
        extra = headers.select(
            "file_name",
            F.lit("extra_column").alias("check_name"),
            F.explode(F.array_except(F.col("header"), names)).alias("column_name"),
            F.lit("warn").alias("severity"),
        )
        typed = [(f.name, _parser(f.dataType)) for f in contract.fields if _parser(f.dataType)]
        bound = bound_records(lines, kind)
        bad_counts = bound.groupBy("file_name").agg(
            *[
                F.count_if(F.col(f"_raw_{name}").isNotNull() & parse(F.col(f"_raw_{name}")).isNull()).alias(name)
                for name, parse in typed
            ]
        )
        mismatch = bad_counts.select(
            "file_name",
            F.explode(
                F.array_compact(F.array(*[F.when(F.col(name) > 0, F.lit(name)) for name, _ in typed]))
            ).alias("column_name"),
        ).select(
            "file_name",
            F.lit("type_mismatch").alias("check_name"),
            "column_name",
            F.lit("error").alias("severity"),
        )
        parts += [missing, extra, mismatch]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Equivalent SQL (DuckDB dialect) over ``feed_lines``. DuckDB has no look-ahead
# in its regular expressions, so commas inside quotes are protected by
# splitting each line at quotes and masking the commas of every second piece.
def _unquote_sql(x: str) -> str:
    return (
        f"case when length({x}) >= 2 and starts_with({x}, '\"') and ends_with({x}, '\"') "
        f"then replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') else {x} end"
    )


FEED_CTES_SQL = f"""feed_split as (
  select file_name, line_number, line,
         list_transform(
           string_split(array_to_string(list_transform(string_split(line, '"'),
             lambda p, i: case when i % 2 = 0 then replace(p, ',', chr(1)) else p end), '"'), ','),
           lambda f: replace(f, chr(1), ',')) as fields
  from feed_lines
),
feed_headers as (
  select file_name, list_transform(fields, lambda f: {_unquote_sql('f')}) as header
  from feed_split where line_number = 1
),
feed_data as (
  select d.file_name, d.line_number, d.line, d.fields, h.header
  from feed_split d join feed_headers h on d.file_name = h.file_name
  where d.line_number > 1
),
feed_records as (
  select * from feed_data where line != '' and len(fields) = len(header)
)"""


def _bound_sql(name: str) -> str:
    return f"nullif({_unquote_sql(f'fields[list_position(header, {chr(39)}{name}{chr(39)})]')}, '')"


def _parsed_sql(raw: str, data_type: T.DataType) -> str:
    from perkline.functions.csv_text import (
        DATE_PATTERN,
        DECIMAL_PATTERN,
        INTEGER_PATTERN,
        LOCAL_TIMESTAMP_PATTERN,
        ZONED_TIMESTAMP_PATTERN,
    )

    if isinstance(data_type, T.DoubleType):
        v = f"trim({raw}, ' ')"
        return f"case when regexp_matches({v}, '{DECIMAL_PATTERN}') then try_cast({v} as double) end"
    if isinstance(data_type, T.LongType):
        v = f"trim({raw}, ' ')"
        return f"case when regexp_matches({v}, '{INTEGER_PATTERN}') then try_cast({v} as bigint) end"
    if isinstance(data_type, T.DateType):
        return f"case when regexp_matches({raw}, '{DATE_PATTERN}') then try_cast({raw} as date) end"
    if isinstance(data_type, T.TimestampType):
        return (
            f"case when regexp_matches({raw}, '{ZONED_TIMESTAMP_PATTERN}') then try_cast({raw} as timestamptz) "
            f"when regexp_matches({raw}, '{LOCAL_TIMESTAMP_PATTERN}') "
            f"then try_cast(replace({raw}, ' ', 'T') || 'Z' as timestamptz) end"
        )
    return raw


_DELIVERED_AT_SQL = (
    "case when regexp_extract(file_name, '_([0-9]{8}T[0-9]{4})Z_', 1) != '' "
    "then timezone('UTC', strptime(regexp_extract(file_name, '_([0-9]{8}T[0-9]{4})Z_', 1), '%Y%m%dT%H%M')) end"
)


def ingest_feed_select_sql(kind: str) -> str:
    """SELECT of the typed rows of ``kind`` files, over the feed CTEs."""
    cols = ",\n       ".join(
        f"{_parsed_sql(_bound_sql(f.name), f.dataType)} as {f.name}" for f in FEED_CONTRACTS[kind].fields
    )
    return (
        f"select file_name, line_number, {_DELIVERED_AT_SQL} as delivered_at,\n       {cols}\n"
        f"from feed_records where starts_with(file_name, 'landing/{kind}/')"
    )


INGEST_FEED_TRANSACTIONS_SQL = f"with {FEED_CTES_SQL}\n{ingest_feed_select_sql('transactions')}"
INGEST_FEED_EMPLOYEES_SQL = f"with {FEED_CTES_SQL}\n{ingest_feed_select_sql('employees')}"
INGEST_FEED_ACCOUNTS_SQL = f"with {FEED_CTES_SQL}\n{ingest_feed_select_sql('benefit_accounts')}"

FEED_BAD_LINES_SQL = f"""with {FEED_CTES_SQL}
select file_name, line_number, line,
       case when line = '' then 'blank_line' else 'field_count' end as reason
from feed_data where line = '' or len(fields) != len(header)"""


def _drift_sql() -> str:
    contract_rows = ", ".join(
        f"('{kind}', '{f.name}', {'true' if _parser(f.dataType) else 'false'})"
        for kind, contract in FEED_CONTRACTS.items()
        for f in contract.fields
    )
    mismatch = []
    for kind, contract in FEED_CONTRACTS.items():
        for f in contract.fields:
            if _parser(f.dataType) is None:
                continue
            raw = _bound_sql(f.name)
            mismatch.append(
                f"select file_name, 'type_mismatch' as check_name, '{f.name}' as column_name, 'error' as severity "
                f"from feed_records where starts_with(file_name, 'landing/{kind}/') group by file_name "
                f"having count(*) filter (where {raw} is not null and ({_parsed_sql(raw, f.dataType)}) is null) > 0"
            )
    return f"""with {FEED_CTES_SQL},
contract(kind, name, typed) as (values {contract_rows}),
file_kinds as (select file_name, header, regexp_extract(file_name, '^landing/([^/]+)/', 1) as kind from feed_headers)
select h.file_name, 'missing_column' as check_name, c.name as column_name, 'error' as severity
from file_kinds h join contract c on h.kind = c.kind where not list_contains(h.header, c.name)
union all
select distinct h.file_name, 'extra_column', u.name, 'warn'
from file_kinds h, unnest(h.header) as u(name)
where h.kind in (select kind from contract)
  and not exists (select 1 from contract c where c.kind = h.kind and c.name = u.name)
union all
""" + "\nunion all\n".join(mismatch)


FEED_SCHEMA_DRIFT_SQL = _drift_sql()
