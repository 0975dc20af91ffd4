"""Raw crash feed lines: parsing, validation and binding to the typed tables.

Feed files land after the typed tables were loaded.  Each row of the feed
table is one line of one delivered file (file_name, line_no, line,
arrived_at); line 1 of a file is its header.  Everything here is a column
expression over the ``line`` column, so parsing runs inside whole-stage code
generation on the executors with no Python in the loop.

Splitting rule: fields are separated by commas; a field that starts with a
double quote runs to the next double quote, loses both quotes and keeps any
commas inside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType

from crashlens.functions.columns import int_text, is_bad_decimal_text, is_bad_int_text
from crashlens.sources.schemas import TABLE_KEYS, TABLE_NAMES, TABLE_SCHEMAS

PROVENANCE = ["file_name", "line_no", "arrived_at"]

# Each field is preceded by a comma once one is put in front of the line.
_FIELD = r',("[^"]*"|[^,]*)'

STATUSES = ["ok", "empty", "field_count", "bad_integer", "bad_float", "missing_key", "unknown_kind"]


def file_kind(file_name: Column | str = "file_name") -> Column:
    """The table kind of a feed file: the text of its name before the first '_'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "_", 1)


def extract_date(file_name: Column | str = "file_name") -> Column:
    """The extract date of a feed file: the eight digits after the first '_' as yyyymmdd."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, "^[^_]*_([0-9]{8})", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def of_kind(feed: DataFrame, kind: str) -> DataFrame:
    """Feed rows of one kind's files.

    The prefix adds nothing to the condition, but a scan can skip parts of a table by it.
    """
    return feed.where(F.col("file_name").startswith(kind) & (file_kind("file_name") == kind))


def split_fields(line: Column | str = "line") -> Column:
    """The fields of a line as an array of strings, quotes removed.

    Lines without a double quote - nearly all of them - are cut at every
    comma by the plain string split.  Lines with a quote go through one
    regular-expression pass that keeps quoted commas inside their field, and
    one array pass that strips the quotes.  Both give the same fields for a
    line without quotes.
    """
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), F.substring(f, 2, F.length(f) - 2)
        ).otherwise(f),
    )
    return F.when(c.contains('"'), quoted).otherwise(F.split(c, ",", -1))


def data_lines(feed: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """Feed rows after each file's header line, tagged with table_name and fields; of all kinds by default."""
    lines = feed.where(F.col("line_no") > 1).withColumn("table_name", file_kind("file_name"))
    if kinds:
        lines = lines.where(F.col("table_name").isin(kinds))
    # Exploding the one array keeps it a column: a filter on the fields would otherwise cut the line again for each of them.
    return lines.select("*", F.explode(F.array(split_fields("line"))).alias("fields"))


def _status_for(kind: str, fields: Column, line: Column) -> Column:
    schema = TABLE_SCHEMAS[kind]
    bad_int = F.lit(False)
    bad_float = F.lit(False)
    for i, f in enumerate(schema.fields):
        value = F.get(fields, i)
        if isinstance(f.dataType, IntegerType):
            bad_int = bad_int | F.coalesce(is_bad_int_text(value), F.lit(False))
        elif isinstance(f.dataType, FloatType):
            bad_float = bad_float | F.coalesce(is_bad_decimal_text(value), F.lit(False))
    return (
        F.when(line == "", "empty")
        .when(F.size(fields) != len(schema.fields), "field_count")
        .when(bad_int, "bad_integer")
        .when(bad_float, "bad_float")
        .when(F.get(fields, 0) == "", "missing_key")
        .otherwise("ok")
    )


def line_status(table_name: Column, fields: Column, line: Column) -> Column:
    """First defect of a data line, or 'ok'.

    'empty' (empty line), 'field_count' (not the kind's declared column count),
    'bad_integer' (an int column holds something other than an optional sign
    and ASCII digits within 32 bits), 'bad_float' (the blood-alcohol result is
    not a decimal number), 'missing_key' (empty first field), 'unknown_kind'
    (a file of none of the six kinds), else 'ok'.
    """
    expr = None
    for kind in TABLE_NAMES:
        expr = (F.when(table_name == kind, _status_for(kind, fields, line)) if expr is None
                else expr.when(table_name == kind, _status_for(kind, fields, line)))
    return expr.otherwise("unknown_kind")


def validate_lines(feed: DataFrame) -> DataFrame:
    """Every delivered data line with its kind and status.

    Columns: file_name, line_no, arrived_at, table_name, status.
    """
    lines = data_lines(feed)
    return lines.select(
        *PROVENANCE, "table_name", line_status(F.col("table_name"), F.col("fields"), F.col("line")).alias("status")
    )


def quarantine(feed: DataFrame) -> DataFrame:
    """Defective data lines with their status and source, for the quarantine table."""
    lines = data_lines(feed)
    checked = lines.withColumn("status", line_status(F.col("table_name"), F.col("fields"), F.col("line")))
    return checked.where(F.col("status") != "ok").select(*PROVENANCE, "table_name", "status", "line")


def bind_fields(fields: Column, kind: str) -> list[Column]:
    """Typed columns of ``kind`` from a fields array, bound by position.

    Missing trailing fields and empty fields are NULL; extra fields are
    ignored; an int field that is not a valid 32-bit integer is NULL.
    """
    out = []
    for i, f in enumerate(TABLE_SCHEMAS[kind].fields):
        text = F.nullif(F.get(fields, i), F.lit(""))
        if isinstance(f.dataType, IntegerType):
            value = int_text(text)
        elif isinstance(f.dataType, FloatType):
            value = F.when(~is_bad_decimal_text(text), text.try_cast("float"))
        else:
            value = text
        out.append(value.cast(f.dataType).alias(f.name))
    return out


def typed_lines(feed: DataFrame, kind: str) -> DataFrame:
    """Data lines of one kind's files parsed into that kind's declared columns,
    with the source file name, line number and arrival time in front."""
    lines = data_lines(feed, [kind]).where(F.col("line") != "")
    return lines.select(*PROVENANCE, *bind_fields(F.col("fields"), kind))


def valid_records(feed: DataFrame, kind: str) -> DataFrame:
    """Valid records of one kind, with provenance."""
    lines = data_lines(feed, [kind])
    ok = lines.where(line_status(F.col("table_name"), F.col("fields"), F.col("line")) == "ok")
    return ok.select(*PROVENANCE, *bind_fields(F.col("fields"), kind))


def applicable_records(feed: DataFrame, kind: str) -> DataFrame:
    """Valid records of one kind whose key has no NULL part, with provenance."""
    cond = F.lit(True)
    for k in TABLE_KEYS[kind]:
        cond = cond & F.col(k).isNotNull()
    return valid_records(feed, kind).where(cond)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Each (file_name, line_no) once, at its earliest arrival; redeliveries dropped.

    The earliest copy is picked with a ``min`` over (arrived_at, line), which
    combines map-side, so a file delivered many times costs one row per task.
    """
    first = feed.groupBy("file_name", "line_no").agg(F.min(F.struct("arrived_at", "line")).alias("_first"))
    return first.select(
        "file_name", "line_no", F.col("_first.line").alias("line"), F.col("_first.arrived_at").alias("arrived_at")
    )
