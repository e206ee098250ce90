"""Positional parsing of delivered extract lines.

``extract_lines`` holds one row per line of every delivered CSV chunk:
``file_name`` (``<extract>/<delivery date>/chunk-NNNNN.csv``),
``delivered_at``, ``line_no`` (1-based, line 1 is a header) and ``line``.

Rules applied to every data line:

* one trailing carriage return is removed;
* the rest splits on every comma (quotes are ordinary characters);
* the field count must equal the extract's, and each field must be valid
  for its column: empty means NULL, integers are an optional minus and
  digits within range, dates are real ``yyyy-mm-dd`` days, text is kept
  exactly and may not exceed its width.

A rejected line gets the reason ``field_count``, or for the leftmost invalid
field ``bad_integer``, ``bad_date`` or ``too_long``.

All of it is one projection over the lines: no shuffle, no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import broadcast_if_few_rows
from strata.sources.schemas import EXTRACTS, ExtractSpec, FieldSpec

_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FILE_LIST_ROWS = 1_000_000  # largest file list we broadcast


def extract_of(file_name: Column) -> Column:
    """The extract a file belongs to: the part of its name before the first slash."""
    return F.split(file_name, "/", -1).getItem(0)


def delivery_date_of(file_name: Column) -> Column:
    """The delivery date in a file name: the part between the first two slashes."""
    return F.try_to_date(F.split(file_name, "/", -1).getItem(1), "yyyy-MM-dd")


def line_body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def _fields(line: Column) -> Column:
    return F.split(line_body(line), ",", -1)


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def _typed(field: Column, spec: FieldSpec) -> Column:
    text = F.nullif(field, F.lit(""))
    if spec.kind == "string":
        return text
    if spec.kind in ("int", "bigint"):
        return F.when(text.rlike(_INT_PATTERN), text.try_cast(spec.kind))
    return F.when(text.rlike(_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _field_error(field: Column, spec: FieldSpec) -> Column:
    """Reject reason of one field, NULL when the field is valid."""
    empty = field == F.lit("")
    if spec.kind == "string":
        return F.when(~empty & (F.length(field) > spec.max_length), F.lit("too_long"))
    if spec.kind in ("int", "bigint"):
        return F.when(~empty & _typed(field, spec).isNull(), F.lit("bad_integer"))
    return F.when(~empty & _typed(field, spec).isNull(), F.lit("bad_date"))


def reject_reason(spec: ExtractSpec, fields: Column) -> Column:
    """Why a data line of ``spec`` is rejected; NULL when it is accepted."""
    errors = [_field_error(_field(fields, i), f) for i, f in enumerate(spec.fields)]
    return F.when(F.size(fields) != len(spec.fields), F.lit("field_count")).otherwise(F.coalesce(*errors))


def reject_reason_by_extract(extract: Column, fields: Column) -> Column:
    """:func:`reject_reason` for lines of any extract, chosen by ``extract``.

    Lines of an unknown extract have no layout and are never rejected here.
    """
    out = None
    for name, spec in EXTRACTS.items():
        branch = reject_reason(spec, fields)
        out = F.when(extract == name, branch) if out is None else out.when(extract == name, branch)
    return out


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_fields``: the line split into its fields, computed once per line."""
    return lines.withColumn("_fields", _fields(F.col("line")))


def parse_lines(lines: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Data lines of one extract with their reject reason and typed fields.

    Columns: file_name, delivered_at, line_no, line, reason, then the
    extract's columns (meaningful only where reason is NULL). Each field is
    converted once; the reason is read off the converted values.
    """
    fields = F.col("_fields")
    typed = with_fields(lines.filter(F.col("line_no") != 1)).select(
        "file_name",
        "delivered_at",
        "line_no",
        "line",
        F.size(fields).alias("_count"),
        *[_field(fields, i).alias(f"_raw{i}") for i in range(len(spec.fields))],
        *[_typed(_field(fields, i), f).alias(f.name) for i, f in enumerate(spec.fields)],
    )
    errors = [_error_of(F.col(f"_raw{i}"), F.col(f.name), f) for i, f in enumerate(spec.fields)]
    reason = F.when(F.col("_count") != len(spec.fields), F.lit("field_count")).otherwise(F.coalesce(*errors))
    return typed.select("file_name", "delivered_at", "line_no", "line", reason.alias("reason"), *spec.columns)


def _error_of(raw: Column, value: Column, spec: FieldSpec) -> Column:
    """Reject reason of one field given its text and converted value."""
    filled = raw != F.lit("")
    if spec.kind == "string":
        return F.when(filled & (F.length(raw) > spec.max_length), F.lit("too_long"))
    reason = "bad_integer" if spec.kind in ("int", "bigint") else "bad_date"
    return F.when(filled & value.isNull(), F.lit(reason))


def delivered_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file copy: file_name, delivered_at, extract, delivery_date.

    The copies are selected through a one-element array, which filters do
    not cross; a filter on the date would otherwise parse it for every line.
    """
    return (
        lines.select("file_name", "delivered_at")
        .distinct()
        .select(F.inline(F.array(F.struct("file_name", "delivered_at"))))
        .select(
            "file_name",
            "delivered_at",
            extract_of(F.col("file_name")).alias("extract"),
            delivery_date_of(F.col("file_name")).alias("delivery_date"),
        )
    )


def chosen_files(
    lines: DataFrame,
    extracts: list[str] | None = None,
    delivery_date: object | None = None,
) -> DataFrame:
    """The file copies to load: one per file name, of the chosen delivery.

    A file delivered more than once is read from its first arrival only.
    ``delivery_date`` may be one date for all extracts or a mapping from
    extract to date; a missing date means the latest delivery present for
    that extract.
    """
    files = delivered_files(lines)
    if extracts is not None:
        files = files.filter(F.col("extract").isin(extracts))
    first = files.groupBy("file_name", "extract", "delivery_date").agg(
        F.min("delivered_at").alias("delivered_at")
    )
    latest = F.max("delivery_date").over(Window.partitionBy("extract"))
    wanted = _wanted_date(delivery_date)
    target = latest if wanted is None else F.coalesce(wanted, latest)
    return first.withColumn("_target", target).filter(F.col("delivery_date") == F.col("_target")).drop("_target")


def _wanted_date(delivery_date: object | None) -> Column | None:
    if delivery_date is None:
        return None
    if isinstance(delivery_date, dict):
        if not delivery_date:
            return None
        out = None
        for name, day in delivery_date.items():
            value = F.lit(day).cast("date")
            cond = F.col("extract") == name
            out = F.when(cond, value) if out is None else out.when(cond, value)
        return out
    return F.lit(delivery_date).cast("date")


def chosen_delivery_lines(
    lines: DataFrame,
    extracts: list[str] | None = None,
    delivery_date: object | None = None,
) -> DataFrame:
    """Lines of the chosen delivery of the given extracts, one copy per file.

    The file list is small (one row per file); after its size is checked it
    is broadcast, so the lines themselves are filtered without a shuffle.
    """
    if extracts is not None and len(extracts) == 1:
        lines = _lines_of(lines, extracts[0])
    return lines.join(_file_list(lines, extracts, delivery_date), ["file_name", "delivered_at"], "inner")


def _lines_of(lines: DataFrame, extract: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(f"{extract}/"))


def _file_list(lines: DataFrame, extracts: list[str] | None, delivery_date: object | None) -> DataFrame:
    files = chosen_files(lines, extracts, delivery_date).select("file_name", "delivered_at", "extract", "delivery_date")
    return broadcast_if_few_rows(files, _FILE_LIST_ROWS)


def parse_extract(
    lines: DataFrame, extract: str, delivery_date: object | None = None
) -> DataFrame:
    """Parsed data lines of the chosen delivery of one extract.

    Columns as :func:`parse_lines` plus ``extract`` and ``delivery_date``.
    """
    spec = EXTRACTS[extract]
    chosen = chosen_delivery_lines(lines, [extract], delivery_date)
    parsed = parse_lines(chosen, spec)
    return parsed


def rows_where(df: DataFrame, accepted: bool) -> DataFrame:
    """Rows of parsed lines whose ``reason`` is NULL (accepted) or not (rejected).

    A plain filter on ``reason`` would be pushed below the projection that
    splits each line, and the split would then be repeated for every field
    the reason reads. Selecting through a one-element array (a generator,
    which filters do not cross) keeps the per-line work in one place.
    """
    def keep(row: Column) -> Column:
        return row["reason"].isNull() if accepted else row["reason"].isNotNull()

    return df.select(F.inline(F.filter(F.array(F.struct(*df.columns)), keep)))


def split_rejects(parsed: DataFrame, extract: str) -> tuple[DataFrame, DataFrame]:
    """Typed accepted rows and rejected lines (file_name, line_no, line, reason) of parsed lines."""
    rejected = rows_where(parsed, accepted=False).select("file_name", "line_no", "line", "reason")
    return accepted_rows(parsed, extract), rejected


def accepted_rows(parsed: DataFrame, extract: str) -> DataFrame:
    """Typed rows of the accepted lines, in the extract's column order."""
    return accepted_lines(parsed).select(*EXTRACTS[extract].columns)


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Accepted lines with all columns of the parsed ones."""
    return rows_where(parsed, accepted=True)


def parse_all(
    lines: DataFrame, delivery_date: object | None = None, extracts: list[str] | None = None
) -> DataFrame:
    """Data lines of the chosen deliveries of several extracts.

    Columns: extract, delivery_date, file_name, line_no, line and reason.
    :func:`typed_rows` reads the typed values of one extract from them.
    Each extract is checked by a projection of its own: one that holds the
    rules of all is too long for Java to compile and takes far more time
    than reading the lines once per extract.
    """
    names = list(EXTRACTS) if extracts is None else extracts
    files = _file_list(lines, names, delivery_date)

    def parsed(name: str) -> DataFrame:
        chosen = _lines_of(lines, name).filter(F.col("line_no") != 1).join(files, ["file_name", "delivered_at"])
        reason = reject_reason(EXTRACTS[name], F.col("_fields")).alias("reason")
        return with_fields(chosen).select("extract", "delivery_date", "file_name", "line_no", "line", reason)

    return reduce(DataFrame.unionByName, [parsed(name) for name in names])


def typed_rows(parsed: DataFrame, extract: str) -> DataFrame:
    """Accepted rows of one extract from stored :func:`parse_all` output, typed by position."""
    spec = EXTRACTS[extract]
    fields = F.col("_fields")
    mine = with_fields(parsed.filter((F.col("extract") == extract) & F.col("reason").isNull()))
    return mine.select(*[_typed(_field(fields, i), f).alias(f.name) for i, f in enumerate(spec.fields)])


def rejected_lines(
    lines: DataFrame, delivery_date: object | None = None, extracts: list[str] | None = None
) -> DataFrame:
    """Every rejected data line of the chosen deliveries, with its reason.

    Columns: extract, file_name, line_no, line, reason. One pass over the
    lines serves all extracts.
    """
    names = list(EXTRACTS) if extracts is None else extracts
    chosen = chosen_delivery_lines(lines, names, delivery_date)
    fields = F.col("_fields")
    return (
        with_fields(chosen.filter(F.col("line_no") != 1))
        .select(
            F.col("extract"),
            "file_name",
            "line_no",
            "line",
            reject_reason_by_extract(F.col("extract"), fields).alias("reason"),
        )
    ).transform(lambda df: rows_where(df, accepted=False))


def delivery_manifest(lines: DataFrame) -> DataFrame:
    """Inventory of every delivered file copy.

    One row per (file_name, delivered_at): extract, delivery_date,
    data_lines, rejected_lines, is_repeat (the same file name arrived
    earlier) and arrived_late (a file of the same extract with a later
    delivery date arrived earlier). The lines are aggregated once, map-side
    combined; the flags are windows over the small per-file table.
    """
    extract = extract_of(F.col("file_name"))
    fields = F.col("_fields")
    data = F.col("line_no") != 1
    per_file = (
        with_fields(lines).select(
            "file_name",
            "delivered_at",
            data.alias("_data"),
            (data & reject_reason_by_extract(extract, fields).isNotNull()).alias("_rejected"),
        )
        .groupBy("file_name", "delivered_at")
        .agg(
            F.count_if("_data").cast("long").alias("data_lines"),
            F.count_if("_rejected").cast("long").alias("rejected_lines"),
        )
        .withColumn("extract", extract_of(F.col("file_name")))
        .withColumn("delivery_date", delivery_date_of(F.col("file_name")))
    )
    first_arrival = F.min("delivered_at").over(Window.partitionBy("file_name"))
    later_deliveries = (
        Window.partitionBy("extract")
        .orderBy(F.unix_date("delivery_date"))
        .rangeBetween(1, Window.unboundedFollowing)
    )
    earliest_later = F.min("delivered_at").over(later_deliveries)
    return per_file.select(
        "file_name",
        "delivered_at",
        "extract",
        "delivery_date",
        "data_lines",
        "rejected_lines",
        (F.col("delivered_at") > first_arrival).alias("is_repeat"),
        F.coalesce(earliest_later < F.col("delivered_at"), F.lit(False)).alias("arrived_late"),
    )
