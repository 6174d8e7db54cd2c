"""Raw trip files as lines, and the three ways the loads read them.

Input is a table of lines ``(filename, line_no, line)``, one row per
physical line of each file, line 1 being the header. The headers are written
as a small table first, so that Spark knows their size and sends them to the
lines; only with very many files are lines shuffled, by file and line number.

The three readings of a file:

- *typed by name* (:func:`typed_by_name`): header names bind types, blank
  lines and header copies are skipped, ``NA`` and empty are null, a zero
  fraction is accepted in integers, rows with extra fields or rejected
  values are left out.
- *strict by position* (:func:`strict_checks`): every line after the header
  is a row, it must have exactly the header's field count, and each field
  must fit the rowstore type at its position; one bad row rejects the file.
- *external table* (:func:`external_rows`): every line after the header is a
  row, extra trailing values are ignored, fewer fields or a rejected value is
  an error, and a file with any error yields nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.functions import csvline as C
from loadstone.sources import trips as T
from loadstone.workspace import ensure_checkpoint_dir, stored

HEADER_COPIES = 16
"""Parts that a file's lines are dealt to where headers are not broadcast."""


def base_name(filename: Column) -> Column:
    """The file name without directory or ``.gz``."""
    return F.regexp_replace(F.regexp_extract(filename, r"([^/]*)$", 1), r"\.gz$", "")


def with_headers(lines: DataFrame) -> DataFrame:
    """Lines with ``text`` (carriage return removed), the file's ``header``
    text, its column ``names`` (split once per file, on the header side of
    the join) and the file's ``service``."""
    cleaned = lines.select("filename", "line_no", C.strip_cr(F.col("line")).alias("text"))
    headers = stored(cleaned.where(F.col("line_no") == 1).select(
        "filename", F.col("text").alias("header"), header_names(F.col("text")).alias("names")), "headers")
    copies = headers.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(HEADER_COPIES - 1))))
    dealt = cleaned.withColumn("_part", F.pmod("line_no", F.lit(HEADER_COPIES)).cast("int"))
    return dealt.join(copies, ["filename", "_part"], "left").drop("_part").withColumn(
        "service", T.service_of(F.col("filename")))


def parsed(df: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``ok`` (well-formed), ``vals`` (unquoted values) and ``quoted``
    (per-field flags).

    The parse is produced by a one-row generator, so it is evaluated once per
    line: filters and projections above read its output, and the optimizer
    cannot substitute the split back into each of their references."""
    t = F.col(text)
    raw = F.when(C.well_formed(t), C.raw_fields(t))
    parse = F.struct(C.well_formed(t).alias("ok"), C.unquoted(raw).alias("vals"), C.quoted_flags(raw).alias("quoted"))
    return df.select("*", F.inline(F.array(parse)))


def evaluate_once(df: DataFrame, keep: list[str], exprs: list[Column]) -> DataFrame:
    """``df`` projected to ``keep`` plus ``exprs``, the expressions produced
    by a one-row generator: columns read by several later checks are then
    computed once per row instead of being substituted into each check."""
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def header_names(header: Column) -> Column:
    return C.unquoted(C.raw_fields(header))


def data_rows_by_name(lines: DataFrame, service: T.Service) -> DataFrame:
    """Data rows of the service's files: lines after line 1 that are neither
    blank nor copies of line 1."""
    h = with_headers(lines).where(F.col("service") == service.name)
    return h.where((F.col("line_no") > 1) & (F.col("text") != "") & (F.col("text") != F.col("header")))


def typed_by_name(lines: DataFrame, service: T.Service = T.YELLOW) -> DataFrame:
    """Rows typed by header name (the ``frame`` profile), bad rows left out.

    Columns: ``filename, line_no`` and the service layout. Where each layout
    column sits in a file's header is worked out once per file; each row's
    values are then put in layout order by one array transform, and each
    column reads its value at a fixed index."""
    rows = parsed(data_rows_by_name(lines, service))
    positions = F.array(*[F.array_position(F.col("names"), F.lit(c)).cast("int") for c in service.layout])
    ordered = F.transform(positions, lambda p: F.when(p > 0, F.try_element_at(F.col("vals"), p)))
    fields = rows.select("filename", "line_no", "ok", (F.size("vals") <= F.size("names")).alias("fits"),
                         ordered.alias("ordered"))
    cols, checks = [], [F.col("ok"), F.col("fits")]
    for i, c in enumerate(service.layout):
        raw = F.col("ordered")[i]
        v = F.when(~raw.isin("", "NA"), raw)
        if c in T.ID_COLUMNS or c in T.SMALL_INT_COLUMNS:
            checks.append(v.isNull() | C.fits_integer(v, "bigint", zero_fraction=True))
            cols.append(C.as_integer(v, "bigint", zero_fraction=True).alias(c))
        elif c.endswith("_datetime"):
            checks.append(v.isNull() | C.valid_time(v, fraction=False))
            cols.append(v.try_cast("timestamp_ntz").alias(c))
        elif c in T.TEXT_COLUMNS:
            cols.append(v.alias(c))
        else:
            checks.append(v.isNull() | C.fits_number(v))
            cols.append(v.try_cast("double").alias(c))
    good = F.coalesce(_all(checks), F.lit(False))
    return fields.where(good).select("filename", "line_no", *cols)


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# Rowstore type of each position, as a check kind.
def _rowstore_kind(column: str) -> str:
    if column in T.ID_COLUMNS or column in T.TEXT_COLUMNS:
        return "text"
    if column.endswith("_datetime"):
        return "time"
    if column in T.SMALL_INT_COLUMNS:
        return "integer"
    return "number"


def _field_ok(kind: str, v: Column, quoted: Column) -> Column:
    null = (~quoted) & (v == "")
    if kind == "text":
        return F.lit(True)
    if kind == "time":
        return null | C.valid_time(v, fraction=True)
    if kind == "integer":
        return null | C.fits_integer(v, "int")
    return null | C.fits_number(v)


def _positional(h: DataFrame, width: int) -> DataFrame:
    """Adds ``v1..vN`` (values) and ``q1..qN`` (quoted flags) by position."""
    keep = [c for c in h.columns]
    return evaluate_once(h, keep, [C.at(F.col("vals"), i).alias(f"v{i}") for i in range(1, width + 1)]
                         + [C.at(F.col("quoted"), i).alias(f"q{i}") for i in range(1, width + 1)])


def strict_checks(lines: DataFrame) -> DataFrame:
    """Every data row (each line after line 1) of every file, with
    ``reason``: null for a good row, else a short label of the first
    failure (``malformed``, ``field_count``, ``bad_time``,
    ``bad_integer``, ``bad_number``)."""
    h = parsed(with_headers(lines).where(F.col("line_no") > 1))
    h = h.withColumn("n_header", F.size("names"))
    width = max(len(s.layout) for s in T.SERVICES.values())
    h = _positional(h, width)
    reasons = {}
    for s in T.SERVICES.values():
        r = F.when(~F.col("ok"), F.lit("malformed")).when(
            F.size("vals") != F.col("n_header"), F.lit("field_count"))
        for i, c in enumerate(s.layout, start=1):
            kind = _rowstore_kind(c)
            if kind == "text":
                continue
            ok = _field_ok(kind, F.col(f"v{i}"), F.col(f"q{i}"))
            r = r.when(~F.coalesce(ok, F.lit(False)), F.lit(f"bad_{kind}"))
        reasons[s.name] = r
    reason = F.when(F.col("service") == "yellow", reasons["yellow"]).when(
        F.col("service") == "green", reasons["green"]).otherwise(F.lit("unknown_service"))
    return h.withColumn("reason", reason)


def strict_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: ``valid``, ``first_bad_line`` and ``data_rows``."""
    files = lines.select("filename").distinct()
    checks = strict_checks(lines).groupBy("filename").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.min(F.when(F.col("reason").isNotNull(), F.col("line_no"))).alias("first_bad_line"),
    )
    out = files.join(checks, "filename", "left")
    return out.select(
        "filename", F.col("first_bad_line").isNull().alias("valid"), "first_bad_line",
        F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
    )


def strict_rowstore_rows(lines: DataFrame, service: T.Service) -> DataFrame:
    """Rows of the service's files that pass the strict check, typed by
    position with the rowstore profile (ids and flag as written), from files
    without any bad row, plus the ``rejected`` files with their first bad
    line. Returns ``(rows, rejected)``."""
    checks = strict_checks(lines.where(F.col("filename").startswith(service.name + "_")))
    cols = []
    for i, c in enumerate(service.layout, start=1):
        v = F.col(f"v{i}")
        null = ~F.col(f"q{i}") & (v == "")
        v = F.when(~null, v)
        t = T.rowstore_type(c)
        cols.append((v if t == "string" else v.try_cast(t)).alias(c))
    return _whole_files(checks.select("filename", "line_no", F.col("reason").isNull().alias("_good"), *cols))


def _whole_files(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits parsed rows with a ``_good`` flag into the rows of files without
    a bad row, and the other files with their first bad line."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    failed = rows.where(~F.col("_good")).groupBy("filename").agg(F.min("line_no").alias("first_bad_line"))
    return rows.join(failed.select("filename"), "filename", "left_anti").drop("_good"), failed


def strict_by_name(lines: DataFrame, service: T.Service) -> tuple[DataFrame, DataFrame]:
    """Like :func:`strict_rowstore_rows`, with values bound to the service's
    columns by header name: columns that a file lacks are null, unknown ones are
    ignored, and the order of columns does not matter."""
    h = parsed(with_headers(lines.where(F.col("filename").startswith(service.name + "_")))
               .where(F.col("line_no") > 1))

    def cell(at: Column) -> Column:
        value = C.at(F.col("vals"), at)
        return F.when((at > 0) & (C.at(F.col("quoted"), at) | (value != "")), value)

    places = F.array(*[F.array_position("names", c).cast("int") for c in service.layout])
    h = h.select("filename", "line_no", "ok", (F.size("vals") == F.size("names")).alias("fits"),
                 F.inline(F.array(F.struct(F.transform(places, cell).alias("cells")))))
    checks, cols = [F.col("ok"), F.col("fits")], []
    for i, c in enumerate(service.layout):
        v, t = F.col("cells")[i], T.rowstore_type(c)
        checks.append(_field_ok(_rowstore_kind(c), F.coalesce(v, F.lit("")), v.isNotNull()))
        cols.append((v if t == "string" else v.try_cast(t)).alias(c))
    good = F.coalesce(_all(checks), F.lit(False))
    return _whole_files(h.select("filename", "line_no", good.alias("_good"), *cols))


def external_rows(lines: DataFrame, service: T.Service = T.YELLOW) -> tuple[DataFrame, DataFrame]:
    """The service's files read as external tables with the warehouse
    profile; times stay wall-clock ``timestamp_ntz`` here. Returns
    ``(rows of error-free files, failed files with their first bad line)``."""
    h = parsed(with_headers(lines.where(F.col("filename").startswith(service.name + "_")))
               .where(F.col("line_no") > 1))
    h = h.withColumn("n_header", F.size("names"))
    values = []
    for i, c in enumerate(service.layout, start=1):
        raw = C.at(F.col("vals"), i)
        null = ~C.at(F.col("quoted"), i) & (raw == "")
        values.append(F.when(~null, raw).alias(c))
    h = evaluate_once(h, ["filename", "line_no"],
                      [F.col("ok").alias("ok"), (F.size("vals") >= F.col("n_header")).alias("fits"), *values])
    checks = [F.col("ok"), F.col("fits")]
    cols = []
    for c in service.layout:
        v = F.col(c)
        t = T.warehouse_type(c)
        if t == "string":
            cols.append(v.alias(c))
        elif t == "timestamp":
            checks.append(v.isNull() | C.valid_time(v, fraction=True))
            cols.append(v.try_cast("timestamp_ntz").alias(c))
        elif t == "bigint":
            checks.append(v.isNull() | C.fits_integer(v, "bigint"))
            cols.append(v.try_cast("bigint").alias(c))
        else:
            checks.append(v.isNull() | C.fits_decimal(v, t))
            cols.append(v.try_cast(t).alias(c))
    return _whole_files(h.select("filename", "line_no", F.coalesce(_all(checks), F.lit(False)).alias("_good"), *cols))


def landed_lines(lines: DataFrame) -> DataFrame:
    """Lines to land: all but line 1 and exact copies of it, carriage return
    removed, with the base file name."""
    h = with_headers(lines)
    return h.where((F.col("line_no") > 1) & (F.col("text") != F.col("header"))).select(
        base_name(F.col("filename")).alias("filename"), F.col("text").alias("line"))
