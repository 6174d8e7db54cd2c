"""Loading JSON files whose fields nobody has written down.

Every key that any record holds becomes a field, at any depth, and gets the
type that all its values in all files support. Objects are opened one level at
a time, so the work grows with the values and not with the number of schemas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone import workspace
from loadstone.functions import jsontext as J
from loadstone.operators import tables
from loadstone.sources.catalogue import value_text
from loadstone.sources.csv_files import read_json_documents

KINDS = {"boolean": r"^BOOLEAN", "bigint": r"^BIGINT", "double": r"^(BIGINT|DECIMAL|DOUBLE)", "array": r"^ARRAY",
         "struct": r"^OBJECT"}
"""Types from narrow to wide, and the JSON values that support them; else string."""


def _members(value: Column) -> Column:
    """The keys and values of a JSON object; null for any other value."""
    return F.when(J.kind(value).startswith("OBJECT"), F.try_variant_get(value, "$", "map<string,variant>"))


def fields(records: DataFrame) -> DataFrame:
    """Every field of the JSON objects in the column ``record``: its ``path`` of
    keys, ``data_type``, and how many records hold it (``present``) and hold it
    as JSON null (``nulls``). Keys inside lists are no fields."""
    level = records.select(F.array().cast("array<string>").alias("path"), F.col("record").alias("value"))
    found = []
    while True:
        cells = level.select("path", F.explode(_members(F.col("value"))).alias("key", "value")).select(
            F.concat("path", F.array("key")).alias("path"), "value")
        kind, null = J.kind(F.col("value")), J.is_json_null(F.col("value"))
        found.append(workspace.stored(cells.select("path", kind.alias("kind"), null.alias("null")).groupBy("path").agg(
            F.count("*").alias("present"), F.count_if("null").alias("nulls"),
            *(F.bool_and(F.when(~F.col("null"), F.col("kind").rlike(pattern))).alias(name)
              for name, pattern in KINDS.items())), "json_fields"))
        level = workspace.stored(cells.where(kind.startswith("OBJECT")), "json_objects")
        if level.isEmpty():
            break
    data_type = F.coalesce(*(F.when(F.col(name), name) for name in KINDS), F.lit("string"))
    return reduce(DataFrame.unionByName, found).select("path", data_type.alias("data_type"), "present", "nulls")


def column_names(keys: list[str]) -> dict[str, str]:
    """A column name for each key. Spark does not tell names apart by case, so
    the second of such keys, in order, ends in ``_2``, and so on."""
    names, taken = {}, set()
    for key in sorted(keys):
        name, n = key or "_", 1
        while name.lower() in taken:
            n += 1
            name = f"{key}_{n}"
        taken.add(name.lower())
        names[key] = name
    return names


def _columns(value: Column, path: tuple[str, ...], types: dict[tuple[str, ...], str],
             below: dict[tuple[str, ...], list[str]]) -> list[Column]:
    """Typed columns for the keys of the object ``value``, which lies at ``path``."""
    members, columns = _members(value), []
    for key, name in column_names(below[path]).items():
        member, inner = members[key], (*path, key)
        kind = types[inner]
        if kind == "struct" and inner in below:
            typed = F.when(J.kind(member).startswith("OBJECT"), F.struct(*_columns(member, inner, types, below)))
        elif kind in ("string", "struct"):
            typed = value_text(member)
        else:
            typed = F.try_variant_get(member, "$", "array<variant>" if kind == "array" else kind)
        columns.append(typed.alias(name))
    return columns


def load_inferred(spark: SparkSession, paths: list[str] | str, table: str, records: str) -> DataFrame:
    """Load the objects in the list ``records`` of each JSON file into ``table``,
    replacing that of an earlier run.

    The table has a column for each key and a struct for each nested object. A
    field with values of several types is kept as text, and so are objects that
    never hold a key. Lists keep their elements as they are. Files that are not
    valid JSON are listed in ``<table>_invalid``; elements that are not objects
    are skipped. Returns one row per field, nested ones as ``parent.key``:
    ``field``, ``data_type``, ``present`` and ``nulls``."""
    files = read_json_documents(spark, paths).withColumn("document", J.parse(F.col("body")))
    tables.replace_table(files.where("document is null").select("filename"), f"{table}_invalid")
    rows = workspace.stored(files.select(F.explode(J.array_of(F.col("document"), records)).alias("record")).where(
        J.kind(F.col("record")).startswith("OBJECT")), "json_records")
    found = workspace.stored(fields(rows), "json_layout")
    types = {tuple(row.path): row.data_type for row in found.collect()}  # one row per field
    below: dict[tuple[str, ...], list[str]] = {}
    for path in types:
        below.setdefault(path[:-1], []).append(path[-1])
    if below:
        tables.replace_table(rows.select(*_columns(F.col("record"), (), types, below)), table)
    return found.select(F.array_join("path", ".").alias("field"), "data_type", "present", "nulls")
