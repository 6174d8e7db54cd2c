"""Loads of JSON files with fields and types inferred from all records."""

import json

from loadstone import workspace
from loadstone.plans import inferred_json


def test_every_field_gets_a_type_that_fits_all_values(spark, tmp_path):
    first = [{"id": 1, "price": 2, "Price": True, "tags": ["a", 1], "size": {"w": 1.5, "unit": {"name": "cm"}}, "mixed": 12.50},
             {"id": 9223372036854775807, "price": 2.0, "size": None, "mixed": "x", "gone": None, "big": 9223372036854775808},
             "no object", None, [1]]
    second = [{"id": 3, "size": {"w": 2, "it's \"odd\"": 1}, "mixed": {"deep": [1]}, "none": {}, "": 1, "tags": []}]
    (tmp_path / "a.json").write_text(json.dumps({"items": first}, indent=1))
    (tmp_path / "b.json").write_text(json.dumps({"items": second}))
    (tmp_path / "c.json").write_text('{"items": [{"id": 1}')
    (tmp_path / "d.json").write_text('{"items": 5}')
    db, _ = workspace.run_database(spark, "json_test")
    got = inferred_json.load_inferred(spark, str(tmp_path), f"{db}.items", "items")
    assert {tuple(row) for row in got.collect()} == {
        ("id", "bigint", 3, 0), ("price", "double", 2, 0), ("Price", "boolean", 1, 0), ("tags", "array", 2, 0),
        ("size", "struct", 3, 1), ("size.w", "double", 2, 0), ("size.unit", "struct", 1, 0), ("size.unit.name", "string", 1, 0),
        ("size.it's \"odd\"", "bigint", 1, 0), ("mixed", "string", 3, 0), ("mixed.deep", "array", 1, 0),
        ("gone", "string", 1, 1), ("big", "double", 1, 0), ("none", "struct", 1, 0), ("", "bigint", 1, 0)}
    assert [row.filename for row in spark.table(f"{db}.items_invalid").collect()] == ["c.json"]

    table = spark.table(f"{db}.items")
    assert {"Price": "boolean", "price_2": "double", "mixed": "string", "tags": "array<variant>", "_": "bigint"}.items() <= dict(
        table.dtypes).items()
    one, two, three = table.orderBy("id").select("id", "Price", "price_2", "size", "mixed", "none").collect()
    assert (one.id, one.Price, one.price_2, one.size.w, one.size.unit.name, one.mixed) == (1, True, 2.0, 1.5, "cm", "12.5")
    assert (two.size.w, two.size["it's \"odd\""], json.loads(two.mixed), two.none) == (2.0, 1, {"deep": [1]}, "{}")
    assert (three.id, three.price_2, three.size, three.mixed) == (9223372036854775807, 2.0, None, "x")


def test_no_records(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"items": []}')
    db, _ = workspace.run_database(spark, "json_test")
    assert inferred_json.load_inferred(spark, str(tmp_path), f"{db}.items", "items").collect() == []
