"""Record transforms on small rows built here, odd rows included."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from rillet.functions.seeded import dotted_quad, seeded_draw
from rillet.operators.aggregate import count_by_json_field
from rillet.operators.records import (
    course_json_to_rows,
    delimited_to_rows,
    rows_to_json,
    rows_to_string_json,
    tokenize,
)

SPLIT_CASES = [
    ("a,b,a", ["a", "b", "a"]),
    ("a,,b", ["a", "", "b"]),
    (",a", ["", "a"]),
    ("a,b,,", ["a", "b"]),
    (",,,", []),
    ("", [""]),
    (" a,A", [" a", "A"]),
    ("a,,\r", ["a", "", "\r"]),
    ("x\n,", ["x\n"]),
]


def test_tokenize_positions_and_counts(spark):
    df = spark.createDataFrame([(1, "a,b,,"), (2, ",a"), (3, ",,,"), (4, "")], "seq long, value string")
    rows = sorted(tuple(r) for r in tokenize(df).collect())
    assert rows == [(1, 1, "a", 1), (1, 2, "b", 1), (2, 1, "", 1), (2, 2, "a", 1), (4, 1, "", 1)]


# Made-up id,name,age lines, bad ones included.
USER_LINES = [
    (1, "1,ann,30", (1, "ann", 30, False)),
    (2, "2,bo,41,extra", (2, "bo", 41, False)),
    (3, "1,anna,31", (1, "anna", 31, False)),
    (4, "3,,20", (3, "", 20, False)),
    (5, "4,cy", (None, None, None, True)),
    (6, "5,di, 18", (None, None, None, True)),
    (7, "6,ed,2147483648", (None, None, None, True)),
    (8, "+7,eve,-3", (7, "eve", -3, False)),
    (9, "8,fy,9\r", (None, None, None, True)),
    (10, "99999999999999999999,gil,1", (None, None, None, True)),
    (11, "", (None, None, None, True)),
    (12, "9,h i,10,,", (9, "h i", 10, False)),
    (13, "x9,hal,1", (None, None, None, True)),
    (14, "10,ö'Neil,٣", (None, None, None, True)),
]


def test_delimited_to_rows_flags_bad_lines(spark):
    df = spark.createDataFrame([(s, v) for s, v, _ in USER_LINES], "seq long, value string")
    got = {r["seq"]: (r["id"], r["name"], r["age"], r["bad"]) for r in delimited_to_rows(df, mode="flag").collect()}
    assert got == {s: want for s, _, want in USER_LINES}


def test_delimited_to_rows_fail_mode_raises(spark):
    df = spark.createDataFrame([(1, "1,a,2"), (2, "bad")], "seq long, value string")
    with pytest.raises(Exception):
        delimited_to_rows(df).collect()
    good = spark.createDataFrame([(1, "1,a,2")], "seq long, value string")
    assert [tuple(r) for r in delimited_to_rows(good).collect()] == [(1, 1, "a", 2)]
    messages = spark.createDataFrame([('{"id": 1}',), ("{bad",)], "value string")
    with pytest.raises(Exception):
        course_json_to_rows(messages, mode="fail").collect()
    assert course_json_to_rows(messages.limit(1), mode="fail").first()["id"] == 1


# Made-up course-order messages, broken ones included.
JSON_CASES = [
    ('{"id":"7"}', dict(categoryId=0, id=7, money=0.0, status=0, ts=None, name=None), False),
    ('{"id":1,"x":2}', dict(id=1), False),
    ('{bad', None, True),
    ('{"id":1}}', None, True),
    ('{"id":1} x', None, True),
    ('null', None, True),
    ('[1,2]', None, True),
    ('', None, True),
    ('{"id":"abc"}', None, True),
    ('{"id": null, "money": "12.5", "os": "iOS "}', dict(id=0, money=12.5, os="iOS "), False),
    (' {"ts": 1772323200000, "name": "Spark实战"}\n', dict(ts=1772323200000, name="Spark实战"), False),
    ('{"name": "a\\"b}", "status": 2}', dict(name='a"b}', status=2), False),
    ('{"id": 3000000000}', None, True),
    ('{"a":{"b":{"c":{"d":{"e":[1,{"f":2}]}}}},"id":4}', dict(id=4), False),
    ('{"a":{"b":{"c":{"d":{"e":[1,{"f":2}]}}}},"id":4}}', None, True),
    ('{"a":[[[[[]]]]]}{"b":1}', None, True),
]


def test_course_json_to_rows(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(JSON_CASES)], "k int, value string")
    rows = {r["k"]: r.asDict() for r in course_json_to_rows(df, keep=("k",)).collect()}
    for i, (_, want, bad) in enumerate(JSON_CASES):
        assert rows[i]["bad"] is bad, JSON_CASES[i]
        if want:
            for k, v in want.items():
                assert rows[i][k] == v, (JSON_CASES[i], k)
        if bad:
            assert all(rows[i][c] is None for c in ("categoryId", "id", "money", "ts"))


def test_rows_to_json_field_order_and_formats(spark):
    df = spark.sql(
        "SELECT 1L AS id, 'a\"b\\n€' AS name, CAST(NULL AS INT) AS age, "
        "TIMESTAMP_NTZ'2024-01-02 03:04:05.120' AS updated_at "
        "UNION ALL SELECT 2L, NULL, 7, TIMESTAMP_NTZ'2024-01-02 03:04:05'"
    )
    rows = {r["id"]: r["json"] for r in rows_to_json(df, ["id", "name", "age", "updated_at"], keep=("id",)).collect()}
    first = json.loads(rows[1])
    assert list(first) == ["id", "name", "age", "updated_at"]
    assert first == {"id": 1, "name": 'a"b\n€', "age": None, "updated_at": "2024-01-02 03:04:05.12"}
    assert json.loads(rows[2])["updated_at"] == "2024-01-02 03:04:05"


def test_rows_to_string_json(spark):
    df = spark.sql("SELECT 1 AS id, CAST(2.5 AS DECIMAL(12,2)) AS price, CAST(NULL AS STRING) AS note")
    out = rows_to_string_json(df).first()["json"]
    assert json.loads(out) == {"id": "1", "price": "2.50", "note": None}
    with pytest.raises(ValueError):
        rows_to_string_json(spark.sql("SELECT 1 AS a, 2 AS A"))


def test_seeded_draw_matches_known_value(spark):
    row = spark.range(1, 2).select(seeded_draw(42, "ip", F.col("id")).alias("h")).first()
    assert row["h"] == 2617295925


def test_dotted_quad_signed_and_unsigned(spark):
    df = spark.createDataFrame([(2344878080,), (-1950089216,), (0,), (4294967295,)], "a long")
    assert [r[0] for r in df.select(dotted_quad("a")).collect()] == [
        "139.196.0.0", "139.196.0.0", "0.0.0.0", "255.255.255.255"]


def test_numbers_are_counted_as_they_are_written(spark):
    # Made-up messages; the same number is written in several ways.
    values = ['{"os": 1.50}', '{"x": {"os": 7, "y": [1, {"z": "}"}]}, "s": "a,\\"os\\": 5", "os" :1e3}', '{"os":"1.50 "}', '{"os":true}',
              '{"os":12345678901234567890123.10, "t": 1}', '{"n":-1,"os":-0.0}', '{"os":1.5}', '{"x":{"os":3}}', '[1.50]', '{"os":null}']
    rows = count_by_json_field(spark.createDataFrame([(v,) for v in values], "value string"), "os").collect()
    assert {r["os"]: r["cnt"] for r in rows} == {"1.50": 1, "1e3": 1, "1.50 ": 1, "true": 1, "12345678901234567890123.10": 1, "-0.0": 1,
                                                 "1.5": 1, None: 3}
