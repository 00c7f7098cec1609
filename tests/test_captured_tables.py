"""The mirror of all captured tables, against a plain replay of the messages."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rillet.operators import schema_messages
from helpers import assert_matches_sql
from rillet.plans import captured_tables, cdc
from rillet.sources.files import stream_table


def replayed(rows: list[dict]) -> tuple[dict, set]:
    """Current rows by (db, table, key) as (lsn, row), and the lsn of broken messages."""
    tables, broken = {}, set()
    for r in sorted({r["lsn"]: r for r in rows}.values(), key=lambda r: r["lsn"]):
        if r["value"] is None:
            continue
        try:
            value, key = json.loads(r["value"]), json.loads(r["key"] or "null")
        except ValueError:
            broken.add(r["lsn"])
            continue
        change = value.get("payload")
        if change is None:
            continue
        if change["op"] != "t" and not (key and key.get("payload")):
            broken.add(r["lsn"])
            continue
        place = (change["source"]["db"], change["source"]["table"])
        if change["op"] == "t":
            tables = {k: v for k, v in tables.items() if k[:2] != place}
        elif change["op"] == "d":
            tables.pop((*place, json.dumps(key["payload"], sort_keys=True)), None)
        elif change["op"] in "cru":
            tables[(*place, json.dumps(key["payload"], sort_keys=True))] = (r["lsn"], change["after"])
    return tables, broken


def write_slices(src: str, dest: str, cuts: list[int]) -> None:
    """Files of ``src`` rows between ``cuts``, an hour apart, so that they are read in order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    for first, last in zip(cuts, cuts[1:]):
        path = f"{dest}/rows-{first:09d}.parquet"
        pq.write_table(table.slice(first, last - first), path)
        os.utime(path, (3600 * first, 3600 * first))


def test_tables_mirror_survives_restart_and_replay(spark, any_dir, scratch):
    src, inp, out = f"{any_dir}/change_messages.parquet", f"{scratch}/in", f"{scratch}/out"
    rows = pq.read_table(src).to_pylist()
    want, broken = replayed(rows)
    start = lambda: captured_tables.start_tables_mirror(
        spark, stream_table(spark, inp, max_files_per_trigger=1), out, f"{scratch}/checkpoint").awaitTermination()
    write_slices(src, inp, [0, len(rows) // 3, len(rows) // 2])
    start()
    write_slices(src, inp, [len(rows) // 2, len(rows)])
    start()
    # A replay of the last micro-batch changes nothing.
    captured_tables.tables_writer(out)(spark.read.parquet(f"{inp}/rows-{len(rows) // 2:09d}.parquet"), 2)
    found = captured_tables.read_tables_mirror(spark, out).collect()
    got = {(r["db"], r["table"], json.dumps(json.loads(r["pk"]), sort_keys=True)): (r["lsn"], json.loads(r["data"])) for r in found}
    assert got == want and len(found) == len(want)
    assert {r["lsn"] for r in captured_tables.read_rejected(spark, out).collect()} == broken

    # Typed tables: a key of two columns, and a column that came later.
    items = captured_tables.read_captured_table(spark, out, "shop_east", "order_items")
    assert items.schema["line_no"].dataType.simpleString() == "int"
    assert {(r["order_id"], r["line_no"], r["price"]) for r in items.collect()} == \
        {(v["order_id"], v["line_no"], v["price"]) for k, (_, v) in want.items() if k[1] == "order_items"}
    customers = captured_tables.read_captured_table(spark, out, "shop_east", "customers").collect()
    assert {(r["customer_id"], r["city"]) for r in customers} == \
        {(v["customer_id"], v.get("city")) for k, (_, v) in want.items() if k[:2] == ("shop_east", "customers")}
    assert any(r["city"] for r in customers)


def made_up(lsn: int, op: str, kind: str, row: dict | None, key: dict | None, table: str = "a=b/c") -> tuple:
    fields = [{"field": name, "type": kind, "optional": True} for name in row or {"id": 1}]
    value = {"schema": {"fields": [{"field": "after", "fields": fields}]},
             "payload": {"op": op, "after": row, "source": {"db": "d", "table": table}}}
    return lsn, json.dumps({"payload": key}), json.dumps(value)


def test_column_that_changes_its_type_and_broken_messages(spark, scratch):
    # Made-up messages of a table with an awkward name.
    write = captured_tables.tables_writer(scratch)
    schema = "lsn long, key string, value string"
    write(spark.createDataFrame([made_up(1, "c", "int32", {"id": 1, "v": 7}, {"id": 1}), made_up(2, "c", "int32", {"id": 2, "v": 8}, {"id": 2}),
                                 made_up(3, "c", "int32", {"id": 3, "v": 9}, None), (4, None, "{} x"), (5, None, '{"payload":null}')], schema), 0)
    write(spark.createDataFrame([made_up(6, "u", "string", {"id": "1", "v": "x"}, {"id": 1}), made_up(7, "d", "string", None, {"id": 2})], schema), 1)
    assert [tuple(r) for r in captured_tables.read_captured_table(spark, scratch, "d", "a=b/c").collect()] == [("1", "x")]
    assert {r["lsn"] for r in captured_tables.read_rejected(spark, scratch).collect()} == {3, 4}


def test_schema_history(spark, any_dir):
    messages = spark.read.parquet(f"{any_dir}/change_messages.parquet")
    want: dict = {}
    for lsn, key, value in {r["lsn"]: (r["lsn"], r["key"], r["value"]) for r in messages.collect()}.values():
        try:
            value = json.loads(value or "null")
        except ValueError:
            continue
        if not value or not value.get("payload"):
            continue
        source = value["payload"]["source"]
        keys = [f["field"] for f in json.loads(key)["schema"]["fields"]] if key else []
        for image in [f for f in value["schema"]["fields"] if f["field"] == "after"]:
            for c in image["fields"]:
                own = want.setdefault((source["db"], source["table"], c["field"], c["type"], c.get("name"), c["optional"]), [False, []])
                own[0] |= c["field"] in keys
                own[1].append(lsn)
    found = schema_messages.schema_history(messages).collect()
    assert {tuple(r) for r in found} == {(*k, keyed, min(at), max(at), len(at)) for k, (keyed, at) in want.items()}
    assert len(found) == len(want)
    assert messages.where(F.col("value").isNull()).count() > 0


def test_flattened_messages_of_all_tables(spark, any_dir):
    rows = captured_tables.mixed_tables_flatten_query(spark, any_dir).collect()
    assert {r["table"] for r in rows} == {"customers", "order_items", "payments", "daily_stock"}
    day = next(json.loads(r["data"])["day"] for r in rows if r["table"] == "daily_stock" and r["data"])
    assert len(day) == 10 and day.startswith("2026-0")
    assert all((r["data"] is None) == (r["op"] == "t") for r in rows)


def test_text_messages_of_one_table_are_unwrapped(spark, sf_dir, scratch):
    changes = spark.read.parquet(f"{sf_dir}/order_changes.parquet")
    text = lambda c: F.when(F.col(c).isNotNull(), F.concat(F.lit('{"schema":null,"payload":'), F.to_json(c), F.lit("}"))).alias(c)
    changes.select("lsn", text("key"), text("value")).write.parquet(f"{scratch}/in")
    cdc.start_change_source(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint",
                            image_type=changes.schema["value"].dataType["after"].dataType).awaitTermination()
    assert_matches_sql(spark.read.parquet(f"{scratch}/out"), sf_dir, cdc.SOURCE_CDC_CHANGES_SQL)
