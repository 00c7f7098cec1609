"""Keyed aggregates, topic transforms, change-capture operators and the
generator, each against a brute-force answer on rows built here."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from rillet.operators import cdc
from rillet.operators.aggregate import running_count, upsert_latest
from rillet.sources import generator, kafka

UTC = dt.timezone.utc


def test_running_count_matches_brute_force_across_ranges(spark):
    rows = [(seq, pos, "hot" if (seq + pos) % 3 else f"w{seq % 5}") for seq in range(0, 400, 7) for pos in (1, 2, 3)]
    df = spark.createDataFrame(rows, "seq long, pos int, word string")
    got = {(r["seq"], r["pos"]): r["total"] for r in running_count(df, "word", ["seq", "pos"], span=50).collect()}
    seen: dict[str, int] = defaultdict(int)
    for seq, pos, w in sorted(rows):
        seen[w] += 1
        assert got[(seq, pos)] == seen[w]


def test_upsert_latest_with_base(spark):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 2), (3, None, None)], "id long, name string, age int")
    rows = spark.createDataFrame([(1, "x", 9, 10), (1, "y", 8, 5), (4, "new", 4, 1), (1, "x", 9, 10)],
                                 "id long, name string, age int, seq long")
    got = {r["id"]: (r["name"], r["age"]) for r in upsert_latest(rows, "id", "seq", base=base).collect()}
    assert got == {1: ("x", 9), 2: ("b", 2), 3: (None, None), 4: ("new", 4)}


def _records(spark, rows):
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def _rec(p, o, ms, value=b"v", key=None, topic="t"):
    return (key, value, topic, p, o, dt.datetime.fromtimestamp(ms / 1000, UTC), 0, [])


def test_seek_from_timestamp_is_a_seek_not_a_filter(spark):
    df = _records(spark, [_rec(0, 0, 100), _rec(0, 1, 300), _rec(0, 2, 150), _rec(0, 3, 400),
                          _rec(1, 0, 50), _rec(1, 1, 60)])
    assert sorted(r["offset"] for r in kafka.seek_from_timestamp(df, 200).collect()) == [1, 2, 3]
    assert kafka.seek_from_timestamp(df, 500).count() == 0


def test_first_copy_of_each_message_and_copies(spark):
    df = _records(spark, [_rec(0, 5, 300, b"m1"), _rec(1, 2, 100, b"m1"), _rec(0, 6, 100, b"m1", key=b"k"),
                          _rec(0, 7, 200, b"m2"), _rec(0, 7, 200, b"m2")])
    recs = kafka.topic_records(df, "t")
    assert recs.count() == 4
    got = sorted((r["partition"], r["offset"]) for r in kafka.first_copy_of_each_message(recs).collect())
    assert got == [(0, 6), (0, 7), (1, 2)]


def test_kafka_options():
    opts = kafka.source_options("b:9092", "orders", "g1")
    assert opts == {"kafka.bootstrap.servers": "b:9092", "subscribe": "orders", "startingOffsets": "latest",
                    "kafka.group.id": "g1"}
    seek = kafka.source_options("b:9092", "orders", start_timestamp_ms=1773532800000)
    assert seek["startingTimestamp"] == "1773532800000" and "startingOffsets" not in seek
    assert seek["startingOffsetsByTimestampStrategy"] == "latest"


def test_record_ids_survive_a_round_trip(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "rid long, v string")
    msgs = kafka.to_messages(df, "v", record_id_col="rid")
    doubled = msgs.unionByName(msgs)
    back = kafka.drop_repeated_record_ids(doubled)
    assert sorted((r["record_id"], bytes(r["value"]).decode()) for r in back.collect()) == [("1", "a"), ("2", "b")]


# Change records below are made up for the tests.
CHANGE_SCHEMA = ("lsn long, key struct<id:long>, value struct<op:string, before:struct<id:long,n:string>, "
                 "after:struct<id:long,n:string>, source:struct<db:string,table:string,ts_ms:long>, ts_ms:long>")


def _change(lsn, op, before, after, db="d", table="t", pk=None):
    pk = pk if pk is not None else (after or before or {"id": 0})["id"]
    return (lsn, {"id": pk}, {"op": op, "before": before, "after": after,
                              "source": {"db": db, "table": table, "ts_ms": 1000 + lsn}, "ts_ms": 5})


def test_flatten_picks_the_image_per_op(spark):
    rows = [
        _change(1, "r", None, {"id": 1, "n": "a"}),
        _change(2, "c", None, {"id": 2, "n": "b"}),
        _change(3, "u", {"id": 1, "n": "a"}, {"id": 1, "n": "z"}),
        _change(4, "d", {"id": 2, "n": "b"}, None),
        _change(5, "c", None, {"id": 3, "n": None}),
        _change(6, "t", None, None, pk=0),
        (7, {"id": 9}, None),
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    flat = cdc.flatten(cdc.live_changes(df), "id")
    got = {r["lsn"]: (r["op"], r["data"] and r["data"].asDict(), r["ts"]) for r in flat.collect()}
    assert got == {1: ("r", {"id": 1, "n": "a"}, 1001), 2: ("c", {"id": 2, "n": "b"}, 1002),
                   3: ("u", {"id": 1, "n": "z"}, 1003), 4: ("d", {"id": 2, "n": "b"}, 1004),
                   5: ("c", {"id": 3, "n": None}, 1005), 6: ("t", None, 1006)}


def test_filter_tables_anchors_patterns(spark):
    rows = [_change(1, "c", None, {"id": 1, "n": "a"}, db="shop_east", table="orders_0"),
            _change(2, "c", None, {"id": 2, "n": "a"}, db="shop_east", table="orders_2"),
            _change(3, "c", None, {"id": 3, "n": "a"}, db="SHOP_WEST", table="orders_1"),
            _change(4, "c", None, {"id": 4, "n": "a"}, db="shop_west", table="x"),
            _change(5, "c", None, {"id": 5, "n": "a"}, db="xshop_west", table="x")]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    kept = cdc.filter_tables(df, "shop_east,shop_west", r"shop_east\.orders_[01],shop_west\..*")
    assert sorted(r["lsn"] for r in kept.collect()) == [1, 4]


def test_mirror_applies_changes_in_log_order(spark):
    base = spark.createDataFrame([(1, "d", "t", "a"), (2, "d", "t", "b"), (3, "d", "u", "c")],
                                 "id long, db_name string, table_name string, n string")
    rows = [
        _change(10, "u", None, {"id": 1, "n": "a2"}),
        _change(20, "d", {"id": 2, "n": "b"}, None),
        _change(30, "t", None, None, table="u", pk=0),
        _change(40, "c", None, {"id": 4, "n": "new"}, table="u"),
        _change(50, "c", None, {"id": 2, "n": "back"}),
        _change(50, "c", None, {"id": 2, "n": "back"}),
        _change(60, "d", {"id": 9, "n": "x"}, None),
    ]
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    got = {r["id"]: (r["table_name"], r["n"]) for r in cdc.mirror(base, df, "id").collect()}
    assert got == {1: ("t", "a2"), 2: ("t", "back"), 4: ("u", "new")}
    again = {r["id"]: (r["table_name"], r["n"]) for r in cdc.mirror(base, df.unionByName(df), "id").collect()}
    assert again == got


def test_generator_does_not_depend_on_partitioning(spark, sf_dir):
    catalog = spark.read.parquet(f"{sf_dir}/course_catalog.parquet")
    ranges = spark.read.parquet(f"{sf_dir}/ip_ranges.parquet")
    one = generator.generate_courses(spark, 500, catalog, ranges, num_partitions=1)
    many = generator.generate_courses(spark, 500, catalog, ranges, num_partitions=7)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert one.count() == 500


# Made-up change messages: a bare envelope, a schema-and-payload message,
# a delete, a truncate and a tombstone.
SCHEMA_BLOCK = ('{"type":"struct","fields":[{"field":"after","type":"struct","fields":['
                '{"field":"id","type":"int64"},{"field":"d","type":"int32","name":"io.debezium.time.Date"},'
                '{"field":"t","type":"int64","name":"io.debezium.time.MicroTime"},'
                '{"field":"z","type":"string","name":"io.debezium.time.ZonedTimestamp"}]},'
                '{"field":"before","type":"struct","fields":['
                '{"field":"id","type":"int64"},{"field":"ms","type":"int64","name":"io.debezium.time.Timestamp"}]}]}')
MESSAGES = [
    ('{"id":1}', '{"op":"c","after":{"id":1,"d":19723},"source":{"db":"a","table":"t1","ts_ms":5}}'),
    ('{"schema":{},"payload":{"id":2}}',
     '{"schema":' + SCHEMA_BLOCK + ',"payload":{"op":"u","after":{"id":2,"d":19723,"t":3600000000,'
     '"z":"2024-01-01T16:30:00.5Z"},"source":{"db":"b","table":"t2","ts_ms":6}}}'),
    ('{"id":3}', '{"schema":' + SCHEMA_BLOCK + ',"payload":{"op":"d","before":{"id":3,"ms":-1},'
     '"after":null,"source":{"db":"b","table":"t2","ts_ms":7}}}'),
    ('{"id":4}', '{"op":"t","source":{"db":"b","table":"t2","ts_ms":8}}'),
    ('{"id":5}', None),
]


def test_flatten_schema_messages(spark):
    import json as _json

    df = spark.createDataFrame(MESSAGES, "key string, value string")
    rows = {_json.loads(r["pk"])["id"]: r for r in cdc.flatten_schema_messages(df).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert _json.loads(rows[1]["data"]) == {"id": 1, "d": 19723}
    assert (rows[1]["db"], rows[1]["table"], rows[1]["ts"]) == ("a", "t1", 5)
    assert _json.loads(rows[2]["data"]) == {"id": 2, "d": "2024-01-01", "t": 3600000000, "z": "2024-01-02 00:30:00"}
    assert _json.loads(rows[3]["data"]) == {"id": 3, "ms": "1969-12-31 23:59:59"}
    assert rows[4]["data"] is None and rows[4]["op"] == "t"


def test_schema_messages_are_parsed_once(spark):
    df = spark.createDataFrame(MESSAGES, "key string, value string")
    plan = cdc.flatten_schema_messages(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 2  # the key and the value


def test_envelopes_from_json_round_trip(spark, sf_dir):
    changes = spark.read.parquet(f"{sf_dir}/order_changes.parquet")
    value_type = changes.schema["value"].dataType
    image_type = value_type["after"].dataType
    key_type = changes.schema["key"].dataType
    trimmed = changes.withColumn("value", F.when(F.col("value").isNotNull(),
                                                 F.col("value").withField("source", F.col("value.source").dropFields("snapshot"))))
    bare = trimmed.select("lsn", F.to_json("key").alias("key"), F.to_json("value").alias("value"))
    wrapped = trimmed.select("lsn", F.concat(F.lit('{"schema":{},"payload":'), F.to_json("key"), F.lit("}")).alias("key"),
                             F.when(F.col("value").isNotNull(),
                                    F.concat(F.lit('{"schema":{"type":"struct"},"payload":'), F.to_json("value"),
                                             F.lit("}"))).alias("value"))
    want = sorted(map(tuple, trimmed.select("lsn", F.to_json("key"), F.to_json("value")).collect()))
    for msgs in (bare, wrapped):
        back = cdc.envelopes_from_json(msgs, image_type, key_type)
        got = sorted(map(tuple, back.select("lsn", F.to_json("key"), F.to_json("value")).collect()))
        assert got == want
