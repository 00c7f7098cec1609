"""File outputs and time buckets: JSON lines, bucketed Parquet and ORC
streams, rolling text files, and the bucket assigners they use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.session import work_dir
from rillet.sinks import files as file_sinks
from rillet.sources.files import read_table, stream_table
from rillet.plans import table


def time_bucket_query(spark: SparkSession, data_dir: str, pattern: str = "yyyyMMddHH") -> DataFrame:
    """``(seq, bucket)``: each feed line's arrival time in UTC by ``pattern``."""
    lines = read_table(spark, table(data_dir, "feed_lines"))
    return file_sinks.with_bucket(lines, "arrived", pattern=pattern).select("seq", "bucket")


def time_bucket_processing_query(spark: SparkSession, data_dir: str, pattern: str = "yyyyMMddHH") -> DataFrame:
    """``(seq, bucket)``: each feed line's bucket from the time it is processed."""
    lines = read_table(spark, table(data_dir, "feed_lines"))
    return file_sinks.with_processing_bucket(lines, pattern).select("seq", "bucket")


def sink_jsonl_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``user_accounts`` as JSON lines (twice, replacing) and read it back."""
    accounts = read_table(spark, table(data_dir, "user_accounts"))
    path = work_dir(spark, "sink_jsonl") + "/jsonl"
    file_sinks.write_jsonl(accounts, path)
    file_sinks.write_jsonl(accounts, path)
    return file_sinks.read_jsonl(spark, path, accounts.schema)


def _bucketed_orders(spark: SparkSession, data_dir: str, fmt: str, positional: bool = False) -> DataFrame:
    path = table(data_dir, "shop_orders")
    schema = read_table(spark, path).schema
    base = work_dir(spark, f"sink_{fmt}")
    rows = file_sinks.with_bucket(stream_table(spark, path), "created_at", unit="ms")
    if positional:
        rows = file_sinks.positional_names(rows)
    q = file_sinks.start_bucketed_batches(rows, fmt, f"{base}/out", f"{base}/checkpoint",
                                          salt_cols=[rows.columns[0]])
    q.awaitTermination()
    if positional:
        from pyspark.sql.types import StructField, StructType

        pos = StructType([StructField(f"_col{i}", f.dataType, True) for i, f in enumerate(schema.fields)])
        back = file_sinks.read_bucketed_batches(spark, f"{base}/out", fmt, pos)
        return back.toDF(*schema.fieldNames(), "bucket")
    return file_sinks.read_bucketed_batches(spark, f"{base}/out", fmt, schema)


def sink_parquet_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``shop_orders`` into hourly Parquet folders and read them back."""
    return _bucketed_orders(spark, data_dir, "parquet")


def sink_orc_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``shop_orders`` into hourly ORC folders and read them back."""
    return _bucketed_orders(spark, data_dir, "orc")


def sink_orc_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ORC sink with positional ``_colN`` names, read back under real names."""
    return _bucketed_orders(spark, data_dir, "orc", positional=True)


def sink_text_rolling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed lines into hourly rolling text files and read the lines back."""
    base = work_dir(spark, "sink_text")
    lines = file_sinks.with_bucket(stream_table(spark, table(data_dir, "feed_lines")), "arrived")
    q = file_sinks.start_rolling_text(lines, f"{base}/out", f"{base}/checkpoint", available_now=True,
                                      salt_cols=["seq"])
    q.awaitTermination()
    return file_sinks.read_text_buckets(spark, f"{base}/out")



# DuckDB statements over the same tables, stating what the queries return.
TIME_BUCKET_SQL = "SELECT seq, strftime(arrived AT TIME ZONE 'UTC', '%Y%m%d%H') AS bucket FROM feed_lines"

SINK_JSONL_SQL = "SELECT id, name, age, updated_at FROM user_accounts"

SINK_BUCKETED_ORDERS_SQL = """
SELECT *, strftime(epoch_ms(created_at), '%Y%m%d%H') AS bucket FROM shop_orders
"""

SINK_TEXT_ROLLING_SQL = "SELECT strftime(arrived AT TIME ZONE 'UTC', '%Y%m%d%H') AS bucket, value AS line FROM feed_lines"
