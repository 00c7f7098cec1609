"""Token counting over comma-separated feed lines.

The batch queries read a ``feed_lines`` table (``seq``, ``arrived``,
``value``); the jobs read the same table as a stream.  Every function
taking ``(spark, data_dir)`` reads ``<data_dir>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.operators.aggregate import running_count, word_count
from rillet.operators.records import tokenize
from rillet.session import work_dir
from rillet.sinks.changelog import all_rows, batch_writer, latest_per_key
from rillet.sources.files import read_table, read_text_lines, stream_table
from rillet.streaming.running_total import running_totals_writer
from rillet.plans import table


def tokenize_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of every feed line: ``(seq, pos, token, n)``."""
    return tokenize(read_table(spark, table(data_dir, "feed_lines")))


def word_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each distinct token over all feed lines."""
    return word_count(tokenize(read_table(spark, table(data_dir, "feed_lines")), keep=()))


def running_totals_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-occurrence running totals computed as one batch."""
    toks = tokenize(read_table(spark, table(data_dir, "feed_lines")))
    out = running_count(toks.withColumnRenamed("token", "word"), "word", ["seq", "pos"])
    return out.select("seq", "pos", "word", "total")


def start_running_totals(spark: SparkSession, lines_path: str, output_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream feed lines and append ``(seq, pos, word, total)`` rows per
    micro-batch; totals live beside the checkpoint and survive restarts."""
    lines = stream_table(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    write = running_totals_writer(output_path, f"{checkpoint}/totals")
    writer = (tokenize(lines).writeStream.outputMode("append").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_running_sum_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running-total stream over ``feed_lines`` and read its output."""
    base = work_dir(spark, "running_totals")
    q = start_running_totals(spark, table(data_dir, "feed_lines"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return all_rows(spark, f"{base}/out")


def start_word_count_job(spark: SparkSession, lines_path: str, output_path: str, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None,
                         trigger_interval: str = "10 seconds") -> StreamingQuery:
    """Stream lines, keep a running count per token in the state store and
    write the changed totals of each micro-batch (update mode).

    The output is replay-safe (see :mod:`rillet.sinks.changelog`); read it
    with :func:`read_word_totals`.
    """
    lines = stream_table(spark, lines_path, max_files_per_trigger=max_files_per_trigger)
    counts = word_count(tokenize(lines, keep=()))
    writer = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(output_path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def read_word_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Current total per token from a word-count job's output."""
    return latest_per_key(spark, output_path, ["word"]).select("word", "cnt")


def word_count_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word-count job over ``feed_lines`` to the end and read the totals."""
    base = work_dir(spark, "word_count_job")
    q = start_word_count_job(spark, table(data_dir, "feed_lines"), f"{base}/out", f"{base}/checkpoint")
    q.awaitTermination()
    return read_word_totals(spark, f"{base}/out")


def start_text_line_source(spark: SparkSession, folder: str, output_path: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch a folder of ``<seq>,<value>`` text lines and write ``(seq, value)``
    rows to Parquet, exactly once through the file sink's commit log."""
    rows = read_text_lines(spark, folder, leading_seq=True, streaming=True,
                           max_files_per_trigger=max_files_per_trigger)
    writer = (rows.writeStream.format("parquet").option("path", output_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# DuckDB statements over the same tables, stating what the queries return.
_TOKEN_LISTS = """
WITH lines AS (
    SELECT seq,
           CASE WHEN regexp_full_match(value, ',+') THEN CAST([] AS VARCHAR[])
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks
    FROM feed_lines
)"""

TOKENIZE_SQL = _TOKEN_LISTS + """
SELECT seq, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token, CAST(1 AS INTEGER) AS n
FROM lines
"""

WORD_COUNT_SQL = _TOKEN_LISTS + """
SELECT token AS word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(toks) AS token FROM lines)
GROUP BY token
"""

RUNNING_TOTALS_SQL = _TOKEN_LISTS + """
, occ AS (
    SELECT seq, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS word FROM lines
)
SELECT seq, pos, word, CAST(row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS BIGINT) AS total
FROM occ
"""

TEXT_LINES_SQL = "SELECT seq, value FROM feed_lines"
