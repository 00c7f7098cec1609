"""File sources: tables read as batches or as streams, and text lines.

A file stream source watches a folder.  When the caller names one file,
the folder around it is watched with a glob filter for that file name, so
a single table file can still drive a stream.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rillet.session import is_file


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A batch DataFrame over a file or folder of ``fmt`` files."""
    return spark.read.format(fmt).load(path)


def stream_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame over new ``fmt`` files in a folder.

    ``schema`` defaults to the schema of the files already present.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        reader = reader.option("pathGlobFilter", posixpath.basename(path))
        path = posixpath.dirname(path)
    return reader.load(path)


def read_text_lines(spark: SparkSession, path: str, leading_seq: bool = False,
                    streaming: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited UTF-8 text, one row per line.

    Lines end at ``\\n`` only, so carriage returns stay in the text.  With
    ``leading_seq`` each line is ``<seq>,<value>``: ``seq`` is the text
    before the first comma as BIGINT and ``value`` everything after it,
    unchanged.  Without it the output is ``value`` alone.
    """
    if streaming:
        reader = spark.readStream.format("text").option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        if is_file(spark, path):
            reader = reader.option("pathGlobFilter", posixpath.basename(path))
            path = posixpath.dirname(path)
        lines = reader.load(path)
    else:
        lines = spark.read.format("text").option("lineSep", "\n").load(path)
    if not leading_seq:
        return lines
    cut = F.instr("value", ",")
    return lines.select(
        F.when(cut > 0, F.substring_index("value", ",", 1)).try_cast("long").alias("seq"),
        F.when(cut > 0, F.expr("substr(value, instr(value, ',') + 1)")).alias("value"),
    )
