"""Merge the small files of bucketed folders into few large ones.

Streams leave several small files in each ``bucket=<text>`` folder.
:func:`merge_files` writes their rows again, to ``_merged/rows/run=<id>`` below the
folder, where other readers don't look.  When all is written, a list of the files
that the run replaces goes to ``_merged/replaced/run=<id>``.  From then on
:func:`read_merged` takes the new files for them.  So a run that is interrupted
changes nothing, and neither does one that has nothing to merge.

Replaced files stay where they are.  :func:`replaced_files` names them for whoever
looks after the storage.
"""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rillet.session import exists, list_dirs
from rillet.sinks.files import DEFAULT_MAX_PART_BYTES

_MERGED = "_merged"
#: Folders that a file can be in, as far as the readers know.
_FOLDERS = StructType([StructField("bucket", StringType()), StructField("batch", LongType()), StructField("run", StringType()),
                       StructField("file", LongType())])


def _whole_runs(spark: SparkSession, path: str) -> list[str]:
    root = f"{path}/{_MERGED}/replaced"
    return [run for run in list_dirs(spark, root) if exists(spark, f"{root}/{run}/_SUCCESS")]


def _listed(spark: SparkSession, roots: list[str], fmt: str) -> DataFrame:
    """``(path, file_path, bytes, bucket, batch)`` of the data files below ``roots``; no file is opened.

    ``file_path`` is how the other readers name a file."""
    folder = lambda name: F.nullif(F.regexp_extract("path", f"/{name}=([^/]*)/", 1), F.lit(""))
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{fmt}").load(roots)
            .select("path", F.col("_metadata.file_path").alias("file_path"), F.col("length").alias("bytes"),
                    folder("bucket").alias("bucket"), folder("batch").try_cast("long").alias("batch")))


def replaced_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_path`` of the files that others were written for."""
    runs = [f"{path}/{_MERGED}/replaced/{run}" for run in _whole_runs(spark, path)]
    return spark.read.schema("file_path string").parquet(*runs) if runs else spark.createDataFrame([], "file_path string")


def current_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The files that hold the folder's rows now (see ``_listed``)."""
    merged = [f"{path}/{_MERGED}/rows/{run}" for run in _whole_runs(spark, path)]
    return _listed(spark, [path, *merged], fmt).join(replaced_files(spark, path), "file_path", "left_anti")


def _together(files: pd.DataFrame, max_bytes: int) -> pd.DataFrame:
    """Number the files that a bucket's files become: the largest first, each goes to the first with room."""
    files = files.sort_values(["bytes", "path"], ascending=[False, True], ignore_index=True)
    room: list[int] = []
    places = []
    for size in files["bytes"]:
        place = next((i for i, left in enumerate(room) if left >= size), len(room))
        if place == len(room):
            room.append(max(max_bytes, size))
        room[place] -= size
        places.append(place)
    return files.assign(file=places)


def _read_files(spark: SparkSession, path: str, fmt: str, files: list[str]) -> DataFrame:
    """Rows of some files with their ``bucket`` and ``file_path``."""
    found = None
    for base in (path, f"{path}/{_MERGED}/rows"):
        own = [f for f in files if (f"/{_MERGED}/rows/" in f) == (base != path)]
        if own:
            columns = spark.read.format(fmt).load(own[0]).schema
            rows = (spark.read.format(fmt).schema(StructType([*columns, *_FOLDERS])).option("basePath", base).load(own)
                    .select(*columns.names, "bucket", F.col("_metadata.file_path").alias("file_path")))
            found = rows if found is None else found.unionByName(rows)
    return found


def merge_files(spark: SparkSession, path: str, fmt: str = "parquet", max_bytes: int = DEFAULT_MAX_PART_BYTES) -> int:
    """Merge each bucket's files into as few as ``max_bytes`` a file allow; returns how many were replaced.

    Works on any folder of ``bucket=<text>`` folders, with or without
    ``batch=<id>`` folders in them.  The newest ``batch`` is left alone, as the
    stream may still write it again.  So are files that have nothing to merge with."""
    files = current_files(spark, path, fmt)
    newest = files.agg(F.max("batch")).first()[0]
    settled = files.where(F.col("batch").isNull() | (F.col("batch") < F.lit(newest)))
    grouped = settled.groupBy("bucket").applyInPandas(lambda f: _together(f, max_bytes), StructType([*settled.schema, StructField("file", LongType())]))
    several = grouped.withColumn("n", F.expr("count(*) over (partition by bucket, file)")).where("n > 1") \
        .select("path", "file_path", "file")
    run = f"run={uuid.uuid4().hex[:12]}"
    several.write.parquet(f"{path}/{_MERGED}/plans/{run}")
    plan = spark.read.parquet(f"{path}/{_MERGED}/plans/{run}")
    # Names of files only, which every reader of the folder lists too.
    names = [r["path"] for r in plan.select("path").toLocalIterator()]
    if names:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (_read_files(spark, path, fmt, names).join(plan.select("file_path", "file"), "file_path").drop("file_path")
         .repartition(tasks, "bucket", "file").write.partitionBy("bucket", "file").format(fmt).save(f"{path}/{_MERGED}/rows/{run}"))
        plan.select("file_path").write.parquet(f"{path}/{_MERGED}/replaced/{run}")
    return len(names)


def read_merged(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The folder's rows with their ``bucket`` as text, each once, and the ``file_path`` they are in."""
    return _read_files(spark, path, fmt, [r["path"] for r in current_files(spark, path, fmt).select("path").toLocalIterator()])


def files_per_bucket(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``(bucket, rows, files)`` of the folder as it is read now."""
    return read_merged(spark, path, fmt).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_path").alias("files"))
