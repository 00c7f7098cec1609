"""Replay-safe micro-batch output for update-mode streams, with compaction.

A streaming aggregate in update mode emits the changed keys of each
micro-batch.  File sinks only append, so each micro-batch is written to its
own ``batch=<id>`` folder with overwrite: a replayed micro-batch rewrites
the same folder instead of adding a copy.  Readers take, per key, the row
of the newest batch.  The work per micro-batch is proportional to the keys
it changed, not to the size of the table.

So that reads do not grow with the age of the stream, :func:`compact_latest`
folds the batches up to the newest one into a snapshot under
``_snapshots/upto=<id>``; readers start from the newest complete snapshot
and add only the batches after it (partition pruning on ``batch``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import exists, list_dirs

SNAPSHOTS = "_snapshots"


def batch_writer(path: str, fmt: str = "parquet", partitions: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each micro-batch to
    ``<path>/batch=<id>``, replacing what a previous attempt wrote there."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch if partitions is None else batch.coalesce(partitions)
        out.write.mode("overwrite").format(fmt).save(f"{path}/batch={batch_id}")

    return write


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the micro-batches written under ``path``; not of one that is still being written."""
    return sorted(int(d.split("=", 1)[1]) for d in list_dirs(spark, path)
                  if d.startswith("batch=") and exists(spark, f"{path}/{d}/_SUCCESS"))


def latest_snapshot(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """Path and batch id of the newest complete snapshot, or ``(None, -1)``."""
    root = f"{path}/{SNAPSHOTS}"
    done = [int(d.split("=", 1)[1]) for d in list_dirs(spark, root)
            if d.startswith("upto=") and exists(spark, f"{root}/{d}/_SUCCESS")]
    if not done:
        return None, -1
    upto = max(done)
    return f"{root}/upto={upto}", upto


def rows_after(spark: SparkSession, path: str, upto: int, fmt: str = "parquet",
               through: int | None = None) -> DataFrame | None:
    """Rows of the batches after ``upto`` (and up to ``through``), with
    their ``batch`` column; None when there are none."""
    ids = [b for b in batch_ids(spark, path) if b > upto and (through is None or b <= through)]
    if not ids:
        return None
    rows = spark.read.format(fmt).load(path).where(F.col("batch") > F.lit(upto))
    if through is not None:
        rows = rows.where(F.col("batch") <= F.lit(through))
    return rows


def _latest(rows: DataFrame, key: list[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in key and c != "batch"]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values, "batch"), F.col("batch")).alias("_r"))
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in values + ["batch"]])


def _latest_rows(spark: SparkSession, path: str, key: list[str], fmt: str, through: int | None = None):
    snap, upto = latest_snapshot(spark, path)
    parts = []
    if snap is not None:
        parts.append(spark.read.parquet(snap))
    after = rows_after(spark, path, upto, fmt, through)
    if after is not None:
        parts.append(after)
    if not parts:
        return None
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return _latest(rows, key)


def latest_per_key(spark: SparkSession, path: str, key: list[str], fmt: str = "parquet") -> DataFrame:
    """The newest row per ``key`` across the snapshot and later micro-batches."""
    rows = _latest_rows(spark, path, key, fmt)
    if rows is None:
        raise FileNotFoundError(f"no micro-batches under {path}")
    return rows.drop("batch")


def compact_latest(spark: SparkSession, path: str, key: list[str], fmt: str = "parquet") -> int:
    """Fold every written micro-batch into a new snapshot; returns its batch id.

    Batches written while compacting are not included and stay readable
    after the snapshot.  Re-running over the same batches writes the same
    snapshot.
    """
    ids = batch_ids(spark, path)
    if not ids:
        return -1
    through = ids[-1]
    rows = _latest_rows(spark, path, key, fmt, through)
    rows.write.mode("overwrite").parquet(f"{path}/{SNAPSHOTS}/upto={through}")
    return through


def all_rows(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Every row written, without the ``batch`` column."""
    return spark.read.format(fmt).load(path).drop("batch")
