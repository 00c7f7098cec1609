"""Session helpers: the shared work folder and file-system operations.

Streaming jobs keep checkpoints and outputs in a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``; it is read
from the session and never replaced by a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be configured (``spark.checkpoint.dir``).  Only a
    local-mode session without one gets a new folder of its own, since
    there every task runs on this machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
        root = tempfile.mkdtemp(prefix="rillet-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rillet/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath, jvm


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder."""
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def move_files(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Move files to new paths, creating each target folder once.

    A target that already exists (a file this writer published before) is
    replaced.  Only metadata moves; no data passes through Python.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    made: set[str] = set()
    fs = None
    for src, dst in moves:
        s, d = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
        if fs is None:
            fs = d.getFileSystem(conf)
        parent = dst.rsplit("/", 1)[0]
        if parent not in made:
            fs.mkdirs(d.getParent())
            made.add(parent)
        if not fs.rename(s, d):
            fs.delete(d, False)
            if not fs.rename(s, d):
                raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, hpath, _ = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Lines of a small marker or manifest file; empty when it is absent."""
    fs, hpath, jvm = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        out = []
        line = reader.readLine()
        while line is not None:
            if line:
                out.append(line)
            line = reader.readLine()
        return out
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (metadata only)."""
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath) if st.isDirectory()]
