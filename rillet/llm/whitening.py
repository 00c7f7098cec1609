"""Whiten embeddings: turn and scale them so that they have no correlation and
unit variance in every direction that is kept.

The vectors that the whitening is fitted on are a distributed matrix of blocks,
a line for each vector, centred.  Multiplied with itself it gives the scatter,
a small matrix, whose eigenvectors are taken on the driver.  Multiplying the
blocks with those, each over its standard deviation, projects all vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.vectors import usable_vectors
from rillet.plans import table
from rillet.session import work_dir

SCALE = 256
COMPONENTS = 4
BLOCK_ROWS = 1024
#: Blocks that one task multiplies and adds up.
BLOCKS_TOGETHER = 32
#: Directions with less than this share of the largest variance have none but rounding.
NO_VARIANCE = 1e-12


def with_line(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path``, with ``line``: numbers from 0 without gaps.

    Rows are numbered within the tasks that write them; what a task before has
    written says where the next one's numbers start.  That is one small row for
    each task, which is broadcast."""
    spark = rows.sparkSession
    rows.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    written = spark.read.parquet(path).withColumns(
        {"_task": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    sizes = sorted(written.groupBy("_task").count().collect())
    starts = np.cumsum([0, *[n for _, n in sizes]])
    known = spark.createDataFrame([(task, int(start)) for (task, _), start in zip(sizes, starts)], "_task long, _start long")
    return written.join(F.broadcast(known), "_task").withColumn("line", F.col("_start") + F.col("_place")) \
        .drop("_task", "_start", "_place")


def centred_blocks(numbered: DataFrame, mean: np.ndarray, lines: int) -> BlockMatrix:
    """The ``vector`` of each ``line``, less ``mean``, as a matrix of blocks."""
    middle = F.array(*[F.lit(float(m)) for m in mean])
    rows = numbered.select(F.col("line").alias("index"),
                           array_to_vector(F.zip_with("vector", middle, lambda x, m: x - m)).alias("vector"))
    # The rows stay in the JVM; IndexedRowMatrix itself takes only Python rows.
    matrix = callMLlibFunc("createIndexedRowMatrix", MLUtils.convertVectorColumnsFromML(rows, "vector"), lines, len(mean))
    return IndexedRowMatrix(matrix).toBlockMatrix(BLOCK_ROWS, len(mean))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transposed matrix times itself.

    The sum over all lines is split among tasks, which the Python method can't ask for."""
    held = blocks._java_matrix_wrapper._java_model
    parts = -(-int(blocks.numRowBlocks) // BLOCKS_TOGETHER)
    return BlockMatrix(held.transpose().multiply(held, parts), blocks.colsPerBlock, blocks.colsPerBlock) \
        .toLocalMatrix().toArray()


def projected(blocks: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    """Every line times the columns of ``onto``."""
    spark = SparkSession.getActiveSession()
    local = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    return blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), *onto.shape))


def lines_of(blocks: BlockMatrix, name: str) -> DataFrame:
    """``(line, name)``: the lines of a matrix as arrays."""
    rows = callMLlibFunc("getIndexedRows", blocks.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("line"), vector_to_array("vector").alias(name))


def _whiten_one_length(usable: DataFrame, length: int, components: int, path: str) -> DataFrame:
    rows = with_line(usable, f"{path}/rows")
    fitted = with_line(rows.select("vector").distinct(), f"{path}/fitted")
    # Whole numbers, so the sums are exact.
    n, *sums = fitted.agg(F.count("*"), *[F.sum(F.col("vector")[i].cast("long")) for i in range(length)]).first()
    mean = np.array(sums) / n

    blocks = centred_blocks(fitted, mean, n)
    variances, directions = np.linalg.eigh(scatter(blocks) / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    total = variances.sum()
    kept = int((variances[:components] > NO_VARIANCE * max(variances[0], 0)).sum())
    if not kept:
        whitened, error = rows.select("line", F.array().cast("array<double>").alias("whitened")), None
    else:
        onto = directions[:, :kept] / np.sqrt(variances[:kept])
        error = float(np.abs(scatter(projected(blocks, onto)) / n - np.eye(kept)).max())
        whitened = lines_of(projected(centred_blocks(rows, mean, rows.count()), onto), "whitened")

    off = F.zip_with("vector", F.array(*[F.lit(s) for s in sums]), lambda x, s: n * x.cast("long") - s)
    shares = F.array(*[F.lit(float(v / total) if total > 0 else None).cast("double") for v in variances[:components]])
    return (rows.withColumn("deviation", F.aggregate(off, F.lit(0).cast("long"), lambda so_far, x: so_far + x * x))
            .join(whitened, "line")
            .select("vec_id", "deviation", "whitened", F.posexplode(shares).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("whitened", "at").alias("whitened"), "explained",
                    F.lit(error).cast("double").alias("identity_error")))


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``
    for each row and each of the first ``components``, numbered by falling variance.

    A component x of a vector becomes ``floor(scale * x)``.  The whitening is
    fitted on each distinct vector once, ``n`` in all.  ``deviation`` is the
    squared distance from their mean, times the square of ``n``; it raises if that
    passes 64 bits.  ``whitened`` is the vector less the mean along the component,
    in standard deviations.  ``explained`` is the component's share of all
    variance, and ``identity_error`` how far the covariance of the whitened
    vectors is from the identity at most.

    Rows take no part if their id or vector is null, or the vector is empty or
    holds null or non-finite components.  Vectors of each length are whitened on
    their own.  Along a component without variance ``whitened`` is null; so are the
    shares if there is none at all.  Rows that repeat an id are whitened each.  An
    empty table gives no rows; other columns are not read.

    The covariance, the square of a vector's length, is held on the driver."""
    spark = vectors.sparkSession
    path = work_dir(spark, "whitening")
    usable = usable_vectors(vectors).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    lengths = [r[0] for r in usable.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    found = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
    for length in lengths:
        found = found.union(_whiten_one_length(usable.where(F.size("vector") == length), length, components, f"{path}/{length}"))
    return found


def whitening_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 4 whitened components of all ``embeddings``."""
    return whiten(spark.read.parquet(table(data_dir, "embeddings")))
