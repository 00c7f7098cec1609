"""Keyed aggregates: totals per key, counts per JSON field, last row per key
and per-occurrence running totals.

All of them are declarative ``groupBy`` aggregates, so Spark combines
partial results on the map side before the shuffle: a key that holds a
third of the rows still sends one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.jsonfields import exact_field_text, with_parsed_json
from rillet.functions.temporal import floor_div


def word_count(tokens: DataFrame, token_col: str = "token", weight_col: str | None = None) -> DataFrame:
    """Total occurrences (or summed weights) per token as ``(word, cnt)``."""
    total = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    return tokens.groupBy(F.col(token_col).alias("word")).agg(total.cast("long").alias("cnt"))


def count_by_json_field(df: DataFrame, field: str, text_col: str = "value") -> DataFrame:
    """Rows per value of one top-level JSON field, read without a schema.

    The group is the field's exact text (numbers and booleans as JSON text),
    or null when the text is not one JSON object, lacks the field or holds
    JSON null.  The output columns are ``(<field>, cnt)``.
    """
    staged = with_parsed_json(df, text_col, [text_col])
    value = F.when(F.col("_is_object"), exact_field_text(text_col, F.col("_json"), field))
    return staged.select(value.alias(field)).groupBy(field).agg(F.count(F.lit(1)).alias("cnt"))


def upsert_latest(rows: DataFrame, key: str, seq: str, base: DataFrame | None = None) -> DataFrame:
    """Reduce rows to the last row per ``key`` by ``seq``.

    With ``base`` (a keyed table holding the same value columns, and
    optionally ``seq`` from an earlier reduction), keys without rows keep
    their base row; a row wins over the base row unless the base row has a
    higher ``seq``, so replays of old rows change nothing.  ``seq`` must be
    unique per key; ``max_by`` is a partial aggregate, so hot keys are
    reduced on the map side.
    """
    values = [c for c in rows.columns if c not in (key, seq)]
    if base is not None:
        base_seq = F.col(seq) if seq in base.columns else F.lit(None)
        b = base.select(key, *values, base_seq.cast(rows.schema[seq].dataType).alias(seq))
        rows = b.unionByName(rows.select(key, *values, seq))
    rank = F.struct(F.col(seq).isNotNull(), F.col(seq))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values, F.col(seq)), rank).alias("_row"))
    return latest.select(key, *[F.col("_row")[c].alias(c) for c in values], F.col("_row")[seq].alias(seq))


def running_count(occurrences: DataFrame, key: str, order: list[str], span: int = 1_000_000,
                  total_col: str = "total") -> DataFrame:
    """Number of occurrences of the key at or before each row, by ``order``.

    ``order[0]`` is numeric and splits the stream into ranges of ``span``.
    A window over the whole key would put a hot key into one task, so the
    count is the key's total in earlier ranges (a small aggregate: one row
    per range and key) plus the row number inside its own range.
    """
    chunk = floor_div(F.col(order[0]).cast("long"), span).alias("_chunk")
    with_chunk = occurrences.withColumn("_chunk", chunk)
    per_chunk = with_chunk.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(key, "_chunk").orderBy(*order)
    ranked = with_chunk.withColumn("_rn", F.row_number().over(inside))
    return (
        ranked.join(offsets, [key, "_chunk"])
        .withColumn(total_col, (F.col("_base") + F.col("_rn")).cast("long"))
        .drop("_chunk", "_rn", "_base")
    )
