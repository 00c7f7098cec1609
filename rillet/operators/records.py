"""Record transforms: lines to tokens, delimited and JSON text to typed rows,
and typed rows back to JSON text.

Every function maps a DataFrame to a DataFrame with narrow (per-row)
expressions only, so it works on batch tables and streams alike, adds no
shuffle and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.jsonfields import typed_fields, with_parsed_json
from rillet.functions.text import split_commas, strict_integer

# The course-order message: field name, Spark type and the value a missing
# or null field takes (numbers default to zero, text and ts to null).
COURSE_FIELDS: list[tuple[str, str, object]] = [
    ("categoryId", "int", 0),
    ("description", "string", None),
    ("id", "int", 0),
    ("ip", "string", None),
    ("name", "string", None),
    ("money", "double", 0.0),
    ("os", "string", None),
    ("status", "int", 0),
    ("ts", "bigint", None),
]
COURSE_COLUMNS = [n for n, _, _ in COURSE_FIELDS]


def tokenize(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per comma-separated token: ``keep`` columns, ``pos`` (1-based),
    ``token`` and ``n = 1``."""
    exploded = df.select(*keep, F.posexplode(split_commas(value_col)).alias("p", "token"))
    return exploded.select(
        *keep,
        (F.col("p") + 1).cast("int").alias("pos"),
        "token",
        F.lit(1).cast("int").alias("n"),
    )


def delimited_user_fields(value: Column | str) -> tuple[Column, Column, Column, Column]:
    """Parse ``id,name,age`` text into ``(id BIGINT, name, age INT, good)``.

    Fields after the third are ignored, trailing empty fields are dropped
    first, and the name is kept exactly.  Ids and ages must be an optional
    sign and ASCII digits within range; anything else makes the line bad.
    """
    parts = split_commas(value)
    id_ = strict_integer(F.get(parts, 0), "bigint")
    age = strict_integer(F.get(parts, 2), "int")
    good = F.coalesce((F.size(parts) >= 3) & id_.isNotNull() & age.isNotNull(), F.lit(False))
    name = F.get(parts, 1)
    return id_, name, age, good


def delimited_to_rows(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",),
                      mode: str = "fail") -> DataFrame:
    """Turn ``id,name,age`` lines into typed rows.

    The default ``mode='fail'`` returns ``keep + (id, name, age)`` and
    makes the job fail on the first bad line, as a strict loader would;
    ``mode='flag'`` keeps bad lines with null fields and ``bad = true``.
    """
    id_, name, age, good = delimited_user_fields(value_col)
    out = df.select(
        *keep,
        F.when(good, id_).alias("id"),
        F.when(good, name).alias("name"),
        F.when(good, age).alias("age"),
        (~good).alias("bad"),
    )
    if mode == "flag":
        return out
    if mode != "fail":
        raise ValueError(f"unknown mode {mode!r}")
    failed = F.raise_error(F.lit("delimited line does not parse"))
    return out.where(F.when(F.col("bad"), failed).otherwise(F.lit(True))).drop("bad")


def user_line_error(value: Column | str) -> Column:
    """Why an ``id,name,age`` line cannot be applied, or null when it can:
    ``too_few_fields``, ``bad_id`` or ``bad_age`` (the first that applies)."""
    parts = split_commas(value)
    id_ = strict_integer(F.get(parts, 0), "bigint")
    age = strict_integer(F.get(parts, 2), "int")
    return (F.when(F.size(parts) < 3, F.lit("too_few_fields"))
            .when(id_.isNull(), F.lit("bad_id"))
            .when(age.isNull(), F.lit("bad_age")))


def valid_user_lines(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Only the lines that parse, as ``keep + (id, name, age)``."""
    id_, name, age, good = delimited_user_fields(value_col)
    return df.where(good).select(*keep, id_.alias("id"), name.alias("name"), age.alias("age"))


def bad_user_lines(df: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines that cannot be applied, unchanged."""
    *_, good = delimited_user_fields(value_col)
    return df.where(~good)


def course_json_to_rows(df: DataFrame, text_col: str = "value", keep: tuple[str, ...] = (),
                        mode: str = "flag") -> DataFrame:
    """Parse course-order JSON text into the nine typed fields.

    Good rows carry the fields with the defaults of :data:`COURSE_FIELDS`.
    With ``mode='flag'`` (used by the landing jobs, which quarantine bad
    messages) a ``bad`` column is added and rows that are not exactly one
    JSON object with convertible fields carry nulls and ``bad = true``;
    ``mode='fail'`` makes the job fail on the first such message.
    """
    staged = with_parsed_json(df, text_col, list(keep))
    cols, bad = typed_fields(COURSE_FIELDS)
    out = staged.select(*keep, *cols, bad.alias("bad"))
    if mode == "flag":
        return out
    if mode != "fail":
        raise ValueError(f"unknown mode {mode!r}")
    failed = F.raise_error(F.lit("message is not a course-order JSON object"))
    return out.where(F.when(F.col("bad"), failed).otherwise(F.lit(True))).drop("bad")


def rows_to_json(df: DataFrame, fields: list[str], keep: tuple[str, ...] = (), json_col: str = "json") -> DataFrame:
    """Serialise ``fields`` as a JSON object in that order.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` text with a fraction only
    when it is non-zero; nulls are written as JSON null.
    """
    types = dict(df.dtypes)
    vals = []
    for f in fields:
        c = F.col(f)
        if types[f].startswith("timestamp"):
            c = c.cast("string")
        vals.append(c.alias(f))
    return df.select(*keep, F.to_json(F.struct(*vals), {"ignoreNullFields": "false"}).alias(json_col))


def rows_to_string_json(df: DataFrame, keep: tuple[str, ...] = (), json_col: str = "json",
                        case_sensitive: bool = False) -> DataFrame:
    """Serialise every column as a JSON string value keyed by its label.

    Numbers become their decimal text (decimals keep their scale), nulls
    become JSON null.  Two columns with the same label are rejected.
    """
    labels = [c if case_sensitive else c.lower() for c in df.columns]
    dupes = sorted({c for c in labels if labels.count(c) > 1})
    if dupes:
        raise ValueError(f"duplicate column labels: {dupes}")
    cols = [F.col(f"`{name}`").cast("string").alias(name) for name in df.columns]
    return df.select(*keep, F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(json_col))
