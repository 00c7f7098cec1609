"""Seeded, partition-independent random draws and IPv4 rendering.

A draw is the integer of the first eight hex digits of
``md5('<seed>:<field>:<id>')``.  It depends only on its inputs, so retried
tasks and any repartitioning give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_draw(seed: int | Column, field: str, id_col: Column | str) -> Column:
    """Unsigned 32-bit draw for ``(seed, field, id)`` as BIGINT."""
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", seed_c.cast("string"), F.lit(field), id_c.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def dotted_quad(addr: Column | str) -> Column:
    """Dotted IPv4 text of an address number, most significant byte first.

    Works for unsigned values and for signed 32-bit ones alike.
    """
    a = (F.col(addr) if isinstance(addr, str) else addr).cast("long")
    return F.concat_ws(
        ".",
        *[F.shiftright(a, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)],
    )
