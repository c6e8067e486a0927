"""Joins against small lookup tables, broadcast only behind a measured size.

A lookup built by aggregation (one row per state, per station, per file) is
usually tiny, but its size is not known before it runs: the planner estimates
an aggregate from its input and would shuffle the large side. These helpers
materialise the lookup in the shared checkpoint folder, measure it, and broadcast
it only when its rows and their size are within bounds; above them the join stays a
shuffle join, where adaptive execution still splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import shared_dir

# Rows a lookup may have and still be broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000
# Bytes of text that these rows may have when printed, which bounds their size in memory.
BROADCAST_MAX_BYTES = 16_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    A reliable checkpoint survives lost executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``small`` materialised, with a broadcast hint if it has at most ``max_rows`` rows
    and BROADCAST_MAX_BYTES; and whether it is broadcast."""
    small = materialize(small)
    if small.count() > max_rows:
        return small, False
    printed = F.sum(F.octet_length(F.struct(*small.columns).cast("string")))
    if (small.agg(printed).first()[0] or 0) > BROADCAST_MAX_BYTES:
        return small, False
    return F.broadcast(small), True


def left_join_skipping_null_keys(df: DataFrame, other: DataFrame, on: list[str]) -> DataFrame:
    """Left join in which rows with a null key bypass the shuffle.

    A null key never matches, but a shuffle join sends every such row to one
    task; here they are passed through with nulls for ``other``'s columns and
    put back with a union, so a table where many keys are missing has no hot
    task.
    """
    has_keys = F.lit(True)
    for k in on:
        has_keys = has_keys & F.col(k).isNotNull()
    matched = df.where(has_keys).join(other, on=on, how="left")
    extra = [f for f in other.schema.fields if f.name not in on]
    unmatched = df.where(~has_keys).select(
        *df.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in extra]
    )
    return matched.unionByName(unmatched)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table, broadcasting it when its measured size allows.

    Above the bound a left join is a shuffle join with null keys kept out of
    the shuffle (see :func:`left_join_skipping_null_keys`).
    """
    small, broadcast = bounded_broadcast(lookup, max_rows)
    keys = [on] if isinstance(on, str) else list(on)
    if how == "left" and not broadcast:
        return left_join_skipping_null_keys(df, small, keys)
    return df.join(small, on=keys, how=how)
