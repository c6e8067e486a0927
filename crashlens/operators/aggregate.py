"""Grouped reports: counts, shares, means, quantiles and top-k.

All of them are hash aggregations with a partial step before the shuffle, so
a key holding a large share of the rows costs one partial row per task, not a
hot reducer. Totals for shares are scalar subqueries (one number), never a
single-partition window or a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.numeric import EXACT_DECIMAL, round_half_up, share_one_decimal, share_whole_percent


def _keys(keys: str | Sequence[str | Column]) -> list[str | Column]:
    return [keys] if isinstance(keys, (str, Column)) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key; a null key is a group of its own."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def by_count_desc(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Sort by a measure descending, then by the keys ascending (nulls first)."""
    return df.orderBy(F.desc(measure), *[F.asc_nulls_first(k) for k in keys])


def count_sorted(df: DataFrame, keys: str | Sequence[str], name: str) -> DataFrame:
    """:func:`count_by`, written in descending count order."""
    keys = _keys(keys)
    return by_count_desc(count_by(df, keys, name), name, [k for k in keys if isinstance(k, str)])


def _share(df: DataFrame, key: str | Sequence[str], percent) -> DataFrame:
    keys = _keys(key)
    counts = count_by(df, keys, "count")
    total = counts.select(F.sum("count")).scalar()
    # The total is attached once as a column, so the subquery is planned once.
    with_total = counts.withColumn("__total", total)
    return with_total.withColumn("percentage", percent(F.col("count"), F.col("__total"))).drop("__total")


def share_by(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows per key and their share of all rows as a whole percentage, rounded twice.

    The ratio is rounded to 3 decimals, then the percentage to a whole
    number, both half up in exact arithmetic.
    """
    return _share(df, key, share_whole_percent)


def share_by_one_decimal(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows per key and their share as a percentage with one decimal (ratio rounded to 3 decimals)."""
    return _share(df, key, share_one_decimal)


def share_within(df: DataFrame, group: str, key: str, name: str = "pct_of_group") -> DataFrame:
    """Rows per (group, key) and their percentage of the group's rows, not rounded.

    The group total is a window over the already grouped counts, whose
    partitions hold one row per key of the group.
    """
    counts = count_by(df, [group, key], "count")
    group_rows = F.sum("count").over(Window.partitionBy(group))
    return counts.select(group, key, "count", (F.col("count") * F.lit(100.0) / group_rows).alias(name))


def mean_by(
    df: DataFrame,
    keys: str | Sequence[str],
    columns: Sequence[str],
    names: Sequence[str] | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Mean of each column per key, computed in decimal arithmetic.

    With ``scale`` the mean is rounded half away from zero to that many
    decimals; otherwise it is returned unrounded as a double.
    """
    names = list(names) if names is not None else [f"{c}_mean" for c in columns]
    aggs = []
    for c, name in zip(columns, names):
        mean = F.avg(F.col(c).cast(EXACT_DECIMAL))
        aggs.append((round_half_up(mean, scale) if scale is not None else mean.cast("double")).alias(name))
    return df.groupBy(*_keys(keys)).agg(*aggs)


def approx_quantiles_by(
    df: DataFrame,
    keys: str | Sequence[str],
    column: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 50_000,
) -> DataFrame:
    """Approximate quantiles per key from mergeable sketches; each is an observed value.

    The rank error is at most ``1 / accuracy`` of the group's rows.
    """
    arr = F.percentile_approx(column, list(probabilities), accuracy)
    out = df.groupBy(*_keys(keys)).agg(arr.alias("__q"))
    return out.select(*_keys(keys), *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def quantiles_from_counts(
    counts: DataFrame,
    key: str,
    column: str,
    count_column: str,
    percents: Sequence[int],
    names: Sequence[str],
) -> DataFrame:
    """Exact discrete quantiles per key from rows of (key, value, count): the smallest
    value v such that at least p percent of the key's rows have a value at most v.

    The running count over the values of each key finds each quantile; the
    window holds one row per distinct value of the key and sorts with spill.
    """
    counts = counts.where(F.col(column).isNotNull())
    w_all = Window.partitionBy(key)
    w_run = w_all.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = counts.select(
        key,
        column,
        F.sum(count_column).over(w_run).alias("__cum"),
        F.sum(count_column).over(w_all).alias("__total"),
    )
    aggs = [
        F.min(F.when(F.col("__cum") * 100 >= F.col("__total") * p, F.col(column))).alias(name)
        for p, name in zip(percents, names)
    ]
    return running.groupBy(key).agg(*aggs)


def exact_quantiles_by(
    df: DataFrame,
    key: str,
    column: str,
    percents: Sequence[int],
    names: Sequence[str],
) -> DataFrame:
    """Exact discrete quantiles per key of a column's non-null values.

    Rows are first reduced to one row per (key, value) with its count, so the
    work per key grows with its distinct values, not its rows, and a hot key
    does not need to fit in memory.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(key, column).agg(F.count(F.lit(1)).alias("__n"))
    return quantiles_from_counts(counts, key, column, "__n", percents, names)


def flag_counts(df: DataFrame, flags: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Rows where each boolean flag is true, one output row per flag (and key).

    One aggregation counts every flag; the wide result is unpivoted into
    (reason, count). Flags never true count 0.
    """
    keys = list(keys)
    wide = df.groupBy(*keys).agg(*[F.count_if(F.col(f)).alias(f) for f in flags])
    long = F.array(*[F.struct(F.lit(f).alias("reason"), F.col(f).alias("count")) for f in flags])
    return wide.select(*keys, F.explode(long).alias("p")).select("p.reason", *keys, "p.count")


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows by measure descending, then keys ascending (nulls first), ranked 1..k.

    Planned as a take-ordered: each task keeps its own top ``k``; only those
    rows are merged.
    """
    ordering = [F.desc(measure), *[F.asc_nulls_first(c) for c in keys]]
    top = df.orderBy(*ordering).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)).cast("int")).orderBy("rank")


def top_k_per_group(df: DataFrame, group: str, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group by measure descending, then keys ascending.

    A row-number filter lets the planner keep only ``k`` rows per group in
    each task before the shuffle.
    """
    ordering = [F.desc(measure), *[F.asc_nulls_first(c) for c in keys]]
    w = Window.partitionBy(group).orderBy(*ordering)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def grouping_sets_agg(
    df: DataFrame,
    key_sets: dict[str, Sequence[str]],
    measures: dict[str, Column],
) -> dict[str, DataFrame]:
    """Several grouped aggregations from one scan and one shuffle, by grouping sets.

    Every named key set gets every measure. Returns one DataFrame per key set
    with its keys and the measures. The combined result is small; it is cached
    so that splitting it into the separate tables does not scan the input again.
    """
    names = list(key_sets)
    all_keys: list[str] = []
    for keys in key_sets.values():
        for k in keys:
            if k not in all_keys:
                all_keys.append(k)
    sets = [[F.col(k) for k in key_sets[n]] for n in names]
    combined = (
        df.groupingSets(sets, *[F.col(k) for k in all_keys])
        .agg(*[m.alias(name) for name, m in measures.items()], F.grouping_id().alias("__gid"))
        .cache()
    )
    out = {}
    for n in names:
        keys = list(key_sets[n])
        gid = sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
        out[n] = combined.where(F.col("__gid") == gid).select(*keys, *measures)
    return out


def grouped_counts(df: DataFrame, key_sets: dict[str, Sequence[str]], name: str = "count") -> dict[str, DataFrame]:
    """Row counts for several key sets from one scan and one shuffle (see :func:`grouping_sets_agg`)."""
    return grouping_sets_agg(df, key_sets, {name: F.count(F.lit(1))})
