"""Binning: fixed edges, equal width over the observed range, and quantiles.

Fitted parameters (minimum and maximum, percentile edges) are computed by one
aggregate and referenced from the row expressions as a scalar subquery or a
join to a table with one row per fitted column, never by collecting the data.
Equal-width bin membership is decided with exact arithmetic
(``n (x - min) > k (max - min)``), so decimal inputs never meet a rounded edge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bureaucraft.operators.running import running_sums

# Edges and labels of the count bins: left-closed [-inf,0), [0,1), [1,5), [5,7), [7,inf).
COUNT_BIN_EDGES = (float("-inf"), 0.0, 1.0, 5.0, 7.0, float("inf"))
COUNT_BIN_LABELS = ("-1", "0", "1-4", "5-7", ">7")

# Names of the five equal-width bins, lowest first.
EQUAL_WIDTH_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")

# Percentile fractions of the deciles: 0.0, 0.1, ..., 1.0.
DECILES = tuple(i / 10 for i in range(11))


def fixed_bin(x: Column, edges: Sequence[float] = COUNT_BIN_EDGES,
              labels: Sequence[str] = COUNT_BIN_LABELS, right: bool = False) -> Column:
    """Label of the bin holding ``x``; bins are left-closed unless ``right``.  NULL stays NULL."""
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        if right:
            cond = (x > F.lit(lo)) & (x <= F.lit(hi))
        else:
            cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def fixed_bin_sql(expr: str, edges: Sequence[float] = COUNT_BIN_EDGES,
                  labels: Sequence[str] = COUNT_BIN_LABELS) -> str:
    """The left-closed ``fixed_bin`` as SQL text, for building many columns in one ``selectExpr``."""
    def lit(v: float) -> str:
        return "double('inf')" if v == float("inf") else ("double('-inf')" if v == float("-inf") else repr(v))

    arms = " ".join(f"WHEN ({expr}) >= {lit(lo)} AND ({expr}) < {lit(hi)} THEN '{label}'"
                    for lo, hi, label in zip(edges[:-1], edges[1:], labels))
    return f"CASE {arms} END"


def equal_width_index(x: Column, lo: Column, hi: Column, n: int = 5) -> Column:
    """0-based index of ``x`` among ``n`` right-closed equal-width bins over [lo, hi].

    The index is the number of inner edges ``lo + k (hi - lo) / n`` strictly
    below ``x``; the lowest bin holds ``lo``.  A constant column (lo = hi)
    puts every value in the middle bin.
    """
    span = hi - lo
    below = sum((F.when(F.lit(n) * (x - lo) > F.lit(k) * span, 1).otherwise(0) for k in range(1, n)), F.lit(0))
    return F.when(x.isNull(), F.lit(None)).when(span == 0, F.lit(n // 2)).otherwise(below).cast("bigint")


def equal_width_label(index: Column, labels: Sequence[str] = EQUAL_WIDTH_LABELS) -> Column:
    names = F.array(*[F.lit(s) for s in labels])
    return F.when(index.isNotNull(), F.element_at(names, index.cast("int") + 1))


def exact_percentiles(df: DataFrame, groups: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Per group the percentiles of ``value`` at ``fractions``, interpolated between neighbouring ranks.

    Returns the groups and ``percentiles``, an array in the order of ``fractions``.
    Nulls in ``value`` are ignored, and groups without values are left out.  Equal
    values are counted first; running totals of the counts in ranges of neighbouring
    values give their ranks.  No task sees all values of a group, however close they are.
    """
    x = F.col(value).cast("double")
    key = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0))
    counts = df.select(key.alias("key"), x.alias("x")).where("x IS NOT NULL").groupBy("key", "x").agg(F.count(F.lit(1)).alias("n"))
    ends = running_sums(counts, ["key"], ["x"], ["n"])
    totals = ends.groupBy("key").agg(F.sum("n").alias("total"))
    wanted = F.array(*[F.struct(F.lit(i).alias("i"), (F.lit(float(f)) * (F.col("total") - 1)).alias("place")) for i, f in enumerate(fractions)])
    ranks = F.flatten(F.transform("wanted", lambda w: F.transform(
        F.array_distinct(F.array(F.floor(w["place"]), F.ceil(w["place"]))), lambda rank: F.struct(w["i"].alias("i"), w["place"].alias("place"), rank.alias("rank")))))
    held = F.filter(ranks, lambda r: (r["rank"] >= F.col("n_before")) & (r["rank"] < F.col("n_before") + F.col("n")))
    found = (ends.join(totals.select("key", wanted.alias("wanted")), "key").select("key", "x", F.inline(held))
             .withColumn("part", F.col("x") * F.when(F.floor("place") == F.ceil("place"), 1.0).otherwise(1 - F.abs(F.col("rank") - F.col("place")))))
    each = found.groupBy("key", "i").agg(F.sum("part").alias("p"), F.min("x").alias("lo"), F.max("x").alias("hi"))
    # Between two equal values the percentile is that value, free of rounding.
    point = F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(F.col("p"))
    rows = each.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("i", point.alias("p")))).alias("all"))
    return rows.select(*[F.col("key")[g].alias(g) for g in groups], F.transform("all", lambda r: r["p"]).alias("percentiles"))


def distinct_edges(percentiles: Column, decimals: int = 9) -> Column:
    """Bin edges from ascending percentiles.

    They are rounded to ``decimals`` so a value that sits on an edge is not
    pushed across it by the last bit of the interpolation.
    """
    return F.array_distinct(F.transform(percentiles, lambda e: F.round(e, decimals)))


def quantile_edges(df: DataFrame, col: str, fractions: Sequence[float] = DECILES, exact: bool = True,
                   accuracy: int = 10000) -> DataFrame:
    """One row with ``edges``, the distinct percentile edges of a column; no row, or null, without values."""
    if exact:
        return exact_percentiles(df, [], col, fractions).select(distinct_edges(F.col("percentiles")).alias("edges"))
    sketch = F.percentile_approx(F.col(col).cast("double"), F.array(*[F.lit(float(f)) for f in fractions]), accuracy)
    return df.agg(distinct_edges(sketch).alias("edges"))


def quantile_index(x: Column, edges: Column) -> Column:
    """0-based bin of ``x`` over right-closed bins (e_i, e_i+1]; the lowest edge maps to bin 0."""
    below = F.size(F.filter(edges, lambda e: e < x.cast("double")))
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(below - 1, F.lit(0))).cast("bigint")


def edge_text(e: Column, decimals: int = 2) -> Column:
    return F.format_string(f"%.{decimals}f", F.bround(e, decimals))


def quantile_label(x: Column, edges: Column, index: Column, lowest_as_nan: bool = True) -> Column:
    """``'lo-hi'`` with two decimals for bin (lo, hi]; the lowest edge itself is ``'nan'``."""
    i = index.cast("int")
    lo = F.element_at(edges, i + 1)
    hi = F.element_at(edges, i + 2)
    text = F.concat(edge_text(lo), F.lit("-"), edge_text(hi))
    at_lowest = x.cast("double") <= F.element_at(edges, 1)
    if lowest_as_nan:
        return F.when(x.isNull(), F.lit(None)).when(at_lowest, F.lit("nan")).otherwise(text)
    return F.when(x.isNull(), F.lit(None)).otherwise(text)


def bin_equal_width(df: DataFrame, col: str, n: int = 5, labels: Sequence[str] = EQUAL_WIDTH_LABELS) -> DataFrame:
    """Adds ``bin_index`` and ``bin_label`` for ``n`` equal-width bins over the observed range of ``col``."""
    stats = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi"))).scalar()
    idx = equal_width_index(F.col(col), stats["lo"], stats["hi"], n)
    return df.withColumn("bin_index", idx).withColumn("bin_label", equal_width_label(F.col("bin_index"), labels))


def bin_quantiles(df: DataFrame, col: str, fractions: Sequence[float] = DECILES, exact: bool = True) -> DataFrame:
    """Adds ``bin_index`` and ``bin_label`` for percentile bins of ``col`` fitted on ``df``."""
    # The fitted edges become a column first: Spark does not allow a subquery
    # inside the higher-order functions that compare a value with the edges.
    edges = quantile_edges(df, col, fractions, exact).scalar()
    x = F.col(col)
    t = df.withColumn("__edges", edges)
    return (t.withColumn("bin_index", quantile_index(x, F.col("__edges")))
            .withColumn("bin_label", quantile_label(x, F.col("__edges"), F.col("bin_index")))
            .drop("__edges"))
