"""Column profiles and data-quality operators that return tables.

Every profile is computed with a constant number of Spark jobs, whatever the
number of columns: per-column measures are either one wide aggregate
(unpivoted afterwards) or one aggregate over a stacked long table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from bureaucraft.functions import parse_iso_date
from bureaucraft.operators.binning import exact_percentiles
from bureaucraft.operators.frames import stack_columns


def _unpivot_one_row(row_df: DataFrame, names: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """A one-row frame of struct columns ``names`` -> one row per name with ``fields``."""
    arr = F.array(*[F.struct(F.lit(i + 1).cast("bigint").alias("position"), F.lit(n).alias("column_name"),
                             *[F.col(f"`{n}`")[f].alias(f) for f in fields]) for i, n in enumerate(names)])
    return row_df.select(F.inline(arr))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: type, rows, NULL cells, blank strings, percent NULL."""
    n = F.count(F.lit(1))
    aggs = []
    for f in df.schema.fields:
        blank = (F.sum(F.when(F.col(f"`{f.name}`") == "", 1).otherwise(0)) if isinstance(f.dataType, StringType)
                 else F.lit(0))
        aggs.append(F.struct(F.lit(f.dataType.simpleString()).alias("data_type"), n.alias("n_rows"),
                             F.sum(F.when(F.col(f"`{f.name}`").isNull(), 1).otherwise(0)).alias("n_null"),
                             blank.alias("n_blank")).alias(f.name))
    one = df.agg(*aggs)
    long = _unpivot_one_row(one, df.columns, ["data_type", "n_rows", "n_null", "n_blank"])
    return long.select("position", "column_name", "data_type", F.col("n_rows").cast("bigint").alias("n_rows"),
                       F.coalesce(F.col("n_null"), F.lit(0)).cast("bigint").alias("n_null"),
                       F.coalesce(F.col("n_blank"), F.lit(0)).cast("bigint").alias("n_blank"),
                       F.try_divide(F.col("n_null") * F.lit(100.0), F.col("n_rows")).alias("pct_null"))


def approx_distinct_profile(df: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Approximate distinct non-NULL values per column (HyperLogLog++).

    The table is stacked to (column, value) inside the scan stage and each
    column's sketch is merged map-side, so one pass serves every column.
    """
    long = stack_columns(df, [], df.columns)
    pos = {c: i for i, c in enumerate(df.columns)}
    out = long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"))
    order = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(pos[c]))])
    return out.orderBy(order[F.col("column_name")]).select("column_name", "approx_distinct")


def describe_columns(df: DataFrame, columns: Sequence[str], segment: str | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column, in each ``segment`` if given."""
    ids = [segment] if segment else []
    long = stack_columns(df, ids, columns, cast="double").where(F.col("value").isNotNull())
    keys = F.struct(*ids, "column_name").alias("__key")
    quartiles = exact_percentiles(long.select(keys, "value"), ["__key"], "value", (0.25, 0.5, 0.75))
    moments = long.groupBy(keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    p = F.col("percentiles")
    return moments.join(quartiles, "__key").select(
        "__key.*", "count", "mean", "std", "min", p[0].alias("p25"), p[1].alias("p50"), p[2].alias("p75"), "max")


def describe_text(df: DataFrame, columns: Sequence[str], segment: str) -> DataFrame:
    """Per segment and text column: values, distinct values, the most frequent one (the least on ties) and its rows."""
    counts = stack_columns(df, [segment], columns).groupBy(segment, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("minus"), "value")))
    return counts.groupBy(segment, "column_name").agg(
        F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("count"), F.count("value").alias("n_distinct"), top.alias("__top")
    ).select(segment, "column_name", "count", "n_distinct", F.col("__top.value").alias("top"), (-F.col("__top.minus")).alias("top_count"))


def date_coverage(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Earliest/latest readable ``YYYY-MM-DD`` date per text column, with readable/unreadable/NULL counts."""
    long = stack_columns(df, [], columns).withColumn("d", parse_iso_date(F.col("value")))
    return long.groupBy("column_name").agg(
        F.min("d").alias("earliest"), F.max("d").alias("latest"),
        F.count("d").cast("bigint").alias("n_readable"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("d").isNull(), 1).otherwise(0)).cast("bigint")
        .alias("n_unreadable"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"))


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values with row counts, percent of all rows (NULLs in the total) and rank."""
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")))
    # The ranking window spans the distinct values, not the rows.
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), "value")).cast("bigint")
    return counts.select("value", "n_rows", (F.col("n_rows") * 100.0 / total).alias("pct"), rank.alias("rank"))


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins [m + i w, m + (i+1) w), the last closed; empty bins included.

    Bin membership is decided in the column's own type by counting the inner
    edges at or below x (``bins (x - m) >= k (M - m)``), so a value on an edge
    is never moved by floating-point rounding.
    """
    x = F.col(col)
    stats = df.agg(F.struct(F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    lo, hi = stats["lo"], stats["hi"]
    span = hi - lo
    idx = sum((F.when(F.lit(bins) * (x - lo) >= F.lit(k) * span, 1).otherwise(0) for k in range(1, bins)), F.lit(0))
    idx = F.when(span == 0, F.lit(0)).otherwise(idx).cast("bigint")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    spine = df.sparkSession.range(bins).select(F.col("id").alias("bin"))
    spine = spine.where((hi > lo) | (F.col("bin") == 0))
    lo_d, hi_d = lo.cast("double"), hi.cast("double")
    w = (hi_d - lo_d) / bins
    return (spine.join(counts, "bin", "left")
            .select(F.col("bin").cast("bigint"),
                    F.when(hi_d == lo_d, lo_d).otherwise(lo_d + F.col("bin") * w).alias("lower"),
                    F.when(hi_d == lo_d, hi_d).otherwise(
                        F.when(F.col("bin") == bins - 1, hi_d).otherwise(lo_d + (F.col("bin") + 1) * w)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))


def kernel_density(df: DataFrame, col: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max, Scott's bandwidth s n^(-1/5).

    Values are first reduced to (value, multiplicity); each distinct value
    then adds its kernel to every grid point through a generator and a
    map-side combined sum, so no join with the grid is needed.
    """
    x = F.col(col).cast("double")
    vals = df.where(x.isNotNull()).groupBy(x.alias("x")).agg(F.count(F.lit(1)).alias("m"))
    stats = df.agg(F.struct(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                            F.min(x).alias("lo"), F.max(x).alias("hi"))).scalar()
    # A column with one value has no width, and so no densities.
    h = F.nullif(stats["s"] * F.pow(stats["n"].cast("double"), F.lit(-0.2)), F.lit(0.0))
    step = (stats["hi"] - stats["lo"]) / F.lit(points - 1)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = vals.select(F.explode(grid).alias("point"), "x", "m")
    g = stats["lo"] + F.col("point") * step
    dens = contrib.groupBy("point").agg(F.sum(F.col("m") * F.exp(-F.pow((g - F.col("x")) / h, 2) / 2)).alias("k"))
    norm = F.lit(1.0) / (stats["n"] * h * F.lit(math.sqrt(2 * math.pi)))
    return dens.select(F.col("point").cast("bigint"), (stats["lo"] + F.col("point") * step).alias("x"),
                       (F.col("k") * norm).alias("density"))


def duplicate_row_groups(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Groups of rows that are equal in ``columns`` (default: all; array cells compare by value), with their number of copies."""
    return df.groupBy(*(columns or df.columns)).agg(F.count(F.lit(1)).cast("bigint").alias("n_copies")).where(
        F.col("n_copies") > 1)


def duplicate_keys(df: DataFrame, keys: Sequence[str], population: DataFrame | None = None) -> DataFrame:
    """Keys on more than one row, with row count and number of distinct whole rows (NULL is a value).

    With ``population``, only rows whose values in its columns occur there count.
    """
    if population is not None:
        df = df.join(population, population.columns, "left_semi")
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (rows.groupBy(*keys).agg(F.sum("__n").cast("bigint").alias("n_rows"),
                                    F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))


def seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of row content and copy number.

    Identical rows are told apart by their copy number (1..multiplicity),
    which makes the choice independent of partitioning and file order; the
    top-n selection keeps at most n rows per partition before merging.
    """
    cols = df.columns
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__m"))
    copies = grouped.select(*cols, F.explode(F.sequence(F.lit(1), F.col("__m"))).alias("__copy"))
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols], F.col("__copy"))
    return copies.orderBy(key, F.col("__copy")).limit(n).select(*cols)


def extreme_rows(df: DataFrame, col: str, keep: Sequence[str]) -> DataFrame:
    """Rows holding the greatest ('max') and least ('min') value of ``col``; ties all kept."""
    stats = df.agg(F.struct(F.max(col).alias("hi"), F.min(col).alias("lo"))).scalar()
    top = df.where(F.col(col) == stats["hi"]).select(F.lit("max").alias("which"), *keep)
    bottom = df.where(F.col(col) == stats["lo"]).select(F.lit("min").alias("which"), *keep)
    return top.unionByName(bottom)


def entropy_from_counts(counts: Column, total: Column) -> Column:
    p = counts / total
    return -p * F.ln(p)


def associations(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Pearson (numeric pairs), correlation ratio (numeric vs categorical) and uncertainty
    coefficient (ordered categorical pairs), one row per (column_a, column_b, measure)."""
    parts = []
    # Pearson: one aggregate holding every pair.
    pairs = [(a, b) for i, a in enumerate(numeric) for b in numeric[i + 1:]]
    if pairs:
        def pearson(a: str, b: str) -> Column:
            """Null when either column is constant over the rows that have both."""
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            spread = F.stddev_pop(F.when(y.isNotNull(), x)) * F.stddev_pop(F.when(x.isNotNull(), y))
            return F.covar_pop(x, y) / F.nullif(spread, F.lit(0.0))

        one = df.agg(*[pearson(a, b).alias(f"{a}|{b}") for a, b in pairs])
        arr = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                 F.lit("pearson").alias("measure"), F.col(f"`{a}|{b}`").alias("value"))
                        for a, b in pairs])
        parts.append(one.select(F.inline(arr)))
    # Correlation ratio: per (numeric, category value) moments from one stacked aggregate.
    if numeric and categorical:
        arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"),
                                 F.col(b).cast("string").alias("c")) for a in numeric for b in categorical])
        st = df.select(F.inline(arr)).where(F.col("x").isNotNull())
        # Squares are taken around the means, so large values lose no digits.
        per_cat = st.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("cnt"), F.avg("x").alias("mean"), F.var_pop("x").alias("var"))
        means = per_cat.groupBy("a", "b").agg((F.sum(F.col("cnt") * F.col("mean")) / F.sum("cnt")).alias("grand"))
        off = F.col("mean") - F.col("grand")
        tot = per_cat.join(means, ["a", "b"]).groupBy("a", "b").agg(
            F.sum(F.col("cnt") * off * off).alias("between"), F.sum(F.col("cnt") * F.col("var")).alias("within"))
        between = F.col("between")
        total_ss = between + F.col("within")
        parts.append(tot.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"),
                                F.lit("correlation_ratio").alias("measure"),
                                F.when(total_ss == 0, F.lit(None).cast("double"))
                                .otherwise(F.sqrt(F.greatest(between / total_ss, F.lit(0.0)))).alias("value")))
    # Uncertainty coefficient U(a|b) from joint counts of every ordered pair.
    cpairs = [(a, b) for a in categorical for b in categorical if a != b]
    if cpairs:
        arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("string").alias("va"),
                                 F.col(b).cast("string").alias("vb")) for a, b in cpairs])
        joint = df.select(F.inline(arr)).groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("cnt"))
        # Marginals are grouped aggregates of the joint counts and joined back on their keys.
        tot = joint.groupBy("a", "b").agg(F.sum("cnt").alias("tot_n"))
        marg_a = joint.groupBy("a", "b", "va").agg(F.sum("cnt").alias("cnt_a"))
        marg_b = joint.groupBy("a", "b", "vb").agg(F.sum("cnt").alias("cnt_b")).select(
            F.col("a").alias("mb_a"), F.col("b").alias("mb_b"), F.col("vb").alias("mb_vb"), "cnt_b")
        null_safe_b = [F.col("a") == F.col("mb_a"), F.col("b") == F.col("mb_b"), F.col("vb").eqNullSafe(F.col("mb_vb"))]
        j = joint.join(marg_b, null_safe_b).select("a", "b", "cnt", "cnt_b").join(tot, ["a", "b"])
        h_a = marg_a.join(tot, ["a", "b"]).groupBy("a", "b").agg(
            F.sum(entropy_from_counts(F.col("cnt_a"), F.col("tot_n"))).alias("ha"))
        h_ab = j.groupBy("a", "b").agg(
            F.sum(-(F.col("cnt") / F.col("tot_n")) * F.ln(F.col("cnt") / F.col("cnt_b"))).alias("ha_given_b"))
        u = h_a.join(h_ab, ["a", "b"])
        parts.append(u.select(F.col("a").alias("column_a"), F.col("b").alias("column_b"),
                              F.lit("uncertainty").alias("measure"),
                              F.when(F.col("ha") == 0, F.lit(None).cast("double"))
                              .otherwise((F.col("ha") - F.col("ha_given_b")) / F.col("ha")).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
