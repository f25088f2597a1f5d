"""Row-set operators: aligned unions, one-row-per-key selection, stacking.

Keeping one row per key is written as an aggregate of a struct rather than a
window: the aggregate combines map-side, so a key that holds a large share of
the rows is reduced in every input partition before the shuffle instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from bureaucraft.session import store_rows


# Cells of wide rows that one task builds at a time: 64 MB of numbers.
WIDE_CELLS_PER_TASK = 8_000_000

# Marks of keys that a filter before a shuffle can tell apart: 8 MB of bitmaps, each with as many as Spark's hold.
KEY_MARKS = 1 << 26
MARKS_PER_BITMAP = 1 << 15


def deal_rows(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Rows dealt out by ``keys``, about ``rows_per_task`` to a partition, for work that makes many rows of each.

    Later aggregates and windows whose keys include ``keys`` need no further shuffle.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows_per_task + 1)
    return df.repartition(tasks, *keys)


def rows_with_partner(df: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Leaves out most rows that a join with ``others`` on ``keys`` would drop, before that join shuffles them.

    Every key of ``others`` is marked by its hash in bitmaps of 8 MB at most, which each task looks up.
    No row with a partner is lost; a few without one stay, so the join itself must follow.
    ``others`` is computed once more for this and should be cheap; its keys must have the types of ``df``.
    """
    mark = F.pmod(F.xxhash64(*keys), F.lit(KEY_MARKS))
    group, place = F.floor(mark / MARKS_PER_BITMAP), mark % MARKS_PER_BITMAP
    marks = others.groupBy(group.alias("__group")).agg(F.bitmap_construct_agg(place).alias("__marks"))
    byte = F.conv(F.hex(F.substring("__marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return df.join(F.broadcast(marks), group == F.col("__group")).where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*df.columns)


def union_aligned(frames: Sequence[DataFrame], tag_col: str | None = None,
                  tags: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """UNION ALL by column name; missing columns become NULL.

    With ``tag_col`` each frame's rows are tagged with its entry of ``tags``.
    ``columns`` fixes the output order (default: first-seen order).
    """
    tagged = []
    for i, df in enumerate(frames):
        if tag_col is not None:
            df = df.withColumn(tag_col, F.lit(tags[i]))
        tagged.append(df)
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*columns) if columns else out


def _orderable(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [n for n in names if not isinstance(df.schema[n].dataType, MapType)]


def nulls_last(columns: Sequence[str]) -> Column:
    """A struct of the columns whose least value is the first row by them in order, with nulls after all values."""
    return F.struct(*[field for c in columns for field in (F.col(c).isNull().alias(f"__null_{c}"), F.col(c))])


def one_row_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] | None = None,
                    newest: bool = False) -> DataFrame:
    """Keeps exactly one row per key, chosen deterministically.

    The survivor is the row with the smallest (or, with ``newest``, the
    largest) value of ``prefer`` followed by all remaining columns, which is a
    total order: the result does not depend on partitioning or file order.
    NULL key values form their own group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    tie = _orderable(df, rest)
    pref = list(prefer or [])
    fields = [p.alias(f"__p{i}") for i, p in enumerate(pref)] + [F.col(c) for c in tie]
    payload = F.struct(*fields)
    agg = F.max(payload) if newest else F.min(payload)
    picked = df.groupBy(*keys).agg(agg.alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in rest if c in tie]).select(*df.columns)


def stack_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str], name_col: str = "column_name",
                  value_col: str = "value", cast: str | None = "string") -> DataFrame:
    """Long form: one row per input row and listed column, ``(ids..., name, value)``."""
    vals = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias("n"), v.alias("v")) for c, v in zip(columns, vals)])
    return df.select(*ids, F.explode(pairs).alias("__kv")).select(
        *ids, F.col("__kv.n").alias(name_col), F.col("__kv.v").alias(value_col))


def unique_column_names(names: Sequence[str], clean: Callable[[str], str] = str) -> list[str]:
    """Cleaned names; those that are then equal but for letter case get a short digest of their exact text appended."""
    import hashlib
    from collections import Counter

    cleaned = [clean(n) for n in names]
    lower = Counter(n.lower() for n in cleaned)
    return [f"{c}__{hashlib.md5(n.encode('utf-8')).hexdigest()[:8]}" if lower[c.lower()] > 1 else c for n, c in zip(names, cleaned)]


def pivot_wide(long: DataFrame, keys: Sequence[str], name_col: str, value_col: str,
               fill: int | float | None = None, clean: Callable[[str], str] = str) -> DataFrame:
    """Widens a long (keys, name, value) table with one pivot.

    The long table is stored first, so the list of pivot values and the pivot itself read
    it instead of recomputing it.  It is then dealt out by key, so the wide rows are built
    in one place each and never shuffled, in partitions whose wide rows fit a task's memory.
    The distinct names are passed to the
    pivot explicitly, which allows any number of them, and the output columns are renamed positionally, so names
    that differ only in case, or are equal once ``clean`` has made them column names, stay distinct.
    """
    stored = store_rows(long, "pivot")
    names = sorted(r[0] for r in stored.select(name_col).distinct().collect())
    groups = stored.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    tasks = max(stored.sparkSession.sparkContext.defaultParallelism, groups * len(names) // WIDE_CELLS_PER_TASK + 1)
    wide = stored.repartition(tasks, *keys).groupBy(*keys).pivot(name_col, names).agg(F.first(value_col))
    wide = wide.toDF(*keys, *unique_column_names(names, clean))
    # na.fill builds the thousands of coalesce expressions inside the JVM in one call.
    return wide if fill is None else wide.na.fill(fill)


def rank_recency(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``rank_newest`` and ``rank_oldest``: row numbers per key, newest first and oldest first.

    ``order`` must make rows unique within a key (for example the enquiry day
    and the request id), so the two numberings are exact reverses.  When only
    the newest row is needed, ``one_row_per_key(..., newest=True)`` avoids the
    window sort.
    """
    newest = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    oldest = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("rank_newest", F.row_number().over(newest).cast("bigint"))
            .withColumn("rank_oldest", F.row_number().over(oldest).cast("bigint")))
