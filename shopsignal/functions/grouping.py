"""Distributed building blocks: keep-first, top-k per group, ordinals, statistics.

They are written so that a key holding a third of all rows never lands whole
in one task: keep-first is an aggregate with map-side partial combine, top-k
uses a literal row-number bound (Spark plans a partial group limit before the
shuffle), and ordinals are computed per range bucket.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import col_
from shopsignal.session import checkpoint_dir


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str = "seq") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value.

    ``min_by`` over a struct of the whole row is an aggregate, so Spark
    combines partial results before the shuffle and a hot key costs one
    small buffer per task rather than one huge group.
    Null key values form a group of their own.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(F.min_by(row, col_(order)).alias("_first"))
              .select(*[F.col("_first")[c].alias(c) for c in cols]))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    max_k: int, k_col: Column | None = None,
                    rank_name: str = "rank") -> DataFrame:
    """Rank rows within each group and keep the first ``k`` of them.

    The literal ``max_k`` bound lets Spark insert a partial per-group limit
    before the shuffle; ``k_col`` may lower the bound row by row.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("long"))
    cond = F.col(rank_name) <= F.lit(max_k)
    if k_col is not None:
        cond = cond & (F.col(rank_name) <= k_col)
    return ranked.where(cond)


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row statistics table to every row.

    The right side is a global aggregate and so holds exactly one row;
    broadcasting it is bounded by construction.
    """
    return df.crossJoin(F.broadcast(one_row))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor never recomputes upstream work)
    and fixes nondeterministic values such as partition ids; unlike an RDD
    checkpoint it computes the data once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_ordinal(df: DataFrame, order: Sequence[str], name: str = "ordinal",
                 buckets: int | None = None) -> DataFrame:
    """Zero-based position of each row in ``order``, without a global window.

    Rows are range-partitioned on ``order`` and sorted inside each bucket;
    each row records its bucket and a position inside it, and the result is
    materialised so every later read sees the same buckets. Then each
    bucket's starting offset (one row per bucket) is broadcast. ``order``
    should be unique or nearly so, since equal keys share a bucket.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_bucket", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ordinal")
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mono").alias("_first"))
    # One row per bucket, so this ordered window is tiny.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(F.broadcast(offsets.select("_bucket", "_first", "_offset")), "_bucket")
                  .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first")).cast("long"))
                  .drop("_bucket", "_mono", "_first", "_offset"))


def code_ids(df: DataFrame, id_col: str, code_col: str) -> DataFrame:
    """Distinct ids with zero-based codes in ascending text order."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return with_ordinal(ids, [id_col], code_col)


def code_id_pairs(df: DataFrame, first: str, second: str) -> tuple[DataFrame, DataFrame]:
    """Codes of two id columns (e.g. users and products) from one ordinal pass.

    Both id sets are numbered together, keyed by their column, and each
    code is the ordinal minus the first ordinal of its column.
    """
    ids = (df.select(F.lit(0).alias("_kind"), F.col(first).alias("_id"))
           .union(df.select(F.lit(1).alias("_kind"), F.col(second).alias("_id")))
           .where(F.col("_id").isNotNull()).distinct())
    numbered = with_ordinal(ids, ["_kind", "_id"], "_ord")
    starts = numbered.groupBy("_kind").agg(F.min("_ord").alias("_start"))
    coded = numbered.join(F.broadcast(starts), "_kind").withColumn(
        "_code", F.col("_ord") - F.col("_start"))
    a = coded.where(F.col("_kind") == 0).select(F.col("_id").alias(first),
                                                F.col("_code").alias(first.replace("_id", "_idx")))
    b = coded.where(F.col("_kind") == 1).select(F.col("_id").alias(second),
                                                F.col("_code").alias(second.replace("_id", "_idx")))
    return a, b


def quantiles(df: DataFrame, c: str, probs: Sequence[float], names: Sequence[str],
              exact: bool | str = True, accuracy: int = 100000) -> DataFrame:
    """One-row table of quantiles with linear interpolation.

    ``exact=True`` uses ``percentile``, which buffers the distinct values of
    ``c``: fine for counts and ratings. ``exact="select"`` is exact too but
    bounded in memory for unbounded distinct doubles
    (:func:`selected_quantiles`); ``exact=False`` is approximate.
    """
    if exact == "select":
        return selected_quantiles(df, c, probs, names)
    if exact:
        aggs = [F.percentile(F.col(c), p).alias(n) for p, n in zip(probs, names)]
    else:
        aggs = [F.percentile_approx(F.col(c), p, accuracy).cast("double").alias(n)
                for p, n in zip(probs, names)]
    return df.agg(*aggs)


def selected_quantiles(df: DataFrame, c: str, probs: Sequence[float],
                       names: Sequence[str]) -> DataFrame:
    """Exact linear-interpolation quantiles for columns with unbounded distinct values.

    ``percentile`` keeps every distinct value in one final buffer. Here equal
    values are counted first, so that any number of ties is one row. The
    distinct values go to range buckets, and running counts over buckets and
    within them tell which values hold the wanted ranks. Only those reach the
    Spark driver.
    """
    spark = df.sparkSession
    counts = (df.select(F.col(c).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
              .groupBy("_x").agg(F.count(F.lit(1)).alias("_n")))
    counts = materialize(counts.repartitionByRange("_x").withColumn("_bucket", F.spark_partition_id()),
                         "value-counts")
    before, total = {}, 0
    for row in counts.groupBy("_bucket").agg(F.sum("_n").alias("n")).orderBy("_bucket").collect():
        before[row["_bucket"]] = total
        total += row["n"]
    schema = ", ".join(f"{name} double" for name in names)
    if not total:
        return spark.createDataFrame([(None,) * len(probs)], schema)
    places = [p * (total - 1) for p in probs]
    ranks = sorted({r for h in places for r in (math.floor(h), math.ceil(h))})
    offset = F.create_map(*[F.lit(v) for pair in before.items() for v in pair])[F.col("_bucket")]
    running = Window.partitionBy("_bucket").orderBy("_x")
    last = counts.withColumn("_to", offset + F.sum("_n").over(running))
    rank = F.explode(F.array(*[F.lit(r).cast("long") for r in ranks])).alias("rank")
    found = (last.where(F.exists(F.array(*[F.lit(r).cast("long") for r in ranks]),
                                 lambda r: (r < F.col("_to")) & (r >= F.col("_to") - F.col("_n"))))
             .select("_x", "_to", "_n", rank).where("rank < _to and rank >= _to - _n"))
    value = {row["rank"]: row["_x"] for row in found.collect()}
    results = [value[math.floor(h)] + (h - math.floor(h)) * (value[math.ceil(h)] - value[math.floor(h)])
               for h in places]
    return spark.createDataFrame([tuple(results)], schema)
