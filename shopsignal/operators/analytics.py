"""Rating, product and purchase analytics behind a dashboard.

Each figure a dashboard page shows is a DataFrame here. Global statistics are
one-row aggregates; per-user and per-product figures are grouped aggregates;
order-dependent figures (positions, trailing means) use distributed ordinals
so that no single user, product or the whole table lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import round_half_even, utc_time
from shopsignal.functions.grouping import attach, keep_first, quantiles, top_k_per_group, with_ordinal


def _utc_date(time_col: str = "time"):
    return F.to_date(utc_time(time_col))


def purchase_overview(purchases: DataFrame) -> DataFrame:
    """Rows, days spanned, amount total and mean, distinct buyers and products."""
    d = _utc_date()
    return purchases.agg(
        F.count(F.lit(1)).alias("rows"),
        F.datediff(F.max(d), F.min(d)).cast("int").alias("days_spanned"),
        F.sum("amount").alias("total_amount"), F.avg("amount").alias("mean_amount"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("product_id").alias("distinct_products"))


def period_label(date_col, period: str):
    """Label of a date's period: the date, the week's closing Sunday or the month's last day."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    if period == "day":
        return d
    if period == "week":
        return F.next_day(F.date_sub(d, 1), "Sun")
    if period == "month":
        return F.last_day(d)
    raise ValueError(f"unknown period {period!r}")


def volume_series(df: DataFrame, period: str = "week", time_col: str = "time") -> DataFrame:
    """Rows per period from the first to the last non-empty period, empty periods as 0.

    The calendar has one row per period of the span, so it is bounded by the
    time span, not by the data.
    """
    dated = df.where(F.col(time_col).isNotNull()).select(
        period_label(_utc_date(time_col), period).alias("period"))
    counts = dated.groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
    span = counts.agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    if period == "month":
        steps = F.transform(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"),
                                       F.expr("INTERVAL 1 MONTH")), lambda x: F.last_day(x))
    else:
        step = F.expr("INTERVAL 7 DAYS") if period == "week" else F.expr("INTERVAL 1 DAY")
        steps = F.sequence("_lo", "_hi", step)
    calendar = span.select(F.explode(steps).alias("period"))
    return (calendar.join(counts, "period", "left")
            .select("period", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def volume_summary(series: DataFrame, busiest: int = 5) -> DataFrame:
    """Earliest peak period, peak and mean volume (zeros included), period count, busiest periods."""
    agg = series.agg(F.min_by("period", F.struct(-F.col("rows"), F.col("period"))).alias("peak_period"),
                     F.max("rows").alias("peak_rows"), F.avg("rows").alias("mean_rows"),
                     F.count(F.lit(1)).alias("periods"))
    top = (series.orderBy(F.col("rows").desc(), F.col("period").asc()).limit(busiest)
           .agg(F.array_sort(F.collect_list(F.struct(-F.col("rows"), F.col("period")))).alias("_b")))
    return agg.crossJoin(top).select("peak_period", "peak_rows", "mean_rows", "periods",
                                     F.transform("_b", lambda x: x["period"]).alias("busiest"))


def describe(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles, max and range per measure.

    ``measures`` maps an output name to a column; nulls are ignored.
    """
    parts = []
    for name, c in measures.items():
        x = F.col(c)
        vals = df.where(x.isNotNull())
        q = quantiles(vals, c, [0.25, 0.5, 0.75], ["q1", "median", "q3"], exact="select")
        parts.append(vals.agg(
            F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"),
            F.min(x).alias("min"), F.max(x).alias("max")).crossJoin(q)
            .select(F.lit(name).alias("measure"), "count", "mean", "sd", "min", "q1", "median", "q3",
                    "max"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("value_range", F.col("max") - F.col("min"))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width counts, left-closed bins, the last also holding the maximum; empty bins kept.

    When every value is equal there is one bin holding all rows.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"))
    b = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    nb = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(F.lit(bins))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = attach(vals, b).select(
        F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("_x") - F.col("_lo")) / w), F.lit(bins - 1))).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = b.select("*", F.explode(F.sequence(F.lit(0), nb - 1)).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin",
                    F.when(F.col("_hi") == F.col("_lo"), F.col("_lo"))
                    .otherwise(F.col("_lo") + F.col("bin") * w).alias("lower"),
                    F.when(F.col("_hi") == F.col("_lo"), F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def histogram_by_entity(ratings: DataFrame, bins: int = 10) -> DataFrame:
    """A histogram of the ratings of every user and of every product, each between its own extremes.

    Bins are left-closed with exact decimal edges, the last also holds the maximum, and empty
    ones are kept. Equal ratings make one bin. Ratings are counted by value first, so a
    product with very many of them is a few rows. Ratings keep ten decimal places.
    """
    entity = F.explode(F.array(F.struct(F.lit("user").alias("entity"), F.col("user_id").alias("id")),
                               F.struct(F.lit("product").alias("entity"), F.col("product_id").alias("id"))))
    counts = (ratings.select(entity.alias("_e"), F.col("rating").cast("decimal(20, 10)").alias("_x"))
              .groupBy("_e.entity", "_e.id", "_x").agg(F.count(F.lit(1)).alias("_n")))
    own = Window.partitionBy("entity", "id")
    ranged = counts.withColumns({"_lo": F.min("_x").over(own), "_hi": F.max("_x").over(own)})
    place = F.when(F.col("_lo") == F.col("_hi"), 0).otherwise(
        F.least(F.expr(f"(_x - _lo) * {bins} div (_hi - _lo)"), F.lit(bins - 1))).cast("int")
    filled = ranged.groupBy("entity", "id", "_lo", "_hi", place.alias("_bin")).agg(F.sum("_n").alias("_n"))
    whole = filled.groupBy("entity", "id", "_lo", "_hi").agg(
        F.map_from_entries(F.collect_list(F.struct("_bin", "_n"))).alias("_rows"))
    last = F.when(F.col("_lo") == F.col("_hi"), 0).otherwise(bins - 1)

    def edge(step: int):
        return F.expr(f"cast((_lo * {bins} + (bin + {step}) * (_hi - _lo)) / {bins} as double)")

    return (whole.withColumn("bin", F.explode(F.sequence(F.lit(0), last)))
            .select("entity", "id", "bin", edge(0).alias("lower"), edge(1).alias("upper"),
                    F.coalesce(F.col("_rows")[F.col("bin")], F.lit(0)).cast("long").alias("rows")))


def trim_upper(df: DataFrame, col: str, q: float = 0.95, keep: Sequence[str] = ("seq",)) -> DataFrame:
    """Rows whose value is at or below the q-quantile; nulls dropped."""
    vals = df.where(F.col(col).isNotNull())
    t = quantiles(vals, col, [q], ["_t"], exact="select")
    return attach(vals, t).where(F.col(col) <= F.col("_t")).select(*keep, col)


def box_stats(df: DataFrame, col: str) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside 1.5 IQR, outlier count."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).alias("_x"))
    q = quantiles(vals, "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], exact="select") \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    w = attach(vals, q).agg(
        F.min(F.when(F.col("_x") >= lo, F.col("_x"))).alias("lower_whisker"),
        F.max(F.when(F.col("_x") <= hi, F.col("_x"))).alias("upper_whisker"),
        F.count_if((F.col("_x") < lo) | (F.col("_x") > hi)).alias("outliers"))
    return q.crossJoin(w).select("q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker",
                                 "outliers")


def density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max (bandwidth sd * n^(-1/5)).

    Values are counted first, so the grid join works on distinct values only.
    No rows when the bandwidth is 0.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("_x"))
    st = vals.agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                  F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), -0.2)).where(
        F.col("_h") > 0)
    grid = st.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")).withColumn(
        "x", F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1)))
    counts = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    # The grid has exactly ``points`` rows.
    j = counts.crossJoin(F.broadcast(grid))
    k = F.col("_c") * F.exp(-((F.col("x") - F.col("_x")) ** 2) / (2 * F.col("_h") ** 2))
    return (j.groupBy("point", "x", "_n", "_h").agg(F.sum(k).alias("_k"))
            .select(F.col("point").cast("int"), "x",
                    (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))))
                    .alias("density")))


def rating_by_price(rows: DataFrame, bins: int = 10) -> DataFrame:
    """Mean rating and count in equal-width right-closed price bins; min in the first; empties kept."""
    v = rows.where(F.col("price").isNotNull() & F.col("rating").isNotNull())
    b = v.agg(F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    idx = F.when(F.col("_hi") == F.col("_lo"), F.lit(0)).otherwise(
        F.least(F.greatest(F.ceil((F.col("price") - F.col("_lo")) / w) - 1, F.lit(0)), F.lit(bins - 1)))
    per = (attach(v, b).withColumn("bin", idx.cast("int")).groupBy("bin")
           .agg(F.count(F.lit(1)).alias("products"), F.avg("rating").alias("mean_rating")))
    grid = b.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(per, "bin", "left")
            .select("bin", (F.col("_lo") + F.col("bin") * w).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce("products", F.lit(0)).cast("long").alias("products"), "mean_rating"))


def correlation(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson r over complete pairs with a strength label; null when undefined."""
    both = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    r = both.agg(F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("_r"),
                 F.count(F.lit(1)).alias("pairs"))
    rr = F.when(F.isnan("_r"), None).otherwise(F.col("_r"))
    return r.select(rr.alias("r"),
                    F.when(rr.isNull(), None).when(F.abs(rr) > 0.3, "strong")
                    .when(F.abs(rr) > 0.1, "moderate").otherwise("weak").alias("strength"),
                    "pairs")


def matrix_stats(entries: DataFrame) -> DataFrame:
    """Shape, stored cells and sparsity (percent) of a coded sparse matrix."""
    a = entries.agg((F.max("user_idx") + 1).alias("n_rows"), (F.max("product_idx") + 1).alias("n_cols"),
                    F.count(F.lit(1)).alias("cells"))
    return a.select("n_rows", "n_cols", "cells",
                    (100.0 * (1 - F.col("cells").cast("double")
                              / (F.col("n_rows").cast("double") * F.col("n_cols")))).alias("sparsity"))


def interaction_pivot(entries: DataFrame, users: int = 10, products: int = 10,
                      seed: int = 42) -> DataFrame:
    """Ratings of sampled users x sampled products; absent cells null.

    Users and products are drawn through their cells (smallest seeded cell
    hash), so active ones are likelier; the draw does not depend on
    partitioning. The grid is at most users x products rows.
    """
    h = entries.withColumn("_h", F.xxhash64(F.lit(seed), "user_id", "product_id"))
    pick_u = (h.groupBy("user_id").agg(F.min("_h").alias("_m"))
              .orderBy("_m", "user_id").limit(users).select("user_id"))
    pick_p = (h.groupBy("product_id").agg(F.min("_h").alias("_m"))
              .orderBy("_m", "product_id").limit(products).select("product_id"))
    grid = pick_u.crossJoin(F.broadcast(pick_p))
    cells = entries.select("user_id", "product_id", "rating")
    return grid.join(cells, ["user_id", "product_id"], "left")


def moving_average(df: DataFrame, value: str = "rating", order: str = "seq", window: int = 500,
                   block_rows: int = 1 << 20) -> DataFrame:
    """Trailing mean over ``window`` rows in ``order``; null until the window is full.

    Rows get a distributed ordinal and fall into blocks of ``block_rows``;
    each block also receives the ``window - 1`` rows before it, so every
    trailing frame lies inside one bounded block. Trailing sums are running
    sums minus the running sum ``window`` rows back, so each block is one
    pass however wide the window.
    """
    numbered = with_ordinal(df.select(order, value), [order], "_ord")
    blk = F.floor(F.col("_ord") / block_rows)
    own = numbered.withColumn("_blk", blk).withColumn("_own", F.lit(True))
    # A row is context for the following blocks whose frames reach back to it.
    last = F.floor((F.col("_ord") + (window - 1)) / block_rows)
    carry = (numbered.where(last > blk)
             .select(order, value, "_ord", F.explode(F.sequence(blk + 1, last)).alias("_blk"))
             .withColumn("_own", F.lit(False)))
    both = own.unionByName(carry)
    # Running sums are incremental (one pass per block); the trailing sum is the
    # difference with the running sum ``window`` rows earlier.
    w = Window.partitionBy("_blk").orderBy("_ord")
    run = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
    out = (both.withColumn("_run", run)
           .withColumn("_sum", F.col("_run") - F.coalesce(F.lag("_run", window).over(w), F.lit(0.0)))
           .where("_own"))
    return out.select(order, value, F.when(F.col("_ord") >= window - 1, F.col("_sum") / window)
                      .alias("moving_avg"))


def kpis(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Users, catalog products, ratings, mean rating and mean price (every priced row counts)."""
    r = ratings.agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("ratings"),
                    F.avg("rating").alias("mean_rating"))
    c = catalog.agg(F.count_distinct(F.when(F.col("product_id") != "", F.col("product_id")))
                    .alias("products"), F.avg("price").alias("mean_price"))
    return r.crossJoin(c).select("users", "products", "ratings", "mean_rating", "mean_price")


def rating_distribution(ratings: DataFrame, by: str | None = None) -> DataFrame:
    """Count and percentage of each rating value, overall or within each ``by`` group."""
    keys = [by] if by else []
    per = ratings.groupBy(*keys, "rating").agg(F.count(F.lit(1)).alias("rows"))
    tot = ratings.groupBy(*keys).agg(F.count(F.lit(1)).alias("_t"))
    j = per.join(tot, keys) if keys else attach(per, tot)
    return j.select(*keys, "rating", "rows", (100.0 * F.col("rows") / F.col("_t")).alias("pct"))


def most_rated(ratings: DataFrame, n: int = 10) -> DataFrame:
    per = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"))
    order = [F.col("ratings").desc(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(n)
    # At most n rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "product_id", "ratings")


def browse_ratings(ratings: DataFrame, min_rating: float = 1.0, limit: int = 1000) -> DataFrame:
    """The first ``limit`` ratings by seq at or above a floor, then shown best first."""
    sl = ratings.where(F.col("rating") >= F.lit(min_rating)).orderBy("seq").limit(limit)
    order = [F.col("rating").desc(), F.col("seq").asc()]
    # The slice holds at most ``limit`` rows.
    stats = sl.agg(F.count(F.lit(1)).alias("slice_rows"), F.avg("rating").alias("slice_mean"),
                   F.count_distinct("user_id").alias("slice_users"))
    return (attach(sl, stats)
            .select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                    "seq", "user_id", "product_id", "rating", "slice_rows", "slice_mean", "slice_users"))


def search_products(catalog: DataFrame, pattern: str, limit: int = 1000) -> DataFrame:
    """First catalog row per product matching a case-insensitive Unicode regex in any text column."""
    first = keep_first(catalog.where(F.col("product_id").isNotNull()).select(
        "seq", "product_id", "description", "price", "category"), ["product_id"])
    rx = "(?iu)" + pattern
    hit = F.exists(F.array("product_id", "description", "category"),
                   lambda x: F.coalesce(x.rlike(rx), F.lit(False)))
    matches = first.where(hit)
    total = matches.agg(F.count(F.lit(1)).alias("total_matches"))
    return attach(matches.orderBy("seq").limit(limit), total)


def browse_purchases(purchases: DataFrame, start: str, end: str, limit: int = 1000) -> DataFrame:
    """Purchases dated in [start, end] (UTC), newest first, with the total match count."""
    m = purchases.where(_utc_date().between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    order = [F.col("time").desc(), F.col("seq").asc()]
    total = m.agg(F.count(F.lit(1)).alias("total_matches"))
    top = m.orderBy(*order).limit(limit)
    # At most ``limit`` rows.
    return (attach(top, total)
            .select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"),
                    "seq", "user_id", "product_id", "amount", "time", "total_matches"))


def filter_ratings(ratings: DataFrame, catalog: DataFrame, rating_range=(2.0, 5.0),
                   rating_values=(3.0, 4.0, 5.0), min_user_ratings: int = 3,
                   price_range=(10.0, 100.0)) -> DataFrame:
    """Ratings passing a rating range, allowed values, user activity and price, all inclusive.

    User counts come from the unfiltered input; a product's price is that of
    its first catalog row.
    """
    active = (ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") >= min_user_ratings).select("user_id"))
    prices = (keep_first(catalog.where(F.col("product_id").isNotNull()).select("seq", "product_id", "price"),
                         ["product_id"])
              .where(F.col("price").between(*price_range)).select("product_id"))
    return (ratings.where(F.col("rating").between(*rating_range)
                          & F.col("rating").isin(list(rating_values)))
            .join(active, "user_id", "left_semi").join(prices, "product_id", "left_semi")
            .select("seq", "user_id", "product_id", "rating"))


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, and mean / sd (0 for one) / min / max rounded to 2 places; range."""
    a = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("_m"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("_s"), F.min("rating").alias("_lo"),
        F.max("rating").alias("_hi"))
    return a.select("user_id", "rating_count", round_half_even("_m", 2).alias("mean"),
                    round_half_even("_s", 2).alias("sd"), round_half_even("_lo", 2).alias("min"),
                    round_half_even("_hi", 2).alias("max"),
                    (round_half_even("_hi", 2) - round_half_even("_lo", 2)).alias("rating_range"))


def user_insights(ratings: DataFrame) -> DataFrame:
    """Bias, variance, most and least given rating, style and consistency labels per user."""
    vc = ratings.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("_c"))
    modes = vc.groupBy("user_id").agg(
        F.min_by("rating", F.struct(-F.col("_c"), F.col("rating"))).alias("most_given"),
        F.min_by("rating", F.struct(F.col("_c"), F.col("rating"))).alias("least_given"))
    st = ratings.groupBy("user_id").agg(F.avg("rating").alias("_m"), F.var_samp("rating").alias("variance"),
                                        F.stddev_samp("rating").alias("_sd"))
    return st.join(modes, "user_id").select(
        "user_id", (F.col("_m") - 3).alias("bias"), "variance", "most_given", "least_given",
        F.when(F.col("_m") >= 4, "positive").when(F.col("_m") <= 2.5, "critical").otherwise("balanced")
        .alias("style"),
        F.when(F.col("_sd") <= 0.5, "very consistent").when(F.col("_sd") <= 1, "somewhat consistent")
        .otherwise("highly variable").alias("consistency"))


def user_history(ratings: DataFrame, order: str = "rating_desc") -> DataFrame:
    """Every rating with a five-step band and its position within the user's history.

    Positions come from a distributed ordinal over (user, order, seq), so a
    user with a third of all rows is numbered across many tasks.
    """
    band = (F.when(F.col("rating") >= 4.5, 5).when(F.col("rating") >= 4, 4).when(F.col("rating") >= 3, 3)
            .when(F.col("rating") >= 2, 2).otherwise(1))
    keyed = ratings.select("seq", "user_id", "product_id", "rating", "time")
    keys = {"rating_desc": [(-F.col("rating")).alias("_k")], "rating_asc": [F.col("rating").alias("_k")],
            "product": [F.col("product_id").alias("_k")], "date": [F.col("time").alias("_k")]}[order]
    keyed = keyed.select("*", *keys)
    numbered = with_ordinal(keyed, ["user_id", "_k", "seq"], "_ord")
    starts = numbered.groupBy("user_id").agg(F.min("_ord").alias("_start"))
    return (numbered.join(starts, "user_id")
            .select("seq", "user_id", "product_id", "rating", band.cast("int").alias("band"),
                    (F.col("_ord") - F.col("_start") + 1).cast("long").alias("position")))


def product_stats(ratings: DataFrame, catalog: DataFrame, top: int = 20) -> DataFrame:
    """Most rated products with rating and price statistics (2 places, null as 0)."""
    r = ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("_rm"),
        F.stddev_samp("rating").alias("_rs"), F.count_distinct("user_id").alias("distinct_users"))
    p = (catalog.where(F.col("price").isNotNull()).groupBy("product_id")
         .agg(F.avg("price").alias("_pm"), F.stddev_samp("price").alias("_ps")))
    order = [F.col("rating_count").desc(), F.col("product_id").asc()]
    best = r.orderBy(*order).limit(top)
    j = best.join(p, "product_id", "left")

    def r2(c):
        return round_half_even(F.coalesce(F.col(c), F.lit(0.0)), 2)
    # At most ``top`` rows.
    return j.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                    "product_id", "rating_count", r2("_rm").alias("rating_mean"),
                    r2("_rs").alias("rating_sd"), "distinct_users", r2("_pm").alias("price_mean"),
                    r2("_ps").alias("price_sd"))


def product_detail(catalog: DataFrame, ratings: DataFrame, as_of: str,
                   recent_days: int = 30) -> DataFrame:
    """Per catalog product: price mean and sd, rating mean and count, raters, recent reviews.

    Ratings are summed up before they meet the catalog, since the best-known product can
    hold a tenth of them, which a join of single ratings would bring into one task.
    """
    cat = catalog.where(F.col("product_id").isNotNull())
    prices = cat.groupBy("product_id").agg(F.avg("price").alias("price_mean"),
                                           F.stddev_samp("price").alias("price_sd"))
    cutoff = F.unix_timestamp(F.to_timestamp(F.lit(as_of))) - recent_days * 86400
    r = ratings.groupBy("product_id").agg(
        F.avg("rating").alias("rating_mean"), F.count(F.lit(1)).alias("rating_count"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_if(F.col("time") > cutoff).alias("recent"))
    return (prices.join(r, "product_id", "left")
            .select("product_id", "price_mean", "price_sd", "rating_mean",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("rating_count", "distinct_users", "recent")]))


def product_engagement(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Each product's n highest ratings (by rating, then seq) and its count, mean and sd."""
    best = top_k_per_group(ratings, ["product_id"], [F.col("rating").desc(), F.col("seq").asc()], n)
    tops = (best.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "user_id", "rating"))).alias("_t"))
            .select("product_id", F.col("_t.user_id").alias("top_raters"),
                    F.col("_t.rating").alias("top_ratings")))
    st = ratings.groupBy("product_id").agg(F.count(F.lit(1)).alias("rating_count"),
                                           F.avg("rating").alias("rating_mean"),
                                           F.stddev_samp("rating").alias("rating_sd"))
    return tops.join(st, "product_id").select("product_id", "top_raters", "top_ratings",
                                              "rating_count", "rating_mean", "rating_sd")
