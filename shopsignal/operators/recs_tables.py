"""Queries over stored recommendation tables: candidates, hybrid lists, neighbours.

These back the recommendation pages of a dashboard. A page that shows one
user or one product is expressed here as a grouped operator over all of them;
the single view is then a filter on the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import round_half_even, strip
from shopsignal.functions.grouping import top_k_per_group
from shopsignal.operators.cleaning import first_descriptions

SCORE_COLUMNS = ("cf_score", "cb_score", "popularity_score", "hybrid_score")


def label_candidates(cf: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per CF (user, product): the largest prediction and the first description.

    The description is the product's first clean-catalog row, so a product
    listed with two descriptions never multiplies rows.
    """
    pairs = cf.groupBy("user_id", "product_id").agg(
        F.max("predicted_rating").alias("predicted_rating"))
    desc = first_descriptions(catalog).select("product_id", "description")
    return pairs.join(desc, "product_id", "left").select(
        "user_id", "product_id", "predicted_rating", "description")


def requesting_users(requests: DataFrame) -> DataFrame:
    """Distinct non-null, non-empty user ids of a request table."""
    return (requests.select("user_id")
            .where(F.col("user_id").isNotNull() & (F.col("user_id") != "")).distinct())


def top_for_users(labeled: DataFrame, users: DataFrame, n: int = 10,
                  min_score: float | None = 3.0, order_by: str = "score") -> DataFrame:
    """Ranked top-n stored CF rows of the given users, at or above a score floor.

    ``order_by='score'`` sorts by predicted rating (then product id), both
    descending; ``order_by='product'`` sorts by product id descending.
    """
    rows = labeled.join(users.select("user_id"), "user_id", "left_semi")
    if min_score is not None:
        rows = rows.where(F.col("predicted_rating") >= F.lit(min_score))
    order = ([F.col("predicted_rating").desc(), F.col("product_id").desc()]
             if order_by == "score" else [F.col("product_id").desc()])
    return top_k_per_group(rows, ["user_id"], order, n).select(
        "user_id", "rank", "product_id", "predicted_rating", "description")


def product_lookup(listings: DataFrame, product_ids: DataFrame) -> DataFrame:
    """Every raw metadata row of the given products (id compared after stripping)."""
    ids = product_ids.select(F.col("product_id").alias("_pid")).distinct()
    return (listings.join(ids, strip("product_id") == F.col("_pid"), "left_semi"))


def candidate_products(requests: DataFrame) -> DataFrame:
    """Distinct products named in the candidate lists of requests."""
    return (requests.select(F.explode("candidates").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def trending(labeled: DataFrame, n: int = 20, min_count: int = 10) -> DataFrame:
    """Products recommended at least ``min_count`` times, best mean prediction first."""
    per = (labeled.groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("times"),
                F.avg("predicted_rating").alias("mean_predicted"),
                F.first("description", ignorenulls=True).alias("description"))
           .where(F.col("times") >= F.lit(min_count)))
    order = [F.col("mean_predicted").desc_nulls_last(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(n)
    # ``top`` holds at most n rows, so numbering them in one window is bounded.
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("rank", "product_id", "times", "mean_predicted", "description"))


def clean_recs(recs: DataFrame, order: Sequence[str]) -> DataFrame:
    """Drop rows without a score or product and keep the first row per (user, product)."""
    kept = recs.where(F.col("score").isNotNull() & F.col("product_id").isNotNull())
    row = F.struct(*[F.col(c) for c in kept.columns])
    return (kept.groupBy("user_id", "product_id")
            .agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_r"))
            .select("_r.*"))


def similar_to(edges: DataFrame, catalog: DataFrame, n: int = 10,
               min_similarity: float = 0.1) -> DataFrame:
    """Stored neighbours at or above a floor, re-ranked per source, with description."""
    kept = edges.where(F.col("similarity_score") >= F.lit(min_similarity))
    ranked = top_k_per_group(kept, ["source_product_id"],
                             [F.col("similarity_score").desc(),
                              F.col("recommended_product_id").asc()], n)
    desc = first_descriptions(catalog).select(F.col("product_id").alias("recommended_product_id"),
                                              "description")
    return (ranked.join(desc, "recommended_product_id", "left")
            .select("source_product_id", "rank", "recommended_product_id", "similarity_score",
                    (F.lit(100.0) * F.col("similarity_score")).alias("percentage"),
                    "description"))


def recs_overview(recs: DataFrame) -> DataFrame:
    return recs.agg(F.count_distinct("user_id").alias("users"),
                    F.count_distinct("product_id").alias("items"),
                    F.count(F.lit(1)).alias("rows"),
                    F.avg("hybrid_score").alias("mean_score"))


def top_items(recs: DataFrame, n: int = 20) -> DataFrame:
    """Products with the best mean hybrid score, with component means (3 places)."""
    per = recs.groupBy("product_id").agg(
        F.avg("cf_score").alias("mean_cf"), F.avg("cb_score").alias("mean_cb"),
        F.avg("popularity_score").alias("mean_popularity"),
        F.avg("hybrid_score").alias("_mh"), F.count(F.lit(1)).alias("times"))
    order = [F.col("_mh").desc(), F.col("product_id").asc()]
    top = per.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
            .select("rank", "product_id",
                    *[round_half_even(c, 3).alias(c) for c in ("mean_cf", "mean_cb",
                                                               "mean_popularity")],
                    round_half_even("_mh", 3).alias("mean_hybrid"), "times"))


def score_components(recs: DataFrame, keys: Sequence[str] = ("user_id", "rank", "product_id"),
                     columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Long form of every ``*_score`` column with title-cased component names."""
    long = recs.unpivot(list(keys), list(columns), "component", "value")
    return long.withColumn("component", F.initcap(F.regexp_replace("component", "_", " ")))


def pairwise_correlation(df: DataFrame, columns: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of columns over rows where both are non-null.

    Built from sample covariance and deviations in one aggregate, so a
    constant column gives null instead of a division error.
    """
    aggs, cells = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            name = f"_r{i}_{j}"
            aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                     F.stddev_samp(xa) * F.stddev_samp(xb)).alias(name))
            cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                                  F.when(F.col(name).isNull() | F.isnan(F.col(name)), None)
                                  .otherwise(F.col(name)).alias("r")))
    return df.agg(*aggs).select(F.inline(F.array(*cells)))
