"""What became of recommendations: did the user rate the product soon afterwards?

Two streams meet here, the recommended items and the ratings. Their join keeps
both in the state store, so that either may come first. Matches and items go to
file tables; the reader takes the earliest match of each item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.streaming.jobs import run_to_files
from shopsignal.streaming.messages import decode_rating_events, recommended_products

WITHIN_HOURS = 720


def matched_ratings(items: DataFrame, ratings: DataFrame, within_hours: int = WITHIN_HOURS,
                    lateness: str | None = None) -> DataFrame:
    """Ratings of recommended products by the same user, after the recommendation and within the time allowed.

    Without ``lateness`` the state of a stream keeps everything and any order of arrival gives all matches. With it,
    such as ``60 days``, rows that come later than that may be missed and older state is dropped.
    """
    given = ratings.select(F.col("user_id").alias("_user"), F.col("product_id").alias("_product"),
                           F.col("event_ts").alias("rated_at"), "rating")
    if lateness:
        items, given = items.withWatermark("recommended_at", lateness), given.withWatermark("rated_at", lateness)
    limit = F.col("recommended_at") + F.expr(f"interval {within_hours} hours")
    on = ((F.col("user_id") == F.col("_user")) & (F.col("product_id") == F.col("_product"))
          & (F.col("rated_at") > F.col("recommended_at")) & (F.col("rated_at") <= limit))
    return items.join(given, on).select("partition", "offset", "position", "rated_at", "rating")


def follow_recommendations(recommendations: DataFrame, ratings: DataFrame, out: str,
                           within_hours: int = WITHIN_HOURS, lateness: str | None = None) -> None:
    """Bring the tables under ``out`` up to date with two message streams; a later call goes on where this one ended."""
    items = recommended_products(recommendations)
    run_to_files(items, f"{out}/items", f"{out}/_ckpt_items")
    matches = matched_ratings(items, decode_rating_events(ratings).where("accepted"), within_hours, lateness)
    run_to_files(matches, f"{out}/matches", f"{out}/_ckpt_matches")


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """One row per recommended item with its first rating; the highest one if several share the time."""
    items = spark.read.schema("partition int, offset long, position int, user_id string, product_id string, "
                              "type string, recommended_at timestamp").parquet(f"{out}/items")
    matches = spark.read.schema("partition int, offset long, position int, rated_at timestamp, rating double").parquet(
        f"{out}/matches")
    key = ["partition", "offset", "position"]
    first = (matches.groupBy(*key).agg(F.min(F.struct("rated_at", (-F.col("rating")).alias("least"))).alias("_first"))
             .select(*key, "_first.rated_at", (-F.col("_first.least")).alias("rating")))
    return items.dropDuplicates(key).join(first, key, "left")
