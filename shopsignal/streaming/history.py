"""A stored rating history that a stream of rating events keeps current.

The table holds one row per user and product in a fixed number of buckets by
user. A merge rewrites only the buckets that new events fall into, as a new
version; a small log names the current version of each bucket, and its one file
makes the merge visible at once. The newest rating wins by a total order, so a
merge that is repeated after a failure, events in another order and other batch
boundaries all lead to the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.functions.columns import is_finite, strip
from shopsignal.streaming.messages import decode_rating_events

BUCKETS = 64
HISTORY_COLUMNS = ["user_id", "product_id", "rating", "rated_at", "source"]
_ROWS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
    T.StructField("source", T.StringType())])


def newest(rows: DataFrame) -> DataFrame:
    """One row per (user_id, product_id) of history rows: the latest, a null time being the earliest.

    At equal times a stored rating beats an event, and of two events the higher rating counts.
    """
    order = F.struct("rated_at", F.col("source") == "history", "rating")
    best = F.max_by(F.struct("rating", "rated_at", "source"), order)
    return rows.groupBy("user_id", "product_id").agg(best.alias("_best")).select("user_id", "product_id", "_best.*")


def check_events(messages: DataFrame) -> DataFrame:
    """Decoded rating messages with stripped ids, and a ``reason`` where they can't enter the history.

    Reasons besides those of decoding: ``no_user``, ``unknown_user``, ``no_product`` and ``out_of_range``.
    """
    events = decode_rating_events(messages).withColumns({"user_id": strip("user_id"), "product_id": strip("product_id")})
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("user_id") == "", "no_user")
              .when(F.col("user_id") == "unknown", "unknown_user").when(F.col("product_id") == "", "no_product")
              .when(~(is_finite("rating") & F.col("rating").between(1, 5)), "out_of_range"))
    return events.withColumn("reason", reason).drop("accepted")


def _current(spark: SparkSession, path: str) -> dict[int, int]:
    """Current version of each bucket; at most one row per bucket comes to the Spark driver."""
    log = spark.read.schema("bucket int, version long").parquet(f"{path}/log")
    return {r["bucket"]: r["version"] for r in log.groupBy("bucket").agg(F.max("version").alias("version")).collect()}


def _read(spark: SparkSession, path: str, versions: dict[int, int]) -> DataFrame:
    folders = [f"{path}/data/version={v}/bucket={b}" for b, v in sorted(versions.items())]
    return spark.read.schema(_ROWS).parquet(*folders) if folders else spark.createDataFrame([], _ROWS)


def _write(rows: DataFrame, path: str, version: int, buckets: int) -> None:
    """Write the buckets of ``rows`` as ``version``; they count once the log names them."""
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    data = f"{path}/data/version={version}"
    (rows.select(*HISTORY_COLUMNS, bucket.alias("bucket")).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(data))
    written = spark.read.schema(T.StructType([*_ROWS, T.StructField("bucket", T.IntegerType())])).parquet(data)
    (written.select("bucket").distinct().select("bucket", F.lit(version).cast("long").alias("version"))
     .coalesce(1).write.mode("append").parquet(f"{path}/log"))


def create_history(ratings: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Start a history table in the new folder ``path`` from clean ratings (user_id, product_id, rating, time)."""
    rows = ratings.select("user_id", "product_id", "rating", F.timestamp_seconds("time").alias("rated_at"),
                          F.lit("history").alias("source"))
    spark = ratings.sparkSession
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{path}/layout")
    spark.createDataFrame([], "bucket int, version long").coalesce(1).write.parquet(f"{path}/log")
    _write(newest(rows), path, 0, buckets)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The current table: one row per user and product with rating, rated_at and source."""
    return _read(spark, path, _current(spark, path))


def merge_events(events: DataFrame, path: str) -> None:
    """Merge valid events (user_id, product_id, rating, event_ts) into the history at ``path``.

    Merging the same events again changes nothing. One merge may run at a time.
    """
    spark = events.sparkSession
    buckets = spark.read.parquet(f"{path}/layout").first()["buckets"]
    fresh = newest(events.select("user_id", "product_id", "rating", F.col("event_ts").alias("rated_at"),
                                 F.lit("event").alias("source")))
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int").alias("bucket")
    touched = {r["bucket"] for r in fresh.select(bucket).distinct().collect()}
    if not touched:
        return
    current = _current(spark, path)
    stored = _read(spark, path, {b: v for b, v in current.items() if b in touched})
    _write(newest(stored.unionByName(fresh)), path, max(current.values(), default=0) + 1, buckets)


def refresh_history(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Merge a stream of rating messages into the history at ``path`` until no input is left.

    Messages that can't enter it are kept with their reason in ``path``/rejected, one folder per
    micro-batch, which a retry overwrites. A stopped run goes on from ``checkpoint``.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where("reason is not null").write.mode("overwrite").parquet(f"{path}/rejected/batch_id={batch_id}")
            merge_events(batch.where("reason is null"), path)
        finally:
            batch.unpersist()

    (check_events(messages).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
