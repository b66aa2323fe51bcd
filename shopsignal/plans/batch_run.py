"""Whole batch jobs: collaborative candidates, the recommendation run and the model store.

These chain the operators end to end on a folder of raw tables: ALS
candidates from the clean rating history, content neighbours from the
review dump, hybrid lists, evaluation, a saved model that serving jobs load
back, and recommendation-event messages.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.config import ScoringConfig
from shopsignal.functions.best_matches import best_matches
from shopsignal.functions.grouping import code_id_pairs, code_ids, materialize
from shopsignal.operators import evaluation, model, scoring
from shopsignal.plans import common
from shopsignal.plans import content as content_jobs
from shopsignal.plans.recommend import ScoringTables, scoring_tables
from shopsignal.sources.tables import write_table
from shopsignal.streaming import jobs as stream_jobs
from shopsignal.streaming import messages as msg
from shopsignal.streaming.responder import answer_events, answer_tables


def als_candidates(ratings: DataFrame, n: int = 20, rank: int = 12, reg: float = 0.1,
                   iterations: int = 12, seed: int = 42) -> tuple[DataFrame, object]:
    """Top-n ALS predictions for every user of the rating history, and the fitted model.

    Ids are coded with distributed ordinals (ALS needs 32-bit integer ids, so at most 2^31 users or
    products); the output has the CF candidate layout plus a rank.
    """
    from pyspark.ml.recommendation import ALS

    ratings = materialize(ratings.select("user_id", "product_id", "rating"), "training-ratings")
    users, products = code_id_pairs(ratings, "user_id", "product_id")
    coded = (ratings.join(users, "user_id").join(products, "product_id")
             .select(F.col("user_idx").cast("int"), F.col("product_idx").cast("int"), "rating"))
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, seed=seed, userCol="user_idx",
              itemCol="product_idx", ratingCol="rating", coldStartStrategy="drop",
              nonnegative=False)
    fitted = als.fit(coded)
    factors = [df.select(F.col("id").cast("long").alias("name"), F.sequence(F.lit(0), F.lit(rank - 1)).alias("idx"),
                         F.col("features").alias("w")) for df in (fitted.userFactors, fitted.itemFactors)]
    found = best_matches(*factors, n, rank)
    out = (found.select(F.col("name").alias("user_idx"), "rank", F.col("match").alias("product_idx"),
                        F.col("score").alias("predicted_rating"))
           .join(users, "user_idx").join(products, "product_idx")
           .select("user_id", "rank", "product_id", "predicted_rating"))
    return out, (fitted, users, products)


def als_holdout_rmse(ratings: DataFrame, seed: int = 42, holdout: float = 0.1, **params) -> DataFrame:
    """RMSE of ALS and of the training mean on a seeded hash holdout of the history."""
    from pyspark.ml.recommendation import ALS

    # Both parts, their codes and the mean read the history again.
    ratings = materialize(ratings.select("seq", "user_id", "product_id", "rating"), "rating-history")
    h = F.pmod(F.xxhash64(F.lit(seed), "seq"), F.lit(1000)) < int(holdout * 1000)
    train, test = ratings.where(~h), ratings.where(h)
    users = code_ids(train, "user_id", "user_idx")
    products = code_ids(train, "product_id", "product_idx")

    def coded(df):
        return (df.join(users, "user_id").join(products, "product_id")
                .select(F.col("user_idx").cast("int"), F.col("product_idx").cast("int"), "rating"))
    als = ALS(userCol="user_idx", itemCol="product_idx", ratingCol="rating", coldStartStrategy="drop",
              seed=seed, **{"rank": 12, "regParam": 0.1, "maxIter": 12, **params})
    fitted = als.fit(coded(train))
    pred = fitted.transform(coded(test))
    mean = train.agg(F.avg("rating").alias("_m"))
    return pred.crossJoin(F.broadcast(mean)).agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("als_rmse"),
        F.sqrt(F.avg((F.col("_m") - F.col("rating")) ** 2)).alias("mean_rmse"),
        F.count(F.lit(1)).alias("pairs"))


def als_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-20 ALS candidates of every user of the clean rating history."""
    out, _ = als_candidates(common.clean_ratings(spark, data_dir))
    return out


def content_edges(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Neighbour edges from the review dump's TF-IDF vectors (exact top-n cosine).

    They are written once, since scaling them and every table scored with them reads them again.
    """
    return materialize(content_jobs.similar_items_job(spark, data_dir).where(F.col("rank") <= n), "neighbours")


def fit(spark: SparkSession, data_dir: str, cfg: ScoringConfig = ScoringConfig(),
        edges: DataFrame | None = None) -> tuple[ScoringTables, model.Model]:
    """Scoring tables and the model they make, from raw ratings, CF candidates and edges."""
    raw = common.raw(spark, data_dir, "user_ratings")
    if edges is None:
        edges = content_edges(spark, data_dir)
    t = scoring_tables(raw, common.cf_candidates(spark, data_dir), edges, cfg)
    m = model.Model(popularity=t.popularity, levels=t.levels, content=t.content,
                    cf=model.cf_score_matrix(t.cf_norm),
                    profiles=model.user_profiles(t.ratings, t.levels),
                    attributes=model.product_attributes(common.raw(spark, data_dir, "listings")),
                    seen=t.ratings.select("user_id", "product_id"), config=cfg,
                    trained_at=dt.datetime.now(dt.timezone.utc).isoformat())
    return t, m


def recommendation_batch_run(spark: SparkSession, data_dir: str, out_dir: str,
                             cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Clean, normalise, blend, rank, evaluate, save the model and write lists and a report.

    The shared inputs are persisted once; outputs replace any earlier run.
    Returns the one-row run report.
    """
    started = time.time()
    t, m = fit(spark, data_dir, cfg)
    for df in (t.ratings, t.cf_norm, t.cb_norm):
        df.persist()
    recs = t.recs.persist()
    write_table(recs, f"{out_dir}/recommendations")
    write_table(scoring.explain(recs, cfg), f"{out_dir}/explanations")
    acc = evaluation.accuracy_summary(recs, t.ratings)
    biz = evaluation.business_metrics(recs, common.clean_catalog(spark, data_dir), t.levels)
    model.save_model(m, f"{out_dir}/model")
    inputs = (t.ratings.agg(F.count(F.lit(1)).alias("ratings_rows"))
              .crossJoin(t.cf_norm.agg(F.count(F.lit(1)).alias("cf_rows_kept")))
              .crossJoin(t.cb_norm.agg(F.count(F.lit(1)).alias("cb_edges_kept")))
              .crossJoin(recs.agg(F.count(F.lit(1)).alias("output_rows"),
                                  F.count_distinct("user_id").alias("output_users"),
                                  F.count_distinct("product_id").alias("output_products"))))
    report = (acc.crossJoin(biz.drop("score_sd")).crossJoin(evaluation.quality_grade(acc, biz))
              .crossJoin(inputs)
              .withColumn("config", F.lit(cfg.to_json()))
              .withColumn("runtime_sec", F.lit(round(time.time() - started, 3))))
    report = report.persist()
    write_table(report.coalesce(1), f"{out_dir}/report", "json")
    return report


def content_hybrid_recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid lists whose content scores come from the review dump's own similar-items edges."""
    return scoring_tables(common.raw(spark, data_dir, "user_ratings"),
                          common.cf_candidates(spark, data_dir), content_edges(spark, data_dir)).recs


def als_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS against the training mean on a seeded 10% holdout of the clean history (RMSE)."""
    return als_holdout_rmse(common.clean_ratings(spark, data_dir))


def batch_run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row report of a whole batch run (accuracy, business figures, grade, counts)."""
    out = stream_jobs.scratch_table(spark, "batch_report")
    recommendation_batch_run(spark, data_dir, out)
    return spark.read.json(f"{out}/report")


def recommendation_batch_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch run into a fresh folder under the checkpoint folder; returns the lists."""
    out = stream_jobs.scratch_table(spark, "batch_run")
    recommendation_batch_run(spark, data_dir, out)
    return spark.read.parquet(f"{out}/recommendations")


def model_save_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted model, load it back and serve from it: loaded vs fresh list equality.

    One row per user with the number of list items, and whether the list from
    the loaded model equals the list of the freshly fitted one.
    """
    t, m = fit(spark, data_dir)
    path = stream_jobs.scratch_table(spark, "model")
    model.save_model(m, path)
    loaded = model.load_model(spark, path)

    def lists(mm: model.Model) -> DataFrame:
        cat = scoring.catalog_products(mm.popularity, mm.content, mm.cf)
        ranked = scoring.rank_catalog(cat, mm.popularity, mm.content, mm.config)
        recs = scoring.catalog_recommend(mm.seen, ranked, mm.levels, mm.config)
        return recs.groupBy("user_id").agg(
            F.array_sort(F.collect_list(F.struct("rank", "product_id"))).alias("items"))
    fresh = lists(m).withColumnRenamed("items", "fresh")
    again = lists(loaded).withColumnRenamed("items", "loaded")
    return (fresh.join(again, "user_id", "full_outer")
            .select("user_id", F.size(F.coalesce("loaded", "fresh")).alias("items"),
                    F.coalesce(F.col("fresh") == F.col("loaded"), F.lit(False)).alias("same")))


def recommendation_event_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the rating topic's accepted events and wrap each answer in the event envelope."""
    t, m = fit(spark, data_dir)
    cat = scoring.catalog_products(t.popularity, t.content, t.cf_norm)
    ranked = scoring.rank_catalog(cat, t.popularity, t.content, t.config)
    known, defaults = answer_tables(ranked, t.ratings, t.levels, t.popularity, t.config)
    raw = common.raw(spark, data_dir, "topic_messages").where(F.col("topic") == msg.RATINGS_TOPIC)
    answers = answer_events(msg.decode_rating_events(raw).where("accepted"), known, defaults)
    items = F.transform("items", lambda p: F.struct(
        p.alias("product_id"), F.col("type").alias("type"), F.lit("medium").alias("confidence")))
    env = msg.encode_recommendation_events(answers.select("user_id", items.alias("items"), "timestamp"),
                                           m.version, m.trained_at)
    return env.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))

