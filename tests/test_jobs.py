"""Jobs without a single fixed answer: checked by their properties on the sf0.001 tables."""

import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from shopsignal.operators import analytics, cleaning
from shopsignal.plans import batch_run, common
from shopsignal.plans import stream_jobs as sj


def test_interaction_pivot_is_seeded_and_partition_independent(spark, sf_small):
    entries, _, _ = cleaning.interaction_matrix(common.clean_ratings(spark, sf_small))
    a = analytics.interaction_pivot(entries).collect()
    b = analytics.interaction_pivot(entries.repartition(7)).collect()
    def key(r):
        return (r.user_id, r.product_id)
    assert sorted(a, key=key) == sorted(b, key=key)
    users = {r.user_id for r in a}
    products = {r.product_id for r in a}
    assert len(users) == 10 and len(products) == 10 and len(a) == 100
    cells = {(r.user_id, r.product_id): r.rating for r in entries.collect()}
    for r in a:
        assert r.rating == cells.get((r.user_id, r.product_id))


def test_als_candidates_shape(spark, sf_small):
    ratings = common.clean_ratings(spark, sf_small)
    out = batch_run.als_candidates_job(spark, sf_small)
    rows = out.collect()
    per = {}
    for r in rows:
        per.setdefault(r.user_id, []).append(r)
    n_products = ratings.select("product_id").distinct().count()
    assert set(per) == {r.user_id for r in ratings.select("user_id").distinct().collect()}
    for recs in per.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, min(20, n_products) + 1))
        preds = [r.predicted_rating for r in recs]
        assert preds == sorted(preds, reverse=True)
        assert all(p == p and abs(p) < float("inf") for p in preds)


def test_published_events_round_trip(spark, sf_small):
    out = tempfile.mkdtemp(prefix="events-", dir="/tmp")
    counts = sj.publish_rating_events(spark, sf_small, out).first()
    msgs = spark.read.json(out)
    assert msgs.count() == counts.sent
    raw = common.raw(spark, sf_small, "user_ratings").count()
    assert counts.sent + counts.rejected == raw
    payload = json.loads(msgs.first().value)
    assert set(payload) == {"userId", "productId", "rating", "normalized_rating", "timestamp"}


def test_recommendation_messages_parse(spark, sf_small):
    env = batch_run.recommendation_event_encode_job(spark, sf_small)
    first = env.first()
    payload = json.loads(first.value)
    assert payload["trigger"] == "new_rating" and payload["user_id"] == first.key
    assert payload["recommendations"] and all(i["confidence"] == "medium"
                                              for i in payload["recommendations"])


def test_apply_interactions_writes_log_and_levels(spark, sf_small):
    out = tempfile.mkdtemp(prefix="levels-", dir="/tmp")
    merged = sj.apply_interactions_job(spark, sf_small, out)
    stored = spark.read.parquet(f"{out}/activity")
    assert stored.count() == merged.count() == stored.select("user_id").distinct().count()
    log = spark.read.parquet(f"{out}/interaction_log")
    assert log.count() == stored.agg(F.sum("new_events")).first()[0]


def test_cf_normalize_approx_within_allowed_error(spark, sf_mid):
    from shopsignal.plans import recommend_jobs as rj
    exact = rj.cf_normalize_job(spark, sf_mid)
    approx = rj.cf_normalize_approx_job(spark, sf_mid)
    # Allowed: every exact row >= 0.16 kept, none < 0.14 kept, scores within 0.01.
    ex = exact.groupBy("user_id", "product_id", "predicted_rating").agg(
        F.count(F.lit(1)).alias("n"), F.max("cf_score").alias("e"))
    ap = approx.groupBy("user_id", "product_id", "predicted_rating").agg(
        F.count(F.lit(1)).alias("m"), F.max("cf_score").alias("a"))
    j = ex.join(ap, ["user_id", "product_id", "predicted_rating"], "full_outer")
    assert j.where((F.col("e") >= 0.16) & (F.col("m").isNull() | (F.col("m") != F.col("n")))).count() == 0
    assert j.where(F.col("a").isNotNull() & F.col("e").isNull()).where(F.col("a") < 0.14).count() == 0
    assert j.where(F.abs(F.col("a") - F.col("e")) > 0.01).count() == 0


def test_combine_features_blocks(spark):
    from shopsignal.operators import content
    # Made-up feature blocks for three products; p3 has no text vector.
    text = spark.createDataFrame([("p1", [3.0, 4.0]), ("p2", [0.0, 0.0])], "product_id string, vector array<double>")
    numeric = spark.createDataFrame([(p, 1.0, 0.0, 0.0, 0.0) for p in ("p1", "p2", "p3")],
                                    "product_id string, price_z double, score_z double, "
                                    "helpfulness_z double, log_count_z double")
    cats = spark.createDataFrame([("p1", "a", 0), ("p2", "b", 1), ("p3", "a", 0)],
                                 "product_id string, category_used string, slot int")
    got = {r.product_id: r.features for r in content.combine_features(text, numeric, cats).collect()}
    assert got["p1"] == pytest.approx([0.36, 0.48, 0.3, 0.0, 0.0, 0.0, 0.1, 0.0])
    assert got["p2"] == pytest.approx([0.0, 0.0, 0.3, 0.0, 0.0, 0.0, 0.0, 0.1])
    assert got["p3"] == pytest.approx([0.0, 0.0, 0.3, 0.0, 0.0, 0.0, 0.1, 0.0])


def test_long_vectors_take_time_by_their_length(spark):
    """The length of a vector is summed up once; once per number, this would take minutes."""
    from shopsignal.functions.columns import unit_length
    from shopsignal.operators import content
    numbers = F.transform(F.sequence(F.lit(1), F.lit(40_000)), lambda i: i.cast("double"))
    row = spark.range(1).repartition(1).select(numbers.alias("v"))
    began = time.time()
    unit, block = row.select(unit_length("v")[39_999], content._unit_block(F.col("v"), 0.5)[39_999]).first()
    assert time.time() - began < 30
    assert unit == pytest.approx(40_000 / sum(i * i for i in range(40_001)) ** 0.5) and block == pytest.approx(unit / 2)


def test_content_hybrid_lists_are_well_formed(spark, sf_small):
    recs = batch_run.content_hybrid_recommend_job(spark, sf_small)
    rows = recs.collect()
    per = {}
    for r in rows:
        per.setdefault(r.user_id, []).append(r)
    for lst in per.values():
        lst.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lst] == list(range(1, len(lst) + 1)) and len(lst) <= 14
        scores = [round(r.hybrid_score, 9) for r in lst]
        assert scores == sorted(scores, reverse=True)
        for r in lst:
            assert r.hybrid_score == pytest.approx(0.7 * r.cf_score + 0.2 * r.cb_score
                                                   + 0.1 * r.popularity_score)
