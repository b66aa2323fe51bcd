"""Jobs that write tables: a second run replaces the first, and what is returned is what was written."""

import pytest

from shopsignal.operators import scoring
from shopsignal.plans import analytics_jobs, cleaning_jobs


def test_dates_do_not_depend_on_the_session(spark, sf_small):
    jobs = [analytics_jobs.volume_series_job, analytics_jobs.product_detail_job, analytics_jobs.browse_purchases_job,
            lambda s, d: cleaning_jobs.event_time_columns_job(s, d).select("seq", "event_date", "formatted")]
    utc = [sorted(map(str, job(spark, sf_small).collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [sorted(map(str, job(spark, sf_small).collect())) for job in jobs] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_user_who_has_seen_most_of_the_catalog(spark):
    """A made-up catalog of 400 products, of which one user has seen the best 300 and another every third."""
    ranked = spark.range(1, 401).selectExpr("'low' as activity_level", "id as cat_rank", "concat('p', id) as product_id", "0.5 as score")
    seen = spark.range(1, 301).selectExpr("'a' as user_id", "concat('p', id) as product_id").union(
        spark.range(1, 401, 3).selectExpr("'b'", "concat('p', id)"))
    askers = spark.createDataFrame([("a", "low", 6), ("b", "low", 6)], "user_id string, activity_level string, list_len int")
    rows = scoring.catalog_lists(askers, ranked, seen).collect()
    lists = {u: [r["product_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["user_id"] == u] for u in "ab"}
    assert lists == {"a": [f"p{i}" for i in range(301, 307)], "b": ["p2", "p3", "p5", "p6", "p8", "p9"]}


def test_requests_of_one_user_share_the_longest_list(spark):
    """Made-up requests: one user asks three times, once in a repeated row; another is not known."""
    ranked = spark.range(1, 41).selectExpr("explode(array('low', 'medium')) as activity_level", "id as cat_rank",
                                           "concat('p', id) as product_id", "0.5 as score")
    rows = [(1, "a", 3), (2, "a", 5), (2, "a", 5), (3, "b", 2), (4, "", 2), (None, "a", 1)]
    requests = spark.createDataFrame([(*row, None) for row in rows],
                                     "request_id long, user_id string, n int, candidates array<string>")
    seen = spark.createDataFrame([("a", "p1"), ("a", "p3"), ("a", "p3")], "user_id string, product_id string")
    levels = spark.createDataFrame([("a", "low")], "user_id string, activity_level string")
    answers = scoring.serve_requests(requests, ranked, seen, levels).collect()
    unseen = ["p2", "p4", "p5", "p6", "p7"]
    assert sorted((str(r.request_id), r["items"], r.status) for r in answers) == sorted([
        ("1", unseen[:3], "ok"), ("2", unseen, "ok"), ("2", unseen, "ok"), ("3", ["p1", "p2"], "ok"),
        ("4", [], "error"), ("None", unseen[:1], "ok")])
