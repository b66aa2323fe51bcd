"""Worked examples and edge cases on small tables built by the tests.

The ids, ratings and texts below are made up for the tests.
"""

import math

import numpy as np

import pytest
from pyspark.sql import functions as F

from shopsignal.config import ScoringConfig
from shopsignal.operators import analytics, cleaning, scoring

RATINGS = [("A", 5.0, "u1"), ("A", 5.0, "u2"), ("A", 5.0, "u3"), ("A", 5.0, "u4"),
           ("B", 1.0, "u1"), ("B", 3.0, "u2"), ("B", 5.0, "u3"),
           ("C", 3.0, "u1"), ("C", 4.0, "u2"), ("C", 5.0, "u3"),
           ("D", 2.0, "u1")]


@pytest.fixture(scope="module")
def ratings(spark):
    rows = [(i, u, p, r, None, None) for i, (p, r, u) in enumerate(RATINGS)]
    return spark.createDataFrame(rows, "seq long, user_id string, product_id string, rating double, "
                                       "time long, category string")


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_popularity_example(ratings):
    pop = as_map(scoring.popularity(ratings), "product_id", "popularity_score")
    assert set(pop) == {"A", "B", "C"}
    assert pop["A"] == pytest.approx(1.0) and pop["B"] == pytest.approx(0.0)
    assert pop["C"] == pytest.approx(0.3)


def test_activity_example(ratings):
    lv = as_map(scoring.activity_levels(ratings), "user_id", "activity_level")
    assert lv == {"u1": "high", "u2": "medium", "u3": "medium", "u4": "low"}


def test_equal_activity_is_all_low(spark):
    df = spark.createDataFrame([(1, "a", "x", 3.0), (2, "b", "x", 4.0)],
                               "seq long, user_id string, product_id string, rating double")
    assert set(as_map(scoring.activity_levels(df), "user_id", "activity_level").values()) == {"low"}


def test_cf_normalisation_example(spark):
    cf = spark.createDataFrame([("u1", p, r) for p, r in
                                [("E", 1.0), ("A", 3.0), ("B", 3.5), ("C", 4.0), ("D", 9.0), ("F", None)]],
                               "user_id string, product_id string, predicted_rating double")
    got = as_map(scoring.normalize_cf(cf), "product_id", "cf_score")
    assert set(got) == {"A", "B", "C", "D"}
    assert got["A"] == pytest.approx(0.352941, abs=1e-6)
    assert got["B"] == pytest.approx(0.5) and got["D"] == pytest.approx(1.0)


def test_constant_cf_scales_to_half(spark):
    cf = spark.createDataFrame([("u", "a", 3.0), ("u", "b", 3.0)],
                               "user_id string, product_id string, predicted_rating double")
    assert {r.cf_score for r in scoring.normalize_cf(cf).collect()} == {0.5}


def test_hybrid_example(spark, ratings):
    cf = spark.createDataFrame([("u1", "A", 0.352941), ("u1", "B", 0.5), ("u1", "C", 0.647059),
                                ("u1", "D", 1.0)], "user_id string, product_id string, cf_score double")
    content = spark.createDataFrame([("A", 1.0), ("C", 0.5)], "product_id string, cb_score double")
    pop = scoring.popularity(ratings)
    levels = scoring.activity_levels(ratings)
    recs = scoring.hybrid_recommend(cf, content, pop, levels).orderBy("rank").collect()
    assert [r.product_id for r in recs] == ["D", "C", "A", "B"]
    assert [round(r.hybrid_score, 6) for r in recs] == [0.75, 0.582941, 0.547059, 0.35]


def test_adaptive_k_off_gives_ten(spark, ratings):
    cfg = ScoringConfig(adaptive_k=False)
    lv = scoring.activity_levels(ratings, cfg)
    assert {r.k for r in lv.collect()} == {10}


def _recs(spark, rows):
    return spark.createDataFrame(rows, "user_id string, rank long, product_id string, hybrid_score double")


def test_weekly_series_example(spark):
    days = ["2024-01-07", "2024-01-08", "2024-01-22"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "seq long, d string") \
        .select("seq", F.unix_timestamp(F.to_timestamp("d")).alias("time"))
    got = {str(r.period): r.rows for r in analytics.volume_series(df, "week").collect()}
    assert got == {"2024-01-07": 1, "2024-01-14": 1, "2024-01-21": 0, "2024-01-28": 1}


def test_rating_by_price_bins(spark):
    df = spark.createDataFrame([(p, 3.0) for p in (0.0, 1.0, 1.5, 10.0)], "price double, rating double")
    rows = {r.bin: r.products for r in analytics.rating_by_price(df, 10).collect()}
    assert rows[0] == 2 and rows[1] == 1 and rows[9] == 1 and sum(rows.values()) == 4


def test_clean_ratings_edge_cases(spark):
    # Made-up export rows: padded ids, unknown users, an invalid first duplicate.
    rows = [(1, " u1\t", "p1", " 4.0 "), (2, "unknown", "p1", "5"), (3, "Unknown", "p1", "5"),
            (4, "", "p2", "3"), (5, "u2", "p3", "abc"), (6, "u2", "p3", "4"), (7, "u3", "p4", "NaN"),
            (8, "u3", "p5", "6"), (9, None, "p6", "3"), (10, "u1", "p1", "2")]
    raw = spark.createDataFrame(rows, "seq long, user_id string, product_id string, rating string") \
        .withColumn("time", F.lit(None).cast("long")).withColumn("category", F.lit(None).cast("string"))
    got = sorted((r.seq, r.user_id, r.rating) for r in cleaning.clean_ratings(raw).collect())
    assert got == [(1, "u1", 4.0), (3, "Unknown", 5.0)]
    rep = as_map(cleaning.rating_cleaning_report(raw), "rule", "rows")
    assert rep == {"unknown_user": 1, "empty_id": 2, "duplicate_pair": 2, "invalid_rating": 3, "kept": 2}


def test_clean_catalog_prefers_priced_row(spark):
    rows = [(1, "p1", "Lamp", None, "c", 1.0), (2, "p1", "Lamp", 0.0, "c", 1.0),
            (3, "p1", "Lamp", 9.0, "c", 1.0), (4, "p1", "Lamp XL", None, "c", 1.0)]
    df = spark.createDataFrame(rows, "seq long, product_id string, description string, price double, "
                                     "category string, rating double")
    got = sorted(r.seq for r in cleaning.clean_catalog(df).collect())
    assert got == [3, 4]


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "rating double")
    rows = analytics.histogram(df, "rating", 20).collect()
    assert len(rows) == 1 and rows[0].rows == 2 and rows[0].lower == rows[0].upper == 2.0


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "price double, rating double")
    row = analytics.correlation(df, "price", "rating").first()
    assert row.r is None and row.strength is None and row.pairs == 2


def test_density_matches_formula(spark):
    xs = [float(x % 5 + 1) for x in range(100)]
    df = spark.createDataFrame([(x,) for x in xs], "rating double")
    got = sorted((r.point, r.x, r.density) for r in analytics.density(df, "rating", 200).collect())
    arr = np.array(xs)
    h = arr.std(ddof=1) * len(arr) ** -0.2
    grid = np.linspace(arr.min(), arr.max(), 200)
    want = np.exp(-((grid[:, None] - arr[None, :]) ** 2) / (2 * h * h)).sum(1) / (len(arr) * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([g[1] for g in got], grid) and np.allclose([g[2] for g in got], want)


def test_csv_round_trip_and_missing_columns(spark, tmp_path):
    from shopsignal.sources.tables import MissingColumnsError, read_csv_table, write_table
    # Made-up export rows with a leading-zero id and a non-numeric rating.
    rows = [(1, "u1", "0012345678", "4.0", None, 1704067200, "Cables"),
            (2, "u2", "B000000001", "abc", 0.8, None, None)]
    df = spark.createDataFrame(rows, "seq long, user_id string, product_id string, rating string, "
                                     "normalized_rating double, time long, category string")
    write_table(df, str(tmp_path / "ratings"), "csv")
    back = read_csv_table(spark, str(tmp_path / "ratings"), "user_ratings")
    got = sorted(tuple(r) for r in back.collect())
    assert got == [(1, "u1", "0012345678", "4.0", None, 1704067200, "Cables"),
                   (2, "u2", "B000000001", "abc", 0.8, None, None)]
    write_table(df.drop("rating"), str(tmp_path / "bad"), "csv")
    with pytest.raises(MissingColumnsError, match="rating"):
        read_csv_table(spark, str(tmp_path / "bad"), "user_ratings")


def test_impute_scale_standardize_and_clean_recs(spark):
    from shopsignal.operators.recs_tables import clean_recs
    from shopsignal.sources.tables import standardize
    df = spark.createDataFrame([(1.0,), (None,), (3.0,)], "rating double")
    imputed = [r.rating for r in cleaning.impute_mean(df, "rating").collect()]
    assert sorted(imputed) == [1.0, 2.0, 3.0]
    scaled = sorted(r.s for r in cleaning.minmax_scale(cleaning.impute_mean(df, "rating"), "rating", "s")
                    .collect())
    assert scaled == [0.0, 0.5, 1.0]
    const = spark.createDataFrame([(4.0,), (4.0,)], "rating double")
    assert {r.rating for r in cleaning.minmax_scale(const, "rating").collect()} == {0.0}
    raw = spark.createDataFrame([(7, 12, 0.5)], "userId int, productId int, cb_score double")
    assert standardize(raw, "neighbours").dtypes == [("user_id", "string"), ("product_id", "string"),
                                                     ("similarity_score", "double")]
    # Made-up stored recommendation rows: a duplicate pair and an unscored row.
    recs = spark.createDataFrame([(1, "u", "a", 0.5), (2, "u", "a", 0.9), (3, "u", "b", None)],
                                 "seq long, user_id string, product_id string, score double")
    got = [tuple(r) for r in clean_recs(recs, ["seq"]).collect()]
    assert got == [(1, "u", "a", 0.5)]
