"""Properties: distributed building blocks equal their brute-force versions.

Inputs are small tables built here (made up for the tests) or the sf0.01 tables.
"""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.grouping import with_ordinal
from shopsignal.operators import analytics, content, scoring
from shopsignal.plans import batch_run, common
from shopsignal.plans import content as content_jobs
from shopsignal.sources.dump import parse_review_dump


def test_ordinal_matches_sorted_position(spark):
    keys = [(f"k{(i * 7919) % 1000:04d}",) for i in range(1000)]
    df = spark.createDataFrame(keys, "k string")
    got = {r.k: r.o for r in with_ordinal(df, ["k"], "o", buckets=7).collect()}
    want = {k: i for i, k in enumerate(sorted(k for (k,) in keys))}
    assert got == want


def _random_vectors(spark, n=60, dims=12, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        nnz = int(rng.integers(1, 5))
        idx = sorted(rng.choice(dims, nnz, replace=False).tolist())
        w = rng.random(nnz)
        if i % 10 == 0:
            w = np.ones(nnz)  # repeated vectors make exact ties
            idx = [0, 1]
            w = np.ones(2)
        w = (w / np.linalg.norm(w)).tolist()
        rows.append((f"p{i:03d}", idx, w))
    return spark.createDataFrame(rows, "product_id string, idx array<int>, w array<double>"), rows, dims


def _brute_force(rows, dims, n):
    ids = [r[0] for r in rows]
    m = np.zeros((len(rows), dims))
    for i, (_, idx, w) in enumerate(rows):
        m[i, idx] = w
    sims = m @ m.T
    out = {}
    for i, pid in enumerate(ids):
        cand = [(round(sims[i, j], 9), ids[j]) for j in range(len(ids)) if j != i]
        cand.sort(key=lambda t: (-t[0], t[1]))
        out[pid] = [c[1] for c in cand[:n]]
    return out


def test_similar_items_equals_brute_force(spark):
    df, rows, dims = _random_vectors(spark)
    got = content.similar_items(df, n=10, dims=dims, block_size=16).collect()
    lists = {}
    for r in sorted(got, key=lambda r: (r.source_product_id, r["rank"])):
        lists.setdefault(r.source_product_id, []).append(r.recommended_product_id)
    assert lists == _brute_force(rows, dims, 10)


def test_similar_items_approx_recall(spark, sf_mid):
    vectors = content_jobs._unit_vectors(spark, sf_mid).persist()
    exact = content.similar_items(vectors).select("source_product_id", "recommended_product_id",
                                                  "similarity_score")
    approx = content.similar_items_approx(vectors)
    # A returned pair counts when its score reaches the exact list's 10th score (ties count).
    floor = exact.groupBy("source_product_id").agg(F.min("similarity_score").alias("_f"))
    hits = (approx.join(floor, "source_product_id")
            .where(F.col("similarity_score") >= F.col("_f") - 1e-9)
            .groupBy("source_product_id").agg(F.count(F.lit(1)).alias("h")))
    per = (exact.groupBy("source_product_id").agg(F.count(F.lit(1)).alias("n"))
           .join(hits, "source_product_id", "left")
           .select((F.coalesce("h", F.lit(0)) / F.col("n")).alias("recall")))
    recall = per.agg(F.avg("recall")).first()[0]
    assert recall >= 0.9
    # Returned scores are true cosines.
    check = approx.join(exact.withColumnRenamed("similarity_score", "e"),
                        ["source_product_id", "recommended_product_id"])
    assert check.where(F.abs(F.col("similarity_score") - F.col("e")) > 1e-9).count() == 0


def test_catalog_lists_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    products = [f"q{i:02d}" for i in range(30)]
    pop = spark.createDataFrame([(p, float(rng.random())) for p in products[:25]],
                                "product_id string, popularity_score double")
    cont = spark.createDataFrame([(p, float(rng.random())) for p in products[10:]],
                                 "product_id string, cb_score double")
    cf = spark.createDataFrame([("x", p, 0.5) for p in products[20:]],
                               "user_id string, product_id string, cf_score double")
    users = [f"u{i}" for i in range(12)]
    seen_rows = [(u, p) for u in users for p in products if rng.random() < 0.3]
    seen_rows += [("u0", p) for p in products]  # a user who has seen everything
    seen = spark.createDataFrame(seen_rows, "user_id string, product_id string").distinct()
    levels = spark.createDataFrame([(u, ["low", "medium", "high"][i % 3]) for i, u in enumerate(users)],
                                   "user_id string, activity_level string")
    cat = scoring.catalog_products(pop, cont, cf)
    ranked = scoring.rank_catalog(cat, pop, cont)
    got = scoring.catalog_recommend(seen, ranked, levels).collect()
    got_lists = {}
    for r in sorted(got, key=lambda r: (r.user_id, r["rank"])):
        got_lists.setdefault(r.user_id, []).append(r.product_id)
    popd = {r.product_id: r.popularity_score for r in pop.collect()}
    cbd = {r.product_id: r.cb_score for r in cont.collect()}
    seen_set = {(r.user_id, r.product_id) for r in seen.collect()}
    want = {}
    for i, u in enumerate(users):
        lvl = ["low", "medium", "high"][i % 3]
        m, k = {"low": (0.8, 6), "medium": (1.0, 10), "high": (1.2, 14)}[lvl]
        scored = []
        for p in products:
            if (u, p) in seen_set:
                continue
            pp, cb = popd.get(p, 0.5), cbd.get(p, 0.0)
            s = 0.7 * min(pp * m, 1.0) + 0.2 * cb + 0.1 * pp
            scored.append((-round(s, 9), p))
        scored.sort()
        if scored:
            want[u] = [p for _, p in scored[:min(10, k)]]
    assert got_lists == want


DUMP = ("product/productId: 0001\nproduct/title: Travel charger\nproduct/price: unknown\n"
        "review/userId: u1\nreview/helpfulness: 3/4\nreview/score: 5.0\nreview/time: 1704067200\n"
        "review/summary: Works well\nreview/summary: Works very well\n"
        "review/text: Small, light and \"fast\". review/text: again\n"
        "\r\n   \n"
        "  product/productId: B000000002  \r\nproduct/price: $12.99\nreview/helpfulness: 5/3\n"
        "review/score: five\nreview/unknown: x\n\n\n"
        "review/helpfulness: 0/0\nreview/userId: u3\nproduct/price: 7.5\n"
        "\n"
        "review/helpfulness: 3/-1\n\n"
        "some stray line\n\n"
        "review/helpfulness: x\nproduct/productId: 0003")


def test_dump_parser_edge_cases(spark):
    lines = [(i, line) for i, line in enumerate(DUMP.split("\n"))]
    df = spark.createDataFrame(lines, "line_no long, line string")
    for bucket in (3, 1 << 20):
        got = {r.seq: r for r in parse_review_dump(df, bucket_lines=bucket).collect()}
        assert sorted(got) == [0, 12, 19, 23, 27]
        a = got[0]
        assert a.product_id == "0001" and a.price is None and a.helpfulness == 0.75
        assert a.summary == "Works very well" and a.text == 'Small, light and "fast". review/text: again'
        assert a.time == 1704067200 and a.score == 5.0
        b = got[12]
        assert b.product_id == "B000000002" and b.price is None and b.score is None
        assert b.helpfulness == pytest.approx(5 / 3)
        assert got[19].helpfulness == 0.0 and got[19].price == 7.5
        assert got[23].helpfulness == 0.0
        assert got[27].product_id == "0003" and got[27].helpfulness == 0.0


def test_lsa_dot_products_match_numpy(spark, sf_small):
    weights, vocab = content.tfidf(content_jobs.prepared_reviews(spark, sf_small))
    weights = weights.persist()
    vectors, ratio = content.lsa(weights, k=5)
    rows = weights.collect()
    pids = sorted({r.product_id for r in rows})
    terms = sorted({r.idx for r in rows})
    x = np.zeros((len(pids), max(terms) + 1))
    for r in rows:
        x[pids.index(r.product_id), r.idx] = r.weight
    _, s, vt = np.linalg.svd(x, full_matrices=False)
    proj = x @ vt[:5].T
    got = {r.product_id: np.array(r.vector) for r in vectors.collect()}
    y = np.array([got[p] for p in pids])
    assert np.allclose(y @ y.T, proj @ proj.T, atol=1e-6)
    want_ratio = proj.var(axis=0).sum() / x.var(axis=0).sum()
    assert ratio == pytest.approx(want_ratio, abs=1e-6)


def test_moving_average_across_blocks(spark):
    vals = [(i * 3, float((i * 37) % 5 + 1)) for i in range(40)]
    df = spark.createDataFrame(vals, "seq long, rating double")
    got = {r.seq: r.moving_avg for r in analytics.moving_average(df, window=7, block_rows=5).collect()}
    s = pd.Series([v for _, v in vals]).rolling(7).mean()
    for (seq, _), want in zip(vals, s):
        if np.isnan(want):
            assert got[seq] is None
        else:
            assert got[seq] == pytest.approx(want)


def test_user_history_positions(spark, sf_small):
    ratings = common.clean_ratings(spark, sf_small)
    got = {r.seq: r.position for r in analytics.user_history(ratings).collect()}
    pdf = ratings.toPandas().sort_values(["user_id", "rating", "seq"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("user_id").cumcount() + 1
    assert got == dict(zip(pdf["seq"], pdf["pos"]))


def test_als_beats_training_mean(spark, sf_mid):
    row = batch_run.als_holdout_rmse(common.clean_ratings(spark, sf_mid)).first()
    assert row.pairs > 0 and row.als_rmse <= 0.95 * row.mean_rmse


def test_selected_quantiles_equal_numpy(spark):
    from shopsignal.functions.grouping import selected_quantiles
    rng = np.random.default_rng(1)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    for n in (1, 2, 7, 1000, 5001):
        xs = rng.normal(size=n).round(3).tolist()
        df = spark.createDataFrame([(x,) for x in xs], "x double")
        got = selected_quantiles(df, "x", probs, list("abcdef")).first()
        assert np.allclose(list(got), np.quantile(xs, probs))


def test_selected_quantiles_with_half_of_all_rows_equal(spark, monkeypatch):
    from shopsignal.functions import grouping
    tables = []

    def kept(df, name, write=grouping.materialize):
        tables.append(write(df, name))
        return tables[-1]

    monkeypatch.setattr(grouping, "materialize", kept)
    xs = np.concatenate([np.full(5000, 5.0), np.random.default_rng(2).normal(size=5000)])
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = grouping.selected_quantiles(df, "x", [0.25, 0.5, 0.75], list("abc")).first()
    assert np.allclose(list(got), np.quantile(xs, [0.25, 0.5, 0.75]))
    # All ties are one row before anything is dealt to buckets.
    assert tables[0].count() == 5001
