"""Best matches between vectors equal those of a plain comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest
from shopsignal.operators.content import similar_items, similar_items_approx, tfidf


def _rows(spark, vectors):
    return spark.createDataFrame([(i, list(range(len(v))), v.tolist()) for i, v in enumerate(vectors)],
                                 "name long, idx array<int>, w array<double>")


def _lists(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r["name"], r["rank"])):
        out.setdefault(r["name"], []).append(r["match"])
    return out


def _plain(scores, n):
    return {i: sorted(np.flatnonzero(row > -np.inf).tolist(), key=lambda j: (-round(row[j], 9), j))[:n]
            for i, row in enumerate(scores)}


def test_vectors_that_a_sketch_would_not_shorten_lose_no_neighbour(spark):
    vectors = np.random.default_rng(4).normal(size=(2000, 6))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    rows = _rows(spark, vectors).selectExpr("format_string('p%04d', name) as product_id", "idx", "w")
    found = similar_items_approx(rows, n=5, dims=6, candidates=5)
    assert sorted(found.drop("similarity_score").collect()) == sorted(similar_items(rows, n=5).drop("similarity_score").collect())


def test_reviews_are_read_once_for_their_term_weights(spark):
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Reviews made up for the test; the last product has no term, but counts as one.
    rows = [("a", "red lamp"), ("b", "red chair"), ("c", "lamp chair"), ("d", "")]
    reviews = spark.createDataFrame(rows, "product_id string, combined_text string")
    weights, vocab = tfidf(reviews.mapInArrow(seen, reviews.schema))
    assert weights.count() == 6
    assert {r["term"]: round(r["idf"], 9) for r in vocab.collect()} == dict.fromkeys(
        ("red", "lamp", "chair"), round(float(np.log(5 / 3)) + 1, 9))
    assert read.value == 4
