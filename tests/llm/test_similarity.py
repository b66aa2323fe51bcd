"""Fingerprints, the exact similarity join and the exact search against brute force."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopsignal.llm.minhash import (
    compare_with_edits,
    fingerprint_documents,
    near_copy_documents,
    with_half_of_next,
)
from shopsignal.llm.search import integer_vectors, search


def shingles(text, lower=True):
    text = text or ""
    if lower:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
    if not words:
        return set()
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_groups(rows):
    """(doc_id, n_shingles, component_id) by comparing all pairs."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    order = sorted(range(len(rows)), key=lambda i: len(sets[i]))
    for x, i in enumerate(order):
        for j in order[x + 1:]:
            if 100 * len(sets[i]) < 80 * len(sets[j]):
                break
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                parent[top(i)] = top(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[top(i)] = min(doc, least.get(top(i), doc))
    return sorted((str(doc), len(sets[i]), least.get(top(i))) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_fingerprints_of_edited_texts(table, request):
    docs = request.getfixturevalue(table)
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1]), reverse=True)
    expected = sorted((str(doc), len(text), hashlib.sha256(
        with_half_of_next(text, rows[(i + 1) % len(rows)][1]).encode()).hexdigest())
        for i, (doc, text) in enumerate(rows))
    found = compare_with_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == expected
    if table == "documents":
        texts = dict(rows)
        following = {doc: rows[(i + 1) % len(rows)][1] for i, (doc, _) in enumerate(rows)}
        errors = []
        for r in found:
            a = shingles(texts[r.doc_id], False)
            b = shingles(with_half_of_next(texts[r.doc_id], following[r.doc_id]), False)
            errors.append(r.near_edited - len(a & b) / max(1, len(a | b)))
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.05
        prints = {}
        for r in found:
            assert prints.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint


def test_search_equals_brute_force(spark, sf_small):
    rows = integer_vectors(spark.read.parquet(f"{sf_small}/embeddings.parquet"), "embedding")
    given = {r.vec_id: np.array(r.weights) for r in rows.collect()}
    expected = []
    for query in (i for i in given if i % 50 == 0):
        scores = sorted((-int(given[query] @ w), i) for i, w in given.items() if i != query)[:5]
        expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    for sizes in ({}, {"candidate_rows": 64, "query_rows": 4}):
        found = search(rows, F.col("vec_id") % 50 == 0, **sizes).collect()
        assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == sorted(expected)


def test_search_with_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [nan, 1.0]), (5, [1.0, None]),
            (6, [inf, 1.0]), (7, []), (None, [1.0, 1.0]), (50, [-1.0, 0.0])]
    vectors = integer_vectors(spark.createDataFrame(rows, "vec_id long, v array<float>"), "v")
    found = search(vectors, F.col("vec_id") % 50 == 0, k=2).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [
        (0, 1, 1, 81920), (0, 2, 2, 81920), (50, 1, 7, 0), (50, 2, 0, -65536)]
    assert search(vectors.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_a_repeated_query_is_answered_once(spark):
    """Made-up vectors in which the query's id occurs three times, with two different vectors."""
    rows = [(0, [1, 1]), (0, [1, 0]), (0, [1, 0]), *[(i, [i, -i]) for i in range(1, 8)]]
    vectors = spark.createDataFrame(rows, "vec_id long, weights array<long>")
    found = search(vectors, F.col("vec_id") % 50 == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in found) == [
        (1, 7, 7), (2, 6, 6), (3, 5, 5), (4, 4, 4), (5, 3, 3)]
