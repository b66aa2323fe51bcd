"""Language identification by held-out accuracy; the language model by exact counts and held-out gain."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize
from shopsignal.llm.language import UNDETERMINED, held_out, identify, train
from shopsignal.llm.language_model import _END, _NAME, chunks, class_bigrams, exchange, other_words, score
from shopsignal.llm.words import hashed_words


def test_language_of_held_out_documents(documents, odd_documents, no_documents):
    model = train(documents.where(~held_out()), sample=150)
    found = identify(documents, model).where(held_out())
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    odd = identify(odd_documents, model)
    assert odd.columns == ["doc_id", "text", "lang", "lang_pred", "score"] and odd.count() == odd_documents.count()
    for r in odd.collect():
        assert (r.lang_pred == UNDETERMINED) == (not re.search("[^\\W\\d_]", r.text or "")) and 0 <= r.score <= 1
    assert identify(no_documents, train(no_documents)).count() == 0


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_base_score_and_gain(table, request):
    docs = request.getfixturevalue(table)
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    given = docs.select("doc_id", "text", kept_out.alias("out")).collect()

    def tokens(text):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [*re.findall("[^\\x20\\x09-\\x0D]+", text), None]

    counts = Counter(t for r in given if not r.out for t in tokens(r.text))
    n, v = sum(counts.values()), len(counts)
    expected = sorted((str(r.doc_id), len(t := tokens(r.text)), sum(x in counts for x in t), n,
                       round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in t), 4)) for r in given)
    rows = score(docs, kept_out).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    if table == "documents":
        unseen = [r for r in rows if r.held_out]
        assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_exchange_separates_two_vocabularies():
    """Two made-up vocabularies that never mix."""
    rng = np.random.default_rng(3)
    bigrams = np.zeros((21, 21), np.int64)
    bigrams[:10, :10] = rng.integers(50, 100, (10, 10))
    bigrams[10:20, 10:20] = rng.integers(50, 100, (10, 10))
    of = exchange(bigrams, classes=2)
    assert len(set(of[:10])) == len(set(of[10:20])) == 1 and of[0] != of[10]


def test_scores_do_not_depend_on_partitions(documents):
    """Every read deals the documents to other partitions."""
    now = F.expr("pmod(hash(doc_id, reflect('java.lang.System', 'nanoTime')), 7)")
    moving = documents.select("doc_id", "text", now.alias("k")).repartition(7, "k").drop("k")
    found, expected = [
        sorted((r.doc_id, r.n_known, round(r.base_score, 4), round(r.score, 4))
               for r in score(docs, F.col("doc_id") % 7 == 2).collect()) for docs in (moving, documents)]
    assert found == expected


def test_one_partition_makes_several_chunks(documents):
    docs = documents.select("doc_id", "text", F.lit(False).alias("held_out"))
    docs = docs.union(docs).union(docs).union(docs).coalesce(1)
    found = materialize(chunks(docs, most=1000), "chunks-test")
    texts = found.where("places is not null")
    assert texts.count() == docs.count()
    sizes = [r[1] for r in texts.groupBy("chunk").agg(F.sum(F.octet_length("places"))).collect()]
    assert len(sizes) >= 3 and max(sizes) <= sum(sizes) / 2
    assert found.agg(F.sum("n")).first()[0] == sum(sizes) / 4


def test_every_other_word_joins_its_best_class(spark):
    """Made-up texts of 40 words, of which 12 have classes."""
    rng = np.random.default_rng(5)
    texts = [[f"w{i}" for i in np.minimum(rng.geometric(0.08, 30), 40)] for _ in range(60)]
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string").repartition(3)
    kinds = [f"w{i}" for i in range(1, 41)]
    names = dict(zip(kinds, hashed_words(pa.array([" ".join(kinds)])).hashes & _NAME, strict=True))
    names[None] = _END
    classed = [None, *kinds[:11]]
    words = np.sort(np.array([names[w] for w in classed], np.uint64))
    of = np.append(np.arange(12) % 4, 4)
    given = {w: int(of[np.searchsorted(words, names[w])]) for w in classed}
    sequence = [w for t in texts for w in (*t, None)]

    def likelihood(classes):
        found = [classes.get(w, 4) for w in sequence]
        pairs = Counter(zip(found, found[1:] + found[:1], strict=True))
        return sum(n * math.log(n) for n in pairs.values()) - 2 * sum(n * math.log(n) for n in Counter(found).values())

    member = np.eye(5, dtype=np.int64)[of]
    placed = other_words(docs, words, of, member.T @ class_bigrams(docs, words) @ member).collect()
    placed = {r["word"]: r["class"] for r in placed}
    others = set(sequence) - set(classed)
    assert len(placed) == len(others) > 20
    for word in others:
        gains = [likelihood(given | {word: k}) for k in range(4)]
        assert gains[placed[int(names[word].astype(np.int64))]] > max(gains) - 1e-6
