"""Repeated passages and shards against brute force."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopsignal.llm.sharding import with_shards, write_shards
from shopsignal.llm.substring_dedup import remove_repeats


def brute_removal(texts, window):
    words = [re.findall("[^\\x20\\x09-\\x0D]+", text or "") for text in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize(("table", "window", "phrase"), [
    ("documents", 35, 12), ("documents", 8, 3), ("odd_documents", 35, 12), ("odd_documents", 6, 6),
    ("no_documents", 35, 12)])
def test_removal_equals_brute_force(table, window, phrase, request):
    docs = request.getfixturevalue(table)
    given = docs.collect()
    expected = brute_removal([r.text for r in given], window)
    found = remove_repeats(docs, window, phrase)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert (sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in found.collect())
            == sorted((str(r.doc_id), *x) for r, x in zip(given, expected, strict=True)))


@pytest.mark.parametrize("table", ["documents", "odd_documents", "no_documents"])
def test_shards_fit_and_keep_all_rows(table, request):
    docs = request.getfixturevalue(table)
    limit = 40_000
    shards = with_shards(docs, limit)
    assert sorted(map(str, shards.select("doc_id", "text").collect())) == sorted(
        map(str, docs.select("doc_id", "text").collect()))
    sizes = shards.groupBy("shard").agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n")).collect()
    assert all(r["size"] <= limit or r["n"] == 1 for r in sizes)
    # Only buckets that were over the limit have split: no two halves of one bucket fit together.
    size = {r["shard"]: r["size"] for r in sizes}
    assert all(size[s] + size.get(s ^ 1, limit + 1) > limit for s in size if s > 1 and s ^ 1 in size)


def test_one_id_with_most_rows_still_splits(spark):
    """A made-up table in which every row has the same id."""
    docs = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"))
    sizes = with_shards(docs, 20_000).groupBy("shard").agg(F.sum("n_bytes").alias("size")).collect()
    assert sum(r["size"] for r in sizes) == 300_000 and max(r["size"] for r in sizes) <= 20_000


def test_shards_of_a_file_need_no_copy(spark, tmp_path):
    """A made-up file in which every row has the same id, with columns named like the added ones."""
    path = str(tmp_path / "docs")
    docs = spark.range(3000).selectExpr("7L as doc_id", "repeat('x', cast(id % 200 as int)) as text", "id as n_bytes", "1 as shard")
    docs.repartition(3).write.parquet(path)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    found = write_shards(spark.read.parquet(path), str(tmp_path / "shards"), 5_000, place)
    sizes = found.groupBy("shard").agg(F.sum("n_bytes").alias("size")).collect()
    assert sum(r["size"] for r in sizes) == 15 * sum(range(200)) and max(r["size"] for r in sizes) <= 5_000
    assert found.count() == 3000


def test_shards_of_one_id_do_not_depend_on_partitions(spark):
    """A made-up table of one id whose rows come in another order at every read."""
    now = F.expr("pmod(hash(id, reflect('java.lang.System', 'nanoTime')), 7)")
    docs = (spark.range(3000).withColumn("k", now).repartition(7, "k")
            .select(F.lit(7).cast("long").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int") % 200).alias("text")))
    sizes = with_shards(docs, 5_000).groupBy("shard").agg(F.sum("n_bytes").alias("size")).collect()
    assert all(r["shard"] is not None and r["size"] <= 5_000 for r in sizes)
    assert sum(r["size"] for r in sizes) == 15 * sum(range(200))
