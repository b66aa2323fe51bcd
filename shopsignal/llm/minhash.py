"""MinHash fingerprints of documents.

A fingerprint is the smallest value that each of 128 universal hash functions
takes over a document's five-word shingles. The share of equal places in two
fingerprints estimates the Jaccard similarity of their shingle sets.

Near copies are found by bands: documents whose fingerprints agree in all places
of any band are candidates, and their shingle sets are then compared exactly.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize
from shopsignal.llm.jaccard_join import PERCENT, grouped, nodes_of, shingle_sets, with_component
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import SHINGLE, hashed_words, mix, shingle_set, sliced

PLACES = 128
# Sets of similarity 0.8 agree in one of 25 bands of 5 places in 99.995 of 100 cases.
BANDS = 25
BAND_PLACES = 5
_AT_ONCE = 1024

# Multipliers (odd) and offsets of the hash functions x -> a * x + b modulo 2^32.
_A = (mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)[:, None]
_B = mix(np.arange(PLACES + 1, 2 * PLACES + 1, dtype=np.uint64)).astype(np.uint32)[:, None]


def fingerprint(shingles: np.ndarray) -> np.ndarray:
    """The ``PLACES`` minima over 64-bit shingle hashes; a text without words has the largest values."""
    least = np.full(PLACES, 0xFFFFFFFF, np.uint32)
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(x), _AT_ONCE):
        np.minimum(least, (x[at:at + _AT_ONCE] * _A + _B).min(axis=1), out=least)
    return least


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One fingerprint per text, by rows. Words keep their case."""
    words = hashed_words(texts)
    bounds = words.bounds
    rows = [fingerprint(shingle_set(words.hashes[a:b])) for a, b in zip(bounds, bounds[1:], strict=False)]
    return np.array(rows, np.uint32).reshape(len(rows), PLACES)


def _text(row: np.ndarray) -> str:
    return base64.b64encode(row.astype("<u4").tobytes()).decode()


def with_half_of_next(text: str, following: str) -> str:
    """``text`` with its last half replaced by the first as many characters of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def with_neighbour(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) to ranges of doc_id and add each range's following document.

    Rows come in descending doc_id (nulls last) within a range; the added row,
    with ``own`` false, ends it. The last document of all is followed by the
    first. Ranges hold about equal numbers of rows, and only the first row of
    each is sent twice.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 10000)).first()[0]
    cuts = sorted(set(cuts or []))
    # Ranges are numbered from the largest ids down.
    ranged = docs.withColumn("_key", key).withColumn("_range", _range_of(F.col("_key"), cuts))
    firsts = ranged.groupBy("_range").agg(F.max("_key").alias("_key")).collect()
    firsts = sorted((row["_range"], row["_key"]) for row in firsts)
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    if not before:
        return docs.withColumn("own", F.lit(True))
    # One entry per range: a sorted list of ranges, not of documents.
    small = spark.createDataFrame(list(before.items()), "_key long, _before int")
    own = F.struct(F.col("_range").alias("r"), F.lit(True).alias("own"))
    extra = F.struct(F.col("_before").alias("r"), F.lit(False).alias("own"))
    copies = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, extra))
    return (ranged.join(F.broadcast(small), "_key", "left")
            .select("doc_id", "text", F.explode(copies).alias("c"))
            .select("doc_id", "text", F.col("c.r").alias("_range"), F.col("c.own").alias("own"))
            .repartitionByRange(parts, "_range")
            .sortWithinPartitions("_range", F.desc("own"), F.desc_nulls_last("doc_id"), F.desc_nulls_last("text")))


def _range_of(key: Column, cuts: list[int]) -> F.Column:
    """Number of cuts above or equal to ``key``."""
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array([F.lit(c).cast("long") for c in cuts]), lambda c: c >= key))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, its edited text and the document after it.

    The edited text ends in the first half-length of the next document in
    descending doc_id. Null texts count as empty. Returns doc_id, n_chars,
    edited_sha256, both fingerprints, and their likeness to the original.
    """
    def emit(rows: list, following: str) -> pa.RecordBatch:
        texts = [text for _, text in rows]
        edited = [with_half_of_next(a, b) for a, b in zip(texts, [*texts[1:], following], strict=True)]
        ours = fingerprints(pa.array([*texts, following], pa.large_string()))
        theirs = fingerprints(pa.array(edited, pa.large_string()))
        return pa.record_batch({
            "doc_id": pa.array([doc for doc, _ in rows], pa.int64()),
            "n_chars": pa.array(map(len, texts), pa.int64()),
            "edited_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in edited],
            "fingerprint": list(map(_text, ours[:-1])), "edited_fingerprint": list(map(_text, theirs)),
            "near_edited": (ours[:-1] == theirs).mean(axis=1), "near_next": (ours[:-1] == ours[1:]).mean(axis=1)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in sliced(batches, "text"):
            columns = [batch.column(c).to_pylist() for c in ("doc_id", "text", "own")]
            for doc, text, own in zip(*columns, strict=True):
                if own:
                    held.append((doc, text or ""))
                elif held:
                    yield emit(held, text or "")
                    held = []
            if len(held) > 1:
                yield emit(held[:-1], held[-1][1])
                held = held[-1:]

    return on_batches(with_neighbour(docs.select(F.col("doc_id").cast("long"), "text")), run,
                      "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                      "edited_fingerprint string, near_edited double, near_next double")


def bands(row: np.ndarray) -> np.ndarray:
    """One 64-bit name per band of a fingerprint, different for different bands."""
    parts = row[:BANDS * BAND_PLACES].reshape(BANDS, BAND_PLACES).astype(np.uint64)
    names = np.arange(1, BANDS + 1, dtype=np.uint64)
    for place in parts.T:
        names = mix(names * np.uint64(0x9E3779B97F4A7C15) + place)
    return names.view(np.int64)


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id of each row of ``docs`` (doc_id, text).

    Two documents link when their fingerprints share a band and the Jaccard
    similarity of their lower-cased five-word shingles is at least ``percent`` of
    100. component_id is the smallest doc_id reachable by links, the row's own
    included. Texts without words link with nothing; equal texts always link.

    Equal sets are one node. Each node meets one partner of its band first, and only
    nodes that are then still in different groups are compared with each other. The
    partner is the node whose bands are shared most: among copies that were edited
    from one text, that text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = hashed_words(batch.column("text"), lower=True)
            sets = [shingle_set(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
            names = [bands(fingerprint(s)) if len(s) else None for s in sets]
            yield pa.record_batch([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                                   pa.array(nodes_of(sets), pa.int64()), pa.array(names, pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "node", "bands"])

    rows = materialize(on_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                                  "doc_id long, n_shingles long, node long, bands array<long>"), "bands")
    nodes = rows.where("node is not null").select("node", "bands").dropDuplicates(["node"])
    banded = nodes.select("node", F.explode("bands").alias("band"))
    counts = banded.groupBy("band").count().where("count > 1")
    shared = materialize(banded.join(counts, "band"), "shared-bands")
    weights = shared.groupBy("node").agg(F.sum("count").alias("weight"))
    partners = (shared.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("top"))
                .select("band", F.col("top.node").alias("a")))
    stars = materialize(shared.join(partners, "band").where("node != a").groupBy("a", F.col("node").alias("b"))
                        .agg(F.count(F.lit(1)).alias("share")), "candidates")
    wanted = stars.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = materialize(shingle_sets(docs, wanted, SHINGLE), "shingle-sets")
    return with_component(rows, grouped(stars, stars, sets, percent))


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text."""
    return compare_with_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def near_copy_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near copies among all documents, found by bands of their fingerprints."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
