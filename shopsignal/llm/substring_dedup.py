"""Remove passages of 35 words and more that occur more than once in a corpus.

The corpus is its own reference, indexed by anchors: in each window of 35 words,
the 12-word phrase with the smallest hash. Equal windows have equal anchors, so
only windows whose anchors the index holds at least twice go on. Their full word
sequences are then counted, which settles exactly where each passage ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopsignal.llm.bits import HashFilter
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import Words, hashed_words, mix, sliced, windows

WINDOW = 35
PHRASE = 12
_PLACE = np.uint64((1 << 24) - 1)


def _window_starts(words: Words, window: int) -> np.ndarray:
    """Whether a window of one document starts at each word."""
    sizes = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], sizes) - np.arange(len(words.hashes))
    return left >= window


def anchors(words: Words, window: int, phrase: int) -> np.ndarray:
    """For each word, the anchor of the window that starts there, with its place in the low bits.

    Of equal phrases the first counts. Windows that cross documents get one too;
    callers leave them out.
    """
    least = windows(words.hashes, phrase)
    least = (least & ~_PLACE) | (np.arange(len(least), dtype=np.uint64) & _PLACE)
    width, span = window - phrase + 1, 1
    # Minima over 1, 2, 4, ... phrases, then two overlapping ones for the rest.
    while 2 * span <= width and len(least) > span:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span and len(least) > width - span:
        least = np.minimum(least[:span - width], least[width - span:])
    out = np.zeros(len(words.hashes), np.uint64)
    out[:len(least)] = least
    return out


def repeated_anchors(docs: DataFrame, window: int, phrase: int) -> HashFilter:
    """Anchors that occur at two or more places of the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = hashed_words(batch.column("text"))
            found = anchors(words, window, phrase)[_window_starts(words, window)]
            new = np.append(True, found[1:] != found[:-1])[:len(found)]
            names, counts = np.unique(found[new] & ~_PLACE, return_counts=True)
            yield pa.record_batch({"anchor": names.view(np.int64), "n": counts})

    places = on_batches(docs.select("text"), run, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    return HashFilter.of(places.where("n > 1"), "anchor", log_bits=26)


def repeated_spans(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """key, start, length: runs of windows of ``docs`` (key, text) that also start elsewhere.

    ``start`` is the first word of the first window, ``length`` the number of windows.
    """
    index = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, window, phrase))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = hashed_words(batch.column("text"))
            at = np.flatnonzero(_window_starts(words, window))
            at = at[index.value.test(anchors(words, window, phrase)[at])]
            hashes = windows(words.hashes, window)[at] if len(at) else np.zeros(0, np.uint64)
            _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            often = counts[which] > 1
            doc = np.searchsorted(words.bounds, at, "right") - 1
            keys = batch.column("key").to_numpy()[doc]
            starts = at - words.bounds[doc]
            # Windows met twice in this batch are settled: their places go out as
            # runs under names of their own, and one row tells other batches.
            sure, told = np.flatnonzero(often), first[counts > 1]
            new = np.ones(len(sure), bool)
            new[1:] = (np.diff(at[sure]) != 1) | (np.diff(doc[sure]) != 0)
            heads = sure[new]
            lengths = np.diff(np.append(np.flatnonzero(new), len(sure)))
            names = mix(keys[heads].astype(np.int64).view(np.uint64) ^ mix(starts[heads].astype(np.uint64)))
            once = ~often
            ones = np.ones(once.sum(), np.int32)
            yield pa.record_batch([
                pa.array(np.concatenate([hashes[once], hashes[told], names]).view(np.int64)),
                pa.array(np.concatenate([ones, np.full(len(told) + len(heads), 2, np.int32)])),
                pa.array(np.concatenate([keys[once], keys[told], keys[heads]]).astype(np.int64)),
                pa.array(np.concatenate([starts[once], starts[told], starts[heads]]).astype(np.int32)),
                pa.array(np.concatenate([ones, np.zeros(len(told), np.int32), lengths]).astype(np.int32)),
            ], ["window", "n", "key", "start", "length"])

    dealt = on_batches(docs.select("key", "text"), run,
                       "window long, n int, key long, start int, length int").repartition("window")
    repeated = dealt.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1").select("window")
    return (dealt.join(repeated.hint("shuffle_hash"), "window").where("length > 0")
            .select("key", "start", "length"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and n_words and n_removed added.

    A word goes if it lies in a window of ``window`` words whose sequence also
    starts at any other place, in the same document or another one; all
    occurrences go. What is left is joined by single spaces. A null text counts
    as empty, and rows that repeat a doc_id are told apart by their text.
    """
    counts = docs.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("ids")).first()
    key = F.col("doc_id").cast("long") if counts["n"] == counts["ids"] else F.xxhash64("doc_id", "text")
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    spans = (repeated_spans(docs.select(key.alias("key"), "text"), window, phrase)
             .groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("spans"))
             .select(F.col("key").alias("_key"), F.col("spans.start").alias("_starts"),
                     F.col("spans.length").alias("_lengths")))
    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            words = hashed_words(batch.column("text"))
            starts, lengths = batch.column("_starts"), batch.column("_lengths")
            base = np.repeat(words.bounds[:-1], np.diff(starts.offsets.to_numpy()))
            first = starts.flatten().to_numpy() + base
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + lengths.flatten().to_numpy() + window - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            sums = np.concatenate([[0], np.cumsum(~keep)])
            columns = {name: batch.column(name) for name in names}
            columns["text"] = words.joined(keep).cast(batch.column("text").type)
            yield pa.record_batch([*columns.values(), pa.array(np.diff(words.bounds)),
                                   pa.array(np.diff(sums[words.bounds]))], [*columns, "n_words", "n_removed"])

    none = F.array().cast("array<int>")
    placed = docs.withColumn("_key", key).join(spans, "_key", "left").select(
        *docs.columns, F.coalesce("_starts", none).alias("_starts"), F.coalesce("_lengths", none).alias("_lengths"))
    return on_batches(placed, run, schema)


def dedup_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without repeated passages, as a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
