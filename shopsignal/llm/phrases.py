"""Phrases of two to four words that occur together more than their parts suggest.

Only frequent phrases matter, and almost all phrases are rare. Misra-Gries summaries
find the frequent ones in bounded memory: every task keeps counters for the phrases
whose hash falls to it and lowers all of them when they grow too many. As long as
the whole reduction stays below the threshold, no phrase that reaches it is lost.
A second pass counts what survived exactly, by its text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize, top_k_per_group
from shopsignal.llm.bits import HashFilter
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import Words, hashed_words, mix, sliced, text_buffers, windows

LONGEST = 4
LEAST = 30
_TASK_MASS = 1 << 26
_BREAKS = np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)


@dataclass
class Summary:
    """Misra-Gries counters of hashed items that keeps every item counted ``threshold`` times or more.

    Lowering all counters by ``d`` takes ``d`` from more than ``capacity`` of them, so with a capacity
    over the counted mass divided by the threshold, ``lowered`` never reaches the threshold. Should the
    capacity prove too small, it doubles and nothing is lost but memory.
    """

    threshold: int
    capacity: int
    items: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    counts: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    lowered: int = 0

    def add(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Merge counts, which may themselves be counters of another summary."""
        self.items, which = np.unique(np.concatenate([self.items, items]), return_inverse=True)
        self.counts = np.bincount(which, np.concatenate([self.counts, counts]), len(self.items)).astype(np.int64)
        while len(self.items) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lowered + cut >= self.threshold:
                self.capacity *= 2
                continue
            self.lowered += cut
            self.counts -= cut
            self.items, self.counts = self.items[self.counts > 0], self.counts[self.counts > 0]

    def frequent(self) -> np.ndarray:
        """Every item that may have reached the threshold."""
        return self.items[self.counts + self.lowered >= self.threshold]


@dataclass
class Pieces:
    """Words of texts in lower case, with the piece and the language of each."""

    words: Words
    piece: np.ndarray
    lang: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Pieces:
        data, offsets = text_buffers(batch.column("text"))
        breaks = np.isin(data, _BREAKS)
        upper = (data >= 65) & (data <= 90)
        plain = np.where(breaks, np.uint8(10), np.where(upper, data | np.uint8(32), data)).astype(np.uint8)
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(plain))
        words = hashed_words(texts)
        text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        return cls(words, np.cumsum(breaks)[words.starts] + text, batch.column("_lang").to_numpy()[text])

    def phrases(self, size: int, among: HashFilter | None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each phrase of ``size`` words whose two shorter phrases are all ``among``."""
        n = max(0, len(self.piece) - size + 1)
        whole = self.piece[:n] == self.piece[size - 1:size - 1 + n]
        if among is not None:
            shorter = among.test(windows(self.words.hashes, size - 1) ^ mix(self.lang[:n + 1].view(np.uint64)))
            whole &= shorter[:n] & shorter[1:n + 1]
        at = np.flatnonzero(whole)
        return at, windows(self.words.hashes, size)[at] ^ mix(self.lang[at].view(np.uint64))


def frequent_hashes(docs: DataFrame, size: int, least: int, shorter: Broadcast | None, mass: int) -> HashFilter:
    """Hashes of the phrases of ``size`` words found ``least`` times or more in a language of ``docs`` (_lang, text).

    ``mass`` is at least the number of words. Hashing deals it out evenly: a very frequent phrase
    weighs no more than ``least``, since no counter is lowered by more.
    """
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(mass / _TASK_MASS))
    capacity = mass // (tasks * least) + 1024

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            _, names = Pieces.of(batch).phrases(size, shorter and shorter.value)
            names, counts = np.unique(names, return_counts=True)
            yield pa.record_batch({"phrase": names.view(np.int64), "n": counts.astype(np.int32)})

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = Summary(least, capacity)
        for batch in batches:
            summary.add(batch.column("phrase").to_numpy(), batch.column("n").to_numpy())
        yield pa.record_batch({"phrase": summary.frequent()})

    counted = on_batches(docs, count, "phrase long, n int").repartition(tasks, "phrase")
    return HashFilter.of(on_batches(counted, summarise, "phrase long"), "phrase", log_bits=26)


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """lang, phrase, size, f: phrases of up to ``longest`` words with at least ``least`` occurrences, counted exactly.

    The row of size 0 holds the number of all words of the language.
    """
    docs = docs.select(F.xxhash64("lang").alias("_lang"), "lang", "text")
    context = docs.sparkSession.sparkContext
    filters: list[Broadcast] = []
    # Words and the breaks between them take two bytes at least.
    mass = docs.agg(F.sum(F.octet_length("text").cast("long") + 1)).first()[0] or 0
    for size in range(1, longest + 1):
        # A phrase is at most as frequent as the two shorter ones it is made of.
        filters.append(context.broadcast(frequent_hashes(
            docs.select("_lang", "text"), size, least, filters[-1] if filters else None, mass // 2)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            pieces = Pieces.of(batch)
            names = batch.column("lang").dictionary_encode()
            of_text = names.indices.to_numpy()
            totals = np.bincount(of_text, np.diff(pieces.words.bounds), len(names.dictionary)).astype(np.int64)
            yield pa.record_batch([names.dictionary, pa.array([""] * len(totals), pa.large_string()),
                                   pa.array(np.zeros(len(totals), np.int32)), pa.array(totals)],
                                  ["lang", "phrase", "size", "f"])
            for size, among in enumerate(filters, 1):
                at, hashes = pieces.phrases(size, filters[size - 2].value if size > 1 else None)
                known = among.value.test(hashes)
                _, first, counts = np.unique(hashes[known], return_index=True, return_counts=True)
                at = at[known][first]
                spread = (at[:, None] + np.arange(size)).ravel()
                words = pieces.words
                texts = Words(words.hashes[spread], np.arange(0, len(spread) + 1, size), words.starts[spread],
                              words.ends[spread], words.data).joined(np.ones(len(spread), bool))
                text = np.searchsorted(words.bounds, at, "right") - 1
                yield pa.record_batch([names.take(pa.array(text)).dictionary_decode(), texts,
                                       pa.array(np.full(len(at), size, np.int32)), pa.array(counts)],
                                      ["lang", "phrase", "size", "f"])

    counted = on_batches(docs, count, "lang string, phrase string, size int, f long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each ``lang`` of ``docs`` (lang, text) whose words belong together most.

    Texts are cut at ``.,;:!?`` and line ends; a phrase lies within one piece. Its score is
    floor(2000000 a / (l + r)) for the cut into two parts that gives the least; a, l and r count the
    phrase and its parts, and of equal cuts the first is reported. A phrase that lies
    inside a longer one with at least 80% of its occurrences is left out. Ties in score are broken by
    count, then by the phrase's bytes. ``n`` is the number of words of the language. A null language is
    ``und``, a null text empty, repeated rows count each time, and other columns don't matter.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = materialize(phrase_counts(docs, longest, least), "phrase-counts")
    words = F.split("phrase", " ")
    found = counts.where("size > 1").withColumnRenamed("f", "a")

    def part(start: str, length: str):
        return F.array_join(F.slice(words, F.expr(start), F.expr(length)), " ")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns(
        {"_left": part("1", "k"), "_right": part("k + 1", "size - k")})
    parts = counts.where("size > 0")
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    # 20 digits hold any count, so the product is exact.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)").alias("score")
    scored = (cuts.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (found.where("size > 2").withColumn("_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("_at", F.explode(F.sequence(F.lit(1), F.expr("size - _size + 1"))))
             .groupBy("lang", part("_at", "_size").alias("phrase")).agg(F.max("a").alias("_longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (100 * F.col("_longer") < 80 * F.col("a"))))
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 2,000 collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
