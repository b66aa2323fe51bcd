"""Quality rules for documents: boilerplate lines of a host, and figures of the text itself.

A line that many different documents of one host share is boilerplate, such as a
menu or a licence notice. It is removed, and a document of which little is left is
rejected. Lines are compared by their words, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize
from shopsignal.llm.words import hashed_words, mix, sliced, text_buffers, windows
from shopsignal.session import ship_package

MAX_DOCUMENTS = 10
LEAST_WORDS = 50
SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\x0c\r"
_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    for batch in sliced([pa.record_batch({"text": texts})], "text"):
        yield batch.column("text")


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive ``bounds``."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat = lines.flatten()
    wordy = pc.binary_length(pc.ascii_trim(flat, _SPACE)).to_numpy() > 0
    text = np.repeat(np.arange(len(lines)), pc.list_value_length(lines).to_numpy())[wordy]
    codes = flat.dictionary_encode().indices.to_numpy().astype(np.int64)[wordy]
    first = np.unique(text * (len(flat) + 1) + codes, return_index=True)[1]
    return np.bincount(text, minlength=len(lines)) - np.bincount(text[first], minlength=len(lines))


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that lie in a window of ``size`` words found twice or more in it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:])
    names = windows(hashes, size)[inside] ^ mix(text[inside].astype(np.uint64))
    _, which, counts = np.unique(names, return_inverse=True, return_counts=True)
    at = inside[counts[which] > 1]
    covered = np.zeros(len(hashes), bool)
    for i in range(size):
        covered[at + i] = True
    return _per_text(covered, bounds)


def _figures_batch(texts: pa.Array) -> pa.Array:
    parts = []
    for part in _slices(texts):
        words = hashed_words(part)
        data, offsets = text_buffers(part)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        symbols = np.isin(data, np.frombuffer(SYMBOLS.encode(), np.uint8))
        parts.append(np.stack([
            np.diff(words.bounds), _per_text(points[words.ends] - points[words.starts], words.bounds),
            _per_text(symbols, offsets), _repeated_lines(part), _repeated_words(words.hashes, words.bounds)]))
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(_FIGURES), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], _FIGURES)


def _lines_batch(texts: pa.Array) -> pa.Array:
    """Place, hash and number of words of every line that has a word."""
    parts = []
    for part in _slices(texts):
        words = hashed_words(part, lower=True)
        data, offsets = text_buffers(part)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        text = np.repeat(np.arange(len(part)), np.diff(words.bounds))
        place = breaks[words.starts] - breaks[offsets[text]]
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(place) != 0)
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(text)))
        order = np.arange(len(text)) - np.repeat(heads, sizes)
        scrambled = mix(words.hashes ^ mix(order.astype(np.uint64) + np.uint64(1)))
        hashes = np.add.reduceat(scrambled, heads) if len(heads) else scrambled
        rows = pa.StructArray.from_arrays(
            [pa.array(place[heads].astype(np.int32)), pa.array(hashes.view(np.int64)), pa.array(sizes.astype(np.int32))],
            ["place", "line", "words"])
        ends = np.searchsorted(text[heads], np.arange(len(part) + 1)).astype(np.int32)
        parts.append(pa.ListArray.from_arrays(pa.array(ends), rows))
    kind = pa.list_(pa.struct([("place", pa.int32()), ("line", pa.int64()), ("words", pa.int32())]))
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def text_figures(docs: DataFrame) -> DataFrame:
    """Add ``figures`` of ``text``: words, characters in words, symbols, repeated lines and repeated words.

    ``n_dup_lines`` counts lines with a word that equal an earlier one, ``n_repeat_words``
    words in three-word windows that the text holds twice or more. A null text is empty.
    """
    ship_package(docs.sparkSession)
    kind = f"struct<{','.join(f'{name}:bigint' for name in _FIGURES)}>"
    return docs.withColumn("figures", F.arrow_udf(_figures_batch, kind)("text"))


def frequent_lines(pages: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """page, places: lines of each of ``pages`` (page, host, text) that over ``max_documents`` pages of its host share.

    ``places`` holds each line's place from 0 and its number of words. Rows with the same ``page`` are copies
    and count once.
    """
    ship_package(pages.sparkSession)
    lines = F.arrow_udf(_lines_batch, "array<struct<place:int,line:bigint,words:int>>")
    found = pages.select("page", "host", F.explode(lines("text")).alias("found")).select(
        "page", F.xxhash64("host", "found.line").alias("line"), F.struct("found.place", "found.words").alias("at"))
    found = materialize(found.groupBy("line", "page").agg(F.collect_set("at").alias("places")), "host-lines")
    often = found.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).select("line")
    return found.join(often, "line").groupBy("page").agg(F.flatten(F.collect_list("places")).alias("places"))


def judge(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
          least_words: int = LEAST_WORDS, least_share: float = 0.5) -> DataFrame:
    """``docs`` without boilerplate lines in ``text``, with ``figures``, ``base_failed``, ``n_removed`` and ``kept``.

    A document fails the base rules with fewer than ``least_words`` words or if over half of them repeat in it. It is
    depleted if removal of lines that over ``max_documents`` different documents of its ``host`` share leaves fewer
    than ``least_words`` or less than ``least_share`` of its words. ``kept`` is false for both. All rows come back:
    equal texts of a host are one document and get the same verdict, rows without a host form one host, and a null
    text is empty. Input columns with the added names are replaced.
    """
    docs = docs.drop("figures", "base_failed", "n_removed", "kept")
    named = docs.withColumns({"_host": F.coalesce(F.xxhash64(host, F.isnull(host)), F.lit(0)),
                              "_text": F.coalesce("text", F.lit(""))})
    page = F.xxhash64("_host", "_text").alias("page")
    removed = frequent_lines(named.select(page, F.col("_host").alias("host"), "text"), max_documents)
    removed = removed.withColumnsRenamed({"page": "_page", "places": "_places"})
    judged = text_figures(named.withColumn("_page", page)).drop("_host", "_text").join(removed, "_page", "left")
    total, repeated = F.col("figures.n_words"), F.col("figures.n_repeat_words")
    gone = F.coalesce(F.aggregate("_places", F.lit(0).cast("long"), lambda n, at: n + at["words"]), F.lit(0).cast("long"))
    left = total - F.col("n_removed")
    places = F.col("_places.place")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains(places, i)), "\n")
    return (judged.withColumns({"base_failed": (total < least_words) | (2 * repeated > total), "n_removed": gone})
            .withColumn("kept", ~F.col("base_failed") & (left >= least_words) & (left >= least_share * total))
            .withColumn("text", F.when(F.col("_places").isNull(), F.col("text")).otherwise(rest))
            .select(*docs.columns, "figures", "base_failed", "n_removed", "kept"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdict for every document, with its source as host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *[f"figures.{name}" for name in _FIGURES], "base_failed", "kept", "n_removed")
