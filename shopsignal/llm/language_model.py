"""A class-based bigram language model, trained and applied over whole corpora.

Exchange clustering puts the commonest words into classes: each word in turn
moves to the class that makes the training text most likely under the bigrams
of classes. Every rarer word then joins the class that gains most by it, judged by
the same measure from the classes before and after its uses. A text's probability
is that of its sequence of classes times that of each word within its class.

Word counts, class bigrams and classes come from all training documents. Only
tables bounded by the number of clustered words reach the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import hashed_words, sliced
from shopsignal.session import ship_package

CLUSTERED = 600
CLASSES = 30
SWEEPS = 8
_HELD_WORDS = 8_000_000
# Words of the texts that are looked up together, give or take one slice or text.
CHUNK_WORDS = 4_000_000
# Words are named by 58 bits of their hash; the low bits hold a neighbour's class where needed.
_NAME = ~np.uint64(63)
_END = np.uint64(0x5851F42D4C957F2D) & _NAME


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of a batch, each text followed by its end, and the texts' bounds."""
    words = hashed_words(batch.column("text"), lower=True)
    names = np.insert(words.hashes & _NAME, words.bounds[1:], _END)
    return names, words.bounds + np.arange(len(words.bounds))


def _counted(batches: Iterator[pa.RecordBatch], names: list[str], values) -> Iterator[pa.RecordBatch]:
    """Distinct values of a partition with their counts; ``values`` gives the values of a batch."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        distinct, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(distinct.view(np.int64)), pa.array(counts)], names)

    for batch in sliced(batches, "text"):
        held.append(values(batch))
        size += len(held[-1])
        if size > _HELD_WORDS:
            yield flush()
            held, size = [], 0
    if held:
        yield flush()


def chunks(docs: DataFrame, most: int = CHUNK_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, held_out) in chunks of about ``most`` words, each with a list of its words.

    Rows with a ``word`` say at which ``place`` of the chunk's list it stands and
    how often training documents use it there (``n``). The others are the
    documents, their words given by ``places`` (32 bits each). Write the result
    before use: chunks are named anew whenever it is computed.
    """
    def rows(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        name = int.from_bytes(os.urandom(8), "little", signed=True)
        words, places = np.unique(np.concatenate([names for _, names, _ in held]), return_inverse=True)
        places = places.astype(np.uint32)
        uses, at = np.zeros(len(words), np.int64), 0
        for batch, names, bounds in held:
            here = places[at:at + len(names)]
            at += len(names)
            trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            uses += np.bincount(here[np.repeat(trains, np.diff(bounds))], minlength=len(words))
            texts = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(4 * bounds.astype(np.int64)), pa.py_buffer(here)])
            yield table(name, batch.num_rows, doc_id=batch.column("doc_id"), held_out=batch.column("held_out"),
                        places=texts.cast(pa.binary()))
        for a in range(0, len(words), 1 << 16):
            part = slice(a, a + (1 << 16))
            size = len(words[part])
            yield table(name, size, word=pa.array(words[part].view(np.int64)), n=pa.array(uses[part]),
                        place=pa.array(np.arange(a, a + size, dtype=np.int32)))

    def table(name: int, size: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["chunk"] = pa.array(np.full(size, name))
        return pa.record_batch([columns.get(f.name, pa.nulls(size, f.type)) for f in schema], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in sliced(batches, "text"):
            names, bounds = _tokens(batch)
            if held and size + len(names) > most:
                yield from rows(held)
                held, size = [], 0
            held.append((batch.select(["doc_id", "held_out"]), names, bounds))
            size += len(names)
        if held:
            yield from rows(held)

    schema = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()),
                        ("places", pa.binary()), ("word", pa.int64()), ("n", pa.int64()), ("place", pa.int32())])
    return on_batches(docs.select("doc_id", "held_out", "text"), run,
                      "chunk long, doc_id long, held_out boolean, places binary, word long, n long, place int")


def class_bigrams(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each of ``words`` (sorted) follows each other one; the last row and column stand for the rest.

    A text follows the end of another one.
    """
    size = len(words) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in sliced(batches, "text"):
            which = _index(words, _tokens(batch)[0])
            total += np.bincount(which * size + np.roll(which, -1), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "n": total[cells]})

    cells = on_batches(docs.select("text"), run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = cells.toArrow()
    out = np.zeros(size * size, np.int64)
    out[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    return out.reshape(size, size)


def _index(words: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Place of each name in the sorted ``words``, or their number where it isn't one of them."""
    if not len(words):
        return np.zeros(len(names), np.int64)
    at = np.minimum(np.searchsorted(words, names), len(words) - 1)
    return np.where(words[at] == names, at, len(words))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each word by exchange clustering; the last row and column keep a class of their own."""
    n = len(bigrams) - 1
    order = np.argsort(-bigrams.sum(axis=1)[:n], kind="stable")
    of = np.empty(n + 1, np.int64)
    of[order] = np.arange(n) % classes
    of[n] = classes
    member = np.eye(classes + 1, dtype=np.int64)
    for _ in range(sweeps):
        moved = 0
        onehot = member[of]
        between = onehot.T @ bigrams @ onehot
        for word in order:
            old = of[word]
            own = bigrams[word, word]
            after = np.bincount(of, bigrams[word], classes + 1).astype(np.int64)
            before = np.bincount(of, bigrams[:, word], classes + 1).astype(np.int64)
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            gain = (_xlogx(between + after) - _xlogx(between)).sum(axis=1)
            gain += (_xlogx(between + before[:, None]) - _xlogx(between)).sum(axis=0)
            inner = between.diagonal()
            gain += _xlogx(inner + after + before + own) + _xlogx(inner) - _xlogx(inner + after) - _xlogx(inner + before)
            gain -= _xlogx(rows + after.sum() + own) - _xlogx(rows)
            gain -= _xlogx(columns + before.sum() + own) - _xlogx(columns)
            new = int(np.argmax(gain[:classes]))
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            of[word] = new
            moved += new != old
        if not moved:
            break
    return of


def joining_gain(after: np.ndarray, before: np.ndarray, own: np.ndarray, between: np.ndarray) -> np.ndarray:
    """What each class gains in log-likelihood, up to a constant per word, if a word of the rest joins it.

    ``after`` and ``before`` count the classes next to each word (by rows), ``own``
    the times it follows itself. ``between`` holds the bigrams of classes; its
    last row and column are the rest, the words themselves included.
    """
    rest = len(between) - 1
    inner, uses = between.diagonal()[:rest], between.sum(axis=1)[:rest]
    gain = _xlogx(inner + after[:, :rest] + before[:, :rest] + own[:, None]) - _xlogx(inner)
    gain -= 2 * (_xlogx(uses + (after.sum(axis=1) + own)[:, None]) - _xlogx(uses))
    for here, there, table in ((after, before, between), (before, after, between.T)):
        # The word's own uses leave the rest first.
        left = table[:rest, rest] - there[:, :rest]
        gain += _xlogx(left + here[:, rest:]) - _xlogx(left)
        word, neighbour = np.nonzero(here[:, :rest])
        if len(word):
            cells = table[:rest, neighbour].T
            more = _xlogx(cells + here[word, neighbour][:, None]) - _xlogx(cells)
            more[np.arange(len(word)), neighbour] = 0
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            gain[word[first]] += np.add.reduceat(more, first)
    return gain


def other_words(docs: DataFrame, words: np.ndarray, of: np.ndarray, between: np.ndarray) -> DataFrame:
    """word, class of every word that isn't one of ``words``: the class that gains most by it."""
    size = len(between)
    rest = size - 1

    def values(batch: pa.RecordBatch) -> np.ndarray:
        """Words with the class after them, that before them, or the mark of a word that follows itself."""
        names = _tokens(batch)[0]
        found = of[_index(words, names)]
        rare = found == rest
        again = names == np.roll(names, -1)
        after = np.where(again, 2 * size, np.roll(found, -1))[rare].astype(np.uint64)
        first = rare & ~np.roll(again, 1)
        return np.concatenate([names[rare] | after, names[first] | (size + np.roll(found, 1)[first]).astype(np.uint64)])

    def place(names: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        word = names & _NAME
        new = np.append(True, word[1:] != word[:-1])
        cells = (np.cumsum(new) - 1) * 64 + (names & ~_NAME).astype(np.int64)
        counts = np.bincount(cells, n, 64 * new.sum()).astype(np.int64).reshape(-1, 64)
        gain = joining_gain(counts[:, :size], counts[:, size:2 * size], counts[:, 2 * size], between)
        return pa.record_batch({"word": word[new].view(np.int64), "class": gain.argmax(axis=1).astype(np.int32)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, n = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            names = np.append(names, batch.column("next").to_numpy().view(np.uint64))
            n = np.append(n, batch.column("n").to_numpy())
            # The last word may go on in the next batch.
            whole = int(np.argmax(names & _NAME == names[-1] & _NAME)) if len(names) else 0
            if whole:
                yield place(names[:whole], n[:whole])
                names, n = names[whole:], n[whole:]
        if len(names):
            yield place(names, n)

    counts = on_batches(docs.select("text"), lambda x: _counted(x, ["next", "n"], values), "next long, n long")
    dealt = counts.repartition(F.col("next").bitwiseAND(F.lit(-64))).sortWithinPartitions("next")
    return on_batches(dealt, run, "word long, class int")


def score(docs: DataFrame, held_out: Column, clustered: int = CLUSTERED, classes: int = CLASSES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from rows that aren't ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (an
    add-one unigram model) and score, both as log10 probabilities of the text. An
    unseen word gets an equal part of the probability of all unseen words. A
    null text counts as empty. There can be 30 ``classes`` at most.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       held_out.alias("held_out"))
    training = docs.where("not held_out")
    chunked = materialize(chunks(docs), "word-chunks")
    uses = chunked.where("word is not null")
    counts = materialize(uses.groupBy("word").agg(F.sum("n").alias("c")).where("c > 0"), "word-counts")
    total = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("v"), F.count_if(F.col("c") == 1).alias("once"),
                       F.count_if(F.col("c") == 2).alias("twice")).first()
    n, distinct = total["n"] or 0, total["v"]
    unseen = (total["once"] + 1) / (n + 2)
    kinds = max(1.0, total["once"] ** 2 / (2 * (total["twice"] + 1)))

    # The end of a text is always among the clustered words.
    ends = F.col("word") == F.lit(int(_END.astype(np.int64)))
    top = counts.orderBy(F.desc(ends), F.desc("c"), "word").limit(clustered).toArrow().column("word").to_numpy()
    top = np.sort(top.view(np.uint64))
    bigrams = class_bigrams(training, top)
    of = exchange(bigrams, classes)
    member = np.eye(classes + 1, dtype=np.int64)[of]
    others = other_words(training, top, of, member.T @ bigrams @ member)
    named = spark.createDataFrame(pa.table({"word": top.view(np.int64), "class": of[:-1].astype(np.int32)}))
    table = materialize(counts.join(others.union(named.select("word", F.col("class").cast("int"))), "word"), "word-classes")
    sums = np.ones(classes)
    for row in table.groupBy("class").agg(F.sum("c").alias("c")).collect():
        sums[row["class"]] = row["c"]
    end = int(of[_index(top, np.array([_END]))[0]]) if len(top) else 0

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        """Classes and counts of one chunk's texts from the table of its words."""
        if not left.num_rows:
            return schema.empty_table()
        left = left.combine_chunks()
        texts = left.column("places").combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] // 4
        at = np.frombuffer(texts.buffers()[2], np.uint32, bounds[-1])[bounds[0]:]
        bounds = bounds - bounds[0]
        c, kind = np.zeros(at.max() + 1, np.int64), np.full(at.max() + 1, 255, np.uint8)
        known = right.column("place").to_numpy()
        c[known], kind[known] = right.column("c").to_numpy(), right.column("class").to_numpy()
        base = np.log10((c + 1) / (n + distinct + 1))
        inside = np.full(len(c), np.log10(unseen / kinds))
        inside[known] = np.log10(c[known] / sums[kind[known]] * (1 - unseen))
        cells = [np.add.reduceat(x[at], bounds[:-1]) for x in ((c > 0).astype(np.int64), base, inside)]
        found = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(kind[at])])
        return pa.table([left.column("doc_id"), left.column("held_out"), pa.array(np.diff(bounds)),
                         *map(pa.array, cells), found.cast(pa.binary())], schema=schema)

    columns = {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
               "base_score": pa.float64(), "inside": pa.float64(), "classes": pa.binary()}
    schema = pa.schema(list(columns.items()))
    ship_package(spark)
    texts = chunked.where("places is not null").select("chunk", "doc_id", "held_out", "places")
    known = uses.join(table, "word").select(F.col("chunk").alias("of"), "place", "c", "class")
    placed = materialize(texts.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(
        look_up, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, inside double, "
                 "classes binary"), "class-texts")
    follows = _transitions(placed.where("not held_out").select("classes"), classes, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums_ = [follows[_pairs(x.as_buffer(), end)].sum() for x in batch.column("classes")]
            values = batch.column("inside").to_numpy() + np.array(sums_, np.float64)
            yield pa.record_batch([*[batch.column(name) for name in list(columns)[:5]], pa.array(values)],
                                  [*list(columns)[:5], "score"])

    scored = on_batches(placed, run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                     "score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         "base_score", "score")


def _pairs(classes: pa.Buffer, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each known word's class after that of the known word before it; texts follow an end."""
    found = np.frombuffer(classes, np.uint8)
    found = found[found != 255]
    return np.append(np.uint8(end), found[:-1])[:len(found)], found


def _transitions(texts: DataFrame, size: int, end: int) -> np.ndarray:
    """log10 probability of each class after each other one, drawn towards its overall share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column("classes"):
                before, now = _pairs(text.as_buffer(), end)
                total += np.bincount(before.astype(np.int64) * size + now, minlength=len(total))
        yield pa.record_batch({"cell": np.arange(len(total)), "n": total})

    counts = np.zeros(size * size)
    for row in on_batches(texts, run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    counts = counts.reshape(size, size)
    share = (counts.sum(axis=0) + 1e-3) / (counts.sum() + 1e-3 * size)
    return np.log10((counts + 10 * share) / (counts.sum(axis=1, keepdims=True) + 10))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents; a seventh of them, by the CRC-32 of their id as text, isn't learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out)
