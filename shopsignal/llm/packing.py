"""Pack token ids into sequences of a fixed capacity by reciprocal-length classes.

Class ``k`` holds pieces of at most ``capacity // k`` tokens, and a sequence of
class ``k`` takes exactly ``k`` of them, so it can never overflow and needs no
search. What remains of a document after its full sequences is cut at the
largest ``capacity // k`` it reaches, again and again, until the rest is short;
such pieces fill their sequences but for a few tokens.

Each task packs the documents of its own partition and needs nothing from
others: no shuffle, and memory for one open sequence per class. At the end of
a partition the pieces of its unfinished sequences are joined end to end, so
only one sequence per partition stays partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.llm.encoder import encoded, tokenizer_file
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import sliced

CAPACITY = 2048
# A rest in this class or a higher one wastes under 1/17 of its own few tokens.
LAST_CUT = 16

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def cut_lengths(n: int, capacity: int = CAPACITY, last_cut: int = LAST_CUT) -> list[tuple[int, int]]:
    """(class, length) of the pieces of a document of ``n`` tokens, in order."""
    pieces = [(1, capacity)] * (n // capacity)
    rest = n % capacity
    while rest:
        k = capacity // rest
        size = capacity // (k + 1)
        if k >= last_cut or capacity - k * rest < k:
            pieces.append((k, rest))
            break
        pieces.append((k + 1, size))
        rest -= size
    return pieces


class _Packer:
    """Open sequences by class, and the pieces of finished ones."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, k: int, piece: tuple) -> None:
        """``piece``: doc_id, start, doc_tokens, ids."""
        held = self.open.setdefault(k, [])
        held.append(piece)
        if len(held) == k:
            self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.done.append((doc_id, start, len(ids), total, self.next_id, offset, ids.tobytes()))
            offset += len(ids)
        self.next_id += 1

    def finish(self) -> None:
        """Join the pieces of unfinished sequences end to end."""
        room, held = self.capacity, []
        for k in sorted(self.open):
            for doc_id, start, total, ids in self.open[k]:
                while len(ids):
                    part, ids = ids[:room], ids[room:]
                    held.append((doc_id, start, total, part))
                    start, room = start + len(part), room - len(part)
                    if not room:
                        self._close(held)
                        room, held = self.capacity, []
        if held:
            self._close(held)
        self.open = {}

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.done, strict=True) if self.done else [[]] * 7
        self.done = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of at most ``capacity`` ids.

    A document is its token ids and ``end_id``; a null text counts as empty.
    Returns one row per piece: doc_id, start (its document's ids before it),
    length, doc_tokens, sequence_id, offset in the sequence, and the ids as
    little-endian unsigned 32-bit integers. Pieces of a sequence lie in one
    partition.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for batch in sliced(batches, "text"):
            texts, dtype = encoded(batch.column("text"), tokenizer)
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                ids = np.append(np.frombuffer(text, dtype).astype("<u4"), np.uint32(end_id))
                start = 0
                for k, size in cut_lengths(len(ids), capacity):
                    packer.add(k, (doc, start, len(ids), ids[start:start + size]))
                    start += size
            yield packer.take()
        packer.finish()
        yield packer.take()

    return on_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of each piece by their unsigned CRC-32."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the word-level token ids of all documents, each ended by id 1."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return with_checksums(pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1))
