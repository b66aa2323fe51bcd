"""Token ids in Arrow stream files of equal-length sequences.

A file is an Arrow IPC stream whose record batches hold, for each sequence, a
fixed-size list of token ids, a fixed-size list of mask bits (false where the
last sequence of a file is padded) and the documents that begin in it. Fixed-size
lists lie in one buffer, so a reader that maps the file into memory reaches
sequence ``i`` without copying or decoding anything.

Documents follow each other in ascending order, within a file and from one
file to the next.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.llm.encoder import encoded, tokenizer_file
from shopsignal.llm.tasks import on_batches
from shopsignal.llm.words import sliced
from shopsignal.session import checkpoint_dir

LENGTH = 2048
_BATCH = 256


def file_schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([
        ("input_ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
        ("attention_mask", pa.list_(pa.bool_(), length)),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_starts", pa.list_(pa.int32())),
    ])


class _SequenceWriter:
    """Cuts a run of documents into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype = length, dtype
        self.schema = file_schema(length, dtype)
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.ids, self.held = [], 0
        self.docs: list[tuple[int | None, int]] = []
        self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.held))
        full = self.length * _BATCH
        while len(ids):
            part, ids = ids[:full - self.held], ids[full - self.held:]
            self.ids.append(part)
            self.held += len(part)
            self.total += len(part)
            if self.held == full:
                self._flush()

    def _flush(self) -> None:
        if not self.held:
            return
        rows = -(-self.held // self.length)
        values = np.zeros(rows * self.length, self.dtype)
        values[:self.held] = np.concatenate(self.ids)
        mask = np.arange(len(values)) < self.held
        at = np.array([position for _, position in self.docs], np.int64)
        cuts = pa.array(np.searchsorted(at, np.arange(rows + 1) * self.length), pa.int32())
        ids = pa.array([doc for doc, _ in self.docs], pa.int64())
        starts = pa.array(at % self.length, pa.int32())
        self.writer.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(values), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length),
            pa.ListArray.from_arrays(cuts, ids), pa.ListArray.from_arrays(cuts, starts),
        ], schema=self.schema))
        self.ids, self.held, self.docs = [], 0, []

    def close(self) -> None:
        self._flush()
        self.writer.close()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      length: int = LENGTH) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``path`` and list the files.

    Documents are dealt to files by ranges of doc_id; each ends with
    ``end_id``. Null texts count as empty; null ids come first. Rows of one id
    are in order of their texts' hashes and may fill several files. Returns one row
    per file: position, file, n_tokens. A repeated task writes a file of its
    own name, and only the listed files belong to the result.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in sliced(batches, "text"):
            texts, dtype = encoded(batch.column("text"), tokenizer)
            if writer is None:
                first = batch.column("_part")[0].as_py()
                name = f"{path}/part-{first:06d}-{uuid.uuid4().hex}.arrow"
                files, where = pafs.FileSystem.from_uri(name)
                files.create_dir(where.rpartition("/")[0], recursive=True)
                sink = files.open_output_stream(where)
                writer = _SequenceWriter(sink, length, dtype)
            end = np.array([end_id], dtype)
            for doc, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                writer.add(doc, np.concatenate([np.frombuffer(ids, dtype), end]))
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"position": [first], "file": [name], "n_tokens": [writer.total]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.col("_hash")]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_hash"))
               .repartitionByRange(parts, *order).sortWithinPartitions(*order)
               .withColumn("_part", F.spark_partition_id()))
    listed = on_batches(ordered, write, "position long, file string, n_tokens long")
    manifest = f"{path}/files"
    listed.write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def open_sequences(file: str) -> pa.Table:
    """All sequences of a token file; a local file is mapped, not read."""
    files, where = pafs.FileSystem.from_uri(file)
    local = isinstance(files, pafs.LocalFileSystem)
    return pa.ipc.open_stream(pa.memory_map(where) if local else files.open_input_file(where)).read_all()


def _documents(file: str) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Documents of a token file, one at a time, as pieces of their ids."""
    files, where = pafs.FileSystem.from_uri(file)
    current, pieces = None, None
    with files.open_input_file(where) as source:
        for batch in pa.ipc.open_stream(source):
            length = batch.schema.field("input_ids").type.list_size
            ids = batch.column("input_ids").flatten().to_numpy()
            ids = ids[:batch.column("attention_mask").flatten().true_count]
            starts, docs = batch.column("doc_starts"), batch.column("doc_ids").flatten().to_pylist()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(starts.offsets.to_numpy()))
            at = starts.flatten().to_numpy() + rows * length
            if pieces is not None:
                pieces.append(ids[:at[0] if len(at) else len(ids)])
            for doc, a, b in zip(docs, at, [*at[1:], len(ids)], strict=False):
                if pieces is not None:
                    yield current, pieces
                current, pieces = doc, [ids[a:b]]
    if pieces is not None:
        yield current, pieces


def read_documents(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it. The checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rows, start = [], row["start"]
                for doc, pieces in _documents(row["file"]):
                    size, check = sum(map(len, pieces)), 0
                    for piece in pieces:
                        check = zlib.crc32(piece.astype("<u4"), check)
                    rows.append((doc, start, size, check))
                    start += size
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, so this ordered window is small.
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return on_batches(placed.repartition(parts, "position"), read,
                      "doc_id long, start long, n_tokens long, ids_crc32 long")


def export_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents' byte-level token ids, each ended by id 2, and describe the files' content."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_documents(write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"), end_id=2))
