"""Shards of bounded size by extendible hashing.

Rows are dealt by the leading bits of a hash. The directory starts with one
bucket for all rows; a bucket over the byte limit, and only such a bucket, splits
on the next bit until every bucket fits. Each bucket is a shard.

The first half of the hash comes from the row's id. The second half comes from
the row's place in the input and is reached only where many rows share an id,
so that even one id with a third of all rows splits into shards that fit.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.grouping import materialize
from shopsignal.session import checkpoint_dir

LIMIT = 32 << 20
_DEEPEST = 62


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")


def directory(rows: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """Buckets of ``rows`` (_hash, _bytes), in levels of (bits, table of cell and depth).

    A cell is a prefix of ``bits`` bits; ``depth`` says how many of them its
    bucket uses. Later levels go deeper where one cell alone is over the limit.
    """
    total = rows.agg(F.sum("_bytes")).first()[0] or 0
    shallow, bits = 0, min(_DEEPEST, 5 + max(0, math.ceil(math.log2(max(1, total) / limit))))
    levels, pending = [], rows
    while True:
        cells = materialize(pending.groupBy(_prefix(bits).alias("cell"))
                            .agg(F.sum("_bytes").alias("size"), F.count(F.lit(1)).alias("n")), "shard-cells")
        # A few cells per shard, each counted in every bucket that could hold it.
        spread = cells.select("cell", "size", "n", F.explode(F.sequence(F.lit(shallow), F.lit(bits))).alias("depth"))
        spread = spread.withColumn("bucket", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        fits = (F.sum("size") <= limit) | (F.sum("n") == 1) | (F.first("depth") == _DEEPEST)
        buckets = spread.groupBy("depth", "bucket").agg(fits.alias("fits")).where("fits")
        leaves = spread.join(buckets, ["depth", "bucket"]).groupBy("cell").agg(F.min("depth").alias("depth"))
        levels.append((bits, leaves))
        over = cells.join(leaves, "cell", "left_anti").select("cell")
        if over.isEmpty():
            return levels
        pending = pending.withColumn("cell", _prefix(bits)).join(over, "cell", "left_semi").drop("cell")
        shallow, bits = bits + 1, min(_DEEPEST, bits + 10)


def with_shards(docs: DataFrame, limit: int = LIMIT, place: Column | None = None) -> DataFrame:
    """Add ``shard`` to ``docs`` (doc_id, text, ...): 1 followed by the bits of the row's bucket.

    The texts of a shard hold at most ``limit`` UTF-8 bytes, unless it is a
    single text. Null texts count no bytes; null ids hash alike. ``place`` is a long
    that differs between rows of one id and is the same at every read. Without it the
    rows are written with their hashes first, since their order changes when input is read again.
    An input column ``shard`` or ``n_bytes`` is replaced.
    """
    half = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id() if place is None else place), 32)
    by_id = F.xxhash64(F.col("doc_id")).bitwiseAND(F.lit(-(1 << 32)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.withColumns({"_hash": by_id.bitwiseOR(half), "_bytes": size}).drop("shard", "n_bytes")
    if place is None:
        rows = materialize(rows, "hashed-rows")
    levels = directory(rows.select("_hash", "_bytes"), limit)
    for i, (bits, leaves) in enumerate(levels):
        named = leaves.select(F.col("cell").alias("_cell"), F.col("depth").alias(f"_depth{i}"))
        rows = rows.withColumn("_cell", _prefix(bits)).join(named, "_cell", "left").drop("_cell")
    depth = F.coalesce(*[F.col(f"_depth{i}") for i in range(len(levels))])
    rows = rows.withColumn("_depth", depth)
    bucket = F.expr("case when _depth = 0 then 0L else shiftrightunsigned(_hash, 64 - _depth) end")
    return (rows.withColumn("shard", F.expr("shiftleft(1L, _depth)").bitwiseOR(bucket))
            .drop("_hash", "_depth", *[f"_depth{i}" for i in range(len(levels))])
            .withColumnRenamed("_bytes", "n_bytes"))


def write_shards(docs: DataFrame, path: str, limit: int = LIMIT, place: Column | None = None) -> DataFrame:
    """Write ``docs`` to one folder per shard under ``path`` and read them back."""
    rows = with_shards(docs, limit, place)
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.parquet(path)


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents in shards of at most 32 MB of text; doc_id, shard and n_bytes of each."""
    path = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # Parquet names each row by its file and its place there.
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    return write_shards(docs, path, place=place).select("doc_id", F.col("shard").cast("long"), "n_bytes")
