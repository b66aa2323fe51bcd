"""Exact top-k search by inner product, accumulated term at a time.

Vectors are sparse rows of integer weights. A task holds a block of candidate
rows as postings (one array of weights per term). Each query row scatters its
non-zero terms into a dense array of scores, one term after the other, and the
best k are selected from that array. Every pair of a query block and a
candidate block is one small task; their short lists are merged at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.session import ship_package

CANDIDATE_ROWS = 8192
QUERY_ROWS = 2048


def integer_vectors(rows: DataFrame, vector: str, scale: int = 256) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component; rows with null or non-finite ones go."""
    values = F.transform(vector, lambda x: x.cast("double"))
    usable = F.col(vector).isNotNull() & F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return (rows.where(F.coalesce(usable, F.lit(False)))
            .select(F.col("vec_id").cast("long"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("long")).alias("weights")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of a list column as an integer matrix; shorter vectors end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def top_in_block(queries: tuple[np.ndarray, np.ndarray], ids: np.ndarray, postings: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """(query, candidate, score) of each query's k best rows; ties go to the smaller id.

    ``ids`` ascend, and ``postings`` has one row of weights per term.
    """
    found = []
    for query, row in zip(*queries, strict=True):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(row):
            scores += row[term] * postings[term]
        keep = ids != query
        ours, rows = scores[keep], ids[keep]
        if len(ours) > k:
            least = np.partition(ours, len(ours) - k)[len(ours) - k]
            above, equal = np.flatnonzero(ours > least), np.flatnonzero(ours == least)
            best = np.concatenate([above, equal[:k - len(above)]])
            ours, rows = ours[best], rows[best]
        found += [(int(query), int(i), int(s)) for i, s in zip(rows, ours, strict=True)]
    return found


def search(vectors: DataFrame, is_query: Column, k: int = 5, candidate_rows: int = CANDIDATE_ROWS,
           query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` best other rows of ``vectors`` (vec_id, weights) for each row where ``is_query`` holds.

    Returns query_id, rank (from 1), vec_id, score. Scores are exact 64-bit
    integers. A null id or weight row takes no part. Each query id is answered
    once, for the smallest of its weight rows if it is repeated; as candidates
    all rows of a repeated id count, but for queries of the same id.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("weights").isNotNull())
    count = rows.count()
    blocks = -(-count // candidate_rows) or 1
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("weights").alias("weights"))
    query_blocks = -(-asked.count() // query_rows) or 1
    dealt = F.xxhash64("vec_id")
    candidates = rows.select(
        "vec_id", "weights", F.lit(False).alias("asks"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    queries = asked.select(
        "vec_id", "weights", F.lit(True).alias("asks"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.pmod(dealt, F.lit(query_blocks)).cast("int").alias("query_block"))

    def run(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(group).combine_chunks()
        weights = table.column("weights").combine_chunks()
        width = int(np.diff(weights.offsets.to_numpy()).max(initial=0))
        ids, matrix = table.column("vec_id").to_numpy(), _matrix(weights, width)
        asks = table.column("asks").to_numpy()
        order = np.argsort(ids[~asks], kind="stable")
        postings = np.ascontiguousarray(matrix[~asks][order].T)
        found = top_in_block((ids[asks], matrix[asks]), ids[~asks][order], postings, k)
        columns = zip(*found, strict=True) if found else [[]] * 3
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    # Block sizes are fixed, so a group holds a bounded number of rows.
    ship_package(vectors.sparkSession)
    best = (candidates.unionByName(queries).groupBy("block", "query_block")
            .applyInArrow(run, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th embedding, its five best other embeddings by integer inner product."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return search(integer_vectors(rows, "embedding"), F.col("vec_id") % 50 == 0)
