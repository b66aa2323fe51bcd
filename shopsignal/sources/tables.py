"""Readers and writers of the workload's tables.

Each raw table has a declared schema. Readers select the declared columns by
name, so Parquet scans prune to what a job uses and a missing required column
is reported by name instead of failing deep inside a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

# Declared layout of every raw table: (column, type, required).
TABLE_LAYOUTS: dict[str, list[tuple[str, T.DataType, bool]]] = {
    "user_ratings": [("seq", L, True), ("user_id", S, True), ("product_id", S, True),
                     ("rating", S, True), ("normalized_rating", D, False),
                     ("time", L, False), ("category", S, False)],
    "listings": [("seq", L, True), ("product_id", S, True), ("description", S, True),
                 ("price", D, True), ("category", S, False), ("rating", D, False)],
    "purchases": [("seq", L, True), ("user_id", S, True), ("product_id", S, True),
                  ("rating", D, True), ("helpfulness", D, True), ("price", D, True),
                  ("time", L, True), ("amount", D, False)],
    "dump_lines": [("line_no", L, True), ("line", S, True)],
    "cf_scores": [("user_id", S, True), ("product_id", S, True), ("predicted_rating", D, True)],
    "topic_messages": [("key", T.BinaryType(), True), ("value", T.BinaryType(), True),
                       ("topic", S, True), ("partition", I, True), ("offset", L, True),
                       ("timestamp", T.TimestampType(), True)],
    "rec_requests": [("request_id", L, True), ("user_id", S, True), ("n", I, True),
                     ("candidates", T.ArrayType(S), True),
                     ("requested_at", T.TimestampType(), True)],
}


# Column spellings accepted from upstream exports, mapped to the library's names.
COLUMN_ALIASES = {
    "userId": "user_id", "productId": "product_id", "predictedRating": "predicted_rating",
    "profileName": "profile_name", "normalizedRating": "normalized_rating",
}


def standardize(df: DataFrame, kind: str | None = None) -> DataFrame:
    """Rename camelCase id columns to snake_case and cast ids to text.

    For neighbour edges (``kind='neighbours'``) a ``cb_score`` column is taken
    as the similarity score when ``similarity_score`` is absent.
    """
    renames = {c: COLUMN_ALIASES[c] for c in df.columns
               if c in COLUMN_ALIASES and COLUMN_ALIASES[c] not in df.columns}
    if kind == "neighbours" and "similarity_score" not in df.columns and "cb_score" in df.columns:
        renames["cb_score"] = "similarity_score"
    out = df.withColumnsRenamed(renames) if renames else df
    ids = [c for c in out.columns if c.endswith("_id") or c.endswith("product_id")]
    return out.withColumns({c: F.col(c).cast("string") for c in ids}) if ids else out


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def schema_of(name: str, all_text: bool = False) -> T.StructType:
    """Declared schema of a table; ``all_text`` makes every column a string."""
    return T.StructType([T.StructField(c, S if all_text else t, True)
                         for c, t, _ in TABLE_LAYOUTS[name]])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check required columns, cast to the declared types, add absent optional ones."""
    have = set(df.columns)
    layout = TABLE_LAYOUTS[name]
    missing = [c for c, _, req in layout if req and c not in have]
    if missing:
        raise MissingColumnsError(f"table {name!r} lacks required column(s): {', '.join(missing)}")
    cols = []
    for c, t, _ in layout:
        if c in have:
            src = df.schema[c].dataType
            if src == t:
                cols.append(F.col(c))
            elif isinstance(src, T.StringType):
                # Text from CSV: unparsable values become null for cleaning to judge.
                cols.append(F.col(c).try_cast(t).alias(c))
            else:
                cols.append(F.col(c).cast(t).alias(c))
        else:
            cols.append(F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and conform it to the declared layout.

    Tables without a declared layout are read as they are.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, name) if name in TABLE_LAYOUTS else df


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Header CSV of a raw table: every field read as text, then cast by name.

    Reading as text keeps leading zeros in ids and lets cleaning decide what a
    bad value is; the header is matched by name, not by position.
    """
    raw = (spark.read.option("header", True).option("escape", '"')
           .option("mode", "PERMISSIVE").csv(path))
    return conform(raw, name)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partitions: int | None = None) -> None:
    """Write a table, replacing any earlier output at ``path``.

    ``overwrite`` replaces the folder as a whole, so a rerun never appends
    to a partial table.
    """
    out = df.repartition(partitions) if partitions else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.parquet(path)
