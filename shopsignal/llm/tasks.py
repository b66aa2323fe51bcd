"""Arrow functions of this package run over DataFrames, with the package's code sent along."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsignal.session import ship_package


_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNSET = f"{64 << 20}b"


def _prepare(spark: SparkSession) -> None:
    """Send the code along and, where the session leaves Spark's own limit, keep Arrow batches under 8 MB.

    Texts can be long, and the tasks of an executor share its memory.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT) == _UNSET:
        spark.conf.set(_BATCH_LIMIT, "8m")


def on_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``function`` over the record batches of each partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        # Python workers outlive their tasks, and would keep the memory of their largest batches.
        pa.default_memory_pool().release_unused()

    _prepare(df.sparkSession)
    return df.mapInArrow(run, schema)


def on_groups(df: DataFrame, keys: list[str], function: Callable, schema: str) -> DataFrame:
    """``function`` over the Arrow table of each group of ``keys``; callers keep groups small."""
    _prepare(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(function, schema)
