"""Structured Streaming jobs over the rating and recommendation topics.

Sources are a Kafka topic (``format("kafka")``, when the connector is on the
classpath) or a folder of message files with the same columns. Sinks are file
tables written with a checkpoint, which makes them exactly-once: a job that
stops and restarts resumes from the checkpoint without losing or repeating
rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.session import checkpoint_dir
from shopsignal.streaming import messages as msg


def read_messages(spark: SparkSession, source: str, path_or_servers: str, topic: str | None = None,
                  options: dict | None = None, starting: str = "earliest") -> DataFrame:
    """A stream of raw messages (key, value, topic, partition, offset, timestamp).

    ``source='kafka'`` subscribes to ``topic`` on the given bootstrap servers;
    ``source='files'`` reads a Parquet table, one file or a folder of part files.
    """
    if source == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", path_or_servers)
                  .option("subscribe", topic).option("startingOffsets", starting))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")
    reader = spark.readStream.schema(msg.MESSAGE_SCHEMA).options(**(options or {}))
    # A stream takes a single file only by a pattern; this one matches just the table.
    table = path_or_servers.rstrip("/")
    stream = reader.parquet(f"{table[:-1]}[{table[-1]}]")
    return stream if topic is None else stream.where(F.col("topic") == topic)


def write_messages(df: DataFrame, sink: str, target: str, checkpoint: str, topic: str | None = None,
                   options: dict | None = None):
    """Start writing a (key, value) stream to Kafka (acks=all, retries=3) or to JSON files."""
    if sink == "kafka":
        w = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", target)
             .option("topic", topic).option("kafka.acks", "all").option("kafka.retries", "3"))
    else:
        w = df.select(F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value")).writeStream.format("json") \
            .option("path", target)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    return w.option("checkpointLocation", checkpoint).start()


def scratch_table(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's output under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")


def run_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Drain a stream into a file table (append, exactly-once) until no input is left."""
    w = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.trigger(availableNow=True).start().awaitTermination()


def decode_to_table(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Decode a rating stream into a file table of events and quarantined rejects.

    One checkpointed query writes every decoded message, partitioned by
    ``outcome`` (``event`` or ``reject``). The table is read as a whole, so its
    commit log leaves out files of failed attempts and either outcome may be absent.
    """
    decoded = msg.decode_rating_events(stream).withColumn(
        "outcome", F.when(F.col("accepted"), "event").otherwise("reject"))
    run_to_files(decoded, f"{out}/decoded", f"{out}/_ckpt_decoded", partition_by=["outcome"])
    return spark.read.schema(decoded.schema).parquet(f"{out}/decoded").drop("outcome")


def track_activity(stream_events: DataFrame, out: str, checkpoint: str) -> None:
    """Running count of accepted events per user, kept in the checkpoint's state store.

    Each micro-batch emits only the users whose count changed (update mode);
    ``foreachBatch`` writes them into a folder of that batch, overwriting it
    on a retry, so the table is idempotent. :func:`read_activity` takes each
    user's latest count.
    """
    counts = stream_events.groupBy("user_id").agg(F.count(F.lit(1)).alias("events"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    (counts.writeStream.outputMode("update").foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())


def read_activity(spark: SparkSession, out: str) -> DataFrame:
    """Latest cumulative count of every user with its activity level."""
    rows = spark.read.parquet(out)
    last = rows.groupBy("user_id").agg(F.max_by("events", "batch_id").alias("events"))
    level = (F.when(F.col("events") >= 10, "high").when(F.col("events") >= 5, "medium")
             .otherwise("low"))
    return last.select("user_id", F.col("events").cast("long"), level.alias("activity_level"))
