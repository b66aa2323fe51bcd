"""The raw review dump: ``key: value`` lines, records separated by blank lines.

:func:`read_dump_files` reads dump files as numbered lines;
:func:`parse_review_dump` turns such rows into a typed reviews table. Parsing
is a distributed job: each line learns the position of the last blank line
before it (a running maximum computed per bounded bucket of positions plus a
carry from earlier buckets), that position identifies its record, and one
aggregate per record picks the last value of each known key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.functions.columns import strip, text_to_double
from shopsignal.functions.grouping import with_ordinal

# The ten known keys of a dump record and the review columns they fill.
DUMP_KEYS = [
    ("product/productId", "product_id"),
    ("product/title", "title"),
    ("product/price", "price"),
    ("review/userId", "user_id"),
    ("review/profileName", "profile_name"),
    ("review/helpfulness", "helpfulness"),
    ("review/score", "score"),
    ("review/time", "time"),
    ("review/summary", "summary"),
    ("review/text", "text"),
]

REVIEW_COLUMNS = ["seq", "product_id", "title", "price", "user_id", "profile_name",
                  "helpfulness", "score", "time", "summary", "text"]


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of one or more dump files as (file, line_no, line), numbered through in order of the files' names.

    Only a newline ends a line. Spark may cut a file anywhere; the start of
    the cut and the order within it place each line, so the cuts don't show.
    """
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_at"), F.col("value").alias("line")))
    return with_ordinal(lines, ["file", "_start", "_at"], "line_no").select("file", "line_no", "line")


def _integer(c):
    v = strip(c)
    return F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("long"))


def _helpfulness(c):
    v = strip(c)
    a = F.regexp_extract(v, r"^([^/]*)/([^/]*)$", 1).try_cast("double")
    b = F.regexp_extract(v, r"^([^/]*)/([^/]*)$", 2).try_cast("double")
    ok = a.isNotNull() & b.isNotNull() & (b > 0) & (b == F.floor(b)) \
        & ~F.isnan(a)
    return F.when(ok, a / b).otherwise(F.lit(0.0))


def parse_review_dump(lines: DataFrame, bucket_lines: int = 1 << 17) -> DataFrame:
    """Typed reviews, one row per dump record that sets a known key.

    A blank line (after stripping, carriage returns included) or the end of
    input ends a record. A repeated key keeps its last value; a value is the
    whole text after the key's colon, stripped. Bad prices and scores become
    null; malformed helpfulness becomes 0.0. ``seq`` is the position of the
    record's first line. Where ``lines`` name their ``file``, its end ends a record too.
    """
    s = lines.select("line_no", strip("line").alias("t"),
                     F.col("file") if "file" in lines.columns else F.lit("").alias("file"))
    blank = F.col("t") == ""
    s = s.withColumn("_bucket", F.floor(F.col("line_no") / F.lit(bucket_lines)))
    # Running "last blank position" inside each bounded bucket of positions.
    w = Window.partitionBy("_bucket").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_in", F.max(F.when(blank, F.col("line_no"))).over(w))
    # Carry from earlier buckets: one row per bucket of lines, so this window is small.
    per_bucket = s.groupBy("_bucket").agg(F.max(F.when(blank, F.col("line_no"))).alias("_bmax"))
    carry = per_bucket.withColumn("_carry", F.max("_bmax").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).select("_bucket", "_carry")
    s = (s.join(carry, "_bucket")
         .withColumn("_record", F.coalesce("_in", "_carry", F.lit(-1)))
         .where(~blank))
    field = F.lit(None).cast("string")
    for key, name in reversed(DUMP_KEYS):
        field = F.when(F.col("t").startswith(key + ":"), F.lit(name)).otherwise(field)
    s = s.withColumn("_field", field).withColumn(
        "_value", strip(F.regexp_extract("t", r"(?s)^[^:]*:(.*)$", 1)))
    aggs = [F.min("line_no").alias("seq"), F.count("_field").alias("_known")]
    for _, name in DUMP_KEYS:
        hit = F.col("_field") == name
        aggs.append(F.max_by(F.when(hit, F.col("_value")), F.when(hit, F.col("line_no"))).alias(name))
    rec = s.groupBy("file", "_record").agg(*aggs).where(F.col("_known") > 0)
    return rec.select(
        F.col("seq").cast("long"), "product_id", "title", text_to_double("price").alias("price"), "user_id",
        "profile_name", F.when(F.col("helpfulness").isNull(), None)
        .otherwise(_helpfulness("helpfulness")).alias("helpfulness"),
        text_to_double("score").alias("score"), _integer("time").alias("time"), "summary", "text")
