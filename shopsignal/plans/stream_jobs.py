"""Streaming and messaging jobs over a folder of raw tables, with SQL statements.

The message table ``topic_messages`` stands for a broker: the jobs read it as
a file stream (Kafka works the same way through
:func:`shopsignal.streaming.jobs.read_messages`), write checkpointed file
tables under the session's shared checkpoint folder, and return the final
tables read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.operators import model, scoring
from shopsignal.plans import common
from shopsignal.plans.cleaning_jobs import CLEAN_RATINGS_SQL
from shopsignal.sources.tables import table_path
from shopsignal.streaming import history, jobs, outcomes
from shopsignal.streaming import messages as msg

# ---------------------------------------------------------------------------
# SQL
# ---------------------------------------------------------------------------

DECODE_RATING_EVENTS_SQL = r"""
WITH m AS (SELECT partition, "offset", "timestamp", decode(value) AS v FROM topic_messages
           WHERE topic = 'user-ratings'),
j0 AS (SELECT partition, "offset", "timestamp", CASE WHEN json_valid(v) THEN v END AS v FROM m),
j AS (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS obj FROM j0),
f AS (SELECT partition, "offset", "timestamp", obj,
             CASE WHEN obj AND json_type(v, '$.userId') = 'VARCHAR' THEN json_extract_string(v, '$.userId') END AS u1,
             CASE WHEN obj AND json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id') END AS u2,
             CASE WHEN obj AND json_type(v, '$.productId') = 'VARCHAR' THEN json_extract_string(v, '$.productId') END AS p1,
             CASE WHEN obj AND json_type(v, '$.product_id') = 'VARCHAR' THEN json_extract_string(v, '$.product_id') END AS p2,
             CASE WHEN obj THEN json_type(v, '$.rating') END AS rt,
             CASE WHEN obj THEN json_extract_string(v, '$.rating') END AS rv,
             CASE WHEN obj AND json_type(v, '$.timestamp') = 'VARCHAR'
                  THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMP) END AS ts
      FROM j),
g AS (SELECT *, CASE WHEN u1 IS NOT NULL AND u1 <> '' THEN u1 ELSE u2 END AS user_id,
             coalesce(CASE WHEN p1 <> '' THEN p1 END, CASE WHEN p2 <> '' THEN p2 END, '') AS product_id,
             CASE WHEN rt IS NULL THEN 0.0
                  WHEN rt IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') THEN TRY_CAST(rv AS DOUBLE) END AS rating
      FROM f),
r AS (SELECT *, CASE WHEN NOT coalesce(obj, false) THEN 'malformed'
                     WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
                     WHEN rating IS NULL THEN 'bad_rating' END AS reason FROM g)
SELECT partition, "offset", reason IS NULL AS accepted, reason,
       CASE WHEN obj THEN user_id END AS user_id, CASE WHEN obj THEN product_id END AS product_id,
       CASE WHEN obj THEN rating END AS rating,
       coalesce(ts, CAST("timestamp" AS TIMESTAMP)) AS event_ts
FROM r
"""

INSPECT_MESSAGES_SQL = r"""
SELECT partition, "offset", CAST("timestamp" AS TIMESTAMP) AS "timestamp",
       decode(key) AS key_text, decode(value) AS value_text,
       CAST(coalesce(octet_length(value), 0) AS INTEGER) AS n_bytes,
       CAST("offset" AS VARCHAR) || '_' || CAST(epoch_us(CAST("timestamp" AS TIMESTAMP)) // 1000 AS VARCHAR) AS message_id,
       coalesce(json_valid(decode(value)), false) AS parsed,
       coalesce(octet_length(value), 0) > 0 AND NOT coalesce(json_valid(decode(value)), false)
         AS has_error
FROM topic_messages WHERE topic = 'recommendations'
"""

FEED_HEALTH_SQL = f"""
WITH i AS ({INSPECT_MESSAGES_SQL}),
l AS (SELECT * FROM i ORDER BY "timestamp" DESC, partition DESC, "offset" DESC LIMIT 20)
SELECT (SELECT count(*) FROM i) AS total,
       count(*) FILTER (WHERE parsed) AS latest_parsed, count(*) FILTER (WHERE NOT parsed) AS latest_failed,
       count(*) FILTER (WHERE value_text IS NULL OR n_bytes = 0) AS latest_empty,
       (SELECT substring(value_text, 1, 100) FROM i ORDER BY "timestamp", partition, "offset" LIMIT 1)
         AS preview
FROM l
"""

RATING_EVENT_PUBLISH_SQL = r"""
WITH s AS (SELECT seq, trim(user_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS u,
                  trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS p,
                  TRY_CAST(trim(rating, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DOUBLE) AS r, normalized_rating
           FROM user_ratings),
t AS (SELECT *, CASE WHEN u IS NULL OR u = '' OR p IS NULL OR p = '' THEN 'incomplete'
                     WHEN r IS NULL OR NOT isfinite(r) THEN 'non_numeric' END AS reason FROM s)
SELECT seq, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN u END AS user_id, CASE WHEN reason IS NULL THEN p END AS product_id,
       CASE WHEN reason IS NULL THEN r END AS rating,
       CASE WHEN reason IS NULL THEN coalesce(normalized_rating, r / 5) END AS normalized_rating,
       CASE WHEN reason IS NULL THEN r < 0 OR r > 5 END AS out_of_range
FROM t
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return jobs.read_messages(spark, "files", table_path(data_dir, "topic_messages"), topic=topic)


def decode_rating_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded rating events and quarantined rejects, read as a checkpointed stream."""
    out = jobs.scratch_table(spark, "rating_events")
    return jobs.decode_to_table(spark, _topic(spark, data_dir, msg.RATINGS_TOPIC), out)


def track_activity_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user count of accepted rating events with its activity level."""
    out = jobs.scratch_table(spark, "activity")
    decoded = msg.decode_rating_events(_topic(spark, data_dir, msg.RATINGS_TOPIC))
    jobs.track_activity(decoded.where("accepted"), f"{out}/counts", f"{out}/_ckpt")
    return jobs.read_activity(spark, f"{out}/counts")


def _inspected_table(spark: SparkSession, data_dir: str) -> DataFrame:
    out = jobs.scratch_table(spark, "inspected")
    jobs.run_to_files(msg.inspect_messages(_topic(spark, data_dir, msg.RECOMMENDATIONS_TOPIC)),
                      f"{out}/rows", f"{out}/_ckpt")
    return spark.read.parquet(f"{out}/rows")


def inspect_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, value, size, id and parse status of every recommendation message (as a stream)."""
    return _inspected_table(spark, data_dir)


def feed_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, latest-twenty outcomes and preview of the recommendation feed."""
    return msg.feed_health(_inspected_table(spark, data_dir))


def latest_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty newest parsed recommendation messages with their first five items."""
    return msg.latest_recommendations(_inspected_table(spark, data_dir))


def clean_recommendation_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored items of stored recommendation messages, first per (user, product)."""
    raw = common.raw(spark, data_dir, "topic_messages").where(
        F.col("topic") == msg.RECOMMENDATIONS_TOPIC)
    return msg.clean_recommendation_items(raw)


def rating_history_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean rating history after the stream of rating events has been merged into it."""
    out = jobs.scratch_table(spark, "rating-history")
    history.create_history(common.clean_ratings(spark, data_dir), out)
    history.refresh_history(_topic(spark, data_dir, msg.RATINGS_TOPIC), out, f"{out}/_ckpt")
    return history.read_history(spark, out)


def recommendation_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each recommended product, when and how its user rated it within 30 days."""
    out = jobs.scratch_table(spark, "outcomes")
    outcomes.follow_recommendations(_topic(spark, data_dir, msg.RECOMMENDATIONS_TOPIC),
                                    _topic(spark, data_dir, msg.RATINGS_TOPIC), out)
    return outcomes.read_outcomes(spark, out)


def rating_event_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating history as rating-event messages with rejects and range flags."""
    return msg.encode_rating_events(common.raw(spark, data_dir, "user_ratings")).drop("message")


def publish_rating_events(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write accepted rating events as JSON messages; return sent and rejected counts."""
    enc = msg.encode_rating_events(common.raw(spark, data_dir, "user_ratings"))
    (enc.where("accepted").select(F.col("user_id").alias("key"), F.col("message").alias("value"))
     .write.mode("overwrite").json(out))
    return enc.agg(F.count_if("accepted").alias("sent"), F.count_if(~F.col("accepted")).alias("rejected"))


def apply_interactions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Activity levels after one batch of accepted rating events, by batch size alone.

    With ``out`` the batch is appended to the interaction log and the merged
    levels replace the stored activity table.
    """
    raw = common.raw(spark, data_dir, "topic_messages").where(F.col("topic") == msg.RATINGS_TOPIC)
    batch = msg.decode_rating_events(raw).where("accepted")
    levels = scoring.activity_levels(common.clean_ratings(spark, data_dir))
    merged = model.apply_interactions(levels, batch)
    if out:
        batch.write.mode("append").parquet(f"{out}/interaction_log")
        merged.write.mode("overwrite").parquet(f"{out}/activity")
    return merged


APPLY_INTERACTIONS_SQL = f"""
WITH d AS ({DECODE_RATING_EVENTS_SQL}),
b AS (SELECT user_id, count(*) AS n FROM d WHERE accepted GROUP BY 1),
a AS ({{activity}})
SELECT coalesce(a.user_id, b.user_id) AS user_id, coalesce(b.n, 0) AS new_events,
       CASE WHEN b.n IS NULL THEN a.activity_level WHEN b.n >= 10 THEN 'high' WHEN b.n >= 5 THEN 'medium'
            ELSE 'low' END AS activity_level
FROM a FULL OUTER JOIN b ON a.user_id = b.user_id
"""


def _fill_activity() -> str:
    from shopsignal.plans.recommend_jobs import ACTIVITY_LEVELS_SQL
    return APPLY_INTERACTIONS_SQL.replace("{activity}", ACTIVITY_LEVELS_SQL)


APPLY_INTERACTIONS_SQL = _fill_activity()

TRACK_ACTIVITY_STREAM_SQL = f"""
WITH d AS ({DECODE_RATING_EVENTS_SQL})
SELECT user_id, count(*) AS events,
       CASE WHEN count(*) >= 10 THEN 'high' WHEN count(*) >= 5 THEN 'medium' ELSE 'low' END AS activity_level
FROM d WHERE accepted GROUP BY user_id
"""

_REC_MESSAGES = r"""
m AS (SELECT partition, "offset", "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
      FROM topic_messages WHERE topic = 'recommendations'),
o AS (SELECT * FROM m WHERE coalesce(json_type(v) = 'OBJECT', false))
"""

LATEST_RECOMMENDATIONS_SQL = f"""
WITH {_REC_MESSAGES},
top AS (SELECT * FROM o ORDER BY "timestamp" DESC, partition DESC, "offset" DESC LIMIT 50),
x AS (SELECT *, CASE WHEN json_type(v, '$.recommendations') = 'ARRAY'
                     THEN CAST(json_extract(v, '$.recommendations') AS JSON[]) END AS items FROM top)
SELECT row_number() OVER (ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) AS message_rank,
       partition, "offset",
       CASE WHEN json_type(v, '$.user_id') = 'VARCHAR' THEN json_extract_string(v, '$.user_id')
            ELSE 'Unknown' END AS user_id,
       CAST(coalesce(len(items), 0) AS INTEGER) AS item_count,
       list_transform(coalesce(items[1:5], []),
                      lambda i: coalesce(json_extract_string(i, '$.product_id'), 'Unknown')) AS top_products,
       list_transform(coalesce(items[1:5], []),
                      lambda i: coalesce(TRY_CAST(json_extract_string(i, '$.score') AS DOUBLE), 0.0)) AS top_scores
FROM x
"""

CLEAN_RECOMMENDATION_ITEMS_SQL = f"""
WITH {_REC_MESSAGES},
u AS (SELECT *, json_extract_string(v, '$.user_id') AS user_id FROM o
      WHERE json_type(v, '$.user_id') = 'VARCHAR' AND json_extract_string(v, '$.user_id') <> ''
        AND json_type(v, '$.recommendations') = 'ARRAY'),
it AS (SELECT partition, "offset", "timestamp", user_id,
              unnest(range(CAST(json_array_length(v, '$.recommendations') AS BIGINT))) AS position,
              unnest(CAST(json_extract(v, '$.recommendations') AS JSON[])) AS i FROM u),
f AS (SELECT partition, "offset", "timestamp", user_id, position,
             CASE WHEN json_type(i, '$.product_id') IS NULL OR json_type(i, '$.product_id') = 'NULL' THEN NULL
                  ELSE json_extract_string(i, '$.product_id') END AS product_id,
             CASE WHEN json_type(i, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(json_extract_string(i, '$.score') AS DOUBLE) END AS score,
             CASE WHEN json_type(i, '$.cf_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(json_extract_string(i, '$.cf_score') AS DOUBLE) END AS cf_score,
             CASE WHEN json_type(i, '$.cb_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(json_extract_string(i, '$.cb_score') AS DOUBLE) END AS cb_score,
             CASE WHEN json_type(i, '$.popularity_score') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                  THEN TRY_CAST(json_extract_string(i, '$.popularity_score') AS DOUBLE) END AS popularity_score
      FROM it)
SELECT user_id, product_id, score, cf_score, cb_score, popularity_score, partition, "offset" FROM f
WHERE score IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY "timestamp", partition, "offset", position) = 1
"""

RATING_HISTORY_REFRESH_SQL = f"""
WITH d AS ({DECODE_RATING_EVENTS_SQL}),
e AS (SELECT trim(user_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS user_id,
             trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id, rating,
             event_ts AS rated_at FROM d WHERE accepted),
v AS (SELECT * FROM e WHERE user_id NOT IN ('', 'unknown') AND product_id <> '' AND rating BETWEEN 1 AND 5),
h AS (SELECT user_id, product_id, rating, CAST(to_timestamp(time) AS TIMESTAMP) AS rated_at FROM ({CLEAN_RATINGS_SQL})),
b AS (SELECT *, 'event' AS source FROM v UNION ALL SELECT *, 'history' FROM h)
SELECT user_id, product_id, rating, rated_at, source FROM b
QUALIFY row_number() OVER (PARTITION BY user_id, product_id
                           ORDER BY rated_at DESC NULLS LAST, source DESC, rating DESC) = 1
"""

RECOMMENDATION_OUTCOMES_SQL = f"""
WITH {_REC_MESSAGES},
u AS (SELECT partition, "offset", CAST("timestamp" AS TIMESTAMP) AS recommended_at, v,
             json_extract_string(v, '$.user_id') AS user_id FROM o
      WHERE json_type(v, '$.user_id') = 'VARCHAR' AND json_extract_string(v, '$.user_id') <> ''
        AND json_type(v, '$.recommendations') = 'ARRAY'),
it AS (SELECT partition, "offset", recommended_at, user_id,
              unnest(range(CAST(json_array_length(v, '$.recommendations') AS BIGINT))) AS position,
              unnest(CAST(json_extract(v, '$.recommendations') AS JSON[])) AS i FROM u),
p AS (SELECT DISTINCT partition, "offset", position, user_id, json_extract_string(i, '$.product_id') AS product_id,
             CASE WHEN json_type(i, '$.type') = 'VARCHAR' THEN json_extract_string(i, '$.type') END AS type, recommended_at
      FROM it WHERE json_type(i, '$.product_id') = 'VARCHAR' AND json_extract_string(i, '$.product_id') <> ''),
r AS ({DECODE_RATING_EVENTS_SQL})
SELECT p.partition, p."offset", p.position, p.user_id, p.product_id, p.type, p.recommended_at,
       r.event_ts AS rated_at, r.rating
FROM p LEFT JOIN r ON r.accepted AND r.user_id = p.user_id AND r.product_id = p.product_id
  AND r.event_ts > p.recommended_at AND r.event_ts <= p.recommended_at + INTERVAL 720 HOUR
QUALIFY row_number() OVER (PARTITION BY p.partition, p."offset", p.position ORDER BY r.event_ts, r.rating DESC) = 1
"""
