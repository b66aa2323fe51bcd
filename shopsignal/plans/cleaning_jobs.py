"""Cleaning jobs over a folder of raw tables, with SQL statements of their results.

Each ``*_job(spark, data_dir)`` reads the raw tables it needs from
``data_dir`` and returns the job's result. The ``*_SQL`` constants state the
same results in plain SQL (DuckDB dialect) over the raw tables, as views
named after them; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.functions.grouping import materialize
from shopsignal.operators import cleaning
from shopsignal.plans import common
from shopsignal.sources.tables import write_table

# ---------------------------------------------------------------------------
# SQL building blocks (DuckDB dialect)
# ---------------------------------------------------------------------------

CLEAN_RATINGS_SQL = r"""
WITH s AS (
  SELECT seq, trim(user_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS user_id,
         trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id,
         TRY_CAST(trim(rating, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DOUBLE) AS rating, time, category
  FROM user_ratings),
p AS (SELECT * FROM s WHERE user_id <> 'unknown' AND user_id <> '' AND product_id <> ''),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY seq) = 1)
SELECT seq, user_id, product_id, rating, time, category FROM f
WHERE rating IS NOT NULL AND isfinite(rating) AND rating BETWEEN 1 AND 5
"""

CLEAN_CATALOG_SQL = r"""
WITH s AS (
  SELECT seq, trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id,
         trim(description, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS description, price,
         trim(category, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS category, rating
  FROM listings)
SELECT seq, product_id, description, price, category, rating FROM s
QUALIFY row_number() OVER (PARTITION BY product_id, description
                           ORDER BY CASE WHEN price > 0 THEN 0 ELSE 1 END, seq) = 1
"""

CLEAN_PURCHASES_SQL = r"""
SELECT seq, user_id, product_id, rating, round_even(helpfulness * 10000, 0) / 10000 AS helpfulness,
       price, time, amount
FROM purchases
WHERE user_id IS DISTINCT FROM 'unknown'
QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY seq) = 1
"""

RATING_CLEANING_REPORT_SQL = r"""
WITH s AS (
  SELECT seq, trim(user_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS user_id,
         trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id,
         TRY_CAST(trim(rating, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DOUBLE) AS rating
  FROM user_ratings),
t AS (
  SELECT *, CASE WHEN user_id = 'unknown' THEN 'unknown_user'
                 WHEN user_id IS NULL OR user_id = '' OR product_id IS NULL OR product_id = ''
                   THEN 'empty_id' END AS pre
  FROM s),
r AS (
  SELECT *, row_number() OVER (PARTITION BY pre, user_id, product_id ORDER BY seq) AS rn FROM t),
tagged AS (
  SELECT *, CASE WHEN pre IS NOT NULL THEN pre
                 WHEN rn > 1 THEN 'duplicate_pair'
                 WHEN rating IS NULL OR NOT isfinite(rating) OR rating < 1 OR rating > 5
                   THEN 'invalid_rating'
                 ELSE 'kept' END AS rule
  FROM r),
rules AS (SELECT unnest(['unknown_user', 'empty_id', 'duplicate_pair', 'invalid_rating', 'kept']) AS rule),
tot AS (SELECT count(*) AS input_rows, count(*) FILTER (WHERE rule = 'kept') AS output_rows,
               count(DISTINCT user_id) FILTER (WHERE rule = 'kept') AS distinct_users,
               count(DISTINCT product_id) FILTER (WHERE rule = 'kept') AS distinct_products
        FROM tagged)
SELECT rules.rule, count(tagged.seq) AS rows, 100.0 * count(tagged.seq) / tot.input_rows AS pct_of_input,
       tot.input_rows, tot.output_rows, tot.distinct_users, tot.distinct_products
FROM rules CROSS JOIN tot LEFT JOIN tagged ON tagged.rule = rules.rule
GROUP BY rules.rule, tot.input_rows, tot.output_rows, tot.distinct_users, tot.distinct_products
"""

PURCHASE_RANGE_VIOLATIONS_SQL = r"""
WITH c AS ({clean_purchases})
SELECT count(*) FILTER (WHERE rating < 1 OR rating > 5) AS bad_rating_rows,
       count(*) FILTER (WHERE helpfulness < 0 OR helpfulness > 1) AS bad_helpfulness_rows,
       count(*) FILTER (WHERE price < 0) AS negative_price_rows,
       coalesce(list_sort(list(DISTINCT rating) FILTER (WHERE rating < 1 OR rating > 5)), [])
         AS bad_rating_values,
       coalesce(list_sort(list(DISTINCT helpfulness) FILTER (WHERE helpfulness < 0 OR helpfulness > 1)), [])
         AS bad_helpfulness_values
FROM c
""".replace("{clean_purchases}", CLEAN_PURCHASES_SQL)

RATING_PREP_SQL = r"""
WITH s AS (
  SELECT seq, trim(user_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS user_id,
         trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id,
         TRY_CAST(trim(rating, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS DOUBLE) AS parsed
  FROM user_ratings),
v AS (SELECT seq, user_id, product_id, CASE WHEN isfinite(parsed) THEN parsed END AS parsed
      FROM s WHERE user_id <> '' AND product_id <> ''),
i AS (SELECT seq, user_id, product_id, coalesce(parsed, (SELECT avg(parsed) FROM v)) AS rating FROM v),
b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM i)
SELECT seq, user_id, product_id, rating,
       CASE WHEN b.hi = b.lo THEN 0.0 ELSE (rating - b.lo) / (b.hi - b.lo) END AS normalized_rating
FROM i, b
"""

INTERACTION_MATRIX_SQL = r"""
WITH c AS ({clean_ratings}),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM c)),
p AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS product_idx
      FROM (SELECT DISTINCT product_id FROM c))
SELECT u.user_idx, p.product_idx, c.user_id, c.product_id, sum(c.rating) AS rating
FROM c JOIN u USING (user_id) JOIN p USING (product_id)
GROUP BY ALL
""".replace("{clean_ratings}", CLEAN_RATINGS_SQL)

EVENT_TIME_COLUMNS_SQL = r"""
WITH c AS ({clean_ratings})
SELECT seq, time, make_timestamp(time * 1000000) AS event_time,
       CAST(make_timestamp(time * 1000000) AS DATE) AS event_date,
       strftime(make_timestamp(time * 1000000), '%Y-%m-%d %H:%M:%S') AS formatted
FROM c
""".replace("{clean_ratings}", CLEAN_RATINGS_SQL)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def clean_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rating history (strip, drop unknown/empty, keep first pair, valid ratings)."""
    return common.clean_ratings(spark, data_dir)


def rating_cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule of the rating history."""
    return cleaning.rating_cleaning_report(common.raw(spark, data_dir, "user_ratings"))


def clean_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean product metadata: one priced row per (product, description) where possible."""
    return common.clean_catalog(spark, data_dir)


def clean_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases: no user 'unknown', rounded helpfulness, first row per pair."""
    return common.clean_purchases(spark, data_dir)


def purchase_range_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-range counts and values of the clean purchases."""
    return cleaning.purchase_range_violations(common.clean_purchases(spark, data_dir))


def rating_prep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings with missing values imputed and min-max scaled."""
    return cleaning.prepare_ratings(common.raw(spark, data_dir, "user_ratings"))


def interaction_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse coded entries of the clean user-by-product rating matrix."""
    entries, _, _ = cleaning.interaction_matrix(
        materialize(common.clean_ratings(spark, data_dir), "clean_ratings"))
    return entries


def event_time_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with UTC timestamp, date and formatted text of their time."""
    return cleaning.with_event_time(common.clean_ratings(spark, data_dir)).select(
        "seq", "time", "event_time", "event_date", "formatted")


def write_clean_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write clean ratings, catalog, purchases and the prepared matrix under ``out_dir``.

    Returns the per-step rating report and the purchase range report.
    """
    raw_ratings = common.raw(spark, data_dir, "user_ratings")
    write_table(cleaning.clean_ratings(raw_ratings), f"{out_dir}/clean_ratings")
    write_table(common.clean_catalog(spark, data_dir), f"{out_dir}/clean_products")
    purchases = common.clean_purchases(spark, data_dir)
    write_table(purchases, f"{out_dir}/clean_transactions")
    prepared = cleaning.prepare_ratings(raw_ratings)
    write_table(prepared, f"{out_dir}/prepared_ratings")
    entries, users, products = cleaning.interaction_matrix(prepared)
    write_table(entries, f"{out_dir}/matrix_entries")
    write_table(users, f"{out_dir}/user_codes")
    write_table(products, f"{out_dir}/product_codes")
    return {"rating_report": cleaning.rating_cleaning_report(raw_ratings),
            "purchase_violations": cleaning.purchase_range_violations(purchases)}



def catalog_purchase_cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed per rule, keys kept and ranges, for product metadata and for purchases."""
    return cleaning.catalog_purchase_report(common.raw(spark, data_dir, "listings"), common.raw(spark, data_dir, "purchases"))


CATALOG_PURCHASE_CLEANING_REPORT_SQL = f"""
WITH l AS ({CLEAN_CATALOG_SQL}), p AS ({CLEAN_PURCHASES_SQL}),
n AS (SELECT 'listings' AS table_name, count(*) AS input_rows, CAST(NULL AS BIGINT) AS removed_unknown FROM listings
      UNION ALL SELECT 'purchases', count(*), count(*) FILTER (WHERE user_id = 'unknown') FROM purchases),
k AS (SELECT 'listings' AS table_name, count(*) AS output_rows, CAST(NULL AS BIGINT) AS distinct_users,
             count(DISTINCT product_id) AS distinct_products, count(price) AS priced_rows,
             count(*) - count(price) AS unpriced_rows, avg(price) AS mean_price, min(price) AS min_price,
             max(price) AS max_price, CAST(NULL AS DOUBLE) AS min_helpfulness, CAST(NULL AS DOUBLE) AS max_helpfulness FROM l
      UNION ALL SELECT 'purchases', count(*), count(DISTINCT user_id), count(DISTINCT product_id), count(price),
             count(*) - count(price), avg(price), min(price), max(price), min(helpfulness), max(helpfulness) FROM p)
SELECT *, input_rows - output_rows - coalesce(removed_unknown, 0) AS removed_duplicates,
       CASE WHEN input_rows > 0 THEN 100.0 * output_rows / input_rows END AS percent_kept
FROM n JOIN k USING (table_name)
"""
