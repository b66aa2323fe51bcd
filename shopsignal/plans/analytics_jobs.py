"""Dashboard analytics jobs over a folder of raw tables, with SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.operators import analytics, cleaning
from shopsignal.plans import common
from shopsignal.plans.cleaning_jobs import (CLEAN_CATALOG_SQL, CLEAN_PURCHASES_SQL, CLEAN_RATINGS_SQL,
                                            INTERACTION_MATRIX_SQL)

# Parameters of the dashboard views.
AS_OF = "2025-01-01 00:00:00"
BROWSE_START, BROWSE_END = "2023-01-01", "2023-06-30"
SEARCH_PATTERN = "wireless"

# ---------------------------------------------------------------------------
# SQL
# ---------------------------------------------------------------------------

_CP = f"cp AS ({CLEAN_PURCHASES_SQL})"
_CR = f"cr AS ({CLEAN_RATINGS_SQL})"
_CC = f"cc AS ({CLEAN_CATALOG_SQL})"

PURCHASE_OVERVIEW_SQL = f"""
WITH {_CP}
SELECT count(*) AS rows,
       CAST(date_diff('day', min(CAST(make_timestamp(time * 1000000) AS DATE)),
                      max(CAST(make_timestamp(time * 1000000) AS DATE))) AS INTEGER) AS days_spanned,
       sum(amount) AS total_amount, avg(amount) AS mean_amount, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT product_id) AS distinct_products
FROM cp
"""

VOLUME_SERIES_SQL = f"""
WITH {_CP},
d AS (SELECT CAST(make_timestamp(time * 1000000) AS DATE) AS d FROM cp WHERE time IS NOT NULL),
l AS (SELECT CAST(d + ((7 - isodow(d)) % 7) * INTERVAL 1 DAY AS DATE) AS period FROM d),
c AS (SELECT period, count(*) AS rows FROM l GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM c)
SELECT cal.period, coalesce(c.rows, 0) AS rows FROM cal LEFT JOIN c USING (period)
"""

VOLUME_SUMMARY_SQL = f"""
WITH s AS ({VOLUME_SERIES_SQL})
SELECT arg_min(period, (-rows, period)) AS peak_period, max(rows) AS peak_rows, avg(rows) AS mean_rows,
       count(*) AS periods,
       (SELECT list(period ORDER BY rows DESC, period) FROM (SELECT * FROM s ORDER BY rows DESC, period LIMIT 5))
         AS busiest
FROM s
"""

DESCRIBE_COLUMNS_SQL = f"""
WITH {_CR}, {_CP}
SELECT 'rating' AS measure, count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS sd,
       min(rating) AS min, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
       quantile_cont(rating, 0.75) AS q3, max(rating) AS max, max(rating) - min(rating) AS value_range FROM cr
UNION ALL
SELECT 'amount', count(amount), avg(amount), stddev_samp(amount), min(amount), quantile_cont(amount, 0.25),
       quantile_cont(amount, 0.5), quantile_cont(amount, 0.75), max(amount), max(amount) - min(amount)
FROM cp WHERE amount IS NOT NULL
"""

RATING_HISTOGRAM_SQL = f"""
WITH {_CR},
b AS (SELECT min(rating) AS lo, max(rating) AS hi FROM cr),
x AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((rating - lo) / ((hi - lo) / 20.0)), 19) END AS bin
      FROM cr, b),
c AS (SELECT bin, count(*) AS rows FROM x GROUP BY 1),
g AS (SELECT unnest(range(CASE WHEN hi = lo THEN 1 ELSE 20 END)) AS bin, lo, hi FROM b)
SELECT CAST(g.bin AS INTEGER) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + g.bin * ((hi - lo) / 20.0) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + (g.bin + 1) * ((hi - lo) / 20.0) END AS upper,
       coalesce(c.rows, 0) AS rows
FROM g LEFT JOIN c ON c.bin = g.bin
"""

TRIM_UPPER_SQL = f"""
WITH {_CP}, v AS (SELECT seq, amount FROM cp WHERE amount IS NOT NULL)
SELECT seq, amount FROM v WHERE amount <= (SELECT quantile_cont(amount, 0.95) FROM v)
"""

BOX_STATS_SQL = f"""
WITH {_CP}, v AS (SELECT amount AS x FROM cp WHERE amount IS NOT NULL),
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM v)
SELECT q1, median, q3, q3 - q1 AS iqr,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q
"""

RATING_DENSITY_SQL = f"""
WITH {_CR},
s AS (SELECT count(*) AS n, stddev_samp(rating) * pow(count(*), -0.2) AS h, min(rating) AS lo,
             max(rating) AS hi FROM cr),
g AS (SELECT unnest(range(200)) AS point, n, h, lo, hi FROM s WHERE h > 0),
gx AS (SELECT point, lo + point * (hi - lo) / 199.0 AS x, n, h FROM g)
SELECT CAST(point AS INTEGER) AS point, x,
       sum(exp(-((x - rating) ^ 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM gx, cr GROUP BY point, x, n, h
"""

RATING_BY_PRICE_SQL = f"""
WITH {_CC}, v AS (SELECT price, rating FROM cc WHERE price IS NOT NULL AND rating IS NOT NULL),
b AS (SELECT min(price) AS lo, max(price) AS hi FROM v),
x AS (SELECT CASE WHEN hi = lo THEN 0
                  ELSE least(greatest(ceil((price - lo) / ((hi - lo) / 10.0)) - 1, 0), 9) END AS bin, rating
      FROM v, b),
c AS (SELECT bin, count(*) AS products, avg(rating) AS mean_rating FROM x GROUP BY 1),
g AS (SELECT unnest(range(10)) AS bin, lo, hi FROM b)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 10.0) AS lower,
       lo + (g.bin + 1) * ((hi - lo) / 10.0) AS upper, coalesce(c.products, 0) AS products, c.mean_rating
FROM g LEFT JOIN c ON c.bin = g.bin
"""

PRICE_RATING_CORRELATION_SQL = f"""
WITH {_CC}, v AS (SELECT price, rating FROM cc WHERE price IS NOT NULL AND rating IS NOT NULL),
r AS (SELECT CASE WHEN count(*) < 2 OR stddev_samp(price) = 0 OR stddev_samp(rating) = 0 THEN NULL
                  ELSE covar_samp(price, rating) / (stddev_samp(price) * stddev_samp(rating)) END AS r,
             count(*) AS pairs FROM v)
SELECT r, CASE WHEN r IS NULL THEN NULL WHEN abs(r) > 0.3 THEN 'strong' WHEN abs(r) > 0.1 THEN 'moderate'
               ELSE 'weak' END AS strength, pairs FROM r
"""

MATRIX_STATS_SQL = f"""
WITH m AS ({INTERACTION_MATRIX_SQL})
SELECT max(user_idx) + 1 AS n_rows, max(product_idx) + 1 AS n_cols, count(*) AS cells,
       100.0 * (1 - count(*) / ((max(user_idx) + 1) * (max(product_idx) + 1))::DOUBLE) AS sparsity FROM m
"""

KPIS_SQL = f"""
WITH {_CR}, {_CC}
SELECT (SELECT count(DISTINCT user_id) FROM cr) AS users,
       (SELECT count(DISTINCT product_id) FROM cc WHERE product_id <> '') AS products,
       (SELECT count(*) FROM cr) AS ratings, (SELECT avg(rating) FROM cr) AS mean_rating,
       (SELECT avg(price) FROM cc) AS mean_price
"""

RATING_DISTRIBUTION_SQL = f"""
WITH {_CR}
SELECT rating, count(*) AS rows, 100.0 * count(*) / (SELECT count(*) FROM cr) AS pct FROM cr GROUP BY rating
"""

MOST_RATED_SQL = f"""
WITH {_CR}
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank, product_id, count(*) AS ratings
FROM cr GROUP BY product_id ORDER BY rank LIMIT 10
"""

BROWSE_RATINGS_SQL = f"""
WITH {_CR}, s AS (SELECT * FROM cr WHERE rating >= 1 ORDER BY seq LIMIT 1000)
SELECT row_number() OVER (ORDER BY rating DESC, seq) AS position, seq, user_id, product_id, rating,
       (SELECT count(*) FROM s) AS slice_rows, (SELECT avg(rating) FROM s) AS slice_mean,
       (SELECT count(DISTINCT user_id) FROM s) AS slice_users
FROM s
"""

SEARCH_PRODUCTS_SQL = f"""
WITH {_CC},
f AS (SELECT seq, product_id, description, price, category FROM cc WHERE product_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1),
m AS (SELECT * FROM f WHERE regexp_matches(lower(product_id), 'wireless')
                       OR regexp_matches(lower(coalesce(description, '')), 'wireless')
                       OR regexp_matches(lower(coalesce(category, '')), 'wireless'))
SELECT *, (SELECT count(*) FROM m) AS total_matches FROM m ORDER BY seq LIMIT 1000
"""

BROWSE_PURCHASES_SQL = f"""
WITH {_CP},
m AS (SELECT * FROM cp WHERE CAST(make_timestamp(time * 1000000) AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-06-30')
SELECT row_number() OVER (ORDER BY time DESC, seq) AS position, seq, user_id, product_id, amount, time,
       (SELECT count(*) FROM m) AS total_matches
FROM m ORDER BY position LIMIT 1000
"""

FILTER_RATINGS_SQL = f"""
WITH {_CR}, {_CC},
u AS (SELECT user_id FROM cr GROUP BY user_id HAVING count(*) >= 3),
p AS (SELECT product_id FROM (SELECT * FROM cc WHERE product_id IS NOT NULL
                              QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1)
      WHERE price BETWEEN 10 AND 100)
SELECT seq, user_id, product_id, rating FROM cr
WHERE rating BETWEEN 2 AND 5 AND rating IN (3, 4, 5) AND user_id IN (SELECT user_id FROM u)
  AND product_id IN (SELECT product_id FROM p)
"""

USER_STATS_SQL = f"""
WITH {_CR},
a AS (SELECT user_id, count(*) AS rating_count, avg(rating) AS m, coalesce(stddev_samp(rating), 0) AS s,
             min(rating) AS lo, max(rating) AS hi FROM cr GROUP BY user_id)
SELECT user_id, rating_count, round_even(m * 100, 0) / 100 AS mean, round_even(s * 100, 0) / 100 AS sd,
       round_even(lo * 100, 0) / 100 AS min, round_even(hi * 100, 0) / 100 AS max,
       round_even(hi * 100, 0) / 100 - round_even(lo * 100, 0) / 100 AS rating_range
FROM a
"""

USER_INSIGHTS_SQL = f"""
WITH {_CR},
vc AS (SELECT user_id, rating, count(*) AS c FROM cr GROUP BY ALL),
mo AS (SELECT user_id, arg_min(rating, (-c, rating)) AS most_given, arg_min(rating, (c, rating)) AS least_given
       FROM vc GROUP BY user_id),
st AS (SELECT user_id, avg(rating) AS m, var_samp(rating) AS variance, stddev_samp(rating) AS sd
       FROM cr GROUP BY user_id)
SELECT st.user_id, m - 3 AS bias, variance, most_given, least_given,
       CASE WHEN m >= 4 THEN 'positive' WHEN m <= 2.5 THEN 'critical' ELSE 'balanced' END AS style,
       CASE WHEN sd <= 0.5 THEN 'very consistent' WHEN sd <= 1 THEN 'somewhat consistent'
            ELSE 'highly variable' END AS consistency
FROM st JOIN mo USING (user_id)
"""

USER_HISTORY_SQL = f"""
WITH {_CR}
SELECT seq, user_id, product_id, rating,
       CAST(CASE WHEN rating >= 4.5 THEN 5 WHEN rating >= 4 THEN 4 WHEN rating >= 3 THEN 3 WHEN rating >= 2 THEN 2
                 ELSE 1 END AS INTEGER) AS band,
       row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, seq) AS position
FROM cr
"""

PRODUCT_STATS_SQL = f"""
WITH {_CR}, {_CC},
r AS (SELECT product_id, count(*) AS rating_count, avg(rating) AS rm, stddev_samp(rating) AS rs,
             count(DISTINCT user_id) AS distinct_users FROM cr GROUP BY 1),
p AS (SELECT product_id, avg(price) AS pm, stddev_samp(price) AS ps FROM cc WHERE price IS NOT NULL GROUP BY 1),
b AS (SELECT * FROM r ORDER BY rating_count DESC, product_id LIMIT 20)
SELECT row_number() OVER (ORDER BY rating_count DESC, product_id) AS rank, b.product_id, rating_count,
       round_even(coalesce(rm, 0) * 100, 0) / 100 AS rating_mean, round_even(coalesce(rs, 0) * 100, 0) / 100 AS rating_sd,
       distinct_users, round_even(coalesce(pm, 0) * 100, 0) / 100 AS price_mean,
       round_even(coalesce(ps, 0) * 100, 0) / 100 AS price_sd
FROM b LEFT JOIN p USING (product_id)
"""

PRODUCT_DETAIL_SQL = f"""
WITH {_CR}, {_CC},
p AS (SELECT product_id, avg(price) AS price_mean, stddev_samp(price) AS price_sd FROM cc
      WHERE product_id IS NOT NULL GROUP BY 1),
r AS (SELECT product_id, avg(rating) AS rating_mean, count(*) AS rating_count,
             count(DISTINCT user_id) AS distinct_users,
             count(*) FILTER (WHERE time > epoch(TIMESTAMP '2025-01-01 00:00:00') - 30 * 86400) AS recent
      FROM cr GROUP BY 1)
SELECT p.product_id, price_mean, price_sd, rating_mean, coalesce(rating_count, 0) AS rating_count,
       coalesce(distinct_users, 0) AS distinct_users, coalesce(recent, 0) AS recent
FROM p LEFT JOIN r USING (product_id)
"""

PRODUCT_ENGAGEMENT_SQL = f"""
WITH {_CR},
t AS (SELECT product_id, list(user_id ORDER BY rating DESC, seq) AS ur, list(rating ORDER BY rating DESC, seq) AS rr
      FROM cr GROUP BY 1)
SELECT t.product_id, ur[1:10] AS top_raters, rr[1:10] AS top_ratings, s.rating_count, s.rating_mean, s.rating_sd
FROM t JOIN (SELECT product_id, count(*) AS rating_count, avg(rating) AS rating_mean,
                    stddev_samp(rating) AS rating_sd FROM cr GROUP BY 1) s USING (product_id)
"""

MOVING_AVERAGE_SQL = f"""
WITH {_CR}
SELECT seq, rating,
       CASE WHEN row_number() OVER (ORDER BY seq) >= 500
            THEN avg(rating) OVER (ORDER BY seq ROWS BETWEEN 499 PRECEDING AND CURRENT ROW) END AS moving_avg
FROM cr
"""


RATING_VOLUME_MONTHLY_SQL = f"""
WITH {_CR},
l AS (SELECT last_day(CAST(make_timestamp(time * 1000000) AS DATE)) AS period FROM cr WHERE time IS NOT NULL),
c AS (SELECT period, count(*) AS rows FROM l GROUP BY 1),
cal AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(period)),
                                                  date_trunc('month', max(period)), INTERVAL 1 MONTH)) AS DATE))
               AS period FROM c)
SELECT cal.period, coalesce(c.rows, 0) AS rows FROM cal LEFT JOIN c USING (period)
"""

RATING_DISTRIBUTION_BY_USER_SQL = f"""
WITH {_CR}
SELECT user_id, rating, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS pct
FROM cr GROUP BY user_id, rating
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def rating_volume_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per calendar month (labelled by its last day), empty months as 0."""
    return analytics.volume_series(common.clean_ratings(spark, data_dir), "month")


def rating_distribution_by_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each rating value within each user's clean ratings."""
    return analytics.rating_distribution(common.clean_ratings(spark, data_dir), by="user_id")


def purchase_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, days spanned, amount total and mean, distinct buyers and products of clean purchases."""
    return analytics.purchase_overview(common.clean_purchases(spark, data_dir))


def volume_series_job(spark: SparkSession, data_dir: str, period: str = "week") -> DataFrame:
    """Clean purchases per week (or day / month), empty periods shown as zero."""
    return analytics.volume_series(common.clean_purchases(spark, data_dir), period)


def volume_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak week, peak and mean weekly volume, week count and the five busiest weeks."""
    return analytics.volume_summary(volume_series_job(spark, data_dir))


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, quartiles and range of clean ratings and purchase amounts."""
    r = analytics.describe(common.clean_ratings(spark, data_dir), {"rating": "rating"})
    a = analytics.describe(common.clean_purchases(spark, data_dir), {"amount": "amount"})
    return r.unionByName(a)


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of clean ratings, empty bins included."""
    return analytics.histogram(common.clean_ratings(spark, data_dir), "rating", 20)


def rating_histogram_by_entity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of every user's and every product's clean ratings."""
    return analytics.histogram_by_entity(common.clean_ratings(spark, data_dir))


def trim_upper_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean purchases whose amount is at or below the 95th percentile."""
    return analytics.trim_upper(common.clean_purchases(spark, data_dir), "amount", 0.95)


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of purchase amounts."""
    return analytics.box_stats(common.clean_purchases(spark, data_dir), "amount")


def rating_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of clean ratings on a 200-point grid."""
    return analytics.density(common.clean_ratings(spark, data_dir), "rating", 200)


def rating_by_price_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean listing rating in ten equal-width price bins."""
    return analytics.rating_by_price(common.clean_catalog(spark, data_dir), 10)


def price_rating_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of listing price and rating with a strength label."""
    return analytics.correlation(common.clean_catalog(spark, data_dir), "price", "rating")


def matrix_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, stored cells and sparsity of the clean rating matrix."""
    entries, _, _ = cleaning.interaction_matrix(common.clean_ratings(spark, data_dir))
    return analytics.matrix_stats(entries)


def interaction_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of ten sampled users by ten sampled products."""
    entries, _, _ = cleaning.interaction_matrix(common.clean_ratings(spark, data_dir))
    return analytics.interaction_pivot(entries)


def moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 500-row mean of clean ratings in history order."""
    return analytics.moving_average(common.clean_ratings(spark, data_dir), window=500)


def kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: users, catalog products, ratings, mean rating, mean price."""
    return analytics.kpis(common.clean_ratings(spark, data_dir), common.clean_catalog(spark, data_dir))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each rating value in the clean history."""
    return analytics.rating_distribution(common.clean_ratings(spark, data_dir))


def most_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the most clean ratings."""
    return analytics.most_rated(common.clean_ratings(spark, data_dir), 10)


def browse_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first thousand clean ratings at or above 1, shown best first, with slice figures."""
    return analytics.browse_ratings(common.clean_ratings(spark, data_dir), 1.0, 1000)


def search_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog products matching a case-insensitive pattern, with the total match count."""
    return analytics.search_products(common.clean_catalog(spark, data_dir), SEARCH_PATTERN, 1000)


def browse_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases dated in the first half of 2023, newest first, with the total match count."""
    return analytics.browse_purchases(common.clean_purchases(spark, data_dir), BROWSE_START, BROWSE_END)


def filter_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings passing the rating, value, user-activity and price filters together."""
    return analytics.filter_ratings(common.clean_ratings(spark, data_dir),
                                    common.clean_catalog(spark, data_dir))


def user_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating count, mean, sd, extremes and range."""
    return analytics.user_stats(common.clean_ratings(spark, data_dir))


def user_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user bias, variance, most and least given rating, style and consistency."""
    return analytics.user_insights(common.clean_ratings(spark, data_dir))


def user_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating with its quality band and position in the user's history."""
    return analytics.user_history(common.clean_ratings(spark, data_dir))


def product_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most rated products with rating and price statistics."""
    return analytics.product_stats(common.clean_ratings(spark, data_dir),
                                   common.clean_catalog(spark, data_dir))


def product_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog product: price spread, rating summary, raters and recent reviews."""
    return analytics.product_detail(common.clean_catalog(spark, data_dir),
                                    common.clean_ratings(spark, data_dir), AS_OF)


def product_engagement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's ten highest ratings with their users, and its count, mean and sd."""
    return analytics.product_engagement(common.clean_ratings(spark, data_dir))

RATING_HISTOGRAM_BY_ENTITY_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
e AS (SELECT 'user' AS entity, user_id AS id, CAST(rating AS DECIMAL(18, 6)) AS x FROM c
      UNION ALL SELECT 'product', product_id, CAST(rating AS DECIMAL(18, 6)) FROM c),
b AS (SELECT entity, id, min(x) AS lo, max(x) AS hi FROM e GROUP BY ALL),
g AS (SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bin FROM b),
l AS (SELECT *, lo + bin * (hi - lo) / 10 AS lower, lo + (bin + 1) * (hi - lo) / 10 AS upper FROM g)
SELECT l.entity, l.id, CAST(l.bin AS INTEGER) AS bin, CAST(lower AS DOUBLE) AS lower, CAST(upper AS DOUBLE) AS upper,
       count(e.x) AS rows
FROM l LEFT JOIN e ON e.entity = l.entity AND e.id = l.id AND (lo = hi OR
  ((e.x - lo) * 10 >= l.bin * (hi - lo) AND ((e.x - lo) * 10 < (l.bin + 1) * (hi - lo) OR l.bin = 9)))
GROUP BY ALL
"""
