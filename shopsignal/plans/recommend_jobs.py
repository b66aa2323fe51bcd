"""Scoring and model-part jobs over a folder of raw tables, with SQL statements.

``*_job(spark, data_dir)`` functions run the library operators on the raw
tables; ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.config import ScoringConfig
from shopsignal.operators import model, recs_tables, scoring
from shopsignal.operators.evaluation import sample_rows
from shopsignal.plans import common
from shopsignal.plans.cleaning_jobs import CLEAN_CATALOG_SQL, CLEAN_RATINGS_SQL

# ---------------------------------------------------------------------------
# SQL
# ---------------------------------------------------------------------------

POPULARITY_SCORES_SQL = r"""
WITH c AS ({clean_ratings}),
per AS (SELECT product_id, count(*) AS rating_count, avg(rating) AS mean_rating,
               coalesce(stddev_samp(rating), 0) AS rating_sd FROM c GROUP BY product_id),
g AS (SELECT max(rating_sd) AS max_sd, quantile_cont(rating_count, 0.1) AS p10 FROM per),
k AS (SELECT per.*, CASE WHEN g.max_sd = 0 THEN 1.0 ELSE 1 - rating_sd / g.max_sd END AS consistency
      FROM per, g WHERE rating_count >= greatest(3, g.p10)),
b AS (SELECT min(rating_count)::DOUBLE AS lc, max(rating_count)::DOUBLE AS hc,
             min(mean_rating) AS lm, max(mean_rating) AS hm,
             min(consistency) AS lo, max(consistency) AS ho FROM k)
SELECT product_id, rating_count, mean_rating, rating_sd, consistency,
       0.4 * CASE WHEN hc = lc THEN 0 ELSE (rating_count - lc) / (hc - lc) END
     + 0.4 * CASE WHEN hm = lm THEN 0 ELSE (mean_rating - lm) / (hm - lm) END
     + 0.2 * CASE WHEN ho = lo THEN 0 ELSE (consistency - lo) / (ho - lo) END AS popularity_score
FROM k, b
""".replace("{clean_ratings}", CLEAN_RATINGS_SQL)

ACTIVITY_LEVELS_SQL = r"""
WITH c AS ({clean_ratings}),
per AS (SELECT user_id, count(*) AS rating_count FROM c GROUP BY user_id),
q AS (SELECT quantile_cont(rating_count, 0.33) AS p33, quantile_cont(rating_count, 0.67) AS p67 FROM per),
l AS (SELECT user_id, rating_count,
             CASE WHEN rating_count <= p33 THEN 'low' WHEN rating_count >= p67 THEN 'high'
                  ELSE 'medium' END AS activity_level FROM per, q)
SELECT user_id, rating_count, activity_level,
       CAST(CASE activity_level WHEN 'low' THEN 6 WHEN 'high' THEN 14 ELSE 10 END AS INTEGER) AS k
FROM l
""".replace("{clean_ratings}", CLEAN_RATINGS_SQL)

ADAPTIVE_K_SQL = r"""
WITH a AS ({activity})
SELECT r.request_id, r.user_id, a.activity_level,
       CAST(CASE a.activity_level WHEN 'low' THEN 6 WHEN 'high' THEN 14 ELSE 10 END AS INTEGER) AS k
FROM rec_requests r LEFT JOIN a ON a.user_id = r.user_id
""".replace("{activity}", ACTIVITY_LEVELS_SQL)

CF_NORMALIZE_SQL = r"""
WITH v AS (SELECT user_id, product_id, predicted_rating FROM cf_scores
           WHERE predicted_rating IS NOT NULL AND NOT isnan(predicted_rating)),
q AS (SELECT quantile_cont(predicted_rating, 0.25) AS q1, quantile_cont(predicted_rating, 0.75) AS q3 FROM v),
c AS (SELECT v.*, least(greatest(predicted_rating, q1 - 1.2 * (q3 - q1)), q3 + 1.2 * (q3 - q1)) AS cl
      FROM v, q),
b AS (SELECT min(cl) AS lo, max(cl) AS hi FROM c),
s AS (SELECT user_id, product_id, predicted_rating,
             CASE WHEN hi = lo THEN 0.5 ELSE (cl - lo) / (hi - lo) END AS cf_score FROM c, b)
SELECT * FROM s WHERE cf_score >= 0.15
"""

FIRST_DESCRIPTIONS_SQL = r"""
SELECT product_id, description, price, category FROM ({clean_catalog})
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq) = 1
""".replace("{clean_catalog}", CLEAN_CATALOG_SQL)

LABEL_CANDIDATES_SQL = r"""
WITH fd AS ({first_desc}),
p AS (SELECT user_id, product_id, max(predicted_rating) AS predicted_rating FROM cf_scores GROUP BY ALL)
SELECT p.user_id, p.product_id, p.predicted_rating, fd.description
FROM p LEFT JOIN fd USING (product_id)
""".replace("{first_desc}", FIRST_DESCRIPTIONS_SQL)

TOP_FOR_USERS_SQL = r"""
WITH lc AS ({labeled}),
u AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL AND user_id <> ''),
r AS (SELECT lc.*, row_number() OVER (PARTITION BY lc.user_id
                                       ORDER BY predicted_rating DESC, product_id DESC) AS rank
      FROM lc JOIN u USING (user_id) WHERE predicted_rating >= 3.0)
SELECT user_id, rank, product_id, predicted_rating, description FROM r WHERE rank <= 10
""".replace("{labeled}", LABEL_CANDIDATES_SQL)

TRENDING_PRODUCTS_SQL = r"""
WITH lc AS ({labeled}),
per AS (SELECT product_id, count(*) AS times, avg(predicted_rating) AS mean_predicted,
               any_value(description) AS description FROM lc GROUP BY product_id HAVING count(*) >= 10)
SELECT row_number() OVER (ORDER BY mean_predicted DESC NULLS LAST, product_id) AS rank,
       product_id, times, mean_predicted, description
FROM per ORDER BY rank LIMIT 20
""".replace("{labeled}", LABEL_CANDIDATES_SQL)

PRODUCT_LOOKUP_SQL = r"""
WITH ids AS (SELECT DISTINCT unnest(candidates) AS pid FROM rec_requests)
SELECT l.* FROM listings l
WHERE regexp_replace(l.product_id, '^\s+|\s+$', '', 'g') IN (SELECT pid FROM ids WHERE pid IS NOT NULL)
"""

POPULAR_FALLBACK_SQL = r"""
WITH p AS ({popularity}),
top AS (SELECT product_id, popularity_score,
               row_number() OVER (ORDER BY popularity_score DESC, product_id) AS rank FROM p
        QUALIFY rank <= 10),
u AS (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL AND user_id <> '')
SELECT u.user_id, top.rank, top.product_id, top.popularity_score AS score, 0.0 AS cf_score,
       0.0 AS cb_score, 'popularity_fallback' AS type
FROM u, top
""".replace("{popularity}", POPULARITY_SCORES_SQL)

USER_PROFILES_SQL = r"""
WITH c AS ({clean_ratings}), a AS ({activity}),
s AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS rating_count,
             coalesce(stddev_samp(rating), 0) AS rating_sd FROM c GROUP BY user_id),
cat AS (SELECT user_id, category, count(*) AS n FROM c WHERE category IS NOT NULL GROUP BY user_id, category
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category) <= 5),
m AS (SELECT user_id, map_from_entries(list(struct_pack(k := category, v := n))) AS top_categories
      FROM cat GROUP BY user_id)
SELECT s.user_id, s.mean_rating, s.rating_count, s.rating_sd,
       coalesce(m.top_categories, MAP {}) AS top_categories, a.activity_level
FROM s LEFT JOIN m USING (user_id) LEFT JOIN a USING (user_id)
""".replace("{clean_ratings}", CLEAN_RATINGS_SQL).replace("{activity}", ACTIVITY_LEVELS_SQL)

PRODUCT_ATTRIBUTES_SQL = r"""
WITH r AS (SELECT seq, trim(product_id, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS product_id, price, rating
           FROM listings),
l AS (SELECT * FROM r WHERE product_id <> '' AND (price IS NOT NULL OR rating IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)
SELECT product_id,
       map_from_entries(list_filter([struct_pack(k := 'price', v := price),
                                     struct_pack(k := 'rating', v := rating)], lambda x: x.v IS NOT NULL))
         AS attributes
FROM l
"""

CF_SCORE_MATRIX_SQL = r"""
WITH n AS ({cf_norm}),
p AS (SELECT user_id, product_id, max(cf_score) AS cf_score FROM n GROUP BY ALL),
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_idx FROM (SELECT DISTINCT user_id FROM p)),
q AS (SELECT product_id, row_number() OVER (ORDER BY product_id) - 1 AS product_idx
      FROM (SELECT DISTINCT product_id FROM p))
SELECT u.user_idx, q.product_idx, p.user_id, p.product_id, p.cf_score
FROM p JOIN u USING (user_id) JOIN q USING (product_id)
""".replace("{cf_norm}", CF_NORMALIZE_SQL)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def popularity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity score of every product with enough clean ratings."""
    return scoring.popularity(common.clean_ratings(spark, data_dir))


def activity_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity level and list length of every user of the clean history."""
    return scoring.activity_levels(common.clean_ratings(spark, data_dir))


def adaptive_k_job(spark: SparkSession, data_dir: str, adaptive: bool = True) -> DataFrame:
    """List length of every recommendation request from its user's activity level."""
    cfg = ScoringConfig(adaptive_k=adaptive)
    levels = scoring.activity_levels(common.clean_ratings(spark, data_dir), cfg)
    req = common.raw(spark, data_dir, "rec_requests").select("request_id", "user_id")
    return scoring.adaptive_k(req, levels, cfg).select("request_id", "user_id", "activity_level", "k")


def cf_normalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised CF candidates with exact quartiles."""
    return scoring.normalize_cf(common.cf_candidates(spark, data_dir))


def cf_normalize_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised CF candidates with approximate quartiles (bounded memory)."""
    return scoring.normalize_cf(common.cf_candidates(spark, data_dir), exact=False)


def cf_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of CF candidate rows kept by normalisation."""
    cf = common.cf_candidates(spark, data_dir)
    return scoring.retention(cf, scoring.normalize_cf(cf), "cf_normalize")


def label_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """CF candidates, one per pair, with the product's first description."""
    return recs_tables.label_candidates(common.cf_candidates(spark, data_dir),
                                        common.clean_catalog(spark, data_dir))


def top_for_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten CF rows at or above rating 3 for every requesting user."""
    users = recs_tables.requesting_users(common.raw(spark, data_dir, "rec_requests"))
    return recs_tables.top_for_users(label_candidates_job(spark, data_dir), users)


def trending_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty products most often recommended by CF, by mean predicted rating."""
    return recs_tables.trending(label_candidates_job(spark, data_dir))


def product_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw metadata rows of every product named in re-ranking requests."""
    ids = recs_tables.candidate_products(common.raw(spark, data_dir, "rec_requests"))
    return recs_tables.product_lookup(common.raw(spark, data_dir, "listings"), ids)


def popular_fallback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most popular products for every requesting user."""
    users = recs_tables.requesting_users(common.raw(spark, data_dir, "rec_requests"))
    return scoring.popular_fallback(users, scoring.popularity(common.clean_ratings(spark, data_dir)))


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user rating profile with favourite categories and activity level."""
    ratings = common.clean_ratings(spark, data_dir)
    return model.user_profiles(ratings, scoring.activity_levels(ratings))


def product_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest numeric attributes of each listed product."""
    return model.product_attributes(common.raw(spark, data_dir, "listings"))


def cf_score_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coded normalised CF score per (user, product)."""
    return model.cf_score_matrix(scoring.normalize_cf(common.cf_candidates(spark, data_dir)))


def sample_rows_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Seeded evaluation sample of the clean rating history: min(20%, 40,000) rows."""
    ratings = common.clean_ratings(spark, data_dir).select("seq", "user_id", "product_id", "rating")
    return sample_rows(ratings, fraction=0.2, cap=40000, keys=["seq"], seed=seed)

