"""Review-dump and content jobs over a folder of raw tables, with SQL statements.

The dump arrives as ``dump_lines`` (line_no, line). The jobs parse it into
reviews, split those into transactions / ratings / products, build product
profiles and features, and find similar products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal.functions.columns import unit_length
from shopsignal.functions.grouping import materialize, with_ordinal
from shopsignal.operators import cleaning, content, scoring
from shopsignal.plans import common
from shopsignal.sources.dump import parse_review_dump, read_dump_files
from shopsignal.sources.tables import write_table

# ---------------------------------------------------------------------------
# SQL
# ---------------------------------------------------------------------------

REVIEW_DUMP_INGEST_SQL = r"""
WITH s AS (SELECT line_no, trim(line, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13)) AS t FROM dump_lines),
r AS (SELECT line_no, t, coalesce(max(CASE WHEN t = '' THEN line_no END)
                                  OVER (ORDER BY line_no ROWS UNBOUNDED PRECEDING), -1) AS rec FROM s),
f AS (SELECT rec, line_no, t,
             CASE WHEN starts_with(t, 'product/productId:') THEN 'product_id'
                  WHEN starts_with(t, 'product/title:') THEN 'title'
                  WHEN starts_with(t, 'product/price:') THEN 'price'
                  WHEN starts_with(t, 'review/userId:') THEN 'user_id'
                  WHEN starts_with(t, 'review/profileName:') THEN 'profile_name'
                  WHEN starts_with(t, 'review/helpfulness:') THEN 'helpfulness'
                  WHEN starts_with(t, 'review/score:') THEN 'score'
                  WHEN starts_with(t, 'review/time:') THEN 'time'
                  WHEN starts_with(t, 'review/summary:') THEN 'summary'
                  WHEN starts_with(t, 'review/text:') THEN 'text' END AS field,
             regexp_replace(regexp_extract(t, '^[^:]*:(.*)$', 1), '^\s+|\s+$', '', 'g') AS v
      FROM r WHERE t <> ''),
g AS (SELECT rec, min(line_no) AS seq, count(field) AS known,
             arg_max(v, line_no) FILTER (WHERE field = 'product_id') AS product_id,
             arg_max(v, line_no) FILTER (WHERE field = 'title') AS title,
             arg_max(v, line_no) FILTER (WHERE field = 'price') AS price,
             arg_max(v, line_no) FILTER (WHERE field = 'user_id') AS user_id,
             arg_max(v, line_no) FILTER (WHERE field = 'profile_name') AS profile_name,
             arg_max(v, line_no) FILTER (WHERE field = 'helpfulness') AS helpfulness,
             arg_max(v, line_no) FILTER (WHERE field = 'score') AS score,
             arg_max(v, line_no) FILTER (WHERE field = 'time') AS time,
             arg_max(v, line_no) FILTER (WHERE field = 'summary') AS summary,
             arg_max(v, line_no) FILTER (WHERE field = 'text') AS text
      FROM f GROUP BY rec)
SELECT seq, product_id, title, TRY_CAST(price AS DOUBLE) AS price, user_id, profile_name,
       CASE WHEN helpfulness IS NULL THEN NULL
            WHEN regexp_matches(helpfulness, '^[^/]*/[^/]*$')
                 AND TRY_CAST(split_part(helpfulness, '/', 1) AS DOUBLE) IS NOT NULL
                 AND NOT isnan(TRY_CAST(split_part(helpfulness, '/', 1) AS DOUBLE))
                 AND TRY_CAST(split_part(helpfulness, '/', 2) AS DOUBLE) > 0
                 AND TRY_CAST(split_part(helpfulness, '/', 2) AS DOUBLE)
                     = floor(TRY_CAST(split_part(helpfulness, '/', 2) AS DOUBLE))
            THEN TRY_CAST(split_part(helpfulness, '/', 1) AS DOUBLE)
                 / TRY_CAST(split_part(helpfulness, '/', 2) AS DOUBLE)
            ELSE 0.0 END AS helpfulness,
       TRY_CAST(score AS DOUBLE) AS score,
       CASE WHEN regexp_matches(time, '^[+-]?[0-9]+$') THEN TRY_CAST(time AS BIGINT) END AS time,
       summary, text
FROM g WHERE known > 0
"""

REVIEW_TABLE_SPLIT_SQL = f"""
WITH r AS ({REVIEW_DUMP_INGEST_SQL})
SELECT seq, user_id, product_id, score AS rating, helpfulness, coalesce(price, 0.0) AS price, time FROM r
WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL AND product_id <> ''
  AND score IS NOT NULL
"""

PRODUCT_RATERS_SQL = f"""
WITH r AS ({REVIEW_DUMP_INGEST_SQL})
SELECT product_id, list(user_id ORDER BY seq) AS raters, avg(price) AS avg_price, count(*) AS review_count
FROM r WHERE product_id IS NOT NULL GROUP BY product_id
"""

PREPARE_REVIEWS_SQL = f"""
WITH r AS ({REVIEW_DUMP_INGEST_SQL})
SELECT seq, product_id, price, coalesce(score, 0.0) AS score, helpfulness,
       lower(concat_ws(' ', coalesce(title, ''), coalesce(summary, ''), coalesce(text, ''))) AS combined_text,
       coalesce(nullif(regexp_extract(coalesce(title, ''), '([\\pL\\pN\\pM_]+)', 1), ''), 'Unknown') AS category
FROM r
"""

PRODUCT_PROFILES_SQL = f"""
WITH r AS ({REVIEW_DUMP_INGEST_SQL}),
p AS (SELECT seq, product_id, title, price, coalesce(score, 0.0) AS score, helpfulness,
             coalesce(nullif(regexp_extract(coalesce(title, ''), '([\\pL\\pN\\pM_]+)', 1), ''), 'Unknown')
               AS category FROM r WHERE product_id IS NOT NULL)
SELECT product_id, arg_min(title, seq) AS title, arg_min(category, seq) AS category,
       arg_min(price, seq) FILTER (WHERE price IS NOT NULL) AS price, avg(score) AS mean_score,
       avg(helpfulness) AS mean_helpfulness, count(*) AS review_count
FROM p GROUP BY product_id
"""

NUMERIC_FEATURES_SQL = f"""
WITH pr AS ({PRODUCT_PROFILES_SQL}),
m AS (SELECT quantile_cont(price, 0.5) AS med FROM pr),
x AS (SELECT product_id, coalesce(price, m.med) AS price, mean_score AS score,
             coalesce(mean_helpfulness, 0.0) AS helpfulness, ln(1 + review_count) AS log_count FROM pr, m),
s AS (SELECT avg(price) AS mp, stddev_pop(price) AS sp, avg(score) AS ms, stddev_pop(score) AS ss,
             avg(helpfulness) AS mh, stddev_pop(helpfulness) AS sh, avg(log_count) AS ml,
             stddev_pop(log_count) AS sl FROM x)
SELECT product_id,
       CASE WHEN sp = 0 THEN 0.0 ELSE (price - mp) / sp END AS price_z,
       CASE WHEN ss = 0 THEN 0.0 ELSE (score - ms) / ss END AS score_z,
       CASE WHEN sh = 0 THEN 0.0 ELSE (helpfulness - mh) / sh END AS helpfulness_z,
       CASE WHEN sl = 0 THEN 0.0 ELSE (log_count - ml) / sl END AS log_count_z
FROM x, s
"""

CATEGORY_FEATURES_SQL = f"""
WITH pr AS ({PRODUCT_PROFILES_SQL}),
c AS (SELECT category, count(*) AS n FROM pr GROUP BY 1),
s AS (SELECT category, row_number() OVER (ORDER BY n DESC, category) - 1 AS slot FROM c QUALIFY slot < 50)
SELECT pr.product_id, CASE WHEN s.slot IS NULL THEN 'Other' ELSE pr.category END AS category_used,
       CAST(coalesce(s.slot, 50) AS INTEGER) AS slot
FROM pr LEFT JOIN s USING (category)
"""

_TFIDF_BASE = f"""
p AS ({PREPARE_REVIEWS_SQL}),
tok AS (SELECT product_id, unnest(regexp_extract_all(combined_text, '[\\pL\\pN\\pM_]{{2,}}')) AS term
        FROM p WHERE product_id IS NOT NULL),
cnt AS (SELECT product_id, term, count(*) AS c FROM tok
        WHERE term NOT IN ('a', 'an', 'and', 'the', 'is', 'it', 'this', 'was', 'of', 'to', 'in', 'on',
                           'for', 'with', 'my', 'but', 'not')
        GROUP BY ALL),
n AS (SELECT count(DISTINCT product_id) AS n FROM p WHERE product_id IS NOT NULL),
st AS (SELECT term, count(*) AS df, sum(c) AS total FROM cnt GROUP BY term),
voc AS (SELECT st.term, st.df, ln((1 + n.n) / (1 + st.df)) + 1 AS idf FROM st, n
        WHERE st.df >= 2 AND st.df <= 0.8 * n.n ORDER BY total DESC, term LIMIT 2000),
raw AS (SELECT cnt.product_id, cnt.term, cnt.c * voc.idf AS w FROM cnt JOIN voc USING (term))
"""

TFIDF_TERMS_SQL = f"""
WITH {_TFIDF_BASE}
SELECT product_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY product_id)) AS weight FROM raw
"""


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reviews parsed from the raw dump lines."""
    return parse_review_dump(common.raw(spark, data_dir, "dump_lines"))


def review_table_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions table of the parsed reviews (ratings and products are written alongside)."""
    transactions, _, _ = cleaning.split_reviews(reviews_job(spark, data_dir))
    return transactions


def write_review_tables(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> None:
    """Parse the dump and write reviews, transactions, ratings and products, replacing old output."""
    reviews = reviews_job(spark, data_dir)
    write_table(reviews, f"{out_dir}/reviews", fmt)
    transactions, ratings, products = cleaning.split_reviews(reviews)
    write_table(transactions, f"{out_dir}/transactions", fmt)
    write_table(ratings, f"{out_dir}/ratings", fmt)
    write_table(products, f"{out_dir}/products", fmt)


def product_raters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers of each product in file order, with its mean price."""
    return cleaning.product_raters(reviews_job(spark, data_dir))


def prepared_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.prepare_reviews(reviews_job(spark, data_dir))


def prepare_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with filled text, default scores, combined text and category."""
    return prepared_reviews(spark, data_dir).select(
        "seq", "product_id", "price", "score", "helpfulness", "combined_text", "category")


def product_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile per reviewed product."""
    return content.product_profiles(prepared_reviews(spark, data_dir))


def tfidf_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weight of each kept term of each product document."""
    weights, _ = content.tfidf(prepared_reviews(spark, data_dir))
    return weights.select("product_id", "term", "weight")


def lsa_vectors_job(spark: SparkSession, data_dir: str, k: int = 150) -> DataFrame:
    """Latent product vectors by truncated SVD of the TF-IDF matrix, with explained variance."""
    weights, _ = content.tfidf(prepared_reviews(spark, data_dir))
    vectors, ratio = content.lsa(weights, k=k)
    return vectors.withColumn("explained_variance", F.lit(float(ratio)))


def numeric_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised price, mean score, helpfulness and log review count per product."""
    return content.numeric_features(product_profiles_job(spark, data_dir))


def category_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category slot of each product over the 50 commonest categories."""
    return content.category_features(product_profiles_job(spark, data_dir))


def _unit_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    weights, _ = content.tfidf(prepared_reviews(spark, data_dir))
    # Sized, scanned for its width and joined block by block: compute it once.
    return materialize(content.sparse_rows(weights), "tfidf_rows")


def similar_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most cosine-similar products of every product (exact)."""
    return content.similar_items(_unit_vectors(spark, data_dir))


def similar_items_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest products of every product."""
    return content.similar_items_approx(_unit_vectors(spark, data_dir))


def ingest_dump_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Reviews of a dump that lies in one or more text files, numbered from 1 in order of the files' names.

    The table is written to ``out_dir``/reviews, replacing an earlier one, and returned as written.
    """
    # Numbering reads its input twice.
    reviews = materialize(parse_review_dump(read_dump_files(spark, path)), "parsed-reviews")
    numbered = with_ordinal(reviews, ["seq"], "_at").withColumn("record_no", F.col("_at") + 1)
    write_table(numbered.select("record_no", *[c for c in reviews.columns if c != "seq"]), f"{out_dir}/reviews")
    return spark.read.parquet(f"{out_dir}/reviews")


def cb_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the dump's neighbour edges that content normalisation keeps."""
    edges = materialize(similar_items_job(spark, data_dir), "neighbours")
    found = scoring.retention(edges, scoring.normalize_cb(edges), "content")
    return found.select(F.col("rows_before").alias("edges"), F.col("rows_after").alias("kept"),
                        F.col("retained").alias("retention"))


def combine_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined product vectors: LSA text, numeric and category blocks, weighted 0.6/0.3/0.1."""
    return combined_features(reviews_job(spark, data_dir))


def combined_features(reviews: DataFrame) -> DataFrame:
    """Combined vectors of the products in parsed ``reviews``."""
    prepared = materialize(content.prepare_reviews(reviews), "prepared-reviews")
    profiles = materialize(content.product_profiles(prepared), "profiles")
    weights, _ = content.tfidf(prepared)
    text, _ = content.lsa(weights)
    return content.combine_features(text, content.numeric_features(profiles),
                                    content.category_features(profiles))


def content_similarity_build_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 n: int = 10) -> DataFrame:
    """Whole content job: reviews to combined vectors to the n most similar products.

    Edges are written under ``out_dir`` when given.
    """
    edges = combined_neighbours(reviews_job(spark, data_dir), n)
    if out_dir:
        write_table(edges, f"{out_dir}/neighbours")
        return spark.read.parquet(f"{out_dir}/neighbours")
    return edges


def combined_neighbours(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The n products most similar to each product by text, price, rating and category together.

    The combined dense vectors are turned into unit sparse rows so the same
    blocked exact join serves both feature kinds.
    """
    feats = materialize(combined_features(reviews), "combined-features")
    unit = feats.select(
        "product_id",
        F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x).alias("_sq"), "features")
    rows = unit.select(
        "product_id",
        F.sequence(F.lit(0), F.size("features") - 1).alias("idx"),
        F.when(F.col("_sq") > 0, unit_length("features"))
        .otherwise(F.col("features")).alias("w"))
    return content.similar_items(rows, n=n)
