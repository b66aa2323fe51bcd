"""Content features of products and the similarity join between them.

Reviews are grouped into one profile and one text document per product.
Text becomes TF-IDF weights over a pruned vocabulary, then latent vectors by
truncated SVD; numeric and category features are standardised and one-hot
encoded; the blocks are combined into one vector per product. Similar products
are found by an exact blocked top-n cosine join (or an approximate one for
very large catalogs).

Terms are counted per (product, term) rather than by concatenating a
product's reviews into one string, so a best-selling product with a tenth of
all reviews never becomes one giant text in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsignal.functions.best_matches import best_matches
from shopsignal.functions.columns import unit_length
from shopsignal.functions.grouping import attach, code_ids, materialize, quantiles

# Default stop words removed before TF-IDF.
DEFAULT_STOP_WORDS = ("a", "an", "and", "the", "is", "it", "this", "was", "of", "to", "in", "on",
                      "for", "with", "my", "but", "not")

# Two or more Unicode word characters; greedy, so every match is a maximal run.
TOKEN_PATTERN = r"(?U)\w\w+"


def prepare_reviews(reviews: DataFrame) -> DataFrame:
    """Fill text, default scores, add lower-cased combined text and a category.

    ``category`` is the first run of word characters of the title (case kept),
    or ``Unknown``. The title is kept for product profiles.
    """
    first_word = F.regexp_extract(F.coalesce("title", F.lit("")), r"(?U)(\w+)", 1)
    return reviews.select(
        "seq", "product_id", "title", "price", F.coalesce("score", F.lit(0.0)).alias("score"),
        "helpfulness",
        F.lower(F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit("")),
                            F.coalesce("text", F.lit("")))).alias("combined_text"),
        F.when(first_word == "", F.lit("Unknown")).otherwise(first_word).alias("category"))


def product_profiles(prepared: DataFrame) -> DataFrame:
    """Per product: first title and category, first non-null price, means and review count."""
    rows = prepared.where(F.col("product_id").isNotNull())
    return rows.groupBy("product_id").agg(
        F.min_by(F.struct("title", "category"), "seq").alias("_first"),
        F.min_by("price", F.when(F.col("price").isNotNull(), F.col("seq"))).alias("price"),
        F.avg("score").alias("mean_score"), F.avg("helpfulness").alias("mean_helpfulness"),
        F.count(F.lit(1)).alias("review_count"),
    ).select("product_id", F.col("_first.title").alias("title"),
             F.col("_first.category").alias("category"), "price", "mean_score",
             "mean_helpfulness", "review_count")


def term_counts(prepared: DataFrame, stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> DataFrame:
    """(product_id, term, count) over all review text of each product.

    Stop words and reviews without any word count under a null term, so that every product has a row.
    """
    toks = (prepared.where(F.col("product_id").isNotNull())
            .select("product_id", F.explode_outer(F.regexp_extract_all("combined_text",
                                                                       F.lit(TOKEN_PATTERN), 0))
                    .alias("term")))
    if stop_words:
        toks = toks.withColumn("term", F.when(~F.col("term").isin(list(stop_words)), F.col("term")))
    return toks.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf(prepared: DataFrame, max_features: int = 2000, min_df: int = 2, max_df: float = 0.8,
          stop_words: Sequence[str] = DEFAULT_STOP_WORDS) -> tuple[DataFrame, DataFrame]:
    """TF-IDF rows (product_id, term, weight) and the vocabulary (term, idx, df).

    Terms need min_df <= df <= max_df * N over N product documents; the
    ``max_features`` most frequent of them are kept (ties by term). Weights
    are count * (ln((1 + N) / (1 + df)) + 1), L2-normalised per product.
    The vocabulary is bounded by ``max_features`` and broadcast.
    """
    # Written once: the number of products, the vocabulary and the weights all need the counts.
    counts = materialize(term_counts(prepared, stop_words), "term-counts")
    n_docs = counts.agg(F.count_distinct("product_id").alias("_n"))
    counts = counts.where(F.col("term").isNotNull())
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("_total"))
    stats = attach(stats, n_docs).where(
        (F.col("df") >= F.lit(min_df)) & (F.col("df") <= F.lit(max_df) * F.col("_n")))
    vocab = (stats.orderBy(F.col("_total").desc(), F.col("term").asc()).limit(max_features)
             .withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
             .withColumn("idf", F.log((1 + F.col("_n")) / (1 + F.col("df"))) + 1)
             .select("term", "idx", "df", "idf"))
    raw = (counts.join(F.broadcast(vocab), "term")
           .withColumn("_w", F.col("count") * F.col("idf")))
    # A product has at most max_features kept terms, so this window is bounded.
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("product_id")))
    weights = raw.withColumn("weight", F.col("_w") / norm).select("product_id", "term", "idx",
                                                                  "weight")
    return weights, vocab


def sparse_rows(weights: DataFrame) -> DataFrame:
    """One row per product with sorted term indices and weights (at most the vocabulary)."""
    return (weights.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("idx", "weight"))).alias("_e"))
            .select("product_id", F.col("_e.idx").alias("idx"), F.col("_e.weight").alias("w")))


def _gramian(rows: DataFrame, n_terms: int) -> np.ndarray:
    """Xᵀ X of sparse rows (idx, w) in one pass, and below it the sums of X's columns.

    Each task adds up its own rows, and Spark adds up the tasks. The result is bounded by the vocabulary.
    """
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_terms + 1, n_terms))
        for frame in frames:
            for at in range(0, len(frame), 1024):
                part = frame.iloc[at:at + 1024]
                x = np.zeros((len(part), n_terms))
                for row, idx, w in zip(x, part["idx"], part["w"], strict=True):
                    row[idx] = w
                total[:-1] += x.T @ x
                total[-1] += x.sum(axis=0)
        if total.any():
            yield pd.DataFrame({"term": np.arange(n_terms + 1), "sums": list(total)})

    parts = rows.select("idx", "w").mapInPandas(partial, "term int, sums array<double>")
    sums = (parts.groupBy("term").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
            .select("term", vector_to_array("sums").alias("sums")).toPandas())
    out = np.zeros((n_terms + 1, n_terms))
    out[sums["term"]] = np.stack(sums["sums"])
    return out


def lsa(weights: DataFrame, vocab_size: int | None = None, k: int = 150) -> tuple[DataFrame, float]:
    """Latent vectors X·V_k by truncated SVD, and the explained-variance ratio.

    ``X`` is the uncentred product-by-term TF-IDF matrix. k is clamped to the number
    of terms and products. V_k holds the first eigenvectors of Xᵀ X, which takes one pass
    over the products and is bounded by the vocabulary, as is the broadcast V_k.
    """
    spark = weights.sparkSession
    rows = materialize(sparse_rows(weights), "tfidf-rows")
    size = rows.agg(F.count(F.lit(1)).alias("products"), F.max(F.array_max("idx")).alias("last")).first()
    n_products = size["products"]
    if not n_products or size["last"] is None:
        return spark.createDataFrame([], "product_id string, vector array<double>"), 0.0
    n_terms = vocab_size or size["last"] + 1
    k = max(1, min(k, n_terms, n_products))
    table = _gramian(rows, n_terms)
    gram, sums = table[:-1], table[-1]
    v = np.linalg.eigh(gram)[1][:, ::-1][:, :k]
    v_b = spark.sparkContext.broadcast(v)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def project(idx: pd.Series, w: pd.Series) -> pd.Series:
        vm = v_b.value
        return pd.Series([ws @ vm[ix] for ix, ws in zip(idx, w, strict=True)])

    vectors = rows.select("product_id", project("idx", "w").alias("vector"))
    # Population variance of the output columns over that of the input columns, both from the same sums.
    total = np.trace(gram) / n_products - np.sum((sums / n_products) ** 2)
    kept = np.sum(v * (gram @ v)) / n_products - np.sum((sums @ v / n_products) ** 2)
    return vectors, float(kept / total) if total > 0 else 0.0


def numeric_features(profiles: DataFrame) -> DataFrame:
    """Z-scores (population sd, 0 when constant) of price, mean score, helpfulness, log count.

    A null price takes the median of known profile prices; null helpfulness 0.
    """
    med = quantiles(profiles, "price", [0.5], ["_med"], exact="select")
    raw = attach(profiles, med).select(
        "product_id", F.coalesce("price", "_med").alias("price"), F.col("mean_score").alias("score"),
        F.coalesce("mean_helpfulness", F.lit(0.0)).alias("helpfulness"),
        F.log1p(F.col("review_count").cast("double")).alias("log_count"))
    cols = ["price", "score", "helpfulness", "log_count"]
    st = raw.agg(*[f(c).alias(f"_{n}_{c}") for c in cols
                   for f, n in ((F.avg, "m"), (F.stddev_pop, "s"))])
    z = attach(raw, st)
    return z.select("product_id", *[
        F.when(F.col(f"_s_{c}") == 0, F.lit(0.0))
        .otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).alias(f"{c}_z") for c in cols])


def category_features(profiles: DataFrame, top: int = 50) -> DataFrame:
    """Slot of each product's category: the ``top`` commonest get 0..top-1, the rest ``Other``."""
    counts = profiles.groupBy("category").agg(F.count(F.lit(1)).alias("_n"))
    order = [F.col("_n").desc(), F.col("category").asc()]
    slots = (counts.orderBy(*order).limit(top)
             .withColumn("slot", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))
             .select("category", "slot"))
    # ``slots`` holds at most ``top`` rows.
    j = profiles.join(F.broadcast(slots), "category", "left")
    return j.select("product_id",
                    F.when(F.col("slot").isNull(), F.lit("Other")).otherwise(F.col("category"))
                    .alias("category_used"),
                    F.coalesce("slot", F.lit(top)).cast("int").alias("slot"))


def _unit_block(arr, weight: float):
    """Scale an array to unit length times ``weight``; zero or NaN blocks become zeros."""
    sq = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x * x)
    bad = F.exists(arr, lambda x: F.isnan(x)) | (sq == 0)
    return F.when(bad, F.transform(arr, lambda x: F.lit(0.0))).otherwise(
        F.transform(unit_length(arr), lambda x: x * F.lit(weight)))


def combine_features(text: DataFrame, numeric: DataFrame, category: DataFrame,
                     weights: tuple[float, float, float] = (0.6, 0.3, 0.1)) -> DataFrame:
    """One vector per product: unit text, numeric and one-hot blocks, weighted and joined.

    Products without a text vector get a zero text block of the same width.
    """
    dims = text.select(F.size("vector").alias("d")).agg(F.max("d")).first()[0] or 0
    slots = category.agg(F.max("slot")).first()[0]
    width = (slots or 0) + 1
    num = numeric.select("product_id", F.array("price_z", "score_z", "helpfulness_z",
                                               "log_count_z").alias("_num"))
    cat = category.select("product_id", F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                                                    lambda i: F.when(i == F.col("slot"), 1.0)
                                                    .otherwise(0.0)).alias("_cat"))
    zeros = F.array_repeat(F.lit(0.0), dims)
    j = (num.join(cat, "product_id", "left").join(text.select("product_id", "vector"), "product_id",
                                                    "left"))
    return j.select("product_id", F.concat(
        _unit_block(F.coalesce("vector", zeros), weights[0]),
        _unit_block("_num", weights[1]),
        _unit_block(F.coalesce("_cat", F.array_repeat(F.lit(0.0), width)), weights[2])
    ).alias("features"))


# ---------------------------------------------------------------------------
# Similarity join
# ---------------------------------------------------------------------------

def _width(vectors: DataFrame) -> int:
    return int(vectors.agg(F.max(F.array_max("idx"))).first()[0] or 0) + 1


def _neighbours(vectors: DataFrame, n: int, width: int, **how) -> DataFrame:
    """Best matches of every product among the others, by product id."""
    # Codes follow the order of ids, so ties go to the smaller id.
    codes = code_ids(vectors, "product_id", "name")
    found = best_matches(vectors.join(codes, "product_id").select("name", "idx", "w"), None, n, width, **how)
    source = codes.select("name", F.col("product_id").alias("source_product_id"))
    other = codes.select(F.col("name").alias("match"), F.col("product_id").alias("recommended_product_id"))
    return (found.join(source, "name").join(other, "match")
            .select("source_product_id", "recommended_product_id", F.col("score").alias("similarity_score"), "rank"))


def similar_items(vectors: DataFrame, n: int = 10, dims: int | None = None,
                  block_size: int | None = None) -> DataFrame:
    """Exact top-n cosine neighbours of every product, self excluded, ties by smaller id.

    ``vectors`` holds unit-length sparse rows (product_id, idx, w). They are compared in blocks of
    at most ``block_size`` products (by default, as many as a task can well hold), see
    :func:`~shopsignal.functions.best_matches.best_matches`. Compute is quadratic in the catalog size.
    """
    return _neighbours(vectors, n, dims or _width(vectors), block_size=block_size)


def random_projection(width: int, dims: int = 128, seed: int = 17) -> np.ndarray:
    """Seeded Gaussian matrix that shortens vectors of ``width`` numbers to ``dims``.

    Dot products of the short vectors approximate those of the long ones (Johnson-Lindenstrauss).
    """
    return np.random.default_rng(seed).standard_normal((width, dims)) / math.sqrt(dims)


def similar_items_approx(vectors: DataFrame, n: int = 10, dims: int = 256, candidates: int = 100,
                         seed: int = 17, block_size: int | None = None) -> DataFrame:
    """Approximate top-n neighbours: short-list on sketches, then exact rescoring.

    Vectors are sketched to ``dims`` numbers, a fraction of the exact join's cost per pair where the
    vocabulary is larger. Each pair of blocks short-lists ``candidates`` per product by their sketches and
    scores them with their exact cosine; the best n are kept. Returned scores are exact; a true neighbour
    is missed only when its sketch score falls outside the short list. Vectors that a sketch would not
    shorten are compared as they are, so that none is missed.
    """
    width = _width(vectors)
    if dims >= width:
        return _neighbours(vectors, n, width, block_size=block_size)
    return _neighbours(vectors, n, width, block_size=block_size, sketch=random_projection(width, dims, seed),
                       short_list=candidates)


def neighbour_details(edges: DataFrame, profiles: DataFrame) -> DataFrame:
    """Title, category, rating and price of both ends of every edge (left joins)."""
    prof = profiles.select("product_id", "title", "category", F.col("mean_score").alias("rating"),
                           "price")

    def side(prefix):
        return prof.select(*[F.col(c).alias(f"{prefix}_{c}" if c != "product_id"
                                            else f"{prefix}_product_id") for c in prof.columns])
    out = (edges.join(side("source"), "source_product_id", "left")
           .join(side("recommended"), "recommended_product_id", "left"))
    return out.select("source_product_id", "source_title", "source_category", "source_rating",
                      "source_price", "recommended_product_id", "recommended_title",
                      "recommended_category", "recommended_rating", "recommended_price",
                      "similarity_score", "slot")
