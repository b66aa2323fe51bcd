"""Scoring: popularity, activity, normalisation and the hybrid recommenders.

Three scorers share the weights of :class:`~shopsignal.config.ScoringConfig`
but differ in their candidates:

* :func:`hybrid_recommend` blends the normalised CF candidates of each user;
* :func:`catalog_recommend` ranks the whole catalog with a popularity-based
  CF proxy and removes what the user has already rated;
* :func:`rerank` scores candidate lists supplied with requests.

Global statistics (quantiles, minima, maxima) are one-row aggregates attached
to every row with a broadcast of that single row; per-product and per-user
lookups are ordinary equi-joins that adaptive execution may turn into
broadcasts at run time when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsignal.config import ScoringConfig
from shopsignal.functions.columns import band, clip, minmax, nan_to_null, round9
from shopsignal.functions.grouping import attach, quantiles, top_k_per_group, with_ordinal

def _k_expr(level_col, cfg: ScoringConfig):
    lvl = F.col(level_col) if isinstance(level_col, str) else level_col
    if not cfg.adaptive_k:
        return F.lit(cfg.k_medium)
    return (F.when(lvl == "low", F.lit(cfg.k_low))
             .when(lvl == "high", F.lit(cfg.k_high))
             .otherwise(F.lit(cfg.k_medium)))


def popularity(ratings: DataFrame) -> DataFrame:
    """Score products by rating count, mean and consistency.

    Products need at least max(3, 10th percentile of counts) ratings. Count,
    mean and consistency (1 - sd / largest sd) are min-max scaled over the
    kept products (a constant gives 0) and blended 0.4 / 0.4 / 0.2.
    """
    per = ratings.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.coalesce(F.stddev_samp("rating"), F.lit(0.0)).alias("rating_sd"))
    glob = per.agg(F.max("rating_sd").alias("_max_sd"),
                   F.percentile("rating_count", 0.1).alias("_p10"))
    per = attach(per, glob).withColumn(
        "consistency",
        F.when(F.col("_max_sd") == 0, F.lit(1.0)).otherwise(1 - F.col("rating_sd") / F.col("_max_sd")))
    kept = per.where(F.col("rating_count") >= F.greatest(F.lit(3.0), F.col("_p10")))
    bounds = kept.agg(*[f(c).alias(f"_{n}_{c}") for c in ("rating_count", "mean_rating", "consistency")
                        for f, n in ((F.min, "lo"), (F.max, "hi"))])
    scored = attach(kept, bounds)

    def mm(c):
        return minmax(F.col(c).cast("double"), f"_lo_{c}", f"_hi_{c}", 0.0)
    return scored.select(
        "product_id", "rating_count", "mean_rating", "rating_sd", "consistency",
        (0.4 * mm("rating_count") + 0.4 * mm("mean_rating") + 0.2 * mm("consistency"))
        .alias("popularity_score"))


def activity_levels(ratings: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Label users low / medium / high by rating count against the 33rd and 67th percentiles.

    ``low`` is tested first, so equal activity for everyone gives all ``low``.
    """
    per = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    cuts = quantiles(per, "rating_count", [0.33, 0.67], ["_p33", "_p67"])
    lvl = (F.when(F.col("rating_count") <= F.col("_p33"), "low")
            .when(F.col("rating_count") >= F.col("_p67"), "high")
            .otherwise("medium"))
    return (attach(per, cuts).withColumn("activity_level", lvl)
            .withColumn("k", _k_expr("activity_level", cfg).cast("int"))
            .select("user_id", "rating_count", "activity_level", "k"))


def adaptive_k(requests: DataFrame, levels: DataFrame, cfg: ScoringConfig = ScoringConfig(),
               user_col: str = "user_id") -> DataFrame:
    """Attach each request's activity level and list length (6 / 10 / 14, 10 if unknown)."""
    lv = levels.select(F.col("user_id").alias("_u"), "activity_level")
    out = requests.join(lv, requests[user_col] == lv["_u"], "left").drop("_u")
    return out.withColumn("k", _k_expr("activity_level", cfg).cast("int"))


def normalize_cf(cf: DataFrame, cfg: ScoringConfig = ScoringConfig(),
                 exact: bool | str = "select", accuracy: int = 100000) -> DataFrame:
    """Clip CF predictions to the quartile fence, min-max scale, keep those above the floor.

    The fence is [Q1 - f IQR, Q3 + f IQR] with f = ``cfg.cf_iqr_fence``; a
    constant column scales to 0.5. Null predictions are dropped; repeated rows
    stay repeated. Quartiles are exact; the default method selects them by
    distributed ordinal inside approximate brackets, so memory does not grow
    with the number of distinct predictions. ``exact=False`` uses the
    approximate quartiles alone.
    """
    valid = (cf.withColumn("predicted_rating", nan_to_null("predicted_rating"))
               .where(F.col("predicted_rating").isNotNull()))
    q = quantiles(valid, "predicted_rating", [0.25, 0.75], ["_q1", "_q3"],
                  exact=exact, accuracy=accuracy)
    fence = q.select((F.col("_q1") - cfg.cf_iqr_fence * (F.col("_q3") - F.col("_q1"))).alias("_lo_f"),
                     (F.col("_q3") + cfg.cf_iqr_fence * (F.col("_q3") - F.col("_q1"))).alias("_hi_f"))
    clipped = attach(valid, fence).withColumn("_clipped", clip("predicted_rating", "_lo_f", "_hi_f"))
    bounds = clipped.agg(F.min("_clipped").alias("_lo"), F.max("_clipped").alias("_hi"))
    scored = attach(clipped, bounds).withColumn("cf_score", minmax("_clipped", "_lo", "_hi", 0.5))
    return (scored.where(F.col("cf_score") >= F.lit(cfg.min_cf_score))
                  .select("user_id", "product_id", "predicted_rating", "cf_score"))


def normalize_cb(edges: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Min-max scale neighbour similarities over all edges and keep those above the floor."""
    bounds = edges.agg(F.min("similarity_score").alias("_lo"), F.max("similarity_score").alias("_hi"))
    scored = attach(edges, bounds).withColumn("cb_score",
                                              minmax("similarity_score", "_lo", "_hi", 0.5))
    return scored.where(F.col("cb_score") >= F.lit(cfg.min_cb_score)).drop("_lo", "_hi")


def retention(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """One-row report of rows before and after a filter and the share retained."""
    b = before.agg(F.count(F.lit(1)).alias("rows_before"))
    a = after.agg(F.count(F.lit(1)).alias("rows_after"))
    return b.crossJoin(a).select(
        F.lit(name).alias("step"), "rows_before", "rows_after",
        F.try_divide(F.col("rows_after").cast("double"), F.col("rows_before")).alias("retained"))


def content_scores(cb_norm: DataFrame) -> DataFrame:
    """One user-independent content score per product: its best incoming edge."""
    return (cb_norm.groupBy(F.col("recommended_product_id").alias("product_id"))
                   .agg(F.max("cb_score").alias("cb_score")))


def product_scores(content: DataFrame, pop: DataFrame) -> DataFrame:
    """Content and popularity score of each product, null where unknown.

    Candidates meet this table in one join by product. Adaptive execution can split a hot
    product there, which it can't where a second join by product follows.
    """
    return (content.select("product_id", "cb_score")
            .join(pop.select("product_id", "popularity_score"), "product_id", "full_outer"))


def hybrid_recommend(cf_norm: DataFrame, content: DataFrame, pop: DataFrame,
                     levels: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Blend CF, content and popularity into each user's ranked list.

    Candidates are the normalised CF rows; a missing content score counts 0
    and a missing popularity 0.5. Each user keeps the first k rows (by level,
    10 without one) by score rounded to 9 places, then product id.
    """
    cand = (cf_norm.select("user_id", "product_id", "cf_score")
            .join(product_scores(content, pop), "product_id", "left")
            .join(levels.select("user_id", "activity_level"), "user_id", "left")
            .withColumn("cb_score", F.coalesce("cb_score", F.lit(0.0)))
            .withColumn("popularity_score", F.coalesce("popularity_score",
                                                       F.lit(cfg.default_popularity)))
            .withColumn("hybrid_score", F.lit(cfg.cf_weight) * F.col("cf_score")
                        + F.lit(cfg.cb_weight) * F.col("cb_score")
                        + F.lit(cfg.popularity_weight) * F.col("popularity_score")))
    ranked = top_k_per_group(
        cand, ["user_id"],
        [round9("hybrid_score").desc(), F.col("product_id").asc(), F.col("cf_score").desc()],
        cfg.max_k, _k_expr("activity_level", cfg))
    return ranked.select("user_id", "rank", "product_id", "cf_score", "cb_score",
                         "popularity_score", "hybrid_score")


def explain(recs: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Weighted contribution of each component, the main reason and a confidence label.

    Ties between contributions prefer collaborative, then content, then popularity.
    """
    cf = F.lit(cfg.cf_weight) * F.col("cf_score")
    cb = F.lit(cfg.cb_weight) * F.col("cb_score")
    pp = F.lit(cfg.popularity_weight) * F.col("popularity_score")
    out = recs.select("user_id", "rank", "product_id", "hybrid_score",
                      cf.alias("cf_contribution"), cb.alias("cb_contribution"),
                      pp.alias("popularity_contribution"))
    reason = (F.when((F.col("cf_contribution") >= F.col("cb_contribution"))
                     & (F.col("cf_contribution") >= F.col("popularity_contribution")), "collaborative")
               .when(F.col("cb_contribution") >= F.col("popularity_contribution"), "content")
               .otherwise("popularity"))
    return out.select("user_id", "rank", "product_id", "cf_contribution", "cb_contribution",
                      "popularity_contribution", reason.alias("primary_reason"),
                      band("hybrid_score").alias("confidence"))


# ---------------------------------------------------------------------------
# Whole-catalog scorer
# ---------------------------------------------------------------------------

# Catalog ranks up to this bound are joined through a broadcast of at most
# 3 x HEAD_RANKS rows; deeper ranks, needed only by users who have seen much
# of the catalog head, use a shuffle join.
HEAD_RANKS = 256


def catalog_products(pop: DataFrame, content: DataFrame, cf_norm: DataFrame) -> DataFrame:
    """Products any scorer knows: popularity, content and normalised CF keys."""
    return (pop.select("product_id").union(content.select("product_id"))
               .union(cf_norm.select("product_id")).distinct())


def rank_catalog(catalog: DataFrame, pop: DataFrame, content: DataFrame,
                 cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Score the catalog once per activity level and number it from 1 within the level.

    The score depends on the user only through the level, so this is the
    whole of the per-user scoring work. Ranks come from a distributed ordinal.
    """
    base = (catalog.join(pop.select("product_id", "popularity_score"), "product_id", "left")
                   .join(content.select("product_id", "cb_score"), "product_id", "left")
                   .select("product_id",
                           F.coalesce("popularity_score", F.lit(cfg.default_popularity))
                           .alias("popularity_score"),
                           F.coalesce("cb_score", F.lit(0.0)).alias("cb_score")))
    mult = {"low": cfg.proxy_low, "medium": cfg.proxy_medium, "high": cfg.proxy_high}
    lv = catalog.sparkSession.createDataFrame([(k, float(v), i) for i, (k, v) in
                                               enumerate(mult.items())],
                                              "activity_level string, _m double, _lv int")
    scored = (base.crossJoin(F.broadcast(lv))
              .withColumn("cf_score", F.least(F.col("popularity_score") * F.col("_m"), F.lit(1.0)))
              .withColumn("score", F.lit(cfg.cf_weight) * F.col("cf_score")
                          + F.lit(cfg.cb_weight) * F.col("cb_score")
                          + F.lit(cfg.popularity_weight) * F.col("popularity_score"))
              .withColumn("_neg", -round9("score")))
    numbered = with_ordinal(scored, ["_lv", "_neg", "product_id"], "_ord")
    starts = numbered.groupBy("activity_level").agg(F.min("_ord").alias("_start"))
    return (numbered.join(F.broadcast(starts), "activity_level")
            .withColumn("cat_rank", (F.col("_ord") - F.col("_start") + 1).cast("long"))
            .select("activity_level", "cat_rank", "product_id", "score", "cf_score", "cb_score",
                    "popularity_score"))


def catalog_lists(askers: DataFrame, ranked: DataFrame, seen: DataFrame) -> DataFrame:
    """Best unseen catalog products for each asker, exactly, without users x products.

    ``askers`` has one row per ``user_id`` with its ``activity_level`` and ``list_len``;
    ``seen`` holds (user_id, product_id) pairs to exclude. A user who has seen m products
    finds the answer within the first list_len + m catalog ranks. It is picked by rank, and
    only the picked ranks are joined with their products.
    """
    askers = askers.where(F.col("list_len") > 0)
    user = ["user_id", "activity_level"]
    ranks = (seen.select("user_id", "product_id").join(askers.select(*user), "user_id")
             .join(ranked.select("activity_level", "product_id", "cat_rank"), ["activity_level", "product_id"])
             .groupBy(*user).agg(F.collect_set("cat_rank").alias("_seen")))
    known = F.coalesce("_seen", F.array().cast("array<bigint>"))
    first = F.sequence(F.lit(1).cast("long"), F.col("list_len") + F.size(known).cast("long"))
    picked = F.slice(F.array_except(first, known), F.lit(1), F.col("list_len").cast("int"))
    slots = (askers.join(ranks, user, "left")
             .select(*user, "list_len", F.posexplode(picked).alias("_at", "cat_rank"))
             .withColumn("rank", (F.col("_at") + 1).cast("long")).drop("_at"))
    head = ranked.where(F.col("cat_rank") <= HEAD_RANKS)
    tail = ranked.where(F.col("cat_rank") > HEAD_RANKS)
    return (slots.where(F.col("cat_rank") <= HEAD_RANKS)
            .join(F.broadcast(head), ["activity_level", "cat_rank"])
            .unionByName(slots.where(F.col("cat_rank") > HEAD_RANKS)
                         .join(tail, ["activity_level", "cat_rank"]))
            .drop("cat_rank"))


def catalog_recommend(ratings: DataFrame, ranked: DataFrame, levels: DataFrame,
                      cfg: ScoringConfig = ScoringConfig(), top_k: int = 10) -> DataFrame:
    """Recommend unseen catalog products to every user of the rating history.

    Length is min(top_k, k of the user's level); products the user rated are
    excluded; ranking is by score rounded to 9 places, then product id.
    """
    askers = levels.select("user_id", "activity_level").withColumn(
        "list_len", F.least(F.lit(top_k), _k_expr("activity_level", cfg)))
    out = catalog_lists(askers, ranked, ratings.select("user_id", "product_id"))
    return out.select("user_id", "rank", "product_id", "score", "cf_score", "cb_score",
                      "popularity_score")


def popular_fallback(users: DataFrame, pop: DataFrame, n: int = 10) -> DataFrame:
    """The n most popular products for every user; no adaptive length, no exclusion."""
    top = (pop.orderBy(F.col("popularity_score").desc(), F.col("product_id").asc()).limit(n)
           .withColumn("rank", F.row_number().over(
               Window.orderBy(F.col("popularity_score").desc(), F.col("product_id").asc()))
               .cast("long")))
    # ``top`` holds at most n rows, so the broadcast is bounded by the parameter.
    return (users.select("user_id").crossJoin(F.broadcast(top))
            .select("user_id", "rank", "product_id", F.col("popularity_score").alias("score"),
                    F.lit(0.0).alias("cf_score"), F.lit(0.0).alias("cb_score"),
                    F.lit("popularity_fallback").alias("type")))


def rerank(requests: DataFrame, cf_pairs: DataFrame, content: DataFrame, pop: DataFrame,
           levels: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Score the candidates supplied with each request and keep the best.

    Candidates keep their 0-based position and repeats. CF is the pair's
    normalised score (0 if absent). Length is min(n, k), n below 1 or null
    giving 10. Ties keep request order.
    """
    req = adaptive_k(requests.where(F.col("candidates").isNotNull()), levels, cfg)
    items = req.select("request_id", "user_id", "n", "k",
                       F.posexplode("candidates").alias("position", "product_id"))
    cf = cf_pairs.groupBy("user_id", "product_id").agg(F.max("cf_score").alias("cf_score"))
    scored = (items.join(cf, ["user_id", "product_id"], "left")
              .join(product_scores(content, pop), "product_id", "left")
              .withColumn("cf_score", F.coalesce("cf_score", F.lit(0.0)))
              .withColumn("cb_score", F.coalesce("cb_score", F.lit(0.0)))
              .withColumn("popularity_score", F.coalesce("popularity_score",
                                                         F.lit(cfg.default_popularity)))
              .withColumn("score", F.lit(cfg.cf_weight) * F.col("cf_score")
                          + F.lit(cfg.cb_weight) * F.col("cb_score")
                          + F.lit(cfg.popularity_weight) * F.col("popularity_score")))
    n_eff = F.when(F.col("n").isNull() | (F.col("n") < 1), F.lit(10)).otherwise(F.col("n"))
    w = Window.partitionBy("request_id").orderBy(round9("score").desc(), F.col("position").asc())
    ranked = (scored.withColumn("rank", F.row_number().over(w).cast("long"))
              .where(F.col("rank") <= F.least(n_eff, F.col("k"))))
    labels = ("very_high", "high", "medium", "low", "very_low")
    return ranked.select("request_id", "rank", F.col("position").cast("int").alias("position"),
                         "product_id", "score", "cf_score", "cb_score", "popularity_score",
                         band("score", labels).alias("band"))


def serve_requests(requests: DataFrame, ranked: DataFrame, ratings: DataFrame,
                   levels: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Answer whole-catalog requests with an ordered item list, its length and a status.

    Empty users get ``error``; n outside 1..50 becomes 10; unknown users are
    treated as medium with nothing excluded.
    """
    n_eff = F.when(F.col("n").between(1, 50), F.col("n")).otherwise(F.lit(10))
    req = (requests.where(F.col("candidates").isNull()).select("request_id", "user_id", "n")
           .join(levels.select("user_id", "activity_level"), "user_id", "left")
           .withColumn("activity_level", F.coalesce("activity_level", F.lit("medium")))
           .withColumn("list_len", F.least(n_eff, _k_expr("activity_level", cfg))))
    bad = F.col("user_id").isNull() | (F.col("user_id") == "")
    # A user's lists begin alike, so the longest one answers all requests of the user.
    askers = req.where(~bad).groupBy("user_id", "activity_level").agg(F.max("list_len").alias("list_len"))
    items = (catalog_lists(askers, ranked, ratings).groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "product_id"))).alias("_i"))
             .select("user_id", F.transform("_i", lambda x: x["product_id"]).alias("items")))
    out = req.join(items, "user_id", "left")
    items_col = F.when(bad, F.array().cast("array<string>")).otherwise(
        F.coalesce(F.slice("items", F.lit(1), F.col("list_len").cast("int")), F.array().cast("array<string>")))
    return (out.withColumn("items", items_col)
            .select("request_id", "user_id", "items",
                    F.size("items").cast("int").alias("item_count"),
                    F.when(bad, "error").when(F.size("items") > 0, "ok").otherwise("none")
                    .alias("status")))
