"""Cleaning of the raw rating, product and purchase tables.

Row order matters to the cleaning rules ("keep the first row of a pair"), so
every raw table carries an explicit ``seq`` column and "first" always means the
smallest ``seq``. Keep-first is an aggregate (``min_by``), never a window over
a key, so a best-selling product with a tenth of all rows does not become one
giant task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.columns import is_finite, minmax, round_half_even, strip, text_to_double, utc_time
from shopsignal.functions.grouping import attach, code_id_pairs, keep_first

CLEANING_RULES = ["unknown_user", "empty_id", "duplicate_pair", "invalid_rating", "kept"]


def _ratings_stripped(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seq",
        strip("user_id").alias("user_id"),
        strip("product_id").alias("product_id"),
        F.col("rating").alias("rating_text"),
        "time", "category")


def _missing_id(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def _valid_rating(c: str):
    return is_finite(c) & F.col(c).between(1.0, 5.0)


def _first_rows_of_pairs(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stripped rows passing the user and id rules, and the first row of each pair."""
    # Null ids never pass; saying so on the raw columns lets the scan skip them.
    s = _ratings_stripped(raw.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()))
    passing = s.where(~(F.col("user_id") == "unknown") & ~_missing_id("user_id")
                      & ~_missing_id("product_id"))
    firsts = keep_first(passing, ["user_id", "product_id"])
    return passing, firsts.withColumn("rating", text_to_double("rating_text"))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Clean the exported rating history.

    In order: strip ids; drop user ``unknown`` (case-sensitive); drop null or
    empty ids; keep the first row by ``seq`` of each (user, product); keep
    ratings that are finite numbers in [1, 5]. A pair whose first row has an
    invalid rating is lost entirely.
    """
    _, firsts = _first_rows_of_pairs(raw)
    return (firsts.where(_valid_rating("rating"))
                  .select("seq", "user_id", "product_id", "rating", "time", "category"))


def rating_cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows removed by each cleaning rule, with totals and kept distinct ids.

    Every rule appears, with 0 rows when it removed nothing.
    """
    s = _ratings_stripped(raw)
    unknown = F.coalesce(F.col("user_id") == "unknown", F.lit(False))
    missing = _missing_id("user_id") | _missing_id("product_id")
    head = s.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(unknown).alias("unknown_user"),
        F.count_if(~unknown & missing).alias("empty_id"),
        F.count_if(~unknown & ~missing).alias("passing"))
    _, firsts = _first_rows_of_pairs(raw)
    valid = _valid_rating("rating")
    tail = firsts.agg(
        F.count(F.lit(1)).alias("firsts"), F.count_if(valid).alias("kept"),
        F.count_distinct(F.when(valid, F.col("user_id"))).alias("distinct_users"),
        F.count_distinct(F.when(valid, F.col("product_id"))).alias("distinct_products"))
    totals = head.crossJoin(tail)
    counts = totals.select(
        "input_rows", F.col("kept").alias("output_rows"), "distinct_users", "distinct_products",
        F.array(
            F.struct(F.lit("unknown_user").alias("rule"), F.col("unknown_user").alias("rows")),
            F.struct(F.lit("empty_id").alias("rule"), F.col("empty_id").alias("rows")),
            F.struct(F.lit("duplicate_pair").alias("rule"),
                     (F.col("passing") - F.col("firsts")).alias("rows")),
            F.struct(F.lit("invalid_rating").alias("rule"),
                     (F.col("firsts") - F.col("kept")).alias("rows")),
            F.struct(F.lit("kept").alias("rule"), F.col("kept").alias("rows")),
        ).alias("by_rule"))
    return (counts.select("*", F.inline("by_rule")).drop("by_rule")
                  .select("rule", F.col("rows").cast("long").alias("rows"),
                          F.try_divide(F.lit(100.0) * F.col("rows"), F.col("input_rows")).alias("pct_of_input"),
                          "input_rows", "output_rows", "distinct_users", "distinct_products"))


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Strip text and keep one row per (product, description).

    Within a group the first row by ``seq`` with a positive price wins, else
    the group's first row. A product listed with two descriptions survives
    twice; null ids and descriptions form groups of their own.
    """
    s = listings.select(
        "seq", strip("product_id").alias("product_id"), strip("description").alias("description"),
        "price", strip("category").alias("category"), "rating")
    order = F.struct(F.when(F.col("price") > 0, 0).otherwise(1), F.col("seq"))
    return keep_first(s, ["product_id", "description"], order)


def first_descriptions(catalog: DataFrame) -> DataFrame:
    """Each product's first clean-catalog row: (product_id, description, price, category)."""
    valid = catalog.where(F.col("product_id").isNotNull())
    return keep_first(valid.select("seq", "product_id", "description", "price", "category"),
                      ["product_id"])


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Drop user ``unknown`` exactly, round helpfulness to 4 places, keep first pair.

    Ids are compared as exact text with no stripping; null equals null.
    Out-of-range values stay (see :func:`purchase_range_violations`).
    """
    kept = purchases.where(~F.col("user_id").eqNullSafe("unknown")).withColumn(
        "helpfulness", round_half_even("helpfulness", 4))
    return keep_first(kept, ["user_id", "product_id"])


def purchase_range_violations(clean: DataFrame) -> DataFrame:
    """One row: counts and distinct values of out-of-range fields. Null never violates."""
    bad_rating = (F.col("rating") < 1) | (F.col("rating") > 5)
    bad_help = (F.col("helpfulness") < 0) | (F.col("helpfulness") > 1)
    return clean.agg(
        F.count_if(bad_rating).alias("bad_rating_rows"),
        F.count_if(bad_help).alias("bad_helpfulness_rows"),
        F.count_if(F.col("price") < 0).alias("negative_price_rows"),
        F.array_sort(F.collect_set(F.when(bad_rating, F.col("rating")))).alias("bad_rating_values"),
        F.array_sort(F.collect_set(F.when(bad_help, F.col("helpfulness")))).alias(
            "bad_helpfulness_values"))


def catalog_purchase_report(listings: DataFrame, purchases: DataFrame) -> DataFrame:
    """What cleaning did to product metadata and to purchases: one row each.

    Rows are counted before and after, and the difference is split by rule: the user
    ``unknown`` and repeated rows. Prices, users, products and helpfulness describe the rows kept.
    Listings have no users or helpfulness. Counts over no rows are 0, other figures null.
    """
    none, count = F.lit(None), F.count(F.lit(1))

    def figures(name: str, raw: DataFrame, clean: DataFrame, users: bool) -> DataFrame:
        unknown = F.count_if(F.col("user_id") == "unknown") if users else none.cast("long")
        before = raw.agg(count.alias("input_rows"), unknown.alias("removed_unknown"))
        helpfulness = [f("helpfulness") if users else none.cast("double") for f in (F.min, F.max)]
        after = clean.agg(
            count.alias("output_rows"), (F.count_distinct("user_id") if users else none.cast("long")).alias("distinct_users"),
            F.count_distinct("product_id").alias("distinct_products"), F.count("price").alias("priced_rows"),
            F.count_if(F.isnull("price")).alias("unpriced_rows"), F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"), F.max("price").alias("max_price"),
            helpfulness[0].alias("min_helpfulness"), helpfulness[1].alias("max_helpfulness"))
        repeated = F.col("input_rows") - F.col("output_rows") - F.coalesce("removed_unknown", F.lit(0))
        return attach(before, after).select(
            F.lit(name).alias("table_name"), "input_rows", "removed_unknown", repeated.alias("removed_duplicates"), "output_rows",
            F.try_divide(F.lit(100.0) * F.col("output_rows"), F.col("input_rows")).alias("percent_kept"),
            *after.columns[1:])

    return (figures("listings", listings, clean_catalog(listings), False)
            .unionByName(figures("purchases", purchases, clean_purchases(purchases), True)))


def impute_mean(df: DataFrame, col: str) -> DataFrame:
    """Replace nulls in ``col`` with the column's mean (a one-row aggregate)."""
    mean = df.agg(F.avg(col).alias("_mean"))
    return attach(df, mean).withColumn(col, F.coalesce(col, "_mean")).drop("_mean")


def minmax_scale(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """(x - min) / (max - min) of ``col`` into ``out``; a constant column gives 0."""
    bounds = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return (attach(df, bounds).withColumn(out or col, minmax(col, "_lo", "_hi", 0.0))
            .drop("_lo", "_hi"))


def prepare_ratings(raw: DataFrame) -> DataFrame:
    """Impute and scale ratings for the interaction matrix.

    Ids are stripped and rows with a missing id dropped; nothing else is
    removed. Unparsable ratings take the mean of the parsed ones (out-of-range
    values included), then ratings are min-max scaled (0 for a constant).
    """
    s = raw.select("seq", strip("user_id").alias("user_id"), strip("product_id").alias("product_id"),
                   text_to_double("rating").alias("parsed"))
    s = s.where(~_missing_id("user_id") & ~_missing_id("product_id")).withColumn(
        "parsed", F.when(is_finite("parsed"), F.col("parsed")))
    mean = s.agg(F.avg("parsed").alias("_mean"))
    imputed = attach(s, mean).withColumn("rating", F.coalesce("parsed", "_mean"))
    bounds = imputed.agg(F.min("rating").alias("_lo"), F.max("rating").alias("_hi"))
    return (attach(imputed, bounds)
            .withColumn("normalized_rating", minmax("rating", "_lo", "_hi", 0.0))
            .select("seq", "user_id", "product_id", "rating", "normalized_rating"))


def interaction_matrix(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sparse user-by-product matrix: (entries, user codes, product codes).

    Codes are zero-based positions in ascending text order of the id; an entry
    holds the sum of the pair's ratings.
    """
    users, products = code_id_pairs(ratings, "user_id", "product_id")
    sums = ratings.groupBy("user_id", "product_id").agg(F.sum("rating").alias("rating"))
    entries = (sums.join(users, "user_id").join(products, "product_id")
                   .select("user_idx", "product_idx", "user_id", "product_id", "rating"))
    return entries, users, products


def with_event_time(df: DataFrame, time_col: str = "time") -> DataFrame:
    """Epoch seconds as a UTC timestamp, date and ``yyyy-MM-dd HH:mm:ss`` text."""
    ts = utc_time(time_col)
    return (df.withColumn("event_time", F.timestamp_seconds(time_col))
              .withColumn("event_date", F.to_date(ts))
              .withColumn("formatted", F.date_format(ts, "yyyy-MM-dd HH:mm:ss")))


def split_reviews(reviews: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split parsed reviews into (transactions, ratings, products).

    Reviews lacking a user, product or score are dropped. Transactions get a
    null price as 0.0; products keep one row per review and the null price.
    """
    def present(c):
        return F.col(c).isNotNull() & (F.col(c).cast("string") != "")
    kept = reviews.where(present("user_id") & present("product_id") & F.col("score").isNotNull())
    transactions = kept.select("seq", "user_id", "product_id", F.col("score").alias("rating"),
                               "helpfulness", F.coalesce("price", F.lit(0.0)).alias("price"), "time")
    ratings = kept.select("seq", "user_id", "product_id", F.col("score").alias("rating"),
                          "helpfulness")
    products = kept.select("seq", "product_id", F.col("title").alias("description"), "price")
    return transactions, ratings, products


def product_raters(reviews: DataFrame) -> DataFrame:
    """Per product: reviewers in file order (duplicates and nulls kept), mean price, count.

    The list of a product is its whole review history, so the hottest product's
    row is as long as its number of reviews; partial lists are combined per
    task before the shuffle.
    """
    return (reviews.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("seq", "user_id"))).alias("_r"),
                 F.avg("price").alias("avg_price"),
                 F.count(F.lit(1)).alias("review_count"))
            .select("product_id", F.transform("_r", lambda x: x["user_id"]).alias("raters"),
                    "avg_price", "review_count"))

