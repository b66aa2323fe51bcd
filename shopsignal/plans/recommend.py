"""The hybrid recommendation job: from raw inputs to ranked, explained lists.

:func:`scoring_tables` wires the scoring operators together once, so that a
job, its evaluation and its model export share the same lazily planned
DataFrames. Callers supply neighbour edges: the content job's output
(:mod:`shopsignal.plans.content`) or any other edge table with
``source_product_id``, ``recommended_product_id`` and ``similarity_score``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopsignal.config import ScoringConfig
from shopsignal.functions.grouping import materialize
from shopsignal.operators import cleaning, scoring


@dataclass
class ScoringTables:
    """Every intermediate table of one scoring run (all lazy DataFrames)."""

    ratings: DataFrame          # clean rating history
    popularity: DataFrame
    levels: DataFrame           # activity levels and k per user
    cf_norm: DataFrame          # normalised CF candidates
    cb_norm: DataFrame          # normalised, filtered neighbour edges
    content: DataFrame          # one content score per product
    recs: DataFrame             # hybrid lists
    config: ScoringConfig


def scoring_tables(raw_ratings: DataFrame, cf: DataFrame, edges: DataFrame,
                   cfg: ScoringConfig = ScoringConfig(), exact_quartiles: bool | str = "select",
                   ratings_are_clean: bool = False) -> ScoringTables:
    ratings = raw_ratings if ratings_are_clean else cleaning.clean_ratings(raw_ratings)
    # The clean history feeds popularity, activity, profiles, exclusion and
    # evaluation: write it once to the shared checkpoint folder instead of
    # recomputing the keep-first aggregate for every consumer.
    ratings = materialize(ratings, "clean_ratings")
    pop = scoring.popularity(ratings)
    levels = scoring.activity_levels(ratings, cfg)
    cf_norm = scoring.normalize_cf(cf, cfg, exact=exact_quartiles)
    cb_norm = scoring.normalize_cb(edges, cfg)
    content = scoring.content_scores(cb_norm)
    recs = scoring.hybrid_recommend(cf_norm, content, pop, levels, cfg)
    return ScoringTables(ratings, pop, levels, cf_norm, cb_norm, content, recs, cfg)
