"""Physical plans: pruned scans, no Cartesian products, no row-at-a-time Python UDFs."""

import pytest

from shopsignal.plans import analytics_jobs as aj
from shopsignal.plans import batch_run
from shopsignal.plans import cleaning_jobs as cj
from shopsignal.plans import recommend_jobs as rj


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [cj.clean_ratings_job, rj.cf_normalize_job, rj.popularity_scores_job,
                                 aj.user_history_job, aj.product_engagement_job, aj.kpis_job,
                                 batch_run.content_hybrid_recommend_job])
def test_no_cartesian_product_or_row_udf(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text


def test_clean_ratings_scan_is_pruned_and_filtered(spark, sf_small):
    text = plan_text(cj.clean_ratings_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(product_id)]" in text
    assert "normalized_rating" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_hybrid_ranking_limits_before_the_shuffle(spark, sf_small):
    text = plan_text(batch_run.content_hybrid_recommend_job(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 2


def test_product_detail_sums_ratings_up_before_the_join(spark, sf_small):
    """A product with a tenth of all ratings must not bring them into one task of a join."""
    text = plan_text(aj.product_detail_job(spark, sf_small))
    assert "LeftSemi" not in text and text.count("Join") == 1


def test_cf_score_matrix_reads_each_candidate_once(spark, sf_small):
    """The codes of users and products need the scored pairs too, which are written for that."""
    read = rj.cf_score_matrix_job(spark, sf_small).inputFiles()
    assert any("cf-pairs" in file for file in read)
    assert not any("cf_scores" in file for file in read)
