"""Training from raw data, and its judgement on later ratings."""

import datetime as dt
from shopsignal.plans.content import combined_neighbours


def test_price_and_category_decide_between_equal_texts(spark):
    """Made-up reviews: four products with one text, alike in pairs by price and by the title's category."""
    rows = [(i * 10 + j, f"p{i}", f"Item {'ab'[i % 2]}", 5.0 + 500 * (i % 2), "u", "n", 0.5, 4.0, 0, "fine", "same words here")
            for i in range(4) for j in range(2)]
    reviews = spark.createDataFrame(rows, "seq long, product_id string, title string, price double, user_id string, "
                                          "profile_name string, helpfulness double, score double, time long, summary string, text string")
    first = {r["source_product_id"]: r["recommended_product_id"] for r in combined_neighbours(reviews, 1).collect()}
    assert first == {"p0": "p2", "p2": "p0", "p1": "p3", "p3": "p1"}
