"""Hand-computed cases for sort keys, ties and column types of loyalty and segment analyses.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tavola.plans import loyalty, segment
from tests.conftest import frame


@pytest.fixture(scope="module")
def panel(spark):
    """Three segments over two months; segment 3 is in two categories, segment 4 in none."""
    rows = [(1, "May 2020", "5.00", "2.00", 1), (1, "June 2020", "7.00", "4.00", 2), (2, "May 2020", "9.00", "1.00", 3),
            (2, "June 2020", "7.00", "1.00", 6), (3, "May 2020", "9.00", "3.00", 7), (4, "June 2020", "99.00", "99.00", 1)]
    metrics = frame(spark, "segment_metrics", [
        {"segment_id": number, "month_year": month, "interest_score": D(score), "composition": D(share), "ranking": rank,
         "num_customers": 1} for number, month, score, share, rank in rows])
    places = frame(spark, "segment_map", [
        {"segment_id": number, "interest_topic": topic, "interest_category": category, "interest_subcategory": "x"}
        for number, topic, category in [(1, "tea", "drinks"), (2, "bread", "food"), (3, "soup", "drinks"), (3, "Soup", "food")]])
    return metrics, places


@pytest.fixture(scope="module")
def shop(spark):
    """Customer 1 buys tea twice and bread once, customer 2 one of each; product 9 is unknown."""
    products = frame(spark, "product_master", [
        {"product_id": 1, "product_name": "tea", "kind": "menu", "list_price": D("2.50")},
        {"product_id": 2, "product_name": "bread", "kind": "menu", "list_price": D("4.00")},
        {"product_id": 3, "product_name": "sushi", "kind": "menu", "list_price": D("10.00")}])
    day = dt.date(2021, 1, 1)
    log = frame(spark, "purchase_log", [
        {"customer_id": customer, "order_date": day + dt.timedelta(days=later), "product_id": product}
        for customer, later, product in [(1, 0, 1), (1, 0, 1), (1, 1, 2), (2, 3, 2), (2, 4, 1), (2, 4, 9), (3, 0, 3), (3, 0, 2)]])
    members = frame(spark, "loyalty_members", [{"customer_id": 1, "join_date": dt.date(2021, 1, 2)},
                                               {"customer_id": 2, "join_date": dt.date(2021, 1, 1)}])
    return log, products, members


def values(found):
    return [tuple(row) for row in found.collect()]


def test_counts_of_segments_topics_and_categories(panel):
    metrics, places = panel
    assert values(segment.segment_count(metrics)) == [(4,)]
    assert values(segment.topic_count(places)) == [(4,)]
    assert values(segment.multi_category(places)) == [(3, 2)]


def test_monthly_scores_follow_the_calendar(panel):
    assert values(segment.monthly_score(panel[0])) == [("May 2020", D("7.67")), ("June 2020", D("37.67"))]


def test_best_segments_of_a_month_break_ties_by_id(panel):
    found = values(segment.top_per_month(panel[0], k=2))
    assert sorted(found) == [("June 2020", 1, D("7.00")), ("June 2020", 4, D("99.00")),
                             ("May 2020", 2, D("9.00")), ("May 2020", 3, D("9.00"))]


def test_score_range_leaves_out_constant_segments(panel):
    assert sorted(values(segment.score_range(panel[0]))) == [(1, D("5.00"), D("7.00")), (2, D("7.00"), D("9.00"))]


def test_categories_sort_by_composition_rankings_and_rank(panel):
    assert values(segment.category_composition(*panel)) == [("drinks", D("3.00")), ("food", D("1.67"))]
    assert values(segment.category_top_rankings(*panel)) == [("drinks", 2), ("food", 1)]
    assert values(segment.category_ranking(*panel)) == [("drinks", D("3.33")), ("food", D("5.33"))]


def test_best_category_of_each_month(panel):
    assert values(segment.top_category_per_month(*panel)) == [("May 2020", "food", D("9.00")), ("June 2020", "drinks", D("7.00"))]


def test_only_segments_on_top_in_every_month_remain(panel):
    assert values(segment.always_top_ranked(panel[0])) == [(1, 2)]


def test_spend_visits_and_points(shop):
    log, products, _ = shop
    assert sorted(values(loyalty.customer_spend(log, products))) == [(1, D("9.00")), (2, D("6.50")), (3, D("14.00"))]
    assert sorted(values(loyalty.visit_days(log))) == [(1, 2), (2, 2), (3, 1)]
    assert sorted(values(loyalty.points(log, products))) == [(1, D("90.00")), (2, D("65.00")), (3, D("240.00"))]


def test_most_bought_item_breaks_ties_by_name_and_favourites_keep_them(shop):
    log, products, _ = shop
    assert values(loyalty.most_purchased_item(log, products)) == [("bread", 3)]
    assert sorted(values(loyalty.favourite_items(log, products))) == [
        (1, "tea", 2), (2, "bread", 1), (2, "tea", 1), (3, "bread", 1), (3, "sushi", 1)]


def test_spend_before_joining_leaves_out_the_join_day(shop):
    assert values(loyalty.spend_before_joining(*shop)) == [(1, 2, D("5.00"))]


def test_column_types(panel, shop):
    log, products, _ = shop
    types = {**dict(segment.score_range(panel[0]).dtypes), **dict(segment.category_top_rankings(*panel).dtypes),
             **dict(loyalty.visit_days(log).dtypes), **dict(loyalty.favourite_items(log, products).dtypes)}
    assert types == {"segment_id": "bigint", "min_score": "decimal(12,2)", "max_score": "decimal(12,2)", "interest_category": "string",
                     "ranking_count": "bigint", "customer_id": "bigint", "visit_days": "bigint", "product_name": "string",
                     "order_count": "bigint"}
