"""Basket rules, recommendations, ingredient demand and change points against plain versions.

All rows that tests build here are made up.
"""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tavola.models import basket_rules, change_points, customer_revenue, ingredient_demand, recommendations
from tavola.sources.tables import Snapshot, current_orders
from tests.conftest import data_dir, frame


def plain_rules(baskets, min_support):
    held = collections.Counter(part for basket in baskets for size in range(1, len(basket) + 1) for part in itertools.combinations(sorted(basket), size))
    often = {part for part, count in held.items() if count >= Fraction(str(min_support)) * len(baskets)}
    for part in often:
        for product in part if len(part) > 1 else ():
            rest = tuple(other for other in part if other != product)
            confidence = held[part] / held[rest]
            yield rest, product, held[part], round(confidence, 9), round(confidence / (held[product,] / len(baskets)), 9)


def rules(found):
    return sorted((tuple(r.antecedent), r.consequent, r.transactions, round(r.confidence, 9), round(r.lift, 9)) for r in found.collect())


def sold(spark, baskets):
    rows = [{"txn_id": txn, "prod_id": product, "qty": 1, "price": Decimal("1.00"), "txn_date": dt.datetime(2021, 1, 1)}
            for txn, basket in enumerate(baskets) for product in basket]
    return frame(spark, "shop_lines", rows)


def test_rules_of_four_baskets(spark):
    found = rules(basket_rules.basket_rules(sold(spark, [[1, 2], [2, 1, 1], [1], [3]]), 0.5))
    assert found == [((1,), 2, 2, round(2 / 3, 9), round(4 / 3, 9)), ((2,), 1, 2, 1.0, round(4 / 3, 9))]


def test_rules_equal_a_count_of_all_subsets(spark):
    draw = random.Random(4)
    baskets = [draw.sample(range(8), draw.randint(1, 6)) for _ in range(200)]
    for min_support in (0.04, 0.035, "0.2", 1):
        assert rules(basket_rules.basket_rules(sold(spark, baskets), min_support)) == sorted(plain_rules(baskets, min_support))
    assert rules(basket_rules.basket_rules(sold(spark, []))) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rules_of_the_shop_equal_a_count_of_all_subsets(spark, folder):
    lines = Snapshot(spark, data_dir(folder))["shop_lines"].select("txn_id", "prod_id").distinct().collect()
    baskets = collections.defaultdict(set)
    for line in lines:
        baskets[line.txn_id].add(line.prod_id)
    assert rules(basket_rules.basket_rules_at(spark, data_dir(folder))) == sorted(plain_rules(list(baskets.values()), 0.001))


def recommended(found):
    out = collections.defaultdict(list)
    for row in found.orderBy("customer_id", "rank").collect():
        out[row.customer_id].append(row.product_id)
        assert row.rank == len(out[row.customer_id])
    return out


def test_recommendations_stay_within_a_group_s_own_list(spark):
    draw = random.Random(6)
    lists = [range(0, 30), range(30, 70)]
    bought = {customer: set(draw.sample(lists[customer % 2], draw.randint(3, 28))) for customer in range(400)}
    rows = [{"customer_id": customer, "order_date": dt.date(2021, 1, 1), "product_id": product}
            for customer, products in bought.items() for product in products for _ in range(draw.randint(1, 3))]
    rows += [{"customer_id": 900, "order_date": dt.date(2021, 1, 1), "product_id": None}]
    found = recommended(recommendations.product_recommendations(frame(spark, "purchase_log", rows).repartition(5)))
    own = asked = 0
    for customer, products in bought.items():
        left = set(lists[customer % 2]) - products
        assert len(set(found[customer])) == 5 and not products & set(found[customer])
        asked += min(5, len(left))
        own += len(left & set(found[customer][:len(left)]))
    assert own >= 0.95 * asked
    assert 900 not in found


def test_recommendations_end_with_the_menu(spark):
    rows = [{"customer_id": c, "order_date": dt.date(2021, 1, 1), "product_id": p} for c, p in [(1, 10), (1, 11), (1, 12), (2, 10), (2, 11), (3, 13)]]
    found = recommended(recommendations.product_recommendations(frame(spark, "purchase_log", rows), k=3))
    assert found == {1: [13], 2: [12, 13], 3: [10, 11, 12]}
    assert recommended(recommendations.product_recommendations(frame(spark, "purchase_log", []))) == {}


def test_every_customer_gets_new_items(spark):
    log = Snapshot(spark, data_dir("sf0.01"))["purchase_log"].where("product_id is not null").distinct().collect()
    bought, menu = collections.defaultdict(set), {row.product_id for row in log}
    for row in log:
        bought[row.customer_id].add(row.product_id)
    found = recommended(recommendations.product_recommendations_at(spark, data_dir("sf0.01")))
    assert all(len(found[c]) == min(5, len(menu - products)) and not set(found[c]) & products for c, products in bought.items())


def kitchen(spark, units_of, days, end=dt.date(2022, 1, 1)):
    """Completed orders with ``units_of(day)`` of item 1, which takes 2 of ingredient 7."""
    dates = [end - dt.timedelta(days=back) for back in range(days, 0, -1)]
    orders = frame(spark, "food_orders", [
        {"order_id": k, "channel": "dine_in", "order_datetime": dt.datetime.combine(day, dt.time(23, 59)), "order_status": "Completed ",
         "updated_at": dt.datetime(2022, 2, 1)} for k, day in enumerate(dates)])
    lines = frame(spark, "order_lines", [
        {"line_id": 2 * k + part, "order_id": k, "menu_item_id": 1, "quantity": None if part else units_of(day), "item_price": Decimal(1)}
        for k, day in enumerate(dates) for part in (0, 1)])
    recipes = frame(spark, "recipes", [
        {"product_id": product, "ingredient_id": ingredient, "ingredient_name": "x", "qty_required": 2, "cost_per_unit": Decimal(1)}
        for product, ingredient in ((1, 7), (2, 8))])
    return current_orders(orders), lines, recipes


def test_weekday_habits_are_forecast_whole_and_unused_ingredients_get_none(spark):
    habit = lambda day: [40, 0, 7, 9, 11, 100, 3][day.weekday()]
    for days in (365, 400, 40):
        found = ingredient_demand.ingredient_demand_forecast(*kitchen(spark, habit, days)).collect()
        assert len(found) == 2 * 28 and {row.day for row in found} == {dt.date(2022, 1, 1) + dt.timedelta(days=k) for k in range(28)}
        for row in found if days > 300 else ():
            assert row.units == pytest.approx(2 * habit(row.day) if row.ingredient_id == 7 else 0, abs=1e-6)


def test_forecast_beats_the_mean_and_ignores_later_orders(spark):
    start, snap = "2021-12-04", Snapshot(spark, data_dir("sf0.1"))
    orders, lines, recipes = snap["current_orders"], snap["order_lines"], snap["recipes"]
    forecast = {(r.ingredient_id, r.day): r.units for r in ingredient_demand.ingredient_demand_forecast(orders, lines, recipes, start).collect()}
    earlier = orders.where(f"order_datetime < date '{start}'")
    again = ingredient_demand.ingredient_demand_forecast(earlier, lines, recipes, start).collect()
    assert forecast == {(r.ingredient_id, r.day): r.units for r in again}
    use = {(r.ingredient_id, r.day): r.units for r in ingredient_demand.daily_use(orders, lines, recipes, "2020-01-01", "2022-01-01").collect()}
    first, before = min(day for _, day in use), dt.date.fromisoformat(start)
    level = collections.Counter()
    for (ingredient, day), units in use.items():
        level[ingredient] += units * (day < before) / (before - first).days
    error = lambda guess: sum(abs(guess(*key) - use.get(key, 0)) for key in forecast)
    assert error(lambda ingredient, day: forecast[ingredient, day]) < 0.9 * error(lambda ingredient, day: level[ingredient])


def plain_cuts(scores):
    """The cheapest of all ways to cut, each tried."""
    count = len(scores)
    noise = sum((b - a) ** 2 for a, b in itertools.pairwise(scores)) / max(1, 2 * (count - 1))
    ways = []
    for cuts in range(count // 3):
        for places in itertools.combinations(range(3, count - 2), cuts):
            edges = [0, *places, count]
            if all(b - a >= 3 for a, b in itertools.pairwise(edges)):
                runs = [scores[a:b] for a, b in itertools.pairwise(edges)]
                distance = sum(sum((x - sum(run) / Fraction(len(run))) ** 2 for x in run) for run in runs)
                ways.append((round(float(distance) + cuts * 3 * math.log(count) * float(noise), 9), cuts, places))
    return min(ways, default=(0, 0, ()))[2]


def test_cuts_are_the_cheapest_of_all(spark):
    draw = random.Random(2)
    for _ in range(150):
        level, scores = 10, []
        for _ in range(draw.randint(0, 13)):
            level = draw.choice([level] * 4 + [level + 8, level - 8])
            scores.append(Fraction(level * 100 + draw.choice([0, 0, 50, -50, 125]), 100))
        assert change_points.lowest_cost_cuts(scores) == plain_cuts(scores)
    assert change_points.lowest_cost_cuts([Fraction(5)] * 24) == ()


def test_change_points_of_segments(spark):
    months = [f"{name} 2020" for name in ("January", "february", "MARCH", "April", "May", "June", "July", "August", "October", "November", "December")]
    rows = [(1, month, "10" if k < 6 else "20") for k, month in enumerate(months)] + [(2, month, "7") for month in months]
    rows += [(1, None, "900"), (1, "Sept 2020", "900"), (3, "May 2020", "1"), (1, "January 2020", "10")]
    metrics = frame(spark, "segment_metrics", [{"segment_id": s, "month_year": m, "interest_score": Decimal(x)} for s, m, x in reversed(rows)])
    assert [tuple(row) for row in change_points.change_points(metrics).collect()] == [(1, dt.date(2020, 7, 1), 10.0, 20.0)]
    assert change_points.change_points_at(spark, data_dir("odd")).columns == ["segment_id", "month_start", "level_before", "level_after"]


def test_customers_are_expected_to_spend_what_they_do(spark):
    start, orders = "2021-10-01", Snapshot(spark, data_dir("sf0.1"))["current_orders"]
    forecast = {r.customer_id: r.expected_revenue for r in customer_revenue.customer_revenue_forecast(orders, start).collect()}
    done = orders.where("order_status = 'completed' and customer_id is not null")
    between = lambda first, end: collections.Counter({r.customer_id: float(r.spent or 0) for r in done.where(
        f"order_datetime >= date '{first}' and order_datetime < date '{end}'").groupBy("customer_id").agg(F.sum("total_amount").alias("spent")).collect()})
    actual, repeated = between(start, "2021-12-30"), between("2021-07-03", start)
    assert forecast.keys() == between("1900-01-01", start).keys()
    assert sum(forecast.values()) == pytest.approx(sum(actual[customer] for customer in forecast), rel=0.15)
    error = lambda guess: sum(abs(guess[customer] - actual[customer]) for customer in forecast)
    assert error(forecast) < 0.95 * error(repeated)
    again = customer_revenue.customer_revenue_forecast(orders.where(f"order_datetime < date '{start}'"), start)
    assert {r.customer_id: r.expected_revenue for r in again.collect()} == pytest.approx(forecast)


def test_a_lone_customer_is_expected_to_repeat(spark):
    orders = current_orders(frame(spark, "food_orders", [
        {"order_id": k, "customer_id": customer, "channel": "dine_in", "order_datetime": dt.datetime(2021, month, 1), "order_status": status,
         "total_amount": amount and Decimal(amount), "updated_at": dt.datetime(2021, 12, 31)}
        for k, (customer, month, status, amount) in enumerate([(1, 12, "completed", 8), (1, 11, "completed", None), (2, 12, "pending", 9), (None, 12, "completed", 9)])]))
    assert [tuple(r) for r in customer_revenue.customer_revenue_forecast(orders).collect()] == [(1, 8.0)]
