"""Forecasts learn only from what came before, and say more than chance."""

import random
from datetime import date, timedelta

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplake.operators import forecasts

NOVEMBER = date(2024, 11, 1)


def test_units_are_forecast_from_earlier_lines_only(spark):
    draw = random.Random(1)
    lines, dates = [], {}
    for k in range(3000):
        dates[f"o{k}"] = date(2023, 6, 1) + timedelta(draw.randrange(548))
        lines.append((f"o{k}", f"p{min(int(draw.expovariate(0.2)), 30)}", draw.choice([1, 1, 2, None])))
    dates |= {"undated": None, "late": date(2024, 11, 9)}
    lines += [("undated", "p0", 500), ("late", "new product", 3), (None, "p0", 500), ("o1", None, 500), ("late", "p0", -1000)]
    columns = "order_id string, product_name string, quantity int"
    run = lambda rows: {r.product_name: r for r in forecasts.demand_forecast(spark.createDataFrame(rows, columns), spark.createDataFrame(list(dates.items()), "order_id string, order_date date"), NOVEMBER).collect()}
    found = run(lines)
    units = lambda month: {p: sum(q or 0 for o, name, q in lines if name == p and dates.get(o) and dates[o].replace(day=1) == month) for p in found}
    actual, october = units(NOVEMBER), units(date(2024, 10, 1))
    assert set(found) == {name for o, name, _ in lines if name and dates.get(o) and dates[o] < NOVEMBER}
    assert {p: r.actual_units for p, r in found.items()} == actual and "new product" not in found
    known = [p for p in found if p != "p0"]
    assert sum(abs(found[p].forecast_units - actual[p]) for p in known) < sum(abs(october[p] - actual[p]) for p in known)
    earlier = [line for line in lines if dates.get(line[0]) and dates[line[0]] < NOVEMBER]
    assert {p: r.forecast_units for p, r in run(earlier).items()} == {p: r.forecast_units for p, r in found.items()}
    assert all(r.forecast_units >= 0 for r in found.values())


def test_frequent_customers_score_higher_and_later_orders_change_nothing(spark):
    draw = random.Random(2)
    cut_off = date(2024, 10, 1)
    pace = {f"c{k}": draw.choice([0.002, 0.03]) for k in range(300)}
    orders = [(c, date(2024, 1, 1) + timedelta(day)) for c, chance in pace.items() for day in range(366) if draw.random() < chance]
    orders += [orders[0], ("c1", None)]
    profiles = spark.createDataFrame([(c, draw.choice([None, "gold"])) for c in [*pace, *pace]], "customer_id string, customer_tier string")
    run = lambda rows: {r.customer_id: r for r in forecasts.reorder_score(spark.createDataFrame(rows, "customer_id string, order_date date"), profiles, cut_off).collect()}
    found = run(orders)
    before = {c for c, day in orders if day and day < cut_off}
    again = {c for c, day in orders if day and cut_off <= day <= date(2024, 12, 29)}
    assert set(found) == before and {c for c, r in found.items() if r.ordered_again} == before & again
    yes, no = ([r.probability for r in found.values() if r.ordered_again == told] for told in (True, False))
    assert sum(a > b for a in yes for b in no) > 0.7 * len(yes) * len(no)
    assert abs(sum(r.probability for r in found.values()) - len(yes)) < 0.1 * len(found)
    earlier = run([o for o in orders if o[1] and o[1] < cut_off])
    assert all(abs(earlier[c].probability - r.probability) < 1e-9 and not earlier[c].ordered_again for c, r in found.items())
    assert {r.probability for r in run([("c1", date(2024, 9, 30))]).values()} == {0.5}


def test_customers_are_scored_after_rows_were_observed_in_the_session(spark):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get["n"] == 3
    orders = [(f"c{k}", date(2024, 3, 1) + timedelta(k)) for k in range(10)] + [(f"c{k}", date(2024, 8, 1)) for k in range(5)]
    profiles = spark.createDataFrame([(f"c{k}", "gold") for k in range(10)], "customer_id string, customer_tier string")
    scores = forecasts.reorder_score(spark.createDataFrame(orders, "customer_id string, order_date date"), profiles, date(2024, 10, 1)).collect()
    assert len(scores) == 10 and all(0 <= r.probability <= 1 for r in scores)
