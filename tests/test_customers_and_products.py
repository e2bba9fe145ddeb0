"""Companion products, cohorts, return reasons and order money against plain Python versions, with one key that holds a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations
from statistics import median

from shoplake.operators import accounting, analytics, baskets, customers
from shoplake.schemas import CUSTOMERS, ORDERS


def cents(values):
    return float(sum((Decimal(str(v)) for v in values if v is not None), Decimal(0)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_companions_with_an_order_that_holds_every_product(spark):
    draw = random.Random(1)
    names = [f"p{k}" for k in range(40)] + ["Émile", "p1 ", "P1", "\U0001f381 box", "｡"]
    lines = [(f"o{draw.randrange(60)}", draw.choice(names[:25])) for _ in range(300)] + [("huge", n) for n in names] * 2
    lines += [(None, "p1"), ("o1", None), ("alone", "only one")]
    held = defaultdict(set)
    for order, product in lines:
        if order and product:
            held[order].add(product)
    together, orders = Counter(), Counter()
    for products in held.values():
        together.update(permutations(products, 2))
        orders.update(products)
    expected = set()
    for product in orders:
        best = sorted(((-n, b.encode(), b) for (a, b), n in together.items() if a == product))[:5]
        expected |= {(product, rank, b, -n, orders[product]) for rank, (n, _, b) in enumerate(best, 1)}
    table = spark.createDataFrame(lines, "order_id string, product_name string")
    for block in (7, 1000):
        assert {tuple(r) for r in baskets.products_bought_together(table, block=block).collect()} == expected


def test_cohorts_with_a_guest_account(spark):
    draw = random.Random(2)
    orders = [("guest" if draw.random() < 0.4 else f"c{draw.randrange(30)}", draw.choice([None, date(2024, 1, 31) + timedelta(draw.randrange(300))])) for _ in range(500)]
    orders += [("undated", None)]
    months = defaultdict(set)
    for customer, day in orders:
        if day:
            months[customer].add(day.year * 12 + day.month - 1)
    sizes, active = Counter(min(m) for m in months.values()), Counter((min(m), x - min(m)) for m in months.values() for x in m)
    expected = {
        (date(first // 12, first % 12 + 1, 1), since, sizes[first], n, cents([Decimal(100 * n) / sizes[first]])) for (first, since), n in active.items()
    }
    found = customers.customer_cohort_retention(spark.createDataFrame(orders, "customer_id string, order_date date"))
    assert {tuple(r) for r in found.collect()} == expected


def test_median_days_by_reason(spark):
    draw = random.Random(3)
    dates = {f"o{k}": draw.choice([None, date(2024, 5, 1) + timedelta(draw.randrange(60))]) for k in range(50)}
    returns = [(
        draw.choice([None, "Toys"]), draw.choice([None, "late", " Late", "LATE ", "torn"]), draw.choice([*dates, "none", None]),
        draw.choice([None, date(2024, 6, 1) + timedelta(draw.randrange(40))]), draw.choice([None, -1.005, 2.675, 10.0]),
    ) for _ in range(300)] + [("Odd", "no date", "o1", None, None)]
    groups = defaultdict(list)
    for category, reason, order, day, refund in returns:
        groups[category, reason and reason.strip().lower()].append((day and dates.get(order) and (day - dates[order]).days, refund))
    expected = {
        (*key, len(rows), cents(r for _, r in rows), float(median(days)) if (days := [d for d, _ in rows if d is not None]) else None) for key, rows in groups.items()
    }
    table = spark.createDataFrame(returns, "category string, reason string, order_id string, return_date date, refund_amount double")
    found = analytics.return_reasons(table, spark.createDataFrame(list(dates.items()), "order_id string, order_date date"))
    assert {tuple(r) for r in found.collect()} == expected


def test_every_raw_order_row_has_one_outcome(spark):
    draw = random.Random(4)
    rows = [(draw.choice([None, "o1", "o2"]), draw.choice([None, "c1", "c1", "C1", "c9"]), "2024-01-01", None, draw.choice([None, 0.1, -5.0, 1e17]), 0.0) for _ in range(200)]
    expected, seen = {k: [0, []] for k in accounting.OUTCOMES}, set()
    for row in rows:
        outcome = "repeat" if row in seen else "missing_key" if None in row[:2] else "enriched" if row[1] == "c1" else "unknown_customer"
        seen.add(row)
        expected[outcome][0] += 1
        expected[outcome][1].append(row[4])
    known = spark.createDataFrame([("c1", "a"), ("c1", "b"), (None, "c")], "customer_id string, name string")
    found = accounting.order_reconciliation(spark.createDataFrame(rows, ORDERS), known).collect()
    assert {r.outcome: (r.order_rows, r.total_amount) for r in found} == {k: (n, cents(amounts)) for k, (n, amounts) in expected.items()}
    nothing = accounting.order_reconciliation(spark.createDataFrame([], ORDERS), spark.createDataFrame([], CUSTOMERS)).collect()
    assert [(r.outcome, r.order_rows, r.total_amount) for r in nothing] == [(k, 0, 0.0) for k in accounting.OUTCOMES]


def test_product_revenue_adds_up_to_what_was_charged(spark):
    # Order a: shares 3 to 1, a line without a price gets nothing. b: no line has a value, so they share equally. c: no lines.
    snapshot = spark.createDataFrame([("a", 80.0), ("b", 9.0), ("c", 5.0), ("d", None), ("e", -4.0)], "order_id string, net_amount double")
    orders = spark.createDataFrame([("a", date(2024, 3, 9)), ("a", date(2024, 2, 9)), ("b", None), ("c", date(2024, 2, 1)), ("e", date(2024, 2, 3))], "order_id string, order_date date")
    lines = [
        ("a", "Toys", "Kite", 3, 10.0), ("a", "Toys", "Ball", 1, 10.0), ("a", "Toys", "Free", 2, None), ("b", None, "Kite", 0, 5.0), ("b", None, "Kite", -1, 5.0),
        ("b", "Toys", "Ball", None, 5.0), ("d", "Toys", "Kite", 1, 1.0), ("e", "Toys", "Kite", 1, 1.0), (None, "Toys", "Kite", 1, 1.0), ("z", "Toys", "Kite", 1, 1.0),
    ]
    items = spark.createDataFrame(lines, "order_id string, category string, product_name string, quantity int, unit_price double")
    found = {tuple(r)[:4]: r.net_revenue for r in accounting.product_revenue(snapshot, orders, items).collect()}
    february = date(2024, 2, 1)
    assert found == {
        (february, "Toys", "Kite", 2): 56.0, (february, "Toys", "Ball", 1): 20.0, (february, "Toys", "Free", 1): 0.0,
        (None, None, "Kite", 1): 6.0, (None, "Toys", "Ball", 1): 3.0, (february, None, None, 1): 5.0,
    }
