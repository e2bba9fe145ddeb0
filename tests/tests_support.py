"""Helpers shared by the tests."""

from datetime import datetime, timezone

from shoplake.operators import cleaning, enrichment

NOW = datetime(2024, 2, 15, tzinfo=timezone.utc)
RUN_ID = "run_test"

# A hand-made shop: three customers (one keyless), orders in both date
# formats, an exact repeat, a negative total, a missing discount, an order of
# an unknown customer and one without a customer, and a return of an order
# that does not exist. Names and e-mail addresses are made up for the test.
GOLDEN_CUSTOMERS = [
    ("C1", "Ann", "ann@example.com", "KE", " Gold ", "2023-01-10"),
    ("C2", "Bo", "bo@example.com", "KE", "SILVER", "15/02/2023"),
    ("C3", "Cy", "cy@example.com", "UG", "gold", "2023-03-01"),
    (None, "Nobody", None, "KE", "gold", "2023-01-01"),
]
GOLDEN_ORDERS = [
    ("ord1", "C1", "2024-01-01", "completed", 100.0, 10.0),
    ("ord1", "C1", "2024-01-01", "completed", 100.0, 10.0),
    ("ord2", "C1", "07/01/2024", "completed", 50.0, 0.0),
    ("ord3", "C1", "2024-01-08", "pending", 20.0, None),
    ("ord4", "C2", "2024-01-15", "completed", 240.0, 0.0),
    ("ord5", "C2", "2024-02-01", "cancelled", -10.0, 0.0),
    ("ord6", None, "2024-01-03", "completed", 30.0, 0.0),
    ("ord7", "C9", "2024-01-04", "completed", 40.0, 0.0),
]
GOLDEN_ITEMS = [
    ("I1", "ord1", "Novel", "Books", 2, 20.0),
    ("I2", "ord1", "Kite", "Toys", 1, 60.0),
    ("I3", "ord2", "Atlas", "Books", 1, 50.0),
    ("I4", "ord4", "Robot", "Toys", 2, 120.0),
    ("I5", "ord6", "Pen", "Office", 3, 10.0),
    ("I6", "ord7", "Lamp", "Home", 1, 40.0),
]
GOLDEN_RETURNS = [
    ("R1", "ord1", "2024-01-05", "damaged", 95.0),
    ("R2", "ord2", "10/01/2024", "late", 50.0),
    ("R3", "ord3", "2024-01-12", "late", 5.0),
    ("R4", "ord99", "2024-01-20", "other", 7.0),
]


def clean_all(raw):
    """Clean four raw frames and enrich them."""
    orders = cleaning.clean_orders(raw["orders"], RUN_ID, NOW)
    customers = cleaning.clean_customers(raw["customers"], RUN_ID, NOW)
    items = cleaning.clean_order_items(raw["order_items"], RUN_ID, NOW)
    returns = cleaning.clean_returns(raw["returns"], RUN_ID, NOW)
    enriched = enrichment.enriched_orders(orders, customers, items)
    return {"orders": orders, "customers": customers, "items": items, "returns": returns, "enriched": enriched}
