"""Customer profile history over daily extracts."""

from datetime import date

import pytest

from shoplake.sources import history

ROW = "customer_id string, name string, email string, country string, customer_tier string, signup_date date"
D1, D2, D3, D4 = (date(2025, 1, k) for k in (1, 2, 3, 4))


def extract(spark, *rows):
    return spark.createDataFrame([(c, n, None, None, t, None) for c, n, t in rows], ROW)


def versions(spark, root):
    return sorted(((r.customer_id, r.name, r.customer_tier, r.valid_from, r.valid_to, r.is_current) for r in history.read_history(spark, root).collect()), key=str)


def test_profiles_are_valid_from_the_first_to_the_last_extract_that_holds_them(spark, tmp_path):
    root = str(tmp_path / "history")
    with pytest.raises(FileNotFoundError):
        history.read_history(spark, root)
    first = extract(spark, ("a", "Ann", "gold"), ("a", "Ann", "gold"), ("b", None, None), ("c", "Cy", "gold"), ("c", "Cyd", "gold"))
    second = extract(spark, ("a", "Ann", "silver"), ("b", None, None), ("c", "Cy", "gold"), ("d", "Di", None))
    assert history.load_extract(first, root, D1)
    assert versions(spark, root) == sorted([(c, n, t, D1, None, True) for c, n, t in {("a", "Ann", "gold"), ("b", None, None), ("c", "Cy", "gold"), ("c", "Cyd", "gold")}], key=str)
    assert history.load_extract(second, root, D2)
    after_two = sorted([
        ("a", "Ann", "gold", D1, D2, False), ("a", "Ann", "silver", D2, None, True), ("b", None, None, D1, None, True),
        ("c", "Cy", "gold", D1, None, True), ("c", "Cyd", "gold", D1, D2, False), ("d", "Di", None, D2, None, True),
    ], key=str)
    assert versions(spark, root) == after_two
    for rows, day in ((second, D2), (first, D1), (first, D2)):  # loaded before, or older
        assert not history.load_extract(rows, root, day)
        assert versions(spark, root) == after_two
    assert history.load_extract(first, root, D4)  # a profile that comes back is a new version
    found = versions(spark, root)
    assert ("a", "Ann", "gold", D4, None, True) in found and ("a", "Ann", "gold", D1, D2, False) in found
    assert ("b", None, None, D1, None, True) in found and ("d", "Di", None, D2, D4, False) in found
    assert not history.load_extract(second, root, D3)
