"""Known answers for text that is easily misread and for keys that hold much of a table."""

import random

import pytest

from shoplake.functions.changes import decode_change_value
from shoplake.functions.money import net_amount
from shoplake.sources import  lake


def test_net_amount_is_rounded_once(spark):
    rows = spark.createDataFrame([(0.12, 12.5001), (100.0, 12.5), (0.05, 50.0), (9e15, 0.0), (None, 1.0)], "t double, d double")
    assert [r[0] for r in rows.select(net_amount("t", "d")).collect()] == [0.10, 87.5, 0.03, 9e15, None]


@pytest.mark.parametrize("value, op", [
    ('{"__op":"c"}', "c"), (' {"__op":"c"} ', "c"), ('{"__op":"c"} junk', None), ("{'__op':'c'}", None), ('{"__op":"c"},{"__op":"c"}', None),
    ('{"__op":"c"}]junk', None), ('{"__op":"c"}}junk', None), ('{"__op":"c","x":NaN}', None), ('{"__op":"c"},', None), ("5", None), ('"c"', None),
    ('[{"__op":"c"}]', None), ("", None), (None, None), ("{}", None), ('{"__op":"c"', None),
])
def test_only_one_json_object_is_a_change(spark, value, op):
    parsed = spark.createDataFrame([(value,)], "v string").select(decode_change_value("v").alias("p"))
    assert parsed.select("p.__op").first()[0] == op


def test_run_ids_stay_text_and_a_rerun_replaces_its_own_rows(spark, tmp_path):
    path = f"{tmp_path}/log"
    for run, n in (("007", 3), ("2025-01-01", 2), ("007", 1)):
        lake.append_run(spark.range(n), path, run)
    assert sorted(r.pipeline_run_id for r in lake.read_runs(spark, path).collect()) == ["007", "2025-01-01", "2025-01-01"]
