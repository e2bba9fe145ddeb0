import json

import pytest

from shoplake.llm.tool_calls import canonical, link_tool_calls, parse, problem

SCHEMA = {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}, "n": {"type": "integer"}, "tags": {"type": "array", "items": {"enum": ["a", "b"]}}}, "additionalProperties": False}
CALLS = "conv_id long, call_id string, turn int, name string, arguments string, after string, content string"
RESULTS = "conv_id long, call_id string, turn int, content string, name string"


def test_links_levels_and_problems(spark):
    # Made-up calls: a chain, a circle, an unknown predecessor, an exact repeat, and calls that can't be linked.
    good = '{"q": "é", "n": 2.0}'
    calls = spark.createDataFrame([
        (1, "a", 1, "find", good, None, "x"), (1, "b", 3, "find", "{}", "a", "x"), (1, "c", 5, "find", '{"q":"z","tags":["a","c"]}', "b", "x"),
        (1, "a", 1, "find", good, None, "y"), (2, "a", 1, "other", good, "gone", "x"), (3, "x", 1, "find", "oops", "y", "x"),
        (3, "y", 2, "find", None, "x", "x"), (None, "a", 1, "find", good, None, "x"), (4, None, 1, "find", good, None, "x"),
    ], CALLS)
    results = spark.createDataFrame([(1, "a", 2, "one", "n"), (1, "a", 2, "one", "m"), (1, "q", 4, "lost", "n"), (3, "x", 3, None, "n"), (None, "a", 2, "alone", "n")], RESULTS)
    rows = link_tool_calls(calls, results, {"find": SCHEMA}).collect()
    found = {(r.conv_id, r.call_id, r.status): (r.level, r.n_repeats, r.problem) for r in rows}
    assert len(rows) == len(found) == 10
    assert found == {
        (1, "a", "answered"): (0, 2, None), (1, "b", "unanswered"): (1, 0, "arguments.q: missing"),
        (1, "c", "unanswered"): (2, 0, "arguments.tags[1]: not an allowed value"), (2, "a", "unanswered"): (0, 0, "unknown tool"),
        (3, "x", "answered"): (None, 0, "arguments: not JSON"), (3, "y", "unanswered"): (None, 0, "arguments: not JSON"),
        (1, "q", "orphan"): (None, 0, None), (None, "a", "unanswered"): (None, 0, None), (4, None, "unanswered"): (None, 0, None),
        (None, "a", "orphan"): (None, 0, None),
    }
    assert next(r.record for r in rows if r.conv_id == 1 and r.call_id == "a") == '{"arguments":{"n":2,"q":"é"},"id":"a","name":"find","result":"one"}'
    assert link_tool_calls(calls.limit(0), results.limit(0), {}).count() == 0


def test_an_id_used_again_loses_no_call_or_result(spark):
    # Made-up calls that all have one id: two answered, one not, two at once, and one that builds on them.
    calls = [(1, "a", t, "find", json.dumps({"q": q}), after, None) for t, q, after in ((1, "p", None), (3, "q", "a"), (5, "r", None), (7, "s", None), (7, "t", None))]
    calls.append((1, "b", 4, "find", '{"q":"u"}', "a", None))
    results = [(1, "a", t, text, None) for t, text in ((2, "P"), (2, "P2"), (6, "R"), (8, "S"), (9, "T"))]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), {"find": SCHEMA}).collect()
    told = {((r := json.loads(row.record))["arguments"] or {}).get("q"): (row.turn, row.level, row.status, r["result"]) for row in rows}
    assert len(rows) == 7 and told == {
        "p": (1, 0, "answered", "P"), None: (2, None, "orphan", "P2"), "q": (3, 1, "unanswered", None), "u": (4, 2, "unanswered", None),
        "r": (5, 0, "answered", "R"), "s": (7, 0, "answered", "S"), "t": (7, 0, "answered", "T"),
    }


def test_long_chains(spark):
    calls = [(1, str(i), i, "find", '{"q":""}', str(i - 1) if i else None, None) for i in range(300)]
    rows = link_tool_calls(spark.createDataFrame(calls, CALLS).repartition(4), spark.createDataFrame([], RESULTS), {"find": SCHEMA}).collect()
    assert all(r.level == r.turn for r in rows) and len(rows) == 300


def test_canonical_json():
    value = {"b": [1, 2.5, None, True], "a": {"é": " ", "": 1e300}}
    assert canonical(parse(json.dumps(value))) == canonical(value) == canonical(dict(reversed(value.items())))
    for text in ("NaN", "", None, "{} x", "1e999", "[" * 100_000):
        with pytest.raises(ValueError):
            parse(text)
    assert problem({"q": "", "z": 1}, SCHEMA) == "arguments.z: unknown" and problem([], SCHEMA) == "arguments: not of type object"


def test_valid_json_that_is_hard_to_write(spark):
    # Made-up arguments: an escaped lone surrogate, an integer of many digits, and a type that is one of several.
    digits = "7" * 5000
    arguments = ['{"q":"\\ud800","\\udc00":1}', f'{{"q":{digits}}}', "null", "3"]
    schema = {"type": ["object", "null"], "properties": {"q": {"type": ["string", "integer"]}}, "additionalProperties": False}
    calls = spark.createDataFrame([(1, str(k), k, "find", a, None, None) for k, a in enumerate(arguments)], CALLS)
    rows = link_tool_calls(calls, spark.createDataFrame([], RESULTS), {"find": schema}).orderBy("turn").collect()
    assert [r.problem for r in rows] == ["arguments.\\udc00: unknown", None, None, "arguments: not of type object or null"]
    assert json.loads(rows[0].record)["arguments"] == {"q": "\ud800", "\udc00": 1} and digits in rows[1].record
