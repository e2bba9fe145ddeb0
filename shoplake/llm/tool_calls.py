"""Tool calls in chat data: link calls with results, order them, check arguments, write canonical JSON."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.common import cut_lineage

_SURROGATES = re.compile("[\ud800-\udfff]")
_KINDS = {
    "string": lambda v: isinstance(v, str),
    "boolean": lambda v: isinstance(v, bool),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
    "array": lambda v: isinstance(v, list),
    "object": lambda v: isinstance(v, dict),
    "null": lambda v: v is None,
}


def parse(text: str | None) -> object:
    """The value of JSON text; 1.0 is the integer 1. Raises ValueError for anything that isn't JSON, NaN included.

    Integers may have any number of digits, for which Python's own limit is lifted.
    """
    sys.set_int_max_str_digits(0)

    def number(digits: str) -> float | int:
        value = float(digits)
        if value in (float("inf"), float("-inf")):
            raise ValueError("number out of range")
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        return json.loads(text or "", parse_float=number, parse_constant=refuse)
    except RecursionError as e:
        raise ValueError("nested too deeply") from e


def escaped(text: str) -> str:
    """Text with lone surrogates, which UTF-8 can't hold, written as JSON escapes."""
    return _SURROGATES.sub(lambda found: f"\\u{ord(found[0]):04x}", text)


def canonical(value: object) -> str:
    """JSON with sorted keys and without white space: equal values give equal text."""
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False))


def problem(value: object, schema: dict, place: str = "arguments") -> str | None:
    """The first way in which a value breaks a schema of type, enum, required, properties, additionalProperties and items."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_KINDS[kind](value) for kind in kinds):
        return f"{place}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{place}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{place}.{name}: missing"
        for name in sorted(value):
            if name in known:
                if found := problem(value[name], known[name], f"{place}.{name}"):
                    return found
            elif schema.get("additionalProperties") is False:
                return f"{place}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next((p for i, v in enumerate(value) if (p := problem(v, schema["items"], f"{place}[{i}]"))), None)
    return None


def with_level(calls: DataFrame) -> DataFrame:
    """`calls` (conv_id, call_id, after, ...) with `level`: how many calls must come before, one after the other.

    Each round doubles the distance that a call looks back, so a chain of n calls takes about
    log2(n) rounds. A call after an unknown one starts at level 0. Calls that wait for each
    other in a circle get a null level.
    """
    look = cut_lineage(calls.select("conv_id", "call_id", F.col("after").alias("back"), F.when(F.col("after").isNull(), 0).otherwise(1).cast("long").alias("level")))
    for _ in range(look.count().bit_length() + 1):
        waiting = look.where("back is not null")
        if waiting.isEmpty():
            break
        earlier = look.select(F.col("conv_id").alias("c"), F.col("call_id").alias("b"), F.col("back").alias("further"), F.col("level").alias("more"))
        moved = waiting.join(earlier, (F.col("conv_id") == F.col("c")) & (F.col("back") == F.col("b")), "left")
        moved = moved.select("conv_id", "call_id", F.col("further").alias("back"), F.when(F.col("b").isNull(), F.col("level") - 1).otherwise(F.col("level") + F.col("more")).alias("level"))
        look = cut_lineage(look.where("back is null").unionByName(moved))
    return calls.join(look.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("level")).alias("level")), ["conv_id", "call_id"])


def _last_call(calls: DataFrame, named: DataFrame) -> DataFrame:
    """`named` (conv_id, call_id, turn, kind, ...) with `meant`: round and place of the last call of that id so far, or null.

    Calls of the same turn count for kind 2, not for kind 0.
    """
    each = calls.select("conv_id", "call_id", "turn", F.lit(1).alias("kind"), F.struct("round", "place").alias("use"))
    so_far = Window.partitionBy("conv_id", "call_id").orderBy("turn", "kind", "use").rowsBetween(Window.unboundedPreceding, 0)
    both = each.unionByName(named, allowMissingColumns=True).withColumn("meant", F.last("use", ignorenulls=True).over(so_far))
    return both.where("kind <> 1").drop("kind", "use")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row for each call, and for each result without a call, with its canonical JSON `record`.

    calls: conv_id, call_id, turn, name, arguments (JSON text), after (the call whose result
    it builds on, or null). results: conv_id, call_id, turn, content. Calls and results meet
    by conv_id and call_id. An id may be used again: a result belongs to the last call of its
    id so far, as does `after`, and to the first one if none came before. Calls of one id and
    turn take their results in order, one each; a result that is left over is a row of its own.
    Only rows equal in all these columns are merged, and n_repeats tells how many more there
    were. Rows without a conv_id or call_id can't be
    linked and stand alone. `level`, then `turn`, then `call_id` is an order in which every
    call comes after the one that it builds on. `status` is answered, unanswered, or orphan
    for a result that no call is left for; `problem` says what is wrong with the arguments, or null.
    Other columns aren't read. Empty tables give an empty result.
    """
    keyed = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    key = ["conv_id", "call_id", "round", "place"]
    once = lambda rows, *columns: rows.where(keyed).groupBy("conv_id", "call_id", *columns).agg((F.count("*") - 1).alias("more"))
    # An id's calls of one turn are a round, and each has a place in it.
    made = once(calls, "turn", "name", "arguments", "after").withColumn("round", F.dense_rank().over(Window.partitionBy("conv_id", "call_id").orderBy("turn")))
    made = cut_lineage(made.withColumn("place", F.row_number().over(Window.partitionBy("conv_id", "call_id", "round").orderBy("name", "arguments", "after"))))

    call, first = F.struct("call_id", "round", "place"), F.lit(1)
    building = made.where("after is not null").select("conv_id", F.col("after").alias("call_id"), "turn", F.when(F.col("after") == F.col("call_id"), 0).otherwise(2).alias("kind"), call.alias("call"))
    back = F.struct("call_id", F.coalesce("meant.round", first).alias("round"), F.coalesce("meant.place", first).alias("place"))
    links = _last_call(made, building).select("conv_id", F.col("call").alias("call_id"), back.alias("after"))
    links = links.unionByName(made.where("after is null").select("conv_id", call.alias("call_id")), allowMissingColumns=True)
    placed = made.join(with_level(cut_lineage(links)).select("conv_id", "call_id.*", "level"), key)

    answers = _last_call(made, once(results, "turn", "content").withColumn("kind", F.lit(2))).withColumn("round", F.coalesce("meant.round", first))
    in_turn = Window.partitionBy("conv_id", "call_id", "round").orderBy(F.col("meant").isNull(), "turn", "content")
    answers = answers.select("conv_id", "call_id", "round", F.row_number().over(in_turn).alias("place"), F.col("turn").alias("result_turn"), "content", F.col("more").alias("more_results"), F.lit(True).alias("answered"))
    linked = placed.withColumn("called", F.lit(True)).join(answers, key, "full")
    alone = calls.where(~keyed).select("conv_id", "call_id", "turn", "name", "arguments", F.lit(True).alias("called"))
    alone = alone.unionByName(results.where(~keyed).select("conv_id", "call_id", F.col("turn").alias("result_turn"), "content", F.lit(True).alias("answered")), allowMissingColumns=True)
    rows = linked.unionByName(alone, allowMissingColumns=True).select(
        "conv_id", "call_id", F.coalesce("turn", "result_turn").cast("long").alias("turn"), "level",
        F.when(F.col("called").isNull(), "orphan").when(F.col("answered").isNull(), "unanswered").otherwise("answered").alias("status"),
        (F.coalesce("more", F.lit(0)) + F.coalesce("more_results", F.lit(0))).alias("n_repeats"), "name", "arguments", "content",
    )

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, records = [], []
            for row in batch.select(["call_id", "status", "name", "arguments", "content"]).to_pylist():
                found, value = None, None
                if row["status"] != "orphan":
                    try:
                        value = parse(row["arguments"])
                        found = problem(value, schemas[row["name"]]) if row["name"] in schemas else "unknown tool"
                    except ValueError:
                        found, value = "arguments: not JSON", row["arguments"]
                problems.append(found and escaped(found))
                records.append(canonical({"arguments": value, "id": row["call_id"], "name": row["name"], "result": row["content"]}))
            kept = batch.select(["conv_id", "call_id", "turn", "level", "status", "n_repeats"])
            yield kept.append_column("problem", pa.array(problems, pa.string())).append_column("record", pa.array(records, pa.string()))

    kinds = dict(calls.dtypes)
    return rows.mapInArrow(told, f"conv_id {kinds['conv_id']}, call_id {kinds['call_id']}, turn long, level long, status string, n_repeats long, problem string, record string")
