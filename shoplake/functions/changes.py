"""Expressions that decode change-capture messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schemas import CHANGE_VALUE

_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "__end"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def topic_table(topic: Column | str) -> Column:
    """The source table named by a topic: the text after its last dot."""
    return F.substring_index(_c(topic), ".", -1)


def read_json_object(value: Column | str, schema: T.StructType) -> Column:
    """Parse bytes or text as one JSON object with the fields of `schema`; NULL if it is anything else.

    A NULL value, text that is not valid JSON, a cut-off document, an object with other text
    behind it and a JSON value that is not an object all give NULL. Key names are case-sensitive and other keys are ignored.
    """
    # The parser stops after the first value and would accept what follows. So the text is put in a list
    # before an object that holds the text's own hash: the list has both only if the text is one JSON value.
    text = _c(value).cast("string")
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    parsed = F.from_json(listed, T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())])), _STRICT_JSON)
    # Through a one-element list, so that the text is parsed once.
    whole = F.transform(F.array(parsed), lambda found: F.when((F.size(found) == 2) & (F.get(found, F.lit(1)).getField(_END) == mark), F.get(found, F.lit(0))))
    return F.get(whole, F.lit(0))


def decode_change_value(value: Column | str) -> Column:
    """The change fields of a message value; NULL where it is not a JSON object (see read_json_object)."""
    return read_json_object(value, CHANGE_VALUE)


def cdc_event_type(op: Column | str) -> Column:
    """Map an operation code to an event type: c INSERT, u UPDATE, d DELETE, anything else UNKNOWN.

    The match is case-sensitive; snapshot reads (r), NULL and junk are UNKNOWN.
    """
    o = _c(op)
    return (
        F.when(o == F.lit("c"), F.lit("INSERT"))
        .when(o == F.lit("u"), F.lit("UPDATE"))
        .when(o == F.lit("d"), F.lit("DELETE"))
        .otherwise(F.lit("UNKNOWN"))
    )


def cdc_record_id(parsed: Column) -> Column:
    """The record a message is about: the first present of order_id, customer_id, return_id, item_id.

    Line and return events therefore carry their order's id. A message with
    none of them gives 'unknown'.
    """
    return F.coalesce(
        parsed.getField("order_id"),
        parsed.getField("customer_id"),
        parsed.getField("return_id"),
        parsed.getField("item_id"),
        F.lit("unknown"),
    )
