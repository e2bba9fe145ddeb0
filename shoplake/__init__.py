"""Order analytics for an online shop, built on the Spark DataFrame API.

The package cleans raw order, order-line, customer and return extracts,
joins them into an enriched order table, computes customer, revenue and
return analytics and star-schema marts, and turns change-capture messages
into an event log. Every operator is a function from DataFrames to a
DataFrame, so Catalyst sees whole plans and chooses joins, shuffles and
pushdowns itself.

Sub-packages:

- ``functions``: column expressions (date parsing, exact money, labels, change messages).
- ``operators``: table operators (cleaning, joins, analytics, marts, quality checks).
- ``sources``: readers and writers (extracts, CSV text, lake, tables, serving upserts).
- ``plans``: whole batch jobs (ingest, analytics, marts, the daily batch).
- ``streaming``: the change-capture consumer and its stateful counts.
"""

__version__ = "0.1.0"
