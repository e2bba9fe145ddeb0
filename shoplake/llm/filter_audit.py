"""What each filter of a corpus removes, in every order in which the filters could run.

Documents are counted by the set of filters that they fail, per part of the corpus (such as a
language). That leaves 2^m counts for m filters, however many documents there are. Each part's
counts become a decision diagram: a level for each filter, a passing and a failing branch,
and on every node the documents below it. The path that passes every filter holds what an
order of filters keeps and removes at each step. Swapping two neighbouring levels turns the
diagram of one order into the next one's, so all m! orders are visited without counting again.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplake.llm.common import runs, word_pieces

MOST_FILTERS = 7
_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUED = bytes(range(0x80, 0xC0))


def text_failures(text: bytes, least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3, unwanted: bytes = b"#$%&*|") -> int:
    """The filters that a UTF-8 text fails, one bit each.

    1: too few words. 2: too few distinct ones, in percent. 4: too many A-Z, in percent of the
    characters. 8: an unwanted character. Words are set apart by ASCII white space; case counts.
    """
    n, distinct = 0, set()
    for piece in word_pieces(text):
        words = piece.split()
        n += len(words)
        distinct.update(words)
    without = lambda unwanted: len(text.translate(None, unwanted))
    failed = (
        n < least_words,
        100 * len(distinct) < least_distinct * n,
        100 * (len(text) - without(_CAPITALS)) > most_capitals * without(_CONTINUED),
        without(unwanted) < len(text),
    )
    return sum(1 << k for k, fails in enumerate(failed) if fails)


def count_failures(docs: DataFrame, fails: Callable[[bytes], int], filters: int, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, mask, n, and the sums of `labels`): documents of every part by the filters that they fail.

    `fails` gives a text's failures of the first `filters` filters, one bit each. One more filter, the
    highest bit, fails every document whose text a document with a smaller id has. Among rows
    that share text and id one counts as the original; null ids come last. `labels` has one row for an
    id, with 0/1 columns to sum; what it lacks counts as 0. A null part is the empty string, a null text is empty.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(2)):
                texts = [(t or "").encode() for t in batch.column(2)[a:b].to_pylist()]
                yield pa.record_batch([
                    batch.column(0)[a:b], pc.fill_null(batch.column(1)[a:b], ""),
                    pa.array([fails(t) for t in texts], pa.int32()), pa.array([sha256(t).digest() for t in texts], pa.binary()),
                ], names=["id", "part", "mask", "digest"])

    own = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *[T.StructField(c, t) for c, t in (("part", T.StringType()), ("mask", T.IntegerType()), ("digest", T.BinaryType()))]])
    sums = [c for c in labels.columns if c != id_col]
    marked = labels.select(F.col(id_col).alias("id"), *[F.col(t).alias(f"tally_{k}") for k, t in enumerate(sums)])
    rows = docs.select(id_col, F.col(part_col).cast("string"), text_col).mapInArrow(measured, own).join(marked, "id", "left")
    tallies = [f"tally_{k}" for k in range(len(sums))]
    kinds = ["part", "mask", *tallies]
    alike = rows.fillna(0, tallies).groupBy("digest", *kinds).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    # A digest has few rows left here, one for each part and label. Its original is in the first.
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last(), *kinds)
    originals = (F.row_number().over(order) == 1).cast("long")
    either = F.array(
        F.struct(F.lit(0).alias("copy"), F.col("originals").alias("rows")), F.struct(F.lit(1 << filters).alias("copy"), (F.col("n") - F.col("originals")).alias("rows"))
    )
    split = alike.select(*kinds, "n", originals.alias("originals")).select(*kinds, F.inline(either)).where("rows > 0")
    return split.groupBy("part", (F.col("mask") + F.col("copy")).alias("mask")).agg(
        F.sum("rows").alias("n"), *[F.sum(F.col("rows") * F.col(k)).alias(t) for k, t in zip(tallies, sums, strict=True)]
    )


@dataclass(frozen=True, eq=False)
class Node:
    """Documents below a point of the diagram: their number and tallies, then those that pass and those that fail the next filter."""

    weight: tuple[int, ...]
    passing: "Node | None" = None
    failing: "Node | None" = None


class Diagram:
    """A decision diagram of failure counts. Equal branches are one node, so nothing below them is built twice."""

    def __init__(self, filters: int, counts: dict[int, tuple[int, ...]], width: int):
        self.order = list(range(filters))
        self._nodes: dict[tuple, Node] = {}
        level = [self._leaf(counts.get(mask, (0,) * width)) for mask in range(1 << filters)]
        while len(level) > 1:  # the highest bit ends up on top
            level = [self._join(a, b) for a, b in zip(level[::2], level[1::2], strict=True)]
        self.root = level[0]
        self.order.reverse()

    def _leaf(self, weight: tuple[int, ...]) -> Node:
        return self._nodes.setdefault(weight, Node(weight))

    def _join(self, passing: Node, failing: Node) -> Node:
        key = (id(passing), id(failing))
        if key not in self._nodes:
            self._nodes[key] = Node(tuple(a + b for a, b in zip(passing.weight, failing.weight, strict=True)), passing, failing)
        return self._nodes[key]

    def swap(self, level: int) -> None:
        """Exchange the filters of `level` and the one below it."""

        def below(node: Node, depth: int) -> Node:
            if depth:
                return self._join(below(node.passing, depth - 1), below(node.failing, depth - 1))
            a, b = node.passing, node.failing
            return self._join(self._join(a.passing, b.passing), self._join(a.failing, b.failing))

        self.root = below(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, Node]]:
        """Each filter in order with the node it is applied to, along the path of documents that pass all before."""
        node = self.root
        for number in self.order:
            yield number, node
            node = node.passing


def neighbour_swaps(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one, one after another, lead through all orders of n things."""
    if n < 2:
        return
    inner = neighbour_swaps(n - 1)
    down = True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        down = not down
        position = next(inner, None)
        if position is None:
            return
        yield position + (not down)


def all_orders(names: str, counts: dict[int, tuple[int, ...]], width: int) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, removed tallies..., shapley) of one part, 0 counts included."""
    fails = [sum(c[0] for mask, c in counts.items() if mask >> k & 1) for k in range(len(names))]
    alone = [counts.get(1 << k, (0,))[0] for k in range(len(names))]
    total = [0] * len(names)
    diagram = Diagram(len(names), counts, width)
    rows = []
    for swap in (None, *neighbour_swaps(len(names))):
        if swap is not None:
            diagram.swap(swap)
        order = "".join(names[k] for k in diagram.order)
        for step, (k, node) in enumerate(diagram.steps(), 1):
            removed = node.failing.weight
            total[k] += removed[0]
            rows.append((order, step, node.passing.weight[0], removed[0], fails[k] - removed[0], alone[k], *removed[1:], k))
    return [(*row[:-1], total[row[-1]]) for row in rows]


def audit(counts: DataFrame, names: str, tallies: list[str]) -> DataFrame:
    """Every order of the filters, step by step, for every part of `count_failures`; an empty table gives none.

    `names` has one letter for each bit of the mask. Columns: part, filter_order, step, kept (after this
    step), removed (here), redundant (fail this filter but were removed before), unique_fails
    (fail this filter only), <tally>_lost (removed here), shapley (removed by this filter, summed over all orders).
    """
    if not 0 < len(names) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters, as every order is listed")
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{t}_lost" for t in tallies], "shapley"]
    kinds = {"filter_order": T.StringType(), "step": T.IntegerType()}
    schema = T.StructType([T.StructField("part", T.StringType()), *[T.StructField(c, kinds.get(c, T.LongType())) for c in columns]])

    def of_part(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        weights = zip(*[found[c].tolist() for c in ("n", *tallies)], strict=True)
        rows = all_orders(names, dict(zip(found["mask"].tolist(), weights, strict=True)), 1 + len(tallies))
        table = pd.DataFrame(rows, columns=columns)
        table.insert(0, "part", key[0])
        return table

    return counts.groupBy("part").applyInPandas(of_part, schema)
