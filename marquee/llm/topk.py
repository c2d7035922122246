"""Exact top-k inner products by reading sorted lists, without random access.

Candidates come in blocks.  A block keeps, for every dimension, the list of its
values in order.  A query reads each list from the end that raises its score,
all to one depth.  A value that a list has shown counts as it is; one it hasn't
shown is at most the last one shown.  So every row has an upper bound, which
falls as reading goes on.  The lower bound of a query is its k-th best score in
one block, found first and carried to all others.  Where the heads of the lists
stay below it, a block isn't read for that query.  Otherwise reading stops when
few rows can still reach it, and those get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.shipping import ship_package
from marquee.session import freeze

ROWS, QUERIES, TOGETHER = 8192, 1024, 256
#: Parts of the lists read before the bounds are compared, and the share of rows that may stay open.
DEPTHS, OPEN = (0.5, 0.75, 0.9), 0.02


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, NaN or infinite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad


class Block:
    """Rows with their lists, for the ``k`` best; scores are exact below 2 ** 53."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        # Ties go to smaller ids: of equal vectors only those of the first k ids, and of one for the query's own, count.
        _, same = np.unique(np.ascontiguousarray(values).view(f"V{values.itemsize * values.shape[1]}"), return_inverse=True)
        rows = np.argsort(same.ravel(), kind="stable")
        place = _place_in_run(same.ravel()[rows])
        number = np.cumsum((place == 0) | (np.diff(ids[rows], prepend=0) != 0))
        kept = np.sort(rows[number - number[np.arange(len(rows)) - place] <= k])
        self.ids, self.values = ids[kept], values[kept]
        self.lists = np.sort(self.values, axis=0)
        self.k = k

    def highest(self, queries: np.ndarray, part: float) -> np.ndarray:
        """Upper bounds of all rows for each query, with ``part`` of every list read."""
        depth = max(1, int(len(self.ids) * part))
        falling = np.maximum(self.values, self.lists[-depth])
        rising = np.minimum(self.values, self.lists[depth - 1])
        return np.maximum(queries, 0) @ falling.T + np.minimum(queries, 0) @ rising.T

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray) -> pd.DataFrame:
        """The ``k`` best rows of each query that reach ``least``, its lower bound; never the query's own."""
        heads = np.maximum(queries, 0) @ self.lists[-1] + np.minimum(queries, 0) @ self.lists[0]
        left = np.flatnonzero(heads >= least)
        found = []
        for part in DEPTHS:
            reach = self.highest(queries[left], part) >= least[left, None]
            few = reach.mean(axis=1) <= OPEN
            query, row = np.nonzero(reach[few])
            query = left[few][query]
            found.append((query, row, np.einsum("ij,ij->i", queries[query], self.values[row])))
            left = left[~few]
        scores = queries[left] @ self.values.T  # lists read to their end
        scores[query_ids[left, None] == self.ids] = -np.inf
        first = np.argsort(-scores, axis=1, kind="stable")[:, : self.k]
        found.append((np.repeat(left, first.shape[1]), first.ravel(), np.take_along_axis(scores, first, 1).ravel()))
        query, row, score = (np.concatenate(column) for column in zip(*found, strict=True))
        good = (self.ids[row] != query_ids[query]) & (score >= least[query])
        query, row, score = query[good], row[good], score[good]
        order = np.lexsort((row, -score, query))
        order = order[_place_in_run(query[order]) < self.k]
        return pd.DataFrame({
            "query": query[order], "query_id": query_ids[query[order]], "vec_id": self.ids[row[order]],
            "score": score[order].astype("int64"),
        })


def _place_in_run(values: np.ndarray) -> np.ndarray:
    """How many neighbours before each value are equal to it."""
    place = np.arange(len(values))
    new = np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    return place - np.maximum.accumulate(np.where(new, place, 0))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack (vec_id, vector) into blocks of up to ``rows`` rows, each partition by itself."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, values = [], []
        for batch in batches:
            for key, value in zip(batch["vec_id"], batch["vector"], strict=True):
                ids.append(key)
                values.append(value)
                if len(ids) == rows:
                    yield packed(ids, values)
                    ids, values = [], []
        if ids:
            yield packed(ids, values)

    def packed(ids: list, values: list) -> pd.DataFrame:
        width = max(1, *map(len, values))
        table = np.array([v if len(v) == width else np.pad(v, (0, width - len(v))) for v in values], "int64")
        return pd.DataFrame({"ids": [np.array(ids, "int64").tobytes()], "values": [table.tobytes()], "width": [width]})

    return vectors.mapInPandas(pack, "ids binary, values binary, width int")


def meetings(pairs: Iterator, k: int) -> Iterator[tuple]:
    """Each pair of blocks as (pair, candidates, ids of the queries, their vectors), in one type that is exact."""
    held = None
    for pair in pairs:
        width = max(pair.width, pair.query_width)
        table, wanted = (
            np.pad(np.frombuffer(values, "int64").reshape(-1, own), ((0, 0), (0, width - own)))
            for values, own in ((pair.values, pair.width), (pair.query_values, pair.query_width))
        )
        highest = float(np.abs(table).max()) * float(np.abs(wanted).max()) * width
        kind = "float32" if highest < 1 << 24 else "float64"
        if held is None or held[:3] != (pair.ids, width, kind):
            held = pair.ids, width, kind, Block(np.frombuffer(pair.ids, "int64"), table.astype(kind), k)
        yield pair, held[3], np.frombuffer(pair.query_ids, "int64"), wanted.astype(kind)


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product, for every row of ``queries``.

    Both hold vec_id and vector (array of integers; a shorter one counts as
    padded with zeros).  Returns query_id, rank (from 1), vec_id and score, ties
    to the smaller vec_id; all rows if there are fewer than ``k``.  A row is no
    match for a query of its own id.  Rows without an id or a vector are left out.

    Every block of queries meets every block of candidates, and each pair sends
    on its ``k`` best rows per query only.
    """
    ship_package(vectors.sparkSession)
    present = [t.filter("vec_id is not null and vector is not null").select("vec_id", "vector") for t in (vectors, queries)]
    blocks = freeze(_blocks(present[0], ROWS))
    count = present[1].count()
    asked = _blocks(present[1].repartition(-(-max(1, count) // QUERIES)), QUERIES).select(
        *(F.col(c).alias(f"query_{c}") for c in ("ids", "values", "width"))
    )

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of queries with their k-th best scores in one block of candidates."""
        from marquee.llm import topk

        for batch in batches:
            for pair, block, ids, wanted in topk.meetings(batch.itertuples(), k):
                least = np.full(len(ids), -np.inf)
                for start in range(0, len(ids), topk.TOGETHER):
                    some = slice(start, start + topk.TOGETHER)
                    found = block.best(ids[some], wanted[some], least[some])
                    last = found[found.groupby("query").cumcount() == k - 1]
                    least[start + last["query"].to_numpy()] = last["score"]
                yield pd.DataFrame({
                    "query_ids": [pair.query_ids], "query_values": [pair.query_values],
                    "query_width": [pair.query_width], "query_least": [least.tobytes()],
                })

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from marquee.llm import topk

        for batch in batches:
            for pair, block, ids, wanted in topk.meetings(batch.itertuples(), k):
                least = np.frombuffer(pair.query_least).astype(wanted.dtype)
                for start in range(0, len(ids), topk.TOGETHER):
                    some = slice(start, start + topk.TOGETHER)
                    yield block.best(ids[some], wanted[some], least[some]).drop(columns="query")

    bounded = freeze(blocks.limit(1).crossJoin(asked).mapInPandas(
        bound, "query_ids binary, query_values binary, query_width int, query_least binary"
    ))
    found = blocks.crossJoin(bounded).mapInPandas(match, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
