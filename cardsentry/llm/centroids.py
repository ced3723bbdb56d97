"""Centroid clustering of embeddings, with a vantage-point tree over the centroids.

Every round builds the tree anew and broadcasts it; its size depends on the number of
centroids alone.  Each vector then searches the tree best first: it opens the node that can
hold the nearest centroid, and stops when no waiting node can hold one that is as near as
the best so far.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.vectors import (
    add_by_group, integer_vectors, matrix, total_by_group, with_results,
)

#: Scaled components stay below this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27
#: Centroids in a leaf of the tree, and numbers that a search holds at once.
LEAF, AT_ONCE = 4, 4_000_000
#: Far more than the relative error of the square roots that bounds are made of.
ROUNDING = 2.0**-48


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every row to every centroid."""
    apart = rows[:, None, :] - centroids[None, :, :]
    return np.einsum("rcd,rcd->rc", apart, apart)


class VantageTree:
    """Splits centroids by their distance from one of them, the vantage point, and so on.

    A node compares vectors with its ``members``: the vantage point, or all centroids of a
    leaf.  ``children`` holds the two nodes below it with the least and greatest distance
    of their centroids from the vantage point.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.members: list[np.ndarray] = []
        self.children: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.members.append(numbers)
        self.children.append([])
        if len(numbers) > LEAF:
            # A centroid at the edge spreads the others' distances.
            edge = squared_distances(self.centroids[numbers], self.centroids[numbers[:1]])[:, 0].argmax()
            vantage, others = numbers[edge], np.delete(numbers, edge)
            apart = squared_distances(self.centroids[others], self.centroids[[vantage]])[:, 0]
            order = np.argsort(apart, kind="stable")
            self.members[node] = np.array([vantage])
            for half in np.array_split(order, 2):
                nearest, farthest = np.sqrt(apart[half[[0, -1]]].astype(float))
                self.children[node].append((self._grow(np.sort(others[half])), nearest, farthest))
        return node

    def nearest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every row, of equally near ones the first, and its squared distance."""
        step = max(1, AT_ONCE // max(len(self.members), LEAF * self.centroids.shape[1]))
        found = [self._search(rows[i : i + step]) for i in range(0, len(rows), step)]
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(map(np.concatenate, zip(*found)))

    def _search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every row follows its own order of nodes; rows at the same node are compared together."""
        number = np.full(len(rows), len(self.centroids))
        distance = np.full(len(rows), np.iinfo(np.int64).max)
        # The least distance that a centroid below each waiting node can have.
        bounds = np.full((len(rows), len(self.members)), np.inf)
        bounds[:, 0] = 0
        searching = np.arange(len(rows))
        while len(searching):
            waiting = bounds[searching]
            node = waiting.argmin(1)
            # Inclusive: a centroid just as near wins if its number is smaller.
            reach = np.sqrt(distance[searching].astype(float)) * (1 + ROUNDING)
            going_on = waiting[np.arange(len(node)), node] <= reach
            searching, node = searching[going_on], node[going_on]
            for at in np.unique(node):
                here, members = searching[node == at], self.members[at]
                bound = bounds[here, at]
                bounds[here, at] = np.inf
                apart = squared_distances(rows[here], self.centroids[members])
                first = apart.argmin(1)
                least, which = apart[np.arange(len(here)), first], members[first]
                better = (least < distance[here]) | (least == distance[here]) & (which < number[here])
                distance[here[better]], number[here[better]] = least[better], which[better]
                for child, low, high in self.children[at]:
                    away = np.sqrt(apart[:, 0].astype(float))
                    gap = np.maximum(away - high, low - away) - (away + high) * ROUNDING
                    bounds[here, child] = np.maximum(gap, bound)
        return number, distance


@dataclass(frozen=True)
class Clustering:
    """``assigned``: the rows with ``cluster`` and ``distance``; ``centroids``: one in each row."""

    assigned: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: str = "2",
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> Clustering:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Components count as ``floor(scale * x)``.  The centroids start as the vectors whose
    text ``<seed>:<row_id>`` has the smallest SHA-256, rows without an id last.  A round
    replaces each centroid by the floor of its vectors' mean; one without vectors stays.

    ``assigned`` has the columns of ``rows`` but the vector, ``cluster`` (from 0) and
    ``distance``, squared; those replace columns of the same names.  Rows drop out if the
    vector is NULL, has another size than ``size`` or a component that is NULL or not
    finite.  Repeated rows are vectors like any other.  With fewer vectors than clusters,
    each starts one; an empty table gives no rows and no centroids.  Scaled components of
    2^27 or more raise an error.
    """
    spark = rows.sparkSession
    vectors = integer_vectors(rows, vector, size, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row")[row_id].cast("string")).cast("binary"), 256)
    first = vectors.orderBy(key.asc_nulls_last(), "components").limit(clusters)
    centroids = np.array([r[0] for r in first.select("components").collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))

        def add_up(counts: np.ndarray, sums: np.ndarray, column: pa.ListArray, tree=tree) -> None:
            members = matrix(column, size, LIMIT)
            add_by_group(counts, sums, tree.value.nearest(members)[0], members)

        counts, sums = total_by_group(vectors, len(centroids), size, add_up)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
        tree.unpersist()
    last = spark.sparkContext.broadcast(VantageTree(centroids))

    def find(column: pa.ListArray) -> list[pa.Array]:
        number, distance = last.value.nearest(matrix(column, size, LIMIT))
        return [pa.array(number.astype(np.int32)), pa.array(distance)]

    return Clustering(with_results(vectors, {"cluster": "int", "distance": "long"}, find), centroids)
