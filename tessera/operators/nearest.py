"""The most similar vectors of every vector, by cosine, without comparing every pair.

Vectors are divided into cells around centers drawn from them, and a vector is compared with those of
the cells nearest to it. How many cells that takes depends on the data: clustered vectors need a few, vectors
without any structure need about half. So the number is measured: for a sample of vectors the exact
neighbors are found among all rows, and as many cells are searched as hold ``RECALL`` of them.

Equal vectors are compared once, however many ids they have. Cells are compared in blocks of bounded size: small
cells share a block, so that a vector moves once for many of them, and no task holds the whole of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group
from tessera.sources.workspace import written

# Vectors in a cell on average, until there are MOST_CELLS cells; from then on cells grow.
CELL_ROWS = 250
MOST_CELLS = 4096
# Vectors of each length whose exact neighbors are found, to measure how many cells to search.
PROBE_SAMPLE = 200
RECALL = 0.95
# Vectors on either side of one comparison of blocks. A vector moves once per block that it meets.
BLOCK_ROWS = 16384
# Vectors that are scored against one cell at a time.
SCORED_ROWS = 4096


@dataclass
class Cells:
    """Cells of the vectors of one length: centers, vectors held, and how many cells to search."""

    centers: np.ndarray
    held: np.ndarray | None = None
    searched: int = 1

    def by_nearness(self, units: np.ndarray) -> np.ndarray:
        return np.argsort(-(units @ self.centers.T), axis=1, kind="stable")

    def shelves(self) -> np.ndarray:
        """The shelf of each cell: neighboring numbers of cells that hold about ``BLOCK_ROWS`` vectors together."""
        return (np.cumsum(self.held) - self.held) // BLOCK_ROWS

    def to_search(self, units: np.ndarray, least: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """How near a cell must be to each vector to be searched, and the shelves of these cells.

        The nearest cells are searched, but enough of them to hold ``least`` vectors.
        """
        order = self.by_nearness(units)
        short = (np.cumsum(self.held[order], axis=1) < least).sum(axis=1)
        counts = np.minimum(np.maximum(self.searched, short + 1), order.shape[1])
        last = order[np.arange(len(order)), counts - 1]
        # A little less, since the same product may be rounded otherwise in another batch.
        reach = (units * self.centers[last]).sum(axis=1) - 1e-9
        shelves = self.shelves()
        return reach, [np.unique(shelves[cells[:n]]) for cells, n in zip(order, counts)]


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~odd, F.lit(False))


def units_of(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length scaled to length 1; vectors of zeros stay."""
    rows = np.stack(vectors.to_numpy()).astype("float64")
    norms = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(norms == 0, 1, norms)


def best_of(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest scores of each row, in any order."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    return np.repeat(np.arange(len(scores)), k), columns.ravel()


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """One row for each different vector: ``vector, length, ids, group_id`` with its ``k + 1`` least ids."""
    few = top_k_per_group(rows, ["vector"], k + 1, [F.col("row_id")])
    grouped = few.groupBy("vector").agg(F.array_sort(F.collect_list("row_id")).alias("ids"))
    return grouped.select("vector", F.size("vector").alias("length"), "ids", F.col("ids")[0].alias("group_id"))


def sampled(groups: DataFrame, n: int, seed: int) -> dict[int, pd.DataFrame]:
    """``n`` vectors of each length, at random."""
    drawn = top_k_per_group(groups, ["length"], n, [F.xxhash64("group_id", F.lit(seed)), F.col("group_id")])
    return dict(list(drawn.select("length", "group_id", "vector").toPandas().groupby("length")))


def measure_search(groups: DataFrame, cells: dict[int, Cells], k: int) -> None:
    """Set how many cells are searched, from the exact neighbors of a sample."""
    asked = {length: (s["group_id"].to_numpy(), units_of(s["vector"])) for length, s in sampled(groups, PROBE_SAMPLE, 2).items()}
    places = {length: np.argsort(cells[length].by_nearness(units), axis=1) for length, (_, units) in asked.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                ids, units = asked[length]
                found = units_of(part["vector"])
                scores = units @ found.T
                scores[ids[:, None] == part["group_id"].to_numpy()[None, :]] = -2
                row, column = best_of(scores, k)
                cell = cells[length].by_nearness(found)[:, 0]
                yield pd.DataFrame(
                    {"length": length, "asked": ids[row], "score": scores[row, column], "place": places[length][row, cell[column]]}
                )

    offers = groups.select("length", "group_id", "vector").mapInPandas(compare, "length int, asked long, score double, place int")
    exact = top_k_per_group(offers.where("score > -2"), ["length", "asked"], k, [F.col("score").desc(), F.col("place")])
    for length, place in exact.groupBy("length").agg(F.percentile("place", F.lit(RECALL))).collect():
        cells[length].searched = int(np.ceil(place)) + 1


def place_vectors(groups: DataFrame, k: int) -> tuple[DataFrame, dict[int, Cells]]:
    """Distinct vectors with the ``cell`` and ``shelf`` that hold them, and where to search for their neighbors.

    That is on the shelves ``search``, in cells whose centers are as near as ``reach``. The cells come second.
    """
    sizes = dict(groups.groupBy("length").count().collect())
    cells = {
        length: Cells(units_of(drawn["vector"][: max(1, sizes[length] // CELL_ROWS)]))
        for length, drawn in sampled(groups, MOST_CELLS, 1).items()
    }

    def nearest_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                yield part.assign(cell=cells[length].by_nearness(units_of(part["vector"]))[:, 0])

    schema = "length int, group_id long, vector array<float>, cell int"
    placed = written(groups.select("length", "group_id", "vector").mapInPandas(nearest_cell, schema), "vector-cells")
    for length, known in cells.items():
        known.held = np.zeros(len(known.centers), dtype="int64")
    for length, cell, held in placed.groupBy("length", "cell").count().collect():
        cells[length].held[cell] = held
    measure_search(groups, cells, k)

    def cells_to_search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby("length"):
                least = min(k + 1, int(cells[length].held.sum()))
                reach, search = cells[length].to_search(units_of(part["vector"]), least)
                yield part.assign(shelf=cells[length].shelves()[part["cell"]], reach=reach, search=search)

    searches = placed.mapInPandas(cells_to_search, f"{schema}, shelf long, reach double, search array<long>")
    return written(searches, "vector-searches"), cells


def best_in_cells(held: pd.DataFrame, asked: pd.DataFrame, centers: np.ndarray, k: int) -> pd.DataFrame:
    """``group_id, other_id, score``: for each vector of ``asked`` the ``k`` best of ``held`` in the cells within its reach."""
    found = []
    shelved = [(centers[cell], part["group_id"].to_numpy(), units_of(part["vector"])) for cell, part in held.groupby("cell")]
    for start in range(0, len(asked), SCORED_ROWS):
        some = asked.iloc[start : start + SCORED_ROWS]
        units, reach = units_of(some["vector"]), some["reach"].to_numpy()
        scores, others = np.full((len(some), k), -np.inf), np.zeros((len(some), k), dtype="int64")
        for center, ids, vectors in shelved:
            near = np.flatnonzero(units @ center >= reach)
            for first in range(0, len(ids) if len(near) else 0, SCORED_ROWS):
                offered = units[near] @ vectors[first : first + SCORED_ROWS].T
                row, column = (x.reshape(len(near), -1) for x in best_of(offered, k))
                both = np.hstack([scores[near], offered[row, column]])
                names = np.hstack([others[near], ids[first + column]])
                best = np.argpartition(-both, k - 1, axis=1)[:, :k]
                scores[near], others[near] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
        row, column = np.nonzero(scores > -np.inf)
        found.append(pd.DataFrame({"group_id": some["group_id"].to_numpy()[row], "other_id": others[row, column], "score": scores[row, column]}))
    return pd.concat(found)


def compare_blocks(placed: DataFrame, cells: dict[int, Cells], k: int) -> DataFrame:
    """``group_id, other_id, score``: the ``k + 1`` best of all vectors in the searched cells, itself included."""
    centers = {length: known.centers for length, known in cells.items()}
    asking = placed.select("length", "group_id", "vector", "cell", "reach", F.explode("search").alias("shelf"))
    placed = placed.select("length", "group_id", "vector", "cell", "reach", "shelf")
    blocks = (
        placed.groupBy("length", "shelf")
        .agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("held_blocks"))
        .join(asking.groupBy("length", "shelf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("asking_blocks")), ["length", "shelf"])
    )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one block of their own side, repeated for every block of the other."""
        return rows.join(F.broadcast(blocks), ["length", "shelf"]).select(
            "length",
            "shelf",
            F.pmod(F.xxhash64("group_id"), F.col(f"{own}_blocks")).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other),
            "group_id",
            "vector",
            "cell",
            "reach",
        )

    def best_pairs(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"group_id": [], "other_id": [], "score": []})
        return best_in_cells(held, asked, centers[held["length"].iloc[0]], k + 1)

    key = ["length", "shelf", "held", "asking"]
    held, asked = dealt(placed, "held", "asking"), dealt(asking, "asking", "held")
    # Both sides come from one table; renaming gives the second one columns of its own.
    asked = asked.toDF(*asked.columns)
    pairs = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(best_pairs, "group_id long, other_id long, score double")
    return top_k_per_group(pairs, ["group_id"], k + 1, [F.col("score").desc(), F.col("other_id")])


def nearest_by_cosine(vectors: DataFrame, id_col: str, vector_col: str, k: int = 10) -> DataFrame:
    """``(id_col, rank, other_<id_col>, score)``: the ``k`` most similar other vectors of every vector.

    Ids are unique. Vectors that are null or empty or hold a null or a number that is not finite are left out. Only
    vectors of one length are compared; with ``k`` others or fewer, all are returned. A vector of zeros has score
    0 with every other. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("row_id"), F.col(vector_col).alias("vector")).where(usable(F.col("vector")))
    groups = written(distinct_vectors(rows, k), "distinct-vectors")
    near = compare_blocks(*place_vectors(groups, k), k)
    offers = near.join(groups.select(F.col("group_id").alias("other_id"), "ids"), "other_id")
    offers = offers.select("group_id", "score", F.explode("ids").alias("offered"))
    best = top_k_per_group(offers, ["group_id"], k + 1, [F.col("score").desc(), F.col("offered")])
    lists = best.groupBy("group_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "offered"))).alias("best"))
    answered = rows.join(groups.select("vector", "group_id"), "vector").join(lists, "group_id")
    others = F.slice(F.filter("best", lambda o: o["offered"] != F.col("row_id")), 1, k)
    return answered.select("row_id", F.posexplode(others).alias("place", "other")).select(
        F.col("row_id").alias(id_col),
        (F.col("place") + 1).alias("rank"),
        F.col("other.offered").alias(f"other_{id_col}"),
        (-F.col("other.order")).alias("score"),
    )
