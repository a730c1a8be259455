"""Groups near-equal vectors with an exact metric range join.

A few of the vectors serve as pivots, and each vector belongs to the cell of its nearest
one. Two vectors within the range but in different cells both lie near the plane halfway
between the pivots: that is the triangle inequality's bound on which vectors must visit
a neighbouring cell. A cell compares its own vectors with each other and with its
visitors, without the others. Large cells are split into blocks that meet two by two.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.components import connected_components
from shopstream.llm.tables import numbered, settled, unpacked

LEAST_COSINE = 0.95
#: Vectors in a block, and vectors for each pivot, of which there are MOST_PIVOTS at most.
BLOCK, CELL, MOST_PIVOTS = 4096, 8192, 512


def _unit(vectors: pd.Series) -> pd.Series:
    """Unit vectors as bytes; none for a vector without a direction."""

    def scaled(vector) -> bytes | None:
        values = np.array([] if vector is None else vector, np.float64)
        most = np.abs(values).max(initial=0)
        if not 0 < most < np.inf:  # null components are NaN here
            return None
        values /= most
        return (values / np.linalg.norm(values)).tobytes()

    return vectors.map(scaled)


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _visits(batches: Iterator[pd.DataFrame], pivots: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each vector with its own cell and those after it that it must visit."""
    reach = math.sqrt(2 - 2 * LEAST_COSINE) + 1e-9
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))
    for batch in batches:
        if len(batch):
            near = _matrix(batch["unit"]) @ pivots.T
            own = near.argmax(1)
            gap = near.max(1)[:, None] - near
            visits = (gap <= reach * between[own] + 1e-9) & (np.arange(len(pivots)) > own[:, None])
            visits[np.arange(len(own)), own] = True
            vector, cell = np.nonzero(visits)
            yield pd.DataFrame({"row": batch["row"].to_numpy()[vector], "cell": cell, "home": own[vector] == cell})


def _meetings(batches: Iterator[pd.DataFrame], blocks: dict[tuple[int, bool], int]) -> Iterator[pd.DataFrame]:
    """Each vector under all block pairs (left, right) of a cell where it takes part."""
    for batch in batches:
        found = []
        for at, (row, cell, home) in enumerate(zip(batch["row"], batch["cell"], batch["home"])):
            homes, guests = blocks.get((cell, True), 0), blocks.get((cell, False), 0)
            block = hash((row * 0x9E3779B97F4A7C15) >> 20 & 0xFFFFFFFF) % (homes if home else guests)
            if home:
                found += [(at, block, other, True) for other in range(block, homes + guests)]
                found += [(at, other, block, False) for other in range(block)]
            else:
                found += [(at, other, homes + block, False) for other in range(homes)]
        at, left, right, is_left = (np.array(column) for column in zip(*found)) if found else [np.array([], int)] * 4
        met = batch.iloc[at]
        yield pd.DataFrame({"cell": met["cell"], "left": left, "right": right, "is_left": is_left.astype(bool), "row": met["row"], "unit": met["unit"]})


def _ties(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, root) for rows on either side, such that the linked ones hang together."""
    waiting = linked.any(1)
    while waiting.any():
        first = int(waiting.argmax())
        lefts, rights = np.zeros(len(left), bool), linked[first]
        lefts[first] = True
        while True:
            wider = linked[:, rights].any(1)
            if (wider == lefts).all():
                break
            lefts, rights = wider, linked[wider].any(0)
        waiting &= ~lefts
        yield from ((row, left[first]) for row in (*left[lefts], *right[rights]))


def _compare(meeting: pd.DataFrame) -> pd.DataFrame:
    """The links of each vector in a meeting of two blocks, and a row it hangs together with."""
    one, other = meeting[meeting["is_left"]], meeting[~meeting["is_left"]]
    same = meeting["left"].iloc[0] == meeting["right"].iloc[0]
    other = one if same else other
    if not len(one) or not len(other):
        return pd.DataFrame({"row": [], "links": [], "root": []}).astype("int64")
    linked = _matrix(one["unit"]) @ _matrix(other["unit"]).T >= LEAST_COSINE
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(1), linked.any(0)
    left, right = one["row"].to_numpy(), other["row"].to_numpy()
    links = dict(zip(left[rows], linked[rows].sum(1)))
    if not same:
        links |= dict(zip(right[columns], linked[:, columns].sum(0)))
    roots = dict(_ties(linked[np.ix_(rows, columns)], left[rows], right[columns]))
    return pd.DataFrame([(row, n, roots[row]) for row, n in links.items()], columns=["row", "links", "root"]).astype("int64")


def group_near_vectors(vectors: DataFrame, embedding: str = "embedding", vec_id: str = "vec_id") -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine, in double precision, is 0.95 or more: ``n_links``
    counts the others that a vector is linked with. ``component_id`` is the smallest id
    that links reach from it, and ``kept`` tells whether that is its own. Vectors that are
    null, empty or zero, or hold a null or non-finite component, have no link. All others
    need the same number of components. Rows of equal id are vectors of their own. Columns
    of the three names are replaced.
    """
    rows = numbered(vectors)
    unit = F.pandas_udf(_unit, "binary")(F.col("doc").getField(embedding).cast("array<double>"))
    units = settled(rows.select("row", unit.alias("unit")).filter("unit is not null"))
    count = units.count()
    chosen = units.orderBy(F.xxhash64("row")).limit(min(MOST_PIVOTS, -(-count // CELL))).toPandas() if count else None
    pivots = _matrix(chosen["unit"]) if count else np.zeros((1, 1))

    visits = units.mapInPandas(lambda batches: _visits(batches, pivots), "row long, cell int, home boolean")
    sizes = {(x["cell"], x["home"]): -(-x["count"] // BLOCK) for x in visits.groupBy("cell", "home").count().collect()}
    meetings = visits.join(units, "row").mapInPandas(
        lambda batches: _meetings(batches, sizes), "cell int, left int, right int, is_left boolean, row long, unit binary"
    )
    found = settled(meetings.groupBy("cell", "left", "right").applyInPandas(_compare, "row long, links long, root long"))
    links = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select("row", "root")).select(F.col("node").alias("row"), "root")
    grouped = rows.join(links, "row", "left").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    smallest = grouped.groupBy("root").agg(F.min(F.col("doc").getField(vec_id)).alias("component_id"))
    own = F.col("doc").getField(vec_id)
    return unpacked(
        grouped.join(smallest, "root"),
        n_links=F.coalesce("n_links", F.lit(0)).cast("long"),
        component_id=F.col("component_id"),
        kept=F.coalesce(own == F.col("component_id"), F.lit(False)),
    )
