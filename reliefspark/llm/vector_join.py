"""Near-duplicate vectors: all pairs above a cosine threshold, by cover trees."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefspark.llm.components import connected_components, spanning_links
from reliefspark.session import checkpointed

#: Most centres that vectors are gathered around: a few MB to broadcast.
MAX_CENTRES = 1024
#: Points whose distances to all others are worked out at a time.
BLOCK = 256


class CoverTree:
    """Nested levels of centres with halving radii over the rows of a matrix.

    `above[k]` is the position, among the centres of level k, of the one over each
    point, and `reach[k]` how far the points under each centre lie from it. A level with
    more than half as many centres as the next is left out: the next rules out more
    pairs at about the same cost.
    """

    def __init__(self, points: np.ndarray, radii: tuple[float, ...] = (1.0, 0.5, 0.25)):
        self.points, centres, levels = points, np.zeros(0, dtype=np.int64), []
        nearest, owner = np.full(len(points), -np.inf), np.zeros(len(points), dtype=np.int64)
        for radius in radii:
            covered = 1 - radius * radius / 2  # the cosine at this distance
            while len(far := np.flatnonzero(nearest < covered)):
                new = self._spread(far[:BLOCK], covered)
                cosines = points @ points[new].T
                best = cosines.argmax(axis=1)
                cosines = cosines[np.arange(len(points)), best]
                closer = cosines > nearest
                nearest[closer], owner[closer] = cosines[closer], len(centres) + best[closer]
                centres = np.concatenate([centres, new])
            levels.append((centres, owner.copy()))
        over, self.centres, self.above, self.reach = np.arange(len(points)), [], [], []
        for centres, owner in levels[::-1]:
            if self.centres and 2 * len(centres) > len(self.centres[0]):
                continue
            over = owner[over]
            reach = np.zeros(len(centres))
            np.maximum.at(reach, over, np.linalg.norm(points - points[centres[over]], axis=1))
            self.centres.insert(0, centres)
            self.above.insert(0, over)
            self.reach.insert(0, reach)
            over = centres[over]

    def _spread(self, some: np.ndarray, covered: float) -> np.ndarray:
        """Those of some points that no earlier one of them covers."""
        close = self.points[some] @ self.points[some].T >= covered
        free, chosen = np.ones(len(some), dtype=bool), []
        for i in range(len(some)):
            if free[i]:
                chosen.append(i)
                free &= ~close[i]
        return some[chosen]


def close_pairs(a: CoverTree, b: CoverTree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of different points with at least this cosine, by descending both trees together.

    Returns rows of a, rows of b and the matrix of pairs between them; points without a
    pair may be missing. Two nodes whose centres lie further apart than both reaches and
    the threshold have no such pair below them, and points under no other nodes are left behind.
    """
    most = np.sqrt(2 - 2 * cosine) + 1e-9
    rows, columns = np.arange(len(a.points)), np.arange(len(b.points))
    alive = np.ones((len(rows), len(columns)), dtype=bool)
    if a is b:
        np.fill_diagonal(alive, False)
    for up in range(max(len(a.centres), len(b.centres)), 0, -1):
        i, j = max(len(a.centres) - up, 0), max(len(b.centres) - up, 0)  # the shallower tree waits at its top
        left, under_a = np.unique(a.above[i][rows], return_inverse=True)
        right, under_b = np.unique(b.above[j][columns], return_inverse=True)
        near = np.empty((len(left), len(right)), dtype=bool)
        for start in range(0, len(left), BLOCK):
            some = left[start: start + BLOCK]
            reach = a.reach[i][some, None] + b.reach[j][right] + most
            near[start: start + BLOCK] = a.points[a.centres[i][some]] @ b.points[b.centres[j][right]].T >= 1 - reach * reach / 2
        if a is b:
            alone = np.flatnonzero(np.bincount(under_a) == 1)
            near[alone, alone] = False
        in_a, in_b = near.any(axis=1)[under_a], near.any(axis=0)[under_b]
        if a is b:
            in_a = in_b = in_a | in_b
        alive = alive[in_a][:, in_b] & near[under_a[in_a]][:, under_b[in_b]]
        rows, columns = rows[in_a], columns[in_b]
    alive &= a.points[rows] @ b.points[columns].T >= cosine
    return rows, columns, alive


def _unit(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_list()).astype(np.float64)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, cell_rows: int = 2048) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Two vectors link when their labels are equal and not null and their cosine in
    double precision is at least `cosine`. Vectors that are null, empty or zero or hold
    null or non-finite components link with nothing, and neither do those of
    different lengths. n_links counts the other rows linked directly,
    repeated rows too; component_id is the smallest vec_id that links lead to.

    Equal vectors are one point with a weight. Points gather around the nearest of a
    bounded sample of centres; the centres' distances and reaches rule out pairs of
    cells, large cells are divided, and each remaining pair of cells is searched by
    one task with a cover tree on each side. Links stay in the task, which returns
    counts and as few links as connect the same vectors.
    """
    sound = F.expr("coalesce(label is not null and size(embedding) > 0 and exists(embedding, x -> x != 0) and not exists("
                   "embedding, x -> x is null or isnan(x) or abs(x) = double('inf')), false)")
    key = ["label", "mark_a", "mark_b"]
    rows = vectors.select("vec_id", "label", "embedding", sound.alias("sound"), F.xxhash64("embedding").alias("mark_a"),
                          F.xxhash64(F.lit(1), "embedding").alias("mark_b"))
    points = checkpointed(rows.where("sound").groupBy(*key).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")))
    found = checkpointed(_search(points, cosine, cell_rows))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "root"))
    named = (points.select(*key, "id", "weight").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select(*key, (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    out = rows.drop("embedding").join(named, key, "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                      F.coalesce("component_id", "vec_id").alias("component_id"),
                      F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def _search(points: DataFrame, cosine: float, cell_rows: int) -> DataFrame:
    """(id, links, root) of every point with links, from each pair of cells that may hold some."""
    spark = points.sparkSession
    share = min(1 / cell_rows, MAX_CENTRES / 2 / max(points.count(), 1))
    drawn = (points.where((F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)) < share)
             .select("label", "embedding").limit(MAX_CENTRES).toPandas())
    centres = {}
    for number, (label, vector) in enumerate(zip(drawn["label"], drawn["embedding"])):
        centres.setdefault((label, len(vector)), []).append((number + 1, _unit(pd.Series([vector]))[0]))
    shared = spark.sparkContext.broadcast(centres)

    def place(batches):
        for rows in batches:
            cells, away = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), 2.0)
            sizes = rows["embedding"].map(len)
            for (label, size), own in rows.groupby([rows["label"], sizes]).indices.items():
                if near := shared.value.get((label, size)):
                    cosines = _unit(rows["embedding"].iloc[own]) @ np.stack([v for _, v in near]).T
                    best = cosines.argmax(axis=1)
                    cells[own] = np.array([n for n, _ in near])[best]
                    away[own] = np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), 0))
            yield rows.assign(cell=cells, away=away, size=sizes)

    placed = checkpointed(points.select("id", "weight", "label", "embedding").mapInPandas(
        place, "id long, weight long, label int, embedding array<double>, cell long, away double, size int"))
    group = ["label", "size", "cell"]
    cells = checkpointed(placed.groupBy(*group).agg(F.ceil(F.count("*") / (2 * cell_rows)).alias("parts"),
                                                    F.max("away").alias("reach")))
    reach = {c: r for c, r in cells.where("cell > 0").select("cell", "reach").collect()}  # at most MAX_CENTRES
    most = np.sqrt(2 - 2 * cosine) + 1e-9
    near = [(a, b) for own in centres.values() for i, (a, u) in enumerate(own) for b, v in own[i:]
            if a in reach and b in reach and np.linalg.norm(u - v) <= reach[a] + reach[b] + most]
    near = spark.createDataFrame(pd.DataFrame([(0, 0), *near], columns=["a", "b"]), "a long, b long")

    placed = placed.join(cells.drop("reach"), group).withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    parts = cells.select("label", "size", F.col("cell").alias("other"), F.col("parts").alias("others"))
    sides = []
    for own, other, second in (("a", "b", False), ("b", "a", True)):
        side = (placed.join(near, F.col("cell") == F.col(own)).withColumn("other", F.col(other))
                .join(parts, ["label", "size", "other"])
                .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("others") - 1))))
        first_part, second_part = ("q", "part") if second else ("part", "q")
        side = side.where(F.expr(f"a != b or {first_part} < {second_part}" + ("" if second else " or part = q")))
        sides.append(side.select("label", "size", "a", F.col(first_part).alias("p"), "b",
                                 F.col(second_part).alias("q"), F.lit(second).alias("second"), "id", "weight", "embedding"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        in_b = rows["second"].to_numpy()
        first = rows[~in_b]
        second = rows[in_b] if in_b.any() else first
        if not len(first) or (not in_b.any() and (rows["a"].iloc[0], rows["p"].iloc[0]) != (rows["b"].iloc[0], rows["q"].iloc[0])):
            return pd.DataFrame({"id": [], "links": [], "root": []}, dtype=np.int64)
        a = CoverTree(_unit(first["embedding"]))
        b = CoverTree(_unit(second["embedding"])) if in_b.any() else a
        rows_a, rows_b, linked = close_pairs(a, b, cosine)
        ids_a, ids_b = first["id"].to_numpy(), second["id"].to_numpy()
        nodes, roots = spanning_links(linked, ids_a[rows_a], ids_b[rows_b])
        counts = np.zeros(len(first), dtype=np.int64)
        counts[rows_a] = linked @ second["weight"].to_numpy()[rows_b]
        links = dict(zip(ids_a, counts))
        if a is not b:
            counts = np.zeros(len(second), dtype=np.int64)
            counts[rows_b] = linked.T @ first["weight"].to_numpy()[rows_a]
            links |= dict(zip(ids_b, counts))
        out = pd.DataFrame({"id": nodes, "root": roots}).drop_duplicates("id")
        return out.assign(links=[links[i] for i in out["id"]])[["id", "links", "root"]]

    return sides[0].union(sides[1]).groupBy("label", "size", "a", "p", "b", "q").applyInPandas(
        search, "id long, links long, root long")
