"""Near-duplicate embeddings through navigable small-world graphs.

Vectors are compared within their label.  Each label is cut into shards of bounded size, and each shard gets
a hierarchical navigable small-world graph.  Every vector of the label then queries the graph of every shard:
it walks towards its nearest neighbours, and from there to all that are as near as asked, by true cosine.
Each shard audits itself: beams are widened until random queries find what comparing all its vectors finds,
and a shard where they still don't is searched by comparing all its vectors.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.components import connected_components
from carepulse.llm.vectors import matrix, same_length, usable

LINKS = 12


class SmallWorld:
    """A hierarchical navigable small-world graph over the rows of a matrix of unit vectors."""

    def __init__(self, vectors: np.ndarray, beam: int = 40, seed: int = 0) -> None:
        self.vectors, self.beam, self.exact = vectors, beam, False
        heights = np.random.default_rng(seed).exponential(1 / math.log(LINKS), len(vectors)).astype(int)
        self.levels: list[dict[int, list[int]]] = [{} for _ in range(int(heights.max()) + 1)]
        self.entry, top = 0, -1
        for row, height in enumerate(heights.tolist()):
            start = [self.entry]
            for level in range(top, -1, -1):
                found = self.search(vectors[row], start, 1 if level > height else beam, level)
                start = [r for _, r in found]
                if level <= height:
                    self._connect(row, found, level)
            for level in range(top + 1, height + 1):
                self.levels[level][row] = []
            if height > top:
                self.entry, top = row, height
        self._reconnect()

    def search(self, query: np.ndarray, start: list[int], beam: int, level: int) -> list[tuple[float, int]]:
        """The nearest rows that a walk with so wide a beam finds, nearest first."""
        graph, seen = self.levels[level], set(start)
        found = [(float(s), r) for s, r in zip(self.vectors[start] @ query, start, strict=True)]
        heapq.heapify(found)
        open_ = [(-s, r) for s, r in found]
        heapq.heapify(open_)
        while open_:
            score, row = heapq.heappop(open_)
            if -score < found[0][0] and len(found) >= beam:
                break
            new = [r for r in graph[row] if r not in seen]
            if not new:
                continue
            seen.update(new)
            for s, r in zip((self.vectors[new] @ query).tolist(), new, strict=True):
                if len(found) < beam or s > found[0][0]:
                    heapq.heappush(open_, (-s, r))
                    heapq.heappush(found, (s, r))
                    if len(found) > beam:
                        heapq.heappop(found)
        return sorted(found, reverse=True)

    def _connect(self, row: int, found: list[tuple[float, int]], level: int) -> None:
        graph, most = self.levels[level], LINKS * (1 + (level == 0))
        graph[row] = self._spread([r for _, r in found], np.array([s for s, _ in found]), LINKS)
        for other in graph[row]:
            links = graph[other]
            links.append(row)
            if len(links) > most:
                scores = self.vectors[links] @ self.vectors[other]
                order = np.argsort(-scores)
                graph[other] = self._spread([links[i] for i in order], scores[order], most)

    def _spread(self, rows: list[int], scores: np.ndarray, most: int) -> list[int]:
        """Links in several directions: first rows that are nearer to here than to those taken, then the nearest."""
        between = self.vectors[rows] @ self.vectors[rows].T
        taken: list[int] = []
        for i in range(len(rows)):
            if len(taken) < most and (not taken or (between[i, taken] < scores[i]).all()):
                taken.append(i)
        taken += [i for i in range(len(rows)) if i not in set(taken)][: most - len(taken)]
        return [rows[i] for i in taken]

    def _reconnect(self) -> None:
        """Rows that lost the links to them get new ones from their nearest rows."""
        graph, seen = self.levels[0], set()
        for row, links in graph.items():
            nearest = np.argsort(-(self.vectors[links] @ self.vectors[row]))[:3] if links else []
            if not any(row in graph[links[i]] for i in nearest):
                for other in links:
                    graph[other].append(row)

        def reach(edge: set[int]) -> None:
            while edge:
                seen.update(edge)
                edge = {r for row in edge for r in graph[row]} - seen

        reach({self.entry})
        for row in graph:
            if row not in seen:
                for _, other in self.search(self.vectors[row], [self.entry], self.beam, 0)[:LINKS]:
                    graph[other].append(row)
                reach({row})

    def within(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows whose product with ``query`` is at least ``least``: the beam's end, and what can be reached from there."""
        if self.exact:
            return np.flatnonzero(self.vectors @ query >= least)
        start = [self.entry]
        for level in range(len(self.levels) - 1, 0, -1):
            start = [self.search(query, start, 1, level)[0][1]]
        graph = self.levels[0]
        near = {r for s, r in self.search(query, start, self.beam, 0) if s >= least}
        seen, edge = set(near), list(near)
        while edge:
            new = list({r for row in edge for r in graph[row]} - seen)
            seen.update(new)
            edge = [r for r, s in zip(new, self.vectors[new] @ query, strict=True) if s >= least] if new else []
            near.update(edge)
        return np.fromiter(near, np.int64, len(near))

    def audit(self, least: float, queries: int = 200, recall: float = 0.99) -> None:
        """Widens the beam until random rows find nearly all their links, each row counting alike; else all rows are compared."""
        rows = np.random.default_rng(1).permutation(len(self.vectors))[: 5 * queries]
        true = (self.vectors[rows] @ self.vectors.T >= least).sum(axis=1) - 1
        rows, true = rows[true > 0][:queries], true[true > 0][:queries]
        for _ in range(4):
            found = [np.count_nonzero(self.within(self.vectors[r], least) != r) for r in rows]
            if not len(rows) or np.mean(found / true) >= recall:
                return
            self.beam *= 2
        self.exact = True


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", shard_rows: int = 8192) -> DataFrame:
    """One row per row: its id, ``n_links``, ``component_id`` and ``kept``.

    Rows with the same label link if their cosine is at least ``least_cosine``.  ``n_links`` counts the other
    rows linked directly, ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row
    that has it.  Rows without a label, and vectors that are NULL, zero or not finite, or of an uncommon
    length, link with nothing.  Equal vectors are one node that counts as many; ids should be unique.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("string").alias("label"))
    valid = same_length(rows.where(usable(F.col("vector")) & F.col("label").isNotNull() & F.col("id").isNotNull()), "vector")
    nodes = checkpoint(valid.groupBy("label", "vector").agg(F.min("id").cast("long").alias("node"), F.count("*").alias("copies")))
    shards = nodes.groupBy("label").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    placed = nodes.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build(table: pa.Table) -> pa.Table:
        here = matrix(table.column("vector"))
        order = np.argsort(table.column("node").to_numpy())  # rows come in any order; the graph shouldn't depend on it
        here = (here / np.sqrt((here**2).sum(axis=1, keepdims=True)))[order]
        graph = SmallWorld(here)
        graph.audit(least_cosine)
        members = (table.column("node").to_numpy()[order], table.column("copies").to_numpy()[order], here)
        packed = [pickle.dumps(x, protocol=5) for x in (graph, members)]
        return pa.Table.from_arrays([table.column("label").slice(0, 1), table.column("shard").slice(0, 1), *(pa.array([x], pa.binary()) for x in packed)],
                                    ["label", "shard", "graph", "members"])

    def query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How much each member links to in a shard, and a tree of what is connected."""
        for batch in batches:
            for packed_graph, packed_there, packed in zip(*(batch.column(c) for c in ("graph", "there", "members")), strict=True):
                graph, (there, copies, _), (ids, _, asked) = (pickle.loads(x.as_py()) for x in (packed_graph, packed_there, packed))
                least = np.full(len(ids), -1, np.int64)
                links, tree, root = np.zeros(len(ids), np.int64), [], {}

                def top(x: int, root: dict[int, int] = root) -> int:
                    while root.setdefault(x, x) != x:
                        root[x] = x = root[root[x]]
                    return x

                for i, vector in enumerate(asked):
                    near = graph.within(vector, least_cosine)
                    near = near[there[near] != ids[i]]
                    links[i] = copies[near].sum()
                    for other in there[near].tolist():
                        a, b = top(int(ids[i])), top(other)
                        if a != b:
                            root[max(a, b)] = min(a, b)
                            tree.append((int(ids[i]), other))
                linked = np.flatnonzero(links)
                a, b = (np.array(x, np.int64) for x in zip(*tree, strict=True)) if tree else (least[:0], least[:0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([ids[linked], a])), pa.array(np.concatenate([links[linked], np.zeros(len(a), np.int64)])),
                     pa.array(np.concatenate([ids[linked], b]))], ["node", "links", "other"])

    graphs = checkpoint(placed.groupBy("label", "shard").applyInArrow(build, "label string, shard long, graph binary, members binary"))
    # Pairs of shards are spread before the graphs join them, so a large label doesn't stay in one task.
    keys = graphs.select("label", F.col("shard").alias("asked"))
    pairs = keys.join(graphs.select("label", "shard"), "label")
    pairs = pairs.join(graphs.select("label", "shard", "graph", F.col("members").alias("there")), ["label", "shard"])
    pairs = pairs.join(graphs.select("label", F.col("shard").alias("asked"), "members"), ["label", "asked"])
    found = checkpoint(pairs.repartition("label", "shard", "asked").select("graph", "there", "members").mapInArrow(query, "node long, links long, other long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found, "node", "other")
    per_node = nodes.join(links, "node", "left").join(components, "node", "left").select(
        F.col("label").alias("its_label"), F.col("vector").alias("its_vector"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    joined = rows.join(per_node, (rows["label"] == per_node["its_label"]) & (rows["vector"] == per_node["its_vector"]) & rows["id"].isNotNull(), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding within its label."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
