"""Nearest vectors by inner product, searched in robust-pruned directed graphs, one for each shard."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paycadence.llm.common import keep


class Graph:
    """Distinct points with edges to diverse near points, for searches by Euclidean distance.

    Points enter in blocks. A greedy search over the graph so far proposes neighbours; a candidate is dropped if an
    edge already chosen leads alpha times closer to it, so long edges stay where no short ones go.
    """

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, alpha: float = 1.2, block: int = 512) -> None:
        self.points, self.degree = points.astype(np.float32), degree
        self.norms = (self.points**2).sum(1)
        n = len(points)
        rng = np.random.default_rng(0)
        self.start = int(((self.points - self.points.mean(0)) ** 2).sum(1).argmin())
        self.edges = rng.integers(0, n, (n, degree), dtype=np.int32)  # -1: none
        self.edges[:, degree // 2 :] = -1
        order = rng.permutation(n)
        for i in range(0, n, block):
            own = order[i : i + block]
            found = self.search(self.points[own], beam)
            self.edges[own] = self.prune(own, np.hstack([found, self.edges[own]]), alpha)
            self.link_back(own, alpha)

    def distances(self, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Squared distances, less the query's own norm; infinite for no point."""
        d = self.norms[ids] - 2 * np.matmul(self.points[ids], queries[:, :, None])[:, :, 0]
        return np.where(ids < 0, np.inf, d)

    def search(self, queries: np.ndarray, beam: int, wide: int = 4) -> np.ndarray:
        """Beam search for all queries at once: the ids of up to beam points each, nearest first, then -1."""
        rows = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1, np.int32)
        ids[:, 0] = self.start
        dist = np.full(ids.shape, np.inf, np.float32)
        dist[:, :1] = self.distances(queries, ids[:, :1])
        seen = np.zeros((len(queries), len(self.points) + 1), bool)  # the last column stands for no point
        seen[:, self.start] = seen[:, -1] = True
        done = ids < 0
        while not done.all():
            # The nearest points of each beam that weren't expanded yet
            at = np.argsort(done, axis=1, kind="stable")[:, :wide]
            fresh = ~done[rows, at]
            done[rows, at] = True
            near = np.where(fresh[:, :, None], self.edges[ids[rows, at]], -1).reshape(len(queries), -1)
            near = np.where(seen[rows, near], -1, near)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            seen[rows, near] = True
            both = np.hstack([dist, self.distances(queries, near)])
            best = np.argsort(both, axis=1, kind="stable")[:, :beam]
            dist = both[rows, best]
            ids = np.hstack([ids, near])[rows, best]
            done = np.hstack([done, near < 0])[rows, best] | (ids < 0)
        return ids

    def prune(self, own: np.ndarray, found: np.ndarray, alpha: float) -> np.ndarray:
        """Edges of the points own, chosen from the candidates found (-1: none)."""
        found = np.where(found == own[:, None], -1, found)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        rows = np.arange(len(own))
        left = np.maximum(self.distances(self.points[own], found) + self.norms[own][:, None], 0)
        near, vectors = left.copy(), self.points[found]
        edges = np.full((len(own), self.degree), -1, np.int32)
        for k in range(self.degree):
            pick = left.argmin(1)
            some = np.isfinite(left[rows, pick])
            if not some.any():
                break
            edges[some, k] = found[rows, pick][some]
            chosen = vectors[rows, pick]
            apart = self.norms[found] + self.norms[found[rows, pick]][:, None] - 2 * np.matmul(vectors, chosen[:, :, None])[:, :, 0]
            left[(alpha**2 * apart <= near) & some[:, None]] = np.inf
            left[rows, pick] = np.inf
        return edges

    def link_back(self, own: np.ndarray, alpha: float) -> None:
        """Edges from the new neighbours back to the points own; a point with too many edges is pruned."""
        ends, starts = self.edges[own].ravel(), np.repeat(own, self.degree)
        order = np.argsort(ends, kind="stable")
        order = order[ends[order] >= 0]
        nodes, first, counts = np.unique(ends[order], return_index=True, return_counts=True)
        for offset in range(0, int(counts.max(initial=0)), self.degree):
            some = counts > offset
            at = first[some, None] + offset + np.arange(self.degree)
            fits = np.arange(self.degree) < counts[some, None] - offset
            more = np.where(fits, starts[order[np.minimum(at, len(order) - 1)]], -1)
            self.edges[nodes[some]] = self.prune(nodes[some], np.hstack([self.edges[nodes[some]], more]), alpha)


def crowds(points: np.ndarray, least: int = 32, pivots: int = 256) -> dict[int, np.ndarray]:
    """Points that very many others surround closely, each with those others.

    A crowd would fill the beam of a search that has to pass it. So it enters the graph as one point.
    """
    rng = np.random.default_rng(1)
    centres = rng.choice(len(points), min(len(points), pivots), replace=False)
    norms = (points**2).sum(1)
    apart = norms[:, None] + norms[centres] - 2 * points @ points[centres].T
    close = apart <= 0.05 * np.median(apart)
    free, out = np.ones(len(points), bool), {}
    for column, centre in enumerate(centres.tolist()):
        own = np.flatnonzero(close[:, column] & free)
        if free[centre] and len(own) >= least:
            free[own] = False
            out[centre] = own
    return out


class Shard:
    """The graph of one shard, and the crowds that it holds as one point each."""

    def __init__(self, vectors: np.ndarray) -> None:
        # One more dimension gives all points one length; the nearest then have the largest inner product
        norms = (vectors**2).sum(1)
        points = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.vectors, self.crowds = vectors, crowds(points)
        single = np.ones(len(points), bool)
        for centre, own in self.crowds.items():
            single[own] = own == centre
        self.nodes = np.flatnonzero(single)
        self.graph = Graph(points[self.nodes])

    def search(self, queries: np.ndarray, beam: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its number, the vectors found (the members of a crowd with its centre) and their inner products."""
        found = self.graph.search(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), beam)
        for i, (query, ids) in enumerate(zip(queries, found)):
            rows = self.nodes[ids[ids >= 0]]
            rows = np.concatenate([rows, *(self.crowds[c] for c in self.crowds.keys() & set(rows.tolist()))])
            rows = np.unique(rows)
            yield i, rows, self.vectors[rows] @ query


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1).astype(np.float64)


def _search_shard(k: int, beam: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        """The k best members of one shard for each query of one block."""
        out: list[tuple] = []
        if points.num_rows and queries.num_rows:
            shard, members = Shard(_matrix(points["embedding"])), points["ids"].to_pylist()
            wanted, names = _matrix(queries["embedding"]), queries["vec_id"].to_pylist()
            for start in range(0, len(wanted), 512):
                for i, rows, scores in shard.search(wanted[start : start + 512], beam):
                    name = names[start + i]
                    best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1]) if len(rows) > k + 1 else range(len(rows))
                    near = sorted((-scores[j], v) for j in best for v in members[rows[j]] if v != name)
                    out += [(name, v, -s) for s, v in near[:k]]
        columns = list(zip(*out)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, beam: int = 128, shard_rows: int = 8192, block_rows: int = 16384) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k vectors found with the largest inner product for each query.

    vectors has vec_id and embedding; rows for which is_query holds are the queries, and all rows but the query's own
    are candidates. Ties go to the smaller vec_id. Null and zero vectors and those with null or non-finite components
    take no part, nor do rows without vec_id; vectors of several lengths raise an error. Equal vectors are one point of
    the graph with the k + 1 smallest ids: no query can need more. Shards of about shard_rows points are searched each,
    by blocks of queries, so neither a task's points nor its queries grow with the tables.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    valid = keep(valid.select("vec_id", "embedding", is_query.alias("is_query")), "vectors")
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = valid.select("vec_id", "embedding").withColumn("nth", first).where(F.col("nth") <= k + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    points = keep(points, "points")
    n_shards, n_blocks = (max(1, -(-n // size)) for n, size in ((points.count(), shard_rows), (valid.where("is_query").count(), block_rows)))
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    shard = F.pmod(F.xxhash64(F.array_min("ids")), F.lit(n_shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")
    left = points.select("embedding", "ids", shard, every(n_blocks, "block")).groupBy("shard", "block")
    right = valid.where("is_query").select("vec_id", "embedding", block, every(n_shards, "shard")).groupBy("shard", "block")
    found = left.cogroup(right).applyInArrow(_search_shard(k, beam), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
