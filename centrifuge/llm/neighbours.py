"""Approximate nearest neighbours by cosine, with a navigable small-world graph per shard.

Distinct vectors are dealt to shards by hash.  A shard's index is a hierarchy of graphs:
each layer holds a fraction of the vectors below it, and a flat array lists the
neighbours of every vector.  A search compares all of the small top layer, goes down from the
nearest found there and widens on the lowest.  Links lead in different directions, so that a
search can leave a group of vectors that are nearly equal.  Every query visits every shard,
and the results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from centrifuge.llm.frames import settled


@dataclass
class Graph:
    """A hierarchy over unit vectors: ``layers[i][node]`` lists neighbours, padded with -1; ``sizes[i]`` nodes are in layer i.

    Nodes are numbered so that the first ``sizes[i]`` of them form layer i; layer 0 has all.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, width: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest nodes found for each query on layer ``lowest``, nearest first, and their cosines."""
        found = np.argsort(-(queries @ self.vectors[:len(self.layers[-1])].T), axis=1)[:, :4]
        for level in range(len(self.layers) - 1, lowest - 1, -1):
            found, near = self._walk(queries, found, self.layers[level], width if level == lowest else 4)
        return found, near

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, width: int, step: int = 4):
        """Best-first search of all queries at once; each turn opens the nearest unopened nodes of every query."""
        best = np.full((len(queries), width), -1)
        near = np.full((len(queries), width), -np.inf)
        seen = start[:, :width]
        best[:, :seen.shape[1]] = seen
        near[:, :seen.shape[1]] = np.where(seen >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[seen]), -np.inf)
        opened = best < 0
        active = np.arange(len(queries))
        while len(active):
            own, close, done = best[active], near[active], opened[active]
            pick = np.argsort(np.where(done, np.inf, -close), axis=1, kind="stable")[:, :step]
            rows = np.arange(len(active))[:, None]
            fresh = ~done[rows, pick]
            done[rows, pick] = True
            new = np.where(fresh[:, :, None], links[own[rows, pick]], -1).reshape(len(active), -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[(new[:, :, None] == own[:, None, :]).any(axis=2)] = -1
            cosines = np.where(new >= 0, np.einsum("qd,qkd->qk", queries[active], self.vectors[new]), -np.inf)
            all_best = np.concatenate([own, new], axis=1)
            all_near = np.concatenate([close, cosines], axis=1)
            all_done = np.concatenate([done, new < 0], axis=1)
            keep = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
            best[active], near[active], opened[active] = all_best[rows, keep], all_near[rows, keep], all_done[rows, keep]
            active = active[~opened[active].all(axis=1)]
        return best, near


def _chosen(vectors: np.ndarray, candidates: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` candidates each node links to, padded with -1; they come nearest first, ``near`` has their cosines.

    A candidate that is nearer to the node than to all chosen before it leads in a new direction.
    These go first, and the nearest of the others fill the places left.
    """
    own = vectors[candidates]
    mutual = own @ own.transpose(0, 2, 1)
    new = np.zeros(candidates.shape, bool)
    closest = np.full(candidates.shape, -np.inf)
    for i in range(candidates.shape[1]):
        new[:, i] = (near[:, i] > closest[:, i]) & (candidates[:, i] >= 0)
        np.maximum(closest, mutual[:, i], out=closest, where=new[:, i, None])
    order = np.argsort(np.where(candidates < 0, 2, ~new), axis=1, kind="stable")[:, :degree]
    return np.take_along_axis(candidates, order, axis=1)


def _connect(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
    """Link new ``nodes`` both ways with a choice of the candidates ``found`` for them; full nodes choose their links anew."""
    degree = links.shape[1]
    own = _chosen(vectors, found, near, degree)
    heads, tails = np.repeat(nodes, own.shape[1]), own.ravel()
    heads, tails = heads[tails >= 0], tails[tails >= 0]
    touched = np.union1d(tails, nodes)
    old = links[touched]
    pairs = np.unique(np.stack([np.concatenate([heads, tails, np.repeat(touched, degree)[old.ravel() >= 0]]),
                                np.concatenate([tails, heads, old.ravel()[old.ravel() >= 0]])]), axis=1)
    near = np.einsum("nd,nd->n", vectors[pairs[0]], vectors[pairs[1]])
    order = np.lexsort([-near, pairs[0]])
    tails, near = pairs[1][order], near[order]
    begin = np.searchsorted(pairs[0], touched)
    count = np.diff(np.append(begin, len(tails)))
    links[touched] = -1
    by_count = np.argsort(count, kind="stable")
    for start in range(0, len(touched), 512):
        these = by_count[start:start + 512]
        place = np.arange(count[these].max())
        inside = place < count[these, None]
        at = np.where(inside, begin[these, None] + place, 0)
        candidates = np.where(inside, tails[at], -1)
        if len(place) > degree:
            candidates = _chosen(vectors, candidates, near[at], degree)
        links[touched[these], :candidates.shape[1]] = candidates


def build_graph(vectors: np.ndarray, degree: int = 16, width: int = 48, batch: int = 256) -> Graph:
    """Index unit vectors, which must come in random order.  Each layer holds a sixteenth of the one below.

    A layer starts with the links of the one above.  Vectors join in batches: a batch searches
    the graph so far and itself, then links up.  Vectors need double precision, in which the
    cosines of nearly equal ones still differ.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 16 * degree:
        sizes.append(sizes[-1] // 16)
    graph = Graph(vectors, [])
    layers = [np.full((size, degree * (2 if i == 0 else 1)), -1) for i, size in enumerate(sizes)]
    done = 0
    for level in range(len(sizes) - 1, -1, -1):
        links = layers[level]
        if done:
            links[:done, :degree] = layers[level + 1]
        graph.layers = layers[level:]
        while done < sizes[level] and len(vectors) > 1:
            nodes = np.arange(done, min(sizes[level], done + batch) if done else sizes[level])
            among = vectors[nodes] @ vectors[nodes].T
            np.fill_diagonal(among, -np.inf)
            both = np.argsort(-among, axis=1)[:, :min(degree if done else width, len(nodes) - 1)]
            cosines, both = np.take_along_axis(among, both, axis=1), nodes[both]
            if done:
                found, near = graph.search(vectors[nodes], width)
                both, cosines = np.concatenate([found, both], axis=1), np.concatenate([near, cosines], axis=1)
            order = np.argsort(-cosines, axis=1)
            _connect(vectors, links, nodes, np.take_along_axis(both, order, axis=1), np.take_along_axis(cosines, order, axis=1))
            done = nodes[-1] + 1
    return Graph(vectors, layers)


def _shard_results(keys: list[np.ndarray], vectors: np.ndarray, graph: Graph, asked: pa.RecordBatch,
                   k: int, width: int) -> pa.RecordBatch:
    """The ``k`` nearest vectors of one shard for each query, scored in double precision."""
    queries = _matrix(asked["vector"])
    found, _ = graph.search(_unit(queries), max(width, k))
    lengths = np.linalg.norm(vectors, axis=1)
    scores = np.einsum("qd,qkd->qk", queries, vectors[found]) / (np.linalg.norm(queries, axis=1)[:, None] * lengths[found])
    scores[found < 0] = -np.inf
    top = np.lexsort([keys[2][found], -scores], axis=1)[:, :k]
    found, scores = np.take_along_axis(found, top, 1), np.take_along_axis(scores, top, 1)
    row, column = np.nonzero(found >= 0)
    hit = found[row, column]
    asking = [asked[name].to_numpy()[row] for name in ("key", "check")]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (*asking, keys[0][hit], keys[1][hit], keys[2][hit], scores[row, column])],
                                      ["q_key", "q_check", "key", "check", "first_id", "score"])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / largest / np.linalg.norm(vectors / largest, axis=1, keepdims=True)


def nearest_neighbours(vectors: DataFrame, k: int = 5, width: int = 96) -> DataFrame:
    """The ``k`` nearest other rows found for every row that asks: ``query_id, rank, id, score``.

    ``vectors`` has ``id bigint``, ``vector`` (an array of numbers) and ``asks boolean``.  ``score``
    is the cosine in double precision; equal scores go to the smaller id.  Vectors that are null,
    empty, all zero or hold a null or non-finite number take no part, and only vectors of equal
    length are compared.  Equal vectors are indexed once.  Rows that share an ``id`` count as one.
    The number of shards grows with the square root of the rows, so neither a shard nor the number
    of shards that a query visits becomes large.
    """
    values = F.col("vector").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("id is not null").select("id", values.alias("vector"), F.coalesce("asks", F.lit(False)).alias("asks"))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    rows = settled(rows.withColumns({"key": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}))
    unique = rows.groupBy("key", "check").agg(F.any_value("vector").alias("vector"), F.min("id").alias("first_id"), F.max("asks").alias("asks"))
    shards = max(1, round(rows.count() ** 0.5 / 16))
    indexed = unique.select(F.pmod("key", F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("part"), "key", "check", "first_id", "vector")
    asked = unique.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("part"),
                                        "key", "check", "first_id", "vector")
    stream = indexed.union(asked).withColumn("length", F.size("vector"))
    # Small shards take long, so each gets a task of its own where hashes allow it.
    stream = stream.repartition(4 * shards, "length", "shard").sortWithinPartitions("length", "shard", "part", "key")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, gathered, index = None, [], None
        for batch in batches:
            place = np.stack([batch[name].to_numpy() for name in ("length", "shard", "part")])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                part, here = batch.slice(a, b - a), tuple(place[:2, a])
                if here != at:
                    at, gathered, index = here, [], None
                if place[2, a] == 0:
                    gathered.append(part)
                elif gathered:
                    if index is None:
                        keys = [np.concatenate([x[name].to_numpy() for x in gathered]) for name in ("key", "check", "first_id")]
                        own = np.concatenate([_matrix(x["vector"]) for x in gathered])
                        index = keys, own, build_graph(_unit(own))
                    for start in range(0, part.num_rows, 512):
                        yield _shard_results(*index, part.slice(start, 512), k + 1, width)

    hits = stream.mapInArrow(searched, "q_key bigint, q_check bigint, key bigint, check bigint, first_id bigint, score double")
    best = Window.partitionBy("q_key", "q_check").orderBy(F.desc("score"), "first_id")
    merged = hits.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1).drop("n", "first_id")
    copies = rows.select("key", "check", "id").distinct().withColumn(
        "n", F.row_number().over(Window.partitionBy("key", "check").orderBy("id"))).where(F.col("n") <= k + 1).drop("n")
    queries = rows.where("asks").select(F.col("key").alias("q_key"), F.col("check").alias("q_check"), F.col("id").alias("query_id")).distinct()
    pairs = merged.join(copies, ["key", "check"]).join(queries, ["q_key", "q_check"]).where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= k)
