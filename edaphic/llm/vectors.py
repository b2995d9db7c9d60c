"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Equal vectors are one node with a number of copies. Nodes are dealt into shards by a hash, each with a graph
of its own. Of every two shards, the nodes of one are looked up in the other's graph, and each shard's own
nodes in its own, so every pair of nodes is looked for once and a link counts for both. A search walks from
the sparse top layer down to the full one, keeps a beam of the nearest nodes found, and then follows all
neighbours that are near enough, so the beam doesn't limit how many are found. Each graph is audited once with
vectors that have neighbours in it; as long as the search misses some, its beam is doubled. A vector in a group
so large that following its neighbours would take longer than a look at the whole shard gets that look. What is
found counts only if the cosine, computed in double precision, reaches the threshold.

Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, and
vectors of different lengths don't link with each other. Repeated rows are copies of each other. Columns
other than the id and the vector are not read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edaphic.operators.components import component_labels

MIN_COSINE = 0.95
SHARDS = 8
SHARD_NODES = 50_000
NEIGHBOURS = 16
BUILD_BEAM = 32
FIRST_BEAM = 16
BATCH = 1024
AUDITED = 512
RECALL = 0.99
#: A vector with this many neighbours, or one in CROWD_SHARE of its shard, is compared with the whole shard.
CROWD = 64
CROWD_SHARE = 256
COMPARED = 128
#: Single precision may be off by this much; candidates within it are computed again in double precision.
SLACK = 1e-4


class NearGraph:
    """The graph of one shard. Nodes stand in random order, so the first ones serve as the upper layers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        sizes = [len(vectors)]
        while sizes[-1] > 4 * NEIGHBOURS:
            sizes.append(sizes[-1] // NEIGHBOURS)
        self.layers = [np.full((n, 2 * NEIGHBOURS), -1, np.int32) for n in sizes]
        done = 0
        while done < len(vectors):
            end = min(len(vectors), done + min(BATCH, max(4 * NEIGHBOURS, done)))
            self._insert(done, end)
            done = end

    def _insert(self, start: int, end: int) -> None:
        new = self.vectors[start:end]
        entry = np.zeros((end - start, 1), np.int64)
        own = new @ new.T
        np.fill_diagonal(own, -np.inf)
        for layer in range(len(self.layers) - 1, -1, -1):
            size = min(end, len(self.layers[layer]))
            if start:
                found, near = self._walk(new, entry, layer, BUILD_BEAM, min(start, size))
                entry = found[:, :4]
            else:
                found, near = np.zeros((len(new), 0), np.int64), np.zeros((len(new), 0), np.float32)
            if size > start:
                k = min(BUILD_BEAM, size - start)
                inside = np.argpartition(-own[:size - start, :size - start], k - 1, axis=1)[:, :k]
                near = np.concatenate([near[:size - start], np.take_along_axis(own[:size - start], inside, 1)], axis=1)
                found = np.concatenate([found[:size - start], inside + start], axis=1)
                self._connect(self.layers[layer], np.arange(start, size), found, near)

    def _spread(self, found: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """The nearest candidates of each row that aren't nearer to one chosen before, then the nearest of
        the others; this keeps ways open out of dense groups."""
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        between = self.vectors[found] @ self.vectors[found].transpose(0, 2, 1)
        valid = np.isfinite(near)
        chosen = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            hidden = ((between[:, i] > near[:, i, None]) & chosen).any(axis=1)
            chosen[:, i] = valid[:, i] & ~hidden & (chosen.sum(axis=1) < keep)
        rank = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :keep]
        return np.where(np.take_along_axis(valid, rank, 1), np.take_along_axis(found, rank, 1), -1)

    def _connect(self, layer: np.ndarray, nodes: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        chosen = self._spread(found, near, NEIGHBOURS)
        layer[nodes, :chosen.shape[1]] = chosen
        to, frm = chosen.ravel(), np.repeat(nodes, chosen.shape[1])
        to, frm = to[to >= 0], frm[to >= 0]
        order = np.argsort(to, kind="stable")
        to, frm = to[order], frm[order]
        targets, first, counts = np.unique(to, return_index=True, return_counts=True)
        # Each target chooses anew among its neighbours and the nodes that chose it, some at a time.
        for done in range(0, int(counts.max(initial=0)), 2 * NEIGHBOURS):
            more = np.flatnonzero(counts > done)
            at = first[more, None] + done + np.arange(2 * NEIGHBOURS)
            valid = done + np.arange(2 * NEIGHBOURS) < counts[more, None]
            offered = np.where(valid, frm[np.minimum(at, len(frm) - 1)], -1)
            known = layer[targets[more]]
            offered[(offered[:, :, None] == known[:, None, :]).any(axis=2)] = -1
            both = np.concatenate([known, offered], axis=1)
            near = np.einsum("nd,nkd->nk", self.vectors[targets[more]], self.vectors[both], optimize=True)
            layer[targets[more]] = self._spread(np.maximum(both, 0), np.where(both < 0, -np.inf, near), 2 * NEIGHBOURS)

    def _walk(self, asked: np.ndarray, entry: np.ndarray, layer: int, beam: int, size: int):
        """The ``beam`` nearest of the first ``size`` nodes that a walk from ``entry`` finds, nearest first."""
        rows = np.arange(len(asked))
        seen = np.zeros((len(asked), size + 1), bool)
        seen[:, -1] = True
        entry = np.where((entry < size) & (entry >= 0), entry, 0)
        found = np.full((len(asked), beam), size, np.int64)
        near = np.full((len(asked), beam), -np.inf, np.float32)
        k = min(beam, entry.shape[1])
        found[:, :k] = entry[:, :k]
        near[:, :k] = np.einsum("qd,qkd->qk", asked, self.vectors[entry[:, :k]])
        repeated = (found[:, :k, None] == found[:, None, :k]) & (np.arange(k)[:, None] > np.arange(k))
        near[:, :k][repeated.any(axis=2)] = -np.inf
        seen[rows[:, None], found[:, :k]] = True
        open_ = np.isfinite(near)
        links = self.layers[layer]
        while len(active := np.flatnonzero(open_.any(axis=1))):
            step = np.argsort(np.where(open_[active], -near[active], np.inf), axis=1)[:, :4]
            usable = np.take_along_axis(open_[active], step, 1)
            open_[active[:, None], step] = False
            at = np.where(usable, found[active[:, None], step], 0)
            next_ = np.where(usable[:, :, None], links[np.minimum(at, len(links) - 1)], -1).reshape(len(active), -1)
            next_ = np.sort(np.where((next_ < 0) | (next_ >= size), size, next_), axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = size
            new = ~seen[active[:, None], next_]
            seen[active[:, None], next_] = True
            q, c = np.nonzero(new)
            value = np.full(next_.shape, -np.inf, np.float32)
            value[q, c] = np.einsum("nd,nd->n", asked[active[q]], self.vectors[next_[q, c]])
            all_near = np.concatenate([near[active], value], axis=1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, 1)
            found[active] = np.take_along_axis(np.concatenate([found[active], next_], axis=1), best, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], new], axis=1), best, 1) & np.isfinite(near[active])
        order = np.argsort(-near, axis=1, kind="stable")
        found = np.take_along_axis(found, order, 1)
        return np.where(found == size, 0, found), np.take_along_axis(near, order, 1)

    def _search(self, asked: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the pairs found, counted row by row over all nodes, and the rows left out because they
        have too many neighbours to follow."""
        entry = np.zeros((len(asked), 1), np.int64)
        for layer in range(len(self.layers) - 1, 0, -1):
            entry = self._walk(asked, entry, layer, 4, len(self.layers[layer]))[0]
        found, near = self._walk(asked, entry, 0, beam, len(self.vectors))
        q, c = np.nonzero(near >= least)
        size = len(self.vectors)
        known = fresh = np.unique(q * size + found[q, c])
        crowded = np.zeros(len(asked), bool)
        while len(fresh):
            crowded |= np.bincount(known // size, minlength=len(asked)) > max(CROWD, size // CROWD_SHARE)
            known, fresh = known[~crowded[known // size]], fresh[~crowded[fresh // size]]
            q, node = np.divmod(fresh, size)
            around = self.layers[0][node]
            q, around = np.repeat(q, around.shape[1])[around.ravel() >= 0], around.ravel()[around.ravel() >= 0]
            pairs = np.setdiff1d(q * size + around, known)
            q, node = np.divmod(pairs, size)
            fresh = pairs[np.einsum("nd,nd->n", asked[q], self.vectors[node]) >= least]
            known = np.union1d(known, fresh)
        return known, np.flatnonzero(crowded)

    def passing_beam(self, least: float) -> int:
        """The narrowest beam whose search finds enough of what a comparison with all nodes finds.

        It is tried on vectors that are no nodes but were moved away from one by as much as a neighbour may
        be, so each has a neighbour to find, however few the nodes have among themselves."""
        size, rng = len(self.vectors), np.random.default_rng(1)
        node = self.vectors[np.linspace(0, size - 1, AUDITED).astype(int)]
        aside = rng.normal(size=node.shape)
        aside -= (aside * node).sum(axis=1, keepdims=True) * node
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), SLACK)
        cosine = rng.uniform(min(max(least + SLACK, -1), 1), 1, (AUDITED, 1))
        asked = cosine * node + np.sqrt(1 - cosine ** 2) * aside
        asked = (asked / np.linalg.norm(asked, axis=1, keepdims=True)).astype(np.float32)
        true = np.concatenate([(part @ self.vectors.T >= least).sum(axis=1) for part in np.array_split(asked, 8)])
        beam = FIRST_BEAM
        while beam < size:
            found, crowded = self._search(asked, beam, least)
            share = np.minimum(np.bincount(found // size, minlength=AUDITED) / np.maximum(true, 1), 1)
            share[crowded] = 1  # these are compared with all nodes
            if share.mean() >= RECALL:
                break
            beam *= 2
        return beam

    def neighbours(self, asked: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asked vector and a node whose cosine is ``least`` or more, as found by a search with
        that beam; some at a time, since a large group has very many."""
        size = len(self.vectors)
        for first in range(0, len(asked), BATCH):
            part = asked[first:first + BATCH]
            whole = np.arange(len(part))
            if beam < size:
                found, whole = self._search(part, beam, least)
                yield found // size + first, found % size
            for i in range(0, len(whole), COMPARED):
                q, node = np.nonzero(part[whole[i:i + COMPARED]] @ self.vectors.T >= least)
                yield whole[i + q] + first, node


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the least node that the pairs connect it with."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[:len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (label == before).all():
            return nodes, nodes[label]


def near_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """One row per input row: the id column, ``n_links`` long, the number of other rows linked directly,
    ``component_id``, the least id that links reach, and ``kept``, whether that is the row itself."""
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.col("vector").isNotNull() & F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    marked = rows.withColumn("vector", F.when(usable, F.col("vector")))
    nodes = (marked.filter("vector is not null and id is not null").groupBy("vector")
             .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    total = nodes.count()
    shards = max(SHARDS, -(-total // SHARD_NODES))
    wide = nodes.select("*", F.size("vector").alias("size"),
                        F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node").sample(frac=1, random_state=1)
        exact = _unit(np.stack(shard.vector.to_numpy()))
        graph = NearGraph(exact.astype(np.float32))
        beam = graph.passing_beam(min_cosine - SLACK)
        packed = pickle.dumps((graph.layers, beam, exact, shard.node.to_numpy(), shard.copies.to_numpy()))
        return pd.DataFrame({"shard": [shard.shard.iloc[0]], "size": [shard["size"].iloc[0]], "graph": [packed]})

    graphs = wide.groupBy("shard", "size").applyInPandas(build, "shard int, size int, graph binary").checkpoint()

    def search(key, graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if graph.empty or asked.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []})
        layers, beam, exact, node, copies = pickle.loads(graph.graph.iloc[0])
        near = NearGraph.__new__(NearGraph)
        near.layers, near.vectors = layers, exact.astype(np.float32)
        own = _unit(np.stack(asked.vector.to_numpy()))
        ids, weights, same = asked.node.to_numpy(), asked.copies.to_numpy(), key[0] == key[2]
        links, links_to, edges = np.zeros(len(ids), np.int64), np.zeros(len(node), np.int64), []
        for q, at in near.neighbours(own.astype(np.float32), min_cosine - SLACK, beam):
            if same:
                q, at = q[ids[q] > node[at]], at[ids[q] > node[at]]
            kept = np.concatenate([np.einsum("nd,nd->n", own[q[i:i + 100_000]], exact[at[i:i + 100_000]]) >= min_cosine
                                   for i in range(0, len(q), 100_000)] or [np.zeros(0, bool)])
            q, at = q[kept], at[kept]
            links += np.bincount(q, weights=copies[at], minlength=len(ids)).astype(np.int64)
            links_to += np.bincount(at, weights=weights[q], minlength=len(node)).astype(np.int64)
            edges.append(_forest(ids[q], node[at]))
        a, b = _forest(*map(np.concatenate, zip(*edges)))
        return pd.concat([pd.DataFrame({"a": ids, "b": ids, "n": links})[links > 0],
                          pd.DataFrame({"a": node, "b": node, "n": links_to})[links_to > 0],
                          pd.DataFrame({"a": a, "b": b, "n": 0})[a != b]])

    # One task's work is a pair of shards. Which of the two asks alternates, so that all ask and are asked alike.
    asks = "filter(sequence(0, {n} - 1), other -> other = shard or (other {sign} shard) = ((other + shard) % 2 = 0))"
    asked = graphs.withColumn("asker", F.explode(F.expr(asks.format(n=shards, sign="<"))))
    asking = wide.select("node", "copies", "vector", "size", F.col("shard").alias("asker"),
                         F.explode(F.expr(asks.format(n=shards, sign=">"))).alias("shard"))
    key = ["shard", "size", "asker"]
    found = (asked.groupBy(*key).cogroup(asking.groupBy(*key))
             .applyInPandas(search, "a bigint, b bigint, n bigint").checkpoint())
    linked = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    labels = component_labels(found.filter("a != b"))
    per_node = (nodes.join(linked, "node", "left").join(labels, "node", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")))
    joined = marked.join(per_node, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    return joined.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
