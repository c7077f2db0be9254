"""Near-duplicate vectors through a robust-pruned neighbour graph.

Vectors are routed to regions around centroids, which overlap so far that hardly a link is cut. In a region, a flat graph is built over smaller
overlapping shards: each vector keeps few neighbours, chosen so that none of them is much nearer to another one that
was kept, and the shards' adjacency lists are united. Every vector then searches its home region: greedily from the
shards' medoids, and from one vector of each connected part of the graph, until it stands among its nearest neighbours, then outwards
through all that lie within range. A part of the searches is repeated by comparing with the whole region; where links were missed,
the region is searched more widely, and in the end compared as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.shared import checkpointed

#: Vectors from which centroids are fitted, at most. Every vector is indexed.
SAMPLE = 20_000
PER_CENTROID = 120
REGION = 2_000
SHARD = 256
DEGREE = 12
SPREAD = 1.2
BEAM = 4
#: Vectors with links whose searches are compared with the whole region.
AUDIT = 32
#: Standard deviations of a link's part in one direction that routing allows for.
DEVIATIONS = 3.0
RECALL = 0.98


def fit_centroids(unit: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means, started from evenly spaced rows."""
    centres = unit[np.linspace(0, len(unit) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = (unit @ centres.T).argmax(1)
        for c in range(count):
            if (nearest == c).any():
                centres[c] = unit[nearest == c].sum(0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def robust_prune(near: np.ndarray) -> np.ndarray:
    """Neighbours of each row of a square matrix of similarities; -1 fills unused places.

    The nearest candidate is kept and removes all that are ``SPREAD`` times nearer to it than to the row.
    """
    size = len(near)
    far = np.sqrt(np.maximum(2 - 2 * near, 0))
    np.fill_diagonal(far, np.inf)
    open_ = np.argsort(far, axis=1)[:, : min(4 * DEGREE, size - 1)]
    own = np.take_along_axis(far, open_, 1)
    alive, kept = np.ones(open_.shape, bool), np.full((size, DEGREE), -1)
    for k in range(DEGREE):
        first = alive.argmax(1)
        some = alive[np.arange(size), first]
        chosen = open_[np.arange(size), first]
        kept[some, k] = chosen[some]
        between = far[chosen[:, None], open_]
        between[np.isinf(between)] = 0
        alive &= SPREAD * between > own
        alive[np.arange(size), first] = False
        if not alive.any():
            break
    return kept


def smallest_connected(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes, the smallest one that the edges between ``a`` and ``b`` connect it with."""
    roots, before = np.arange(count), None
    while before is None or (roots != before).any():
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        np.minimum.at(roots, b, before[a])
        roots = roots[roots]
    return roots


class Graph(NamedTuple):
    """Neighbours of vector i are ``ends[first[i]:first[i + 1]]``; searches begin at ``starts``."""

    first: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


def build_graph(unit: np.ndarray) -> Graph:
    """United neighbour lists of overlapping shards, with the shards' medoids and a vector of each connected part as starts.

    Vectors of a dense group may have neighbours only among themselves, so medoids alone would not lead to every group.
    """
    count = -(-len(unit) // (SHARD // 2))
    near = unit @ fit_centroids(unit, count, 3).T
    shards = np.argsort(-near, axis=1)[:, :2] if count > 1 else np.zeros((len(unit), 1), int)
    ends, medoids = [np.zeros((0, 2), int)], []
    for c in range(count):
        rows = np.flatnonzero((shards == c).any(1))
        if not len(rows):
            continue
        medoids.append(rows[near[rows, c].argmax()])
        # A shard that one dense group overfills is cut further, with the medoid in every part.
        for part in np.array_split(rows, -(-len(rows) // (2 * SHARD))):
            part = np.union1d(part, medoids[-1])
            if len(part) > 1:
                kept = robust_prune(unit[part] @ unit[part].T)
                at, k = np.nonzero(kept >= 0)
                ends.append(np.column_stack([part[at], part[kept[at, k]]]))
    a, b = np.concatenate(ends).T
    pairs = np.unique(np.concatenate([a * len(unit) + b, b * len(unit) + a]))
    a, b = np.divmod(pairs, len(unit))
    return Graph(np.searchsorted(a, np.arange(len(unit) + 1)), b, np.union1d(medoids, smallest_connected(a, b, len(unit))))


def range_search(unit: np.ndarray, graph: Graph, queries: np.ndarray, least: float, beam: int, slack: float) -> np.ndarray:
    """Boolean matrix of (query, vector) with a similarity of at least ``least``, as far as the graph leads there."""
    near = np.full((len(queries), len(unit)), -2.0)
    near[:, graph.starts] = queries @ unit[graph.starts].T
    done = np.zeros(near.shape, bool)
    while True:
        # Expand, for each query, all that is open among its nearest few or within the widened range.
        bar = np.partition(near, -beam, axis=1)[:, -beam] if beam < len(unit) else np.full(len(queries), -2.0)
        q, v = np.nonzero((near >= np.maximum(np.minimum(bar, least - slack), -1.5)[:, None]) & ~done)
        if not len(q):
            return near >= least
        done[q, v] = True
        size = graph.first[v + 1] - graph.first[v]
        for part in np.array_split(np.arange(len(q)), 1 + size.sum() // 1_000_000):
            n = size[part]
            to = graph.ends[np.repeat(graph.first[v[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            cell = np.repeat(q[part], n) * len(unit) + to
            new = np.unique(cell[near.ravel()[cell] == -2])
            for at in range(0, len(new), 50_000):
                a, b = np.divmod(new[at : at + 50_000], len(unit))
                near[a, b] = np.einsum("ij,ij->i", queries[a], unit[b])


def linked_sample(ids: np.ndarray, unit: np.ndarray, ask_ids: np.ndarray, ask: np.ndarray, least: float) -> tuple[np.ndarray, int]:
    """At least ``AUDIT`` of the asking vectors that have links, or all of them, and the number of their links."""
    rows, links, order = [np.zeros(0, int)], [], np.random.default_rng(0).permutation(len(ask))
    for at in range(0, len(ask), 2 * AUDIT):
        some = order[at : at + 2 * AUDIT]
        found = ((ask[some] @ unit.T >= least) & (ask_ids[some, None] != ids)).sum(1)
        rows.append(some[found > 0])
        links.append(found.sum())
        if sum(map(len, rows)) >= AUDIT:
            break
    return np.concatenate(rows), int(sum(links))


def region_links(
    ids: np.ndarray, unit: np.ndarray, weight: np.ndarray, ask_ids: np.ndarray, ask: np.ndarray, least: float
) -> pd.DataFrame:
    """Links of the asking vectors with those of a region, each of which counts ``weight`` times.

    There is a row with the count for each asking vector, and one for each vector that a component's smallest id was found for.
    """
    graph, beam, slack = build_graph(unit), BEAM, 0.01
    audit, truth = linked_sample(ids, unit, ask_ids, ask, least)

    def found_links(rows: np.ndarray) -> np.ndarray:
        return range_search(unit, graph, ask[rows], least, beam, slack) & (ask_ids[rows, None] != ids)

    while (short := len(audit) and found_links(audit).sum() < RECALL * truth) and beam < len(unit):
        beam, slack = 2 * beam, 2 * slack
    counts, ends = [], []
    for rows in np.array_split(np.arange(len(ask)), -(-len(ask) // 256)):
        found = (ask[rows] @ unit.T >= least) & (ask_ids[rows, None] != ids) if short else found_links(rows)
        counts.append(found @ weight)
        q, v = np.nonzero(found)
        ends.append(np.column_stack([ask_ids[rows[q]], ids[v]]))
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = places.reshape(-1, 2).T
    roots = smallest_connected(a, b, len(nodes))
    linked = pd.DataFrame({"vec_id": ask_ids, "links": np.concatenate(counts), "root": ask_ids})
    return pd.concat([linked[linked["links"] > 0], pd.DataFrame({"vec_id": nodes, "links": 0, "root": nodes[roots]})])


def unit_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors divided by their length, without those that have none; their number of components becomes part of the label."""
    for frame in frames:
        for width, rows in frame.groupby(frame["unit"].map(len)):
            values = np.stack(rows["unit"])
            largest = np.abs(values).max(1)
            some = np.isfinite(largest) & (largest > 0)
            # Division by the largest component keeps squares of very large and very small ones within range.
            unit = values[some] / largest[some, None]
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            yield rows[some].assign(label=f"{width}:" + rows["label"][some], unit=list(unit))


class Router:
    """Regions of the vectors of one label: around centroids, and within each around shared offsets from its centroid.

    Offsets let a bounded sample define as many regions as a large table needs.
    """

    def __init__(self, sample: np.ndarray, size: int):
        self.centres = fit_centroids(sample, max(1, len(sample) // PER_CENTROID))
        rest = sample - self.centres[(sample @ self.centres.T).argmax(1)]
        count = min(2 * size // (len(self.centres) * REGION), len(sample) // 10)
        self.offsets = np.zeros((1, sample.shape[1]))
        if count > 1:
            self.offsets = rest[np.linspace(0, len(rest) - 1, count).astype(int)].copy()
            for _ in range(4):
                nearest = distances(rest, self.offsets).argmin(1)
                for c in np.unique(nearest):
                    self.offsets[c] = rest[nearest == c].mean(0)

    def regions(self, unit: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, region and whether it is the row's home, for every region where links of the row may be at home."""
        row, centre, home = near_cells(unit, self.centres, reach)
        again, offset, inner = near_cells(unit[row] - self.centres[centre], self.offsets, reach)
        return row[again], centre[again] * len(self.offsets) + offset, home[again] & inner


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, up to a constant for each point."""
    return (centres**2).sum(1) - 2 * points @ centres.T


def near_cells(points: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point with its nearest centre, and with those whose cell begins within ``reach`` of it."""
    far = distances(points, centres)
    home = far.argmin(1)
    apart = np.sqrt(np.maximum(((centres**2).sum(1)[:, None] + distances(centres, centres)), 0))[home]
    row, cell = np.nonzero(far - far.min(1, keepdims=True) <= 2 * reach * apart + 1e-9)
    return row, cell, cell == home[row]


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding, label)``.

    Vectors link when their labels and lengths are equal, the label is not null, and their cosine, in double precision, is
    ``least`` or more. ``n_links`` counts the other vectors linked directly; a component is named by its smallest ``vec_id``, and
    that vector is ``kept``. Null or zero vectors and those with null or non-finite components have no links. Rows that
    share an id get the smallest component and the sum of the links of their vectors; a null id has neither. Other columns are
    ignored.

    Equal vectors are searched as one that counts as often as it occurs. A region with more than ``REGION`` vectors is searched in
    parts: each part of its home vectors meets each part of its vectors in a task of its own, so no task holds more than two parts.
    """
    present = vectors.where("label IS NOT NULL AND vec_id IS NOT NULL AND size(embedding) > 0 AND NOT exists(embedding, x -> x IS NULL)")
    plain = present.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("unit"))
    usable = plain.mapInPandas(unit_vectors, "vec_id long, label string, unit array<double>")
    usable = usable.withColumns({"h1": F.xxhash64("label", "unit"), "h2": F.xxhash64(F.lit(1), "label", "unit")})
    one = [F.any_value(c).alias(c) for c in ("label", "unit")]
    different = checkpointed(usable.groupBy("h1", "h2").agg(F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"), *one))
    sample = different.orderBy("h1", "h2").limit(SAMPLE).select("label", "unit").toPandas()
    total = different.count()
    routers = {k: Router(np.stack(g["unit"]), total * len(g) // len(sample)) for k, g in sample.groupby("label")}

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, some in frame.groupby("label"):
                for at in range(0, len(some), 1000):
                    rows = some.iloc[at : at + 1000]
                    unit = np.stack(rows["unit"])
                    router = routers.get(label) or Router(np.zeros((1, unit.shape[1])), 1)
                    # A link leads in any direction, so its part across the plane between two cells is seldom longer than this.
                    reach = math.sqrt(1 - max(least, 0.0) ** 2) * min(1.0, DEVIATIONS / math.sqrt(unit.shape[1]))
                    row, region, home = router.regions(unit, reach)
                    yield rows.iloc[row].assign(region=region, home=home)

    slim = different.select(F.col("first").alias("vec_id"), "copies", "label", "unit")
    routed = slim.mapInPandas(route, "vec_id long, copies long, label string, unit array<double>, region long, home boolean")
    parts = routed.groupBy("label", "region").agg(F.ceil(F.count("*") / REGION).cast("int").alias("parts"))
    cut = routed.join(parts, ["label", "region"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    # A vector of the region meets the askers of every part; an asker meets every part of the region.
    meets = F.explode(F.expr("""flatten(transform(sequence(0, parts - 1), p -> array(
        struct(own AS part, p AS askers, false AS asks), struct(p AS part, own AS askers, true AS asks))))"""))
    cells = cut.select("label", "region", "vec_id", "copies", "unit", "home", meets.alias("m")).where("home OR NOT m.asks")

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        ask, held = frame[frame["asks"]], frame[~frame["asks"]]
        if ask.empty or held.empty:
            return pd.DataFrame({"vec_id": [], "links": [], "root": []}, dtype="int64")
        column = lambda rows, name: rows[name].to_numpy()
        region = (column(held, "vec_id"), np.stack(held["unit"]), column(held, "copies"))
        return region_links(*region, column(ask, "vec_id"), np.stack(ask["unit"]), least)

    by_cell = cells.select("label", "region", "vec_id", "copies", "unit", "m.*").groupBy("label", "region", "part", "askers")
    found = checkpointed(by_cell.applyInPandas(search, "vec_id long, links long, root long"))
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first")
    firsts = different.select("h1", "h2", "first", "copies").join(counts, "first", "left").join(groups, "first", "left")
    linked = usable.select("vec_id", "h1", "h2").distinct().join(firsts, ["h1", "h2"]).groupBy("vec_id").agg(
        F.sum(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.min(F.coalesce("component", "first")).alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
