"""Near-duplicate vectors through a flat graph of robustly pruned neighbours.

Vectors within half the allowed angle of one leader are all linked with each
other. They form a cell, however many they are, and only leaders are searched
for. Every leader joins the nearest of some sampled centres, so that clusters
overlap; each cluster builds a pruned neighbour graph, and the adjacency lists
of all clusters are united. From the medoid of a cluster a greedy search walks to
each leader and goes on as long as it meets leaders in range, also across
clusters. A sample searched by comparing it with all leaders measures recall;
while it is too low, more clusters are added. Pairs of cells near the limit are
settled vector by vector.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.components import connected_components
from linkforge.llm.storage import stored

CODE_BITS = 24
CELL_BLOCK = 2048
CLUSTER_ROWS = 1024
MOST_CENTRES = 4096
AUDITED = 1024
DEGREE = 24
BEAM = 16
#: Angles closer than this to a limit are not decided by single precision.
MARGIN = 1e-3


def units(vectors: pa.Array | pa.ChunkedArray, kind: type = np.float32) -> np.ndarray:
    """Rows of packed 64-bit vectors, scaled to length 1."""
    rows = np.frombuffer(b"".join(vectors.to_pylist()), "<f8").reshape(len(vectors), -1)
    largest = np.abs(rows).max(1, keepdims=True)
    rows = rows / largest  # keeps squares of very large and small components finite
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(kind)


def angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def by_group(rows: DataFrame, key: Column, most: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``work`` to each group of rows, in pieces of at most ``most`` rows.

    ``rows`` must be sorted so that groups lie together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            group = b.column(0).to_numpy()
            for start, end in zip(borders := [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()], [*borders[1:], len(group)]):
                while start < end:
                    if held and (held[0].column(0)[0].as_py() != group[start] or sum(h.num_rows for h in held) == most):
                        yield from work(pa.Table.from_batches(held)).to_batches()
                        held = []
                    taken = min(end - start, most - sum(h.num_rows for h in held))
                    held.append(b.slice(start, taken))
                    start += taken
        if held:
            yield from work(pa.Table.from_batches(held)).to_batches()

    return rows.select(key.alias("group"), *[c for c in rows.columns if c != "group"]).mapInArrow(run, schema)


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, node, vector`` of usable rows; equal vectors have the same ``node``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & F.exists("embedding", lambda x: x != 0))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [np.array(v, "<f8").tobytes() for v in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(rows, pa.binary())], ["vec_id", "node", "vector"])

    return good.select("vec_id", F.xxhash64("embedding").alias("node"), "embedding").mapInArrow(pack, "vec_id long, node long, vector binary")


def gathered(nodes: DataFrame, reach: float, seed: int) -> DataFrame:
    """``node, leader`` with a leader at most the angle ``reach`` away, often the node itself.

    Nodes are sorted by the signs of random projections, which brings near ones
    together, and each block of that order chooses its leaders one by one.
    """

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = units(b.column(1)) if b.num_rows else np.zeros((0, 1), np.float32)
            sides = vectors @ np.random.default_rng(seed).normal(size=(vectors.shape[1], CODE_BITS)) > 0
            codes = np.bitwise_xor.accumulate(sides, axis=1) @ (1 << np.arange(CODE_BITS)[::-1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(codes.astype(np.int64))], ["node", "vector", "code"])

    def choose(block: pa.Table) -> pa.Table:
        vectors, node = units(block.column("vector")), block.column("node").to_numpy()
        near = vectors @ vectors.T >= math.cos(reach)
        leader = np.full(len(node), -1)
        for i in range(len(node)):
            if leader[i] < 0:
                leader[near[i] & (leader < 0)] = i
                leader[i] = i
        return pa.table({"node": node, "leader": node[leader]})

    coded = nodes.select("node", "vector").mapInArrow(code, "node long, vector binary, code long")
    ordered = coded.repartitionByRange("code", "node").sortWithinPartitions("code", "node")
    return by_group(ordered, F.lit(0), CELL_BLOCK, choose, "node long, leader long")


def cells(nodes: DataFrame, angle: float, passes: int = 3) -> DataFrame:
    """``cell, node, vector, copies, first, away``: each node with its cell and its angle to the leader.

    Cells are led by the node that names them. A node further from its leader
    than half of ``angle`` after the last pass is a cell by itself.
    """
    member = nodes.select("node", F.col("node").alias("leader"))
    for seed in range(passes):
        leaders = nodes.join(member.select(F.col("leader").alias("node")).distinct(), "node", "left_semi")
        moved = gathered(leaders, angle / 2 - MARGIN, seed).toDF("leader", "next")
        member = stored(member.join(moved, "leader").select("node", F.col("next").alias("leader")), "vector_leaders")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            away = angles((units(b.column("vector"), np.float64) * units(b.column("lead"), np.float64)).sum(1)) if b.num_rows else np.zeros(0)
            alone = away > angle / 2 - MARGIN
            cell = np.where(alone, b.column("node").to_numpy(), b.column("leader").to_numpy())
            away = np.where(alone | (b.column("node").to_numpy() == cell), 0.0, away)
            kept = [b.column(c) for c in ("node", "vector", "copies", "first")]
            yield pa.RecordBatch.from_arrays([pa.array(cell), *kept, pa.array(away)], ["cell", "node", "vector", "copies", "first", "away"])

    lead = nodes.select(F.col("node").alias("leader"), F.col("vector").alias("lead"))
    placed = nodes.join(member, "node").join(lead, "leader").select("node", "vector", "copies", "first", "leader", "lead")
    return stored(placed.mapInArrow(measure, "cell long, node long, vector binary, copies long, first long, away double"), "vector_cells")


def clusters(leaders: DataFrame, size: int, overlap: int, seed: int) -> DataFrame:
    """``cluster, node, vector, radius``: each leader in its ``overlap`` nearest clusters.

    Centres are a sample of leaders, at most :data:`MOST_CENTRES` of them; all
    leaders are placed.
    """
    wanted = min(MOST_CENTRES, max(1, overlap * size // CLUSTER_ROWS))
    sample = leaders.orderBy(F.xxhash64("node", F.lit(seed))).limit(wanted).select("vector").toArrow()
    shared = leaders.sparkSession.sparkContext.broadcast(units(sample.column(0)) if sample.num_rows else None)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            likeness = units(b.column("vector")) @ shared.value.T
            near = np.argpartition(-likeness, min(overlap, likeness.shape[1]) - 1, axis=1)[:, :overlap]
            rows = b.take(pa.array(np.repeat(np.arange(b.num_rows), near.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(near.ravel(), pa.int64()), *rows.columns], ["cluster", "node", "vector", "radius"])

    placed = leaders.select("node", "vector", "radius").mapInArrow(place, "cluster long, node long, vector binary, radius double")
    return stored(placed.repartition("cluster").sortWithinPartitions("cluster", F.xxhash64("node")), "vector_clusters")


def pruned_graph(placed: DataFrame) -> DataFrame:
    """``node, near``: the adjacency lists of all clusters, united.

    A node keeps its nearest neighbour and drops all that are clearly nearer to
    that one than to itself, then the nearest of those left, and so on. Edges
    can be followed both ways.
    """

    def connect(block: pa.Table) -> pa.Table:
        vectors, node = units(block.column("vector")), block.column("node").to_numpy()
        apart = 1 - vectors @ vectors.T
        np.fill_diagonal(apart, np.inf)
        considered = min(len(node) - 1, 3 * DEGREE)
        near = np.argsort(apart, axis=1)[:, :considered] if considered else np.zeros((len(node), 0), np.int64)
        distance = np.take_along_axis(apart, near, 1)
        left, rows, edges = np.ones(near.shape, bool), np.arange(len(node)), []
        for _ in range(min(DEGREE, considered)):
            place = left.argmax(1)
            live = np.flatnonzero(left[rows, place])
            chosen = near[live, place[live]]
            edges.append((live, chosen))
            left[live] &= 1.2 * apart[chosen[:, None], near[live]] > distance[live]
            left[live, place[live]] = False
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*edges) if edges else ((), ())))
        return pa.table({"node": node[np.append(a, b)], "near": node[np.append(b, a)]})

    edges = by_group(placed, F.col("cluster"), 2 * CLUSTER_ROWS, connect, "node long, near long")
    return edges.groupBy("node").agg(F.collect_set("near").alias("near"))


def walk(likeness: np.ndarray, ways: np.ndarray, floor: np.ndarray, start: int) -> np.ndarray:
    """Which nodes each node meets in range, searching from ``start``.

    ``ways`` lists neighbours, filled up with the node itself. All searches go on
    side by side: each expands the best of its beam until none is new, then every
    node in range that it has not expanded.
    """
    n = len(likeness)
    rows, met = np.arange(n), np.zeros((n, n), bool)
    met[:, start] = True
    beam, score = np.full((n, BEAM), start), np.full((n, BEAM), -np.inf, np.float32)
    score[:, 0] = likeness[:, start]
    new = np.zeros((n, BEAM), bool)
    new[:, 0] = True
    opened = np.zeros((n, n), bool)
    while len(live := np.flatnonzero(new.any(1))):
        place = new[live].argmax(1)
        at = beam[live, place]
        new[live, place] = False
        opened[live, at] = True
        reached = ways[at]
        fresh = ~met[live[:, None], reached]
        met[live[:, None], reached] = True
        found = np.where(fresh, likeness[live[:, None], reached], -np.inf)
        ids, scores = np.concatenate([beam[live], reached], 1), np.concatenate([score[live], found], 1)
        flags = np.concatenate([new[live], fresh], 1)
        best = np.argsort(-scores, axis=1, kind="stable")[:, :BEAM]
        beam[live], score[live], new[live] = (np.take_along_axis(x, best, 1) for x in (ids, scores, flags))
    inside = likeness >= floor
    while len((pairs := np.nonzero(met & inside & ~opened))[0]):
        for at in range(0, len(pairs[0]), 1 << 18):
            asking, reached = (x[at : at + (1 << 18)] for x in pairs)
            opened[asking, reached] = True
            met[asking[:, None], ways[reached]] = True
    met &= inside
    met[rows, rows] = False
    return met


def searched(placed: DataFrame, graph: DataFrame, angle: float) -> DataFrame:
    """``a, b``: pairs of leaders in range that searches within clusters meet."""

    def search(block: pa.Table) -> pa.Table:
        vectors, node, radius = units(block.column("vector")), block.column("node").to_numpy(), block.column("radius").to_numpy()
        likeness = vectors @ vectors.T
        order = np.argsort(node)
        lists = block.column("near").to_pylist()
        owner = np.repeat(np.arange(len(node)), [len(x) for x in lists])
        other = np.fromiter((i for x in lists for i in x), np.int64, len(owner))
        found = order[np.minimum(np.searchsorted(node[order], other), len(node) - 1)]
        inside = node[found] == other
        owner, found = owner[inside], found[inside]
        count = np.bincount(owner, minlength=len(node))
        ways = np.repeat(np.arange(len(node))[:, None], max(1, count.max()), axis=1)
        ways[owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)] = found
        a, b = np.nonzero(walk(likeness, ways, limit(radius[:, None] + radius, angle), int(likeness.sum(1).argmax())))
        return pa.table({"a": np.minimum(node[a], node[b]), "b": np.maximum(node[a], node[b])})

    lists = placed.join(graph, "node", "left").select("cluster", "node", "vector", "radius", F.coalesce("near", F.array().cast("array<long>")).alias("near"))
    ordered = lists.repartition("cluster").sortWithinPartitions("cluster", F.xxhash64("node"))
    return by_group(ordered, F.col("cluster"), 2 * CLUSTER_ROWS, search, "a long, b long").distinct()


def limit(reach: np.ndarray, angle: float) -> np.ndarray:
    """Cosine from which two cells of given radii, added up, may have a link."""
    return np.cos(np.minimum(np.pi, angle + reach + MARGIN)).astype(np.float32)


def measured(pairs: DataFrame, leaders: DataFrame) -> DataFrame:
    """``a, b, apart, reach``: pairs of leaders with their angle and added radii."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            apart = angles((units(b.column("x"), np.float64) * units(b.column("y"), np.float64)).sum(1)) if b.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b"), pa.array(apart), b.column("reach")], ["a", "b", "apart", "reach"])

    one = leaders.select(F.col("node").alias("a"), F.col("vector").alias("x"), F.col("radius").alias("r"))
    two = leaders.select(F.col("node").alias("b"), F.col("vector").alias("y"), F.col("radius").alias("s"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "x", "y", (F.col("r") + F.col("s")).alias("reach"))
    return both.mapInArrow(measure, "a long, b long, apart double, reach double")


def widened(pairs: DataFrame, graph: DataFrame, leaders: DataFrame, angle: float) -> DataFrame:
    """Pairs in range, also across clusters: neighbours of what a leader has met are tried until none is new."""
    known = pairs = stored(measured(pairs, leaders).where(F.col("apart") <= angle + F.col("reach")), "vector_pairs")
    while True:
        ends = pairs.select("a", "b").union(pairs.select("b", "a"))
        around = ends.join(graph.withColumnRenamed("node", "b"), "b").select("a", F.explode("near").alias("c")).where("a <> c")
        tried = around.select(F.least("a", "c").alias("a"), F.greatest("a", "c").alias("b")).distinct().join(known, ["a", "b"], "left_anti")
        pairs = stored(measured(tried, leaders).where(F.col("apart") <= angle + F.col("reach")), "vector_pairs")
        if pairs.isEmpty():
            return known
        known = stored(known.union(pairs), "vector_pairs")


def audited_recall(pairs: DataFrame, leaders: DataFrame, angle: float) -> float:
    """Share of the pairs of :data:`AUDITED` sampled leaders that was found."""
    sample = leaders.orderBy(F.xxhash64("node", F.lit("audit"))).limit(AUDITED).select("node", "vector", "radius").toArrow()
    if not sample.num_rows:
        return 1.0
    asked = (sample.column("node").to_numpy(), units(sample.column("vector")), sample.column("radius").to_numpy())
    shared = leaders.sparkSession.sparkContext.broadcast(asked)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, radii = shared.value
        for b in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            node, radius = b.column("node").to_numpy(), b.column("radius").to_numpy()
            row, column = np.nonzero(units(b.column("vector")) @ vectors.T >= limit(radius[:, None] + radii - 2 * MARGIN, angle))
            a, c = node[row], ids[column]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, c)), pa.array(np.maximum(a, c))], ["a", "b"])

    true = leaders.select("node", "vector", "radius").mapInArrow(compare, "a long, b long").where("a <> b").distinct()
    found, total = true.join(pairs.select("a", "b", F.lit(1).alias("hit")), ["a", "b"], "left").agg(F.count("hit"), F.count("*")).first()
    return found / total if total else 1.0


def leader_pairs(leaders: DataFrame, angle: float, recall: float, overlap: int, most_rounds: int) -> DataFrame:
    """``a, b, apart, reach`` for pairs of leaders whose cells may have links."""
    size, graph, pairs = leaders.count(), None, None
    for seed in range(most_rounds):
        placed = clusters(leaders, size, overlap, seed)
        lists = pruned_graph(placed)
        if graph is not None:
            lists = lists.union(graph).groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        graph = stored(lists, "vector_graph")
        found = searched(placed, graph, angle)
        pairs = widened(found if pairs is None else found.union(pairs.select("a", "b")).distinct(), graph, leaders, angle)
        if (reached := audited_recall(pairs, leaders, angle)) >= recall:
            return pairs
    warnings.warn(f"recall of near-duplicate vectors is {reached:.3f} after {most_rounds} rounds")
    return pairs


def settled(pairs: DataFrame, placed: DataFrame, cosine: float) -> DataFrame:
    """``node, cell, links``: links of single vectors into another cell, for pairs ``one, other`` of cells.

    The other cell's vectors come in chunks, so rows are counted, not paired.
    """
    place = F.row_number().over(Window.partitionBy("cell", F.pmod("node", F.lit(64))).orderBy("node"))
    chunked = placed.join(pairs.select(F.col("other").alias("cell")).distinct(), "cell", "left_semi").withColumn("chunk", F.floor(place / 64))
    chunks = chunked.groupBy("cell", F.pmod("node", F.lit(64)).alias("part"), "chunk").agg(F.collect_list(F.struct("vector", "copies")).alias("members"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            members = pa.concat_arrays([b.column("members")])
            size, flat = np.diff(members.offsets.to_numpy()), members.flatten()
            row = np.repeat(np.arange(b.num_rows), size)
            near = (units(b.column("vector"), np.float64)[row] * units(flat.field("vector"), np.float64)).sum(1) >= cosine
            links = np.bincount(row, near * flat.field("copies").to_numpy(), b.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([b.column("node"), b.column("other"), pa.array(links)], ["node", "cell", "links"])

    asked = placed.select(F.col("cell").alias("one"), "node", "vector").join(pairs, "one")
    both = asked.join(chunks.select(F.col("cell").alias("other"), "members"), "other").select("node", "other", "vector", "members")
    return both.mapInArrow(count, "node long, cell long, links long").where("links > 0")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, recall: float = 0.98, overlap: int = 3, most_rounds: int = 6) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors are linked from the given ``cosine`` up, in double precision.
    ``n_links`` counts the vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable by links, itself included, and ``kept`` marks it. Vectors
    that are null, zero or not finite have no links. No link below the limit is
    made; up to the share ``1 - recall`` of links between cells may be missed,
    measured on a sample of :data:`AUDITED` leaders. ``vec_id`` must be unique and
    not null, and all vectors of the same length; other columns are ignored.
    """
    angle = math.acos(cosine)
    rows = stored(packed_vectors(vectors), "packed_vectors")
    nodes = stored(rows.groupBy("node").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")), "vector_nodes")
    placed = cells(nodes, angle)
    summary = placed.groupBy("cell").agg(F.sum("copies").alias("size"), F.min("first").alias("first"), F.max("away").alias("radius"))
    leaders = stored(summary.withColumnRenamed("cell", "node").join(nodes.select("node", "vector"), "node"), "vector_leader_rows")
    sizes = leaders.select(F.col("node").alias("cell"), "size", "first")

    pairs = leader_pairs(leaders, angle, recall, overlap, most_rounds)
    ways = pairs.union(pairs.select("b", "a", "apart", "reach")).toDF("one", "other", "apart", "reach")
    sure = F.col("apart") + F.col("reach") < angle - MARGIN
    by_cell = ways.where(sure).join(sizes.withColumnRenamed("cell", "other"), "other").groupBy(F.col("one").alias("cell")).agg(F.sum("size").alias("whole"))
    single = stored(settled(ways.where(~sure).select("one", "other"), placed, cosine), "vector_links")
    by_node = single.groupBy("node").agg(F.sum("links").alias("single"))
    cell_of = placed.select("node", F.col("cell").alias("a"))
    links = ways.where(sure).select(F.col("one").alias("a"), F.col("other").alias("b")).union(single.join(cell_of, "node").select("a", F.col("cell").alias("b")).distinct())
    firsts = [sizes.select(F.col("cell").alias(c), F.col("first").alias(f"first_{c}")) for c in ("a", "b")]
    groups = connected_components(links.join(firsts[0], "a").join(firsts[1], "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b")))

    cell_rows = sizes.join(by_cell, "cell", "left").join(groups.withColumnRenamed("node", "first"), "first", "left")
    known = placed.select("cell", "node").join(cell_rows, "cell").join(by_node, "node", "left").select(
        "node", (F.col("size") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("single", F.lit(0))).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    found = rows.select("vec_id", "node").join(known, "node")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
