"""Approximate nearest neighbours by a neighbour graph.

The graph is built by NN-descent: neighbours of neighbours are likely to be
neighbours, so the vectors around each node are compared with each other and
every node keeps the nearest it has met. It starts from vectors that lie close
together in a few random orderings of directions. Queries walk the graph greedily: the
neighbours of the best nodes found so far are scored until none of the best is
new. Nearness is the inner product; a further coordinate gives all vectors the
same length in the graph, so long vectors are near to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkforge.llm.storage import stored

BLOCK = 4096
ROWS_AT_ONCE = 512
ORDER_BITS = 16


def inner_product(a: str, b: str) -> Column:
    """Inner product of two array columns in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def graph_points(nodes: DataFrame, orderings: int) -> DataFrame:
    """``node, point, codes``: vectors scaled to unit length by one more coordinate, in half precision.

    ``codes`` has the place in each ordering. It depends on a vector's direction
    alone, so that one long vector does not bring all others together.
    """
    longest = nodes.agg(F.max(F.sqrt(inner_product("embedding", "embedding")))).first()[0] or 1.0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            points, codes = [], []
            vectors = np.array(b.column(1).to_pylist(), np.float64).reshape(b.num_rows, -1) if b.num_rows else np.zeros((0, 1))
            for x in vectors / longest:
                points.append(np.append(x, np.sqrt(max(0.0, 1 - x @ x))).astype("<f2").tobytes())
            for seed in range(orderings):
                sides = vectors @ np.random.default_rng(seed).normal(size=(vectors.shape[1], ORDER_BITS)) > 0
                codes.append(np.bitwise_xor.accumulate(sides, axis=1) @ (1 << np.arange(ORDER_BITS)[::-1]))
            places = pa.array(list(np.array(codes, np.int64).reshape(orderings, -1).T), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(points, pa.binary()), places], ["node", "point", "codes"])

    return nodes.select("node", "embedding").mapInArrow(work, "node long, point binary, codes array<long>")


def compare_groups(groups: DataFrame, most: int) -> DataFrame:
    """``node, neighbour, score`` within groups of ``place, node, point, floor``.

    Rows of a group are adjacent. Each node gets its ``most`` nearest in the
    group, as far as they are nearer than its ``floor``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            held.append(b)
            whole = pa.Table.from_batches(held).combine_chunks()
            place = whole.column("place").to_numpy()
            cut = int(np.searchsorted(place != place[-1], False)) if (place[0] == place[-1]) else len(place) - int(np.argmax(place[::-1] != place[-1]))
            if cut:
                yield from pairs(whole.slice(0, cut))
            held = whole.slice(cut).to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))

    def pairs(part: pa.Table) -> Iterator[pa.RecordBatch]:
        place, node, floor = (part.column(c).to_numpy() for c in ("place", "node", "floor"))
        points = np.frombuffer(b"".join(part.column("point").to_pylist()), "<f2").reshape(len(node), -1).astype(np.float32)
        borders = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        found = []
        for a, z in zip(borders, borders[1:]):
            if z - a < 2:
                continue
            for start in range(a, z, ROWS_AT_ONCE):
                rows = slice(start, min(z, start + ROWS_AT_ONCE))
                scores = points[rows] @ points[a:z].T
                np.fill_diagonal(scores[:, start - a :], -np.inf)
                near = np.argpartition(scores, max(0, z - a - most), axis=1)[:, -most:]
                best = np.take_along_axis(scores, near, 1)
                row, column = np.nonzero(best > floor[rows, None])
                found.append((node[rows][row], node[a:z][near[row, column]], best[row, column]))
        if found:
            columns = [np.concatenate(c) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "neighbour", "score"])

    return groups.select("place", "node", "point", "floor").mapInArrow(work, "node long, neighbour long, score float")


def nearest(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest neighbours of each node; no neighbour may repeat."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "neighbour"))
    return edges.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")


def nearest_met(edges: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest different neighbours of each node."""
    return nearest(edges.repartition("node").groupBy("node", "neighbour").agg(F.max("score").alias("score")), most)


def both_ways(edges: DataFrame, most: int) -> DataFrame:
    """``node, neighbour`` along edges and back along the ``most`` nearest that lead to a node.

    A node that is near to all others would otherwise lead to all of them. Each
    task leaves out what is beyond its own ``most`` before rows are shuffled.
    """
    back = edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "score")
    return edges.union(nearest(back, most)).select("node", "neighbour").distinct()


def neighbour_graph(nodes: DataFrame, degree: int = 32, orderings: int = 8, rounds: int = 2) -> DataFrame:
    """``node, neighbour, score`` with about ``degree`` near nodes for each.

    ``nodes(node, embedding)`` has different vectors only. Work and shuffled
    data per round are in proportion to the number of nodes.
    """
    placed = stored(graph_points(nodes, orderings), "graph_points")
    points = placed.select("node", "point")
    edges = None
    for seed in range(orderings):
        order = placed.select("node", "point", F.col("codes")[seed].alias("code"), F.xxhash64("node", F.lit(seed)).alias("tie"))
        ordered = order.repartitionByRange("code", "tie").sortWithinPartitions("code", "tie")
        blocks = ordered.withColumn("place", F.floor(F.monotonically_increasing_id() / BLOCK)).withColumn("floor", F.lit(-2.0).cast("float"))
        found = compare_groups(blocks, degree)
        edges = found if edges is None else edges.union(found)
    edges = stored(nearest_met(edges, degree), "neighbour_graph")
    for _ in range(rounds):
        floors = edges.groupBy("node").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(F.lit(-2.0)).cast("float").alias("floor"))
        around = both_ways(edges, degree).toDF("place", "node")
        groups = around.join(points.join(floors, "node"), "node").repartition("place").sortWithinPartitions("place")
        edges = stored(nearest_met(edges.union(compare_groups(groups, degree)), degree), "neighbour_graph")
    return edges


def graph_search(nodes: DataFrame, graph: DataFrame, starts: DataFrame, pool: int = 48, most_back: int = 128) -> DataFrame:
    """``start, node, score``: the best ``pool`` nodes met from each of ``starts(node)``.

    Edges are followed in both directions, as :func:`both_ways` has them. The search of a start ends when all
    of its best nodes have been expanded.
    """
    ways = stored(both_ways(graph, most_back), "graph_ways")
    wanted = nodes.join(starts, "node", "left_semi").select(F.col("node").alias("start"), F.col("embedding").alias("sought"))
    best = stored(wanted.select("start", F.col("start").alias("node"), inner_product("sought", "sought").alias("score"), F.lit(True).alias("new")), "search_pool")
    rank = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("score"), "node"))
    while best.where("new").limit(1).count():
        reached = best.where("new").join(ways, "node").select("start", F.col("neighbour").alias("node")).distinct()
        unseen = reached.join(best, ["start", "node"], "left_anti")
        scored = unseen.join(nodes, "node").join(wanted, "start").select("start", "node", inner_product("embedding", "sought").alias("score"), F.lit(True).alias("new"))
        merged = best.withColumn("new", F.lit(False)).union(scored).withColumn("rank", rank)
        best = stored(merged.where(F.col("rank") <= pool).drop("rank"), "search_pool")
    return best.drop("new")


def nearest_vectors(vectors: DataFrame, queries: Column, most: int = 20, **options) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the nearest vectors of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; the condition ``queries``
    chooses the rows to search for among all others. ``score`` is the inner
    product in double precision, ties go to the smaller ``vec_id``. Vectors
    that are null, zero or not finite take no part. Equal vectors are one node
    of the graph, known by a 64-bit hash, and are told apart again at the end.
    ``options`` go to :func:`neighbour_graph`.
    """
    rows = usable(vectors).withColumn("node", F.xxhash64("embedding"))
    nodes = stored(rows.groupBy("node").agg(F.min_by("embedding", "vec_id").alias("embedding")), "vector_nodes")
    ids = stored(rows.select("node", "vec_id", queries.alias("sought")), "vector_ids")
    asked = ids.where("sought").select("node", F.col("vec_id").alias("query_id"))
    graph = neighbour_graph(nodes, **options)
    found = graph_search(nodes, graph, asked.select("node").distinct(), pool=most + 28)
    place = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    members = ids.select("node", "vec_id").withColumn("place", place).where(F.col("place") <= most + 1).drop("place")
    order = (F.desc("score"), "vec_id")
    near = found.join(members, "node").withColumn("rank", F.row_number().over(Window.partitionBy("start").orderBy(*order)))
    near = near.where(F.col("rank") <= most + 1).select(F.col("start").alias("node"), "vec_id", "score")
    ranked = asked.join(near, "node").where("query_id <> vec_id")
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")
