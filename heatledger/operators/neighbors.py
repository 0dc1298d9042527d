"""Exact k-nearest-neighbor search for low-dimensional points, without a cross join.

A k-d tree built from a bounded sample partitions space into cells with similar point counts. The
first pass searches each query's own cell to bound the distance to its neighbors. The second pass
routes the query only to cells within that distance. Each task indexes its cell with a local tree.
The number of cells is capped, so cells too large for one task are hash-partitioned into shards,
and every query shard in a cell is searched against every point shard in that cell.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.operators.skew import join_totals
from heatledger.session import checkpoint

POINTS_PER_SHARD = 100_000
POINTS_PER_LEAF = 192
MAX_CELLS = 2**14
SAMPLE_PER_CELL = 32
QUERY_BATCH_SIZE = 20_000
# Pads every search radius by more than the floating-point error, so no neighbor is missed.
DISTANCE_TOLERANCE = 1e-9

# Serialize the helpers below with the task closure, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_neighbors(
    points: DataFrame,
    queries: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    points_per_shard: int = POINTS_PER_SHARD,
    most_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each query, excluding the query itself.

    Both inputs need ``id`` and ``feature_cols``. The output has ``id``, ``place``, ``neighbor_id``
    and ``distance``. Ties are broken by the lower id.
    """
    feature_cols, search_k = list(feature_cols), k + 1
    # Among duplicate points, only the lowest ids can be neighbors. Duplicate queries run once.
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*feature_cols).orderBy("id")
    )
    ranked_points = points.select("id", *feature_cols, duplicate_rank.alias("copy"))
    candidates = checkpoint(ranked_points.filter(F.col("copy") <= search_k))
    tree, num_shards = _build_kd_tree(
        candidates, feature_cols, points_per_shard, most_cells
    )

    @F.pandas_udf("bigint")
    def assign_cell(coordinates: pd.DataFrame) -> pd.Series:
        return pd.Series(tree.home(coordinates.to_numpy()))

    def split_points_and_queries(
        pdf: pd.DataFrame,
    ) -> tuple[pd.DataFrame, pd.DataFrame]:
        return pdf[~pdf["is_query"]].sort_values("id"), pdf[pdf["is_query"]]

    def route_queries(pdf: pd.DataFrame) -> pd.DataFrame:
        cell_points, cell_queries = split_points_and_queries(pdf)
        query_coords = cell_queries[feature_cols].to_numpy()
        radius = _radius_bound(
            cell_points[feature_cols].to_numpy(), query_coords, search_k
        )
        query_idx, cell_ids = tree.within(query_coords, radius)
        return cell_queries.iloc[query_idx].assign(
            cell=cell_ids, radius=radius[query_idx]
        )

    def search_cell(pdf: pd.DataFrame) -> pd.DataFrame:
        cell_points, cell_queries = split_points_and_queries(pdf)
        point_coords = cell_points[feature_cols].to_numpy()
        query_coords = cell_queries[feature_cols].to_numpy()
        query_idx, point_idx, distances = _search_neighbors(
            point_coords, query_coords, cell_queries["radius"].to_numpy(), search_k
        )
        neighbor_ids = cell_points["id"].to_numpy()[point_idx]
        return (
            cell_queries[feature_cols]
            .iloc[query_idx]
            .assign(neighbor_id=neighbor_ids, distance=distances)
        )

    distinct_queries = (
        queries.select(*feature_cols)
        .distinct()
        .selectExpr("0L AS id", *feature_cols, "true AS is_query")
    )
    shard = F.pmod(F.xxhash64("id", *feature_cols), F.lit(num_shards))
    cell_assignments = checkpoint(
        distinct_queries.union(
            candidates.selectExpr("id", *feature_cols, "false")
        ).withColumns(
            {
                "cell": assign_cell(F.struct(*feature_cols)),
                "shard": shard,
                "radius": F.lit(0.0),
            }
        )
    )
    feature_schema = ", ".join(f"{name} double" for name in feature_cols)
    matches = (
        cell_assignments.groupBy("cell", "shard")
        .applyInPandas(route_queries, cell_assignments.schema)
        .union(cell_assignments.filter("NOT is_query"))
        .withColumn("other", F.explode(F.lit(list(range(num_shards)))))
        .groupBy(
            "cell",
            F.expr("IF(is_query, shard, other)"),
            F.expr("IF(is_query, other, shard)"),
        )
        .applyInPandas(
            search_cell, f"{feature_schema}, neighbor_id bigint, distance double"
        )
    )
    pairs = join_totals(
        queries.select("id", *feature_cols),
        _top_k_by_distance(matches, feature_cols, search_k),
        feature_cols,
        "inner",
    )
    neighbors = _top_k_by_distance(pairs.filter("neighbor_id != id"), ["id"], k)
    return neighbors.select("id", "place", "neighbor_id", "distance")


class KDTree:
    """A k-d tree that splits each node at the median of its highest-variance axis.

    Node n has children 2n and 2n+1. A random rotation is applied first, so points that share a
    coordinate still split evenly.
    """

    def __init__(self, points: np.ndarray, min_leaves: float):
        self.depth = math.ceil(math.log2(max(min_leaves, 1)))
        self.axis, self.cut = np.zeros(2**self.depth, int), np.zeros(2**self.depth)
        self.turn, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=[points.shape[1]] * 2)
        )
        points_by_node = {1: points @ self.turn}
        for node in range(1, 2**self.depth):
            node_points = points_by_node.pop(node)
            if len(node_points):
                self.axis[node] = node_points.std(axis=0).argmax()
                self.cut[node] = np.median(node_points[:, self.axis[node]])
            is_right = node_points[:, self.axis[node]] > self.cut[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        points, row_idx, nodes = (
            points @ self.turn,
            np.arange(len(points)),
            np.ones(len(points), int),
        )
        for _ in range(self.depth):
            nodes = 2 * nodes + (points[row_idx, self.axis[nodes]] > self.cut[nodes])
        return nodes

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired row indices and cell ids for the cells within each point's radius."""
        points, row_idx, nodes = (
            points @ self.turn,
            np.arange(len(points)),
            np.ones(len(points), int),
        )
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            split_offset = points[row_idx, self.axis[nodes]] - self.cut[nodes]
            near_child = 2 * nodes + (split_offset > 0)
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(row_idx)), self.axis[nodes]] = split_offset
            crosses_split = (
                np.linalg.norm(far_offsets, axis=1)
                <= radius[row_idx] + DISTANCE_TOLERANCE
            )
            row_idx = np.concatenate([row_idx, row_idx[crosses_split]])
            nodes = np.concatenate([near_child, near_child[crosses_split] ^ 1])
            offsets = np.concatenate([offsets, far_offsets[crosses_split]])
        return row_idx, nodes


def _build_kd_tree(
    candidates: DataFrame,
    feature_cols: list[str],
    points_per_shard: int,
    most_cells: int,
) -> tuple[KDTree, int]:
    """Build a k-d tree from a sample and return it with the number of shards per cell."""
    num_points = max(candidates.count(), 1)
    parallelism = min(
        candidates.sparkSession.sparkContext.defaultParallelism,
        num_points / POINTS_PER_LEAF,
    )
    target_cells = min(max(num_points / points_per_shard, parallelism), most_cells)
    sample = candidates.select(feature_cols).sample(
        min(1.0, target_cells * SAMPLE_PER_CELL / num_points), seed=0
    )
    tree = KDTree(
        np.array(sample.collect(), float).reshape(-1, len(feature_cols)), target_cells
    )
    return tree, math.ceil(num_points / points_per_shard / 2**tree.depth)


def _top_k_by_distance(
    pairs: DataFrame, partition_cols: list[str], k: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy("distance", "neighbor_id")
    )
    return pairs.withColumn("place", rank).filter(f"place <= {k}")


def _iter_leaf_distances(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, point indices and distances per leaf and batch of in-range queries."""
    tree = KDTree(points, len(points) / POINTS_PER_LEAF)
    point_idx_by_leaf = _group_indices_by_value(tree.home(points))
    query_idx, leaf_ids = tree.within(queries, radius)
    for leaf, pair_idx in _group_indices_by_value(leaf_ids).items():
        for start in range(
            0, len(pair_idx) if leaf in point_idx_by_leaf else 0, QUERY_BATCH_SIZE
        ):
            batch_query_idx = query_idx[pair_idx[start : start + QUERY_BATCH_SIZE]]
            axis_pairs = zip(
                queries[batch_query_idx].T, points[point_idx_by_leaf[leaf]].T
            )
            squared_distances = sum(np.subtract.outer(q, p) ** 2 for q, p in axis_pairs)
            yield batch_query_idx, point_idx_by_leaf[leaf], np.sqrt(squared_distances)


def _radius_bound(points: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each query's k-th neighbor distance, or infinity if unknown."""
    bound = np.full(len(queries), np.inf)
    for query_idx, point_idx, distances in _iter_leaf_distances(
        points, queries, np.zeros(len(queries))
    ):
        if len(point_idx) >= k:
            kth_distance = np.partition(distances, k - 1, axis=1)[:, k - 1]
            bound[query_idx] = np.minimum(bound[query_idx], kth_distance)
    return bound + DISTANCE_TOLERANCE


def _search_neighbors(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest points within each query's radius.

    Return parallel arrays of query indices, point indices and distances.
    """
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch_query_idx, leaf_point_idx, distances in _iter_leaf_distances(
        points, queries, radius
    ):
        row_idx, col_idx = np.nonzero(distances <= radius[batch_query_idx, None])
        matches.append(
            (
                batch_query_idx[row_idx],
                leaf_point_idx[col_idx],
                distances[row_idx, col_idx],
            )
        )
    query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((point_idx, distances, query_idx))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_k], point_idx[top_k], distances[top_k]


def _group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    return pd.Series(values).groupby(values).indices
