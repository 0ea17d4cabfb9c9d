"""An exact k-nearest-neighbour join that uses spatial partitioning to avoid a cross join.

Points are partitioned into cells of roughly equal row count. Each probe first searches its own cell
to get an upper bound on its neighbours' distance, then only the other cells within that radius.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import over
from chalkline.runtime import checkpoint, checkpoint_with_metric, group_limit

CELL_POINTS = 2048

# At most 2**14 cells, fitted on 64 sampled points each. Oversized cells are split in their task.
_MAX_DEPTH = 14
_SAMPLE_PER_CELL = 64
_DISTANCE_BATCH_SIZE = 2_000_000


def similar_games(
    events: DataFrame,
    games: DataFrame,
    features: Sequence[str],
    scales: Sequence[float],
    k: int = 10,
) -> DataFrame:
    """Return each event's ``k`` nearest past games by scaled features, with their outcomes."""
    scaled = ", ".join(f"{name} / {scale!r}D" for name, scale in zip(features, scales))
    neighbours = nearest_neighbours(
        events.selectExpr("event_id AS probe", f"array({scaled}) AS vector"),
        games.selectExpr(
            "struct(game_id, home_win) AS point", f"array({scaled}) AS vector"
        ),
        k,
    )
    return neighbours.selectExpr(
        "probe AS event_id",
        "neighbour_no",
        "point.game_id",
        "distance",
        "point.home_win",
    )


def nearest_neighbours(
    probes: DataFrame, points: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Return the ``k`` nearest (``point``, ``vector``) rows per (``probe``, ``vector``) row."""
    # Among points with identical vectors, only the first k can appear in any result.
    ranked = points.selectExpr(
        "*", f"row_number() {over(['vector'], ['point'])} AS _copy"
    )
    points, point_count = checkpoint_with_metric(
        ranked.filter(f"_copy <= {k}").drop("_copy")
    )

    depth = min(_tree_depth(point_count, cell_points), _MAX_DEPTH)
    sample_size = max(_SAMPLE_PER_CELL, 6 * k) << depth
    sample = points.select("vector").sample(
        min(1.0, sample_size / max(point_count, 1)), seed=0
    )
    tree = CellTree.fit(_to_matrix(sample.toArrow()["vector"]), depth, k)

    @F.arrow_udf("long")
    def locate_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.locate(_to_matrix(vectors)))

    @F.arrow_udf("array<long>")
    def find_other_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
        rows, cells = tree.other_cells(
            _to_matrix(vectors), radii.to_numpy(zero_copy_only=False)
        )
        offsets = np.bincount(rows, minlength=len(vectors)).cumsum()
        return pa.ListArray.from_arrays(
            np.r_[0, offsets].astype(np.int32), cells[np.argsort(rows)]
        )

    indexed_points = points.withColumn("cell", locate_cell("vector"))

    def search(queries: DataFrame, query_count: int) -> DataFrame:
        return _search_cells(
            indexed_points, queries, max(point_count, query_count), k, cell_points
        )

    probes, probe_count = checkpoint_with_metric(
        probes.select(
            "*", *aliased_columns(radius="double('inf')", cell=locate_cell("vector"))
        )
    )
    same_cell_matches = checkpoint(_select_top_k(search(probes, probe_count), k))
    radii = same_cell_matches.filter(
        f"neighbour_no = {min(k, point_count)}"
    ).selectExpr("probe", "distance AS radius")
    queries = probes.select("probe", "vector").join(radii, "probe")
    other_cell_matches = search(
        *checkpoint_with_metric(
            queries.withColumn("cell", F.explode(find_other_cells("vector", "radius")))
        )
    )
    return _select_top_k(
        same_cell_matches.drop("neighbour_no").unionByName(other_cell_matches), k
    )


@dataclass(frozen=True)
class CellTree:
    """A k-d tree whose leaves are the cells. Node ``n`` has the children ``2n`` and ``2n + 1``."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int, least: int) -> CellTree:
        """Split at the median ``depth`` times, with at least ``least`` points per reachable cell."""
        axes = np.zeros(1 << depth, int)
        thresholds = np.full(1 << depth, np.inf)
        points_by_node = {1: points}
        for node in range(1, 1 << depth):
            node_points = points_by_node.pop(node, ())
            if len(node_points) < 2 * least:
                continue
            q1, median, q3 = np.quantile(node_points, [0.25, 0.5, 0.75], axis=0)
            axis = int(np.argmax(q3 - q1))
            threshold = (
                median[axis]
                if median[axis] > q1[axis]
                else np.nextafter(median[axis], np.inf)
            )
            is_right = node_points[:, axis] >= threshold
            if least <= is_right.sum() <= len(node_points) - least:
                axes[node], thresholds[node] = axis, threshold
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~is_right],
                    node_points[is_right],
                )
        return cls(depth, axes, thresholds)

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell containing each vector."""
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (vectors[rows, self.axes[nodes]] >= self.cuts[nodes])
        return nodes

    def other_cells(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each vector's row index with the cells closer than its radius, excluding its own."""
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), np.int64)
        sq_offsets = np.zeros_like(vectors)
        for _ in range(self.depth):
            axes = self.axes[nodes]
            offsets = vectors[rows, axes] - self.cuts[nodes]
            far_sq_offsets = sq_offsets.copy()
            far_sq_offsets[np.arange(len(rows)), axes] = offsets**2
            crosses = far_sq_offsets.sum(axis=1) < radii[rows] ** 2
            near_child = 2 * nodes + (offsets >= 0)
            rows = np.r_[rows, rows[crosses]]
            nodes = np.r_[near_child, near_child[crosses] ^ 1]
            sq_offsets = np.r_[sq_offsets, far_sq_offsets[crosses]]
        return rows[len(vectors) :], nodes[len(vectors) :]


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    window = over(["probe"], ["distance", "point"])
    ranked = candidates.selectExpr("*", f"row_number() {window} AS neighbour_no")
    return ranked.filter(f"neighbour_no <= {k}")


def _search_cells(
    points: DataFrame, queries: DataFrame, max_rows: int, k: int, cell_points: int
) -> DataFrame:
    """Return up to ``k`` nearest points in each query's target cell that lie within its radius."""

    def search_cell(point_table: pa.Table, query_table: pa.Table) -> pa.Table:
        rows = np.empty(0, int)
        indices = np.empty(0, int)
        distances = np.empty(0)
        if len(point_table) and len(query_table):
            vectors = _to_matrix(point_table["vector"]), _to_matrix(
                query_table["vector"]
            )
            distances, indices = _search_locally(
                *vectors, min(k, len(point_table)), cell_points
            )
            in_radius = distances < query_table["radius"].to_numpy()[:, None]
            rows = np.nonzero(in_radius)[0]
            indices = indices[in_radius]
            distances = distances[in_radius]
        columns = [
            query_table["probe"].take(rows),
            point_table["point"].take(indices),
            distances,
        ]
        return pa.table(columns, ["probe", "point", "distance"])

    schema = StructType([queries.schema["probe"], points.schema["point"]]).add(
        "distance", "double"
    )
    keys = ["cell"]
    if max_rows > group_limit(points.sparkSession):
        points, queries = _shard_cells(points, queries)
        keys += ["point_shard", "probe_shard"]
    return (
        points.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInArrow(search_cell, schema)
    )


def _shard_cells(points: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of oversized cells into task-sized shards, replicated to cover every pair."""
    limit = group_limit(points.sparkSession)
    point_shards, probe_shards = (
        df.groupBy("cell").agg(F.expr(f"ceil(count(*) / {limit}) AS {side}_shards"))
        for df, side in ((points, "point"), (queries, "probe"))
    )
    # Safe to broadcast: there is one row per cell, and the tree depth bounds the number of cells.
    shard_counts = F.broadcast(checkpoint(point_shards.join(probe_shards, "cell")))

    def assign_shards(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(shard_counts, "cell").selectExpr(
            *df.columns,
            f"pmod(xxhash64({side}), {side}_shards) AS {side}_shard",
            f"explode(sequence(0L, {other_side}_shards - 1)) AS {other_side}_shard",
        )

    return assign_shards(points, "point", "probe"), assign_shards(
        queries, "probe", "point"
    )


def _search_locally(
    points: np.ndarray, probes: np.ndarray, k: int, cell_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the two-pass search in memory and return each probe's neighbour distances and indices."""
    tree = CellTree.fit(points, _tree_depth(len(points), cell_points), k)
    indices_by_cell = dict(_group_by_cell(np.arange(len(points)), tree.locate(points)))
    distances = np.full((len(probes), k), np.inf)
    indices = np.zeros((len(probes), k), int)

    def update_neighbours(rows: np.ndarray, cells: np.ndarray) -> None:
        for cell, probe_rows in _group_by_cell(rows, cells):
            cell_vectors = points[indices_by_cell[cell]]
            num_batches = (
                1 + len(probe_rows) * len(cell_vectors) // _DISTANCE_BATCH_SIZE
            )
            for batch in np.array_split(probe_rows, num_batches):
                scores = (cell_vectors**2).sum(axis=1) - 2 * probes[
                    batch
                ] @ cell_vectors.T
                nearest = indices_by_cell[cell][
                    np.argpartition(scores, k - 1, axis=1)[:, :k]
                ]
                exact_dists = np.linalg.norm(
                    points[nearest] - probes[batch, None], axis=2
                )
                merged_dists = np.c_[distances[batch], exact_dists]
                candidates = np.c_[indices[batch], nearest]
                top_k = np.argsort(merged_dists, axis=1)[:, :k]
                distances[batch] = np.take_along_axis(merged_dists, top_k, axis=1)
                indices[batch] = np.take_along_axis(candidates, top_k, axis=1)

    update_neighbours(np.arange(len(probes)), tree.locate(probes))
    update_neighbours(*tree.other_cells(probes, distances[:, -1]))
    return distances, indices


def _group_by_cell(
    rows: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return zip(cell_ids.tolist(), np.split(rows[order], starts[1:]))


def _tree_depth(point_count: int, cell_points: int) -> int:
    return max(point_count // cell_points, 1).bit_length() - 1


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if len(vectors) == 0:
        return np.empty((0, 0))
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
