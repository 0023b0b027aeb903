"""Exact similarity self-join on Jaccard distance, using recursive Voronoi partitioning.

Each region is split into cells by assigning every set to its nearest pivot (its home cell). By the triangle
inequality, a set within radius r of a set assigned to pivot p is at most 2r farther from p than from its own pivot.
Sets within that window are therefore replicated to p's region as guests, and each region is joined independently
and recursively (Jacox and Samet, TODS 2008; Das Sarma, He and Chaudhuri, PVLDB 2014). A set is only replicated to
regions after its own and guests are never compared with each other, so every pair is compared exactly once.

Spark splits regions until each fits in a task, where the recursion continues locally. Pivots cannot split a dense
cluster of near-duplicates, since they all fall within each other's windows; such a region is split into tiles of
bounded size instead. Matching pairs never leave a task: they are counted locally and reduced to a spanning forest.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import ship_library
from tillhouse.operators.lookup import absent_from, prepare_for_skew_join
from tillhouse.session import checkpoint, checkpoint_with_aggregates

# A HOME set is compared with every other set in its region; a HOST set only with the region's GUEST sets.
HOME, HOST, GUEST = 0, 1, 2
NUM_PIVOTS = 8
# Split a region on its pivots only if at most this fraction of its comparisons remains.
MAX_SPLIT_COST_RATIO = 0.75
# Minimum weight of a set, in shingles, when estimating task load. This also bounds the number of sets per task.
MIN_WEIGHT = 1000
WEIGHT_SQL = f"greatest(n_shingles, {MIN_WEIGHT})"
# Tolerance so that floating-point error cannot narrow the distance window. Matches use exact integer arithmetic.
EPSILON = 1e-9
SET_COLUMNS = ("island", "node", "copies", "n_shingles", "shingles")


def metric_join(sets_df: DataFrame, percent: int, shingles_per_task: int) -> DataFrame:
    """Match the sets within each `island` whose Jaccard similarity is at least `percent`.

    `sets_df` must have SET_COLUMNS. Returns one row per `node` and region in which it has matches: `links` is the
    sum of `copies` over its matches in that region, and `root` is the smallest node in its connected component there.
    `whole` is true if the region covers the entire island. Each task receives about `shingles_per_task` shingles, or
    two sets if that is larger.
    """
    ship_library(sets_df.sparkSession)
    rows = sets_df.selectExpr(*SET_COLUMNS, "island AS region", f"{HOME} AS role")
    leaf_dfs = []
    for depth in count():
        region_stats_df = rows.groupBy("region").agg(
            F.expr(f"count_if(role = {HOME}) AS homes"),
            F.expr(f"count_if(role = {GUEST}) AS guests"),
            F.expr(f"sum(IF(role = {HOME}, {WEIGHT_SQL}, 0)) AS home_load"),
            F.expr(f"sum(IF(role = {GUEST}, {WEIGHT_SQL}, 0)) AS guest_load"),
        )
        over_limit_df = region_stats_df.filter(
            f"home_load + guest_load > {shingles_per_task}"
        )
        oversized_df, counts = checkpoint_with_aggregates(
            over_limit_df, regions="count(*)"
        )
        if not counts["regions"]:
            leaf_dfs.append(rows)
            break
        leaf_dfs.append(absent_from(rows, oversized_df, ["region"]))
        assigned_df = checkpoint(
            _assign_cells(
                rows.join(oversized_df.filter("homes > 0"), "region"), percent, depth
            )
        )
        splittable_df, counts = checkpoint_with_aggregates(
            _find_regions_to_split(assigned_df), regions="count(*)"
        )
        leaf_dfs.append(
            _build_tiles(
                absent_from(assigned_df, splittable_df, ["region"]), shingles_per_task
            )
        )
        if not counts["regions"]:
            break
        exploded_df = assigned_df.join(splittable_df, "region").selectExpr(
            *SET_COLUMNS, "region", "inline(visits)"
        )
        rows = exploded_df.selectExpr(
            *SET_COLUMNS, "xxhash64(region, cell) AS region", "role"
        )

    def join_region(region: pa.Table) -> pa.Table:
        return Region(region, percent).join()

    regions = reduce(DataFrame.unionByName, leaf_dfs).groupBy("region")
    return regions.applyInArrow(
        join_region, "node bigint, root bigint, links bigint, whole boolean"
    )


def _assign_cells(rows: DataFrame, percent: int, depth: int) -> DataFrame:
    """Sample pivots from each region's home sets and add `visits`, an array of each set's (cell, role) assignments."""
    candidates_df = rows.filter(f"role = {HOME}").selectExpr(
        "region", "shingles", f"xxhash64(node, {depth}) AS lot"
    )
    sampled_df = candidates_df.groupBy("region", F.pmod("lot", F.lit(NUM_PIVOTS))).agg(
        F.min_by("shingles", "lot").alias("pivot")
    )
    pivots_df = sampled_df.groupBy("region").agg(
        F.sort_array(F.collect_list("pivot")).alias("pivots")
    )
    overlaps_sql = "transform(pivots, pivot -> size(array_intersect(shingles, pivot)))"
    distances_sql = f"zip_with(pivots, {overlaps_sql}, (pivot, both) -> 1 - both / (size(pivot) + n_shingles - both))"
    in_window_sql = f"distances[cell] - distances[nearest] <= {_distance_window(percent)}D AND (role = {GUEST} OR cell >= nearest)"
    assignment_sql = (
        f"named_struct('cell', cell, 'role', IF(cell = nearest, role, {GUEST}))"
    )
    return (
        rows.join(prepare_for_skew_join(pivots_df), "region")
        .selectExpr("*", f"{distances_sql} AS distances")
        .selectExpr(
            "*",
            "CAST(array_position(distances, array_min(distances)) - 1 AS int) AS nearest",
        )
        .selectExpr(
            "*",
            f"filter(sequence(0, size(distances) - 1), cell -> {in_window_sql}) AS cells",
        )
        .selectExpr(
            *rows.columns, f"transform(cells, cell -> {assignment_sql}) AS visits"
        )
    )


def _find_regions_to_split(assigned_df: DataFrame) -> DataFrame:
    exploded_df = assigned_df.selectExpr(
        "region", "homes * (homes / 2 + guests) AS before", "inline(visits)"
    )
    home_count = f"count_if(role = {HOME})"
    guest_count = f"count_if(role = {GUEST})"
    cell_costs_df = exploded_df.groupBy("region", "before", "cell").agg(
        F.expr(f"{home_count} * ({home_count} / 2 + {guest_count}) AS pairs")
    )
    region_costs_df = cell_costs_df.groupBy("region", "before").agg(
        F.sum("pairs").alias("after")
    )
    return region_costs_df.filter(f"after <= {MAX_SPLIT_COST_RATIO} * before").select(
        "region"
    )


def _build_tiles(rows: DataFrame, shingles_per_task: int) -> DataFrame:
    """Hash home and guest sets into half-task blocks, and pair each home block with itself and every later block."""

    def block_count_sql(role: str) -> str:
        return f"least(ceil(2 * {role}_load / {shingles_per_task}), {role}s)"

    def tile_sql(left_block: str, right_block: str, role: str | int) -> str:
        return f"named_struct('region', xxhash64(region, {left_block}, {right_block}), 'role', {role})"

    block_sql = f"IF(role = {HOME}, pmod(xxhash64(node), home_blocks), home_blocks + pmod(xxhash64(node), guest_blocks))"
    earlier_blocks = "filter(sequence(0L, home_blocks - 1), other -> other < block)"
    later_blocks = f"filter(sequence(block, home_blocks + guest_blocks - 1), other -> role = {HOME})"
    guest_tiles = (
        f"transform({earlier_blocks}, other -> {tile_sql('other', 'block', GUEST)})"
    )
    host_tiles = f"transform({later_blocks}, other -> {tile_sql('block', 'other', f'IF(other = block, {HOME}, {HOST})')})"
    return (
        rows.selectExpr(
            "*",
            f"{block_count_sql('home')} AS home_blocks",
            f"{block_count_sql('guest')} AS guest_blocks",
        )
        .selectExpr("*", f"{block_sql} AS block")
        .selectExpr(*SET_COLUMNS, f"inline(concat({guest_tiles}, {host_tiles}))")
    )


def _distance_window(percent: int) -> float:
    return 2 * (100 - percent) / 100 + EPSILON


class Region:
    """The sets of a single task, each encoded as a bitset over the shingles that occur in more than one set."""

    def __init__(self, rows: pa.Table, percent: int):
        self._rows = rows.sort_by("node")
        self._percent = percent
        self._sizes, self._copies = (
            self._rows["n_shingles"].to_numpy(),
            self._rows["copies"].to_numpy(),
        )
        self._links = np.zeros(len(rows), np.int64)
        self._roots = np.arange(len(rows))

        shingle_ids = (
            pc.list_flatten(self._rows["shingles"])
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(shingle_ids) > 1
        row_idx = np.repeat(self._roots, self._sizes)
        bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids]
        row_idx = row_idx[is_shared[shingle_ids]]
        bit_idx = bit_idx[is_shared[shingle_ids]]
        num_words = is_shared.sum() // 64 + 1
        bits = np.zeros(len(rows) * num_words, np.uint64)
        np.add.at(
            bits,
            row_idx * num_words + (bit_idx >> 6),
            np.uint64(1) << (bit_idx & 63).astype(np.uint64),
        )
        self._bits = bits.reshape(len(rows), num_words)

    def join(self) -> pa.Table:
        roles = self._rows["role"].to_numpy()
        self._divide(
            np.flatnonzero(roles != GUEST),
            np.flatnonzero(roles == GUEST),
            among_homes=HOME in roles,
        )
        nodes = self._rows["node"]
        covers_island = pc.equal(self._rows["island"], self._rows["region"])
        result = pa.table(
            {
                "node": nodes,
                "root": nodes.take(self._roots),
                "links": self._links,
                "whole": covers_island,
            }
        )
        return result.filter(self._links > 0)

    def _divide(self, homes: np.ndarray, guests: np.ndarray, among_homes: bool) -> None:
        def estimate_cost(cell_homes: np.ndarray, cell_guests: np.ndarray) -> float:
            return len(cell_homes) * (
                among_homes * len(cell_homes) / 2 + len(cell_guests)
            )

        if len(homes) > NUM_PIVOTS:
            cells = self._cells(homes, guests, among_homes)
            if (
                sum(estimate_cost(*cell) for cell in cells)
                <= MAX_SPLIT_COST_RATIO * estimate_cost(homes, guests)
                != 0
            ):
                for cell in cells:
                    self._divide(*cell, among_homes)
                return
        for i, row_idx in enumerate(homes):
            self._link(
                row_idx,
                np.concatenate([homes[i + 1 :], guests]) if among_homes else guests,
            )

    def _cells(
        self, homes: np.ndarray, guests: np.ndarray, among_homes: bool
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the home and guest row indices of each pivot's cell."""
        members = np.concatenate([homes, guests])
        pivots = homes[np.linspace(0, len(homes) - 1, NUM_PIVOTS).astype(int)]
        distances = np.array(
            [1 - np.divide(*self._overlap(pivot, members)) for pivot in pivots]
        )
        nearest = distances.argmin(axis=0)
        in_window = distances - distances.min(axis=0) <= _distance_window(self._percent)
        is_home = np.arange(len(members)) < len(homes)
        return [
            (
                members[is_home & (nearest == cell)],
                members[window_mask & (~is_home | among_homes & (nearest < cell))],
            )
            for cell, window_mask in enumerate(in_window)
        ]

    def _overlap(
        self, row_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the set at `row_idx` with each candidate."""
        intersection_sizes = np.bitwise_count(
            self._bits[candidates] & self._bits[row_idx]
        ).sum(axis=1, dtype=np.int64)
        return (
            intersection_sizes,
            self._sizes[candidates] + self._sizes[row_idx] - intersection_sizes,
        )

    def _link(self, row_idx: int, candidates: np.ndarray) -> None:
        intersection_sizes, union_sizes = self._overlap(row_idx, candidates)
        matches = candidates[100 * intersection_sizes >= self._percent * union_sizes]
        self._links[row_idx] += self._copies[matches].sum()
        self._links[matches] += self._copies[row_idx]
        if (self._roots[matches] != self._roots[row_idx]).any():
            merge_mask = np.zeros(len(self._roots), bool)
            merge_mask[self._roots[matches]] = merge_mask[self._roots[row_idx]] = True
            self._roots[merge_mask[self._roots]] = merge_mask.argmax()
