"""Second phase of the Jaccard join: find all links between sets, using set relations to skip redundant comparisons.

Follows Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017), on two levels:

- **Answer-level skipping.** Similar sets form a subgroup (`family`), with each member stored as a diff from its leader.
  Full overlaps are computed only between leaders; member overlaps are derived incrementally from the diffs. If even
  the worst-case diffs meet the threshold, two subgroups are fully linked without comparing any members.
- **Index-level skipping.** Each prefix shingle's posting list has one entry per subgroup. Lists are split into blocks
  by size and position, and a probe skips blocks whose positions are too late in their sets to reach the threshold.

Links are never materialized as pairs. Large subgroups are compared tile by tile, and each comparison emits only a
link count and one connected set ID per set.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    struct,
    when,
    xxhash64,
)

from yieldmill.functions.numbers import integer_divide
from yieldmill.llm.corpus import bind_once
from yieldmill.llm.texts import from_lists, owners
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize, union_all

# Target number of sets per tile; large diffs reduce it. These sizes affect only how the work is partitioned.
TILE_SETS = 1024
MAX_DIFFS_PER_SET = 256
BLOCK_ENTRIES = 64

_MATRIX_COLUMNS = 2048

# A subgroup ID (`family`) is its coarse group ID (`clan`) with one of these tags in the two lowest bits.
_REST, _CORE, _REMOTE = range(3)


def find_similarity_links(
    ranked: DataFrame,
    percent: int,
    tile_sets: int = TILE_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Find links between the sets from `rank_shingles`, returning rows of `set_id`, `n_links` and `partner`.

    A set's `n_links` values sum to the number of documents in the other sets it links to. The (`set_id`, `partner`)
    edges give the same connected components as the full link graph. If `count_links` is false, subgroups known to be
    connected are not compared, and the sum of `n_links` indicates only whether a set has any links.
    """
    members, subgroups = _build_subgroups(
        *_build_coarse_groups(ranked), percent, tile_sets, count_links
    )
    self_pairs = subgroups.filter("n_sets > 1 AND n_remote < n_sets").select(
        "family", "family"
    )
    pairs = materialize(
        _evaluate_candidate_pairs(
            _find_candidate_pairs(members, percent).union(self_pairs),
            subgroups,
            percent,
        )
    )
    tile_links = _compare_tiles(
        pairs.filter(~col("all_linked")), members, subgroups, percent
    )
    return materialize(
        union_all(
            [
                tile_links,
                *_expand_fully_linked_pairs(pairs.filter("all_linked"), members),
            ]
        )
    )


def _build_coarse_groups(ranked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the sets with their coarse group ID (`clan`), and the groups with their `leader`.

    Sets are grouped by size bucket and the minimum hash of their more frequent prefix shingles, which near duplicates
    share despite individual edits. The leader is the set with the fewest rare shingles. The grouping does not affect
    the join result.
    """
    prefix = F.slice("ranked", 1, col("n_prefix"))
    frequent = bind_once(
        prefix,
        lambda arr: F.filter(
            arr, lambda x: 2 * x["n_sets"] >= element_at(arr, -1)["n_sets"]
        ),
    )
    sets = materialize(
        ranked.select(
            "set_id",
            "size",
            "copies",
            "n_prefix",
            col("ranked.shingle").alias("shingles"),
            shiftleft(
                xxhash64(array_min(frequent["shingle"]), floor(log2("size"))), 2
            ).alias("clan"),
            (col("size") - size("ranked") + col("n_prefix") - size(frequent)).alias(
                "n_rare"
            ),
        )
    )
    leader = min_by(struct("shingles", "size"), struct("n_rare", "set_id"))
    coarse_groups = sets.groupBy("clan").agg(
        leader["shingles"], leader["size"], count("*")
    )
    return sets, materialize(
        coarse_groups.toDF("clan", "leader", "leader_size", "clan_size")
    )


def _build_subgroups(
    sets: DataFrame,
    coarse_groups: DataFrame,
    percent: int,
    tile_sets: int,
    count_links: bool,
) -> tuple[DataFrame, DataFrame]:
    """Return the members with their shingle diffs (`missing`, `extra`), and the subgroups with their `leader`.

    Two sets are linked if (100 + percent) * overlap >= percent * (sum of their sizes). Their overlap is at least the
    leaders' overlap minus each set's missing shingles. Each set therefore has a cost (`strain`) of
    (100 + percent) * missing + percent * size, and a link is guaranteed if (100 + percent) * the leaders' overlap is
    at least the sum of both costs.

    A large coarse group is split into three subgroups. All pairs within `_CORE` are guaranteed to link. `_REMOTE` sets
    have too few shared shingles to match even a set of their own size, so they never link to each other. Only `_REST`
    needs a self-comparison. If `count_links` is false, `_CORE` holds all sets linked to the leader, which then acts
    as their representative.
    """
    core_cost = col("strain") if count_links else percent * col("leader_size")
    is_core = col("strain") + core_cost <= (100 + percent) * _array_size("leader")
    is_remote = (100 + percent) * col("n_shared") < 2 * percent * col("size")
    is_small = col("clan_size") <= tile_sets
    subgroup_tag = (
        when(is_small, _REST)
        .when(is_core, _CORE)
        .when(is_remote, _REMOTE)
        .otherwise(_REST)
    )
    members = materialize(
        lookup_join(sets, coarse_groups, ["clan"])
        .withColumns(
            {
                "missing": array_except("leader", "shingles"),
                "extra": array_except("shingles", "leader"),
            }
        )
        .withColumn(
            "strain", (100 + percent) * _array_size("missing") + percent * col("size")
        )
        .withColumns(
            {
                "n_shared": _array_size("shingles"),
                "prefix": F.slice("shingles", 1, col("n_prefix")),
            }
        )
        .withColumn("family", col("clan") + subgroup_tag)
        .withColumn(
            "strain", when(subgroup_tag == _CORE, core_cost).otherwise(col("strain"))
        )
        .select(
            "set_id",
            "size",
            "copies",
            "clan",
            "family",
            "strain",
            "missing",
            "extra",
            "n_shared",
            "prefix",
        )
    )
    workload = greatest(
        count("*"),
        F.sum(_array_size("missing") + _array_size("extra")) / MAX_DIFFS_PER_SET,
    )
    subgroups = members.groupBy("clan", "family").agg(
        count("*").alias("n_sets"),
        count_if(is_remote).alias("n_remote"),
        F.sum("copies").alias("n_documents"),
        F.max("strain").alias("strain"),
        F.min("set_id").alias("anchor"),
        ceil(workload / tile_sets).alias("n_tiles"),
    )
    return members, materialize(
        subgroups.join(coarse_groups.select("clan", "leader"), "clan").drop("clan")
    )


def _find_candidate_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the subgroup pairs (`left` < `right`) that pass the prefix, length and position filters.

    An entry's `reach` is the largest set size that the shingles from its position onward could still match, so it
    decreases with position. Every subgroup in a posting list is keyed by a shingle at least half as frequent as the
    list's shingle, which bounds list length at roughly the square root of the corpus size.
    """
    max_match_size = integer_divide(
        (100 + percent) * (col("n_shared") - col("position")), percent
    ) - col("size")
    entries = materialize(
        members.select(
            "family",
            "size",
            "n_shared",
            posexplode("prefix").alias("position", "shingle"),
        )
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.max(max_match_size).alias("reach"))
        .withColumn("n_entries", count("*").over(Window.partitionBy("shingle")))
        .filter("n_entries > 1")
        .select("shingle", struct("family", "size", "reach").alias("entry"))
    )
    size_bucket = floor(4 * log2("entry.size"))
    position_window = Window.partitionBy("shingle").orderBy(
        size_bucket, desc("entry.reach"), "entry.family"
    )
    blocks = (
        entries.withColumn(
            "block", integer_divide(row_number().over(position_window), BLOCK_ENTRIES)
        )
        .groupBy("shingle", size_bucket, "block")
        .agg(
            struct(
                F.max("entry.family").alias("family"),
                F.min("entry.size").alias("size"),
                F.max("entry.reach").alias("reach"),
            ).alias("best"),
            collect_list("entry").alias("entries"),
        )
    )

    def can_match(other: Column) -> Column:
        probe = col("entry")
        sizes_compatible = (probe["size"] <= other["reach"]) & (
            other["size"] <= probe["reach"]
        )
        return sizes_compatible & (probe["family"] < other["family"])

    candidate_blocks = entries.join(blocks, "shingle").filter(can_match(col("best")))
    candidates = candidate_blocks.select(
        "entry", explode("entries").alias("other")
    ).filter(can_match(col("other")))
    return candidates.select(
        col("entry.family").alias("left"), col("other.family").alias("right")
    ).distinct()


def _evaluate_candidate_pairs(
    pairs: DataFrame, subgroups: DataFrame, percent: int
) -> DataFrame:
    """Attach both subgroups to each pair as structs and set `all_linked` if the leaders' overlap guarantees every link."""
    for side in ("left", "right"):
        metadata = subgroups.select(
            col("family").alias(side), struct("*").alias("facts")
        )
        pairs = pairs.join(metadata, side).withColumn(side, col("facts")).drop("facts")
    overlap = _array_size(array_intersect("left.leader", "right.leader"))
    all_linked = (100 + percent) * overlap >= col("left.strain") + col("right.strain")
    return pairs.withColumn("all_linked", all_linked)


def _expand_fully_linked_pairs(pairs: DataFrame, members: DataFrame) -> list[DataFrame]:
    """Build link rows for subgroup pairs in which every pair of members is linked."""
    is_self_pair = col("left.family") == col("right.family")
    symmetric_pairs = pairs.select("left", "right").union(
        pairs.filter(~is_self_pair).select("right", "left")
    )
    subgroup_totals = symmetric_pairs.groupBy(
        "left.family", col("left.anchor").alias("partner")
    ).agg(
        F.sum("right.n_documents").alias("n_documents"),
        F.max(is_self_pair).alias("with_itself"),
    )
    n_links = col("n_documents") - when(col("with_itself"), col("copies")).otherwise(0)
    linked = lookup_join(
        members.select("set_id", "copies", "family"), subgroup_totals, ["family"]
    )
    anchor_edges = pairs.select("left.anchor", lit(0), "right.anchor").toDF(
        "set_id", "n_links", "partner"
    )
    return [linked.select("set_id", n_links.alias("n_links"), "partner"), anchor_edges]


def _compare_tiles(
    pairs: DataFrame, members: DataFrame, subgroups: DataFrame, percent: int
) -> DataFrame:
    """Compute link rows, tile by tile, for subgroup pairs that require pairwise member comparison."""
    large_subgroups = materialize(
        subgroups.filter("n_tiles > 1").select("family", "n_tiles")
    )
    tiles = (
        lookup_join(members, large_subgroups, ["family"], "left")
        .groupBy("family", pmod("set_id", coalesce("n_tiles", lit(1))).alias("number"))
        .agg(
            collect_list(struct("set_id", "size", "copies", "missing", "extra")).alias(
                "members"
            )
        )
        .select(struct("family", "number"), "members")
    )
    for side in ("left", "right"):
        exploded = pairs.withColumn(
            "number", explode(sequence(lit(0), col(side)["n_tiles"] - 1))
        )
        pairs = exploded.withColumn(f"{side}_id", struct(f"{side}.family", "number"))
    left, right = (
        struct(f"{side}.leader", col(f"{side}_sets").alias("members"))
        for side in ("left", "right")
    )
    tile_pairs = (
        pairs.filter("left_id <= right_id")
        .join(tiles.toDF("left_id", "left_sets"), "left_id")
        .join(tiles.toDF("right_id", "right_sets"), "right_id")
        .select(
            left.alias("left_tile"),
            when(col("left_id") != col("right_id"), right).alias("right_tile"),
        )
    )
    return tile_pairs.mapInArrow(
        partial(_link_tiles, percent), "set_id bigint, n_links bigint, partner bigint"
    )


def _array_size(array: Column | str) -> Column:
    return size(array).cast("bigint")


class _Tile(NamedTuple):
    """Sets stored as diffs from a leader: member `rows[i]` adds (`signs[i]` 1) or removes (-1) shingle `changes[i]`."""

    leader: np.ndarray
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    changes: np.ndarray
    rows: np.ndarray
    signs: np.ndarray

    @classmethod
    def read(cls, tile: pa.StructScalar) -> "_Tile":
        *numeric_cols, missing, extra = tile["members"].values.flatten()
        (removed, removed_bounds), (added, added_bounds) = from_lists(
            missing
        ), from_lists(extra)
        return cls(
            tile["leader"].values.to_numpy(),
            *(column.to_numpy() for column in numeric_cols),
            np.append(removed, added),
            np.append(owners(removed_bounds), owners(added_bounds)),
            np.repeat([-1, 1], [len(removed), len(added)]),
        )

    def gains_within(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `shingles` minus the leader's overlap."""
        return np.bincount(
            self.rows, self.signs * np.isin(self.changes, shingles), len(self.set_ids)
        )

    def change_matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Build a member-by-shingle matrix of diff signs. `shingles` must be sorted in ascending order."""
        columns = np.minimum(np.searchsorted(shingles, self.changes), len(shingles) - 1)
        is_match = shingles[columns] == self.changes
        matrix = np.zeros((len(self.set_ids), len(shingles)), np.float32)
        matrix[self.rows[is_match], columns[is_match]] = self.signs[is_match]
        return matrix


def _link_tiles(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for left_tile, right_tile in zip(batch["left_tile"], batch["right_tile"]):
            left = _Tile.read(left_tile)
            right = _Tile.read(right_tile) if right_tile.is_valid else left
            adjacency = (100 + percent) * _intersection_sizes(
                left, right
            ) >= percent * (left.sizes[:, None] + right.sizes)
            if right is left:
                adjacency = np.triu(adjacency, 1)
            component_ids = _min_connected_ids(adjacency, left.set_ids, right.set_ids)
            for tile, n_links, partner_ids in zip(
                (left, right),
                (adjacency @ right.copies, left.copies @ adjacency),
                component_ids,
            ):
                results.append(
                    np.array([tile.set_ids, n_links, partner_ids])[:, n_links > 0]
                )
        yield pa.record_batch(
            list(np.hstack(results)), ["set_id", "n_links", "partner"]
        )


def _intersection_sizes(left: _Tile, right: _Tile) -> np.ndarray:
    """Compute the intersection size for each pair of distinct members from the left and right tiles."""
    leader_overlaps = len(
        np.intersect1d(left.leader, right.leader, True)
    ) + right.gains_within(left.leader)
    overlaps = leader_overlaps + left.gains_within(right.leader).astype(float)[:, None]
    # Shingles in both members' diffs are the only part of the overlap that cannot be derived from the leaders.
    diff_shingles, counts = np.unique(left.changes, return_counts=True)
    shared_diffs = (
        diff_shingles[counts > 1]
        if right is left
        else diff_shingles[np.isin(diff_shingles, right.changes)]
    )
    for start in range(0, len(shared_diffs), _MATRIX_COLUMNS):
        shingles = shared_diffs[start : start + _MATRIX_COLUMNS]
        overlaps += left.change_matrix(shingles) @ right.change_matrix(shingles).T
    return overlaps


def _min_connected_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find the smallest reachable ID for each row and column of an adjacency matrix using label propagation."""
    while True:
        right = np.minimum(right, np.where(adjacency, left[:, None], right).min(axis=0))
        next_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
