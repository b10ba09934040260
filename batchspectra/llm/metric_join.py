"""Exact set similarity join using recursive Voronoi partitioning under the Jaccard distance.

A region that fits in one task is joined locally, see ``voronoi.join_region``. Larger regions are
split across the cluster in the same way: pivots define cells, sets near a boundary are replicated
to the neighboring cell, and each cell becomes a new region. A region that pivots fail to shrink has
no structure to exploit, so its unresolved pairs are distributed over tiles of bounded size. Neither
candidates nor results are ever truncated.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.llm import arrays, voronoi
from batchspectra.llm.tasks import flat_map, group_offsets, whole_groups
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import stage

LINK_SCHEMA = "doc_id long, other_id long, n_shared long, n_united long"
# Fixed overhead added to each set's size, so that a task's load also bounds its number of sets.
LOAD_PER_SET = 2000
# A cell with more than this fraction of its parent region's load is not split by pivots again.
STALL_RATIO = 0.8


@dataclass(frozen=True)
class MetricJoin:
    """Similarity self-join of ``sets`` (``doc_id, shingles``) within each region.

    If ``spanning`` is true, it only needs enough links to preserve the connected components, and
    can skip other comparisons. ``task_load`` bounds the number of shingles per task and does not
    affect connectivity.
    """

    sets: DataFrame
    threshold: Fraction
    spanning: bool
    task_load: int
    n_partitions: int

    def links(self, members: DataFrame) -> DataFrame:
        """Return the links (similar pairs) within each region, possibly with duplicates.

        ``members`` has the columns ``region, doc_id, n_shingles, typicality``. The members with the
        highest typicality are tried as pivots first.
        """
        members = members.selectExpr(
            "cast(region AS string) AS region",
            "doc_id",
            f"n_shingles + {LOAD_PER_SET} AS load",
            "typicality",
            "false AS settled",
            "double('inf') AS parent_load",
        )
        fits_in_task = F.col("region_load") <= self.task_load
        is_stalled = F.col("region_load") > STALL_RATIO * F.col("parent_load")
        step = F.when(fits_in_task, "join").when(is_stalled, "tile").otherwise("divide")
        leaf_dfs = []
        link_dfs = [create_empty_df(members.sparkSession, LINK_SCHEMA)]
        while members is not None:
            regions = stage(_find_unresolved_regions(members).withColumn("step", step))
            by_step = {
                name: members.join(regions.where(F.col("step") == name), "region")
                for (name,) in regions.select("step").distinct().collect()
            }
            members = None
            if "join" in by_step:
                leaf_dfs.append(
                    by_step["join"].select("region", "doc_id", "typicality", "settled")
                )
            if "tile" in by_step:
                leaf_dfs.append(self._tiles(by_step["tile"]))
            if "divide" in by_step:
                members, pivot_links = self._divide(by_step["divide"])
                link_dfs.append(pivot_links)
        if leaf_dfs:
            link_dfs.append(self._join_leaves(reduce(DataFrame.unionByName, leaf_dfs)))
        return reduce(DataFrame.unionByName, link_dfs)

    def _n_blocks(self, load: Column) -> Column:
        return F.ceil(2 * load / self.task_load)

    def _with_sets(self, members: DataFrame) -> DataFrame:
        """Add ``shingles``, semi-joining first so a small input shuffles only the sets it needs."""
        members = stage(members)
        member_sets = self.sets.join(members, "doc_id", "left_semi")
        # Force a sort-merge join: near-duplicates compress so well that file size is not a
        # reliable estimate of broadcast size.
        return members.join(member_sets.hint("merge"), "doc_id")

    def _divide(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split regions into Voronoi cells and return the cell members and the pivot links."""
        members = members.withColumn("n_blocks", self._n_blocks(F.col("region_load")))
        pivot_bucket = F.pmod(F.xxhash64("region", "doc_id"), F.lit(voronoi.N_PIVOTS))
        best_member = F.max(F.struct("typicality", "doc_id", "load")).alias("best")
        pivots = members.groupBy("region", "region_load", "n_blocks", pivot_bucket).agg(
            best_member
        )
        pivots = pivots.selectExpr(
            "region",
            "region_load",
            "best.*",
            "explode(sequence(0, n_blocks - 1)) AS block",
        )
        points = members.withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        points = points.select(pivots.columns).withColumn("is_pivot", F.lit(False))
        df = self._with_sets(points.union(pivots.withColumn("is_pivot", F.lit(True))))

        blocks = df.repartition(self.n_partitions, "region", "block").groupBy(
            "region", "block"
        )
        schema = (
            "region string, doc_id long, load long, typicality long, region_load long, "
            "cells array<struct<cell:long,settled:boolean>>, "
            "links array<struct<other_id:long,n_shared:long,n_united:long>>"
        )
        assign_cells = partial(
            _assign_cells, threshold=self.threshold, spanning=self.spanning
        )
        assigned = stage(blocks.applyInArrow(lambda block: assign_cells(block), schema))
        cell_members = assigned.selectExpr("*", "inline(cells)").selectExpr(
            "concat(region, '/', cell) AS region",
            *("doc_id", "load", "typicality", "settled", "region_load AS parent_load"),
        )
        return cell_members, assigned.selectExpr("doc_id", "inline(links)")

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Build bounded-size regions that pair each unsettled block with every other block."""
        n_unsettled = self._n_blocks(F.col("unsettled_load"))
        n_settled = self._n_blocks(F.col("region_load") - F.col("unsettled_load"))
        id_hash = F.xxhash64("doc_id")
        settled = F.col("settled")
        block = F.when(settled, n_unsettled + F.pmod(id_hash, n_settled)).otherwise(
            F.pmod(id_hash, n_unsettled)
        )
        n_partners = n_unsettled + F.when(settled, 0).otherwise(n_settled)
        members = members.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        tile = F.concat_ws(
            ":", "region", F.least(block, "partner"), F.greatest(block, "partner")
        )
        members = members.where(block != F.col("partner"))
        return members.select(tile.alias("region"), "doc_id", "typicality", "settled")

    def _join_leaves(self, members: DataFrame) -> DataFrame:
        df = self._with_sets(members).repartition(self.n_partitions, "region")
        df = df.sortWithinPartitions("region", F.desc("typicality"), "doc_id")
        join_batch = partial(
            _join_regions, threshold=self.threshold, spanning=self.spanning
        )
        df = df.select("region", "doc_id", "settled", "shingles")
        return flat_map(
            df, join_batch, LINK_SCHEMA, partial(whole_groups, key="region")
        )


def _find_unresolved_regions(members: DataFrame) -> DataFrame:
    """Return the loads of the regions that still have pairs to compare."""
    regions = members.groupBy("region", "parent_load").agg(
        F.count("*").alias("n_members"),
        F.sum("load").alias("region_load"),
        F.sum(F.when(~F.col("settled"), F.col("load"))).alias("unsettled_load"),
    )
    return regions.where("n_members > 1 AND unsettled_load > 0")


def _assign_cells(block: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Compare a block of members to their region's pivots and add each member's cells and links.

    In a spanning join, a member that is linked to its cell's pivot is marked ``settled``: it is
    already connected to all other settled members of that cell.
    """
    block = block.sort_by(
        [(name, "descending") for name in ("is_pivot", "typicality", "doc_id")]
    )
    doc_ids = block["doc_id"].to_numpy()
    pivots = np.flatnonzero(block["is_pivot"].to_numpy())
    shingles, offsets = arrays.list_view(block["shingles"].combine_chunks())
    n_intersection, n_union = voronoi.Sets.of_hashes(
        shingles.to_numpy(), np.diff(offsets)
    ).overlaps(pivots)
    is_linked = voronoi.meets_threshold(n_intersection, n_union, threshold) & (
        doc_ids[pivots, None] != doc_ids
    )
    settled = np.vstack([is_linked & spanning, np.zeros(len(block), bool)])
    # Pivots have already been compared to every member of their region, so they need no cell.
    is_pivot = np.isin(doc_ids, doc_ids[pivots])
    cell_mask = (
        voronoi.cells(1 - n_intersection / n_union, pivots, threshold) & ~is_pivot
    )

    def build_struct_lists(mask: np.ndarray, **fields: np.ndarray) -> pa.Array:
        columns = [
            np.broadcast_to(values, mask.shape).T[mask.T] for values in fields.values()
        ]
        structs = pa.StructArray.from_arrays(columns, list(fields))
        return arrays.list_array(structs, arrays.lengths_to_offsets(mask.sum(axis=0)))

    cells = build_struct_lists(
        cell_mask, cell=np.arange(len(cell_mask))[:, None], settled=settled
    )
    links = build_struct_lists(
        is_linked,
        other_id=doc_ids[pivots, None],
        n_shared=n_intersection,
        n_united=n_union,
    )
    members = block.select(["region", "doc_id", "load", "typicality", "region_load"])
    return (
        members.append_column("cells", cells)
        .append_column("links", links)
        .slice(len(pivots))
    )


def _join_regions(
    regions, doc_ids, settled, shingles, threshold: Fraction, spanning: bool
) -> tuple:
    """Self-join each region in a batch of complete regions and return the link columns."""
    shingles, offsets = arrays.list_view(shingles)
    doc_ids, settled, shingles = (
        np.asarray(column) for column in (doc_ids, settled, shingles)
    )
    links = [np.zeros((4, 0), np.int64)]
    for start, end in pairwise(group_offsets(regions)):
        hashes = shingles[offsets[start] : offsets[end]]
        sizes = np.diff(offsets[start : end + 1])
        components = (
            np.where(settled[start:end], -1, np.arange(end - start))
            if spanning
            else None
        )
        matches = voronoi.join_region(
            voronoi.Sets.of_hashes(hashes, sizes), threshold, components
        )
        links += [
            [doc_ids[start + a], doc_ids[start + b], *overlap]
            for a, b, *overlap in matches
        ]
    return tuple(np.hstack(links))
