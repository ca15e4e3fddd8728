"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Links are found by T-occurrence search (``divide_skip``) over the inverted index of a block of
documents. The other steps only decide which documents query which block, with no false negatives:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Documents with too many shingles unique to them cannot reach the threshold and are pruned.
3. Prefix filtering: two similar sets must share a shingle in their *prefixes* (their rarest shingles).
   Documents that share one are usually assigned to the same block, and each block is self-joined.
4. Each document also queries every other block that contains one of its prefix shingles.

When only groups are needed, a query skips documents already in its component. The cost of a group of
near-duplicates is then linear in its size, and large groups are split across as many blocks as needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from barcast.llm.components import connected_components
from barcast.llm.divide_skip import InvertedIndex
from barcast.llm.shingles import fingerprints, count_private_shingles, with_shingles
from barcast.llm.tables import group_in_tasks, join_lookup, checkpoint_table, total

BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking sets of ``width``-word shingles with a Jaccard similarity of at least ``percent``.

    ``block_shingles`` is the approximate number of shingles per index; it only affects performance.
    """

    width: int = 5
    percent: int = 75
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 100] percent"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

    ``component_id`` is the minimum id in the connected component, and ``representative_id`` the minimum
    id with an identical shingle set. Null texts and texts without words have empty sets and no links.
    Texts are never truncated, and the threshold is inclusive. Rows that share a ``doc_id`` are assumed
    to be duplicates and counted once; null ids are dropped. Other columns are ignored, and empty input
    returns an empty result.
    """
    blocks = _Blocks(docs, config)
    # Replicate each leader to every block with a document assigned to it, which connects those blocks.
    leaders = blocks.members.selectExpr("leader AS doc_id", "block").distinct()
    intra_block = blocks.members.select("doc_id", "block").union(leaders).distinct()
    local = blocks.connect(
        intra_block.selectExpr(
            "*", "0L AS slice", "doc_id AS group", "true AS indexed", "true AS asks"
        )
    )
    local = connected_components(local)
    grouped = blocks.members.join(local, expr("doc_id = node"), "left")
    cross_block_edges = blocks.connect(
        blocks.visits(grouped.withColumn("group", coalesce("component", "doc_id")))
    )
    merged_components = connected_components(cross_block_edges).toDF(
        "bridged_node", "bridged_component"
    )
    components = blocks.members.join(local, expr("doc_id = node"), "left").join(
        merged_components, expr("coalesce(component, doc_id) = bridged_node"), "left"
    )
    components = components.selectExpr(
        "doc_id AS representative_id", "coalesce(bridged_component, component) AS least"
    )
    return blocks.documents.join(
        checkpoint_table(components, "components"), "representative_id", "left"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(least, representative_id) AS component_id",
        "representative_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is not the minimum in its ``near_duplicate_groups`` group."""
    duplicates = (
        near_duplicate_groups(docs, config)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return join_lookup(
        docs, checkpoint_table(duplicates, "duplicates"), "doc_id", "left_anti"
    ).select(docs["*"])


def similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all links between representatives, and the mapping from document to representative.

    Links have columns ``left_id`` < ``right_id``, ``overlap`` and ``jaccard``. Unlike the groups, the
    output is quadratic in the size of the largest near-duplicate group. Edge cases are handled as in
    ``near_duplicate_groups``.
    """
    blocks = _Blocks(docs, config)
    tiles = blocks.tiles(blocks.every_meeting())

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = _Tile(pa.Table.from_batches(batches), config.percent)
        for query_idx in tile.askers:
            if matches := list(tile.partners(query_idx)):
                match_idx, overlaps = np.array(matches).T
                ids = np.minimum(tile.ids[match_idx], tile.ids[query_idx]), np.maximum(
                    tile.ids[match_idx], tile.ids[query_idx]
                )
                jaccard = overlaps / (
                    tile.sizes[match_idx] + tile.sizes[query_idx] - overlaps
                )
                yield pa.record_batch(
                    [*ids, overlaps, jaccard],
                    ["left_id", "right_id", "overlap", "jaccard"],
                )

    links = tiles.applyInArrow(
        find_links, "left_id long, right_id long, overlap long, jaccard double"
    )
    return links, blocks.documents.select("doc_id", "representative_id")


def link_counts(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_links``, the number of other documents directly linked to each ``doc_id``.

    Links are aggregated in the task that finds them, so pairs are never materialized. Exact duplicates
    add no search cost, but search time is quadratic in the size of the largest near-duplicate group.
    Edge cases are handled as in ``near_duplicate_groups``.
    """
    blocks = _Blocks(docs, config)
    copy_counts = blocks.documents.groupBy(col("representative_id").alias("doc_id"))
    copy_counts = checkpoint_table(
        copy_counts.agg(count("*").alias("copies")), "copy-counts"
    )

    def count_links(rows: pa.Table) -> pa.Table:
        tile = _Tile(rows, config.percent)
        copies = tile.rows["copies"].to_numpy()
        n_links = np.zeros(len(rows), np.int64)
        for query_idx in tile.askers:
            match_idx = [idx for idx, _ in tile.partners(query_idx)]
            n_links[match_idx] += copies[query_idx]
            n_links[query_idx] += copies[match_idx].sum()
        return pa.table({"representative_id": tile.ids, "links": n_links}).filter(
            n_links > 0
        )

    tiles = blocks.tiles(blocks.every_meeting().join(copy_counts, "doc_id"))
    partial_counts = tiles.applyInArrow(
        count_links, "representative_id long, links long"
    )
    totals = partial_counts.union(
        copy_counts.selectExpr("doc_id", "copies - 1")
    ).groupBy("representative_id")
    totals = checkpoint_table(
        totals.agg(F.sum("links").alias("n_links")), "link-counts"
    )
    return blocks.documents.join(totals, "representative_id").select(
        "doc_id", "n_links"
    )


class _Blocks:
    """Candidate documents (``members``), partitioned into blocks of bounded size."""

    def __init__(self, docs: DataFrame, config: SimilarityConfig):
        self.width = config.width
        self.percent = config.percent
        self.block_shingles = config.block_shingles
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
            "doc_id IS NOT NULL"
        )
        self.documents = self._represented(texts)
        self.sets = self._plausible_sets(texts)
        self.prefixes = self._prefixes()
        self.members, self.count = self._dealt()

    def visits(self, grouped: DataFrame) -> DataFrame:
        """Return the cross-block tile assignments needed to find every link between two groups.

        The smaller group queries the larger one's blocks, which avoids shuffling a huge group as queries.
        A block with many queries is salted into slices, and its documents are replicated to each slice.
        """
        grouped = checkpoint_table(
            grouped.select("doc_id", "size", "block", "group"), "groups"
        )
        group_sizes = checkpoint_table(
            grouped.groupBy("group").agg(count("*").alias("heads")), "group-sizes"
        )
        postings = self.prefixes.join(
            grouped.drop("size").join(group_sizes, "group"), "doc_id"
        ).groupBy("shingle", struct("heads", "group").alias("rank"), "block")
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        postings = checkpoint_table(postings.agg(*size_bounds), "offers")
        query_side = (
            postings.groupBy("shingle", "rank").agg(*size_bounds).alias("guest")
        )
        index_side = (
            postings.groupBy("shingle", "block")
            .agg(F.max("rank").alias("rank"), *size_bounds)
            .alias("host")
        )
        routes = query_side.join(index_side, "shingle").filter(
            "guest.rank < host.rank AND guest.size <= host.reach AND host.size <= guest.reach"
        )
        routes = routes.selectExpr("guest.rank.group", "block AS host").distinct()
        queries = grouped.join(routes, "group").filter("block != host")
        queries = checkpoint_table(
            queries.selectExpr("doc_id", "size", "group", "host AS block"), "visitors"
        )

        slices = queries.groupBy("block").agg(
            F.ceil(F.sum("size") / self.block_shingles).alias("slices")
        )
        slices = checkpoint_table(slices, "slices")
        query_rows = queries.join(slices, "block").withColumn(
            "slice", pmod(xxhash64("doc_id"), "slices")
        )
        index_rows = grouped.join(slices, "block").withColumn(
            "slice", expr("explode(sequence(0L, slices - 1))")
        )
        assignments = query_rows.withColumn("asks", lit(True)).unionByName(
            index_rows.withColumn("asks", lit(False))
        )
        return assignments.selectExpr(
            "doc_id", "block", "slice", "group", "NOT asks AS indexed", "asks"
        )

    def every_meeting(self) -> DataFrame:
        """Return tile assignments that find each link exactly once, without skipping already connected members."""
        intra_block = self.members.selectExpr(
            "doc_id", "block", "-1L AS slice", "true AS indexed", "true AS asks"
        )
        cross_block = self.visits(self.members.withColumn("group", col("block"))).drop(
            "group"
        )
        return intra_block.unionByName(cross_block).withColumn("group", col("doc_id"))

    def tiles(self, assignments: DataFrame) -> GroupedData:
        """Join ``assignments`` to their shingle sets and group by tile (``block``, ``slice``)."""
        shingle_sets = self.sets.join(self.members.select("doc_id", "shared"), "doc_id")
        return group_in_tasks(
            assignments.join(shingle_sets, "doc_id"),
            "block",
            "slice",
            tasks=self.count / BLOCKS_PER_TASK,
        )

    def connect(self, assignments: DataFrame) -> DataFrame:
        """Return a reduced set of edges between groups with the same connectivity as all links in the tiles."""
        percent = self.percent

        def merge_groups(rows: pa.Table) -> pa.Table:
            tile = _Tile(rows, percent)
            initial_groups = tile.groups.copy()
            for query_idx in tile.askers:
                for match_idx, _ in tile.partners(query_idx):
                    min_group, max_group = sorted(tile.groups[[query_idx, match_idx]])
                    tile.groups[tile.groups == max_group] = min_group
            return pa.table({"group": initial_groups, "joined": tile.groups}).filter(
                initial_groups != tile.groups
            )

        return self.tiles(assignments).applyInArrow(
            merge_groups, "group long, joined long"
        )

    def _represented(self, texts: DataFrame) -> DataFrame:
        hashes = (
            fingerprints(texts, self.width)
            .groupBy("doc_id")
            .agg(expr("max(struct(size, fingerprint)) AS set"))
        )
        hashes = checkpoint_table(hashes.select("doc_id", "set.*"), "fingerprints")
        duplicates = (
            hashes.filter("size > 0")
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("first"), count("*"))
        )
        duplicates = checkpoint_table(
            duplicates.filter(col("count(1)") > 1).select("fingerprint", "first"),
            "copies",
        )
        documents = hashes.join(duplicates, "fingerprint", "left")
        return checkpoint_table(
            documents.selectExpr(
                "doc_id", "size", "coalesce(first, doc_id) AS representative_id"
            ),
            "docs",
        )

    def _plausible_sets(self, texts: DataFrame) -> DataFrame:
        private_counts = count_private_shingles(
            texts, self.width, total(self.documents, "size")
        )
        candidates = (
            self.documents.filter("doc_id = representative_id AND size > 0")
            .join(private_counts, "doc_id", "left")
            .filter(f"100 * (size - coalesce(private, 0)) >= {self.percent} * size")
        )
        candidate_texts = join_lookup(
            texts, checkpoint_table(candidates.select("doc_id"), "plausible"), "doc_id"
        )
        return checkpoint_table(
            with_shingles(candidate_texts, self.width).dropDuplicates(["doc_id"]),
            "shingle-sets",
        )

    def _prefixes(self) -> DataFrame:
        """Return each document's prefix: the shingles that could be the rarest one shared with a match.

        If a shingle is the rarest one shared, the overlap is at most ``rest``, which bounds the size of
        the matching set by ``reach``.
        """
        postings = self.sets.selectExpr(
            "doc_id", "bigint(size(shingles)) AS size", "shingles"
        )
        postings = postings.selectExpr("doc_id", "size", "explode(shingles) AS shingle")
        frequencies = checkpoint_table(
            postings.groupBy("shingle").count().filter("count > 1"),
            "shingle-frequencies",
        )
        doc_window = Window.partitionBy("doc_id")
        ranked = postings.join(frequencies, "shingle").withColumns(
            {
                "rest": row_number()
                .over(doc_window.orderBy(desc("count"), "shingle"))
                .cast("long"),
                "shared": count("*").over(doc_window),
            }
        )
        max_size_expr = (
            f"({100 + self.percent} * rest) div {self.percent} - size AS reach"
        )
        prefixes = ranked.filter(f"100 * rest >= {self.percent} * size")
        return checkpoint_table(
            prefixes.selectExpr("doc_id", "size", "shared", "shingle", max_size_expr),
            "prefixes",
        )

    def _dealt(self) -> tuple[DataFrame, int]:
        """Assign candidate documents to blocks, returning the assignments and the block count.

        The partition key is ``leader``: of the documents that share a prefix shingle with a candidate,
        the one with the highest fraction of shared shingles. Skewed keys are salted.
        """
        leaders = self.prefixes.groupBy("shingle").agg(
            expr("min(struct(1 - shared / size AS oddness, doc_id)) AS leader"),
            expr("count(*) AS holders"),
        )
        leaders = checkpoint_table(leaders.filter("holders > 1"), "shingle-leaders")
        candidates = self.prefixes.join(leaders, "shingle").groupBy(
            "doc_id", "size", "shared"
        )
        candidates = checkpoint_table(
            candidates.agg(expr("min(leader).doc_id AS leader")), "followers"
        )
        salt_counts = candidates.groupBy("leader").agg(
            F.ceil(F.sum("size") / self.block_shingles).alias("cells")
        )
        salt = pmod(xxhash64("doc_id"), coalesce("cells", lit(1)))
        n_blocks = max(1, ceil(total(candidates, "size") / self.block_shingles))
        members = join_lookup(
            candidates,
            checkpoint_table(salt_counts.filter("cells > 1"), "crowds"),
            "leader",
            "left",
        )
        block = pmod(xxhash64("leader", salt), lit(n_blocks))
        return members.select(*candidates.columns, block.alias("block")), n_blocks


class _Tile:
    """The documents of one block slice: indexed documents first, sorted by group, then query-only documents."""

    def __init__(self, rows: pa.Table, percent: int):
        rows = rows.sort_by(
            [("indexed", "descending"), ("group", "ascending"), ("doc_id", "ascending")]
        )
        self.rows, self.percent = rows, percent
        self.ids, self.shared, self.sets = (
            rows[name].to_numpy() for name in ("doc_id", "shared", "shingles")
        )
        self.groups = rows["group"].to_numpy().copy()
        self.sizes = np.array([len(shingles) for shingles in self.sets])
        self.askers = np.flatnonzero(rows["asks"].to_numpy()).tolist()
        self.index = InvertedIndex(self.sets[rows["indexed"].to_numpy()])

    def partners(self, query_idx: int) -> Iterator[tuple[int, int]]:
        """Yield (row index, overlap) for each earlier indexed document that matches the query.

        Documents in the query's group are skipped, including any merged into it during iteration.
        """
        earlier = slice(min(query_idx, self.index.size))
        min_overlap = -(
            -self.percent
            * (self.sizes[earlier] + self.sizes[query_idx])
            // (100 + self.percent)
        )
        candidates = np.flatnonzero(
            np.minimum(self.shared[earlier], self.shared[query_idx]) >= min_overlap
        )
        if len(candidates):
            next_candidate = partial(self._next_stranger, query_idx, candidates)
            for idx, overlap in self.index.search(
                self.sets[query_idx], int(min_overlap[candidates].min()), next_candidate
            ):
                if overlap >= min_overlap[idx]:
                    yield idx, overlap

    def _next_stranger(self, query_idx: int, candidates: np.ndarray, start: int) -> int:
        remaining = candidates[candidates.searchsorted(start) :]
        unconnected = remaining[self.groups[remaining] != self.groups[query_idx]]
        return int(unconnected[0]) if len(unconnected) else self.index.size
