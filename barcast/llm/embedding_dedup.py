"""Group near-duplicate embeddings using sharded HNSW indexes.

Identical vectors are deduplicated first. Each label's remaining vectors are hash-partitioned into shards
of bounded size. The task that builds a shard's graph also queries it with the shard's own vectors. Each
pair of shards within a label is then cogrouped, and one shard queries the other. Every task tunes its beam
width until it passes a recall check against brute force. Hits are expanded along high-similarity edges,
so a dense cluster of near-duplicates is found in full even with a narrow beam, and every candidate is
verified in double precision. Tasks emit link counts and node-to-root edges instead of all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from barcast.llm.arrays import lengths_to_offsets, run_start_mask, sorted_distinct
from barcast.llm.components import connected_components, min_ids_by_label, merge_labels
from barcast.llm.hnsw import HnswGraph
from barcast.llm.tables import group_in_tasks, join_lookup, checkpoint_table, total

VERIFY_BATCH_SIZE = 128
SHARD_PAIRS_PER_TASK = 4

# Graphs compute similarity in single precision, so relax their threshold to allow for rounding error.
GRAPH_TOLERANCE = 1e-4

NODE_COLUMNS = ["vec_id", "draw", "copies", "vector"]
LINK_SCHEMA = pa.schema({"vec_id": pa.int64(), "links": pa.int64(), "root": pa.int64()})


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for the approximate nearest-neighbour search.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``. Each task validates
    ``min_recall`` on up to ``2 * audit_queries`` queries.
    """

    min_cosine: float = 0.98
    min_recall: float = 0.99
    audit_queries: int = 200
    shard_vectors: int = 20_000
    degree: int = 12
    build_beam: int = 48
    first_beam: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.min_cosine <= 1 or self.degree < 2:
            raise ValueError(
                "the cosine must lie in (0, 1], and nodes need at least two neighbours"
            )

    @property
    def pocket_cosine(self) -> float:
        """Clustering threshold: two vectors linked to a third are at most twice the threshold angle apart."""
        return 2 * self.min_cosine**2 - 1 - GRAPH_TOLERANCE


def embedding_groups(
    embeddings: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Assign each ``vec_id`` to a group of near-duplicates.

    The result has ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component)
    and ``kept`` (true for the row with that id).

    Only vectors with the same ``label`` and dimension are compared. A row has no links if its label is
    null, or its ``embedding`` is null, empty, zero or has a null or non-finite element. Identical vectors
    are always linked, and the threshold is inclusive. Rows are deduplicated by ``vec_id`` and null ids
    are dropped. Other columns are ignored, and empty input returns an empty result.

    A label with n vectors requires n * n / (2 * ``shard_vectors``) searches, in tasks of bounded size.
    """
    vectors = _prepare_vectors(embeddings)
    rows = vectors.groupBy("vec_id").agg(
        expr("max(struct(space, fingerprint)) AS content")
    )
    rows = checkpoint_table(rows.select("vec_id", "content.*"), "vector-fingerprints")
    distinct = rows.where("space IS NOT NULL").groupBy("space", "fingerprint")
    distinct = checkpoint_table(
        distinct.agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies")),
        "distinct-vectors",
    )

    graphs = _build_graphs(distinct, vectors, config)
    matches = (
        graphs.where("links > 0")
        .select(LINK_SCHEMA.names)
        .union(_search_other_shards(graphs, config))
    )
    link_counts = matches.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(
        matches.select("vec_id", "root")
    ).withColumnRenamed("node", "vec_id")
    summary = distinct.join(link_counts, "vec_id", "left").join(
        components, "vec_id", "left"
    )
    summary = summary.selectExpr(
        "fingerprint",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(component, vec_id) AS component",
    )
    groups = rows.join(
        checkpoint_table(summary, "vector-groups"), "fingerprint", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    return groups.withColumn("kept", expr("vec_id = component_id"))


def _build_graphs(
    distinct: DataFrame, vectors: DataFrame, config: VectorSearchConfig
) -> DataFrame:
    """Build and self-query one HNSW graph per shard.

    Each distinct vector gets a row with its shard, ``neighbours`` (bottom layer first) and intra-shard links.
    """
    keyed = distinct.withColumns({"key": xxhash64("space"), "draw": xxhash64("vec_id")})
    shard_counts = keyed.groupBy("key").agg(
        ceil(count("*") / config.shard_vectors).alias("shards")
    )
    unique_vectors = vectors.select("fingerprint", "vector").dropDuplicates(
        ["fingerprint"]
    )
    nodes = join_lookup(
        keyed, checkpoint_table(shard_counts, "shard-counts"), "key"
    ).join(unique_vectors, "fingerprint")
    nodes = nodes.selectExpr(
        "space", "pmod(draw, shards) AS shard", "shards", *NODE_COLUMNS
    )

    def index_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        layers = HnswGraph.build(
            _unit_vectors(shard), config.degree, config.build_beam
        ).layers
        adjacency = np.hstack(
            [np.pad(layer, ((0, len(shard) - len(layer)), (0, 0))) for layer in layers]
        )
        widths = sum(
            layer.shape[1] * (np.arange(len(shard)) < len(layer)) for layer in layers
        )
        neighbours = adjacency[np.arange(adjacency.shape[1]) < widths[:, None]]
        shard = shard.append_column(
            "neighbours",
            pa.ListArray.from_arrays(lengths_to_offsets(widths), neighbours),
        )
        matches = _search_shard_pair(shard, None, config)
        return shard.append_column("links", matches["links"]).append_column(
            "root", matches["root"]
        )

    shards = group_in_tasks(
        nodes, "space", "shard", tasks=distinct.count() / config.shard_vectors
    )
    schema = StructType(
        [
            *nodes.schema,
            *StructType.fromDDL("neighbours array<int>, links long, root long"),
        ]
    )
    return checkpoint_table(shards.applyInArrow(index_shard, schema), "graphs")


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ``vector`` with its blocking key (``space``) and a 128-bit ``fingerprint`` of both.

    Invalid rows get a null space and a fingerprint unique to their id. Single-precision vectors are
    only upcast when a task compares them, which halves shuffle and storage size.
    """
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)["embedding"] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        f"cast(embedding AS {vector_type}) AS vector",
    )
    is_valid = expr(
        "label IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    rows = rows.withColumn(
        "space", when(is_valid, expr("unhex(md5(concat_ws(' ', size(vector), label)))"))
    )
    hash_inputs = "space, vector, if(space IS NULL, vec_id, null)"
    fingerprint = f"struct(xxhash64(0, {hash_inputs}) AS high, xxhash64(1, {hash_inputs}) AS low) AS fingerprint"
    return rows.where("vec_id IS NOT NULL").selectExpr(
        "vec_id", "space", fingerprint, "vector"
    )


def _search_other_shards(graphs: DataFrame, config: VectorSearchConfig) -> DataFrame:
    """Return each linked vector's ``links`` count and component ``root`` for every shard pair."""
    index_rows = graphs.where("shards > 1 AND shard < shards - 1").selectExpr(
        "space",
        "shard AS host",
        "explode(sequence(shard + 1, shards - 1)) AS guest",
        *NODE_COLUMNS,
        "neighbours",
    )
    query_rows = graphs.where("shard > 0").selectExpr(
        "space",
        "explode(sequence(0L, shard - 1)) AS host",
        "shard AS guest",
        *NODE_COLUMNS,
    )

    def find_links(index_shard: pa.Table, query_shard: pa.Table) -> pa.Table:
        if not len(index_shard) or not len(query_shard):
            return LINK_SCHEMA.empty_table()
        matches = _search_shard_pair(
            index_shard.sort_by("draw"), query_shard.sort_by("draw"), config
        )
        return matches.filter(pc.greater(matches["links"], 0))

    sides = index_rows, query_rows.toDF(*query_rows.columns)
    num_tasks = total(graphs, "shards") / (
        2 * config.shard_vectors * SHARD_PAIRS_PER_TASK
    )
    index_side, query_side = (
        group_in_tasks(side, "space", "host", "guest", tasks=num_tasks)
        for side in sides
    )
    return checkpoint_table(
        index_side.cogroup(query_side).applyInArrow(
            find_links, from_arrow_schema(LINK_SCHEMA)
        ),
        "vector-links",
    )


def _search_shard_pair(
    index_shard: pa.Table, query_shard: pa.Table | None, config: VectorSearchConfig
) -> pa.Table:
    """Query the graph of ``index_shard`` with ``query_shard``, or with its own vectors if that is None."""
    rows = pa.concat_tables(
        shard.select(NODE_COLUMNS)
        for shard in (index_shard, query_shard)
        if shard is not None
    )
    vectors = _unit_vectors(rows)
    copies = rows["copies"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    query_offset = 0 if query_shard is None else len(index_shard)
    clusters, query_idx, candidate_clusters = _find_candidates(
        _load_graph(index_shard),
        vectors[query_offset:],
        config,
        own=query_shard is None,
    )

    members = clusters.argsort(kind="stable")
    cluster_offsets = lengths_to_offsets(
        np.bincount(clusters, minlength=len(index_shard))
    )
    link_counts = np.zeros(len(rows), np.int64)
    labels = np.arange(len(rows))
    batch_starts = np.flatnonzero(
        run_start_mask(candidate_clusters)
        | (np.arange(len(candidate_clusters)) % VERIFY_BATCH_SIZE == 0)
    )
    for cluster, batch in zip(
        candidate_clusters[batch_starts],
        np.split(query_offset + query_idx, batch_starts)[1:],
        strict=True,
    ):
        candidates = members[cluster_offsets[cluster] : cluster_offsets[cluster + 1]]
        is_linked = (vectors[batch] @ vectors[candidates].T >= config.min_cosine) & (
            batch[:, None] > candidates
        )
        link_counts[batch] += is_linked @ copies[candidates]
        link_counts[candidates] += copies[batch] @ is_linked
        left, right = np.nonzero(is_linked)
        labels = merge_labels(labels, batch[left], candidates[right])
    return pa.table([ids, link_counts, min_ids_by_label(labels, ids)], LINK_SCHEMA)


def _find_candidates(
    graph: HnswGraph, queries: np.ndarray, config: VectorSearchConfig, own: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's cluster label and the candidate (query, cluster) pairs, sorted by cluster."""
    clusters = graph.pockets(config.pocket_cosine)
    beam = tune_beam_width(graph, clusters, queries, config)
    if beam is None:
        return (
            np.zeros_like(clusters),
            np.arange(len(queries)),
            np.zeros(len(queries), np.int64),
        )
    query_idx, hits = graph.search(queries, beam, config.pocket_cosine)
    if own:
        # Merge the two clusters so a pair is counted once, regardless of which vector found the other.
        clusters = merge_labels(clusters, query_idx, hits)
        query_idx = hits = np.flatnonzero(np.bincount(clusters)[clusters] > 1)
    candidate_clusters, query_idx = np.divmod(
        sorted_distinct(clusters[hits] * len(queries) + query_idx), len(queries)
    )
    return clusters, query_idx, candidate_clusters


def tune_beam_width(
    graph: HnswGraph,
    clusters: np.ndarray,
    queries: np.ndarray,
    config: VectorSearchConfig,
) -> int | None:
    """Double the beam width until it meets the recall target. Return None if brute force is required.

    Most real queries have no true matches, so the check adds worst-case queries: the shard's own
    vectors, randomly perturbed to just within the threshold. Both micro-averaged (per link) and
    macro-averaged (per query) recall must pass, so a large cluster cannot mask misses in small ones.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.permutation(graph.vectors)[: config.audit_queries]
    noise = rng.standard_normal(base_vectors.shape)
    noise *= (
        0.99
        * sqrt(1 - config.min_cosine**2)
        / np.linalg.norm(noise, axis=1, keepdims=True)
    )
    probes = _l2_normalize(
        np.vstack(
            [rng.permutation(queries)[: config.audit_queries], base_vectors + noise]
        )
    )
    ground_truth = (
        probes.astype(np.float32) @ graph.vectors.T
        >= config.min_cosine - GRAPH_TOLERANCE
    )
    probes = probes[ground_truth.any(axis=1)]
    ground_truth = ground_truth[ground_truth.any(axis=1)]

    beam = config.first_beam
    while True:
        query_idx, hits = graph.search(probes, beam, config.pocket_cosine)
        retrieved = np.zeros(ground_truth.shape, bool)
        retrieved[query_idx, clusters[hits]] = True
        n_found = (retrieved[:, clusters] & ground_truth).sum(axis=1)
        n_expected = ground_truth.sum(axis=1)
        if (
            min(n_found.sum() / n_expected.sum(), (n_found / n_expected).mean())
            >= config.min_recall
        ):
            return beam
        if beam >= len(clusters):
            return None
        beam *= 2


def _load_graph(shard: pa.Table) -> HnswGraph:
    """Deserialize a graph written by ``_build_graphs``, inferring each node's layers from its list length."""
    adjacency = shard["neighbours"].combine_chunks()
    neighbours = adjacency.flatten().to_numpy()
    widths = adjacency.value_lengths().to_numpy()
    offsets = lengths_to_offsets(widths)[:-1]
    layer_ends = sorted_distinct(widths)
    layers = [
        neighbours[offsets[widths >= end, None] + np.arange(start, end)]
        for start, end in pairwise([0, *layer_ends])
    ]
    return HnswGraph(_unit_vectors(shard), layers)


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
    return _l2_normalize(
        np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
