"""Near-duplicate embedding detection using one HNSW index per shard.

Identical vectors are deduplicated first. Each label's vectors are hash-partitioned into bounded shards, and each
shard's index is built once and materialized. Every shard is then queried with its own vectors and those of every
later shard. Comparing two shards emits one row per matched vector, never the individual pairs.
"""

import io
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import SettingsError
from tillhouse.llm.batches import Columns, map_groups
from tillhouse.llm.components import connected_components, with_components
from tillhouse.llm.grouping import join_totals, with_salt, salt_bitmask
from tillhouse.llm.hnsw import Graph
from tillhouse.llm.ragged import from_lists
from tillhouse.operators.frames import reset_partitioning
from tillhouse.session import materialize, shuffle_partitions
from tillhouse.sources.tables import set_aside

_BLOCKING_KEYS = ["label", "dimensions"]
_INITIAL_BEAM_WIDTH = 32
_RECALL_SAMPLE_SIZE = 200
_VERIFY_BATCH_SIZE = 256
# Exceeds the rounding error of the graph's single-precision similarities.
_ROUNDING_TOLERANCE = 1e-4


def embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 8192,
    recall: float = 0.99,
) -> DataFrame:
    """Cluster near-duplicates and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Rows with the same ``label`` are linked if the double-precision cosine similarity of their ``embedding`` is at
    least ``threshold``; pairs below it are never linked. For each shard pair, the beam is widened until recall
    measured against brute force reaches ``recall``. ``component_id`` is the smallest id in the connected component,
    and only that vector is ``kept``. A label with n vectors costs about ``n * n / (2 * shard_size)`` graph searches.

    - A row with a null ``vec_id`` or ``label``, or a vector that is null, empty, zero or has a null or
      non-finite element, has no links and is kept. Vectors of different lengths are not compared.
    - Identical vectors, including duplicate rows, are all linked to each other. Rows with the same
      ``vec_id`` belong to the same component.
    - Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or not 0 <= recall <= 1 or shard_size < 1:
        raise SettingsError(
            "The threshold and the recall must lie between 0 and 1, and shards cannot be empty"
        )
    vector = F.col("embedding").cast("array<double>").alias("vector")
    vectors_df = embeddings_df.select(F.col("vec_id").cast("long"), "label", vector)
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    is_valid = F.coalesce(
        has_keys & is_finite & F.exists("vector", lambda value: value != 0),
        F.lit(False),
    )

    members_df = with_salt(vectors_df.filter(is_valid), "vec_id")
    distinct_df = members_df.groupBy("label", "vector").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), salt_bitmask()
    )
    distinct_df = set_aside(
        distinct_df.withColumn("point", F.monotonically_increasing_id()), "vectors"
    )
    members_df = set_aside(
        join_totals(members_df, distinct_df, ["label", "vector"]).drop(
            "label", "vector"
        ),
        "copies",
    )
    links_df = set_aside(
        _compare_shard_pairs(
            _build_shard_graphs(distinct_df, shard_size), threshold, recall
        ),
        "linked",
    )

    components_df = connected_components(
        members_df.select("vec_id", "first").union(links_df.select("first", "joins"))
    )
    degrees_df = reset_partitioning(
        links_df.groupBy("point").agg(F.sum("partners").alias("partners")), ["point"]
    )
    counts_df = members_df.join(degrees_df, "point", "left").selectExpr(
        "vec_id", "copies - 1 + nvl(partners, 0) as n_links"
    )
    all_counts_df = counts_df.union(
        vectors_df.filter(~is_valid).selectExpr("vec_id", "0L")
    )
    result_df = with_components(all_counts_df, "vec_id", components_df)
    return result_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


@dataclass(frozen=True)
class Shard:
    """Distinct double-precision unit vectors with their HNSW graph, representative ids and duplicate counts."""

    points: np.ndarray
    firsts: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    graph: Graph

    @classmethod
    def build(cls, table: pa.Table) -> "Shard":
        """Index the rows in vector hash (``lot``) order, so that a retried task builds the same graph."""
        table = table.sort_by("lot")
        vectors = from_lists(table["vector"].combine_chunks())[0].reshape(
            len(table), -1
        )
        normalized = _l2_normalize(vectors / np.abs(vectors).max(axis=1, keepdims=True))
        return cls(
            *(table[name].to_numpy() for name in ("point", "first", "copies")),
            normalized,
            Graph.build(normalized)
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard to a NumPy archive."""
        archive = io.BytesIO()
        np.savez(
            archive,
            self.points,
            self.firsts,
            self.copies,
            self.units,
            *self.graph.layers
        )
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "Shard":
        """Deserialize a shard written by ``to_bytes``."""
        point_ids, first_ids, copy_counts, unit_vectors, *layers = np.load(
            io.BytesIO(archive)
        ).values()
        return cls(
            point_ids,
            first_ids,
            copy_counts,
            unit_vectors,
            Graph(unit_vectors.astype(np.float32), layers),
        )

    def links(
        self,
        queries: np.ndarray,
        threshold: float,
        beam: int,
        hints: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return a boolean query-by-vector matrix of matches with a similarity of at least ``threshold``.

        A query with many matches in its beam may have more, so it is retried with a wider beam. Falls back
        to a brute-force scan once the beam would visit most of the shard anyway.
        """
        matches = np.zeros((len(queries), len(self.units)), bool)
        pending = np.arange(len(queries))
        while len(pending) and (
            beam <= _INITIAL_BEAM_WIDTH or beam * 16 <= len(self.units)
        ):
            nodes, scores = self.graph.search(
                queries[pending], beam, None if hints is None else hints[pending]
            )
            is_candidate = scores >= threshold - _ROUNDING_TOLERANCE
            for neighbors, mask in zip(nodes.T, is_candidate.T):
                query_idx = pending[mask]
                node_idx = neighbors[mask]
                matches[query_idx, node_idx] = (
                    np.einsum("ij,ij->i", queries[query_idx], self.units[node_idx])
                    >= threshold
                )
            pending = pending[is_candidate.sum(axis=1) > beam // 4]
            beam = 4 * beam
        for start in range(0, len(pending), _VERIFY_BATCH_SIZE):
            batch_idx = pending[start : start + _VERIFY_BATCH_SIZE]
            matches[batch_idx] = queries[batch_idx] @ self.units.T >= threshold
        return matches

    def audited_beam(self, queries: np.ndarray, threshold: float, recall: float) -> int:
        """Widen the beam until mean per-query recall against brute force reaches ``recall``, and return its width.

        Most queries have no matches, so the sample also includes synthetic probes just above the threshold.
        """
        rng = np.random.default_rng(len(self.units))
        anchors = self.units[rng.permutation(len(self.units))[:_RECALL_SAMPLE_SIZE]]
        noise = (
            0.95
            * np.sqrt(1 - threshold**2)
            * _l2_normalize(rng.normal(size=anchors.shape))
        )
        probes = np.vstack(
            [
                queries[rng.permutation(len(queries))[:_RECALL_SAMPLE_SIZE]],
                _l2_normalize(anchors + noise),
            ]
        )
        expected = (probes @ self.units.T >= threshold).sum(axis=1)
        probes = probes[expected > 0]
        expected = expected[expected > 0]
        beam = _INITIAL_BEAM_WIDTH
        while len(probes) and beam < len(self.units):
            if (
                np.mean(self.links(probes, threshold, beam).sum(axis=1) / expected)
                >= recall
            ):
                break
            beam += beam // 2
        return beam


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard_graphs(distinct_df: DataFrame, shard_size: int) -> DataFrame:
    """Materialize one row per shard: block id (``space``), shard number, block shard count and serialized index."""
    points_df = distinct_df.drop("salts").withColumns(
        {"dimensions": F.size("vector"), "lot": F.xxhash64("vector")}
    )
    points_df = with_salt(points_df, "first")
    blocks_df = points_df.groupBy(*_BLOCKING_KEYS).agg(
        F.ceil(F.count("*") / shard_size).alias("shards"), salt_bitmask()
    )
    blocks_df = set_aside(
        blocks_df.withColumn("space", F.monotonically_increasing_id()), "spaces"
    )
    sharded_df = (
        join_totals(points_df, blocks_df, _BLOCKING_KEYS)
        .drop(*_BLOCKING_KEYS)
        .withColumn("shard", F.pmod("lot", "shards"))
    )

    def build_shard(table: pa.Table) -> Columns:
        metadata = {name: table[name][:1] for name in ("space", "shard", "shards")}
        return {**metadata, "archive": [Shard.build(table).to_bytes()]}

    keys = ["space", "shard"]
    schema = "space long, shard long, shards long, archive binary"
    return materialize(
        map_groups(
            _repartition_without_coalescing(sharded_df, keys), keys, build_shard, schema
        )
    )


def _compare_shard_pairs(
    graphs_df: DataFrame, threshold: float, recall: float
) -> DataFrame:
    replicated_df = graphs_df.selectExpr(
        "*", "explode(sequence(0, shards - 1)) as other"
    )
    pairs_df = replicated_df.selectExpr(
        "*", "least(shard, other) as host", "greatest(shard, other) as guest"
    )
    keys = ["space", "host", "guest"]
    link_pair = partial(_link_shard_pair, threshold=threshold, recall=recall)
    return map_groups(
        _repartition_without_coalescing(pairs_df, keys),
        keys,
        link_pair,
        "point long, first long, partners long, joins long",
    )


def _repartition_without_coalescing(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition to a fixed count so AQE cannot coalesce shards, which are small but expensive to process."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def _link_shard_pair(pair: pa.Table, threshold: float, recall: float) -> Columns:
    """Find matches within one shard or between two.

    Return each matched vector with its match count (``partners``) and local component id (``joins``).
    """
    shards = [
        Shard.from_bytes(archive)
        for archive in pair.sort_by("shard")["archive"].to_pylist()
    ]
    index_shard, query_shard = shards[0], shards[-1]
    beam = index_shard.audited_beam(query_shard.units, threshold, recall)
    if index_shard is query_shard:
        matches = index_shard.links(
            index_shard.units, threshold, beam, hints=np.arange(len(index_shard.units))
        )
        np.fill_diagonal(matches, False)
        for row in np.flatnonzero(matches.any(axis=1)):
            matches[matches[row], row] = True
    else:
        matches = index_shard.links(query_shard.units, threshold, beam)

    query_rows = np.flatnonzero(matches.any(axis=1))
    query_degrees, first_neighbors = np.zeros((2, len(query_rows)), np.int64)
    index_degrees = np.zeros_like(index_shard.copies)
    component_ids = index_shard.firsts.copy()
    for i, row in enumerate(query_rows):
        nodes = np.flatnonzero(matches[row])
        query_degrees[i], first_neighbors[i] = index_shard.copies[nodes].sum(), nodes[0]
        index_degrees[nodes] += query_shard.copies[row]
        ids_to_merge = component_ids[
            np.append(nodes, row) if index_shard is query_shard else nodes
        ]
        if ids_to_merge.min() < ids_to_merge.max():
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()

    nodes = np.flatnonzero(index_degrees)
    results = [
        (
            index_shard.points[nodes],
            index_shard.firsts[nodes],
            index_degrees[nodes],
            component_ids[nodes],
        )
    ]
    if index_shard is not query_shard:
        results.append(
            (
                query_shard.points[query_rows],
                query_shard.firsts[query_rows],
                query_degrees,
                component_ids[first_neighbors],
            )
        )
    return dict(
        zip(("point", "first", "partners", "joins"), map(np.concatenate, zip(*results)))
    )
