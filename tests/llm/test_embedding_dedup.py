import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import reference_components, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillhouse.llm.embedding_dedup import Shard, embedding_duplicates
from tillhouse.llm.hnsw import Graph

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    return l2_normalize(np.random.default_rng(0).normal(size=(3000, 32)))


def test_hnsw_search_finds_nearest_neighbours(cloud):
    graph = Graph.build(cloud)
    queries = l2_normalize(np.random.default_rng(1).normal(size=(200, 32)))
    assert [len(layer) for layer in graph.layers] == [3000, 250, 20, 1]
    nodes, _ = graph.search(queries, 64)
    nearest = np.argsort(-queries @ cloud.T, axis=1)[:, :10]
    assert (
        np.mean([np.isin(expected, actual) for expected, actual in zip(nearest, nodes)])
        >= 0.9
    )


def test_recall_audit_widens_beam_for_low_quality_graph(cloud):
    ids = np.arange(len(cloud))
    shard = Shard(
        ids, ids, np.ones_like(ids), cloud, Graph.build(cloud, degree=3, beam=4)
    )
    queries = l2_normalize(
        cloud[:400] + 0.02 * np.random.default_rng(2).normal(size=(400, 32))
    )
    beam_width = shard.audited_beam(queries, 0.98, 0.95)
    assert (
        shard.links(queries, 0.98, 32).sum()
        < 0.9 * 400
        <= shard.links(queries, 0.98, beam_width).sum()
    )


@pytest.mark.parametrize("shard_size", [8192, 300])
def test_cliques_chains_and_exact_duplicates_match_brute_force(
    spark, cloud, shard_size
):
    rng = np.random.default_rng(3)
    angles = 0.15 * np.arange(15)[:, None]
    near_duplicates = cloud[:150] + rng.uniform(0.01, 0.05, (150, 1)) * rng.normal(
        size=(150, 32)
    )
    clique = cloud[200] + 0.005 * rng.normal(size=(400, 32))
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [
            cloud[:700],
            near_duplicates,
            clique,
            chain,
            np.tile(cloud[5], (30, 1)),
            3 * cloud[6:9],
        ]
    )
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(np.int32)

    adjacency = (
        (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    components = reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (vec_id, degree, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1))
    ]
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors.tolist(), "label": labels})
    )
    assert collect_sorted_rows(
        embedding_duplicates(embeddings_df, shard_size=shard_size)
    ) == sorted(expected)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + index, vector, 1) for index, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0, 1.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (None, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        (2, [1e-300, 1e-300], 1),
        *[(3, [1.0, 1.0], 1)] * 2,
    ]
    result_df = embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        *[(3, 3, 1, False)] * 2,
        *singletons,
    ]


def test_cosine_similarity_threshold_is_inclusive(spark):
    pair_df = spark.createDataFrame(
        [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0)], EMBEDDINGS_SCHEMA
    )
    assert collect_sorted_rows(embedding_duplicates(pair_df, threshold=0.6)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_table(spark):
    assert (
        embedding_duplicates(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).collect()
        == []
    )
