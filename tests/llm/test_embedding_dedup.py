import numpy as np
import pytest

from roadplume.llm import binary_codes, queries, queries_sql
from roadplume.llm.embedding_dedup import VectorSearchSettings, link_vectors
from tests.builders import NAN, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_vectors_at_cosine(rng, vectors: np.ndarray, cosines) -> np.ndarray:
    """Generate a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = binary_codes.normalize_vectors(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize("dimensions", [3, 64, 100])
def test_cosine_estimates_are_unbiased_with_expected_standard_error(dimensions):
    basis_vector = np.eye(dimensions)[:1]
    pair = np.vstack(
        [
            basis_vector,
            generate_vectors_at_cosine(np.random.default_rng(0), basis_vector, 0.93),
        ]
    )
    z_scores = []
    for seed in range(1500):
        vector, query = binary_codes.rotate(pair, seed)
        codes, factors = binary_codes.encode(vector[None])
        error = binary_codes.build_cosine_estimators(codes, factors) @ query - 0.93
        z_scores.append(error / binary_codes.standard_errors(factors, len(query), 0.93))
    assert (np.mean(z_scores), np.std(z_scores)) == pytest.approx((0, 1), abs=0.1)


def generate_clusters(rng) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled vectors: pairs around the threshold, a dense cluster and duplicates."""
    centres = binary_codes.normalize_vectors(rng.standard_normal((300, 48)))
    neighbours = generate_vectors_at_cosine(rng, centres, [0.9301, 0.9299, 0.97] * 100)
    cluster = generate_vectors_at_cosine(
        rng, centres[[0] * 250], rng.uniform(0.94, 1, 250)
    )
    vectors = np.vstack([centres, neighbours, cluster, cluster[[0] * 50]])
    return vectors, np.r_[np.arange(600) % 2, [0] * 290, [1] * 10]


def brute_force_cosine_components(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple[int, int]]:
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    return corpora.brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )


def run_embedding_dedup(
    spark, vectors, labels, settings: VectorSearchSettings
) -> list[tuple[int, int]]:
    embeddings_df = make_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    linked_df = link_vectors(embeddings_df, settings, group_col="label")
    return [
        row[1:]
        for row in collect_sorted_rows(linked_df, "vec_id", "component_id", "n_links")
    ]


def test_single_bucket_matches_brute_force(spark):
    vectors, labels = generate_clusters(np.random.default_rng(1))
    assert run_embedding_dedup(
        spark, vectors, labels, VectorSearchSettings()
    ) == brute_force_cosine_components(vectors, labels)


def test_small_buckets_maintain_recall_without_false_positives(spark, no_broadcasts):
    vectors, labels = generate_clusters(np.random.default_rng(2))
    actual = np.array(
        run_embedding_dedup(
            spark, vectors, labels, VectorSearchSettings(bucket_rows=32)
        )
    )
    expected = np.array(brute_force_cosine_components(vectors, labels))
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.99 * expected[:, 1].sum()
    near_threshold_ids = np.arange(3, 300, 3)
    assert actual[near_threshold_ids, 1].mean() >= 0.95


def test_invalid_vectors_are_not_linked_and_magnitude_is_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0, 0.0], 0)]
    rows += [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        *[(32, [1.0, 1.0], 0)] * 2,
    ]
    rows += [(None, [1.0, 1.0], 0)]
    embeddings_df = corpora.add_marker_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), "id", "vector", "kept"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]]
    duplicates = [(vec_id, 3, 30, vec_id == 30) for vec_id in (30, 31, 32, 32)]
    linked_df = link_vectors(embeddings_df, group_col="label")
    assert collect_sorted_rows(linked_df) == [
        *singletons,
        *duplicates,
        (None, 0, None, True),
    ]


def test_empty_input_returns_no_components(spark):
    assert link_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()


def test_similar_embeddings_matches_reference_sql(spark, small_dir):
    expected = corpora.run_sql_on_table(
        small_dir, "embeddings", queries_sql.SIMILAR_EMBEDDINGS
    )
    assert_same_rows(queries.similar_embeddings(spark, small_dir), expected)
