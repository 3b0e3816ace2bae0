from collections import Counter

import pytest

from roadplume.llm import jaccard_join, key_totals, linking, queries, queries_sql
from roadplume.llm.pigeonhole import Similarity
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force_jaccard_join(rows, similarity: Similarity) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        width = similarity.shingle_words
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    ids = [row[0] for row in rows]
    shingle_sets = [extract_shingles(row[1]) for row in rows]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        meets_threshold = 100 * overlap >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )
        return overlap > 0 and meets_threshold and None not in (ids[a], ids[b])

    components = corpora.brute_force_components(ids, is_linked)
    return Counter(
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(ids, shingle_sets, components)
    )


def generate_near_duplicates(rng) -> list[tuple]:
    """Generate texts of varied length, variants above and below each threshold, and edge cases."""
    texts, boilerplate = [], generate_text(rng, 60)
    for n_words in [*range(1, 30), *range(30, 330, 7)]:
        text = generate_text(rng, n_words)
        texts += [text, text.upper().replace(" ", "\t "), f"{text} {boilerplate}"]
        texts += [
            apply_random_edits(rng, text, rng.randint(1, 1 + n_words // 20))
            for _ in range(3)
        ]
        texts += [
            f"{text} {generate_text(rng, n_words * percent // 100)}"
            for percent in (16, 18, 25)
        ]
    cluster_text = generate_text(rng, 90)
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(200)
    ] + corpora.EDGE_CASE_TEXTS * 2
    rows = list(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    return [
        *rows,
        rows[90],
        rows[90],
        (None, cluster_text),
        (rows[300][0], rows[400][1] + " more"),
    ]


@pytest.mark.parametrize(
    "similarity", [Similarity(4, 85), Similarity(1, 50), Similarity(2, 100)]
)
def test_components_and_link_counts_match_brute_force(spark, rng, similarity):
    rows = generate_near_duplicates(rng)
    linked_df = jaccard_join.link_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), similarity
    )
    assert Counter(collect_sorted_rows(linked_df)) == brute_force_jaccard_join(
        rows, similarity
    )


def test_small_block_and_batch_sizes_do_not_change_results(
    spark, rng, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(key_totals, "KEYS_PER_LOT", 3000)
    monkeypatch.setattr(jaccard_join, "_LANE_LENGTH", 7)
    rows = generate_near_duplicates(rng)
    linked_df = jaccard_join.link_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), block_shingles=5000
    )
    assert Counter(collect_sorted_rows(linked_df)) == brute_force_jaccard_join(
        rows, Similarity()
    )


def brute_force_jaccard_components(rows) -> Counter:
    return Counter(
        row[:3] for row in brute_force_jaccard_join(rows, Similarity()).elements()
    )


def test_prelinking_dense_clusters_preserves_components(
    spark, rng, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_LANE_LENGTH", 7)
    rows = generate_near_duplicates(rng)
    components_df = jaccard_join.group_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), block_shingles=2500
    )
    assert Counter(
        collect_sorted_rows(components_df)
    ) == brute_force_jaccard_components(rows)


def test_dense_cluster_needs_few_tile_assignments_per_document(spark, rng, monkeypatch):
    compare_tiles = linking.compare_tiles
    assignment_counts = []

    def compare_tiles_spy(assignments_df, find_links):
        assignment_counts.append(assignments_df.count())
        return compare_tiles(assignments_df, find_links)

    monkeypatch.setattr(linking, "compare_tiles", compare_tiles_spy)
    base_text = generate_text(rng, 150)
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(600)]
    rows = list(
        enumerate(
            texts
            + [apply_random_edits(rng, base_text, n_edits) for n_edits in range(3, 9)]
        )
    )
    components_df = jaccard_join.group_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows), block_shingles=7000
    )
    assert Counter(
        collect_sorted_rows(components_df)
    ) == brute_force_jaccard_components(rows)
    # The cluster spans 30 blocks, so an all-pairs comparison would need about 60 tile
    # assignments per document.
    assert sum(assignment_counts) < 10 * len(rows)


def test_dedup_keeps_one_doc_id_per_component_and_preserves_columns(spark, rng):
    long_text = generate_text(rng, 40_000)
    other_text = generate_text(rng, 20_000, "ol")
    rows = [
        (5, long_text),
        (3, apply_random_edits(rng, long_text, 50)),
        (9, f"{long_text} {other_text}"),
        (1, None),
        (2, None),
    ]
    rows += [(4, "a b"), (4, "a b"), (6, "A  b"), (None, "a b")]
    conflicting_cols = ("id", "digest", "component_id", "duplicate_id", "is_duplicate")
    docs_df = corpora.add_marker_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), *conflicting_cols
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (4,),
        (9,),
        (None,),
    ]
    corpora.assert_columns_preserved(deduplicated_df, *conflicting_cols)


@pytest.mark.parametrize(
    "join", [jaccard_join.link_documents, jaccard_join.group_documents]
)
def test_empty_input_returns_no_components(spark, join):
    assert join(documents(spark, [])).isEmpty()


def test_similar_documents_matches_reference_sql(spark, small_dir):
    expected = corpora.run_sql_on_table(
        small_dir, "documents", queries_sql.SIMILAR_DOCUMENTS
    )
    assert_same_rows(queries.similar_documents(spark, small_dir), expected)
