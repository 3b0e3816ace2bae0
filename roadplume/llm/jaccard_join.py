"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Group documents with identical word sequences as exact duplicates.
2. Count each distinct document's segment subsets across the corpus. Most have enough unique
   segments for the pigeonhole principle to rule out any match; the rest are candidates.
3. Build an inverted index of the candidates' subsets and their one-deletion neighbourhoods.
4. Allocate each candidate's required probes to the segments with the shortest posting lists.
5. Verify blocks of candidates exactly against the sets in their posting lists, in bounded tiles.

No step materializes all pairs in a group. When only the components are needed, dense clusters of
near-duplicates are linked before step 5, which then skips pairs that are already connected.
"""

import hashlib
import heapq
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import key_totals, layout, linking, seating, text
from roadplume.llm.components import connected_components
from roadplume.llm.pigeonhole import Signatures, Similarity, allocate_probes, words_of

BLOCK_SHINGLES = 200_000

_MAX_MATRIX_CELLS = 2**20
# Each key's total packs two counts: subset_count + deletion_count * _DELETION.
_DELETION = 2**33
# Longer posting lists are salted so that no single task joins an entire list.
_LANE_LENGTH = 2**11
# Number of posting lists used to link a document to its dense cluster.
_NUM_LONGEST_POSTING_LISTS = 2


def link_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles``, ``component_id`` and ``n_links``.

    ``n_links`` is the number of other directly linked documents, and ``component_id`` is the
    smallest id in the connected component, including the document's own. No link is missed.

    A row with a null id, null text or no words has no links. Long texts are not truncated.
    Repeated rows count as duplicates of each other, and rows that only share an id are each
    compared on their own text. Other columns are ignored, and empty input produces an empty
    result.
    """
    signatures_df, candidates_df, index_df = _prepare_join_tables(
        docs, similarity, id_col, text_col
    )
    matches_df = _compare_candidates(
        seating.build_candidate_tiles(index_df, block_shingles),
        candidates_df,
        similarity,
    )
    linked_df = linking.with_link_summary(
        signatures_df, linking.group_exact_duplicates(signatures_df), matches_df
    )
    return linked_df.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "n_links"
    )


def group_documents(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return the same result as ``link_documents``, without ``n_links``.

    Counting links requires comparing all pairs in a dense cluster of near-duplicates. Finding its
    exact component takes work linear in its size, since links within a known component can be
    skipped.
    """
    signatures_df, candidates_df, index_df = _prepare_join_tables(
        docs, similarity, id_col, text_col
    )
    cluster_matches_df = _compare_candidates(
        seating.build_dense_cluster_tiles(index_df, block_shingles),
        candidates_df,
        similarity,
    )
    cluster_matches_df = storage.materialize(cluster_matches_df, "crowd-links")
    components_df = connected_components(
        cluster_matches_df.selectExpr("digest AS node", "root AS other")
    )
    cross_matches_df = _compare_candidates(
        seating.build_cross_component_tiles(index_df, components_df, block_shingles),
        candidates_df,
        similarity,
    )
    linked_df = linking.with_link_summary(
        signatures_df,
        linking.group_exact_duplicates(signatures_df),
        cluster_matches_df.union(cross_matches_df),
    )
    return linked_df.select(F.col("id").alias(id_col), "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest id in each component, preserving all columns.

    Rows that share an id are kept or dropped together: all are kept if any of them qualifies.
    """
    key_col = layout.unique_column_name(docs, "duplicate_id")
    flag_col = layout.unique_column_name(docs, "is_duplicate")
    components_df = group_documents(docs, similarity, id_col=id_col, text_col=text_col)
    is_duplicate = F.every(F.col(id_col) != F.col("component_id")).alias(flag_col)
    duplicates_df = (
        components_df.groupBy(F.col(id_col).alias(key_col))
        .agg(is_duplicate)
        .filter(flag_col)
    )
    keyed_df = docs.withColumn(key_col, F.col(id_col).cast("bigint"))
    flagged_df = layout.lookup_join(
        keyed_df, storage.materialize(duplicates_df, "duplicates"), [key_col], text_col
    )
    return flagged_df.filter(F.isnull(flag_col)).drop(key_col, flag_col)


def _prepare_join_tables(
    docs: DataFrame, similarity: Similarity, id_col: str, text_col: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize the row signatures, the candidates with their texts, and the inverted index."""
    texts_df = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        text.sanitize_text(text_col).alias("text"),
    )
    signatures_df = texts_df.select(
        "id", _text_signature(similarity).alias("profile")
    ).select("id", "profile.*")
    signatures_df = signatures_df.withColumn(
        "digest", F.expr("IF(id IS NULL, NULL, digest)")
    )
    signatures_df = storage.materialize(signatures_df, "shingle-sets")
    candidates_df = _fetch_candidate_texts(
        texts_df, _filter_candidates(signatures_df, similarity), similarity
    )
    return (
        signatures_df,
        candidates_df,
        _build_inverted_index(candidates_df, similarity),
    )


def _text_signature(similarity: Similarity) -> Column:
    """Return a struct of each text's digest, shingle count and packed subset keys for its bands."""

    def compute_signature(content: bytes) -> tuple[bytes | None, int, bytes]:
        if not (words := words_of(content)):
            return None, 0, b""
        hashes = similarity.shingle_hashes(words)
        keys = [
            similarity.signatures(hashes, b).subsets
            for b in similarity.bands(len(hashes))
        ]
        return (
            hashlib.sha256(b" ".join(words)).digest()[:16],
            len(hashes),
            b"".join(keys),
        )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        fields = {
            "digest": pa.binary(),
            "n_shingles": pa.int64(),
            "subsets": pa.binary(),
        }
        return pa.array(
            [compute_signature(content) for content in text.as_bytes(texts)],
            pa.struct(fields),
        )

    return text.map_texts(
        "text", compute_signatures, "digest binary, n_shingles bigint, subsets binary"
    )


def _filter_candidates(signatures_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct documents that may have a match, with their candidate ``bands``."""

    def extract_keys(batch: pa.Table) -> tuple[np.ndarray, int]:
        return np.frombuffer(b"".join(text.as_bytes(batch["subsets"])), np.uint64), 1

    def filter_batch(batch: pa.Table, totals: np.ndarray) -> pa.Table:
        unique_cumsum = np.cumsum(np.r_[0, totals == 1])
        start = 0
        candidate_bands = []
        for size in batch["n_shingles"].to_pylist():
            candidate_bands.append([])
            for band in similarity.bands(size):
                end = start + similarity.segment_count(band)
                num_unique = unique_cumsum[end] - unique_cumsum[start]
                start = end
                if num_unique <= similarity.differences_to_any(size, band):
                    candidate_bands[-1].append(band)
        result = batch.select(["digest", "id", "copies", "n_shingles"])
        result = result.append_column(
            "bands", pa.array(candidate_bands, pa.list_(pa.int32()))
        )
        return result.filter([bool(bands) for bands in candidate_bands])

    key_count = signatures_df.agg(F.sum(F.length("subsets")) / 8).first()[0] or 0
    distinct_df = linking.group_exact_duplicates(signatures_df, "n_shingles", "subsets")
    schema = (
        "digest binary, id bigint, copies bigint, n_shingles bigint, bands array<int>"
    )
    return key_totals.apply_with_totals(
        distinct_df, key_count, extract_keys, filter_batch, schema
    )


def _fetch_candidate_texts(
    texts_df: DataFrame, candidates_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join each candidate to one of its texts and materialize the result.

    The join key is the id; the digest then disambiguates different texts that share an id.
    """
    joined_df = layout.lookup_join(
        texts_df,
        storage.materialize(candidates_df, "suspects"),
        ["id"],
        "text",
        "inner",
    )
    joined_df = joined_df.withColumn(
        "own_digest", _text_signature(similarity)["digest"]
    )
    deduplicated_df = storage.materialize(
        joined_df.dropDuplicates(["digest", "own_digest"]), "suspect-texts"
    )
    return deduplicated_df.filter("digest = own_digest")


def _build_inverted_index(
    candidates_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize each candidate's index keys (``listed``) and probe keys (``reads``)."""

    def iter_signatures(row: dict) -> Iterator[tuple[int, Signatures]]:
        hashes = similarity.shingle_hashes(words_of(row["text"].encode()))
        return ((band, similarity.signatures(hashes, band)) for band in row["bands"])

    def extract_keys(batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        all_signatures = [
            signatures
            for row in batch.to_pylist()
            for _, signatures in iter_signatures(row)
        ]
        parts = [
            keys
            for subsets, _, deletions in all_signatures
            for keys in (subsets, deletions)
        ]
        return np.concatenate(parts), np.repeat(
            [1, _DELETION] * len(all_signatures), list(map(len, parts))
        )

    def index_batch(batch: pa.Table, totals: np.ndarray) -> pa.Table:
        rows = []
        for row in batch.to_pylist():
            lists_by_band, longest_lists = [], []
            for band, signatures in iter_signatures(row):
                band_totals, totals = np.split(
                    totals, [len(signatures.subsets) + row["n_shingles"]]
                )
                num_probes = (
                    similarity.differences_to_smaller(row["n_shingles"], band) + 1
                )
                lists_by_band.append(
                    _select_posting_lists(
                        signatures, band_totals, num_probes, row["digest"]
                    )
                )
                longest_lists += _get_longest_posting_lists(signatures, band_totals)
            index_fields = [
                np.concatenate(parts).view(np.int64) for parts in zip(*lists_by_band)
            ]
            lengths, keys = zip(
                *heapq.nlargest(_NUM_LONGEST_POSTING_LISTS, longest_lists)
            )
            rows.append([*index_fields, keys, lengths[0]])
        names = ("listed", "reads", "lanes", "longest", "crowd")
        columns = dict(zip(names, map(pa.array, zip(*rows))))
        return pa.table(
            {"digest": batch["digest"], "n_shingles": batch["n_shingles"], **columns}
        )

    key_count = (
        candidates_df.selectExpr("1.3D * sum(n_shingles * size(bands))").first()[0] or 0
    )
    texts_df = candidates_df.select("digest", "n_shingles", "bands", "text")
    schema = """digest binary, n_shingles bigint, listed array<bigint>, reads array<bigint>,
                lanes array<bigint>, longest array<bigint>, crowd bigint"""
    index_df = key_totals.apply_with_totals(
        texts_df, key_count, extract_keys, index_batch, schema
    )
    return storage.materialize(index_df, "signatures")


def _get_longest_posting_lists(
    signatures: Signatures, totals: np.ndarray
) -> list[tuple[int, int]]:
    """Return ``(length, key)`` for the longest posting lists of non-empty subsets.

    Near-duplicates usually select the same lists.
    """
    nonempty_segments = text.distinct(signatures.segments)
    lengths = totals[nonempty_segments] % _DELETION
    keys = signatures.subsets.view(np.int64)[nonempty_segments]
    longest_idx = np.argsort(-lengths, kind="stable")[:_NUM_LONGEST_POSTING_LISTS]
    return list(zip(lengths[longest_idx].tolist(), keys[longest_idx].tolist()))


def _select_posting_lists(
    signatures: Signatures, totals: np.ndarray, num_probes: int, digest: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a set's salted index keys, its probe keys, and the salt count of each probe key.

    A subset is indexed under its key, and a deletion under its key's bitwise complement. Posting
    lists that cannot produce a match with another set are omitted.
    """
    subsets, segments, deletions = signatures
    (larger_counts, equal_counts), (deletion_counts, smaller_counts) = (
        np.divmod(part, _DELETION) for part in np.split(totals, [len(subsets)])
    )
    neighbour_counts = larger_counts + np.bincount(
        segments, smaller_counts, len(subsets)
    )
    probe_depths = allocate_probes(equal_counts - 1, neighbour_counts, num_probes)

    should_index = np.concatenate(
        [equal_counts + larger_counts > 1, smaller_counts > 0]
    )
    salts = int.from_bytes(digest[:4]) % (
        np.concatenate([equal_counts, deletion_counts]) // _LANE_LENGTH + 1
    )
    index_keys = np.concatenate([subsets, ~deletions]) ^ salts.astype(np.uint64)

    match_counts = np.concatenate([equal_counts - 1, larger_counts, smaller_counts])
    should_probe = np.concatenate(
        [probe_depths >= 1, probe_depths == 2, probe_depths[segments] == 2]
    ) & (match_counts > 0)
    salt_counts = (
        np.concatenate([equal_counts, larger_counts, smaller_counts]) // _LANE_LENGTH
        + 1
    )
    return (
        index_keys[should_index],
        np.concatenate([subsets, ~subsets, deletions])[should_probe],
        salt_counts[should_probe],
    )


def _compare_candidates(
    tiles_df: DataFrame, candidates_df: DataFrame, similarity: Similarity
) -> DataFrame:
    return linking.compare_tiles(
        tiles_df.join(candidates_df, "digest"), partial(_verify_pairs, similarity)
    )


def _verify_pairs(
    similarity: Similarity, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> linking.Pairs:
    """Yield the pairs that meet the Jaccard threshold and have the larger set on the left.

    Intersection sizes are computed exactly by multiplying membership matrices.
    """
    shingle_to_id, id_counter = {}, count()
    shingle_sets = [
        np.fromiter(
            map(shingle_to_id.setdefault, similarity.shingles(words), id_counter),
            np.intp,
        )
        for words in map(words_of, text.as_bytes(tile["text"]))
    ]
    sizes = np.array([len(members) for members in shingle_sets])
    shingle_ids = np.concatenate(shingle_sets)
    doc_idx = np.repeat(np.arange(len(shingle_sets)), sizes)
    is_shared = np.bincount(shingle_ids) > 1
    columns = np.where(is_shared, np.cumsum(is_shared) - 1, -1)[shingle_ids]

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(min(_MAX_MATRIX_CELLS // len(shingle_sets), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        members = np.zeros((len(shingle_sets), chunk_size), np.float32)
        members[doc_idx[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (members[left] @ members[right].T).astype(np.int64)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    ranks = sizes * len(shingle_sets) + np.arange(len(shingle_sets))
    is_match = (100 * intersection_sizes >= similarity.percent * union_sizes) & (
        ranks[left, None] > ranks[right]
    )
    left_idx, right_idx = np.nonzero(is_match)
    yield left[left_idx], right[right_idx]
