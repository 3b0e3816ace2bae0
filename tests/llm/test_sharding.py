import re
import zlib
from collections import Counter

import pyarrow.parquet as pq

from roadplume.llm import queries, queries_sql, sharding
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, documents


def test_shards_are_balanced_by_byte_size(spark):
    docs_df = documents(spark, [None, "é" * 6, "", "x" * 28, "abcd", "abcd"])
    assert collect_sorted_rows(
        sharding.assign_shards(docs_df, 3), "doc_id", "size", "shard", "slot"
    ) == [
        (0, 8, 0, 0),
        (1, 20, 0, 1),
        (2, 8, 1, 0),
        (3, 36, 1, 1),
        (4, 12, 2, 0),
        (5, 12, 2, 1),
    ]


def test_edge_case_and_duplicate_rows_are_written_with_contiguous_slots(
    spark, rng, tmp_path
):
    rows = [(rng.randrange(-50, 50), "x" * rng.randrange(3000)) for _ in range(300)]
    rows += [(None, "no id"), (2**63 - 1, None), *[(7, "again")] * 40]
    rows += enumerate(corpora.EDGE_CASE_TEXTS)
    docs_df = corpora.add_marker_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "id_range", "a.b", "slot"
    )
    sharding.write_shards(sharding.assign_shards(docs_df, 5), str(tmp_path / "shards"))

    output_df = spark.read.parquet(str(tmp_path / "shards"))
    corpora.assert_columns_preserved(output_df, "id_range", "a.b")
    output_rows = collect_sorted_rows(
        output_df, "shard", "slot", "size", "doc_id", "text"
    )
    assert Counter(row[3:] for row in output_rows) == Counter(rows)
    ids = [row[3] for row in output_rows]
    assert ids == [None, *sorted(ids[1:])]
    target_bytes = sum(row[2] for row in output_rows) / 5
    for shard in range(5):
        shard_rows = [row for row in output_rows if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row[2] for row in shard_rows) - target_bytes) <= 70_008


def test_empty_input_returns_no_shards(spark):
    assert sharding.assign_shards(documents(spark, []), 4).isEmpty()


def test_manifest_matches_reference_sql_without_python_udfs(spark, small_dir):
    manifest_df = queries.document_shards(spark, small_dir)
    assert not re.search(
        "Python|Arrow|RDD|SinglePartition", corpora.get_physical_plan(manifest_df)
    )
    expected = corpora.run_sql_on_table(
        small_dir, "documents", queries_sql.DOCUMENT_SHARDS
    )
    assert_same_rows(manifest_df.select(expected.column_names), expected)
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    checksums = sorted(
        (doc["doc_id"], zlib.crc32(doc["text"].encode())) for doc in docs
    )
    assert collect_sorted_rows(manifest_df, "doc_id", "text_crc32") == checksums
