import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from roadplume.llm import mixing, queries
from tests.builders import make_df
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    sizes = {"a": 1, "b": 10, "c": 89, None: 0, "unwanted": 5}
    weights = {"a": 1, "b": 1, "c": 2, None: 3}
    expected = {"a": 3, "b": 30, "c": 67, None: 0, "unwanted": 0}
    assert mixing.allocate_capped_targets(sizes, weights, 100, 3) == expected
    assert mixing.allocate_capped_targets({"a": 2}, {"a": 1}, 100, 3) == {"a": 6}


def test_source_weights_are_assigned_in_code_point_order_with_null_last():
    weights = queries.source_weights([None, "😀", "\uffff", "b", "B", ""])
    assert weights == {"": 1, "B": 2, "b": 3, "\uffff": 1, "😀": 2, None: 3}


def test_sampling_rates_are_exponentially_tilted_and_meet_targets(spark, small_dir):
    mix_pdf = queries.source_mix(spark, small_dir).toArrow().to_pandas()
    mix_pdf = mix_pdf.merge(pq.read_table(f"{small_dir}/documents.parquet").to_pandas())
    assert list(mix_pdf["size"]) == [
        len(re.findall(r"[^\x20\x09-\x0D]+", text)) for text in mix_pdf.text
    ]
    assert mix_pdf.groupby("source").target.first().sum() == pytest.approx(
        mix_pdf["size"].sum()
    )
    assert ((mix_pdf.copies - mix_pdf.rate).abs() < 1).all()
    assert mix_pdf.copies.between(0, 3).all()
    for _, source_pdf in mix_pdf.groupby("source"):
        target = source_pdf.target.iloc[0]
        unclipped_pdf = source_pdf[source_pdf.rate.between(1e-9, 2.99)]
        assert (source_pdf.rate * source_pdf["size"]).sum() == pytest.approx(
            target, rel=1e-3
        )
        assert abs(source_pdf.taken.sum() - target) <= source_pdf["size"].max() / 2
        multipliers = unclipped_pdf.rate.map(math.log) / unclipped_pdf["size"]
        assert multipliers.max() - multipliers.min() < 1e-12


def test_sampling_handles_edge_cases_and_ignores_row_order(spark, rng):
    rows = [(i, "w " * rng.randint(1, 60), None, "hot") for i in range(900)]
    rows += [
        (1000 + i, text, None, None) for i, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ]
    rows += [(None, "no id", None, "small"), *[(5000, "twice over", None, "small")] * 2]
    rows += [(6000, None, None, "wordless"), (7000, "left out", None, "unweighted")]
    weights = {"hot": 1, None: 1, "small": 1, "wordless": 1}

    def sample_rows(input_rows) -> Counter:
        docs_df = make_df(spark, DOCUMENTS_SCHEMA, input_rows)
        docs_df = corpora.add_marker_columns(
            docs_df, "size", "copies", "mix", "document"
        )
        plan = mixing.plan_mix(mixing.build_size_table(docs_df), weights, volume=0.5)
        sampled_df = mixing.sample_mix(docs_df, plan)
        assert sampled_df.columns == docs_df.columns
        corpora.assert_columns_preserved(
            sampled_df, "size", "copies", "mix", "document"
        )
        return Counter(row[:4] for row in sampled_df.collect())

    sample_counts = sample_rows(rows)
    assert sample_counts == sample_rows(rows[::-1])
    assert [sample_counts[row] for row in rows[-5:]] == [3, 6, 6, 1, 0]
    assert [sample_counts[row] for row in rows[900:905]] == [1, 1, 1, 3, 3]

    def count_words(row_counts: Counter) -> int:
        return sum(
            n * len((row[1] or "").encode().split()) for row, n in row_counts.items()
        )

    assert abs(count_words(sample_counts) - count_words(Counter(rows)) / 2) <= 30


def test_max_copies_of_one_only_downsamples(spark):
    docs_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, "w " * (1 + i % 9), None, "a") for i in range(450)],
    )
    sizes_df = mixing.build_size_table(docs_df)
    plan = mixing.plan_mix(sizes_df, {"a": 1}, volume=0.1, max_copies=1)
    max_copies, sampled_size = (
        plan.apply(sizes_df).selectExpr("max(copies)", "sum(copies * size)").first()
    )
    assert (max_copies, sampled_size) == (1, pytest.approx(225, abs=4.5))


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert mixing.sample_mix(
        docs_df, mixing.plan_mix(mixing.build_size_table(docs_df), {})
    ).isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(1, "a", None, "x"), (2, "b", None, "y")]
    )
    with pytest.raises(ValueError, match="at most 1 sources"):
        mixing.collect_source_sizes(mixing.with_sizes(docs_df))
