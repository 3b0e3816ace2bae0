import pyarrow.parquet as pq

import corpus_pipeline
from roadplume import storage
from roadplume.llm import tables
from tests.builders import arrow, make_df
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, LABELS_SCHEMA


def test_each_stage_transforms_previous_stage_output(spark, small_dir):
    edge_cases_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*enumerate(corpora.EDGE_CASE_TEXTS, 10**6), (None, "no id")] * 2,
    )
    docs_df = tables.read(spark, small_dir, "documents").unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    conflicting_cols = ("score", "document", "size", "copies", "component_id")
    docs_df = storage.materialize(
        corpora.add_marker_columns(docs_df, *conflicting_cols), "documents"
    )
    labels_pdf = tables.read(spark, small_dir, "labels").toArrow().to_pandas()

    input_cols = docs_df.columns
    outputs = {"start": docs_df.toArrow().to_pandas()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = storage.materialize(stage(spark, docs_df, small_dir), name)
        outputs[name] = docs_df.toArrow().to_pandas()
        corpora.assert_columns_preserved(docs_df, *conflicting_cols)
        assert name == "sentencepiece" or docs_df.columns == input_cols

    def get_retention_rate(previous_stage: str, stage: str, condition: str) -> float:
        doc_ids = labels_pdf.query(condition).doc_id
        return (
            doc_ids[doc_ids.isin(outputs[previous_stage].doc_id)]
            .isin(outputs[stage].doc_id)
            .mean()
        )

    assert get_retention_rate("start", "toxicity", "toxic == 0") >= 0.99
    assert get_retention_rate("start", "toxicity", "toxic == 1") <= 0.3
    assert get_retention_rate("toxicity", "quality", "quality == 1") >= 0.99
    assert get_retention_rate("toxicity", "quality", "quality == 0") <= 0.05

    filtered_pdf, deduplicated_pdf = (
        outputs[name].query("doc_id < 1e6") for name in ("quality", "near_duplicates")
    )
    assert deduplicated_pdf.text.is_unique
    assert (
        0.9 * filtered_pdf.text.nunique()
        < len(deduplicated_pdf)
        < filtered_pdf.text.nunique()
    )
    assert set(outputs["mixing"].query("doc_id < 1e6").doc_id.value_counts()) == {
        1,
        2,
        3,
    }
    assert set(outputs["mixing"].doc_id.dropna()) < set(
        outputs["near_duplicates"].doc_id.dropna()
    )
    assert len(outputs["sentencepiece"]) == len(outputs["mixing"])
    assert outputs["sentencepiece"].round_trip.all()


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    pq.write_table(arrow(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    pq.write_table(arrow(LABELS_SCHEMA, []), tmp_path / "labels.parquet")
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
    assert result_df.isEmpty()
