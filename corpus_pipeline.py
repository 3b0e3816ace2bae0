"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the classifiers' ``labels`` table. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import (
    jaccard_join,
    mixing,
    piece_encoding,
    quality,
    queries,
    tables,
    toxicity,
)
from roadplume.llm.piece_model import PieceModel
from roadplume.llm.pigeonhole import Similarity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Keep all documents if there are no labels."""
    docs = tables.prepare_for_text_processing(docs)
    model = toxicity.train_from_labels(docs, tables.read(spark, sf_dir, "labels"))
    scored_df = toxicity.score_toxicity(_pack_rows(docs), model)
    return scored_df.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as low quality. Keep all documents if there are no labels."""
    docs = tables.prepare_for_text_processing(docs)
    model = quality.train_quality(docs, tables.read(spark, sf_dir, "labels"))
    scored_df = quality.score_quality(_pack_rows(docs), model)
    return scored_df.filter(F.col("score") >= queries.QUALITY_THRESHOLD).select(
        "document.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group.

    Documents with no words are always kept.
    """
    similarity = Similarity(shingle_words=5, percent=80)
    return jaccard_join.drop_near_duplicates(
        tables.prepare_for_text_processing(docs), similarity
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times."""
    sizes_df = mixing.build_size_table(docs)
    plan = mixing.plan_mix(
        sizes_df, queries.source_weights(mixing.collect_source_sizes(sizes_df))
    )
    return mixing.sample_mix(docs, plan)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece token ids and flag whether the encoding round-trips."""
    docs = tables.prepare_for_text_processing(docs)
    return piece_encoding.encode_and_verify(docs, PieceModel.load()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, sf_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so scoring cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))
