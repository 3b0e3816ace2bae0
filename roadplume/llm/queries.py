"""Queries that run each corpus operator on its full input table with production settings."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadplume.llm import (
    embedding_dedup,
    jaccard_join,
    language,
    mixing,
    piece_encoding,
    quality,
    sharding,
    tables,
    toxicity,
    url_filter,
)
from roadplume.llm.piece_model import PieceModel
from roadplume.llm.pigeonhole import Similarity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
SHARD_COUNT = 24
SOURCE_WEIGHTS = (1, 2, 3)
# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages using a model trained without the held-out documents."""
    docs = tables.read_documents(spark, data_dir).withColumn(
        "held_out", tables.held_out()
    )
    model = language.train_language_model(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "languages")


def source_weights(sources: Iterable[mixing.Source]) -> dict[mixing.Source, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    sorted_sources = sorted(sources, key=lambda source: (source is None, source))
    return {
        s: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, s in enumerate(sorted_sources)
    }


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copies and words sampled per document for a mix the same size as the corpus."""
    doc_sizes = mixing.build_size_table(tables.read_documents(spark, data_dir))
    plan = mixing.plan_mix(
        doc_sizes, source_weights(mixing.collect_source_sizes(doc_sizes))
    )
    return plan.apply(doc_sizes).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 85% over 4-word shingles."""
    docs = tables.read_documents(spark, data_dir)
    return jaccard_join.link_documents(docs, Similarity(shingle_words=4, percent=85))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out documents."""
    docs = tables.read_documents(spark, data_dir)
    labels = tables.read(spark, data_dir, "labels").filter(~tables.held_out())
    model = toxicity.train_from_labels(docs.filter(~tables.held_out()), labels)
    return _select_predictions(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = tables.read_documents(spark, data_dir)
    labels = tables.read(spark, data_dir, "labels").filter(~tables.held_out())
    return _select_predictions(
        quality.score_quality(docs, quality.train_quality(docs, labels)),
        QUALITY_THRESHOLD,
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether they round-trip to the same text."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "text")
    return piece_encoding.encode_and_verify(docs, PieceModel.load(model_path)).drop(
        "text"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    search_settings = embedding_dedup.VectorSearchSettings(threshold=0.93)
    vectors = tables.read(spark, data_dir, "embeddings")
    return embedding_dedup.link_vectors(vectors, search_settings, group_col="label")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``. Unmatched pages are allowed."""
    pages = tables.read(spark, data_dir, "pages").select("page_id", "url")
    verdicts = url_filter.apply_url_rules(
        pages, url_filter.create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 size-balanced shards with each document's position and checksum."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = tables.read(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    sharded_docs = sharding.assign_shards(docs, SHARD_COUNT)
    sharded_docs = sharded_docs.withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}
    )
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", tables.held_out().alias("held_out"), "score", predicted
    )
