"""Quality classifier: pooled random-indexing word vectors fed to a calibrated two-layer network.

Word vectors are trained unsupervised on the full corpus. Only the network is fitted on the driver,
using the pooled vectors of a bounded sample of labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.llm import learning, text
from roadplume.llm.network import Network, NetworkSettings, fit_network
from roadplume.llm.word_vectors import IndexingSettings, WordVectors, train_word_vectors


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The network is fitted on at most ``max_labelled`` hash-sampled documents."""

    max_labelled: int = 50_000
    indexing: IndexingSettings = IndexingSettings()
    network: NetworkSettings = NetworkSettings()


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network that classifies the pooled document vectors."""

    words: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        return pa.array(self.network.probabilities(self.words.pool(texts)))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_col: str = "quality",
) -> QualityModel:
    """Train a quality model on the ``text`` of all ``docs`` and 0/1 ``labels`` keyed by ``doc_id``.

    Other label values, null ids and labels without a matching document are ignored. Conflicting
    labels for an id resolve to the minimum, and identical examples are deduplicated. With no
    training examples, every text scores 0.5.
    """
    word_vectors = train_word_vectors(docs, settings.indexing)
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(label_col).alias("label")).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = learning.sample_by_id(
        valid_labels, settings.max_labelled, settings.network.seed
    )

    def embed_texts(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * word_vectors.pooled_size
        return pa.ListArray.from_arrays(offsets, word_vectors.pool(texts).ravel())

    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.select(
        text.map_texts("text", embed_texts, "array<float>").alias("row"), "label"
    )
    training_set = (
        examples.distinct()
        .orderBy(F.xxhash64("row", "label"))
        .limit(settings.max_labelled)
    )
    doc_vectors, targets = training_set.toArrow().columns
    features = (
        pc.list_flatten(doc_vectors).to_numpy().reshape(-1, word_vectors.pooled_size)
    )
    return QualityModel(
        word_vectors, fit_network(features, targets.to_numpy(), settings.network)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is high quality.

    Null text is treated as empty, and texts with no words get the network's score for a zero vector.
    Each row is scored independently.
    """
    return docs.withColumn("score", text.map_texts(text_col, model.scores, "double"))
