import numpy as np
import pyarrow as pa
import pytest

from roadplume.llm import learning, network, quality, queries, tables, word_vectors
from roadplume.llm.quality import QualitySettings
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, LABELS_SCHEMA, documents, generate_text


def test_words_in_the_same_contexts_get_the_same_vector(spark, monkeypatch):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "sleeps fish the",
        "we like tea",
        None,
    ] * 3
    model = word_vectors.train_word_vectors(documents(spark, texts))
    embeddings = dict(zip(model.vocabulary, model.vectors))
    assert embeddings["cat"] @ embeddings["dog"] == pytest.approx(1)
    assert (
        max(
            embeddings["cat"] @ embeddings["fish"],
            embeddings["cat"] @ embeddings["like"],
        )
        < 0.5
    )

    reordered_model = word_vectors.train_word_vectors(
        documents(spark, texts[::-1]).coalesce(1)
    )
    assert np.array_equal(reordered_model.vectors, model.vectors)

    pooled = model.pool(pa.array(["cat tea cat dog cat", ""]))
    assert pooled[0, :64] == pytest.approx(
        (4 * embeddings["cat"] + embeddings["tea"]) / 5, abs=1e-6
    )
    assert not pooled[1].any()
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 2)
    assert model.pool(pa.array(["cat tea cat dog cat", ""])) == pytest.approx(
        pooled, abs=1e-6
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < learning.sigmoid(logits)
    assert network.fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.06)


def test_network_learns_xor_and_is_calibrated():
    rng = np.random.default_rng(0)
    features = rng.uniform(0.2, 1, (31_000, 2)) * rng.choice([-1, 1], (31_000, 2))
    true_probs = np.where(features[:, 0] * features[:, 1] > 0, 0.9, 0.1)
    labels = (rng.random(len(true_probs)) < true_probs).astype(int)
    model = network.fit_network(features[:-1000], labels[:-1000])
    predicted_probs = model.probabilities(features[-1000:])
    expected_classes = true_probs[-1000:] > 0.5
    assert np.array_equal(predicted_probs > 0.5, expected_classes)
    confidence = np.maximum(predicted_probs, 1 - predicted_probs)
    excess_log_loss = 0.9 * np.log(0.9 / confidence) + 0.1 * np.log(
        0.1 / (1 - confidence)
    )
    assert excess_log_loss.mean() < 0.02


def test_classifies_text_quality_despite_edge_case_rows(spark, rng):
    def make_text(i: int) -> str:
        words = generate_text(rng, rng.randint(20, 200)).split()
        low_quality_texts = {
            0: "!! ".join(words).upper(),
            1: " ".join(words[:1] * len(words)),
        }
        return low_quality_texts.get(i % 6, " ".join(words))

    rows = [(i, make_text(i)) for i in range(600)]
    edge_case_rows = [
        (1000 + i, text) for i, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ] + [(None, "x")]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows + edge_case_rows + [rows[2]] * 200)
    docs_df = corpora.add_marker_columns(docs_df, "label", "row", "quality", "score")
    label_rows = [(i, int(i % 6 > 1)) for i in range(400)] + [
        (0, 1),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    model = quality.train_quality(
        docs_df, make_df(spark, LABELS_SCHEMA, label_rows), QualitySettings(300)
    )
    scored_df = quality.score_quality(docs_df, model)

    corpora.assert_columns_preserved(scored_df, "label", "row", "quality")
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    held_out_scores = collect_sorted_rows(
        scored_df.filter("doc_id BETWEEN 400 AND 599"), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in held_out_scores] == [
        i % 6 > 1 for i, _ in held_out_scores
    ]


def test_scores_default_to_one_half_without_training_data(spark):
    model = quality.train_quality(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert quality.score_quality(documents(spark, []), model).isEmpty()
    scored_df = quality.score_quality(documents(spark, ["a b", None]), model)
    assert collect_sorted_rows(scored_df, "score") == [(0.5,), (0.5,)]


def test_held_out_accuracy(spark, small_dir):
    scores_df = queries.quality_scores(spark, small_dir).filter("held_out")
    joined_df = scores_df.join(tables.read(spark, small_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        joined_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.97
    assert positive_rate_by_label[0] <= 0.1
