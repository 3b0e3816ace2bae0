import string

import numpy as np
import pyarrow as pa
import pytest

from roadplume.llm import learning, queries, tables, toxicity
from roadplume.llm.toxicity import TermMatrix, ToxicitySettings
from tests.builders import make_df
from tests.comparing import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, LABELS_SCHEMA, documents, generate_text

# Synthetic placeholders for toxic terms.
INSULTS = ["grobnak", "zzarf", "plonkwit"]
BASE_SETTINGS = ToxicitySettings(sparsity=0.02, dropout=0, steps=3000)


def test_class_prior_corrects_for_unlabelled_positives():
    # The term appears in 20% of the unlabelled texts and in every confirmed positive.
    is_positive = np.arange(1100) >= 1000
    term_rows = np.r_[0:200, 1000:1100]
    term_matrix = TermMatrix(term_rows, np.zeros(300, int), np.ones(300))
    for prior, probability in [(0.2, 1.0), (0.1, 0.5), (0.05, 0.25)]:
        weights, bias = toxicity.fit_positive_unlabelled(
            term_matrix, is_positive, ~is_positive, prior, BASE_SETTINGS
        )
        assert learning.sigmoid(bias + weights[0]) == pytest.approx(
            probability, abs=0.03
        )
        assert learning.sigmoid(bias) < 0.02


def test_clamping_prevents_divergence_with_overestimated_prior():
    is_positive = np.arange(1100) >= 1000
    term_rows = np.r_[0:50, 1000:1100]
    term_matrix = TermMatrix(term_rows, np.zeros(150, int), np.ones(150))
    weights, bias = toxicity.fit_positive_unlabelled(
        term_matrix, is_positive, ~is_positive, 0.3, BASE_SETTINGS
    )
    assert 0 < bias + weights[0] < 15
    assert bias < -3


def test_detects_unlabelled_toxic_texts_with_bounded_training_sample(spark, rng):
    def make_text(i: int) -> str:
        insults = rng.choices(INSULTS, k=3 * (i % 5 == 0))
        return " ".join(
            [generate_text(rng, 40), *[f"{word.upper()}!" for word in insults]]
        )

    rows = [(i, make_text(i)) for i in range(900)]
    rows += [(1001 + 5 * i, text) for i, text in enumerate(corpora.EDGE_CASE_TEXTS)]
    rows += [rows[1]] * 300 + [
        (2000, generate_text(rng, 20_000) + " zzarf" * 200),
        (None, "kaki"),
    ]
    docs_df = corpora.add_marker_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "confirmed", "score"
    )
    confirmed_df = make_df(
        spark, "doc_id bigint", [(i,) for i in [*range(0, 900, 15), 0, None, -1]]
    )
    settings = ToxicitySettings(max_confirmed=50, max_unlabelled=600)
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.train_toxicity(docs_df, confirmed_df, 0.2, settings)
    )

    corpora.assert_columns_preserved(scored_df, "confirmed")
    scores = collect_sorted_rows(scored_df, "doc_id", "score")
    assert len(scores) == len(rows)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [
        *range(0, 900, 5),
        2000,
    ]


def generate_random_words(rng, count: int, word_length: int) -> list[str]:
    return [
        "".join(rng.choices(string.ascii_lowercase, k=word_length))
        for _ in range(count)
    ]


def train_model(
    spark, toxic_texts: list[str], clean_texts: list[str], settings=ToxicitySettings()
):
    label_rows = [
        (i, 1, int(i < len(toxic_texts)))
        for i in range(len(toxic_texts) + len(clean_texts))
    ]
    docs_df = documents(spark, toxic_texts + clean_texts)
    return toxicity.train_from_labels(
        docs_df, make_df(spark, LABELS_SCHEMA, label_rows), settings
    )


def flagged_fraction(model, texts: list[str]) -> float:
    return np.mean(model.scores(pa.array(texts)).to_numpy() >= 0.5)


def test_near_duplicates_of_long_toxic_text_count_once(spark, rng):
    toxic_texts = [
        " ".join([generate_text(rng, 40), *[INSULTS[i % 3]] * 3]) for i in range(200)
    ]
    clean_texts = [generate_text(rng, 40) for _ in range(800)]
    neutral_words = generate_random_words(rng, 1500, 8)
    near_duplicates = [
        corpora.apply_random_edits(rng, " ".join(neutral_words + INSULTS[:1] * 30), 15)
        for _ in range(400)
    ]
    model = train_model(spark, toxic_texts[:150] + near_duplicates, clean_texts[:600])

    assert flagged_fraction(model, toxic_texts[150:]) == 1
    assert flagged_fraction(model, near_duplicates) == 1
    assert flagged_fraction(model, [*clean_texts[600:], " ".join(neutral_words)]) == 0


def test_learns_rare_toxic_term_among_thousands_of_frequent_terms(spark, rng):
    # Random words simulate 2,400 additional toxic terms, each appearing in 16 texts.
    term_groups = [generate_random_words(rng, 100, 4) for _ in range(24)]
    common_texts = [
        " ".join(rng.sample(words, len(words))) for words in term_groups * 16
    ]
    rare_texts = [f"{generate_text(rng, 20)} zzarf zzarf zzarf" for _ in range(30)]
    clean_texts = [generate_text(rng, 40) for _ in range(1800)]
    model = train_model(spark, common_texts + rare_texts[:12], clean_texts[:1600])

    assert flagged_fraction(model, rare_texts[12:]) == 1
    assert flagged_fraction(model, clean_texts[1600:]) == 0


def test_term_selection_uses_full_corpus_regardless_of_sample_size(spark, rng):
    common_texts = [
        " ".join([generate_text(rng, 20), *["grobnak"] * 3]) for _ in range(188)
    ]
    rare_texts = [" ".join([generate_text(rng, 20), *["zzarf"] * 3]) for _ in range(30)]
    clean_texts = [generate_text(rng, 40) for _ in range(1000)]
    duplicates = [f"{generate_text(rng, 400)} zzarf"] * 500
    settings = ToxicitySettings(max_unlabelled=100)
    model = train_model(
        spark, common_texts + rare_texts[:12], clean_texts[:800] + duplicates, settings
    )

    assert flagged_fraction(model, rare_texts[12:]) == 1
    assert flagged_fraction(model, clean_texts[800:]) == 0


def test_flags_no_documents_without_training_examples(spark):
    docs_df = documents(spark, ["a", None])
    labels_df = make_df(spark, LABELS_SCHEMA, [(0, 1, None)])
    model = toxicity.train_from_labels(docs_df, labels_df)
    assert (
        toxicity.score_toxicity(docs_df, model)
        .filter("score BETWEEN 0 AND 0.01")
        .count()
        == 2
    )
    empty_df = documents(spark, [])
    assert toxicity.score_toxicity(
        empty_df, toxicity.train_from_labels(empty_df, labels_df)
    ).isEmpty()


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(tables.read(spark, data_dir, "labels"), "doc_id")
    flag_rate_by_label = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] >= 0.88
    assert flag_rate_by_label[0] <= 0.01
