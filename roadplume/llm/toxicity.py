"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Unlabelled text is a mixture of clean and toxic documents. Given the class prior, the negative-class
risk can be estimated as the loss on the unlabelled data minus the prior-weighted loss on the
confirmed positives. A flexible model can drive that estimate below zero by overfitting, so it is
clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative
risk estimator", 2017).

The model is a weighted lexicon of words and word prefixes. Weights are non-negative, so no term is
evidence that a text is clean. Term counts are normalised by length, because a term is more likely
to occur by chance in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout, learning, near_copies, text
from roadplume.llm.text import Words

_PREFIX_LENGTHS = (5, 7)
_MIN_PRIOR = 1e-6
# Minimum log-likelihood ratio to select a term; a few terms per thousand reach it by chance.
_MIN_EVIDENCE = 3.5
_MAX_STRENGTH = 3.0


class TermMatrix(NamedTuple):
    """Row-sorted COO document-term matrix: entry ``(owners[i], terms[i])`` is ``strengths[i]``."""

    owners: np.ndarray
    terms: np.ndarray
    strengths: np.ndarray


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the toxicity classifier.

    Fitting uses at most ``max_confirmed`` and ``max_unlabelled`` texts, sampled by hash; term
    selection uses all texts. ``sparsity`` is the L1 penalty, in units of one document's loss.
    ``dropout`` is the fraction of matrix entries masked at each step, so the model learns to
    classify a text from a subset of its terms.
    """

    max_confirmed: int = 20_000
    max_unlabelled: int = 40_000
    sparsity: float = 0.2
    dropout: float = 0.4
    steps: int = 400
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log-odds are ``bias`` plus the weighted sum of term strengths."""

    terms: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        lexicon = pa.array(self.terms, texts.type)
        doc_indices, term_ids, strengths = _build_term_matrix(
            Words.of_letters(texts), lexicon
        )
        weighted_sums = np.bincount(
            doc_indices, self.weights[term_ids] * strengths, len(texts)
        )
        return pa.array(learning.sigmoid(self.bias + weighted_sums))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on ``docs``, using those with a ``doc_id`` in ``confirmed`` as the toxic examples.

    Each group of exact or near-duplicate texts counts once, and ``prior`` is the toxic fraction
    after this deduplication. Null texts are treated as empty and rows with a null id are dropped.
    Every term associated with toxicity is fitted. Without confirmed documents, the model predicts
    the prior for every text.
    """
    docs = _with_digests(docs)
    texts = _deduplicate_texts(
        docs, confirmed.select("doc_id", F.lit(1).alias("toxic"))
    )
    return _train(docs, texts, prior, settings)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train like ``train_toxicity`` from a random sample labelled ``toxic`` 0 or 1 by ``doc_id``.

    Negative labels are used only to estimate the prior, where each duplicate group also counts
    once. Other label values and labels without a matching document are ignored.
    """
    docs = _with_digests(docs)
    texts = _deduplicate_texts(docs, labels.filter("toxic IN (0, 1)"))
    (prior,) = texts.filter("leads").agg(F.avg("toxic")).first()
    return _train(docs, texts, prior or 0.0, settings)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    A null or empty text gets the model's lowest score. Rows are scored independently.
    """
    return docs.withColumn("score", text.map_texts(text_col, model.scores, "double"))


def fit_positive_unlabelled(
    matrix: TermMatrix,
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the non-negative PU risk under logistic loss.

    ``positive`` and ``unlabelled`` give each text's weight in the two samples; a text may be in
    both. Texts are grouped by their lowest term id and each group is clamped separately, so that
    sampling noise in one cannot offset errors in another. The gradient is reversed for groups with
    negative risk, which downweights terms that positive examples share by chance.
    """
    doc_indices, term_ids, _ = matrix
    term_count = term_ids.max(initial=0) + 1
    groups = np.full(len(positive), term_count)
    np.minimum.at(groups, doc_indices, term_ids)
    pos_coeffs = prior * positive / positive.sum()
    neg_coeffs = unlabelled / unlabelled.sum() - pos_coeffs
    penalty = settings.sparsity * max(prior / positive.sum(), 1 / unlabelled.sum())
    weights = np.zeros(term_count)
    bias = np.log([prior / (1 - prior)])
    optimiser = learning.Adam([weights, bias])
    rng = np.random.default_rng(settings.seed)
    for step in range(settings.steps):
        strengths = matrix.strengths * (rng.random(len(term_ids)) >= settings.dropout)
        logits = bias + np.bincount(
            doc_indices, weights[term_ids] * strengths, len(positive)
        )
        probs = learning.sigmoid(logits)
        neg_risks = np.bincount(groups, neg_coeffs * np.logaddexp(0, logits))
        logit_grad = neg_coeffs * probs * np.sign(neg_risks)[groups] - pos_coeffs * (
            1 - probs
        )
        grad = (
            np.bincount(term_ids, logit_grad[doc_indices] * strengths, len(weights))
            + penalty
        )
        optimiser.step([grad, logit_grad.sum()], 0.1 * (1 - step / settings.steps))
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _with_digests(docs: DataFrame) -> DataFrame:
    valid_docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", text.sanitize_text("text").alias("text")
    )
    return valid_docs.withColumn("digest", F.xxhash64("text"))


def _deduplicate_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with ``doc_id``, ``copies``, the ``toxic`` label and ``leads``.

    ``leads`` marks near-duplicate representatives, preferring toxic, then clean, then unlabelled.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    keyed = docs.select(
        "doc_id", "digest", near_copies.band_keys("text").alias("bands")
    )
    texts = (
        keyed.join(doc_labels, "doc_id", "left")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.max("toxic").alias("toxic"),
            F.first("bands").alias("bands"),
        )
    )
    marked = near_copies.mark_representatives(
        storage.materialize(texts, "toxicity-keys"), F.col("toxic")
    )
    return storage.materialize(marked, "toxicity-texts")


def _train(
    docs: DataFrame, texts: DataFrame, prior: float, settings: ToxicitySettings
) -> ToxicityModel:
    prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
    terms = _select_terms(docs, texts, prior)
    if not terms:
        return ToxicityModel([], np.zeros(0), float(np.log(prior / (1 - prior))))

    def extract_features(batch: pa.Array) -> pa.Array:
        matrix = _build_term_matrix(
            Words.of_letters(batch), pa.array(terms, batch.type)
        )
        entries = pa.StructArray.from_arrays(
            [matrix.terms, matrix.strengths], ["term", "strength"]
        )
        return pa.ListArray.from_arrays(
            matrix.owners.searchsorted(range(len(batch) + 1)), entries
        )

    features = text.map_texts(
        "text", extract_features, "array<struct<term:bigint, strength:double>>"
    )
    examples = docs.select("digest", features.alias("row")).dropDuplicates(["digest"])
    examples = storage.materialize(
        examples.join(texts.filter("leads"), "digest"), "toxicity-rows"
    )
    weights, bias = fit_positive_unlabelled(
        *_draw_sample(examples, settings), prior, settings
    )
    nonzero_ids = np.flatnonzero(weights)
    return ToxicityModel(
        [terms[term_id] for term_id in nonzero_ids], weights[nonzero_ids], bias
    )


def _draw_sample(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[TermMatrix, np.ndarray, np.ndarray]:
    """Sample training texts and return their term matrix and positive and unlabelled weights.

    Texts without terms have identical features, so a single, proportionally weighted final row
    represents them all. This reserves the whole sample for texts that have terms.
    """
    is_empty = F.size("row") == 0
    samples = []
    empty_weights = []
    populations = examples.filter("toxic = 1"), examples
    for population, limit in zip(
        populations, (settings.max_confirmed, settings.max_unlabelled)
    ):
        n_empty, n_nonempty = population.agg(
            F.count_if(is_empty), F.count_if(~is_empty)
        ).first()
        sample = learning.sample_by_id(
            population.filter(~is_empty), limit, settings.seed
        )
        samples.append(sample.select("digest", "row").toArrow())
        empty_weights.append(
            n_empty * len(samples[-1]) / n_nonempty if n_nonempty else n_empty
        )

    combined = pa.concat_tables(samples)
    digests, first_indices = np.unique(combined["digest"].to_numpy(), return_index=True)
    rows = combined["row"].take(first_indices).combine_chunks()
    matrix = TermMatrix(
        *map(np.asarray, [rows.value_parent_indices(), *rows.flatten().flatten()])
    )
    sample_masks = [np.isin(digests, sample["digest"].to_numpy()) for sample in samples]
    return matrix, *map(np.append, sample_masks, empty_weights)


def _with_sample_weights(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return all rows of representative texts with ``confirmed`` and ``unlabelled`` weights.

    Exact duplicates share a total weight of 1. Only texts with non-default weights are joined, as
    that table is often small enough to broadcast.
    """
    overrides = texts.filter("NOT leads OR copies > 1 OR toxic = 1")
    overrides = overrides.selectExpr("digest", "int(leads) / copies AS share", "toxic")
    overrides = storage.materialize(overrides, "toxicity-shares")
    joined = layout.lookup_join(docs, overrides, ["digest"], "doc_id").fillna(
        {"share": 1, "toxic": 0}
    )
    weighted = joined.filter("share > 0")
    return weighted.selectExpr(
        "text", "share * toxic AS confirmed", "share AS unlabelled"
    )


def _select_terms(docs: DataFrame, texts: DataFrame, prior: float) -> list[str]:
    """Select toxic terms by a likelihood-ratio test of positive vs. overall document frequency."""
    n_toxic, n_total = (
        texts.filter("leads").selectExpr("sum(toxic)", "count(*)").first()
    )
    if not n_toxic:
        return []
    weighted = _with_sample_weights(docs, texts)
    subtotals = weighted.mapInArrow(
        _count_terms, "term string, confirmed double, unlabelled double"
    )
    counts = subtotals.groupBy("term").sum().toDF("term", "in_toxic", "in_any")
    # The weights sum to integers; round to remove order-dependent floating-point error.
    toxic_freq = F.rint("in_toxic")
    total_freq = F.rint("in_any") + 0.5
    pooled_rate = (toxic_freq + total_freq) / (n_toxic + n_total)
    toxic_rate = toxic_freq / n_toxic
    base_rate = total_freq / n_total
    llr = toxic_freq * F.log(toxic_rate / pooled_rate) + total_freq * F.log(
        base_rate / pooled_rate
    )
    # P(toxic | term), by Bayes' rule.
    precision = prior * toxic_rate / base_rate
    selected = counts.filter(
        (llr >= _MIN_EVIDENCE) & (precision >= prior + (1 - prior) / 4)
    )
    return [row.term for row in selected.orderBy(llr.desc(), "term").collect()]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.iter_row_batches(batches):
        words = Words.of_letters(batch["text"])
        terms = pa.concat_arrays(_term_forms(words.vocabulary)).drop_null().unique()
        doc_indices, term_ids, _ = _build_term_matrix(words, terms)
        counts = {
            name: np.bincount(
                term_ids, np.asarray(batch[name])[doc_indices], len(terms)
            ).astype(float)
            for name in ("confirmed", "unlabelled")
        }
        yield pa.record_batch({"term": terms, **counts})


def _term_forms(vocabulary: pa.Array) -> list[pa.Array]:
    """Return the words and their hyphen-terminated prefixes, null where a word is too short."""
    forms = [vocabulary]
    lengths = pc.utf8_length(vocabulary)
    for prefix_length in _PREFIX_LENGTHS:
        prefixes = pc.utf8_replace_slice(vocabulary, prefix_length, 2**31, "-")
        forms.append(
            pc.if_else(pc.greater_equal(lengths, prefix_length), prefixes, None)
        )
    return forms


def _build_term_matrix(words: Words, terms: pa.Array) -> TermMatrix:
    word_to_doc, pairs = words.owners, []
    for forms in _term_forms(words.vocabulary):
        term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()[words.codes]
        matches = np.flatnonzero(term_ids >= 0)
        pairs.append(word_to_doc[matches] * len(terms) + term_ids[matches])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    doc_indices, term_ids = np.divmod(pairs, max(len(terms), 1))
    # Normalise by length: one occurrence has strength about 1 in a sentence and 0.5 in 200 words.
    strengths = counts * 8 / np.sqrt(words.lengths[doc_indices] + 50)
    return TermMatrix(doc_indices, term_ids, np.minimum(strengths, _MAX_STRENGTH))
