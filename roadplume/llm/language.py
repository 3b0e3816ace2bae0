"""Language identification for texts that may mix several languages.

Training counts hashed byte n-grams per language over the whole corpus. A text is then modelled as
a mixture in which every word comes from one language, with a likelihood based on its n-grams.
Expectation-maximisation estimates the proportions. Languages are added greedily in descending order
of proportion while each improves the log-likelihood by more than a penalty (after Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents", 2014).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout, text
from roadplume.llm.text import Words

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_BYTES = (2, 3, 4)
_MULTIPLIER = np.uint32(0x9E3779B1)
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
# Smoothing weight of the background n-gram distribution shared by all languages.
_LOANWORD_RATE = 0.02
# Cap on the likelihood ratio between two languages for a single word.
_MAX_WORD_ODDS = 1e4
_EM_STEPS = 10
_RESULT_SCHEMA = "struct<lang_pred:string, score:double, languages:array<struct<lang:string, share:double>>>"


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` and the log probability of each n-gram bucket per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def word_likelihoods(self, words: Words) -> np.ndarray:
        """Return (languages, words) likelihoods, relative to each word's most likely language."""
        buckets, sizes = _hash_ngrams(words.vocabulary)
        position_log_probs = sum(
            self.log_probabilities.take(row, axis=0) for row in buckets
        )
        word_log_probs = np.add.reduceat(
            position_log_probs, np.cumsum(sizes) - sizes
        ).T.copy()
        # Rescale because every byte is counted once for each n-gram length.
        log_ratios = (word_log_probs - word_log_probs.max(axis=0)) / len(_NGRAM_BYTES)
        return np.exp(np.maximum(log_ratios, -math.log(_MAX_WORD_ODDS))).take(
            words.codes, axis=1
        )


def train_language_model(
    docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Train on the full text of each document, ignoring rows with a null text or language.

    The model uses 512 KiB per language. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.filter(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        text.sanitize_text(text_col).alias("text"),
    )
    subtotals_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, bucket int, grams bigint"
    )
    totals_df = subtotals_df.groupBy("lang", "bucket").agg(
        F.sum("grams").alias("grams")
    )
    totals_df = storage.materialize(totals_df, "language-grams")
    language_rows = (
        totals_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {lang_col} holds more than {MAX_LANGUAGES} languages."
        )
    languages = tuple(sorted(row.lang for row in language_rows))
    if not languages:
        return LanguageModel((), np.zeros((_BUCKETS, 0), np.float32))

    table = totals_df.toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    language_idx = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[language_idx, table["bucket"].to_numpy()] = table["grams"].to_numpy()
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = (frequencies.mean(axis=0) + 1 / _BUCKETS) / 2
    smoothed = (1 - _LOANWORD_RATE) * frequencies + _LOANWORD_RATE * background
    return LanguageModel(languages, np.log(smoothed).T.astype(np.float32, order="C"))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 3.0,
    text_col: str = "text",
) -> DataFrame:
    """Add ``languages``, the primary language ``lang_pred``, and its ``score`` from 0 to 1.

    ``languages`` lists the selected languages with their shares of the words, sorted by descending
    share and then by name. Each additional language must improve the log-likelihood by more than
    ``penalty * log(1 + words)``. ``score`` is the primary language's share times the probability
    that the best single language is among those selected, which is lower for short or ambiguous
    texts.

    If the text is null or has no letters, or the model has no languages, the result is ``und``,
    score 0 and an empty list. Long texts are not truncated. Each row is classified independently.
    """
    batch_bytes = 4 * text.BATCH_BYTES // max(len(model.languages), 4)
    temp_col = layout.unique_column_name(docs, "mixture")
    identify = partial(_identify_batch, model=model, penalty=penalty)
    mixture = text.map_texts(text_col, identify, _RESULT_SCHEMA, batch_bytes)
    result_columns = {
        field: F.col(temp_col)[field] for field in ("lang_pred", "score", "languages")
    }
    return docs.withColumn(temp_col, mixture).withColumns(result_columns).drop(temp_col)


def _hash_ngrams(vocabulary: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash buckets for each n-gram length, and the number of positions in each word.

    Each word is prefixed with a space, and its trailing n-grams are padded with spaces.
    """
    data = b" " + b"   ".join(text.as_bytes(vocabulary)) + b"   "
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=1)
    windows = windows[(windows & 0xFFFF) != int.from_bytes(b"  ")]
    buckets = [
        ((windows & (256**n - 1)) * _MULTIPLIER) >> (32 - _BUCKET_BITS)
        for n in _NGRAM_BYTES
    ]
    return buckets, pc.binary_length(vocabulary).to_numpy() + 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_BUCKETS)
            for text_batch in text.iter_text_batches(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = Words.of_letters(text_batch)
                buckets, sizes = _hash_ngrams(words.vocabulary)
                weights = np.repeat(np.bincount(words.codes).astype(float), sizes)
                counts += sum(np.bincount(row, weights, _BUCKETS) for row in buckets)
            nonzero_buckets = np.flatnonzero(counts).astype(np.int32)
            ngram_counts = counts[nonzero_buckets].astype(np.int64)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(nonzero_buckets)),
                    "bucket": nonzero_buckets,
                    "grams": ngram_counts,
                }
            )


def _identify_batch(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    labels = np.array([*model.languages, UNDETERMINED], object)
    shares = np.zeros((len(texts), len(labels)))
    confidence = np.zeros(len(texts))
    has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letters.any():
        words = Words.of_letters(texts.filter(has_letters))
        likelihoods = model.word_likelihoods(words)
        mixture = select_mixture(likelihoods, words.lengths, penalty)
        monolingual_loglik = np.add.reduceat(
            np.log(likelihoods), words.offsets[:-1], axis=1, dtype=float
        )
        odds = np.exp(monolingual_loglik - monolingual_loglik.max(axis=0))
        shares[has_letters, :-1] = mixture.T
        confidence[has_letters] = (odds * (mixture > 0)).sum(axis=0) / odds.sum(axis=0)

    order = np.argsort(-shares, axis=1, kind="stable")
    shares = np.take_along_axis(shares, order, axis=1)
    is_selected = shares > 0
    entries = pa.StructArray.from_arrays(
        [pa.array(labels[order[is_selected]], pa.string()), shares[is_selected]],
        ["lang", "share"],
    )
    offsets = np.concatenate([[0], np.cumsum(is_selected.sum(axis=1))])
    columns = {
        "lang_pred": pa.array(
            labels[np.where(is_selected[:, 0], order[:, 0], -1)], pa.string()
        ),
        "score": np.minimum(shares[:, 0] * confidence, 1.0),
        "languages": pa.ListArray.from_arrays(offsets, entries),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def select_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Select languages by penalised log-likelihood and return their proportions in each text.

    ``likelihoods`` has shape (languages, words), and ``word_counts`` has one entry per text. The
    result has shape (languages, texts), with 0 for unselected languages.
    """
    language_count = len(likelihoods)
    text_count = len(word_counts)
    uniform_shares = np.full((language_count, text_count), 1 / language_count)
    full_shares, full_loglik = _expectation_maximisation(
        likelihoods, word_counts, uniform_shares
    )
    ranks = np.argsort(np.argsort(-full_shares, axis=0, kind="stable"), axis=0)

    best_shares = (ranks == 0).astype(float)
    best_loglik = _log_likelihood(likelihoods, word_counts, best_shares)
    min_gain = penalty * np.log1p(word_counts)
    is_active = np.ones(text_count, bool)
    for size in range(2, language_count + 1):
        # No subset fits better than the full mixture, so most texts can stop early.
        is_active &= full_loglik > best_loglik + min_gain
        if not is_active.any():
            break
        initial_shares = np.where(ranks < size, full_shares, 0)[:, is_active]
        trial_shares, trial_loglik = _expectation_maximisation(
            likelihoods[:, np.repeat(is_active, word_counts)],
            word_counts[is_active],
            initial_shares,
        )
        is_better = trial_loglik > (best_loglik + min_gain)[is_active]
        is_active[is_active] = is_better
        best_shares[:, is_active], best_loglik[is_active] = (
            trial_shares[:, is_better],
            trial_loglik[is_better],
        )
    return best_shares


def _expectation_maximisation(
    likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted proportions and their log-likelihood; proportions starting at 0 stay 0."""
    starts = np.cumsum(word_counts) - word_counts
    for _ in range(_EM_STEPS):
        responsibilities = _joint_likelihoods(likelihoods, word_counts, shares)
        responsibilities /= responsibilities.sum(axis=0)
        shares = np.add.reduceat(responsibilities, starts, axis=1).astype(float)
        shares /= shares.sum(axis=0)
        # Flush tiny proportions to zero to avoid slow denormal arithmetic.
        shares[shares < 1e-12] = 0
    return shares, _log_likelihood(likelihoods, word_counts, shares)


def _log_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    word_loglik = np.log(
        _joint_likelihoods(likelihoods, word_counts, shares).sum(axis=0)
    )
    return np.add.reduceat(
        word_loglik, np.cumsum(word_counts) - word_counts, dtype=float
    )


def _joint_likelihoods(
    likelihoods: np.ndarray, word_counts: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    return np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihoods
