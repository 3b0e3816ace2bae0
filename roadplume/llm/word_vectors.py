"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every word has a sparse random index vector. Its word vector is the sum, over the whole corpus, of
the index vectors of its neighbours, rotated by their offset to encode word order. Partial sums from
different tasks are merged by addition. Case and punctuation are preserved. Out-of-vocabulary words
map to their word shape, such as ``Aa,`` or ``A!!``, so that rare words also get a useful vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadplume.llm import text
from roadplume.llm.text import Words

_MAX_WORD_BYTES = 64
_SHAPE_BUCKETS = 2**11
# (pattern, replacement) pairs that reduce a word to its shape.
_SHAPES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "0"),
)
_INDEX_ENTRIES = 4
_WORDS_AT_ONCE = 2**14
_SYMBOLS_PER_BATCH = 2**11


@dataclass(frozen=True)
class IndexingSettings:
    """Settings to embed the top ``vocabulary_size`` words using ``window`` words on each side."""

    vocabulary_size: int = 2**14
    dimensions: int = 64
    window: int = 1
    seed: int = 0


@dataclass(frozen=True)
class WordVectors:
    """Embedding table: one unit or zero vector per vocabulary word, then one per shape bucket."""

    vocabulary: list[str]
    vectors: np.ndarray

    @property
    def pooled_size(self) -> int:
        """The number of columns that ``pool`` returns."""
        return self.vectors.shape[1] + 4

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool each full text into one feature vector, all zeros if it has no words.

        The features are the mean word vector, its norm, the mean cosine similarity of adjacent
        words and the type-token ratio (both indicate repetition), and the log word count.
        """
        words = Words.between_spaces(texts)
        symbol_ids = _get_symbol_ids(words, self.vocabulary)
        offsets = words.offsets
        pooled = np.zeros((len(texts), self.pooled_size), np.float32)
        for row in np.flatnonzero(words.lengths):
            doc_start = offsets[row]
            doc_end = offsets[row + 1]
            count = words.lengths[row]
            vector_sum, cosine_sum = 0.0, 0.0
            for start in range(doc_start, doc_end, _WORDS_AT_ONCE):
                chunk = self.vectors[
                    symbol_ids[start : min(start + _WORDS_AT_ONCE + 1, doc_end)]
                ]
                vector_sum += chunk[:_WORDS_AT_ONCE].sum(axis=0)
                cosine_sum += np.vdot(chunk[:-1], chunk[1:])
            n_distinct = len(text.distinct(words.codes[doc_start:doc_end]))
            summary = np.array([np.linalg.norm(vector_sum), cosine_sum, n_distinct])
            pooled[row] = np.concatenate(
                [vector_sum / count, summary / count, [np.log1p(count)]]
            )
        return pooled


def train_word_vectors(
    docs: DataFrame,
    settings: IndexingSettings = IndexingSettings(),
    text_col: str = "text",
) -> WordVectors:
    """Train word vectors from co-occurrences in the full texts, treating null texts as empty.

    Only the result is collected to the driver. Its size depends on ``settings``: 4.5 MiB by default.
    """
    texts = docs.select(text.sanitize_text(text_col).alias("text"))
    counts = (
        texts.mapInArrow(_count_words, "word string, uses bigint")
        .groupBy("word")
        .sum("uses")
    )
    top_words = counts.orderBy(F.desc("sum(uses)"), "word").limit(
        settings.vocabulary_size
    )
    vocabulary = [row.word for row in top_words.collect()]

    subtotals = texts.mapInArrow(
        lambda batches: _sum_contexts(batches, vocabulary, settings),
        "symbol bigint, uses bigint, context array<bigint>",
    )
    context = F.array(
        *[F.sum(F.col("context")[dim]) for dim in range(settings.dimensions)]
    )
    table = subtotals.groupBy("symbol").agg(F.sum("uses"), context).toArrow()
    symbol_ids = table[0].to_numpy()
    frequencies = table[1].to_numpy()
    sums = pc.list_flatten(table[2]).to_numpy().reshape(-1, settings.dimensions)

    # Subtract the mean context, which is common to all words and does not distinguish them.
    centred = sums - np.outer(frequencies, sums.sum(axis=0) / max(frequencies.sum(), 1))
    vectors = np.zeros(
        (len(vocabulary) + _SHAPE_BUCKETS, settings.dimensions), np.float32
    )
    vectors[symbol_ids] = centred / np.maximum(
        np.linalg.norm(centred, axis=1, keepdims=True), 1e-9
    )
    return WordVectors(vocabulary, vectors)


def _get_symbol_ids(words: Words, vocabulary: list[str]) -> np.ndarray:
    """Return each word's row index in the embedding table."""
    vocab_ids = pc.index_in(
        words.vocabulary, pa.array(vocabulary, words.vocabulary.type)
    )
    shapes = words.vocabulary.filter(vocab_ids.is_null())
    word_to_shape = np.arange(len(shapes))
    for pattern, replacement in _SHAPES:
        encoded = pc.replace_substring_regex(
            shapes, pattern, replacement
        ).dictionary_encode()
        shapes = encoded.dictionary
        word_to_shape = encoded.indices.to_numpy()[word_to_shape]
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, text.as_bytes(shapes)), np.int64, len(shapes)
    )

    symbol_ids = vocab_ids.fill_null(-1).to_numpy().astype(np.intp)
    symbol_ids[symbol_ids < 0] = (
        len(vocabulary) + hashes[word_to_shape] % _SHAPE_BUCKETS
    )
    return symbol_ids[words.codes]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text.iter_row_batches(batches, 2 * text.BATCH_BYTES):
        words = Words.between_spaces(batch["text"])
        counts = pa.record_batch(
            {"word": words.vocabulary, "uses": np.bincount(words.codes)}
        )
        yield counts.filter(
            pc.less_equal(pc.binary_length(words.vocabulary), _MAX_WORD_BYTES)
        )


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], vocabulary: list[str], settings: IndexingSettings
) -> Iterator[pa.RecordBatch]:
    n_symbols = len(vocabulary) + _SHAPE_BUCKETS
    n_dims = settings.dimensions
    # Index vectors are stored sparsely as a few dimension indices with alternating signs.
    index_dims = np.random.default_rng(settings.seed).integers(
        n_dims, size=(_INDEX_ENTRIES, n_symbols)
    )
    frequencies = np.zeros(n_symbols, np.int64)
    sums = np.zeros(n_symbols * n_dims, np.int64)
    for batch in text.iter_row_batches(batches):
        words = Words.between_spaces(batch["text"])
        symbol_ids = _get_symbol_ids(words, vocabulary)
        doc_indices = words.owners
        frequencies += np.bincount(symbol_ids, minlength=n_symbols)
        for distance in range(1, settings.window + 1):
            same_doc = doc_indices[:-distance] == doc_indices[distance:]
            left = symbol_ids[:-distance][same_doc]
            right = symbol_ids[distance:][same_doc]
            for centres, neighbours, shift in (left, right, distance), (
                right,
                left,
                -distance,
            ):
                for entry, dims in enumerate((index_dims + shift) % n_dims):
                    np.add.at(sums, centres * n_dims + dims[neighbours], (-1) ** entry)
    seen_ids = np.flatnonzero(frequencies)
    for start in range(0, len(seen_ids), _SYMBOLS_PER_BATCH):
        ids = seen_ids[start : start + _SYMBOLS_PER_BATCH]
        flat_contexts = sums.reshape(n_symbols, n_dims)[ids].ravel()
        contexts = pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * n_dims, flat_contexts
        )
        yield pa.record_batch(
            {"symbol": ids, "uses": frequencies[ids], "context": contexts}
        )
