"""Handing texts to numpy inside a task, a bounded stretch at a time."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2**21

# Blanking ASCII by table leaves the regular expression few matches, each of which is slow.
_BLANK_ASCII_NON_LETTERS = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_OTHER_NON_LETTERS = r"[^\p{L}\p{M}\x00-\x7F]+"


def sanitize_text(column: Column | str) -> Column:
    """A text as the models see it: null is empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def iter_row_batches(
    batches: Iterable[pa.RecordBatch], run_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """All rows of a task in slices, each with at most ``run_bytes`` of ``text`` plus one text."""
    for batch in _with_memory_cleanup(batches):
        yield from (batch[rows] for rows in _slice_by_bytes(batch["text"], run_bytes))


def iter_text_batches(
    texts: pa.Array, run_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts``, each of at most ``run_bytes`` plus one text."""
    return (texts[rows] for rows in _slice_by_bytes(texts, run_bytes))


def map_texts(
    column: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    run_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``function``, which gives one value per text, to runs of whole texts."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _with_memory_cleanup(batches):
            yield pa.concat_arrays(
                [function(run) for run in iter_text_batches(texts, run_bytes)]
            )

    return F.arrow_udf(apply, result_type)(sanitize_text(column))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers one to one, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for integers a plain sort is much faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


@dataclass(frozen=True)
class Words:
    """The words of several texts in order, as ``codes`` into their distinct ``vocabulary``.

    Work that depends on the word alone is thus done once per distinct word. ``lengths`` holds the
    number of words of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Words as they are written, with their case and punctuation."""
        return cls._from_lists(pc.utf8_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Lower-cased runs of letters and their accents."""
        lowered = pc.utf8_lower(
            pc.replace_substring_regex(texts, _OTHER_NON_LETTERS, " ")
        )
        *layout, content = lowered.buffers()
        blanked = pa.py_buffer(content.to_pybytes().translate(_BLANK_ASCII_NON_LETTERS))
        letters = pa.Array.from_buffers(lowered.type, len(lowered), [*layout, blanked])
        return cls._from_lists(pc.ascii_split_whitespace(letters))

    @property
    def offsets(self) -> np.ndarray:
        """Where each text's words start in ``codes``, and where the last one's end."""
        return np.concatenate([[0], np.cumsum(self.lengths)])

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @classmethod
    def _from_lists(cls, lists: pa.Array) -> "Words":
        words = lists.flatten()
        filled = pc.binary_length(words).to_numpy() > 0
        owners = pc.list_parent_indices(lists).to_numpy()[filled]
        encoded = words.filter(filled).dictionary_encode()
        lengths = np.bincount(owners, minlength=len(lists))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def _slice_by_bytes(texts: pa.Array, run_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    run_of_text = (np.cumsum(sizes) - sizes) // run_bytes
    starts = [0, *np.flatnonzero(np.diff(run_of_text)) + 1]
    return map(slice, starts, [*starts[1:], len(texts)])


def _with_memory_cleanup(batches: Iterable) -> Iterator:
    """Pass a task's batches through, and give freed memory back before and after them.

    Workers are reused, and their two allocators would each keep the peak of every earlier stage.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
