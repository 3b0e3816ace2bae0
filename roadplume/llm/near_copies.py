"""Select a representative for each group of near-duplicate texts, without pairwise comparison.

Each text gets one LSH key per band of MinHash values over its word bigrams (Broder, "On the
resemblance and containment of documents", 1997). Two texts almost certainly share a key at 90%
Jaccard similarity; the probability is about 95% at 80% similarity and 0.1% at 30%.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume.llm import text
from roadplume.llm.text import Words

_BANDS, _VALUES_PER_BAND = 16, 8


def band_keys(column: Column | str) -> Column:
    """Compute the LSH band keys of each full text. All texts without letters get the same keys."""
    return text.map_texts(column, _band_keys, "array<bigint>")


def mark_representatives(texts: DataFrame, priority: Column) -> DataFrame:
    """Replace ``bands`` with ``leads``, true if a text ranks first in all of its LSH buckets.

    ``texts`` is a materialized table with one row per ``digest``. Higher ``priority`` ranks first.
    """
    bands = texts.select(
        F.struct(priority, "digest").alias("rank"), F.posexplode("bands")
    )
    top_per_bucket = bands.groupBy("pos", "col").agg(
        F.max("rank")["digest"].alias("digest")
    )
    flags = top_per_bucket.groupBy("digest").agg(
        (F.count("*") == _BANDS).alias("leads")
    )
    return texts.drop("bands").join(flags, "digest", "left").fillna({"leads": False})


def _band_keys(texts: pa.Array) -> pa.Array:
    words = Words.of_letters(texts)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, text.as_bytes(words.vocabulary)), np.uint64
    )
    unigrams = hashes[words.codes]
    non_empty = np.flatnonzero(words.lengths)
    offsets = words.offsets
    next_unigrams = np.roll(unigrams, -1)
    next_unigrams[offsets[non_empty + 1] - 1] = 0
    bigrams = text.mix_bits(3 * unigrams + next_unigrams).astype(np.uint32)

    multipliers = text.mix_bits(
        np.arange(1, _BANDS * _VALUES_PER_BAND + 1, dtype=np.uint64)
    )
    keys = np.zeros((len(texts), _BANDS), np.uint64)
    for i, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
        minhashes = np.minimum.reduceat(bigrams * multiplier, offsets[non_empty])
        band = i % _BANDS
        keys[non_empty, band] = text.mix_bits(keys[non_empty, band] + minhashes)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _BANDS, keys.view(np.int64).ravel()
    )
