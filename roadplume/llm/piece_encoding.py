"""SentencePiece encoding as a parallel max-plus scan, and decoding.

A text that fits in one chunk is encoded without a shuffle. Longer texts are split into chunks that
are distributed across the cluster. Each chunk produces a small transfer matrix, a scan over those
matrices resolves the piece at every chunk boundary, and each chunk then backtraces its own segment
of the path. Tasks therefore only search individual chunks of a very large document, and its token
ids don't depend on where it was split.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadplume import storage
from roadplume.llm import layout, max_plus, text
from roadplume.llm.piece_lattice import Chunk, Lattice
from roadplume.llm.piece_model import UNKNOWN, PieceModel

CHUNK_BYTES = 2**16

_CHUNKS_PER_BATCH = 64
_CHUNK_COLUMNS = ("before", "text", "after")
_CHUNK_KEY_SCHEMA = "digest string, number bigint"


def encode(
    docs: DataFrame,
    model: PieceModel,
    *,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add ``token_ids``, the piece ids of the full text without BOS and EOS tokens.

    For a BPE model with byte fallback, the ids match the SentencePiece library. Without byte
    fallback, each byte of an unknown character maps to the unknown id. Null text returns null and
    empty text returns an empty array. Every input row, including duplicates, produces one output
    row; duplicate long texts are encoded only once.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1.")
    encoder = _Encoder(model, chunk_bytes)
    docs = docs.drop("token_ids")
    content = F.col(text_col)
    is_long = F.octet_length(content) > chunk_bytes
    ids = text.map_texts(content, encoder.encode, "array<int>")
    short_df = docs.filter(content.isNull() | ~is_long)
    short_df = short_df.withColumn("token_ids", F.when(content.isNotNull(), ids))

    key = layout.unique_column_name(docs, "text_digest")
    long_df = docs.filter(is_long).withColumn(key, F.sha2(content, 256))
    texts = long_df.select(
        F.col(key).alias("digest"), text.sanitize_text(content).alias("text")
    )
    chunks = texts.mapInArrow(
        encoder.cut, f"{_CHUNK_KEY_SCHEMA}, before binary, text binary, after binary"
    )
    chunks = chunks.groupBy("digest", "number").agg(
        F.count("*").alias("count"),
        *[F.first(name).alias(name) for name in _CHUNK_COLUMNS],
    )
    chunks = storage.materialize(chunks, "chunks")

    encoded = _encode_chunks(chunks, encoder).toDF(key, "token_ids")
    counts = chunks.filter("number = 0").select(F.col("digest").alias(key), "count")
    long_df = layout.salted_join(
        long_df, encoded, [key], layout.row_hash(docs), key_counts=counts
    )
    return short_df.unionByName(long_df.drop(key))


def decode(token_ids: Column | str, model: PieceModel) -> Column:
    """Return a column expression that decodes an array of token ids to text, preserving nulls.

    The result is the normalised text, with U+2581 replaced by a space. Control ids are dropped.
    Unknown, null and out-of-range ids, as well as invalid UTF-8 bytes, decode to U+FFFD.
    """
    hex_vocab = F.split(F.lit(",".join(piece.hex() for piece in model.pieces)), ",")
    pieces = F.transform(token_ids, lambda id_: F.get(hex_vocab, id_))
    joined = F.array_join(pieces, "", model.pieces[model.kinds.index(UNKNOWN)].hex())
    decoded = F.make_valid_utf8(F.unhex(joined).cast("string"))
    return (
        F.regexp_replace(decoded, r"\A ", "") if model.adds_leading_space else decoded
    )


def encode_and_verify(
    docs: DataFrame, model: PieceModel, *, text_col: str = "text"
) -> DataFrame:
    """Run ``encode``, adding ``n_tokens`` and ``round_trip`` (whether ids decode to the input)."""
    checks = {
        "n_tokens": F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint"),
        "round_trip": decode("token_ids", model).eqNullSafe(F.col(text_col)),
    }
    return encode(docs, model, text_col=text_col).withColumns(checks)


def _encode_chunks(chunks: DataFrame, encoder: "_Encoder") -> DataFrame:
    """Return the token ids for each ``digest``. Each group is one document, so at most 2 GB."""
    state_schema = f"{_CHUNK_KEY_SCHEMA}, entry bigint, exit bigint"
    cells = chunks.mapInArrow(encoder.transfer, f"{state_schema}, weight double")
    states = cells.groupBy("digest").applyInArrow(
        _resolve_boundary_states, state_schema
    )
    traced = chunks.join(states.hint("merge"), ["digest", "number"])
    traced = traced.mapInArrow(
        encoder.backtrace, f"{_CHUNK_KEY_SCHEMA}, ids array<int>"
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("number", "ids")))
    return traced.groupBy("digest").agg(F.flatten(sorted_chunks["ids"]))


def _resolve_boundary_states(cells: pa.Table) -> pa.Table:
    """Resolve each chunk's entry and exit state from one document's transfer matrix cells."""
    matrices: dict[int, max_plus.Matrix] = {}
    columns = (
        cells[name].to_pylist() for name in ("number", "entry", "exit", "weight")
    )
    for chunk_index, entry, exit_, weight in zip(*columns):
        matrices.setdefault(chunk_index, {})[entry, exit_] = weight
    chunk_indices = range(len(matrices))
    entries, exits = zip(
        *max_plus.boundary_states([matrices[i] for i in chunk_indices])
    )
    digests = cells["digest"][: len(chunk_indices)]
    return pa.table(
        {"digest": digests, "number": chunk_indices, "entry": entries, "exit": exits}
    )


@dataclass
class _Encoder:
    """Encoding steps that run on executors. Each task builds the lattice once, on first use."""

    model: PieceModel
    chunk_bytes: int

    @cached_property
    def lattice(self) -> Lattice:
        return Lattice(self.model)

    def encode(self, texts: pa.Array) -> pa.Array:
        return self.lattice.encode(self.model.normalise(texts.to_pylist()))

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.iter_row_batches(batches):
            normalised = self.model.normalise(batch["text"].to_pylist())
            rows = (
                {
                    "digest": digest,
                    "number": chunk_index,
                    **dict(zip(_CHUNK_COLUMNS, chunk)),
                }
                for digest, content in zip(batch["digest"].to_pylist(), normalised)
                for chunk_index, chunk in enumerate(
                    self.lattice.chunks(content, self.chunk_bytes)
                )
            )
            yield from map(pa.RecordBatch.from_pylist, batched(rows, _CHUNKS_PER_BATCH))

    def transfer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.iter_row_batches(batches):
            chunk_keys = batch.select(["digest", "number"]).to_pylist()
            cells = [
                chunk_key | {"entry": entry, "exit": exit_, "weight": weight}
                for chunk_key, matrix in zip(
                    chunk_keys, self.lattice.transfer(_to_chunks(batch))
                )
                for (entry, exit_), weight in matrix.items()
            ]
            yield pa.RecordBatch.from_pylist(cells)

    def backtrace(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text.iter_row_batches(batches):
            entries = np.asarray(batch["entry"])
            exits = np.asarray(batch["exit"])
            ids = self.lattice.backtrace(_to_chunks(batch), entries, exits)
            yield batch.select(["digest", "number"]).append_column("ids", ids)


def _to_chunks(batch: pa.RecordBatch) -> list[Chunk]:
    return list(map(Chunk, *(batch[name].to_pylist() for name in _CHUNK_COLUMNS)))
