"""Vectorised segmentation into pieces, as a best-path (Viterbi) search in the max-plus semiring.

A path is a sequence of pieces that concatenate to the text, and its weight is the sum of their
scores. For a BPE model, a transition that violates the merge rules has a weight of negative
infinity. The state at a chunk boundary is the piece covering the preceding byte, together with its
overhang: the number of bytes it extends past the boundary.

No piece crosses the start of a word, so all paths converge there. A chunk's interior words are
therefore encoded once each, and only its first and last word depend on the boundary states.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadplume.llm.max_plus import Matrix
from roadplume.llm.piece_merges import MergeRules
from roadplume.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel
from roadplume.llm.text import as_bytes

_WORDS_AT_ONCE = 2**13
_WORD_CACHE_SIZE = 2**17


class Chunk(NamedTuple):
    """A segment of normalised text, with up to one maximum piece length of context on each side."""

    before: bytes
    body: bytes
    after: bytes


class _Edges(NamedTuple):
    """The pieces that start at byte ``i`` are ``pieces[firsts[i] : firsts[i + 1]]``."""

    firsts: np.ndarray
    pieces: np.ndarray


class _Paths(NamedTuple):
    """Partial paths, each with a search index (``lane``), last piece and backpointer."""

    lane: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    parent: np.ndarray

    def take(self, indices: np.ndarray) -> "_Paths":
        return _Paths(*(values[indices] for values in self))


class Lattice:
    """A byte trie of a model's pieces, with best-path searches over it.

    Token ids are cached for the first distinct words seen, which include the frequent ones.
    """

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of_kind(NORMAL)
        byte_ids = model.ids_of_kind(BYTE)
        self._rules = MergeRules(model) if model.is_bpe else None
        self._start = model.kinds.index(UNKNOWN)
        self._scores = np.array(model.scores)
        self._lengths = np.ones(len(model.pieces), np.intp)
        self._lengths[list(ids.values())] = list(map(len, ids))
        self._fallbacks = np.array(
            [byte_ids.get(bytes([b]), self._start) for b in range(256)]
        )
        self._has_words = not any(map(re.compile(b"[^ ] ").search, ids))

        nodes = {b"": 0}
        for prefix in (
            piece[:end] for piece in ids for end in range(1, len(piece) + 1)
        ):
            nodes.setdefault(prefix, len(nodes))
        self._trie = pd.Index([nodes[p[:-1]] << 9 | p[-1] if p else -1 for p in nodes])
        self._piece_of_node = np.array([ids.get(prefix, -1) for prefix in nodes])
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def chunks(self, text: bytes, chunk_bytes: int) -> Iterator[Chunk]:
        """Split normalised text every ``chunk_bytes`` bytes, even within a word or character."""
        max_piece_len = int(self._lengths.max())
        for start in range(0, max(len(text), 1), chunk_bytes):
            context_start = max(start - max_piece_len, 0)
            end = start + chunk_bytes
            yield Chunk(
                text[context_start:start],
                text[start:end],
                text[end : end + max_piece_len],
            )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of normalised texts that begin and end at word boundaries."""
        data, text_bounds = _concatenate(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._word_starts(data)] = is_boundary[text_bounds] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        encoded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        n_cached = len(self._known_words)

        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(encoded.dictionary[n_cached:])]
        )
        self._known_words = encoded.dictionary[:_WORD_CACHE_SIZE]
        self._known_ids = ids[:_WORD_CACHE_SIZE]
        ordered_ids = ids.take(encoded.indices[n_cached:])
        offsets = ordered_ids.offsets.take(bounds.searchsorted(text_bounds))
        return pa.ListArray.from_arrays(offsets, ordered_ids.values)

    def transfer(self, chunks: Sequence[Chunk]) -> list[Matrix]:
        """Return each chunk's transfer matrix, omitting the constant weight of interior words."""
        edges, bounds, starts, stops, _ = self._rims(chunks)
        searches = [
            (chunk_index, entry)
            for chunk_index, (context_start, start) in enumerate(zip(bounds, starts))
            for entry in self._states_at(edges, context_start, start)
        ]
        chunk_indices, entries = np.array(searches, np.intp).reshape(-1, 2).T
        matrices: list[Matrix] = [{} for _ in chunks]
        stops = stops[chunk_indices]
        for paths in self._forward(edges, starts[chunk_indices], entries, stops):
            finished = np.flatnonzero(paths.end >= stops[paths.lane])
            for lane, end, piece, weight, _ in zip(*paths.take(finished)):
                exit_ = self._state(end - stops[lane], piece)
                matrices[chunk_indices[lane]][int(entries[lane]), int(exit_)] = float(
                    weight
                )
        return matrices

    def backtrace(
        self, chunks: Sequence[Chunk], entries: np.ndarray, exits: np.ndarray
    ) -> pa.ListArray:
        """Return the ids of the pieces starting in each chunk, given its entry and exit states."""
        edges, _, starts, stops, spans = self._rims(chunks)
        outer_ids = self._trace(
            edges, starts, entries, stops, stops + exits // len(self._lengths)
        )
        inner_ids = self.encode(
            [chunk.body[span] for chunk, span in zip(chunks, spans)]
        )
        merged_ids = []
        for outer, inner, entry, span in zip(outer_ids, inner_ids, entries, spans):
            ids = outer.values.to_numpy()
            ends = entry // len(self._lengths) + np.cumsum(self._lengths[ids])
            merged_ids.append(
                np.insert(ids, ends.searchsorted(span.start, "right"), inner.values)
            )
        return pa.array(merged_ids, pa.list_(pa.int32()))

    def _state(self, overhang: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return overhang * len(self._lengths) + piece

    def _states_at(self, edges: _Edges, start: int, boundary: int) -> Sequence[int]:
        """Return the states of pieces from ``start`` on that cover the byte before ``boundary``."""
        if start == boundary:
            return [self._start]
        pieces = edges.pieces[edges.firsts[start] : edges.firsts[boundary]]
        starts = np.repeat(
            np.arange(start, boundary), np.diff(edges.firsts[start : boundary + 1])
        )
        overhangs = starts + self._lengths[pieces] - boundary
        return self._state(overhangs, pieces)[overhangs >= 0]

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_space = data == (ord(" ") if self._has_words else -1)
        return np.flatnonzero(is_space[1:] > is_space[:-1]) + 1

    def _rims(
        self, chunks: Sequence[Chunk]
    ) -> tuple[_Edges, np.ndarray, np.ndarray, np.ndarray, list[slice]]:
        """Remove interior words; return edges, bounds, body starts and stops, and removed spans."""
        windows, inner_spans = [], []
        for before, body, after in chunks:
            word_starts = self._word_starts(np.frombuffer(body, np.uint8))
            span = (
                slice(word_starts[0], word_starts[-1])
                if len(word_starts)
                else slice(0, 0)
            )
            windows.append(before + body[: span.start] + body[span.stop :] + after)
            inner_spans.append(span)
        data, bounds = _concatenate(windows)
        starts = bounds[:-1] + np.array(
            [len(chunk.before) for chunk in chunks], np.intp
        )
        stops = bounds[1:] - np.array([len(chunk.after) for chunk in chunks], np.intp)
        return self._edges(data, bounds), bounds, starts, stops, inner_spans

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches of similar length, so that a long word delays few others."""
        order = np.argsort(pc.binary_length(words).to_numpy())
        encoded = []
        for i in range(0, len(words) + 1, _WORDS_AT_ONCE):
            data, bounds = _concatenate(
                as_bytes(words.take(order[i : i + _WORDS_AT_ONCE]))
            )
            starts, ends = bounds[:-1], bounds[1:]
            entries = np.full(len(starts), self._start)
            encoded.append(
                self._trace(self._edges(data, bounds), starts, entries, ends, ends)
            )
        return pa.concat_arrays(encoded).take(np.argsort(order))

    def _edges(self, data: np.ndarray, bounds: np.ndarray) -> _Edges:
        """Traverse the trie from every byte at once, using a fallback id where no piece matches."""
        # The sentinel 256 is not a valid byte, so it stops each traversal at the next boundary.
        lookahead = np.append(data, np.int16(0))
        lookahead[bounds] = 256
        starts = np.arange(len(data))
        trie_keys = data.astype(np.intp)
        counts = np.zeros(len(data), np.int16)
        matches = []
        while len(starts):
            nodes = self._trie.get_indexer(trie_keys)
            active = np.flatnonzero(nodes > 0)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_of_node[nodes]
            hits = np.flatnonzero(pieces >= 0)
            positions = starts[hits]
            matches.append((positions, ranks := counts[positions], pieces[hits]))
            counts[positions] = ranks + 1
            trie_keys = nodes << 9 | lookahead[len(matches) :][starts]

        offsets = np.concatenate([[0], np.cumsum(np.maximum(counts, 1))])
        edge_pieces = np.empty(offsets[-1], np.intp)
        edge_pieces[offsets[:-1]] = self._fallbacks[data]
        for positions, ranks, pieces in matches:
            edge_pieces[offsets[positions] + ranks] = pieces
        return _Edges(offsets, edge_pieces)

    def _forward(
        self, edges: _Edges, starts: np.ndarray, entries: np.ndarray, stops: np.ndarray
    ) -> Iterator[_Paths]:
        """Yield each lane's best path, if any, to each successive byte offset from its start.

        Pieces must start before the lane's stop. ``parent`` indexes the paths in the order yielded.
        """
        overhangs, pieces = np.divmod(entries, len(self._lengths))
        lanes = np.arange(len(starts))
        no_parents = np.full(len(starts), -1)
        frontier = _Paths(
            lanes, starts + overhangs, pieces, np.zeros(len(starts)), no_parents
        )
        best_weights = np.empty(len(starts))
        best_indices = lanes.copy()
        offset = 0
        n_yielded = 0
        while len(frontier.lane) or not offset:
            ends_at_offset = frontier.end == starts[frontier.lane] + offset
            candidates = np.flatnonzero(ends_at_offset)
            lane = frontier.lane[candidates]
            weight = frontier.weight[candidates]
            best_weights[lane] = -np.inf
            np.maximum.at(best_weights, lane, weight)
            is_best = weight == best_weights[lane]
            best_indices[lane[is_best]] = candidates[is_best]
            paths = frontier.take(candidates[best_indices[lane] == candidates])
            yield paths
            extended = self._extend(edges, paths, stops, n_yielded)
            remaining = frontier.take(np.flatnonzero(~ends_at_offset))
            frontier = _Paths(*map(np.concatenate, zip(remaining, extended)))
            offset = offset + 1
            n_yielded = n_yielded + len(paths.lane)

    def _extend(
        self, edges: _Edges, paths: _Paths, stops: np.ndarray, base_index: int
    ) -> _Paths:
        unfinished = np.flatnonzero(paths.end < stops[paths.lane])
        offsets = edges.firsts[paths.end[unfinished]]
        counts = edges.firsts[paths.end[unfinished] + 1] - offsets
        parents = np.repeat(unfinished, counts)
        shifts = np.repeat(offsets - (np.cumsum(counts) - counts), counts)
        pieces = edges.pieces[np.arange(len(parents)) + shifts]
        if self._rules:
            allowed = np.flatnonzero(
                self._rules.may_follow(paths.piece[parents], pieces)
            )
            parents = parents[allowed]
            pieces = pieces[allowed]
        ends = paths.end[parents] + self._lengths[pieces]
        weights = paths.weight[parents] + self._scores[pieces]
        return _Paths(paths.lane[parents], ends, pieces, weights, base_index + parents)

    def _trace(
        self,
        edges: _Edges,
        starts: np.ndarray,
        entries: np.ndarray,
        stops: np.ndarray,
        ends: np.ndarray,
    ) -> pa.ListArray:
        """Return the pieces on each lane's best path to its end, excluding the entry piece."""
        paths = _Paths(
            *map(np.concatenate, zip(*self._forward(edges, starts, entries, stops)))
        )
        on_path = np.zeros(len(paths.lane), bool)
        current = np.flatnonzero(paths.end == ends[paths.lane])
        while len(current := current[paths.parent[current] >= 0]):
            on_path[current] = True
            current = paths.parent[current]
        lanes = paths.lane[on_path]
        pieces = paths.piece[on_path].astype(np.int32)
        offsets = np.concatenate(
            [[0], np.cumsum(np.bincount(lanes, minlength=len(starts)))]
        )
        return pa.ListArray.from_arrays(
            offsets, pieces[np.argsort(lanes, kind="stable")]
        )


def _concatenate(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
