"""Find the record boundaries in each split of a CSV file, so each task can decode its own split.

A split alone does not show whether it starts inside a quoted field, or whether a quote still open
at its end is ever closed. Each split is therefore scanned for both cases first, and the resulting
offsets are combined in file order to resolve every boundary.
"""

import re
from collections.abc import Mapping
from typing import NamedTuple

from roadplume.sources import csv_chunks

SPLIT_BOUNDARIES_SCHEMA = """size bigint, first_record binary, first_end bigint, settled bigint,
                    quoted_first_end bigint, quoted_settled bigint, closes boolean"""

_UNESCAPED_QUOTE_RE = re.compile(rb'(?:[^"]++|"")*+"(,|\r?\n)?')


class SplitBoundaries(NamedTuple):
    """Byte offsets in a split where its first record and its complete records (``settled``) end.

    The ``quoted_`` offsets apply if the split starts inside a quoted field. ``closes`` indicates
    whether it would close that field properly, and is ``None`` if that depends on a later split.
    """

    size: int
    first_record: bytes | None
    first_end: int
    settled: int
    quoted_first_end: int
    quoted_settled: int
    closes: bool | None


class RecordRange(NamedTuple):
    """The byte range of a split's complete records, from ``start`` to ``end``.

    Bytes after ``end`` begin a record that spans splits. If ``origin`` is set, bytes before
    ``start`` continue the record that began in the split at that offset.
    """

    size: int
    origin: int | None
    start: int
    end: int


def find_split_boundaries(content: bytes) -> SplitBoundaries:
    """Scan a split for candidate record boundaries. The split must end with a newline."""
    record_match = csv_chunks.RECORD_RE.search(content)
    quote_match = _UNESCAPED_QUOTE_RE.match(content)
    quoted_content = b'"' + content
    return SplitBoundaries(
        size=len(content),
        first_record=record_match[0] if record_match else None,
        first_end=record_match.end() if record_match else 0,
        settled=csv_chunks.find_complete_records_end(content),
        quoted_first_end=quoted_content.index(
            b"\n", csv_chunks.RECORD_RE.match(quoted_content).end()
        ),
        quoted_settled=max(csv_chunks.find_complete_records_end(quoted_content) - 1, 0),
        closes=bool(quote_match[1]) if quote_match else None,
    )


def plan_record_ranges(
    boundaries_by_offset: Mapping[int, SplitBoundaries],
) -> dict[int, RecordRange]:
    """Resolve one file's record ranges from the boundaries of all its splits, keyed by offset."""
    quote_closed_later, closes_quote = {}, False
    for offset, boundaries in sorted(boundaries_by_offset.items(), reverse=True):
        quote_closed_later[offset] = closes_quote
        closes_quote = closes_quote if boundaries.closes is None else boundaries.closes

    ranges, origin = {}, None
    for offset, boundaries in sorted(boundaries_by_offset.items()):
        starts_in_quotes = origin is not None
        start, complete_end = (
            (boundaries.quoted_first_end, boundaries.quoted_settled)
            if starts_in_quotes
            else (0, boundaries.settled)
        )
        end = complete_end if quote_closed_later[offset] else boundaries.size
        if starts_in_quotes and end == 0:
            ranges[offset] = RecordRange(
                boundaries.size, origin, boundaries.size, boundaries.size
            )
        else:
            ranges[offset] = RecordRange(boundaries.size, origin, start, end)
            origin = offset if end < boundaries.size else None
    return ranges
