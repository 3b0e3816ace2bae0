"""Split a CSV byte stream into decoded chunks of complete records.

Splitting operates on bytes, so it supports any charset that encodes quotes, commas and line
endings as ASCII does and uses those bytes for nothing else, such as UTF-8 and GB18030.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

# A quote opens a field only if it is properly closed, so an unmatched quote cannot corrupt other
# records. These patterns behave identically in Python and on the JVM.
_END_OF_INPUT = r"(?![\s\S])"
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
FIELD = rf'(?>{_QUOTED_FIELD_PREFIX}"(?=,|\r?\n|\r?{_END_OF_INPUT})|(?:[^,\r\n]++|\r(?!\n|{_END_OF_INPUT}))*+)'
RECORD = rf'[^"\r\n]++(?=\r?\n)|(?=[^\r\n]){FIELD}(?:,{FIELD})*+'

# A record is complete once it has a line ending and no open quote: more input cannot change it.
_COMPLETE_FIELD = f"(?!{_QUOTED_FIELD_PREFIX}{_END_OF_INPUT}){FIELD}"
_COMPLETE_RECORDS_RE = re.compile(
    rf'(?:[^"\n]*+\n|\r*+{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+\r?\n)*+'.encode()
)
RECORD_RE = re.compile(RECORD.encode())


def iter_file_chunks(
    pieces: Iterable[bytes],
    charset: str,
    columns: Sequence[str],
    required: Sequence[str],
    chunk_bytes: int,
) -> Iterator[dict]:
    """Yield one file's records as ``chunk`` strings, with the header ``positions`` of ``columns``.

    A record that cannot be decoded is yielded separately with a rejection ``reason``. A file
    missing a ``required`` column yields only a ``reason``.
    """
    pieces = iter(pieces)
    first_bytes = strip_bom(next(pieces, b""), charset)
    layout = None
    for block in _iter_record_blocks(chain([first_bytes], pieces), chunk_bytes):
        if layout is None:
            if not (header := RECORD_RE.search(block)):
                continue
            layout = parse_header_layout(header[0], charset, columns, required)
            if "reason" in layout:
                yield layout
                return
            block = block[header.end() :]
        yield from (layout | row for row in _decode_block(block, charset))


def iter_record_chunks(
    records: bytes, layout: dict, charset: str, chunk_bytes: int
) -> Iterator[dict]:
    """Like ``iter_file_chunks``, for complete records anywhere in a file of known ``layout``."""
    pieces = (
        records[offset : offset + chunk_bytes]
        for offset in range(0, len(records), chunk_bytes)
    )
    for block in _iter_record_blocks(pieces, chunk_bytes):
        yield from (layout | row for row in _decode_block(block, charset))


def parse_header_layout(
    header: bytes, charset: str, columns: Sequence[str], required: Sequence[str]
) -> dict:
    """Return the ``positions`` of ``columns`` and ``n_headings``, or a rejection ``reason``."""
    header_names = _parse_fields(header.decode(charset, "replace"))
    if missing_columns := [name for name in required if name not in header_names]:
        return {"reason": f"missing_heading: {', '.join(missing_columns)}"}
    positions = [
        header_names.index(name) if name in header_names else -1 for name in columns
    ]
    return {"positions": positions, "n_headings": len(header_names)}


def strip_bom(first_bytes: bytes, charset: str) -> bytes:
    """Remove the byte-order mark, if any, from a file's first bytes."""
    return first_bytes.removeprefix("\ufeff".encode(charset, "ignore"))


def find_complete_records_end(content: bytes) -> int:
    """Return the byte offset where the leading complete records end."""
    return (
        _COMPLETE_RECORDS_RE.match(content).end()
        if b'"' in content
        else content.rfind(b"\n") + 1
    )


def _iter_record_blocks(pieces: Iterable[bytes], chunk_bytes: int) -> Iterator[bytes]:
    buffer, flush_threshold = bytearray(), chunk_bytes
    for piece in pieces:
        buffer += piece
        if len(buffer) >= flush_threshold:
            end = find_complete_records_end(buffer)
            yield bytes(buffer[:end])
            buffer = buffer[end:]
            flush_threshold = max(chunk_bytes, 2 * len(buffer))
    yield bytes(buffer)


def _decode_block(block: bytes, charset: str) -> list[dict]:
    try:
        return [{"chunk": block.decode(charset)}]
    except UnicodeDecodeError:
        valid_records, corrupt_records = [], []
    for record in RECORD_RE.findall(block):
        try:
            valid_records.append(record.decode(charset) + "\r\n")
        except UnicodeDecodeError:
            corrupt_records.append(
                {"chunk": record.decode(charset, "replace"), "reason": "bad_encoding"}
            )
    return [{"chunk": "".join(valid_records)}, *corrupt_records]


def _parse_fields(record: str) -> list[str]:
    fields = re.findall(f",({FIELD})", f",{record}")
    return [
        f[1:-1].replace('""', '"') if re.fullmatch(f'{_QUOTED_FIELD_PREFIX}"', f) else f
        for f in fields
    ]
