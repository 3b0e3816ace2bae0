"""Readers for raw CSV files whose headers and column order vary by file.

Spark's CSV source matches columns by position and does not support GB18030. Instead, each file is
streamed through a small decoder that splits it into chunks. The chunks are repartitioned and parsed
in the JVM, where fields are selected by name. Large standalone files are decoded in parallel, by
input split.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadplume.functions import calendar
from roadplume.functions.formulas import with_column_evaluated_once
from roadplume.sources import csv_chunks, csv_splits
from roadplume.sources.deliveries import flag_rejects
from roadplume.sources.headings import SourceColumnMapping


class Field(NamedTuple):
    """A column to read: its source ``heading``, output ``name`` and SQL ``type``."""

    heading: str
    name: str
    type: str


_TIME_FIELDS = [
    Field(name, name, "int") for name in ("year", "month", "day", "weekday", "hour")
]
_CHUNK_BYTES = 2**19
_FILE_SCHEMA = "path string, modified_at timestamp_ntz"
_CHUNK_SCHEMA = (
    "chunk_no bigint, chunk string, positions array<int>, n_headings int, reason string"
)


def read_emissions(
    files: DataFrame,
    headings: SourceColumnMapping = SourceColumnMapping(),
    *,
    require_headings: bool = False,
) -> DataFrame:
    """Read hourly emissions from the GB18030-encoded ``.csv`` files in ``files``."""
    measure_types = dict.fromkeys(("small_g", "large_g", "total_g"), "double")
    fields = _build_hourly_fields(headings, road_name="string", **measure_types)
    required = [field.heading for field in fields] if require_headings else []
    return read_csv(
        files.where(F.col("path").endswith(".csv")), fields, "GB18030", required
    )


def read_volumes(
    files: DataFrame, headings: SourceColumnMapping = SourceColumnMapping()
) -> DataFrame:
    """Read vehicle counts per road and hour from the ``.csv`` files in ``files``."""
    fields = _build_hourly_fields(headings, small="bigint", large="bigint")
    return read_csv(files.where(F.col("path").endswith(".csv")), fields)


def read_congestion(
    files: DataFrame,
    months: Sequence[str] | None = None,
    headings: SourceColumnMapping = SourceColumnMapping(),
) -> DataFrame:
    """Read ``congestion_YYYY_MM.csv`` files, parsing only those for ``months`` if given."""
    month_pattern = r"\d{4}_\d\d"
    if months is not None:
        month_pattern = "|".join(
            f"{y:04d}_{m:02d}" for y, m in map(calendar.parse_month, months)
        )
    matching_files = files.where(
        F.col("path").rlike(rf"(^|/)congestion_({month_pattern})\.csv\z")
    )
    fields = [
        *_build_hourly_fields(headings, cong="double"),
        Field("norm_cong", "norm_cong", "double"),
    ]
    return read_csv(matching_files, fields)


def reject_incomplete_keys(records: DataFrame) -> DataFrame:
    """Set a reject ``reason`` on hourly records with a null in any road-hour key column."""
    has_null_key = " OR ".join(f"{name} IS NULL" for name in calendar.ROAD_HOUR_COLS)
    return flag_rejects(records, has_null_key, "incomplete_key")


def read_csv(
    files: DataFrame,
    fields: Sequence[Field],
    charset: str = "UTF-8",
    required: Sequence[str] = (),
) -> DataFrame:
    """Return one row per CSV record, with ``path``, ``modified_at``, ``fields`` and ``reason``.

    Empty fields, NaNs and missing columns are read as null. A record with the wrong field count,
    an unparseable number or bytes invalid in ``charset`` gets a reject ``reason`` and its raw
    ``text``. A file missing a ``required`` column yields a single reject row and no records.
    """
    records_sql = f"nvl2(reason, array(chunk), regexp_extract_all(chunk, r'{csv_chunks.RECORD}', 0))"
    chunks = _read_chunks(files, [field.heading for field in fields], charset, required)
    records = chunks.selectExpr("* EXCEPT (chunk)", f"explode({records_sql}) AS record")
    raw_fields = with_column_evaluated_once(
        records, "values", F.expr(_split_record_sql("record"))
    ).selectExpr(
        "path",
        "modified_at",
        "record",
        "nvl(reason, IF(size(values) = n_headings, NULL, 'wrong_field_count')) AS fault",
        *[
            f"get(values, positions[{i}]) AS {field.name}_text"
            for i, field in enumerate(fields)
        ],
    )
    cast_error_cases = " ".join(
        f"WHEN {name} IS NULL AND lower({name}_text) NOT IN ('', 'nan') THEN 'bad_{name}'"
        for _, name, _ in fields
    )
    return (
        raw_fields.selectExpr(
            "*", *[f"{_cast_field_sql(field)} AS {field.name}" for field in fields]
        )
        .selectExpr("*", f"nvl(fault, CASE {cast_error_cases} END) AS reason")
        .selectExpr(
            "path",
            "modified_at",
            *[field.name for field in fields],
            "reason",
            "IF(reason IS NULL, NULL, record) AS text",
        )
    )


def _build_hourly_fields(headings: SourceColumnMapping, **types: str) -> list[Field]:
    value_fields = [
        Field(getattr(headings, name), name, dtype) for name, dtype in types.items()
    ]
    return [Field(headings.road_id, "road_id", "bigint"), *_TIME_FIELDS, *value_fields]


def _read_chunks(
    files: DataFrame,
    source_columns: Sequence[str],
    charset: str,
    required: Sequence[str],
) -> DataFrame:
    """Split files into record-aligned chunks, repartitioned to spread large files across tasks."""
    # Pickle the decoder by value so executors do not need this package installed.
    cloudpickle.register_pickle_by_value(csv_chunks)
    output_schema = StructType.fromDDL(f"{_FILE_SCHEMA}, {_CHUNK_SCHEMA}")
    chunk_size = _CHUNK_BYTES
    arrow_schema = to_arrow_schema(output_schema)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
            for start, end in zip([0, *ends], ends):
                (file,) = (
                    batch.select(["path", "modified_at"]).slice(start, 1).to_pylist()
                )
                content = b"".join(
                    batch["content"][start:end].to_numpy(zero_copy_only=False)
                )
                yield from (
                    (file, content[i : i + chunk_size])
                    for i in range(0, len(content), chunk_size)
                )

    def chunk_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, blocks in groupby(iter_blocks(batches), itemgetter(0)):
            rows = csv_chunks.iter_file_chunks(
                map(itemgetter(1), blocks),
                charset,
                source_columns,
                required,
                chunk_size,
            )
            for chunk_no, row in enumerate(rows):
                yield pa.RecordBatch.from_pylist(
                    [file | row | {"chunk_no": chunk_no}], arrow_schema
                )

    whole_files = files.where("split IS NULL") if "split" in files.columns else files
    chunks = whole_files.select("path", "modified_at", "content").mapInArrow(
        chunk_files, output_schema
    )
    if "split" in files.columns:
        lines = files.where("split IS NOT NULL")
        chunks = chunks.union(
            _read_split_chunks(lines, source_columns, charset, required)
        )
    return chunks.repartition("path", "chunk_no")


def _read_split_chunks(
    lines: DataFrame,
    source_columns: Sequence[str],
    charset: str,
    required: Sequence[str],
) -> DataFrame:
    """Chunk files that were read as lines, decoding each input split in the task that reads it.

    A first pass collects one row per split. Only fragments of records that span a split boundary
    are shuffled and reassembled before decoding.
    """
    cloudpickle.register_pickle_by_value(csv_splits)
    chunk_size = _CHUNK_BYTES
    boundaries_by_path = defaultdict(dict)
    layouts = {}
    header_ends = {}

    def scan_boundaries(path: str, split: int, content: bytes) -> Iterator[dict]:
        if content:
            yield {
                "split": split,
                **csv_splits.find_split_boundaries(content)._asdict(),
            }

    boundaries_df = _map_splits(
        lines,
        charset,
        scan_boundaries,
        f"split bigint, {csv_splits.SPLIT_BOUNDARIES_SCHEMA}",
    )
    for path, split, *values in boundaries_df.drop("modified_at").collect():
        boundaries_by_path[path][split] = csv_splits.SplitBoundaries(*values)
    record_ranges = {
        (path, split): record_range
        for path, boundaries in boundaries_by_path.items()
        for split, record_range in csv_splits.plan_record_ranges(boundaries).items()
    }

    def get_record_range(
        path: str, split: int, content: bytes
    ) -> csv_splits.RecordRange:
        if (path, split) not in record_ranges or record_ranges[path, split].size != len(
            content
        ):
            raise RuntimeError(
                f"{path} or the size of its splits changed while it was read."
            )
        return record_ranges[path, split]

    def extract_fragments(path: str, split: int, content: bytes) -> Iterator[dict]:
        record_range = get_record_range(path, split, content)
        if record_range.origin is not None:
            yield {
                "split": record_range.origin,
                "place": split,
                "part": content[: record_range.start],
            }
        if record_range.end < record_range.size:
            yield {"split": split, "place": split, "part": content[record_range.end :]}

    spanning_paths = sorted(
        {
            path
            for (path, _), record_range in record_ranges.items()
            if record_range.origin is not None
        }
    )
    fragments_sql = "array_sort(collect_list((place, part))).part"
    spanning_records = (
        lines.where(F.col("path").isin(spanning_paths))
        .transform(
            _map_splits,
            charset,
            extract_fragments,
            "split bigint, place bigint, part binary",
        )
        .groupBy("path", "modified_at", "split")
        .agg(
            F.expr(
                f"aggregate({fragments_sql}, X'', (known, part) -> concat(known, part)) AS content"
            )
        )
    )

    for path, boundaries in boundaries_by_path.items():
        split = min(
            (split for split in boundaries if boundaries[split].first_record),
            default=None,
        )
        if split is None:
            continue
        header, header_ends[path, split] = (
            boundaries[split].first_record,
            boundaries[split].first_end,
        )
        if header_ends[path, split] > record_ranges[path, split].end:
            header = spanning_records.where(
                (F.col("path") == path) & (F.col("split") == split)
            ).first()[-1]
        layouts[path] = csv_chunks.parse_header_layout(
            header, charset, source_columns, required
        )

    def iter_numbered_chunks(path: str, split: int, records: bytes) -> Iterator[dict]:
        if "positions" in layouts.get(path, ()):
            rows = csv_chunks.iter_record_chunks(
                records, layouts[path], charset, chunk_size
            )
            yield from (
                row | {"chunk_no": chunk_no} for chunk_no, row in enumerate(rows, split)
            )

    def decode_contained_records(
        path: str, split: int, content: bytes
    ) -> Iterator[dict]:
        record_range = get_record_range(path, split, content)
        if (path, split) in header_ends and "reason" in layouts[path]:
            yield layouts[path]
        start = header_ends.get((path, split), record_range.start)
        yield from iter_numbered_chunks(path, split, content[start : record_range.end])

    def decode_spanning_record(path: str, split: int, record: bytes) -> Iterator[dict]:
        if header_ends.get((path, split), 0) <= record_ranges[path, split].end:
            yield from iter_numbered_chunks(path, split, record)

    chunks = _map_splits(lines, charset, decode_contained_records, _CHUNK_SCHEMA)
    return (
        chunks.union(
            _map_splits(spanning_records, None, decode_spanning_record, _CHUNK_SCHEMA)
        )
        if spanning_paths
        else chunks
    )


def _map_splits(
    lines: DataFrame,
    charset: str | None,
    function: Callable[[str, int, bytes], Iterator[dict]],
    columns: str,
) -> DataFrame:
    """Flat-map ``function`` over input splits, stripping each file's BOM if ``charset`` is set."""
    output_schema = StructType.fromDDL(f"{_FILE_SCHEMA}, {columns}")
    key_cols = ["path", "modified_at", "split"]
    arrow_schema = to_arrow_schema(output_schema)

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            runs = [
                pc.run_end_encode(batch[name]).run_ends for name in ("path", "split")
            ]
            ends = sorted({end for run in runs for end in run.to_pylist()})
            for start, end in zip([0, *ends], ends):
                (file,) = batch.select(key_cols).slice(start, 1).to_pylist()
                yield file, b"".join(
                    batch["content"][start:end].to_numpy(zero_copy_only=False)
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, blocks in groupby(iter_blocks(batches), itemgetter(0)):
            content = b"".join(map(itemgetter(1), blocks))
            if charset and file["split"] == 0:
                content = csv_chunks.strip_bom(content, charset)
            for row in function(file["path"], file["split"], content):
                yield pa.RecordBatch.from_pylist([file | row], arrow_schema)

    return lines.select(*key_cols, "content").mapInArrow(
        process_partition, output_schema
    )


def _split_record_sql(record: str) -> str:
    """Build SQL that splits a record into unquoted fields, using a plain split if it has no quotes."""
    unquote_sql = """IF(startswith(v, '"') AND endswith(v, '"') AND v != '"',
                     replace(substr(v, 2, length(v) - 2), '""', '"'), v)"""
    fields_sql = (
        f"regexp_extract_all(concat(',', {record}), r',({csv_chunks.FIELD})', 1)"
    )
    return f"""IF(contains({record}, '"'), transform({fields_sql}, v -> {unquote_sql}),
                  split({record}, ','))"""


def _cast_field_sql(field: Field) -> str:
    """Build SQL that casts a field to its type, returning null for empty or invalid text."""
    text_col = f"{field.name}_text"
    # A plain cast to double would also accept words such as "inf" and type suffixes as in "1d".
    is_castable = (
        f"right(rtrim({text_col}), 1) <= '9'" if field.type == "double" else "true"
    )
    return f"IF({text_col} != '' AND {is_castable}, try_cast({text_col} AS {field.type}), NULL)"
