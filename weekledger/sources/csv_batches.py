"""Read and write monthly CSV batches.

A batch is either a single file, such as ``store_weeks_2024-03.csv``, or, for months too large for one file, a
directory ``file_name=store_weeks_2024-03.csv`` of part files that share the same header.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekledger.session import create_empty_df
from weekledger.sources.paths import source_file_name, with_partition_value
from weekledger.sources.storage import Folder, escape_glob
from weekledger.spec import build_string_schema, sanitize_column_name
from weekledger.store_weeks import CSV_HEADER, FILE_MONTH_PATTERN, STORE_WEEKS

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_COLUMN_BY_HEADER = {title.lower(): column for column, title in CSV_HEADER.items()}
# Matches plain or compressed CSV files. Other files, such as ".csv.bak", are not treated as data.
_CSV_FILE_PATTERN = re.compile(
    r".*\.csv(\.(gz|bz2|deflate|lz4|snappy|zst))?", re.IGNORECASE | re.DOTALL
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_RESERVED_COLUMNS = frozenset({"file_name", "src_month", *STORE_WEEKS.columns})


@dataclass(frozen=True)
class CsvBatch:
    """Metadata for a CSV file or a directory of part files, derived from its first lines."""

    name: str
    location: str
    header: tuple[str, ...]
    has_rows: bool

    @property
    def month(self) -> str | None:
        match = re.search(FILE_MONTH_PATTERN, self.name)
        return match.group() if match else None

    @property
    def missing_titles(self) -> list[str]:
        column_names = map_header_to_columns(self.header)
        return [
            title for column, title in CSV_HEADER.items() if column not in column_names
        ]


def _apply_column_names(scan_df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    return with_partition_value(
        scan_df, "file_name", otherwise=source_file_name()
    ).toDF("file_name", *column_names)


def map_header_to_columns(header: Sequence[str]) -> list[str]:
    """Return the column name for each header field.

    Known fields are matched case-insensitively, and only the first occurrence of a duplicate matches. Other fields
    keep their header name, sanitized and suffixed as needed to make it valid and unique.
    """
    unmatched_columns = dict(_COLUMN_BY_HEADER)
    used_names = set(_RESERVED_COLUMNS)
    column_names = []
    for position, title in enumerate(header, start=1):
        name = unmatched_columns.pop(title.lower(), None)
        if name is None:
            name = sanitize_column_name(title)
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(name.lower())
        column_names.append(name)
    return column_names


def _describe_batch(folder: Folder, name: str) -> CsvBatch:
    lines: list[str] = []
    for part_file in (
        folder.find(f"{escape_glob(name)}/*")
        if name.startswith("file_name=")
        else [name]
    ):
        lines = folder.first_lines(part_file, 2) or lines
        if len(lines) == 2:
            break
    return _build_csv_batch(name, f"{folder.uri}/{name}", lines)


def _build_csv_batch(name: str, location: str, first_lines: list[str]) -> CsvBatch:
    header = (
        next(csv.reader([first_lines[0].removeprefix("\ufeff")])) if first_lines else []
    )
    file_name = (
        unquote(name.removeprefix("file_name="))
        if name.startswith("file_name=")
        else name
    )
    return CsvBatch(file_name, location, tuple(header), has_rows=len(first_lines) == 2)


def list_csv_batches(spark: SparkSession, location: str) -> list[CsvBatch]:
    """List the batches in a directory, reading only two lines of each regardless of its size."""
    folder = Folder(spark, location)
    if not folder.exists():
        raise FileNotFoundError(f"no CSV folder at {location}")
    names = (
        name
        for name in folder.find("*")
        if name.startswith("file_name=") or _CSV_FILE_PATTERN.fullmatch(name)
    )
    return [_describe_batch(folder, name) for name in names]


def read_csv_batches(
    spark: SparkSession, batches: Sequence[CsvBatch], multiline: bool = False
) -> DataFrame:
    """Read batches as string columns: ``file_name``, the eight known columns, and any extra columns in the headers.

    A Spark scan maps fields by position, which would silently swap the columns of a reordered file, so each
    distinct header gets its own scan. ``multiline`` allows line breaks inside quoted fields, but makes files
    non-splittable.
    """
    locations_by_header = defaultdict(list)
    for batch in batches:
        if batch.has_rows:
            if batch.missing_titles:
                raise ValueError(
                    f"{batch.location} lacks the columns {', '.join(batch.missing_titles)}"
                )
            locations_by_header[batch.header].append(batch.location)

    result_df = create_empty_df(spark, build_string_schema(["file_name", *CSV_HEADER]))
    for header, locations in locations_by_header.items():
        column_names = map_header_to_columns(header)
        # Spark can validate each part file's header against the schema if the field names are unique and non-empty.
        can_validate_header = len({title.lower() for title in header if title}) == len(
            header
        )
        reader = spark.read.options(
            **CSV_DIALECT, multiLine=multiline, recursiveFileLookup=True
        )
        scan_df = reader.csv(
            [escape_glob(location) for location in locations],
            schema=build_string_schema(header if can_validate_header else column_names),
            enforceSchema=not can_validate_header,
        )
        result_df = result_df.unionByName(
            _apply_column_names(scan_df, column_names), allowMissingColumns=True
        )
    return result_df


def stream_file_paths(
    spark: SparkSession, location: str, max_batch_bytes: int
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory tree without opening the file."""
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
    )
    return reader.schema(_BINARY_FILE_SCHEMA).load(escape_glob(location)).select("path")


def describe_files(paths_df: DataFrame) -> list[CsvBatch]:
    """Return a ``CsvBatch`` with its own header for each CSV or part file in a :func:`stream_file_paths` batch."""
    names_by_folder = defaultdict(list)
    for row in paths_df.collect():
        location, _, name = row.path.rpartition("/")
        names_by_folder[location].append(name)
    batches = []
    for location, names in sorted(names_by_folder.items()):
        folder, parent = (
            Folder(paths_df.sparkSession, location),
            location.rpartition("/")[2],
        )
        is_multipart = parent.startswith("file_name=")
        batches += [
            _build_csv_batch(
                parent if is_multipart else name,
                f"{location}/{name}",
                folder.first_lines(name, 2),
            )
            for name in sorted(names)
            if is_multipart or _CSV_FILE_PATTERN.fullmatch(name)
        ]
    return batches


def write_csv_batches(
    df: DataFrame, location: str, group_by: Sequence[str] = ()
) -> None:
    """Write string rows unchanged to a new location, partitioned by any ``group_by`` columns and ``file_name``."""
    partition_columns = [*group_by, "file_name"]
    output_df = df.select(
        *partition_columns,
        *[col(column).alias(title) for column, title in CSV_HEADER.items()],
    )
    output_df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).options(**CSV_DIALECT).csv(location)
