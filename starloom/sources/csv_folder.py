"""Read and write the six sources as CSV. Each is a single file or a folder of part files, each with a header."""

import logging
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.errors import SourceError
from starloom.functions import csv_text
from starloom.functions.dates import ISO_FORMAT
from starloom.operators.joins import lookup
from starloom.schemas import AS_OF, SOURCE_PATHS, SOURCES, Table
from starloom.scratch import Scratch, observe_metrics
from starloom.session import run_concurrently
from starloom.sources.csv_lines import (
    lines_to_records,
    read_lines,
    merge_multiline_records,
)
from starloom.sources.extract import Extract, with_iso_dates
from starloom.sources.records import with_text_columns, cast_to_schema

log = logging.getLogger(__name__)

# Columns that may be missing from a source because no job needs them.
OPTIONAL_COLUMNS = {"prd_end_dt"}


class _CsvSummary(NamedTuple):
    """Header names, and counts of non-empty files, files starting with the header, and lines with unbalanced quotes."""

    names: list[str]
    parts: int
    headed_parts: int
    odd_lines: int


def write_csv_extract(extract: Extract, folder: str) -> None:
    """Export the sources with their values unchanged, in the layout that ``read_csv_extract`` expects."""

    def write_source(table: Table) -> None:
        extract.table(table).write.csv(
            f"{folder}/{SOURCE_PATHS[table]}",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    run_concurrently(
        extract.sales.sparkSession, [partial(write_source, table) for table in SOURCES]
    )


def read_csv_extract(
    spark: SparkSession,
    folder: str,
    scratch: Scratch,
    as_of: date = AS_OF,
    date_format: str = ISO_FORMAT,
) -> Extract:
    """Return an extract that lazily reads and validates each source. The data is valid until ``scratch`` exits."""

    def read_source(table: Table) -> DataFrame:
        return with_iso_dates(
            read_csv(spark, f"{folder}/{SOURCE_PATHS[table]}", table, scratch),
            date_format,
        )

    return Extract(read_source, as_of)


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> int:
    """Return a hash of file metadata that changes whenever a source file is added, removed or modified."""
    try:
        files_df = spark.read.format("binaryFile").load(
            [f"{folder}/{path}" for path in SOURCE_PATHS.values()]
        )
    except AnalysisException as error:
        raise SourceError(f"a source in {folder} is missing") from error
    return (
        files_df.coalesce(1)
        .selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
        .first()[0]
    )


def read_csv(
    spark: SparkSession, path: str, table: Table, scratch: Scratch
) -> DataFrame:
    """Parse a source once and materialize it in ``scratch``. Columns are matched by trimmed, lowercase header name.

    Raises:
        SourceError: if the source is missing or empty, lacks a column, or has part files with different headers; or
            if a record has a misplaced quote or CR, more fields than the header, or an unparseable number.
    """
    try:
        lines_df = read_lines(spark, path)
    except AnalysisException as error:
        raise SourceError(f"{path} is missing") from error
    records_df = lines_to_records(lines_df)
    if (header := _read_header(records_df)) is None:
        raise SourceError(f"{path} is empty")
    if header.odd:
        records_df = lines_to_records(merge_multiline_records(lines_df, path, scratch))
        header = _read_header(records_df.orderBy("file", "split", "line"))
    if missing_columns := set(table.columns) - set(header.names) - OPTIONAL_COLUMNS:
        raise SourceError(f"{path} lacks the columns {sorted(missing_columns)}")

    summary = _summarize_csv(records_df, header.names, table)
    if summary.headed_parts != summary.parts:
        raise SourceError(
            f"{path} has {summary.parts} parts, but {summary.headed_parts} start with {summary.names}"
        )
    if summary.odd_lines:
        records_df = lines_to_records(merge_multiline_records(lines_df, path, scratch))
    return _parse_records(records_df, summary, path, table, scratch)


def _parse_header_names() -> Column:
    return F.transform(csv_text.fields("text"), csv_text.header_name)


def _read_header(records_df: DataFrame) -> Row | None:
    return records_df.select(_parse_header_names().alias("names"), "odd").first()


def _matches_header(header_names: list[str], table: Table) -> Column:
    """Check whether a record matches the header. A substring test on one column name rules out most records early."""
    return F.lower("text").contains(next(iter(table.columns))) & (
        _parse_header_names() == F.lit(header_names)
    )


def _summarize_csv(
    records_df: DataFrame, header_names: list[str], table: Table
) -> _CsvSummary:
    """Compute file, header and quote counts. Only numeric values are aggregated, so Spark doesn't sort the lines."""
    splits_df = (
        records_df.withColumn(
            "header_line", F.when(_matches_header(header_names, table), F.col("line"))
        )
        .groupBy("file", "split")
        .agg(
            F.expr("min(line) <=> min(header_line) AS headed"),
            F.expr("sum(odd) AS odd"),
        )
    )
    files_df = splits_df.groupBy("file").agg(
        F.expr("min_by(headed, split) AS headed"), F.expr("sum(odd) AS odd")
    )
    return _CsvSummary(
        header_names,
        *files_df.coalesce(1)
        .selectExpr("count(*)", "count_if(headed)", "sum(odd)")
        .first(),
    )


def _parse_records(
    records_df: DataFrame,
    summary: _CsvSummary,
    path: str,
    table: Table,
    scratch: Scratch,
) -> DataFrame:
    header_names = summary.names
    records_df = records_df.withColumn("record", csv_text.fields("text")).select(
        "record",
        F.lit(
            [
                header_names.index(name) if name in header_names else -1
                for name in table.columns
            ]
        ).alias("places"),
        csv_text.has_valid_quoting("text").alias("well_quoted"),
        F.when(
            _matches_header(header_names, table), F.struct("file", "split", "line")
        ).alias("header_at"),
    )
    typed_df, observation = observe_metrics(
        cast_to_schema(with_text_columns(records_df, table), table),
        records="count(*)",
        spelling_header="count(header_at)",
        misquoted="count_if(NOT well_quoted)",
        too_long=f"count_if(size(record) > {len(header_names)})",
        unreadable="count(unreadable)",
        unreadable_headers=f"least(count(unreadable, header_at), {summary.parts})",
    )
    typed_df = scratch.keep(typed_df.select(*table.columns, "header_at"))
    counts = observation.get

    unparseable_count = counts["unreadable"] - counts["unreadable_headers"]
    if counts["misquoted"] or counts["too_long"] or unparseable_count:
        raise SourceError(
            f"{path} is malformed: {counts['too_long']} records are longer than the header, "
            f"{counts['misquoted']} have a misplaced quote or CR and {unparseable_count} hold a number that can't be read"
        )
    log.info("%s: %d rows read", table.name, counts["records"] - summary.parts)

    data_df = typed_df.filter("header_at IS NULL")
    if counts["spelling_header"] > summary.parts:
        # Only the first record of a file is its header; later records that match it are data.
        header_matches_df = typed_df.filter("header_at IS NOT NULL")
        headers_df = (
            header_matches_df.groupBy("header_at.file")
            .agg(F.min("header_at").alias("header_at"))
            .drop("file")
        )
        data_df = data_df.union(
            lookup(header_matches_df, headers_df, "header_at", "anti")
        )
    return data_df.drop("header_at")
