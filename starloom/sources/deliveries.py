"""Parse CSV files that are stored in a table, one row per file.

Each file has its own header, so it is split into records and validated within its row. The records are then chunked
into parts and repartitioned before the expensive field parsing, so that one large file doesn't cause task skew.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import csv_text
from starloom.schemas import SOURCE_PATHS, SOURCES, Table
from starloom.session import get_shuffle_partitions
from starloom.sources.records import (
    get_column_indices,
    with_text_columns,
    cast_to_schema,
)

FILE_COLUMNS = ("file_id", "delivery_id", "file_path")
RECORDS_PER_PART = 10_000


def filter_source_files(
    files_df: DataFrame, sources: Iterable[Table] = SOURCES
) -> DataFrame:
    """Return the files whose path exactly matches the path of one of ``sources``."""
    return files_df.filter(
        F.col("file_path").isin([SOURCE_PATHS[table] for table in sources])
    )


def parse_files(files_df: DataFrame, sources: Iterable[Table] = SOURCES) -> DataFrame:
    """Split the source files into chunks, returning one row per zero-based ``part`` with its raw ``lines``.

    Each part also has its file's ``header`` line, ``row_count`` and ``status``: 'empty' if there is no header,
    'malformed' if any record has more fields than the header, otherwise 'ok'.
    """
    # Use a generator so the text is split only once; a plain column would be inlined into every downstream filter.
    all_lines = F.explode(F.array(csv_text.records("file_text"))).alias("all_lines")
    has_extra_fields = F.exists(
        "all_lines", lambda line: csv_text.has_extra_fields(line, F.col("width"))
    )
    return (
        filter_source_files(files_df, sources)
        .select(*FILE_COLUMNS, all_lines)
        .selectExpr(
            "*",
            "get(all_lines, 0) AS header",
            "greatest(size(all_lines) - 1, 0L) AS row_count",
        )
        .withColumn("width", F.size(csv_text.fields("header")))
        .withColumn(
            "status",
            F.when(F.isnull("header"), "empty")
            .when(has_extra_fields, "malformed")
            .otherwise("ok"),
        )
        .selectExpr(
            *FILE_COLUMNS,
            "header",
            "row_count",
            "status",
            f"""posexplode(transform(sequence(2, greatest(size(all_lines), 2), {RECORDS_PER_PART}),
                                     start -> slice(all_lines, start, {RECORDS_PER_PART}))) AS (part, lines)""",
        )
        .repartition(get_shuffle_partitions(files_df.sparkSession), "file_id", "part")
    )


def get_readable_parts(parsed_df: DataFrame) -> DataFrame:
    """Return the parts of files with status 'ok', adding their normalized header column ``names``."""
    header_names = F.transform(csv_text.fields("header"), csv_text.header_name)
    return parsed_df.filter("status = 'ok'").withColumn("names", header_names)


def parse_text_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Return one row per record in the source's valid files, with file metadata, raw ``line`` and string columns."""
    parts_df = get_readable_parts(filter_source_files(parsed_df, [table])).withColumn(
        "places", get_column_indices("names", table)
    )
    lines_df = parts_df.selectExpr(*FILE_COLUMNS, "places", "explode(lines) AS line")
    return with_text_columns(
        lines_df.withColumn("record", csv_text.fields("line")), table
    )


def parse_typed_records(parsed_df: DataFrame, table: Table) -> DataFrame:
    """Like ``parse_text_records``, but cast to the table's schema. ``unreadable`` names the columns that failed."""
    return cast_to_schema(parse_text_records(parsed_df, table), table)
