"""Read CSV files of any size as one string per record.

Spark's CSV reader can only split a file if no field contains a line break, and it alters some multiline fields. This
module always reads files as LF-terminated lines, in any number of input splits. With valid quoting, the first and
last lines of a multiline record each have an odd number of quotes, so a running count of those lines identifies the
record boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.errors import SourceError
from starloom.functions import csv_text
from starloom.operators.joins import lookup, sized
from starloom.scratch import Scratch


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``text``, ``file``, position (``split`` and ``line``) and quote count parity (``odd``)."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "value AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
    )


def lines_to_records(lines_df: DataFrame) -> DataFrame:
    """Treat each line as a complete record, stripping the CR of CRLF endings and dropping blank lines."""
    text = F.col("text")
    stripped_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return lines_df.withColumn("text", stripped_text).filter(
        F.ltrim(text, F.lit(" \t")) != ""
    )


def merge_multiline_records(
    lines_df: DataFrame, path: str, scratch: Scratch
) -> DataFrame:
    """Merge the lines of each multiline record into one row, leaving other lines unchanged.

    Raises:
        SourceError: if a quote is misplaced or never closed. This is checked first, because one stray quote would
            otherwise turn the rest of its file into a single record.
    """
    split_window = (
        Window.partitionBy("file", "split")
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Materialize to keep the split boundaries stable, since Spark may choose different ones for each scan.
    lines_df = scratch.keep(
        lines_df.withColumn(
            "odd_in_split", F.zeroifnull(F.sum("odd").over(split_window))
        )
    )
    file_window = (
        Window.partitionBy("file")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        F.zeroifnull(F.sum(F.sum("odd")).over(file_window)).alias("odd_earlier")
    )
    lines_df = lookup(
        lines_df, sized(splits_df), ["file", "split"], "inner", spread_by=["line"]
    )
    prior_odd_count = F.col("odd_earlier") + F.col("odd_in_split")
    starts_in_quotes = prior_odd_count % 2 == 1
    ends_in_quotes = (prior_odd_count + F.col("odd")) % 2 == 1

    multiline_df = lines_df.filter(starts_in_quotes | ends_in_quotes)
    balanced_text = F.concat(
        _quote_if(starts_in_quotes), "text", _quote_if(ends_in_quotes)
    )
    has_misplaced_quote = F.bool_or(
        ~csv_text.has_valid_quoting(F.regexp_replace(balanced_text, r"\r\z", ""))
    )
    files_df = multiline_df.groupBy("file").agg(
        (has_misplaced_quote | (F.sum("odd") % 2 == 1)).alias("faulty")
    )
    if not files_df.filter("faulty").isEmpty():
        raise SourceError(f"{path} is malformed: it has a misplaced or unclosed quote")

    merged_df = multiline_df.groupBy("file", F.floor(prior_odd_count / 2)).agg(
        F.expr(
            r"array_join(sort_array(collect_list(struct(split, line, text))).text, '\n') AS text"
        ),
        F.expr("min(struct(split, line)) AS start"),
    )
    single_line_df = lines_df.filter(~(starts_in_quotes | ends_in_quotes)).select(
        "text", "file", "split", "line", "odd"
    )
    return single_line_df.union(merged_df.select("text", "file", "start.*", F.lit(0)))


def _quote_if(condition: Column) -> Column:
    return F.when(condition, '"').otherwise("")
