"""Header drift detection and column type inference for delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import csv_text
from starloom.functions.numbers import is_number, parse_integer
from starloom.schemas import DELIVERED_FILES
from starloom.sources.deliveries import (
    parse_files,
    get_readable_parts,
    filter_source_files,
)
from starloom.sources.extract import read_table


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report header drift for each source and normalized column name.

    Returns the number of files with and without the column, its number of spellings and its position range.
    """
    headers = (
        filter_source_files(files)
        .select("file_path", csv_text.extract_header("file_text").alias("header"))
        .groupBy("file_path", "header")
        .agg(F.count("*").alias("files"))
        .filter("header IS NOT NULL")
    )
    parsed_headers = headers.withColumn("fields", csv_text.fields("header"))
    parsed_headers = parsed_headers.withColumn(
        "names", F.transform("fields", csv_text.header_name)
    )
    column_stats = (
        parsed_headers.selectExpr(
            "file_path", "files", "names", "posexplode(fields) AS (index, spelling)"
        )
        .groupBy("file_path", F.expr("names[index] AS column_name"))
        .agg(
            F.expr(
                "sum(files) FILTER (WHERE array_position(names, names[index]) = index + 1) AS files_with"
            ),
            F.expr("count(DISTINCT spelling) AS spellings"),
            F.expr("min(index) + 1 AS min_position"),
            F.expr("max(index) + 1 AS max_position"),
        )
    )
    # Safe to broadcast: one row per source.
    file_counts = F.broadcast(
        headers.groupBy("file_path").agg(F.sum("files").alias("all_files"))
    )
    return column_stats.join(file_counts, "file_path").selectExpr(
        "file_path",
        "column_name",
        "files_with",
        "all_files - files_with AS files_without",
        "spellings",
        "min_position",
        "max_position",
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Count the null, integer, decimal and text values of each source column and infer its type.

    As in DataFrame libraries, an integer column that contains nulls is inferred as 'double'.
    """
    fields = (
        get_readable_parts(parse_files(files))
        .selectExpr(
            "file_path",
            "lines",
            """transform(array_distinct(names),
                         name -> struct(name AS column_name, int(array_position(names, name)) AS position))
               AS columns""",
        )
        .selectExpr("file_path", "columns", "explode_outer(lines) AS line")
        .withColumn("record", csv_text.fields("line"))
        .selectExpr("file_path", "record", "inline(columns)")
        .withColumn(
            "value", csv_text.null_if_token(F.try_element_at("record", "position"))
        )
    )
    value_type = (
        F.when(F.isnull("record"), "none")
        .when(F.isnull("value"), "null")
        .when(~is_number("value"), "text")
        .when(
            F.col("value").contains(".") | F.isnull(parse_integer("value")), "decimal"
        )
        .otherwise("integer")
    )
    type_counts = [
        F.expr(f"count_if(kind = '{name}') AS {name}_values")
        for name in ("null", "integer", "decimal", "text")
    ]
    return (
        fields.withColumn("kind", value_type)
        .groupBy("file_path", "column_name")
        .agg(*type_counts)
        .selectExpr(
            "*",
            """CASE WHEN text_values > 0 OR null_values + integer_values + decimal_values = 0 THEN 'string'
                    WHEN decimal_values + null_values > 0 THEN 'double'
                    ELSE 'bigint' END AS inferred_type""",
        )
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header drift in the delivered files: spelling variants and reordered, missing or extra columns."""
    return detect_header_drift(read_table(spark, data_dir, DELIVERED_FILES))


def infer_source_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from all records and return it with the value counts per type."""
    return infer_column_types(read_table(spark, data_dir, DELIVERED_FILES))
