"""Raw source profiling: column statistics, code mappings and date validity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import (
    compact_date,
    date_literal,
    is_compact_date_format,
    is_iso_date_format,
    iso_date,
)
from starloom.functions.text import UNKNOWN, strip
from starloom.operators.stacking import union_all, union_with_label
from starloom.plans.star import rules
from starloom.schemas import SOURCES
from starloom.sources.extract import Extract, read_extract


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. Integers stay numeric because they are cheaper to group by than strings."""

    def build_cell_sql(name: str, dtype: str) -> str:
        is_integer = dtype in ("int", "bigint")
        text_expr, number_expr = (
            ("NULL", f"`{name}`") if is_integer else (f"`{name}`", "NULL")
        )
        return (
            f"struct('{name}' AS column_name, {dtype == 'string'} AS is_text,"
            f" string({text_expr}) AS text, bigint({number_expr}) AS number)"
        )

    return df.selectExpr(
        f"inline(array({', '.join(build_cell_sql(*column) for column in df.dtypes)}))"
    )


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return one row per table column with null, exact distinct, blank and padded counts and the maximum length.

    Each table is scanned once, and all metrics are derived from the value counts.
    """
    cells = union_with_label(
        {name: _unpivot_columns(df) for name, df in tables.items()}, "table_name"
    )
    value_counts = (
        cells.groupBy(cells.columns)
        .agg(F.count("*").alias("n"))
        .withColumn("trimmed", strip("text"))
    )
    # Add a zero-count placeholder row per column so that empty tables still appear in the profile.
    placeholder_sql = ", ".join(
        f"('{table}', '{name}', {dtype == 'string'}, 0L)"
        for table, df in tables.items()
        for name, dtype in df.dtypes
    )
    placeholders = cells.sparkSession.sql(
        f"VALUES {placeholder_sql} AS listed (table_name, column_name, is_text, n)"
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .selectExpr("*", "text IS NOT NULL OR number IS NOT NULL AS filled")
        .groupBy("table_name", "column_name", "is_text")
        .agg(
            F.expr("sum(n) AS row_count"),
            F.expr("sum(IF(filled, 0, n)) AS null_count"),
            F.expr("count_if(filled) AS distinct_count"),
            F.expr("max(IF(filled, n, 0)) AS top_count"),
            F.expr("IF(is_text, sum(IF(trimmed = '', n, 0)), NULL) AS blank_count"),
            F.expr(
                "IF(is_text, sum(IF(trimmed NOT IN ('', text), n, 0)), NULL) AS padded_count"
            ),
            F.expr("IF(is_text, coalesce(max(length(text)), 0), NULL) AS max_length"),
        )
        .drop("is_text")
    )


def profile_code_mappings(extract: Extract) -> DataFrame:
    """List raw codes and countries with their label and row count; ``lost`` flags a populated value mapped to 'n/a'."""
    coded_columns = {
        "cst_marital_status": (extract.customers, rules.customer_rules()),
        "cst_gndr": (extract.customers, rules.customer_rules()),
        "gen": (extract.demographics, rules.demographic_rules(extract.as_of)),
        "cntry": (extract.locations, rules.location_rules()),
        "prd_line": (extract.products, rules.product_rules()),
    }
    value_counts = {
        name: df.groupBy(name)
        .count()
        .select(name, cleaning_rules[name], "count")
        .toDF("raw_value", "decoded", "row_count")
        for name, (df, cleaning_rules) in coded_columns.items()
    }
    is_populated = F.isnotnull("raw_value") & ~strip("raw_value").isin("", UNKNOWN)
    return union_with_label(value_counts, "column_name").withColumn(
        "lost", (F.col("decoded") == UNKNOWN) & is_populated
    )


def profile_date_quality(extract: Extract) -> DataFrame:
    """Count missing, malformed, impossible, future and valid values for each date column."""

    def classify_dates(
        df: DataFrame,
        missing_sentinel: str,
        is_valid_format: Column,
        parsed_date: Column,
    ) -> DataFrame:
        status = (
            F.when(F.expr(f"value IS NULL OR value = {missing_sentinel}"), "missing")
            .when(~is_valid_format, "bad_form")
            .when(F.isnull("day"), "impossible")
            .when(F.col("day") > date_literal(extract.as_of), "future")
            .otherwise("valid")
        )
        value_counts = (
            df.groupBy("column_name", "value").count().withColumn("day", parsed_date)
        )
        return value_counts.select(
            "column_name", status.alias("verdict"), "day", "count"
        )

    def unpivot_dates(df: DataFrame, *columns: str) -> DataFrame:
        return df.unpivot([], list(columns), "column_name", "value")

    string_dates = union_all(
        [
            unpivot_dates(extract.customers, "cst_create_date"),
            unpivot_dates(extract.demographics, "bdate"),
            unpivot_dates(extract.products, "prd_start_dt", "prd_end_dt"),
        ]
    )
    integer_dates = unpivot_dates(extract.sales, *rules.SALES_DATES)
    return (
        classify_dates(
            string_dates, "''", is_iso_date_format("value"), iso_date("value")
        )
        .unionByName(
            classify_dates(
                integer_dates,
                "0",
                is_compact_date_format("value"),
                compact_date("value"),
            )
        )
        .groupBy("column_name", "verdict")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("min_date"),
            F.max("day").alias("max_date"),
        )
    )


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw sources for review before a load."""
    extract = read_extract(spark, data_dir)
    return profile_columns({table.name: extract.table(table) for table in SOURCES})


def code_mapping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decoded label for each raw code and country spelling to identify unmapped values."""
    return profile_code_mappings(read_extract(spark, data_dir))


def date_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parsing results for each source date column."""
    return profile_date_quality(read_extract(spark, data_dir))
