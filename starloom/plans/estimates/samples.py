"""Sample sales lines for manual auditing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import SizedFrame, lookup
from starloom.operators.sampling import stratified_sample
from starloom.plans.star.rules import sales_rules
from starloom.sources.extract import read_extract

STRATA = ("order_year", "repaired")


def sample_sales_lines(
    raw_lines: DataFrame, size: int = 50, seed: int = 1
) -> DataFrame:
    """Sample ``size`` raw lines per stratum, stratified by order year and whether cleaning repairs the line."""
    cleaning_rules = sales_rules()
    is_unchanged = F.equal_null(
        cleaning_rules["sls_sales"], "sls_sales"
    ) & F.equal_null(cleaning_rules["sls_price"], "sls_price")
    lines = raw_lines.withColumns(
        {
            "order_year": F.year(cleaning_rules["sls_order_dt"]),
            "repaired": ~is_unchanged,
        }
    )
    # Small enough to broadcast: two rows per calendar year.
    stratum_sizes = SizedFrame(
        lines.groupBy(*STRATA).agg(F.count("*").alias("stratum_lines")), small=True
    )
    sampled = lookup(
        stratified_sample(lines, STRATA, size, seed, "draw_no"),
        stratum_sizes,
        STRATA,
        nulls_match=True,
    )
    return sampled.select(*STRATA, "draw_no", "stratum_lines", *raw_lines.columns)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of repaired and unchanged sales lines from each year."""
    return sample_sales_lines(read_extract(spark, data_dir).sales)
