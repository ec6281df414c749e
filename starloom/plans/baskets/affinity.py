"""Product pairs, frequent itemsets and centrality from each order's distinct products, with no cap on order size."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.baskets import Baskets
from starloom.operators.centrality import compute_item_pagerank
from starloom.sources.extract import read_extract


def build_order_baskets(raw_lines: DataFrame) -> Baskets:
    """Build one basket of distinct products per order."""
    return Baskets(raw_lines, "sls_ord_num", "sls_prd_key")


def mine_association_rules(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with lift and confidence in both directions."""
    return baskets.frequent_pairs(min_baskets).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets",
        "baskets / support_a AS confidence_ab",
        "baskets / support_b AS confidence_ba",
        f"double(baskets) * {baskets.count} / (double(support_a) * support_b) AS lift",
    )


def find_bundle_candidates(
    baskets: Baskets, min_baskets: int = 10, support_denominator: int = 5000
) -> DataFrame:
    """Return itemsets of any size found in at least ``min_baskets`` and ``1 / support_denominator`` of all baskets."""
    min_support_count = max(
        min_baskets, (baskets.count + support_denominator - 1) // support_denominator
    )
    return baskets.frequent_sets(min_support_count).selectExpr(
        "items AS products", "size(items) AS set_size", "baskets"
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders."""
    return mine_association_rules(
        build_order_baskets(read_extract(spark, data_dir).sales)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently ordered together, as bundle candidates."""
    return find_bundle_candidates(
        build_order_baskets(read_extract(spark, data_dir).sales)
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the co-purchase graph to find the most central products."""
    return compute_item_pagerank(
        build_order_baskets(read_extract(spark, data_dir).sales)
    ).withColumnRenamed("item", "product_number")
