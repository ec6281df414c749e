"""Detect duplicate customers across ids, and consolidate each id's incomplete records into a golden record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN, strip
from starloom.operators.components import find_connected_components
from starloom.operators.joins import lookup, sized
from starloom.operators.similarity import find_similar_texts
from starloom.plans.star.cleaning import CUSTOMER_ATTRIBUTES, drop_null_customer_ids
from starloom.plans.star.dimensions import customer_attributes
from starloom.plans.star.rules import customer_rules
from starloom.scratch import checkpoint
from starloom.sources.extract import read_customer_records, read_extract

_CODE_COLUMNS = ("cst_marital_status", "cst_gndr")


def find_similar_customer_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return customer pairs with the same birthdate whose lowercased names are within ``max_edits`` edits.

    Distinct names are matched first and then joined back to ids, so duplicate names add no comparisons.
    """
    customer_names = checkpoint(
        customers.filter(
            "birthdate IS NOT NULL AND first_name != '' AND last_name != ''"
        ).selectExpr(
            "customer_id", "birthdate", "lower(first_name || ' ' || last_name) AS name"
        )
    )
    pairs = checkpoint(
        find_similar_texts(customer_names, None, "name", max_edits, block=["birthdate"])
    )
    id_lookup = sized(customer_names)
    for side in "ab":
        pairs = lookup(
            pairs,
            id_lookup,
            {"birthdate": "birthdate", f"text_{side}": "name"},
            "inner",
        )
        pairs = pairs.withColumnRenamed("customer_id", side)
    return pairs.filter("text_a != text_b OR a < b").selectExpr(
        "least(a, b) AS id_a", "greatest(a, b) AS id_b", "birthdate", "distance"
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one record per customer, taking each field from the latest record in which it is populated.

    ``fields_filled`` counts the fields filled from older records. This runs as a single aggregation, so customers
    with many records are partially aggregated before the shuffle.
    """
    # Encode the cleaning step's sort order as one struct. Structs sort nulls first, hence the IS NULL flags.
    tiebreakers_sql = ", ".join(
        f"{name} IS NULL, {name}" for name in CUSTOMER_ATTRIBUTES
    )
    ranked = (
        drop_null_customer_ids(records)
        .withColumns({"ties": F.expr(f"struct({tiebreakers_sql})"), **customer_rules()})
        .selectExpr(
            "cst_id",
            "cst_create_date",
            "struct(cst_create_date IS NULL, -unix_date(cst_create_date), ties) AS rank",
            *[
                f"nullif({name}, '{UNKNOWN if name in _CODE_COLUMNS else ''}') AS {name}"
                for name in CUSTOMER_ATTRIBUTES
            ],
        )
    )
    latest_non_null_aggs = [
        f"min_by({name}, rank) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in CUSTOMER_ATTRIBUTES
    ]
    non_null_count_sql = " + ".join(
        f"int({name} IS NOT NULL)" for name in CUSTOMER_ATTRIBUTES
    )
    return (
        ranked.groupBy("cst_id")
        .agg(
            *map(F.expr, latest_non_null_aggs),
            F.expr("max(cst_create_date) AS cst_create_date"),
            F.expr(f"min_by({non_null_count_sql}, rank) AS known_at_first"),
        )
        .selectExpr(
            "* EXCEPT (known_at_first)",
            f"{non_null_count_sql} - known_at_first AS fields_filled",
        )
        .fillna(UNKNOWN, list(_CODE_COLUMNS))
    )


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Cluster ids linked transitively by shared customer numbers; label each with its cluster's lowest id and size."""
    number = F.nullif(F.upper(strip("cst_key")), F.lit("")).alias("number")
    id_number_pairs = checkpoint(
        drop_null_customer_ids(records).select("cst_id", number).distinct()
    )
    # Linking each id to the lowest id with the same number yields the same components as linking all pairs.
    shared_numbers = (
        id_number_pairs.groupBy("number")
        .agg(F.min("cst_id").alias("first"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    roots = find_connected_components(
        lookup(id_number_pairs, shared_numbers, "number", "inner").select(
            "cst_id", "first"
        )
    )

    members = (
        id_number_pairs.select("cst_id")
        .distinct()
        .join(roots.toDF("cst_id", "root"), "cst_id", "left")
    )
    members = members.selectExpr("cst_id", "coalesce(root, cst_id) AS cluster_id")
    cluster_sizes = roots.groupBy("root").agg(F.expr("count(*) + 1 AS cluster_size"))
    return lookup(members, cluster_sizes, {"cluster_id": "root"}).fillna(
        1, ["cluster_size"]
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer ids that likely refer to the same person."""
    return find_similar_customer_pairs(
        customer_attributes(read_extract(spark, data_dir))
    )


def customer_golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's golden record, preserving values that later incomplete updates omit."""
    return build_golden_records(read_extract(spark, data_dir).customers)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids by the customer numbers they share in any extract or feed record."""
    return build_identity_clusters(read_customer_records(spark, data_dir))
