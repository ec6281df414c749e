"""Probabilistic record linkage for ERP rows whose key has no exact match among CRM customers.

The ERP has no names and the CRM has no birthdates or countries, so both sides are enriched first. Customers are
enriched through exact key joins. ERP rows are enriched from every record with the same normalized customer
number, including names from CRM records that are superseded or have no id.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import UNKNOWN
from starloom.operators.joins import lookup, sized
from starloom.operators.linkage import MatchWeights, learn_match_weights
from starloom.operators.similarity import find_similar_texts
from starloom.plans.star.cleaning import cleaned_demographics, cleaned_locations
from starloom.plans.star.dimensions import customer_attributes
from starloom.plans.star.rules import ERP_PREFIX, customer_rules
from starloom.schemas import DEMOGRAPHICS, LOCATIONS
from starloom.scratch import checkpoint
from starloom.sources.extract import Extract, read_extract

log = logging.getLogger(__name__)

# Serial numbers are dense, so a typo in the letters is much stronger evidence of a match than a differing digit.
_NUMBER_LEVEL_SQL = """CASE WHEN number = crm.number THEN 4
                        WHEN edits = 0 THEN 3
                        WHEN edits IS NULL THEN 0
                        WHEN regexp_replace(number, '[^0-9]', '') = regexp_replace(crm.number, '[^0-9]', '') THEN 2
                        ELSE 1 END"""
# Maps each comparison to its number of agreement levels and the SQL that computes a pair's level.
COMPARISONS = {
    "number_level": (5, _NUMBER_LEVEL_SQL),
    "name_level": (
        3,
        "int(erp.name = crm.name) + int(levenshtein(erp.name, crm.name, 2) >= 0)",
    ),
    "birthdate_level": (2, "int(erp.birthdate = crm.birthdate)"),
    "country_level": (2, "int(erp.country = crm.country)"),
    "gender_level": (2, "int(erp.gender = crm.gender)"),
    "fills_gap": (
        2,
        f"int(IF(erp_table = '{LOCATIONS.name}', crm.country IS NULL, crm.birthdate IS NULL))",
    ),
}
# Customer numbers are dense, so signatures are only selective if they omit about one character.
_NUMBER_SEGMENTS = 12


def normalize_customer_number(column: str) -> Column:
    """Uppercase a customer number and strip non-alphanumeric characters and ERP prefixes."""
    alphanumeric = F.upper(F.regexp_replace(column, r"[^\p{L}\p{N}]", ""))
    return F.nullif(
        F.regexp_replace(alphanumeric, f"^(?:{ERP_PREFIX})++", ""), F.lit("")
    )


def _full_name_sql(first_name_col: str, last_name_col: str) -> str:
    return f"nullif(lower(trim(concat_ws(' ', {first_name_col}, {last_name_col}))), '')"


def _customers(extract: Extract) -> DataFrame:
    return (
        customer_attributes(extract)
        .withColumn("number", normalize_customer_number("customer_number"))
        .selectExpr(
            "customer_id",
            "customer_number",
            f"""struct(number, {_full_name_sql("first_name", "last_name")} AS name, birthdate,
                       lower(nullif(country, '{UNKNOWN}')) AS country, nullif(gender, '{UNKNOWN}') AS gender) AS crm""",
        )
    )


def _find_unmatched_erp_keys(
    extract: Extract, records: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return ERP keys that match no customer, with the normalized ``number`` and its attributes in ``erp``."""
    demographics = cleaned_demographics(extract.demographics).withColumn(
        "erp_table", F.lit(DEMOGRAPHICS.name)
    )
    locations = cleaned_locations(extract.locations).withColumn(
        "erp_table", F.lit(LOCATIONS.name)
    )
    erp_rows = demographics.unionByName(locations, allowMissingColumns=True).withColumn(
        "number", normalize_customer_number("cid")
    )
    attributes_by_number = (
        erp_rows.unionByName(
            records.select("number", "name", "cst_create_date"),
            allowMissingColumns=True,
        )
        .groupBy("number")
        .agg(
            F.expr(
                f"""struct(max(IF(name IS NULL, NULL, struct(cst_create_date, name))).name AS name,
                           min(bdate) AS birthdate,
                           min(lower(nullif(cntry, '{UNKNOWN}'))) AS country,
                           min(nullif(gen, '{UNKNOWN}')) AS gender) AS erp"""
            )
        )
    )
    crm_keys = customers.selectExpr("customer_number AS cid").distinct()
    unmatched_keys = (
        erp_rows.select("erp_table", "cid", "number")
        .distinct()
        .join(crm_keys, "cid", "anti")
    )
    return lookup(unmatched_keys, attributes_by_number, "number", "inner")


def build_candidate_pairs(extract: Extract) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched ERP keys and their candidate pairs, with an agreement level for each of ``COMPARISONS``.

    A customer is a candidate if any current or past number is within one edit, or if name and birthdate both match.

    Placeholder values can make many keys and customers identical, so equivalent ones are grouped and compared
    once. Each row represents all ``erp_keys`` of one table and normalized number, and a count of ``customers``;
    ``customer_id`` is set only when that count is 1. ``pairs`` is the product of the two counts.
    """
    records = extract.customers.withColumns(
        {"number": normalize_customer_number("cst_key"), **customer_rules()}
    )
    name_sql = _full_name_sql("cst_firstname", "cst_lastname")
    records = records.selectExpr(
        "cst_id", "number", f"{name_sql} AS name", "cst_create_date"
    )
    records = checkpoint(records)
    customers = checkpoint(_customers(extract))
    unmatched_keys = checkpoint(_find_unmatched_erp_keys(extract, records, customers))
    erp_groups = checkpoint(
        unmatched_keys.groupBy("erp_table", "number", "erp").agg(
            F.count("*").alias("erp_keys")
        )
    )

    id_number_pairs = (
        records.selectExpr("number", "cst_id AS customer_id").dropna().distinct()
    )
    similar_numbers = checkpoint(
        find_similar_texts(
            unmatched_keys, records, "number", 1, segments=_NUMBER_SEGMENTS
        )
    )
    number_matches = lookup(
        similar_numbers, id_number_pairs, {"text_b": "number"}, "inner"
    ).groupBy(F.expr("text_a AS number"), "customer_id")
    number_matches = checkpoint(
        lookup(
            number_matches.agg(F.min("distance").alias("edits")),
            customers,
            "customer_id",
            "inner",
        )
    )
    candidates = number_matches.withColumn("customers", F.lit(1)).unionByName(
        _match_by_name_and_birthdate(erp_groups, customers, number_matches),
        allowMissingColumns=True,
    )
    level_exprs = [f"{sql} AS {name}" for name, (_, sql) in COMPARISONS.items()]
    return unmatched_keys, lookup(
        checkpoint(candidates), erp_groups, "number", "inner"
    ).selectExpr(
        "erp_table",
        "number",
        "customer_id",
        "customer_number",
        "customers",
        "customers * erp_keys AS pairs",
        *level_exprs,
    )


def _match_by_name_and_birthdate(
    erp_groups: DataFrame, customers: DataFrame, number_matches: DataFrame
) -> DataFrame:
    """Match ERP numbers to groups of equivalent customers on name and birthdate, excluding ``number_matches``."""
    profile = F.col("crm").withField("number", F.lit(None).cast("string")).alias("crm")
    group_aggs = [
        F.count("*").alias("customers"),
        F.bit_xor("customer_id").alias("ids"),
    ]
    customer_groups = (
        customers.groupBy(profile)
        .agg(*group_aggs)
        .select("*", "crm.name", "crm.birthdate")
    )
    erp_identities = erp_groups.select("number", "erp.name", "erp.birthdate").distinct()
    already_matched = (
        number_matches.groupBy("number", profile)
        .agg(*group_aggs)
        .toDF("number", "crm", "taken", "taken_ids")
    )
    remaining = (
        lookup(erp_identities, customer_groups, ["name", "birthdate"], "inner")
        .join(already_matched, ["number", "crm"], "left")
        .fillna(0)
    )
    # When one customer remains in a group, XOR cancels the already matched ids and leaves that customer's id.
    remaining_id_sql = "IF(customers = taken + 1, ids ^ taken_ids, NULL) AS customer_id"
    remaining = remaining.filter("customers > taken").selectExpr(
        "number", "crm", remaining_id_sql, "customers - taken AS customers"
    )
    return lookup(
        checkpoint(remaining),
        sized(customers.drop("crm")),
        "customer_id",
        spread_by=["number"],
    )


def select_best_links(
    unmatched_keys: DataFrame,
    pairs: DataFrame,
    weights: MatchWeights,
    min_probability: float = 0.6,
) -> DataFrame:
    """Link each ERP key to its highest-scoring customer if the match probability reaches ``min_probability``.

    The probability is normalized over all candidates plus the possibility of no match.
    """
    candidate = F.struct(
        weights.log_odds().alias("match_weight"),
        "customer_id",
        "customer_number",
        *COMPARISONS,
    )
    best_matches = (
        pairs.withColumn("candidate", candidate)
        .groupBy("erp_table", "number")
        .agg(
            F.expr("max(candidate) AS best"),
            F.expr("1 + sum(customers * exp(candidate.match_weight)) AS all_odds"),
        )
        .selectExpr(
            "erp_table",
            "number",
            "best.*",
            "round(exp(best.match_weight) / all_odds, 6) AS probability",
        )
        .filter(f"probability >= {min_probability} AND customer_id IS NOT NULL")
    )
    return lookup(
        unmatched_keys,
        sized(best_matches),
        ["erp_table", "number"],
        "inner",
        spread_by=["cid"],
    ).selectExpr(
        "erp_table",
        "cid AS erp_key",
        "customer_id",
        "customer_number",
        "probability",
        "match_weight",
        *COMPARISONS,
    )


def link_unmatched_erp_rows(extract: Extract) -> DataFrame:
    """Learn match weights from the candidate pairs, and propose a customer for each ERP key with a likely match."""
    unmatched_keys, pairs = build_candidate_pairs(extract)
    pairs = checkpoint(pairs)
    weights = learn_match_weights(
        pairs,
        {name: num_levels for name, (num_levels, _) in COMPARISONS.items()},
        "pairs",
    )
    log.info("learned %s", weights)
    return select_best_links(unmatched_keys, pairs, weights)


def learned_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links between ERP rows and CRM customers that exact key joins miss, with the evidence for each."""
    return link_unmatched_erp_rows(read_extract(spark, data_dir))
