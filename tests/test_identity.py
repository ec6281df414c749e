"""Compare duplicate detection and clustering with brute force, and learned matching with held-out links."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from starloom.plans.identity.countries import (
    country_harmonization,
    propose_country_names,
)
from starloom.plans.identity.duplicates import (
    customer_identity_clusters,
    near_duplicate_customers,
)
from starloom.plans.identity.matching import (
    build_candidate_pairs,
    learned_customer_matching,
)
from starloom.schemas import CUSTOMER_FEED, CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from tests.naive import connected_components, edit_distance
from tests.support import (
    collect_multiset,
    make_extract,
    create_df,
    run_duckdb_query,
    record,
    read_table_rows,
    write_tables,
)


def test_near_duplicates(spark, awkward_dir):
    customers = run_duckdb_query(
        awkward_dir,
        """SELECT customer_id, birthdate, first_name || ' ' || last_name FROM first_customer_rows
           WHERE birthdate IS NOT NULL AND first_name != '' AND last_name != '' ORDER BY customer_id""",
        "first_customer_rows",
    )
    expected = Counter(
        (id_a, id_b, birthdate_a, distance)
        for (id_a, birthdate_a, name_a), (id_b, birthdate_b, name_b) in combinations(
            customers, 2
        )
        if birthdate_a == birthdate_b
        and (distance := edit_distance(name_a.lower(), name_b.lower())) <= 2
    )
    assert expected
    assert collect_multiset(near_duplicate_customers(spark, awkward_dir)) == expected


def test_identity_clusters(spark, awkward_dir):
    records = [
        row
        for table in (CUSTOMERS, CUSTOMER_FEED)
        for row in read_table_rows(awkward_dir, table)
    ]
    ids_by_key = defaultdict(set)
    for row in records:
        if row["cst_id"] is not None:
            ids_by_key[(row["cst_key"] or "").strip().upper() or row["cst_id"]].add(
                row["cst_id"]
            )
    roots = connected_components(
        (a, b) for ids in ids_by_key.values() for a in ids for b in ids
    )
    cluster_sizes = Counter(roots.values())
    expected = Counter(
        (customer_id, root, cluster_sizes[root]) for customer_id, root in roots.items()
    )
    assert collect_multiset(customer_identity_clusters(spark, awkward_dir)) == expected


def test_matching_recovers_corrupted_keys(spark, medium_dir, tmp_path):
    # These key corruptions are synthetic.
    corruptions = [
        str.lower,
        "{} ".format,
        "NASNAS{}".format,
        lambda key: f"{key[:2]}_{key[2:]}",
        lambda key: f"X{key[1:]}",
    ]
    sql = "SELECT cst_key, min(cst_id) FROM clean_customers GROUP BY 1 HAVING count(*) = 1"
    id_by_key = dict(run_duckdb_query(medium_dir, sql, "clean_customers"))
    tables = {
        table: read_table_rows(medium_dir, table)
        for table in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS)
    }
    rng, ground_truth = random.Random(3), {}
    for row in rng.sample(
        [row for row in tables[DEMOGRAPHICS] if row["cid"] and row["cid"] in id_by_key],
        200,
    ):
        customer_id, row["cid"] = id_by_key[row["cid"]], rng.choice(corruptions)(
            row["cid"]
        )
        ground_truth[row["cid"].removeprefix("NAS")] = customer_id
    data_dir = write_tables(tmp_path, tables)

    links = learned_customer_matching(spark, data_dir).collect()

    recovered = [
        link
        for link in links
        if link.erp_table == DEMOGRAPHICS.name and link.erp_key in ground_truth
    ]
    assert len(recovered) >= 0.9 * len(ground_truth)
    assert all(link.customer_id == ground_truth[link.erp_key] for link in recovered)
    # Most unmatched keys belong to accounts missing from the CRM. They must not be linked to a similar customer number.
    false_positives = [
        link
        for link in links
        if link.erp_key not in ground_truth and link.number_level == 1
    ]
    assert len(false_positives) <= 0.05 * len(links)


def test_placeholder_values_do_not_cause_cartesian_product(spark):
    # 200 customers and 200 unmatched records share a name and birthdate but have dissimilar customer numbers.
    customer_numbers = [f"K{index:03}" * 3 for index in range(400)]
    records = [
        record(index if index < 200 else None, number, "No", "Name")
        for index, number in enumerate(customer_numbers)
    ]
    demographics = [(number, "1900-01-01", None) for number in customer_numbers]
    extract = make_extract(spark, {CUSTOMERS: records, DEMOGRAPHICS: demographics})
    assert collect_multiset(
        build_candidate_pairs(extract)[1].select("customer_id", "pairs")
    ) == {(None, 200): 200}


def test_country_spellings_map_to_canonical_names(spark):
    expected = {
        "de": ("Germany", "code"),
        "DEU": ("Germany", "code"),
        "GERMANY": ("Germany", "name"),
        "Deutschland": ("Germany", "translation"),
        "Germny": ("Germany", "typo"),
        "u.s.a.": ("United States", "code"),
        "Espana": ("Spain", "translation"),
        "日本": ("Japan", "translation"),
        "Austria": ("Austria", "name"),
        "Australia": ("Australia", "name"),
        "Korea, Republic of": ("South Korea", "name"),
        "Korea (Democratic People's Republic of)": ("North Korea", "name"),
        "Atlantis": ("Atlantis", "unrecognized"),
        "ATLÄNTIS": ("Atlantis", "unrecognized"),
        "Iteland": ("Iteland", "unrecognized"),
        "ring twice and leave the parcel at the blue gate": (None, "unrecognized"),
    }
    locations_df = create_df(
        spark,
        LOCATIONS,
        [("K", spelling) for spelling in [*expected, "Atlantis", "n/a"]],
    )
    proposals_df = propose_country_names(locations_df).select(
        "spelling", "proposed_name", "evidence"
    )
    assert collect_multiset(proposals_df) == Counter(
        (spelling, *proposal) for spelling, proposal in expected.items()
    )


def test_country_harmonization_returns_one_proposal_per_spelling(spark, medium_dir):
    proposals = country_harmonization(spark, medium_dir).collect()
    sql = "SELECT cntry, count(*) FROM clean_locations WHERE cntry != 'n/a' GROUP BY 1"
    spelling_counts = run_duckdb_query(medium_dir, sql, "clean_locations")
    assert sorted((row.spelling, row.row_count) for row in proposals) == sorted(
        spelling_counts
    )
    assert all(
        row.proposed_name and row.country_code for row in proposals if row.row_count > 1
    )
    assert {
        row.proposed_name for row in proposals if row.evidence == "unrecognized"
    } <= {None}
    assert [row.spelling for row in proposals if row.doubtful] == ["NA"]
