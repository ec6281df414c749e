"""Unit tests for the data quality checks, using small inputs and hand-computed expected results."""

from starloom.plans.quality import amounts, keys, master_data, orders, profiles
from starloom.plans.star.cleaning import cleaned_sales
from starloom.plans.star.facts import StarSchema, build_star
from starloom.schemas import (
    BUILT_TABLES,
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import (
    assert_rows,
    make_extract,
    create_df,
    record,
    make_sales_row,
    version,
)


def make_invalid_star_schema(spark):
    customers = [
        {"customer_key": 1, "customer_id": 10},
        {"customer_key": 1, "customer_id": 11},
        {"customer_id": 11},
    ]
    products = [
        {"product_key": 5, "product_number": "", "category_id": "AA_BB"},
        {"product_key": 5, "product_number": "", "category_id": "aa_bb"},
        {"product_key": 6},
    ]
    sales = [
        {"product_key": 5, "customer_key": 2},
        {"product_key": 7, "customer_key": 2},
        {"customer_key": 1},
        {},
    ]
    return StarSchema(
        *[
            create_df(spark, table, rows)
            for table, rows in zip(BUILT_TABLES, (customers, products, sales))
        ]
    )


def test_row_missing_both_keys_is_included_in_all_orphan_counts(spark):
    assert_rows(
        keys.count_orphans(make_invalid_star_schema(spark).sales), "4 | 2 | 1 | 1"
    )


def test_finds_null_and_duplicate_primary_keys(spark):
    erp_sources = {
        DEMOGRAPHICS: [{"cid": "NASK1"}, {"cid": "K1"}, {"cid": "k1"}],
        LOCATIONS: [{"cid": "K-1"}, {}],
        CATEGORIES: [{"id": "AA_BB"}] * 3,
    }
    assert_rows(
        keys.find_primary_key_violations(
            make_extract(spark, erp_sources), *make_invalid_star_schema(spark)[:2]
        ),
        """dim_customers.customer_key  | 1     | 2
           dim_customers.customer_key  | None  | 1
           dim_customers.customer_id   | 11    | 2
           dim_products.product_key    | 5     | 2
           dim_products.product_number |       | 2
           dim_products.product_number | None  | 1
           clean_demographics.cid      | K1    | 2
           clean_locations.cid         | None  | 1
           erp_px_cat_g1v2.id          | AA_BB | 3""",
    )


def test_finds_foreign_key_violations(spark):
    sources = {
        SALES: [
            make_sales_row(product="", customer=10),
            make_sales_row(product=" ", customer=12),
            make_sales_row(product=None, customer=12),
        ],
        CATEGORIES: [{"id": "AA_BB"}] * 2,
    }
    assert_rows(
        keys.find_foreign_key_violations(
            make_extract(spark, sources), make_invalid_star_schema(spark)
        ).replace(" ", "space"),
        """fact_sales.product_key        | 7     | 1
           fact_sales.customer_key       | 2     | 2
           crm_sales_details.sls_prd_key | space | 1
           crm_sales_details.sls_cust_id | 12    | 2
           dim_products.category_id      | aa_bb | 1""",
    )


def test_finds_customer_numbers_missing_or_duplicated_in_a_source(spark):
    sources = {
        CUSTOMERS: [
            record(1, "A"),
            record(2, "B"),
            record(3, "B"),
            record(4, None),
            record(None, "C"),
        ],
        DEMOGRAPHICS: [{"cid": cid} for cid in ("NASA", "B", "NASB", "B", "C")],
        LOCATIONS: [{"cid": cid} for cid in ("-A", None, None)],
    }
    assert_rows(
        keys.check_customer_number_coverage(make_extract(spark, sources)),
        """B    | 2 | 3 | 0 | 6
           C    | 0 | 1 | 0 | 0
           None | 1 | 0 | 2 | 2""",
    )


def test_column_profile_distinguishes_blank_from_padded_and_includes_empty_tables(
    spark,
):
    rows = [
        ("a", 1),
        ("a", 1),
        ("A", 1),
        (" \U0001d400b", None),
        (" \t", None),
        ("", 2),
        (None, None),
    ]
    tables = {
        "full": create_df(spark, {"word": "string", "n": "int"}, rows),
        "empty": create_df(spark, {"word": "string"}, []),
    }
    assert_rows(
        profiles.profile_columns(tables),
        """full  | word | 7 | 1 | 5 | 2 | 2    | 1    | 3
           full  | n    | 7 | 3 | 2 | 3 | None | None | None
           empty | word | 0 | 0 | 0 | 0 | 0    | 0    | 0""",
    )


def test_code_mapping_profile_flags_only_populated_values_mapped_to_default(spark):
    sources = {
        CUSTOMERS: [record(None, status="m", gender="Male")] * 2,
        DEMOGRAPHICS: [{"gen": "male"}, {"gen": "n/a"}, {"gen": "N/A"}],
        LOCATIONS: [{"cntry": "de"}, {"cntry": "DE"}, {"cntry": ""}],
        PRODUCTS: [{}],
    }
    assert_rows(
        profiles.profile_code_mappings(make_extract(spark, sources)),
        """cst_marital_status | m    | Married | 2 | False
           cst_gndr           | Male | n/a     | 2 | True
           gen                | male | Male    | 1 | False
           gen                | n/a  | n/a     | 1 | False
           gen                | N/A  | n/a     | 1 | True
           cntry              | de   | de      | 1 | False
           cntry              | DE   | Germany | 1 | False
           cntry              |      | n/a     | 1 | False
           prd_line           | None | n/a     | 1 | False""",
    )


def test_date_profile_assigns_first_matching_status(spark):
    date_strings = [
        None,
        "",
        " 2024-01-01",
        "2023-02-29",
        "0000-01-01",
        "2024-02-29",
        "2026-01-01",
        "2026-01-02",
    ]
    sources = {
        DEMOGRAPHICS: [{"bdate": date_string} for date_string in date_strings],
        SALES: [make_sales_row(ordered=0, shipped=2024011, due=20241301)],
    }
    assert_rows(
        profiles.profile_date_quality(make_extract(spark, sources)),
        """bdate        | missing    | 2 | None       | None
           bdate        | bad_form   | 1 | None       | None
           bdate        | impossible | 2 | None       | None
           bdate        | valid      | 2 | 2024-02-29 | 2026-01-01
           bdate        | future     | 1 | 2026-01-02 | 2026-01-02
           sls_order_dt | missing    | 1 | None       | None
           sls_ship_dt  | bad_form   | 1 | None       | None
           sls_due_dt   | impossible | 1 | None       | None""",
    )


def test_repair_impact_reports_changed_and_nulled_amounts(spark):
    measures = [(20, 2, 10), (100, 2, -5), (30, 3, None), (None, 2, 4), (0, 5, 0)]
    lines = [
        make_sales_row(sales=sales, quantity=quantity, price=price)
        for sales, quantity, price in measures
    ]
    assert_rows(
        amounts.summarize_repair_impact(create_df(spark, SALES, lines + lines[:1])),
        """ok           | ok       | 2 | 40  | 40 | 0 | 0
           mismatch     | negative | 1 | 100 | 10 | 0 | 1
           unverifiable | null     | 1 | 30  | 0  | 1 | 0
           null         | ok       | 1 | 0   | 8  | 0 | 0
           not_positive | zero     | 1 | 0   | 0  | 0 | 0""",
    )


def test_revenue_reconciliation_separates_repairs_from_join_fanout(spark):
    sources = {
        CUSTOMERS: [record(1, "A")],
        LOCATIONS: [{"cid": "A"}] * 2,
        PRODUCTS: [version("P")],
        SALES: [
            make_sales_row(ordered=20240131, sales=25, price=20),
            make_sales_row(customer=9, sales=5, price=5),
            make_sales_row(ordered=0, price=1),
        ],
    }
    extract = make_extract(spark, sources)
    assert_rows(
        amounts.reconcile_monthly_revenue(extract.sales, build_star(extract).sales),
        """2024-01-01 | 2 | 30 | -5 | 20 | 3 | 45 | 5
           None       | 1 | 0  | 1  | 1  | 2 | 2  | 0""",
    )


def test_duplicate_lines_match_on_all_columns_including_nulls(spark):
    lines = (
        [make_sales_row(quantity=2, price=-3)] * 3
        + [make_sales_row(order="o", quantity=2, price=-3)]
        + [{}] * 2
    )
    assert_rows(
        amounts.find_duplicate_lines(create_df(spark, SALES, lines)).select(
            "sls_ord_num", "copies", "excess_revenue"
        ),
        """O    | 3 | 12
           None | 2 | 0""",
    )


def test_price_outliers_require_ten_lines_and_fivefold_deviation_from_lower_median(
    spark,
):
    prices_by_product = {
        "P": [2, 2.01, 9, 9, 10, 12, 12, 12, 49.99, 50],
        "Few": [1] * 8 + [99, None],
    }
    lines = [
        make_sales_row(product=product, price=price)
        for product, prices in prices_by_product.items()
        for price in prices
    ]
    assert_rows(
        amounts.find_price_outliers(cleaned_sales(create_df(spark, SALES, lines))),
        """O | P | 2024-01-01 | 2  | 10 | low
           O | P | 2024-01-01 | 50 | 10 | high""",
    )


def test_reports_reason_for_each_dropped_record(spark):
    latest = record(1, "A", created="2024-05-01")
    duplicates = [
        latest | {"cst_key": "B"},
        record(1, "A", created="2024-04-30"),
        record(1, "A", created="soon"),
    ]
    incomplete = [
        record(2, "C", created="bad"),
        record(2, "C", created=None),
        record(None, "D", created="2024-01-01"),
    ]
    dropped_df = master_data.find_dropped_records(
        create_df(spark, CUSTOMERS, [latest, latest, *duplicates, *incomplete])
    )
    assert_rows(
        dropped_df.select(
            "cst_id", "cst_key", "cst_create_date", "reason", "kept_date"
        ),
        """1    | A | 2024-05-01 | copy       | 2024-05-01
           1    | B | 2024-05-01 | tie        | 2024-05-01
           1    | A | 2024-04-30 | superseded | 2024-05-01
           1    | A | soon       | superseded | 2024-05-01
           2    | C | None       | tie        | None
           None | D | 2024-01-01 | null_id    | None""",
    )


def test_gender_prefers_crm_and_falls_back_to_erp(spark):
    sources = {
        CUSTOMERS: [
            record(1, "A", gender="F"),
            record(2, None),
            record(3, "C"),
            record(4, "D"),
        ],
        DEMOGRAPHICS: [
            ("A", None, "M"),
            ("NASA", None, "male"),
            (None, None, "F"),
            ("D", None, "?"),
        ],
    }
    assert_rows(
        master_data.summarize_gender_agreement(make_extract(spark, sources)),
        """Female | Male   | Female | crm  | 2 | 1
           n/a    | Female | Female | erp  | 1 | 1
           n/a    | no row | n/a    | none | 1 | 1
           n/a    | n/a    | n/a    | none | 1 | 1""",
    )


def test_reports_only_invalid_version_chains(spark):
    versions = [
        version("Sound", "2024-01-01", end="2024-01-31"),
        version("Sound", "2024-02-01", end="2024-02-01"),
        version("Flawed", "2024-01-01", end="2024-01-31"),
        version("Flawed", "2024-01-01", end="2024-02-01"),
        version("Flawed", "2024-02-01", end="2024-01-15"),
        version("Flawed", None, end="2020-01-01"),
        version("Moved", "2024-01-01"),
        version("Moved", "2024-02-01", category="aa-bb"),
        {},
    ]
    assert_rows(
        master_data.find_invalid_version_chains(create_df(spark, PRODUCTS, versions)),
        """Flawed | 4 | 1 | 1 | 1 | 1 | 1
           Moved  | 2 | 0 | 0 | 2 | 0 | 0""",
    )


def test_order_consistency_check_allows_nulls_and_same_day_dates(spark):
    lines = [
        make_sales_row("Fine", shipped=20240101, due=20240101),
        make_sales_row("Fine", customer=None, ordered=0, shipped=20200101),
        make_sales_row("Two"),
        make_sales_row("Two", customer=2, ordered=20240102),
        make_sales_row("Early", shipped=20231231, due=20231231),
        make_sales_row(None, shipped=20231231),
    ]
    assert_rows(
        orders.find_inconsistent_orders(cleaned_sales(create_df(spark, SALES, lines))),
        """Two   | 2 | 2 | 2 | 0 | 0
           Early | 1 | 1 | 1 | 1 | 1""",
    )


def test_imputes_order_date_from_same_order_or_lower_median_shipping_lag(spark):
    # The shipping lags are 2 days, 4 days and one negative value.
    dated_lines = [
        *[
            make_sales_row(ordered=day, shipped=20240107)
            for day in (20240105, 20240103)
        ],
        make_sales_row(None, shipped=20230101),
    ]
    undated_lines = [
        make_sales_row(ordered=0, shipped=20240301),
        make_sales_row(None, ordered=None, shipped=20240301),
        make_sales_row("Alone", ordered=5),
    ]
    assert_rows(
        orders.impute_order_dates(
            cleaned_sales(create_df(spark, SALES, dated_lines + undated_lines))
        ),
        """O     | P | 1 | 2024-03-01 | 2024-01-03 | order
           None  | P | 1 | 2024-03-01 | 2024-02-28 | ship
           Alone | P | 1 | None       | None       | none""",
    )
