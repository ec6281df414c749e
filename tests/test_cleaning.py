"""Test cleaning rules and star schema join semantics on synthetic data small enough to verify by hand."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from starloom.functions.dates import compact_date, age_in_years, iso_date
from starloom.functions.text import strip
from starloom.plans.star import cleaning
from starloom.plans.star.dimensions import customer_dimension
from starloom.plans.star.facts import build_star
from starloom.plans.star.storing import fact_sales
from starloom.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import collect_multiset, make_extract, create_df, settings


def apply_to_values(spark, function, data_type, values):
    df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return dict(df.select("value", function("value")).collect())


def test_strip_matches_python_str_strip(spark):
    texts = [
        f"{chr(code_point)}a b{chr(code_point)}" for code_point in range(1, 0x3100)
    ]
    assert apply_to_values(spark, strip, "string", texts) == {
        text: text.strip() for text in texts
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_compact_date_parses_only_valid_dates(spark, ansi):
    def parse_date(number):
        try:
            return (
                date(number // 10000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (0, 999, 1000, 1900, 2000, 2023, 2024, 9999, 10000)
    numbers = [year * 10000 + mmdd for year in years for mmdd in range(1400)] + [
        -20240105,
        2**31 - 1,
        -(2**31),
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert apply_to_values(spark, compact_date, "int", numbers) == {
            number: parse_date(number) for number in numbers
        }


def test_iso_date_requires_exact_format(spark):
    valid = {
        "0001-01-01": date(1, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "2025",
        "2024-2-9",
        "2023-02-29",
        "0000-01-01",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024-01-05T10",
    ]
    assert apply_to_values(
        spark, iso_date, "string", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_age_increments_on_march_first_for_leap_day_birthdate(spark):
    dates_df = create_df(
        spark,
        {"born": "date", "day": "date"},
        [("2000-02-29", "2023-02-28"), ("2000-02-29", "2023-03-01")],
    )
    assert [
        row[0] for row in dates_df.select(age_in_years("born", "day")).collect()
    ] == [22, 23]


def test_customer_cleaning_keeps_latest_record_per_non_null_id(spark):
    records = [
        (None, "K0", "No", "Id", "S", "M", "2025-01-01"),
        (1, "K1", "Old", "Name", "S", "M", "2025-01-01"),
        (1, "K1", " Ida\t", "\u00a0Berg ", " m", "f", "2025-06-15"),
        (1, "K1", "Undated", "Name", "S", "M", "soon"),
        (2, None, "Tie", "Loser", "S", "M", None),
        (2, "K2", " ", None, "X", "Male", None),
    ]
    assert set(
        collect_multiset(
            cleaning.cleaned_customers(create_df(spark, CUSTOMERS, records))
        )
    ) == {
        (1, "K1", "Ida", "Berg", "Married", "Female", date(2025, 6, 15)),
        (2, "K2", "", None, "n/a", "n/a", None),
    }


def test_demographics_cleaning_strips_one_prefix_and_nulls_future_birthdates(spark):
    rows = [
        ("NASK1", "2020-05-05", "FEMALE"),
        ("NASNASK2", "2020-05-06", " male"),
        ("nasK3", "1900-01-01", "X"),
    ]
    assert set(
        collect_multiset(
            cleaning.cleaned_demographics(
                create_df(spark, DEMOGRAPHICS, rows), as_of=date(2020, 5, 5)
            )
        )
    ) == {
        ("K1", date(2020, 5, 5), "Female"),
        ("NASK2", None, "Male"),
        ("nasK3", date(1900, 1, 1), "n/a"),
    }


def test_location_cleaning_standardizes_values_and_is_idempotent(spark):
    rows = [
        ("K-1", "DE"),
        ("K-2-2", " US"),
        ("K3", "USA"),
        ("K–4", " "),
        (None, None),
        ("K6", "de "),
    ]
    cleaned_df = cleaning.cleaned_locations(create_df(spark, LOCATIONS, rows))
    assert dict(cleaned_df.collect()) == {
        "K1": "Germany",
        "K22": "United States",
        "K3": "United States",
        "K–4": "n/a",
        None: "n/a",
        "K6": "de",
    }
    assert collect_multiset(cleaning.cleaned_locations(cleaned_df)) == collect_multiset(
        cleaned_df
    )


def test_product_version_ends_one_day_before_next_version_starts(spark):
    rows = [
        (1, "SH-TA-TA-K1", "Tarp", None, "r ", "2023-01-01", "1999-01-01"),
        (2, "SH-TX-TA-K1", "Tarp", -3, "Z", "2023-06-01", None),
        (3, "SH-TA-TA-K1", "Tarp", 5, "S", None, None),
        (4, "SH", "Stub", 5, None, "2023-01-01", None),
    ]
    assert set(
        collect_multiset(cleaning.cleaned_products(create_df(spark, PRODUCTS, rows)))
    ) == {
        (1, "SH_TA", "TA-K1", "Tarp", 0, "Road", date(2023, 1, 1), date(2023, 5, 31)),
        (2, "SH_TX", "TA-K1", "Tarp", -3, "n/a", date(2023, 6, 1), None),
        (3, "SH_TA", "TA-K1", "Tarp", 5, "Other Sales", None, None),
        (4, "SH", "", "Stub", 5, "n/a", date(2023, 1, 1), None),
    }


def test_sales_and_price_corrections_both_use_raw_values(spark):
    expected = {
        (999, 2, 50): (100, 50),
        (100, 2, -5): (10, 50),
        (100, 2, None): (None, 50),
        (100, 2, 0): (0, 50),
        (None, 2, -50): (100, None),
        (-100, 2, -50): (100, -50),
        (100, 0, None): (None, None),
        (Decimal("0.05"), -2, None): (None, Decimal("-0.03")),
        (None, -(2**31), Decimal("99999999.99")): (
            -(2**31) * Decimal("99999999.99"),
            Decimal("99999999.99"),
        ),
    }
    sales_df = create_df(
        spark,
        SALES,
        [
            dict(zip(("sls_sales", "sls_quantity", "sls_price"), raw))
            for raw in expected
        ],
    )
    assert collect_multiset(
        cleaning.cleaned_sales(sales_df).select("sls_sales", "sls_price")
    ) == Counter(expected.values())


def test_crm_gender_takes_precedence_and_missing_location_stays_null(spark):
    tables = {
        CUSTOMERS: [
            {"cst_id": 9, "cst_key": "A", "cst_gndr": "F"},
            {"cst_id": 3},
            {"cst_id": 5, "cst_key": "C"},
        ],
        DEMOGRAPHICS: [("NASA", None, "M"), (None, None, "M")],
        LOCATIONS: [("A", "")],
    }
    dimension_df = customer_dimension(make_extract(spark, tables)).select(
        "customer_key", "customer_id", "gender", "country"
    )
    assert set(collect_multiset(dimension_df)) == {
        (1, 3, "Male", None),
        (2, 5, "n/a", None),
        (3, 9, "Female", "n/a"),
    }


def test_fact_join_fans_out_on_duplicate_business_keys_and_keeps_orphans(spark):
    tables = {
        CUSTOMERS: [{"cst_id": 1, "cst_key": "A"}],
        LOCATIONS: [("A", "DE"), ("A", "US")],
        PRODUCTS: [{"prd_key": "SH-TA-P1"}],
        CATEGORIES: [{"id": "SH_TA"}],
        SALES: [
            {"sls_prd_key": "P1", "sls_cust_id": 1},
            {"sls_prd_key": "p1", "sls_cust_id": 2},
        ],
    }
    fact_df = build_star(make_extract(spark, tables)).sales
    assert collect_multiset(fact_df.select("product_key", "customer_key")) == Counter(
        [(1, 1), (1, 2), (None, None)]
    )


def test_fact_sales_logs_row_count_and_warns_about_orphans(spark, small_dir, caplog):
    with caplog.at_level("INFO", "starloom"):
        fact_df = fact_sales(spark, small_dir)
    assert f"fact_sales: {fact_df.count()} rows written" in caplog.text
    assert (
        f"{fact_df.filter('product_key IS NULL').count()} fact rows lack a product"
        in caplog.text
    )
