"""Unit tests for the reports and customer views, using small inputs and hand-computed expected results."""

from datetime import date

import pytest

from starloom.plans.identity.duplicates import customer_golden_record
from starloom.plans.incremental.customers import customer_history, customer_refresh_diff
from starloom.plans.reports import customers, mart, products, revenue, shipping
from starloom.plans.star.facts import sales_lines
from starloom.schemas import (
    CATEGORIES,
    CUSTOMER_FEED,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import (
    assert_rows,
    create_df,
    record,
    make_sales_row,
    version,
    write_tables,
)

# Customer 1 has two countries and category AA_BB has two names, so a plain join would fan out their sales lines.
MASTER_DATA = {
    CUSTOMERS: [record(1, "A", status="M", gender="F"), record(2, "B")],
    DEMOGRAPHICS: [("A", "1994-01-02", None)],
    LOCATIONS: [("A", "US"), ("A", "DE")],
    PRODUCTS: [
        version("P", cost=4, line="R"),
        version("Q", cost=1, line="M"),
        version("Unsold", category="ZZ-ZZ"),
    ],
    CATEGORIES: [("AA_BB", "Tents", "Domes", None), ("AA_BB", "Bikes", "Racers", None)],
}


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the master data, the given sales lines and any table overrides."""
    return lambda job, lines, overrides={}: job(
        spark, write_tables(tmp_path, MASTER_DATA | {SALES: lines} | overrides)
    )


def test_sales_mart_has_one_row_per_sales_line(report):
    mart_df = report(
        mart.sales_mart,
        [
            make_sales_row(),
            make_sales_row(),
            make_sales_row(product="p", customer=9, ordered=0, quantity=3, price=-2),
        ],
    )
    assert_rows(
        mart_df.select(
            "customer_id",
            "product_number",
            "order_date",
            "sales",
            "country",
            "gender",
            "category",
            "cost",
        ),
        """1 | P | 2024-01-01 | 10 | Germany | Female | Bikes | 4
           1 | P | 2024-01-01 | 10 | Germany | Female | Bikes | 4
           9 | p | None       | 6  | None    | None   | None  | None""",
    )


def test_customer_without_sales_has_zero_totals(report):
    lines = [
        make_sales_row("O1"),
        make_sales_row("O2", None, ordered=20240301, quantity=2),
        make_sales_row(None, ordered=0, price=None),
    ]
    assert_rows(
        report(customers.customer_report, [*lines, make_sales_row(customer=9)]),
        """1 | Germany | 31   | 2 | 1 | 4 | 30 | 2024-01-01 | 2024-03-01 | 15
           2 | None    | None | 0 | 0 | 0 | 0  | None       | None       | None""",
    )


def test_line_with_null_price_adds_units_but_no_cost(report):
    lines = [
        make_sales_row(quantity=3),
        make_sales_row("O2", customer=None, ordered=20240301, quantity=5, price=None),
        make_sales_row(product="Q"),
    ]
    assert_rows(
        report(
            products.product_report, [*lines, make_sales_row(product="Unlisted")]
        ).drop("product_name"),
        """P      | Bikes | 4 | 2 | 1 | 8 | 30 | 18 | 2024-03-01 | 0.75
           Q      | Bikes | 1 | 1 | 1 | 1 | 10 | 9  | 2024-01-01 | 0.25
           Unsold | None  | 0 | 0 | 0 | 0 | 0  | 0  | None       | None""",
    )


def test_monthly_trend_fills_missing_months_and_resets_ytd_in_january(report):
    lines = [
        make_sales_row(ordered=20231130, price=30),
        make_sales_row(product="Q", ordered=20231101),
        make_sales_row(ordered=20240201, price=6),
    ]
    assert_rows(
        report(
            revenue.monthly_sales_trend,
            [
                *lines,
                make_sales_row(product=None, price=None),
                make_sales_row(ordered=0),
            ],
        ),
        """Bikes | 2023-11-01 | 2 | 40 | 40 | 40
           Bikes | 2023-12-01 | 0 | 0  | 40 | 20
           Bikes | 2024-01-01 | 0 | 0  | 0  | 13.3333
           Bikes | 2024-02-01 | 1 | 6  | 6  | 2
           None  | 2024-01-01 | 1 | 0  | 0  | 0""",
    )


def test_yoy_growth_requires_positive_revenue_in_previous_calendar_year(report):
    revenue_by_date = {20200101: None, 20210101: 10, 20220101: 25, 20240101: 5}
    assert_rows(
        report(
            products.product_year_over_year,
            [
                make_sales_row(ordered=day, price=price)
                for day, price in revenue_by_date.items()
            ],
        ),
        """P | 2020 | 0  | None | None | below
           P | 2021 | 10 | 0    | None | equal
           P | 2022 | 25 | 10   | 1.5  | above
           P | 2024 | 5  | None | None | below""",
    )


def test_cube_distinguishes_nulls_from_subtotals_and_counts_distinct_orders(report):
    assert_rows(
        report(
            revenue.sales_cube,
            [make_sales_row(), make_sales_row(product=None, quantity=2)],
        ),
        """0 | 2024 | Germany | Bikes | 1 | 1 | 1 | 1 | 10
           0 | 2024 | Germany | None  | 1 | 1 | 1 | 2 | 20
           1 | 2024 | Germany | None  | 2 | 1 | 1 | 3 | 30
           2 | 2024 | None    | Bikes | 1 | 1 | 1 | 1 | 10
           2 | 2024 | None    | None  | 1 | 1 | 1 | 2 | 20
           3 | 2024 | None    | None  | 2 | 1 | 1 | 3 | 30
           4 | None | Germany | Bikes | 1 | 1 | 1 | 1 | 10
           4 | None | Germany | None  | 1 | 1 | 1 | 2 | 20
           5 | None | Germany | None  | 2 | 1 | 1 | 3 | 30
           6 | None | None    | Bikes | 1 | 1 | 1 | 1 | 10
           6 | None | None    | None  | 1 | 1 | 1 | 2 | 20
           7 | None | None    | None  | 2 | 1 | 1 | 3 | 30""",
    )


def test_top_products_breaks_ties_by_code_point_order(report):
    prices = {"a": 1, "Z": 1, "B": 5, "C": 4, "D": 3, "E": 3, None: 9}
    lines = [
        make_sales_row(product=product, price=price)
        for product, price in prices.items()
    ]
    assert_rows(
        report(
            products.top_products_by_country,
            [*lines, make_sales_row(customer=2), make_sales_row(ordered=0)],
        ),
        """Germany | 2024 | 1 | B | 5
           Germany | 2024 | 2 | C | 4
           Germany | 2024 | 3 | D | 3
           Germany | 2024 | 4 | E | 3
           Germany | 2024 | 5 | Z | 1""",
    )


def test_customer_age_band_changes_on_birthday(report):
    lines = [
        make_sales_row(),
        make_sales_row(product="Q", ordered=20240102),
        make_sales_row(product="Unlisted", ordered=19940101),
    ]
    assert_rows(
        report(
            revenue.demographic_sales,
            [
                *lines,
                make_sales_row(customer=2, price=None),
                make_sales_row(customer=9),
            ],
        ),
        """under 30 | Female | Married | 1 | 0  | 10 | 0 | 0 | 0
           30-44    | Female | Married | 1 | 10 | 0  | 0 | 0 | 0
           unknown  | Female | Married | 1 | 0  | 0  | 0 | 0 | 10
           unknown  | n/a    | n/a     | 1 | 0  | 0  | 0 | 0 | 0""",
    )


def test_shipping_lag_percentiles_use_nearest_rank(report):
    lines = [make_sales_row(shipped=20240101)] * 10 + [
        make_sales_row(shipped=20240103, due=20240103)
    ] * 9
    late_line = make_sales_row(shipped=20240123, due=20240122)
    excluded_lines = [make_sales_row(shipped=20231231), make_sales_row()]
    assert_rows(
        report(shipping.shipping_performance, [*lines, late_line, *excluded_lines]),
        "Germany | 2024 | 20 | 2 | 0 | 2 | 1",
    )


def test_backlog_includes_order_date_and_excludes_ship_date(spark):
    lines = [
        make_sales_row(ordered=20231201, shipped=20240103, due=20240101),
        make_sales_row(ordered=20240102, shipped=20240104, due=20230101, price=None),
        make_sales_row(ordered=20240102, shipped=20240102),
        make_sales_row(),
    ]
    assert_rows(
        shipping.compute_daily_backlog(
            sales_lines(create_df(spark, SALES, lines)),
            date(2024, 1, 1),
            date(2024, 1, 4),
        ),
        """2024-01-01 | 1 | 10 | 0
           2024-01-02 | 2 | 10 | 2
           2024-01-03 | 1 | 0  | 1
           2024-01-04 | 0 | 0  | 0""",
    )


def test_cohort_retention_uses_calendar_months(report):
    purchases = [
        (1, 20231231),
        (1, 20240101),
        (1, 20240131),
        (9, 20231201),
        (3, 20240115),
        (None, 20231201),
        (4, 0),
    ]
    assert_rows(
        report(
            customers.cohort_retention,
            [
                make_sales_row(customer=customer, ordered=day)
                for customer, day in purchases
            ],
        ),
        """2023-12-01 | 0 | 2 | 20 | 1
           2023-12-01 | 1 | 1 | 20 | 0.5
           2024-01-01 | 0 | 1 | 10 | 1""",
    )


def test_rfm_scores_ties_equally_and_excludes_run_date(report):
    lines = [
        make_sales_row("O1", customer=1, ordered=20251231, price=1),
        make_sales_row("O2", customer=1, ordered=20250101, price=1),
        make_sales_row("O3", customer=2, ordered=20251231, price=7),
        make_sales_row(None, customer=3, ordered=20251222, price=7),
        make_sales_row("O4", customer=3, ordered=20260101),
    ]
    assert_rows(
        report(customers.rfm_scores, lines),
        """1 | 1  | 2 | 2 | 2 | 4 | 1
           2 | 1  | 1 | 7 | 2 | 2 | 2
           3 | 10 | 0 | 7 | 1 | 1 | 2""",
    )


def test_abc_class_ends_when_cumulative_share_reaches_threshold(report):
    prices = {"b": 40, "a": 40, "c": 15, "d": 5, "free": None, None: 99}
    assert_rows(
        report(
            products.product_abc_classes,
            [
                make_sales_row(product=product, price=price)
                for product, price in prices.items()
            ],
        ),
        """a | 40 | 1 | 0.4  | A
           b | 40 | 2 | 0.8  | A
           c | 15 | 3 | 0.95 | B
           d | 5  | 4 | 1    | C""",
    )


def test_customer_stays_active_for_exact_rolling_window_length(report):
    purchases = [
        (1, 20230101),
        (2, 20230130),
        (2, 20230131),
        (2, 20230131),
        (3, 20231231),
        (3, 20240101),
    ]
    assert_rows(
        report(
            customers.rolling_active_customers,
            [
                make_sales_row(customer=customer, ordered=day)
                for customer, day in purchases
            ],
        ),
        """2023-01-01 | 1 | 1 | 1 | 1
           2023-01-30 | 1 | 2 | 2 | 1
           2023-01-31 | 1 | 1 | 2 | 0
           2023-12-31 | 1 | 1 | 3 | 1
           2024-01-01 | 1 | 1 | 2 | 0""",
    )


def test_asof_cost_includes_start_date_and_breaks_ties_by_last_version(report):
    start_dates = {1: "2024-01-01", 2: "2024-02-01", 3: "2024-02-01", 4: None}
    versions = [
        version("P", start_date, cost=product_id) | {"prd_id": product_id}
        for product_id, start_date in start_dates.items()
    ]
    lines = [
        make_sales_row(ordered=day, quantity=2)
        for day in (20231231, 20240131, 20240201, 0)
    ]
    assert_rows(
        report(products.sales_asof_cost, lines, {PRODUCTS: versions}).drop(
            "sls_ord_num", "sls_prd_key"
        ),
        """2023-12-31 | 2 | 20 | None | None | None
           2024-01-31 | 2 | 20 | 1    | 1    | 18
           2024-02-01 | 2 | 20 | 3    | 3    | 14
           None       | 2 | 20 | None | None | None""",
    )


def test_golden_record_uses_latest_valid_value_per_field(report):
    records = [
        record(1, "", first=" ", last="New", status="?", created="2024-03-01"),
        record(1, "K", last="Old", status="s", created="2024-02-01"),
        record(1, "L", first=" Ann ", status="M", created="never"),
        record(2, created=None),
        record(None, "X"),
    ]
    assert_rows(
        report(customer_golden_record, [], {CUSTOMERS: records}),
        """1 | K    | Ann  | New  | Single | n/a | 2024-03-01 | 3
           2 | None | None | None | n/a    | n/a | None       | 0""",
    )


def test_customer_history_skips_noop_updates_but_keeps_reverts(report):
    extract_records = [
        record(1, last="A", created="2024-01-01"),
        record(1, last=" A", created="2024-02-01"),
    ]
    feed_records = [
        record(1, last=last_name, created="2024-03-01") for last_name in "CB"
    ] + [record(1, last="A", created="2024-04-01")]
    history_df = report(
        customer_history,
        [],
        {
            CUSTOMERS: [*extract_records, record(2, created="bad")],
            CUSTOMER_FEED: feed_records,
        },
    )
    assert_rows(
        history_df.select(
            "cst_id", "version", "cst_lastname", "valid_from", "valid_to"
        ),
        """1 | 1 | A | 2024-01-01 | 2024-02-29
           1 | 2 | B | 2024-03-01 | 2024-03-31
           1 | 3 | A | 2024-04-01 | None""",
    )


def test_new_customer_shifts_subsequent_surrogate_keys(report):
    extract_records = [
        record(customer_id, f"K{customer_id}") for customer_id in (1, 3, 4)
    ]
    feed_records = [record(2, "K2"), record(4, "K4", last="New", created="2024-01-02")]
    assert_rows(
        report(
            customer_refresh_diff,
            [],
            {CUSTOMERS: extract_records, CUSTOMER_FEED: feed_records},
        ),
        """2 | None | 2 | added   |
           3 | 2    | 3 | rekeyed |
           4 | 3    | 4 | changed | create_date,last_name""",
    )
