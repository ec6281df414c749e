"""Tests for full loads: what readers see after a refresh succeeds, is rejected, or is interrupted."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from starloom.cli import main
from starloom.plans.loading import conform, relational, restart, run_log
from starloom.plans.loading.refresh import refresh_star, stored_sales
from starloom.plans.star.facts import StarSchema, build_star, read_published_star
from starloom.schemas import (
    AS_OF,
    BUILT_TABLES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SOURCE_PATHS,
    SOURCES,
    STAR_TABLES,
)
from starloom.settings import overridden
from starloom.sources.csv_folder import read_csv_extract, write_csv_extract
from starloom.sources.extract import Extract, read_extract, read_extract_with_feeds
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    make_extract,
    create_df,
    write_tables,
)

# Source data with dates formatted as timestamps: one customer with two records and one sale.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMPED_SOURCES = {
    CUSTOMERS: [
        {
            "cst_id": 7,
            "cst_key": "K7",
            "cst_lastname": "Old",
            "cst_create_date": "2024-01-05 00:00:00",
        },
        {
            "cst_id": 7,
            "cst_key": "K7",
            "cst_lastname": "Young",
            "cst_create_date": "2025-01-05 23:30:00",
        },
    ],
    DEMOGRAPHICS: [{"cid": "K7", "bdate": "2020-06-01 00:00:00"}],
    PRODUCTS: [
        {"prd_id": 1, "prd_key": "AA-BB-P", "prd_start_dt": "2023-01-01 00:00:00"},
        {"prd_id": 2, "prd_key": "AA-BB-P", "prd_start_dt": "2024-01-01 00:00:00"},
    ],
    SALES: [{"sls_ord_num": "O1", "sls_prd_key": "P", "sls_cust_id": 7}],
}


def make_star_schema(spark, customers, products, sales):
    return StarSchema(
        *[
            create_df(spark, table, rows)
            for table, rows in zip(BUILT_TABLES, (customers, products, sales))
        ]
    )


@pytest.fixture
def good_star(spark):
    sales = [{"customer_key": 1, "product_key": 1, "sales": "9999999999.99"}, {}, {}]
    return make_star_schema(
        spark,
        [{"customer_key": 1, "last_name": "\U0001d400" * 50}],
        [{"product_key": 1}],
        sales,
    )


@pytest.fixture
def bad_star(spark):
    customers = [
        {"customer_key": 1},
        {"customer_key": 1, "gender": "x" * 21},
        {},
        {"customer_key": 2},
    ]
    orphan_sale = {"customer_key": 9, "product_key": 9}
    sales = [
        {"customer_key": 1},
        orphan_sale,
        orphan_sale | {"price": -(10**8)},
        {"sales": 10**10},
    ]
    return make_star_schema(spark, customers, [{"product_key": 1}], sales)


@pytest.fixture(scope="module")
def csv_folder(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    write_csv_extract(read_extract(spark, small_dir), folder)
    return folder


def test_every_row_is_conformed_or_quarantined(spark, awkward_dir, warehouse):
    extract = read_extract_with_feeds(spark, awkward_dir)
    assert not conform.conform_star(warehouse, extract).isEmpty()
    for table, df in zip(STAR_TABLES, build_star(extract)):
        conformed_df = warehouse.read(conform.CONFORMED_TABLES[table])
        assert dict(conformed_df.dtypes) == table.spark_types
        assert collect_multiset(conformed_df) + collect_multiset(
            warehouse.read(conform.QUARANTINE_TABLES[table])
        ) == collect_multiset(df)


def test_csv_refresh_is_correct_and_idempotent(spark, csv_folder, tmp_path, scratch):
    csv_extract = read_csv_extract(spark, csv_folder, scratch)
    data_dir = write_tables(
        tmp_path, {table: csv_extract.table(table).collect() for table in SOURCES}
    )
    warehouse_dir = str(tmp_path / "warehouse")

    refresh_star(spark, csv_folder, warehouse_dir, AS_OF)
    assert_matches_definition(
        stored_sales(spark, warehouse_dir), "stored_sales", data_dir
    )

    assert main(["refresh", csv_folder, warehouse_dir, "--as-of", str(AS_OF)]) == 0
    assert main(["refresh", str(tmp_path / "nowhere"), warehouse_dir]) == 1
    assert_matches_definition(
        stored_sales(spark, warehouse_dir), "stored_sales", data_dir
    )


def test_rejected_jdbc_load_returns_nonzero_exit_code(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {CUSTOMERS: [{"cst_id": 1, "cst_lastname": "x" * 51}]}
    )
    assert main(["run", "jdbc_load", data_dir]) == 1


def test_connection_count_is_configurable(spark):
    options = {"url": "jdbc:derby:memory:absent", "connections": "3", "batchsize": "50"}
    with overridden(
        spark,
        {relational.SETTINGS_PREFIX + name: value for name, value in options.items()},
    ):
        database = relational.get_configured_database(spark)
    assert (database.connections, database.properties) == (3, {"batchsize": "50"})


def test_restart_skips_completed_tables(spark, small_dir, warehouse):
    extract = read_extract(spark, small_dir)
    restart.ResumableRefresh(
        warehouse, extract, "monday", BUILT_TABLES
    ).write_dimensions()
    assert [df.count() for df in read_published_star(warehouse, BUILT_TABLES)] == [
        0,
        0,
        0,
    ]

    sales_only_extract = Extract({SALES: extract.sales}.__getitem__)
    empty_extract = Extract({}.__getitem__)
    restart.ResumableRefresh(
        warehouse, sales_only_extract, "monday", BUILT_TABLES
    ).run()
    restart.ResumableRefresh(warehouse, empty_extract, "monday", BUILT_TABLES).run()
    with pytest.raises(KeyError):
        restart.ResumableRefresh(
            warehouse, sales_only_extract, "tuesday", BUILT_TABLES
        ).run()
    for table, df in zip(STAR_TABLES, read_published_star(warehouse, BUILT_TABLES)):
        assert_matches_definition(df, table.name, small_dir)


@pytest.mark.parametrize(("source_changes", "builds"), [(False, 1), (True, 2)])
def test_interrupted_refresh_resumes_unless_source_files_changed(
    spark, tmp_path, warehouse, source_changes, builds
):
    def raise_connection_error(*args):
        raise ConnectionError

    write_csv_extract(make_extract(spark, TIMESTAMPED_SOURCES), str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(restart, "stage_fact", raise_connection_error)
        refresh_star(spark, str(tmp_path), warehouse.root, AS_OF, TIMESTAMP_FORMAT)
    assert warehouse.read(DIM_CUSTOMERS).isEmpty()
    if source_changes:
        next((tmp_path / SOURCE_PATHS[CUSTOMERS]).glob("*.csv")).touch()

    assert (
        main(
            [
                "refresh",
                str(tmp_path),
                warehouse.root,
                "--as-of",
                str(AS_OF),
                "--date-format",
                TIMESTAMP_FORMAT,
            ]
        )
        == 0
    )
    assert len(list(Path(warehouse.root, DIM_CUSTOMERS.name).iterdir())) == builds
    assert len(list(Path(warehouse.root, FACT_SALES.name).iterdir())) == 1
    sales_df = read_published_star(warehouse).flattened(
        ["last_name", "create_date"], ["product_id"]
    )
    assert sales_df.select("last_name", "create_date", "product_id").collect() == [
        ("Young", date(2025, 1, 5), 2)
    ]
    log_entries = collect_multiset(
        warehouse.read(run_log.RUN_LOG).select(*run_log.ROW_COUNTS.columns)
    )
    assert log_entries.total() == 15
    assert log_entries >= Counter(
        [
            ("read", CUSTOMERS.name, 2),
            ("cleaned", CUSTOMERS.name, 1),
            ("loaded", "fact_sales", 1),
        ]
    )


def test_each_refresh_appends_to_run_log(spark, small_dir, warehouse):
    runs = [
        collect_multiset(restart.stage_row_counts(spark, small_dir, warehouse.root))
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    assert [
        row[1]
        for row in warehouse.read(run_log.RUN_LOG).groupBy("run_id").count().collect()
    ] == [15, 15]


@pytest.mark.parametrize(
    ("options", "birthdate"),
    [
        (
            ["--date-format", TIMESTAMP_FORMAT, "--as-of", "2020-06-01"],
            date(2020, 6, 1),
        ),
        (["--date-format", TIMESTAMP_FORMAT, "--as-of", "2020-05-31"], None),
        (["--date-format", TIMESTAMP_FORMAT], date(2020, 6, 1)),
        ([], None),
    ],
)
def test_run_command_accepts_date_format_and_as_of_date(
    spark, tmp_path, options, birthdate
):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "run",
                "clean_demographics",
                write_tables(tmp_path, TIMESTAMPED_SOURCES),
                "--output",
                output_dir,
                *options,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).first().bdate == birthdate


def test_cli_lists_and_runs_jobs(spark, small_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "clean_locations" in capsys.readouterr().out
    assert (
        main(["run", "clean_locations", small_dir, "--output", str(tmp_path / "out")])
        == 0
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "out")), "clean_locations", small_dir
    )
    assert main(["run", "clean_locations", small_dir, "--target", str(tmp_path)]) == 1
    assert main(["run", "no_such_job", small_dir]) == 1
    assert main(["refresh-database", small_dir]) == 1
