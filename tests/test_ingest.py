"""Compare the file ingestion jobs with the standard library's CSV reader."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.plans.ingest import drift, staging
from starloom.plans.steps.previews import cast_business_id, clean_categories
from starloom.schemas import CATEGORIES, CUSTOMERS, DELIVERED_FILES, SALES, SOURCE_PATHS
from starloom.scratch import checkpoint
from starloom.sources.deliveries import RECORDS_PER_PART, parse_files
from starloom.sources.extract import read_table
from tests.naive import CsvFile, number, typed
from tests.support import collect_multiset, create_df, read_table_rows


@pytest.fixture(scope="module")
def files(awkward_dir):
    return [CsvFile(**row) for row in read_table_rows(awkward_dir, DELIVERED_FILES)]


def filter_files_by_source(files, table):
    return [file for file in files if file.path == SOURCE_PATHS[table]]


def test_only_complete_deliveries_are_staged(spark, awkward_dir, files, warehouse):
    files_by_key = {(file.delivery_id, file.path): file for file in files}
    expected_keys = [
        (delivery_id, path)
        for delivery_id in {file.delivery_id for file in files}
        for path in SOURCE_PATHS.values()
    ]
    statuses = {
        key: files_by_key[key].status if key in files_by_key else "missing"
        for key in expected_keys
    }
    invalid_files = {
        (*key, status) for key, status in statuses.items() if status != "ok"
    }
    rejected_ids = {delivery_id for delivery_id, _, _ in invalid_files}

    report_df = staging.stage_deliveries(
        warehouse, read_table(spark, awkward_dir, DELIVERED_FILES)
    )

    assert collect_multiset(report_df) == Counter(
        (
            *key,
            status,
            len(files_by_key[key].records) if status == "ok" else None,
            key[0] not in rejected_ids,
        )
        for key, status in statuses.items()
    )
    assert collect_multiset(warehouse.read(staging.INVALID_FILES)) == Counter(
        invalid_files
    )
    for source, table in staging.RAW_STAGING_TABLES.items():
        accepted_files = [
            file
            for file in filter_files_by_source(files, source)
            if file.delivery_id not in rejected_ids
        ]
        expected_rows = [
            (file.delivery_id, *row)
            for file in accepted_files
            for row in file.rows(source)
        ]
        assert collect_multiset(warehouse.read(table)) == Counter(expected_rows)


def test_customer_files_are_loaded_into_one_table(spark, awkward_dir, files, caplog):
    records = [
        (file, row)
        for file in filter_files_by_source(files, CUSTOMERS)
        for row in file.rows(CUSTOMERS)
    ]
    expected = Counter(
        (file.delivery_id, typed(row[0], "bigint"), *row[1:]) for file, row in records
    )
    assert collect_multiset(staging.csv_scan(spark, awkward_dir)) == expected
    assert "malformed customer files" in caplog.text
    expected_ids = Counter(
        (file.file_id, row[0], typed(row[0], "bigint")) for file, row in records
    )
    assert collect_multiset(cast_business_id(spark, awkward_dir)) == expected_ids


def test_categories_pass_through_unchanged(spark, awkward_dir, files):
    extract_rows = [
        (None, *row.values()) for row in read_table_rows(awkward_dir, CATEGORIES)
    ]
    delivered_rows = [
        (file.delivery_id, *row)
        for file in filter_files_by_source(files, CATEGORIES)
        for row in file.rows(CATEGORIES)
    ]
    assert collect_multiset(clean_categories(spark, awkward_dir)) == Counter(
        extract_rows + delivered_rows
    )


def test_every_sales_record_is_accepted_or_quarantined(
    spark, awkward_dir, files, warehouse
):
    accepted, quarantined = Counter(), Counter()
    for file in filter_files_by_source(files, SALES):
        quarantined[(file.file_id,)] += file.status != "ok"
        for row in file.rows(SALES):
            values = tuple(map(typed, row, SALES.columns.values()))
            if values.count(None) == row.count(None):
                accepted[(file.delivery_id, *values)] += 1
            else:
                quarantined[(file.file_id,)] += 1

    staging.ingest_sales_files(
        warehouse, read_table(spark, awkward_dir, DELIVERED_FILES)
    )

    assert collect_multiset(warehouse.read(staging.ACCEPTED_SALES)) == accepted
    assert (
        collect_multiset(warehouse.read(staging.QUARANTINE).select("file_id"))
        == quarantined
    )


def test_reingesting_delivery_overwrites_only_its_own_rows(spark, warehouse):
    def ingest(text_by_delivery):
        rows = [
            (key, key, SOURCE_PATHS[SALES], f"sls_ord_num,sls_quantity\n{text}")
            for key, text in text_by_delivery.items()
        ]
        staging.ingest_sales_files(warehouse, create_df(spark, DELIVERED_FILES, rows))

    ingest(
        {
            1: "old,1\nbad,tbd",
            2: "neighbour,1\nbad,1.5",
            3: "withdrawn,1",
            9999: "far,1",
        }
    )
    ingest({1: "new,1", 3: ""})

    accepted_df = warehouse.read(staging.ACCEPTED_SALES).select(
        "delivery_id", "sls_ord_num"
    )
    assert collect_multiset(accepted_df) == Counter(
        [(1, "new"), (2, "neighbour"), (9999, "far")]
    )
    quarantined_rows = (
        warehouse.read(staging.QUARANTINE)
        .select("delivery_id", "reason", "lines")
        .collect()
    )
    assert quarantined_rows == [(2, "unreadable sls_quantity", ["bad,1.5"])]


def test_long_quoted_field_is_not_truncated(spark, warehouse):
    long_value = 'a "word",\n' * 200_000
    text = 'cst_id,cst_key\n1,"{}"\n'.format(long_value.replace('"', '""'))
    files_df = create_df(
        spark, DELIVERED_FILES, [(1, 1, SOURCE_PATHS[CUSTOMERS], text)]
    )
    assert (
        staging.ingest_customer_files(warehouse, files_df).first().cst_key == long_value
    )


@pytest.mark.parametrize(("last_line", "status"), [("1", "ok"), ("1,2", "malformed")])
def test_large_file_is_partitioned_but_accepted_or_rejected_atomically(
    spark, last_line, status
):
    count = 8 * RECORDS_PER_PART + 1
    text = "\n".join(["cst_id", *map(str, range(2, count + 1)), last_line])
    files_df = create_df(
        spark, DELIVERED_FILES, [(1, 1, SOURCE_PATHS[CUSTOMERS], text)]
    )
    parsed_df = checkpoint(parse_files(files_df))

    assert parsed_df.select(F.spark_partition_id()).distinct().count() > 1
    report_df = (
        staging.build_delivery_report(files_df, parsed_df)
        .filter("status != 'missing'")
        .select("status", "row_count")
    )
    accepted_ids = [
        row.cst_id
        for row in staging.get_accepted_records(parsed_df, CUSTOMERS)
        .select("cst_id")
        .collect()
    ]
    quarantined_count = sum(
        len(row.lines) - 1
        for row in staging.get_rejected_records(parsed_df, CUSTOMERS).collect()
    )
    assert report_df.collect() == [(status, count if status == "ok" else None)]
    assert (sorted(accepted_ids), quarantined_count) == (
        (list(range(1, count + 1)), 0) if status == "ok" else ([], count)
    )


def test_header_drift(spark, awkward_dir, files):
    expected = Counter()
    for source, path in SOURCE_PATHS.items():
        files_with_header = [
            file for file in filter_files_by_source(files, source) if file.header
        ]
        occurrences_by_column = defaultdict(list)
        for file in files_with_header:
            for position, (name, raw_name) in enumerate(
                zip(file.names, file.header), 1
            ):
                occurrences_by_column[name].append((file.file_id, raw_name, position))
        for name, occurrences in occurrences_by_column.items():
            ids, raw_names, positions = map(set, zip(*occurrences))
            expected[
                path,
                name,
                len(ids),
                len(files_with_header) - len(ids),
                len(raw_names),
                min(positions),
                max(positions),
            ] += 1
    assert collect_multiset(drift.normalize_headers(spark, awkward_dir)) == expected


def test_inferred_types(spark, awkward_dir, files):
    def classify_value(value):
        if value is None or number(value) is None:
            return "null" if value is None else "text"
        return (
            "decimal" if "." in value or typed(value, "bigint") is None else "integer"
        )

    def infer_column_type(counts):
        return (
            "string"
            if counts["text"] or not counts
            else "bigint" if set(counts) == {"integer"} else "double"
        )

    type_counts_by_column = defaultdict(Counter)
    for file in files:
        if file.path in SOURCE_PATHS.values() and file.status == "ok":
            for name in set(file.names):
                type_counts_by_column[file.path, name].update(
                    map(classify_value, file.values(name))
                )
    assert collect_multiset(drift.infer_source_types(spark, awkward_dir)) == Counter(
        (
            *column,
            counts["null"],
            counts["integer"],
            counts["decimal"],
            counts["text"],
            infer_column_type(counts),
        )
        for column, counts in type_counts_by_column.items()
    )
