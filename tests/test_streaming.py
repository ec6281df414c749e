"""Tests that each stream writes the same tables despite out-of-order input, micro-batching, restarts and replays."""

import os
import random
import time
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from starloom.plans.ingest.staging import (
    QUARANTINE,
    get_rejected_records,
    sales_file_ingest,
)
from starloom.plans.star.dimensions import product_attributes
from starloom.plans.star.facts import sales_lines
from starloom.schemas import CUSTOMER_FEED, DELIVERED_FILES, SALES, SALES_FEED
from starloom.sources.deliveries import parse_files
from starloom.sources.extract import read_extract, read_table
from starloom.streaming import bursts, late_customers, loads, totals
from starloom.streaming.runner import (
    STATE_SETTINGS,
    start_idempotent_stream,
    read_feed,
    read_stream,
)
from tests.support import (
    assert_matches_definition,
    collect_multiset,
    read_table_rows,
    write_parquet,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": "1"}


class LandingZone:
    """A stream source directory that receives each feed's rows in random order, split across three files."""

    def __init__(self, spark, data_dir, landing_dir, warehouse):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = landing_dir
        self.warehouse = warehouse

    def land(self, table, *parts):
        rows = read_table_rows(self.data_dir, table)
        random.Random(5).shuffle(rows)
        for part in parts:
            self.put(table, part, rows[part::3])

    def put(self, table, part, rows):
        (self.folder / f"{table.name}.parquet").mkdir(exist_ok=True)
        path = self.folder / f"{table.name}.parquet" / f"{part}.parquet"
        write_parquet(path, table, rows)
        # Backdate each successive part by another month to simulate late-arriving files.
        modified_time = time.time() - part * 30 * 86400
        os.utime(path, (modified_time, modified_time))

    def feed(self, table):
        return read_feed(self.spark, str(self.folder), table, ONE_FILE_PER_TRIGGER)

    def stream(self, table):
        return read_stream(self.spark, str(self.folder), table, ONE_FILE_PER_TRIGGER)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after a batch is published but before Spark commits it."""
        last_commit = max(Path(self.warehouse.root).glob("_streams/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def run_with_a_crash(self, table, start_query):
        self.land(table, 0)
        start_query().awaitTermination()
        self.forget_last_commit()
        self.land(table, 1, 2)
        start_query().awaitTermination()


@pytest.fixture
def inbox(spark, awkward_dir, tmp_path, warehouse):
    return LandingZone(spark, awkward_dir, tmp_path, warehouse)


@pytest.fixture
def extract(spark, awkward_dir):
    return read_extract(spark, awkward_dir)


def test_latest_customers(inbox, warehouse, extract, awkward_dir):
    loads.initialize_latest_customers(warehouse, extract.customers)
    inbox.run_with_a_crash(
        CUSTOMER_FEED,
        lambda: loads.start_customer_upserts(warehouse, inbox.stream(CUSTOMER_FEED)),
    )
    assert_matches_definition(
        warehouse.read(loads.LATEST_CUSTOMERS).drop("raw"),
        "stream_customer_latest",
        awkward_dir,
    )


def test_hourly_sales(spark, inbox, warehouse, extract, awkward_dir):
    products_df = product_attributes(extract)
    inbox.run_with_a_crash(
        SALES_FEED,
        lambda: totals.start_hourly_sales(
            warehouse, inbox.feed(SALES_FEED), products_df
        ),
    )
    assert_matches_definition(
        warehouse.read(totals.HOURLY_SALES), "stream_hourly_sales", awkward_dir
    )
    late_messages_df = (
        read_table(spark, awkward_dir, SALES_FEED)
        .distinct()
        .filter("sent_at > recorded_at + INTERVAL 2 HOURS")
    )
    assert collect_multiset(warehouse.read(totals.LATE_MESSAGES)) == collect_multiset(
        late_messages_df
    )


def test_quality_monitor(inbox, warehouse, extract, awkward_dir):
    known_customers_df = extract.customers
    inbox.run_with_a_crash(
        SALES_FEED,
        lambda: totals.start_quality_monitor(
            warehouse, inbox.feed(SALES_FEED), known_customers_df
        ),
    )
    assert_matches_definition(
        totals.get_quality_alerts(warehouse), "stream_quality_monitor", awkward_dir
    )


def test_order_assembly(inbox, warehouse, awkward_dir):
    inbox.run_with_a_crash(
        SALES_FEED,
        lambda: bursts.start_order_assembly(warehouse, inbox.feed(SALES_FEED)),
    )
    assert_matches_definition(
        bursts.order_bursts(warehouse), "stream_order_assembly", awkward_dir
    )


def test_late_customer_match_is_independent_of_feed_arrival_order(
    inbox, warehouse, extract, awkward_dir
):
    for sales_parts, customer_parts in [([0], []), ([1], [0]), ([], [1, 2]), ([2], [])]:
        inbox.land(SALES_FEED, *sales_parts)
        inbox.land(CUSTOMER_FEED, *customer_parts)
        feeds = inbox.feed(SALES_FEED), inbox.feed(CUSTOMER_FEED)
        late_customers.start_late_customer_match(
            warehouse, *feeds, extract.customers
        ).awaitTermination()
        inbox.forget_last_commit()
    held_sales_df = warehouse.read(late_customers.HELD_SALES).drop("recorded_at")
    assert_matches_definition(held_sales_df, "stream_late_customer_match", awkward_dir)


def test_match_across_partition_boundary_is_preserved_by_later_batches(
    inbox, warehouse, extract
):
    def make_message(msg_id, day, hour):
        recorded_at = datetime(2026, 1, day, hour, tzinfo=UTC)
        return {
            "msg_id": msg_id,
            "recorded_at": recorded_at,
            "cst_id": 77,
            "sls_cust_id": 77,
        }

    # A weekly partition starts on 5 January. The first sale matches a customer message from the previous day; the second stays unmatched until the next batch.
    batches = [
        ([make_message(1, 5, 1), make_message(2, 8, 1)], [make_message(10, 4, 23)]),
        ([], [make_message(11, 8, 12)]),
    ]
    for part, (sales, customers) in enumerate(batches):
        inbox.put(SALES_FEED, part, sales)
        inbox.put(CUSTOMER_FEED, part, customers)
        feeds = inbox.feed(SALES_FEED), inbox.feed(CUSTOMER_FEED)
        late_customers.start_late_customer_match(
            warehouse, *feeds, extract.customers
        ).awaitTermination()
    assert collect_multiset(
        warehouse.read(late_customers.HELD_SALES).select("msg_id", "cust_msg_id")
    ) == Counter([(1, 10), (2, 11)])


def test_file_ingest(spark, inbox, warehouse, awkward_dir):
    expected_df = spark.sql(
        """SELECT order_date, count(DISTINCT delivery_id), count(*), coalesce(sum(quantity), 0), coalesce(sum(sales), 0)
           FROM {lines} GROUP BY order_date""",
        lines=sales_lines(sales_file_ingest(spark, awkward_dir)),
    )
    inbox.run_with_a_crash(
        DELIVERED_FILES,
        lambda: totals.start_file_ingest(warehouse, inbox.stream(DELIVERED_FILES)),
    )
    assert collect_multiset(
        warehouse.read(totals.DAILY_BRANCH_SALES)
    ) == collect_multiset(expected_df)
    assert collect_multiset(
        totals.stream_file_ingest(spark, awkward_dir)
    ) == collect_multiset(expected_df)
    rejected_df = get_rejected_records(
        parse_files(read_table(spark, awkward_dir, DELIVERED_FILES), [SALES]), SALES
    )
    assert collect_multiset(
        warehouse.read(QUARANTINE).drop("lines")
    ) == collect_multiset(rejected_df.drop("lines"))


def test_feed_emits_each_message_exactly_once_regardless_of_lateness(
    spark, inbox, warehouse, awkward_dir
):
    inbox.land(SALES_FEED, 0, 1, 2)
    messages_df = read_feed(spark, str(inbox.folder), SALES_FEED, ONE_FILE_PER_TRIGGER)
    start_idempotent_stream(
        warehouse,
        "copy",
        messages_df,
        lambda batch_df: [warehouse.stage_append(SALES_FEED, batch_df)],
    ).awaitTermination()
    expected_ids = {
        (row["msg_id"],) for row in read_table_rows(awkward_dir, SALES_FEED)
    }
    assert collect_multiset(warehouse.read(SALES_FEED).select("msg_id")) == Counter(
        expected_ids
    )
    assert not set(STATE_SETTINGS) & set(spark.conf.getAll)
