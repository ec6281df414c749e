from dataclasses import replace
from pathlib import Path

import pytest

from starloom.errors import SchemaMismatchError
from starloom.schemas import Partitioning, Table
from starloom.scratch import Scratch
from starloom.sinks.catalog import create_table, overwrite_table
from starloom.sinks.warehouse import Warehouse
from tests.support import collect_multiset, create_df

NOTES = Table("notes", {"id": "bigint", "day": "date", "text": "varchar(3)"})
MONTHLY_NOTES = replace(
    NOTES,
    name="monthly",
    partitioning=Partitioning("month", "date", "trunc(day, 'month')"),
)
ROWS = [
    (1, "2024-01-05", "a"),
    (2, "2024-02-05", ""),
    (3, None, None),
    (4, "1500-03-05", "\U0001d400" * 3),
]


def test_staged_rows_are_invisible_until_published_and_snapshots_are_isolated(
    spark, warehouse
):
    warehouse.replace(NOTES, create_df(spark, NOTES, ROWS))
    old_snapshot = warehouse.snapshot()
    staged_writes = [
        warehouse.stage(table, create_df(spark, table, ROWS[:1]))
        for table in (NOTES, MONTHLY_NOTES)
    ]
    assert [warehouse.read(table).count() for table in (NOTES, MONTHLY_NOTES)] == [4, 0]

    warehouse.publish(staged_writes)
    assert [warehouse.read(table).count() for table in (NOTES, MONTHLY_NOTES)] == [1, 1]
    assert old_snapshot.read(NOTES).count() == 4
    assert warehouse.unlisted_folders(NOTES) == [
        f"{warehouse.root}/notes/{old_snapshot.folders(NOTES)[0]}"
    ]


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(MONTHLY_NOTES, create_df(spark, NOTES, [*ROWS, (5, None, "e")]))
    original_folders = set(warehouse.snapshot().folders(MONTHLY_NOTES))
    updates_df = create_df(spark, NOTES, [(1, None, "new"), (3, None, "new")])
    outdated_df = updates_df.union(create_df(spark, NOTES, ROWS[:1]))
    warehouse.publish(
        [warehouse.stage_upsert(MONTHLY_NOTES, updates_df, ["id"], outdated_df)]
    )

    unchanged_df = create_df(spark, NOTES, [ROWS[1], ROWS[3], (5, None, "e")])
    assert collect_multiset(warehouse.read(MONTHLY_NOTES)) == collect_multiset(
        updates_df
    ) + collect_multiset(unchanged_df)
    unchanged_folders = original_folders & set(
        warehouse.snapshot().folders(MONTHLY_NOTES)
    )
    assert {Path(folder).name for folder in unchanged_folders} == {
        "month=2024-02-01",
        "month=1500-03-01",
    }
    replaced_partitions = {
        Path(folder).name for folder in warehouse.unlisted_folders(MONTHLY_NOTES)
    }
    assert replaced_partitions == {
        Path(folder).name for folder in original_folders - unchanged_folders
    }


def test_uses_latest_manifest_after_older_manifests_expire(spark, warehouse):
    long_lived_reader = Warehouse(spark, warehouse.root)
    for row_count in (1, 2, 3):
        warehouse.replace(NOTES, create_df(spark, NOTES, ROWS[:row_count]))
        if row_count == 1:
            assert long_lived_reader.read(NOTES).count() == 1
    for expired_manifest in sorted(Path(warehouse.root, "_manifests").glob("*.json"))[
        :2
    ]:
        expired_manifest.unlink()

    assert long_lived_reader.read(NOTES).count() == 3
    assert (
        Warehouse(spark, warehouse.root)
        .replace(NOTES, create_df(spark, NOTES, ROWS))
        .count()
        == 4
    )
    assert warehouse.read(NOTES).count() == 4


def test_warehouse_enforces_table_schema(spark, warehouse):
    warehouse.create(NOTES)
    with pytest.raises(SchemaMismatchError, match="needs"):
        warehouse.stage(NOTES, create_df(spark, NOTES, ROWS).drop("day"))
    conflicting_table = Table(NOTES.name, {"id": "bigint"})
    with pytest.raises(SchemaMismatchError, match="is defined as"):
        warehouse.replace(conflicting_table, spark.range(1))


def test_scratch_cleans_up_only_its_own_files(spark):
    with Scratch(spark) as outer:
        outer_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            inner_file = Path(
                inner.keep(spark.range(3)).inputFiles()[0].removeprefix("file://")
            )
            assert inner_file.exists()
        assert not inner_file.exists()
        assert outer_df.count() == 3


def test_catalog_overwrite_resolves_columns_by_name(spark, tmp_path):
    for rows in (ROWS, ROWS[:2], ROWS[:2], []):
        create_table(spark, NOTES, str(tmp_path / "notes"))
        input_df = create_df(spark, NOTES, rows)
        assert overwrite_table(input_df.select("text", "id", "day"), NOTES.name) == len(
            rows
        )
        assert collect_multiset(spark.table(NOTES.name)) == collect_multiset(input_df)
        assert spark.table(NOTES.name).dtypes == input_df.dtypes
    with pytest.raises(SchemaMismatchError):
        overwrite_table(
            create_df(spark, NOTES.columns | {"id": "int"}, ROWS), NOTES.name
        )
