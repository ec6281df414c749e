"""Test reading source tables from CSV files. All files, including the malformed ones, are synthetic."""

import csv
import io
from collections import Counter

import pytest

from starloom.errors import SourceError
from starloom.functions.csv_text import NULL_TOKENS
from starloom.schemas import CUSTOMERS, LOCATIONS, SOURCES
from starloom.sources.csv_folder import read_csv, read_csv_extract, write_csv_extract
from starloom.sources.extract import read_extract
from tests.support import collect_multiset, read_table_rows, settings

CUSTOMER_HEADER = ",".join(CUSTOMERS.columns)


@pytest.fixture(params=["128m", "7"], ids=["whole", "split"])
def any_split_size(spark, request):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield


def write_file(path, text):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def test_extract_round_trips_through_csv(spark, awkward_dir, tmp_path, scratch):
    write_csv_extract(read_extract(spark, awkward_dir), str(tmp_path))
    extract = read_csv_extract(spark, str(tmp_path), scratch)
    for table in SOURCES:
        exported_rows = [row.values() for row in read_table_rows(awkward_dir, table)]
        expected = [
            tuple(None if value in NULL_TOKENS else value for value in row)
            for row in exported_rows
        ]
        assert collect_multiset(extract.table(table)) == Counter(expected)


def test_columns_are_resolved_by_normalized_header(
    spark, tmp_path, scratch, any_split_size
):
    text = '\ufeff \r\n Cntry ,"ex\ntra","CID"\r\n"Korea, ""South""",x,a\\\r\n\r\n \t\r\nNA,x,b\r\nshort\r\n,,'
    df = read_csv(spark, write_file(tmp_path / "f.csv", text), LOCATIONS, scratch)
    assert collect_multiset(df) == Counter(
        [("a\\", 'Korea, "South"'), ("b", None), (None, "short"), (None, None)]
    )


@pytest.mark.parametrize(
    "text",
    [
        'cid,cntry\nK1,"a\rb"\n',
        'cid,cntry\r\nK1,"a\r\nb"\r\n"K\n2","\r\n\r\n"\r\n',
        "cid,cntry\nK1,US\nCID,Cntry\ncid,cntry\nK2,DE\n",
    ],
    ids=["quoted CR", "quoted CRLF", "data that spells the header"],
)
def test_valid_files_match_stdlib_csv_reader(
    spark, tmp_path, scratch, any_split_size, text
):
    _, *expected = map(tuple, csv.reader(io.StringIO(text, newline="")))
    assert collect_multiset(
        read_csv(spark, write_file(tmp_path / "f.csv", text), LOCATIONS, scratch)
    ) == Counter(expected)


@pytest.mark.parametrize(
    "records",
    [
        'K1,5" pole\nK2,US\nK3,DE\n',
        'K"1\nK2\nK3,6" x\nK4,US\n',
        'K1,"open\nK2,US\n',
        'K1,a""b\n',
        "K1,a\rK2\n",
    ],
)
def test_rejects_misplaced_quote_or_carriage_return(
    spark, tmp_path, scratch, any_split_size, records
):
    with pytest.raises(SourceError, match="(has|1 have) a misplaced"):
        read_csv(
            spark,
            write_file(tmp_path / "f.csv", "cid,cntry\n" + records),
            LOCATIONS,
            scratch,
        )


def test_large_file_with_multiline_records_is_parsed_in_parallel(
    spark, tmp_path, scratch
):
    values = ["plain", "two\nlines", '"\n\n"', "a\n \nb\r\n", 'say "hi"']
    expected = [
        (f"{values[index % 4]}{index}", values[index % 5]) for index in range(300)
    ]
    quoted_records = [
        ",".join('"{}"'.format(value.replace('"', '""')) for value in row)
        for row in expected
    ]
    path = write_file(tmp_path / "f.csv", "\n".join(["cid,cntry", *quoted_records]))
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, small_partition_conf):
        df = read_csv(spark, path, LOCATIONS, scratch)
    assert collect_multiset(df) == Counter(expected)
    assert len(df.inputFiles()) > 8


@pytest.mark.parametrize(
    ("table", "parts", "complaint"),
    [
        (LOCATIONS, [], "is missing"),
        (LOCATIONS, [""], "is empty"),
        (LOCATIONS, [" \n\n"], "is empty"),
        (LOCATIONS, ["cid\na\n"], "lacks the columns"),
        (LOCATIONS, ["cid,cntry\na,b,\n"], "1 records are longer"),
        (LOCATIONS, ["cid,cntry\na,b\n", "cntry,cid\nb,a\n"], "has 2 parts"),
        (LOCATIONS, ["cid,cntry\na,b\nc,d\n", "a,b\ncid,cntry\n"], "has 2 parts"),
        (CUSTOMERS, [f"{CUSTOMER_HEADER}\ntbd\n"], "1 hold a number"),
        (CUSTOMERS, [f"{CUSTOMER_HEADER}\n{CUSTOMER_HEADER}\n"], "1 hold a number"),
    ],
)
def test_invalid_source_raises_source_error(
    spark, tmp_path, scratch, table, parts, complaint
):
    for index, text in enumerate(parts):
        write_file(tmp_path / "source.csv" / f"part-{index}.csv", text)
    with pytest.raises(SourceError, match=complaint):
        read_csv(spark, str(tmp_path / "source.csv"), table, scratch)
