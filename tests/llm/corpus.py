"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starloom.plans.definitions import build_definition_sql

TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "digest",
    "site",
    "entry",
    "shard",
    "count",
    "key",
    "page",
    "_row",
    "_key0",
    "a.`b",
)
EIGHT_PARTITION_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ßa éo".split()


def generate_text(seed, num_words):
    """Generate sentences of random pseudo-words, with about five sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ". ", ".\n"], [45, 4, 1], k=num_words - 1) + ["."]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) + separator
        for separator in separators
    )


def words(text):
    return [word.decode() for word in (text or "").encode().split()]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples. Missing trailing values become null."""
    return pa.Table.from_pylist(
        [dict(zip(TABLE_SCHEMAS[table_name], row)) for row in rows],
        pa.schema(TABLE_SCHEMAS[table_name]),
    )


def table(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def write_corpus(data_dir, **tables):
    """Write the given rows, with extra columns, as Parquet tables in ``data_dir``. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        arrow_table = make_arrow_table(table_name, tables.get(table_name, []))
        if table_name == "documents":
            lengths = [
                None if text is None else len(text)
                for text in arrow_table["text"].to_pylist()
            ]
            arrow_table = arrow_table.append_column(
                "n_chars", pa.array(lengths, pa.int64())
            )
            arrow_table = arrow_table.append_column(
                "lang", pa.nulls(len(arrow_table), pa.string())
            )
        for column_name in CONFLICTING_COLUMN_NAMES:
            arrow_table = arrow_table.append_column(
                column_name, pa.array([column_name] * len(arrow_table), pa.string())
            )
        arrow_table = arrow_table.append_column(
            "notes",
            pa.array([{"a": 1}] * len(arrow_table), pa.map_(pa.string(), pa.int32())),
        )
        pq.write_table(arrow_table, Path(data_dir) / f"{table_name}.parquet")
    return str(data_dir)


def assert_matches_reference_sql(result_df, query_name, data_dir):
    """Assert that ``result_df`` has the same columns, types and rows as the reference SQL for ``query_name``."""
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    connection.register("actual", result_df.toArrow())
    actual, expected = (
        connection.sql(f"FROM {relation} ORDER BY ALL")
        for relation in ("actual", f"({build_definition_sql(query_name)})")
    )
    assert (actual.columns, actual.types) == (expected.columns, expected.types)
    assert actual.fetchall() == expected.fetchall()


FOOTER = "Thank you for reading."
PASSAGE = generate_text("passage", 60)
LONG_TEXT = generate_text("long", 40_000)

BENCHMARK_ITEMS = [
    (10, generate_text("item", 40)),
    (10, generate_text("item", 40)),
    (9, generate_text("item", 40) + " " + generate_text("more", 5)),
    (2, "What's 6 × 7?"),
    (3, "Solitary"),
    (4, generate_text("seven", 7)),
    (5, None),
    (6, "?!"),
    (None, generate_text("nameless", 12)),
]

DOCUMENTS = [
    *[
        (
            100 + n,
            f"{generate_text(n, 60 + 7 * n)}\n{FOOTER * (n % 4 > 0)}",
            ("a", "a", "B", None)[n % 4],
        )
        for n in range(40)
    ],
    *[
        (
            200 + n,
            f"{generate_text(-n, 80 + n)} {PASSAGE} {generate_text(-n - 50, 30)}",
            "é",
        )
        for n in range(1, 9)
    ],
    *[(300 - n, generate_text("copy", 900), "a") for n in range(8)],
    *[(400 + n, generate_text("copy", 900) + f" edit{n}.", "B") for n in range(4)],
    *[(500, generate_text("twin", 70), "a")] * 3,
    (500, generate_text("same id", 70), "a"),
    (None, generate_text("twin", 70), None),
    *[(None, generate_text("no id", 70), "B")] * 2,
    (-7, PASSAGE, "B"),
    (2**62, f"{LONG_TEXT} {PASSAGE}", "a"),
    (600, LONG_TEXT[-3000:], "a"),
    (
        601,
        f"{generate_text(601, 90)} {generate_text('item', 40).replace(' ', ', ').encode().title().decode()} {generate_text(602, 60)}",
        "a",
    ),
    (
        602,
        f"{generate_text('item', 40)}\t{generate_text(603, 90)} WHAT_S 6 × 7 solitary {generate_text('seven', 7)}",
        "B",
    ),
    (603, f"{generate_text(604, 60)} {generate_text('nameless', 12)}", None),
    (700, None, "a"),
    (701, "", "only empty"),
    (702, " \t\r\n\x0b\x0c", None),
    (None, None, None),
    (703, "ÉCOLE École école \U0001d400\x00 X", "B"),
    (704, "one", "B"),
    (705, "again " * 200, "B"),
    (706, "\n again" * 14 + "\n\n", "B"),
]
