"""Main text extraction from HTML pages by diffing each page against its nearest-URL neighbour.

Pages with neighbouring URLs on one host use the same template, so the lines they share are the template and the
rest is the article. Each page is paired with its nearest neighbour by path, their lines are aligned by longest
common subsequence (LCS), and the aligned lines are removed. Diffing can't detect ads and comments that vary from
page to page, so anything the page's markup labels as such boilerplate is removed as well.

Consecutive near-duplicate pages form a run. A run counts as one neighbour, so repeated fetches of one article
don't crowd out the host's other articles.

Only line hashes are sorted and compared, in blocks of consecutive URLs, so hosts and runs can be of any size.
"""

from collections.abc import Iterable, Sequence
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.markup import ARTICLE, FURNITURE, parse_page_lines
from starloom.llm.tables import read_pages
from starloom.llm.urls import url_host, url_path
from starloom.operators.joins import lookup, sized
from starloom.operators.ordering import add_row_numbers, add_running_totals
from starloom.scratch import Scratch

MAX_SHARED_RATIO = 0.8

_MAX_NEIGHBOURS = 8
_MIN_REFERENCE_PAGES = 3
_PAGES_PER_BLOCK = 256
_PAGE_KEY = ["host", "path", "html_hash"]


class _Page(NamedTuple):
    number: int
    host: str
    path: str
    html_hash: int
    roles: list[int]
    hashes: list[int]
    lengths: list[int]

    def text_in(self, line_indices: Iterable[int]) -> int:
        """Count the characters in the given lines, excluding boilerplate (``FURNITURE``) lines."""
        return sum(self.lengths[i] for i in line_indices if self.roles[i] != FURNITURE)

    def shared_with(self, other: "_Page") -> set[int]:
        """Return the indices of the lines that align with the other page."""
        return set(longest_common_subsequence(self.hashes, other.hashes))


def extract_main_text(
    pages: DataFrame, max_shared: float = MAX_SHARED_RATIO
) -> DataFrame:
    """Add the main ``text`` of each ``html``, its ``n_chars``, and ``n_template_lines`` (unlabelled lines removed).

    Text blocks are separated by a blank line. Articles quote each other, so a headline or a line inside an ``article``
    element is removed only if it aligns with all of the page's nearest neighbours (up to eight, at least three).

    A null or textless ``html`` yields an empty string. A page that is the only one on its host, or whose ``url`` is
    null or has no host, has no reference page, so only boilerplate labelled by its markup is removed. Ties between
    equally near pages are broken by path, then text length, then HTML hash.

    Args:
        max_shared: a neighbour sharing more than this fraction of a page's text is skipped as a near duplicate. If
            the host has no other pages, or the eight distinct pages on either side all exceed the threshold, the
            page is treated as mostly template: the neighbour with the least overlap becomes the reference page,
            unless that would remove all of the text.
    """

    @F.arrow_udf("lines array<string>, roles array<tinyint>")
    def parse_html(html_batch: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"lines": pa.list_(pa.string()), "roles": pa.list_(pa.int8())}
        )
        return pa.array(
            [tuple(parse_page_lines(html.as_py())) for html in html_batch], result_type
        )

    parsed_df = pack_columns(
        pages,
        page_id="page_id",
        host=url_host("url"),
        path=url_path("url"),
        html_hash=F.xxhash64("html"),
        page=parse_html(F.make_valid_utf8("html")),
    )
    signatures_df = parsed_df.filter("host != ''").select(
        *_PAGE_KEY,
        "page.roles",
        F.transform("page.lines", lambda line: F.xxhash64(line)).alias("hashes"),
        F.transform("page.lines", lambda line: F.length(line)).alias("lengths"),
    )
    with eager_shuffle_cleanup(pages.sparkSession), Scratch(
        pages.sparkSession
    ) as scratch:
        signatures_df = scratch.keep(signatures_df.distinct()).filter(
            F.array_max("roles") > FURNITURE
        )
        template_flags = sized(
            _flag_template_lines(
                _assign_runs(signatures_df, max_shared, scratch), max_shared
            )
        )

    def is_content_line(line: Column, index: Column) -> Column:
        return ~F.get("template", index).eqNullSafe(True) & (
            F.get("page.roles", index) != FURNITURE
        )

    cleaned_df = lookup(parsed_df, template_flags, _PAGE_KEY, spread_by=["page_id"])
    cleaned_df = cleaned_df.withColumn("own", F.filter("page.lines", is_content_line))
    return unpack_columns(
        cleaned_df.withColumn("text", F.concat_ws("\n\n", "own")),
        text="text",
        n_chars=F.length("text").cast("long"),
        n_template_lines=(
            F.size(F.array_remove("page.roles", FURNITURE)) - F.size("own")
        ).cast("long"),
    )


def _replicate_to_nearby_blocks(pages: DataFrame, max_distance: int) -> DataFrame:
    """Assign each page to its ``block`` and replicate it to any other block within ``max_distance`` pages."""
    blocks_expr = f"sequence((number - {max_distance}) DIV {_PAGES_PER_BLOCK}, (number + {max_distance}) DIV {_PAGES_PER_BLOCK})"
    return pages.withColumn("block", F.explode(F.expr(blocks_expr)))


def _table_to_pages(table: pa.Table) -> list[_Page]:
    return [_Page(**row) for row in table.select(_Page._fields).to_pylist()]


def _assign_runs(
    signatures_df: DataFrame, max_shared: float, scratch: Scratch
) -> DataFrame:
    """Add each page's row ``number``, its ``run`` id, and the run boundary flags ``opens`` and ``closes``."""

    def exceeds_max_shared(page: _Page, other: _Page) -> bool:
        return page.text_in(page.shared_with(other)) > max_shared * page.text_in(
            range(len(page.roles))
        )

    def is_run_boundary(page: _Page, other: _Page) -> bool:
        return not (
            page.host == other.host
            and exceeds_max_shared(page, other)
            and exceeds_max_shared(other, page)
        )

    def flag_run_boundaries(key: tuple, table: pa.Table) -> pa.Table:
        block_pages = sorted(_table_to_pages(table))
        boundaries = [
            True,
            *[is_run_boundary(*pair) for pair in pairwise(block_pages)],
            True,
        ]
        flags = pa.table(
            {
                "number": [page.number for page in block_pages],
                "opens": boundaries[:-1],
                "closes": boundaries[1:],
            }
        )
        return flags.filter(
            [page.number // _PAGES_PER_BLOCK == key[0].as_py() for page in block_pages]
        )

    # When one path has several articles or versions, sorting by text length keeps the fetches of each adjacent.
    content_lengths = F.zip_with(
        "lengths",
        "roles",
        lambda length, role: F.when(role != FURNITURE, length).otherwise(0),
    )
    with_chars_df = signatures_df.withColumn(
        "chars",
        F.aggregate(content_lengths, F.lit(0), lambda acc, length: acc + length),
    )
    numbered_df = add_row_numbers(
        with_chars_df, ["host", "path", "chars", "html_hash"], "number", start=0
    ).drop("chars")
    boundaries_df = (
        _replicate_to_nearby_blocks(numbered_df, 1)
        .groupBy("block")
        .applyInArrow(
            flag_run_boundaries, "number bigint, opens boolean, closes boolean"
        )
    )
    runs_df = add_running_totals(
        scratch.keep(boundaries_df).withColumn("runs", F.col("opens").cast("int")),
        ["number"],
        ["runs"],
    )
    return scratch.keep(
        numbered_df.join(
            runs_df.selectExpr("number", "running_runs AS run", "opens", "closes"),
            "number",
        )
    )


def _flag_template_lines(pages: DataFrame, max_shared: float) -> DataFrame:
    """Return per-line ``template`` flags for each page with lines to remove beyond its labelled boilerplate.

    An earlier run is represented by its last page and a later run by its first. These boundary pages are replicated
    to every block that needs them, regardless of distance, so that every page can be compared with all its neighbours.
    """

    def diff_block(key: tuple, table: pa.Table) -> pa.Table:
        pages_by_number = {page.number: page for page in _table_to_pages(table)}
        run_rows = table.select(["number", "run", "opens", "closes"]).to_pylist()
        run_by_number = {row["number"]: row["run"] for row in run_rows}
        first_by_run = {
            row["run"]: pages_by_number[row["number"]]
            for row in run_rows
            if row["opens"]
        }
        last_by_run = {
            row["run"]: pages_by_number[row["number"]]
            for row in run_rows
            if row["closes"]
        }
        offsets = range(1, _MAX_NEIGHBOURS + 1)
        results = []
        for number, page in pages_by_number.items():
            if number // _PAGES_PER_BLOCK == key[0].as_py():
                run = run_by_number[number]
                other_run_pages = [
                    other
                    for offset in offsets
                    for other in (
                        last_by_run.get(run - offset),
                        first_by_run.get(run + offset),
                    )
                    if other
                ]
                same_run_pages = [
                    pages_by_number[n]
                    for offset in offsets
                    for n in (number - offset, number + offset)
                    if run_by_number.get(n) == run
                ]
                template_lines = _find_template_lines(
                    page,
                    _rank_neighbours(page, other_run_pages),
                    _rank_neighbours(page, same_run_pages),
                    max_shared,
                )
                if page.text_in(template_lines):
                    results.append(
                        page._asdict()
                        | {
                            "template": [
                                i in template_lines for i in range(len(page.hashes))
                            ]
                        }
                    )
        schema = table.select(_PAGE_KEY).schema.append(
            pa.field("template", pa.list_(pa.bool_()))
        )
        return pa.Table.from_pylist(results, schema)

    earlier_runs = F.sequence(F.min("run") - _MAX_NEIGHBOURS, F.min("run") - 1)
    later_runs = F.sequence(F.max("run") + 1, F.max("run") + _MAX_NEIGHBOURS)
    block_runs_df = (
        _replicate_to_nearby_blocks(pages, 0)
        .groupBy("block")
        .agg(F.concat(earlier_runs, later_runs).alias("runs"))
    )
    boundary_pages = pages.filter("opens OR closes").join(
        block_runs_df.select("block", F.explode("runs").alias("run")), "run"
    )
    grouped_pages = (
        _replicate_to_nearby_blocks(pages, _MAX_NEIGHBOURS)
        .unionByName(boundary_pages)
        .groupBy("block")
    )
    return grouped_pages.applyInArrow(
        diff_block,
        "host string, path string, html_hash bigint, template array<boolean>",
    )


def _rank_neighbours(page: _Page, candidates: list[_Page]) -> list[_Page]:
    """Return the candidates on the page's host, longest common path prefix first. Ties keep their input order."""
    same_host_pages = [other for other in candidates if other.host == page.host]
    return sorted(
        same_host_pages, key=lambda other: -len(commonprefix([page.path, other.path]))
    )


def _find_template_lines(
    page: _Page, neighbours: list[_Page], same_run_pages: list[_Page], max_shared: float
) -> set[int]:
    """Return the lines shared with the nearest non-duplicate neighbour. Article lines must be shared with all."""
    total_chars = page.text_in(range(len(page.roles)))
    article_lines = {i for i, role in enumerate(page.roles) if role == ARTICLE}
    reference_overlaps, duplicate_overlaps = [], []
    for overlap in map(page.shared_with, neighbours):
        (
            duplicate_overlaps
            if page.text_in(overlap) > max_shared * total_chars
            else reference_overlaps
        ).append(overlap)
        if len(reference_overlaps) == _MAX_NEIGHBOURS or (
            reference_overlaps and not article_lines.intersection(*reference_overlaps)
        ):
            break
    if reference_overlaps:
        common_article_lines = (
            article_lines.intersection(*reference_overlaps)
            if len(reference_overlaps) >= _MIN_REFERENCE_PAGES
            else set()
        )
        return (reference_overlaps[0] - article_lines) | common_article_lines
    min_overlap = min(
        [*duplicate_overlaps, *map(page.shared_with, same_run_pages)],
        key=page.text_in,
        default=set(),
    )
    return (
        min_overlap - article_lines
        if page.text_in(min_overlap) < total_chars
        else set()
    )


def longest_common_subsequence(
    sequence: Sequence[int], other: Sequence[int]
) -> list[int]:
    """Return the indices in ``sequence`` of a longest common subsequence, using linear memory (Hirschberg 1975)."""
    common_items = set(sequence).intersection(other)
    indices = [i for i, item in enumerate(sequence) if item in common_items]
    left = [sequence[i] for i in indices]
    right = [item for item in other if item in common_items]
    return (
        indices
        if left == right
        else [indices[i] for i in _hirschberg_align(np.array(left), np.array(right))]
    )


def _hirschberg_align(left: np.ndarray, right: np.ndarray) -> list[int]:
    if np.array_equal(left, right):
        return list(range(len(left)))
    if len(left) == 1 or len(right) == 0:
        return [0] if left[0] in right else []
    middle = len(left) // 2
    split = np.argmax(
        _lcs_prefix_lengths(left[:middle], right)
        + _lcs_prefix_lengths(left[middle:][::-1], right[::-1])[::-1]
    )
    return _hirschberg_align(left[:middle], right[:split]) + [
        middle + i for i in _hirschberg_align(left[middle:], right[split:])
    ]


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the length of the longest common subsequence of ``left`` and each prefix of ``right``."""
    scores = np.zeros(len(right) + 1, np.int32)
    for item in left:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + (right == item))
        )
    return scores


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every crawled page."""
    return extract_main_text(
        read_pages(spark, data_dir).select("page_id", "url", "html")
    ).drop("html")
