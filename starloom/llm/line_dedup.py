"""Line deduplication by site-relative frequency: a line on too large a share of one site's pages is boilerplate.

Only line hashes are shuffled for counting. The texts are not shuffled as long as the measured size of all
sites' boilerplate is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column
from starloom.llm.frames import (
    pack_columns,
    eager_shuffle_cleanup,
    unpack_columns,
    unpack_with_text,
)
from starloom.llm.tables import read_documents
from starloom.llm.text import WHITE_SPACE, bind_once, has_word, split_into_lines
from starloom.operators.joins import SizedFrame, lookup, sized
from starloom.scratch import Scratch

MAX_SHARE = 0.01
MIN_PAGES = 5


def mark_site_lines(
    docs: DataFrame,
    site: ColumnOrName = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find the lines of each ``text`` that are boilerplate on the document's site.

    Adds ``n_lines`` (lines containing a word), ``n_removed`` and ``cleaned_text``. A boilerplate line is removed
    from every page of the site, including the first, but may be kept on other sites.

    Lines are trimmed and compared by a 64-bit hash. A line counts once per page. Duplicate pages, including
    duplicate rows, count as one page, so that a heavily duplicated article isn't misclassified as boilerplate and
    removed entirely. Blank lines are kept. A null or blank text doesn't count as a page and is returned unchanged,
    and a text with all its lines removed becomes empty. Documents with a null site are grouped as one site.

    Args:
        site: the document's host, as a column or an expression such as ``url_host("url")``.
        max_share: the boilerplate threshold. A line is removed if it is on more than this share of the site's pages.
        min_pages: lines on fewer pages than this are kept, which protects small sites.
    """
    marked = _mark_boilerplate(docs, column(site), max_share, min_pages)
    return unpack_columns(
        marked, n_lines="n_lines", n_removed="n_removed", cleaned_text="cleaned_text"
    )


def drop_site_lines(
    docs: DataFrame,
    site: ColumnOrName = "source",
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Return all documents with the cleaned text from ``mark_site_lines`` and no added columns."""
    return unpack_with_text(
        _mark_boilerplate(docs, column(site), max_share, min_pages),
        F.col("cleaned_text"),
    )


def _mark_boilerplate(
    docs: DataFrame, site: Column, max_share: float, min_pages: int
) -> DataFrame:
    if max_share <= 0:
        raise ValueError("max_share must be above 0")
    boilerplate = _find_site_boilerplate(
        docs.select(site.alias("site"), "text"), max_share, min_pages
    )
    pages = pack_columns(docs, site=site, doc_id="doc_id")
    pages = lookup(pages, boilerplate, "site", nulls_match=True, spread_by=["doc_id"])
    return pages.select(
        "row",
        F.inline(
            F.array(
                _strip_boilerplate(
                    F.col("row.text"), F.coalesce("boilerplate", F.array())
                )
            )
        ),
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))


def _find_site_boilerplate(
    docs: DataFrame, max_share: float, min_pages: int
) -> SizedFrame:
    """Return each ``site`` with the hashes of its ``boilerplate`` lines.

    Regardless of the site's page count, the array length is bounded by its mean lines per page over ``max_share``.
    """
    hashes = F.array_distinct(
        F.transform(F.filter(split_into_lines("text"), has_word), _line_hash)
    )
    with eager_shuffle_cleanup(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        pages = scratch.keep(
            docs.filter(has_word(F.col("text")))
            .select("site", hashes.alias("lines"))
            .distinct()
        )
        page_counts = sized(pages.groupBy("site").agg(F.count("*").alias("site_pages")))
        line_counts = (
            pages.select("site", F.explode("lines").alias("line"))
            .groupBy("site", "line")
            .count()
        )
        candidates = scratch.keep(line_counts.filter(F.col("count") >= min_pages))
        line_stats = lookup(
            candidates,
            page_counts,
            "site",
            "inner",
            nulls_match=True,
            spread_by=["line"],
        )
        frequent_lines = line_stats.filter(
            F.col("count") / F.col("site_pages") > max_share
        )
        return sized(
            frequent_lines.groupBy("site").agg(
                F.collect_list("line").alias("boilerplate")
            )
        )


def _strip_boilerplate(text: Column, boilerplate: Column) -> Column:
    def clean_lines(lines: Column) -> Column:
        def drop_matching_lines(matched_hashes: Column) -> Column:
            return F.filter(
                lines, lambda line: ~F.array_contains(matched_hashes, _line_hash(line))
            )

        def build_result(kept_lines: Column) -> Column:
            return F.struct(
                F.size(F.filter(lines, has_word)).cast("long").alias("n_lines"),
                (F.size(lines) - F.size(kept_lines)).cast("long").alias("n_removed"),
                F.when(text.isNotNull(), F.concat_ws("\n", kept_lines)).alias(
                    "cleaned_text"
                ),
            )

        # Intersect first: array_intersect uses a hash table and leaves only a few hashes to compare each line with.
        return bind_once(
            bind_once(
                F.array_intersect(boilerplate, F.transform(lines, _line_hash)),
                drop_matching_lines,
            ),
            build_result,
        )

    return bind_once(split_into_lines(text), clean_lines)


def site_line_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with its source's boilerplate removed, along with the number of removed lines."""
    marked = mark_site_lines(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    return marked.select(
        "doc_id", "source", "n_lines", "n_removed", F.col("cleaned_text").alias("text")
    )
