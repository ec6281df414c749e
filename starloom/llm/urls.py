"""URL filtering with pattern rules, each indexed by its rarest literal token.

A URL's tokens are used to look up a few candidate rules, and only their regular expressions are evaluated. The cost
therefore scales with the number of URLs and is nearly independent of the number of rules.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.tables import read_pages
from starloom.llm.text import null_to_empty
from starloom.operators.joins import lookup, sized
from starloom.operators.ranking import first_per_key
from starloom.operators.stacking import inline_table
from starloom.schemas import Table
from starloom.scratch import Scratch


class UrlRule(NamedTuple):
    """A rule that matches URLs on its host or a subdomain whose path starts with the rule's path.

    In both patterns, ``*`` matches any sequence of characters and ``^`` matches a word boundary. Hosts are ASCII
    case-insensitive; paths are case-sensitive. If several rules match, the highest priority takes precedence, then
    the longest rule, then a block verdict.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


URL_RULES = Table(
    "url_rules",
    {"verdict": "string", "host": "string", "path": "string", "priority": "int"},
)

# Rules for entire sites and sections. These override the keyword rules.
SITE_RULES = (
    UrlRule("allow", "com", "/", priority=1),
    UrlRule("block", "example.com", "/en/", priority=1),
    UrlRule("allow", "www.example.com", "/en/", priority=1),
    UrlRule("block", "net", "/es/", priority=1),
    UrlRule("block", "net", "/fr/", priority=1),
)
# Host keywords that indicate adult content, gambling, spam or advertising.
BLOCKED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "escort",
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "spam",
    "warez",
    "ads",
)
# Path keywords that indicate a non-content page.
BLOCKED_PATH_WORDS = ("login", "logout", "signup", "checkout", "wp-admin", "cgi-bin")
KEYWORD_RULES = (
    *[UrlRule("block", f"*^{word}^*") for word in BLOCKED_HOST_WORDS],
    *[UrlRule("block", "*", f"*/{word}^") for word in BLOCKED_PATH_WORDS],
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip literals adjacent to a wildcard, since they may match only part of a URL token.
_WHOLE_TOKEN_PATTERN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_WORD_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Iterable[UrlRule] = SITE_RULES + KEYWORD_RULES
) -> DataFrame:
    """Create a DataFrame from a short list of rules. Load long lists from files with the same schema instead."""
    return inline_table(spark, URL_RULES, rules)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` (its host and path patterns) and ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``,
    has an empty host and path. Rules with a null host or verdict are ignored; a null path is treated as empty
    and a null priority as 0.

    Args:
        rules: a DataFrame of any size with the fields of ``UrlRule``.
    """
    packed_df = pack_columns(pages, host=url_host("url"), path=url_path("url"))
    url_keys = ["host", "path"]
    with eager_shuffle_cleanup(pages.sparkSession), Scratch(
        pages.sparkSession
    ) as scratch:
        distinct_urls = scratch.keep(packed_df.select(*url_keys).distinct())
        matches = find_candidate_rules(distinct_urls, rules).filter(
            F.regexp_like(F.concat(*url_keys), "regex")
        )
        precedence = [
            F.desc("priority"),
            F.length("rule").desc(),
            (F.col("verdict") == "block").desc(),
            "rule",
        ]
        best_matches = sized(
            first_per_key(matches, url_keys, precedence).select(
                *url_keys, "rule", "verdict"
            )
        )
    packed_df = packed_df.withColumn("page_id", F.col("row.page_id"))
    joined = lookup(packed_df, best_matches, url_keys, spread_by=["page_id"])
    return unpack_columns(
        joined,
        host="host",
        path="path",
        rule="rule",
        verdict=F.coalesce("verdict", F.lit(default)),
    )


def find_candidate_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``host`` and ``path`` to its candidate rules using an inverted token index.

    Each rule is indexed by whichever of its whole tokens occurs in the fewest URLs. A rule with no whole tokens is
    indexed by the empty token, which every URL has.
    """
    url_tokens = urls.withColumn(
        "token", _explode_tokens(F.concat("host", "path"), _TOKEN_PATTERN)
    )
    rule_tokens = _compile_rules(rules)
    token_hits = lookup(
        url_tokens,
        rule_tokens.select("token").distinct(),
        "token",
        "semi",
        spread_by=["host", "path"],
    )
    rule_tokens = lookup(
        rule_tokens,
        sized(token_hits.groupBy("token").count()),
        "token",
        spread_by=["rule"],
    )
    rule_cols = ["rule", "verdict", "priority", "regex"]
    index = first_per_key(
        rule_tokens, rule_cols, [F.asc_nulls_first("count"), F.desc("token")]
    ).select("token", *rule_cols)
    return lookup(url_tokens, index, "token", "inner", spread_by=["host", "path"])


def _ascii_lower(text: ColumnOrName) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _explode_tokens(text: Column, token_pattern: str) -> Column:
    return F.explode(
        F.array_union(
            F.regexp_extract_all(text, F.lit(token_pattern), 0), F.array(F.lit(""))
        )
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule to a ``regex`` over host and path, returning one row per candidate index ``token``."""

    def to_regex(pattern: Column, wildcard: str) -> Column:
        escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
        return F.replace(
            F.replace(escaped, F.lit("^"), F.lit(_WORD_BOUNDARY_PATTERN)),
            F.lit("*"),
            F.lit(wildcard),
        )

    host = _ascii_lower("host")
    path = null_to_empty("path")
    prefix = F.when(host.startswith("*"), "(?s)^").otherwise(r"(?s)^(?:[^/]*\.)?")
    return rules.dropna(subset=["verdict", "host"]).select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.zeroifnull("priority").alias("priority"),
        F.concat(
            prefix, to_regex(host, "[^/]*"), F.lit(r"(?=/|\z)"), to_regex(path, ".*")
        ).alias("regex"),
        _explode_tokens(
            F.concat(host, F.lit("/"), path, F.lit("*")), _WHOLE_TOKEN_PATTERN
        ).alias("token"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with the site ``rule`` or keyword ``pattern`` that determined it."""
    classified = classify_urls(
        read_pages(spark, data_dir).select("page_id", "url"), create_rule_table(spark)
    )
    is_site_rule = classified.rule.isin([rule.host + rule.path for rule in SITE_RULES])
    site_rule = F.when(is_site_rule, classified.rule)
    pattern = F.when(~is_site_rule, classified.rule)
    return classified.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )
