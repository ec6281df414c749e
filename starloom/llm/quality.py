"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules are column expressions over a single document's text, so they need no shuffle or Python UDF.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, unpack_columns, unpack_with_text
from starloom.llm.tables import read_documents
from starloom.llm.text import (
    bind_once,
    ngram_keys,
    has_word,
    hash_of,
    split_into_lines,
    null_to_empty,
    ngram_position,
    word_count,
    split_into_words,
)

# Link and button labels, matched against a whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "next",
    "previous",
    "back",
    "back to top",
    "read more",
    "learn more",
    "click here",
    "log in",
    "sign in",
    "sign up",
    "register",
    "share",
    "print",
    "contact us",
    "about us",
    "skip to content",
)
# Common phrases in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches a symbol, or an exclamation or question mark adjacent to another one.
_NOISE_PATTERN = r"[#*$%&|<>!?](?<!(?<![!?])[!?](?![!?]))"
_SENTENCE_END_PATTERN = r"""[.!?…:;؟।]["'’”»)\]]*(?:\s|$)|[。！？]"""
_TEN_CAPITALS_PATTERN = r"^(?:\P{Lu}*+\p{Lu}){10}"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•](?: |$)"
_REPEAT_WINDOW = 3
_RULE_FAMILIES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    Attributes:
        max_noise_share: the maximum share of symbols and runs such as ``!!`` in a line with 3+ such characters.
        max_menu_item_words: the maximum mean words per item for a line with 2+ separators to count as a menu.
        max_notice_chars: lines longer than this are exempt from the boilerplate phrase rule.
        max_lost_share: the maximum share of a document's characters that the line rules may remove.
        min_words: the minimum word count of a document, before cleaning.
        max_repeat_percent: the maximum percentage of those words covered by trigrams repeated in the document.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise_share: float = 0.15
    max_menu_item_words: int = 4
    max_notice_chars: int = 200
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute quality metrics for each ``text``, clean it, and flag whether the document passes.

    Adds these columns, computed on the original text:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``);
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line;
    - ``n_repeat_words``: words in trigrams that occur more than once, including the first occurrence;
    - ``base_failed``: whether there are too few words or too many repeated words.

    Adds these columns from the line rules:

    - ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``: the removed lines, each counted
      under the first rule it fails. Blank lines are always kept;
    - ``cleaned_text`` and ``lost_share``, the share of the lines' characters that was removed;
    - ``kept``: whether ``base_failed`` is false and ``lost_share`` is within the limit.

    A null or empty text has all counts 0, is left unchanged and is rejected. A value equal to a threshold passes.
    """
    assessed = _apply_quality_rules(docs, rules)
    return unpack_columns(assessed, **{name: name for name in assessed.columns[1:]})


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their cleaned text and no added columns."""
    return unpack_with_text(
        _apply_quality_rules(docs, rules).filter("kept"), F.col("cleaned_text")
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = F.col("row.text")
    # The generator blocks predicate pushdown, so filtering on the result doesn't evaluate the rules a second time.
    with_metrics = pack_columns(docs).select(
        "row", F.inline(F.array(_compute_text_metrics(text)))
    )
    cleaned = with_metrics.select("*", F.inline(F.array(_clean_text(text, rules))))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        }
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_chars(words),
            "n_symbols": F.size(_matches(text, _SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                F.filter(split_into_lines(text), has_word), _count_duplicates
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    return bind_once(split_into_words(text), build_metrics)


def _total_chars(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def _filter_repeated_items(
    items: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return the items whose key is duplicated. Items must sort by ``key_func`` so that equal keys are adjacent."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key_func(item).isin(
                key_func(F.get(sorted_items, i - 1)),
                key_func(F.get(sorted_items, i + 1)),
            ),
        )

    return bind_once(F.sort_array(items), filter_adjacent_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, finding candidates by hash and verifying them by their text."""

    def resolve_ngram(key: Column) -> Column:
        ngram_words = F.slice(words, ngram_position(key) + 1, _REPEAT_WINDOW)
        return F.struct(
            F.concat_ws(" ", ngram_words).alias("words"),
            ngram_position(key).alias("start"),
        )

    candidates = F.transform(
        _filter_repeated_items(ngram_keys(words, _REPEAT_WINDOW), hash_of),
        resolve_ngram,
    )
    starts = _filter_repeated_items(candidates, lambda ngram: ngram.words).start
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def classify_line(line: Column) -> Column:
        return F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("failed")
        )

    def build_result(lines: Column) -> Column:
        def count_removed(family: str) -> Column:
            return F.size(F.filter(lines, lambda line: line.failed == family)).cast(
                "long"
            )

        kept_lines = F.filter(lines, lambda line: line.failed.isNull()).text
        removed_lines = F.filter(lines, lambda line: line.failed.isNotNull()).text
        return F.struct(
            *[
                count_removed(family).alias(f"n_{family}_lines")
                for family in _RULE_FAMILIES
            ],
            F.when(text.isNotNull(), F.concat_ws("\n", kept_lines)).alias(
                "cleaned_text"
            ),
            (
                _total_chars(removed_lines)
                / F.greatest(_total_chars(lines.text), F.lit(1))
            ).alias("lost_share"),
        )

    return bind_once(F.transform(split_into_lines(text), classify_line), build_result)


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first rule family that a line fails, or null if it passes all of them.

    - ``navigation``: a menu, a breadcrumb trail or a standalone link label.
    - ``boilerplate``: a short line containing a boilerplate phrase.
    - ``punctuation``: a line with no sentence-ending punctuation, too many symbols or only uppercase letters.
    """

    def is_menu(separator_count: Column) -> Column:
        return (separator_count >= 2) & (
            word_count(line) - separator_count
            <= rules.max_menu_item_words * (separator_count + 1)
        )

    def is_noisy(noise_count: Column) -> Column:
        return (noise_count >= 3) & (
            noise_count > rules.max_noise_share * F.length(line)
        )

    is_label = line.rlike(
        rf"(?iu)^[\p{{P}}\p{{S}}\s]*+{_build_phrase_pattern(rules.navigation_labels)}[\p{{P}}\p{{S}}\s]*+$"
    )
    is_notice = (F.length(line) <= rules.max_notice_chars) & line.rlike(
        rf"(?iu)\b{_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    is_all_caps = ~line.rlike(r"\p{Ll}|\p{Lo}") & line.rlike(_TEN_CAPITALS_PATTERN)
    return (
        F.when(~has_word(line), F.lit(None))
        .when(
            is_label
            | bind_once(F.size(_matches(line, _MENU_SEPARATOR_PATTERN)), is_menu),
            "navigation",
        )
        .when(is_notice, "boilerplate")
        .when(
            ~line.rlike(_SENTENCE_END_PATTERN)
            | is_all_caps
            | bind_once(F.size(_matches(line, _NOISE_PATTERN)), is_noisy),
            "punctuation",
        )
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex that matches any of the phrases, or never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its removed line counts and whether it is kept."""
    return assess_quality(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *[f"n_{family}_lines" for family in _RULE_FAMILIES],
        "lost_share",
    )
