"""Propose canonical names for country spellings that the static mapping does not standardize."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.csv_text import NULL_TOKENS
from starloom.functions.text import UNKNOWN
from starloom.operators.joins import SizedFrame, lookup
from starloom.operators.ranking import first_per_key
from starloom.operators.similarity import find_similar_texts
from starloom.plans.star.cleaning import clean_locations
from starloom.scratch import checkpoint

# The languages, besides English, in which country names are recognized.
LANGUAGES = (
    "ar",
    "da",
    "de",
    "es",
    "fi",
    "fr",
    "it",
    "ja",
    "ko",
    "nb",
    "nl",
    "pl",
    "pt",
    "ru",
    "sv",
    "tr",
    "zh",
)
# ISO 3166 short names that differ from the common English names.
FORMAL_NAMES = {
    "BN": "Brunei Darussalam",
    "BO": "Bolivia, Plurinational State of",
    "CD": "Congo, Democratic Republic of the",
    "CV": "Cabo Verde",
    "FM": "Micronesia, Federated States of",
    "GB": "United Kingdom of Great Britain and Northern Ireland",
    "HK": "Hong Kong",
    "IR": "Iran, Islamic Republic of",
    "KP": "Korea, Democratic People's Republic of",
    "KR": "Korea, Republic of",
    "LA": "Lao People's Democratic Republic",
    "MD": "Moldova, Republic of",
    "MO": "Macao",
    "PS": "Palestine, State of",
    "RU": "Russian Federation",
    "SY": "Syrian Arab Republic",
    "TW": "Taiwan, Province of China",
    "TZ": "Tanzania, United Republic of",
    "US": "United States of America",
    "VA": "Holy See",
    "VE": "Venezuela, Bolivarian Republic of",
}
# Longer unrecognized values are treated as free text in the wrong field and get no proposed name.
MAX_NAME_LENGTH = 32
# Shorter spellings are similar to too many names for reliable typo matching.
MIN_TYPO_LENGTH = 5

_LOCALE_CLASS = "'com.ibm.icu.util.ULocale'"


def _normalize_alphanumeric(column: str) -> Column:
    return F.lower(F.regexp_replace(column, r"[^\p{L}\p{N}]", ""))


def _fold_case_and_accents(column: str) -> Column:
    return F.collate(column, "UNICODE_CI_AI")


def build_country_aliases(spark: SparkSession) -> DataFrame:
    """Build a lookup table of unambiguous ISO 3166 codes and country names from Spark's bundled ICU data.

    Returns one row per ``folded`` alias, with its normalized text (``letters``), ``country_code``, English ``name``
    and alias type (``evidence``). The table has a few thousand rows, regardless of the input data.
    """
    translations_sql = ", ".join(
        f"'translation', java_method({_LOCALE_CLASS}, 'getDisplayCountry', locale, '{language}')"
        for language in LANGUAGES
    )
    formal_names = F.create_map(
        *[F.lit(part) for entry in FORMAL_NAMES.items() for part in entry]
    )
    aliases = (
        spark.range(26 * 26, numPartitions=1)
        .selectExpr("char(65 + id DIV 26) || char(65 + id % 26) AS country_code")
        .selectExpr("*", "'und_' || country_code AS locale")
        .selectExpr(
            "*",
            f"java_method({_LOCALE_CLASS}, 'getISO3Country', locale) AS long_code",
            f"java_method({_LOCALE_CLASS}, 'getDisplayCountry', locale, 'en') AS name",
        )
        .filter("long_code != ''")
        .withColumn(
            "formal_name",
            F.coalesce(F.try_element_at(formal_names, "country_code"), "name"),
        )
        .selectExpr(
            "country_code",
            "name",
            f"""stack({4 + len(LANGUAGES)}, 'code', country_code, 'code', long_code, 'name', name, 'name', formal_name,
                      {translations_sql}) AS (evidence, alias)""",
        )
        .withColumn("letters", _normalize_alphanumeric("alias"))
    )
    # The evidence values sort alphabetically in order of precedence: code, English name, translation.
    resolved_aliases = aliases.groupBy(
        _fold_case_and_accents("letters").alias("folded")
    ).agg(
        F.expr("min(struct(evidence, country_code, name, letters)) AS first"),
        F.expr("min(country_code) = max(country_code) AS agreed"),
    )
    return checkpoint(
        resolved_aliases.filter("agreed OR first.evidence != 'translation'").select(
            "folded", "first.*"
        )
    )


def propose_country_names(locations: DataFrame) -> DataFrame:
    """Return one row per cleaned spelling, with its row count, a ``proposed_name`` and the ``evidence`` for it.

    Matching ignores case, accents and punctuation. A spelling is classified as a 'code', an English 'name', a
    'translation', or a 'typo' one edit from the names of a single country. Anything else is 'unrecognized'; if it
    is short enough to be a name, its most frequent variant is proposed. ``doubtful`` flags codes such as NA that
    may represent a missing value.
    """
    aliases = build_country_aliases(locations.sparkSession)
    spellings = (
        locations.filter(F.col("cntry") != UNKNOWN)
        .groupBy(F.col("cntry").alias("spelling"))
        .agg(F.count("*").alias("row_count"))
        .withColumn("letters", _normalize_alphanumeric("spelling"))
        .withColumn("folded", _fold_case_and_accents("letters"))
    )
    spellings = checkpoint(
        lookup(spellings, SizedFrame(aliases.drop("letters"), small=True), "folded")
    )
    unmatched = spellings.filter("evidence IS NULL").select(
        "spelling", "row_count", "letters", "folded"
    )

    fuzzy_matches = find_similar_texts(
        unmatched.filter(F.length("letters") >= MIN_TYPO_LENGTH), aliases, "letters", 1
    )
    typos = (
        lookup(
            fuzzy_matches,
            SizedFrame(aliases, small=True),
            {"text_b": "letters"},
            "inner",
        )
        .groupBy(F.col("text_a").alias("letters"))
        .agg(
            F.expr("min(country_code) AS country_code"),
            F.expr("min(name) AS name"),
            F.expr("max(name) AS other"),
        )
        .filter("name = other")
    )
    most_frequent = first_per_key(
        unmatched, ["folded"], [F.desc("row_count"), "spelling"]
    )
    most_frequent = most_frequent.filter(F.length("letters") <= MAX_NAME_LENGTH)
    fallback_proposals = lookup(unmatched, typos, "letters")
    fallback_proposals = lookup(
        fallback_proposals,
        most_frequent.selectExpr("folded", "spelling AS commonest"),
        "folded",
    )
    return (
        spellings.filter("evidence IS NOT NULL")
        .unionByName(fallback_proposals, allowMissingColumns=True)
        .selectExpr(
            "spelling",
            "row_count",
            "coalesce(name, commonest) AS proposed_name",
            "country_code",
            "coalesce(evidence, IF(name IS NULL, 'unrecognized', 'typo')) AS evidence",
        )
        .withColumn(
            "doubtful",
            F.upper("spelling").isin([token.upper() for token in NULL_TOKENS]),
        )
    )


def country_harmonization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a canonical name for each ERP country spelling, for use in extending the static mapping."""
    return propose_country_names(clean_locations(spark, data_dir))
