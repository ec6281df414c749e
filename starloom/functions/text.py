"""Trim, decode and standardize string columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column

# Placeholder label for source values that carry no usable information. Distinct from null.
UNKNOWN = "n/a"

# Unicode whitespace, including no-break spaces, and the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def map_labels(text: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Look up the label for text by exact match, or return null if there is none."""
    entries = [F.lit(part) for entry in labels.items() for part in entry]
    return F.try_element_at(F.create_map(*entries), text)


def decode(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, ignoring case and padding. Null and unmapped codes become ``UNKNOWN``."""
    return F.coalesce(map_labels(F.upper(strip(code)), labels), F.lit(UNKNOWN))


def standardize(text: ColumnOrName, synonyms: Mapping[str, str]) -> Column:
    """Trim text and map exact synonym matches. Unmapped values are kept; null and blank become ``UNKNOWN``."""
    trimmed = strip(text)
    return F.coalesce(
        map_labels(trimmed, {"": UNKNOWN, **synonyms}), trimmed, F.lit(UNKNOWN)
    )


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched exactly."""
    text = column(text)
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def coalesce_known(*labels: ColumnOrName) -> Column:
    """Return the first label that is neither null nor ``UNKNOWN``. Pass the most trusted source first."""
    unknown = F.lit(UNKNOWN)
    return F.coalesce(*[F.nullif(label, unknown) for label in labels], unknown)
