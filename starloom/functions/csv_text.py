"""Parse CSV text stored in a column. Spark's ``from_csv`` only handles one record with a known field count."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column
from starloom.functions.text import strip

# Missing-value markers written by spreadsheets and export tools.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows, regardless of field or file length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = (
    rf"(?<![^\r\n])(?![ \t]*+(?:[\r\n]|\z)){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_STRICT_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return F.regexp_replace(text, r"^\x{FEFF}", "")


def records(text: ColumnOrName) -> Column:
    """Split file contents into records, skipping blank lines. Quoted line breaks do not end a record."""
    return F.regexp_extract_all(strip_bom(text), F.lit(_RECORD_PATTERN), 0)


def extract_header(text: ColumnOrName) -> Column:
    """Return the header record of a file, or null if it has no records."""
    return F.regexp_substr(strip_bom(text), F.lit(_RECORD_PATTERN))


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields and unquote them."""
    record = column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'^"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def has_valid_quoting(record: ColumnOrName) -> Column:
    """Check that quotes and carriage returns appear only inside fully quoted fields."""
    record = column(record)
    is_plain = ~record.contains('"') & ~record.contains("\r")
    return is_plain | record.rlike(
        rf"^{_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\z"
    )


def has_extra_fields(record: Column, max_fields: Column) -> Column:
    """Check whether a record has more than ``max_fields`` fields. A comma count avoids parsing most records."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (comma_count >= max_fields) & (F.size(fields(record)) > max_fields)


def header_name(field: ColumnOrName) -> Column:
    """Normalize a header field to a trimmed, lowercase column name."""
    return F.lower(strip(field))


def null_if_token(field: ColumnOrName) -> Column:
    """Return null if the field exactly matches one of ``NULL_TOKENS``, otherwise the field unchanged."""
    field = column(field)
    return F.when(~field.isin(*NULL_TOKENS), field)
