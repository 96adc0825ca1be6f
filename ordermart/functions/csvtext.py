"""Split one CSV record held as text into its fields, JVM-side.

The rules are those of a standard CSV reader: comma separated, double-quote
quoting, a doubled quote inside quotes stands for one quote, and commas and
line breaks inside quotes belong to the field.  An empty field (quoted or not)
is NULL and nothing is trimmed.  A blank record has no fields; a trailing comma
adds an empty field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its comma: an optional quoted run (doubled quotes allowed), then anything
# up to the next comma.  The record gets a comma in front, so that its first field may be
# empty like any other.  Possessive quantifiers keep the match linear on long fields.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"(.*)$'


def raw_fields(text: Column) -> Column:
    """Array of the raw field texts, quotes still in place; empty for a blank record."""
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(found)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.regexp_extract(field, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    after = F.regexp_extract(field, QUOTED_PATTERN, 2)
    value = F.when(field.rlike(QUOTED_PATTERN), F.concat(inner, after)).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_fields(text: Column) -> Column:
    """Array of field values: unquoted, with empty fields as NULL."""
    return F.transform(raw_fields(text), _unquote)


def field_count(text: Column) -> Column:
    """Number of fields of the record (0 for a blank record)."""
    return F.size(raw_fields(text)).cast("int")
