"""Strict parsing of a single CSV line.

A valid field either contains no double quotes or is fully quoted with inner quotes doubled. Spark's CSV
reader silently repairs malformed lines; these expressions let a job detect them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is malformed."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), raw_fields
    )


def unquoted(field: Column) -> Column:
    """Strip a raw field's enclosing quotes, if any, and unescape doubled quotes."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
