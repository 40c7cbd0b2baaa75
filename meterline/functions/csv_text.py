"""Splitting a delivery line into CSV fields with native regular expressions.

A field that starts with a double quote runs to the next quote that is not
doubled; inside it '""' is one quote and commas are kept. Text after the closing
quote, up to the next comma, is appended to the value. Any other field is taken
literally. A blank line has no fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field, preceded by the comma that opens it (the line gets a leading comma).
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"?[^,]*|[^,]*)'
# The quoted head of a field: opening quote, body, optional closing quote.
QUOTED_HEAD_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"?'
QUOTED_BODY_PATTERN = r'^"([^"]*+(?:""[^"]*+)*+)'


def _unquote(field: Column) -> Column:
    head = F.regexp_extract(field, QUOTED_HEAD_PATTERN, 0)
    body = F.regexp_replace(F.regexp_extract(field, QUOTED_BODY_PATTERN, 1), '""', '"')
    tail = F.substring(field, F.length(head) + 1, 1 << 30)
    # Most quoted fields hold no other quote than the two around them, which takes no regular expression.
    closing = F.locate('"', field, 2)
    plain = field.substr(F.lit(2), closing - 2)
    return (
        F.when(~field.startswith('"'), field)
        .when(closing == F.length(field), plain)
        .otherwise(F.concat(body, tail))
    )


def csv_fields(line: Column) -> Column:
    """array<string> of the line's field values; empty for a blank line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.transform(raw, _unquote))
