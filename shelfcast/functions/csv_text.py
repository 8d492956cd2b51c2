"""Column expressions for parsing CSV text without multiline fields.

Spark's CSV reader pads short lines, repairs unclosed quotes and does not expose line numbers.
Ingestion must reject and identify malformed lines, so they are parsed with expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An RFC 4180 field: quoted, with inner quotes doubled, or unquoted. Spaces may surround the quotes.
_FIELD_PATTERN = r'(?: *+"(?:[^"]++|"")*+" *+|(?! *+")[^,]*+)'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")),
    )


def unquote(field: Column) -> Column:
    """Trim, unquote and unescape a field returned by `split_fields`."""
    text = F.trim(field)
    unquoted = text.substr(F.lit(2), F.length(text) - 2)
    return F.when(
        text.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(text)
