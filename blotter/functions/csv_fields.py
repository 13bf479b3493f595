"""CSV field parsing for jobs that validate line structure, which Spark's reader does not expose."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    element_at,
    from_csv,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

# Quoted content with doubled quotes. Possessive quantifiers prevent backtracking on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'

# Escape characters for quotes inside a quoted field.
DOUBLED_QUOTE = '"'
BACKSLASH = "\\"
_QUOTED_TEXT_BY_ESCAPE = {
    DOUBLED_QUOTE: _QUOTED_TEXT,
    BACKSLASH: r'(?:[^"\\]++|\\["\\]?)*+',
}

# Spark's CSV parser fails on a line with more fields than this.
_MAX_PARSER_FIELDS = 20_480


def _field_pattern(escape: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_BY_ESCAPE[escape]})?+[^,]*+'


def raw_fields(line: Column, escape: str = DOUBLED_QUOTE) -> Column:
    """Split a line on unquoted commas. An unclosed quote extends to the end of the line."""
    pattern = f",({_field_pattern(escape)})"
    return regexp_extract_all(concat(lit(","), line), lit(pattern), 1)


def parse_leading_fields(
    line: Column, names: Sequence[str], escape: str = DOUBLED_QUOTE
) -> Column:
    """Parse a line's leading fields into a struct of strings, ignoring any extra fields.

    Missing and empty fields are null.
    """
    pattern = _field_pattern(escape)
    truncated = regexp_extract(
        line, rf"\A{pattern}(?:,{pattern}){{0,{len(names) - 1}}}+", 0
    )
    # Skip the regex for lines with fewer bytes than the field limit, as they cannot exceed it.
    safe_line = when(octet_length(line) < _MAX_PARSER_FIELDS, line).otherwise(truncated)
    return from_csv(
        safe_line, ", ".join(f"{name} string" for name in names), {"escape": escape}
    )


def unquote_field(field: Column, *, escape: str = DOUBLED_QUOTE) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. Return null if it is empty."""
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_BY_ESCAPE[escape]})"?', "$1")
    return (
        when(field.isin("", '"', '""'), None)
        .when(field.startswith('"'), replace(unquoted, lit(f'{escape}"'), lit('"')))
        .otherwise(field)
    )


def has_unclosed_quote(fields: Column) -> Column:
    """Check whether the last raw field has an opening quote but no closing quote."""
    return element_at(fields, -1).rlike(rf'\A"{_QUOTED_TEXT}\z')


def is_blank(line: Column) -> Column:
    """Check whether the line contains only whitespace, so Spark's CSV reader would skip it."""
    return ~line.rlike(r"[^\x00-\x20]")
