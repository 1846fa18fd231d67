"""Column expressions for cleaning strings and parsing CSV text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    when,
)

# Whitespace here means the space character and all control characters below it (0x00-0x20).
_WHITESPACE_CHARS = "".join(map(chr, range(0x21)))
_OPTIONAL_WHITESPACE = r"[\x00-\x20]*+"

# Quotes in a quoted field are escaped by doubling. Possessive quantifiers avoid backtracking on long values.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = (
    rf'\A{_OPTIONAL_WHITESPACE}"({_QUOTED_CONTENT})"{_OPTIONAL_WHITESPACE}\z'
)
_FIELD_AND_COMMA = (
    rf'({_OPTIONAL_WHITESPACE}"{_QUOTED_CONTENT}"{_OPTIONAL_WHITESPACE}|[^,]*+),'
)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return ~text.rlike(r"[^\x00-\x20]")


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return null_if_empty(btrim(text, lit(_WHITESPACE_CHARS)))


def ascii_upper(text: Column) -> Column:
    """Uppercase a-z only, so that non-ASCII letters keep their form and length."""
    return translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF, dropping blank lines."""
    return F.filter(split(text, r"\r?\n"), lambda line: ~is_blank(line))


def parse_csv_line(line: Column) -> Column:
    """Parse a CSV line into any number of fields. Quoted fields may contain commas and are returned unquoted."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def format_log_line(*values: Column) -> Column:
    """Join values into an unquoted, comma-separated log line, rendering nulls as ``null``."""
    return concat_ws(
        ",", *(coalesce(value.cast("string"), lit("null")) for value in values)
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return when(field.rlike(_QUOTED_FIELD), unescaped).otherwise(field)
