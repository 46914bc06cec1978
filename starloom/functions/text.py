"""String length checks, normalization for comparison, and audit log XML payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that XML text must escape. Parsers would turn a bare carriage return into a newline.
_XML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;"))

# Characters that are invalid in XML 1.0, even when escaped.
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def text_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def exceeds_max_length(text: Column | str, width: int) -> Column:
    """Return true if the text is longer than ``width``, or null for null input.

    Byte length is a cheap upper bound on the code point count, so most rows short-circuit on it.
    """
    return (F.octet_length(text) > width) & (text_length(text) > width)


def fold_case_sql(text: str) -> str:
    """Return SQL that lowercases and right-trims text to mimic a case-insensitive collation."""
    return f"lower(rtrim({text}))"


def fold_case(column: str) -> Column:
    return F.expr(fold_case_sql(column))


def fold_spelling(text: Column | str) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.lower(F.regexp_replace(F.trim(text), " {2,}", " "))


def format_audit_id(value: Column) -> Column:
    """Format an id for the audit log: numbers without padding, dates as ``yyyy-MM-dd``."""
    return value.cast("string")


def escape_xml(text: Column) -> Column:
    """Escape text for use in an XML element, replacing invalid characters with U+FFFD."""
    for character, escape in _XML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.regexp_replace(
        text, _INVALID_XML_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}"
    )


def xml_element(tag: str, value: Column, value_type: str) -> Column:
    """Build a well-formed ``<tag>value</tag>`` for any value, or return null for null input."""
    text = escape_xml(value) if value_type == "string" else format_audit_id(value)
    return F.concat(F.lit(f"<{tag}>"), text, F.lit(f"</{tag}>"))


def parse_xml_integer(tag: str, payload: Column | str) -> Column:
    """Extract a bigint from a payload that is exactly ``<tag>n</tag>``; otherwise return null."""
    return F.regexp_extract(payload, rf"\A<{tag}>(-?[0-9]+)</{tag}>\z", 1).try_cast(
        "bigint"
    )
