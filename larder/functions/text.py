"""Normalisation of names, brands, tags and ingredient lists. Whitespace means Unicode whitespace."""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    instr,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType

from larder.columns import UNKNOWN

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
# Placeholder values that indicate a missing brand.
BRAND_PLACEHOLDERS = ("", "null", "none", "nan", "n/a")

# Python rejects integer strings with thousands of digits, so long character references are
# truncated. Eight significant digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def trim_whitespace(text: Column | str) -> Column:
    return trim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or whitespace-only."""
    return ltrim(null_to_empty(text), lit(WHITESPACE)) == ""


@arrow_udf(StringType())
def _unescape(texts: pa.Array) -> pa.Array:
    decoded = [
        text and html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        for text in texts.to_pylist()
    ]
    return pa.array(decoded, texts.type)


def decode_html_entities(text: Column) -> Column:
    """Decode HTML5 character references once. Only values that may contain one are sent to Python."""
    return coalesce(
        _unescape(make_valid_utf8(when(text.rlike("&[#A-Za-z]"), text))), text
    )


def display_text(text: Column | str) -> Column:
    """Clean text for display: decode HTML entities, trim whitespace and replace null with ''."""
    return trim_whitespace(decode_html_entities(null_to_empty(text)))


def plain_words(text: Column | str) -> Column:
    """Normalise text to lowercase tokens of a-z and 0-9, separated by single spaces."""
    return trim(
        regexp_replace(
            lower(decode_html_entities(null_to_empty(text))), "[^a-z0-9]+", " "
        )
    )


def canonical_brand(brands: Column | str) -> Column:
    """Return the lowercased first brand of a stringified list like ``['A', 'B']``, or 'unknown'."""
    unbracketed = trim(trim_whitespace(null_to_empty(brands)), lit("[]"))
    first = trim(split(unbracketed, r"(?U)',\s*'", 2)[0], lit("'\""))
    brand = trim(regexp_replace(lower(decode_html_entities(first)), r"(?U)\s+", " "))
    return when(brand.isin(*BRAND_PLACEHOLDERS), UNKNOWN).otherwise(brand)


def first_brand(brands: Column) -> Column:
    """Return the first brand of a comma-separated list. A single brand is returned unchanged."""
    first = trim_whitespace(substring_index(brands, ",", 1))
    return when(brands.contains(","), first).otherwise(brands)


def printed_list(items: Column) -> Column:
    """Format an array as a string like ``['A', 'B']``, skipping null elements."""
    quoted = transform(items, lambda item: concat(lit("'"), item, lit("'")))
    return concat(lit("["), array_join(quoted, ", "), lit("]"))


def tags_as_words(tags: Column) -> Column:
    """``[en:wheat-flour, en:salt]`` as ``wheat flour salt``."""
    unprefixed_tags = transform(tags, lambda tag: substr(tag, instr(tag, ":") + 1))
    return replace(concat_ws(" ", unprefixed_tags), lit("-"), lit(" "))


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split ``text`` and drop empty strings, without trimming or deduplicating."""
    return array_remove(split(text, separator), "")
