"""Visible text and declared language of raw HTML pages, as column expressions.

Good enough for term selection, not a full HTML parser: script, style and
comment blocks are dropped with their content, every other tag is replaced by a
space (so words on either side of a tag stay apart), and character references are
decoded: numbers, and the names that stand for ASCII characters. Other names become
a space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks whose content is not visible text.
_HIDDEN_BLOCKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"
_TAG = r"(?s)<[^>]*>"
# Common named entities; &amp; comes last so that nothing is decoded twice.
_NAMED_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), 
                   ("&apos;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def visible_text(html: Column) -> Column:
    """The text a reader would see: hidden blocks and tags removed, entities decoded."""
    text = F.regexp_replace(F.regexp_replace(html, _HIDDEN_BLOCKS, " "), _TAG, " ")
    named = F.regexp_replace(_decode_numbers(text), r"&(?!(?:lt|gt|quot|apos|nbsp|amp);)[A-Za-z][A-Za-z0-9]{1,30};", " ")
    for entity, char in _NAMED_ENTITIES:
        named = F.replace(named, F.lit(entity), F.lit(char))
    return named


def _decode_numbers(text: Column) -> Column:
    """Replace decimal and hexadecimal character references by their characters."""
    def character(reference: Column) -> Column:
        digits = F.regexp_replace(reference, "[&#;xX]", "")
        code = F.when(F.lower(reference).startswith("&#x"), F.conv(digits, 16, 10)).otherwise(digits).cast("long")
        usable = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        return F.when(usable, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).otherwise(" ")

    found = F.array_distinct(F.regexp_extract_all(text, F.lit("&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});"), F.lit(0)))
    return F.aggregate(found, text, lambda done, reference: F.replace(done, reference, character(reference)))


def declared_language(html: Column) -> Column:
    """The ``lang`` attribute of the ``<html>`` tag, lowercased; null when absent or empty."""
    lang = F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z0-9_-]+)", 1))
    return F.when(lang != "", lang)
