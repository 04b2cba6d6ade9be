"""Extract tables from a column of HTML pages.

The structure is parsed with regular expressions in the JVM. Quantifiers are possessive wherever a long page could
otherwise cause backtracking or a stack overflow. Nested tables are not supported.
"""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_REST = rf"(?:=\s*+{_QUOTED}|[^>])*+>"
_ATTRIBUTE = rf"[\s/]*+[^\s=>/]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_NAME_END = r"(?=[\s/>])"
_ANY_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_SCRIPT = rf"<(?i:script){_NAME_END}(?s:.*?)(?:</(?i:script)|\z)"

# Unicode White_Space characters. Exclude the four ASCII separator controls that `str.isspace` also matches.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def _capture_until(tag_pattern: str) -> str:
    """Build a capturing group for everything up to the next tag whose name matches `tag_pattern`."""
    return rf"((?:[^<]++|<(?!(?i:{tag_pattern}){_NAME_END}))*+)"


def extract_first_table(page: Column | str, css_class: str) -> Column:
    """Return the inner HTML of the first table with the given CSS class, or null if there is none."""
    escaped_class = re.escape(css_class)
    class_value = rf"""(?:"(?:[^"]*\s)?{escaped_class}(?:\s[^"]*)?"|'(?:[^']*\s)?{escaped_class}(?:\s[^']*)?'|{escaped_class}(?=[\s>]))"""
    class_attr = r"[\s/]*+(?i:class)\s*+=\s*+"
    opening_tag = rf"<(?i:table){_NAME_END}(?:(?!{class_attr}){_ATTRIBUTE})*+{class_attr}{class_value}{_TAG_REST}"
    prefix = rf"(?:[^<]++|{_SCRIPT}|(?!{opening_tag})<)*+"
    matches = regexp_extract_all(
        regexp_replace(page, _COMMENT, ""),
        lit(rf"\A{prefix}{opening_tag}{_capture_until('/table')}"),
        1,
    )
    return get(matches, 0)


def extract_table_rows(table: Column) -> Column:
    """Return the inner HTML of each `tr` element."""
    return regexp_extract_all(
        table, lit(rf"<(?i:tr){_NAME_END}{_TAG_REST}{_capture_until('/?tr')}"), 1
    )


def row_cells(row: Column) -> Column:
    """Return the inner HTML of each `td` element."""
    return regexp_extract_all(
        row, lit(rf"<(?i:td){_NAME_END}{_TAG_REST}{_capture_until('/?t[dh]')}"), 1
    )


def extract_cell_texts(cells: Column) -> Column:
    """Return the text of each cell in an array, with tags stripped, HTML entities decoded and whitespace trimmed.

    `cells` is evaluated twice, so it should be a plain column reference.
    """

    def strip_tags(cell: Column) -> Column:
        return regexp_replace(cell, _ANY_TAG, "")

    def clean_text(cell: Column, decoded: Column) -> Column:
        return btrim(coalesce(decoded, strip_tags(cell)), lit(_WHITE_SPACE))

    texts_to_decode = transform(
        cells, lambda cell: when(cell.contains("&"), strip_tags(cell))
    )
    return zip_with(cells, _decode_html_entities(texts_to_decode), clean_text)


@arrow_udf(ArrayType(StringType()))
def _decode_html_entities(arrays: pa.Array) -> pa.Array:
    """Decode HTML entities in Python, once per distinct string. Spark has no built-in for the roughly 2,000 entities."""
    dict_encoded = arrays.values.dictionary_encode()
    decoded = pa.array(
        map(html.unescape, dict_encoded.dictionary.to_pylist()), pa.string()
    )
    return pa.ListArray.from_arrays(arrays.offsets, decoded.take(dict_encoded.indices))
