"""Strict parsing of JSON objects from a string column."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, get, lit, when, xxhash64
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tickerlake.functions.columns import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_KEY = "_seal"


def parse_object_fields(text: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct of strings, or null unless `text` is one complete JSON object.

    Spark's JSON functions stop after the first value, so they accept an object with trailing content. To detect this,
    the text is parsed as the first element of a two-element array. The second is a sentinel holding the text's hash,
    which appears at index 1 only if the text was exactly one value.
    """
    text_hash = xxhash64(text).cast("string")
    item_schema = StructType(
        [StructField(key, StringType()) for key in (*keys, _SENTINEL_KEY)]
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("corrupt", StringType()),
        ]
    )
    envelope_json = concat(
        lit('{"items":['), text, lit(f',{{"{_SENTINEL_KEY}":"'), text_hash, lit('"}]}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get(parsed["items"], 1)[_SENTINEL_KEY] == text_hash
        )
        return when(is_valid, get(parsed["items"], 0))

    return evaluate_once(
        from_json(envelope_json, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )
