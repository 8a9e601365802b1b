"""Checks and edits on JSON text, done with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_level_keys(text: Column | str) -> Column:
    """Keys of the outermost JSON object, NULL when the text is no valid object."""
    return F.json_object_keys(_col(text))


def is_single_value(text: Column | str) -> Column:
    """True when the text holds exactly one valid JSON value and nothing after it.

    A parser stops at the end of the first value, so the text is parsed as the first of two
    array elements. The second is the text's own hash, which the text can't bring itself:
    it is found in its place only if nothing else stood between.
    """
    text = _col(text)
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    return F.coalesce(F.try_variant_get(pair, "$[1]", "long") == mark, F.lit(False))


def is_json_object(text: Column | str) -> Column:
    """True when the text, ignoring surrounding white space, is one JSON object."""
    return top_level_keys(text).isNotNull() & is_single_value(text)


def quote_fractions(text: Column | str) -> Column:
    """JSON text whose numbers with a fraction or exponent became strings.

    Read into a text field, such a number keeps its digits (``7.50``, ``1e3``); for an
    integer field it stays unusable. Whole strings are skipped, so their content never changes.
    """
    text = _col(text)
    other = r'[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d++(?![.eE\d])'
    number = r"-?\d++(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    quoted = F.regexp_replace(text, rf"(?s)\G((?:{other})*+)({number})", '$1"$2"')
    return F.when(text.rlike(r"\d[.eE]"), quoted).otherwise(text)


def reading_fields(text: Column | str) -> Column:
    """The six reading fields of a JSON object: strings decoded, numbers and booleans as their JSON text."""
    return F.from_json(quote_fractions(text), S.READING_SCHEMA)


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: STRING, BIGINT, DECIMAL(..), VOID, OBJECT<..>, ..."""
    return F.schema_of_variant(value)


def add_default_key(text: Column | str, keys: Column | str, key: str, value: Column) -> Column:
    """The JSON object text with top-level `key` set to the string `value` when absent or null.

    An absent key is inserted at the front, and in a flat object a ``null`` is replaced in
    place, so every other byte stays as it was. An object with nested ones, or with the key
    spelt in escapes, is written anew from its top-level values: the same JSON values, but
    white space goes and numbers such as ``7.50`` become ``7.5``.
    """
    text = _col(text)
    quoted_key = '"' + key + '"'
    insert = F.concat(
        F.lit("{" + quoted_key + ':"'),
        value,
        F.lit('",'),
        F.substr(F.regexp_replace(text, r"^\s+", ""), F.lit(2)),
    )
    null_value = quoted_key + r"(\s*):(\s*)null"
    in_place = F.regexp_replace(
        text, F.lit(null_value), F.concat(F.lit(quoted_key + '$1:$2"'), value, F.lit('"'))
    )
    new_value = F.try_parse_json(F.concat(F.lit('"'), value, F.lit('"')))
    anew = F.to_json(
        F.transform_values(
            F.from_json(text, "map<string,variant>"),
            lambda name, old: F.when(name == F.lit(key), new_value).otherwise(old),
        ),
        {"ignoreNullFields": "false"},
    )
    flat = text.rlike(r"^[^{]*\{[^{]*$") & text.rlike(null_value)
    return F.when(~F.array_contains(_col(keys), F.lit(key)), insert).when(flat, in_place).otherwise(anew)


def single_line(text: Column | str) -> Column:
    """JSON text on one line: line breaks (only legal between tokens) become spaces."""
    return F.regexp_replace(_col(text), r"[\r\n]+", " ")
