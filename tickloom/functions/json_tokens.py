"""Strict parsing of the top-level values of JSON objects.

``from_json`` alone cannot validate a feed: it does not distinguish a missing key from a null or a
number from a quoted number, and it ignores trailing content. The expressions here return a *token*
per key instead, which preserves those differences:

====================  =========================================
JSON value            token
====================  =========================================
key is missing        SQL null
string                its decoded value, in double quotes
number, ``null``      its literal text, unchanged
anything else         a string that starts with ``{``, ``[``, ``t`` or ``f``
====================  =========================================
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    regexp_replace,
    split,
)

_SCALAR = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|null"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# A scalar or a string without escapes. In Java, greedy single-character quantifiers are faster than possessive ones.
_SIMPLE_VALUE = r'"[^"\\\x00-\x1f]*"|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|null'
_NEXT_STRING = rf'\G([^"]*+)"({_STRING_BODY})"'
_NEXT_SCALAR = rf'\G((?:"{_STRING_BODY}"|[^"\dn-]++)*+)({_SCALAR})(?!\s*+:)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def extract_tokens_fast(column: str, keys: Sequence[str]) -> Column:
    """Extract tokens from an object that has exactly ``keys``, in order, and no escapes or nesting.

    This fast path covers nearly every feed message with a single regex, three times faster
    than ``parse_document``. Any other input yields empty tokens.
    """
    members = ", ?".join(rf'"\Q{key}\E": ?({_SIMPLE_VALUE})' for key in keys)
    replacement = "\n".join(f"${group}" for group in range(1, len(keys) + 1))
    return split(
        regexp_replace(column, rf"(?s)\A(?:\{{{members}\}}\z|.*)", replacement), "\n"
    )


def parse_document(column: str, keys: Sequence[str]) -> Column:
    """Parse any string with Spark's JSON parser into a struct for ``extract_document_tokens``.

    Strings and scalars are first wrapped in an extra pair of quotes, so that parsing them as strings
    yields tokens. Keys are wrapped too, so no payload can spoof the closing sentinel.
    """
    strings_wrapped = regexp_replace(column, _NEXT_STRING, r'$1"\\"$2\\""')
    wrapped = regexp_replace(strings_wrapped, _NEXT_SCALAR, '$1"$2"')
    fields = ", ".join(f'`"{key}"` STRING' for key in keys)
    return from_json(
        concat(lit('{"items":['), wrapped, lit(',{"closing":true}]}')),
        f"items ARRAY<STRUCT<{fields}, closing BOOLEAN>>, broken STRING",
        _STRICT_JSON_OPTIONS,
    )


def extract_document_tokens(column: str, keys: Sequence[str]) -> Column:
    """Extract tokens from a ``parse_document`` result; null unless the input was exactly one JSON object."""
    tokens = ", ".join(f'get({column}.items, 0).`"{key}"`' for key in keys)
    return expr(
        f"IF({column}.broken IS NULL AND get({column}.items, 1).closing, array({tokens}), NULL)"
    )


def decode_string_token(column: str) -> Column:
    """Return a string token's unquoted value, or null for any other token."""
    return expr(
        f"""IF(startswith({column}, '"'), substr({column}, 2, length({column}) - 2), NULL)"""
    )


def decode_scalar_token(column: str) -> Column:
    """Return a string token's unquoted value or a number token's literal text, or null for any other token."""
    return coalesce(
        decode_string_token(column),
        expr(f"IF({column} RLIKE '^[-0-9]', {column}, NULL)"),
    )
