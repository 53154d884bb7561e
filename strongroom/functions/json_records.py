"""Strict parsing of records that each contain a single JSON object."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    create_map,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    sha1,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "strongroom:end"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_NON_BRACKET_PATTERN = rf'(?:{_STRING_PATTERN}|[^"{{}}\[\]]++)'
# A quote after one of these characters is escaped or opens a string. Any other quote closes one.
_NON_CLOSING_QUOTE_PREFIX = r"[{,:\[\s\\]"
_NUMERIC_MEMBER_PATTERN = (
    rf'"(?<!{_NON_CLOSING_QUOTE_PREFIX}")\s*+:\s*+({_NUMBER_PATTERN})'
)

# Maps Spark variant type name prefixes to the non-numeric JSON types.
_JSON_TYPES = {
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def extract_json_members(document: Column, members: Sequence[str]) -> Column:
    """Extract top-level members as a struct of strings, or null if the input is not a JSON object.

    Names are case-sensitive, and the last value is used for duplicate names. Strings are unquoted.
    Other values are returned as their original JSON text, without whitespace between tokens.
    """
    if any(
        re.fullmatch(f"{_NON_CLOSING_QUOTE_PREFIX}?", name[-1:]) for name in members
    ):
        raise ValueError(
            "a member's name cannot be empty or end in white space or a JSON mark"
        )
    # Quote containers and numbers, or Spark would reserialize them and convert numbers via double.
    nested = when(
        document.contains("[") | substr(document, lit(2)).contains("{"), document
    )
    flat = coalesce(_quote_nested_containers(nested), document)
    quoted = regexp_replace(flat, _NUMERIC_MEMBER_PATTERN, '":"$1"')
    fields = [StructField(name, StringType()) for name in (*members, _END_SENTINEL)]
    return _parse_object_strict(
        document, StructType(fields), rewritten=quoted, if_valid=nested
    )


def is_json_object(document: Column) -> Column:
    """Check that the input is exactly one well-formed JSON object."""
    return _parse_object_strict(
        document, StructType().add(_END_SENTINEL, StringType())
    ).isNotNull()


def infer_member_types(document: Column) -> Column:
    """Return distinct top-level ``(member_name, json_type)`` pairs, or null for invalid input."""

    def describe_member(member: Column) -> Column:
        prefix = substring(
            coalesce(schema_of_variant(member["value"]), lit("VOID")), 1, 3
        )
        type_map = create_map(
            *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
        )
        json_type = coalesce(type_map[prefix], lit("number"))
        return struct(member["key"].alias("member_name"), json_type.alias("json_type"))

    members = _parse_object_strict(document, MapType(StringType(), VariantType()))
    return array_distinct(transform(map_entries(members), describe_member))


def _quote_nested_containers(document: Column) -> Column:
    """Encode each array or object nested in the top-level object as a JSON string."""

    def append_token(acc: Column, token: Column) -> Column:
        is_open = token.isin("{", "[")
        is_close = token.isin("}", "]")
        depth = acc["depth"] + is_open.cast("int")
        text = concat_ws(
            "",
            acc["text"],
            when(is_open & (depth == 2), '"'),
            when(depth >= 2, regexp_replace(token, r'["\\]', r"\\$0")).otherwise(token),
            when(is_close & (depth == 2), '"'),
        )
        return struct((depth - is_close.cast("int")).alias("depth"), text.alias("text"))

    minified = regexp_replace(document, rf"({_STRING_PATTERN})|\s++", "$1")
    tokens = regexp_extract_all(minified, lit(rf"{_NON_BRACKET_PATTERN}++|."), 0)
    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    return aggregate(tokens, initial_state, append_token)["text"]


def _parse_object_strict(
    document: Column,
    schema: StructType | MapType,
    *,
    rewritten: Column | None = None,
    if_valid: Column | None = None,
) -> Column:
    """Parse a JSON object, rejecting trailing content that Spark's parser would ignore.

    The document is wrapped in an array that ends with a sentinel. The sentinel is the second
    element only if the document is a single complete object, and it cannot be forged because it
    is the document's own hash. If given, ``rewritten`` is parsed instead of the document.
    ``if_valid`` is additional JSON to validate in the same pass and is skipped when null.
    """
    sentinel = sha1(document)
    extra_json = lit("0") if if_valid is None else coalesce(if_valid, lit("0"))
    suffix = concat(
        lit(',{"":'), extra_json, lit(f',"{_END_SENTINEL}":"'), sentinel, lit('"}]')
    )
    array_json = concat(lit("["), document if rewritten is None else rewritten, suffix)
    parsed = from_json(array_json, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def unwrap_if_valid(items: Column) -> Column:
        has_sentinel = get(items, 1)[_END_SENTINEL].cast("string") == sentinel
        return when((size(items) == 2) & has_sentinel, get(items, 0))

    # Bind the array to a lambda variable so it is parsed once, however often it is referenced.
    return transform(array(parsed), unwrap_if_valid)[0]
