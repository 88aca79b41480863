"""Parse semi-structured JSON of any size, one level at a time. Functions take and return Spark SQL expressions.

Spark's variant type is limited to 128 MiB. Its JSON reader has no such limit and returns an array or object as text
when the schema specifies a string, but this makes ``"[1]"`` indistinguishable from ``[1]``, and ``null`` from a missing
key. Every leaf is therefore first encoded as a string ``<literal>:<text>``: ``"a"`` becomes ``":a"``, ``1`` becomes
``"1:"`` and ``null`` becomes ``"null:"``. A *node* is an encoded leaf, or a serialized array or object of them. Its
first character identifies which.
"""

from collections.abc import Collection

from ownerline.functions.cells import NUMBER_PATTERN

# ``parse_json`` rejects strings longer than this.
VARIANT_PARSER_BYTES = 20_000_000

_CODE_FENCE = r"(?s)\A```[^\n]*\n(?:(.*)\n)?```\z"
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'maxStringLen', '{2**31 - 1}')"
# An unterminated string matches to the end of the input, and a literal used as a key is not rewritten.
# In both cases the JSON remains invalid.
_STRING = r'"([^"\\]*+(?:\\.?[^"\\]*+)*+)"?'
_LITERAL = r"(?<!\d)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null)(?!\s*+:)"
_LEAF = rf'(?s)(?=["\dtfn-])(?:{_STRING}|{_LITERAL})'
_REWRITTEN_LEAF = r'("):([^"\\]*+(?:\\.[^"\\]*+)*+")|"([^":]++):"|\A([\w.+-]++):'


def let(body: str, **bindings: str) -> str:
    """Bind named expressions for use in ``body`` and later bindings, evaluating each only once."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _with_end_marker(text: str) -> str:
    """Wrap the text in a JSON array with its own hash as a sentinel. Spark's parsers ignore anything after the first
    value, so callers detect trailing content by checking that the second element is the hash.
    """
    return f"concat('[', {text}, ',', xxhash64({text}), ']')"


def parse_strict_variant(text: str) -> str:
    """Parse text of at most ``VARIANT_PARSER_BYTES`` as a variant; return null unless it is exactly one JSON value."""
    return let(
        f"if(size(pair) = 2 AND to_json(get(pair, 1)) = string(xxhash64({text})), pair[0], NULL)",
        pair=f"try_cast(try_parse_json({_with_end_marker(text)}) AS array<variant>)",
    )


def parse_strict_json(text: str) -> str:
    """Parse text as a node; return null unless it is exactly one complete JSON value."""
    encoded_json = (
        f"""regexp_replace({_with_end_marker(text)}, r'{_LEAF}', '"$2:$1"')"""
    )
    return let(
        f"if(size(pair) = 2 AND get(pair, 1) = xxhash64({text}) || ':', pair[0], NULL)",
        pair=f"from_json({encoded_json}, 'array<string>', {_STRICT_JSON_OPTIONS})",
    )


def _parse_node(node: str, prefix: str, schema: str) -> str:
    return f"if(startswith({node}, '{prefix}'), from_json({node}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def as_list(node: str) -> str:
    """Return the elements of an array node, or null for any other node."""
    return _parse_node(node, "[", "array<string>")


def as_map(node: str) -> str:
    """Parse an object as a map with leaf-encoded keys, preserving order and duplicates; return null for other nodes."""
    return _parse_node(node, "{", "map<string, string>")


def as_object(node: str, keys: Collection[str]) -> str:
    """Extract an object's ``keys`` as a struct; return null for other nodes. Duplicate keys use the last value."""
    encoded_fields, output_fields = (
        ", ".join(f"`{prefix}{key}`: string" for key in keys) for prefix in (":", "")
    )
    return "CAST({} AS struct<{}>)".format(
        _parse_node(node, "{", f"struct<{encoded_fields}>"), output_fields
    )


def strip_code_fence(text: str) -> str:
    """Strip surrounding whitespace and any enclosing Markdown code fence."""
    return (
        rf"regexp_replace(btrim({text}, ' \t\n\r\u000B\u000C'), r'{_CODE_FENCE}', '$1')"
    )


def unwrap_single_key(node: str) -> str:
    """Return the value of a single-key object, or any other node unchanged."""
    unwrapped = f"if(size(array_distinct(map_keys(members))) = 1, element_at(map_values(members), -1), {node})"
    return let(unwrapped, members=as_map(node))


def _extract_literal(node: str) -> str:
    return f"substring_index({node}, ':', 1)"


def as_number(node: str) -> str:
    """Convert a numeric node to a variant. Other nodes yield null or a non-numeric variant."""
    return f"try_parse_json({_extract_literal(node)})"


def cell_as_text(node: str) -> str:
    """Return strings and nulls unchanged, and serialize other values as compact JSON.

    Keys are sorted and trailing ``.0`` is dropped, except in arrays or objects too large for a variant.
    """
    compact_json = let(
        f"coalesce(string(from_json(written, 'variant', {_STRICT_JSON_OPTIONS})), written)",
        written=f"regexp_replace({node}, r'{_REWRITTEN_LEAF}', '$1$2$3$4')",
    )
    return f"CASE WHEN startswith({node}, ':') THEN substr({node}, 2) WHEN {node} <> 'null:' THEN {compact_json} END"


def cell_as_int(node: str) -> str:
    """Cast an integral number or numeric string to int, true to 1 and false to 0; return null otherwise."""
    text = f"if(startswith({node}, ':'), substr({node}, 2), {_extract_literal(node)})"
    int_value = let(
        "if(number % 1 = 0, try_cast(number AS int), NULL)",
        number=f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS double), NULL)",
    )
    return f"CASE {node} WHEN 'true:' THEN 1 WHEN 'false:' THEN 0 ELSE {int_value} END"


def cell_as_list(node: str) -> str:
    """Convert a node to a string array. Non-arrays, including null and array-like strings, become a single element."""
    return f"transform(coalesce({as_list(node)}, array({node})), element -> {cell_as_text('element')})"


CELL_READERS = {
    "string": cell_as_text,
    "int": cell_as_int,
    "array<string>": cell_as_list,
}
