"""Field extraction from JSON payloads.

A payload is UTF-8 text containing one standard JSON object. Keys are case-sensitive, and duplicate keys
resolve to the last value. Fields are returned as strings, and are null if they are missing, JSON null or
nested under a non-object value.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    contains,
    expr,
    from_json,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from foldscan.functions.columns import sql_text

STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Holds records that do not match the schema. The dot prevents collisions, since field paths are split on dots.
_CORRUPT_RECORD_COLUMN = ".misfit"

_OBJECT_SCHEMA = "map<string,string>"
_OPTIONS = ", ".join(f"'{name}', '{value}'" for name, value in STANDARD_JSON.items())

# Matches a JSON string literal. Consuming every literal prevents a pattern from matching inside one.
_STRING = r'"((?:[^"\\]++|\\.)*+)"'

# Matches what follows a key whose value is -0. Captures the key's closing quote, which is reused to quote the value.
_NEGATIVE_ZERO_SUFFIX = r'(?:(?=\s*:\s*-0[\s,}])(?<=("))\s*(:)\s*(-0))?'

# Fast path: one parse with a schema pruned to the requested paths handles nearly every payload. It marks both
# malformed JSON and schema mismatches as corrupt, so those objects fall back to field-by-field parsing.
# The fallback also handles objects that may contain the integer -0, which the parser would convert to 0.
_EXTRACT_FIELDS_SQL = """
transform(
    array(cast(from_json({text}, {schema}, map({options}, 'columnNameOfCorruptRecord', '{misfit}')) AS {by_position})),
    document -> CASE
        WHEN document IS NOT NULL AND {flag} IS NULL
            AND NOT (array_position({leaves}, '0') > 0 AND regexp_like({text}, {minus_zero})) THEN {leaves}
        WHEN from_json({text}, '{members}', map({options})) IS NOT NULL THEN transform(
            array(named_struct('marked', {marked}, 'exact', {exact})),
            texts -> transform({paths}, path -> if({reachable} IS NULL, NULL, {value}))
        )[0]
    END
)[0]
"""

# Each nested value is read as a string and reparsed to resolve the next path segment.
_PATH_LOOKUP_SQL = f"""
aggregate(split(path, '[.]'), texts.{{text}}, (node, name) -> try_element_at(
    filter(map_entries(from_json(node, '{_OBJECT_SCHEMA}', map({_OPTIONS}))), entry -> entry.key = {{name}}), -1
).value)
"""

_Tree = dict[str, "_Tree"]


def payload_text(payload: Column) -> Column:
    """Decode payload bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(payload.cast("string"))


def parser_input(payload: Column) -> Column:
    """Decode a payload more cheaply than :func:`payload_text`, for use only as JSON parser input.

    The parser replaces invalid sequences in the same way, except after the lead byte of an encoded
    surrogate (0xED), so only payloads containing that byte are sanitized first.
    """
    raw_text = payload.cast("string")
    return when(
        contains(raw_text, lit(b"\xed").cast("string")), payload_text(payload)
    ).otherwise(raw_text)


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is standard JSON with a top-level object."""
    return isnotnull(from_json(text, _OBJECT_SCHEMA, STANDARD_JSON))


def json_fields(col_name: str, paths: Sequence[str]) -> Column:
    """Extract the fields at the dot-separated paths as an array; return null if the value is not a JSON object."""
    if not paths:
        return when(is_json_object(col_name), array().cast("array<string>"))
    split_paths = [path.split(".") for path in paths]
    tree = _build_path_tree([*split_paths, [_CORRUPT_RECORD_COLUMN]])
    return expr(
        _EXTRACT_FIELDS_SQL.format(
            text=f"`{col_name}`",
            options=_OPTIONS,
            members=_OBJECT_SCHEMA,
            misfit=_CORRUPT_RECORD_COLUMN,
            schema=sql_text(_build_schema(tree).json()),
            by_position=_build_schema(tree, by_position=True).simpleString(),
            flag=_leaf_sql(tree, [_CORRUPT_RECORD_COLUMN]),
            leaves=_array_sql(_leaf_sql(tree, segments) for segments in split_paths),
            paths=_array_sql(map(sql_text, paths)),
            minus_zero=sql_text(r"-0[\s,}]"),
            # Prefix every string with a marker so that one containing serialized JSON is not mistaken for an object.
            marked=_regexp_replace_sql(col_name, _STRING, '"s$1"'),
            reachable=_PATH_LOOKUP_SQL.format(text="marked", name="'s' || name"),
            exact=_regexp_replace_sql(
                col_name, _STRING + _NEGATIVE_ZERO_SUFFIX, '"$1"$3$2$4$2'
            ),
            value=_PATH_LOOKUP_SQL.format(text="exact", name="name"),
        )
    )


def string_items(array_text: Column) -> Column:
    """Parse a JSON array and return only its string elements, or null if the input is not an array."""
    # Any element can be parsed as a string, so tag the actual strings with a prefix that no other type starts with.
    tagged_json = regexp_replace(array_text, _STRING, '"s$1"')
    strings = F.filter(
        from_json(tagged_json, "array<string>", STANDARD_JSON),
        lambda item: item.startswith("s"),
    )
    return transform(strings, lambda item: substr(item, lit(2)))


def _build_path_tree(split_paths: Sequence[Sequence[str]]) -> _Tree:
    root: _Tree = {}
    for segments in split_paths:
        node = root
        for name in segments:
            node = node.setdefault(name, {})
    return root


def _build_schema(tree: _Tree, by_position: bool = False) -> StructType:
    """Build a schema from a path tree, optionally naming fields by position since Spark ignores case in names."""
    schema = StructType()
    for position, (name, subtree) in enumerate(tree.items()):
        schema.add(
            f"_{position}" if by_position else name,
            _build_schema(subtree, by_position) if subtree else StringType(),
        )
    return schema


def _leaf_sql(tree: _Tree, segments: Sequence[str]) -> str:
    """Return SQL for the parsed field at the given path, or SQL NULL if its nested fields are also requested."""
    field_sql = "document"
    for name in segments:
        field_sql = f"{field_sql}._{list(tree).index(name)}"
        tree = tree[name]
    return "cast(NULL AS string)" if tree else field_sql


def _regexp_replace_sql(col_name: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace(`{col_name}`, {sql_text(pattern)}, {sql_text(replacement)})"


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
