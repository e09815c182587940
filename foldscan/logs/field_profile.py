"""Profile the fields present in JSON payloads."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    sha2,
    try_parse_json,
    when,
)

from foldscan.functions.payloads import is_json_object, payload_text
from foldscan.functions.text import text_function
from foldscan.logs.store import CELL_COORDINATES
from foldscan.operators.groups import latest_per_key, with_group_totals
from foldscan.operators.rows import with_column_once
from foldscan.storage import checkpoint_rows

# Spark's schema inference is recursive, and a few hundred levels of nesting overflow the executor's stack.
_MAX_INFERRED_BRACKETS = 100

_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _typed_paths(text: str) -> list[dict[str, str]]:
    """Return the distinct dotted field paths and types in a JSON object, without descending into arrays."""
    path_types = set()
    stack = [("", json.JSONDecoder().raw_decode(text.lstrip())[0])]
    while stack:
        prefix, members = stack.pop()
        for name, value in members.items():
            path = prefix + name.encode(errors="replace").decode()
            path_types.add((path, _JSON_TYPES[type(value)]))
            if isinstance(value, dict):
                stack.append((path + ".", value))
    return [
        {"field_path": path, "json_type": json_type}
        for path, json_type in sorted(path_types)
    ]


def profile_fields(cells: DataFrame) -> DataFrame:
    """Report the count, share and earliest timestamp of current cells by column, field path and JSON type.

    Payloads are grouped by inferred schema in the JVM, and only one sample per schema is traversed.
    Payloads with duplicate keys or potentially deep nesting are grouped by their raw text instead.
    """
    group_keys = ["family", "qualifier"]
    text = col("text")
    texts = latest_per_key(cells, CELL_COORDINATES, "cell_ts").withColumn(
        "text", payload_text(col("payload"))
    )
    n_brackets = octet_length(text) - octet_length(
        replace(replace(text, lit("{")), lit("["))
    )
    schema = when(
        n_brackets <= _MAX_INFERRED_BRACKETS, schema_of_variant(try_parse_json(text))
    )
    inferred = with_column_once(texts, "schema", schema)
    schema_samples = checkpoint_rows(
        inferred.filter(
            coalesce(col("schema").startswith("OBJECT<"), is_json_object(text))
        )
        .groupBy(sha2(coalesce("schema", text), 256), *group_keys)
        .agg(
            count("*").alias("n"),
            F.min("cell_ts").alias("since"),
            any_value(text).alias("text"),
        )
    )
    extract_paths = text_function(
        _typed_paths, "array<struct<field_path:string,json_type:string>>"
    )
    return (
        with_group_totals(schema_samples, group_keys, F.sum("n").alias("n_objects"))
        .select(*group_keys, "n", "n_objects", "since", inline(extract_paths(text)))
        .groupBy(*group_keys, "field_path", "json_type")
        .agg(
            F.sum("n").alias("n_cells"),
            (F.sum("n") / F.max("n_objects")).alias("share"),
            F.min("since").alias("first_cell_ts"),
        )
    )
