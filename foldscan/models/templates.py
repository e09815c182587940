"""Mine templates from system log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from foldscan.functions.text import mask_numbered_words
from foldscan.operators.groups import skew_safe_join, with_group_totals
from foldscan.operators.rows import with_column_once
from foldscan.storage import write_scratch_table, checkpoint_rows

VARIABLE = "<*>"


def assign_templates(
    entries: DataFrame, min_variants: int = 4, iterations: int = 2
) -> DataFrame:
    """Return ``(rowkey, template_id, template, parameters, detail_templates)`` for every log entry.

    Each line of a message is matched separately, so that a stack trace does not make the message
    unique. ``template`` is the first line's template; substituting ``parameters`` into it reconstructs
    that line's tokens. ``detail_templates`` holds the distinct templates of the remaining lines. An entry
    with no tokens gets the empty template.
    """
    lines = _tokenize_and_mask(entries)
    template_text = array_join("template", " ")
    matched = skew_safe_join(
        lines, _learn_templates(lines, min_variants, iterations), ["line_id"]
    )

    parameters = F.filter(
        "words", lambda _, position: col("template")[position] == VARIABLE
    )
    first_lines = matched.filter(col("line_no") == 0).select(
        "rowkey", xxhash64(template_text), template_text, parameters
    )
    details = (
        matched.filter(col("line_no") > 0)
        .groupBy("rowkey")
        .agg(collect_set(template_text).alias("detail_templates"))
    )
    return (
        first_lines.toDF("rowkey", "template_id", "template", "parameters")
        .join(details, "rowkey", "left")
        .withColumn(
            "detail_templates", sort_array(coalesce("detail_templates", array()))
        )
    )


def _tokenize_and_mask(entries: DataFrame) -> DataFrame:
    """Tokenize each non-blank line into ``words``. In ``masked``, tokens containing digits become wildcards."""
    lines = regexp_extract_all("message", lit(r"\S[^\r\n]*"), 0)
    tokens = regexp_extract_all(coalesce("line", lit("")), lit(r"\S+"), 0)
    return write_scratch_table(
        entries.select("rowkey", posexplode_outer(lines).alias("line_no", "line"))
        .select(
            "rowkey",
            coalesce("line_no", lit(0)).alias("line_no"),
            tokens.alias("words"),
        )
        .withColumn("masked", mask_numbered_words(col("words"), VARIABLE))
        .withColumn("line_id", md5("masked"))
    )


def _learn_templates(lines: DataFrame, min_variants: int, iterations: int) -> DataFrame:
    """Learn a ``template`` token array per distinct masked line. There are far fewer of these than log entries."""
    templates = (
        lines.select("line_id", "masked")
        .distinct()
        .select("line_id", split("masked", " ").alias("template"))
    )
    for _ in range(iterations):
        templates = _generalize(templates, min_variants)
    return write_scratch_table(templates)


def _generalize(templates: DataFrame, min_variants: int) -> DataFrame:
    """Mask positions where otherwise identical templates have at least ``min_variants`` distinct tokens.

    A token that mostly occurs in such positions, such as a user name, is masked in rare templates too.
    """
    token_hashes = transform(
        "template", lambda token, position: xxhash64(position, token)
    )
    signature = struct(
        aggregate(
            token_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        ).alias("hash"),
        size(array_remove("template", VARIABLE)).alias("n_fixed"),
    )
    # XOR removes one token's hash from the line hash, so each context costs O(1) regardless of line length.
    contexts = (
        with_column_once(templates, "whole", signature)
        .select("line_id", "whole.*", posexplode("template").alias("position", "word"))
        .withColumn(
            "context",
            xxhash64(col("hash").bitwiseXOR(xxhash64("position", "word")), "position"),
        )
    )
    variant_counts = with_group_totals(
        checkpoint_rows(contexts), ["context"], count_distinct("word").alias("variants")
    )
    flagged = variant_counts.withColumn(
        "varies", (col("variants") >= min_variants) & (col("n_fixed") > 1)
    )
    mostly_varies = (count_if("varies") * 2 >= count("*")).alias("mostly_varies")
    is_variable = col("varies") | (col("mostly_varies") & (col("n_fixed") > 1))
    masked_token = when(is_variable, VARIABLE).otherwise(col("word"))
    return (
        with_group_totals(flagged, ["word"], mostly_varies)
        .groupBy("line_id")
        .agg(
            sort_array(collect_list(struct("position", masked_token.alias("word"))))[
                "word"
            ].alias("template")
        )
    )
