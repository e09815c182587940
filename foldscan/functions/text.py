"""Text normalization: ASCII folding for clustering spelling variants, and support for custom normalizers."""

import unicodedata
from collections.abc import Callable
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    btrim,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    sequence,
    substring,
    transform,
    translate,
    when,
)

from foldscan.functions.columns import evaluate_once

Normalizer = Callable[[Column], Column]

# Every character up to U+0020 counts as padding. Spark's default trim only removes spaces.
PADDING = "".join(map(chr, range(0x21)))

# Conventional Latin transliterations for letters that have no Unicode decomposition.
TRANSLITERATIONS = str.maketrans(
    {"ß": "ss", "œ": "oe", "æ": "ae", "ø": "o", "ł": "l", "ı": "i"}
)


@cache
def _ascii_bases() -> tuple[str, str]:
    """Return the non-ASCII characters whose NFD form contains an ASCII character, and their ASCII bases.

    No decomposition contains more than one, and all such characters are in the Basic Multilingual Plane.
    """
    bases = {
        character: base
        for character in map(chr, range(0x80, 0x10000))
        if (
            base := unicodedata.normalize("NFD", character)
            .encode("ascii", "ignore")
            .decode()
        )
    }
    return "".join(bases), "".join(bases.values())


def is_ascii(text: Column) -> Column:
    """Check whether the text contains only ASCII characters."""
    return octet_length(text) == length(text)


def trim_padding(text: Column) -> Column:
    """Trim leading and trailing spaces and control characters."""
    return btrim(text, lit(PADDING))


def fold(text: Column) -> Column:
    """Compute a term's cluster key: normalize to NFD, drop non-ASCII characters, lowercase and trim.

    Non-ASCII letters with no decomposition are dropped, so ``Straße`` becomes ``strae``. Spark has no NFD
    function; translating each character to its ASCII base is equivalent and runs entirely in the JVM.
    """
    ascii_text = regexp_replace(translate(text, *_ascii_bases()), r"[^\x00-\x7F]+", "")
    return trim_padding(lower(when(is_ascii(text), text).otherwise(ascii_text)))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def is_digits(text: Column, max_digits: int) -> Column:
    """Check whether the text consists of 1 to ``max_digits`` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z")


def whole_number(text: Column, max_digits: int = 9) -> Column:
    """Parse up to ``max_digits`` digits as a bigint; return null for signs, padding or any other input."""
    return when(is_digits(text, max_digits), text.try_cast("bigint"))


def character_ngrams(text: Column, n: int) -> Column:
    """Return the distinct character n-grams of ASCII text, or an empty array if it is shorter than ``n``."""

    def extract_ngrams(text_bytes: Column) -> Column:
        starts = sequence(lit(1), length(text_bytes) - n + 1)
        ngrams = array_distinct(
            transform(
                starts, lambda start: substring(text_bytes, start, n).cast("string")
            )
        )
        return when(length(text_bytes) < n, array()).otherwise(ngrams)

    # Cast to binary so that substring can index directly instead of scanning from the start of the string.
    return evaluate_once(text.cast("binary"), extract_ngrams)


def mask_numbered_words(words: Column, mask: str) -> Column:
    """Join an array of words with spaces, replacing each word that contains a digit with ``mask``."""
    return regexp_replace(
        array_join(words, " "), r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", mask
    )


def tab_separated(values: Column) -> Column:
    """Join an array of strings into a TSV line, preserving field positions.

    Nulls become empty fields; tabs and line breaks inside a value become spaces.
    """
    delimiter_pattern = r"[\t\r\n]"
    cleaned = transform(
        values, lambda value: regexp_replace(value, delimiter_pattern, " ")
    )
    # Few rows need cleaning, and one regex search per row is cheaper than a replacement per field.
    return array_join(
        when(concat_ws("", values).rlike(delimiter_pattern), cleaned).otherwise(values),
        "\t",
        "",
    )


def text_function(
    func: Callable[[str], object], return_type: str = "string"
) -> Normalizer:
    """Wrap a Python function that takes one string as a pandas UDF that runs on Arrow batches.

    Nulls are propagated without calling ``func``.
    """

    def on_batch(texts: pd.Series) -> pd.Series:
        return texts.map(func, na_action="ignore")

    return lambda text: pandas_udf(on_batch, return_type)(text)


def ascii_key(term: str) -> str:
    """Compute the :func:`fold` key of a Python string, e.g. to normalize a query before an index lookup."""
    return (
        unicodedata.normalize("NFD", term)
        .encode("ascii", "ignore")
        .decode()
        .lower()
        .strip(PADDING)
    )


def word_set_key(term: str) -> str:
    """Build a key that preserves all Unicode scripts and ignores case, accents, punctuation and word order."""
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFKD", term)
        if unicodedata.category(c) != "Mn"
    )
    transliterated = unaccented.lower().translate(TRANSLITERATIONS)
    cleaned = "".join(
        c if c.isalpha() or c.isdecimal() or c in "+#" else " " for c in transliterated
    )
    return " ".join(sorted(set(cleaned.split())))


def lost_letters(term: str) -> list[str]:
    """Return the distinct letters that :func:`fold` drops from a term."""
    return sorted(
        {
            c
            for c in unicodedata.normalize("NFD", term)
            if c.isalpha() and not c.isascii()
        }
    )
