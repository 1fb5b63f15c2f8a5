"""Column expressions for parsing and normalizing names and email addresses."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    length,
    lower,
    octet_length,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

# Map accented lowercase Latin, Greek and Cyrillic letters to base letters using NFD decomposition.
_BASE_LETTERS = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x500), *range(0x1E00, 0x1F00)])
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def first_and_last_words(col_name: str) -> Column:
    """Return an array of the first and last space-separated words.

    A single word yields a one-element array; null or blank input yields null.
    """
    text = trim(col_name)
    first_and_last = array(
        substring_index(text, " ", 1), substring_index(text, " ", -1)
    )
    return when(text.contains(" "), first_and_last).when(text != "", array(text))


def normalize_email(col_name: str) -> Column:
    """Trim and lowercase an email address for matching; return null if it has no `@`."""
    return when(col(col_name).contains("@"), lower(trim(col_name)))


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip both precomposed and combining accents."""
    translated = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        regexp_replace(translated, r"[\u0300-\u036f]", "")
    )
