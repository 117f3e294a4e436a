"""Tokens of free text and tags of quoted tag sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits, or one character that is neither these nor
# white space. (?U) makes \s match Unicode white space.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"

# A tag is the text between two successive single quotes: "{'US', 'E1'}" holds US and E1.
TAG_PATTERN = r"'([^']*)'"


def tokens(text: Column) -> Column:
    """Lower-cased words and punctuation of ``text`` in order; null gives an empty array."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def word_numbers(words: Column, buckets: int = 1 << 17) -> Column:
    """Words hashed into ``buckets`` numbers, so that an embedding of them has a bounded number of vectors."""
    return F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int"))


def word_buckets(words: Column, buckets: int = 1 << 17) -> Column:
    """The same numbers as text."""
    return word_numbers(words, buckets).cast("array<string>")


def tags(text: Column) -> Column:
    """Tags of a quoted tag set in order; null gives null."""
    return F.regexp_extract_all(text, F.lit(TAG_PATTERN), 1)
