"""Pattern matching, tokenization and fingerprinting for string columns.

Patterns use possessive quantifiers, which the JVM evaluates without recursion, so long strings
cannot overflow the stack.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of ASCII letters, ASCII digits and non-ASCII characters.
TOKEN = r"[\p{Alnum}\P{ASCII}]++"

# Patterns for SQL literals, and for the placeholder list left after masking a list of literals.
STRING_LITERAL = r"(?s)(?:'(?:[^'\\]++|\\.)*+')++"
NUMBER_LITERAL = r"(?=\d)(?<!\w)(?<![A-Za-z_]\d{1,40}\.)\d++(?:\.\d++)?+(?!\w)"
PLACEHOLDER_LIST = r"\?(?: ?, ?\?)++"


def _escape_regex(literal: str) -> str:
    return "".join(
        char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in literal
    )


def _wildcard_to_regex(
    pattern: str, multi_char_wildcard: str, single_char_wildcard: str
) -> str:
    wildcards = {multi_char_wildcard: ".*", single_char_wildcard: "."}
    return (
        r"(?s)\A"
        + "".join(wildcards.get(char) or _escape_regex(char) for char in pattern)
        + r"\z"
    )


def matches_glob(column: str, pattern: str) -> Column:
    """Check whether a path matches a glob, where `*` is any string and `?` any single character."""
    if pattern == "*":
        return F.lit(True)
    path = F.col(column)
    literal_prefix = re.split(r"[*?]", pattern)[0]
    return path.startswith(literal_prefix) & path.rlike(
        _wildcard_to_regex(pattern, "*", "?")
    )


def percent_decode(path: Column) -> Column:
    """Decode the %XX escapes in a URI path, preserving plus signs."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(path)


def like_ignore_case(text: Column, pattern: str) -> Column:
    """Match a LIKE pattern (`%`, `_`) ignoring ASCII case only; `ilike` case-folds all of Unicode."""
    return text.rlike("(?i)" + _wildcard_to_regex(pattern, "%", "_"))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring ASCII case."""
    return text.rlike("(?i)" + _escape_regex(substring))


def tokenize(text: Column) -> Column:
    """Split text into an array of tokens, preserving their order."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def has_token(text: Column, token: str) -> Column:
    """Check for an exact token match. Only rows that pass a substring prefilter are tokenized."""
    if not token or any(char.isascii() and not char.isalnum() for char in token):
        raise ValueError(f"{token!r} is not a single token")
    return text.contains(token) & F.array_contains(tokenize(text), token)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, r"\s+", " ")


def normalize_statement(statement: Column) -> Column:
    """Replace each literal, and each list of literals, in a SQL statement with a single `?`.

    A number is matched together with its fractional part, and is left unmasked if it is adjacent
    to a word character, as in `v1.5`.
    """
    masked = F.regexp_replace(
        F.regexp_replace(statement, STRING_LITERAL, "?"), NUMBER_LITERAL, "?"
    )
    return F.regexp_replace(F.trim(collapse_whitespace(masked)), PLACEHOLDER_LIST, "?")


def fingerprint(text: Column) -> Column:
    """Return the first 60 bits of the text's MD5 hash as a bigint that other systems can reproduce."""
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
