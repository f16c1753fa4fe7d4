"""Tokenizers for text lines, as JVM-side array expressions.

Two rules are used by the word jobs:

* *word tokens*: lower-case the line (Unicode rules), then take maximal runs of
  ASCII letters, digits and underscore; every other character (accented
  letters and CJK included) separates tokens;
* *white-space tokens*: split at ASCII white space, keeping case and
  punctuation.

Empty tokens are always dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillet.functions.times import col

# Characters that separate word tokens, and ASCII white space (space, tab, line
# feed, vertical tab, form feed, carriage return).
WORD_SEPARATORS = "[^A-Za-z0-9_]+"
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]+"


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != "")


def word_tokens(line: str | Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and underscore, in order."""
    return _non_empty(F.split(F.lower(col(line)), WORD_SEPARATORS))


def whitespace_tokens(line: str | Column) -> Column:
    """Tokens between ASCII white space, case and punctuation kept."""
    return _non_empty(F.split(col(line), ASCII_WHITESPACE))


def tokens(line: str | Column, pattern: str = WORD_SEPARATORS, lower: bool = True, keep_empty: bool = False) -> Column:
    """Tokens split at ``pattern``, optionally lower-cased.

    By default empty tokens are dropped.  ``keep_empty`` keeps empty tokens
    except trailing ones, as a line splitter that stops at the last token does.
    """
    text = F.lower(col(line)) if lower else col(line)
    parts = F.split(text, pattern)
    if not keep_empty:
        return _non_empty(parts)
    # Position of the last non-empty token; everything after it is dropped.
    last = F.aggregate(
        F.transform(parts, lambda t, i: F.when(t != "", i + 1).otherwise(0)), F.lit(0), lambda acc, x: F.greatest(acc, x)
    )
    return F.slice(parts, 1, last)
