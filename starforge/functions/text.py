"""Text column expressions: trimming, tokenizing and title splitting.

Every function here takes and returns a ``Column`` built from Spark's
native expressions, so cleaning a whole table stays inside whole-stage
code generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions._util import as_col

# Whitespace as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C-U+001F. U+200F (right-to-left mark) is not in it.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
# The same characters one by one, for functions that take a set and are faster than a regex.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_WHITESPACE_RUN = r"(?U)" + WHITESPACE_CLASS + r"+"
_HAS_EDGE_WHITESPACE = r"(?U)^" + WHITESPACE_CLASS + r"|" + WHITESPACE_CLASS + r"\z"


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, no-break spaces)."""
    return F.trim(as_col(c), F.lit(WHITESPACE))


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces only, as SQL ``TRIM`` does."""
    return F.trim(as_col(c))


def has_edge_whitespace(c) -> Column:
    """True when the text starts or ends with Unicode whitespace; false for null."""
    return F.coalesce(as_col(c).rlike(_HAS_EDGE_WHITESPACE), F.lit(False))


def collapse_whitespace(c) -> Column:
    """Strip edge whitespace and turn every inner whitespace run into one space."""
    return F.trim(F.regexp_replace(as_col(c), _WHITESPACE_RUN, " "), F.lit(" "))


def tokens(c) -> Column:
    """Split on runs of Unicode whitespace, ignoring edges; empty text gives no tokens.

    Every whitespace character is first turned into a space, so the split is on
    a literal character and needs no per-row regex; runs leave empty parts.
    """
    return F.array_remove(F.split(F.translate(as_col(c), WHITESPACE, " " * len(WHITESPACE)), " "), "")


_TOKEN = r"[^\s\x1c-\x1f]+"
_FIRST_TOKEN = r"(?U)^" + WHITESPACE_CLASS + r"*(" + _TOKEN + r")"


def first_token(c) -> Column:
    """First whitespace-separated token, or '' when there is none."""
    return F.regexp_extract(as_col(c), _FIRST_TOKEN, 1)


def token_at(toks: Column, i: int) -> Column:
    """Token ``i`` of a token array: 1-based from the front, negative from the end; null if absent."""
    return F.try_element_at(toks, F.lit(i))


def split_title(c, threshold: int) -> dict[str, Column]:
    """Split a vehicle title into manufacturer, model and year by token position.

    The manufacturer is the first token and the year the last. The model is
    tokens two and three joined by one space when the title has more than
    ``threshold`` tokens, otherwise token two. A one-token title has no model.
    """
    return split_title_tokens(tokens(c), threshold)


def split_title_tokens(t: Column, threshold: int) -> dict[str, Column]:
    """``split_title`` on an already tokenized title (compute the tokens once per row)."""
    n = F.size(t)
    second = token_at(t, 2)
    model = F.when(n > threshold, F.concat_ws(" ", second, token_at(t, 3))).otherwise(second)
    return {
        "tokens": n,
        "manufacturer": token_at(t, 1),
        "model": F.when(n >= 2, model),
        "prod_year": F.when(n >= 1, token_at(t, -1)),
    }


def remove_literal(c, text: str) -> Column:
    """Delete every occurrence of a literal substring."""
    return F.replace(as_col(c), F.lit(text), F.lit(""))


def literal_alternation(patterns: Sequence[str]) -> str:
    """A Java regex that matches any of ``patterns`` literally, tried in the given order."""
    return "|".join(r"\Q" + p.replace(r"\E", r"\E\\E\Q") + r"\E" for p in patterns)


def remove_patterns(c, patterns: Sequence[str]) -> Column:
    """Delete, in one left-to-right pass, every match of the literal alternatives.

    Texts that hold none of them, found by plain search, skip the slower regex.
    """
    col = as_col(c)
    held = reduce(lambda a, b: a | b, [col.contains(p) for p in patterns], F.lit(False))
    return F.when(held, F.regexp_replace(col, literal_alternation(patterns), "")).otherwise(col)


def lower_case(c) -> Column:
    return F.lower(as_col(c))


def classify_keywords(c, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """First label whose keyword is a case-sensitive substring of the text; null text stays null."""
    col = as_col(c)
    expr = None
    for keyword, label in rules:
        cond = col.contains(keyword)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = F.lit(default) if expr is None else expr.otherwise(default)
    return F.when(col.isNotNull(), expr)
