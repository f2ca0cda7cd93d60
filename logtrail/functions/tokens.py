"""Token-level expressions for space-separated ``key=value`` audit records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_text(value: Column | str) -> Column:
    """The record with exactly one trailing carriage return removed."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(value, r"\r\z", "")


def split_tokens(line: Column | str) -> Column:
    """Split at every single space, keeping empty tokens.

    A double space yields an empty token and an empty line yields one empty
    token (Spark's ``split`` would return an empty array for it).
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line == "", F.array(F.lit(""))).otherwise(F.split(line, " ", -1))


def token(tokens: Column | str, position: int) -> Column:
    """The token at a 0-based position, or null when the line is shorter."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    return F.get(tokens, position)


def kv(tok: Column) -> Column:
    """The value of a ``key=value`` token.

    It is the text between the first and the second ``=`` (to the end when
    there is no second one): ``a=b=c`` gives ``b`` and ``a==b`` gives ``''``.
    A token without an ``=`` followed by some other character (``a=``, ``a``)
    or a missing token gives null.  Quotes and case are kept.
    """
    return F.when(tok.rlike("=[^=]"), F.get(F.split(tok, "=", -1), 1))


def first_token_value(tokens: Column | str, prefix: str) -> Column:
    """``kv`` of the first token that starts with ``prefix`` (null if none)."""
    tokens = F.col(tokens) if isinstance(tokens, str) else tokens
    matching = F.filter(tokens, lambda t: t.startswith(prefix))
    return kv(F.get(matching, 0))


def named_field(line: Column | str, name: str) -> Column:
    """All that follows ``name=`` in the first token that begins so, wherever it stands; null without one."""
    line = F.col(line) if isinstance(line, str) else line
    pattern = rf"(?:\A| ){name}=([^ ]*)"
    return F.when(line.rlike(pattern), F.regexp_extract(line, pattern, 1))


def unquoted(value: Column) -> Column:
    """The text without one pair of enclosing double quotes."""
    return F.regexp_replace(value, r'(?s)\A"(.*)"\z', "$1")
