"""Audit lines for sharing: users, remote hosts and addresses replaced by stable pseudonyms.

Which words are secret is only known once all lines have been read.  So they are
kept in a table, the words of the lines are joined with it, and each line gets
back the few it holds.  As a rule there are few enough secret words to send them to
every task.  If there are more, the words are shuffled; those that a noticeable
share of all lines has would then each fill one task, but there are
few of them by definition, so they are looked up in a small table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.functions.tokens import line_text, split_tokens
from logtrail.session import materialize

SECRET_KEYS = ["acct=", "username=", "UID=", "AUID=", "hostname=", "addr="]
# A word is a longest run of other characters than these.
BORDERS = r"=/\"'() \t\r\n"
IN_WORD = f"[^{BORDERS}]"
# A word that is no whole number; digits are never read twice, however many there are.
NAME = f"(?<!{IN_WORD})[0-9]*+[^{BORDERS}0-9]{IN_WORD}*+"
# Up to so many secret words are sent to every task.
SENT_WORDS = 1_000_000
# One word in so many occurrences counts as frequent, so there are at most so many frequent words.
FREQUENT_ONE_IN = 10_000


def _words(text: Column) -> Column:
    """The distinct words of a text that may be secret: all but '?' and whole numbers."""
    return F.array_remove(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({NAME})"), F.lit(1))), "?")


def secret_words(lines: DataFrame) -> DataFrame:
    """``word``: every distinct word in the value of a token that names a user, a remote host or an address."""
    named = F.filter(split_tokens(line_text("value")), lambda t: t.rlike(rf"\A({'|'.join(SECRET_KEYS)})"))
    values = F.transform(named, lambda t: F.substring(t, F.instr(t, "=") + 1, F.length(t)))
    maybe = F.col("value").rlike("|".join(SECRET_KEYS))
    return lines.filter(maybe).select(F.explode(_words(F.array_join(values, " "))).alias("word")).distinct()


def _held_words(lines: DataFrame, secret: DataFrame, sent_words: int) -> DataFrame:
    """``line_id`` and the row of ``secret`` for every secret word in a line."""
    words = lines.select("line_id", F.explode(_words(F.col("value"))).alias("word"))
    if secret.count() <= sent_words:
        return words.join(F.broadcast(secret), "word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    frequent = materialize(counts.join(F.broadcast(total), F.col("n") * FREQUENT_ONE_IN >= F.col("total")).select("word"), "frequent-words")
    rare = words.join(F.broadcast(frequent), "word", "left_anti").join(secret, "word")
    return rare.unionByName(words.join(F.broadcast(frequent.join(secret, "word")), "word"))


def pseudonymised_audit_lines(lines: DataFrame, key: str, sent_words: int = SENT_WORDS) -> DataFrame:
    """``line_id`` and ``value`` of every line, each secret word replaced wherever it stands.

    A pseudonym is ``p`` and 16 hexadecimal digits that depend on the word and
    ``key``, so equal words stay recognisable as equal.  All other characters
    stay as they are, and a null value stays null.
    """
    # Pseudonyms are not stored beside their words.
    secret = materialize(secret_words(lines), "secret-words").select(
        "word", F.regexp_replace("word", r"([!-/:-@\[-`{-~])", r"\\$1").alias("pattern"),
        F.concat(F.lit("p"), F.substring(F.sha2(F.concat(F.lit(key), "word"), 256), 1, 16)).alias("pseudonym"))
    held = _held_words(lines, secret, sent_words).groupBy("line_id").agg(F.collect_set(F.struct("word", "pseudonym", "pattern")).alias("secrets"))

    # Cut the line at its secret words and put the pseudonyms in between.
    found = F.concat(F.lit(f"(?<!{IN_WORD})(?:"), F.array_join("secrets.pattern", "|"), F.lit(f")(?!{IN_WORD})"))
    pseudonyms = F.map_from_arrays("secrets.word", "secrets.pseudonym")
    replaced = F.array_join(F.zip_with(F.split("value", found, -1), F.transform(F.regexp_extract_all("value", found, F.lit(0)), lambda w: F.try_element_at(pseudonyms, w)),
                                       lambda rest, name: F.concat(rest, F.coalesce(name, F.lit("")))), "")
    return (lines.select("line_id", "value").join(held, "line_id", "left")
            .select("line_id", F.when(F.col("secrets").isNull(), F.col("value")).otherwise(replaced).alias("value")))
