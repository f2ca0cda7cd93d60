"""Successful logins read by field names, to correct a table that was loaded by token positions.

Positions shift when a line has an additional token, a double space or no host,
and then a login gets wrong cells or none.  Names do not shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.tokens import line_text, named_field, unquoted
from logtrail.operators.logins import CELLS, ascii_upper, login_lines

HEADER = r"(?:\A| )msg=audit\(([0-9]+\.[0-9]{3}:[0-9]+)\):(?= |\z)"
# Fields that can name the user, the first with a value counting.
USER_FIELDS = ["username", "AUID", "acct"]


def named_logins(lines: DataFrame) -> DataFrame:
    """Successful logins with ``type``, ``second``, ``milli``, ``serial`` and the four cells, null where empty or missing."""
    line = line_text("value")
    own = lambda name: F.nullif(unquoted(named_field("_line", name)), F.lit(""))
    part = lambda i: F.get(F.split(F.regexp_extract("_line", HEADER, 1), "[.:]"), i)
    return (login_lines(lines).withColumn("_line", line)
            .filter(F.col("_line").rlike(HEADER) & (ascii_upper(unquoted(named_field("_line", "type"))) == "USER_LOGIN"))
            .select(*lines.columns, own("type").alias("type"), part(0).alias("second"), part(1).cast("int").alias("milli"),
                    part(2).try_cast("decimal(38,0)").alias("serial"), own("hostname").alias("from"),
                    F.coalesce(*(own(name) for name in USER_FIELDS)).alias("username"), own("addr").alias("ip"), own("node").alias("hostname")))


def lacks_cell():
    """True for logins of ``named_logins`` without one of their cells."""
    return F.greatest(*(F.col(c).isNull() for c in CELLS))


def right_logins(named: DataFrame) -> DataFrame:
    """The row that each key should have: its latest login, by milliseconds, serial and cells."""
    key = F.concat_ws("|", "hostname", "type", "second").alias("row_key")
    latest = F.max(F.struct("milli", "serial", *CELLS)).alias("latest")
    return named.filter(~lacks_cell()).groupBy(key).agg(latest).select("row_key", *(f"latest.{c}" for c in CELLS))


def wrong_rows(right: DataFrame, table: DataFrame) -> DataFrame:
    """Rows of ``right`` that the table lacks or has with other cells; the table's cells are in the struct ``loaded``."""
    loaded = table.select("row_key", F.struct(*CELLS).alias("loaded"))
    differs = F.greatest(*(~F.col(c).eqNullSafe(F.col(f"loaded.{c}")) for c in CELLS))
    return right.join(loaded, "row_key", "left").filter(differs)


def corrected_cells(wrong: DataFrame) -> DataFrame:
    """One row per cell to correct: ``row_key, qualifier, loaded, corrected``."""
    cells = F.array(*(F.struct(F.lit(c).alias("qualifier"), F.col(f"loaded.{c}").alias("loaded"), F.col(c).alias("corrected")) for c in CELLS))
    return wrong.select("row_key", F.inline(cells)).filter(~F.col("loaded").eqNullSafe(F.col("corrected")))
