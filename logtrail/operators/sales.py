"""Comma-separated sales records: twelve named fields and ISO dates.

No quoting, trimming or header detection is applied: a quoted city holding a
comma shifts the later fields, and a header line is an ordinary record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.functions.times import sales_timestamp

# Field names of a sales record, in file order.
SALES_FIELDS = ["transaction_date", "product", "price", "payment_type", "name", "city", "state",
                "country", "account_created", "last_login", "latitude", "longitude"]
DATE_FIELDS = ["transaction_date", "account_created"]


def _fields(value):
    """Fields after dropping every trailing empty field; an empty line is one field."""
    trimmed = F.regexp_replace(value, r",+\z", "")
    return F.when(trimmed == "", F.array(F.lit(""))).otherwise(F.split(trimmed, ",", -1))


def split_sales(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` and ``fields`` (their number) to raw sales lines."""
    return (lines.withColumn("_fields", _fields(F.col("value")))
            .withColumn("fields", F.size("_fields").cast("int")))


def sales_documents(lines: DataFrame) -> DataFrame:
    """Lines with at least twelve fields as twelve named strings; extras ignored."""
    split = split_sales(lines).filter(F.col("fields") >= len(SALES_FIELDS))
    return split.select("line_id", *[F.get("_fields", i).alias(n) for i, n in enumerate(SALES_FIELDS)])


def sales_rejects(lines: DataFrame) -> DataFrame:
    """Lines skipped because they have fewer than twelve fields."""
    split = split_sales(lines).filter(F.col("fields") < len(SALES_FIELDS))
    return split.select("line_id", "file", "value", "fields")


def sales_dates(documents: DataFrame) -> DataFrame:
    """Rewrite transaction and account-creation dates from ``d/M/yy H:mm`` to ISO text.

    Anything that is not such a date (month 13, a four-digit year, header
    words) becomes ``''``; ``last_login`` is left as it is.
    """
    return documents.withColumns({c: sales_timestamp(F.col(c)) for c in DATE_FIELDS})


# One to twelve digits with at most two decimals, perhaps negative.
PRICE = r"\A-?[0-9]{1,12}(\.[0-9]{1,2})?\z"


def unpriced_sales(lines: DataFrame) -> DataFrame:
    """Lines that no revenue can be read from: headers, short lines and those with another price."""
    price = F.get("_fields", SALES_FIELDS.index("price"))
    readable = (F.col("fields") >= len(SALES_FIELDS)) & price.rlike(PRICE)
    return split_sales(lines).filter(~F.coalesce(readable, F.lit(False))).select("line_id", "file", "value")


def sales_revenue(lines: DataFrame) -> DataFrame:
    """Sales, revenue and buyers per day, country and product, and over all values of each (null).

    Equal lines are one sale.  Sales are summed per buyer first, so the
    subtotals are made from one row for each buyer, day, country and product.
    """
    sales = sales_dates(sales_documents(lines.groupBy("value").agg(F.min("line_id").alias("line_id"))))
    columns = ["day", "country", "product"]
    per_buyer = (sales.filter(F.col("price").rlike(PRICE)).withColumn("day", F.substring("transaction_date", 1, 10))
                 .groupBy(*columns, "name").agg(F.count(F.lit(1)).alias("sales"), F.sum(F.col("price").cast("decimal(14,2)")).alias("revenue")))
    return per_buyer.cube(*columns).agg(F.sum("sales").alias("sales"), F.sum("revenue").cast("decimal(24,2)").alias("revenue"),
                                        F.count_distinct("name").alias("buyers"))
