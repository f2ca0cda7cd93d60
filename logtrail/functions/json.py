"""Checks that a JSON text is one well-formed syslog envelope.

The envelope is ``{"message": str, "extraData": {"ciid", "item", "hostname",
"delivery", "vdc": str}}``; other keys are ignored.  Parsing uses Spark's
variant type, which rejects duplicate keys and trailing commas.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtrail.operators.rows import as_generated

# The six string leaves of an envelope: output name and JSON path.
ENVELOPE_LEAVES = {
    "message": "$.message",
    "ciid": "$.extraData.ciid",
    "item": "$.extraData.item",
    "hostname": "$.extraData.hostname",
    "delivery": "$.extraData.delivery",
    "vdc": "$.extraData.vdc",
}

MIN_MESSAGE_CHARS = 16

_WS = "[ \\t\\r\\n]*"


def parsed_json(value: Column) -> Column:
    """The parsed document, or null unless ``value`` is exactly one JSON value.

    The parser stops after the first value and would ignore text after it.  So
    the text is parsed as the first element of an array whose second and last
    element is a hash of the text: more values, or anything else that follows
    the first, break the array or move the hash.
    """
    mark = F.xxhash64(value)
    pair = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == mark) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def classify(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (null when well formed) and the six decoded strings.

    Rules in order: ``not_json``, ``not_object``, ``missing_field`` (a leaf
    absent or JSON null), ``not_string``, ``short_message`` (fewer than 16
    characters).  The text is parsed once per row: the parsed document and
    its leaves are separate projections, which the optimizer keeps apart
    because each is used several times.
    """
    col = F.col(value)
    parsed = df.withColumn("_doc", parsed_json(col)).withColumn(
        "_obj", F.regexp_extract(col, "^" + _WS + "(.)", 1) == "{")
    leaves = parsed.withColumns({f"_v_{name}": F.try_variant_get("_doc", path, "variant")
                                 for name, path in ENVELOPE_LEAVES.items()})
    names = list(ENVELOPE_LEAVES)
    missing = [F.col(f"_v_{n}").isNull() | F.is_variant_null(f"_v_{n}") for n in names]
    not_string = [F.schema_of_variant(f"_v_{n}") != "STRING" for n in names]
    strings = {n: F.try_variant_get(f"_v_{n}", "$", "string") for n in names}
    reason = (F.when(F.col("_doc").isNull(), F.lit("not_json"))
              .when(~F.col("_obj"), F.lit("not_object"))
              .when(reduce(or_, missing), F.lit("missing_field"))
              .when(reduce(or_, not_string), F.lit("not_string"))
              .when(F.length(strings["message"]) < MIN_MESSAGE_CHARS, F.lit("short_message")))
    classified = (leaves.withColumn("reason", reason).withColumns(strings)
                  .drop("_doc", "_obj", *[f"_v_{n}" for n in names]))
    return as_generated(classified, ["reason", *names])
