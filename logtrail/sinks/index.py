"""Search indexes: documents with lasting ids, in resources named by a pattern such as ``audits/{delivery}``.

``ConnectorIndex`` hands documents to a search store's own Spark connector, which
resolves the pattern and overwrites documents by id.  ``FileIndex`` keeps the same
promise on files, for places without such a store.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.sinks import fs

ID = "document_id"
_FIELD = re.compile(r"\{([^{}]*)\}")


def resource_name(pattern: str, columns: list[str]) -> Column:
    """The resource of a document: the pattern with each ``{FIELD}`` replaced by that field's text (null counts as empty)."""
    parts = _FIELD.split(pattern)
    unknown = [name for name in parts[1::2] if name not in columns]
    if unknown:
        raise ValueError(f"resource pattern {pattern!r} names unknown fields: {', '.join(unknown)}")
    return F.concat(*(F.coalesce(F.col(f"`{p}`"), F.lit("")) if i % 2 else F.lit(p) for i, p in enumerate(parts)))


@dataclass
class ConnectorIndex:
    """A store behind a Spark connector.

    ``options`` go to the connector unchanged.  ``resource_option`` and ``id_option`` are its names for the
    options that take the resource pattern and the column of document ids.
    """

    fmt: str
    options: dict[str, str] = field(default_factory=dict)
    resource_option: str = "resource"
    id_option: str = "id"
    mode: str = "append"

    def write(self, docs: DataFrame, resource: str) -> None:
        resource_name(resource, docs.columns)
        (docs.write.format(self.fmt).mode(self.mode).options(**self.options)
         .option(self.resource_option, resource).option(self.id_option, ID).save())


@dataclass
class FileIndex:
    """A store of Parquet files that keeps the first copy of every document id in a resource.  One job may write at a time."""

    spark: SparkSession
    path: str

    def write(self, docs: DataFrame, resource: str) -> None:
        named = docs.withColumn("resource", resource_name(resource, docs.columns)).dropDuplicates(["resource", ID])
        if fs.exists(self.spark, self.path):
            named = named.join(self.read().select("resource", ID), ["resource", ID], "left_anti")
        named.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
