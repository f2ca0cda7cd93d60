"""A document store on files: JSON documents routed into one target per value.

Documents are appended under ``run=<id>/target=t-<route>/``.  The route is
stored with a ``t-`` prefix so that every value survives the folder name
exactly: an empty route stays ``''`` and ``007`` stays text.  A batch job
appends a new run; a streaming micro-batch overwrites its own run folder, so
replaying a batch writes its documents exactly once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TARGET_PREFIX = "t-"


class DocumentStore:
    def __init__(self, spark: SparkSession, path: str, fields: list[str],
                 types: dict[str, T.DataType] | None = None, fmt: str = "json",
                 options: dict[str, str] | None = None):
        """``fmt`` and ``options`` go to the writer unchanged, so another file format can be used."""
        self.spark = spark
        self.path = path
        self.fields = fields
        self.types = types or {}
        self.fmt = fmt
        self.options = options or {}

    def _routed(self, docs: DataFrame, route: Column) -> DataFrame:
        return docs.select(*self.fields, F.concat(F.lit(_TARGET_PREFIX), route).alias("target"))

    def append(self, docs: DataFrame, route: Column, run_id: str | None = None) -> str:
        """Append ``docs`` routed by ``route`` as a new run; returns the run id."""
        run = run_id or uuid.uuid4().hex
        (self._routed(docs, route).write.mode("append").partitionBy("target").format(self.fmt)
         .options(**self.options).save(os.path.join(self.path, f"run={run}")))
        return run

    def write_run(self, docs: DataFrame, route: Column, run_id: str) -> None:
        """Write (or rewrite) one run's documents; used for replayable micro-batches."""
        (self._routed(docs, route).write.mode("overwrite").partitionBy("target").format(self.fmt)
         .options(**self.options).save(os.path.join(self.path, f"run={run_id}")))

    def read(self) -> DataFrame:
        """All documents with ``route``, the target each landed in."""
        schema = T.StructType([T.StructField(f, self.types.get(f, T.StringType())) for f in self.fields]
                              + [T.StructField("run", T.StringType()),
                                 T.StructField("target", T.StringType())])
        docs = self.spark.read.schema(schema).format(self.fmt).options(**self.options).load(self.path)
        return docs.select(F.expr(f"substring(target, {len(_TARGET_PREFIX) + 1})").alias("route"),
                           *self.fields)


def write_routed_documents(docs: DataFrame, store: DocumentStore, route: str = "delivery") -> str:
    """Append documents to ``store``, one target per value of the ``route`` field.

    The field stays inside each document; returns the run id.
    """
    return store.append(docs, F.col(route))
