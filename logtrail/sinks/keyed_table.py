"""A keyed table kept as immutable Parquet versions.

Each load writes only its own rows, as a new numbered version next to the old
ones; a key's row is the one in its newest version.  Nothing that was written
is changed, so a failed load leaves the table as it was and readers always see
finished versions.  A version is finished when its ``_SUCCESS`` marker exists.
Compacting writes the whole table once more, and readers start from there.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtrail.operators.logins import CELLS
from logtrail.sinks import fs

# Folders of one load's rows and of whole tables; both share one numbering.
_LOAD, _WHOLE = "version", "whole"


class KeyedTable:
    """Versions ``version=000001``, ``version=000002``, ... under one folder, ``whole=...`` for compacted ones."""

    def __init__(self, spark: SparkSession, path: str, key: str = "row_key",
                 columns: list[str] | None = None):
        self.spark = spark
        self.path = path
        self.key = key
        self.columns = [key, *(columns or CELLS)]

    def _started(self) -> dict[int, str]:
        """Folders of all versions by number, those of failed loads too."""
        parts = (name.partition("=") for name in fs.list_dirs(self.spark, self.path))
        return {int(number): os.path.join(self.path, f"{kind}={number}")
                for kind, _, number in sorted(parts, key=lambda p: p[2]) if kind in (_LOAD, _WHOLE) and number.isdigit()}

    def _finished(self) -> dict[int, str]:
        return {n: path for n, path in self._started().items() if fs.exists(self.spark, os.path.join(path, "_SUCCESS"))}

    def versions(self) -> list[int]:
        """Numbers of the finished versions."""
        return list(self._finished())

    def loads_to_merge(self) -> int:
        """Number of loads since the table was last compacted, which every reader merges."""
        kinds = [os.path.basename(path).partition("=")[0] for _, path in sorted(self._finished().items())]
        return kinds[::-1].index(_WHOLE) if _WHOLE in kinds else len(kinds)

    def current(self, until: int | None = None) -> DataFrame | None:
        """The newest row of every key, or None for an empty table; with ``until``, as the table was at that version."""
        done = {n: path for n, path in self._finished().items() if until is None or n <= until}
        whole = max((n for n, path in done.items() if os.path.basename(path).startswith(_WHOLE)), default=0)
        paths = [path for n, path in done.items() if n >= whole]
        if not paths:
            return None
        rows = self.spark.read.parquet(*paths)
        if len(paths) == 1:
            return rows
        newest = F.max_by(F.struct(*self.columns[1:]), _version_number())
        return rows.groupBy(self.key).agg(newest.alias("_row")).select(self.key, "_row.*")

    def changes(self) -> DataFrame | None:
        """What every load changed: ``version``, key, ``change``, the new values, and the ones before as ``old_...``.

        ``change`` is ``added`` for a new key and ``changed`` when a value differs.
        Replaying the changes up to a version gives the table as it was then.
        """
        loads = [path for path in self._finished().values() if os.path.basename(path).startswith(_LOAD)]
        if not loads:
            return None
        rows = self.spark.read.parquet(*loads).withColumn("version", _version_number()).withColumn("_row", F.struct(*self.columns[1:]))
        before = rows.withColumn("_old", F.lag("_row").over(Window.partitionBy(self.key).orderBy("version")))
        return _differences(before.filter(F.col("_row").isNotNull()), self.key, self.columns[1:], ["version"])

    def compare(self, old: int, new: int) -> DataFrame:
        """The keys whose rows differ between two versions, in the columns of ``changes`` but ``version``.

        Rows are never deleted, so every key of the older version is in the newer one.
        """
        then, now = (self.current(n).select(self.key, F.struct(*self.columns[1:]).alias(name)) for n, name in ((old, "_old"), (new, "_row")))
        return _differences(now.join(then, self.key, "left"), self.key, self.columns[1:], [])

    def _write(self, rows: DataFrame, kind: str) -> int:
        """What a failed load left behind keeps its number and is never read."""
        number = max(self._started(), default=0) + 1
        path = os.path.join(self.path, f"{kind}={number:06d}")
        rows.select(*self.columns).write.mode("errorifexists").parquet(path)
        return number

    def write_version(self, rows: DataFrame) -> int:
        """Write ``rows``, one per key, as the next version; returns its number."""
        return self._write(rows, _LOAD)

    def upsert(self, incoming: DataFrame) -> DataFrame:
        """Replace whole rows by key with ``incoming``; other keys are kept.

        Loading the same rows again gives the same table.
        """
        self.write_version(incoming)
        return self.current()

    def compact(self) -> None:
        """Write the current rows as one version, so that reading no longer merges the loads before it.

        No load may run at the same time.
        """
        rows = self.current()
        if rows is not None:
            self._write(rows, _WHOLE)


def _version_number() -> Column:
    """The version that a row was read from."""
    return F.regexp_extract("_metadata.file_path", rf"/(?:{_LOAD}|{_WHOLE})=(\d+)/[^/]*$", 1).cast("int")


def _differences(rows: DataFrame, key: str, columns: list[str], more: list[str]) -> DataFrame:
    """Rows whose ``_row`` is not their ``_old``; null differs from any value."""
    differ = F.col("_old").isNull() | ~F.col("_row").eqNullSafe(F.col("_old"))
    return rows.filter(differ).select(*more, key, F.when(F.col("_old").isNull(), "added").otherwise("changed").alias("change"),
                                      *(F.col(f"_row.{c}").alias(c) for c in columns), *(F.col(f"_old.{c}").alias(f"old_{c}") for c in columns))


def upsert_keyed_table(table: KeyedTable, rows: DataFrame) -> DataFrame:
    """Replace whole rows of ``table`` by key with ``rows``; returns the table as it is then."""
    return table.upsert(rows)
