"""The keyed login table upserted continuously from streamed audit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtrail.operators import audit as A
from logtrail.operators import logins as L
from logtrail.sinks.keyed_table import KeyedTable

# The stream's table also keeps the event time of each row's login, so that a
# later batch carrying an older login does not overwrite a newer one.
STREAM_TABLE_COLUMNS = [*L.CELLS, "loaded", "epoch_ms", "serial"]
# Loads after which the table is written as a whole, so that a batch never reads more loads than these.
COMPACT_AFTER = 50


def stream_table(spark, path: str) -> KeyedTable:
    return KeyedTable(spark, path, columns=STREAM_TABLE_COLUMNS)


def seed_stream_table(table: KeyedTable, current_rows: DataFrame) -> None:
    """Start the table from stored wide rows, which count as older than any login."""
    table.write_version(current_rows.select(
        "row_key", *L.CELLS, F.lit(False).alias("loaded"),
        F.lit(None).cast("bigint").alias("epoch_ms"), F.lit(None).cast("bigint").alias("serial")))


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per key, the row of the latest login by event time; stored rows lose to any login.

    Taking a maximum is idempotent, so applying the same batch twice changes
    nothing.
    """
    order = F.struct("loaded", "epoch_ms", "serial", *[F.col(c) for c in L.CELLS])
    both = existing.select("row_key", *STREAM_TABLE_COLUMNS).unionByName(
        incoming.select("row_key", *STREAM_TABLE_COLUMNS))
    return (both.groupBy("row_key").agg(F.max(order).alias("_w"))
            .select("row_key", *[F.col(f"_w.{c}").alias(c) for c in STREAM_TABLE_COLUMNS]))


def start_login_table_stream(lines: DataFrame, table: KeyedTable, checkpoint: str,
                             name: str = "login-table", available_now: bool = True,
                             compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Upsert each batch's latest logins per key into ``table`` by event time.

    After every ``compact_after`` loads the table is compacted.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        keyed = L.loadable(L.login_row_keys(L.login_attributes(L.successful_logins(A.parse_audit(batch)))))
        order = F.struct("epoch_ms", "serial", *[F.col(c) for c in L.CELLS])
        latest = (keyed.groupBy("row_key").agg(F.max(order).alias("_w"))
                  .select("row_key", *[F.col(f"_w.{c}").alias(c) for c in ["epoch_ms", "serial", *L.CELLS]])
                  .withColumn("loaded", F.lit(True)))
        stored = table.current().join(latest.select("row_key"), "row_key", "left_semi")
        table.write_version(merge_latest(stored, latest))
        if table.loads_to_merge() >= compact_after:
            table.compact()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_login_table(table: KeyedTable) -> DataFrame:
    return table.current().select("row_key", *L.CELLS)
