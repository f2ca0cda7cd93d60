"""Run one of the three jobs by name, with input and output paths.

``sessions`` (also ``hdfs``) writes session traces as text, ``logins`` (also
``hbase``) upserts the keyed login table, ``documents`` (also ``es``) routes
syslog documents into the store.  Input is a path glob over text files, or
over the ``file`` column of a table of shipped lines.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.plans import jobs as J
from logtrail.sinks.documents import DocumentStore
from logtrail.sinks.keyed_table import KeyedTable
from logtrail.sources.files import read_text_lines, scan_log_lines

JOB_NAMES = {"sessions": "sessions", "hdfs": "sessions", "logins": "logins", "hbase": "logins",
             "documents": "documents", "es": "documents"}


def _lines(spark: SparkSession, glob: str | None, table: str | None) -> DataFrame:
    if table:
        lines = spark.read.parquet(table)
        if glob and "file" not in lines.columns:
            raise ValueError(f"{table} has no column 'file' to select {glob} by; leave the glob out to take all its lines")
        return scan_log_lines(lines, glob) if glob else lines
    if not glob:
        raise ValueError("name the input files or a table")
    text = read_text_lines(spark, glob)
    return text.select(F.monotonically_increasing_id().alias("line_id"), "file",
                       F.lit(None).cast("timestamp").alias("received_at"), "value")


def run_job(spark: SparkSession, job: str, input_glob: str | None, output: str, table: str | None = None,
            on_error: str = "fail") -> str:
    """Run ``job`` on the lines matching ``input_glob``; returns the canonical job name.

    With ``table`` and no glob, all of the table's lines are taken.

    The input is resolved before any output is touched; an unknown job name
    is an error rather than a silent no-op.
    """
    name = JOB_NAMES.get(job)
    if name is None:
        raise ValueError(f"unknown job {job!r}: expected one of {sorted(JOB_NAMES)}")
    lines = _lines(spark, input_glob, table)
    if name == "sessions":
        J.session_trace_job(lines, output, on_error=on_error,
                            quarantine=os.path.join(output + "-rejects") if on_error == "skip" else None)
    elif name == "logins":
        J.login_table_job(lines, KeyedTable(spark, output), quarantine=output + "-rejects")
    else:
        J.syslog_document_job(lines, DocumentStore(spark, output, J.SYSLOG_DOCUMENT_FIELDS),
                              quarantine=output + "-rejects")
    return name


def main(argv: list[str] | None = None) -> None:
    from logtrail.session import build_session

    parser = argparse.ArgumentParser(prog="logtrail", description=__doc__)
    parser.add_argument("job", choices=sorted(JOB_NAMES))
    parser.add_argument("input", nargs="?", help="path glob of the input lines; may be left out with --table")
    parser.add_argument("output", help="output folder, keyed table or document store")
    parser.add_argument("--table", help="read lines from this Parquet table, selecting by its file column")
    parser.add_argument("--on-error", choices=["fail", "skip"], default="fail",
                        help="session job: stop on a bad line, or quarantine it and go on")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"logtrail-{args.job}")
    run_job(spark, args.job, args.input, args.output, args.table, args.on_error)
    spark.stop()
