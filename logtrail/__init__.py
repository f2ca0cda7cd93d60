"""logtrail: Linux audit and syslog processing on Spark DataFrames.

The package turns raw audit records, JSON syslog envelopes and comma-separated
sales lines into tables: session traces, a keyed table of successful logins,
routed syslog documents, and the reports built on top of them.  Every job is a
plan of DataFrame operations, so Spark's optimizer chooses the physical
strategy and the work scales with the cluster.

Layout:

* ``functions`` - column expressions (token values, audit headers, dates, JSON checks)
* ``sources``   - readers for line tables and text files, path-glob selection
* ``operators`` - DataFrame -> DataFrame building blocks and reports
* ``sinks``     - text, keyed-table and routed-document writers
* ``plans``     - end-to-end jobs and one named function per report over a table folder
* ``streaming`` - incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
