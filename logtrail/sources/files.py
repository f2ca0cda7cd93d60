"""Selecting input by path glob, over landed text files or a table of lines.

The jobs take their input as a Hadoop-style glob.  Raw files are read with
Spark's text source; a table of already shipped lines carries the landing path
in a ``file`` column, and the same glob selects rows by that column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_REGEX_SPECIAL = set(".^$+(){}[]|\\*?")


class NoInputError(FileNotFoundError):
    """Raised when an input glob matches nothing."""

    def __init__(self, glob: str):
        super().__init__(f"no input file matches {glob}")
        self.glob = glob


def hadoop_glob_regex(glob: str) -> str:
    """Translate a Hadoop path glob into an anchored Java regular expression.

    ``*`` and ``?`` stay within one path segment, ``{a,b}`` is an alternation,
    ``[ab]`` / ``[a-z]`` / ``[^a]`` / ``[!a]`` are character classes and ``\\``
    escapes the next character.  Matching is case-sensitive.
    """
    out = ["^"]
    i, depth = 0, 0
    while i < len(glob):
        c = glob[i]
        if c == "\\" and i + 1 < len(glob):
            out.append("\\" + glob[i + 1] if glob[i + 1] in _REGEX_SPECIAL else glob[i + 1])
            i += 2
            continue
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        elif c == "{":
            depth += 1
            out.append("(?:")
        elif c == "}" and depth:
            depth -= 1
            out.append(")")
        elif c == "," and depth:
            out.append("|")
        elif c == "[":
            end = glob.find("]", i + 2)
            if end < 0:
                out.append("\\[")
            else:
                body = glob[i + 1:end]
                if body[:1] in ("!", "^"):
                    body = "^" + body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[")
                out.append("(?:(?!/)[" + body + "])")
                i = end + 1
                continue
        elif c in _REGEX_SPECIAL:
            out.append("\\" + c)
        else:
            out.append(c)
        i += 1
    out.append("$")
    return "".join(out)


def _visible(path_col):
    """False for files whose last path segment starts with '_' or '.'."""
    return ~path_col.rlike(r"(^|/)[_.][^/]*$")


def scan_log_lines(lines: DataFrame, glob: str, path_column: str = "file") -> DataFrame:
    """Rows of a line table whose landing file matches ``glob``.

    Raises :class:`NoInputError` when no file matches; the check reads only
    until the first matching row.  The rows themselves are returned lazily and
    unchanged, so the optimizer pushes the path filter into the scan.
    """
    path = F.col(path_column)
    selected = lines.filter(path.rlike(hadoop_glob_regex(glob)) & _visible(path))
    if selected.select(path_column).isEmpty():
        raise NoInputError(glob)
    return selected


def read_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Read every file matching ``glob`` as lines: ``file`` and ``value``.

    Spark's text source skips files starting with '_' or '.', drops the line
    terminator (a CRLF line loses its CR as well) and fails when nothing
    matches, which is turned into :class:`NoInputError`.
    """
    try:
        df = spark.read.text(glob)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise NoInputError(glob) from exc
        raise
    return df.select(F.col("_metadata.file_path").alias("file"), "value")
