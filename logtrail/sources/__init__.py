"""Readers for the raw line tables and text files the jobs consume."""

from logtrail.sources.files import hadoop_glob_regex, read_text_lines, scan_log_lines
from logtrail.sources.tables import read_table

__all__ = ["hadoop_glob_regex", "read_table", "read_text_lines", "scan_log_lines"]
