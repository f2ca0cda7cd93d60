"""End-to-end jobs and named reports over a folder of line tables."""
