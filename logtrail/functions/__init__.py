"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it runs inside the JVM and whole-stage code generation.
"""

from logtrail.functions.tokens import (
    first_token_value,
    kv,
    line_text,
    split_tokens,
    token,
)

__all__ = ["first_token_value", "kv", "line_text", "split_tokens", "token"]
