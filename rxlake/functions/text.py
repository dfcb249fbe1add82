"""String expressions: deterministic IDs, normalization and SQL lists."""

import string
import uuid
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid5(name: Column, namespace: uuid.UUID = uuid.NAMESPACE_URL) -> Column:
    """Compute the version 5 UUID (RFC 4122) of a string column without a Python UDF."""
    digest = F.sha1(F.concat(F.lit(namespace.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.format_string(
        "%s-%s-5%s-%s%s-%s",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 14, 3),
        variant,
        F.substring(digest, 18, 3),
        F.substring(digest, 21, 12),
    )


def trim_to_null(column: str) -> Column:
    """Trim leading and trailing spaces from a string column, returning null if the result is empty."""
    return F.expr(f"nullif(trim({column}), '')")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sql_list(values: Iterable[str]) -> str:
    """Format string constants as the value list of a SQL IN clause."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"
