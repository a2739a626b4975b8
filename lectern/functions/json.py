"""Size of a stored row written as compact JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Columns of a stored contribution, in table order, and the keys of one answer.
CONTRIBUTION_COLUMNS = (
    "id", "reference", "title", "created_at", "published_at", "updated_at",
    "trashed", "trashed_status", "author_id", "author_type", "author_zip_code",
    "responses",
)


def compact_json_length(*cols: str) -> Column:
    """Characters of the row as one compact JSON object with NULLs kept.

    Only quotes, backslashes and control characters are escaped; other
    characters are counted as themselves.
    """
    return F.length(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})).cast("bigint")


def contribution_size() -> Column:
    return compact_json_length(*CONTRIBUTION_COLUMNS)
