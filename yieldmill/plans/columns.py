"""Generate helper column names that do not collide with the caller's columns."""

from pyspark.sql import DataFrame


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return `candidate`, appending underscores until it does not collide with a column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
