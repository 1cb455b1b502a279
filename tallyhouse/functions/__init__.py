"""Column functions based on Spark built-ins: string parsers, date keys and shared measures."""

from collections.abc import Mapping

from pyspark.sql import Column

ColumnOrName = Column | str


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]
