"""String escaping and tokenization helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all


def sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def words(text: Column) -> Column:
    """Tokenize text in any script into lowercase words. Each emoji is a separate token."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+|\p{So}"), 0)
