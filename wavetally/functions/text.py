"""Column expressions for normalizing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's trim removes only spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_if_null(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def label(text: Column) -> Column:
    """Normalize a name for storage and comparison: trimmed, lowercased and never null."""
    return F.lower(strip(empty_if_null(text)))


def digest(text: Column) -> Column:
    """Return a 32-byte SHA-256 hash to use in place of the text in shuffles and streaming state."""
    return F.unhex(F.sha2(text, 256))
