"""Column helpers for whole texts, built from SQL functions only.

Words are runs of characters outside space, tab, newline, vertical tab, form
feed and carriage return; a NULL text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = "[\\x20\\x09-\\x0D]+"


def trimmed(text: Column) -> Column:
    """The text without white space at both ends."""
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """All words in order; an empty array for NULL and for blank texts."""
    inner = trimmed(F.coalesce(text, F.lit("")))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, SPACE_PATTERN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of the text are among the given ones."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
