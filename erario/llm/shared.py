"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.tables import table_path

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table with the schema of its files."""
    return spark.read.parquet(table_path(base_dir, name))


def words(text: Column) -> Column:
    """The whitespace-separated words of a text; none for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def count_words(text: Column) -> Column:
    """Number of whitespace-separated words (long); 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
