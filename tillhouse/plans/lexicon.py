"""Word lists for moderation and search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import strip

LEXICON_SCHEMA = "list_name string, word string"


def filter_word_list_files(files: DataFrame) -> DataFrame:
    """Keep only readable `.txt` files, since the same directories also contain backups and notes."""
    return files.filter(
        F.col("file_path").endswith(".txt") & F.col("content").isNotNull()
    )


def build_lexicon(files: DataFrame) -> DataFrame:
    """Return the distinct words in each list.

    The list name is the file's top-level directory. Words are delimited by newlines or commas.
    """
    list_name = F.regexp_extract("file_path", r"\A([^/]*)/", 1)
    return (
        filter_word_list_files(files)
        .select(
            list_name.alias("list_name"),
            F.explode(F.split("content", "[\n,]")).alias("word"),
        )
        .withColumn("word", strip(F.col("word")))
        .filter(F.col("word") != "")
        .distinct()
    )


def get_word_list(lexicon: DataFrame, list_name: str) -> DataFrame:
    """Return the words in the given list: 'banned', 'suspect' or 'search'."""
    return lexicon.filter(F.col("list_name") == list_name).select("word")
