"""From raw documents to the token ids of a clean training corpus, in five stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory. All but the last preserve the
schema of `docs`. Ids may be null or duplicated, extra columns pass through, and empty input yields empty output.
The first stage drops null and empty texts, and the second removes duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.frames import Workspace, materialize
from tillhouse.llm.quality import apply_quality_rules
from tillhouse.llm.queries import BYTE_RANKS, read_corpus_table, with_token_digests
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.token_ids import vocabulary_path
from tillhouse.session import build_session

# Repeated passages over 50 words must be removed. 50 words is about 300 bytes and rarely falls below this threshold.
MIN_REPEAT_BYTES = 240


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or mostly boilerplate."""
    return _refresh_char_counts(apply_quality_rules(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least `MIN_REPEAT_BYTES` bytes and drop documents left empty."""
    return _refresh_char_counts(remove_repeats(docs, min_bytes=MIN_REPEAT_BYTES))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed byte-level BPE `ids`, token count, digest and round-trip check."""
    return with_token_digests(bpe.round_trip(docs, vocabulary_path(BYTE_RANKS)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from `text`."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
