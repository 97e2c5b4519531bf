"""Queries that run each corpus operator on a folder of tables with production settings. Each takes `(spark, folder)`.

Large outputs, such as token ids and cleaned texts, are reported as sizes and digests. DuckDB reference SQL
accompanies a query for the columns that can be expressed in SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import alias_columns
from tillhouse.llm import bpe
from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.licence_model import generate_notice_examples, train_licence_model
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.quality import evaluate_quality
from tillhouse.llm.repeats import find_repeats
from tillhouse.llm.simhash import near_duplicate_groups
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.token_ids import count_ids, vocabulary_path
from tillhouse.llm.warc import read_records, warc_index, write_warc
from tillhouse.llm.wrappers import extract_main_text
from tillhouse.storage import ScratchDir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the documents through binary token files and return each one's offset, token count and checksum."""
    output_path = ScratchDir(spark).new_path("tokens")
    docs = read_corpus_table(spark, folder, "documents")
    write_token_files(
        docs,
        output_path,
        vocabulary_path(WORD_TOKENIZER),
        END_OF_DOCUMENT_ID,
        by_word=True,
    )
    tokenized_docs = read_token_files(spark, output_path)
    return tokenized_docs.select(
        "doc_id",
        "start",
        *alias_columns(n_tokens=count_ids("ids"), ids_crc32=F.crc32("ids")),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


BASE_QUALITY_MEASURES_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT n, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT n, place, list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
),
repeated AS (SELECT n, place FROM windows WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY n, run) > 1),
covered AS (SELECT n, count(DISTINCT place + step) AS size FROM repeated, range(8) AS t(step) GROUP BY n)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(size, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after per-source boilerplate removal."""
    return evaluate_quality(read_corpus_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, maximum similarity and match locations."""
    contamination = find_leaks(
        read_corpus_table(spark, folder, "documents"),
        read_corpus_table(spark, folder, "benchmark"),
    )
    max_similarity = F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0))
    return contamination.select(
        "doc_id",
        "contaminated",
        *alias_columns(n_items=F.size("leaks"), similarity=max_similarity),
        "leaks",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Summarise `bpe.round_trip` output with the token count and digests of the token ids and decoded text."""
    digests = alias_columns(
        n_tokens=count_ids("ids"),
        ids_sha256=F.sha2("ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return encoded.select("doc_id", *digests, "lossless", "ids")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    encoded = bpe.round_trip(
        read_corpus_table(spark, folder, "documents"), vocabulary_path(BYTE_RANKS)
    )
    return with_token_digests(encoded).drop("ids")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document, using a classifier trained on the built-in notices."""
    return scan_licences(
        read_corpus_table(spark, folder, "documents"),
        train_licence_model(generate_notice_examples(spark)),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    texts = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


ARCHIVED_RECORD_TYPES_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
    if(row_number() OVER same_payload = 1, 'response', 'revisit') AS record_type,
    if(row_number() OVER same_payload = 1, NULL, first_value(page_id) OVER same_payload) AS refers_to
FROM pages WINDOW same_payload AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
"""


def archived_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back through the index, and return each record's metadata."""
    output_path = ScratchDir(spark).new_path("warc")
    write_warc(
        read_corpus_table(spark, folder, "pages"), output_path, min_revisit_bytes=0
    )
    records = read_records(warc_index(spark, output_path), output_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much of each document is covered by repeated 400-byte substrings, and a digest of the remainder."""
    repeats = find_repeats(read_corpus_table(spark, folder, "documents"), min_bytes=400)
    removed_bytes = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    summary_cols = alias_columns(
        n_removed=removed_bytes,
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )
    return repeats.select("doc_id", "n_bytes", *summary_cols)
