"""Queries that apply each operator to a full corpus and return one row per document.

A data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) for a subset of them, and ``benchmark`` (item_id, text), each stored as
``<table>.parquet``.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from flowfence.llm.columns import WORD_PATTERN, text_or_empty
from flowfence.llm.decontamination import flag_contamination
from flowfence.llm.language import fit_language_model, identify_languages
from flowfence.llm.line_dedup import dedup_lines
from flowfence.llm.lm_scoring import score_documents
from flowfence.llm.near_duplicates import group_near_duplicates
from flowfence.llm.quality import fit_label_model, judge_quality, measure_quality
from flowfence.llm.sharding import assign_shards, compute_shard_id
from flowfence.llm.substring_dedup import remove_repeated_spans
from flowfence.llm.tokenization import Tokenizer, encode_texts
from flowfence.plans.scratch import materialize
from flowfence.sources.tables import read_table

SHARDS = 16

# Fragments of the DuckDB reference SQL that the tests compare these queries against.
_LOWER = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')".format
_WORDS = f"regexp_extract_all(coalesce({{}}, ''), '{WORD_PATTERN}')".format


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_table(spark, f"{data_dir}/{table}.parquet")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the same text."""
    encoded = encode_texts(load(spark, data_dir), Tokenizer())
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def score_against_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and non-toxic, versus the corpus."""
    approved = load(spark, data_dir, "labels").where("quality = 1 AND toxic = 0")
    return score_documents(load(spark, data_dir), target=approved)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word passages; return word counts and a hash of the remaining text."""
    deduped = remove_repeated_spans(load(spark, data_dir))
    return deduped.select("doc_id", "n_words", "n_removed", _kept_text_sha256())


REMOVE_REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, {_WORDS("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT doc_id, unnest(range(place, place + 35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    grouped = group_near_duplicates(load(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


GROUP_SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS(_LOWER("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM split)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def remove_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that appear in at least five documents, keeping them in only one.

    Returns line counts and a hash of the remaining text.
    """
    deduped = dedup_lines(load(spark, data_dir))
    return deduped.select("doc_id", "n_lines", "n_dropped", _kept_text_sha256())


REMOVE_BOILERPLATE_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, regexp_replace({_LOWER("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER alike >= 5
        AND doc_id < max(doc_id) OVER alike AS is_dropped
    FROM keyed WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards, and compute its shard after adding a 17th."""
    content = text_or_empty().cast("binary")
    docs = load(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(docs, SHARDS).withColumn(
        "grown_shard", compute_shard_id(docs, SHARDS + 1)
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds; the rest are ``held_out``."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = load(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    flagged = flag_contamination(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, probability of being good, and ``kept`` flag."""
    docs = load(spark, data_dir).select("doc_id", "text")
    metrics = materialize(measure_quality(docs).drop("text"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = judge_quality(metrics, fit_label_model(metrics))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def _kept_text_sha256() -> Column:
    return sha2(text_or_empty(), 256).alias("kept_sha256")
