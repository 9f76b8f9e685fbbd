"""Convert raw documents to token ids: filter by language, deduplicate, decontaminate, tokenize.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory as described in
``flowfence.llm.queries``, and processes the full output of the previous stage. All but the last
preserve their input columns. The first stage drops null or empty texts; later stages pass them
through. Duplicate rows are removed in the near-duplicate stage. Empty input yields empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from flowfence.llm.columns import apply_preserving_columns
from flowfence.llm.decontamination import drop_contaminated
from flowfence.llm.language import fit_language_model, identify_languages
from flowfence.llm.line_dedup import dedup_lines
from flowfence.llm.near_duplicates import drop_near_duplicates
from flowfence.llm.queries import load
from flowfence.llm.tokenization import Tokenizer, encode_texts
from flowfence.plans.scratch import replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages in the ``lang`` column."""
    model = fit_language_model(docs)
    return apply_preserving_columns(
        docs, lambda df: identify_languages(df, model).where("NOT rejected")
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` if present."""
    cleaned_df = apply_preserving_columns(docs, dedup_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids and a flag for whether they round-trip to its text."""
    return encode_texts(docs, Tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory, materializing each result as Parquet."""
    docs = load(spark, sf_dir)
    for _, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result to a new directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("target")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.target)


if __name__ == "__main__":
    main()
