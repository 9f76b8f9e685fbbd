"""Column expressions for documents, and helpers that add results while preserving other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# The type of ``document_key``, for the schemas of Arrow functions.
KEY_TYPE = "struct<id: long, digest: long>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), func)[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null composite key that identifies documents even with null or duplicate ids."""
    return F.struct(
        col("doc_id").cast("long").alias("id"), xxhash64("text").alias("digest")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key, aliased as ``doc``, and ``text``."""
    return docs.select(document_key().alias("doc"), "text")


def unique_column_name(df: DataFrame, name: str = "_result") -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing columns of the same name."""
    struct_column = unique_column_name(df)
    return _flatten_struct(df.withColumn(struct_column, struct), struct_column)


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per document key ``doc``.

    The result columns are null for unmatched documents.
    """
    join_key = unique_column_name(docs, "_key")
    struct_column = unique_column_name(docs)
    fields = F.struct(*results.drop("doc").columns)
    packed = results.select(col("doc").alias(join_key), fields.alias(struct_column))
    return _flatten_struct(_join_by_key(docs, packed, join_key, "left"), struct_column)


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join against ``keys.doc``."""
    join_key = unique_column_name(docs, "_key")
    return _join_by_key(docs, keys.select(col("doc").alias(join_key)), join_key, how)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or edits text, without adding or overwriting columns."""
    temp_names = [
        name if name in ("doc_id", "text") else f"_column{index}"
        for index, name in enumerate(docs.columns)
    ]
    return operator(docs.toDF(*temp_names)).select(*temp_names).toDF(*docs.columns)


def shuffle_hash_join(
    docs: DataFrame, build_side: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow rows onto documents with a shuffle hash join, to avoid sorting the text.

    The build side grows with the corpus, so it is never broadcast.
    """
    return docs.join(build_side.hint("shuffle_hash"), join_key, how)


def _join_by_key(
    docs: DataFrame, other: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join on a precomputed document key, so the text is shuffled only if needed downstream."""
    return shuffle_hash_join(
        docs.withColumn(join_key, document_key()), other, join_key, how
    ).drop(join_key)


def _flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({field: col(struct_column)[field] for field in fields}).drop(
        struct_column
    )
