"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "\n\n",
    "one",
    "12345 !!! ...",
    "no break and wide\u0085spaces stay\x1cinside\x00 words",
    "İSTANBUL Straße ÉCOLE école 漢字かな 😀 é",
]


def words(text: str | None) -> list[str]:
    """Split the text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase A-Z only, leaving other characters unchanged."""
    return text.encode().lower().decode()


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random alphanumeric words of varying length."""
    return [f"{'w' * (1 + n % 17)}{n}" for n in rng.choices(range(vocab_size), k=count)]


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int, vocab_size: int = 5000
) -> list[str]:
    """Return a copy of the tokens with random substitutions, deletions and insertions."""
    edited = list(tokens)
    for _ in range(num_edits):
        index = rng.randrange(len(edited) + 1)
        edited[index : index + rng.randrange(2)] = generate_words(
            rng, rng.randrange(3), vocab_size
        )
    return edited


def assign_doc_ids(
    texts: Iterable[str | list[str] | None], seed: int = 0
) -> list[Document]:
    """Pair each text with a unique random id, which may be negative."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return list(
        zip(random.Random(seed).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


def documents(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text)`` rows."""
    return make_dataframe(spark, rows, "doc_id long, text string").repartition(3)


def read_rows(data_dir: str, table: str = "documents") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_sample_documents(data_dir: str) -> list[Document]:
    """Read the sample documents as ``(doc_id, text)`` tuples."""
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir)]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan uses Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("EvalPython|InPandas|InArrow", plan))
