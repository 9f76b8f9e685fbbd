"""Language identification by nearest centroid.

A text becomes a unit-length TF-IDF vector of hashed character n-grams. Each language has several
centroids, found by spherical k-means, so that its scripts or genres need not average out. A text
gets the language of the centroid with the greatest cosine, and is rejected if even that one is much
farther than is usual for a text of its length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    greatest,
    xxhash64,
)

from flowfence.llm.arrays import run_starts
from flowfence.llm.columns import with_struct_fields
from flowfence.llm.words import code_points
from flowfence.plans.scratch import materialized

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 16
_FEATURES = 2**FEATURE_BITS
# 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LENGTH_BANDS = 8
_MAX_ITERATIONS = 20

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfile:
    """What was learned about one language.

    Attributes:
        centroids: Unit vectors, one per row.
        lengths: Rising lengths of text, as the square root of the number of distinct n-grams.
        usual_scores: The median cosine to the nearest centroid at each of these lengths.
    """

    name: str
    centroids: np.ndarray
    lengths: np.ndarray
    usual_scores: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The inverse document frequency of each hashed n-gram, and the languages by name."""

    idf: np.ndarray
    languages: tuple[LanguageProfile, ...]


def fit_language_model(
    labelled: DataFrame, centroids: int = 4, sample_per_language: int = 1000
) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a label or a letter are ignored.

    Document frequencies are counted over all labelled rows. The centroids of a language are fitted
    on at most ``sample_per_language`` of its distinct texts, those with the lowest hashes, which
    bounds the task that does it and keeps a large group of copies from taking over.
    """
    rows = labelled.select("lang", "text").dropna().where(col("text").rlike(r"\p{L}"))
    idf = _compute_idf(rows)

    def fit(texts: pa.Table) -> pa.Table:
        return _fit_language(
            texts.sort_by("hash")[:sample_per_language], idf, centroids
        )

    schema = "name string, centroids array<float>, lengths array<double>, scores array<double>"
    hashed = rows.withColumn("hash", xxhash64("text"))
    # Stored, one row per language is seen to be small, and only the chosen texts are shuffled.
    with materialized(
        _compute_sampling_thresholds(hashed, sample_per_language).repartition(1)
    ) as limits:
        sample = hashed.join(limits, "lang").where("hash <= highest").distinct()
        fitted = sample.groupBy("lang").applyInArrow(fit, schema).toArrow()
    languages = [
        LanguageProfile(
            row["name"].as_py(),
            row["centroids"].values.to_numpy().reshape(-1, _FEATURES),
            row["lengths"].values.to_numpy(),
            row["scores"].values.to_numpy(),
        )
        for batch in fitted.sort_by("name").to_batches()
        for row in batch.to_struct_array()
    ]
    return LanguageModel(idf, tuple(languages))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, the cosine ``score`` from 0 to 1, and ``rejected``, from the text alone.

    A text is rejected if its score is below ``min_closeness`` times the usual one for its language
    and length; ``lang_pred`` still names the nearest language, of tied ones the first by name. A
    text that is null or has no letter is ``und``, scores 0 and is rejected. A model that learned
    no language has no grounds to reject any other text, and calls them ``und`` too.
    """

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classify = _Classifier(model, min_closeness)
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        for texts in batches:
            yield pa.array(
                [classify(text.as_py()) for text in texts], pa.struct(fields)
            )

    return with_struct_fields(docs, identify("text"))


class _Classifier:
    def __init__(self, model: LanguageModel, min_closeness: float):
        self._idf = model.idf
        self._min_closeness = min_closeness
        self._owners = [
            language for language in model.languages for _ in language.centroids
        ]
        centroids = [
            centroid for language in model.languages for centroid in language.centroids
        ]
        self._by_feature = np.ascontiguousarray(np.transpose(centroids))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        features, weights = _tfidf_vector(text or "", self._idf)
        if not len(features) or not self._owners:
            return UNDETERMINED, 0.0, not len(features)
        cosines = weights @ self._by_feature.take(features, axis=0)
        nearest = cosines.argmax()
        language = self._owners[nearest]
        score = min(float(cosines[nearest]), 1.0)
        usual = np.interp(len(features) ** 0.5, language.lengths, language.usual_scores)
        return language.name, score, bool(score < self._min_closeness * usual)


def _count_ngrams(text: str) -> SparseVector:
    """The hashed n-grams of the lower-cased letters, with one blank for whatever lies between."""
    codes = code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(codes.view("<U1"))
    wanted = np.concatenate([[True], is_letter[1:] | is_letter[:-1]])
    chars = (codes * is_letter)[wanted] + 1
    grams, features = chars * _HASH_MULTIPLIER, []
    for extra in range(1, MAX_NGRAM_LENGTH):
        grams = ((grams ^ grams >> 15)[:-1] + chars[extra:]) * _HASH_MULTIPLIER
        features.append(grams >> (32 - FEATURE_BITS))
    ordered = np.sort(np.concatenate(features))
    firsts = run_starts(ordered)
    return ordered[firsts].astype(np.int64), np.diff(firsts, append=len(ordered))


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / np.sqrt(weights @ weights)


def _compute_idf(rows: DataFrame) -> np.ndarray:
    counted = rows.select("text").mapInArrow(
        _count_document_frequencies, "feature long, n long"
    )
    totals = counted.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    holders = np.zeros(_FEATURES + 1)
    holders[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + holders[-1]) / (1 + holders[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """How many texts of a partition hold each feature; an extra last feature is in all of them."""
    holders = np.zeros(_FEATURES + 1, np.int64)
    for batch in batches:
        holders[-1] += len(batch)
        for text in batch["text"]:
            holders[_count_ngrams(text.as_py())[0]] += 1
    held = np.flatnonzero(holders)
    yield pa.record_batch({"feature": held, "n": holders[held]})


def _compute_sampling_thresholds(hashed: DataFrame, size: int) -> DataFrame:
    """For each language, a ``highest`` hash that lets about twice ``size`` distinct texts pass."""
    share = 2 * size / approx_count_distinct("hash")
    highest = greatest(2.0**64 * share - 2.0**63, F.min("hash").cast("double"))
    return hashed.groupBy("lang").agg(highest.alias("highest"))


def _fit_language(sample: pa.Table, idf: np.ndarray, count: int) -> pa.Table:
    vectors = [_tfidf_vector(text.as_py(), idf) for text in sample["text"]]
    centroids, scores = _spherical_k_means(vectors, count)
    lengths = np.sqrt([len(features) for features, _ in vectors])
    bands = np.array_split(np.argsort(lengths), min(_LENGTH_BANDS, len(vectors)))
    return pa.table(
        {
            "name": [sample["lang"][0].as_py()],
            "centroids": [centroids.ravel()],
            "lengths": [[0.0, *(float(np.median(lengths[band])) for band in bands)]],
            "scores": [[0.0, *(float(np.median(scores[band])) for band in bands)]],
        }
    )


def _spherical_k_means(
    vectors: list[SparseVector], count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` centroids, and each vector's best cosine had it not helped to form them."""
    members = np.arange(len(vectors)) % count
    for _ in range(_MAX_ITERATIONS):
        clusters = np.unique(members, return_inverse=True)[1]
        sums = np.zeros((_FEATURES, clusters.max() + 1), np.float32)
        for (features, weights), cluster in zip(vectors, clusters):
            sums[features, cluster] += weights
        norms = np.maximum(np.linalg.norm(sums, axis=0), 1e-6)
        products = np.array([weights @ sums[features] for features, weights in vectors])
        members = (products / norms).argmax(axis=1)
        if np.array_equal(members, clusters):
            break

    is_own = clusters[:, None] == np.arange(len(norms))
    norms_without = np.sqrt(np.maximum(norms**2 - is_own * (2 * products - 1), 1e-3))
    return (sums / norms).T, ((products - is_own) / norms_without).max(axis=1)
