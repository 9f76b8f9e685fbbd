"""Secret detection in text, with a random forest that filters out false positives.

A permissive regex extracts candidates. Most are long words, identifiers, numbers or checksums, so a
forest trained on labelled findings scores each by its length, character class transitions,
dictionary coverage, document path and surrounding words. Everything runs in the JVM, using column
expressions and Spark ML.
"""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowfence.llm.columns import document_key, bind_once, join_results
from flowfence.plans.scratch import materialized

CONTEXT_CHARS = 40
# Keywords that suggest a credential or a false positive, and path fragments that suggest
# configuration files or example data.
SECRET_WORDS = "secret|token|passw|pwd|credential|bearer|auth|private|key"
HARMLESS_WORDS = (
    r"commit|\bsha\d*\b|md5|checksum|digest|\bhash\b|uuid|etag|example|sample|dummy"
)
SETTINGS_PATHS = r"\.env|config|settings|secret|credential|deploy"
EXAMPLE_PATHS = r"test|example|sample|fixture|mock|docs?/|\.md$|\.lock$"

# Lookbehind for a key name containing a secret keyword, followed by "=", ":", spaces or tabs.
_SECRET_KEYWORD_LOOKBEHIND = rf"(?<=(?i:{SECRET_WORDS})[\w-]{{0,{CONTEXT_CHARS}}}[\"']?[ \t=:]{{1,{CONTEXT_CHARS}}})"
# A key name followed by its own candidate, as in "private token=..." or "secret password ...".
# If matched as a value, the name would consume that candidate or be missing from its context.
_KEY_NAME_PATTERN = (
    r"[\w.-]++(?:[=:][\"'][^\s\"']{8,64}+[\"']|[=:][\w+/-]{16})"
    rf"|[A-Za-z_.-]{{0,{CONTEXT_CHARS}}}?(?i:{SECRET_WORDS})[A-Za-z_-]{{0,{CONTEXT_CHARS}}}+"
    rf"[ \t=:]{{1,{CONTEXT_CHARS}}}+[\"']?[^\s\"']{{8}}"
)
# Matches 16 or more hexadecimal, base64 or URL-safe characters, or a value of 8 or more characters
# that is assigned in quotes or follows a secret keyword. Text after "=" or ":" is never a key name.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:[\w+/-]{16,}+(?:={1,2}+(?![\w\"']))?"
    r"|(?<=[=:] ?[\"'])[^\s\"']{8,64}+(?=[\"'])"
    rf"|(?<=[ \t=:])(?=[^\s\"'=:][^\s\"']{{7}}){_SECRET_KEYWORD_LOOKBEHIND}(?:(?<=[=:] ?)|(?!{_KEY_NAME_PATTERN}))[^\s\"']++)"
)

_NGRAM_LENGTH = 4


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary of character 4-grams it was trained with.

    ``forest`` is None if the training data did not contain both classes. In that case no
    candidates are filtered out.
    """

    forest: RandomForestClassificationModel | None
    dictionary: tuple[str, ...]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Add the ``probability`` that each row of ``find_candidates`` is a secret."""
        if self.forest is None:
            return candidates.withColumn("probability", lit(1.0))
        featurized = candidates.select(
            struct("*").alias("row"), _build_feature_vector(self.dictionary)
        )
        probability = vector_to_array("probability")[1]
        predictions = self.forest.transform(featurized)
        row = col("row").withField("probability", probability)
        return predictions.select(row.alias("row")).select("row.*")


def learn_dictionary(docs: DataFrame, size: int = 4096) -> tuple[str, ...]:
    """Return the ``size`` most frequent character 4-grams in the plain words of all documents.

    Unlike whole words, n-grams also cover inflected and concatenated words.
    """
    tokens = docs.select(explode(split("text", " ")).alias("word"))
    word_counts = (
        tokens.where(col("word").rlike(r"\A[A-Za-z][a-z]{3,30}\z"))
        .groupBy("word")
        .count()
    )
    ngrams = word_counts.select(explode(_grams(col("word"))).alias("gram"), "count")
    ranked = (
        ngrams.groupBy("gram").agg(F.sum("count").alias("n")).orderBy(desc("n"), "gram")
    )
    return tuple(row.gram for row in ranked.limit(size).collect())


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per match of ``CANDIDATE_PATTERN``, for manual labelling or scoring.

    The columns are ``doc_id``, the document key ``doc``, ``path`` (from ``path_col``; null is
    treated as empty), ``start`` (a zero-based code point offset), ``candidate``, and the context
    ``before`` and ``after`` it, which stops at adjacent candidates. Rows with the same id, text and
    path are deduplicated, and a null or empty text has no candidates.
    """
    keyed_docs = docs.select(
        document_key().alias("doc"),
        coalesce(col(path_col), lit("")).alias("path"),
        "text",
    )

    # No built-in returns all match offsets. Matches and gaps alternate, so sum their lengths.
    def add_context(matches: Column) -> Column:
        def zip_with_gaps(gaps: Column) -> Column:
            return transform(
                matches,
                lambda match, i: _candidate_with_context(gaps[i], match, gaps[i + 1]),
            )

        return when(
            F.size(matches) > 0,
            bind_once(split("text", CANDIDATE_PATTERN), zip_with_gaps),
        )

    matches_with_context = bind_once(
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), add_context
    )
    candidates = keyed_docs.select(
        "doc", "path", posexplode(matches_with_context).alias("number", "match")
    ).distinct()
    cumulative_window = Window.partitionBy("doc", "path").orderBy("number")
    start = F.sum("match.advance").over(cumulative_window) - F.length("match.candidate")
    with_offsets = candidates.select(
        "doc", "path", start.alias("start"), "match.*"
    ).drop("advance")
    return with_offsets.select(col("doc.id").alias("doc_id"), "*")


def train_secret_filter(
    findings: DataFrame,
    dictionary: tuple[str, ...],
    max_findings: int = 20_000,
    trees: int = 40,
    max_depth: int = 8,
) -> SecretFilter:
    """Train on rows of ``find_candidates`` with a boolean ``is_secret``; null means unlabelled.

    At most ``max_findings`` distinct findings are used, those with the lowest hashes.
    """
    columns = "path", "candidate", "before", "after", "is_secret"
    labelled = (
        findings.select(*columns).dropna(subset=["candidate", "is_secret"]).fillna("")
    )
    sample = (
        labelled.distinct().orderBy(xxhash64(*columns), *columns).limit(max_findings)
    )
    label = col("is_secret").cast("double").alias("label")
    with materialized(
        sample.select(_build_feature_vector(dictionary), label)
    ) as training_data:
        if training_data.select("label").distinct().count() < 2:
            return SecretFilter(None, dictionary)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=max_depth, seed=0).fit(
            training_data
        )
    return SecretFilter(forest, dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretFilter,
    threshold: float = 0.5,
    path_col: str = "source",
) -> DataFrame:
    """Add ``n_candidates`` and ``secrets``, the candidates that the model classifies as secrets.

    Each secret has a ``start``, a ``length`` and a ``probability`` of at least ``threshold``. If a
    document appears under several paths, the highest probability is used. Secrets are sorted by
    offset and do not overlap. Their values are omitted so that reports do not leak them.
    """
    scored = model.judge(find_candidates(docs, path_col))
    by_span = scored.groupBy(
        "doc", "start", F.length("candidate").cast("long").alias("length")
    )
    secret = when(
        col("probability") >= threshold, struct("start", "length", "probability")
    )
    by_doc = (
        by_span.agg(F.max("probability").alias("probability"))
        .groupBy("doc")
        .agg(count("*").alias("n_candidates"), collect_list(secret).alias("secrets"))
    )
    defaults = {
        "n_candidates": coalesce("n_candidates", lit(0)),
        "secrets": coalesce(sort_array("secrets"), array()),
    }
    return join_results(docs, by_doc).withColumns(defaults)


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the ``secrets`` that ``scan_secrets`` found in ``text``; a null text stays null."""
    ends = transform("secrets", lambda secret: secret.start + secret.length)
    gaps = zip_with(
        array_prepend(ends, lit(0).cast("long")),
        array_append(col("secrets.start"), F.length("text").cast("long")),
        lambda start, end: col("text").substr(
            (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return scanned.withColumn("text", when(isnotnull("text"), array_join(gaps, mask)))


def _candidate_with_context(
    gap_before: Column, candidate: Column, gap_after: Column
) -> Column:
    return struct(
        candidate.alias("candidate"),
        right(gap_before, lit(CONTEXT_CHARS)).alias("before"),
        left(gap_after, lit(CONTEXT_CHARS)).alias("after"),
        (F.length(gap_before) + F.length(candidate)).alias("advance"),
    )


def _grams(text: Column) -> Column:
    """Extract all overlapping alphabetic 4-grams from the lowercased text."""
    return regexp_extract_all(lower(text), lit(f"(?=([a-z]{{{_NGRAM_LENGTH}}}))"), 1)


def _build_feature_vector(dictionary: tuple[str, ...]) -> Column:
    candidate = col("candidate")
    length = greatest(F.length(candidate), lit(1))
    # Build the list as SQL text to send thousands of literals to the JVM in a single call.
    dictionary_sql = ", ".join(
        f"'{gram}'" for gram in ("", *filter(str.isalpha, dictionary))
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def contains_pattern(column: str, pattern: str) -> Column:
        return col(column).rlike(f"(?i){pattern}")

    known_ngrams = call_function(
        "filter", _grams(candidate), expr(f"x -> x IN ({dictionary_sql})")
    )
    features = [
        length,
        F.size(array_distinct(split(candidate, ""))),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        # Letter/digit transitions, case transitions and repeated characters.
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        match_ratio(r"(.)(?=\1)"),
        F.size(known_ngrams) / length,
        contains_pattern("path", SETTINGS_PATHS),
        contains_pattern("path", EXAMPLE_PATHS),
        contains_pattern("before", rf"({SECRET_WORDS})\w*\W*\z"),
        contains_pattern("before", SECRET_WORDS),
        contains_pattern("before", HARMLESS_WORDS),
        contains_pattern("before", r"[=:]\s*[\"']?\z"),
        contains_pattern("after", SECRET_WORDS),
        contains_pattern("after", HARMLESS_WORDS),
    ]
    feature_array = array(*[feature.cast("double") for feature in features])
    return array_to_vector(feature_array).alias("features")
