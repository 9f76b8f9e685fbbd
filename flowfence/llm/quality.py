"""Quality filtering by weak supervision, using only column expressions.

Each heuristic rule votes that a document is good or bad, or abstains. Rule accuracies are not fixed
in advance: expectation-maximisation uses the agreement between rules to estimate how each votes on
good and bad documents (Dawid and Skene, 1979). Documents are then classified by their posterior
probability of being good, so a single unreliable rule cannot reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from flowfence.llm.columns import (
    WORD_PATTERN,
    bind_once,
    text_or_empty,
    unique_column_name,
    split_words,
)

BAD, ABSTAIN, GOOD = -1, 0, 1
# Caps the number of vote patterns at 3**12. Only their counts are collected to the driver.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labelling rule: votes bad if ``bad`` is true, else good if ``good`` is true, else abstains.

    Both are SQL predicates on the columns added by ``measure_quality``.
    """

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        """Return the rule's vote for each document."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.15 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations > 0.2 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines < 0.1 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.4 * n_words",
        "n_repeat_words < 0.25 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars > 3.5 * n_words AND word_chars < 7.5 * n_words",
    ),
    Rule(
        "short_words",
        "n_short_words < 0.08 * n_words",
        "n_short_words > 0.15 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Class priors and per-rule vote likelihoods for bad and good documents.

    Attributes:
        priors: The prior probabilities of the bad and good classes.
        likelihoods: P(vote | class), indexed by class (bad, good), rule and vote (bad, abstain,
            good).
    """

    rules: tuple[Rule, ...]
    priors: np.ndarray
    likelihoods: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.priors[:, None, None] * self.likelihoods
        correct = joint[0, :, 0] + joint[1, :, 2]
        incorrect = joint[0, :, 2] + joint[1, :, 0]
        return {
            rule.name: float(x)
            for rule, x in zip(self.rules, correct / (correct + incorrect))
        }

    def posterior(self) -> Column:
        """Return the probability that a document is good, given its quality metrics."""
        log_odds = lit(float(np.log(self.priors[1] / self.priors[0])))
        log_likelihood_ratios = np.log(self.likelihoods[1] / self.likelihoods[0])
        for rule, vote_weights in zip(self.rules, log_likelihood_ratios.tolist()):
            log_odds += lit(vote_weights)[rule.vote() - BAD]
        return 1 / (1 + exp(-log_odds))


def measure_quality(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, without a shuffle. All are 0 for a text with no words.

    * ``n_words``: runs of characters other than ASCII whitespace; ``word_chars``: code points in
      those words; ``n_distinct_words``; ``n_short_words``: words of up to three lowercase letters,
      which covers most function words.
    * ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    * ``n_lines``: lines containing a word; ``n_dup_lines``: those that duplicate an earlier line.
    * ``n_symbols``: characters in ``#*$%&|<>``; ``n_letters``, ``n_capitals`` and
      ``n_exclamations``.
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "_words")
    lines_col = unique_column_name(docs, "_lines")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    split_docs = docs.withColumns(
        {words_col: split_words(text), lines_col: non_blank_lines}
    )

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    counts = {
        "n_words": size(words_col),
        "word_chars": length(array_join(words_col, "")),
        "n_distinct_words": size(array_distinct(words_col)),
        "n_short_words": regexp_count(text, lit(r"(?<!\S)\p{Ll}{1,3}+(?!\S)")),
        "n_repeat_words": _count_words_in_repeats(col(words_col)),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_symbols": count_chars("#*$%&|<>"),
        "n_letters": count_chars(r"\p{L}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
    }
    metric_cols = {name: count.cast("long") for name, count in counts.items()}
    return split_docs.withColumns(metric_cols).drop(words_col, lines_col)


def fit_label_model(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's reliability from the votes on all documents, without labels.

    The model only depends on the count of each vote pattern, so a single aggregation collects
    everything EM needs. On empty input, the rules are assumed to be better than chance.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be from 1 to {MAX_RULES} rules, not {len(rules)}")
    pattern_counts = (
        metrics.groupBy(_rule_votes(rules).alias("votes")).count().collect()
    )
    table = np.array(
        sorted([*votes, count] for votes, count in pattern_counts), np.int64
    )
    table = table.reshape(-1, len(rules) + 1)
    return LabelModel(tuple(rules), *_maximise_likelihood(table[:, :-1], table[:, -1]))


def judge_quality(
    metrics: DataFrame,
    model: LabelModel,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the rules' ``votes``, the posterior ``quality``, ``base_failed`` and ``kept``.

    Documents too short or repetitive for the rules' ratios to be meaningful fail outright, as do
    null and empty texts. The rest are kept if their quality is at least ``threshold``.
    """
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = metrics.withColumns(
        {
            "votes": _rule_votes(model.rules),
            "quality": model.posterior(),
            "base_failed": base_failed,
        }
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def _rule_votes(rules: Sequence[Rule]) -> Column:
    return array(*[rule.vote() for rule in rules])


def _count_words_in_repeats(words: Column) -> Column:
    """Count words in repeated trigrams in O(n log n), sorting to make duplicates adjacent."""
    n_trigrams = greatest(size(words) - 2, lit(1))
    shifted = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    trigrams = sort_array(
        arrays_zip(*shifted, sequence(lit(1), n_trigrams).alias("place"))
    )

    def is_same_trigram(a: Column, b: Column) -> Column:
        return (a.word3 == b.word3) & (a.word2 == b.word2) & (a.word1 == b.word1)

    def count_covered_words(sorted_trigrams: Column) -> Column:
        repeats = F.filter(
            sorted_trigrams,
            lambda x, i: is_same_trigram(x, get(sorted_trigrams, i - 1))
            | is_same_trigram(x, get(sorted_trigrams, i + 1)),
        )
        positions = transform(
            repeats, lambda x: array(x.place, x.place + 1, x.place + 2)
        )
        return size(array_distinct(flatten(positions)))

    return bind_once(trigrams, count_covered_words)


def _maximise_likelihood(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``LabelModel`` priors and likelihoods to vote patterns and their counts using EM."""
    one_hot_votes = np.eye(3)[votes - BAD]
    # Smooth with pseudocounts that assume the rules are mostly correct. They keep every probability
    # above zero and determine which latent class is the good one.
    pseudocounts = np.array([[[3.0, 1.0, 1.0]], [[0.25, 1.0, 3.75]]])
    p_good = 0.5 ** np.square(np.sum(votes == BAD, axis=1))
    for _ in range(500):
        weights = np.stack([1 - p_good, p_good]) * counts
        priors = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
        vote_counts = np.einsum("cp,prv->crv", weights, one_hot_votes) + pseudocounts
        likelihoods = vote_counts / vote_counts.sum(axis=2, keepdims=True)

        log_joint = np.log(priors)[:, None] + np.einsum(
            "prv,crv->cp", one_hot_votes, np.log(likelihoods)
        )
        prev_p_good = p_good
        p_good = np.exp(log_joint[1] - np.logaddexp(*log_joint))
        if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-9):
            break
    return priors, likelihoods
