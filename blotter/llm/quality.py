"""Quality filtering by weak supervision.

Each rule is a labeling function that votes for a document, votes against it, or abstains. Rule accuracies are
learned without labels from how the rules agree across the corpus, and a document is kept if it is more likely good
than bad. A single negative vote from a rule that often fires alone is therefore not enough to drop a document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.columns import (
    ROW_STRUCT_COLUMN,
    pack_input_columns,
    unpack_input_columns,
)
from blotter.llm.label_model import ABSTAIN, AGAINST, FOR, LabelModel, fit_label_model
from blotter.llm.text_signals import with_signals

# Hard filter applied regardless of votes: rejects documents that are too short to score or mostly repetition.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class QualityRule(NamedTuple):
    """SQL predicates on the text signals. A rule abstains if neither matches and votes against if both do."""

    name: str
    objects: str
    approves: str | None = None

    def vote(self) -> Column:
        """Return a column with the rule's vote: `AGAINST`, `ABSTAIN` or `FOR`."""
        return (
            F.when(F.expr(self.objects), AGAINST)
            .when(F.expr(self.approves or "false"), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("digits", "n_digits > 0.25 * word_chars"),
    QualityRule("capitals", "n_upper > 0.3 * word_chars"),
    QualityRule("exclamations", "n_exclamations > 0.1 * n_words"),
    QualityRule("echoes", "n_echo_words > 0.1 * n_words"),
    QualityRule("copied_lines", "n_dup_line_words > 0.3 * n_words"),
    QualityRule("letters", "n_letter_words < 0.8 * n_words"),
    QualityRule("word_marks", "n_marked_words > 0.5 * n_words"),
    QualityRule("repetition", "n_repeat_words > 0.4 * n_words"),
    QualityRule(
        "punctuation",
        "n_punctuation > 0.1 * word_chars",
        "n_punctuation BETWEEN 1 AND 0.06 * word_chars",
    ),
    QualityRule(
        "sentence_ends",
        "n_ended_lines < 0.3 * n_lines",
        "n_ended_lines > 0.9 * n_lines",
    ),
)


def fit_rules(signals: DataFrame, rules: Sequence[QualityRule] = RULES) -> LabelModel:
    """Estimate rule accuracies from all rows of the `with_signals` output.

    Only the count of each vote pattern is collected to the driver, at most ``3 ** len(rules)`` rows.
    Duplicate rows are all counted. Empty input returns the priors.
    """
    votes = signals.select(
        *(rule.vote().alias(f"vote_{i}") for i, rule in enumerate(rules))
    )
    patterns = np.array(
        sorted(votes.groupBy(*votes.columns).count().collect()), np.int64
    ).reshape(-1, len(rules) + 1)
    return fit_label_model(
        patterns[:, :-1],
        patterns[:, -1],
        np.array([rule.approves is not None for rule in rules]),
    )


def with_quality_verdict(
    signals: DataFrame,
    model: LabelModel,
    rules: Sequence[QualityRule] = RULES,
    min_quality: float = 0.5,
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``quality`` (posterior probability) and ``objections`` (rules voting against).

    A document is kept unless it matches `BASE_FAILURE_CONDITION`, as null and empty texts do, or its quality is
    below ``min_quality``. Identical texts get identical results.
    """
    log_odds = F.lit(model.prior_log_odds())
    for rule, evidence in zip(rules, model.evidence().tolist(), strict=True):
        log_odds += F.get(F.lit(evidence), rule.vote() - AGAINST)
    quality = 1 / (1 + F.exp(-log_odds))
    return signals.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "kept": ~F.expr(BASE_FAILURE_CONDITION) & (quality >= min_quality),
            "quality": quality,
            "objections": F.concat_ws(
                ",", *(F.when(F.expr(rule.objects), rule.name) for rule in rules)
            ),
        }
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Filter to the rows that `with_quality_verdict` keeps. Text is scanned twice but never persisted or shuffled."""
    signals = with_signals(pack_input_columns(docs, text=F.col("text")))
    model = fit_rules(with_signals(docs.select("text")), rules)
    return unpack_input_columns(
        with_quality_verdict(signals, model, rules, min_quality)
        .filter("kept")
        .select(ROW_STRUCT_COLUMN)
    )
