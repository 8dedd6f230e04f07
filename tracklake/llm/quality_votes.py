"""Quality rules as weak supervision.

Demanding that a document passes every rule makes the strictest rule decide.
Here each rule votes good or bad, or abstains where it cannot tell, and
expectation-maximisation finds from the votes of all documents how often each
rule is right: a rule that agrees with the others counts for more.  A document
is kept if it is more likely good than bad.

All steps are built-in column functions.  The iterations run over the distinct
vote patterns with their counts, a table bounded by the number of rules.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.common import WORD, documents, let, stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
MARKS = "0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
SPACES = " \t\n\x0b\x0c\r"
ITERATIONS = 25

GOOD, BAD = 1, -1


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs twice or more.

    Windows are sorted by hash, so equal ones become neighbours, also in very long texts.
    """
    window = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("at")))

    def repeated(ordered: Column) -> Column:
        same = F.filter(ordered, lambda x, i: F.get(ordered, i - 1)["h"].eqNullSafe(x["h"])
                        | F.get(ordered, i + 1)["h"].eqNullSafe(x["h"]))
        covered = F.flatten(F.transform(same, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
        return F.size(F.array_distinct(covered))

    return F.when(F.size(words) < 4, 0).otherwise(let(F.sort_array(window), repeated))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of each row's whole text; a null text counts as an empty one.

    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    ``n_lines, n_upper, n_exclaimed, n_marks``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))
    counts = let(words, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: F.translate(x, SPACES, "") != "")
    line_counts = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    without = lambda chars: F.length("_text") - F.length(F.translate("_text", chars, ""))
    return (docs.select("doc_id", text.alias("_text"))
            .select("doc_id", counts.alias("w"), line_counts.alias("l"),
                    F.length(F.translate("_text", SPACES, "")).alias("word_chars"), without(SYMBOLS).alias("n_symbols"),
                    F.regexp_count("_text", F.lit(r"\p{Lu}")).alias("n_upper"), without("!").alias("n_exclaimed"), without(MARKS).alias("n_marks"))
            .select("doc_id", *[F.col(c).cast("long").alias(c.split(".")[-1]) for c in (
                "w.n_words", "word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines", "n_upper", "n_exclaimed", "n_marks")]))


def votes() -> dict[str, Column]:
    """The rules: 1 for good, -1 for bad, 0 where a rule abstains."""

    def by_share(part: str, whole: str, good: float, bad: float) -> Column:
        share = F.col(part) / F.greatest(whole, F.lit(1))
        return F.when(share > bad, BAD).when(share <= good, GOOD).otherwise(0)

    length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.when((length < 2) | (length > 15), BAD).when((length >= 3) & (length <= 10), GOOD).otherwise(0),
        "symbols": by_share("n_symbols", "n_words", 0.02, 0.1),
        "marks": by_share("n_marks", "word_chars", 0.08, 0.11),
        "repeated_lines": by_share("n_dup_lines", "n_lines", 0.1, 0.3),
        "repeated_words": by_share("n_repeat_words", "n_words", 0.1, 0.25),
        "capitals": by_share("n_upper", "word_chars", 0.15, 0.4),
        "exclamations": by_share("n_exclaimed", "n_words", 0.02, 0.2),
        "length": F.when(F.col("n_words") < MIN_WORDS, BAD).when(F.col("n_words") >= 2 * MIN_WORDS, GOOD).otherwise(0),
    }


@dataclass(frozen=True)
class Accuracy:
    """How often a rule is right when it votes, on good and on bad documents."""

    on_good: float = 0.99
    on_bad: float = 0.3


def _probability(accuracy: dict[str, Accuracy], prior: float) -> Column:
    """The probability that a document is good, given the votes."""
    odds = F.lit(math.log(prior / (1 - prior)))
    for rule, right in accuracy.items():
        odds = odds + (F.when(F.col(rule) == GOOD, math.log(right.on_good / (1 - right.on_bad)))
                       .when(F.col(rule) == BAD, math.log((1 - right.on_good) / right.on_bad)).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def rule_accuracies(voted: DataFrame, rules: list[str], iterations: int = ITERATIONS) -> tuple[dict[str, Accuracy], float]:
    """How often each rule is right, and the share of good documents.

    Starts from rules that find three in ten bad documents.  The rules' limits are
    set where good text rarely comes, so a rule is held to blame at most one good
    document in a hundred; else one common kind of bad text would pass for the
    norm.  One document is added on either side of each share, so no rule becomes
    certain, and a vote for bad never speaks for good.
    """
    patterns = stored(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    start = Accuracy()
    accuracy, prior = {rule: start for rule in rules}, 0.9
    good, bad = F.col("n") * F.col("good"), F.col("n") * (1 - F.col("good"))
    for _ in range(iterations):
        sums = patterns.withColumn("good", _probability(accuracy, prior)).agg(
            F.sum(good).alias("good"), F.sum("n").alias("n"),
            *[F.sum(F.when(F.col(r) == vote, n)).alias(f"{r}{vote}{side}")
              for r in rules for vote in (GOOD, BAD) for side, n in (("good", good), ("bad", bad))]).first()
        share = lambda part, rest: ((part or 0) + 1) / ((part or 0) + (rest or 0) + 2)
        accuracy = {r: Accuracy(max(start.on_good, share(sums[f"{r}{GOOD}good"], sums[f"{r}{BAD}good"])),
                                max(1 - start.on_good, share(sums[f"{r}{BAD}bad"], sums[f"{r}{GOOD}bad"]))) for r in rules}
        prior = share(sums["good"], (sums["n"] or 0) - (sums["good"] or 0))
    return accuracy, prior


def judged(docs: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Measures of each row with ``base_failed``, ``good_probability`` and ``kept``.

    A text of fewer than ``MIN_WORDS`` words, or with more than half its words in
    repeated windows, fails whatever the rules say.  Repeated rows are judged
    alike; an empty table gives no rows.
    """
    rules = votes()
    voted = stored(text_measures(docs).select("*", *[vote.alias(name) for name, vote in rules.items()]), "votes")
    accuracy, prior = rule_accuracies(voted, list(rules), iterations)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (voted.withColumn("base_failed", failed).withColumn("good_probability", _probability(accuracy, prior))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with the counts that it rests on."""
    return judged(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")
