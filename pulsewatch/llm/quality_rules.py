"""Learn an ordered list of readable quality rules and apply it as a Spark expression.

Sequential covering on labelled documents: a rule is a conjunction of thresholds on shares
such as symbols per word. It is grown on two thirds of the rows still uncovered, by the
threshold that gains most, and pruned on the other third; rows it covers leave, and the next
rule is learned, until no rule is precise enough.
"""

from functools import reduce
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsewatch.llm.common import configure_text
from pulsewatch.llm.text_stats import COUNTS, text_counts
from pulsewatch.sources.tables import read_table

#: Labelled rows that the rules are learned from, at most, and how precise a rule must be.
LABELLED_ROWS = 30_000
MIN_PRECISION = 0.95
MIN_COVERED = 5
_CUTS = 64

#: Shares the rules may test: name -> (count, what it is a share of).
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "same_next_share": ("n_same_next", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


class Test(NamedTuple):
    """One threshold: the share is at least, or else at most, the value."""

    share: str
    at_least: bool
    value: float

    def column(self, counts: Column) -> Column:
        share = share_of(counts, self.share)
        return share >= F.lit(self.value) if self.at_least else share <= F.lit(self.value)

    def holds(self, table):
        values = table[self.share].to_numpy()
        return values >= self.value if self.at_least else values <= self.value


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def counts_of(text: pd.Series) -> pd.DataFrame:
    """The form counts of each whole text; a null text counts as none."""
    return pd.DataFrame([text_counts(t) for t in text], columns=list(COUNTS))


def share_of(counts: Column, name: str) -> Column:
    """One of the SHARES; a share of nothing is 0."""
    count, of = SHARES[name]
    return F.coalesce(F.try_divide(counts[count], counts[of]), F.lit(0.0))


def _covers(rule: list[Test], table):
    import numpy as np

    return reduce(np.logical_and, (t.holds(table) for t in rule), np.ones(len(table), bool))


def _grow(table, bad) -> list[Test]:
    """Add the test with the largest information gain until only bad rows are covered."""
    import numpy as np

    rule, inside = [], np.ones(len(table), bool)
    while (inside & ~bad).any() and (inside & bad).any() and len(rule) < 4:
        base = np.log2((inside & bad).sum() / inside.sum())
        best = (1e-9, None)
        for share in SHARES:
            values = table[share].to_numpy()
            cuts = np.unique(np.quantile(values[inside & bad], np.linspace(0, 1, _CUTS), method="nearest"))
            for cut in cuts.tolist():
                for at_least in (True, False):
                    new = inside & (values >= cut if at_least else values <= cut)
                    hits = (new & bad).sum()
                    gain = hits * (np.log2(hits / new.sum()) - base) if hits else 0.0
                    if gain > best[0]:
                        best = (gain, Test(share, at_least, cut))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= best[1].holds(table)
    return rule


def _prune(rule: list[Test], table, bad) -> list[Test]:
    """Drop the last tests as long as bad rows covered less good ones don't become a smaller share."""
    def worth(tests):
        inside = _covers(tests, table)
        hits = (inside & bad).sum()
        return (2 * hits - inside.sum()) / max(1, inside.sum())

    return max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=[])


def learn_rules(labelled, bad, seed: int = 7) -> list[list[Test]]:
    """The rules that tell rows where `bad` is true, in the order in which they apply.

    `labelled` is a pandas frame of SHARES. Without rows of both kinds there are no rules.
    """
    import numpy as np

    rules, random = [], np.random.default_rng(seed)
    while bad.sum() >= MIN_COVERED and not bad.all():
        grown = random.random(len(bad)) < 2 / 3
        rule = _prune(_grow(labelled[grown], bad[grown]), labelled[~grown], bad[~grown])
        inside = _covers(rule, labelled)
        if not rule or inside.sum() < MIN_COVERED or bad[inside].mean() < MIN_PRECISION:
            break
        rules.append(rule)
        labelled, bad = labelled[~inside], bad[~inside]
    return rules


def first_rule(rules: list[list[Test]], counts: Column) -> Column:
    """The number (from 1) of the first rule that covers a row, else null, as one CASE expression."""
    verdict = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        verdict = verdict.when(reduce(Column.__and__, (t.column(counts) for t in rule)), F.lit(number))
    return verdict


def base_failed(counts: Column) -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated windows."""
    return (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])


def fit_rules(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> list[list[Test]]:
    """Rules from at most `labelled_rows` labelled documents, chosen by a hash of their id.

    Quality 0 is bad; null labels are left out, as are documents that the base rule rejects.
    Without labels of both kinds there are no rules.
    """
    configure_text(documents.sparkSession)
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id")).limit(labelled_rows)
    counted = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("counts", counts_of("text"))
    counts = F.col("counts")
    sample = (
        counted.select("doc_id", "quality", ~base_failed(counts), *(share_of(counts, s).alias(s) for s in SHARES))
        .toDF("doc_id", "quality", "sound", *SHARES)
        .toPandas()
        .sort_values(["doc_id", *SHARES])
    )
    sample = sample[sample["sound"]]
    return learn_rules(sample[list(SHARES)], (sample["quality"] == 0).to_numpy(bool))


def kept_by(rules: list[list[Test]], counts: Column) -> Column:
    """Whether neither the base rule nor a learned one rejects a text with these counts."""
    return ~base_failed(counts) & first_rule(rules, counts).isNull()


def document_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document's counts, whether the base rule fails it, the learned rule that rejects it, and `kept`.

    Repeated rows are judged each; an empty table gives an empty table.
    """
    documents = read_table(spark, tables_root, "documents", ("doc_id", "text"))
    rules = fit_rules(documents, read_table(spark, tables_root, "labels", ("doc_id", "quality")))
    counts = F.col("counts")
    return documents.select("doc_id", counts_of("text").alias("counts")).select(
        "doc_id",
        *(counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed(counts).alias("base_failed"),
        kept_by(rules, counts).alias("kept"),
        first_rule(rules, counts).alias("rule"),
    )
