"""Quality score by a sparse ensemble of rules over text statistics.

Boosted trees are grown on statistics of labelled texts. Every path from a root
to a node is a rule, a conjunction of thresholds. A logistic regression with an
L1 penalty weighs the rules and drops most of them, and what remains is compiled
into one Spark column expression: scoring needs no model object, no Python and
no shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placetrail.llm.common import filled, let, stored

Condition = tuple[str, str, float]  # statistic, "<=" or ">", threshold

_IF = re.compile(r"^(\s*)(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def statistics(text: Column) -> Column:
    """Statistics of a text in one struct; all are defined for an empty one."""
    chars = F.greatest(F.length(text), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / chars

    def of_words(words: Column) -> Column:
        return F.struct(F.size(words).alias("n"), F.size(F.array_distinct(words)).alias("distinct"))

    def all_of(words: Column, lines: Column) -> Column:
        return F.struct(
            F.ln(words["n"].cast("double")).alias("words"),
            (F.length(text) / words["n"]).alias("word_length"),
            (words["distinct"] / words["n"]).alias("distinct_words"),
            (lines["distinct"] / lines["n"]).alias("distinct_lines"),
            share(r"\p{L}+").alias("letters"),
            share(r"\p{Lu}+").alias("capitals"),
            share(r"[0-9]+").alias("digits"),
            share(r"[^\p{L}\p{N}\s.,;:'\"?()-]+").alias("symbols"),
        )

    words, lines = F.split(text, r"[\x20\x09-\x0D]+"), F.split(text, "\n")
    return let(let(words, of_words), lambda w: let(let(lines, of_words), lambda n: all_of(w, n)))


STATISTICS = ("words", "word_length", "distinct_words", "distinct_lines", "letters", "capitals", "digits", "symbols")


@dataclass(frozen=True)
class RuleEnsemble:
    """``bias`` plus the weights of all rules that hold, as log odds of high quality."""

    bias: float
    rules: tuple[tuple[tuple[Condition, ...], float], ...]

    def score(self, stats: str = "") -> Column:
        """Probability of high quality; ``stats`` names the struct that holds the statistics."""
        margin = F.lit(self.bias)
        for conditions, weight in self.rules:
            margin = margin + F.when(_holds(conditions, stats), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-margin))


def _holds(conditions: tuple[Condition, ...], stats: str = "") -> Column:
    out = F.lit(True)
    for name, sign, threshold in conditions:
        value = F.col(f"{stats}.{name}" if stats else name)
        out = out & (value <= threshold if sign == "<=" else value > threshold)
    return out


def tree_rules(description: str, names: tuple[str, ...]) -> list[tuple[Condition, ...]]:
    """All distinct paths, inner ones too, of trees in Spark's printed form.

    Conditions on one statistic are merged, so each bounds it at most twice.
    """
    rules, path = {}, []
    for line in description.splitlines():
        if match := _IF.match(line):
            indent, _, feature, sign, threshold = match.groups()
            path = [(depth, c) for depth, c in path if depth < len(indent)]
            path.append((len(indent), (names[int(feature)], sign, float(threshold))))
            tightest = {}
            for _, (name, s, t) in path:
                old = tightest.get((name, s), t)
                tightest[name, s] = min(old, t) if s == "<=" else max(old, t)
            rules[tuple(sorted((name, s, t) for (name, s), t in tightest.items()))] = None
    return list(rules)


def fit(examples: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Fit to a table of ``text`` and ``label`` of bounded size; null texts are left out.

    If all labels agree, or there are none, the score is their smoothed share.
    """
    described = examples.filter("text is not null").select(
        F.col("label").cast("double").alias("label"), statistics(F.col("text")).alias("stats")
    )
    table = stored(described.coalesce(8)).select("label", "stats.*")
    counts = table.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("good")).first()
    if not 0 < counts["good"] < counts["n"]:
        share = (counts["good"] + 0.5) / (counts["n"] + 1)
        return RuleEnsemble(math.log(share / (1 - share)), ())
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(table)
    grown = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=7, maxBins=64).fit(assembled)
    rules = tree_rules(grown.toDebugString, STATISTICS)
    held = F.array(*[_holds(r).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60)
    weights = lasso.fit(table.select("label", array_to_vector(held).alias("features")))
    return RuleEnsemble(
        float(weights.intercept), tuple((r, float(w)) for r, w in zip(rules, weights.coefficients.toArray()) if abs(w) > 1e-9)
    )


def quality(docs: DataFrame, model: RuleEnsemble, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct column ``doc`` beside its ``score``, 0 to 1, higher for likelier good.

    The statistics are computed once for each row, below the rules that use
    them. A null text counts as empty; an empty table gives an empty result.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(whole.alias("doc"), statistics(filled(text_col)).alias("stats")).select("doc", model.score("stats").alias("score"))
