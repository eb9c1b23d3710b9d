"""Rule-based quality filtering with short-circuit evaluation, in pure Spark SQL.

A document is rejected by the first rule that fires, and the remaining rules are skipped. The
cheapest evaluation order depends on the corpus, so the rules are first profiled on a small sample.
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.dataflow import sample_texts
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.text_measures import MEASURES
from feedpulse.sources.tables import Tables

# Maps each rule name to a SQL rejection condition over ``text`` and ``{measure}`` placeholders.
Rules = Mapping[str, str]

BASE_RULES = {
    "too_short": "{n_words} < 10",
    "repeated_passages": "100 * {n_repeat_words} > 20 * {n_words}",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * {n_symbols} > 20 * {n_words}",
    "odd_word_length": "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 20",
    "few_letters": "100 * {n_letters} < 30 * length(text)",
    "shouting": "100 * {n_capitals} > 40 * length(text)",
    "stutter": "100 * {n_stutters} > 30 * {n_words}",
    "repeated_lines": "100 * {n_dup_lines} > 60 * {n_lines}",
}
SAMPLE_SIZE = 1000

_REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_NANO_TIME_SQL = "bigint(reflect('java.lang.System', 'nanoTime'))"


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: nanoseconds spent per rule, and document counts per set of fired rules."""

    costs: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by how many remaining documents each rejects per unit cost."""
        order, remaining_outcomes = [], dict(self.outcomes)

        def get_priority(rule: str) -> tuple[float, int]:
            num_rejected = sum(
                count for fired, count in remaining_outcomes.items() if rule in fired
            )
            return num_rejected / max(self.costs[rule], 1), -self.costs[rule]

        while remaining_rules := [rule for rule in self.costs if rule not in order]:
            order.append(max(remaining_rules, key=get_priority))
            remaining_outcomes = {
                fired: n
                for fired, n in remaining_outcomes.items()
                if order[-1] not in fired
            }
        return order


def quality_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each document's basic counts, whether it fails the base rules, and whether it is kept."""
    evaluated_df = evaluate_rules(
        read_corpus(spark, tables).select("doc_id", "text"), measures=_REPORTED_MEASURES
    )
    base_sql = " OR ".join(BASE_RULES.values()).format_map(
        {name: name for name in _REPORTED_MEASURES}
    )
    return evaluated_df.selectExpr(
        "document.doc_id",
        *_REPORTED_MEASURES,
        f"{base_sql} AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def filter_by_rules(docs_df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Return the rows of ``docs_df`` that no rule rejects, preserving all columns."""
    return (
        evaluate_rules(docs_df, rules).where("rejected_by IS NULL").select("document.*")
    )


def evaluate_rules(
    docs_df: DataFrame,
    rules: Rules = RULES,
    *,
    measures: Sequence[str] = ("n_words",),
    sample_size: int = SAMPLE_SIZE,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return each row as a ``document`` struct with ``measures`` and ``rejected_by`` (null if kept).

    The given ``measures`` are computed once per row and reused by all rules. Rows are evaluated
    independently, so duplicate rows get identical results. Input column names cannot collide with
    output columns. Null text is treated as empty, long text is not truncated, and a rule whose
    condition is null does not fire. Empty input gives empty output.

    The rules are profiled on ``sample``, which defaults to ``sample_size`` of the input documents.
    Ties in the rule order are broken by lower cost, then by position in ``rules``.
    """
    sample = sample_texts(docs_df, sample_size) if sample is None else sample
    profile = profile_rules(sample, rules, measures)
    conditions = _render_conditions(rules, measures)
    rejected_by = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in profile.best_order():
        rejected_by = rejected_by.when(F.expr(conditions[rule]), rule)
    prepared_df = docs_df.selectExpr(
        "struct(*) AS document", "coalesce(text, '') AS text"
    )
    return _with_measures(prepared_df, measures).select(
        "document", *measures, rejected_by.alias("rejected_by")
    )


def profile_rules(
    sample: DataFrame, rules: Rules, measures: Sequence[str] = ()
) -> RuleProfile:
    """Profile every rule on a ``sample`` of texts, reading the JVM timer between rules."""
    fields = [f"{_NANO_TIME_SQL} AS time0"]
    for i, condition in enumerate(_render_conditions(rules, measures).values()):
        fields += [
            f"({condition}) IS TRUE AS fired{i}",
            f"{_NANO_TIME_SQL} AS time{i + 1}",
        ]
    timed_df = _with_measures(sample, measures).selectExpr(
        f"inline(array(struct({', '.join(fields)})))"
    )
    rule_indices = range(len(rules))
    outcomes = (
        timed_df.groupBy(*(f"fired{i}" for i in rule_indices))
        .agg(
            F.count("*").alias("documents"),
            *(F.expr(f"sum(time{i + 1} - time{i}) AS cost{i}") for i in rule_indices),
        )
        .collect()
    )
    return RuleProfile(
        {
            rule: sum(row[f"cost{i}"] for row in outcomes)
            for i, rule in enumerate(rules)
        },
        {
            frozenset(
                rule for i, rule in enumerate(rules) if row[f"fired{i}"]
            ): row.documents
            for row in outcomes
        },
    )


def _render_conditions(rules: Rules, measures: Sequence[str]) -> dict[str, str]:
    substitutions = MEASURES | {name: name for name in measures}
    return {
        rule: condition.format_map(substitutions) for rule, condition in rules.items()
    }


def _with_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add measure columns via a generator so the optimiser cannot inline them into each rule."""
    fields = ", ".join(f"{MEASURES[name]} AS {name}" for name in measures)
    return df.selectExpr("*", f"inline(array(struct({fields})))") if measures else df
