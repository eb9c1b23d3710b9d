"""URL filtering by rules and empirical-Bayes host reputation, in pure Spark SQL.

A host's bad-page rate has a beta prior centred on the posterior mean of its registered domain.
Likewise, a domain's prior is centred on its suffix's mean, and a suffix's on the global rate. Each
level's prior strength, in pages, is estimated from the variance between siblings beyond binomial
noise. Hosts with few or no labelled pages thus shrink towards their parent's mean, while hosts with
many are scored mostly on their own data.
"""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.dataflow import join_lookup, sample_texts, stored
from feedpulse.llm.quality_rules import RULES, SAMPLE_SIZE, evaluate_rules
from feedpulse.llm.tables import read_corpus
from feedpulse.llm.url_rules import (
    COMPOUND_SUFFIXES,
    HOST_SQL,
    PATH_SQL,
    UrlRule,
    extract_domain_and_suffix,
    match_longest_rule,
)
from feedpulse.sources.tables import Tables

logger = logging.getLogger(__name__)

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

_LEVELS = ("suffix", "domain", "host")
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
# Spark SQL has no beta CDF, so call the one in Apache Commons Math, which ships with Spark.
_BETA_CDF = (
    "reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', {}, {}, {})"
)
_BISECTION_STEPS = 24
_PAGE_RULES = {
    name: RULES[name] for name in ("too_short", "symbols", "shouting", "stutter")
}


@dataclass(frozen=True)
class ReputationConfig:
    """Block a host if its bad-page rate exceeds ``tolerated`` with probability ``credibility``.

    Prior strength, in pages, is clamped to the ``strengths`` range, and an out-of-range estimate
    logs a warning. The minimum is used when a level has no siblings to estimate from.
    """

    tolerated: float = 0.3
    credibility: float = 0.95
    strengths: tuple[float, float] = (2.0, 200.0)
    suffixes: Collection[str] = COMPOUND_SUFFIXES


def url_verdicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    pages = read_corpus(spark, tables, "pages")
    verdicts = filter_urls(
        pages.select("page_id", "url"), label_pages(pages), URL_RULES
    )
    return verdicts.select("page.page_id", *verdicts.columns[1:])


def label_pages(pages: DataFrame) -> DataFrame:
    """Label each ``url`` ``is_bad`` if its visible text fails a rule, or null if ``html`` is null."""
    visible_text = F.regexp_replace("text", _MARKUP, " ").alias("text")
    html_docs = pages.selectExpr("url", "url AS doc_id", "html AS text")
    sample = sample_texts(html_docs, SAMPLE_SIZE).select(visible_text)
    return evaluate_rules(
        html_docs.select("url", visible_text), _PAGE_RULES, sample=sample
    ).selectExpr(
        "document.url",
        "IF(document.text IS NULL, NULL, rejected_by IS NOT NULL) AS is_bad",
    )


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    config: ReputationConfig = ReputationConfig(),
) -> DataFrame:
    """Return each row of ``pages`` as a ``page`` struct, with the URL's ``host`` and ``path``, the
    matching ``rule``, the ``verdict``, and the host's posterior ``bad_share`` and ``lower_bound``.

    Rules take precedence over reputation, and block wins ties between equally long rules. The lower
    bound is a posterior quantile. ``labels`` has a ``url`` and ``is_bad`` per labelled page; all
    rows with a non-null label count, including duplicates. With no labels, pages are allowed unless
    a rule blocks them. URLs may be any length; null or hostless URLs map to the empty host. Empty
    input gives an empty result. Other columns may have any type, and their names cannot collide.
    """
    level_columns = extract_domain_and_suffix(config.suffixes)
    scored = pages.selectExpr(
        "struct(*) AS page", f"{HOST_SQL} AS host", f"{PATH_SQL} AS path"
    )
    scored = scored.withColumns(level_columns)
    global_rate, posteriors = fit_reputation(labels, config)
    # An unseen host falls back to its prior, centred on the mean of its nearest known ancestor.
    prior_bound = _credible_lower_bound(f"{posteriors['host'][0]}D", config.credibility)
    global_prior = pages.sparkSession.range(1, numPartitions=1).select(
        F.lit(global_rate).alias("mean")
    )
    default_bound = global_prior.select(prior_bound).first().bound
    scored = scored.withColumns(
        {"bad_share": F.lit(global_rate), "lower_bound": F.lit(default_bound)}
    )
    for level, (_, posterior) in posteriors.items():
        level_bound = (
            _credible_lower_bound("weight", config.credibility)
            if level == "host"
            else prior_bound
        )
        lookup = stored(posterior.select(level, "mean", level_bound))
        scored = join_lookup(
            scored.drop("mean", "bound"), lookup, [level], "left", skewed=True
        )
        scored = scored.withColumn("bad_share", F.coalesce("mean", "bad_share"))
        scored = scored.withColumn("lower_bound", F.coalesce("bound", "lower_bound"))

    scored = scored.withColumn("fit", match_longest_rule(rules))
    fallback_sql = f"IF(lower_bound > {config.tolerated}D, 'block', 'allow')"
    return scored.selectExpr(
        *(
            "page",
            "host",
            "path",
            "fit.rule",
            f"coalesce(fit.verdict, {fallback_sql}) AS verdict",
        ),
        *("bad_share", "lower_bound"),
    )


def _credible_lower_bound(weight_sql: str, credibility: float) -> Column:
    """Compute the ``1 - credibility`` quantile of a beta posterior by bisection.

    The posterior is defined by the ``mean`` column and the concentration ``weight_sql``.
    """
    midpoint_sql = "below + pow(0.5, step)"
    cdf_sql = _BETA_CDF.format(
        midpoint_sql, f"mean * {weight_sql}", f"(1 - mean) * {weight_sql}"
    )
    bisect_sql = f"(below, step) -> IF(double({cdf_sql}) <= {1 - credibility}D, {midpoint_sql}, below)"
    return F.expr(
        f"aggregate(sequence(1, {_BISECTION_STEPS}), 0D, {bisect_sql}) AS bound"
    )


def fit_reputation(
    labels: DataFrame, config: ReputationConfig = ReputationConfig()
) -> tuple[float, dict[str, tuple[float, DataFrame]]]:
    """Return the global bad-page rate and, for each level from suffix to host, the prior strength
    and a DataFrame of beta posteriors with ``mean`` and ``weight`` columns."""
    host_counts = stored(
        labels.where("is_bad IS NOT NULL")
        .groupBy(F.expr(f"{HOST_SQL} AS host"))
        .agg(F.expr("count(*) AS pages"), F.expr("count_if(is_bad) AS bad"))
        .withColumns(extract_domain_and_suffix(config.suffixes))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("pages", "bad")]
    total_pages, bad_pages = host_counts.agg(*sums).first()
    global_rate = (bad_pages + 0.5) / (total_pages + 1)

    posteriors, parent_keys = {}, []
    for level in _LEVELS:
        level_counts = host_counts.groupBy(level).agg(
            *sums, *(F.min(name).alias(name) for name in parent_keys)
        )
        strength = _estimate_prior_strength(
            level_counts, parent_keys, *config.strengths
        )
        if parent_keys:
            priors = posteriors[parent_keys[0]][1].selectExpr(
                *parent_keys, "mean AS prior"
            )
            level_counts = join_lookup(level_counts, priors, parent_keys, skewed=True)
        else:
            level_counts = level_counts.withColumn("prior", F.lit(global_rate))
        weight = F.col("pages") + strength
        mean = (F.col("bad") + strength * F.col("prior")) / weight
        posterior = level_counts.select(
            level, mean.alias("mean"), weight.alias("weight")
        )
        posteriors[level], parent_keys = (strength, stored(posterior)), [level]
    return global_rate, posteriors


def _estimate_prior_strength(
    level_counts: DataFrame,
    parent_keys: list[str],
    min_strength: float,
    max_strength: float,
) -> float:
    """Estimate the beta-binomial concentration (alpha + beta) using the ANOVA estimator of
    intraclass correlation, computed within parent groups."""
    parent_stats = level_counts.groupBy(*parent_keys).agg(
        F.expr("count(*) AS siblings"),
        F.expr("sum(pages) AS n"),
        F.expr("sum(bad) AS x"),
        F.expr("sum(pow(pages, 2)) AS n_squared"),
        F.expr("sum(pow(bad, 2) / pages) AS explained"),
    )
    ms_between, ms_within, group_size = parent_stats.selectExpr(
        "try_divide(sum(explained - pow(x, 2) / n), sum(siblings - 1))",
        "try_divide(sum(x - explained), sum(n - siblings))",
        "try_divide(sum(n - n_squared / n), sum(siblings - 1))",
    ).first()
    if ms_between is None or ms_within is None:
        return min_strength
    estimate = (
        group_size * ms_within / (ms_between - ms_within)
        if ms_between > ms_within
        else float("inf")
    )
    if not min_strength <= estimate <= max_strength:
        level = level_counts.columns[0]
        logger.warning(
            "a %s prior is worth %.3g pages, beyond %s",
            level,
            estimate,
            (min_strength, max_strength),
        )
    return round(min(max(estimate, min_strength), max_strength), 6)
