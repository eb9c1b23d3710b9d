"""URL parsing and allow/block rule matching in pure Spark SQL."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.text_measures import ascii_lower, sql_let

# Common two-label public suffixes; ?? matches any two-letter country code. Where precision
# matters, load the full Public Suffix List with read_suffixes.
COMPOUND_SUFFIXES = (
    "ac.??",
    "co.??",
    "com.??",
    "edu.??",
    "gov.??",
    "net.??",
    "org.??",
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
)
# Rules are inlined in the query plan. The Public Suffix List has about ten thousand.
MAX_SUFFIXES = 100_000

# Both return an empty string if the URL is null or has no ``://``.
HOST_SQL = ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)')")
PATH_SQL = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)')"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Match the ``host`` and ``path`` columns and return a ``rule``, ``verdict`` struct, or null.

    The longest matching rule wins; on a tie, block takes precedence over allow.
    """
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matched = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict == "allow")
    ):
        result = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matched = matched.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path), result
        )
    return matched


def read_suffixes(lines: DataFrame) -> list[str]:
    """Collect suffix rules from a single text column, such as the Public Suffix List's lines."""
    rules = lines.toDF("line").selectExpr(
        r"regexp_extract(lower(line), r'\A[^\s/]*', 0) AS rule"
    )
    rows = rules.where("rule != ''").distinct().take(MAX_SUFFIXES + 1)
    if len(rows) > MAX_SUFFIXES:
        raise ValueError(f"there must not be more than {MAX_SUFFIXES} suffix rules")
    return sorted(row.rule for row in rows)


def extract_domain_and_suffix(
    suffixes: Collection[str] = COMPOUND_SUFFIXES,
) -> dict[str, Column]:
    """Extract the registered ``domain`` and the public ``suffix`` from the ``host`` column.

    The suffix is the longest match in ``suffixes``, falling back to the last label. As in the
    Public Suffix List, ``*.`` matches any one label, and ``!`` marks an exception that is itself a
    domain. Credentials, port and a trailing dot are ignored. An IP address is its own domain and
    has an empty suffix.
    """
    hostname_sql = (
        r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?\z', '')"
    )
    is_ip_address = F.expr(
        sql_let("name", hostname_sql, r"name RLIKE r'\A(\[.*\]|[0-9.]+)\z'")
    )

    def last_labels(n_labels: int) -> Column:
        return F.substring_index(F.expr(hostname_sql), ".", -n_labels)

    domain = F.when(is_ip_address, F.expr(hostname_sql))
    suffix = F.when(is_ip_address, "")
    for n_labels in sorted({rule.count(".") + 1 for rule in suffixes}, reverse=True):
        rules = [F.lit(rule) for rule in suffixes if rule.count(".") + 1 == n_labels]
        is_exception = F.concat(F.lit("!"), last_labels(n_labels)).isin(rules)
        domain = domain.when(is_exception, last_labels(n_labels))
        suffix = suffix.when(is_exception, last_labels(n_labels - 1))
        is_match = last_labels(n_labels).isin(rules)
        for pattern, wildcard in [(r"\A[^.]+", "*"), (r"(?<=\.)[a-z]{2}\z", "??")]:
            is_match |= F.regexp_replace(last_labels(n_labels), pattern, wildcard).isin(
                rules
            )
        domain = domain.when(is_match, last_labels(n_labels + 1))
        suffix = suffix.when(is_match, last_labels(n_labels))
    return {
        "domain": domain.otherwise(last_labels(2)),
        "suffix": suffix.otherwise(last_labels(1)),
    }
