"""Filter pages by URL, applying explicit rules first and falling back to host reputation.

Most hosts have few or no labelled pages, so their raw bad-page rate is unreliable. Each host's rate is therefore
shrunk towards that of its registered domain, the domain's towards its suffix, and the suffix's towards the global
rate. The prior strength at each level is estimated from the variance between its members (empirical Bayes).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, field
from importlib.resources import files
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

from trustlake.llm.beta import beta_quantile
from trustlake.operators.groups import create_literal_df
from trustlake.operators.joins import salted_join
from trustlake.sources.scratch import materialize

_LEVELS = ("suffix", "domain", "host")

_RULE_SCHEMA = "ending string, rank int, path string, name string, verdict string"

_SUFFIX_SCHEMA = "ending string, exception boolean, labels int"

# Prior strength as a pseudo-count of pages: the minimum, the default when data is insufficient, and the maximum.
_WEAKEST, _UNTOLD, _STRONGEST = 1.0, 10.0, 1000.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths that start with ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    host = regexp_extract(url, r"://([^/?#]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``. Empty if absent."""
    return coalesce(regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), lit(""))


def public_suffixes() -> tuple[str, ...]:
    """Load the multi-label rules from the bundled Public Suffix List, including those for private domains."""
    lines = (
        files("trustlake.llm")
        .joinpath("public_suffix_list.dat")
        .read_text("utf-8")
        .splitlines()
    )
    return tuple(
        line.split()[0] for line in lines if "." in line and not line.startswith("//")
    )


@dataclass(frozen=True)
class UrlFilter:
    """Allows or blocks each URL by its longest match in ``rules``; block rules win ties. If no rule matches, a host
    is blocked when its bad-page rate exceeds ``most_bad`` with posterior probability ``confidence``.

    Rules are joined to hosts and each page is checked only against its host's rules, so this scales to a full
    blocklist.

    ``compound_suffixes`` use Public Suffix List syntax, with ``*.`` for a wildcard label and ``!`` for an
    exception. If none matches a host, its suffix is its last label.
    """

    rules: Sequence[UrlRule] = ()
    most_bad: float = 0.25
    confidence: float = 0.95
    compound_suffixes: Sequence[str] = field(
        default_factory=public_suffixes, repr=False
    )

    def judge(
        self,
        pages: DataFrame,
        outcomes: DataFrame,
        *,
        id_col: str = "page_id",
        url_col: str = "url",
    ) -> DataFrame:
        """Return each page's id, ``host``, ``path``, ``rule`` and ``verdict``, with its host's posterior
        ``bad_share`` and the lower bound ``bad_share_low``, an exact quantile of the beta distribution.

        ``outcomes`` holds labelled pages, with a URL and a boolean ``bad``. Every row is counted unless its label
        is null or it has no host. A host without outcomes inherits its domain's reputation, and so on up the
        hierarchy; with no outcomes at all, nothing is blocked by reputation. A URL that is null or lacks ``://``
        has an empty host and path. Duplicate pages get the same verdict, other columns are ignored, and the result
        is empty if ``pages`` is empty.
        """
        labelled = outcomes.select(url_host(url_col).alias("host"), "bad").filter(
            "host != '' AND bad IS NOT NULL"
        )
        counts = labelled.selectExpr("host", "1L AS pages", "bigint(bad) AS bad")
        parsed_urls = pages.select(
            col(id_col).alias("id"),
            url_host(url_col).alias("host"),
            url_path(url_col).alias("path"),
        )
        counts = counts.withColumn("asked", lit(0)).union(
            parsed_urls.selectExpr("host", "0L", "0L", "1")
        )
        hosts = counts.groupBy("host").agg(
            *[F.sum(name).alias(name) for name in ("pages", "bad", "asked")]
        )
        hosts = materialize(self._with_ancestors(hosts))
        host_lookup = materialize(
            self._reputations(hosts).join(self._rules_by_host(hosts), "host", "left")
        )

        longest_match = expr(
            "get(filter(rules, rule -> startswith(path, rule.path)), 0)"
        )
        enriched = salted_join(
            parsed_urls, host_lookup, ["host"], counted_in="asked"
        ).withColumn("rule", longest_match)
        reputation_verdict = when(
            col("bad_share_low") > self.most_bad, "block"
        ).otherwise("allow")
        verdict = coalesce("rule.verdict", reputation_verdict).alias("verdict")
        output_cols = (
            "host",
            "path",
            col("rule.name").alias("rule"),
            verdict,
            "bad_share",
            "bad_share_low",
        )
        return enriched.select(col("id").alias(id_col), *output_cols)

    def _rules_by_host(self, hosts: DataFrame) -> DataFrame:
        """Return each host that matches any rule, with its matching ``rules`` in precedence order."""
        sorted_rules = sorted(
            set(self.rules),
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
        rule_rows = [
            (rule.host, rank, rule.path, rule.name, rule.verdict)
            for rank, rule in enumerate(sorted_rules)
        ]
        suffix_exprs = [
            f"substring_index(host, '.', {-dots - 1})"
            for dots in {rule.host.count(".") for rule in sorted_rules}
        ]
        host_suffixes = hosts.selectExpr(
            "host",
            f"explode(array_distinct(array({', '.join(['host', *suffix_exprs])}))) AS ending",
        )
        matches = salted_join(
            host_suffixes,
            create_literal_df(hosts.sparkSession, rule_rows, _RULE_SCHEMA),
            ["ending"],
        )
        return matches.groupBy("host").agg(
            expr("sort_array(collect_list(struct(rank, path, name, verdict))) rules")
        )

    def _with_ancestors(self, hosts: DataFrame) -> DataFrame:
        """Add each host's ``suffix`` and registered ``domain``. An IP address is its own domain, with an empty suffix.

        If several suffix rules match a host, an exception rule takes precedence; otherwise the longest match wins.
        """
        suffix_rules = _parse_suffix_rules(self.compound_suffixes)
        max_labels = max(
            (rule_suffix.count(".") + 1 for rule_suffix, _, _ in suffix_rules),
            default=1,
        )
        suffixes = array(
            *[
                lower(substring_index("name", ".", -num_labels))
                for num_labels in range(1, max_labels + 1)
            ]
        )
        normalized = hosts.withColumn(
            "name", regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
        )
        matches = normalized.withColumn("ending", explode(array_distinct(suffixes)))
        matches = matches.join(
            broadcast(
                create_literal_df(hosts.sparkSession, suffix_rules, _SUFFIX_SCHEMA)
            ),
            "ending",
            "left",
        )
        best_match = "max(if(labels <= size(split(name, '[.]')), struct(exception, labels), NULL))"
        suffix_lengths = matches.groupBy(*normalized.columns).agg(
            expr(f"ifnull({best_match}.labels, 1) AS labels")
        )

        is_ip = col("name").rlike(r"^([\d.]+|\[.*\])$")
        suffix = when(is_ip, "").otherwise(expr("substring_index(name, '.', -labels)"))
        domain = when(is_ip, col("name")).otherwise(
            expr("substring_index(name, '.', -labels - 1)")
        )
        return suffix_lengths.select(
            *hosts.columns, suffix.alias("suffix"), domain.alias("domain")
        )

    def _reputations(self, hosts: DataFrame) -> DataFrame:
        """Estimate each host's bad-page rate, using each level's posterior as the prior for the next. A member's
        own pages are excluded from its prior to avoid double counting.
        """
        page_count, bad_count = hosts.selectExpr(
            "ifnull(sum(pages), 0)", "ifnull(sum(bad), 0)"
        ).first()
        stats = hosts.selectExpr(
            *_LEVELS, "asked", "pages AS host_pages", "bad AS host_bad"
        )
        stats = stats.withColumns(
            {"all": lit(""), "all_pages": lit(page_count), "all_bad": lit(bad_count)}
        )
        for level in ("domain", "suffix"):
            totals = hosts.groupBy(level).agg(
                *[F.sum(name).alias(f"{level}_{name}") for name in ("pages", "bad")]
            )
            stats = salted_join(stats, totals, [level], like=hosts)
        stats = materialize(stats)

        strengths = [
            _estimate_prior_strength(stats, parent, level)
            for parent, level in zip(("all", *_LEVELS), _LEVELS)
        ]
        stats = stats.filter("asked > 0").withColumns(
            {"bad_share": lit(0.5), "weight": lit(2.0)}
        )
        for level, child, strength in zip(("all", *_LEVELS), _LEVELS, strengths):
            stats = _update_beta_posterior(
                stats,
                *[
                    col(f"{level}_{name}") - col(f"{child}_{name}")
                    for name in ("pages", "bad")
                ],
            )
            # A child's rate varies around a parent rate that is itself uncertain. This beta combines both variances.
            stats = stats.withColumn(
                "weight", col("weight") * strength / (col("weight") + strength + 1)
            )
        stats = _update_beta_posterior(stats, col("host_pages"), col("host_bad"))
        lower_bound = beta_quantile(
            expr("bad_share * weight"),
            expr("(1 - bad_share) * weight"),
            1 - self.confidence,
        )
        # If the rate rounds to 0 or 1, use the rate itself as the bound.
        lower_bound = coalesce(lower_bound, "bad_share")
        return stats.select(
            "host",
            "asked",
            "bad_share",
            (lower_bound if page_count else lit(0.0)).alias("bad_share_low"),
        )


def _parse_suffix_rules(rules: Sequence[str]) -> list[tuple[str, bool, int]]:
    """Parse rules into (suffix, is exception, public suffix label count) tuples, in both Unicode and Punycode."""
    rows = set()
    for rule in rules:
        suffix, is_exception = rule.removeprefix("!").removeprefix(
            "*."
        ), rule.startswith("!")
        encoded = [
            label if label.isascii() else f"xn--{label.encode('punycode').decode()}"
            for label in suffix.split(".")
        ]
        rows.update(
            (variant, is_exception, rule.count(".") + 1 - is_exception)
            for variant in (suffix, ".".join(encoded))
        )
    return sorted(rows)


def _update_beta_posterior(
    priors: DataFrame, page_count: Column, bad_count: Column
) -> DataFrame:
    """Update a beta distribution with observed counts. ``bad_share`` is its mean and ``weight`` its pseudo-count."""
    weight = col("weight") + page_count
    return priors.withColumns(
        {
            "bad_share": (expr("bad_share * weight") + bad_count) / weight,
            "weight": weight,
        }
    )


def _estimate_prior_strength(stats: DataFrame, parent: str, level: str) -> float:
    """Estimate a beta prior's strength (alpha + beta) from the variance between and within each parent's members.

    Uses the ANOVA estimator of the intraclass correlation ``1 / (strength + 1)`` among a member's pages.
    """
    count_exprs = (f"double({level}_pages) AS n", f"double({level}_bad) AS bad")
    members = (
        stats.selectExpr(f"`{parent}` AS parent", level, *count_exprs)
        .filter("n > 0")
        .distinct()
    )
    agg_exprs = (
        "count(*) AS members",
        "sum(n) AS n",
        "sum(bad) AS bad",
        "sum(n * n) AS nn",
        "sum(bad * bad / n) AS fit",
    )
    parents = members.groupBy("parent").agg(*map(expr, agg_exprs)).filter("members > 1")
    ms_between, ms_within, group_size = parents.selectExpr(
        "sum(fit - bad * bad / n) / sum(members - 1)",
        "try_divide(sum(bad - fit), sum(n - members))",
        "sum(n - nn / n) / sum(members - 1)",
    ).first()
    if ms_within is None:
        return _UNTOLD
    if ms_between <= ms_within:
        return _STRONGEST
    # Round for reproducibility: the last digits of floating-point sums depend on row order.
    return round(
        min(
            max(group_size * ms_within / (ms_between - ms_within), _WEAKEST), _STRONGEST
        ),
        6,
    )
