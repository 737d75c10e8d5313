"""URL filtering of pages: explicit rules take precedence, with host reputation as the fallback.

Most hosts have few labelled pages or none, so a host's share of good pages is estimated with
hierarchical beta priors: the host's prior is centred on its registered domain, the domain's on its
suffix, and the suffix's on all pages. The shrinkage at each level is estimated from the variance
between its groups. Only built-in SQL functions are used, and only one row per level is collected.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from pitwall.llm.corpus import passthrough_columns
from pitwall.operators.joins import join_group_summary
from pitwall.sources.scratch import stage, stage_result

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.au com.br com.cn com.mx com.tr "
    "github.io gov.uk org.uk"
).split()
# Lower and upper bounds on a prior's weight, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0
_LEVELS = ("everything", "suffix", "domain", "site")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule allows or blocks; {self.verdict!r} is neither")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.com/en/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.6,
    confidence: float = 0.95,
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` and ``upper_bound`` to pages.

    ``labelled_pages`` has a ``url`` and an ``is_good`` label. The longest matching rule sets the
    verdict, and block rules win ties. If no rule matches, a page is blocked when its host's share
    of good pages is below ``min_good_share`` with the given posterior ``confidence``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A to Z lower-cased,
    and the path from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``,
    and the empty host is treated like any other. URLs may have any length, and each row is
    classified by its URL alone. Null labels are ignored and duplicate labels are all counted.
    Without labels only rules can block, and empty ``pages`` gives an empty result. Other columns
    pass through unless their name collides with an added column.
    """
    parsed_pages = pages.select(struct("*").alias("page"), *_host_and_path())
    observations = parsed_pages.selectExpr("host", "boolean(NULL) AS is_good").union(
        labelled_pages.select(_host_and_path()[0], col("is_good").cast("boolean"))
    )
    reputations = host_reputations(observations, confidence, two_label_suffixes)
    reputation_verdict = when(col("upper_bound") < min_good_share, "block").otherwise(
        "allow"
    )
    added_columns = ["host", "path", "rule", "verdict", "good_share", "upper_bound"]
    return (
        parsed_pages.withColumns(
            {"site": _site(), "fitting": _longest_matching_rule(rules)}
        )
        .join(reputations.select("site", "good_share", "upper_bound"), "site", "left")
        .withColumn("rule", col("fitting.name"))
        .withColumn("verdict", coalesce("fitting.verdict", reputation_verdict))
        .select(*passthrough_columns(pages, "page", added_columns), *added_columns)
    )


@stage_result
def host_reputations(
    sightings: DataFrame,
    confidence: float = 0.95,
    two_label_suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior per ``site`` from rows of ``host`` and ``is_good`` (null if unknown).

    A site is a host without user info, port or trailing dot. Its posterior is a beta distribution
    with mean ``good_share`` and an effective sample size of ``evidence`` pages. ``upper_bound`` is
    its ``confidence`` quantile.
    """
    if not 0.5 <= confidence < 1:
        raise ValueError("confidence must be at least 0.5 and below 1")
    counts = sightings.groupBy(_site().alias("site")).agg(
        count("is_good").alias("n"), count_if("is_good").alias("n_good")
    )
    is_ip_address = col("site").rlike(r"^[0-9.]+$|^\[")
    n_labels = when(
        substring_index("site", ".", -2).isin(*two_label_suffixes), 2
    ).otherwise(1)
    suffix, domain = (
        call_function(
            "substring_index", col("site"), lit("."), -n_labels - extra_labels
        )
        for extra_labels in (0, 1)
    )
    sites = stage(
        counts.withColumns(
            {
                "everything": lit(0),
                "suffix": when(is_ip_address, "").otherwise(suffix),
                "domain": when(is_ip_address, col("site")).otherwise(domain),
            }
        )
    )
    posteriors = _aggregate_counts(sites, _LEVELS[:1]).selectExpr(
        "everything", "(n_good + 1) / (n + 2) AS good_share", "n + 2D AS evidence"
    )
    for depth in range(2, len(_LEVELS) + 1):
        posteriors = _shrink_to_parent(
            _aggregate_counts(sites, _LEVELS[:depth]), posteriors, _LEVELS[: depth - 1]
        )
    a = expr("evidence * good_share")
    b = expr("evidence * (1 - good_share)")
    return posteriors.withColumn("upper_bound", _beta_quantile(a, b, confidence)).drop(
        "everything"
    )


def _beta_quantile(a: Column, b: Column, probability: float) -> Column:
    """Approximate an upper quantile of the beta distribution (Paulson, 1942).

    The cube roots of gamma variables are treated as normal. If ``b`` is too small for this to have
    a solution, the true quantile is very close to 1, so 1 is returned.
    """
    z = NormalDist().inv_cdf(probability)
    variance_a, variance_b = (1 / (9 * greatest(shape, lit(1e-6))) for shape in (a, b))
    mean_a, mean_b = 1 - variance_a, 1 - variance_b
    divisor = mean_b**2 - z**2 * variance_b
    root = (
        mean_a * mean_b + z * sqrt(mean_a**2 * variance_b + divisor * variance_a)
    ) / divisor
    odds = a / b * greatest(root, lit(0)) ** 3
    return when(mean_b > z * sqrt(variance_b), odds / (1 + odds)).otherwise(1.0)


def _aggregate_counts(sites: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sites.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_good").alias("n_good")
    )


def _shrink_to_parent(
    groups: DataFrame, parents: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """Compute one level's posteriors, using the parent level's posteriors as priors.

    A group's own pages are excluded from its prior to avoid double counting. The prior's weight
    is estimated by the method of moments: a beta-binomial proportion with mean ``m`` has variance
    ``m (1 - m) (1 / n + (1 - 1 / n) / (weight + 1))``.
    """
    parents = parents.select(*parent_keys, "good_share", "evidence")
    prior = "(good_share * evidence - n_good) / (evidence - n) AS prior"
    groups = stage(
        join_group_summary(groups, parents, parent_keys).selectExpr(
            *groups.columns, prior
        )
    )
    excess_variance, scale = (
        groups.where("n > 1")
        .selectExpr(
            "sum(pow(n_good / n - prior, 2) - prior * (1 - prior) / n)",
            "sum(prior * (1 - prior) * (1 - 1 / n))",
        )
        .first()
    )
    weight = _WEAKEST_PRIOR
    if scale:
        weight = max(
            weight, 1 / max(excess_variance / scale, 1 / (_STRONGEST_PRIOR + 1)) - 1
        )
    evidence = col("n") + weight
    good_share = (col("n_good") + weight * col("prior")) / evidence
    return groups.withColumns({"good_share": good_share, "evidence": evidence})


def _host_and_path() -> tuple[Column, Column]:
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*+)([^?#]*+)", group) for group in (1, 2)
    )
    lower_host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lower_host.alias("host"), path.alias("path")


def _site() -> Column:
    return regexp_replace(substring_index("host", "@", -1), r"\.?+(?::[0-9]*+)?+\z", "")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    best_match = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict == "allow")
    ):
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(
            matches_host & col("path").startswith(rule.path), result
        )
    return best_match
