"""Allow or block URLs based on explicit rules and host reputation.

Each host's bad-page rate has a hierarchical beta prior: a host inherits from its registered domain,
the domain from its public suffix, and the suffix from all pages. The prior strength at each level
is estimated from the variance between siblings. A host is blocked only when the lower bound of its
posterior exceeds the threshold, so a few bad pages are not enough to block a host, but a new host
under a bad domain can be blocked.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from kerbwatch.llm.columns import WORD_PATTERN, wrap_row, let, text_or_empty, unwrap_row
from kerbwatch.operators.skew import broadcast_if_small
from kerbwatch.runtime import checkpoint

ALLOW, BLOCK = "allow", "block"

# Common second-level labels under country-code TLDs, as in co.uk and com.br.
_SECOND_LEVEL_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"

_LEVELS = ("root", "suffix", "domain", "site")
# Prior strength in pseudo-counts: minimum, maximum, and fallback when siblings cannot be compared.
_WEAKEST = 2.0
_STRONGEST = 1000.0
_UNKNOWN_STRENGTH = 10.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationSettings:
    """Settings to block hosts whose bad-page rate exceeds ``max_bad_rate`` at ``confidence``.

    ``suffixes`` lists additional two-label public suffixes, such as those of hosting services.
    """

    max_bad_rate: float = 0.5
    confidence: float = 0.95
    suffixes: tuple[str, ...] = ()


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII."""
    host = regexp_extract(text_or_empty(url), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH, 2)


def label_junk_pages(pages: DataFrame) -> DataFrame:
    """Derive a heuristic ``bad`` label for each ``url`` from its ``html``, for unlabelled crawls.

    A page is bad if over a quarter of its visible words contain a symbol or ``!!``, or if each word
    occurs at least ten times on average. Pages without words get a null label.
    """
    visible_text = regexp_replace(text_or_empty("html"), _MARKUP, " ")

    def is_junk(words: Column) -> Column:
        noisy_count = size(F.filter(words, lambda word: word.rlike(r"[#*$%|]|!!")))
        word_count = size(words)
        is_repetitive = 10 * size(array_distinct(words)) <= word_count
        return when(word_count > 0, (4 * noisy_count > word_count) | is_repetitive)

    is_bad = let(regexp_extract_all(visible_text, lit(WORD_PATTERN), 0), is_junk)
    return pages.select("url", is_bad.alias("bad"))


def host_reputation(
    outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()
) -> DataFrame:
    """Estimate the posterior ``bad_rate`` and its lower ``bad_rate_bound`` for each ``site``.

    ``outcomes`` has a ``url`` and a ``bad`` flag. A site is a host without user info, port or
    trailing dot. The bound is the posterior mean minus the normal quantile times the posterior
    standard deviation. Rows with a null label or no host are not counted, but their site is still
    scored from its ancestors.
    """
    site = _normalize_host(url_host("url"))
    bad_indicator = when(site != "", col("bad").cast("boolean").cast("long"))
    site_counts = checkpoint(
        outcomes.select(site.alias("site"), bad_indicator.alias("bad"))
        .groupBy("site")
        .agg(count("bad").alias("pages"), coalesce(F.sum("bad"), lit(0)).alias("bad"))
        .withColumns(_parent_domains(col("site"), settings.suffixes))
    )
    root_posterior = {"alpha": col("bad") + 1.0, "mass": col("pages") + 2.0}
    posteriors = _aggregate_page_counts(site_counts, "root").withColumns(root_posterior)
    for parent_level, level in zip(_LEVELS, _LEVELS[1:]):
        nodes = _aggregate_page_counts(site_counts, parent_level, level)
        priors = checkpoint(posteriors.select(parent_level, "alpha", "mass"))
        posteriors = nodes.join(broadcast_if_small(priors), parent_level).withColumns(
            _posterior(_estimate_prior_strength(nodes, parent_level))
        )
    mean = col("alpha") / col("mass")
    stddev = sqrt(mean * (1 - mean) / (col("mass") + 1))
    bound = greatest(
        mean - NormalDist().inv_cdf(settings.confidence) * stddev, lit(0.0)
    )
    return checkpoint(
        posteriors.select(
            "site", "pages", mean.alias("bad_rate"), bound.alias("bad_rate_bound")
        )
    )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: ReputationSettings = ReputationSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and host reputation columns for each ``url``.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, ``rule``
    is null and the verdict is based on :func:`host_reputation`. A null URL or one without ``://``
    has an empty host and path, and is scored like a host under an unknown suffix. With no outcomes,
    no host is blocked by reputation. Neither pages nor outcomes are deduplicated, and an empty
    ``pages`` returns an empty result.

    Outcomes are pre-aggregated before any shuffle. The reputation table is broadcast if it is small
    enough; otherwise adaptive query execution splits the skewed partition of a hot host.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("bad"))
    labelled = outcomes.select("url", col("bad").cast("boolean"))
    reputation = host_reputation(labelled.union(unlabelled), settings)
    parsed = wrap_row(pages, host=url_host("url"), path=url_path("url")).withColumns(
        {
            "site": _normalize_host(col("host")),
            "fit": _match_longest_rule(col("host"), col("path"), rules),
        }
    )
    fallback = when(col("bad_rate_bound") > settings.max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    classified = parsed.join(
        broadcast_if_small(reputation), "site", "left"
    ).withColumns(
        {"rule": col("fit.rule"), "verdict": coalesce("fit.verdict", fallback)}
    )
    return unwrap_row(
        classified, "host", "path", "rule", "verdict", "bad_rate", "bad_rate_bound"
    )


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _parent_domains(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Derive a site's registered domain and public suffix. An IP address is its own domain."""
    tld, last_two, last_three = (substring_index(site, ".", -n) for n in (1, 2, 3))
    country_suffix_pattern = rf"\A({'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}\z"
    has_two_label_suffix = last_two.rlike(country_suffix_pattern) | last_two.isin(
        list(suffixes)
    )
    is_ip = site.rlike(r"\A([0-9.]+\z|\[)")
    return {
        "root": lit(""),
        "suffix": when(is_ip, "[address]")
        .when(has_two_label_suffix, last_two)
        .otherwise(tld),
        "domain": when(is_ip, site)
        .when(has_two_label_suffix, last_three)
        .otherwise(last_two),
    }


def _aggregate_page_counts(sites: DataFrame, *levels: str) -> DataFrame:
    return sites.groupBy(*levels).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad")
    )


def _estimate_prior_strength(nodes: DataFrame, parent_level: str) -> float:
    """Estimate the beta-binomial prior strength from sibling variance by the method of moments."""
    pages = col("pages").cast("double")
    bad = col("bad").cast("double")
    pooled_rate = F.sum(bad) / F.sum(pages)
    variance = pooled_rate * (1 - pooled_rate)
    dof = count("*") - 1
    ss_between = F.sum(bad * bad / pages) - pooled_rate * F.sum(bad)
    size_factor = F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof
    overdispersion, scale = (
        nodes.filter(pages > 0)
        .groupBy(parent_level)
        .agg(
            (ss_between - variance * dof).alias("excess"),
            (variance * size_factor).alias("scale"),
        )
        .agg(F.sum("excess"), F.sum("scale"))
        .first()
    )
    if not scale:
        return _UNKNOWN_STRENGTH
    strength = scale / overdispersion - 1 if overdispersion > 0 else _STRONGEST
    # Round so that the result does not depend on the order in which partial sums are merged.
    return round(min(max(strength, _WEAKEST), _STRONGEST), 4)


def _posterior(prior_strength: float) -> dict[str, Column]:
    """Compute a node's posterior ``alpha`` and ``mass`` (alpha plus beta) from its parent's.

    The node's own pages are first subtracted from the parent to avoid double counting. Uncertainty
    in the parent's estimate weakens the prior, by the law of total variance.
    """
    leave_one_out_mass = col("mass") - col("pages")
    prior_mean = (col("alpha") - col("bad")) / leave_one_out_mass
    prior_mass = (
        prior_strength * leave_one_out_mass / (prior_strength + leave_one_out_mass + 1)
    )
    return {
        "alpha": prior_mean * prior_mass + col("bad"),
        "mass": prior_mass + col("pages"),
    }


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), host)
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
