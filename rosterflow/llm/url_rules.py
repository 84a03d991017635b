"""Allow/block rules that match URLs by host (including subdomains) and path prefix.

A small rule set is compiled into one expression. A rule table, such as a blocklist with millions
of rows, is joined. In both cases the longest matching rule wins, with ties broken by longest host.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.exact_copies import lower_ascii
from rosterflow.operators.joins import lookup_join
from rosterflow.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_KEY_COLUMNS = ["host", "path"]


def apply_url_rules(
    pages: DataFrame, rules: Mapping[str, str] | DataFrame
) -> DataFrame:
    """Add the best matching `rule` and `verdict` for each `host` and `path`; null if unmatched."""
    if isinstance(rules, DataFrame):
        return lookup_join(pages, _match_rules_by_join(pages, rules), _URL_KEY_COLUMNS)
    best_match = _match_rule_expr(F.col("host"), F.col("path"), rules)
    return pages.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _match_rule_expr(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return the best match as a `[rule, verdict]` array, or null if no rule matches."""
    best_match = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]), rule)
    ):
        site, slash, prefix = rule.partition("/")
        if not site or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"The rule {rule!r} needs a host, and must {ALLOW} or {BLOCK}"
            )
        site = site.encode().lower().decode()
        is_match = ((host == site) | host.endswith(f".{site}")) & path.startswith(
            slash + prefix
        )
        best_match = best_match.when(is_match, F.lit([rule, rules[rule]]))
    return best_match


def _match_rules_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per matched `host` and `path`, with the best `rule` and its `verdict`.

    Each URL is first joined to the rule path lengths of each of its domain suffixes. Its path
    prefixes of those lengths are then joined to the rules. Both join keys are unique on the rules
    side, which avoids a many-to-many join between the pages and rules of a hot host.
    """
    normalized_rules = materialize(_normalize_rules(rules), "rules")
    sites = normalized_rules.groupBy("site").agg(
        F.collect_set(F.length("start")).alias("lengths")
    )
    sites = materialize(sites, "sites")
    (max_length,) = sites.agg(F.max(F.length("site"))).first()

    page_domains = pages.select(
        *_URL_KEY_COLUMNS,
        F.explode(_domain_suffixes(F.col("host"), max_length or 0)).alias("site"),
    )
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = (
        lookup_join(page_domains, sites, ["site"], "inner")
        .withColumn("length", F.explode(prefix_lengths))
        .select(*_URL_KEY_COLUMNS, "site", F.left("path", "length").alias("start"))
    )
    best_match = F.max_by(
        F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("site"))
    )
    matches = lookup_join(prefixes, normalized_rules, ["site", "start"], "inner")
    verdicts = matches.groupBy(*_URL_KEY_COLUMNS).agg(best_match.alias("winner"))
    return materialize(verdicts.select(*_URL_KEY_COLUMNS, "winner.*"), "rulings")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by `site` and path prefix (`start`), preferring block over allow."""
    rule = F.col("rule").cast("string")
    verdict = F.col("verdict").cast("string")
    site = F.substring_index(rule, "/", 1)
    ranked = F.struct(verdict == ALLOW, rule.alias("rule"), verdict.alias("verdict"))
    return (
        rules.filter((site != "") & verdict.isin(ALLOW, BLOCK))
        .select(lower_ascii(site), F.substr(rule, F.length(site) + 1), ranked)
        .toDF("site", "start", "ranked")
        .groupBy("site", "start")
        .agg(F.min("ranked").alias("first"))
        .select("site", "start", "first.rule", "first.verdict")
    )


def _domain_suffixes(host: Column, max_length: int) -> Column:
    """Return the host and its parent domains, excluding any longer than `max_length`."""
    labels = F.split(F.right(F.concat(F.lit("."), host), F.lit(max_length + 1)), r"\.")

    def build_suffix(_: Column, index: Column) -> Column:
        return F.array_join(F.slice(labels, index + 2, F.size(labels)), ".")

    # Skip the first label: it is either empty (before the prepended dot) or truncated.
    return F.transform(F.slice(labels, 2, F.size(labels)), build_suffix)
