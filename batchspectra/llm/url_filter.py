"""Allow or block URLs using host and path rules, with no limit on the number of rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.llm.phases import run_phases
from batchspectra.llm.prefix_join import prefix_join
from batchspectra.sources.scratch import stage

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each input page (``page_id, url``).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path runs from there to the next ``?`` or ``#``. A rule (``RULE_SCHEMA``)
    matches its host and all subdomains when its path is a prefix of the URL path. The longest
    matching rule (host plus path) sets the verdict; ties prefer the longer host, then ``block``
    over ``allow``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Reversing the labels makes a domain a prefix of its subdomains. One sort-based prefix join
    matches hosts to rule domains, and a second matches paths to the rules for those domains.

    A null URL or one without ``://`` has an empty host and path. Every row is evaluated, including
    those with null or duplicate ids. Rules without a host or verdict are ignored, and a null rule
    path matches all paths. Empty input produces no rows; with no rules, all pages get the default.
    """
    host, path = (
        F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls_df = urls_df.fillna("", ["host", "path"])

    def assign_verdicts() -> DataFrame:
        best_rules_df = stage(_find_best_matching_rules(urls_df, rules_df))
        verdicts_df = urls_df.join(best_rules_df, ["host", "path"], "left").fillna(
            {"verdict": default}
        )
        return verdicts_df.select("page_id", "host", "path", "rule", "verdict")

    return run_phases(pages_df.sparkSession, assign_verdicts)


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _reversed_domain_key(host_column: str) -> Column:
    """Convert ``www.example.com`` to ``com.example.www.``.

    The trailing dot prevents partial label matches.
    """
    return F.concat(
        F.array_join(F.reverse(F.split(host_column, r"\.")), "."), F.lit(".")
    )


def _find_best_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return ``host, path, rule, verdict`` for each distinct host and path matching a rule."""
    # Hosts cannot contain "#", so it is an unambiguous delimiter after the domain.
    path_key = F.concat_ws("#", "domain", "path")
    rules_df = rules_df.where("host != '' AND verdict IS NOT NULL").fillna("", ["path"])
    rules_df = rules_df.select(
        _ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    )
    rules_df = rules_df.withColumns(
        {"domain": _reversed_domain_key("host"), "rule": F.concat("host", "path")}
    )
    precedence = F.struct(F.length("rule"), F.length("host"), "verdict", "rule")
    rules_df = rules_df.select(
        "domain", path_key.alias("prefix"), precedence.alias("precedence")
    )

    distinct_urls_df = stage(urls_df.select("host", "path").distinct()).withColumn(
        "key", _reversed_domain_key("host")
    )
    domains_df = prefix_join(
        distinct_urls_df.select("key"), rules_df.select("domain")
    ).toDF("key", "domain")
    candidates_df = stage(
        distinct_urls_df.join(domains_df, "key").select(
            "host", "path", path_key.alias("key")
        )
    )
    matches_df = prefix_join(
        candidates_df.select("key"), rules_df.select("prefix")
    ).join(rules_df, "prefix")
    best_df = (
        candidates_df.join(matches_df, "key")
        .groupBy("host", "path")
        .agg(F.max("precedence").alias("best"))
    )
    return best_df.select("host", "path", "best.rule", "best.verdict")
