"""Judge page URLs by host rules and by templates learned from the URLs those rules cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.sizing import join_measured

PRIOR_WEIGHT = 4.0
MERGE_Z = 2.0
BLOCK_SHARE = 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def apply_rules(rules: list[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting (verdict, ``host/path``) rule: its text and its verdict, or nulls."""
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def template(path: Column) -> Column:
    """Path segments with variable parts as wildcards: numbers, long hex strings and dated or numbered names."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(
        segments,
        lambda s: F.when(s.rlike(r"^[0-9]+$"), "*")
        .when(s.rlike(r"^[0-9]+\.[A-Za-z]+$"), F.regexp_replace(s, r"^[0-9]+", "*"))
        .when(s.rlike(r"^[0-9A-Fa-f-]{16,}$") | s.rlike(r"[0-9]{3}"), "*")
        .otherwise(s),
    )


def template_verdicts(labelled: DataFrame, prior_weight: float = PRIOR_WEIGHT, merge_z: float = MERGE_Z) -> DataFrame:
    """Smoothed share of blocked URLs per (host, branch, template).

    ``labelled`` has host, branch (first path segment), template, blocked (0/1 or null).
    Templates below a branch, and branches below a host, are pooled with their siblings
    if they have labels of their own and their blocked share differs from the siblings'
    by at most ``merge_z`` standard errors. A template without labels follows its branch.
    Shares are smoothed towards the same branch name on all hosts, then all URLs. The
    share is null where the host has no label in the branch.
    """
    leaves = labelled.groupBy("_host", "_branch", "_template").agg(
        F.count("_blocked").alias("_n"), F.coalesce(F.sum("_blocked"), F.lit(0)).alias("_bad")
    )

    def totals(keys: list[str], tag: str) -> DataFrame:
        return leaves.groupBy(*keys).agg(F.sum("_n").alias(f"_n{tag}"), F.sum("_bad").alias(f"_bad{tag}"))

    table = join_measured(leaves, totals(["_branch"], "_name"), "_branch", "left")
    table = join_measured(table, totals(["_host", "_branch"], "_part"), ["_host", "_branch"], "left")
    table = join_measured(table, totals(["_host"], "_site"), "_host", "left")
    table = table.join(F.broadcast(leaves.agg(F.sum("_n").alias("_n_all"), F.sum("_bad").alias("_bad_all"))))

    def smooth(bad: Column, n: Column, prior: Column) -> Column:
        return (bad + prior_weight * prior) / (n + prior_weight)

    def alike(tag: str, parent: str) -> Column:
        """True if a branch has labels and cannot be told from its siblings by them."""
        n, bad = F.col(f"_n{tag}"), F.col(f"_bad{tag}")
        others, bad_others = F.col(f"_n{parent}") - n, F.col(f"_bad{parent}") - bad
        pooled = F.try_divide(F.col(f"_bad{parent}"), F.col(f"_n{parent}"))
        error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1), n) + F.try_divide(F.lit(1), others)))
        gap = F.abs(F.try_divide(bad, n) - F.try_divide(bad_others, others))
        return (n > 0) & F.coalesce(gap <= merge_z * error, F.lit(True))

    everywhere = smooth(F.col("_bad_all"), F.col("_n_all"), F.lit(0.0))
    named = smooth(F.col("_bad_name"), F.col("_n_name"), everywhere)
    site = smooth(F.col("_bad_site"), F.col("_n_site"), named)
    part = F.when(alike("_part", "_site") & (F.col("_n_part") < F.col("_n_site")), site).otherwise(
        smooth(F.col("_bad_part"), F.col("_n_part"), named)
    )
    leaf = F.when(alike("", "_part"), part).otherwise(smooth(F.col("_bad"), F.col("_n"), part))
    return table.select("_host", "_branch", "_template", F.when(F.col("_n_part") > 0, leaf).alias("_share"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], block_share: float = BLOCK_SHARE) -> DataFrame:
    """A verdict for every page: the longest fitting rule's, else the one learned for its URL template.

    Returns page_id, host, path, rule, verdict, template and blocked_share. The URLs that
    rules decide are the labels from which templates are judged. A URL is allowed, and its
    blocked_share null, if no rule decides any URL in its branch of the host. Null URLs and
    URLs without ``://`` have empty host and path. Repeated rows are judged alike; extra
    columns are ignored; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("_host"), path.alias("_path"))
    rule, verdict = apply_rules(rules, F.col("_host"), F.col("_path"))
    segments = template(F.col("_path"))
    rows = rows.select("*", rule.alias("_rule"), verdict.alias("_verdict"), segments.alias("_segments")).select(
        "page_id",
        "_host",
        "_path",
        "_rule",
        "_verdict",
        F.coalesce(F.try_element_at("_segments", F.lit(1)), F.lit("")).alias("_branch"),
        F.concat(F.lit("/"), F.array_join("_segments", "/")).alias("_template"),
    )
    labelled = rows.withColumn("_blocked", (F.col("_verdict") == "block").cast("int"))
    judged = join_measured(rows, template_verdicts(labelled), ["_host", "_branch", "_template"], "left")
    learned = F.when(F.col("_share") >= block_share, "block").otherwise("allow")
    return judged.select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_rule").alias("rule"),
        F.coalesce("_verdict", learned).alias("verdict"),
        F.col("_template").alias("template"),
        F.col("_share").alias("blocked_share"),
    )
