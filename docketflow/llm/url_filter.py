"""Url verdicts from site rules, and from a tree of path templates elsewhere.

Rules name a host with all its subdomains and the start of a path; the
longest that fits decides.  Other urls are judged by their template.  Per
host, the segments of the paths form a tree in which numbers and rare segments
are wildcards.  Labels are given, or are the verdicts of the rules.  A branch's
share of bad pages is smoothed towards the share of the same branch on all
hosts, so labels also tell something about hosts that have none.  A branch
that is as often bad as its parent merges into it.  A template is rejected if
the purity of the branch that it ends up in is too low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketflow.session import written


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Pages from which a segment keeps its name rather than becoming a wildcard.
NAMED_PAGES = 5
#: Pages at the rate of all hosts that smooth a branch's purity, and the least purity that is let through.
SMOOTHING, LEAST_PURITY = 10.0, 0.5
#: Standard errors by which a branch must differ from its parent to stand alone.
DIFFERENT = 2.0


@dataclass(frozen=True)
class SiteRule:
    """``site`` is a host and the start of a path, like ``example.com/en/``."""

    verdict: str
    site: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, start = self.site.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", "")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: tuple[SiteRule, ...], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``site`` and ``verdict``; null if none fits."""
    fitting = F.lit(None).cast("struct<site:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.site), r.site)):
        chosen = F.struct(F.lit(rule.site).alias("site"), F.lit(rule.verdict).alias("verdict"))
        fitting = F.when(rule.fits(host, path), chosen).otherwise(fitting)
    return fitting


def segments(path: Column) -> Column:
    """The path's segments, with each run of digits as a wildcard."""
    return F.filter(F.split(F.regexp_replace(path, "[0-9]+", "*"), "/"), lambda s: s != "")


def _levels(counted: DataFrame) -> int:
    """The deepest level that enough pages of one host reach to tell branches apart there."""
    reached = counted.where(F.size("segments") > 0).select("host", "pages", F.explode(F.sequence(F.lit(1), F.size("segments"))).alias("level"))
    enough = reached.groupBy("host", "level").agg(F.sum("pages").alias("pages")).where(F.col("pages") >= NAMED_PAGES)
    return enough.agg(F.max("level")).first()[0] or 0


def _branches(counted: DataFrame) -> DataFrame:
    """Templates with ``branch``: their segments with rare ones as wildcards,
    from the root down, each under its parent as generalised so far."""
    tree = counted.withColumn("branch", F.array().cast("array<string>"))
    for level in range(_levels(counted)):
        tree = tree.withColumn("segment", F.get("segments", F.lit(level)))
        support = tree.groupBy("host", "branch", "segment").agg(F.sum("pages").alias("support"))
        name = F.when(F.col("segment").isNull(), F.array().cast("array<string>")).otherwise(
            F.array(F.when(F.col("support") >= NAMED_PAGES, F.col("segment")).otherwise("*"))
        )
        names = support.select("host", "branch", "segment", name.alias("name"))
        same = F.expr("t.host = n.host and t.branch = n.branch and t.segment <=> n.segment")
        grown = tree.alias("t").join(names.alias("n"), same)
        # Each level reads the one before twice, so it is stored.
        tree = written(
            grown.select("t.host", "segments", "pages", "labelled", "bad", F.concat("t.branch", "name").alias("branch")), "url-tree"
        )
    return tree


def rejected_templates(pages: DataFrame) -> DataFrame:
    """``(host, segments)`` of all templates to reject, from pages with
    ``host``, ``segments`` and ``bad`` (1, 0 or null if not labelled)."""
    totals = pages.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")
    )
    counted = written(totals, "url-templates")
    tree = _branches(counted)
    depths = F.explode(F.sequence(F.lit(0), F.size("branch"))).alias("depth")
    node = F.slice("branch", F.lit(1), F.col("depth")).alias("node")
    sums = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    nodes = tree.select("host", "labelled", "bad", "branch", depths).groupBy("host", node).agg(*sums)
    overall = counted.agg(F.try_divide(F.sum("bad"), F.sum("labelled")).alias("rate")).first().rate or 0.0
    smooth = lambda rate: (F.col("bad") + SMOOTHING * rate) / (F.col("labelled") + SMOOTHING)
    everywhere = nodes.groupBy("node").agg(*sums).select("node", smooth(F.lit(overall)).alias("usual"), F.col("labelled").alias("examples"))
    rated = written(
        nodes.join(everywhere, "node").select("host", "node", "labelled", "examples", smooth(F.col("usual")).alias("own")), "url-branches"
    )
    parents = rated.select("host", F.col("node").alias("parent"), F.col("own").alias("rate"))
    child = rated.where(F.size("node") > 0).withColumn("parent", F.slice("node", F.lit(1), F.size("node") - 1))
    error = F.sqrt(F.col("rate") * (1 - F.col("rate")) / F.col("examples"))
    differs = (F.col("examples") > 0) & (F.abs(F.col("own") - F.col("rate")) > DIFFERENT * error)
    alone = child.join(parents, ["host", "parent"]).where(differs).select("host", "node", "own")
    # A host without labels has no rate of its own: only what is known of its branches elsewhere counts.
    standing = alone.unionByName(rated.where((F.size("node") == 0) & (F.col("labelled") > 0)).select("host", "node", "own"))
    judged = (
        tree.select("host", "segments", "branch", depths)
        .withColumn("node", node)
        .join(standing, ["host", "node"])
        .groupBy("host", "segments")
        .agg(F.max_by("own", "depth").alias("own"))
    )
    return judged.where(1 - F.col("own") < LEAST_PURITY).select("host", "segments")


def judge_urls(pages: DataFrame, rules: tuple[SiteRule, ...], url: str = "url", bad: str = "bad") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    The column ``bad``, if there is one, labels pages with 1 or 0.  Where it is
    null or missing, the verdict of a fitting rule is the page's label.  Urls
    are allowed if no page that resembles them is labelled.  Null urls and those
    without ``://`` share one empty host.  Columns of ``pages`` with the new
    names are replaced.
    """
    host, path = host_and_path(F.col(url))
    new = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c.lower() not in new]
    split = pages.select(*kept, host.alias("host"), path.alias("path"))
    fitting = longest_rule(rules, F.col("host"), F.col("path"))
    given = F.col(bad).cast("long") if bad in kept else F.lit(None).cast("long")
    label = F.coalesce(given, (fitting["verdict"] == "block").cast("long"))
    templates = split.select("host", segments(F.col("path")).alias("segments"), label.alias("bad"))
    rejected = rejected_templates(templates).select(
        F.col("host").alias("_host"), F.col("segments").alias("_segments"), F.lit(True).alias("_rejected")
    )
    learnt = F.when(F.col("_rejected"), "block").otherwise("allow")
    return (
        split.withColumn("_fitting", fitting)
        .join(rejected, (F.col("host") == F.col("_host")) & (segments(F.col("path")) == F.col("_segments")), "left")
        .select(
            *kept,
            "host",
            "path",
            F.col("_fitting.site").alias("rule"),
            F.coalesce("_fitting.verdict", learnt).alias("verdict"),
        )
    )
