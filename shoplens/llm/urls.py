"""Allow or block URLs by rules, and by what the rules say about similar URLs.

Rules settle the URLs they fit, and the pages they settle are the labels for the rest.  Each
host is a tree of path segments, grown downwards one segment at a time until a branch holds
too few pages or no label.  Segments that few pages share, such as article numbers, become a
wildcard: ``*+`` if their own labels are blocked clearly more often than those beside them,
``*-`` if clearly less often, else ``*``.

A branch's share of blocked labels is smoothed towards that of the branch above it, up to the
host and all hosts, so a few labels move it only a little.  Branches of one parent whose
shares do not differ statistically are counted together.  URLs whose template, the branch
they end in, is blocked in large part are blocked.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import written_table

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for NULL and for text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def fitting_rule(rules: tuple[tuple[str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of verdict and rule, else NULL."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        same = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        fits.append(F.when(same & F.col("path").startswith(slash + path), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits)


def _differs(labels, blocked, other_labels, other_blocked, distance: float):
    """Whether two shares of blocked labels are over ``distance`` standard errors apart; for numbers and columns."""
    both = (blocked + other_blocked + 1) / (labels + other_labels + 2)
    gap = blocked / labels - other_blocked / other_labels
    return gap * gap > distance**2 * both * (1 - both) * (1 / labels + 1 / other_labels)


def pooled_labels(branches: list[tuple[str, int, int]], distance: float) -> list[tuple[int, int]]:
    """``labels, blocked`` of the group that each branch ``(name, labels, blocked)`` is counted with.

    From the lowest share to the highest, a branch joins the group before it if then every
    member still resembles the others taken together.
    """
    groups: list[list[int]] = []
    known = [i for i, b in enumerate(branches) if b[1]]
    for i in sorted(known, key=lambda i: (branches[i][2] / branches[i][1], branches[i][0])):
        joined = [*groups[-1], i] if groups else [i]
        labels, blocked = (sum(branches[j][n] for j in joined) for n in (1, 2))
        if groups and not any(_differs(*branches[j][1:], labels - branches[j][1], blocked - branches[j][2], distance) for j in joined):
            groups[-1] = joined
        else:
            groups.append([i])
    result = [(0, 0)] * len(branches)
    for group in groups:
        for i in group:
            result[i] = (sum(branches[j][1] for j in group), sum(branches[j][2] for j in group))
    return result


def _templates(paths: DataFrame, most_branches: int, least_pages: int, strength: float, distance: float) -> DataFrame:
    """``host, path, template, blocked_share`` for distinct ``paths(host, path, pages, labels, blocked)``.

    A segment stays literal if at least one in ``most_branches`` of the pages under its parent, and at
    least ``least_pages``, have it.  So a parent has few branches, however many segments.
    """
    spark = paths.sparkSession
    sums = [*[F.sum(c).alias(c) for c in ("pages", "labels", "blocked")], F.count(F.lit(1)).alias("paths")]
    grows = (F.col("pages") >= 2 * least_pages) & (F.col("paths") > 1) & (F.col("labels") > 0)
    known = paths.agg(F.sum("labels"), F.sum("blocked")).first()
    everywhere = ((known[1] or 0) + 1) / ((known[0] or 0) + 2)

    def node(share: Column) -> Column:
        return F.struct("pages", "labels", "blocked", share.alias("share"), grows.alias("grows")).alias("node")

    hosts = paths.groupBy("host").agg(*sums).select("host", node((F.col("blocked") + strength * everywhere) / (F.col("labels") + strength)))
    placed = written_table(spark, paths.join(hosts, "host").withColumn("template", F.col("host")), "url-branches")
    pool = F.udf(lambda branches: pooled_labels([(b.branch, b.labels, b.blocked) for b in branches], distance), "array<struct<labels: long, blocked: long>>")
    settled, level = placed.where("NOT node.grows"), 0
    while not (growing := placed.where("node.grows")).isEmpty():
        level += 1
        growing = growing.withColumn("segment", F.get(F.split("path", "/"), F.lit(level)))
        segments = growing.where("segment IS NOT NULL").groupBy("template", "node", "segment").agg(*sums)
        own, others = (F.col("labels"), F.col("blocked")), (F.col("node.labels") - F.col("labels"), F.col("node.blocked") - F.col("blocked"))
        telling = F.when((own[0] >= least_pages) & (others[0] >= least_pages), _differs(*own, *others, distance))
        more = own[1] * others[0] > others[1] * own[0]
        common = (F.col("pages") * most_branches >= F.col("node.pages")) & (F.col("pages") >= least_pages)
        named = segments.withColumn("branch", F.when(common, F.col("segment")).when(telling, F.when(more, "*+").otherwise("*-")).otherwise("*"))
        branches = named.groupBy("template", "node", "branch").agg(*sums[:3], F.sum("paths").alias("paths"))
        beside = branches.groupBy("template", "node").agg(F.collect_list(F.struct("branch", "pages", "paths", "labels", "blocked")).alias("branches"))
        each = beside.withColumn("pooled", pool("branches")).select("template", F.col("node.share").alias("above"), F.explode(F.arrays_zip("branches", "pooled")).alias("b"))
        share = (F.col("b.pooled.blocked") + strength * F.col("above")) / (F.col("b.pooled.labels") + strength)
        below = each.select("template", "b.branches.*", share.alias("share")).select("template", "branch", node(F.col("share")).alias("below"))
        ways = named.select("template", "segment", "branch").join(below, ["template", "branch"])
        moved = growing.join(ways, ["template", "segment"], "left").select(
            *paths.columns, F.coalesce("below", F.struct("node.pages", "node.labels", "node.blocked", "node.share", F.lit(False).alias("grows"))).alias("node"),
            F.concat_ws("/", "template", "branch").alias("template"),
        )
        placed = written_table(spark, moved, "url-branches")
        settled = settled.unionByName(placed.where("NOT node.grows"))
    return settled.select("host", "path", "template", F.col("node.share").alias("blocked_share"))


def judge_urls(
    pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES, most_branches: int = 20, least_pages: int = 5,
    strength: float = 10.0, distance: float = 2.0, reject_share: float = 0.8,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, template, blocked_share`` for every row of ``pages(page_id, url)``.

    A rule is a host and the start of a path, written as in a URL; it fits the host and all its
    subdomains, and the longest fitting rule wins.  ``verdict`` is ``allow`` or ``block``.  Repeated
    rows are judged each; a missing URL has an empty host and path; other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    paths = parts.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages")).withColumn("rule", fitting_rule(rules))
    labelled = [F.when(F.col("rule").isNotNull(), F.col("pages")), F.when(F.col("rule.verdict") == "block", F.col("pages"))]
    paths = paths.select("host", "path", "pages", *[F.coalesce(c, F.lit(0)).alias(n) for c, n in zip(labelled, ("labels", "blocked"))])
    paths = written_table(pages.sparkSession, paths, "url-paths")
    judged = parts.join(_templates(paths, most_branches, least_pages, strength, distance), ["host", "path"]).withColumn("rule", fitting_rule(rules))
    learned = F.when(F.col("blocked_share") >= reject_share, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", learned).alias("verdict"), "template", "blocked_share"
    )
