"""URL filter: rules by host and path, and a path-template tree for the urls that no rule fits.

The tree has a node for each host and below it one for each path segment, as deep as there are labelled
urls to learn from. A common segment keeps its own branch if its labelled urls are blocked clearly more or less
often than those beside it, or if it has none and so nothing to share with them. All other segments are variable or
alike and merge into one wildcard branch. The blocked share of each branch is smoothed towards that of the branch
above, without the labels of the branches that were told apart there, and a high one rejects its urls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicgraph.session import cut_lineage

WILDCARD = "*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty if it is null or has no ``://``."""
    at = F.coalesce(F.locate("://", F.col(url)), F.lit(0))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of ``rules`` that fits the columns host and path, as struct<rule, verdict>, or null.

    A rule is a host, which stands for its subdomains too, and the beginning of a path, written
    together as in ``example.org/en/``. The rules become one expression, so they should be few.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        host, slash, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _joined(rows: DataFrame, steps: DataFrame, by: str, parts: int = 16) -> DataFrame:
    """``rows`` with what ``steps`` has for their branch. A branch with very many rows is dealt out by a hash of ``by``."""
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(by), F.lit(parts)).cast("int"))
    return dealt.join(steps.withColumn("part", part), ["host", "template", "part"]).drop("part")


def template_shares(urls: DataFrame, common: float = 0.02, clear: float = 3.0, prior: float = 10.0) -> DataFrame:
    """(host, path, template, blocked_share) from urls (host, path, n, labelled, blocked), one row for each host and path.

    A segment is common if it has a share of ``common`` of its parent's urls. Its labels are told apart from those
    beside it if their number of blocked urls lies ``clear`` standard errors off. A share is smoothed by ``prior``
    urls that are blocked as often as the branch above, and a branch is split further if it has that many labelled urls.
    """
    total = urls.agg(F.sum("labelled"), F.sum("blocked")).first()
    smooth = lambda blocked, labelled, share: (blocked + prior * share) / (labelled + prior)
    segments = F.split("path", "/")
    at = urls.withColumns({"template": F.lit(""), "blocked_share": F.lit(float(total[1] or 0) / max(total[0] or 0, 1)), "open": F.lit(True)})
    done, level = None, 0
    while True:
        level += 1
        at = cut_lineage(at)
        closed = at.where(~F.col("open")).select("host", "path", "template", "blocked_share")
        done = closed if done is None else done.unionAll(closed)
        at = at.where("open").withColumn("segment", F.coalesce(F.get(segments, F.lit(level)), F.lit("")))
        if at.isEmpty():
            return done
        kids = at.groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"), F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"), F.max("blocked_share").alias("up")
        )
        branch = kids.groupBy("host", "template").agg(F.sum("n").alias("all"), F.sum("labelled").alias("l"), F.sum("blocked").alias("b"))
        kids = _joined(kids, branch, "segment")
        beside = smooth(F.col("b") - F.col("blocked"), F.col("l") - F.col("labelled"), F.col("up"))
        gap = F.abs(F.col("blocked") - beside * F.col("labelled")) - 0.5
        apart = (F.col("labelled") == 0) | (gap > clear * F.sqrt(F.col("labelled") * beside * (1 - beside)))
        kids = kids.withColumn("own", apart & (F.col("n") >= common * F.col("all")) & (F.col("segment") != ""))
        # At most 1 / common segments of a branch are common.
        kept = F.when(F.col("own"), F.struct("segment", F.struct(smooth(F.col("blocked"), F.col("labelled"), F.col("up")).alias("share"), F.col("labelled").alias("many"))))
        others = lambda c: F.sum(F.when(F.col("own"), 0).otherwise(F.col(c)))
        steps = kids.groupBy("host", "template").agg(
            F.map_from_entries(F.collect_list(kept)).alias("kept"),
            F.struct(smooth(others("blocked"), others("labelled"), F.max("up")).alias("share"), others("labelled").alias("many")).alias("rest"),
        )
        own = F.try_element_at("kept", F.col("segment"))
        step = F.coalesce(own, F.col("rest"))
        at = _joined(at, steps, "path").select(
            "host", "path", "n", "labelled", "blocked",
            F.concat_ws("/", "template", F.when(own.isNotNull(), F.col("segment")).otherwise(WILDCARD)).alias("template"),
            step["share"].alias("blocked_share"), ((step["many"] >= prior) & (F.size(segments) > level + 1)).alias("open"),
        )


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], most: float = 0.8) -> DataFrame:
    """``pages`` (url) with host, path, rule, template, blocked_share and verdict (allow or block).

    A url that a rule fits gets the rule's verdict and serves as a labelled example; any other is
    blocked if the smoothed blocked share of its template is ``most`` or more. A null url and one
    without ``://`` have an empty host and path and are judged like any other. Repeated rows count as
    several urls. Columns of ``pages`` with the new names are replaced.
    """
    new = ["host", "path", "rule", "template", "blocked_share", "verdict"]
    host, path = host_and_path()
    pages = pages.drop(*new).withColumns({"host": host, "path": path}).withColumn("_fit", fitting_rule(rules))
    labelled, blocked = F.col("_fit").isNotNull(), F.coalesce(F.col("_fit.verdict") == "block", F.lit(False))
    urls = pages.groupBy("host", "path").agg(F.count("*").alias("n"), F.count_if(labelled).alias("labelled"), F.count_if(blocked).alias("blocked"))
    judged = template_shares(cut_lineage(urls))
    learned = F.when(F.col("blocked_share") >= most, "block").otherwise("allow")
    return pages.join(judged, ["host", "path"]).withColumns(
        {"rule": F.col("_fit.rule"), "verdict": F.coalesce("_fit.verdict", learned)}
    ).drop("_fit")
