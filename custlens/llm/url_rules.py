"""URL filtering in which a decision on one address also holds for its aliases."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


class Rule(NamedTuple):
    """Allow or block a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def address(url: Column) -> Column:
    """The form by which links and pages are matched: no fragment, scheme and host in lower case."""
    bare = F.regexp_extract(url, r"^[^#]*", 0)
    head = F.regexp_extract(bare, r"^[^/?#]*://[^/?#]*", 0)
    return F.concat(F.translate(head, UPPER, LOWER), F.substring(bare, F.length(head) + 1, F.length(bare)))


def _without_dots(path: Column) -> Column:
    """A path that starts with ``/``, with its ``.`` and ``..`` steps taken."""
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.concat(F.array_join(steps, "/"), F.when(path.rlike(r"/\.\.?$"), "/").otherwise(""))


def resolve(url: Column, to: Column) -> Column:
    """The address that the link target ``to`` means on the page ``url``; null for an empty one or one without a host."""
    scheme, path = F.regexp_extract(url, r"^[^:/?#]+:", 0), path_of(url)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"^.*/", 0))
    to_path, to_rest = F.regexp_extract(to, r"^[^?#]*", 0), F.regexp_extract(to, r"[?#].*$", 0)
    full = (
        F.when(to_path == "", F.when(path == "", "/").otherwise(path))
        .when(to.startswith("/"), _without_dots(to_path))
        .otherwise(_without_dots(F.concat(folder, to_path)))
    )
    return (
        F.when(to == "", None)
        .when(to.startswith("#"), url)
        .when(to.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(to.rlike("^[^:]+://"), to))
        .when(to.startswith("//"), F.concat(scheme, to))
        .when(host_of(url) != "", F.concat(scheme, F.lit("//"), host_of(url), full, to_rest))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(a, b)``: each page's address and the one that its canonical link or refresh redirect names.

    Relative targets start from the folder of the page's own address. Pages without such a link give no row.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select("url", F.explode(F.array(canonical, refresh)).alias("to")).where("to <> ''")
    target = resolve(F.col("url"), F.replace("to", F.lit("&amp;"), F.lit("&")))
    return links.select(address(F.col("url")).alias("a"), address(target).alias("b")).where("a <> b")


def _named(rule: Rule) -> str:
    return f"{rule.host}{rule.path}"


def matching_rule(url: Column, rules: Sequence[Rule]) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits the address; null if none does.

    Rules are a maintained list of moderate length and become one expression, checked from the longest on.
    """
    host, path, found = host_of(url), path_of(url), F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(_named(r)), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(_named(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row of ``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ('allow' or 'block').

    A page's own rule decides. Without one, its aliases do: the addresses in the same connected component of
    ``links(a, b)``. A rule that allows any of them wins over rules that block others; if none has a rule, the
    page is allowed. Addresses that only occur in links carry decisions too. A null url has an empty host and
    path and is allowed. Existing columns with the four names are replaced; others stay.
    """
    groups = connected_components(links)
    own = groups.select("node", "component", matching_rule(F.col("node"), rules)["verdict"].alias("own"))
    voted = own.groupBy("component").agg(F.min("own").alias("shared")).where("shared IS NOT NULL")
    aliases = own.join(voted, "component").select(F.col("node").alias("__address"), "shared")
    judged = pages.withColumns({"__address": address(F.col("url")), "__own": matching_rule(F.col("url"), rules)})
    return judged.join(aliases.withColumnRenamed("shared", "__shared"), "__address", "left").withColumns(
        {
            "host": host_of(F.col("url")),
            "path": path_of(F.col("url")),
            "rule": F.col("__own.rule"),
            "verdict": F.coalesce("__own.verdict", "__shared", F.lit("allow")),
        }
    ).drop("__address", "__own", "__shared")
