"""URL rules whose decisions also hold for aliases.

A rule names a host, with all its subdomains, and a path prefix.  URLs that
redirect to each other, or that declare or imply the same canonical address,
form one group; a URL without a rule of its own takes its group's decision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import read
from fleetlens.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: host, path, verdict
RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK), ("com", "/fr/", ALLOW),
         ("com", "/de/", BLOCK)]
TRACKING = r"(?i)(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), *LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) and the ``rule`` and ``rule_verdict`` of the longest rule that fits.

    Of equally long rules an allowing one wins, then the greater text.  Every
    distinct host meets the rules once, so a host with very many URLs costs no
    more than others.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    hosts = urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
    entry = F.struct(F.char_length(F.concat("r.host", "r.path")).alias("length"), (F.col("r.verdict") == ALLOW).alias("allows"),
                     F.concat("r.host", "r.path").alias("rule"), F.col("r.path").alias("prefix"),
                     F.col("r.verdict").alias("verdict"))
    known = (hosts.alias("h").join(rules.alias("r"), F.col("h.suffix") == F.col("r.host"))
             .groupBy(F.col("h.host").alias("host")).agg(F.collect_set(entry).alias("_rules")))
    fits = F.array_max(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["prefix"])))
    return (urls.join(known, "host", "left").withColumn("_best", fits)
            .select(*urls.columns, F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("rule_verdict")))


def canonical_form(url: Column) -> Column:
    """The address that the parts without a say in a page's content leave.

    https for http; no fragment, tracking parameters or slash at the end.
    """
    plain = F.regexp_replace(F.regexp_replace(url, r"(?s)#.*$", ""), TRACKING, "")
    return F.regexp_replace(F.regexp_replace(plain, r"[/?&]+$", ""), r"^http://", "https://")


def resolve(base: Column, target: Column) -> Column:
    """The address that a link to ``target`` on page ``base`` leads to; null for an empty link or one outside the web."""
    page = F.regexp_extract(base, r"(?s)^[^?#]*", 0)
    root = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0)
    folder = F.when(page == root, F.concat(root, F.lit("/"))).otherwise(F.regexp_replace(page, r"[^/]*$", ""))
    whole = (F.when(target.rlike(r"(?i)^https?://"), target)
             .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
             .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"^[^:/?#]+:", 0), target))
             .when(target.startswith("/"), F.concat(root, target))
             .when(target.startswith("?"), F.concat(page, target))
             .when(target.startswith("#"), F.concat(F.regexp_extract(base, r"(?s)^[^#]*", 0), target))
             .otherwise(F.concat(folder, target)))
    parts = F.split(F.regexp_extract(whole, r"(?s)^[^:/?#]+://[^/?#]*/([^?#]*)", 1), "/", -1)
    steps = F.when(F.element_at(parts, -1).isin(".", ".."), F.concat(parts, F.array(F.lit("")))).otherwise(parts)
    path = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.lit(0), F.size(done) - 1))).when(step == ".", done).otherwise(
        F.concat(done, F.array(step))))
    plain = F.concat(F.regexp_extract(whole, r"^[^:/?#]+://[^/?#]*/", 0), F.array_join(path, "/"),
                     F.regexp_extract(whole, r"(?s)[?#].*$", 0))
    return F.when(whole.rlike(r"^[^?#]*/\.\.?(?:[/?#]|$)"), plain).otherwise(whole)


def page_links(pages: DataFrame) -> DataFrame:
    """``(src, dst)`` from each page's URL to its canonical form, and to canonical link and redirect target in both forms."""
    def target(tag: str, attribute: str) -> Column:
        return resolve(F.col("url"), F.regexp_extract(F.regexp_extract("html", tag, 0), attribute, 1))

    declared = target(r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)")
    redirect = target(r"(?i)<meta\b[^>]*http-equiv\s*=\s*[\"']?refresh\b[^>]*>", r"(?i)\burl\s*=\s*[\"']?([^\"'\s>;]+)")
    links = pages.select("url", F.array_compact(F.array(declared, redirect)).alias("targets"))
    ends = F.concat(F.array(canonical_form(F.col("url"))), F.col("targets"), F.transform("targets", canonical_form))
    return links.select(F.col("url").alias("src"), F.explode(ends).alias("dst")).filter("src != dst")


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, default: str = ALLOW) -> DataFrame:
    """``urls`` (columns of its own plus ``url``) with ``host``, ``path``, ``rule`` and ``verdict``.

    Columns of ``urls`` with one of these four names give way to them.

    A URL's own rule decides.  Without one its group does: allowed if a rule
    allows any member, else blocked if a rule blocks any, else ``default``.
    Null URLs get empty host and path and ``default``; repeated URLs are judged
    alike; an empty table gives no rows.
    """
    groups = connected_components(links, "src", "dst", "url_groups")
    members = match_rules(groups.select("*", url_host(F.col("node")).alias("host"), url_path(F.col("node")).alias("path")), rules)
    decided = (members.groupBy("component").agg(F.min("rule_verdict").alias("group_verdict"))  # "allow" < "block"
               .filter("group_verdict is not null"))
    inherited = members.filter("rule is null").join(decided, "component").select(F.col("node").alias("_url"), "group_verdict")
    others = F.struct(*[F.col(f"`{c}`") for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")])
    own = match_rules(urls.select(others.alias("row"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules)
    verdict = F.coalesce("rule_verdict", "group_verdict", F.lit(default))
    return (own.join(inherited, F.col("row.url") == F.col("_url"), "left")
            .select("row.*", "host", "path", "rule", verdict.alias("verdict")))


def run_url_verdicts(spark: SparkSession, tables_dir: str, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    pages = read(spark, tables_dir, "pages")
    table = spark.createDataFrame(rules or RULES, "host string, path string, verdict string")
    return judge_urls(pages.select("page_id", "url"), table, page_links(pages)).drop("url")
