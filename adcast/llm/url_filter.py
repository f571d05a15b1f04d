"""URL filter: host and path rules, and for all other pages a tree of path templates learned from page contents.

A path segment that few pages of its host have at that depth varies, like an id or
a slug, and becomes a wildcard.  Under each host, templates form a tree as deep as
the paths; its nodes hold how many pages have clearly good or bad text.  Branches
whose shares don't differ significantly from their siblings' together are merged
into the node above, and what remains is rejected if its smoothed share of good
pages is low.  A template none of whose pages has a clear
text isn't rejected: the rules say nothing about paths that they don't name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcast.llm.common import broadcast_if_small, staged, table

#: (host, path, verdict): a rule fits its host with all subdomains, and paths that start with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: A segment is a fixed part of its host's paths from so many pages and this share of the host's pages on.
FIXED_PAGES = 5
FIXED_SHARE = 0.01
#: Pages added to each node's counts at the share of the node above.
PRIOR_PAGES = 10.0
MIN_PURITY = 0.5
#: The purity of a template that nothing is known about; it is allowed.
NEUTRAL_PURITY = 0.5
#: A page's text is clearly good or bad from this many letters on, by its signs such as # or % for each letter.
MIN_LETTERS = 200
GOOD_SIGNS, BAD_SIGNS = 0.02, 0.2
#: A branch stays apart from its siblings beyond this many standard errors.
APART = 2.0
#: Templates may be broadcast up to this many (some 50 MB); beyond it they are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Hosts whose fixed segments may be broadcast: a few kilobytes each.
BROADCAST_HOSTS = 20_000


def with_label(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``good``: true for clean text, false for text full of signs, null if short or unclear."""
    if "html" not in pages.columns:
        return pages.select("page_id", "url", F.lit(None).cast("boolean").alias("good"))
    shown = F.regexp_replace("html", r"(?is)<(script|style)\b.*?(?:</\1|\z)|<[^>]*>?|&#?\w+;", " ")
    letters, signs = (F.length(F.regexp_replace("shown", other, "")) for other in (r"\P{L}+", "[^#*$%|]+"))
    # A column for each step, so that each is worked out once.
    counted = (pages.select("page_id", "url", shown.alias("shown"))
               .select("page_id", "url", letters.alias("letters"), signs.alias("signs")))
    clear = F.when(F.col("signs") <= GOOD_SIGNS * F.col("letters"), True).when(
        F.col("signs") >= BAD_SIGNS * F.col("letters"), False)
    return counted.select("page_id", "url", F.when(F.col("letters") >= MIN_LETTERS, clear).alias("good"))


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (lower case) and ``path`` of ``url``; both empty for null or without '://'."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return pages.select("page_id", "url", "good", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
                        .alias("host"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))


def rule_of(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text (host and path), and its verdict; null where none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for domain, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule, verdict = F.when(fits, domain + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def fixed_segments(paths: DataFrame) -> DataFrame:
    """``host`` and ``fixed``: its segments (with their depth) that don't vary, at most 100 for each depth."""
    often = (paths.select("host", F.posexplode("segments").alias("depth", "segment")).groupBy("host", "depth", "segment")
             .agg(F.count("*").alias("n")).filter(F.col("n") >= FIXED_PAGES))
    pages = paths.groupBy("host").agg(F.count("*").alias("pages"))
    return (often.join(pages, "host").filter(F.col("n") >= FIXED_SHARE * F.col("pages"))
            .groupBy("host").agg(F.collect_list(F.struct("depth", "segment")).alias("fixed")))


def template_nodes() -> Column:
    """Hashes of the nodes on the way to a page's template: the root, its host, then segment by segment."""
    def known(segment: Column, depth: Column) -> Column:
        return F.array_contains(F.coalesce("fixed", F.array().cast("array<struct<depth:int,segment:string>>")),
                                F.struct(depth.alias("depth"), segment.alias("segment")))
    parts = F.transform("segments", lambda x, k: F.when(known(x, k), x).otherwise("*"))
    return F.aggregate(parts, F.array(F.lit(0).cast("long"), F.xxhash64("host")),
                       lambda above, part: F.array_append(above, F.xxhash64(F.element_at(above, -1), part)))


def template_purity(templates: DataFrame) -> DataFrame:
    """The smoothed share of good pages of each template, from counts ``good`` and ``n`` of known pages.

    ``nodes`` lead from the root to the template.  From the root down, a node's
    share is drawn towards that of the node above.  A branch that isn't significantly
    apart is merged: it takes the share above.  So does an only branch, which knows
    nothing that the node above doesn't.  Templates without known pages of their own get
    ``NEUTRAL_PURITY``.
    """
    known = templates.filter("n > 0")
    steps = known.select("nodes", "good", "n", F.posexplode("nodes").alias("depth", "node"))
    counts = steps.groupBy("node").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    ways = (steps.select("nodes", "depth", "node").join(counts, "node").groupBy("nodes")
            .agg(F.array_sort(F.collect_list(F.struct("depth", "good", "n"))).alias("way")))

    def down(above: Column, node: Column) -> Column:
        purity, good, n = above["purity"], node["good"], node["n"]
        apart = F.abs(good / n - purity) > APART * F.sqrt(purity * (1 - purity) / n)
        own = (good + PRIOR_PAGES * purity) / (n + PRIOR_PAGES)
        return F.struct(F.when(apart & (n < above["n"]), own).otherwise(purity).alias("purity"), n.alias("n"))
    root = F.col("way")[0]
    start = F.struct(((root["good"] + 1) / (root["n"] + 2)).alias("purity"), root["n"].alias("n"))
    found = ways.select("nodes", F.aggregate("way", start, down)["purity"].alias("purity"))
    return templates.select("nodes").join(found, "nodes", "left").select("nodes", F.coalesce("purity", F.lit(NEUTRAL_PURITY)).alias("purity"))


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` ('allow' or 'block') and ``purity`` for every page.

    Where no rule fits, ``rule`` is null and the page's template decides by its
    ``purity``, learned from the texts in ``html``, if there are any.  Pages without a host
    share one template.  Repeated rows each count and each give a row.
    """
    # The texts are judged once; what stays of them is one flag.
    parts = staged(with_parts(with_label(pages)), "url-parts")
    rule, says = rule_of(F.col("host"), F.col("path"), rules)
    segments = F.filter(F.split("path", "/+"), lambda x: x != "")
    ruled = parts.select("page_id", "host", "path", "good", rule.alias("rule"), says.alias("says"), segments.alias("segments"))
    fixed = staged(fixed_segments(ruled), "url-segments")
    ruled = (ruled.join(broadcast_if_small(fixed, fixed.count(), BROADCAST_HOSTS), "host", "left")
             .withColumn("nodes", template_nodes()).drop("fixed", "segments"))
    templates = staged(ruled.groupBy("nodes").agg(F.count_if("good").alias("good"), F.count("good").alias("n")), "url-templates")
    purity = staged(template_purity(templates), "url-purity")
    return (ruled.join(broadcast_if_small(purity, purity.count(), BROADCAST_ROWS), "nodes")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("says", F.when(F.col("purity") < MIN_PURITY, "block").otherwise("allow")).alias("verdict"),
                    "purity"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    return judge_urls(table(spark, tables, "pages"))
