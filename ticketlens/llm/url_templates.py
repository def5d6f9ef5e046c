"""URL filters: rules for hosts and paths, and for all other URLs a tree of path templates that learns from labelled ones.

Each host has a tree of path segments. A segment that varies from page to page
(with a digit in it, or rare beside its siblings) becomes a wildcard. So does a
branch whose share of blocked pages can't be told from that of its siblings:
such branches are one template. What remains are few templates with many pages
each, and a template is rejected if most of its labelled pages are blocked.

Pages without a label count a little, with the share that the same path has on
all hosts. So a host without labels follows the others. Pages are counted
before anything is joined, and the tables that are joined hold counts only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import stored

ANY = "*"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host, which stands for its subdomains too, and the beginning of a path."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.prefix.partition("/")
        return ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + rest))


@dataclass(frozen=True)
class Settings:
    levels: int = 4  # path segments that templates tell apart
    least_share: float = 0.01  # of its siblings' pages that a segment needs for a branch of its own
    unlabelled: float = 0.2  # what a page without a label counts, beside 1 for others
    prior: float = 2.0  # labelled pages that the share of all pages counts as
    apart: float = 0.8  # how far apart the shares of two branches must be, for one page on each side; less for more pages


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, A to Z in lower case; empty without ``://`` and for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without ``://`` and for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``verdict`` and ``prefix`` of the longest rule that fits, or null."""
    longest = sorted(rules, key=lambda rule: -len(rule.prefix))
    none = F.lit(None).cast("struct<verdict:string,prefix:string>")
    return F.coalesce(*(F.when(r.fits(host, path), F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.prefix).alias("prefix"))) for r in longest), none)


def _shape(path: Column, levels: int) -> Column:
    """The first segments of a path, those with a digit as wildcards."""
    segments = F.slice(F.split(F.regexp_replace(path, "^/|/$", ""), "/"), 1, levels)
    return F.transform(segments, lambda s: F.when(F.rlike(s, F.lit("[0-9]")), ANY).otherwise(s))


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in ("pages", "seen", "blocked")))


def _grown(rows: DataFrame, level: int, s: Settings) -> DataFrame:
    """``rows`` with their ``template`` longer by one segment, or by a wildcard."""
    rows = rows.withColumn("segment", F.coalesce(F.try_element_at("shape", F.lit(level + 1)), F.lit("")))
    branches = _sums(rows, "host", "template", "segment")
    stems = _sums(branches, "host", "template").withColumnsRenamed({c: f"all_{c}" for c in ("pages", "seen", "blocked")})
    branches = branches.join(stems, ["host", "template"])
    others = F.col("all_seen") - F.col("seen")
    gap = F.abs(F.col("blocked") / F.col("seen") - (F.col("all_blocked") - F.col("blocked")) / others)
    differs = (others > 1e-9) & (gap > s.apart * (1 / F.sqrt("seen") + 1 / F.sqrt(others)))
    own = (F.col("segment") == "") | ((F.col("pages") >= s.least_share * F.col("all_pages")) & differs)
    branches = branches.select("host", "template", "segment", F.when(own, F.col("segment")).otherwise(ANY).alias("branch"))
    grown = rows.join(branches, ["host", "template", "segment"])
    longer = F.when(F.size("shape") > level, F.concat_ws("/", "template", "branch")).otherwise(F.col("template"))
    return stored(grown.select("host", "shape", "pages", "seen", "blocked", longer.alias("template")), "url_templates")


def templates(labelled: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``template`` and ``blocked_share`` of every ``host`` and ``shape`` in a table of (``host``, ``shape``, ``is_blocked``), which is null without a label."""
    s = settings
    label = F.col("is_blocked").cast("double")
    rows = stored(
        labelled.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count(label).alias("labels"), F.coalesce(F.sum(label), F.lit(0.0)).alias("blocked")),
        "url_shapes",
    )
    labels, blocked = rows.agg(F.sum("labels"), F.sum("blocked")).first()
    overall = F.lit(blocked / labels if labels else 0.0)  # without any label nothing is rejected
    everywhere = rows.groupBy("shape").agg(((F.sum("blocked") + s.prior * overall) / (F.sum("labels") + s.prior)).alias("elsewhere"))
    rows = rows.join(everywhere, "shape")
    guessed = s.unlabelled * (F.col("pages") - F.col("labels"))
    rows = rows.select("host", "shape", "pages", (F.col("labels") + guessed).alias("seen"), (F.col("blocked") + guessed * F.col("elsewhere")).alias("blocked"), F.lit("").alias("template"))
    for level in range(s.levels):
        rows = _grown(rows, level, s)
    shares = _sums(rows, "host", "template").select("host", "template", ((F.col("blocked") + s.prior * overall) / (F.col("seen") + s.prior)).alias("blocked_share"))
    return rows.join(shares, ["host", "template"]).select("host", "shape", "template", "blocked_share")


def judged(urls: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", label_col: str | None = None, settings: Settings = Settings()) -> DataFrame:
    """Per row of ``urls``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``), ``template`` and ``blocked_share``.

    The longest rule that fits decides; ``rule`` is null where none does, and the template's share of blocked pages decides.
    Labels are what the rules say, and ``label_col`` (true for blocked) where they
    say nothing. A null URL or one without ``://`` has an empty host and path,
    and is judged like any other.
    """
    rows = urls.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), (F.col(label_col) if label_col else F.lit(None)).cast("boolean").alias("label"))
    rows = rows.withColumns({"rule": rule_for(F.col("host"), F.col("path"), rules), "shape": _shape(F.col("path"), settings.levels)})
    known = templates(rows.select("host", "shape", F.coalesce(F.col("rule.verdict") == "block", "label").alias("is_blocked")), settings)
    learned = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return rows.join(known, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.prefix").alias("rule"), F.coalesce("rule.verdict", learned).alias("verdict"), "template", "blocked_share"
    )
