"""Allow or block pages by url, with rules indexed by their rarest word.

A rule is a regular expression over ``host + path`` that carries the literal
words a matching url must contain.  The rules are indexed by whichever of their
words is rarest among the urls at hand; each url looks up its own words in that
index and runs only the expressions it finds there.  A rule without any certain
word is tried on every url.

Two kinds of rules exist.  Site rules (``Rule.site("example.org/es/", "block")``)
fit a host with its subdomains and a path prefix; the longest one that fits
decides.  Pattern rules decide urls that no site rule fits: one blocking pattern
is enough to block.  Everything else is allowed.

Null urls and texts without ``://`` have an empty host and path, and are allowed.
Repeated urls and page ids keep all their rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``words``: lower-case words that stand whole in every url that fits."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    is_site: bool

    @staticmethod
    def site(name: str, verdict: str) -> Rule:
        """Fits ``host/path...`` on the host itself and all its subdomains."""
        quoted = name.replace("\\E", "\\E\\\\E\\Q")
        words = re.split("[^a-z0-9]+", name.lower())
        return Rule(name, verdict, f"^(?:[^/]*\\.)?\\Q{quoted}\\E", tuple(filter(None, words[:-1])), True)

    @staticmethod
    def blocking(pattern: str, *words: str) -> Rule:
        """Blocks urls whose host and path hold ``pattern``."""
        return Rule(pattern, "block", pattern, words, False)


#: Spam and adult sites, and pages without prose.
DEFAULT_PATTERNS = (
    Rule.blocking(r"(?i)^[^/]*\b(cheap|buy|discount)-pills\b", "pills"),
    *(Rule.blocking(rf"(?i)^[^/]*\b{word}\b", word) for word in
      ("cheappills", "buypills", "discountpills", "casino", "porn", "xxx")),
    *(Rule.blocking(rf"(?i)/{word}(/|$|\.)", word) for word in ("login", "signin", "cart", "checkout")),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?`` or ``#``, in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    """Distinct words of an address, and the empty word that every url has."""
    return F.array_distinct(F.concat(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+"), F.array(F.lit(""))))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """The pages with ``host``, ``path``, ``rule`` (the deciding site rule or null),
    ``pattern`` (the deciding pattern or null) and ``verdict``; columns of those
    names in ``pages`` are replaced."""
    spark = pages.sparkSession
    added = ["host", "path", "rule", "pattern", "verdict"]
    pages = pages.drop(*(c for c in added if c != url))
    pages = pages.withColumns({"host": url_host(pages[url]), "path": url_path(pages[url])})
    addresses = pages.select(F.concat("host", "path").alias("_address")).distinct()
    words = addresses.select("_address", F.explode(_words(F.col("_address"))).alias("_word"))

    listed = spark.createDataFrame(
        [(i, r.name, r.verdict, r.pattern, r.is_site, list(r.words) or [""]) for i, r in enumerate(rules)],
        "id int, name string, verdict string, regex string, is_site boolean, words array<string>")
    wanted = listed.select("id", F.explode("words").alias("_word"))
    frequency = (words.join(wanted.select("_word").distinct(), "_word", "left_semi")
                 .groupBy("_word").agg(F.count(F.lit(1)).alias("urls")))
    rarest = (wanted.join(frequency, "_word", "left").groupBy("id")
              .agg(F.min_by("_word", F.struct(F.coalesce("urls", F.lit(0)), "_word")).alias("_word")))
    index = listed.join(rarest, "id").drop("words")

    fits = words.join(index, "_word").filter(F.regexp_like("_address", F.col("regex")))
    order = F.struct("is_site", F.length("name"), -F.col("id"))
    # From a written table, Spark can split the join where many pages share an address.
    best = saved(fits.groupBy("_address")
                 .agg(F.max_by(F.struct("name", "verdict", "is_site"), order).alias("_best")), "judged_addresses")
    return (pages.withColumn("_address", F.concat("host", "path")).join(best.hint("merge"), "_address", "left")
            .withColumns({
                "rule": F.when(F.col("_best.is_site"), F.col("_best.name")),
                "pattern": F.when(~F.col("_best.is_site"), F.col("_best.name")),
                "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
            .drop("_address", "_best"))
