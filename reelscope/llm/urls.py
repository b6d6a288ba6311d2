"""Allow or block pages by URL, with rules that are looked up by their rarest word.

A rule is text over host and path: ``example.org/news/`` fits that site and its
subdomains where the path starts so, and ``example.org`` all of it; ``*`` stands
for any characters and ``^`` for a separator, the start or the end. Each rule is
filed under the word in it that fewest URLs contain. The words of a URL fetch its
candidate rules, and only those run their regular expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.frames import broadcast_up_to, written
from reelscope.sources.tables import read_table

#: Rules and verdicts for the sites of a crawl.
SITE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
#: Words that mark pages not worth reading, wherever they stand in a URL.
JUNK_WORDS = ["ads", "adult", "bets", "casino", "escort", "jackpot", "payday", "pills", "poker", "porn", "spam", "torrent", "warez", "xxx"]
#: Filed rules (about 200 bytes each) that are broadcast to the URLs.
BROADCAST_RULES = 500_000

_WORD = "[A-Za-z0-9]+"
# Words of a rule that must stand in a fitting URL as a whole: no wildcard or open end touches them.
_WHOLE_WORD = "(?<![*A-Za-z0-9])[A-Za-z0-9]+(?![*A-Za-z0-9]|$)"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host's ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(text: Column, pattern: str) -> Column:
    """The distinct words of a text, and the empty one, under which rules without a whole word are filed."""
    return F.array_union(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)))


def compiled_rules(rules: DataFrame) -> DataFrame:
    """``rules`` (``rule``, ``verdict``) with the ``pattern`` that runs over host and path, and the whole ``words`` in it."""
    site = ~F.col("rule").contains("/") & ~F.col("rule").contains("*")
    literal = F.regexp_replace("rule", r"([\\.+?()\[\]{}|$])", r"\\$1")
    body = F.replace(F.replace(literal, F.lit("^"), F.lit("(?:^|$|[^A-Za-z0-9])")), F.lit("*"), F.lit(".*"))
    start = F.when(F.col("rule").rlike(r"\A[*^]"), F.lit("(?s)")).otherwise(F.lit(r"(?s)\A(?:[^/]*\.)?"))
    end = F.when(site, F.lit("(?:/|$)")).otherwise(F.lit(""))
    closed = F.when(site, F.concat("rule", F.lit("/"))).otherwise(F.col("rule"))
    return rules.select("*", F.concat(start, body, end).alias("pattern"), _words(closed, _WHOLE_WORD).alias("words"))


def filed_by_rarest_word(rules: DataFrame, url_words: DataFrame) -> DataFrame:
    """Each compiled rule with the one of its ``words`` that fewest rows of ``url_words`` (``word``) hold."""
    entries = rules.select("*", F.explode("words").alias("word"))
    used = broadcast_up_to(entries.select("word").distinct(), BROADCAST_RULES)
    uses = url_words.join(used, "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses"))
    # A word that no URL holds is the rarest; the empty one, which all hold, comes last.
    order = F.struct(F.col("word") == "", F.coalesce("uses", F.lit(0)), "word")
    found = entries.join(uses, "word", "left").groupBy("rule", "verdict", "site", "pattern")
    return found.agg(F.min_by("word", order).alias("word"))


def judge_urls(pages: DataFrame, site_rules: DataFrame, patterns: DataFrame, default: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``) with the ``verdict`` on its URL.

    The longest fitting rule of ``site_rules`` (``rule``, ``verdict``) decides
    and is returned as ``rule``; without one the longest of ``patterns``,
    returned as ``pattern``; else ``default``. Of equal length the rule last
    in code-point order wins. A NULL URL has an empty host and path. Repeated
    rows are judged alike; other columns of ``pages`` are ignored.
    """
    # Copies of a row stay with the partition that read them, so that no later task gets them all.
    split = pages.select("page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"), F.spark_partition_id().alias("part"))
    address = F.concat("host", "path")
    # One word that no rule has counts the row itself; it varies, so that a join by word can spread it.
    own = F.concat(F.lit(" "), F.pmod(F.xxhash64("page_id", "url"), F.lit(10_000)))
    words = split.select("*", F.explode(F.concat(F.array(own), _words(address, _WORD))).alias("word"))

    rules = site_rules.select("rule", "verdict", F.lit(True).alias("site")).union(patterns.select("rule", "verdict", F.lit(False)))
    filed = written(filed_by_rarest_word(compiled_rules(rules.where("rule != ''")), words.select("word")), "url-rules")
    judged = words.join(broadcast_up_to(filed, BROADCAST_RULES), "word", "left")
    rule = F.when(F.rlike(address, F.col("pattern")), F.struct("site", F.length("rule").alias("length"), "rule", "verdict"))
    best = judged.groupBy("page_id", "url", "host", "path", "part").agg(
        F.max(rule).alias("best"), F.count_if(F.col("word").startswith(" ")).cast("int").alias("copies")
    )
    return best.select(
        "page_id",
        "url",
        "host",
        "path",
        F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"),
    ).drop("copy")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by the rules of its site, else by junk words in its URL."""
    rules = spark.createDataFrame(SITE_RULES, "rule string, verdict string")
    patterns = spark.createDataFrame([(f"*^{word}^", "block") for word in JUNK_WORDS], "rule string, verdict string")
    found = judge_urls(read_table(spark, data_dir, "pages"), rules, patterns)
    return found.select("page_id", "host", "path", "rule", "verdict", "pattern")
