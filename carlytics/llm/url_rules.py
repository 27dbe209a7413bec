"""Allow and block rules for URLs, applied by a sorted sweep."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlytics.llm.words import UPPER

SLICES = 512  # sweeps that run side by side; each has all rules and a share of the URLs
RULE_SCHEMA = "host string, path string, verdict string"


def url_host_path(url: Column) -> Column:
    """Struct of `host` (A-Z lower-cased) and `path`, up to the query; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.char_length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.struct(
        F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")
    )


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host, a slash, which no host holds, and the path."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), path)


def _nested(rules: DataFrame) -> DataFrame:
    """Each rule's key with the stack of rules that are active from it on: itself and all around it."""
    keyed = rules.select(
        _key(_labels(F.col("host")), F.col("path")).alias("key"),
        F.struct((F.char_length("host") + F.char_length("path")).alias("length"), "host", "path", "verdict").alias("rule"),
    )
    keyed = keyed.groupBy("key").agg(F.max("rule").alias("rule"))
    heads = keyed.select("key", F.explode(F.sequence(F.lit(1), F.char_length("key"))).alias("n"))
    around = heads.select(F.col("key").alias("inner"), F.expr("left(key, n)").alias("key"))
    stacks = around.join(keyed, "key").groupBy("inner")
    return stacks.agg(F.collect_list(F.struct("key", "rule")).alias("stack")).withColumnRenamed("inner", "key")


def judge_urls(pages: DataFrame, rules: DataFrame | Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    `rules` have `host`, `path` and `verdict`. A rule fits its host and all
    subdomains where the path of the URL starts with its own. The longest is the
    one with most characters in host and path. Of rules that share host and path
    the alphabetically last verdict holds.

    With the host's labels reversed, a rule covers one interval of the sorted
    keys, and intervals are nested or apart. A URL has a key for its host and for
    each parent domain. The sweep passes rules and keys in order and carries the
    stack of rules that were active at the last rule; those of them that cover
    the key are its matches.

    Reads `page_id` and `url`. Returns one row per row of `pages`: `page_id`,
    `host`, `path`, `rule` (host and path, null if none fits) and `verdict`
    (`default` if none fits). A null URL, or one without `://`, has an empty host
    and path, which only a rule with an empty host and path fits.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), RULE_SCHEMA)
    parts = pages.select("page_id", url_host_path(F.col("url")).alias("at")).select("page_id", "at.host", "at.path")
    labels = _labels(F.col("host"))
    # Equal URLs are looked up once.
    lookups = (
        parts.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, 1, n))).alias("labels"))
        .select(_key(F.col("labels"), F.col("path")).alias("key"), F.struct("host", "path").alias("url"))
        .withColumn("slice", F.pmod(F.xxhash64("url"), F.lit(SLICES)))
    )
    starts = _nested(rules).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1)).cast("array<bigint>")))
    swept = lookups.unionByName(starts, allowMissingColumns=True)
    # Rules come before URLs with the same key.
    order = Window.partitionBy("slice").orderBy("key", F.col("url").isNotNull())
    active = F.last("stack", ignorenulls=True).over(order)
    covering = F.filter("active", lambda held: F.startswith(F.col("key"), held["key"]))
    matched = (
        swept.withColumn("active", active)
        .where("url is not null and active is not null")
        .select("url", F.array_max(F.transform(covering, lambda held: held["rule"])).alias("rule"))
        .where("rule is not null")
        .groupBy("url.host", "url.path")
        .agg(F.max("rule").alias("best"))
    )
    return parts.join(matched, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
