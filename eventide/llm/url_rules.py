"""Allow and block rules for urls, joined by a sorted sweep.

A rule names a host and a path prefix and covers the host with all its
subdomains. Writing host labels in reverse (``com example www``) makes every
rule host a key prefix, so it covers one interval of the sorted keys, and
intervals nest. Urls and rules are range-partitioned and sorted together. The
sweep keeps the stack of rules open at each place: the last rule at or before
a url has every rule that can cover the url in its own stack, because an
interval that holds both holds the rule's interval as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide import workspace
from eventide.llm.tables import ascii_lower, read_table

# Crawl rules: (host, path prefix, verdict).
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT_VERDICT = "allow"


def url_host(url: Column) -> Column:
    """Host of a url, A-Z lower-cased; empty for null or without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url up to the query or fragment; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\.", -1))


def interval_key(labels: Column) -> Column:
    """Sort key of reversed labels; a host's key is a prefix of the keys of
    its subdomains and of no other host."""
    return F.concat(F.array_join(labels, "\0"), F.lit("\0"))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """For each rule host: its key and the stack of rules whose host encloses
    it, its own rules included."""
    own = rules.select(
        interval_key(reversed_labels(F.col("host"))).alias("key"),
        F.struct("host", "path", "verdict").alias("rule"),
    )
    labels = reversed_labels(F.col("host"))
    enclosing = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: interval_key(F.slice(labels, F.lit(1), i)))
    inner = rules.select("host").distinct().select(interval_key(labels).alias("inner"), F.explode(enclosing).alias("key"))
    return inner.join(own, "key").groupBy(F.col("inner").alias("key")).agg(F.collect_set("rule").alias("stack"))


def judge_urls(
    spark: SparkSession, pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
    default: str = DEFAULT_VERDICT,
) -> DataFrame:
    """Host, path, deciding rule and verdict of every url.

    ``rules`` has host, path and verdict. Of the rules that fit, the longest
    ``host + path`` decides; on equal length the longer host, then ``block``.
    Without a fitting rule the verdict is ``default`` and the rule is null.
    A null url, or one without ``://``, has an empty host and path. Every input
    row gives one row, repeated rows and null ids included; other columns are
    ignored. Rules with a null host, path or verdict are ignored.
    """
    clean = rules.select(ascii_lower(F.col("host")).alias("host"), "path", "verdict").dropna()
    points = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    points = points.withColumn("key", interval_key(reversed_labels(F.col("host")))).withColumn("is_url", F.lit(1))
    starts = rule_stacks(clean).withColumn("is_url", F.lit(0))
    events = starts.unionByName(points, allowMissingColumns=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id and path split a host that holds a large share of the urls.
    ranged = events.repartitionByRange(parts, "key", "is_url", "id", "path").withColumn("part", F.spark_partition_id())
    swept = workspace.materialize(ranged, spark, "url-sweep")

    # The stack that is open where each part begins: one row per part.
    ends = swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("is_url") == 0, F.col("key"))).alias("stack"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    opening = ends.select("part", F.last("stack", ignorenulls=True).over(before).alias("opening"))

    sweep = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    placed = swept.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).filter("is_url = 1")
    placed = placed.join(F.broadcast(opening), "part", "left").withColumn("open", F.coalesce("open", "opening"))

    host, path = F.col("host"), F.col("path")
    fitting = F.filter("open", lambda r: (
        ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))) & F.startswith(path, r["path"])
    ))
    ranked = F.transform(fitting, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("length"), F.length(r["host"]).alias("host_length"),
        r["verdict"].alias("verdict"), F.concat(r["host"], r["path"]).alias("rule"),
    ))
    best = F.array_max(ranked)
    return placed.withColumn("best", best).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def judge_crawled_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the crawl rules."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judge_urls(spark, read_table(spark, tables_dir, "pages"), rules)


# The same result by testing every rule against every url.
JUDGED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         coalesce(CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) END, '') AS rest
  FROM pages
), split AS (
  SELECT page_id,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
  FROM parts
), rules(rule_host, rule_path, verdict) AS (
  VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
         ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), fits AS (
  SELECT s.page_id, arg_max(r.rule_host || r.rule_path, length(r.rule_host || r.rule_path)) AS rule,
         arg_max(r.verdict, length(r.rule_host || r.rule_path)) AS verdict
  FROM split s JOIN rules r
    ON (s.host = r.rule_host OR ends_with(s.host, '.' || r.rule_host)) AND starts_with(s.path, r.rule_path)
  GROUP BY s.page_id
)
SELECT s.page_id, s.host, s.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM split s LEFT JOIN fits f USING (page_id)
"""
