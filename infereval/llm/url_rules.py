"""Allow and block rules on hosts and paths, matched by a sorted sweep.

A rule covers a host with all its subdomains, and all paths that start with the rule's. Written
with its host's labels reversed (``com.example./en/``), a rule is a prefix of the keys that it
covers, and those keys form one interval in sorted order; intervals of different rules are nested
or apart. So every rule carries the stack of rules around it, rules and addresses are sorted
together, and the last rule before an address has the innermost match in its stack. The sort is
cut into ranges, and each range starts with the last stack of the ranges before it, so that no
host, however common, has to fit in one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from infereval.llm.storage import stored
from infereval.session import shuffle_partitions


def url_host(url: str | Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str | Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: str | Column, pattern: str) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


def _reversed(labels: Column) -> Column:
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("."))


def _with_stacks(rules: DataFrame) -> DataFrame:
    """One row per distinct rule: its key, and all rules that cover it, outermost first."""
    unique = rules.select(
        F.coalesce("host", F.lit("")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict"
    ).groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    keyed = unique.select(
        F.concat(_reversed(F.split("host", r"\.")), "path").alias("key"),
        F.struct(
            (F.length("host") + F.length("path")).alias("size"),
            F.length("host").alias("host_size"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict"),
        ).alias("found"),
    )
    prefixes = keyed.select(
        "key", F.explode(F.transform(F.sequence(F.lit(1), F.length("key")), lambda n: F.substring("key", 1, n))).alias("outer")
    )
    outer = keyed.select(F.col("key").alias("outer"), F.struct("key", "found").alias("entry"))
    return prefixes.join(outer, "outer").groupBy("key").agg(F.array_sort(F.collect_list("entry")).alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, *, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` (else null) and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``; of equal rules the one with the
    alphabetically last verdict holds, so block wins over allow. Rules of equal length are decided
    by the longer host. A url that is null or has no ``://`` has an empty host and path. Pages
    without a rule get ``default``. Earlier columns of the four names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    addressed = pages.select(*kept, url_host(url).alias("host"), url_path(url).alias("path"))
    stacks = _with_stacks(rules)

    # An address is looked up once for every parent domain for which there are rules.
    labels = F.split("host", r"\.")
    parents = F.explode(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.slice(labels, n, F.size(labels)))
    )
    ruled = rules.select(_reversed(F.split(F.coalesce("host", F.lit("")), r"\.")).alias("domain")).distinct()
    probes = (
        addressed.select("host", "path").distinct()
        .select("host", "path", parents.alias("labels"))
        .select("host", "path", _reversed(F.col("labels")).alias("domain"))
        .join(ruled, "domain", "left_semi")
        .select(F.concat("domain", "path").alias("key"), "host", "path")
    )
    ranges = shuffle_partitions(pages.sparkSession)
    events = stacks.withColumn("is_probe", F.lit(0)).unionByName(
        probes.withColumn("is_probe", F.lit(1)), allowMissingColumns=True
    )
    swept = stored(
        events.repartitionByRange(ranges, "key", "is_probe").withColumn("range", F.spark_partition_id()), "url-sweep"
    )
    last = swept.where("is_probe = 0").groupBy("range").agg(F.max_by("stack", "key").alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    carried = (
        swept.select("range").distinct().join(last, "range", "left")
        .select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    )
    so_far = Window.partitionBy("range").orderBy("key", "is_probe").rowsBetween(Window.unboundedPreceding, 0)
    matched = (
        swept.withColumn("stack", F.last("stack", ignorenulls=True).over(so_far))
        .where("is_probe = 1")
        .join(carried, "range", "left")
        .withColumn("stack", F.coalesce("stack", "carried"))
        .withColumn("found", F.try_element_at(F.filter("stack", lambda entry: F.startswith(F.col("key"), entry["key"])), F.lit(-1))["found"])
        .where(F.col("found").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return addressed.join(matched, ["host", "path"], "left").select(
        *kept, "host", "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.lit(default)).alias("verdict"),
    )
