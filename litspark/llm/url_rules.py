"""Judge URLs by a list of host and path rules.

Each URL yields a few possible rule texts: its host's last labels with a start of its path, in
the shapes that the list has. A blocked Bloom filter, one 64-bit block to each hash, passes
those that may be listed, and a hash join with the list removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Blocks of the Bloom filter; only those in use are stored.
BLOCKS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty without ``://``."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), path


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits of a key's block."""
    h = F.xxhash64(key, F.lit(1))
    bits = [F.expr("1L")] * 4
    marks = [F.call_function("shiftleft", one, F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")) for i, one in enumerate(bits)]
    return marks[0].bitwiseOR(marks[1]).bitwiseOR(marks[2]).bitwiseOR(marks[3])


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule and verdict for each row's ``url``.

    ``rules`` has host (lower case), path and verdict. A rule fits its host and all subdomains
    if the URL's path starts with the rule's; the longest rule wins, the least verdict between
    equal ones. Without a rule, rule is null and the verdict is ``default``. Columns of
    ``pages`` named like a new one are replaced.
    """
    listed = (rules.where("host is not null and path is not null")
              .groupBy(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("start"))
              .agg(F.min("verdict").alias("verdict")))
    # At most 127 labels, as host names allow, times the lengths of listed paths.
    shapes = listed.select("labels", "start").distinct().collect()
    host, path = host_and_path(F.col("url"))
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})

    def candidate(labels: int, start: int) -> Column:
        fits = (F.size(F.split("host", r"\.", labels + 1)) >= labels) & (F.length("path") >= start)
        return F.when(fits, F.struct(F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, start)).alias("rule"),
                                     F.lit(labels).alias("labels"), F.lit(start).alias("start")))

    if not shapes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    probes = (pages.select("host", "path").distinct().withColumn("probe", F.explode(F.array(*[candidate(*s) for s in shapes])))
              .where("probe is not null").select("host", "path", "probe.*"))
    blocks = listed.groupBy(_block(F.col("rule")).alias("block")).agg(F.bit_or(_bits(F.col("rule"))).alias("bits"))
    possible = (probes.withColumn("block", _block(F.col("rule"))).join(blocks, "block")
                .where(F.col("bits").bitwiseAND(_bits(F.col("rule"))) == _bits(F.col("rule"))).drop("block", "bits"))
    best = (possible.join(listed, ["rule", "labels", "start"])
            .groupBy("host", "path").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "labels")).alias("best")))
    return (pages.join(best, ["host", "path"], "left")
            .select(*pages.columns, F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
