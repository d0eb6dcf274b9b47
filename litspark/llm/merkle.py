"""A Merkle tree over a table, and a proof for every row.

Each row is a leaf. The leaves of a part (one language, say) are sorted, and every run of eight
neighbours is hashed into a node of the next level until one node is left, the part's subroot.
The subroots are hashed in the same way into the root, which stands for the whole table.

To check rows that came back from elsewhere, a recursive query climbs from every leaf to the
root: at each level it puts the row's hash between its stored siblings and hashes the run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.numbering import numbered
from litspark.llm.scratch import stored

#: Nodes that are hashed together.
RUN = 8
#: Leaves that meet one copy of a node while climbing. Nodes above more leaves are copied.
LEAVES_PER_COPY = 4096

CLIMB = """
WITH RECURSIVE climb (leaf_key, node, copy, folded, siblings, subroot, level) AS (
    SELECT leaf_key, parent, copy, folded, siblings, CAST(NULL AS STRING), 0 FROM {leaves}
    UNION ALL
    SELECT c.leaf_key, n.parent, pmod(xxhash64(c.leaf_key), n.parent_copies),
           unhex(sha2(concat(n.before, lower(hex(c.folded)), n.after), 256)),
           unhex(concat(n.before, n.after)), n.subroot, c.level + 1
    FROM climb c JOIN {nodes} n ON c.node = n.node AND c.copy = n.copy
)
SELECT * FROM climb LIMIT ALL
"""


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and the value; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _linked(runs: DataFrame) -> DataFrame:
    """The members of runs, each with its parent and the hashes before and after its own."""
    digests = F.col("run.digest")
    member = runs.select(F.col("node").alias("parent"), _copies(F.col("leaves")).alias("parent_copies"), digests.alias("digests"), F.posexplode("run"))
    return member.select("parent", "parent_copies", "col.*",
                         F.array_join(F.slice("digests", F.lit(1), F.col("pos")), "").alias("before"),
                         F.array_join(F.slice("digests", F.col("pos") + 2, F.lit(RUN)), "").alias("after"))


def _copies(leaves: Column) -> Column:
    return F.ceil(leaves / LEAVES_PER_COPY)


def _built(level: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame, int]:
    """The runs of each level above ``level``, the top nodes of all parts, and the height reached.

    ``level`` has part, position, size (nodes of the part), node, digest, received and leaves.
    """
    runs, tops = [], [level.where("size = 1")]
    while not (rest := level.where("size > 1")).isEmpty():
        height += 1
        run = (rest.groupBy("part", "size", F.expr(f"position div {RUN}").alias("position"))
               .agg(F.sort_array(F.collect_list(F.struct("position", "node", "digest", "received", "leaves"))).alias("run"), F.sum("leaves").alias("leaves")))
        # Level and row make the number of a node unique; it is written at once and read from there.
        run = stored(run.withColumn("node", F.shiftleft(F.monotonically_increasing_id(), 6) + height))
        runs.append(run)
        level = run.select("part", "position", F.ceil(F.col("size") / RUN).alias("size"), "node", F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
                           F.lit(None).cast("string").alias("received"), "leaves")
        tops.append(level.where("size = 1"))
    return runs, reduce(DataFrame.unionByName, tops), height


def verified_rows(rows: DataFrame, columns: list[str], part: str, key: str, received: dict[str, Column] | None = None) -> DataFrame:
    """The Merkle proof of each row, and whether the row as received still leads to the root.

    ``columns`` are hashed, in this order. Each value of ``part`` (null is one) has a subtree
    whose leaves are sorted by ``key``; rows with equal or null keys are sorted by their hash.
    ``received`` gives the columns that came back, as expressions over ``rows``; without it,
    the rows are checked as they are. Returns ``key``, leaf, subroot, root, proof_sha256
    (hash of all siblings from the leaf upwards), folded_root and verified. An empty table gives
    an empty result.
    """
    again = received or {}
    leaves = rows.select(F.col(part).alias("part"), F.col(key).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"),
                         row_digest([again.get(c, F.col(c)) for c in columns]).alias("received"))
    leaves = numbered(leaves, ["part"], [F.col("id").asc_nulls_first(), F.col("digest"), F.col("received")])
    leaves = stored(leaves.withColumn("node", F.shiftleft(F.monotonically_increasing_id(), 6)).withColumn("leaves", F.lit(1).cast("long")))

    parts, subroots, height = _built(leaves.drop("id"), 0)
    subroots = numbered(subroots.select("part", "node", "digest", "received", "leaves"), [], [F.col("part").asc_nulls_first()])
    upper, root, _ = _built(subroots.withColumn("part", F.lit("")), height)
    root = F.lit(next((r.digest for r in root.select("digest").collect()), None))

    none = F.lit(None).cast("string")
    inner = [_linked(run).withColumn("subroot", none) for run in parts[1:]]
    inner += [_linked(run).withColumn("subroot", F.col("digest") if i == 0 else none) for i, run in enumerate(upper)]
    first = leaves.where("size = 1").select(F.col("node").alias("leaf_key"), F.col("node").alias("parent"), F.lit(0).cast("long").alias("copy"),
                                            F.unhex("received").alias("folded"), F.lit(b"").alias("siblings"))
    if parts:
        first = first.unionByName(_linked(parts[0]).select(
            F.col("node").alias("leaf_key"), "parent", F.lit(0).cast("long").alias("copy"),
            F.unhex(F.sha2(F.concat("before", "received", "after"), 256)).alias("folded"), F.unhex(F.concat("before", "after")).alias("siblings")))
    if inner:
        nodes = stored(reduce(DataFrame.unionByName, inner).select(
            "node", F.explode(F.sequence(F.lit(0).cast("long"), _copies(F.col("leaves")) - 1)).alias("copy"), "parent", "parent_copies", "before", "after", "subroot"))
        climb = rows.sparkSession.sql(CLIMB, leaves=first, nodes=nodes)
    else:
        climb = first.select("*", none.alias("subroot"), F.lit(0).alias("level"))
    steps = F.sort_array(F.collect_list(F.struct("level", "siblings")))
    proofs = climb.groupBy("leaf_key").agg(
        F.sha2(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(s["siblings"]))), ""), 256).alias("proof_sha256"),
        F.lower(F.hex(F.max_by("folded", "level"))).alias("folded_root"), F.max("subroot").alias("subroot"))
    return leaves.join(proofs, leaves["node"] == proofs["leaf_key"]).select(
        F.col("id").alias(key), F.col("digest").alias("leaf"), F.coalesce("subroot", root).alias("subroot"), root.alias("root"),
        "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
