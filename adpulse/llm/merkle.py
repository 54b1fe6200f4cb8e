"""Merkle manifest of a dataset: one root hash vouches for every row, and each row can prove its part in it.

Each row is hashed to a leaf.  The leaves of a group (a language, say) form a tree in
which every two consecutive nodes are hashed together, level by level, up to the group's
subroot; a last node without a partner is hashed alone.  The subroots, in group order,
form a tree of the same kind up to the root.

The levels are stored as rows, each linked to its parent.  To check a row, a recursive
query climbs from its leaf along these links.  It appends the siblings on the way and
folds the received row's hash with them; the row is as it was if that gives the root.

A link spans ``stride`` levels and holds the siblings of all of them.  A billion rows
then take four rounds of the recursive query and not thirty.  One level to a link gives
the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from adpulse.session import checkpointed, new_work_dir

STRIDE = 12  # levels to a link; 2 ** STRIDE nodes are hashed together

_STEPS = "array<struct<before:string,after:string>>"

# ``steps`` has the sibling before and after each node on the way to the parent, '' where there is none.
# Digests are carried as bytes and hashed as hex text: Spark deals out all rows anew after each round.
_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT id, unhex(leaf) AS leaf, CAST(NULL AS BINARY) AS subroot, CAST(NULL AS BINARY) AS root, parent,
         unhex(aggregate(steps, coalesce(received, leaf), (hash, s) -> sha2(concat(s.before, hash, s.after), 256))) AS folded,
         unhex(array_join(transform(steps, s -> concat(s.before, s.after)), '')) AS siblings
  FROM leaves
  UNION ALL
  SELECT c.id, c.leaf, if(n.is_subroot, unhex(n.hash), c.subroot), if(n.parent IS NULL, unhex(n.hash), NULL), n.parent,
         unhex(aggregate(n.steps, lower(hex(c.folded)), (hash, s) -> sha2(concat(s.before, hash, s.after), 256))),
         concat(c.siblings, unhex(array_join(transform(n.steps, s -> concat(s.before, s.after)), '')))
  FROM climb c JOIN nodes n ON c.parent = n.node
)
SELECT id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(root)) AS root,
       sha2(lower(hex(siblings)), 256) AS proof_sha256, lower(hex(folded)) AS folded_root, folded = root AS verified
FROM climb WHERE parent IS NULL
"""


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over the columns in order: ``-`` for NULL, else the length in bytes, a colon and the text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def positions(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``tree`` (a number for each group, ascending with it), ``n`` (its rows) and ``i`` (the row's place, from 0).

    NULL groups come first.  All rows are sorted together, so a large group is spread over many tasks.
    """
    in_order = rows.orderBy(F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order])
    # The number has the partition in its upper bits and the place in it in the lower 33.
    tagged = checkpointed(in_order.withColumn("_id", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_id", 33))
    runs = tagged.groupBy("_part", group).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    sizes = runs.groupBy("_part").agg(F.sum("_rows").alias("_rows")).select(
        "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.shiftleft("_part", 33)).alias("_shift"))
    runs = runs.join(sizes, "_part")
    groups = runs.groupBy(F.col(group).alias("_group")).agg(
        F.min(F.col("_first") + F.col("_shift")).alias("tree"), F.sum("_rows").alias("n"))
    places = runs.join(groups, F.col(group).eqNullSafe(F.col("_group"))).select(
        F.col("_part").alias("_place"), "_group", "_shift", "tree", "n")
    return tagged.join(places, (F.col("_part") == F.col("_place")) & F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        "i", F.col("_id") + F.col("_shift") - F.col("tree")).drop("_id", "_part", "_place", "_group", "_shift")


def _above(hashes: Column) -> Column:
    """The next level: every two consecutive hashes become one."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda k: F.sha2(F.concat(F.get(hashes, 2 * k), F.coalesce(F.get(hashes, 2 * k + 1), F.lit(""))), 256))


def _steps(levels: Column, place: Column, height: Column) -> Column:
    """Siblings of the node at ``place`` and of the nodes above it, as ``before`` and ``after``."""
    def step(_, level):
        at = F.floor(place / F.pow(F.lit(2), level)).cast("int")
        odd = at % 2 == 1
        sibling = F.coalesce(F.get(F.get(levels, level), F.when(odd, at - 1).otherwise(at + 1)), F.lit(""))
        return F.struct(F.when(odd, sibling).otherwise("").alias("before"), F.when(odd, F.lit("")).otherwise(sibling).alias("after"))

    return F.transform(F.array_repeat(F.lit(0), height), step)


def _stretch(nodes: DataFrame, keep: list[str], depth: int, stride: int) -> tuple[DataFrame, DataFrame]:
    """Links the nodes of each tree to those ``stride`` levels up, or to its top if that is nearer.

    Takes ``tree``, ``n``, ``i``, ``hash`` and the columns ``keep``.  Returns the nodes with
    ``parent`` and ``steps``, and the parents as the next nodes.
    """
    width = 1 << stride
    last = F.col("n") <= width
    levels_left = F.when(F.col("n") == 1, 0).otherwise(F.length(F.bin(F.col("n") - 1)))
    blocks = nodes.groupBy("tree", "n", F.floor(F.col("i") / width).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("i", "hash", *keep))).alias("members"))  # at most 2 ** stride
    blocks = blocks.withColumns({
        "height": F.when(last, levels_left).otherwise(stride).cast("int"),
        "node": F.concat_ws("/", "tree", F.when(last, F.lit("top")).otherwise(F.concat_ws("/", F.lit(depth), "block")))})
    blocks = checkpointed(blocks.withColumn("levels", F.aggregate(
        F.array_repeat(F.lit(0), F.col("height")), F.array(F.col("members.hash")),
        lambda levels, _: F.concat(levels, F.array(_above(F.element_at(levels, -1)))))))
    linked = blocks.select(F.col("node").alias("parent"), F.explode(F.transform("members", lambda m, k: F.struct(
        m.alias("m"), _steps(F.col("levels"), k, F.col("height")).alias("steps")))).alias("x"))
    parents = blocks.select("tree", F.ceil(F.col("n") / width).alias("n"), F.col("block").alias("i"),
                            F.get(F.element_at("levels", -1), F.lit(0)).alias("hash"), "node")
    return linked.select("parent", "x.steps", "x.m.hash", *[f"x.m.{c}" for c in keep]), parents


def _links(nodes: DataFrame, stride: int) -> tuple[list[DataFrame], DataFrame]:
    """Links of all ``nodes`` up to the tops of their trees, and the tops."""
    links, tops, depth = [], [], 1
    while True:
        is_top = F.col("node").endswith("/top")
        tops.append(nodes.where(is_top))
        nodes = nodes.where(~is_top)
        if nodes.isEmpty():
            return links, reduce(DataFrame.unionByName, tops)
        linked, nodes = _stretch(nodes, ["node"], depth, stride)
        links.append(linked)
        depth += 1


def build(leaves: DataFrame, folder: str, stride: int = STRIDE) -> None:
    """Stores the trees over ``leaves`` as tables ``leaves`` and ``nodes`` in ``folder``.

    ``leaves`` has ``id``, ``group``, ``leaf`` (its hash) and ``received`` (the hash to check in
    its place, NULL if the same).  A group's rows are ordered by id, those that share one by hash.
    """
    placed = positions(checkpointed(leaves), "group", ["id", "leaf"]).withColumnRenamed("leaf", "hash")
    linked, nodes = _stretch(placed, ["id", "received"], 0, stride)
    linked.withColumnRenamed("hash", "leaf").write.option("compression", "zstd").parquet(f"{folder}/leaves")
    inner, subroots = _links(nodes, stride)
    groups = positions(subroots.select("hash", "node", F.col("tree").alias("order"), F.lit("groups").alias("group")), "group", ["order"])
    top, nodes = _stretch(groups.withColumn("tree", F.lit("groups")), ["node"], 0, stride)
    upper, root = _links(nodes, stride)
    root = root.select("node", F.lit(None).cast("string").alias("parent"), "hash", F.array().cast(_STEPS).alias("steps"))
    below = reduce(DataFrame.unionByName, [*inner, *upper, root])
    below.withColumn("is_subroot", F.lit(False)).unionByName(top.withColumn("is_subroot", F.lit(True))).write.parquet(f"{folder}/nodes")


def climb(spark: SparkSession, folder: str) -> DataFrame:
    """For each stored leaf ``subroot``, ``root``, ``proof_sha256`` (over its siblings), ``folded_root`` and ``verified``."""
    session = spark.newSession()  # of its own, as only this query may exceed the usual rows of a recursive one
    session.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    for table in ("leaves", "nodes"):
        session.read.parquet(f"{folder}/{table}").createOrReplaceTempView(table)
    session.sql(_CLIMB).write.parquet(f"{folder}/proofs")
    return spark.read.parquet(f"{folder}/proofs")


def verify(docs: DataFrame, fields: list[str], received: dict[str, str], id_col: str = "doc_id", group_col: str = "lang",
           stride: int = STRIDE) -> DataFrame:
    """Builds the manifest of ``docs`` and checks the rows as received against it; one row per row of ``docs``.

    Leaves are hashed over ``fields``.  ``received`` names the column that holds the received
    value of a field, for those that may have changed.  NULL ids, groups and fields count as
    values of their own.  No rows give an empty result.
    """
    arrived = [F.col(received.get(f, f)) for f in fields]
    changed = F.lit(False)
    for field, other in received.items():
        changed = changed | ~F.col(field).eqNullSafe(F.col(other))
    leaves = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), row_hash([F.col(f) for f in fields]).alias("leaf"),
                         F.when(changed, row_hash(arrived)).alias("received"))
    folder = new_work_dir(docs.sparkSession, "manifest")
    build(leaves, folder, stride)
    return climb(docs.sparkSession, folder).withColumnRenamed("id", id_col)
