"""A Merkle manifest: digests that fix a dataset's rows, sources and whole.

Each row is a leaf.  Within a source, leaves stand in the order of their ids;
while several nodes remain, every ``FANOUT`` consecutive ones become the digest
of their digests.  The sources' roots, in the order of their names, form the
dataset's root in the same way.  A row's proof lists, level by level, the
digests beside it: with them anyone who holds the row can compute the root.

Sources are cut into aligned blocks of leaves, and each block hashes its own
lower levels.  The upper levels are a butterfly exchange: in each round a block
gets the digests of the subtrees beside its own, each from another block that
has computed it already, and hashes their parent itself.  So every block ends
with the root and its own upper proof, and nothing is sent back down.

Blocks are equally large whatever their source, so a source that holds most
rows spreads over as many tasks as it has blocks.

Defined cases: nulls come first in every order and are hashed as ``-``; rows
with equal ids stand in the order of their digests; an empty table has no rows
and no root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenflat.llm.storage import keep, whole_row

FANOUT = 16
_BLOCK = FANOUT * FANOUT
_TASK_BITS = 33  # monotonically_increasing_id holds the task above, the row below


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values' texts, each after its length in bytes."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def root_from(leaf: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda d, beside: F.sha2(F.concat(beside["left"], d, beside["right"]), 256))


def _joined(digests: Column) -> Column:
    return F.concat_ws("", digests)


def _parents(nodes: Column) -> Column:
    """The next level above an array of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda g: F.sha2(_joined(F.slice(nodes, g * FANOUT + 1, FANOUT)), 256))


def _beside(nodes: Column, i: Column) -> Column:
    """The digests left and right of node ``i`` in its run."""
    place = i % FANOUT
    return F.struct(
        _joined(F.slice(nodes, i - place + 1, place)).alias("left"),
        _joined(F.slice(nodes, i + 2, FANOUT - 1 - place)).alias("right"),
    )


def _in_blocks(leaves: DataFrame, source: str, order: str) -> DataFrame:
    """source_no, block, n_blocks, n_sources and the block's leaves in order."""
    keys = ["source", "id", "leaf"]
    rows = leaves.select(F.col(source).alias("source"), F.col(order).alias("id"), "leaf", whole_row(leaves).alias("row"))
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    rows = keep(rows.select("source", "leaf", "row", "at", F.shiftright("at", _TASK_BITS).alias("task")), "sorted-leaves")
    # A source's rows in one task are a stretch.  Its place follows from the
    # counts of stretches before it, one row per source and task.
    stretches = keep(rows.groupBy("source", "task").agg(F.count("*").alias("n"), F.min("at").alias("first")), "stretches")
    of_source = Window.partitionBy("source").orderBy("task")
    placed = stretches.select(
        "*", (F.sum("n").over(of_source) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy("source")).alias("n_rows")
    )
    starts = placed.where("before = 0")
    by_task = starts.groupBy("task").agg(F.count("*").alias("starting"))
    earlier = by_task.select(
        "task", (F.sum("starting").over(Window.orderBy("task")) - F.col("starting")).alias("earlier"), F.sum("starting").over(Window.partitionBy()).alias("n_sources")
    )
    numbers = starts.join(earlier, "task").select(
        F.col("source").alias("name"), (F.col("earlier") + F.row_number().over(Window.partitionBy("task").orderBy("first")) - 1).alias("source_no"), "n_sources"
    )
    placed = placed.join(numbers, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("source").alias("name"), F.col("task").alias("in_task"), "before", "first", "source_no", "n_sources", F.ceil(F.col("n_rows") / _BLOCK).alias("n_blocks")
    )
    place = F.col("before") + F.col("at") - F.col("first")
    found = rows.join(placed, F.col("source").eqNullSafe(F.col("name")) & (F.col("task") == F.col("in_task")))
    return (
        found.groupBy("source_no", F.floor(place / _BLOCK).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "leaf", "row"))).alias("leaves"), F.first("n_blocks").alias("n_blocks"), F.first("n_sources").alias("n_sources"))
        .withColumn("level0", F.col("leaves.leaf"))
        # A source of one block stops as soon as one node is left.
        .withColumn("level1", F.when((F.col("n_blocks") > 1) | (F.size("level0") > 1), _parents(F.col("level0"))))
        .withColumn("level2", F.when((F.col("n_blocks") > 1) | (F.size("level1") > 1), _parents(F.col("level1"))))
    )


def _exchange(nodes: DataFrame, width: int, place: str, total: str, ask: Callable[[Column], list[Column]], answers: DataFrame) -> DataFrame:
    """One round: nodes of ``width`` places each get the digests of their run
    and hash them.  ``ask`` names whom to ask for a node's digest, as the keys
    of ``answers``."""
    node, n_nodes = F.floor(F.col(place) / width), F.ceil(F.col(total) / width)
    first = node - node % FANOUT
    run = F.sequence(first, F.least(first + FANOUT, n_nodes) - 1)
    asked = nodes.where(n_nodes > 1).select("source_no", "block", place, total, F.explode(run).alias("node"))
    keys = [c for c in answers.columns if c != "answer"]
    asked = asked.select("source_no", "block", "node", *(k.alias(name) for k, name in zip(ask(F.col("node")), keys, strict=True)))
    got = asked.join(answers, keys).groupBy("source_no", "block").agg(F.array_sort(F.collect_list(F.struct("node", "answer"))).alias("run"))
    side = lambda keep_node: _joined(F.transform(F.filter("run", keep_node), lambda x: x["answer"]))
    beside = F.struct(side(lambda x: x["node"] < node).alias("left"), side(lambda x: x["node"] > node).alias("right"))
    there = F.col("run").isNotNull()
    return nodes.join(got, ["source_no", "block"], "left").select(
        *(c for c in nodes.columns if c not in ("digest", "proof")),
        F.when(there, F.sha2(_joined(F.col("run.answer")), 256)).otherwise(F.col("digest")).alias("digest"),
        F.when(there, F.concat("proof", F.array(beside))).otherwise(F.col("proof")).alias("proof"),
    )


def _upper_levels(blocks: DataFrame) -> DataFrame:
    """source_no, block, subroot, root and the proof above each block."""
    top = F.coalesce("level2", "level1", "level0")[0]
    no_proof = F.array().cast("array<struct<left: string, right: string>>")
    nodes = keep(blocks.select("source_no", "block", "n_blocks", "n_sources", top.alias("digest"), no_proof.alias("proof")), "roots")
    sizes = nodes.agg(F.max("n_blocks").alias("blocks"), F.max("n_sources").alias("sources")).first()

    def another(node: Column, width: int, place: str, total: str) -> Column:
        """A place within ``node`` that holds its digest: as far from the
        node's start as the asking one is from its own, where there is one."""
        size = F.least(F.lit(width), F.col(total) - node * width)
        return node * width + F.col(place) % width % size

    width = 1
    while width < (sizes.blocks or 0):
        answers = nodes.select("source_no", F.col("block").alias("other"), F.col("digest").alias("answer"))
        ask = lambda node, w=width: [F.col("source_no"), another(node, w, "block", "n_blocks")]
        answers = answers.withColumnRenamed("source_no", "of_source")
        nodes, width = keep(_exchange(nodes, width, "block", "n_blocks", ask, answers), "roots"), width * FANOUT
    nodes, width = nodes.withColumn("subroot", F.col("digest")), 1
    while width < (sizes.sources or 0):
        answers = nodes.where("block = 0").select(F.col("source_no").alias("other"), F.col("digest").alias("answer"))
        ask = lambda node, w=width: [another(node, w, "source_no", "n_sources")]
        nodes, width = keep(_exchange(nodes, width, "source_no", "n_sources", ask, answers), "roots"), width * FANOUT
    return nodes.select("source_no", "block", "subroot", F.col("digest").alias("root"), F.col("proof").alias("upper"))


def with_proofs(leaves: DataFrame, source: str = "source", order: str = "doc_id") -> DataFrame:
    """For each row of ``leaves`` (``leaf``, its digest, with the columns
    ``source`` and ``order`` and any others): ``row`` (the row), ``subroot``,
    ``root`` and ``proof``, an array of the digests ``left`` and ``right`` of
    its node at each level.  Leave long columns out: rows are shuffled."""
    blocks = keep(_in_blocks(leaves, source, order), "leaf-blocks")
    level = lambda nodes, i: F.when(nodes.isNotNull(), F.array(_beside(*i))).otherwise(F.array())
    proved = F.transform(
        "leaves",
        lambda x, i: F.struct(
            x["row"].alias("row"),
            F.concat(
                level(F.col("level1"), (F.col("level0"), i)),
                level(F.col("level2"), (F.col("level1"), F.floor(i / FANOUT).cast("int"))),
                F.col("upper"),
            ).alias("proof"),
        ),
    )
    found = blocks.join(_upper_levels(blocks), ["source_no", "block"]).select("subroot", "root", F.inline_outer(proved))
    return found.select("row", "subroot", "root", "proof")
