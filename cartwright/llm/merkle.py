"""A hash tree over a dataset, so that any row can be proven to belong to it.

Rows are the leaves.  Every eight neighbouring nodes are hashed into their parent
until one is left, first within each group of rows, then over the groups.  The root
stands for the whole dataset; a row's proof is the digests beside its way up.

The tree is built by time-forward processing.  A node's label is its level and its
place there, so parents come after their children.  Digests are messages to labels:
Spark's sort is the external queue that brings them to the task of their block, where
a queue ordered by label hands them to parents, which send their own digest on.  A task
holds one block of 4096 neighbouring nodes and lifts it by four levels, so each pass
leaves one message a block.  The proofs come back down the same way: a block gets the
digests beside its top node and hands each node its own, down to the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import work_folder

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT ** BLOCK_LEVELS

BESIDE = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """The digest of a row: of each value its UTF-8 length, a colon and the value, or ``-`` for a null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.reduce(proof, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def _levels(leaves: int) -> int:
    """How many levels lie above so many leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN_OUT), levels + 1
    return levels


def _hashed_up(digests: list[str], first: int, levels: int) -> dict[tuple[int, int], str]:
    """The digest of every label (level, place) above neighbouring nodes; ``first`` is the place of the first one."""
    queue = [((0, first + number), digest) for number, digest in enumerate(digests)]
    known, waiting = {}, []
    heapify(queue)
    while queue:
        label, digest = heappop(queue)
        known[label] = digest
        waiting.append(digest)
        level, place = label
        last = not queue or queue[0][0][0] > level or queue[0][0][1] // FAN_OUT > place // FAN_OUT
        if last and level < levels:
            heappush(queue, ((level + 1, place // FAN_OUT), sha256("".join(waiting).encode()).hexdigest()))
        if last:
            waiting = []
    return known


def _handed_down(known: dict[tuple[int, int], str], levels: int, above: list[dict]) -> dict[int, list[dict]]:
    """For each leaf of a block what lies beside its way up, given what lies beside the way on from the top."""
    suffixes = {label: above for label in known if label[0] == levels}
    for level, place in sorted(known, reverse=True):
        if level == levels:
            continue
        first = place - place % FAN_OUT
        beside = {"before": "".join(known.get((level, at), "") for at in range(first, place)),
                  "after": "".join(known.get((level, at), "") for at in range(place + 1, first + FAN_OUT))}
        suffixes[level, place] = [beside, *suffixes[level + 1, place // FAN_OUT]]
    return {place: suffix for (level, place), suffix in suffixes.items() if level == 0}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, from batches of rows sorted by block."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        ids = np.stack([table["tree"].to_numpy(), table["place"].to_numpy() // BLOCK])
        bounds = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0)) + 1).tolist()]
        for begin, end in zip(bounds, bounds[1:]):
            yield table.slice(begin, end - begin)
        rest = table.slice(bounds[-1])
    if rest is not None and len(rest):
        yield rest


def _by_block(nodes: DataFrame) -> DataFrame:
    """Bring the rows of every block into one task, in order.  Blocks are small, so trees of any size spread out."""
    block = F.floor(F.col("place") / BLOCK)
    return nodes.repartition("tree", block).sortWithinPartitions("tree", block, "place", "digest")


def _lift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the top node of each block."""
    for block in _blocks(batches):
        size = block["size"][0].as_py()
        levels = min(_levels(size), BLOCK_LEVELS)
        known = _hashed_up(block["digest"].to_pylist(), block["place"][0].as_py(), levels)
        top = max(known)
        yield pa.RecordBatch.from_pydict({"tree": [block["tree"][0].as_py()], "place": [top[1]], "digest": [known[top]],
                                          "size": [-(-size // FAN_OUT ** levels)]})


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block with what lies beside their whole way up.  What lies beside the way of the block's top
    node comes as its first row, which has no digest."""
    for block in _blocks(batches):
        above, nodes = block["proof"][0].as_py(), block.slice(1)
        places = nodes["place"].to_pylist()
        levels = min(_levels(nodes["size"][0].as_py()), BLOCK_LEVELS)
        known = _hashed_up(nodes["digest"].to_pylist(), places[0], levels)
        proofs = _handed_down(known, levels, above)
        column = nodes.schema.get_field_index("proof")
        beside = pa.array([proofs[place] for place in places], nodes.schema.field(column).type)
        yield from nodes.set_column(column, nodes.schema.field(column), beside).to_batches()


def hash_trees(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash every tree of ``nodes`` into one root.

    ``nodes`` has tree (long), place (long, from 0 without gaps), digest and size (long,
    the number of leaves of the tree).  Returns the roots (tree, digest), and the nodes
    with ``proof``: the digests before and after them on each level, from the leaf up.
    """
    spark, folder = nodes.sparkSession, work_folder(nodes.sparkSession, "hash-trees")
    passes = [nodes]
    while not passes[-1].where("size > 1").isEmpty():
        path = f"{folder}/{len(passes)}"
        (_by_block(passes[-1].select("tree", "place", "digest", "size"))
         .mapInArrow(_lift, "tree long, place long, digest string, size long").write.parquet(path))
        passes.append(spark.read.parquet(path))
    proven = passes[-1].withColumn("proof", F.array().cast(BESIDE))
    for level in reversed(passes[:-1]):
        messages = proven.select("tree", (F.col("place") * BLOCK).alias("place"), "proof")
        both = level.withColumn("proof", F.lit(None).cast(BESIDE)).unionByName(messages, allowMissingColumns=True)
        proven = _by_block(both).mapInArrow(_lower, both.schema)
    return passes[-1].select("tree", "digest"), proven


def _as_leaves(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    """Number the rows of each group: adds tree (ascending with the group), place and size.

    Rows are sorted into files, and the counts of each file tell where its rows go on,
    so no task holds a group.
    """
    spark = rows.sparkSession
    (rows.orderBy(*[F.col(name).asc_nulls_first() for name in (group, *order)])
     .withColumns({"file": F.spark_partition_id(), "number": F.monotonically_increasing_id()}).write.parquet(path))
    rows, all_of_it = spark.read.parquet(path), Window.partitionBy("same")
    earlier = all_of_it.orderBy("in_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy(F.col(group).alias("same"), F.col("file").alias("in_file"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min("number").alias("first"))
             .withColumns({"before": F.coalesce(F.sum("rows").over(earlier), F.lit(0)),
                           "size": F.sum("rows").over(all_of_it), "tree": F.min("first").over(all_of_it)}))
    return (rows.join(files, F.col(group).eqNullSafe(F.col("same")) & (F.col("file") == F.col("in_file")))
            .withColumn("place", F.col("number") - F.col("first") + F.col("before"))
            .drop("same", "file", "in_file", "number", "rows", "first", "before"))


def prove_rows(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Build the hash tree over ``rows`` and prove each of them.

    Within a ``group`` rows ascend by ``order``, rows equal in it by their ``digest``; groups
    ascend too, and nulls come first.  Adds ``subroot`` (of the group), ``root`` (of all rows)
    and ``proof``, for :func:`fold`; columns that have these names are replaced.  Repeated
    rows are leaves of their own.  Without rows the result is empty.
    """
    spark, folder = rows.sparkSession, work_folder(rows.sparkSession, "manifest")
    kept = [name for name in rows.columns if name not in ("subroot", "root", "proof")]
    rows = rows.select(F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), F.col(group).alias("group"),
                       F.col(order).alias("order"), F.col(digest).alias("digest"))
    subroots, proven = hash_trees(_as_leaves(rows, "group", ["order", "digest"], f"{folder}/rows").drop("group", "order"))
    subroots = subroots.select(F.lit(0).alias("dataset"), F.col("tree").alias("of"), "digest")
    roots, groups = hash_trees(_as_leaves(subroots, "dataset", ["of"], f"{folder}/groups"))
    groups.select("of", F.col("digest").alias("subroot"), F.col("proof").alias("onward")).write.parquet(f"{folder}/subroots")
    root = roots.first()  # written, the size of the groups lets Spark choose the join
    return (proven.join(spark.read.parquet(f"{folder}/subroots"), F.col("tree") == F.col("of"))
            .select("row.*", "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                    F.concat("proof", "onward").alias("proof")))
