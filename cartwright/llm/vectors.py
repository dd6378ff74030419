"""Near-duplicate embeddings: cells of spherical k-means, blocked cosine products.

Every vector belongs to the cell of its nearest centre, and cells are stored as
blocks of bounded size.  Pairs of blocks are read together from there, so the
space on disk grows with the vectors and not with the comparisons.  A vector can
only have a close partner in another cell if it lies near the border between the
two: for unit vectors at most ``reach`` apart, its advantage for its own centre is
at most ``reach`` times the distance of the two centres.  Blocks without such
vectors never meet, so no link is lost.  Of those that meet, a few coordinates
give an upper bound of each cosine; only pairs that pass it are compared in full.
Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwright.operators.components import connected_components
from cartwright.session import work_folder

BLOCK_ROWS = 8192
SAMPLE_ROWS = 16_384
MAX_CELLS = 1024
TILE_ROWS, TILE_COLUMNS = 512, 256  # products of this size stay in a core's cache
SHORT = 24
TIE = 1e-9
ROUNDING = 1e-5  # more than single precision loses in a sum of SHORT products
BLOCK = "block long, cell long, near array<long>, nodes binary, copies binary, vectors binary"


def packed(values: np.ndarray | None, kind: type = np.float64) -> bytes | None:
    """The components as bytes; None if the vector is null, empty, zero or not finite throughout."""
    if values is None or not len(values):
        return None
    vector = np.asarray(values, kind)
    return vector.tobytes() if np.isfinite(vector).all() and vector.any() else None


def unit_rows(data: bytes, rows: int, kind: type = np.float64) -> np.ndarray:
    """Packed vectors of one length as a matrix of rows at length one, in double precision."""
    matrix = np.frombuffer(data, kind).reshape(rows, -1).astype(np.float64)
    if kind != np.float32:  # squares of doubles can overflow
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def spherical_kmeans(units: np.ndarray, cells: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    centres = units[np.random.default_rng(seed).choice(len(units), cells, replace=False)]
    for _ in range(rounds):
        cell = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, units)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


class Cells:
    """Centres and main directions of the vectors of each length; cells are numbered across all lengths."""

    def __init__(self, sample: pd.Series, cells: int, kind: type, min_cosine: float):
        self.kind, self.reach = kind, np.sqrt(max(2 - 2 * min_cosine, 0)) + 1e-9
        self.centres, self.directions = {}, {}
        for size, part in sample.groupby(sample.map(len)):
            units = unit_rows(b"".join(part), len(part), kind)
            self.centres[units.shape[1]] = spherical_kmeans(units, min(cells, len(part)))
            self.directions[units.shape[1]] = np.linalg.eigh(units.T @ units)[1][:, ::-1][:, :SHORT - 1]

    def of(self, size: int) -> np.ndarray:
        return self.centres.get(size, np.eye(1, size))

    def homes(self, units: np.ndarray) -> np.ndarray:
        """The cell of each vector; of centres that are equally near but for rounding, the first, so that copies agree."""
        cosines = units @ self.of(units.shape[1]).T
        return (units.shape[1] << 20) + (cosines >= cosines.max(axis=1, keepdims=True) - TIE).argmax(axis=1)

    def at_border(self, units: np.ndarray, home: int, others: np.ndarray) -> np.ndarray:
        """Which vectors of the cell ``home`` can have a partner in each of the cells ``others``."""
        centres = self.of(units.shape[1])
        apart = centres[home % (1 << 20)] - centres[others % (1 << 20)]
        return units @ apart.T <= self.reach * np.linalg.norm(apart, axis=1) + 2 * TIE

    def short(self, units: np.ndarray) -> np.ndarray:
        """Few columns whose products are never below the cosine: main directions, and the length of the rest."""
        main = units @ self.directions.get(units.shape[1], np.eye(units.shape[1])[:, :SHORT - 1])
        rest = np.sqrt(np.maximum(1 - (main * main).sum(axis=1, keepdims=True), 0))
        return np.hstack([main, rest]).astype(np.float32)


def _near(a: np.ndarray, b: np.ndarray, short_a: np.ndarray, short_b: np.ndarray, same: bool,
          min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows of ``a`` and of ``b`` that have links, and the matrix of these links."""
    tiles, least = [], np.float32(min_cosine - ROUNDING)
    for top in range(0, len(a), TILE_ROWS):
        for left in range(top if same else 0, len(b), TILE_COLUMNS):
            bounds = short_a[top:top + TILE_ROWS] @ short_b[left:left + TILE_COLUMNS].T
            if bounds.max() >= least:
                rows = top + np.flatnonzero(bounds.max(axis=1) >= least)
                columns = left + np.flatnonzero(bounds.max(axis=0) >= least)
                linked = a[rows] @ b[columns].T >= min_cosine
                if same:
                    linked &= rows[:, None] != columns
                if linked.any():
                    tiles.append((rows, columns, linked))
    if not tiles:
        return np.arange(0), np.arange(0), np.zeros((0, 0), bool)
    rows, columns = (np.unique(np.concatenate([tile[side] for tile in tiles])) for side in (0, 1))
    if same:
        rows = columns = np.union1d(rows, columns)
    near = np.zeros((len(rows), len(columns)), bool)
    for own_rows, own_columns, linked in tiles:
        near[np.ix_(np.searchsorted(rows, own_rows), np.searchsorted(columns, own_columns))] = linked
    return rows, columns, near | near.T if same else near


def _links(near: np.ndarray, ids: np.ndarray, others: np.ndarray, copies: np.ndarray, other_copies: np.ndarray,
           same: bool) -> pd.DataFrame:
    """Links a vector has across two blocks, and links that connect the linked vectors."""
    n_left, n_right = near @ other_copies, copies @ near
    root, other_root = ids.copy(), others.copy()
    todo = n_left > 0
    while todo.any():
        rows = np.flatnonzero(todo)[:1]
        first, open_columns = ids[rows[0]], n_right > 0
        while len(rows):
            todo[rows], root[rows] = False, first
            columns = np.flatnonzero(near[rows].any(axis=0) & open_columns)
            open_columns[columns], other_root[columns] = False, first
            rows = np.flatnonzero(near[:, columns].any(axis=1) & todo)
    out = pd.DataFrame({"node": ids, "links": n_left, "root": root})[n_left > 0]
    # Within one block both sides are the same rows: their links count once, but both roots connect.
    counted = 0 if same else n_right
    return pd.concat([out, pd.DataFrame({"node": others, "links": counted, "root": other_root})[n_right > 0]])


def _merge_copies(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.groupby("node", as_index=False).agg(
        {"block": "first", "cell": "first", "copies": "sum", "vector": "first"})


def _blocks(vectors: DataFrame, counts: pd.DataFrame, cells: Cells) -> DataFrame:
    """Distinct ``vectors`` (node, vector) in rows of about BLOCK_ROWS from one cell, with the cells they can link to."""
    n_blocks = -(-counts["count"] // BLOCK_ROWS)
    parts = {cell: (int(end - n), int(n)) for cell, end, n in zip(counts["cell"], n_blocks.cumsum(), n_blocks)}

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["vector"].map(len)):
                homes = cells.homes(unit_rows(b"".join(part["vector"]), len(part), cells.kind))
                first, n = np.array([parts[cell] for cell in homes]).T
                yield _merge_copies(part.assign(block=first + part["node"].to_numpy() % n, cell=homes, copies=1))

    def store(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _merge_copies(rows)
        data = b"".join(rows["vector"])
        units = unit_rows(data, len(rows), cells.kind)
        home = rows["cell"].iloc[0]
        every = (units.shape[1] << 20) + np.arange(len(cells.of(units.shape[1])))
        return pd.DataFrame({
            "block": rows["block"].iloc[:1], "cell": home,
            "near": [every[cells.at_border(units, home, every).any(axis=0)]],
            "nodes": rows["node"].to_numpy().tobytes(), "copies": rows["copies"].to_numpy().tobytes(), "vectors": data})

    return (vectors.mapInPandas(place, "node long, block long, cell long, copies long, vector binary")
            .groupBy("block").applyInPandas(store, BLOCK))


def _compare_blocks(blocks: DataFrame, cells: Cells, min_cosine: float) -> DataFrame:
    """Links (node, links, root) between all ``blocks`` that can have some."""
    a, b = blocks.alias("a"), blocks.alias("b")
    # Each two blocks meet once; which of them comes first alternates, so that tasks get equal shares.
    once = (F.col("a.block") <= F.col("b.block")) == ((F.col("a.block") + F.col("b.block")) % 2 == 0)
    pairs = a.join(b, once & F.array_contains("a.near", F.col("b.cell")) & F.array_contains("b.near", F.col("a.cell")))

    def read(batch: pa.RecordBatch, row: int, name: str) -> tuple[np.ndarray, ...]:
        nodes, copies = (np.frombuffer(batch[f"{name}_{part}"][row].as_buffer(), np.int64) for part in ("nodes", "copies"))
        units = unit_rows(batch[f"{name}_vectors"][row].as_buffer(), len(nodes), cells.kind)
        return nodes, copies, units, cells.short(units)

    def at_border(block: tuple[np.ndarray, ...], home: int, other: int) -> tuple[np.ndarray, ...]:
        meets = cells.at_border(block[2], home, np.array([other]))[:, 0]
        return block if meets.all() else tuple(part[meets] for part in block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            numbers = zip(*(batch[name].to_pylist() for name in ("a_block", "b_block", "a_cell", "b_cell")))
            for row, (number, other_number, home, other_home) in enumerate(numbers):
                if number != last:  # a block comes with all its partners in turn
                    last, block = number, read(batch, row, "a")
                same = number == other_number
                ids, copies, own, short = at_border(block, home, other_home)
                others, other_copies, other, other_short = at_border(
                    block if same else read(batch, row, "b"), other_home, home)
                if not len(own) or not len(other):
                    continue
                rows, columns, near = _near(own, other, short, other_short, same, min_cosine)
                if len(rows):
                    yield pa.RecordBatch.from_pandas(_links(near, ids[rows], others[columns], copies[rows],
                                                            other_copies[columns], same), preserve_index=False)

    return pairs.select(*(F.col(f"{name}.{part}").alias(f"{name}_{part}") for name in "ab"
                          for part in ("block", "cell", "nodes", "copies", "vectors"))
                        ).mapInArrow(compare, "node long, links long, root long")


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """Link all ``vectors`` (vec_id, embedding) whose cosine is at least ``min_cosine``.

    Returns for every row vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id that links lead to) and kept (whether the
    row represents its component).  Null, zero and non-finite vectors have no
    links; vectors of different lengths never have one.  Repeated rows are linked
    copies.  Centres are fitted on at most SAMPLE_ROWS vectors; all are compared.
    Vectors without clusters lie near all borders, so all their pairs are compared.
    """
    spark, folder = vectors.sparkSession, work_folder(vectors.sparkSession, "vectors")
    kind = np.float32 if vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else np.float64

    @F.pandas_udf("binary")
    def pack(embeddings: pd.Series) -> pd.Series:
        return embeddings.map(lambda values: packed(values, kind))

    (vectors.select("vec_id", pack("embedding").alias("vector"))
     .withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("vector")))
     .write.parquet(f"{folder}/vectors"))
    stored = spark.read.parquet(f"{folder}/vectors")
    usable = stored.where("node IS NOT NULL")
    n_rows = usable.agg(F.approx_count_distinct("node")).first()[0]
    sample = (usable.where(F.pmod(F.xxhash64("node"), F.lit(-(-n_rows // SAMPLE_ROWS) or 1)) == 0)
              .dropDuplicates(["node"]).limit(SAMPLE_ROWS).select("vector").toPandas()["vector"])
    cells = Cells(sample, min(max(n_rows // BLOCK_ROWS, 1), MAX_CELLS), kind, min_cosine)

    @F.pandas_udf("long")
    def cell(packed_vectors: pd.Series) -> pd.Series:
        homes = pd.Series(0, packed_vectors.index)
        for _, part in packed_vectors.groupby(packed_vectors.map(len)):
            homes[part.index] = cells.homes(unit_rows(b"".join(part), len(part), kind))
        return homes

    (usable.select("vec_id", "node", cell("vector").alias("cell")).groupBy("node")
     .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.min("cell").alias("cell"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    counts = distinct.groupBy("cell").count().toPandas()
    # Small row groups: a reader holds one of them in memory.
    (_blocks(usable.select("node", "vector"), counts, cells)
     .write.option("parquet.block.size", 16 << 20).parquet(f"{folder}/blocks"))
    _compare_blocks(spark.read.parquet(f"{folder}/blocks"), cells, min_cosine).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links.select("node", "root"))
    counted = (distinct.select("node", "copies", "first")
               .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
               .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = counted.groupBy("root").agg(F.min("first").alias("smallest"))
    labels = counted.join(smallest, "root").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "smallest")
    alone = stored.where("node IS NULL").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                               F.col("vec_id").alias("component_id"))
    linked = usable.join(labels, "node").select(
        "vec_id", F.col("links").alias("n_links"), F.col("smallest").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
