"""Token-id files: fixed-size blocks of ids stored as compressed byte or bit planes.

The ids of all documents follow one another in document order.  A file holds
some whole documents; its ids are cut into blocks of a fixed size, each block is
transposed so that the lowest bytes (or bits) of all its ids come first, then
the next ones, and every plane is compressed by itself with zstandard.  Planes
of high bytes are nearly constant and shrink to almost nothing, and a reader can
decode any block without the others.

Layout of a file, in order:

* a header of 64 bytes: the words ``IDPLANES``, writing task, file of that task
  and number of ids, separated by blanks and padded with blanks;
* the planes of all blocks;
* the chunk index, zstandard-compressed JSON: ``block`` (ids a block), ``bits``
  (1 for bit planes, 8 for byte planes), ``planes`` (for every block the stored
  length of each plane), ``docs`` (document ids) and ``ends`` (where in the file
  each document ends, in ids);
* the length of the index in 12 digits, and a line feed.

Spark's own writer commits the files, so a retried task leaves no half file and
any file system that Spark can write to will do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwright.llm.token_ids import text_encoder

HEADER = 64
BLOCK_IDS = 65_536
FILE_IDS = 8_000_000
END_OF_DOCUMENT = 0


def split_planes(ids: np.ndarray, bits: int) -> list[bytes]:
    """The planes of one block, lowest first; ``bits`` of each id go to one plane."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        return [np.packbits(plane).tobytes() for plane in columns.T]
    return [plane.tobytes() for plane in columns.T]


def join_planes(planes: list[bytes], n_ids: int, bits: int) -> np.ndarray:
    """The ids of one block, from the planes :func:`split_planes` made."""
    rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n_ids), axis=0, bitorder="little")
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def encode_file(task: int, number: int, docs: list, parts: list[bytes], bits: int) -> bytes:
    """One file with the ids of ``docs``, given as the bytes in ``parts``."""
    ids = np.frombuffer(b"".join(parts), "<u4")
    packer = zstandard.ZstdCompressor(level=1)
    blocks = [[packer.compress(plane) for plane in split_planes(ids[at:at + BLOCK_IDS], bits)]
              for at in range(0, len(ids), BLOCK_IDS)]
    index = packer.compress(json.dumps({
        "block": BLOCK_IDS, "bits": bits, "planes": [[len(plane) for plane in block] for block in blocks],
        "docs": docs, "ends": list(accumulate(len(part) // 4 for part in parts))}).encode())
    header = f"IDPLANES {task} {number} {len(ids)}".ljust(HEADER).encode()
    return b"".join([header, *(plane for block in blocks for plane in block), index, b"%012d" % len(index)])


def decode_file(content: bytes) -> Iterator[tuple[int | None, int, bytes]]:
    """Each document of a file: its id, the ids before it in the file, its own ids as bytes."""
    content = content.rstrip(b"\n")
    n_ids, unpacker = int(content[:HEADER].split()[3]), zstandard.ZstdDecompressor()
    tail = len(content) - 12
    index = json.loads(unpacker.decompress(content[tail - int(content[tail:]):tail]))
    at, blocks = HEADER, []
    for number, lengths in enumerate(index["planes"]):
        ends = list(accumulate(lengths, initial=at))
        planes = [unpacker.decompress(content[a:b]) for a, b in zip(ends, ends[1:])]
        blocks.append(join_planes(planes, min(index["block"], n_ids - number * index["block"]), index["bits"]))
        at = ends[-1]
    ids, start = np.concatenate(blocks).tobytes(), 0
    for doc, end in zip(index["docs"], index["ends"]):
        yield doc, start, ids[4 * start:4 * end]
        start = end


def write_token_files(docs: DataFrame, tokenizer: str, path: str, bits: int = 8) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write their ids in doc_id order.

    Every text gets the end id after its own ids; null and empty texts have only
    that.  Null doc_ids come first, rows that share a doc_id follow one another
    in an order fixed by their texts.  Other columns are ignored.  The rows are
    range-partitioned by doc_id, so any number of tasks write at once.
    """
    if bits not in (1, 8):
        raise ValueError("bits must be 1 or 8")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def files(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = text_encoder(tokenizer), TaskContext.get().partitionId()
        ids, parts, size, number = [], [], 0, 0
        for frame in frames:
            for doc, text in zip(frame["doc_id"], frame["text"]):
                ids.append(None if pd.isna(doc) else int(doc))
                parts.append(encode(text) + end)
                size += len(parts[-1]) // 4
                if size >= FILE_IDS:
                    yield pd.DataFrame({"content": [encode_file(task, number, ids, parts, bits)]})
                    ids, parts, size, number = [], [], 0, number + 1
        if ids:
            yield pd.DataFrame({"content": [encode_file(task, number, ids, parts, bits)]})

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    (ordered.mapInPandas(files, "content binary").select(F.col("content").cast("string"))
     .write.option("maxRecordsPerFile", 1).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files at ``path``.

    Columns: task and file (the file's place in the order), doc_id, start_in_file
    (ids before the document in its file), ids (little-endian unsigned 32-bit
    integers, the end id included).
    """
    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                _, task, number, _ = content[:HEADER].split()
                out = pd.DataFrame(decode_file(content), columns=["doc_id", "start_in_file", "ids"])
                yield out.astype({"doc_id": "Int64"}).assign(task=int(task), file=int(number))

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInPandas(documents, "task int, file int, doc_id long, start_in_file long, ids binary"))


def with_corpus_start(documents: DataFrame) -> DataFrame:
    """Add ``start``, the ids of all documents before each one, from the sizes of the files before its own.

    ``documents`` has task, file, start_in_file and n_tokens; it is used twice,
    so pass a written table.
    """
    files = documents.groupBy("task", "file").agg(F.sum("n_tokens").alias("n_ids"))
    before = Window.orderBy("task", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("task", "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    return documents.join(files, ["task", "file"]).withColumn("start", F.col("before") + F.col("start_in_file"))
