"""Token files: ids of all documents in order, entropy-coded in blocks that decode alone.

A token file is a folder with two tables:

* ``shares``: the number of slots of each token id in the shared frequency table;
* ``blocks``: one row per block of whole documents.  ``part`` and ``start`` place it, ``doc_ids``
  and ``sizes`` list its documents, and ``segments`` holds its ids, coded in runs of up to
  SEGMENT ids.  Each segment starts from states of its own and has a CRC-32, so a reader can
  begin at any of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.pieces import piece_encoder, read_vocabulary
from tidemark.llm.rans import Coder, shares
from tidemark.session import fresh_dir, read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
SEGMENT = 1 << 20
#: Documents are encoded and written in groups of this many rows.
ROWS = 2000
BLOCKS = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
    ("segments", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64())),
])
BLOCKS_DDL = "part int, start long, doc_ids array<long>, sizes array<long>, segments array<binary>, checksums array<long>"


def packed(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Runs of ids as binary values, which Spark moves as they are."""
    offsets = np.append(0, np.cumsum(sizes * ids.itemsize)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])


def unpacked(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a packed column in a row, and the number of ids of each value."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view(kind), np.diff(ends) // kind.itemsize


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int, kind: np.dtype) -> DataFrame:
    """(doc_id, mark, ids) of all documents, each encoded once; ``mark`` orders rows that share an id."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(shared.value, True)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids, sizes = encoder.encode(part.column(2))
                ended = np.insert(ids.astype(kind), np.cumsum(sizes), end_id)
                yield pa.record_batch([*part.columns[:2], packed(ended, sizes + 1)], ["doc_id", "mark", "ids"])

    path = fresh_dir(spark, "document-ids")
    given = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("mark"), "text")
    given.mapInArrow(encode, "doc_id long, mark long, ids binary").write.parquet(path)
    return spark.read.parquet(path)


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode all documents in ascending order of doc_id and write them as a token file.

    ``vocabulary`` is the path of a tokenizers file whose pieces keep the space before them.
    Null and empty texts hold only the end id.  Documents without an id come first, and
    rows that repeat an id stay, in an order set by their text.  Other columns are not read.
    """
    spark = docs.sparkSession
    vocabulary = read_vocabulary(vocabulary)
    size = Tokenizer.from_str(vocabulary).get_vocab_size()
    kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    encoded = encode_documents(docs, vocabulary, end_id, kind)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(unpacked(batch.column(0), kind)[0], minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for r in encoded.select("ids").mapInArrow(count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r.id] = r.n
    slots = shares(counts)
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(slots)], "id long, slots long").coalesce(1).write.parquet(f"{path}/shares")
    table = spark.sparkContext.broadcast(slots)

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = Coder(table.value), TaskContext.get().partitionId()
        start, names, ids, sizes, held = 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            segments = [coder.encode(flat[at : at + SEGMENT]) for at in range(0, len(flat), SEGMENT)]
            row = dict(part=part, start=start, doc_ids=names, sizes=np.concatenate(sizes).tolist(), segments=segments, checksums=list(map(zlib.crc32, segments)))
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                names += rows.column(0).to_pylist()
                found, lengths = unpacked(rows.column(2), kind)
                ids.append(found)
                sizes.append(lengths)
                held += len(ids[-1])
                if held >= SEGMENT:
                    yield block()
                    start, names, ids, sizes, held = start + held, [], [], [], 0
        if names:
            yield block()

    ordered = encoded.repartitionByRange("doc_id", "mark").sortWithinPartitions("doc_id", "mark")
    ordered.mapInArrow(write_blocks, BLOCKS_DDL).write.parquet(f"{path}/blocks")


def read_documents(spark: SparkSession, path: str, column: str, make: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """(doc_id, start, n_tokens, value) of each document in a token file.

    ``make`` turns the ids of a block's documents into the values, of SQL type ``column``.
    A segment whose checksum does not match raises an error.
    """
    slots = np.array([r.slots for r in spark.read.parquet(f"{path}/shares").orderBy("id").collect()], np.int64)
    table = spark.sparkContext.broadcast(slots)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(table.value)
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                total, found = sum(row["sizes"]), []
                for n, (data, checksum) in enumerate(zip(row["segments"], row["checksums"], strict=True)):
                    if zlib.crc32(data) != checksum:
                        raise ValueError(f"segment {n} of the block at {row['part']}:{row['start']} is damaged")
                    found.append(coder.decode(data, min(SEGMENT, total - n * SEGMENT)))
                ends = np.cumsum(row["sizes"])
                values = make(np.split(np.concatenate(found), ends[:-1]))
                starts = row["start"] + ends - row["sizes"]
                part = pa.array(np.full(len(ends), row["part"], np.int32))
                yield pa.record_batch(
                    [part, pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(row["sizes"], pa.int64()), values],
                    ["part", "doc_id", "local", "n_tokens", "value"],
                )

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per written part: small enough to add up here.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    offsets, before = [], 0
    for part in sizes.orderBy("part").collect():
        offsets.append((part.part, before))
        before += part.n
    placed = F.broadcast(spark.createDataFrame(offsets, "part int, before long"))
    found = blocks.mapInArrow(decode, f"part int, doc_id long, local long, n_tokens long, value {column}")
    return found.join(placed, "part").select("doc_id", (F.col("before") + F.col("local")).alias("start"), "n_tokens", "value")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of each document in a token file."""
    whole = read_documents(spark, path, "array<int>", lambda docs: pa.array([d.astype(np.int32) for d in docs], pa.list_(pa.int32())))
    return whole.withColumnRenamed("value", "ids")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): the CRC-32 of each document's ids as 32-bit little-endian numbers."""
    whole = read_documents(spark, path, "long", lambda docs: pa.array([zlib.crc32(d.astype("<u4").tobytes()) for d in docs], pa.int64()))
    return whole.withColumnRenamed("value", "ids_crc32")


def document_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as one token file and read back."""
    path = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY), path)
    return read_checksums(spark, path)
