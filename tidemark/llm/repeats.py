"""Exact removal of repeated passages across all documents, with enhanced suffix arrays.

A passage is a string of ``length`` bytes.  One suffix array of a whole corpus would move far
more data than the texts hold, so each passage is filed under one suffix inside it: the one
whose first bytes hash lowest (its anchor).  Equal passages have equal anchors.

1. Anchors of all documents are sorted; those that occur once are dropped.
2. The text around the others is gathered by anchor.  A suffix array with common-prefix
   lengths is built over it and scanned with a stack.  Each interval of the common-prefix
   tree is a repeated string with all its occurrences; it is reported if they can't all be
   extended to the left by the same byte.
3. Every occurrence but the first is a repeat.  The repeats of each document are joined to
   its text and merged into spans.

An anchor that very many documents hold is not gathered.  Equal pieces of text around it are
taken out first.  The passages of the others are hashed, each task keeps the first of equal
ones, and blocks of hashes find the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from tidemark.session import fresh_dir, read_table

LENGTH = 100
#: Bytes that an anchor's hash covers.
ANCHOR = 32
#: Passages that one suffix array holds, as whole anchors.
PASSAGES = 100_000
#: Anchors with more places than this are crowded: their text is not gathered in one task.
CROWD = 2_000
#: Passages of crowded anchors that are compared at once.
BLOCK = 1_000_000
GROUPS = ["doc_id", "node", "start", "stop", "group", "first"]
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def rolling(data: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` bytes, put together from runs of half the width."""
    found, done = data.astype(np.uint64) + np.uint64(1), 1
    while done < width:
        step = min(done, width - done)
        found = found[:-step] * MULTIPLIER + found[step:]
        found ^= found >> np.uint64(29)
        done += step
    return found


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the lowest value in each run of ``width`` values; the first of equals."""
    at, done = np.arange(len(values)), 1
    while done < width:
        step = min(done, width - done)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        done += step
    return at


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each position, and the anchor position of each passage, by start."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = rolling(np.frombuffer(data, np.uint8), ANCHOR).view(np.int64)
    return hashes, lowest(hashes, length - ANCHOR + 1)


def runs(marks: np.ndarray) -> np.ndarray:
    """Start and end of each run of true values."""
    return np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]))).reshape(-1, 2)


def anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(anchor, node) of every anchor of every document."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            found, nodes = [np.zeros(0, np.int64)], []
            part = batch.slice(at, 500)
            for text in part.column("text").to_pylist():
                hashes, at_start = anchors((text or "").encode(), length)
                chosen = at_start[np.diff(at_start, prepend=-1) != 0]
                found.append(hashes[chosen])
                nodes.append(len(chosen))
            node = np.repeat(part.column("node").to_numpy(), nodes)
            yield pa.record_batch([pa.array(np.concatenate(found)), pa.array(node)], ["anchor", "node"])


def repeated_rows(batches: Iterator[pa.RecordBatch], crowd: int) -> Iterator[pa.RecordBatch]:
    """(anchor, node, crowded) of rows sorted by anchor, without anchors that occur once."""
    held, crowded = np.zeros((2, 0), np.int64), None
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
        if not rows.shape[1]:
            continue
        _, group, sizes = np.unique(rows[0], return_inverse=True, return_counts=True)
        many = (sizes[group] > crowd) | (rows[0] == crowded if crowded is not None else False)
        # The last anchor may go on in the next batch.
        ended = (rows[0] != rows[0, -1]) | (batch is None)
        keep = many | (ended & (sizes[group] > 1))
        held, crowded = rows[:, ~ended & ~many], int(rows[0, -1]) if many[-1] else None
        yield pa.record_batch([*(pa.array(r[keep]) for r in rows), pa.array(many[keep])], ["anchor", "node", "crowded"])


def signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def passage_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(key, anchor, crowded, doc_id, node, start, piece): the text of all passages that share a repeated anchor.

    Pieces meet others of the same key: their anchor, or their whole text if that is crowded.
    """
    names = ["key", "anchor", "crowded", "doc_id", "node", "start", "piece"]
    for batch in batches:
        types = (pa.int64(), pa.int64(), pa.bool_(), batch.column("doc_id").type, pa.int64(), pa.int64(), pa.binary())
        for at in range(0, batch.num_rows, 200):
            part = batch.slice(at, 200)
            rows = []
            given = (part.column(c).to_pylist() for c in ("doc_id", "node", "text", "anchors", "crowded"))
            for doc_id, node, text, known, crowded in zip(*given, strict=True):
                data, crowded = text.encode(), set(crowded)
                hashes, at_start = anchors(data, length)
                first = np.flatnonzero(np.diff(at_start, prepend=-1) != 0)
                last = np.append(first[1:], len(at_start))
                anchor = hashes[at_start[first]]
                wanted = np.isin(anchor, np.array(known))
                for a, i, j in zip(anchor[wanted].tolist(), first[wanted].tolist(), last[wanted].tolist(), strict=True):
                    piece = data[i : j + length - 1]
                    many = a in crowded
                    rows.append((signed(xxh64_intdigest(piece)) if many else a, a, many, doc_id, node, i, piece))
            columns = list(zip(*rows, strict=True)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def suffix_array(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Of all suffixes with ``length`` bytes or more, in order of their text.

    Returns each suffix's place among all by piece and start, its piece, its start, the
    byte before it (a number of its own where a piece begins) and the length of the prefix
    that it shares with the next suffix.
    """
    sizes = np.array([len(p) for p in pieces])
    width = int(sizes.max())
    # No byte of UTF-8 text is 255, so no inverted byte is zero, which is left for the ends.
    data = 255 - np.frombuffer(b"".join(pieces) + b"\xff" * width, np.uint8)
    counts = sizes - length + 1
    piece = np.repeat(np.arange(len(pieces)), counts)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (np.cumsum(sizes) - sizes)[piece] + start
    before = np.where(start > 0, data[place - 1].astype(np.int64), -1 - piece)
    room = sizes[piece] - start
    text = np.lib.stride_tricks.sliding_window_view(data, width)[place]
    text[np.arange(width) >= room[:, None]] = 0
    order = np.argsort(text.view(f"S{width}").ravel(), kind="stable")
    text, room = text[order], room[order]
    differs = text[1:] != text[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), width)
    return order, piece[order], start[order], before[order], np.minimum(shared, np.minimum(room[1:], room[:-1]))


def common_prefixes(shared: np.ndarray, before: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(prefix length, first, end) of each interval whose suffixes follow different bytes."""
    changes = np.concatenate([[0], np.cumsum(before[1:] != before[:-1])]).tolist()
    for low, high in runs(shared >= length).tolist():
        depths, stack = [*shared[low:high].tolist(), 0], []
        for i, depth in enumerate(depths, low):
            first = i
            while stack and stack[-1][0] > depth:
                inner, first = stack.pop()
                if changes[i] > changes[first]:
                    yield inner, first, i + 1
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, first))


def repeats_of(held: list[tuple], length: int) -> list[tuple]:
    """GROUPS rows of the strings that repeat among pieces (doc_id, node, start, text), given in corpus order."""
    found = []
    order, piece, start, before, shared = suffix_array([text for *_, text in held], length)
    for size, low, high in common_prefixes(shared, before, length):
        first = low + int(np.argmin(order[low:high]))
        at = int(start[first])
        group = signed(xxh64_intdigest(held[piece[first]][3][at : at + size]))
        for k in range(low, high):
            doc_id, node, offset, _ = held[piece[k]]
            at = offset + int(start[k])
            found.append((doc_id, node, at, at + size, group, k == first))
    return found


def repeat_rows(batches: Iterator[pa.RecordBatch], length: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """GROUPS of all repeats among pieces sorted by key and place in the corpus.

    The distinct pieces of crowded anchors come out as they are, for a comparison of their passages.
    """
    types = (kind, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.binary())

    def told(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * len(types)
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*GROUPS, "anchor", "piece"])

    key, seen, held, passages, last = None, {}, [], 0, None
    for batch in batches:
        rows = []
        for k, anchor, crowded, doc_id, node, start, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (k, node, start) == last:  # the same document, given twice
                continue
            last = (k, node, start)
            if k != key:
                if passages >= PASSAGES:
                    rows += [(*r, None, None) for r in repeats_of(held, length)]
                    held, passages = [], 0
                key, seen = k, {}
            if piece in seen:  # an equal piece came earlier, so all of this one repeats
                group = signed(xxh64_intdigest(piece))
                if seen[piece]:
                    rows.append((*seen[piece], group, True, None, None))
                    seen[piece] = None
                rows.append((doc_id, node, start, start + len(piece), group, False, None, None))
                continue
            seen[piece] = (doc_id, node, start, start + len(piece))
            if crowded:
                rows.append((*seen[piece], None, True, anchor, piece))
            else:
                held.append((doc_id, node, start, piece))
                passages += len(piece) - length + 1
        yield told(rows)
    if held:
        yield told([(*r, None, None) for r in repeats_of(held, length)])


def first_and_later(passages: pa.Table) -> tuple[pa.Table, pa.Table]:
    """The first occurrence of each passage, and the stretches that all later ones cover."""
    order = [(c, "ascending") for c in ("group", "anchor", "doc_id", "node", "start")]
    passages = passages.take(pc.sort_indices(passages, sort_keys=order, null_placement="at_start"))
    keys = np.stack([passages[c].to_numpy() for c in ("group", "anchor")])
    same = np.append(False, (np.diff(keys, axis=1) == 0).all(0))[: len(passages)]
    later = passages.filter(pa.array(same)).sort_by([("node", "ascending"), ("start", "ascending")])
    node, start, stop = (later[c].to_numpy() for c in ("node", "start", "stop"))
    new = np.append(True, (np.diff(node) != 0) | (start[1:] > stop[:-1]))[: len(later)]
    begins = np.flatnonzero(new)
    ends = stop[np.append(begins[1:], len(later))[: len(begins)] - 1]
    later = later.take(pa.array(begins))
    none = pa.nulls(len(begins), pa.int64())
    columns = {"group": none, "anchor": none, "doc_id": later["doc_id"], "node": later["node"], "start": later["start"], "stop": pa.array(ends)}
    return passages.filter(pa.array(~same)), pa.table(columns)


def passage_blocks(batches: Iterator[pa.RecordBatch], length: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """(block, entries): hashed passages of many pieces, each only once, and the stretches already known to repeat."""
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes = [rolling(np.frombuffer(p, np.uint8), length).view(np.int64) for p in batch.column("piece").to_pylist()]
        counts = np.array([len(h) for h in hashes])
        row = np.repeat(np.arange(len(hashes)), counts)
        anchor, doc_id, node, start = (batch.column(c).take(pa.array(row)) for c in ("anchor", "doc_id", "node", "start"))
        start = start.to_numpy() + np.arange(len(row)) - (np.cumsum(counts) - counts)[row]
        group = pa.array(np.concatenate(hashes))
        columns = {"group": group, "anchor": anchor, "doc_id": doc_id, "node": node, "start": pa.array(start), "stop": pa.array(start + length)}
        entries = pa.concat_tables(first_and_later(pa.table(columns)))
        block = pc.coalesce(entries["group"], entries["node"]).to_numpy() % blocks
        order = np.argsort(block, kind="stable")
        found, sizes = np.unique(block, return_counts=True)
        offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
        entries = entries.take(pa.array(order)).combine_chunks().to_struct_array().combine_chunks()
        yield pa.record_batch([pa.array(found), pa.ListArray.from_arrays(offsets, entries)], ["block", "entries"])


def repeats_in_block(table: pa.Table) -> pa.Table:
    """GROUPS rows of all stretches that repeat, from the entries of one block."""
    entries = pa.Table.from_struct_array(table["entries"].combine_chunks().flatten())
    _, later = first_and_later(entries.filter(pc.is_valid(entries["group"])))
    found = pa.concat_tables([entries.filter(pc.is_null(entries["group"])), later])
    return found.select(GROUPS[:5]).append_column("first", pa.array(np.zeros(len(found), bool)))


def repeat_groups(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD) -> DataFrame:
    """All occurrences of repeated strings: (doc_id, node, start, stop, group, first).

    ``group`` is a hash of the string, ``start`` and ``stop`` are byte positions, and ``first``
    marks the occurrence that starts earliest.  ``node`` tells apart documents that share an
    id.  A string longer than the text around one anchor comes in overlapping parts.  Around
    anchors that more than ``crowd`` places hold, later occurrences come as whole stretches
    without a group.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("node"))
    found = docs.select("node", "text").mapInArrow(lambda b: anchor_rows(b, length), "anchor long, node long")
    known = (
        found.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda b: repeated_rows(b, crowd), "anchor long, node long, crowded boolean")
        .groupBy("node")
        .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded"))
    )
    passages = docs.join(known, "node").mapInArrow(
        lambda b: passage_rows(b, length),
        f"key long, anchor long, crowded boolean, doc_id {kind}, node long, start long, piece binary",
    )
    groups = f"doc_id {kind}, node long, start long, stop long, group long, first boolean"
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    path = fresh_dir(spark, "repeats")
    (
        passages.repartition("key")
        .sortWithinPartitions("key", "doc_id", "node", "start")
        .mapInArrow(lambda b: repeat_rows(b, length, id_type), f"{groups}, anchor long, piece binary")
        .write.parquet(path)
    )
    found = spark.read.parquet(path)
    crowded = found.where("piece is not null").select("anchor", "doc_id", "node", "start", "piece")
    blocks = 1 + crowded.count() * (length - ANCHOR + 1) // BLOCK
    entry = f"struct<group:long,anchor:long,doc_id:{kind},node:long,start:long,stop:long>"
    stretches = (
        crowded.mapInArrow(lambda b: passage_blocks(b, length, blocks), f"block long, entries array<{entry}>")
        .groupBy("block")
        .applyInArrow(repeats_in_block, groups)
    )
    return found.where("piece is null").select(*GROUPS).union(stretches)


def with_repeats(docs: DataFrame, length: int = LENGTH, crowd: int = CROWD, name: str = "spans") -> DataFrame:
    """The documents with ``spans``: start and stop of each stretch of bytes that came earlier.

    A byte belongs to a span if some ``length`` bytes around it also start earlier, in a
    document with a smaller doc_id or earlier in the same one.  Documents that repeat an id
    are ordered by a hash of their text, and rows that repeat id and text count as one
    document, so they never remove each other.  Null texts have no spans.  The new column
    can have another ``name``; a column of that name is replaced.
    """
    rows = docs.drop(name).select(F.struct(*(c for c in docs.columns if c != name)).alias("row"), F.xxhash64("doc_id", "text").alias("node"))
    spans = (
        repeat_groups(docs, length, crowd)
        .where("not first")
        .groupBy("node")
        .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("found"))
    )
    return rows.join(spans, "node", "left").select("row.*", F.col("found").alias(name))


def cut(data: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of separate stretches removed."""
    kept, at, removed = [], 0, 0
    stop = -1
    for span in spans or ():
        if span["start"] > stop:
            kept.append(data[at : span["start"]])
            removed += 1
        stop = max(stop, span["stop"])
        at = stop
    return b"".join(kept) + data[at:], removed


def drop_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """All documents, each text without what came earlier; characters cut in half go too."""
    place = docs.columns.index("text")

    def trimmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, spans = batch.columns
            columns[place] = pa.array(
                [
                    t if not s else cut(t.encode(), s)[0].decode(errors="ignore")
                    for t, s in zip(columns[place].to_pylist(), spans.to_pylist(), strict=True)
                ],
                pa.string(),
            )
            yield pa.record_batch(columns, docs_columns)

    docs_columns = docs.columns
    return with_repeats(docs, length, name="repeated spans").mapInArrow(trimmed, docs.schema)


def repeat_sizes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: bytes, bytes and stretches removed, and the digest of the rest."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                rest, removed = cut(data, spans)
                sizes.append((len(data), len(data) - len(rest), removed, hashlib.sha256(rest).hexdigest()))
            columns = zip(*sizes, strict=True) if sizes else [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    rows = with_repeats(docs.select("doc_id", "text"), length)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measured, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What every document loses to passages of 100 bytes that came earlier."""
    return repeat_sizes(read_table(spark, sf_dir, "documents"))
