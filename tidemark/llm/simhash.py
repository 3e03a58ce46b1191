"""Near-duplicate documents by SimHash, searched by the generalised pigeonhole principle.

Fingerprints are cut into parts of correlated bits, and each part gets its own threshold.
If the thresholds add up to ``distance - parts + 1``, two fingerprints within the distance
stay within the threshold of at least one part.  Dynamic programming picks the thresholds
with the fewest estimated candidates.  Every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import Forest, component_ids
from tidemark.llm.words import plain_words
from tidemark.session import fresh_dir, read_table

BITS = 64
SEED = 42
#: Fingerprints that the choice of parts and thresholds looks at.  It affects speed only.
SAMPLE = 20_000
#: Larger buckets are divided by more bits.
BUCKET = 2_000
DIVISIONS = 3
PAIRS = "a long, b long"


def fingerprint(text: str, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles."""
    words = plain_words(text)
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(" ".join(words), SEED)
    shingles = map(" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, node) with the fingerprint as a signed number; null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or "", shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "node"])

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("node")).schema
    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """All bit positions in ``parts`` groups of about equal size, each of correlated bits."""
    centred = bits - bits.mean(0)
    spread = np.sqrt((centred**2).sum(0)).clip(1e-9)
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS - part) // parts + ((BITS - part) % parts > 0) and free:
            nearest = max(free, key=lambda b: alike[b, group].sum())
            free.remove(nearest)
            group.append(nearest)
        groups.append(group)
    groups[-1] += free
    return groups


def masks_within(part: list[int], threshold: int) -> list[int]:
    """Masks on which two values agree if they differ in at most ``threshold`` bits of the part."""
    if threshold < 0:
        return []
    whole = sum(1 << b for b in part)
    return [whole - sum(1 << b for b in left_out) for left_out in combinations(part, threshold)]


def probe_masks(sample: np.ndarray, distance: int) -> list[int]:
    """The masks to probe: any two fingerprints within the distance agree on one of them."""
    if distance >= BITS:
        return [0]
    parts = distance + 1
    sample = sample.astype(np.uint64)
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    # best[total]: the cheapest masks of the parts so far whose thresholds add up to total.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in correlated_parts(bits if len(bits) else np.zeros((1, BITS)), parts):
        options = []
        for threshold in (-1, 0, 1):
            masks = masks_within(group, threshold)
            sizes = [np.unique(sample & np.uint64(m), return_counts=True)[1].astype(float) for m in masks]
            options.append((threshold, sum((s * s).sum() + len(sample) for s in sizes), masks))
        then: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold, more, masks in options:
                if total + threshold not in then or cost + more < then[total + threshold][0]:
                    then[total + threshold] = (cost + more, chosen + masks)
        best = then
    return best[distance - parts + 1][1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def finer_masks(mask: int, distance: int) -> list[int]:
    """The mask with more bits: values that agree on it and are within the distance agree on one of these."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[k :: distance + 1]) for k in range(distance + 1)]


def bucket_keys(nodes: DataFrame, masks: list[int], distance: int) -> DataFrame:
    """(mask, bucket, node): pairs within the distance share a bucket; full buckets are divided."""
    spark = nodes.sparkSession
    keys = nodes.select("node", F.explode(F.array(*(F.lit(signed(m)) for m in masks))).alias("mask"))
    keys = keys.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))
    done = None
    for _ in range(DIVISIONS):
        sizes = keys.groupBy("mask", "bucket").count().where("count > 1")
        path = fresh_dir(spark, "buckets")
        keys.join(sizes, ["mask", "bucket"]).write.parquet(path)
        keys = spark.read.parquet(path)
        small = keys.where(F.col("count") <= BUCKET).drop("count")
        done = small if done is None else done.union(small)
        keys = keys.where(F.col("count") > BUCKET)
        if keys.isEmpty():
            return done
        finer = {m: finer_masks(m, distance) for m in masks}
        table = spark.createDataFrame([(signed(m), [signed(f) for f in fs]) for m, fs in finer.items()], "mask long, finer array<long>")
        masks = [f for fs in finer.values() for f in fs]
        keys = keys.join(F.broadcast(table), "mask").select("node", F.explode("finer").alias("mask"))
        keys = keys.withColumn("bucket", F.col("node").bitwiseAND(F.col("mask")))
    return done.union(keys.select(*done.columns))


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all that are within the distance."""
    rows = nodes.select("node").orderBy(F.xxhash64("node")).limit(SAMPLE).collect()
    masks = probe_masks(np.array([r.node for r in rows], np.int64).view(np.uint64), distance)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches_and_end(batches):
            if batch is not None:
                held = np.concatenate([held, [c.to_numpy() for c in batch.columns]], axis=1)
            new = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            cut = held.shape[1] if batch is None else new[-1] if len(new) else 0
            ready, held = held[:, :cut], held[:, cut:]
            starts = np.concatenate([[0], new[new < cut]])
            group = np.zeros(cut, np.int64)
            group[starts[1:]] = 1
            a, b = close_pairs(np.cumsum(group), ready[2], distance)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    keys = bucket_keys(nodes, masks, distance).select("mask", "bucket", "node")
    return keys.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket", "node").mapInArrow(verify, PAIRS)


def batches_and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def close_pairs(group: np.ndarray, nodes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links between nodes of one group within the distance; groups lie together."""
    forest = Forest(len(nodes))
    at, gap = np.arange(len(nodes)), 0
    while len(at):
        gap += 1
        at = at[at + gap < len(nodes)]
        at = at[group[at] == group[at + gap]]
        close = at[np.bitwise_count((nodes[at] ^ nodes[at + gap]).view(np.uint64)) <= distance]
        forest.add(close, close + gap)
    left, right = forest.links()
    return nodes[left], nodes[right]


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: (doc_id, fingerprint, component_id).

    Documents link if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest doc_id that links reach.  Null and empty texts have
    fingerprint zero and link like any other.  Repeated rows stay, and other columns are
    not read.  Rows without an id are placed too; they never name a component.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(path)
    found = spark.read.parquet(path)
    nodes = found.groupBy("node").agg(F.min("doc_id").alias("id"))
    placed = component_ids(nodes, near_links(nodes, distance))
    text = F.lpad(F.lower(F.hex("node")), 16, "0")
    return found.join(placed, "node").select("doc_id", text.alias("fingerprint"), "component_id")


def keep_first_copies(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One document of each group, with all its columns: the one with the smallest id.

    Every group keeps a document, also where texts of other groups share its id.  Documents
    without an id stay only in groups that have no other, and a repeated row stays once.
    """
    mark = F.xxhash64("text")
    # An id and a text together name a document.  Those without an id are ordered last.
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", mark.alias("mark"))
    groups = near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle, distance)
    first = groups.select("component_id.doc_id", "component_id.mark").distinct()
    chosen = docs["doc_id"].eqNullSafe(first["doc_id"]) & (mark == first["mark"])
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    kept = docs.join(first, chosen, "left_semi")
    if repeated.isEmpty():  # the texts move only once
        return kept
    again = repeated.select("doc_id.doc_id", "doc_id.mark")
    chosen = kept["doc_id"].eqNullSafe(again["doc_id"]) & (mark == again["mark"])
    return kept.join(again, chosen, "left_anti").union(kept.join(again, chosen, "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))
