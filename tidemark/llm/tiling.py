"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if matches of at least five words, taken longest first
and never overlapping on either side, cover 80 % of the item's words.  Tiles may come from
anywhere in the document, so an item whose passages were reordered or spread is found too.

Matches start from seeds: five-word windows whose rolling hash the document and the item
share.  Seeds on one diagonal form a match, and each match is compared word by word.

The benchmark is the query set.  It goes to the tasks in blocks of bounded size, and every
document is read once for each block.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import keep_rows
from tidemark.session import read_table

MIN_WORDS = 5
COVERAGE = 0.8
BLOCK_BYTES = 32_000_000
EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "¿¡«»“”„‘’…–—"
KNOWN_WORDS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash of each window of ``width`` word numbers, modulo 2**64."""
    hashes = np.zeros(max(0, len(ids) - width + 1), np.uint64)
    for k in range(width):
        hashes = hashes * BASE + ids[k : k + len(hashes)].astype(np.uint64) + np.uint64(1)
    return hashes


class Tiler:
    """A block of benchmark items, indexed by the hashes of their word windows."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = MIN_WORDS, coverage: float = COVERAGE):
        self.min_words, self.coverage = min_words, coverage
        self.numbers: dict[str, int] = {}
        self.seen: dict[str, int] = {}
        self.items = []
        hashes, places = [], []
        for item_id, text in items:
            words = [w for w in (x.strip(EDGES) for x in (text or "").lower().split()) if w]
            ids = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64)
            found = rolling(ids, min_words)
            hashes.append(found)
            places += [(len(self.items), at) for at in range(len(found))]
            self.items.append((item_id, ids))
        joined = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes, self.places = joined[order], np.array(places, np.int64).reshape(-1, 2)[order]

    def ids(self, text: str) -> np.ndarray:
        """Word numbers of a text: -1 for words of no item; bare punctuation is no word."""
        raw = text.lower().split()
        try:
            ids = [self.seen[w] for w in raw]
        except KeyError:
            if len(self.seen) > KNOWN_WORDS:
                self.seen = {}
            for word in [w for w in set(raw) if w not in self.seen]:
                bare = word.strip(EDGES)
                self.seen[word] = self.numbers.get(bare, -1) if bare else -2
            ids = [self.seen[w] for w in raw]
        ids = np.array(ids, np.int64)
        return ids[ids != -2]

    def leaks(self, text: str) -> list[tuple[int, float, int]]:
        """(item id, covered share, tiles) of each item that the text covers far enough."""
        ids = self.ids(text)
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        if known[-1] < self.min_words:
            return []
        at = np.flatnonzero(known[self.min_words :] - known[: -self.min_words] == self.min_words)
        hashes = rolling(ids, self.min_words)[at]
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, "right")
        hit = high > low
        seeds = defaultdict(list)
        for i, a, b in zip(at[hit].tolist(), low[hit].tolist(), high[hit].tolist(), strict=True):
            for item, j in self.places[a:b].tolist():
                seeds[item].append((i, j))
        found = []
        for item, pairs in seeds.items():
            item_id, words = self.items[item]
            reach = np.zeros(len(words), bool)
            for j in {j for _, j in pairs}:
                reach[j : j + self.min_words] = True
            if reach.sum() >= self.coverage * len(words):
                covered, tiles = self.tile(ids, words, pairs)
                if covered >= self.coverage * len(words):
                    found.append((item_id, covered / len(words), tiles))
        return found

    def tile(self, doc: np.ndarray, item: np.ndarray, seeds: list[tuple[int, int]]) -> tuple[int, int]:
        """Mark the longest unmarked match again and again: (item words covered, number of tiles)."""
        ends: dict[tuple[int, int], int] = {}
        matches = []
        for i, j in sorted(seeds, reverse=True):
            ends[i, j] = ends.pop((i + 1, j + 1), i + self.min_words)
        for (i, j), end in ends.items():
            same = doc[i:end] == item[j : j + end - i]
            if same.all():
                matches.append((i - end, i, j))
        heapq.heapify(matches)
        free_doc, free_item = np.ones(len(doc), bool), np.ones(len(item), bool)
        tiles = 0
        while matches:
            length, i, j = heapq.heappop(matches)
            free = free_doc[i : i - length] & free_item[j : j - length]
            if free.all():
                free_doc[i : i - length] = free_item[j : j - length] = False
                tiles += 1
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
            for start, end in edges.reshape(-1, 2).tolist():
                if end - start >= self.min_words:
                    heapq.heappush(matches, (start - end, i + start, j + start))
        return int((~free_item).sum()), tiles


def tilers(benchmark: DataFrame, min_words: int, coverage: float) -> Iterator[Tiler]:
    """The benchmark as blocks of at most about BLOCK_BYTES of text each."""
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield Tiler([(r.item_id, r.text) for r in part.collect()], min_words, coverage)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item it leaks: (doc_id, item_id, coverage, tiles).

    Null and empty texts leak nothing, and items of fewer than ``min_words`` words are never
    found.  Repeated documents or items give a row for each combination.  Other columns are
    not read.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double, tiles int"
    result = spark.createDataFrame([], schema)
    for tiler in tilers(benchmark, min_words, coverage):
        shared = spark.sparkContext.broadcast(tiler)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, *leak)
                    for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)
                    for leak in shared.value.leaks(text or "")
                ]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int32())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                    ["doc_id", "item_id", "coverage", "tiles"],
                )

        result = result.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return result


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """The documents that leak no benchmark item, with all their columns."""
    for tiler in tilers(benchmark, min_words, coverage):
        shared = docs.sparkSession.sparkContext.broadcast(tiler)
        docs = keep_rows(docs, "text", lambda shared=shared: lambda text: not shared.value.leaks(text))
    return docs


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document of the table that contains an item of the benchmark table."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
