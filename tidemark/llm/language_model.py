"""Language-model scores of documents: context mixing over the bits of their words.

* Spark counts the words of all training documents and numbers those that occur more than once.
* Each word is then counted with what stands around it: the word before, if that is among the
  commonest, and the kind of document, such as its language.  Documents with the same top word
  make up a kind at first; then each joins the kind whose words explain it best.  Naming the
  kind costs its probability.
* From these cases, tasks count which bits follow which contexts and learn how to mix the
  predictions (``mixing.py``).  Each case is scored once and its score looked up by documents.

The base score knows only how often each word occurs in training documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.mixing import CONTEXTS, Cases, Mixer, count_bits, learn_mix
from tidemark.llm.words import plain_words
from tidemark.operators.ranking import dense_position
from tidemark.session import fresh_dir, read_table

#: Kinds of document, and words before a word, that are told from all others.
KINDS, BEFORE = 63, 255
#: Kinds are told apart by this many of the commonest words.
TELLING = 1000
#: Each task looks up this many of the commonest cases itself; all others are joined.
COMMON_CASES = 150_000
#: The end of a document is a token too; no word holds a line feed.
END = "\n"
FLUSH = 500_000
#: Count tables grow with the number of cases, between these many places for each context.
SLOTS = 1 << 12, 1 << 21
#: Weights are learned in hashed parts of about this many cases.
PART = 200_000
#: Tables are added up in blocks of this many numbers.
BLOCK = 1 << 16


def tokens(text: str | None) -> list[str]:
    return [*plain_words(text or ""), END]


def top_word(bag: Counter) -> str:
    return max(bag, key=lambda word: (bag[word], word))


def count_words(docs: DataFrame) -> DataFrame:
    """(word, c, tops) of all words: how often training documents hold them, and how many hold them most."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, tops = Counter(), Counter()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(found, pa.string()), pa.array(found.values(), pa.int64()), pa.array([tops[w] for w in found], pa.int64())]
            return pa.record_batch(columns, ["word", "n", "tops"])

        for batch in batches:
            for text, train in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                bag = Counter(tokens(text))
                if train:
                    found.update(bag)
                    tops[top_word(bag)] += 1
                else:
                    found.update(dict.fromkeys(bag, 0))
                if len(found) > FLUSH:
                    yield rows()
                    found.clear()
                    tops.clear()
        yield rows()

    parts = docs.select("text", "train").mapInArrow(counted, "word string, n long, tops long")
    return parts.groupBy("word").agg(F.sum("n").alias("c"), F.sum("tops").alias("tops"))


def count_kinds(docs: DataFrame, tops: list[str], telling: list[str]) -> np.ndarray:
    """How often each telling word occurs in training documents of each top word; others come first."""
    kinds, columns = {word: k + 1 for k, word in enumerate(tops)}, {word: k for k, word in enumerate(telling)}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(kinds) + 1, len(columns)), np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                bag = Counter(tokens(text))
                met = bag.keys() & columns.keys()
                table[kinds.get(top_word(bag), 0), [columns[w] for w in met]] += [bag[w] for w in met]
        at = np.flatnonzero(table)
        yield pa.record_batch([pa.array(at), pa.array(table.ravel()[at])], ["at", "n"])

    table = np.zeros((len(kinds) + 1) * len(columns))
    for row in docs.where("train").select("text").mapInArrow(counted, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        table[row["at"]] = row["n"]
    return table.reshape(len(kinds) + 1, -1)


class Reader:
    """Reads texts as cases: one character each for the kind and the word before, then the word."""

    def __init__(self, kinds: np.ndarray, sizes: np.ndarray, telling: list[str]) -> None:
        overall = (kinds.sum(0) + 1) / (kinds.sum() + kinds.shape[1])
        self.logs = np.log((kinds + 20 * overall) / (kinds.sum(1, keepdims=True) + 20)).T
        self.sizes = np.log(sizes / sizes.sum())
        self.columns = {word: k for k, word in enumerate(telling)}
        self.before = {word: chr(k + 1) for k, word in enumerate(telling[:BEFORE])}

    def kind(self, words: list[str]) -> int:
        met = Counter(filter(self.columns.__contains__, words))
        rows = [self.columns[word] for word in met]
        return int(np.argmax(np.array([*met.values()], float) @ self.logs[rows] + self.sizes)) if rows else 0

    def read(self, text: str | None) -> tuple[int, Counter]:
        """(kind, how often each case occurs)."""
        words = tokens(text)
        kind = self.kind(words)
        last, get, first = [END, *words[:-1]], self.before.get, chr(kind)
        return kind, Counter([first + get(b, "\0") + w for b, w in zip(last, words, strict=True)])


def count_cases(docs: DataFrame, reader: Reader) -> DataFrame:
    """(case, times): how often each case of any document occurs in training documents."""
    shared = docs.sparkSession.sparkContext.broadcast(reader)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def rows() -> pa.RecordBatch:
            return pa.record_batch([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["case", "n"])

        for batch in batches:
            for text, train in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cases = shared.value.read(text)[1]
                found.update(cases if train else dict.fromkeys(cases, 0))
                if len(found) > FLUSH:
                    yield rows()
                    found.clear()
        yield rows()

    parts = docs.select("text", "train").mapInArrow(counted, "case string, n long")
    return parts.groupBy("case").agg(F.sum("n").alias("times"))


def to_cases(batch: pa.RecordBatch | pa.Table) -> Cases:
    found = batch["case"].to_pylist()
    kind, before = ([ord(case[k]) for case in found] for k in (0, 1))
    return Cases([case[2:] for case in found], batch["number"].to_numpy(), np.array(kind, np.int64), np.array(before, np.int64), batch["times"].to_numpy())


def add_up(cases: DataFrame, slots: int) -> np.ndarray:
    """The bits that follow each context, counted in one task for each core and added up."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(slots * CONTEXTS * 2, np.int64)
        for batch in batches:
            if batch.num_rows:
                count_bits(to_cases(batch), table)
        for at in range(0, len(table), BLOCK):
            # First bytes of all numbers, then second bytes: most are zeros side by side, which compress well.
            lanes = table[at : at + BLOCK].view(np.uint8).reshape(-1, 8).T
            yield pa.record_batch([pa.array([at], pa.int64()), pa.array([lanes.tobytes()])], ["at", "block"])

    def summed(blocks: pa.Table) -> pa.Table:
        lanes = (np.frombuffer(block.as_py(), np.uint8).reshape(8, -1) for block in blocks["block"])
        total = sum(np.ascontiguousarray(lane.T).view(np.int64).ravel() for lane in lanes)
        return pa.table({"at": blocks["at"][:1], "block": [total.astype(np.float32).tobytes()]})

    schema = "at long, block binary"
    parts = cases.coalesce(cases.sparkSession.sparkContext.defaultParallelism).mapInArrow(counted, schema)
    table = np.zeros(slots * CONTEXTS * 2, np.float32)
    for row in parts.groupBy("at").applyInArrow(summed, schema).toLocalIterator():
        table[row.at : row.at + BLOCK] = np.frombuffer(row.block, np.float32)
    return table


def learn_weights(cases: DataFrame, counts, size: int) -> np.ndarray:
    """What ``learn_mix`` makes of parts of the cases, added up; the parts depend on the cases alone."""

    def learned(part: pa.Table) -> pa.Table:
        sums = learn_mix(to_cases(part.sort_by([("order", "ascending"), ("case", "ascending")])), counts.value)
        return pa.table({"sums": [sums]})

    order = F.xxhash64("case")
    parts = cases.withColumn("order", order).groupBy(F.pmod(order, F.lit(size // PART + 1))).applyInArrow(learned, "sums array<double>")
    rows = parts.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()
    none = Cases([], *np.zeros((4, 0), np.int64))
    return np.array([row["sum"] for row in rows]) if rows else learn_mix(none, counts.value)


def stored(table: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte).

    Scores are log10 probabilities of the whole text as lower-cased words and an end.  Rows
    that ``held_out`` marks teach nothing.  Null and empty texts hold only the end.  Repeated
    rows are each scored, and without any training row all words are new.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    words = stored(count_words(docs), "word-counts")
    sums = words.agg(F.sum("c").alias("n"), F.count_if(F.col("c") > 0).alias("v"), F.sum("tops").alias("docs")).first()
    total = sums.n or 0
    tops = words.where("tops > 0").orderBy(F.desc("tops"), "word").limit(KINDS).collect()
    telling = words.where("c > 0").orderBy(F.desc("c"), "word").limit(TELLING).collect()
    tops, telling, sizes = [row.word for row in tops], [row.word for row in telling], [row.tops for row in tops]
    sizes = np.array([(sums.docs or 0) - sum(sizes), *sizes]) + 1
    reader = Reader(count_kinds(docs, tops, telling), sizes, telling)

    often = words.where("c > 1").select("word", (-F.col("c")).alias("rarity"))
    numbers = dense_position(often, ["rarity", "word"], "number").select("word", "number")
    known = words.select("word", "c").join(numbers, "word", "left").withColumn("number", F.coalesce("number", F.lit(0)))
    found = count_cases(docs, reader).withColumn("word", F.expr("substring(case, 3)"))
    cases = stored(found.join(known, "word").select("case", "times", "c", "number"), "word-cases")
    taught = cases.where("times > 0").select("case", "times", "number")
    size = taught.count()
    # Each document has one end, so ends count the documents of each kind.
    ends = taught.where(F.expr("substring(case, 3)") == END).groupBy(F.expr("ascii(case)").alias("kind")).agg(F.sum("times").alias("n"))
    kinds = np.ones(len(sizes))
    for row in ends.collect():
        kinds[row.kind] += row.n
    kind_costs = np.log10(kinds / kinds.sum())
    slots = min(max(SLOTS[0], 1 << (8 * size).bit_length()), SLOTS[1])
    counts = spark.sparkContext.broadcast(add_up(taught, slots))
    learned = learn_weights(taught, counts, size)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mix = Mixer(counts.value, learned)
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch["case"], batch["times"], batch["c"], pa.array(mix.log10(to_cases(batch)))], ["case", "times", "c", "score"])

    base = F.log10((F.col("c") + 0.5) / (total + 0.5 * ((sums.v or 0) + 1)))
    scores = stored(cases.mapInArrow(scored, "case string, times long, c long, score double").withColumn("base", base), "case-scores")
    short = scores.where((F.col("times") > 1) & (F.length("case") < 50))
    rows = short.orderBy(F.desc("times"), "case").limit(COMMON_CASES).select("case", "score", "base").toPandas()
    values = zip(rows.score, rows.base, strict=True)
    common = spark.sparkContext.broadcast((reader, dict(zip(rows.case, values, strict=True))))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, common_cases = common.value
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys, totals, owners, rare, times = [], [], [], [], []
                for text in part.column("text").to_pylist():
                    kind, bag = reader.read(text)
                    score, base, met = kind_costs[kind], 0.0, 0
                    for case, n in bag.items():
                        values = common_cases.get(case)
                        if values:
                            score += values[0] * n
                            base += values[1] * n
                            met += n
                        else:
                            owners.append(row)
                            rare.append(case)
                            times.append(n)
                    totals.append([score, base, met, bag.total(), len((text or "").encode())])
                    keys.append(row)
                    row += 1
                none = pa.nulls(len(rare), part.column("doc_id").type), pa.nulls(len(rare), pa.bool_()), pa.nulls(len(rare), pa.list_(pa.float64()))
                names = ["row", "doc_id", "held_out", "sums", "case", "n"]
                yield pa.record_batch([pa.array(keys, pa.int64()), part.column("doc_id"), part.column("held_out"), pa.array(totals, pa.list_(pa.float64())), pa.array([f"\x7f{k}" for k in keys], pa.string()), pa.nulls(len(keys), pa.int64())], names)
                yield pa.record_batch([pa.array(owners, pa.int64()), *none, pa.array(rare, pa.string()), pa.array(times, pa.int64())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, held_out boolean, sums array<double>, case string, n long"
    read = docs.select("doc_id", "text", "held_out").mapInArrow(looked_up, schema)
    # The row of a whole document has a key that no case has, as no kind has the number 127.
    values = scores.select("case", "c", F.col("score").alias("case_score"), "base")
    whole = read.join(values, read["case"] == values["case"], "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        F.max("sums").alias("sums"),
        F.coalesce(F.sum(F.col("case_score") * F.col("n")), F.lit(0.0)).alias("more_score"),
        F.coalesce(F.sum(F.col("base") * F.col("n")), F.lit(0.0)).alias("more_base"),
        F.coalesce(F.sum(F.when(F.col("c") > 0, F.col("n"))), F.lit(0)).alias("more_known"),
    )
    score, bases, known, size, length = (F.col("sums")[k] for k in range(5))
    score = score + F.col("more_score")
    return whole.select(
        "doc_id", "held_out",
        size.cast("long").alias("n_tokens"),
        (known + F.col("more_known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (bases + F.col("more_base")).alias("base_score"),
        score.alias("score"),
        (-score / float(np.log10(2)) / F.greatest(length, F.lit(1.0))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document scored by a model that learns from all but fold 1."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, sf_dir, "documents"), fold)
