"""BPE encoding and decoding through tables: word to ids, and id to piece.

Spark splits all texts into words and counts them, and each distinct word is encoded once.
The ids then go back to the places of their words.  Tasks look up common words by
themselves; all others are joined to the table of words.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.pieces import read_vocabulary
from tidemark.session import fresh_dir, read_table

WORD_VOCABULARY = "word_bpe_49k.json"
#: Rows given on at once, so that one batch of ids stays small.
ROWS = 1000
#: The words that every task looks up by itself hold at most this many bytes together.
COMMON_BYTES = 16_000_000


def default_vocabulary(name: str = WORD_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def word_tokenizer(vocabulary: str) -> Tokenizer:
    """The worker's tokenizer for a vocabulary, given as the text of a tokenizers file."""
    # Spark keeps the cores busy with tasks; threads inside each of them only add memory and time.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_words(texts: DataFrame, vocabulary: str) -> DataFrame:
    """(word, n, ids): each distinct word of ``texts (text)``, how often it occurs, and its ids."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for batch in batches:
            found = tokenizer.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            ids = pa.array([e.ids for e in found], pa.list_(pa.int32()))
            yield pa.record_batch([*batch.columns, ids], ["word", "n", "ids"])

    lines = F.replace(F.coalesce("text", F.lit("")), F.lit("\n"), F.lit(" "))
    words = texts.select(F.explode(F.split(lines, " ")).alias("word"))
    path = fresh_dir(spark, "encoded-words")
    words.groupBy("word").agg(F.count("*").alias("n")).mapInArrow(encoded, "word string, n long, ids array<int>").write.parquet(path)
    return spark.read.parquet(path)


class CommonWords:
    """Encodes texts by a table of words, leaving a hole for each word that it lacks."""

    def __init__(self, table: pa.Table) -> None:
        ids = table["ids"].combine_chunks()
        self.words = table["word"]
        # The last entry, which -1 picks, is the hole: one id that is filled in later.
        self.ids = np.append(ids.flatten().to_numpy(), 0).astype(np.int32)
        self.sizes = np.append(pc.list_value_length(ids).to_numpy(), 1).astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @functools.cached_property
    def rows(self) -> dict[str, int]:
        return {word: row for row, word in enumerate(self.words.to_pylist())}

    def encode(self, text: str) -> tuple[np.ndarray, list[str]]:
        """The text's ids, with ``-1 - k`` in place of the k-th of the missing words, and those words."""
        words = text.replace("\n", " ").split(" ")
        rows = np.fromiter(map(self.rows.get, words, repeat(-1)), np.int64, len(words))
        sizes = self.sizes[rows]
        before = np.cumsum(sizes) - sizes
        ids = self.ids[np.repeat(self.starts[rows] - before, sizes) + np.arange(sizes.sum())]
        missing: dict[str, int] = {}
        for at in np.flatnonzero(rows < 0).tolist():
            ids[before[at]] = -1 - missing.setdefault(words[at], len(missing))
        return ids, list(missing)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", common_bytes: int = COMMON_BYTES) -> DataFrame:
    """All columns but the text, and its token ids: ``ids array<int>``.

    ``vocabulary`` is the path of a tokenizers file whose words end at white space; the ids
    equal the library's, without added special tokens.  Null and empty texts have no ids.
    Repeated rows are each encoded.  A column named ``ids`` is replaced.
    """
    spark = docs.sparkSession
    others = [c for c in docs.columns if c not in (text, "ids")]
    names = [f"c{k}" for k in range(len(others))]
    given = docs.select(*others, text).toDF(*names, "text")
    words = encode_words(given.select("text"), vocabulary)
    # Words that occur n times fill n times their size, so those with n >= total / common_bytes are small together.
    total = words.agg(F.sum(F.col("n") * (F.octet_length("word") + 1))).first()[0] or 0
    is_common = F.col("n") >= total / common_bytes
    common = spark.sparkContext.broadcast(CommonWords(words.where(is_common).select("word", "ids").toArrow()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                found = [common.value.encode(t or "") for t in part.column(len(names)).to_pylist()]
                offsets = np.cumsum([0, *(len(ids) for ids, _ in found)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([ids for ids, _ in found])))
                missing = pa.array([m or None for _, m in found], pa.list_(pa.string()))
                rows = pa.array(np.arange(row, row + len(found)))
                row += len(found)
                yield pa.record_batch([*part.columns[:-1], ids, missing, rows], [*names, "ids", "missing", "row"])

    schema = given.select(
        *names, F.array(F.lit(0)).alias("ids"), F.array(F.lit("")).alias("missing"), F.lit(0).cast("long").alias("row")
    ).schema
    schema["missing"].nullable = True
    path = fresh_dir(spark, "encoded-texts")
    given.mapInArrow(encode, schema).write.parquet(path)
    found = spark.read.parquet(path)
    places = found.where("missing is not null").select("row", F.posexplode("missing").alias("place", "word"))
    looked_up = places.join(words.where(~is_common).select("word", F.col("ids").alias("part")), "word")
    parts = looked_up.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "part")))["part"].alias("parts"))
    filled = F.flatten(F.transform("ids", lambda i: F.when(i < 0, F.get("parts", -1 - i)).otherwise(F.array(i))))
    whole = found.where("missing is null").select(*names, "ids")
    return whole.union(found.where("missing is not null").join(parts, "row").select(*names, filled)).toDF(*others, "ids")


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows with ``decoded``, the pieces of ``ids`` joined by spaces.

    This is what the tokenizers library decodes for a vocabulary without a decoder of its
    own, special tokens included.  Null ids count as none, and unknown ids have no piece.
    """
    tokenizer = Tokenizer.from_str(read_vocabulary(vocabulary))
    if tokenizer.decoder is not None:
        raise ValueError("this vocabulary has a decoder of its own; pieces can't be joined by spaces")
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    given = encoded.drop("decoded")
    schema = given.withColumn("decoded", F.lit("")).schema
    columns = given.columns
    place = columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                ids = part.column(place).fill_null(pa.scalar([], part.column(place).type))
                flat = ids.flatten()
                found = flat.filter(pc.less(flat, len(table)))
                sizes = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
                if len(found) < len(flat):
                    known = np.concatenate([[0], np.cumsum(pc.less(flat, len(table)).to_numpy(zero_copy_only=False))])
                    ends = np.cumsum(sizes)
                    sizes = known[ends] - known[ends - sizes]
                offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                joined = pc.binary_join(pa.ListArray.from_arrays(offsets, table.take(found)), " ")
                yield pa.record_batch([*part.columns, joined], [*columns, "decoded"])

    return given.mapInArrow(decode, schema)


def document_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Size and digests of each document's ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again."""
    return document_tokens(read_table(spark, sf_dir, "documents"), default_vocabulary())
