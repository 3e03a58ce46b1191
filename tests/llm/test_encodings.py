import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.bpe import document_tokens, encode_texts
from tidemark.llm.rans import Coder, shares
from tidemark.llm.tokens import read_checksums, read_tokens, write_tokens

TEXTS = [
    None, "", " ", "\n\n", "Hello  world", "a b\t c", "<|endoftext|> x", "naïve café e ́x", "日本語 テスト",
    "  lead and trail  ", "don't we'll 12345 !!!", "x" * 5000, "tab\t tab \t\n new", "  wide 　 space", "MiXeD CaSe İ",
]
ROWS = [(7 * i % 31, t, "ids") for i, t in enumerate(TEXTS)]


def library(name: str) -> tuple[str, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def test_word_ids_and_decoded_text_equal_the_library(spark):
    path, tokenizer = library("word_bpe_49k.json")
    table = spark.createDataFrame(ROWS, "doc_id long, text string, ids string")
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in document_tokens(table, path).collect()}
    for doc_id, text, _ in ROWS:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded))
        assert got[doc_id] == (len(ids), *digests), text
    assert encode_texts(table, path).columns == ["doc_id", "ids"]
    assert document_tokens(table.limit(0), path).count() == 0


def test_words_that_tasks_do_not_hold_are_joined_to_their_ids(spark):
    path, tokenizer = library("word_bpe_49k.json")
    rows = [*ROWS, (None, "a b unusual a unusual  b", "ids"), (None, "a a a a a a", "ids")]
    table = spark.createDataFrame(rows, "row long, text string, missing string")
    expected = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids, m) for i, t, m in rows)
    for common_bytes in (1, 2000):
        got = encode_texts(table, path, common_bytes=common_bytes).collect()
        assert sorted((str(r.row), r.ids, r.missing) for r in got) == expected


def test_token_files_give_back_all_ids_in_order(spark, tmp_path):
    path, tokenizer = library("byte_bpe_50k.json")
    rows = [*ROWS, (5, "again", "ids"), (5, "again", "ids")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(4), path, str(tmp_path / "t"))
    expected = sorted((i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t, _ in rows)
    got = sorted(read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [i for i, _ in expected]
    assert sorted((r.doc_id, r.ids) for r in got) == expected
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    sums = {r.start: r.ids_crc32 for r in read_checksums(spark, str(tmp_path / "t")).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got}


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for size in (1, 2, 255, 1000, 70_001):
        symbols = np.minimum(rng.geometric(0.05, size), 499)
        coder = Coder(shares(np.bincount(symbols, minlength=500)))
        data = coder.encode(symbols)
        assert (coder.decode(data, size) == symbols).all()
    assert len(data) < size
    with pytest.raises(ValueError):
        coder.decode(data[:-4] + bytes([data[-4] ^ 1]) + data[-3:], size)
