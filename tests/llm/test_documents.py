"""Toxicity, language-model scores and benchmark leaks on small made-up texts."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm.language_model import score_texts
from tidemark.llm.tiling import drop_leaking, find_leaks
from tidemark.llm.toxicity import drop_toxic, fit_sentences, score_texts as toxicity_scores, train

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ren", "sto") for b in ("ba", "du", "fel", "gim", "nor", "pa", "tes", "vik")]


def sentences(rng: random.Random, count: int) -> list[str]:
    return [" ".join(rng.choices(WORDS, k=rng.randint(4, 12))) + "." for _ in range(count)]


def test_toxic_sentences_are_learned_from_document_labels(spark):
    # The insults are made up for this test.
    rng, rows, labels = random.Random(4), [], []
    for doc_id in range(600):
        text, toxic = sentences(rng, 8), doc_id % 4 == 0
        if toxic:
            text.insert(rng.randint(0, 8), f"you are a {rng.choice(['grobnak', 'zorfling'])} {rng.choice(WORDS)}.")
        rows.append((doc_id, " ".join(text), "x"))
        labels.append((doc_id, int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, toxic string")
    marks = spark.createDataFrame([*labels[:400], (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity_scores(docs, train(docs, marks)).collect()}
    wrong = [i for i, toxic in labels[400:] if (found[i].score >= 0.5) != toxic]
    assert len(wrong) <= 2
    assert all("you are" in s for i, toxic in labels[400:] if toxic for s in found[i].offending)
    assert found[900].score == found[901].score == 0
    kept = drop_toxic(docs, marks)
    assert kept.columns == docs.columns and 440 <= kept.count() <= 455
    assert drop_toxic(docs, marks.limit(0)).count() == 602
    assert toxicity_scores(docs.limit(0), train(docs.limit(0), marks)).count() == 0


def test_length_alone_makes_no_document_toxic():
    # The insult is made up for this test.
    rng = random.Random(5)
    texts = [" ".join([*sentences(rng, 8), "you grobnak." if k % 4 == 0 else ""]) for k in range(400)]
    model = fit_sentences(texts, [int(k % 4 == 0) for k in range(400)])
    long = " ".join(sentences(rng, 20_000))
    assert model.score(long)[0] < 0.1 and model.score(long)[1] == []
    score, offending = model.score(f"{long} you grobnak. {long}")
    assert score >= 0.5 and offending == ["you grobnak"]


def test_counts_are_exact_and_the_mix_beats_them(spark):
    rng = random.Random(6)
    topics = [rng.sample(WORDS, 12) for _ in range(3)]
    docs = [(i, " ".join(rng.choices(topics[i % 3], k=60)), "w") for i in range(300)]
    docs += [(400, None, "w"), (401, "", "w"), (402, "Unmet wordlike kaba", "w"), (403, docs[0][1], "w")]
    table = spark.createDataFrame(docs, "doc_id long, text string, word string")
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in docs}
    counts = Counter(w for i, words in tokens.items() if i % 5 != 1 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") % 5 == 1).collect()}
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 1, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert r.score < 0
    held = [got[i] for i in range(300) if i % 5 == 1]
    # Nothing can do better than to know each document's topic.
    best = -len(held) * (60 * math.log10(12) + math.log10(61))
    assert sum(r.base_score for r in held) < 1.2 * best < 1.05 * best < sum(r.score for r in held)
    assert score_texts(table.limit(0), F.lit(False)).count() == 0


def test_word_order_and_new_words_change_scores(spark):
    rng = random.Random(7)
    follows = dict(zip(WORDS, rng.sample(WORDS, len(WORDS)), strict=True))
    docs = []
    for i in range(200):
        words = [rng.choice(WORDS)]
        while len(words) < 40:
            words.append(follows[words[-1]] if rng.random() < 0.9 else rng.choice(WORDS))
        docs.append((i, " ".join(words)))
    mixed = docs[0][1].split()
    rng.shuffle(mixed)
    docs += [(1000, docs[0][1]), (1001, " ".join(mixed)), (1002, "kabadu"), (1003, "xqzjwv")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(table, F.col("doc_id") >= 1000).collect()}
    assert math.isclose(got[1000].base_score, got[1001].base_score)
    assert got[1000].score > got[1001].score + 10
    assert got[1002].score > got[1003].score + 1


def test_reordered_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [(i, " ".join(f"item{i}w{k}" for k in range(30))) for i in range(5)] + [(8, None), (9, "too short")]
    words = items[2][1].split()
    turned = " ".join(words[15:]) + ", and then " + " ".join(words[:15]).upper()
    docs = [
        (1, " ".join(sentences(rng, 5)) + " " + items[1][1] + " " + " ".join(sentences(rng, 5)), 1),
        (2, turned, 1), (3, " ".join(words[:15]), 1), (4, None, 1), (5, "", 1), (2, turned, 1), (6, "too short", 1),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in find_leaks(table, benchmark).collect())
    assert got == [(1, 1, 1.0, 1), (2, 2, 1.0, 2), (2, 2, 1.0, 2)]
    assert sorted(r.doc_id for r in drop_leaking(table, benchmark).collect()) == [3, 4, 5, 6]
    assert drop_leaking(table, benchmark.limit(0)).count() == 7


def test_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(9)
    docs = [(i, " ".join(rng.choices(WORDS[i % 4 * 10 :][:12], k=30))) for i in range(80)] + [(80, "x" * 300_000), (81, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in score_texts(table.repartition(n), F.col("doc_id") % 5 == 1).collect()} for n in (1, 6))
    assert one.keys() == many.keys() and len(one) == 82
    assert all(math.isclose(one[i], many[i], rel_tol=1e-4) for i in one)
