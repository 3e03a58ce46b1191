import random

from tidemark.llm.repeats import drop_repeats, repeat_groups, repeat_sizes, with_repeats

LENGTH = 40


def plain_marks(docs: dict[int, str], length: int) -> dict[int, list[bool]]:
    """Which bytes of each document some earlier string of ``length`` bytes covers."""
    seen, marks = set(), {}
    for doc_id in sorted(docs):
        data = docs[doc_id].encode()
        marks[doc_id] = [False] * len(data)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                marks[doc_id][at : at + length] = [True] * length
            seen.add(data[at : at + length])
    return marks


def passages() -> dict[int, str]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdé\0", k=rng.randint(2, 9)))
    shared = [" ".join(word() for _ in range(30)) for _ in range(4)]
    docs = {}
    for doc_id in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 15))) for _ in range(4)]
        for _ in range(rng.randint(0, 3)):
            text = rng.choice(shared)
            start = rng.randint(0, 60)
            parts.insert(rng.randint(0, 4), text[start : start + rng.randint(30, 150)])
        docs[doc_id] = "".join(parts)
    docs[60] = docs[3]
    docs[61] = "ab" * 200
    docs[62] = "x" * 39
    docs[63] = ""
    return docs


def test_removed_bytes_match_a_search_of_all_strings(spark):
    docs = passages()
    expected = plain_marks(docs, LENGTH)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(5)
    for crowd in (2000, 3):
        for row in with_repeats(table, LENGTH, crowd).collect():
            marks = [False] * len(row.text.encode())
            for span in row.spans or ():
                marks[span.start : span.stop] = [True] * (span.stop - span.start)
            assert marks == expected[row.doc_id], (crowd, row.doc_id)
    assert any(map(any, expected.values()))


def test_groups_hold_all_occurrences_of_a_string(spark):
    common = "the quick brown fox jumps over the lazy dog and runs away"
    docs = {1: "A" + common + "1", 2: "B" + common + "2", 3: "C" + common + "3"}
    found = repeat_groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), LENGTH).collect()
    texts = {}
    for r in found:
        texts.setdefault(r.group, []).append((r.doc_id, docs[r.doc_id][r.start : r.stop], r.first))
    assert texts
    for rows in texts.values():
        assert sorted(d for d, *_ in rows) == [1, 2, 3]
        assert len({t for _, t, _ in rows}) == 1
        assert [d for d, _, first in rows if first] == [1]


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine ten eleven twelve thirteen " * 3
    rows = [(1, None, "a"), (2, text, "b"), (2, text, "b"), (3, "", "c"), (None, "short", "d")]
    table = spark.createDataFrame(rows, "doc_id long, text string, node string")
    kept = {(r.doc_id, r.text, r.node) for r in drop_repeats(table).collect()}
    once = text[: len(text) // 3]
    # A document given twice loses only what it repeats itself.
    assert kept == {(1, None, "a"), (2, once, "b"), (3, "", "c"), (None, "short", "d")}
    assert drop_repeats(table).count() == 5
    assert repeat_sizes(table.limit(0)).count() == 0
