import random
import re

from xxhash import xxh64_intdigest

from tidemark.llm.simhash import fingerprint, keep_first_copies, near_duplicates


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts() -> dict[int, str | None]:
    rng = random.Random(3)
    words = [f"Wörd{k}" for k in range(300)]
    found = {0: None, 1: "", 2: " \n", 3: "one", 4: "One", 5: "one two"}
    for group in range(40):
        base = rng.choices(words, k=400)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(400)] = rng.choice(words)
            found[len(found)] = " ".join(copy)
    return found


def test_groups_match_a_comparison_of_all_pairs(spark):
    docs = texts()
    marks = {i: plain_fingerprint(t or "") for i, t in docs.items()}
    assert all(fingerprint(t or "", 3) == marks[i] for i, t in docs.items())
    root = {i: i for i in docs}
    for _ in docs:
        for i in docs:
            near = [root[j] for j in docs if (marks[i] ^ marks[j]).bit_count() <= 3]
            root[i] = min(near)
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(rows).collect()}
    assert got == {i: (f"{marks[i]:016x}", root[i]) for i in docs}
    assert len(set(root.values())) < len(docs) - 20


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 5), (2, "a b c d", 6), (3, None, 7), (4, "", 8), (None, "x y z", 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node long")
    kept = keep_first_copies(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.node) for r in kept.collect()) == [(0, 9), (1, 5), (3, 7)]
    assert near_duplicates(table.limit(0)).count() == 0


def test_shared_and_missing_ids_lose_no_document(spark):
    rows = [(1, "a b c d", 1), (1, "quite another text here", 2), (2, "a b c d", 3), (None, "a b c d", 4),
            (None, "lost and found", 5), (None, "lost and found", 5), (None, "something else again", 6)]
    kept = keep_first_copies(spark.createDataFrame(rows, "doc_id long, text string, mark long")).collect()
    assert sorted(r.mark for r in kept) == [1, 2, 5, 6]
