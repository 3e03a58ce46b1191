import hashlib
import re
from zlib import crc32

from tidemark.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string, row int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row, text):
    doc_id, _, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes, at):
    """(root, siblings from bottom to top as (before, after)) of one leaf, hashing the whole tree."""
    path = []
    while len(nodes) > 1:
        first = at - at % 8
        path.append(("".join(nodes[first:at]), "".join(nodes[at + 1 : first + 8])))
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        at //= 8
    return nodes[0], path


def expected(rows):
    trees = {}
    for row in rows:
        trees.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    order = sorted(trees)
    for lang in order:
        trees[lang].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[1])))
    leaves = {lang: [leaf_of(r, r[1]) for r in trees[lang]] for lang in order}
    subroots = [climb(leaves[lang], 0)[0] for lang in order]
    out = []
    for number, lang in enumerate(order):
        for at, row in enumerate(trees[lang]):
            (subroot, below), (root, above) = climb(leaves[lang], at), climb(subroots, number)
            text, node = row[1], leaves[lang][at]
            if row[0] is not None and crc32(str(row[0]).encode()) % 3 == 0 and text is not None:
                node = leaf_of(row, re.sub("[A-Z]", lambda m: m[0].lower(), text))
            for before, after in below + above:
                node = sha(before + node + after)
            proof = sha("".join(b + a for b, a in below + above))
            out.append((row[0], leaves[lang][at], subroot, root, proof, node, node == root))
    return out


def test_manifest_matches_whole_trees(spark):
    rows = [(i, f"Text {i} Ä" if i % 4 else f"text {i}", lang, f"s{i % 3}", i, "x", 1)
            for lang, ids in [("en", range(0, 700)), ("de", range(1000, 1009)), ("fr", range(2000, 2001)), ("é", range(3000, 3064)), ("", range(4000, 4065))]
            for i in ids]
    rows += [(9000, None, None, None, None, "x", 1), (None, "", None, "s", 0, "x", 1), (None, "A" * 200_000, "en", None, 3, "x", 1)]
    rows += [(5, "Other", "en", "s", 1, "x", 1), (6, "Twice", "de", "s", 1, "x", 1), (6, "Twice", "de", "s", 1, "x", 1)]
    rows += [(7000 + i, "alone", f"l{i}", "s", 1, "x", 1) for i in range(20)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = sorted(expected(rows), key=str)
    # With blocks of 8 leaves, the digests of 88 blocks are swapped in several rounds.
    for depth in (1, manifest.DEPTH):
        got = manifest.manifest_of_documents(table, depth).collect()
        assert sorted((tuple(r) for r in got), key=str) == want


def test_empty_table_has_no_proofs(spark):
    assert manifest.manifest_of_documents(spark.createDataFrame([], SCHEMA)).count() == 0
