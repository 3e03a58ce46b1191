import re
from math import ceil

from tidemark.llm.licenses import NOTICES, PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, row long, labels string"


def judged(text, threshold=0.9):
    """Every phrase place and every block of each template's width, compared one by one."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    base = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    score, labels = (1.0 if base else 0.0), {label for _, label in base}
    for label, notice in NOTICES:
        wanted, width = set(notice.split()), int(len(notice.split()) / threshold + 1e-9)
        for i in range(len(words)):
            shared = len(wanted & set(words[i : i + width]))
            if shared >= ceil(threshold * len(wanted) - 1e-9):
                labels.add(label)
                score = max(score, shared / len(wanted))
    places = [i for i, _ in base]
    ends = (min(places), max(places)) if places else (None, None)
    return (len(words), len(base), *ends, ",".join(sorted({b for _, b in base})), ",".join(sorted(labels)), score)


def test_scan_matches_a_comparison_of_all_blocks(spark):
    notice = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    gpl = "GNU General Public License as published by the Free Software Foundation, either version 3"
    texts = [
        None, "", " \t\n", "Under the MIT license", "under the mit\nlicense. Released UNDER the MIT License!",
        "Komm mit. Released under the Apache License, Version 2.0.", "license mit the under", "Licensed under CC BY-NC 4.0.",
        notice, notice.replace("source", "text"), notice.replace("source and binary", "some other"), gpl, gpl.replace("published", "printed"),
        gpl.replace("Public", "Public été"), "This worK is licensed under the GNU General Public License, version 3",
        "mit " * 50 + "under the mit license " * 40, "the quick brown fox " * 9000 + "apache license version 2 " + "of the license " * 3000,
        "version 3, license public general gnu the under licensed is work this", "under the under the mit license license",
    ]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(3, texts[3], 0, "x"), (None, texts[4], 0, "x"), (None, texts[4], 0, "x")]
    got = sorted((tuple(r) for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted(((i, *judged(t)) for i, t, *_ in rows), key=str)
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_lower_threshold_finds_looser_blocks(spark):
    text = "creative commons licence attribution noncommercial 4 0 international"
    table = spark.createDataFrame([(1, text, 0, "")], SCHEMA)
    assert [r.labels for r in scan_licenses(table).collect()] == [""]
    assert [(r.labels, r.score) for r in scan_licenses(table, threshold=0.8).collect()] == [judged(text, 0.8)[-2:]]
