"""All stages of the corpus pipeline on made-up documents, odd rows among them."""

import os
import random

import corpus_pipeline
from tests.llm.test_documents import sentences


def test_each_stage_drops_or_cuts_what_it_names(spark, tmp_path):
    # The insults, documents and benchmark items are made up for this test.
    rng = random.Random(8)

    def text(count=12):
        return " ".join(sentences(rng, count))

    item, passage = text(6), text(14)
    docs = {i: text() for i in range(200)}
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    for i, toxic in labels:
        docs[i] += " you are a grobnak." if toxic else ""
    docs |= {300: docs[1], 301: f"{text()} {item} {text()}", 302: f"{text()} {passage}", 303: f"{text()} {passage} {text()}", 304: None, 305: ""}
    rows = [(i, t, "en", "s", None if t is None else len(t)) for i, t in docs.items()] + [(None, text(), None, None, 1)] * 2
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    table, counts = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        given = table
        stage(spark, table, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        table = spark.read.parquet(str(tmp_path / str(number)))
        counts.append({r.doc_id for r in table.collect()})
        assert number == 4 or table.columns == given.columns
    clean = {i for i, toxic in labels if not toxic} | {301, 302, 303, None}
    assert counts[0] == clean | {300, 304, 305}
    # 304 and 305 are both without words; of the copies 1 and 300, the first stays.
    assert counts[1] == counts[2] == clean | {304}
    assert counts[3] == counts[4] == (clean | {304}) - {301}
    cut = {r.doc_id: r for r in spark.read.parquet(str(tmp_path / "2")).collect()}
    assert passage in cut[302].text and passage not in cut[303].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in cut.values())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == table.count() == len(clean)


def test_empty_tables_pass_through(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        spark.read.parquet(source).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
