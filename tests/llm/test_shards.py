from tidemark.llm.shards import assign_shards, write_shards


def test_only_large_prefixes_are_split(spark, tmp_path):
    rows = [(i, "x" * (i % 50), i) for i in range(2000)] + [(9000, "y" * 5000, 0), (9001, None, 0), (9002, "", 0)]
    rows += [(7, "again" * 20, 1)] * 30
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id long, text string, hash long").write.parquet(path)
    docs = spark.read.parquet(path)
    placed = assign_shards(docs, limit=1000).collect()
    assert sorted((r.doc_id, r.text or "", r.hash) for r in placed) == sorted((i, t or "", h) for i, t, h in rows)
    sizes, counts = {}, {}
    for r in placed:
        sizes[r.shard] = sizes.get(r.shard, 0) + len(r.text or "")
        counts[r.shard] = counts.get(r.shard, 0) + 1
    assert all(size <= 1000 or counts[name] == 1 for name, size in sizes.items())
    assert {r.shard: r.shard_bytes for r in placed} == sizes
    names = [name.removeprefix("bits") for name in sizes]
    # No shard lies inside another, and two halves that would fit together were never split.
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    for name in names:
        twin = name[:-1] + "10"[int(name[-1])]
        if twin in names:
            assert sizes["bits" + name] + sizes["bits" + twin] > 1000
    write_shards(docs, str(tmp_path / "shards"), limit=1000)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == len(names)


def test_small_and_empty_tables_have_one_shard_or_none(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    assert {(r.shard, r.shard_bytes) for r in assign_shards(docs).collect()} == {("bits", 1)}
    assert assign_shards(docs.limit(0)).count() == 0
