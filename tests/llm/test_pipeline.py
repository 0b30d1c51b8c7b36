import corpus_pipeline


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, scratch_dir):
    import random
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ren", "sha"], k=rng.randint(1, 4))) for _ in range(120))
    texts = [prose() for _ in range(80)]
    passage = " ".join(texts[0].split()[20:40])
    # The token is made up for the test.
    extra = {80: texts[3], 81: texts[3], 82: "12345 !!", 83: None, 84: prose() + " " + passage, 85: prose() + " token=abcdef123 end"}
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in [*enumerate(texts), *extra.items()]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs, kept = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch_dir)
        assert docs.columns == documents.columns
        docs.write.parquet(path := f"{scratch_dir}/{len(kept)}")
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    languages, distinct, clean, redacted = kept.values()
    assert set(range(86)) - set(languages) == {82, 83}
    assert set(languages) - set(distinct) == {80, 81}
    assert set(distinct) - set(clean) == {0, 84}
    assert redacted.keys() == clean.keys()
    assert {i for i in clean if clean[i] != redacted[i]} == {85} and redacted[85].endswith(" [secret] end")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(redacted)


def test_short_benchmark_items_cost_no_documents(spark, scratch_dir):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, "the red fox ran"), (2, "a dog"), (3, f"so {passage} end"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Red fox"), (2, passage), (3, "")], "item_id long, text string")
    items.write.parquet(f"{scratch_dir}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, scratch_dir)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: "the ran", 2: "a dog", 4: None}
