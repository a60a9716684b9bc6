import corpus_pipeline


def test_stages_only_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept
        kept = stage(spark, before, sf001)
        assert kept.columns == docs.columns, name
        assert kept.join(before, "doc_id", "left_anti").isEmpty(), name
    result = corpus_pipeline.run(spark, sf001).collect()
    assert {r.doc_id for r in result} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.7 * docs.count() < len(result) < docs.count()
    assert all(r.restored for r in result)


def test_near_copies_share_four_fifths_of_five_word_sequences(spark):
    words = [f"word{k}" for k in range(50)]
    # 41 of 51 five-word sequences are shared, and 43 of 51 four-word sequences.
    texts = [" ".join(words), " ".join([*words[:25], "other", *words[26:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_near_copy(spark, docs, "").collect()] == [0]
