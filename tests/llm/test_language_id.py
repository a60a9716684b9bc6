import numpy as np
from corpus_rows import table
from pyspark.sql import functions as F

from barlytics.llm import language_id

SCHEMA = "doc_id long, text string, lang string"


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2
    found = language_id.identify(docs, language_id.train(docs, learn)).join(docs.filter(~learn), F.col("id") == F.col("doc_id")).toPandas()
    right = found[found.language != "und"]
    assert len(found) > 200
    assert (right.language == right.lang).mean() > 0.98
    assert found.score.between(0, 1).all()


def test_odd_texts_and_few_labels(spark):
    rows = [(1, "The cat sat with the other cats", "en"), (2, "Die Katze und das Haus", "de"), (3, None, "en"), (4, "12 !? 3", "de"),
            (5, "", None), (6, "The other cats", None), (6, "The other cats", None), (None, "Das Haus", None)]
    docs = table(spark, rows, SCHEMA)
    found = language_id.identify(docs, language_id.train(docs, F.lit(True))).collect()
    assert sorted((str(r.id), r.language) for r in found) == [
        ("1", "en"), ("2", "de"), ("3", "und"), ("4", "und"), ("5", "und"), ("6", "en"), ("6", "en"), ("None", "de")]
    assert sorted(str(r.doc_id) for r in language_id.drop_undetermined(docs).collect()) == ["1", "2", "6", "6", "None"]


def test_without_labels_or_rows(spark):
    docs = table(spark, [(1, "Some words", None), (2, "--", None)], SCHEMA)
    found = language_id.identify(docs, language_id.train(docs, F.lit(True))).collect()
    assert sorted((r.id, r.language, r.score) for r in found) == [(1, None, 0.0), (2, "und", 0.0)]
    assert [r.doc_id for r in language_id.drop_undetermined(docs).collect()] == [1]
    assert language_id.drop_undetermined(table(spark, [], SCHEMA)).collect() == []


def test_features_do_not_depend_on_neighbours():
    texts = ["Été ab", "", "x", "ÀB cd efg", "yz"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts])])
    together = language_id.trigram_features(data, offsets)
    for k, text in enumerate(texts):
        alone = language_id.trigram_features(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text.encode())]))
        assert (together[offsets[k]:offsets[k + 1]] == alone).all()
