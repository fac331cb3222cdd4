"""Held-out accuracy of language prototypes, and texts without a language."""

from __future__ import annotations

from pyspark.sql import functions as F

from adrecon.llm import jobs, language_id


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = jobs.read(spark, folder, "documents").select("doc_id", "lang")
    found = jobs.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 200 and right >= 0.97


def test_texts_without_letters_and_odd_rows(spark):
    learn = [("the cat and the dog went there with them", "en", 1)] * 3 + [("der Hund und die Katze sind nicht hier", "de", 1)] * 3
    learn += [(None, "fr", 1), ("sans langue", None, 1)]
    labelled = spark.createDataFrame(learn, "text string, lang string, sample_of int")
    prototypes = language_id.learn_prototypes(labelled)
    assert sorted(prototypes) == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 %% 34"), (4, "THE DOG and the cat"), (4, "THE DOG and the cat"), (None, "nicht die Katze"),
            (6, "the other " * 150_000)]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in rows], "doc_id long, text string, lang_pred string")
    found = [(r["doc_id"], r["lang_pred"]) for r in language_id.predict_language(docs, prototypes).collect()]
    assert sorted(found, key=str) == sorted(
        [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (None, "de"), (6, "en")], key=str)
    kept = language_id.keep_known_languages(docs, prototypes)
    assert kept.columns == docs.columns and sorted(r["text"][:3] for r in kept.collect()) == ["THE", "THE", "nic", "the"]
    assert {r["lang_pred"] for r in language_id.predict_language(docs, {}).collect()} == {"und"}
    assert language_id.learn_prototypes(labelled.limit(0)) == {}


def test_short_texts_stay_and_long_foreign_ones_go(spark):
    learn = [("the cat and the dog went there with them", "en")] * 3 + [("der Hund und die Katze sind nicht hier", "de")] * 3
    prototypes = language_id.learn_prototypes(spark.createDataFrame(learn, "text string, lang string"))
    rows = [(1, "A."), (2, "Quux."), (3, "Ok!"), (4, "\u4e00\u4e8c\u4e09\u56db\u4e94\u516d\u4e03\u516b" * 40), (5, "12"), (6, "the dog"), (7, None)]
    kept = language_id.keep_known_languages(spark.createDataFrame(rows, "doc_id long, text string"), prototypes)
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 6}
