"""Language profiles: held-out accuracy and odd texts."""

import random

from pyspark.sql import functions as F

from posrecon.llm.language_id import identify_languages, keep_known_languages, learn_profiles, predict
from tests.llm.corpus import frame


def test_held_out_accuracy(spark, sf001):
    got = identify_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").where("held_out")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    assert got.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_are_undetermined(spark):
    docs = frame(spark, ["some plain words here", None, "", "12 + 3 = ?", "日本語"])
    languages, profiles = learn_profiles(docs)
    got = [tuple(r[0]) for r in docs.orderBy("doc_id").select(predict("text", languages, profiles)).collect()]
    assert [lang for lang, _ in got] == ["en", "und", "und", "und", "en"] and [s for _, s in got[1:4]] == [0, 0, 0]


def test_stage_keeps_known_and_fills_labels(spark):
    docs = frame(spark, ["some plain words here", None, "12", "more plain words"])
    docs = docs.withColumn("lang", F.when(F.col("doc_id") < 3, F.col("lang")))
    assert {(r["doc_id"], r["lang"]) for r in keep_known_languages(docs).collect()} == {(0, "en"), (3, "en")}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert keep_known_languages(unlabelled).count() == 4 and keep_known_languages(docs.limit(0)).count() == 0


def test_stage_judges_by_length(spark, sf001):
    pick = random.Random(1)
    finnish = ("kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan heille on annettu järki ja omatunto ja "
               "heidän on toimittava toisiaan kohtaan veljeyden hengessä jokainen on oikeutettu kaikkiin tässä julistuksessa "
               "esitettyihin oikeuksiin ja vapauksiin ilman minkäänlaista rotuun väriin sukupuoleen kieleen perustuvaa erotusta")
    letters = "".join(pick.choices("abcdefghijklmnopqrstuvwxyz    ", k=2000))  # made up for the test
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1, "A.", "en"), (-2, "Avec.", "fr"), (-3, finnish, None), (-4, letters, None)], docs.schema)
    kept = keep_known_languages(docs.unionByName(more))
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-1, -2}
    assert kept.count() >= docs.where("text rlike '[a-zA-Z]'").count() * 0.999
