import random

from pyspark.sql import functions as F

from kassabok.llm.corpus_jobs import document_languages
from kassabok.llm.language_id import identify, train
from tests.llm.corpus import frame

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "lo"], "cc": ["été", "oux", "mi", "ant"]}


def text(rnd, lang, n):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randrange(1, 4))) for _ in range(n))


def test_learns_languages_and_keeps_odd_rows(spark):
    rnd = random.Random(3)
    rows = [(i, text(rnd, lang, rnd.randrange(5, 80)), lang) for i in range(60) for lang in SYLLABLES]
    odd = [(1, None, "aa"), (2, "", "bb"), (3, "12 %% \n", "cc"), (4, "lo lo", None), (5, "漢字", "aa")]
    filters = train(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string"))
    assert filters.languages == ("aa", "bb", "cc")
    tests = [(i, text(rnd, lang, 12)) for i, lang in enumerate(list(SYLLABLES) * 20)]
    got = {r.doc_id: r for r in identify(frame(spark, tests), filters).collect()}
    assert all(got[i].lang_pred == list(SYLLABLES)[i % 3] for i, _ in tests)
    got = {r.doc_id: r for r in identify(frame(spark, [r[:2] for r in odd]), filters).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and got[3].score == 0
    assert got[5].lang_pred in SYLLABLES and 0 <= got[5].score <= 1


def test_nothing_learned(spark):
    filters = train(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string"))
    assert [tuple(r)[-2:] for r in identify(frame(spark, [(1, "abc")]), filters).collect()] == [("und", 0.0)]


def test_held_out_accuracy(spark, mid_root):
    truth = spark.read.parquet(f"{mid_root}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, mid_root).where("held_out").join(truth, "doc_id").where("lang is not null")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right / n > 0.98
