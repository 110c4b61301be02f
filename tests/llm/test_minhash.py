import random

from pyspark.sql import functions as F

from kassabok.llm.minhash import likeness, packed, with_fingerprint, with_next
from tests.llm.corpus import documents, frame, words


def test_likeness_estimates_jaccard_similarity(spark):
    rnd = random.Random(5)
    rows, truth = [], {}
    for i in range(300):
        base = words(rnd, 40 + 2 * i, 100_000)
        cut = rnd.randrange(len(base))
        other = base[:cut] + words(rnd, len(base) - cut, 100_000)
        sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (base, other)]
        truth[i] = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        rows.append((i, " ".join(base), " ".join(other)))
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    found = with_fingerprint(with_fingerprint(docs, "a", "one"), "b", "two").select("doc_id", likeness("one", "two").alias("near")).collect()
    errors = [r.near - truth[r.doc_id] for r in found]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.05


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "one"), (6, "one two three four"), (7, "a b c d e"), (8, " a\tb c d  e ")]
    prints = {r.doc_id: r.p for r in with_fingerprint(frame(spark, rows), "text", "f").select("doc_id", packed("f").alias("p")).collect()}
    assert prints[1] == prints[2] == prints[3] == ""
    assert prints[4] == prints[5] and prints[7] == prints[8]
    assert all(len(prints[i]) == 128 for i in range(4, 9))
    both = with_fingerprint(frame(spark, rows[:4]), "text", "f").withColumn("g", F.array().cast("array<int>"))
    assert [r.near for r in both.orderBy("doc_id").select(likeness("f", "g").alias("near")).collect()] == [1.0, 1.0, 1.0, 0.0]


def test_next_document(spark):
    ids = [*range(0, 3000, 7), 10**12, -5, 5_000_000]
    rows = [(i, f"t{i}") for i in ids]
    falling = sorted(ids, reverse=True)
    after = dict(zip(falling, falling[1:] + falling[:1], strict=True))
    got = {r.doc_id: r.next_text for r in with_next(frame(spark, rows), ["text"]).collect()}
    assert got == {i: f"t{after[i]}" for i in ids}
    assert [r.next_text for r in with_next(frame(spark, [(4, "alone")]), ["text"]).collect()] == ["alone"]
    assert with_next(frame(spark, documents()).where("doc_id is null"), ["text"]).count() == 0
