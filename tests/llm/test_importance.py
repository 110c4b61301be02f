import math
import random
from collections import Counter

import pytest

from kassabok.llm.importance import BUCKET_BITS, _kth, resample
from tests.llm.corpus import frame, words


def test_draws_documents_like_the_good_ones(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(words(rnd, 60, 50) + [f"junk{rnd.randrange(30)}" for _ in range(30 if i % 4 == 0 else 0)])) for i in range(800)]
    rows += [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 800, 3)] + [(5000, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in resample(frame(spark, rows), labels, share=0.7).collect()}
    assert len(got) == 802 and sum(r.kept for r in got.values()) == round(0.7 * 802)
    assert sum(r.kept for i, r in got.items() if i % 4 and i < 800) > 550
    assert got[900].log_weight == got[901].log_weight == 0
    again = {r.doc_id: r.kept for r in resample(frame(spark, rows), labels, share=0.7).collect()}
    assert again == {i: r.kept for i, r in got.items()}


def test_without_labels_or_documents(spark):
    docs, labels = frame(spark, [(i, "a b c") for i in range(50)]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sum(r.kept for r in resample(docs, labels, share=0.5).collect()) == 25
    assert sum(r.kept for r in resample(docs, labels).collect()) == 50
    assert resample(docs.where("doc_id < 0"), labels).count() == 0


def test_kth_row(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([1e9, -1e9, 0.0, rnd.random(), rnd.gauss(0, 50)])) for i in range(3000)]
    keys = spark.createDataFrame(rows, "doc_id long, key double")
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    for k in (1, 700, 1500, 3000):
        assert _kth(keys, k) == ordered[k - 1][::-1]


def test_weights_are_log_ratios_of_shares(spark):
    """Few words, so that no two of them or of their pairs share a bucket."""
    rnd = random.Random(6)
    bodies = {i: rnd.choices(["ab", "cd", "ef", "gh"], weights=[4, 2, 1, 1 + i % 2 * 5], k=rnd.randrange(12)) for i in range(120)}
    labels = spark.createDataFrame([(i, i % 2, int(i % 10 == 1)) for i in range(60)], "doc_id long, quality int, toxic int")
    good = [i for i in range(60) if i % 2 and i % 10 != 1]

    def features(i):
        """Words and pairs; a single word is also counted as a pair that lacks its second word."""
        body = bodies[i]
        return body + ([tuple(body)] if len(body) == 1 else list(zip(body, body[1:])))

    raw, target = Counter(f for i in bodies for f in features(i)), Counter(f for i in good for f in features(i))
    buckets = 1 << BUCKET_BITS

    def weight(f):
        return math.log((1 + target[f]) / (buckets + target.total())) - math.log((1 + raw[f]) / (buckets + raw.total()))

    got = {r.doc_id: r.log_weight for r in resample(frame(spark, [(i, " ".join(b)) for i, b in bodies.items()]), labels).collect()}
    assert got == pytest.approx({i: sum(map(weight, features(i))) for i in bodies})
