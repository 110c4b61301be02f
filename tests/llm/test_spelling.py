import random
import re
from collections import Counter

import pytest

from kassabok.llm.spelling import count_words, group_variants, spelling_variants
from tests.llm.corpus import documents, frame

SCHEMA = "word string, n long, form string, near int"


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def by_all_pairs(counts):
    """{word: (form, root, n, n_near, form_n)} by comparing all words."""
    forms, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, n in counts.items():
        best = min(near[word], key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best is not None and counts[best] >= 2 * n else None

    def root(word):
        return word if forms[word] is None else root(forms[word])

    return {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def found(table):
    rows = table.select("word", "form", "root", "n", "n_near", "form_n").collect()
    result = {r[0]: tuple(r)[1:] for r in rows}
    assert len(result) == len(rows)
    return result


@pytest.mark.parametrize("range_words", [1 << 16, 40])
def test_variants_match_all_pairs(spark, range_words):
    rnd = random.Random(range_words)
    words = {"".join(rnd.choice("abà") for _ in range(rnd.choice([1, 5, 6, 7]))) for _ in range(250)}
    words |= {"ordinary", "ordinari", "ordinar", "rdinar", "rdinary", "aaaaa", "aaaaaa", "é" * 300, "é" * 299}
    counts = {w: rnd.choice([3, 4, 8, 20, 50, 300]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x", 0) for w, n in counts.items()], SCHEMA).repartition(4)
    assert found(group_variants(table, range_words)) == by_all_pairs(counts)


def test_words_of_texts(spark):
    texts = [*(t for _, t in documents(3)), "Größe große GROSSE ×÷aÀbc", None, "tion1tion2 " * 3, "it's isn't", "x" * 100_000]
    docs = frame(spark, list(enumerate(texts)))
    lower = str.maketrans({c: c + 32 for c in range(65, 91)})
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 4)
    expected = {w: n for w, n in counts.items() if n >= 2}
    assert dict(map(tuple, count_words(docs, 4, 2).collect())) == expected
    assert found(spelling_variants(docs)) == by_all_pairs({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})


def test_no_words(spark):
    assert spelling_variants(frame(spark, [(1, None), (2, "")])).count() == 0
