"""Stray spellings against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

import pytest

from kassabok.operators.spellings import similar_descriptions


def form(text):
    return unicodedata.normalize("NFC", text.strip().casefold())


def digits(text):
    return [c for c in text if c in "0123456789"]


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) < len(b):
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    apart = [i for i in range(len(a)) if a[i] != b[i]]
    swapped = len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]]
    return len(apart) == 1 or swapped


def corrections(counts, factor):
    for text, uses in counts.items():
        found = []
        for other, n in counts.items():
            a, b = form(text), form(other)
            if other != text and a and b and n >= factor * uses:
                if a == b or (min(len(a), len(b)) >= 5 and digits(a) == digits(b) and one_error(a, b)):
                    found.append((a != b, -n, other))
        if found:
            yield text, uses, min(found)[2], -min(found)[1]


@pytest.mark.parametrize("factor", [1.5, 4])
def test_equals_a_comparison_of_all_pairs(spark, factor):
    """Made-up descriptions over few letters, so that many are alike in several ways."""
    rnd = random.Random(5)
    names = ["".join(rnd.choices("abé1 ", k=rnd.randrange(3, 8))) for _ in range(400)]
    names += [rnd.choice([str.upper, lambda t: t + " ", lambda t: unicodedata.normalize("NFD", t)])(t) for t in names[:120]]
    counts = Counter({name: rnd.choice([1, 1, 2, 3, 6, 12]) for name in [*names, "", "  ", "12 ab", "21 ab", "x" * 255]})
    rows = [(name,) for name in counts.elements()] + [(None,)] * 40
    got = similar_descriptions(spark.createDataFrame(rows, "description string"), factor).collect()
    want = set(corrections({k: v for k, v in counts.items() if form(k)}, factor))
    assert len(got) == len(want) > 50
    assert {tuple(r) for r in got} == want


def test_two_descriptions_cannot_correct_each_other(spark):
    with pytest.raises(ValueError):
        similar_descriptions(spark.createDataFrame([("a",)], "description string"), 1)
