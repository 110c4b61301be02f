"""Small made-up documents with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

WORDS = ["the", "and", "ing", "tion", "er", "on", "at", "was", "that", "Ünder", "naïve", "x1", "don't", "end."]


def words(rnd: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"{rnd.choice(WORDS)}{rnd.randrange(vocabulary)}" for _ in range(n)]


def documents(seed: int = 7, families: int = 12) -> list[tuple[int, str | None]]:
    """(doc_id, text): unrelated texts, families of near copies, exact copies that differ in
    case or not at all, shared passages, repetitive texts, and null, empty and blank ones."""
    rnd = random.Random(seed)
    texts: list[str | None] = [None, "", "   \n\t", "one", "One", "two words", "three short words", "!!! ???", "\x1c odd\x1cseparator"]
    passage = " ".join(words(rnd, 60))
    for f in range(families):
        base = words(rnd, rnd.choice([4, 6, 30, 120, 300]))
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(12)):
            edited = list(base)
            for _ in range(rnd.randrange(4)):
                edited[rnd.randrange(len(edited))] = f"edit{rnd.randrange(1000)}"
            texts.append((" " if rnd.random() < 0.8 else "\n").join(edited))
        if f % 3 == 0:
            texts += [" ".join(base).upper(), " ".join(base)]
        if f % 4 == 0:
            texts.append(" ".join([*words(rnd, 50), passage, *words(rnd, 20)]))
    texts += ["again " * 90, "again " * 90 + "end", "a b c " * 40, "b c a " * 40]
    ids = rnd.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))


def frame(spark, rows):
    """The rows as a table with unrelated columns whose names operators also use inside."""
    extra = [(i, t, "x", None, 0, "k", "c", 1.5) for i, t in rows]
    return spark.createDataFrame(
        extra, "doc_id long, text string, node string, size string, key int, component string, lang_pred string, score double"
    ).repartition(5)
