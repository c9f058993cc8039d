"""Spelling variants against a brute-force edit distance.

All words here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from reelsim.llm import spelling

TEXTS = "doc_id bigint, text string, n bigint"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lower = {k: k + 32 for k in range(65, 91)}
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice("aeinrstlodé") for _ in range(rng.randint(6, 10))) for _ in range(60)]
    texts = [None, "", "12 !", "x" * 5000, "x" * 5000 + " " + "x" * 4999, "abcdefg " * 300, "abcdefh " * 20 + "abcdeff " * 20,
             "abcdehh " * 2, "ABCDEFG Éabcdefg éabcdefg " * 2, "listens silents " * 3]
    for _ in range(300):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        changed = rng.choice([word[:at] + word[at + 1:], word[:at] + "e" + word[at:], word[:at] + "x" + word[at + 1:]])
        texts.append(" ".join([word] * rng.randint(1, 30) + [changed] * rng.randint(0, 3)))
    return texts


def test_variants_equal_brute_force(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], TEXTS)
    want = brute_force(texts)
    assert sum(w[0] is not None for w in want.values()) > 30 and want["abcdehh"][1] == "abcdefg"
    assert {r[0]: tuple(r[1:]) for r in spelling.document_spellings(docs).collect()} == want
    # Every two parts of split blocks meet.
    monkeypatch.setattr(spelling, "LEFT_WORDS", 3)
    monkeypatch.setattr(spelling, "RIGHT_WORDS", 5)
    assert {r[0]: tuple(r[1:]) for r in spelling.document_spellings(docs).collect()} == want


def test_no_words(spark):
    assert spelling.document_spellings(spark.createDataFrame([], TEXTS)).count() == 0
