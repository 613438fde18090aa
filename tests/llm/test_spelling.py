"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random

from parcelstar.llm import spelling


def _near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if _near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[word] = (n, len(near), form, counts[form] if form else None)
    return out


def _root(word: str, found: dict[str, tuple]) -> str:
    while found[word][2]:
        word = found[word][2]
    return word


def test_variants_equal_a_comparison_of_all_words(documents):
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(200)]
    words += ["aaaaa" * n for n in (1, 5, 40)] + ["x" * 300 + "y" * n for n in range(4)]
    long = "".join(rng.choices("abcdefgh", k=90))
    words += [long, long[:40] + long[41:], long[:70] + "z" + long[70:], "z" + long, long + "z", long[:-1] + "z"]
    counts = {w: rng.choice([3, 4, 6, 9, 20, 50]) for w in words}
    every = [w for w, n in counts.items() for _ in range(n)] + ["twice", "twice", "few", "few", "few"]
    rng.shuffle(every)
    texts = [" ".join(every[i::7]).upper().replace("É", "é") for i in range(7)]
    rows = spelling.spelling_variants(documents(*texts, None, "", "1 2 3")).collect()
    expected = _expected(counts)
    assert {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"]) for r in rows} == expected
    assert {r["word"]: r["root"] for r in rows} == {w: _root(w, expected) for w in expected}
    assert len(rows) == len(expected) and any(_root(w, expected) != (f or w) for w, (_, _, f, _) in expected.items())


def test_no_words(documents):
    assert spelling.spelling_variants(documents(None, "", "a b c")).count() == 0
    assert spelling.spelling_variants(documents("a").limit(0)).count() == 0
