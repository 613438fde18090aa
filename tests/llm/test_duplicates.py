"""Near-duplicate joins against brute force."""

from __future__ import annotations

import random

import numpy as np

from parcelstar.llm import lines, simhash
from parcelstar.llm.components import connected_components


def _groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 150), (150, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    ids = {i for pair in links for i in pair}
    assert found == {i: r for i, r in _groups(ids, links).items()}


def test_trie_join_finds_every_near_fingerprint(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**64, 60, np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (0, 1, 2, 3, 4)]
    values = sorted(set(near) | {0, 3, 2**63, 2**64 - 1})
    rows = [(i, v - 2**64 if v >= 2**63 else v) for i, v in enumerate(values)]
    nodes = spark.createDataFrame(rows, "id bigint, fingerprint bigint")
    pairs = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 2]
    found = [tuple(r) for r in simhash.near_fingerprints(nodes).collect()]
    assert set(map(frozenset, found)) and _groups(range(len(values)), found) == _groups(range(len(values)), pairs)


def test_near_duplicate_documents(documents):
    text = " ".join(f"w{i}" for i in range(3000))
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents(text, "one", None, text + " more", " ", "ONE", text)).collect()}
    assert [rows[i]["component_id"] for i in range(1, 8)] == [1, 2, 3, 1, 3, 2, 1]
    assert rows[3]["fingerprint"] == 0 and len(rows) == 7
    assert simhash.near_duplicates(documents("a").limit(0)).count() == 0


def test_repeated_lines_equal_brute_force(documents):
    rng = random.Random(9)
    line = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(26, 60)))
    known = [line() for _ in range(25)]
    texts = []
    for _ in range(60):
        own = []
        for _ in range(rng.randint(0, 5)):
            letters = list(rng.choice(known) if rng.random() < 0.5 else line())
            for _ in range(rng.randint(0, 3)):
                at = rng.randrange(len(letters))
                letters[at : at + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
            own.append("".join(letters))
        texts.append("\n".join(own))
    places = [(d, n, t.lower()) for d, text in enumerate(texts, 1) for n, t in enumerate(text.split("\n")) if len(t) >= 30]
    near = [
        (i, j) for i, (_, _, a) in enumerate(places) for j, (_, _, b) in enumerate(places[:i])
        if lines.within(a.encode(), b.encode(), 2)
    ]
    first = _groups(range(len(places)), near)
    expected = {(d, n) for i, (d, n, _) in enumerate(places) if first[i] != i}
    rows = lines.repeated_lines(documents(*texts, None)).collect()
    assert {(r["doc_id"], n) for r in rows for n in r["repeated"]} == expected and expected
    assert len(rows) == len(texts) + 1


def test_long_lines_may_differ_by_more(documents):
    rng = random.Random(3)
    texts, expected = [], []
    for size in (90, 96, 97, 130, 250, 400, 900):
        line = "".join(rng.choices("abcdefgh ", k=size))
        edits = max(2, size // 32)
        for changed in (edits, edits + 1):  # spread evenly, so that the runs between them are short
            other = list("".join(rng.choices("abcdefgh ", k=size)) if changed > edits else line)
            texts.append("".join(other))
            for i in range(changed):
                other[(i + 1) * size // (changed + 1)] = "" if i % 2 else "xy"[i % 4 // 2]
            texts.append("".join(other))
            expected += [[], [0] if lines.within(texts[-1].encode(), texts[-2].encode(), max(2, len(texts[-1]) // 32)) else []]
    words = [f"word{i}" for i in range(60)]
    texts += [" ".join(words), " ".join(words[:30] + words[31:])]
    expected += [[], [0]]
    rows = {r["doc_id"]: r["repeated"] for r in lines.repeated_lines(documents(*texts)).collect()}
    assert [rows[i] for i in range(1, len(texts) + 1)] == expected
    assert sum(map(len, expected)) == 6  # of 96 and 900 bytes, the copy is so much shorter that it may differ by less


def test_dropping_repeated_lines(documents):
    long = "this is a line that is long enough to count"
    kept = lines.drop_repeated_lines(documents(f"{long}\nshort", f"{long}\nshort", f"{long}!\nanother line that is also long enough", None, ""))
    assert kept.columns == ["doc_id", "text", "id", "line"]
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {
        1: f"{long}\nshort", 2: "short", 3: "another line that is also long enough", 4: None, 5: ""
    }


def test_texts_are_dropped_only_when_nothing_but_blank_lines_is_left(documents):
    footer = "a footer that many pages have in common"
    kept = lines.drop_repeated_lines(documents(f"one\n{footer}", f"roses\nare red\n{footer}", f"{footer}\n \r\n", footer))
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {1: f"one\n{footer}", 2: "roses\nare red"}
