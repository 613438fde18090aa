"""Secrets, toxicity and benchmark passages, on texts and credentials made up for these tests."""

from __future__ import annotations

import base64
import json
import random
import re

import numpy as np

from parcelstar.llm import alignment, contamination, secrets, toxicity


def _der(tag: int, content: bytes) -> bytes:
    size = len(content)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + content


# Made-up key material: the right structure around meaningless numbers.
RSA = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes(range(1, 40))) for _ in range(8)))
PUBLIC = _der(0x30, _der(0x30, _der(6, b"abc")) + _der(3, bytes(60)))


def _token(header: dict) -> str:
    parts = (json.dumps(header).encode(), b'{"sub":"nobody"}', b"signature-of-nothing")
    return ".".join(base64.urlsafe_b64encode(p).decode().rstrip("=") for p in parts)


def test_unconfirmed_secrets_follow_the_patterns():
    text = "é Password: abcdefghijkl! token=short AKIA" + "B" * 14 + " api_key = '" + "0f" * 10 + "' ſecret=abcdefghijklmn"
    found = [(kind, text[a:b]) for kind, a, b in secrets.secrets_of(text)]
    assert found == [
        ("assign", "Password: abcdefghijkl"),
        ("access", "AKIA" + "B" * 14),
        ("assign", "api_key = '" + "0f" * 10),
        ("hex", "0f" * 10),
    ]


def test_structure_confirms_encoded_keys_and_tokens():
    lines = re.sub("(.{64})", r"\1\n", base64.b64encode(RSA).decode()).rstrip()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{lines}\n-----END RSA PRIVATE KEY-----"
    assert [(k, pem[a:b]) for k, a, b in secrets.secrets_of(pem)] == [("private_key", lines)]
    assert ("private_key", 2, 2 + 2 * len(RSA)) in secrets.secrets_of("x " + RSA.hex() + " y")
    nested = base64.b64encode(pem.encode()).decode()
    assert secrets.secrets_of(nested)[0][0] == "private_key"
    token = _token({"alg": "HS256", "typ": "JWT"})
    assert secrets.secrets_of(f"({token})") == [("signed_token", 1, 1 + len(token))]
    for harmless in (_token({"typ": "JWT"}), base64.b64encode(PUBLIC).decode(), base64.b64encode(RSA[:-9]).decode()):
        assert secrets.secrets_of(harmless) == []


def test_encoded_secrets_are_found_wherever_they_stand():
    lines = re.sub("(.{64})", r"\1\n", base64.b64encode(RSA).decode()).split("\n")
    pem = ["-----BEGIN RSA PRIVATE KEY-----", *lines, "-----END RSA PRIVATE KEY-----"]
    for text in (
        "key: |\n    " + "\n    ".join(pem),
        "> > " + "\r\n> > ".join(pem),
        json.dumps({"key": "\n".join(pem)}),
        json.dumps(json.dumps({"key": "\r\n".join(pem)})),
        " +\n  ".join(json.dumps(line + "\n") for line in pem),
        "/keys/x" + "".join(lines),
    ):
        found = [(kind, text[a:b]) for kind, a, b in secrets.secrets_of(text)]
        assert [kind for kind, _ in found] == ["private_key"]
        assert found[0][1].startswith(lines[0]) and found[0][1].endswith(lines[-1])
    assert [k for k, *_ in secrets.secrets_of("id/00" + RSA.hex()) if k != "hex"] == ["private_key"]
    token = _token({"alg": "HS256", "typ": "JWT"})
    url = f"https://example.org/confirm/{token}?x=1"
    assert [(k, url[a:b]) for k, a, b in secrets.secrets_of(url)] == [("signed_token", token)]


def test_secret_rows(documents):
    rows = secrets.find_secrets(documents(None, "", "secret=abcdefghijklmnop")).collect()
    assert [len(r["secrets"]) for r in sorted(rows)] == [0, 0, 1]


def _edits(a: bytes, b: bytes) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_alignment_equals_edit_distance():
    rng = random.Random(5)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(0, 9))) for _ in range(2))
        assert [alignment.within(a, b, k) for k in range(4)] == [_edits(a, b) <= k for k in range(4)]
        if a:
            best = min(_edits(a, b[i:j]) for i in range(len(b) + 1) for j in range(i, len(b) + 1))
            match = alignment.best_match(a, b, 2)
            assert (match is None) == (best > 2)
            assert match is None or match[0] == best == _edits(a, b[match[1] : match[2]])


def test_passages_are_found_with_edits_and_only_then(spark, documents):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(rng.randint(12, 60)) for _ in range(30)]
    pages = [text(200) for _ in range(40)]
    expected = set()
    for i, item in enumerate(items):
        letters = list(item.upper() if i % 3 == 0 else item)
        letters = [c for c in letters if c.isascii()] if i % 3 == 0 else letters
        for at in rng.sample(range(len(letters)), int(len(item.encode()) * 0.04) if i % 3 else 0):
            letters[at] = "#"
        if i % 3:
            pages[i] = pages[i][:300] + " " + "".join(letters) + " " + pages[i][300:]
            expected.add((i + 1, i))
    frame = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = contamination.find_passages(documents(*pages, None, ""), frame).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert all(abs(r["start"] - 301) <= 4 for r in found)
    assert contamination.find_passages(documents("x"), frame.limit(0)).count() == 0


def test_one_label_for_each_text(spark):
    rows = [(1, 0), (1, 1), (1, 0), (2, 0), (2, 0), (3, None), (None, 1), (4, 7)]
    found = toxicity.usable_labels(spark.createDataFrame(rows, "doc_id bigint, toxic int"), "doc_id", "toxic").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 0)]


def test_toxicity_is_learned_and_generalises(spark, documents):
    rng = random.Random(2)
    plain = [f"word{i}" for i in range(300)]
    texts, labels = [], []
    for i in range(1200):
        words = rng.choices(plain, k=40)
        if i % 4 == 0:  # a made-up insult with changing endings
            words[rng.randrange(40)] = "grumbl" + rng.choice(["ing", "er", "ed", "y", "o", "ix"])
        texts.append(" ".join(words))
        labels.append((i + 1, int(i % 4 == 0)))
    table = spark.createDataFrame(labels, "doc_id bigint, toxic int")
    model = toxicity.fit(documents(*texts), table.where("doc_id % 5 != 0"))
    scores = {r["doc_id"]: r["score"] for r in model.score(documents(*texts, None)).collect()}
    held_out = [(scores[i] >= 0.5) == bool(toxic) for i, toxic in labels if i % 5 == 0]
    assert sum(held_out) / len(held_out) > 0.95
    assert scores[1201] < 0.5
    assert toxicity.fit(documents("a"), table.limit(0)).score(documents("a")).first()["score"] == 0


def test_edit_distance_of_many_pairs_at_once():
    rng = random.Random(4)
    pairs, budget = [], []
    for size in [*range(60), *range(60, 900, 7)]:
        text = rng.choices(b"abc", k=size)
        budget.append(rng.randint(0, 20))
        other = list(text)
        for _ in range(rng.randint(0, 2 * budget[-1])):
            at = rng.randint(0, len(other))
            other[at : at + rng.randint(0, 1)] = rng.choices(b"abc", k=rng.randint(0, 1))
        pairs.append(sorted((bytes(text), bytes(other)), key=len))
    sides = []
    for texts in zip(*pairs):
        size = np.array([len(t) for t in texts])
        sides += [alignment.byte_words(np.frombuffer(b"".join(texts), np.uint8)), np.cumsum(size) - size, size]
    expected = [alignment.within(a, b, k) for (a, b), k in zip(pairs, budget)]
    assert 20 < sum(expected) < len(pairs) - 20
    assert alignment.all_within(*sides, np.array(budget)).tolist() == expected
