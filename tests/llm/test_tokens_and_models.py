"""Tokenizers against their libraries, the language model against a direct computation, archives as round trips."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from parcelstar.llm import byte_pairs, language_model, sketches, token_counts, warc
from parcelstar.llm.files import open_file

ODD = [
    None, "", " ", "aaaaaaa aaaa", "  \n\n x  ", "ΟΔΟΣ σς İ", "<|endoftext|> hi<|startoftext|>", "é" * 50, "日本語 👍🏽",
    "!!!'s don't", "x" * 3000, "12345 67890", "edededed anananan", "The the THE", "\ua7cb\ua7dc x\ua7dc",
]


def test_byte_pairs_equal_the_library_and_decode(documents, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.load_merges(path).ranks, special_tokens={}
    )
    rows = byte_pairs.decode(byte_pairs.encode(documents(*ODD), path), path).collect()
    for row in rows:
        text = ODD[row["doc_id"] - 1] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    assert len(rows) == len(ODD)


def test_token_counts_equal_the_library_at_every_prefix(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    known = token_counts.load_counts(path)
    length = lambda text: len(known.library.encode(text, add_special_tokens=False))
    rows = token_counts.count_tokens(documents(*ODD), path).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == {i: length(t or "") for i, t in enumerate(ODD, 1)}
    for word in ("unbelievably", "naïveté", "xqzzt", "日本語"):
        assert known.prefix_counts(word) == [length(word[: i + 1]) for i in range(len(word))]
    text = "unbelievably zqxj thorouen"
    for limit in range(8):
        most = max(i for i in range(len(text) + 1) if length(text[:i]) <= limit)
        assert known.count(text, limit)[1] == len(text[:most].replace(" ", ""))


def test_stored_counts_answer_every_limit(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    known = token_counts.load_counts(path)
    length = lambda text: len(known.library.encode(text, add_special_tokens=False))
    texts = ["unbelievably zqxj thorouen", "naïveté 日本語 xqzzt", ""]
    for row in token_counts.count_tokens(documents(*texts), path, limit=3).collect():
        text = texts[row["doc_id"] - 1]
        most = [max(i for i in range(len(text) + 1) if length(text[:i]) <= n) for n in range(1, length(text) + 1)]
        assert row["letters_by_limit"] == [len(text[:i].replace(" ", "")) for i in most]


def _direct(train: list[str], text: str, order: int) -> float:
    """Interpolated modified Kneser-Ney, counted with dictionaries."""
    grams = {n: Counter() for n in range(1, order + 1)}
    for t in train:
        words = ["<s>"] * (order - 1) + t.lower().split() + ["</s>"]
        grams[order].update(tuple(words[i - order + 1 : i + 1]) for i in range(order - 1, len(words)))
    raw = grams[order]
    for n in range(order - 1, 0, -1):
        shorter = Counter()
        for gram, count in raw.items():
            shorter[gram[1:]] += count
        distinct = Counter(gram[1:] for gram in raw)
        grams[n] = Counter({g: shorter[g] if g[0] == "<s>" else distinct[g] for g in shorter})
        raw = shorter
    taken, total, rest = {}, defaultdict(int), defaultdict(float)
    for n, counts in grams.items():
        taken[n] = language_model.discounts(*(sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)))
        for gram, count in counts.items():
            total[gram[:-1]] += count
            rest[gram[:-1]] += taken[n][min(count, 3)]

    def p(gram: tuple) -> float:
        lower = p(gram[1:]) if len(gram) > 1 else 1 / (len(grams[1]) + 1)
        if not total[gram[:-1]]:
            return lower
        count = grams[len(gram)][gram]
        return (count - taken[len(gram)][min(count, 3)] + rest[gram[:-1]] * lower) / total[gram[:-1]]

    words = ["<s>"] * (order - 1) + text.lower().split() + ["</s>"]
    return sum(math.log10(p(tuple(words[i - order + 1 : i + 1]))) for i in range(order - 1, len(words)))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_equals_direct_computation(documents, order):
    rng = random.Random(order)
    train = [" ".join(rng.choices("abcdefgh", [8, 7, 6, 5, 4, 3, 2, 1], k=rng.randint(0, 30))) for _ in range(60)]
    texts = [*train[:5], "a b zzz c", "", "H G F"]
    model = language_model.fit(documents(*train), order=order)
    scores = {r["doc_id"]: r for r in model.score(documents(*texts, None)).collect()}
    for i, text in enumerate(texts, 1):
        assert scores[i]["score"] == pytest.approx(_direct(train, text, order), rel=1e-5)
    assert scores[6]["n_tokens"] == 5 and scores[6]["n_known"] == 4
    assert scores[9]["score"] == scores[7]["score"]


def test_language_model_reads_two_words_of_context_by_default(documents):
    train = ["a b c", "a b c", "x b d", "x b d", "a b d"]
    scores = language_model.fit(documents(*train)).score(documents("a b c", "x b c")).collect()
    assert {r["doc_id"]: r["score"] for r in scores} == pytest.approx(
        {i: _direct(train, text, 3) for i, text in enumerate(["a b c", "x b c"], 1)}, rel=1e-5
    )


@pytest.mark.parametrize("width", [1, 13, 21, 22, 32, 33, 64])
def test_packed_numbers_round_trip(width):
    columns = np.random.default_rng(width).integers(0, 2**width, (5, 40), np.uint64, endpoint=False) if width < 64 else None
    columns = np.full((5, 3), 2**64 - 1, np.uint64) if columns is None else columns
    assert (language_model.unpack(language_model.pack(columns, width), 5, width) == columns).all()


def test_language_model_of_nothing(documents):
    assert language_model.fit(documents("a").limit(0)).score(documents("a b")).first()["score"] == 0


def test_archives_round_trip(spark):
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c d", None), (5, "u", ""), (4, "u", "ü" * 9), (5, "u", ""), (None, "u", "same")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    index = warc.index_archives(files)
    rows = warc.read_records(index).collect()
    found = sorted((r["id"] or "", r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows)
    assert found == [
        ("", "response", None, 4), ("1", "revisit", "2", 4), ("2", "response", None, 4), ("3", "revisit", "5", 0),
        ("4", "response", None, 18), ("5", "response", None, 0), ("5", "response", None, 0),
    ]
    one = warc.read_records(index.where("id = '4'")).collect()
    assert [bytes(r["payload"]).decode() for r in one] == ["ü" * 9]
    with open_file(files.first()["file"]) as stream:
        assert warc.bundle_index(stream)


def test_archives_of_two_calls_share_a_folder(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a")], "page_id bigint, url string, html string")
    calls = [warc.write_archives(pages, f"file:{tmp_path}").first()["file"] for _ in range(2)]
    assert len({name.rpartition("/")[2].split("-")[0] for name in calls}) == 2


def test_sketches_estimate_and_merge(documents):
    words = [f"w{i}" for i in range(6000)]
    large, part = " ".join(words), " ".join(words[1000:1600])
    a, b = sketches.sketch(large), sketches.sketch(part)
    assert sketches.compare(b, a)[1] == 1.0 and sketches.compare(a, b)[1] == pytest.approx(0.1, abs=0.06)
    halves = sketches.merge(sketches.sketch(" ".join(words[:3004])), sketches.sketch(" ".join(words[3000:])))
    assert halves.text() == a.text()
    texts = [large, None, "one two", "a b c d e f g h i"]
    rows = {r["doc_id"]: r for r in sketches.compare_with_edits(documents(*texts)).collect()}
    for i, text in enumerate(texts, 1):
        following, text = texts[i - 2] or "", text or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[2]["near_edited"] == 1.0
