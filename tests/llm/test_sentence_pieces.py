"""SentencePiece encoding and decoding against the library."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from sentencepiece import SentencePieceProcessor

from parcelstar.llm import sentence_pieces

MODEL = "piece_bpe_32k.model"


def _texts(library: SentencePieceProcessor) -> list[str | None]:
    """Made-up texts that bring many pieces, runs of one letter, and letters that are no piece side by side."""
    rng = random.Random(1)
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    letters = lambda some, n: "".join(rng.choice(some) for _ in range(rng.randint(1, n)))
    texts = [None, "", " ", " \n  x", "\x00", "a" * 50, "         " * 9 + "b", "▁▁ ▁", "<s>a</s>", "<0x0A>", "日本語 👍🏽", "x y" * 9000]
    texts += [letters(pieces, 12) for _ in range(500)] + [letters("abcdehilnorst", 80) for _ in range(300)]
    texts += [letters("aab  ", 90) for _ in range(300)] + [letters("=-_*#/. ", 90) for _ in range(300)]
    points = [c for c in rng.sample(range(0x30000), 20000) if not 0xD800 <= c < 0xE000]
    return texts + ["".join(map(chr, points[i : i + 40])) for i in range(0, len(points), 40)]


def test_ids_and_texts_equal_the_library(spark, tokenizers):
    path = os.path.join(tokenizers, MODEL)
    library = SentencePieceProcessor(model_file=path)
    texts = _texts(library)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    encoded = sentence_pieces.pack(sentence_pieces.encode(docs, path))
    rows = sentence_pieces.decode(encoded, path).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for row in rows:
        expected = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert row["ids"] == expected
        assert np.frombuffer(row["packed"], "<u4").tolist() == expected
        assert row["decoded"] == library.decode(expected)


def test_broken_bytes_are_decoded_as_the_library_does(spark, tokenizers):
    path = os.path.join(tokenizers, MODEL)
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    some = lambda: rng.choice([rng.randint(36, 258), rng.randint(36, 258), rng.randint(259, 31999)])
    lists = [[1, *(some() for _ in range(rng.randint(0, 9))), 2] for _ in range(2000)]
    # The clashing name is replaced.
    rows = [(i, ids, "x") for i, ids in enumerate([*lists, None])]
    found = sentence_pieces.decode(spark.createDataFrame(rows, "n int, ids array<int>, decoded string"), path).collect()
    assert {r["n"]: r["decoded"] for r in found} == {i: library.decode(ids) for i, ids in enumerate(lists)} | {len(lists): None}


def test_no_texts(documents, tokenizers):
    path = os.path.join(tokenizers, MODEL)
    empty = sentence_pieces.encode(documents("a").limit(0), path)
    assert sentence_pieces.decode(sentence_pieces.pack(empty), path).count() == 0


def test_many_different_words_take_bounded_memory(tokenizers):
    pieces = sentence_pieces.load_pieces(os.path.join(tokenizers, MODEL))
    rng = random.Random(3)
    words = [sentence_pieces.SPACE + "".join(rng.choices("abcdehilnorst", k=9)) for _ in range(200_000)]
    tracemalloc.start()
    ids, counts = pieces.encode(words)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 150_000_000
    some = pieces.encode(words[-1000:])
    assert counts[-1000:].tolist() == some[1].tolist()
    assert ids[-len(some[0]) :].tolist() == some[0].tolist()
