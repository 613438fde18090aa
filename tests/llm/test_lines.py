"""Repeated lines of every length against a comparison of all pairs, and the cases that once went wrong."""

from __future__ import annotations

import random
import time

from parcelstar.llm import lines


def _edited(rng: random.Random, line: str, edits: int) -> str:
    letters = list(line)
    for i in range(edits):
        letters[(i + 1) * len(line) // (edits + 1)] = rng.choice(["", "x", "yz"])
    return "".join(letters)


def test_lines_of_every_length_equal_brute_force(documents):
    rng = random.Random(12)
    texts = []
    for size in (38, 60, 95, 97, 98, 128, 160, 300, 700, 3000):
        line = "".join(rng.choices("abcdefghijkl ", k=size))
        edits = max(2, size // 32)
        texts += [_edited(rng, line, n) for n in (0, 1, edits // 2, edits - 1, edits, edits + 1, 2 * edits)]
    rng.shuffle(texts)
    first = list(range(len(texts)))
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            short = min(len(a), len(b))
            if first[i] != first[j] and lines.within(a.encode(), b.encode(), max(2, short // 32)):
                old, new = max(first[i], first[j]), min(first[i], first[j])
                first = [new if f == old else f for f in first]
    rows = {r["doc_id"]: r["repeated"] for r in lines.repeated_lines(documents(*texts)).collect()}
    assert [rows[i + 1] for i in range(len(texts))] == [[0] if first[i] != i else [] for i in range(len(texts))]


def test_very_long_lines(documents):
    rng = random.Random(2)
    line = "".join(rng.choices("abcdefghijkl ", k=10_000))
    rows = lines.repeated_lines(documents(line, _edited(rng, line, 150), "".join(rng.choices("abcdefghijkl ", k=10_000)))).collect()
    assert {r["doc_id"]: r["repeated"] for r in rows} == {1: [], 2: [0], 3: []}


def test_a_phrase_that_many_lines_share_does_not_take_long(documents):
    rng = random.Random(6)
    phrase = "and this phrase stands in every single line of it"
    other = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(40, 60)))
    texts = ["\n".join(f"{other()} {phrase} {other()}" for _ in range(500)) for _ in range(8)]
    start = time.monotonic()
    assert all(r["repeated"] == [] for r in lines.repeated_lines(documents(*texts, "x")).collect())
    assert time.monotonic() - start < 100


def test_a_large_group_of_near_copies_is_not_compared_pair_by_pair(documents):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefghijkl ", k=n))
    start = letters(200)
    texts = []
    for line in (start + letters(200), start + letters(200)):  # the groups share many segments, but are not near
        for _ in range(250):
            copy = list(line)
            for at in rng.sample(range(400), 4):
                copy[at] = "z"
            texts.append("".join(copy))
    docs = documents(*texts)
    rows = {r["doc_id"]: r["repeated"] for r in lines.repeated_lines(docs).collect()}
    assert sorted(i for i in rows if not rows[i]) == [1, 251]
    assert lines.Candidates(docs, "doc_id", "text", 2).pairs().where("a != b").count() <= lines.PARTNERS * len(texts)


def test_lines_just_beyond_the_edits_allowed_do_not_leave_their_tasks(documents):
    rng = random.Random(9)
    line = rng.choices("abcdefghijkl ", k=400)
    texts = []
    for _ in range(150):  # any two differ in more than the 12 letters allowed, and share most of their segments
        copy = list(line)
        at = rng.randrange(380)
        copy[at : at + 20] = rng.choices("abcdefghijkl ", k=20)
        texts.append("".join(copy))
    texts += ["x" + texts[0], texts[1] + "x"]
    near = lambda a, b: lines.within(*sorted((a.encode(), b.encode()), key=len), 12)
    links = sum(near(a, b) for i, a in enumerate(texts) for b in texts[:i])
    docs = documents(*texts)
    assert lines.Candidates(docs, "doc_id", "text", 2).pairs().where("a != b").count() <= 2 * links  # each by either line
    repeated = {r["doc_id"] for r in lines.repeated_lines(docs).collect() if r["repeated"]}
    assert {151, 152} <= repeated and len(repeated) <= links


def test_looking_lines_up_in_many_shards_takes_little_longer(tmp_path):
    rng = random.Random(5)
    batch = lines.Lines(["".join(rng.choices("abcdefghijkl ", k=400)) for _ in range(2000)], 30)
    held, took = lines.indexed(batch, 2), {}
    for bits in (1, 8):
        folder = str(tmp_path / str(bits))
        for shard in range(1 << bits):
            lines.Index.write(folder, shard, held[held["key"] >> lines.np.uint64(64 - bits) == shard])
        index = lines.Index(folder, bits, 2)
        index.meetings(batch)
        start = time.process_time()
        index.meetings(batch)
        took[bits] = time.process_time() - start
    assert took[8] < 4 * took[1]


def test_rows_without_an_id_and_clashing_names(spark):
    line = "a line that is certainly long enough to be compared"
    rows = [(None, line, 1, 2), (1, line + "s", 1, 2), (2, line + "ss\nshort", 1, 2), (3, "short\nnew", 1, 2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, repeated int, number int")
    found = {r["doc_id"]: (r["repeated"], r["short_repeated"]) for r in lines.repeated_lines(df).collect()}
    assert found == {None: ([], []), 1: ([0], []), 2: ([0], []), 3: ([], [0])}
    kept = lines.drop_repeated_lines(df)
    assert kept.columns == df.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {None: line, 2: "short", 3: "short\nnew"}


def test_no_lines(documents):
    assert lines.repeated_lines(documents("a").limit(0)).count() == 0
