"""Group spelling variants of a corpus's words over a trie that is a table.

Every edge of the trie is a row: the node it leaves, its letters, the node it
leads to and, at the end of a word, that word.  All words walk the trie at the
same time, level by level.  A walk's state is its word, what is left of that to
read, the node it has reached and its edits, and a step is a join of the states
with the level's edges: on node and letters for a walk that has used its edit,
and on the node alone for one that may still use it.  A walk that ends with its
edit used has found a neighbour.  Edges also tell which letters follow, so that
few walks are stored that end at the next level.

Near the root a walk could turn anywhere, so words are also read backwards.
Two words one edit apart agree up to the edit in at least half of a word, from
one end or the other, so no walk turns before that.  Levels grow longer with
their distance from the root, so long words need few steps.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.texts import keyed_texts, slices
from parcelstar.session import release, stored

LETTERS = re.compile("[a-zÀ-ÿ]+")  # A-Z is in lower case by then
WORDS_HELD = 300_000
LEVEL = 2


def count_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for every run of Latin letters in the texts, with A-Z in lower case; NULL texts have none."""
    texts = keyed_texts(df, text_col, text_col).select("text")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                held.update(LETTERS.findall(text.encode().lower().decode()))
            if len(held) > WORDS_HELD:
                yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    return texts.mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _levels(longest: int) -> list[tuple[int, int]]:
    """From where to where each level reads; the last one starts at or behind the end of the longest word."""
    levels = [(0, LEVEL)]
    while levels[-1][0] < longest:
        start = levels[-1][1]
        levels.append((start, start + max(LEVEL, start // 4)))
    return levels


def _ahead(text: str, start: int) -> F.Column:
    """One of 64 bits for the two letters at ``start``, or for the end of the text there."""
    letters = F.xxhash64(F.substring(text, start + 1, 2))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(letters, F.lit(64)).cast("int"))


def _turned(here: DataFrame, edges: DataFrame, start: int, end: int) -> DataFrame:
    """Walks that use their edit on this level: each word with the edges of its own node that are one edit off."""
    width = end - start
    shifts = (-1, 0, 1)
    turning = here.where(F.floor(F.col("size") / 2) < end).select(
        "word",
        "node",
        F.substring("text", start + 1, 10**9).alias("rest"),
        *(F.substring("text", start + 1, width + s).alias(f"letters{i}") for i, s in enumerate(shifts)),
        *(_ahead("text", end + s).alias(f"ahead{i}") for i, s in enumerate(shifts)),
        F.ascii(F.substring("text", start + 1, 1)).alias("own_first"),
        *(F.ascii(F.substring("text", end + s, 1)).alias(f"own_last{i}") for i, s in enumerate(shifts)),
        (F.col("size") - start).alias("left"),
    )
    edges = edges.withColumn("first", F.ascii("letters")).withColumn("last", F.ascii(F.substring("letters", -1, 1)))
    edges = edges.withColumn("width", F.length("letters"))
    off = lambda a, b: F.levenshtein(a, b) == 1
    # Past an edge that ends a word nothing may be left to read; past others the next letters must go on.
    # The letters are compared last: one edit leaves the first or the last of two or more as it was.
    alike = F.abs(F.col("width") - F.col("left")) <= 1
    options = [F.when(F.col("other").isNotNull() & alike & off("letters", "rest"), F.lit(10**9))]
    for i, s in enumerate(shifts):
        goes_on = F.col("other").isNull() & (F.col("ahead").bitwiseAND(F.col(f"ahead{i}")) != 0)
        same = (F.col("first") == F.col("own_first")) | (F.col("last") == F.col(f"own_last{i}"))
        options.append(F.when(same & goes_on & off("letters", f"letters{i}"), F.lit(width + s)))
    pairs = turning.join(edges, "node").where(F.coalesce(*options).isNotNull())
    pairs = pairs.withColumn("read", F.explode(F.array_compact(F.array(*options))))
    return pairs.select("word", F.substring("rest", F.col("read") + 1, F.lit(10**9)).alias("rest"), "next", "other", "other_n")


def near_words(words: DataFrame) -> DataFrame:
    """``word, other, other_n`` for every two words of ``word, n`` that are exactly one edit apart, both ways.

    An edit inserts, deletes or replaces one code point.  Words must be
    different from each other and have at least two code points.
    """
    here = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
    here = here.select(
        "word",
        "n",
        F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")).alias("text"),
        F.length("word").alias("size"),
        F.xxhash64("back").alias("node"),
    )
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0
    folders, found, states = [], [], None
    for start, end in _levels(longest):
        width = end - start
        here = here.where(F.col("size") >= start).withColumn("letters", F.substring("text", start + 1, width))
        here = here.withColumn("next", F.xxhash64("node", "letters"))
        ends = F.col("size") < end  # an edge that is shorter than its level ends a word
        edges = here.groupBy("node", "next", "letters").agg(
            F.bit_or(F.when(ends, F.lit(0)).otherwise(_ahead("text", end))).alias("ahead"),
            F.max(F.when(ends, F.col("word"))).alias("other"),
            F.max(F.when(ends, F.col("n"))).alias("other_n"),
        )
        steps = _turned(here, edges, start, end)
        if states is not None:
            going = states.select(
                "word",
                F.xxhash64("next", F.substring("rest", 1, width)).alias("next"),
                F.substring("rest", width + 1, 10**9).alias("rest"),
                _ahead("rest", width).alias("goes_on"),
            )
            going = going.join(edges.drop("node", "letters"), "next")
            going = going.where(F.col("other").isNotNull() | (F.col("ahead").bitwiseAND(F.col("goes_on")) != 0))
            steps = steps.unionByName(going.select(*steps.columns))
        steps, folder = stored(steps, "spelling-states")
        folders.append(folder)
        found.append(steps.where("other IS NOT NULL").select("word", "other", "other_n"))
        states = steps.where("other IS NULL")
        here = here.withColumn("node", F.col("next"))
    pairs = reduce(DataFrame.unionByName, found)
    # Nodes and letters ahead are known by hashes, so the words themselves decide.
    pairs, _ = stored(pairs.where(F.levenshtein("word", "other") == 1).distinct(), "near-words")
    for folder in folders:
        release(folder)
    return pairs


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following each word's ``form`` ends.  Every round doubles the steps taken."""
    roots, folder = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("ahead", "root").alias("root"), "ahead")
        moved, latest = stored(moved, "roots")
        release(folder)
        roots, folder = moved.select("word", "root"), latest
        if not moved.where("ahead IS NOT NULL").limit(1).count():
            return roots


def spelling_variants(
    df: DataFrame, text_col: str = "text", least_letters: int = 5, least_count: int = 3, ratio: int = 2
) -> DataFrame:
    """The words of a corpus, each with the more common word that it may be a misspelling of.

    Words are runs of Latin letters, A-Z in lower case, of at least
    ``least_letters`` that occur at least ``least_count`` times.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.  ``n_near``
    counts the words one edit away.  ``form`` is the most common of these
    (the first in code-point order of equally common ones) if it occurs at
    least ``ratio`` (2 or more) times as often as the word, else NULL; ``root``
    is where following forms ends.  Texts without such words, NULL and empty ones too, add no row.
    """
    counts = count_words(df, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words, _ = stored(counts, "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    marked, _ = stored(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("best.other")).alias("form"),
            F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(marked.where("form IS NOT NULL"))
    return marked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
