"""Exact token counts of a lower-casing BPE with word ends, for whole texts and all their prefixes.

Tokens never cross words, so a text's count is a sum over its words, and the
running sum is the exact count at every word end.  Within a word a dynamic
program gives the count at every letter: the encoding of a prefix is that of a
shorter prefix plus one last token, and exactly one last token fits the one
before it.  Truncation and budget questions read these counts; nothing is
encoded again.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from parcelstar.llm.texts import keyed_texts, slices

WORDS_KEPT = 1_000_000


class WordCounts:
    """Token counts of words, and of every prefix of a word, by the rules of one tokenizer file."""

    def __init__(self, path: str):
        rules = json.loads(Path(path).read_text())
        self.library = Tokenizer.from_file(path)
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in rules["added_tokens"]) or r"(?!)")
        split = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split)
        self.end = rules["model"]["end_of_word_suffix"]
        self.vocabulary = rules["model"]["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(rules["model"]["merges"])}
        self.ending = {token.removesuffix(self.end) for token in self.vocabulary if token.endswith(self.end)}
        self.longest = max(map(len, self.vocabulary))
        self._forget()
        self.fits = lru_cache(1_000_000)(self._fits)

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, composed and in lower case."""
        # Python and the tokenizer know different editions of Unicode, and lower-case some letters differently.
        plain = text.lower() if text.isascii() else self.library.normalizer.normalize_str(text)
        return self.split.findall(plain)

    def _forget(self) -> None:
        # Word ``i`` has ``sizes[i]`` letters, and its counts are ``within[starts[i]:starts[i + 1]]``.
        self.known: dict[str | None, int] = {None: 0}  # None stands for a special token: one token, one letter
        self.sizes, self.starts, self.within = array("q", [1]), array("q", [0, 1]), array("q", [1])

    def learn(self, words: Iterable[str | None]) -> None:
        """Count the tokens of all prefixes of words not met before, each word once."""
        if len(self.known) > WORDS_KEPT:
            self._forget()
        for word in set(words).difference(self.known):
            counts = self.prefix_counts(word)
            most = [0] * counts[-1]
            for letters, n in enumerate(counts, 1):
                if n <= len(most):
                    most[n - 1] = letters
            self.known[word] = len(self.sizes)
            self.sizes.append(len(word))
            self.within.extend(accumulate(most, max))
            self.starts.append(len(self.within))

    def _merge(self, symbols: list[str]) -> list[str]:
        while len(symbols) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        return [*token[: -len(self.end) - 1], token[-len(self.end) - 1 :]] if token.endswith(self.end) else [*token]

    def _fits(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay two tokens when encoded side by side (or ``token`` one on its own)."""
        whole = self._merge(self._symbols(before) + self._symbols(token) if before else self._symbols(token))
        return whole == ([before, token] if before else [token])

    def prefix_counts(self, word: str) -> list[int]:
        """The number of tokens of each prefix of ``word``, from its first letter to the whole."""
        letters = "".join(_letters()[b] for b in word.encode())
        last, count, ended = [""], [0], [0]
        for stop in range(1, len(letters) + 1):
            starts = range(max(0, stop - self.longest), stop)
            for start in starts:
                token = letters[start:stop]
                if token in self.vocabulary and self.fits(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
            for start in starts:
                token = letters[start:stop]
                if token in self.ending and self.fits(last[start], token + self.end):
                    ended.append(count[start] + 1)
                    break
        sizes = accumulate(len(c.encode()) for c in word)
        return [ended[size] for size in sizes]

    def running(self, text: str) -> np.ndarray:
        """Letters (white space left out) of the text's longest prefix within 1, 2, ... tokens, up to the whole text."""
        parts: list[str | None] = []
        start = 0
        for match in self.special.finditer(text):
            parts += [*self.words(text[start : match.start()]), None]
            start = match.end()
        parts += self.words(text[start:] if start else text)
        self.learn(parts)
        word = np.fromiter(map(self.known.__getitem__, parts), np.int64, len(parts))
        sizes, starts, within = (np.frombuffer(a, np.int64) for a in (self.sizes, self.starts, self.within))
        first, tokens, letters = starts[word], starts[word + 1] - starts[word], sizes[word]
        at = np.repeat(first - np.cumsum(tokens) + tokens, tokens) + np.arange(tokens.sum())
        return within[at] + np.repeat(np.cumsum(letters) - letters, tokens)

    def count(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and letters of its longest prefix within ``limit`` tokens."""
        return _within(self.running(text), limit)


def _within(running: np.ndarray, limit: int) -> tuple[int, int]:
    full = min(limit, len(running))
    return len(running), int(running[full - 1]) if full > 0 else 0


@lru_cache(maxsize=1)
def _letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    names = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [names[b] for b in range(256)]


@lru_cache(maxsize=2)
def load_counts(path: str) -> WordCounts:
    return WordCounts(path)


def count_tokens(
    df: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or padding tokens.

    Returns one row for each input row: ``id_col``, ``n_bytes`` (UTF-8),
    ``n_tokens``, and ``letters_within``, how many letters of the text (white
    space left out, a special token as one) its longest prefix of at most
    ``limit`` tokens has.  ``letters_by_limit`` lists the same for limits of 1,
    2, ... ``n_tokens``, so that any other limit can be looked up.  A special
    token's string inside a text counts as that token.  NULL and empty texts have no tokens.  ``tokenizer`` is the
    path of a tokenizer file that every worker can read.
    """
    rows = keyed_texts(df, id_col, text_col)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_counts(tokenizer)
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            running = [known.running(text) for text in texts]
            found = [_within(r, limit) for r in running]
            values = [[len(t.encode()) for t in texts], [n for n, _ in found], [n for _, n in found]]
            arrays = [batch.column("id"), *(pa.array(v, pa.int64()) for v in values), pa.array(running, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["id", "n_bytes", "n_tokens", "letters_within", "letters_by_limit"])

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes bigint, n_tokens bigint, letters_within bigint, letters_by_limit array<bigint>"
    out = rows.mapInArrow(counted, schema)
    return out.withColumnRenamed("id", id_col)
