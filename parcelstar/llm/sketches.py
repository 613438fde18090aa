"""Document fingerprints that scale with the document: every shingle hash below a fixed fraction.

Because the threshold is the same for all documents, sketches of very unequal
texts are comparable, the sketch of a union is the union of sketches, and the
share of one document's hashes found in the other estimates containment.  So
that short texts have something to compare, a sketch keeps at least its
smallest ``LEAST`` hashes; two sketches are compared below the lower of their
limits, up to which both are complete.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.texts import hash_runs, input_partitions, keyed_texts, slices, words

SHINGLE = 5
FRACTION = 1 / 32
LEAST = 24
ALL = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class Sketch:
    """Sorted different shingle hashes, complete up to and including ``limit``."""

    limit: np.uint64
    hashes: np.ndarray

    def text(self) -> str:
        """The sketch as text: base64 of the limit and the hashes."""
        return base64.b64encode(np.r_[self.limit, self.hashes].astype("<u8").tobytes()).decode()

    @staticmethod
    def parse(text: str) -> Sketch:
        values = np.frombuffer(base64.b64decode(text), "<u8")
        return Sketch(values[0], values[1:])


def _limited(hashes: np.ndarray, complete_to: np.uint64) -> Sketch:
    threshold = np.uint64(int(FRACTION * 2**64))
    if complete_to == ALL and len(hashes) <= LEAST:
        return Sketch(ALL, hashes)
    kept = max(int(np.searchsorted(hashes, threshold, "right")), min(LEAST, len(hashes)))
    return Sketch(min(complete_to, max(threshold, hashes[kept - 1]) if kept else threshold), hashes[:kept])


def sketch(text: str) -> Sketch:
    """The sketch of a text's five-word shingles; a shorter text is one shingle, one without words has none."""
    found = words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(SHINGLE, len(found))
    if not size:
        return Sketch(ALL, hashes)
    return _limited(np.unique(hash_runs(np.stack([hashes[i : len(hashes) - size + 1 + i] for i in range(size)]))), ALL)


def merge(a: Sketch, b: Sketch) -> Sketch:
    """The sketch of both documents together."""
    limit = min(a.limit, b.limit)
    hashes = np.union1d(a.hashes, b.hashes)
    return _limited(hashes[hashes <= limit], limit)


def compare(a: Sketch, b: Sketch) -> tuple[float, float]:
    """Estimated resemblance (shared of all shingles) and containment (share of a's shingles that b has)."""
    limit = min(a.limit, b.limit)
    left, right = a.hashes[a.hashes <= limit], b.hashes[b.hashes <= limit]
    shared = len(np.intersect1d(left, right, assume_unique=True))
    union = len(left) + len(right) - shared
    return shared / union if union else 1.0, shared / len(left) if len(left) else 1.0


def with_successors(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows ``bucket, follower, id, text``: each bucket is a range of ids, then the row that comes after it.

    Read in descending id order, every row is followed by the next one, and the
    last of all by the first.  Only the ids are read to choose the ranges; each
    text is moved once, and one more for each range.
    """
    rows = keyed_texts(df, id_col, text_col).withColumn("id", F.col("id").cast("bigint"))
    place = rows.select(F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))).alias("place"), "id", "text")
    n = input_partitions(df)
    cuts = place.where("id IS NOT NULL").approxQuantile("place", [i / n for i in range(1, n)], 0.2 / n) if n > 1 else []
    cuts = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(cuts) > 2:
        place = Bucketizer(splits=cuts, inputCol="place", outputCol="bucket").transform(place)
    else:
        place = place.withColumn("bucket", F.lit(0.0))
    # The first row of each range, by descending id: one row for each range.
    heads = sorted(place.groupBy("bucket").agg(F.max("id").alias("id")).collect(), reverse=True)
    follows = [(head["id"], before["bucket"]) for head, before in zip(heads, [*heads[-1:], *heads[:-1]])]
    firsts = df.sparkSession.createDataFrame(follows, "head bigint, before double")
    copies = F.array(
        F.struct("bucket", F.lit(False).alias("follower")), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("follower"))
    )
    spread = place.join(F.broadcast(firsts), F.col("id").eqNullSafe(F.col("head")), "left")
    spread = spread.select("id", "text", F.explode(F.filter(copies, lambda c: c["bucket"].isNotNull())).alias("to"))
    return spread.select("to.bucket", "to.follower", "id", "text")


def compare_with_edits(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sketch every text, an edited copy of it and its successor by descending id, and compare them.

    The edited text has its last third (rounded down, in code points) replaced
    by as many code points, or all, from the start of the next text; the last
    text is followed by the first.  Returns one row for each input row:
    ``id_col`` (an integer), ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, the resemblances ``near_edited`` and ``near_next``,
    and ``kept_in_edited``, how much of the text the edited one contains.
    NULL texts are empty; rows without an id come last; rows that repeat an id
    follow each other in any order.
    """
    spread = with_successors(df, id_col, text_col)
    ordered = spread.repartition("bucket").sortWithinPartitions("bucket", "follower", F.col("id").desc())

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in slices(batches):
            out = []
            for row in batch.to_pylist():
                row["sketch"] = sketch(row["text"])
                if held and held["bucket"] == row["bucket"] and not held["follower"]:
                    out.append(_edited(held, row))
                held = row
            if out:
                yield pa.RecordBatch.from_pylist(out, EDITS)

    return ordered.mapInArrow(compared, EDITS_SQL).withColumnRenamed("id", id_col)


def _edited(row: dict, following: dict) -> dict:
    text = row["text"]
    third = len(text) // 3
    edited = text[: len(text) - third] + following["text"][:third]
    own, changed = row["sketch"], sketch(edited)
    near, kept = compare(own, changed)
    return {
        "id": row["id"],
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": own.text(),
        "edited_fingerprint": changed.text(),
        "near_edited": near,
        "near_next": compare(own, following["sketch"])[0],
        "kept_in_edited": kept,
    }


EDITS_SQL = (
    "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, kept_in_edited double"
)
EDITS = pa.schema(
    [(name, {"bigint": pa.int64(), "string": pa.string(), "double": pa.float64()}[kind])
     for name, kind in (column.split() for column in EDITS_SQL.split(", "))]
)
