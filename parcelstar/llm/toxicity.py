"""Toxicity scores from boosted trees over dense text features.

Which words are toxic is learned from the labels: words and word stems that
occur in significantly more toxic than clean texts join a short list of common
insults in a lexicon.  Trees are
then fitted on rows that the lexicon has not seen, from how dense its terms
are, how close they stand to a second-person pronoun, and how much the text
uses capitals, punctuation and disguised spelling.  A third part of the rows
turns the trees' output into probabilities by isotonic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.texts import keyed_texts, slices
from parcelstar.session import stored

STEMS = (4, 5)
TERMS = 1000
SIGNIFICANT = 2.5
NEAR = 5
SEED = 7
WORDS_KEPT = 1_000_000
# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself yourselves u ur du dich dir dein deine deinen deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti contigo usted ustedes vosotros tus".split()
)
# Common insults in the same languages, for when there are too few labels to learn them from.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb scum trash loser losers pathetic worthless disgusting imbecile clown "
    "bastard bitch asshole idioten trottel dumm dummkopf arschloch abschaum widerlich versager "
    "idiote imbécile connard salope débile crétin ordure idiota estúpido estúpida imbécil basura tonto cabrón".split()
)
INSULT_ODDS = 3.0
WORD = re.compile(r"\w+")
DISGUISED = re.compile(r"[a-z]+[0-9@$*]+[a-z]+")
UNDISGUISED = str.maketrans("013457@$", "oieastas")
FEATURES = 11


def terms_of(word: str) -> list[str]:
    """The lexicon terms a word may match: itself and its stems, which end in ``*``."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def features(text: str, weight: dict[str, float], known: dict[str, float]) -> list[float]:
    """The dense features of one text; ``known`` remembers the weight of words already looked up."""
    low = text.lower()
    found = WORD.findall(low)
    for word in set(found).difference(known):
        plain = word.translate(UNDISGUISED) if not word.isalpha() else word
        known[word] = max((weight.get(t, 0.0) for t in terms_of(plain)), default=0.0)
    weights = np.fromiter(map(known.__getitem__, found), np.float64, len(found))
    hits = np.flatnonzero(weights)
    close = 0
    if len(hits):
        close = sum(not SECOND_PERSON.isdisjoint(found[max(0, i - NEAR) : i + NEAR + 1]) for i in hits.tolist())
    letters = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    n, size = max(1, len(found)), max(1, int(letters.sum()))
    capitals = int(letters[65:91].sum())
    return [
        len(hits) / n,
        float(weights.sum()) / n,
        float(weights.max(initial=0.0)),
        math.log1p(len(hits)),
        math.log1p(len({found[i] for i in hits.tolist()})),
        close / max(1, len(hits)),
        capitals / max(1, capitals + int(letters[97:123].sum())),
        int(letters[33]) / n,
        int(letters[33:48].sum() + letters[58:65].sum()) / size,
        sum(1 for _ in DISGUISED.finditer(low)) / n,
        math.log1p(len(found)),
    ]


def _featured(rows: DataFrame, weight: dict[str, float], *more: str) -> DataFrame:
    """``id``, the columns ``more`` and a feature vector for each row."""
    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in ("id", *more))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in slices(batches):
            if len(known) > WORDS_KEPT:
                known.clear()
            values = [features(t, weight, known) for t in batch.column("text").to_pylist()]
            columns = [batch.column(c) for c in ("id", *more)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(values, pa.list_(pa.float64()))], ["id", *more, "values"])

    table = rows.mapInArrow(measured, f"{kinds}, values array<double>")
    return table.select("id", *more, array_to_vector("values").alias("features"))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Log-odds of the terms that mark toxic texts, at most ``TERMS`` of them, from ``text`` and ``toxic`` (0 or 1)."""
    schema = "term string, toxic bigint, clean bigint"

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = (Counter(), Counter())
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                terms = {t for w in set(WORD.findall(text.lower())) for t in terms_of(w)}
                counts[toxic].update([*terms, ""])  # the empty term counts the texts
            clean, toxic = counts
            terms = list(clean | toxic)
            columns = [terms, [toxic[t] for t in terms], [clean[t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "toxic", "clean"])

    counts = rows.select("text", "toxic").mapInArrow(counted, schema).groupBy("term")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts, _ = stored(counts.where("toxic > 1"), "lexicon")
    total = counts.where("term = ''").first()
    if total is None:
        return dict.fromkeys(INSULTS, INSULT_ODDS)
    odds = F.log((F.col("toxic") + 0.5) / (total["toxic"] + 1)) - F.log((F.col("clean") + 0.5) / (total["clean"] + 1))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.where("term != ''").select("term", odds.alias("odds"), (odds / spread).alias("sure"))
    best = best.where(F.col("sure") > SIGNIFICANT).orderBy(F.desc("sure"), "term").limit(TERMS)
    return dict.fromkeys(INSULTS, INSULT_ODDS) | {r["term"]: r["odds"] for r in best.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without labels of both kinds only the share of toxic ones."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col`` and ``score`` (0 to 1) of every whole text; NULL and empty texts are scored as empty."""
        rows = keyed_texts(df, id_col, text_col)
        if self.trees is None:
            return rows.select(F.col("id").alias(id_col), F.lit(self.share).alias("score"))
        out = _toxic_share(self.trees, _featured(rows, self.lexicon))
        if self.calibration is not None:
            # A trace of the trees' own output keeps the order of texts that share a step.
            out = self.calibration.transform(out).withColumn("raw", F.col("prediction") * 0.999 + F.col("raw") * 0.001)
        return out.select(F.col("id").alias(id_col), F.col("raw").alias("score"))


def _toxic_share(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    out = trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])
    return out.drop("rawPrediction", "probability", "prediction")


def usable_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """One label, ``toxic``, for each ``id``: 1 if any of its rows says so."""
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    return rows.where("id IS NOT NULL AND toxic IN (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))


def fit(
    df: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled texts, chosen by a hash of their id.

    ``labels`` holds ``id_col`` and ``label_col`` (1 for toxic, 0 for clean);
    rows without either are left out, and an id with both labels is toxic.
    Half of the sample teaches the lexicon, three tenths the trees, and the
    rest the calibration.
    """
    sample = usable_labels(labels, id_col, label_col).orderBy(F.xxhash64(F.lit(SEED), "id"), "id").limit(max_rows)
    # The sample has a fixed largest size, so it can go to every task.
    rows = keyed_texts(df, id_col, text_col).join(F.broadcast(sample), "id")
    rows, _ = stored(rows.withColumn("part", F.pmod(F.xxhash64(F.lit(SEED + 1), "id"), F.lit(10))), "labelled-texts")
    lexicon = learn_lexicon(rows.where("part < 5"))
    measured, _ = stored(_featured(rows.where("part >= 5"), lexicon, "toxic", "part"), "toxicity-features")
    trained = measured.where("part < 8")
    counts = {(r["late"], r["toxic"]): r["count"] for r in measured.groupBy((F.col("part") > 7).alias("late"), "toxic").count().collect()}
    share = sum(n for (_, toxic), n in counts.items() if toxic) / max(1, sum(counts.values()))
    if not (counts.get((False, 0)) and counts.get((False, 1))):
        return ToxicityModel(lexicon, None, None, share)
    trees = GBTClassifier(
        labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, maxMemoryInMB=64, seed=SEED
    ).fit(trained)
    calibration = None
    if counts.get((True, 0)) and counts.get((True, 1)):
        late = _toxic_share(trees, measured.where("part > 7"))
        calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic").fit(late)
    return ToxicityModel(lexicon, trees, calibration, share)
