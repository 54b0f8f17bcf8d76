"""Language identification: first the language family, then linear support vector
machines between each two languages of that family."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fieldlake.llm import common

#: Families by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "uralic": "fi et hu".split(),
}
UNKNOWN = "und"
DIMENSIONS = 4096

#: Letters keep their byte, other ASCII characters become a space.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def family(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes), lang)


def features(text: str) -> np.ndarray:
    """Hashed counts of byte trigrams over the letters of a whole text, square-rooted, of length 1."""
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    blank = data == 32
    data = data[~(blank & np.roll(blank, 1))]
    data = np.concatenate(([32], data, [32])).astype(np.uint32)
    grams = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    counts = np.sqrt(np.bincount((grams ^ grams >> np.uint32(15)) >> np.uint32(7) & np.uint32(DIMENSIONS - 1), minlength=DIMENSIONS))
    return (counts / np.sqrt(counts @ counts)).astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, classes weighted alike) by accelerated descent."""
    x = np.hstack((x, np.ones((len(x), 1), np.float32)))
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = last = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        ahead = w + (step / (step + 3)) * (w - last)
        gap = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - 0.25 * (penalty * ahead - 2 * ((weight * y * gap) @ x))
    return w


class LanguageModel:
    """Pairwise separators between families, and between the languages within each."""

    def __init__(self, texts: list[str], langs: list[str]):
        x = np.array([features(t) for t in texts]) if texts else np.zeros((0, DIMENSIONS), np.float32)
        langs_, families = np.array(langs, object), np.array([family(v) for v in langs], object)
        self.members = {f: sorted(set(langs_[families == f])) for f in sorted(set(families))}
        self.planes: dict[tuple[str, str, str], np.ndarray] = {}
        for level, labels, groups in [("", families, [list(self.members)]), *[(f, langs_, [m]) for f, m in self.members.items()]]:
            for a, b in itertools.combinations(groups[0], 2):
                rows = np.flatnonzero((labels == a) | (labels == b))
                self.planes[level, a, b] = _separate(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32))

    def _choose(self, level: str, names: list[str], x: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs, then by margin; the chance by its weakest win."""
        wins, worst = dict.fromkeys(names, (0, 0.0)), dict.fromkeys(names, 9.0)
        for a, b in itertools.combinations(names, 2):
            plane = self.planes[level, a, b]
            margin = float(x @ plane[:-1] + plane[-1])
            for name, m in ((a, margin), (b, -margin)):
                wins[name] = (wins[name][0] + (m > 0), wins[name][1] + m)
                worst[name] = min(worst[name], m)
        best = max(names, key=lambda n: (wins[n], n))
        return best, float(1 / (1 + np.exp(-4 * worst[best])))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; `und` and 0 without a letter or a model."""
        if not text or not self.members or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        x = features(text)
        group, sure = self._choose("", list(self.members), x)
        lang, surer = self._choose(group, self.members[group], x)
        return lang, sure * surer


def train(documents: DataFrame, per_language: int = 800) -> LanguageModel:
    """Fit on about `per_language` texts of each language in columns text and lang; copies count once."""
    sample = common.labelled_sample(documents.where(F.col("text").isNotNull()), "lang", per_language)
    rows = sorted((r.lang, r.text) for r in sample.select("lang", "text").distinct().collect() if any(map(str.isalpha, r.text)))
    return LanguageModel([r[1] for r in rows], [r[0] for r in rows])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score, judged from the whole text alone; such columns are replaced."""
    documents = documents.drop("lang_pred", "lang_score")
    at = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "lang_score"])

    schema = StructType(documents.schema.fields + [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    return documents.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model of those outside the held-out third."""
    held_out = common.id_remainder("doc_id", 3) == 1
    documents = common.table(spark, tables_dir, "documents").withColumn("held_out", held_out)
    model = train(documents.where("not held_out"))
    found = identify(documents.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))
