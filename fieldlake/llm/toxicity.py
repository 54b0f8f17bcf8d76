"""Toxicity scores from class-conditional Kneser-Ney word models.

Each class has discounted distributions of words and of their stems (first letters),
each counted once a text.  The mass a discount frees goes to the next shorter stem and
in the end to one distribution that both classes share, the number of distinct forms
seen with a stem.  So an unseen inflection is judged by its stem, and a rare word tells
the classes apart only as far as one of them has really seen it.  A text's evidence is
the difference of the classes' log-likelihoods per word, over the whole text and over its
most toxic passages, so a few words count in a long text too.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fieldlake.llm import common

_WORDS = re.compile(r"[^\W\d_]+")
#: Words in the passages whose evidence counts beside the whole text's.
PASSAGES = (1, 4, 16)
#: Letters in a word's stems; the word itself ends with a space.
STEMS = (4, 5, 6)


def words(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def forms(word: str) -> list[str]:
    """The word's stems from short to long, then the word."""
    return [*(word[:n] for n in STEMS if len(word) >= n), word + " "]


class ToxicityModel:
    """Log-likelihood ratios by word or stem and the weights that turn evidence into a chance."""

    def __init__(self, texts: list[str], labels: list[int], discount: float = 0.75):
        """Count words on one half of the texts and weigh the evidence on the other."""
        seen = (Counter(), Counter())
        for text, label in zip(texts[::2], labels[::2], strict=True):
            seen[label].update(set(words(text)))
        counts, leaves, parents = (Counter(), Counter()), Counter(), {}
        for word in seen[0].keys() | seen[1].keys():
            chain = ["", *forms(word)]
            parents.update(zip(chain[1:], chain, strict=False))
            leaves.update(chain)
            for found, count in zip(seen, counts, strict=True):
                if n := found[word]:
                    count.update(dict.fromkeys(chain, n))
        kinds = (Counter(), Counter())
        for form, parent in parents.items():
            for count, kind in zip(counts, kinds, strict=True):
                kind[parent] += form in count
        self.ratio = {"": 0.0}
        for form in sorted(parents, key=len):
            parent = parents[form]
            share = leaves[form] / leaves[parent]
            ordinary, toxic = (
                (max(count[form] - discount, 0) + discount * kind[parent] * share) / count[parent] if count[parent] else share
                for count, kind in zip(counts, kinds, strict=True))
            self.ratio[form] = self.ratio[parent] + float(np.log(toxic / ordinary))
        self.known: dict[str, float] = {}
        y = np.array(labels[1::2], float)
        x = np.array([self.evidence(t) for t in texts[1::2]]).reshape(len(y), len(PASSAGES) + 1)
        self.mean, self.scale = (x.mean(0), x.std(0) + 1e-6) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
        self.weights = self._fit((x - self.mean) / self.scale, y)

    def _fit(self, x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
        """Logistic regression by Newton's method; without both classes everything is ordinary."""
        x = np.hstack((x, np.ones((len(x), 1))))
        w = np.zeros(x.shape[1])
        if len(set(y)) < 2:
            w[-1] = -5
            return w
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - y) + 0.1 * w
            w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        return w

    def evidence(self, text: str) -> np.ndarray:
        """Mean log ratio of the whole text and of its most toxic run of each passage length."""
        found, known = words(text), self.known
        if len(known) > 1_000_000:
            known.clear()
        for word in {w for w in found if w not in known}:
            known[word] = next((self.ratio[f] for f in reversed(forms(word)) if f in self.ratio), 0.0)
        ratios = np.array([known[w] for w in found] or [0.0])
        sums = np.concatenate(([0.0], np.cumsum(ratios)))
        best = [(sums[min(n, len(ratios)):] - sums[:len(sums) - min(n, len(ratios))]).max() / n for n in PASSAGES]
        return np.array([ratios.mean(), *best])

    def score(self, text: str | None) -> float:
        x = (self.evidence(text or "") - self.mean) / self.scale
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30))))


def train(documents: DataFrame, per_class: int = 4000, labels: DataFrame | None = None) -> ToxicityModel:
    """Fit on about `per_class` texts of each class in columns text and toxic (0 or 1).

    With `labels`, toxic is looked up there by doc_id, and no text is moved to find its label."""
    documents = documents.where(F.col("text").isNotNull())
    if labels is None:
        sample = common.labelled_sample(documents, "toxic", per_class)
    else:
        hashed = documents.withColumn("text_hash", common.sampling_hash("text"))
        labelled = hashed.select("doc_id", "text_hash").join(labels.select("doc_id", "toxic"), "doc_id")
        chosen = common.chosen_rows(labelled, "toxic", per_class, F.col("text_hash")).groupBy("toxic", "text_hash").agg(
            F.min("doc_id").alias("doc_id"))
        sample = hashed.join(F.broadcast(chosen), ["doc_id", "text_hash"]).select("toxic", "text")
    rows = sorted(((r.text, int(r.toxic)) for r in sample.distinct().collect()), key=lambda r: (len(r[0]), r))
    return ToxicityModel([r[0] for r in rows], [r[1] for r in rows])


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) of the whole text; null counts as empty; such a column is replaced."""
    documents = documents.drop("toxicity")
    at = documents.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            found = pa.array(map(shared.value.score, batch.column(at).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "toxicity"])

    return documents.mapInArrow(run, StructType(documents.schema.fields + [StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the labelled ones outside the held-out fifth."""
    held_out = common.id_remainder("doc_id", 5) == 0
    documents = common.table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out)
    labels = common.table(spark, tables_dir, "labels").where("toxic in (0, 1)").select("doc_id", "toxic")
    model = train(documents.where("not held_out"), labels=labels)
    found = score(documents, model)
    return found.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
