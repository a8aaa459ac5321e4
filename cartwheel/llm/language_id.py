"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The model is trained with follow-the-regularised-leader and elastic-net penalties on a
bounded sample of labelled documents; document frequencies come from all of them.
Part of the sample is kept back to fit a temperature, so that scores are calibrated.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tables import merge_arrays, pack, start

GRAM_SIZES = (1, 2, 3)
FEATURES = 1 << 15
# Labelled documents of each language that train the model, at most about this many.
SAMPLE_PER_LANGUAGE = 1500
_ALPHA, _BETA, _L1, _L2, _EPOCHS = 2.0, 1.0, 1e-4, 1e-5, 3
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def logits(self, text: str) -> np.ndarray:
        return tfidf(text, self.idf) @ self.weights


def gram_codes(text: str) -> np.ndarray:
    """Feature number of each character n-gram of the text in lower case, with runs of white space as one space."""
    characters = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = []
    for size in GRAM_SIZES:
        count = max(0, len(characters) - size + 1)
        code = np.full(count, size, dtype=np.uint32)
        for k in range(size):
            code = (code ^ characters[k:k + count]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        codes.append(code % np.uint32(FEATURES))
    return np.concatenate(codes)


def tfidf(text: str, idf: np.ndarray) -> np.ndarray:
    """Unit vector of damped counts times inverse document frequencies."""
    values = np.log1p(np.bincount(gram_codes(text), minlength=FEATURES)).astype(np.float32) * idf
    return values / max(float(np.sqrt(values @ values)), 1e-12)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> Model:
    """Learn from the documents that have a language and a text.

    At most about SAMPLE_PER_LANGUAGE documents of each language, chosen by a hash of id and text, set the weights.
    Without any such document the model knows no language and predicts ``und``.
    """
    start(docs.sparkSession)
    known = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.col(language_column).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros(FEATURES, dtype=bool)
                seen[gram_codes(text.as_py())] = True
                counts[:-1] += seen
                counts[-1] += 1
        yield pa.record_batch([pa.array([pack(counts)], pa.binary())], names=["part"])

    counts = merge_arrays(known.select("text").mapInArrow(frequencies, "part binary"), np.add, np.zeros(FEATURES + 1, np.int64))
    idf = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32) + np.float32(1)
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("id", "text"), F.lit(1_000_000))
    # One row per language: small enough for every task, so that only sampled texts move.
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < SAMPLE_PER_LANGUAGE * 1_000_000).select("lang", "text", draw.alias("draw"), F.lit(1).alias("part"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": [pickle.dumps(fit_sample(frame.sort_values(["draw", "text"]), idf))]})

    rows = sample.groupBy("part").applyInPandas(fit, "model binary").collect()
    return pickle.loads(rows[0]["model"]) if rows else Model([], idf, np.zeros((FEATURES, 0), np.float32), 1.0)


def fit_sample(sample: pd.DataFrame, idf: np.ndarray) -> Model:
    """Follow the regularised leader over the sample; every fifth document sets the temperature instead."""
    languages = sorted(set(sample["lang"]))
    target = np.array([languages.index(lang) for lang in sample["lang"]])
    rows = []
    for text in sample["text"]:
        vector = tfidf(text, idf)
        at = np.flatnonzero(vector)
        rows.append((at, vector[at]))
    kept_back = [i for i in range(len(rows)) if i % 5 == 4]
    z = np.zeros((FEATURES, len(languages)), dtype=np.float64)
    squares = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - _L1, 0)
        return -shrunk / ((_BETA + np.sqrt(squares[at])) / _ALPHA + _L2)

    for _ in range(_EPOCHS):
        for i, (at, values) in enumerate(rows):
            if i % 5 == 4:
                continue
            w = weights(at)
            error = softmax(values @ w)
            error[target[i]] -= 1
            gradient = values[:, None] * error[None, :]
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / _ALPHA * w
            squares[at] = grown
    final = weights(slice(None)).astype(np.float32)
    logits = np.array([values @ final[at] for at, values in (rows[i] for i in kept_back)]).reshape(-1, len(languages))
    return Model(languages, idf, final, fit_temperature(logits, target[kept_back]))


def fit_temperature(logits: np.ndarray, target: np.ndarray) -> float:
    """The temperature with the least log loss, searched on a log scale."""
    if not len(target):
        return 1.0
    options = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    losses = [-np.mean(np.log(softmax(logits / t)[np.arange(len(target)), target] + 1e-12)) for t in options]
    return float(options[int(np.argmin(losses))])


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def predicted(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """Add lang_pred and score, the calibrated probability of the predicted language.

    A text that is NULL or has no letter gets ``und`` and 0.  Ties go to the language first in the
    alphabet.  Columns of these names are replaced; the others stay.
    """
    start(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        found = []
        for text in texts:
            if not text or not known.languages or not any(map(str.isalpha, text)):
                found.append((UNKNOWN, 0.0))
                continue
            chances = softmax(known.logits(text) / known.temperature)
            best = int(chances.argmax())
            found.append((known.languages[best], float(chances[best])))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("_predicted", predict(F.col(text_column).cast("string")))
            .select("*", "_predicted.lang_pred", "_predicted.score").drop("_predicted"))
