"""Scores the quality of texts without any labelled examples.

Simple heuristics vote on every document: how much of it is capitals, symbols, repeated
words, words that echo the one before, odd word lengths or stray separators. Expectation-maximisation over all votes
estimates how far each heuristic can be trusted, and the resulting labels train a linear
scorer on hashed features of the text, which also decides where the heuristics disagree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import shingle_hashes
from tidemark.llm.weak_labels import estimate

#: Each heuristic votes "good" below the first and "poor" above the second value, and else abstains.
HEURISTICS = {"capitals": (0.15, 0.3), "symbols": (0.03, 0.06), "repetition": (0.3, 0.45), "echoes": (0.05, 0.2),
              "word_length": (0.25, 0.5),
              "separators": (0.02, 0.1)}
FEATURES = 1024
#: Documents that train the scorer; all others are only scored.
TRAINING_DOCUMENTS = 4000


def _classes() -> np.ndarray:
    """Each byte's class: letters and digits by kind, all else as itself."""
    out = np.arange(256)
    out[128:] = out[97:123] = ord("a")
    out[65:91], out[48:58] = ord("A"), ord("0")
    out[9:14] = 32
    return out


_CLASS = _classes()
_SYMBOLS = np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~"))


def describe(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the values of the heuristics, and its hashed features.

    The features are the shares of hashed runs of four character classes, and the steps that
    the heuristics' values reach. An empty text has zeros only.
    """
    values = np.zeros((len(texts), len(HEURISTICS)))
    features = np.zeros((len(texts), FEATURES), np.float32)
    raw = [(t or "").encode() for t in texts.to_pylist()]
    for at, hashes, offsets in shingle_hashes(texts, 1):
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), at):
            if a == b:
                continue
            data = np.frombuffer(raw[i], np.uint8)
            kind = _CLASS[data]
            counts = np.bincount(kind, minlength=256)
            words, symbols = b - a, int(_SYMBOLS[data].sum())
            visible = max(1, len(data) - counts[32])
            distinct = len(np.unique(hashes[a:b]))
            alone = int(((kind[1:-1] != 97) & (kind[1:-1] != 65) & (kind[1:-1] != 48) & (kind[1:-1] != 32)
                         & (kind[:-2] == 32) & (kind[2:] == 32)).sum()) if len(kind) > 2 else 0
            values[i] = (counts[65] / max(1, counts[65] + counts[97]), symbols / visible,
                         1 - np.log1p(distinct) / np.log1p(words),
                         (hashes[a + 1:b] == hashes[a:b - 1]).sum() / words, abs(np.log2(visible / words / 6)) / 4, alone / words)
            runs = kind[3:] * 29791 + kind[2:-1] * 961 + kind[1:-2] * 31 + kind[:-3]
            features[i] = np.bincount(runs % (FEATURES - 72), minlength=FEATURES) / max(1, len(runs))
            steps = np.minimum(values[i] * 20, 11).astype(int)
            features[i, FEATURES - 72 + np.arange(len(steps)) * 12 + steps] = 0.3
    return values, features


def _votes(docs: DataFrame) -> DataFrame:
    """The heuristics' votes on each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                values, features = describe(rows.column(0))
                empty = ~features.any(axis=1)
                columns = []
                for (good, poor), value in zip(HEURISTICS.values(), values.T):
                    vote = np.where(value > poor, 0, 1)
                    columns.append(pa.array(vote, pa.int32(), mask=empty | ((value > good) & (value <= poor))))
                yield pa.RecordBatch.from_arrays(columns, list(HEURISTICS))

    return docs.select("text").mapInArrow(run, ", ".join(f"{h} int" for h in HEURISTICS))


def _fit(features: np.ndarray, label: np.ndarray, rounds: int = 300, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by gradient descent with momentum; both classes weigh the same."""
    weight = np.where(label > 0.5, 0.5 / max(1, (label > 0.5).sum()), 0.5 / max(1, (label <= 0.5).sum()))
    w, b, vw, vb = np.zeros(features.shape[1]), 0.0, 0.0, 0.0
    for _ in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(features @ w + b, -30, 30))) - label)
        vw, vb = 0.9 * vw - 4.0 * (error @ features + decay * w), 0.9 * vb - 0.5 * error.sum()
        w, b = w + vw, b + vb
    return w, b


def score_quality(docs: DataFrame, sample: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of good quality (a column of that name is replaced).

    About ``sample`` documents, chosen by hash, train the scorer. A text without words or null
    scores 0. A text that only one heuristic objects to may still pass. If nothing can be learned because there are no texts, the score is 0.5.
    """
    docs = docs.drop("quality_score")
    model = estimate(_votes(docs), list(HEURISTICS), positive=0.8, right=(0.95, 0.5))
    share = min(1.0, sample / max(1, docs.count()))
    chosen = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * sample)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                values, features = describe(batch.column(0).slice(at, 500))
                votes = [{h: None if g < v <= p else int(v <= g) for (h, (g, p)), v in zip(HEURISTICS.items(), row)}
                         for row in values]
                label = [1 / (1 + np.exp(-model.log_odds(v))) for v in votes]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label, pa.float64()), pa.array([f.tobytes() for f in features], pa.binary())],
                    ["label", "features"])

    rows = chosen.select("text").mapInArrow(train, "label double, features binary").toArrow()
    if not rows.num_rows:
        return docs.withColumn("quality_score", F.lit(0.5))
    features = np.stack([np.frombuffer(f, np.float32) for f in rows["features"].to_pylist()])
    weights, bias = _fit(features, rows["label"].to_numpy())

    @F.pandas_udf("double")
    def score(texts):
        out = []
        for at in range(0, len(texts), 500):
            _, features = describe(pa.array(texts.iloc[at:at + 500], pa.large_string(), from_pandas=True))
            out.append(np.where(features.any(axis=1), 1 / (1 + np.exp(-(features @ weights + bias))), 0.0))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))

    return docs.withColumn("quality_score", score("text"))


def quality_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, score, and whether it is good enough to keep."""
    scored = score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))
