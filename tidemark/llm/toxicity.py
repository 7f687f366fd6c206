"""Scores texts for toxicity with a recurrent network over words and their characters.

A text is read in overlapping windows of words, and its score is that of its most toxic
window. Each word enters by itself and by its first and last characters, as far as these
occur more often in toxic than in other training texts. Windows without any such word all
look the same to the network, so one evaluation serves them all.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.recurrent import Adam, Weights, gradients, logits, new_weights

WINDOW = 32
STRIDE = 16
#: Labelled documents that train the network, at most so many toxic and so many others.
TRAINING_DOCUMENTS = (2000, 4000)
_EDGES = "0123456789!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _inputs(words: pa.Array) -> list[pa.Array]:
    """The word itself, its first five and its last four characters."""
    return [words, pc.utf8_slice_codeunits(words, 0, 5), pc.utf8_slice_codeunits(words, -4, None)]


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Codes of all words in order, the distinct words in lower case without marks, and each text's word offsets."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for blank in "\n\t\r":
        texts = pc.replace_substring(texts, blank, " ")
    split = pc.split_pattern(texts, " ")
    coded = split.flatten().dictionary_encode()
    return coded.indices.to_numpy(), pc.utf8_lower(pc.ascii_trim(coded.dictionary, _EDGES)), split.offsets.to_numpy()


@dataclass
class ToxicityModel:
    """The known strings of each input and the network's weights."""

    known: list[pa.Array]
    weights: Weights

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the windows that hold a known string, and the text that each belongs to."""
        codes, words, offsets = _words(texts)
        ids = np.stack([pc.fill_null(pc.index_in(part, value_set=known), -1).to_numpy(zero_copy_only=False) + 1
                        for part, known in zip(_inputs(words), self.known)], axis=1)
        hits = np.flatnonzero(ids.any(axis=1)[codes])
        text = np.searchsorted(offsets, hits, side="right") - 1
        # A word is in the window that starts in its stride and in the one before.
        last = (hits - offsets[text]) // STRIDE
        both = np.concatenate([np.stack([text, last], 1), np.stack([text, np.maximum(last - 1, 0)], 1)])
        both = np.unique(both, axis=0)
        place = offsets[both[:, 0]][:, None] + both[:, 1:] * STRIDE + np.arange(WINDOW)
        inside = place < offsets[both[:, 0] + 1][:, None]
        found = ids[codes[np.minimum(place, max(0, len(codes) - 1))]] if len(both) else np.zeros((0, WINDOW, 3), int)
        return found * inside[:, :, None], both[:, 0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        ids, text = self.windows(texts)
        best = np.full(len(texts), logits(self.weights, np.zeros((1, WINDOW, len(self.known)), int))[0])
        np.maximum.at(best, text, logits(self.weights, ids))
        return 1 / (1 + np.exp(-best))


def _telling(texts: pa.Array, toxic: np.ndarray, least: int = 3, ratio: float = 4.0) -> list[pa.Array]:
    """For each input, the strings that occur in at least ``least`` toxic texts and ``ratio`` times as often there.

    Words with a telling beginning are known too, so that harmless ones can be told apart.
    """
    codes, words, offsets = _words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = []
    for part in _inputs(words):
        coded = part.dictionary_encode()
        pairs = np.unique(np.stack([row, coded.indices.to_numpy()[codes]], 1), axis=0)
        n = len(coded.dictionary)
        yes = np.bincount(pairs[:, 1][toxic[pairs[:, 0]]], minlength=n)
        no = np.bincount(pairs[:, 1][~toxic[pairs[:, 0]]], minlength=n)
        rate = (yes / max(1, toxic.sum())) / ((no + 0.5) / max(1, (~toxic).sum()))
        named = pc.greater(pc.utf8_length(coded.dictionary), 2).to_numpy(zero_copy_only=False)
        out.append((coded.dictionary, (yes >= least) & (rate >= ratio) & named, yes + no >= least))
    heads = out[1][0].filter(pa.array(out[1][1]))
    strings, telling, common = out[0]
    related = pc.is_in(pc.utf8_slice_codeunits(strings, 0, 5), value_set=heads).to_numpy(zero_copy_only=False)
    return [strings.filter(pa.array(telling | (related & common))), heads, out[2][0].filter(pa.array(out[2][1]))]


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 12, steps: int = 25, batch: int = 160,
          seed: int = 7) -> ToxicityModel:
    """Fits the network to labelled texts.

    Labels hold for whole texts, so each round trains on the window of each text that looks
    most toxic at the time. Without examples of both labels the model scores all texts alike.
    """
    known = _telling(texts, toxic)
    model = ToxicityModel(known, new_weights([len(k) + 1 for k in known]))
    ids, text = model.windows(texts)
    if not len(ids) or toxic.all():
        model.weights["out"] *= 0
        return model
    rng, adam = np.random.default_rng(seed), Adam(model.weights)
    rank = (ids > 0).any(axis=2).sum(axis=1).astype(float)
    plain = np.zeros((1, *ids.shape[1:]), int)
    for _ in range(rounds):
        order = np.lexsort((-rank, text))
        top = order[np.unique(text[order], return_index=True)[1]]
        x = np.concatenate([ids[top], plain])
        y = np.append(toxic[text[top]], False).astype(float)
        # The plain window stands for all harmless texts without a known string.
        importance = np.append(np.ones(len(top)), max(1.0, np.sqrt(len(texts) - len(top))))
        for _ in range(steps):
            some = np.append(rng.permutation(len(top))[:batch], len(top))
            _, gradient = gradients(model.weights, x[some], y[some], importance[some] / importance[some].sum())
            adam.step(gradient)
        rank = logits(model.weights, ids)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, others: int) -> pa.Table:
    """About so many toxic and other documents with their labels, chosen by hash; fewer if there are fewer."""
    rows = docs.select("doc_id", "text").join(
        labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "doc_id")
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    parts = [rows.filter((F.col("toxic") == kind) & (lot < int(min(1.0, n / max(1, counts.get(kind, 0))) * (1 << 30))))
             .limit(2 * n) for kind, n in ((1, toxic), (0, others))]
    return parts[0].unionByName(parts[1]).select("text", "toxic").toArrow()


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, a probability; a column of that name is replaced.

    The network learns from ``labels`` (doc_id, toxic) and reads nothing but texts. A null
    text scores like an empty one.
    """
    rows = labelled_sample(docs, labels, *TRAINING_DOCUMENTS)
    model = train(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.drop("toxicity").withColumn("toxicity", score("text"))


def toxicity_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without the third of them that is held out.

    Returns (doc_id, held_out, score, predicted).
    """
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = score_toxicity(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
