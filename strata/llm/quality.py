"""Text quality from supervised subword embeddings.

Every hashed word and character n-gram has a learned vector; a document is the
average of its vectors, and a softmax layer turns that into the probability of
good quality.  Both layers are trained together by stochastic gradient descent
on a bounded sample of labelled documents (``max_rows`` of each label, texts of
up to ``max_chars``); whole texts of all documents are scored.

With two classes, softmax needs only the difference of both outputs, and the
output of an average is the average of outputs.  So tasks are sent one number
per bucket instead of a vector.

* Null and empty texts have no vectors; their score is that of the bias.
* Without labelled rows every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.ngram_features import features, shares
from strata.operators.topk import top_k_per_group

SIZES = (3, 5)
BITS = 17


@dataclass
class QualityModel:
    outputs: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        total, count = 0.0, 0
        for buckets in features((text or "").encode(), SIZES, BITS, words=True):
            total += float(self.outputs[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(count, 1) + self.bias, -30, 30))))


def train(texts: list[str], labels: list[int], dimensions: int = 16, epochs: int = 6, rate: float = 0.5,
          seed: int = 7) -> QualityModel:
    """Learn bucket vectors and a softmax layer for labels 0 and 1."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BITS, dimensions)).astype(np.float32) / dimensions
    layer, bias = np.zeros((dimensions, 2), np.float32), np.zeros(2, np.float32)
    rows = [shares(t.encode(), SIZES, BITS, words=True) for t in texts]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(rows)):
            buckets, share = rows[i]
            if not len(buckets):
                continue
            average = share @ vectors[buckets]
            outputs = np.exp((z := average @ layer + bias) - z.max())
            error = outputs / outputs.sum() - np.eye(2, dtype=np.float32)[labels[i]]
            back = layer @ error
            layer -= step * np.outer(average, error)
            bias -= step * 0.1 * error
            # scaled so that the average moves by one step, however long the text
            vectors[buckets] -= step * np.outer(share / (share @ share), back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> list[tuple]:
    """(text, label) of up to ``max_rows`` documents of each label, picked by a hash of their ids.

    Only texts of up to ``max_chars`` are picked from, so a label with enough of them fills its sample.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= max_chars)
    known = (labels.select(F.col(id_col).alias("id"), F.col(label).alias("label")).dropna()
                   .join(texts.select("id"), "id", "left_semi"))
    # cut down in many tasks first, as one label may hold most rows
    chosen = top_k_per_group(known, ["label"], [F.xxhash64("id"), F.col("id")], max_rows, spread_by="id")
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "label").collect()
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.id, r.text))]


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 1000,
                max_chars: int = 50_000, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model of ``labels`` (id and a label of 0 or 1); only labelled ids are learned from."""
    rows = labelled_sample(docs, labels.where(F.col(label).isin(0, 1)), label, max_rows, max_chars, id_col, text_col)
    return train([t for t, _ in rows], [int(x) for _, x in rows])


def quality_score(text: Column, model: QualityModel, session) -> Column:
    """Probability from 0 to 1 that a text is good."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return score(text)
