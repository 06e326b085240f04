"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  For every bit, a linear classifier over
hashed character n-grams learns which side a text is on; the codeword with the
smallest loss over all bits, weighted by how reliable each bit was in training,
names the language.  So some wrong bits are corrected.  A text whose two best
codewords are almost equally near is flagged as ambiguous.

* Null texts and texts without letters get ``und`` and score 0.
* Ties go to the language that comes first in the alphabet.
* Without labelled rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.ngram_features import features, shares
from strata.llm.quality import labelled_sample

SIZES = (2, 4)
BITS = 16
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_OTHER = regex.compile(r"[^\p{L}\p{M}]+")


def letters(text: str | None) -> bytes:
    """Lower-case words, separated and surrounded by single spaces."""
    return f" {_OTHER.sub(' ', text or '').lower().strip()} ".encode()


def codewords(languages: int, seed: int = 3) -> np.ndarray:
    """A row of -1 and 1 for each language: all ways to split up to six languages, else the best of 200 random codes."""
    if languages < 2:
        return np.zeros((languages, 0), int)
    if languages <= 6:
        splits = np.arange(1, 1 << languages - 1)
        return np.array([(splits >> i & 1) * 2 - 1 for i in range(languages)]).reshape(languages, len(splits))
    rng, size = np.random.default_rng(seed), 10 * int(np.ceil(np.log2(languages)))
    codes = [rng.choice([-1, 1], (languages, size)) for _ in range(200)]
    return max(codes, key=lambda c: -(c @ c.T - 2 * size * np.eye(languages)).max())


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None, margin: float = 0.2) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the second best is nearly as good."""
        if not self.languages or not _LETTER.search(text or ""):
            return UNKNOWN, 0.0, True
        total, count = np.zeros(self.codes.shape[1]), 0
        for buckets in features(letters(text), SIZES, BITS):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        near = np.exp(-np.logaddexp(0, -self.codes * (total / max(count, 1))) @ self.trust)
        near /= near.sum()
        best = int(near.argmax())
        return self.languages[best], float(near[best]), bool(np.delete(near, best).max(initial=0) > near[best] * (1 - margin))


def train(texts: list[str], langs: list[str], epochs: int = 5, rate: float = 1.0, seed: int = 7) -> LanguageModel:
    """Learn one classifier for each bit of the codewords."""
    names = sorted(set(langs))
    codes, rng = codewords(len(names)), np.random.default_rng(seed)
    weights = np.zeros((1 << BITS, codes.shape[1]), np.float32)
    rows = [shares(letters(t), SIZES, BITS) for t in texts]
    bits = codes[[names.index(x) for x in langs]]
    for epoch in range(epochs):
        right = np.zeros(codes.shape[1])
        for i in rng.permutation(len(rows)):
            buckets, share = rows[i]
            if len(buckets):
                out = share @ weights[buckets]
                right += out * bits[i] > 0
                error = bits[i] / (1 + np.exp(np.clip(out * bits[i], -30, 30)))
                weights[buckets] += rate * (1 - epoch / epochs) * np.outer(share / (share @ share), error)
    trust = np.maximum(2 * right / max(len(rows), 1) - 1, 0.05)
    return LanguageModel(names, codes, weights, trust / max(trust.mean(), 0.05) if len(trust) else trust)


def fit_language(docs: DataFrame, lang_col: str = "lang", max_rows: int = 400, max_chars: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Learn from up to ``max_rows`` documents of each language in ``docs``, texts of up to ``max_chars``."""
    rows = labelled_sample(docs, docs, lang_col, max_rows, max_chars, id_col, text_col)
    return train([t for t, _ in rows], [x for _, x in rows])


def language_of(text: Column, model: LanguageModel, session) -> Column:
    """Struct of lang, score and ambiguous."""
    shared = session.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(text)
