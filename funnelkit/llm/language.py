"""Language identification with string kernels.

Two texts are as similar as the share of character n-grams (one to three UTF-8 bytes, letters only) that both contain.
The kernel is approximated by its values against a few landmark texts (Nystroem), and one ridge regression per language
separates it from the others. Whole batches of texts are scored by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.llm.batches import column_function

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Letters a-z and all bytes of longer characters keep a symbol of their own, everything else is a gap.
_SYMBOLS = np.zeros(256, dtype=np.int32)
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = np.arange(27, 155)
_N = 155


def _ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one, two and three symbols, with repeats."""
    s = _SYMBOLS[np.frombuffer(f" {text.lower()} ".encode(), dtype=np.uint8)]
    two = s[:-1] * _N + s[1:]
    return np.concatenate([s, _N + two, _N + _N * _N + two[:-1] * _N + s[2:]])


@dataclass
class LanguageModel:
    languages: list[str]
    columns: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row per text: which of the landmarks' n-grams it contains, scaled to length one."""
        x = np.zeros((len(texts), self.landmarks.shape[1] + 1), dtype=np.float32)
        for row, text in zip(x, texts):
            row[self.columns[_ngrams(text)]] = 1
        x = x[:, :-1]
        return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))

    def kernel(self, texts: list[str]) -> np.ndarray:
        k = self.presence(texts) @ self.landmarks.T
        return np.hstack([k, np.ones((len(k), 1), dtype=k.dtype)])

    def predict(self, texts: list[str | None], batch: int = 256) -> tuple[list[str], list[float]]:
        names, scores = [], []
        for i in range(0, len(texts), batch):
            part = [t or "" for t in texts[i : i + batch]]
            margins = self.kernel(part) @ self.weights if self.languages else np.zeros((len(part), 1))
            best = margins.argmax(axis=1)
            for text, b, margin in zip(part, best, margins.max(axis=1)):
                known = self.languages and _LETTER.search(text)
                names.append(self.languages[b] if known else UNKNOWN)
                scores.append(float(np.clip((margin + 1) / 2, 0, 1)) if known else 0.0)
        return names, scores


def fit(texts: list[str], languages: list[str], landmarks: int = 96, ridge: float = 1e-3) -> LanguageModel:
    """Fit on labelled texts; every ``len(texts) / landmarks``-th of them, by language, becomes a landmark."""
    names = sorted(set(languages))
    order = sorted(range(len(texts)), key=lambda i: languages[i])
    chosen = [order[i] for i in np.unique(np.linspace(0, len(order) - 1, min(landmarks, len(order))).astype(int))] if order else []
    codes = np.unique(np.concatenate([np.empty(0, np.int32), *(_ngrams(texts[i]) for i in chosen)]))
    columns = np.full(_N + _N**2 + _N**3, len(codes), dtype=np.int32)
    columns[codes] = np.arange(len(codes))
    model = LanguageModel(names, columns, np.zeros((0, len(codes)), np.float32), np.zeros((1, len(names)), np.float32))
    if not names:
        return model
    model.landmarks = model.presence([texts[i] for i in chosen])
    # Nystroem: map kernel rows so that their inner products approximate the kernel, then solve one ridge per language.
    values, vectors = np.linalg.eigh((model.landmarks @ model.landmarks.T).astype(float))
    good = values > 1e-6
    project = vectors[:, good] / np.sqrt(values[good])
    rows = np.vstack([model.kernel(texts[i : i + 256]) for i in range(0, len(texts), 256)])
    z = np.hstack([rows[:, :-1] @ project, rows[:, -1:]])
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(z.T @ z + ridge * len(z) * np.eye(z.shape[1]), z.T @ targets)
    model.weights = np.vstack([project @ solved[:-1], solved[-1:]]).astype(np.float32)
    return model


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 200,
          max_rows: int = 40_000) -> LanguageModel:
    """Fit on at most ``per_language`` labelled rows of each language and ``max_rows`` in all.

    With very many languages each gives fewer rows, but none is left out before all have one.

    Rows are drawn by a hash of their text, texts of up to 20,000 bytes first, so the sample that reaches the driver is
    bounded and the same on every run. Rows without text or label are left out; without any, the model knows nothing.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    draw = Window.partitionBy("lang").orderBy(F.octet_length("text") > 20_000, F.xxhash64("text"), "text")
    sample = rows.withColumn("_n", F.row_number().over(draw)).where(F.col("_n") <= per_language)
    found = sorted((r["text"], r["lang"]) for r in sample.orderBy("_n", "lang").limit(max_rows).select("text", "lang").collect())
    return fit([t for t, _ in found], [x for _, x in found])


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", to: str = "language") -> DataFrame:
    """Add a struct column ``to`` with the predicted ``lang`` and its ``score`` from 0 to 1.

    Texts that are null or hold no letter get ``und`` with score 0. A column named ``to`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = shared.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return df.withColumn(to, column_function(predict, "lang string, score double", df[text]))


def in_test_fold(key: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the held-out fold, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string")), F.lit(0)) % folds == fold
