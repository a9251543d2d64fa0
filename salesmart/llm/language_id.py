"""Language identification with a convolutional network over bytes, trained in numpy.

Filters two, three and four bytes wide slide over fixed-length windows of a text; each filter's
largest response in a window feeds a softmax over the languages. As the input is one byte of 256 at
each place, a filter is a table of weights by byte, and a convolution is a sum of look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import arrays

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BATCH = 64
UNKNOWN = "und"
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[[0, 9, 10, 11, 12, 13]] = 32


class ByteNetwork:
    """Weights: a table ``[offset, byte, filter]`` for each width, and the softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.output = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's largest response in each window, and where it is."""
        features, places = [], []
        for width, table in zip(WIDTHS, self.tables, strict=True):
            n = windows.shape[1] - width + 1
            response = table[0][windows[:, :n]]
            for k in range(1, width):
                response += table[k][windows[:, k : k + n]]
            at = response.argmax(axis=1)
            places.append(at)
            features.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        return np.concatenate([np.tanh(np.concatenate(features, axis=1)), np.ones((len(windows), 1), np.float32)], axis=1), places

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.01, seed: int = 1) -> ByteNetwork:
        """Minimize cross-entropy with Adam; gradients reach only the bytes under each largest response."""
        rng, weights = np.random.default_rng(seed), [*self.tables, self.output]
        first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            for own in np.array_split(rng.permutation(len(windows)), max(1, len(windows) // BATCH)):
                features, places = self.pooled(windows[own])
                wrong = _softmax(features @ self.output)
                wrong[np.arange(len(own)), labels[own]] -= 1
                wrong /= len(own)
                inner = (wrong @ self.output.T * (1 - features**2))[:, :-1]
                slopes = [np.zeros_like(t) for t in self.tables] + [features.T @ wrong]
                for i, (width, at) in enumerate(zip(WIDTHS, places, strict=True)):
                    part = inner[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width):
                        np.add.at(slopes[i][k], (np.take_along_axis(windows[own], at + k, axis=1), np.arange(FILTERS)), part)
                step += 1
                for w, g, a, b in zip(weights, slopes, first, second, strict=True):
                    a += 0.1 * (g - a)
                    b += 0.001 * (g * g - b)
                    w -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-8)
        return self

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities of the languages for each window."""
        if not self.languages:
            return np.zeros((len(windows), 0), np.float32)
        parts = [_softmax(self.pooled(windows[i : i + BATCH])[0] @ self.output) for i in range(0, len(windows), BATCH)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)), np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in windows of ``WINDOW`` bytes, the last of each filled up with spaces; their texts and own sizes."""
    sizes = np.diff(bounds)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = bounds[row] + nth * WINDOW
    own = np.minimum(WINDOW, bounds[row + 1] - start)
    padded = np.concatenate([FOLD[data], np.full(WINDOW, 32, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start]
    short = np.flatnonzero(own < WINDOW)
    windows[short] = np.where(np.arange(WINDOW) < own[short, None], windows[short], 32)
    return windows, row, own


def train(labelled: DataFrame, per_language: int = 400, windows_each: int = 4) -> ByteNetwork:
    """Fit the network on ``text`` and ``lang`` of a bounded sample of the rows that have both.

    At most ``per_language`` different texts of each language are used, chosen by a hash of the text, with
    ``windows_each`` windows of each, spread over the text. Only those windows reach the driver, once
    each however often their text occurs.
    """
    order = F.xxhash64("text")
    labelled = labelled.select("text", "lang").filter(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count_distinct(order).alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, 1.3 * per_language / n))).otherwise(share)
    chosen = labelled.withColumn("order", order).filter(F.col("order") / 2.0**64 + 0.5 <= share)

    def excerpts(batches) -> Iterator[pa.RecordBatch]:
        for piece in arrays.pieces(batches):
            windows, row, _ = cut_windows(*arrays.text_bytes(piece["text"]))
            firsts = np.searchsorted(row, np.arange(len(piece) + 1))
            at = [np.unique(np.linspace(a, b - 1, windows_each).astype(int)) for a, b in zip(firsts, firsts[1:], strict=False) if b > a]
            at = np.concatenate(at) if at else np.zeros(0, dtype=int)
            yield pa.RecordBatch.from_arrays([piece["order"].take(pa.array(row[at])), piece["lang"].take(pa.array(row[at])), pa.array([w.tobytes() for w in windows[at]], pa.binary())], ["order", "lang", "window"])

    rows = sorted((r[0], r[1], bytes(r[2])) for r in chosen.mapInArrow(excerpts, "order long, lang string, window binary").distinct().collect())
    languages, used, kept = sorted(counts), {}, []
    for order, lang, window in rows:
        own = used.setdefault(lang, set())
        if order in own or len(own) < per_language:
            own.add(order)
            kept.append((languages.index(lang), window))
    network = ByteNetwork(languages)
    if not kept:
        return network
    return network.fit(np.frombuffer(b"".join(w for _, w in kept), np.uint8).reshape(-1, WINDOW), np.array([label for label, _ in kept]))


def identify_languages(documents: DataFrame, network: ByteNetwork, keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Predict each whole text's language: ``doc_id``, the columns of ``keep``, ``lang_pred`` and ``score``.

    The score is the language's probability, averaged over the text's windows by their bytes. Texts that
    are null or have no letter are ``und`` with score 0.
    """
    model = documents.sparkSession.sparkContext.broadcast(network)
    rows = documents.select("doc_id", *keep, F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"), "text")
    schema = rows.drop("lettered", "text").schema
    names = list(schema.names)

    def predict(batches) -> Iterator[pa.RecordBatch]:
        network = model.value
        for piece in arrays.pieces(batches):
            windows, row, own = cut_windows(*arrays.text_bytes(piece["text"]))
            found = network.predict(windows).astype(np.float64) * own[:, None]
            shares = np.stack([np.bincount(row, found[:, k], len(piece)) for k in range(found.shape[1])], axis=1) if found.shape[1] else np.zeros((len(piece), 1))
            shares /= np.maximum(np.bincount(row, own, len(piece)), 1)[:, None]
            known = piece["lettered"].to_numpy(zero_copy_only=False) & bool(network.languages)
            languages = np.array([*network.languages, UNKNOWN], dtype=object)[np.where(known, shares.argmax(axis=1), len(network.languages))]
            score = np.where(known, np.clip(shares.max(axis=1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*[piece[c] for c in names], pa.array(languages, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    return rows.mapInArrow(predict, schema.add("lang_pred", "string").add("score", "double"))
