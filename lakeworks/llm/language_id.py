"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, forwards and backwards, and
gives every byte a probability for each language; a document gets the mean over
all its bytes. It is trained in numpy by backpropagation through time on a
bounded sample of labelled documents, and applied to whole texts inside Spark
tasks. Many windows are read side by side, so that each step is a few array
operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeworks.tables import load

UNKNOWN = "und"
#: Bytes that the network reads from an empty state.
WINDOW = 128
#: Windows read side by side.
LANES = 4096
UNITS = 8
#: Labelled documents of each language that training takes at most, and windows of each.
SAMPLE_DOCS, SAMPLE_WINDOWS = 1000, 4
BATCH, EPOCHS, RATE = 256, 8, 0.02


@dataclass
class Network:
    """Weights of the two directions (from bytes, from the state) and of the output."""

    languages: list[str]
    byte_weights: list[np.ndarray]
    state_weights: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @staticmethod
    def fresh(languages: list[str], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        return Network(languages, [draw(2 * UNITS, 256) for _ in range(2)], [draw(2 * UNITS, UNITS) for _ in range(2)],
                       draw(len(languages), 2 * UNITS), np.zeros((len(languages), 1), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [*self.byte_weights, *self.state_weights, self.output, self.bias]


def read(text: np.ndarray, byte_weights: np.ndarray, state_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """States before and after each byte, and the activations, for ``text`` with a column for each window.

    The first half of the activations is the gate (brought to 0 to 1 where it is
    used), the second half the candidate state that the gate lets in. Both are
    softsigns, x / (1 + |x|), which cost a fraction of a tanh.
    """
    steps, lanes = text.shape
    states = np.zeros((steps + 1, UNITS, lanes), np.float32)
    active, size = np.empty((steps, 2 * UNITS, lanes), np.float32), np.empty((2 * UNITS, lanes), np.float32)
    for t in range(steps):
        a, h = active[t], states[t]
        np.take(byte_weights, text[t], axis=1, out=a, mode="clip")
        a += state_weights @ h
        np.abs(a, out=size)
        size += 1
        a /= size
        gate = a[:UNITS] * 0.5 + 0.5
        np.add(h, gate * (a[UNITS:] - h), out=states[t + 1])
    return states, active


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis but one."""
    scores = scores - scores.max(axis=-2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def byte_probabilities(net: Network, text: np.ndarray) -> tuple[np.ndarray, list]:
    """Probabilities (byte, language, window), and what both directions computed."""
    passes = [read(text, net.byte_weights[0], net.state_weights[0]),
              read(text[::-1], net.byte_weights[1], net.state_weights[1])]
    forward, backward = passes[0][0][1:], passes[1][0][:0:-1]
    return softmax(net.output[:, :UNITS] @ forward + net.output[:, UNITS:] @ backward + net.bias), passes


def gradients(net: Network, text: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    probability, passes = byte_probabilities(net, text)
    error = probability
    error[:, label, np.arange(text.shape[1])] -= 1
    error /= text.size
    by_byte, by_state, by_output = [], [], []
    for k, (states, active) in enumerate(passes):
        ordered, read_text = (error, text) if k == 0 else (error[::-1], text[::-1])
        own = net.output[:, k * UNITS:(k + 1) * UNITS]
        by_output.append((ordered @ states[1:].transpose(0, 2, 1)).sum(axis=0))
        candidate, gate = active[:, UNITS:], active[:, :UNITS] * 0.5 + 0.5
        slope = np.abs(active)
        np.subtract(1, slope, out=slope)
        slope *= slope  # of the softsign
        slope[:, :UNITS] *= (candidate - states[:-1]) * 0.5
        slope[:, UNITS:] *= gate
        from_output, keep = own.T @ ordered, 1 - gate
        into, back = slope, np.zeros_like(states[0])  # the slopes become gradients, byte by byte
        halves = into.reshape(len(text), 2, UNITS, -1)
        for t in range(len(text) - 1, -1, -1):
            back += from_output[t]
            halves[t] *= back
            back *= keep[t]
            back += net.state_weights[k].T @ into[t]
        flat = np.ascontiguousarray(read_text).ravel()
        by_byte.append(np.stack([np.bincount(flat, into[:, u].ravel(), 256) for u in range(2 * UNITS)]))
        by_state.append((into @ states[:-1].transpose(0, 2, 1)).sum(axis=0))
    return [*by_byte, *by_state, np.concatenate(by_output, axis=1), error.sum(axis=(0, 2))[:, None]]


def train(texts: list[bytes], labels: list[str], seed: int = 5) -> Network:
    """Fit a network to excerpts and their languages; equal input gives an equal network."""
    languages = sorted(set(labels))
    net = Network.fresh(languages, seed)
    windows, owner = cut_windows(texts)
    label = np.searchsorted(languages, labels)[owner]
    rng = np.random.default_rng(seed)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    rounds = [part for _ in range(EPOCHS) for part in np.array_split(
        rng.permutation(len(windows)), max(1, len(windows) // BATCH)) if len(part)]
    for step, part in enumerate(rounds, 1):
        rate = RATE * (1 - (step - 1) / len(rounds))
        for w, (m, v), g in zip(net.weights(), moments, gradients(net, windows[part].T.copy(), label[part]), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return net


def cut_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of ``WINDOW`` bytes, ends filled with spaces, and the text that each row belongs to."""
    counts = [-(-len(t) // WINDOW) for t in texts]
    data = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts, strict=True))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def text_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for empty texts."""
    windows, owner = cut_windows(texts)
    lengths = np.array([len(t) for t in texts], np.int64)
    first = np.searchsorted(owner, np.arange(len(texts)))
    filled = np.clip(lengths[owner] - (np.arange(len(owner)) - first[owner]) * WINDOW, 0, WINDOW)
    total = np.zeros((len(texts), len(net.languages)))
    for k in range(0, len(windows), LANES):
        found, _ = byte_probabilities(net, windows[k:k + LANES].T.copy())
        inside = np.arange(WINDOW)[:, None] < filled[k:k + LANES]
        np.add.at(total, owner[k:k + LANES], np.einsum("tkb,tb->bk", found, inside.astype(np.float32)))
    return total / np.maximum(lengths, 1)[:, None]


def fit_language_id(labelled: DataFrame, seed: int = 5) -> Network:
    """Train on a sample of ``labelled`` (doc_id, text, lang).

    Takes ``SAMPLE_DOCS`` documents of each language at most, chosen by a hash
    of doc_id, and ``SAMPLE_WINDOWS`` windows from a place in each that the hash
    names; this bounds what the driver holds. Rows without text, letters or lang
    are passed over.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    place = F.pmod(order, F.greatest(F.length("text") - WINDOW * SAMPLE_WINDOWS, F.lit(1))).cast("int") + 1
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id"))
    chosen = (labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", "doc_id", order.alias("order"),
                      F.col("text").substr(place, F.lit(WINDOW * SAMPLE_WINDOWS)).alias("excerpt"))
              .withColumn("rank", rank).filter(F.col("rank") <= SAMPLE_DOCS)
              .orderBy("lang", "rank").select("lang", "excerpt").collect())
    return train([r.excerpt.encode()[:WINDOW * SAMPLE_WINDOWS] for r in chosen], [r.lang for r in chosen], seed)


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, and so is
    everything if the network knows no language. Ties go to the first language
    by name. Only doc_id and text are read.
    """
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            texts = [t or b"" for t in b.column("text").to_pylist()]
            mean = text_probabilities(net, texts) if net.languages else np.zeros((len(texts), 1))
            known = np.array(b.column("letters").to_pylist(), bool) & bool(net.languages)
            names = np.array(net.languages or [UNKNOWN], object)[mean.argmax(axis=1)]
            yield pa.record_batch(
                [b.column("doc_id"), pa.array(np.where(known, names, UNKNOWN).tolist(), pa.string()),
                 pa.array(np.where(known, np.minimum(mean.max(axis=1), 1.0), 0.0))], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), letters)
            .mapInArrow(batches, "doc_id long, lang_pred string, score double"))


def learnable(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from: three quarters of them, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from training."""
    docs = load(spark, tables_dir, "documents")
    net = fit_language_id(docs.filter(learnable()))
    return identify(docs, net).select(
        "doc_id", F.coalesce(~learnable(), F.lit(False)).alias("held_out"), "lang_pred", "score")
