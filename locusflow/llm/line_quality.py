"""Document quality from a conditional random field over lines.

Each line is described by numbers that its bytes give away (how much is upper case, symbols,
digits or repeated words) and by those of its neighbours. A linear-chain conditional random
field labels every line good or bad, with a say for how labels follow each other. The
forward-backward marginals, weighted by line length, make up the document's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import bounded_sample, table
from locusflow.llm.words import blocks, joined, span_hashes, word_spans

# Byte classes counted per line: upper case, digits, white space, non-ASCII, and symbols.
_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\x0b\x0c\r", bytes(range(128, 256)), b"!", b"|", b"#$%&*@^~<>{}[]\\_=+/", b".,;:?'\"()-"]


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(features, lengths, first line of each text)`` of all lines of the texts."""
    data, starts = joined(texts)
    ends = np.flatnonzero(data[: starts[-1]] == 0x0A)
    begin = np.r_[0, ends[:-1] + 1]
    first = np.searchsorted(begin, starts)
    length = ends - begin
    size = np.maximum(1, length)
    columns = []
    for members in _CLASSES:
        member = np.zeros(256, np.int32)
        member[list(members)] = 1
        columns.append(np.add.reduceat(member[data[: starts[-1]]], begin) / size)
    at, n, _ = word_spans(data, starts)
    edges = np.searchsorted(at, np.r_[begin, starts[-1]])
    words = np.maximum(1, np.diff(edges))
    same = np.zeros(len(at) + 1)
    if len(at):
        h = span_hashes(data, at, n)
        same[2 : len(at) + 1] = np.cumsum(h[1:] == h[:-1])
    columns += [(same[edges[1:]] - same[edges[:-1]]) / words, np.log1p(length) / 5, np.log1p(length / words)]
    own = np.column_stack(columns)
    # Neighbours within the same text; at its ends the line itself stands in.
    before, after = np.r_[0, np.arange(len(own) - 1)], np.r_[np.arange(1, len(own)), len(own) - 1]
    before[first[:-1]] = first[:-1]
    after[first[1:] - 1] = first[1:] - 1
    return np.column_stack([np.ones(len(own)), own, own[before], own[after]]), length, first


class LineField:
    """A two-label conditional random field: label weights and label transitions."""

    def __init__(self, features: int):
        self.weights, self.moves = np.zeros(features), np.zeros((2, 2))
        self.mean, self.spread = np.zeros(features), np.ones(features)

    def marginals(self, x: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """P(label 1) of every line, and the expected transitions summed over all chains.

        All chains advance together, so a step costs one set of array operations.
        """
        lean = ((x - self.mean) / self.spread) @ self.weights
        emit = np.exp(np.column_stack([-lean, lean]).clip(-60, 60) / 2)
        count = np.diff(first)
        order = np.argsort(-count, kind="stable")
        start, count = first[:-1][order], count[order]
        alive = np.searchsorted(-count, -np.arange(count[0] if len(count) else 0), side="left")
        move = np.exp(self.moves)
        forward, backward = np.zeros_like(emit), np.ones_like(emit)
        for step, n in enumerate(alive):
            at = start[:n] + step
            now = emit[at] * (forward[at - 1] @ move if step else 1.0)
            forward[at] = now / now.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for step in range(len(alive) - 1, 0, -1):
            at = start[: alive[step]] + step
            ahead = emit[at] * backward[at]
            pair = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            now = ahead @ move.T
            backward[at - 1] = now / now.sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1), expected

    def fit(self, x: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 0.02) -> None:
        """Gradient ascent on the likelihood of lines that all bear their document's label."""
        count = np.diff(first)
        gold = np.repeat(labels, count)
        weight = 1 / np.repeat(count, count)  # a document counts once, however long
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
        self.mean[0], self.spread[0] = 0.0, 1.0
        scaled = (x - self.mean) / self.spread
        stays = np.array([[(count - 1)[labels == 0].sum(), 0], [0, (count - 1)[labels == 1].sum()]], float)
        size = [np.zeros(x.shape[1]), np.zeros((2, 2))]
        for _ in range(steps):
            good, expected = self.marginals(x, first)
            slopes = [
                ((gold - good) * weight) @ scaled / len(labels) - penalty * self.weights * 0.05,
                (stays - expected) / max(1, len(gold)) - penalty * self.moves,
            ]
            for i, (value, slope) in enumerate(zip((self.weights, self.moves), slopes)):
                size[i] += slope**2
                value += 0.3 * slope / (np.sqrt(size[i]) + 1e-9)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The length-weighted share of good lines of each text."""
        x, length, first = line_features(texts)
        good, _ = self.marginals(x, first)
        return np.add.reduceat(good * (length + 1), first[:-1]) / np.add.reduceat(length + 1.0, first[:-1])


def train_line_field(examples: DataFrame, max_docs: int = 6000, max_chars: int = 50000, chain: int = 256) -> LineField | None:
    """Fit on rows ``(doc, text, label)`` with label 0 or 1; None if there are none.

    At most ``max_docs`` documents of at most ``max_chars`` characters are used, picked by
    the hash of their id. Long ones are learned from as chains of ``chain`` lines.
    """
    picked = bounded_sample(examples.where(F.col("label").isin(0, 1)), "doc", max_docs)
    rows = picked.where(F.char_length(F.coalesce("text", F.lit(""))) <= max_chars).select("text", "label").toArrow()
    if not len(rows):
        return None
    texts = [(t or "").encode() for t in rows["text"].to_pylist()]
    x, _, first = line_features(texts)
    count = np.diff(first)
    labels = np.repeat(rows["label"].to_numpy(), -(-count // chain))
    cuts = np.concatenate([np.arange(a, b, chain) for a, b in zip(first[:-1], first[1:])])
    field = LineField(x.shape[1])
    field.fit(x, np.r_[cuts, first[-1]], labels)
    return field


def score_quality(docs: DataFrame, field: LineField | None, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold``).

    A null text counts as an empty one, which is scored as one empty line. Without a model
    every score is 0.5.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [field.scores(block) for _, block in blocks(texts.to_pylist(), 2 << 20)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    scored = docs.withColumn("score", score(F.col(f"`{text_col}`")) if field else F.lit(0.5))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    examples = docs.join(labels, "doc_id").select(F.col("doc_id").alias("doc"), "text", F.col("quality").alias("label"))
    scored = score_quality(docs, train_line_field(examples))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
