"""Language identification with error-correcting output codes.

Every language has a codeword. For each bit, a binary classifier over hashed byte trigrams
tells the languages whose codewords have a 1 there from those with a 0. A text goes to the
language whose codeword costs the least over all bits, so single wrong bits do no harm, and
a text that lies between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.tables import keyed, restored, table
from locusflow.llm.words import blocks, joined

_BITS = 15  # trigrams are hashed to 2**15 buckets
_LETTERS = np.full(256, 0x20, np.uint8)  # all but letters becomes white space
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def _trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at every byte, and where each text begins."""
    data, starts = joined(texts, lower=True)
    b = _LETTERS[data[: starts[-1] + 2]].astype(np.uint32)
    h = (b[:-2] * 65599 + b[1:-1]) * 65599 + b[2:]
    return ((h * np.uint32(2654435761)) >> np.uint32(32 - _BITS)).astype(np.int32), starts


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """``n`` codewords of +1 and -1: all ways to split few languages, random splits of many."""
    if n <= 6:
        columns = [c for c in product((1, -1), repeat=n) if c[0] == 1 and -1 in c]
        return np.array(columns or [(1,) * n]).T.reshape(n, -1)
    rng, length = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(n)))
    tries = [rng.choice([-1, 1], (n, length)) for _ in range(50)]
    # The code whose nearest two words lie farthest apart.
    return min(tries, key=lambda c: int((c @ c.T - 2 * length * np.eye(n, dtype=int)).max()))


class LanguageCodes:
    """The bit classifiers, fitted on trigram counts per language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        share = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
        ones, zeros = (self.codes > 0).astype(float), (self.codes < 0).astype(float)
        one = ones.T @ share / np.maximum(1, ones.sum(axis=0))[:, None]
        zero = zeros.T @ share / np.maximum(1, zeros.sum(axis=0))[:, None]
        self.weights = np.log(np.where(zero > 0, one / np.where(zero > 0, zero, 1), np.e)).astype(np.float32)
        # How far apart each bit's two sides lie: surer bits weigh more in decoding.
        apart = ((one - zero) * self.weights).sum(axis=1)
        self.trust = apart / apart.max() if len(apart) and apart.max() > 0 else np.ones(len(apart))

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language's number and its share of belief, from 0 to 1, per text."""
        grams, starts = _trigrams(texts)
        n = np.diff(starts)
        sums = np.stack([np.add.reduceat(w[grams], starts[:-1], dtype=np.float64) for w in self.weights], axis=1)
        margin = 20 * sums / (n + 20)[:, None]  # short texts give small margins
        loss = np.logaddexp(0, -margin[:, None, :] * self.codes[None]) @ self.trust
        belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), 1 / belief.sum(axis=1)


def train_language_codes(examples: DataFrame) -> LanguageCodes | None:
    """Fit the codes on all rows ``(text, lang)``; None if no row has both.

    Trigrams are counted where the rows lie; one count per language and bucket is returned.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, texts in blocks(batch["text"].to_pylist()):
                grams, starts = _trigrams(texts)
                for i in range(len(texts)):
                    found = np.bincount(grams[starts[i] : starts[i + 1]], minlength=1 << _BITS)
                    lang = langs[first + i]
                    totals[lang] = totals[lang] + found if lang in totals else found
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(found[at])], ["lang", "bucket", "n"])

    usable = examples.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sums = usable.mapInArrow(count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(sums["lang"].to_pylist()))
    if not languages:
        return None
    counts = np.zeros((len(languages), 1 << _BITS))
    row = np.searchsorted(np.array(languages), np.array(sums["lang"].to_pylist()))
    counts[row, sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return LanguageCodes(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageCodes | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    A text that is null or holds no letter is ``und`` with score 0, as is every text without
    a model. ``ambiguous`` marks texts for which no language gets half of the belief.
    """
    rows = keyed(docs, id_col, text_col)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        which, score = [], []
        for _, block in blocks(texts.to_pylist(), 2 << 20):
            w, s = model.predict(block)
            which.append(w)
            score.append(s)
        named = pa.array(model.languages).take(pa.array(np.concatenate(which))) if which else pa.array([], pa.string())
        return pa.StructArray.from_arrays([named, pa.array(np.concatenate(score) if score else [], pa.float64())], ["lang", "score"])

    guess = predict("text") if model else F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    known = F.col("text").isNotNull() & F.col("text").rlike(r"\p{L}")
    rows = rows.withColumns({"guess": guess, "known": known})
    score = F.when(F.col("known"), F.col("guess.score")).otherwise(F.lit(0.0))
    return rows.select(*restored(docs, text_col, {
        "lang_pred": F.when(F.col("known"), F.col("guess.lang")).otherwise(F.lit("und")),
        "score": score,
        "ambiguous": score < 0.5,
    }))


def training_rows(docs: DataFrame) -> DataFrame:
    """The labelled documents set aside for learning: four fifths, by the CRC-32 of the id."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), train_language_codes(training_rows(docs)))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
