"""Scoring texts with a small causal self-attention language model.

The model reads subword ids and is trained in numpy. It predicts the next id in two steps:
first one of a few hundred groups, from a self-attention layer over the ids before it, then
the id within the group, by frequency. Frequent ids are groups of their own. The layer starts
from how often each group follows the last id and learns what the ids before add to that. Long
texts are read in overlapping windows: every id is scored once, and all but a text's first ids see at
least the overlap before them.

All training texts count. Frequencies of ids, and of ids near or after others, are counted by
the tasks that hold the texts and summed. The attention layer gets its first weights from some
windows out of all texts. Each task then goes on with all of its own windows, and the weights that
the tasks end with are averaged.

Beside it stands a baseline: word frequencies counted over all training documents. Each
task lists the distinct words of a chunk of documents once; the counts are summed over the
corpus and joined back to the chunks, so a word travels once per chunk and not once per use.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from locusflow.llm.subwords import subwords
from locusflow.llm.tables import stored, table
from locusflow.llm.words import blocks, joined, span_hashes, word_spans

WINDOW, OVERLAP = 32, 8
NEAR = 12  # ids at most so far apart are near each other
_START = 4096  # input number of a text's start; ids have smaller ones, rare ids share the last
_LOG10 = float(np.log(10))


def normalised(text: bytes) -> bytes:
    """The words of a text, A-Z in lower case, with one space between them."""
    return b" ".join(text.lower().split())


def windows(begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(places of the ids, first place of each window, which places it scores)``.

    Text ``i`` has the ids ``begin[i] : begin[i + 1]``. Before each text lie ``OVERLAP`` free
    places, so no window looks into the text before. A window scores all but its first
    ``OVERLAP`` places, except those past the text's end; every id is scored exactly once.
    """
    size, step = np.diff(begin), WINDOW - OVERLAP
    places = np.arange(begin[-1]) + OVERLAP * np.repeat(np.arange(1, len(size) + 1), size)
    count = -(-size // step)
    text = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    scored = (number * step)[:, None] + np.arange(step) < size[text][:, None]
    return places, begin[text] + OVERLAP * text + number * step, scored


def _add_near(total: np.ndarray, ids: np.ndarray, begin: np.ndarray, frequent: np.ndarray) -> None:
    """Count in ``total[id * len(frequent) + i]`` how often ``frequent[i]`` stands near an id."""
    size, own = len(total) // len(frequent), len(frequent)
    place = np.full(size + 1, own)
    place[frequent] = np.arange(own)
    # Free places between texts, so that no id is near one of another text.
    spread = np.full(len(ids) + NEAR * len(begin), size)
    spread[np.arange(len(ids)) + NEAR * np.repeat(np.arange(1, len(begin)), np.diff(begin))] = ids
    at = np.flatnonzero(place[spread] < own)
    column = place[spread[at]]
    for gap in (*range(-NEAR, 0), *range(1, NEAR + 1)):
        other = spread[at + gap]
        np.add.at(total, (other * own + column)[other < size], 1)


def _alike(near: np.ndarray, clusters: int, rng: np.random.Generator) -> np.ndarray:
    """A cluster for each id, by the frequent ids that stand near it (k-means)."""
    seen = near.sum(axis=1)
    sure = np.flatnonzero(seen >= 20)
    if len(sure) < clusters:
        return np.zeros(len(near), int)
    near = np.sqrt((near + near.sum(axis=0) / near.sum() * 5) / (seen + 5)[:, None])
    centres = near[rng.choice(sure, clusters, replace=False)]
    for _ in range(15):
        own = (near[sure] @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
        centres = np.stack([near[sure[own == c]].mean(axis=0) if (own == c).any() else centres[c] for c in range(clusters)])
    return (near @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class AttentionModel:
    """A causal self-attention layer over subword ids that predicts the next id's group."""

    def __init__(self, uses: np.ndarray, near: np.ndarray, own: int = 128, clusters: int = 8, bands: int = 8, width: int = 16, seed: int = 1):
        """``uses`` counts each id; ``near``, for each id, the most frequent ids near it.

        The ``own`` most frequent ids are predicted one by one.
        """
        rng, size = np.random.default_rng(seed), len(uses)
        self.smooth = smooth = uses + 0.02
        order = np.argsort(-smooth, kind="stable")
        # The most frequent ids are groups of their own. The others are grouped by the
        # company they keep, and within that by frequency.
        groups = own + clusters * bands
        self.group = np.empty(size, np.int32)
        self.group[order[:own]] = np.arange(own)
        cluster = _alike(near.astype(np.float32), clusters, rng)
        for c in range(clusters):
            rest = order[own:][cluster[order[own:]] == c]
            mass = np.cumsum(smooth[rest])
            self.group[rest] = own + c * bands + (np.minimum(bands - 1, mass / mass[-1] * bands).astype(int) if len(rest) else 0)
        self.input = np.empty(size, np.int32)
        self.input[order] = np.minimum(np.arange(size), _START - 1)
        new = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.p = {
            "embed": new(_START + 1, width), "place": new(WINDOW, width), "query": new(width, width), "key": new(width, width),
            "value": new(width, width), "out": new(width + 1, groups),
        }
        self.p["out"] *= 0.1
        # Place i of a window may look at itself and at what stands before it.
        self.mask = np.tri(WINDOW, dtype=np.float32)[OVERLAP:]

    def last_groups(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The group of the id before each; 0 at the start of a text."""
        last = np.r_[0, self.group[ids[:-1]]]
        last[begin[:-1]] = 0
        return last

    def count(self, total: np.ndarray, ids: np.ndarray, begin: np.ndarray) -> None:
        """Add to ``total`` how often each id follows each group, then each group each last id."""
        size, groups = len(self.group), self.p["out"].shape[1]
        np.add.at(total, self.last_groups(ids, begin) * size + ids, 1)
        last = np.r_[_START, self.input[ids[:-1]]].astype(np.int64)
        last[begin[:-1]] = _START
        np.add.at(total[groups * size :], last * groups + self.group[ids], 1)

    def learn_after(self, after: np.ndarray, prior: float = 10) -> None:
        """Set each group's chance after each last id, from which the attention layer starts.

        ``after`` counts each group after each last id.
        """
        usual = np.bincount(self.group, self.smooth, after.shape[1]) + 1e-3
        chance = (after + prior * usual / usual.sum()) / (after.sum(axis=1, keepdims=True) + prior)
        self.after = np.log(chance).astype(np.float32)

    def learn_within(self, pairs: np.ndarray, prior: float = 20) -> None:
        """Set each id's chance within its group, which depends on the group of the id before.

        ``pairs`` counts each id after each group.
        """
        groups = len(pairs)
        ways = np.stack([np.bincount(self.group, row, groups) for row in pairs])
        total = np.bincount(self.group, self.smooth, groups)
        chance = pairs.astype(np.float32)
        chance += prior * (self.smooth / total[self.group]).astype(np.float32)
        chance /= (ways + prior).astype(np.float32)[:, self.group]
        self.within = np.log(chance, out=chance)

    def inputs(self, ids: np.ndarray, begin: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The id before every place; start marks where there is none."""
        before = np.full(places[-1] + 1 + WINDOW, _START, np.int32)
        before[places[1:]] = self.input[ids[:-1]]
        before[places[begin[:-1]]] = _START
        return before

    def hidden(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """The layer's values for a batch of windows; the last has a 1 behind each row."""
        p = self.p
        h = p["embed"][x]
        h += p["place"]
        q, k, v = h[:, OVERLAP:] @ p["query"], h @ p["key"], h @ p["value"]
        a = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(a, 30, out=a), out=a)
        a *= self.mask
        a /= a.sum(axis=2, keepdims=True)
        top = np.ones((*q.shape[:2], q.shape[2] + 1), np.float32)
        np.add(h[:, OVERLAP:], a @ v, out=top[:, :, :-1])
        return h, q, k, v, a, top

    def log_chances(self, ids: np.ndarray, begin: np.ndarray, batch: int = 48) -> np.ndarray:
        """The natural log probability of every id, given those before it in its window."""
        places, first, scored = windows(begin)
        before, step = self.inputs(ids, begin, places), WINDOW - OVERLAP
        all_windows = np.lib.stride_tricks.sliding_window_view(before, WINDOW)
        group = np.zeros(len(before), np.int32)
        group[places] = self.group[ids]
        targets = np.lib.stride_tricks.sliding_window_view(group, step)
        found, ones = np.empty((len(first), step), np.float32), np.ones(self.p["out"].shape[1], np.float32)
        logits = np.empty((batch * step, len(ones)), np.float32)
        rows = np.arange(batch * step)
        for at in range(0, len(first), batch):
            begins = first[at : at + batch]
            x = all_windows[begins]
            top = self.hidden(x)[-1]
            n = top.shape[0] * step
            out = np.matmul(top.reshape(n, -1), self.p["out"], out=logits[:n])
            out += self.after[x[:, OVERLAP:].ravel()]
            chosen = out[rows[:n], targets[begins + OVERLAP].ravel()]
            found[at : at + batch] = (chosen - np.log(np.exp(out, out=out) @ ones)).reshape(-1, step)
        return self.within[self.last_groups(ids, begin), ids] + found[scored].astype(np.float64)

    def examples(self, ids: np.ndarray, begin: np.ndarray, share: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """``(inputs, groups to predict)`` of a random ``share`` of the windows; -1 is not scored."""
        places, first, scored = windows(begin)
        before = self.inputs(ids, begin, places)
        group = np.zeros(len(before), np.int32)
        group[places] = self.group[ids]
        pick = np.flatnonzero(rng.random(len(first)) < share)
        shown = first[pick][:, None] + np.arange(WINDOW)
        return before[shown], np.where(scored[pick], group[shown[:, OVERLAP:]], np.int32(-1))

    def fit(self, inputs: np.ndarray, groups: np.ndarray, steps: int, batch: int = 96, rate: float = 0.01, seed: int = 2) -> None:
        """Adam on the windows in random order, with the gradient written out layer by layer."""
        p, order = self.p, np.resize(np.random.default_rng(seed).permutation(len(inputs)), (steps, batch))
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in p.items()}
        flat = lambda m: m.reshape(-1, m.shape[-1])
        rows, ones = np.arange(batch * (WINDOW - OVERLAP)), np.ones(p["out"].shape[1], np.float32)
        for step, pick in enumerate(order, 1):
            x, target = inputs[pick], groups[pick].ravel()
            h, q, k, v, a, top = self.hidden(x)
            top, weight = flat(top), (target >= 0).astype(np.float32)
            weight /= weight.sum()
            chance = top @ p["out"]
            chance += self.after[x[:, OVERLAP:].ravel()]
            np.exp(chance, out=chance)
            chance *= (weight / (chance @ ones))[:, None]
            # Places that aren't scored have weight 0, whatever column their -1 names.
            chance[rows, target] -= weight
            d = {"out": top.T @ chance}
            dtop = (chance @ p["out"][:-1].T).reshape(q.shape)
            ds, dv = dtop @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dtop
            ds -= np.einsum("wij,wij->wi", ds, a)[:, :, None]
            ds *= a
            dq, dk = ds @ k, ds.transpose(0, 2, 1) @ q
            late = h[:, OVERLAP:]
            d["query"], d["key"], d["value"] = flat(late).T @ flat(dq), flat(h).T @ flat(dk), flat(h).T @ flat(dv)
            dh = dk @ p["key"].T + dv @ p["value"].T
            dh[:, OVERLAP:] += dtop + dq @ p["query"].T
            d["place"], d["embed"] = dh.sum(axis=0), np.zeros_like(p["embed"])
            by_input = np.argsort(x, axis=None, kind="stable")
            shown, first = np.unique(x.ravel()[by_input], return_index=True)
            d["embed"][shown] = np.add.reduceat(flat(dh)[by_input], first)
            now = rate * min(1, step / 50) * (1 - step / (steps + 1)) ** 0.5
            for name, slope in d.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                p[name] -= now / (1 - 0.9**step) * mean / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def _ids(texts: list[bytes], tokenizer_dir: str) -> tuple[np.ndarray, np.ndarray]:
    """Subword ids of normalised texts, each closed by the vocabulary's end token."""
    encoder = subwords(tokenizer_dir)
    ids, begin = encoder.encode(texts)
    return np.insert(ids, begin[1:], encoder.bpe.n_vocab - 1), begin + np.arange(len(begin))


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on, which compresses well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: np.dtype) -> np.ndarray:
    """The numbers that ``_planes`` was given."""
    split = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(split.T).view(kind).ravel()


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and for each value its place among them, in 4 bytes."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    distinct, which = ordered[new], np.empty(len(values), np.uint32)
    del ordered
    which[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    return distinct, which


def numbered_parts(parts: Iterable[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of all arrays in order, and for each array the places of its values among them.

    Each array is numbered by itself before the next is asked for, so the values are never held all at once.
    """
    each = [_numbered(values) for values in parts]
    distinct = np.unique(np.concatenate([own for own, _ in each]))
    for i, (own, which) in enumerate(each):
        each[i] = np.searchsorted(distinct, own).astype(np.uint32)[which]
    return distinct, each


def _per_task(texts: DataFrame, kind: np.dtype, work: Callable, schema: str, block_bytes: int = 2 << 20) -> DataFrame:
    """The columns that ``work`` makes of each task's texts, given as ``(ids, begin)`` a block at a time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, part in _small(batch["ids"].to_pylist(), block_bytes):
                each = [_numbers(t, kind) for t in part]
                yield np.concatenate(each).astype(np.int64), np.r_[0, np.cumsum([len(x) for x in each])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = work(read(batches))
        for at in range(0, len(columns[0]), 100000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100000]) for c in columns], names)

    names = [c.split()[0] for c in schema.split(", ")]
    return texts.select("ids").mapInArrow(run, schema)


def _summed(texts: DataFrame, kind: np.dtype, size: int, work: Callable, block_bytes: int = 2 << 20) -> np.ndarray:
    """The sum over all tasks of the ``size`` numbers that ``work`` makes of a task's texts."""

    def filled(blocks: Iterator) -> tuple[np.ndarray, np.ndarray]:
        total = work(blocks)
        cell = np.flatnonzero(total)
        return cell.astype(np.int32), total[cell].astype(np.float64)

    sums = _per_task(texts, kind, filled, "cell int, n double", block_bytes).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size)
    total[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return total


def _counted(texts: DataFrame, kind: np.dtype, size: int, add: Callable) -> np.ndarray:
    """The ``size`` counts over all texts, to which ``add(total, ids, begin)`` adds those of a block."""

    def work(blocks: Iterator) -> np.ndarray:
        # Each task holds all counts, so they and the blocks are kept small.
        total = np.zeros(size, np.uint32)
        for ids, begin in blocks:
            add(total, ids, begin)
        return total

    return _summed(texts, kind, size, work, 1 << 18)


def train_attention_model(
    examples: DataFrame, tokenizer_dir: str, steps: int = 1500, first_windows: int = 150_000, share: float = 1, company: int = 64
) -> AttentionModel:
    """Fit on all rows ``(doc, text)`` with a text.

    The attention layer starts with ``steps`` steps on about ``first_windows`` windows; each task then
    learns from all its windows, or from a ``share`` of them. Ids are grouped by how often the ``company`` most frequent
    ones stand near them. Without rows the model is near uniform.
    """
    size = subwords(tokenizer_dir).bpe.n_vocab
    kind = np.min_scalar_type(size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in blocks(batch["text"].to_pylist(), 1 << 20):
                ids, begin = _ids([normalised(t) for t in texts], tokenizer_dir)
                ids = ids.astype(kind)
                each = [_planes(ids[a:b]) for a, b in zip(begin[:-1], begin[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(each, pa.binary()), pa.array(-(-np.diff(begin) // (WINDOW - OVERLAP)))], ["ids", "windows"])

    texts = stored(examples.where(F.col("text").isNotNull()).select("text").mapInArrow(encode, "ids binary, windows bigint"), "attention-lm")
    n_windows = texts.agg(F.coalesce(F.sum("windows"), F.lit(0))).first()[0]

    uses = _counted(texts, kind, size, lambda total, ids, begin: np.add.at(total, ids, 1))
    frequent = np.argsort(-uses, kind="stable")[:company]
    near = _counted(texts, kind, size * company, lambda total, ids, begin: _add_near(total, ids, begin, frequent))
    model = AttentionModel(uses, near.reshape(size, company))
    n_groups = model.p["out"].shape[1]
    cells = n_groups * (size + _START + 1)
    counts = _counted(texts, kind, cells, model.count)
    model.learn_after(counts[n_groups * size :].reshape(-1, n_groups))

    def windows_of(blocks: Iterator, part: float, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        return (model.examples(ids, begin, part, rng) for ids, begin in blocks)

    def sample(blocks: Iterator) -> tuple[list[bytes], list[bytes]]:
        found = list(windows_of(blocks, first_windows / max(1, n_windows), 3))
        return tuple([row.tobytes() for block in found for row in block[i]] for i in (0, 1))

    picked = _per_task(texts, kind, sample, "inputs binary, groups binary").toArrow()
    inputs, groups = (np.frombuffer(b"".join(picked[c].to_pylist()), np.int32).reshape(len(picked), -1 if len(picked) else 1) for c in ("inputs", "groups"))
    model.fit(inputs, groups, steps if len(inputs) else 0)

    n_weights = sum(w.size for w in model.p.values())

    def learn(blocks: Iterator) -> np.ndarray:
        learned = 0
        for inputs, groups in windows_of(blocks, share, 4):
            if len(inputs):
                # As many steps as show every window once.
                model.fit(inputs, groups, -(-len(inputs) // 384), batch=384, rate=0.004)
                learned += len(inputs)
        # Tasks weigh by their windows, whose number stands last.
        return learned * np.concatenate([*(w.ravel() for w in model.p.values()), [1.0]])

    *weights, seen = _summed(texts, kind, n_weights + 1, learn)
    if seen:
        ends = np.cumsum([w.size for w in model.p.values()])[:-1]
        parts = np.split(np.array(weights) / seen, ends)
        model.p = {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(model.p.items(), parts)}
    model.learn_within(counts[: n_groups * size].reshape(n_groups, size))
    return model


_SCORED = "chunk bigint, word bigint, n bigint, doc {doc}, learned boolean, n_tokens bigint, score double, words binary"


def score_texts(docs: DataFrame, learns, model: AttentionModel, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, learned, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    ``learns`` is a condition on ``docs``: the rows whose words are counted for the baseline.
    A text's tokens are its words and one end; a null text has the end alone. Both scores are
    log10 probabilities of the whole text. Rows that repeat an id are scored one by one.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            learned = batch["learned"].to_numpy(zero_copy_only=False)
            for first, texts in blocks((t.as_py() for t in batch["text"]), 20 << 20):
                chunk += 1
                scores, sizes = [], []

                def hashes() -> Iterator[np.ndarray]:
                    for _, part in _small(texts):
                        part = [normalised(t) for t in part]
                        ids, begin = _ids(part, tokenizer_dir)
                        scores.append(np.add.reduceat(model.log_chances(ids, begin), begin[:-1]) / _LOG10)
                        data, starts = joined(part)
                        at, length, text = word_spans(data, starts)
                        sizes.append(np.bincount(text, minlength=len(part)))
                        # The end token is the empty word: hash 0, once per text.
                        yield np.r_[np.uint64(0), span_hashes(data, at, length)]

                distinct, parts = numbered_parts(hashes())
                uses, n, words = learned[first : first + len(texts)], np.zeros(len(distinct), np.int64), []
                n[0] = uses.sum()
                for which, size in zip(parts, sizes):
                    n += np.bincount(which[1:][np.repeat(uses[len(words) : len(words) + len(size)], size)], minlength=len(distinct))
                    edges = np.r_[0, np.cumsum(size)] + 1
                    words += [_planes(which[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                del parts, which
                none = lambda rows, kind: pa.nulls(rows, kind)
                for at in range(0, len(distinct), 100000):
                    part = distinct[at : at + 100000].view(np.int64)
                    rows = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(rows, chunk)), pa.array(part), pa.array(n[at : at + rows]), none(rows, batch["doc"].type),
                         none(rows, pa.bool_()), none(rows, pa.int64()), none(rows, pa.float64()), none(rows, pa.binary())], names)
                rows = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, chunk)), none(rows, pa.int64()), none(rows, pa.int64()), batch["doc"].slice(first, rows),
                     batch["learned"].slice(first, rows), pa.array(np.concatenate(sizes) + 1), pa.array(np.concatenate(scores)),
                     pa.array(words, pa.binary())], names)

    rows = docs.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("text"), learns.alias("learned"))
    schema = _SCORED.format(doc=dict(rows.dtypes)["doc"])
    names = [c.split()[0] for c in schema.split(", ")]
    scored = stored(rows.mapInArrow(score, schema), "attention-lm")

    words = scored.where(F.col("word").isNotNull()).select("chunk", "word", "n")
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("count")), "attention-lm")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    under = total + 0.5 * (distinct + 1)

    def base(key: tuple, texts: pa.Table, known: pa.Table) -> pa.Table:
        # In order of the hash, as the chunk's words are numbered.
        count = known["count"].to_numpy()[np.argsort(known["known_word"].to_numpy().view(np.uint64))]
        chance = np.log10((count + 0.5) / under)
        used = [np.r_[np.uint32(0), _numbers(w, np.uint32)] for w in texts["words"].to_pylist()]
        return pa.table({
            "doc": texts["doc"], "learned": texts["learned"], "n_tokens": texts["n_tokens"],
            "n_known": pa.array([int((count[w] > 0).sum()) for w in used], pa.int64()),
            "train_tokens": pa.array(np.full(len(used), total, np.int64)),
            "base_score": pa.array([float(chance[w].sum()) for w in used], pa.float64()),
            "score": texts["score"],
        })

    known = words.join(counts, "word").select(F.col("chunk").alias("known_chunk"), F.col("word").alias("known_word"), "count")
    texts = scored.where(F.col("word").isNull()).select("chunk", "doc", "learned", "n_tokens", "score", "words")
    result = f"doc {dict(rows.dtypes)['doc']}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return texts.groupBy("chunk").cogroup(known.groupBy("known_chunk")).applyInArrow(base, result)


def _small(texts: list[bytes], max_bytes: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``max_bytes``, which bounds the model's working memory."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > max_bytes:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def run_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and baseline scores of every document; a fifth of the ids is held out."""
    docs, folder = table(spark, data_dir, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    learns = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    model = train_attention_model(docs.where(learns).select(F.col("doc_id").alias("doc"), "text"), folder)
    return score_texts(docs, learns, model, folder).select(
        F.col("doc").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
