"""Lexical search: the documents that best match each of many stated texts.

Documents are dealt to tasks in blocks. Within a block every term has a list of its documents,
highest impact first, and the lists are only read in that order. What was read so far bounds each
document's score from below, and with the next unread impact of every list from above. Reading
goes on until the best documents, their order and their scores are certain. The best of
all blocks then meet, never the whole lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from locusflow.llm.tables import stored, table
from locusflow.llm.words import blocks, joined, span_hashes, word_spans

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_GAP = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each term of the texts, and the number of the text it stands in."""
    data, starts = joined(texts, lower=True)
    begin, length, text = word_spans(data, starts, _GAP)
    return span_hashes(data, begin, length), text


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in blocks(batch["text"].to_pylist()):
            terms, text = _terms(texts)
            found = [np.unique(t).view(np.int64) for t in np.split(terms, np.searchsorted(text, np.arange(1, len(texts))))]
            yield pa.RecordBatch.from_arrays([batch["item"].slice(first, len(texts)), pa.array(found, pa.list_(pa.int64()))], ["item", "terms"])


def _postings(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it holds those of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(batch["text"].to_pylist()):
                terms, text = _terms(texts)
                term = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                known = vocabulary[term] == terms
                pairs, tf = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
                edges = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc"].slice(first, len(texts)),
                        pa.array(np.bincount(text, minlength=len(texts)), pa.int64()),
                        pa.ListArray.from_arrays(edges, pa.array(pairs % len(vocabulary), pa.int32())),
                        pa.ListArray.from_arrays(edges, pa.array(tf, pa.int32())),
                    ],
                    ["doc", "n", "terms", "tf"],
                )

    return count


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """``(documents, scores)``: the ``k`` highest sums over ``lists``, equal ones by smaller id.

    Each list holds document numbers and their impacts, highest impact first. Sums below
    ``least`` aren't returned.
    """
    low = np.zeros(len(ids), np.int64)
    seen = np.zeros((len(lists), len(ids)), bool)
    live, at, depth = np.arange(len(ids)), 0, 256
    while True:
        for i, (docs, impacts) in enumerate(lists):
            low[docs[at:depth]] += impacts[at:depth]
            seen[i, docs[at:depth]] = True
        unread = np.array([impacts[depth] if depth < len(impacts) else 0 for _, impacts in lists], np.int64)
        # What a document can still gain: the next impact of every list it wasn't seen in.
        gain = unread.sum() - unread @ seen[:, live]
        if len(live) > k:
            least = max(least, int(np.partition(low[live], -k)[-k]))
        stays = low[live] + gain >= least
        live, gain = live[stays], gain[stays]
        if not gain.any():
            break
        at, depth = depth, 4 * depth
    best = live[np.lexsort((ids[live], -low[live]))[:k]]
    return best, low[best]


def _search(items: pa.Table, weights: np.ndarray, all_docs: int, all_terms: int, k: int, block_docs: int, block_postings: int):
    """The best documents of each item within the blocks of a task."""
    names, wanted = items["item"], [np.array(t) for t in items["terms"].to_pylist()]

    def find(held: list[pa.RecordBatch], least: np.ndarray) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        ids, n = rows["doc"].to_numpy(), rows["n"].to_numpy()
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        doc = np.repeat(np.arange(len(ids)), sizes)
        term, tf = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "tf"))
        # Long documents need more occurrences: half of the weight goes with the length.
        length = 50 + (50 * n * all_docs) // all_terms
        impact = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * length[doc]))
        order = np.lexsort((-impact, term))
        doc, impact = doc[order], impact[order]
        edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
        found = []
        for i, terms in enumerate(wanted):
            lists = [(doc[edges[t] : edges[t + 1]], impact[edges[t] : edges[t + 1]]) for t in terms if edges[t] < edges[t + 1]]
            if lists:
                best, scores = best_of_lists(lists, ids, k, int(least[i]))
                if len(best) == k:
                    least[i] = max(least[i], scores[-1])
                found.append((np.full(len(best), i), ids[best], scores))
        item, docs, scores = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.RecordBatch.from_arrays([names.take(pa.array(item)).combine_chunks(), pa.array(docs), pa.array(scores)], ["item", "doc", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs, postings = [], 0, 0
        # Later blocks only need documents that the best so far don't all beat.
        least = np.ones(len(wanted), np.int64)
        for batch in batches:
            held.append(batch)
            docs, postings = docs + len(batch), postings + len(batch["terms"].flatten())
            if docs >= block_docs or postings >= block_postings:
                yield find(held, least)
                held, docs, postings = [], 0, 0
        if docs:
            yield find(held, least)

    return search


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    item_terms: int = 1_000_000,
    block_docs: int = 65_536,
    block_postings: int = 4_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``k`` best documents for the text of every item.

    A term is a run of ASCII letters (A-Z as a-z), digits and characters beyond ASCII. A document's
    score sums, over the distinct terms it shares with the item, the term's weight (higher for
    terms few documents hold) times a factor that grows with its occurrences and falls with the
    document's length. Documents without a shared term of any weight aren't returned. Equal
    scores are ordered by id. Null and empty texts have no terms; documents without an id take no
    part; rows that repeat an id are ranked one by one, and items that share an id share its ranks.

    Items are searched in groups of about ``item_terms`` terms, all documents once for each group.
    """
    item_type = f"item {dict(items.dtypes)[item_col]}"
    texts = items.select(F.col(f"`{item_col}`").alias("item"), F.col(f"`{item_text_col}`").alias("text"))
    wanted = stored(texts.mapInArrow(_item_terms, f"{item_type}, terms array<bigint>"), "ranked-search")
    groups = -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // item_terms)
    rows = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc"), F.col(f"`{text_col}`").alias("text")).where("doc IS NOT NULL")
    schema = f"{item_type}, doc bigint, score bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for group in range(groups):
        part = wanted.where(F.pmod(F.xxhash64("terms"), F.lit(groups)) == group).toArrow()
        found = found.unionByName(_best_of_blocks(rows, part, schema, k, block_docs, block_postings))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _best_of_blocks(rows: DataFrame, items: pa.Table, schema: str, k: int, block_docs: int, block_postings: int) -> DataFrame:
    """``(item, doc, score)``: the best documents of every block for each item."""
    terms = items["terms"].combine_chunks()
    vocabulary = np.unique(terms.flatten().to_numpy().view(np.uint64))
    postings = stored(rows.mapInArrow(_postings(vocabulary), "doc bigint, n bigint, terms array<int>, tf array<int>").where("n > 0"), "ranked-search")
    all_docs, all_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    counted = postings.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holders[counted["term"].to_numpy()] = counted["count"].to_numpy()
    weights = np.floor(1000 * np.log((2 * all_docs + 2) / (2 * holders + 1))).astype(np.int64)
    numbers = pa.ListArray.from_arrays(terms.offsets, pa.array(np.searchsorted(vocabulary, terms.values.to_numpy().view(np.uint64))))
    items = pa.table({"item": items["item"], "terms": numbers})
    return postings.mapInArrow(_search(items, weights, all_docs, all_terms, k, block_docs, block_postings), schema)


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
