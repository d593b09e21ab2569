"""Sharding, phrases and ranked search on small rows, compared with plain Python."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from locusflow.llm.phrases import collocations
from locusflow.llm.ranked_search import ranked_search
from locusflow.llm.sharding import jump_shards, shard_of, shard_rows, write_shards


def jump(key, shards):
    at, target = -1, 0
    while target < shards:
        at = target
        key = (key * 2862933555777941757 + 1) % 2**64
        target = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_jumps_match_the_plain_loop():
    keys = [random.Random(1).getrandbits(64) for _ in range(500)] + [0, 2**64 - 1]
    for shards in (1, 2, 16, 1000):
        assert jump_shards(np.array(keys, np.uint64), shards).tolist() == [jump(k, shards) for k in keys]


def test_slots_are_gapless_and_growth_moves_rows_to_the_new_shard_only(spark, docs):
    given = docs(*[(i, f"text {i}") for i in range(2000)], *[(7, "hot")] * 500, (None, None), (None, ""))
    given = given.repartition(7).withColumn("slot", F.lit("clash"))
    placed = shard_rows(given.withColumn("grown", shard_of(F.col("doc_id"), 17)))
    assert placed.columns == [c for c in given.columns if c != "slot"] + ["grown", "shard", "slot"]
    slots, shards = defaultdict(list), defaultdict(set)
    rows = placed.collect()
    for r in rows:
        slots[r.shard].append(r.slot)
        shards[r.doc_id].add(r.shard)
        assert r.grown in (r.shard, 16)
    assert len(rows) == 2502 and len(slots) == 16 and all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    moved = sum(r.grown == 16 for r in rows if r.doc_id != 7)
    assert 0.5 * 2000 / 17 < moved < 1.6 * 2000 / 17
    assert shard_rows(given.limit(0)).count() == 0


def test_shards_are_written_to_folders(spark, docs, tmp_path):
    given = docs(*[(i, "x") for i in range(100)])
    write_shards(given, f"{tmp_path}/shards", shards=4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted((r.doc_id, r.shard) for r in back.collect()) == sorted((r.doc_id, r.shard) for r in shard_rows(given, shards=4).collect())


def best_phrases(rows, top, min_count, max_words=3, covered=50):
    f, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            f.update((lang, *found[i : i + k]) for k in range(1, max_words + 1) for i in range(len(found) - k + 1))
    frequent, out = {p: a for p, a in f.items() if a >= min_count and len(p) > 2}, defaultdict(list)
    for (lang, *words), a in frequent.items():
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
        score, k = min((1000000 * a * a // (x * y), k) for k, (x, y) in enumerate(cuts))
        around = [b for (other, *longer), b in frequent.items() if other == lang and len(longer) > len(words)
                  and any(longer[i : i + len(words)] == words for i in range(len(longer)))]
        if all(100 * b < covered * a for b in around):
            out[lang].append((-score, -a, " ".join(words).encode(), cuts[k]))
    return {
        (lang, i + 1, text.decode(), -a, *cut, total[lang], -score)
        for lang, found in out.items() for i, (score, a, text, cut) in enumerate(sorted(found)[:top])
    }


def test_phrases_match_counting_everything(spark):
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "é", "naïve", "new", "york", "a\x00b"] + [f"w{i}" for i in range(25)]
    rows = []
    for i in range(300):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None]), text + rng.choice(["", "new york city", " x the the the the"])))
    rows += [("en", None), ("en", ""), ("de", " .,"), ("fr", "one only")] + [("en", "copied text of a page")] * 40
    given = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, rank int, word string")
    # A tiny sample proposes little, so that later passes must find the rest; a small map has many shared bits.
    for settings in ({"sample_share": 0.5}, {"sample_share": 0.001, "map_bits": 1 << 16}, {"top": 7}, {"max_words": 4, "min_count": 5}):
        found = collocations(given, **settings).collect()
        want = best_phrases(rows, settings.get("top", 2000), settings.get("min_count", 10), settings.get("max_words", 3))
        assert len(found) == len(want) > 10 and {tuple(r) for r in found} == want
    assert collocations(given.limit(0)).count() == 0


def best_documents(rows, items, k):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(i, Counter(terms(text))) for i, text in rows if i is not None]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    docs, length, holders = len(counts), sum(n for _, _, n in counts), Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c, n in counts:
            m = 50 + 50 * n * docs // length
            weight = lambda t: math.floor(1000 * math.log((2 * docs + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if t in c)
            scored += [(-score, i)] if score > 0 else []
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])]
    return out


def test_ranked_search_matches_scoring_everything(spark, docs):
    rng = random.Random(3)
    vocabulary = ["The", "né", "x1"] + [f"t{int(rng.expovariate(0.05))}" for _ in range(300)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "_"]) for _ in range(n))
    rows = [(i, text(rng.choice([0, 3, 30, 400]))) for i in range(700)]
    # Equal texts have equal scores; ids order them.
    rows += [(1000 - i, "tie né tie") for i in range(40)] + [(2000, None), (2001, ""), (None, "né"), (2002, "rare")]
    items = [(i, text(rng.choice([1, 8, 40]))) for i in range(30)] + [(50, "né"), (51, None), (52, ""), (53, "unknownterm"), (54, "Rare the")]
    given = spark.createDataFrame([(*i, "x") for i in items], "item_id int, text string, doc_id string")
    for k, settings in ((10, {}), (3, {"block_docs": 50, "item_terms": 40}), (1000, {})):
        found = ranked_search(docs(*rows), given, k, **settings)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect())) == sorted(best_documents(rows, items, k))
    assert ranked_search(docs(*rows).limit(0), given).count() == ranked_search(docs(*rows), given.limit(0)).count() == 0
