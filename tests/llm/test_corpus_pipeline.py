"""Stages of the corpus pipeline on small rows."""

import random

import corpus_pipeline


def test_near_copies_from_80_percent_up_are_removed(spark):
    rng, rows = random.Random(1), []
    for family in range(40):
        text = [f"w{rng.randrange(10**6)}" for _ in range(104)]
        # 100 shingles, of which two edits change 10: 90 of 110 are shared, 81.8 %.
        edited = ["edit" if i in (30, 60) else w for i, w in enumerate(text)]
        rows += [(2 * family, " ".join(text)), (2 * family + 1, " ".join(edited))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 80, 2))


def test_without_labels_all_texts_with_letters_stay(spark):
    rows = [(1, "a clean text", None), (2, None, "en"), (3, "12 !?", None), (4, "é", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(2)
    letters = {"en": "abcdefg", "fr": "ghijklm"}
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=rng.randint(2, 6))) for _ in range(n))
    footer = "this footer stands under many of the pages"
    rows = [(i, text(lang, 80) + "\n" + footer, lang, f"s{i % 3}") for i, lang in enumerate(["en", "fr"] * 60)]
    rows += [(1000 + i, rows[i][1], rows[i][2], None) for i in range(10)]
    rows += [(2000, None, "en", "s1"), (2001, "", None, "s1"), (2002, "12 ?", "fr", None), (2003, text("en", 60000), "en", "s2")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, lang string, source string, row int, size string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "row", "size"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    # Documents without letters go, and so do second copies; the very long one stays whole.
    assert 2003 in kept and not kept & {2000, 2001, 2002} and not kept & set(range(1000, 1010))
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
