"""The corpus pipeline on odd rows made up for this test."""

import numpy as np

import corpus_pipeline


def test_stages_take_odd_rows_and_keep_clean_ones(spark):
    draw = np.random.default_rng(0)
    words = {"en": [f"{a}{b}ing" for a in "bdfgklm" for b in "aeiou"], "de": [f"{a}{b}ung" for a in "bdfgklm" for b in "aeiou"]}

    def text(lang, n):
        return " ".join(draw.choice(words[lang], n))

    rows = [(k, text("en" if k % 3 else "de", 60 + k % 50), "en" if k % 3 else "de", f"s{k % 3}") for k in range(240)]
    odd = [(500, rows[0][1], "de", "s1"), (501, None, None, None), (502, "", "en", "s0"), (503, "12 34", "en", None), (None, text("en", 90), "en", "s0"),
           (504, text("en", 80), None, None), (504, text("en", 80), None, None), (505, text("de", 5000), "de", "s0"), (506, "few words", "en", "s1")]
    names = ["score", "part", "kept", "n_words", "group", "mix_size", "id", "key"]
    extra = ", ".join(f"`{n}` int" for n in names)
    docs = spark.createDataFrame([(*r, *range(len(names))) for r in rows + odd], f"doc_id long, text string, lang string, source string, {extra}")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.written(stage(spark, docs, ""), "test")
        if stage is not corpus_pipeline.packed:
            assert out.columns == columns, name
            kept.append({r.doc_id for r in out.select("doc_id").collect()})
            assert out.where("score = 0 and `key` = 7").count() == out.count()
            docs = out
    language, quality, single, _ = kept
    assert {501, 502, 503}.isdisjoint(language) and {*range(240), None, 504, 505, 506} <= language
    assert set(range(240)) <= quality and 506 not in quality
    assert set(range(240)) | {None} <= single and 500 not in single
    assert out.count() >= docs.count()
