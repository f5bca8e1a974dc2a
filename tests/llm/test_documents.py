"""Operators on documents against brute force, on rows made up for these tests."""

import math
import os
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dishflow.llm import ngrams
from dishflow.llm.jaccard import _bucket_pairs, near_duplicate_components, signature
from dishflow.llm.mixing import mix_sources, plan_flow, source_targets
from dishflow.llm.ngrams import backoff_scores
from dishflow.llm.outliers import quality_outliers
from dishflow.llm.packing import byte_level_encoding, pack_documents, plan_sequences, token_ids
from dishflow.llm.written import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n long, component double"


def prose(seed: int, n: int) -> list[str]:
    return [f"w{(seed * 7919 + k * k * 31 + k) % 997}" for k in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    edited = [*base[:50], "other", *base[51:]]
    rows = [
        (1, " ".join(base)), (2, " ".join(base)), (3, " ".join(edited)), (4, " ".join(prose(2, 300))),
        (5, None), (6, ""), (7, " \t\n "), (8, "Two words"), (9, "two  WORDS"), (10, "É ñ"), (None, " ".join(base)), (None, None),
        (11, " ".join(prose(3, 20_000))), (12, "a b c d e " * 40), (12, "a b c d e " * 40), (13, "one\none\ntwo # $\n\n \n"),
        *((100 + k, " ".join([*base[:k], f"edit{k}", *base[k + 1:]])) for k in range(0, 200, 10)),
    ]
    return spark.createDataFrame([(i, t, None if i == 4 else "en", f"s{(i or 0) % 3}" if i != 8 else None, 0, 0.5) for i, t in rows], SCHEMA)


def shingles(text, width=5):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + width]) for k in range(max(len(words) - width + 1, 1))} if words else set()


def test_components_equal_all_pairs(docs):
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    group = {i: i for i, _ in rows if i is not None}
    for _ in range(len(group)):
        for i, a in rows:
            for j, b in rows:
                if a and b and None not in (i, j) and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = Counter(map(tuple, near_duplicate_components(docs).collect()))
    assert got == Counter((i, len(s), group.get(i)) for i, s in rows)


def test_a_million_spaces_are_encoded():
    folder = os.environ["TOKENIZER_DIR"]
    ids = token_ids("word" + " " * 1_000_000 + "end", folder)
    assert byte_level_encoding(folder).decode(ids.tolist()) == "word" + " " * 1_000_000 + "end"


def test_linked_sets_of_every_small_size_meet():
    draw = np.random.default_rng(0)
    for n in range(1, 80):
        for _ in range(60):
            grams = np.unique(draw.integers(0, 2**63, n * 100 // 75, dtype=np.uint64))
            part = np.sort(draw.permutation(grams)[:n])
            assert len(np.intersect1d(signature(part, 75)[4], signature(grams, 75)[4])), n


@pytest.mark.parametrize("rows", [1, 7, 50, 400])
def test_bucket_pairs_do_not_depend_on_batches(rows):
    key, ids = np.sort(np.random.default_rng(0).integers(0, 12, 400) ** 2), np.arange(400)
    stream = pa.table({"key": key, "id": ids}).to_batches(max_chunksize=rows)
    found = [tuple(r.values()) for b in _bucket_pairs(8, 2)(iter(stream)) for r in b.to_pylist()]
    groups = [ids[key == k].tolist() for k in np.unique(key)]
    pairs = [(g[i], g[j]) for g in groups for j in range(len(g)) for i in range(j) if j < 8 or i < 2]
    assert sorted((a, b) for a, b in found if a != b) == sorted(pairs)
    assert sorted(a for a, b in found if a == b) == sorted(i for g in groups if len(g) > 8 for i in g)


def test_links_among_many_documents_with_a_common_passage(spark):
    passage = prose(9, 40)
    rows = [(2 * k + copy, " ".join([*passage, *(f"d{k}x{j}" for j in range(40)), f"end{copy}"])) for k in range(400) for copy in (0, 1)]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found.collect())


def test_large_bucket_keeps_its_links(spark):
    base = prose(5, 120)
    rows = [(k, " ".join([*base[:k % 120], f"e{k}", *base[k % 120 + 1:]])) for k in range(300)]
    found = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), members=8, pivots=2)
    assert {r.component_id for r in found.collect()} == {0}


def test_short_texts_around_a_common_passage_lose_no_link(spark):
    draw, passage = np.random.default_rng(3), prose(9, 50)
    texts = {}
    for k in range(500):
        own = [f"o{draw.integers(40)}x{j}" for j in range(draw.integers(0, 24))]
        texts[k] = passage[draw.integers(0, 6):] + own
    sets = {k: {tuple(w[i:i + 5]) for i in range(len(w) - 4)} for k, w in texts.items()}
    lowest = {k: k for k in sets}
    links = [(a, b) for a in sets for b in range(a) if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])]
    while any(lowest[a] != lowest[b] for a, b in links):
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    found = near_duplicate_components(spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id long, text string"),
                                      members=4, pivots=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == lowest
    assert len(set(lowest.values())) > 20


@pytest.mark.parametrize("least, often", [(2, 1000), (2, 20), (1, 50)])
def test_backoff_scores_equal_counting(docs, monkeypatch, least, often):
    monkeypatch.setattr(ngrams, "OFTEN", often)  # with few of them, most n-grams are joined by a shuffle
    texts = [(r.doc_id, WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))) for r in docs.collect()]
    counts = Counter(tuple(w[k:k + n]) for _, w in texts for n in (1, 2, 3) for k in range(len(w) - n + 1))
    total = sum(len(w) for _, w in texts)

    def score(words, k):
        lost = 0.0
        for n in range(min(3, k + 1), 1, -1):
            gram = tuple(words[k + 1 - n:k + 1])
            if counts[gram] >= least:
                return lost + math.log(counts[gram] / counts[gram[:-1]])
            lost += math.log(0.4)
        return lost + math.log(counts[words[k],] / total)

    want = sorted((i is None, i or 0, len(w), round(sum(score(w, k) for k in range(len(w))), 4)) for i, w in texts)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, round(r.log_score, 4)) for r in backoff_scores(docs, least=least).collect())
    assert got == want


def test_shuffled_files_are_removed_once_a_table_is_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for d in disk.localDirsString() for f in Path(d).rglob("shuffle_*.data")}

    before, rows = shuffled(), spark.range(10_000).repartition(4, "id")
    table = written(rows, "numbers", free=True)
    for _ in range(50):  # Spark removes them in the background
        if not shuffled() - before:
            break
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == rows.count() == 10_000


def test_text_statistics_and_verdicts(docs):
    found = quality_outliers(docs, keep_text=True).collect()
    assert len(found) == docs.count()
    for r in found:
        text = r.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        triples = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if triples[tuple(words[k:k + 3])] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (r.base_failed and r.kept)


def test_outliers_go_and_ordinary_documents_stay(spark):
    rows = [(k, " ".join(prose(k, 80 + k % 90)), "en", "s") for k in range(300)]
    rows += [(1000 + k, " ".join(w + "###" for w in prose(k, 100)), "en", "s") for k in range(10)]
    kept = {r.doc_id for r in quality_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(300))


def test_symbols_or_repeats_alone_reject(spark):
    rows = [(k, " ".join(prose(k, 80 + k % 90)), "en", "s") for k in range(300)]
    listed = [w + " |" if k % 3 else w for k, w in enumerate(prose(500, 120))]
    again = prose(501, 100)
    rows += [(1000, " ".join(listed), "en", "s"), (1001, " ".join([*again[:50], *prose(502, 100), *again[:50]]), "en", "s")]
    found = quality_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {1000, 1001}
    assert found.where("base_failed").count() == 0


def test_labelled_documents_are_told_apart(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    found = quality_outliers(docs).where("not base_failed").join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    counts = {(r.quality, r.kept): r["count"] for r in found}
    assert set(counts) == {(0, False), (1, True)}


def test_small_sources_are_judged_with_their_language(spark):
    # Made-up junk: words with symbols, in sources too small to learn from.
    def junk(k):
        return " ".join(w + "###" for w in prose(k, 100))

    rows = [(k, " ".join(prose(k, 80 + k % 90)), "en", "large") for k in range(600)]
    rows += [(1000, junk(1), "en", None), (1001, " ".join(prose(7, 90)), "en", None), (1002, junk(2), "xx", "one")]
    rows += [(2000 + k, junk(k), "en", "small") for k in range(150)]
    found = quality_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == {*range(600), 1001}


def test_mix_meets_targets(spark):
    shared = [" ".join(prose(k, 60)) for k in range(40)]
    rows = [(k, " ".join(prose(1000 + k, 40 + k % 50)), f"s{k % 4}") for k in range(800)]
    rows += [(2000 + 10 * k + s, t, f"s{s}") for k, t in enumerate(shared) for s in range(k % 4 + 1)] + [(5000, None, "s1"), (5001, "x y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs, {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2})
    assert out.columns[:3] == docs.columns and out.count() == len(rows)
    for r in out.groupBy("source").agg(F.sum(F.expr("mix_size * mix_times")).alias("taken"), F.first("mix_target").alias("target")).collect():
        assert abs(r.taken - r.target) <= max(0.01 * r.target, 2)
    assert out.agg(F.max("mix_times")).first()[0] <= 3
    again = mix_sources(docs.repartition(5), {"s0": 5, "s1": 2, "s2": 1, "s3": 5, None: 2})
    assert sorted(map(str, out.collect())) == sorted(map(str, again.collect()))


def test_copies_are_not_repeated_while_other_texts_are_unused(spark):
    same = " ".join(prose(1, 50))
    rows = [(k, same if k < 300 else " ".join([f"u{k}", *prose(k, 49)]), "a") for k in range(900)]
    rows += [(k, " ".join([f"u{k}", *prose(k, 49)]), "b") for k in range(1000, 2800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    half = mix_sources(docs, {"a": 1, "b": 5}).where("mix_times > 0 and source = 'a'")
    uses = {r.text: r.uses for r in half.groupBy("text").agg(F.sum("mix_times").alias("uses")).collect()}
    assert len(uses) == 450 and set(uses.values()) == {1}


def test_texts_of_many_sources_are_told_apart(spark):
    x, y, u = (" ".join(f"{name}{k}" for k in range(100)) for name in "xyu")
    rows = [(k, x, s) for k, s in enumerate("abc")] + [(10 + k, y, s) for k, s in enumerate("def")] + [(20, u, "a")]
    weights = {"a": 200, "b": 0, "c": 0, "d": 250, "e": 250, "f": 0}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(docs, weights).where("mix_times > 0 and source = 'a'").collect()
    assert {(r.text[0], r.mix_times) for r in out} == {("x", 1), ("u", 1)}


def test_flow_prefers_texts_not_yet_used():
    assert source_targets({"a": 100, "b": 10}, {"a": 1, "b": 1}, 110, 3) == {"a": 80, "b": 30}
    flows = plan_flow([("=a", 50, {"a": 50}), ("ab", 50, {"a": 50, "b": 50})], {"a": 50, "b": 50}, 3)
    assert flows == {("=a", "a"): 50, ("ab", "a"): 0, ("ab", "b"): 50}


def test_packing_is_gapless_and_round_trips(docs):
    from dishflow.llm.packing import byte_level_encoding
    import os
    import zlib

    pieces = pack_documents(docs, capacity=256).collect()
    place = {}
    for p in pieces:
        assert len(p.ids) == p.length <= 256 and zlib.crc32(np.array(p.ids, "<u4").tobytes()) == p.ids_crc32
        place.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for spans in place.values():
        assert [o for o, _ in sorted(spans)] == [sum(n for _, n in sorted(spans)[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= 256
    encoding = byte_level_encoding(os.environ["TOKENIZER_DIR"])
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    for i in (1, 5, 10, 11):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        ids = [t for p in own for t in p.ids]
        assert ids[-1] == 2 and encoding.decode(ids[:-1]) == text[i]
        assert all(p.length == 256 for p in own[1:]) and [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]


def test_byte_level_ids_equal_the_published_tokenizer():
    import os
    from tokenizers import Tokenizer
    from dishflow.llm.packing import byte_level_encoding

    folder = os.environ["TOKENIZER_DIR"]
    published, own = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), byte_level_encoding(folder)
    for text in ("Hello  world's\n\n 12,5 €", "ñandú été ß", "　 x\u0085", "a<|endoftext|>b", ""):
        assert published.encode(text, add_special_tokens=False).ids == own.encode_to_numpy(text, allowed_special="all").tolist()


def test_plan_uses_few_sequences():
    slots, bins = plan_sequences({60: 10, 40: 10, 35: 3, 20: 7, 10: 9}, 100)
    assert slots and bins == 14  # 1,335 units fit no fewer than fourteen
    assert plan_sequences({}, 100) == ([], 0)


@pytest.mark.parametrize("operator", [near_duplicate_components, backoff_scores, quality_outliers, pack_documents,
                                      lambda d: mix_sources(d, {})])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
