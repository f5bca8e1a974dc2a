"""Learned operators, vectors, pages and chats, on rows made up for these tests."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from dishflow.llm import languages, words
from dishflow.llm.chats import rotate_perspectives
from dishflow.llm.classifier import score_quality, train_quality_model
from dishflow.llm.components import connected_components
from dishflow.llm.languages import LanguageModel, identify_languages, train_language_model
from dishflow.llm.lattice import decode
from dishflow.llm.pages import extract_main_text, main_text, minimum_cut
from dishflow.llm.vectors import near_duplicate_vectors


def test_components_of_a_long_chain(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_decoded_points_are_the_nearest_of_the_lattice():
    x = np.random.default_rng(0).normal(size=(200, 8)) * 2
    near, other = (p / 2 for p in decode(x))
    roots = [p for p in np.array(np.meshgrid(*[[-1, -0.5, 0, 0.5, 1]] * 8)).reshape(8, -1).T
             if abs((p * p).sum() - 2) < 1e-9 and p.sum() % 2 == 0 and (np.all(p % 1 == 0) or np.all(p % 1 == 0.5))]
    assert len(roots) == 240
    best = np.min([((x - near - r) ** 2).sum(1) for r in roots], axis=0)
    assert (((x - near) ** 2).sum(1) <= best + 1e-9).all() and (near != other).any(axis=1).all()


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 16))
    near = [b + draw.normal(size=16) * 0.12 for b in base for _ in range(3)]
    rows = [(k, [float(v) for v in x]) for k, x in enumerate([*base, *near])]
    rows += [(900, rows[0][1]), (901, [2 * v for v in rows[0][1]]), (902, None), (903, [0.0] * 16), (904, [float("nan")] * 16), (905, []), (906, [1.0, None])]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 902}
    links = {i: {j for j, y in unit.items() if j != i and x @ y >= 0.9} for i, x in unit.items()}
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    assert sum(r.n_links for r in got) >= 0.95 * sum(map(len, links.values()))
    for r in got:
        assert r.n_links <= len(links.get(r.vec_id, ())) and r.kept == (r.vec_id == r.component_id)


def test_quality_scores_held_out_texts(spark):
    draw = np.random.default_rng(2)
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(w + ("!!" if k % 4 == 0 else "") for w in draw.choice(words, 80)), int(k % 4 > 0)) for k in range(400)] + [(900, None, 1), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(docs.drop("quality"), docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scores = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert len(scores) == len(rows) and scores[900] == scores[901]
    assert np.mean([(scores[i] >= 0.5) == bool(q) for i, _, q in rows[1:400:2]]) > 0.97


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(3)
    model = LanguageModel(["a", "b"], np.zeros((1, 2)), draw.normal(size=2), draw.normal(size=(2, 2)))
    scores, first = draw.normal(size=(7, 2)), np.array([1, 0, 0, 1, 0, 0, 0], bool)
    want = np.zeros((7, 2))
    for path in np.ndindex(*[2] * 7):
        weight = np.exp(sum(scores[k, s] + (model.start[s] if first[k] else model.move[path[k - 1], s]) for k, s in enumerate(path)))
        for k, s in enumerate(path):
            want[k, s] += weight
    assert np.allclose(model.probabilities(scores, first)[0], want / want.sum(1, keepdims=True))


def test_languages_of_pure_and_switching_texts(spark):
    draw = np.random.default_rng(4)
    ends = {"xx": ("ung", "heit", "lich"), "yy": ("ado", "mente", "osa")}

    def text(lang, n=60):
        return " ".join(f"{draw.choice(list('bdfgklm'))}{draw.choice(list('aeiou'))}{draw.choice(ends[lang])}" for _ in range(n))

    rows = [(k, text("xx" if k % 2 else "yy"), "xx" if k % 2 else "yy") for k in range(200)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, text("xx")), (2, text("yy").upper()), (3, text("xx", 30) + " " + text("yy", 10)), (4, None), (5, "12 -- €"), (6, ""), (None, text("yy"))]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(odd, "doc_id long, text string"), model, "text", "doc_id").collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {1: "xx", 2: "yy", 3: "xx", 4: "und", 5: "und", 6: "und", None: "yy"}
    assert abs(got[3].languages["yy"] - 0.25) < 0.1 and got[4].score == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body class="with-sidebar">
<header><div>Site name</div></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site and would like you to agree to all of them today.</div>
<article><h1>Caf&eacute; &amp; more</h1><p>First  <b>bold</b>
text<br>goes on for a while, so that it is long enough.<p>Short.</p><div class="ad">Buy now, the best offers of the week are here.</div>
<ul><li>One thing to know</li><li>Another thing</li></ul><!-- no --><p>Last &lt;p&gt; words of the article come here.</p>
<section id="comments"><p>A reader thinks that this article is quite long and says so at length.</p></section></article>
<aside><p>Related stories that are just as long as a paragraph of the article would be.</p></aside><form><label>Mail</label><input></form>
<footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    want = ["Café & more", "First bold text goes on for a while, so that it is long enough.", "Short.", "One thing to know", "Another thing",
            "Last <p> words of the article come here."]
    assert main_text(PAGE).split("\n\n") == want
    rows = [(1, "u", PAGE, 9), (2, None, None, 9), (3, "u", "", 9), (4, "u", "<p>Broken <b>page with an open tag and enough words to be an article of some length <a href='x", 9)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars long")).collect()}
    assert got[1].n_chars == len("\n\n".join(want)) and (got[2].text, got[3].text) == ("", "") and got[4].text.startswith("Broken page")


@pytest.mark.parametrize("tag", ["<svg class='icon'/>", "<svg/>", "<math />", "<video src=a.mp4>", "<object>", "<button>", "<select>", "<script src='a.js'/>"])
def test_elements_without_end_hide_no_text(tag):
    page = f"<article><p>Words before {tag}and after the element.</p><p>The next paragraph.</p><svg><text>no</text></svg></article>"
    assert main_text(page) == "Words before and after the element.\n\nThe next paragraph."


def test_hidden_elements_end_at_their_own_end():
    page = "<article><p>One <object>no<object>no</object>no</object>two <script src=/a/>no</script>three.</p><p>Four.</p><script>no <p>no</p>"
    assert main_text(page) == "One two three.\n\nFour."


@pytest.mark.parametrize("name", ["discussion", "related-work", "search", "share-of-costs", "notice", "navigation", "subscription", "cookies", "login-comments"])
def test_sections_of_an_article_stay_whatever_their_id(name):
    parts = ["Title", "It begins here.", "A heading", "One paragraph of this section.", "And a second, longer one, with some more words in it.", "It ends here."]
    page = ("<article><h1>{}</h1><p>{}</p><section id='%s'><h2 id='%s'>{}</h2><p>{}</p><p>{}</p></section><p>{}</p></article>" % (name, name)).format(*parts)
    assert main_text(page).split("\n\n") == parts


def test_cut_is_the_cheapest_labelling():
    draw = np.random.default_rng(5)
    for _ in range(60):
        n = 7
        scores = draw.integers(-9, 10, n).tolist()
        ties = [(int(a), int(b), int(w)) for a, b, w in zip(draw.integers(0, n, 9), draw.integers(0, n, 9), draw.integers(1, 6, 9)) if a != b]

        def cost(labels):
            return sum(abs(s) for s, x in zip(scores, labels) if (s > 0) != bool(x) and s) + sum(w for a, b, w in ties if bool(labels[a]) != bool(labels[b]))

        assert cost(minimum_cut(scores, ties)) == min(map(cost, np.ndindex(*[2] * n)))


def test_every_participant_speaks_once_as_the_assistant(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 300, "ann", None), (2, None, None, "x"), (None, 1, "ann", "y"),
            (3, 0, "system", "alone")]
    got = rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.speaker, r.part): r for r in got}
    assert set(by) == {(1, s, p) for s in ("ann", "bob") for p in (0, 1)} | {(2, "unknown", 0), (None, "ann", 0)}
    ann = by[1, "ann", 0]
    assert ann.text == ("<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n"
                        "<|im_start|>user name=bob\nHello<|im_end|>\n")
    assert [ann.text[s.start:s.end] for s in ann.spans] == ["Hi < |im_end|><|im_end|>"]
    assert [by[1, "bob", 0].text[s.start:s.end] for s in by[1, "bob", 0].spans] == ["Hello<|im_end|>"]


@pytest.mark.parametrize("name, operator", [
    ("conv_id long, turn long, role string, text string", rotate_perspectives), ("vec_id long, embedding array<float>", near_duplicate_vectors),
    ("page_id long, html string", extract_main_text)])
def test_empty_tables(spark, name, operator):
    assert operator(spark.createDataFrame([], name)).count() == 0


def test_learning_from_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, train_quality_model(docs, labels)).first().score == 0.5
    assert identify_languages(docs, train_language_model(docs), "text", "doc_id").first().lang_pred == "und"


def test_long_texts_are_labelled_and_hashed_in_pieces(monkeypatch):
    text = " ".join(f"word{k % 97}{'é' * (k % 5)}" for k in range(30_000))
    column = pa.array(["short text", text, None, "x" * 5000, text[:900]])
    whole = [(first, hashes.tolist(), rows.tolist()) for first, hashes, rows in words.hashed_words(column)]
    flat = {first + k: hashes[a:b] for first, hashes, rows in whole for k, (a, b) in enumerate(zip(rows, rows[1:]))}
    assert [len(flat[k]) for k in range(5)] == [2, 30_000, 0, 1, len(text[:900].split())]
    data, bounds = words.text_bytes(column)
    assert words.cuts(data, 0, int(bounds[-1]), 1000)[-1] == bounds[-1]
    monkeypatch.setattr(words.cuts, "__defaults__", (1000,))
    monkeypatch.setattr(words.chunks, "__defaults__", (1000,))
    for first, hashes, rows in words.hashed_words(column):
        for k, (a, b) in enumerate(zip(rows, rows[1:])):
            assert hashes[a:b].tolist() == flat[first + k]
    monkeypatch.setattr(languages, "CHUNK_BYTES", 1000)
    counts = np.zeros(5, np.int64)
    for rows, offsets, _, starts, _ in languages._stream(column):
        np.add.at(counts, rows, np.diff(offsets))
    assert counts.tolist() == [2, len(re.findall("[a-zé]+", text)), 0, 1, len(re.findall("[a-zé]+", text[:900]))]


def test_labelling_a_chunk_needs_little_memory():
    model = LanguageModel([f"l{k}" for k in range(20)], np.zeros((1 << languages.BITS, 20), np.float32), np.zeros(20), np.zeros((20, 20)))
    n = languages.CHUNK_BYTES // 6
    tracemalloc.start()
    model.probabilities(np.zeros((n, 20)), np.zeros(n, bool))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6
