"""Token counts against the tokenizer itself, on texts made up for these tests."""

import os
import random

from dishflow.llm import tokens
from dishflow.llm.tokens import TokenCounter, count_tokens, prove_whole_tokens

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")

ODD = ["", " ", "\n\n  x", "don't DON'T 'tis we'll  ", "a<|endoftext|>b <|endoftext|><|endoftext|>", "<|endoftext|", "naïve Straße 東京 \u0000 �",
       "½ Ⅷ ٣ 1234567", "՘x \U00010940a Ⱟ", "😀😀 👩‍👩‍👧", "x" * 5000, " \t" * 3000, "é    \x1c\x85 end", "!!!'s ?'re _a_ 's"]


def test_counts_equal_the_tokenizer(spark):
    draw = random.Random(4)
    alphabet = [*"abcdefgst'’ .,!?\n\t\r  0123", "é", "ß", "東", "՘", "　", "<|endoftext|>", "'ll", " the", " and"]
    texts = ODD + ["".join(draw.choices(alphabet, k=draw.randrange(1, 300))) for _ in range(1500)]
    library = tokens._tokenizer(PATH)
    rows = [(k, t, "kept", 7) for k, t in enumerate([*texts, texts[3], None])]
    got = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int"), tokenizer_path=PATH).collect()}
    assert len(got) == len(rows)
    for k, text, lang, _ in rows:
        assert (got[k].n_tokens, got[k].n_bytes, got[k].lang) == (
            len(library.encode(text or "", add_special_tokens=False).ids), len((text or "").encode()), lang), repr(text)


def test_long_texts_are_read_in_parts(monkeypatch):
    draw = random.Random(5)
    counter = TokenCounter(prove_whole_tokens(PATH))
    text = "".join(draw.choices(["word", " ", "  ", "\n", "'s", "12", "?", "é"], k=20_000))
    library = tokens._tokenizer(PATH)
    whole = len(library.encode(text, add_special_tokens=False).ids)
    for size in (1, 7, 1000):
        monkeypatch.setattr(tokens, "PART", size)
        assert "".join(tokens.parts(text)) == text and counter.count(text) == whole
    assert counter.count(" " * 1_000_000) == len(library.encode(" " * 1_000_000, add_special_tokens=False).ids)


def test_an_empty_table_gives_an_empty_one(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, tokenizer_path=PATH).collect() == []
