"""Token counts of whole texts without encoding most of their words.

A byte-level tokenizer first cuts a text into pre-tokens and then merges the
bytes of each. Most pre-tokens end up as a single token. Which strings do is proven
beforehand, by encoding every string of the vocabulary alone; such a
pre-token counts one, and only the others are merged.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.llm.packing import PATTERN

# Texts are cut at white space into parts of about this many characters.
PART = 1 << 20
# Counts of merged pre-tokens are kept for later texts: this many, of at most so many characters.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 40
PART_END = regex.compile(r"\S(?=\s)")


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _recent_letters() -> frozenset[str]:
    """Letters and numbers that came after Unicode 3.2.

    Two libraries can disagree on whether these are letters, so whoever splits a text
    without the tokenizer must leave texts that hold them to it.
    """
    old = unicodedata.ucd_3_2_0
    characters = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    return frozenset(c for c in regex.findall(r"[\p{L}\p{N}]", characters) if old.category(c) == "Cn")


def _byte_names() -> dict[int, str]:
    """How the vocabulary writes bytes: printable ones of Latin-1 as they are, the others from code point 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + k) for k, byte in enumerate(b for b in range(256) if b not in plain)}


@dataclass(frozen=True)
class WholeTokens:
    """What is known about a vocabulary before any text is read."""

    path: str
    strings: frozenset[str]  # pre-tokens that are one token
    special: tuple[str, ...]  # strings taken out before the text is cut
    unsure: frozenset[str]  # characters whose texts the tokenizer must split itself


def prove_whole_tokens(path: str) -> WholeTokens:
    """Encode every string of the vocabulary alone and keep those that give one token.

    ``path`` is a byte-level BPE vocabulary in the JSON form of the ``tokenizers``
    library; one that normalises texts or splits them by another rule is refused.
    """
    with open(path, encoding="utf-8") as text:
        read = json.load(text)
    split, added = read["pre_tokenizer"] or {}, read["added_tokens"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    if not plain or read["normalizer"] or any(a[flag] for a in added for flag in ("single_word", "lstrip", "rstrip", "normalized")):
        raise ValueError(f"not a plain byte-level vocabulary: {path}")
    tokenizer = _tokenizer(path)
    special = {a["content"] for a in added}
    texts = [tokenizer.decoder.decode([token]) for token in tokenizer.get_vocab() if token not in special]
    cut = regex.compile(PATTERN)
    texts = [t for t in texts if "�" not in t and cut.fullmatch(t)]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    whole = frozenset(t for t, e in zip(texts, encoded) if len(e.ids) == 1 and cut.findall(t) == [t])
    return WholeTokens(path, whole, tuple(sorted(special, key=len, reverse=True)), _recent_letters())


class TokenCounter(dict):
    """Tokens of each pre-token: one for whole tokens, merged and remembered for others."""

    def __init__(self, known: WholeTokens, path: str | None = None):
        super().__init__(dict.fromkeys(known.strings, 1))
        self.known, self.tokenizer = known, _tokenizer(path or known.path)
        self.cut = regex.compile(PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, known.special)) or r"(?!)")
        self.merge, self.byte_names = self.tokenizer.model.tokenize, _byte_names()

    def __missing__(self, piece: str) -> int:
        tokens = len(self.merge(piece.encode().decode("latin-1").translate(self.byte_names)))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) > len(self.known.strings) + REMEMBERED:
                self.clear()
                self.update(dict.fromkeys(self.known.strings, 1))
            self[piece] = tokens
        return tokens

    def count(self, text: str) -> int:
        """Tokens of a text of any length."""
        if not text.isascii() and not self.known.unsure.isdisjoint(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        plain = self.special.split(text)
        return len(plain) - 1 + sum(sum(map(self.__getitem__, self.cut.findall(part))) for text in plain for part in parts(text))


def parts(text: str) -> Iterator[str]:
    """Cut a text where white space follows a word; no pre-token crosses such a place."""
    start = 0
    while len(text) - start > PART:
        end = PART_END.search(text, start + PART)
        if end is None:
            break
        yield text[start: end.end()]
        start = end.end()
    yield text[start:]


def count_tokens(docs: DataFrame, text_col: str = "text", *carried: Column | str, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text to the ``carried`` columns.

    The counts are those of the ``tokenizers`` library for the vocabulary at
    ``tokenizer_path``, without begin and end tokens; its special strings count one where a
    text holds them. The path must exist on every worker and defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. Null and empty texts
    have no bytes and no tokens; repeated rows stay repeated; an empty table gives an empty one.
    All columns but the text are carried by default, except for two of the result's names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = docs.sparkSession.sparkContext.broadcast(prove_whole_tokens(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(known.value)
        for batch in batches:
            tokens = np.fromiter((counter.count(text.as_py() or "") for text in batch.column(0)), np.int64, len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(tokens)], [*batch.schema.names[1:], "n_tokens"])

    kept = carried or tuple(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens"))
    given = docs.select(F.col(text_col).alias("__text"), *kept, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    names = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in given.schema.fields[1:])
    return given.mapInArrow(run, f"{names}n_tokens long")
