"""Exact n-gram Jaccard join through parity sketches.

The distinct word n-grams of a document are dealt over the words of a sketch
by their hash, and each sketch word is the XOR of the n-grams it receives. An
n-gram that only one of two documents has can change one sketch word, so the
number of differing words is at most the size of the symmetric difference.
Two documents of similarity ``t`` differ in at most ``(1 - t) / (1 + t)`` of
their summed sizes: with more sketch words than that, at least one word is
equal (pigeonhole), and equal words are found by a hash join. Documents are
banded by set size, so that a band's sketch length fits its sizes.

A passage that very many documents share fills buckets whose members cannot all
be compared. Documents that could have links in such buckets alone are searched
once more by their rarest n-grams, across the groups found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishflow.llm.components import connected_components
from dishflow.llm.lattice import MIX, mix64
from dishflow.llm.words import hashed_words, windows
from dishflow.llm.written import written

# Sketch words that a document of 128 n-grams or more publishes. Shorter sketches
# are published whole and miss nothing. Of longer ones, two documents just at the
# threshold share a quarter or more of the words, so that all of these
# differ for less than two pairs in a million.
PUBLISHED = 48
FILTER_BITS = 1024
# Members of a bucket of at most this size are all compared with each other. In a larger
# one, later members meet the first few, and the search by n-grams finds the other links.
MEMBERS, PIVOTS = 16, 2
# Bits of the map of ids that is broadcast to keep other texts out of a shuffle: 8 MB at any input size.
ID_BITS = 1 << 26


@lru_cache(maxsize=256)
def sketch_length(band: int, percent: int) -> tuple[int, int]:
    """Words in the sketches of documents of 2**band to 2**(band + 1) - 1 n-grams, and how many are published."""
    small = 2 ** (band + 1) - 1
    large = small * 100 // percent
    differ = (small + large) * (100 - percent) // (100 + percent)
    if differ < PUBLISHED:
        return differ * 5 // 4 + 1, differ * 5 // 4 + 1
    return max(PUBLISHED, differ * 3 // 4), PUBLISHED


def ngram_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram as a whole."""
    if len(words) == 0:
        return words
    if len(words) < width:
        return windows(words, len(words)) + np.uint64(len(words))
    return np.unique(windows(words, width))


def _band_keys(grams: np.ndarray, band: int, percent: int, differ: int) -> tuple[np.ndarray, int]:
    """Keys under which a set meets all of a band that differ from it in ``differ`` n-grams at most,
    and the least number of keys that it shares with each of them.

    Words without an n-gram are no keys. Where too few others remain for one to be
    equal, as happens to small sets, each n-gram is a key too.
    """
    length, published = sketch_length(band, percent)
    place = (grams >> np.uint64(20)) % np.uint64(length)
    taken = place < published
    place, grams = place[taken], grams[taken]
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(place)])
    words = np.bitwise_xor.reduceat(grams[order], first) + place[first] * MIX if len(first) else grams[:0]
    if length == published and len(first) <= differ:
        words = np.concatenate([words, grams ^ MIX])
    shared = max(len(first) - differ, 1) if length == published else 1
    return mix64(words + np.uint64(band)), shared


def signature(grams: np.ndarray, percent: int) -> tuple[int, int, int, np.ndarray, np.ndarray, int]:
    """Set size, two whole-set hashes, parity bits, keys, and the least number of keys shared with a link."""
    n = len(grams)
    bits = np.bincount((grams & np.uint64(FILTER_BITS - 1)).astype(np.int64), minlength=FILTER_BITS) & 1
    band = n.bit_length() - 1
    keys, shared = _band_keys(grams, band, percent, n * (100 - percent) // percent)
    if band and -(-n * percent // 100) < 2 ** band:
        differ = (n + 2 ** band - 1) * (100 - percent) // (100 + percent)
        lower, fewer = _band_keys(grams, band - 1, percent, differ)
        keys, shared = np.concatenate([keys, lower]), min(shared, fewer)
    total = np.add.reduce(mix64(grams ^ np.uint64(0x6A09E667F3BCC909)))
    return n, int(np.bitwise_xor.reduce(grams).view(np.int64)), int(total.view(np.int64)), \
        np.packbits(bits.astype(np.uint8)).view(np.int64), keys.view(np.int64), shared


def _signatures(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, words, rows in hashed_words(batch.column(1), lower=True):
                out = []
                for k in range(len(rows) - 1):
                    grams = ngram_set(words[rows[k]: rows[k + 1]], width)
                    out.append(signature(grams, percent) if len(grams) else (0, None, None, None, None, None))
                columns = [ids.slice(first, len(out))] + [
                    pa.array([r[i] for r in out], t) for i, t in
                    enumerate((pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "h1", "h2", "bits", "keys", "shared"])
    return run


def _bucket_pairs(members: int, pivots: int):
    """Pairs to compare from a stream of keys and ids sorted by both.

    Each member of a bucket that is too large to compare all is also paired with itself.
    The first members of the last key carry over to the next batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

        held, passed = np.zeros((2, 0), np.int64), 0
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if not new.shape[1]:
                continue
            if not held.shape[1] or held[0, 0] != new[0, 0]:
                held, passed = held[:, :0], 0
            before = held.shape[1]
            key, member = np.concatenate([held, new], axis=1)
            start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            first = np.repeat(start, np.diff(np.r_[start, len(key)]))
            place = np.arange(len(key)) - first
            place[before: start[1] if len(start) > 1 else None] += passed
            fresh = np.arange(len(key)) >= before
            for pivot in range(min(members - 1, int(place.max()))):
                late = np.flatnonzero(fresh & (place > pivot) & ((place < members) | (pivot < pivots)))
                if len(late):
                    yield rows(member[first[late] + pivot], member[late])
            opened = first[fresh & (place == members)]
            crowd = member[np.concatenate([(opened[:, None] + np.arange(members)).ravel(), np.flatnonzero(fresh & (place >= members))])]
            if len(crowd):
                yield rows(crowd, crowd)
            passed = (passed if len(start) == 1 else 0) + max(len(key) - start[-1] - members, 0)
            held = np.stack([key, member])[:, start[-1]: start[-1] + members]
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, rows in hashed_words(batch.column(1), lower=True):
                sets = [ngram_set(words[rows[k]: rows[k + 1]], width) for k in range(len(rows) - 1)]
                h1 = [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sets)), pa.array(h1, pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "h1", "grams"])
    return run


def _verified(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            left, right = batch.column(2), batch.column(3)
            for i in range(len(batch)):
                x, y = (np.frombuffer(c[i].as_buffer(), np.uint64) for c in (left, right))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep[i] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in batch.columns[:2]], ["a", "b"])
    return run


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("y"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(
        _verified(percent), "a long, b long")


def _likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is in ``ids``, and a few others that share a bit with one."""
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_BITS)) + 1
    maps = ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("map"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr("map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(maps), "bucket").where(
        F.getbit(byte, (at % 8).cast("int")) == 1).select(docs.columns)


def _similar(percent: int) -> Column:
    """Whether sizes and parity bits of the sets a and b allow a link."""
    differ = sum(F.bit_count(F.get("bits_a", F.lit(k)).bitwiseXOR(F.get("bits_b", F.lit(k)))) for k in range(FILTER_BITS // 64))
    small, large = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    return (small * 100 >= large * percent) & (differ * (100 + percent) <= (small + large) * (100 - percent))


def _single_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            ids, sets = (c.slice(at, 1000) for c in batch.columns)
            grams = [np.frombuffer(s.as_buffer(), np.int64) for s in sets]
            rows = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(np.concatenate(grams))], ["id", "gram"])


def _pairs_across_groups(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of ``crowd`` (``id, n, bits, component``) in unlike components that can be links.

    With the n-grams of each set in one order, the rarest first, two linked sets share one of
    the first ``n - percent% * n + 1`` of both. Members of the largest component under an
    n-gram meet only those of other components, so a group of near copies costs nothing.
    """
    grams = written(sets.mapInArrow(_single_grams, "id long, gram long"), "grams")
    number = grams.groupBy("gram").agg(F.count("*").alias("number")).where("number > 1")
    commonest = Window.partitionBy("id").orderBy(F.desc("number"), "gram")
    rare = grams.join(number, "gram").withColumn("place", F.row_number().over(commonest)).join(
        crowd.select("id", "n", "component"), "id").where(F.col("place") * 100 >= F.col("n") * percent).select("gram", "id", "component")
    rare = written(rare, "rare")
    largest = rare.groupBy("gram", "component").agg(F.count("*").alias("number")).groupBy("gram").agg(
        F.max(F.struct("number", "component"))["component"].alias("largest"), F.count("*").alias("components")).where("components > 1")
    mixed = written(rare.join(largest.select("gram", "largest"), "gram").join(crowd.select("id", "n", "bits"), "id"), "mixed")
    side = {c: mixed.select("gram", *(F.col(name).alias(f"{name}_{c}") for name in ("id", "n", "bits", "component", "largest"))) for c in "ab"}
    return side["a"].where("component_a != largest_a").join(side["b"], "gram").where(
        (F.col("component_a") != F.col("component_b"))
        & ((F.col("component_b") == F.col("largest_b")) | (F.col("id_a") < F.col("id_b"))) & _similar(percent)).select(
        F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              width: int = 5, percent: int = 75, members: int = MEMBERS, pivots: int = PIVOTS) -> DataFrame:
    """Group documents that reach each other through links of n-gram similarity.

    The letters A to Z are folded to lower case; a document's set holds its
    distinct ``width``-word n-grams, or its whole word sequence when it is
    shorter. Two documents link when the intersection is at least ``percent``
    per cent of the union, checked exactly on the sets.

    Returns one row per input row: ``<id_col>, n_shingles, component_id``, the
    latter being the smallest id reachable by links. Texts without a word (or
    null) have no set and are components of their own; a null id is kept with its
    own null component and links with nothing. Rows that repeat an id and its text
    are repeated. Other columns of ``docs`` do not matter.

    Equal sets are folded into one representative before anything is compared.
    In a bucket of equal sketch words up to ``members`` are all compared with each
    other; in a larger one the rest is compared with the first ``pivots``. A document
    whose links could all lie in such buckets is then compared, by its rarest
    n-grams, with those of other groups, so these numbers affect the cost only.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = written(source.mapInArrow(_signatures(width, percent),
                                     "id long, n long, h1 long, h2 long, bits array<long>, keys array<long>, shared int"), "shingles")
    known = rows.where("id is not null and n > 0")
    classes = written(known.groupBy("n", "h1", "h2").agg(F.min(F.struct("id", "bits", "keys", "shared")).alias("first"))
                      .select(F.col("first.id").alias("id"), "n", "h1", "h2", "first.bits", "first.keys", "first.shared"), "classes")

    met = written(classes.select(F.explode("keys").alias("key"), "id").repartition("key").sortWithinPartitions("key", "id")
                  .mapInArrow(_bucket_pairs(members, pivots), "a long, b long"), "met")
    side = {c: classes.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("bits").alias(f"bits_{c}")) for c in "ab"}
    candidates = written(met.where("a != b").distinct().join(side["a"], "a").join(side["b"], "b")
                         .where(_similar(percent)).select("a", "b").distinct(), "candidates")

    crowded = met.where("a = b").groupBy(F.col("a").alias("id")).agg(F.count("*").alias("crowded"))
    crowd = written(classes.join(crowded, "id").where("crowded >= shared").select("id", "n", "bits"), "crowd")

    asked = written(candidates.select(F.col("a").alias("id")).union(candidates.select("b")).union(crowd.select("id")).distinct(), "asked")
    wanted = classes.join(asked, "id", "left_semi").select("id", "h1")
    sets = written(_likely_among(source, asked).join(asked, "id", "left_semi").mapInArrow(_sets(width), "id long, h1 long, grams binary")
                   .join(wanted, ["id", "h1"]).dropDuplicates(["id"]).select("id", "grams"), "sets")
    # A first link per document joins most groups; the pairs left inside one group need no check.
    links = written(_verify(candidates.groupBy("b").agg(F.min("a").alias("a")), sets, percent), "links")
    groups = written(connected_components(links), "groups")
    of = {c: groups.select(F.col("node").alias(c), F.col("component").alias(f"of_{c}")) for c in "ab"}
    rest = candidates.join(of["a"], "a", "left").join(of["b"], "b", "left").where(
        ~F.coalesce(F.col("of_a"), "a").eqNullSafe(F.coalesce(F.col("of_b"), "b"))).select("a", "b")
    more = written(_verify(rest.join(links, ["a", "b"], "left_anti"), sets, percent), "links")
    groups = written(connected_components(groups.select("node", "component").union(more)).withColumnRenamed("node", "id"), "groups")

    crowd = written(crowd.join(groups, "id", "left").select("id", "n", "bits", F.coalesce("component", "id").alias("component")), "crowd")
    across = written(_verify(_pairs_across_groups(crowd, sets.join(crowd, "id", "left_semi"), percent), sets, percent), "links")
    joined = connected_components(groups.select("id", "component").union(across)).withColumnRenamed("node", "id")

    named = classes.select("id", "n", "h1", "h2").join(joined, "id", "left").select(
        "n", "h1", "h2", F.coalesce("component", "id").alias("component"))
    return rows.select("id", "n", "h1", "h2").join(
        named.where("n > 0"), ["n", "h1", "h2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
