"""Mixing of overlapping sources to target weights by minimum-cost flow.

Copies of one text in several sources are repetitions of it in the mix, whoever
supplies them. Texts are grouped by the set of sources that hold them; flow goes
from the distinct words of each group, at a cost that rises with every repetition,
to the sources that can supply them, and on to the sources' quotas. Uses are then
counted per text over all its copies, and every text of a group gets its first use
before any gets a second.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dishflow.llm.flow import FlowGraph
from dishflow.llm.written import written

WORD = r"[^\x20\x09-\x0D]+"
# Extra cost of a text's first, second, third and any later use in the mix.
REPEAT_COSTS = (0, 1, 2, 4)
# Sets of sources that the flow tells apart; texts of rarer sets count for one of their sources.
MOST_SETS = 1000
COPIES_A_SLICE = 64
ROUNDS = 4
SLICES = 4096
NEW_COLUMNS = ("mix_size", "mix_source_size", "mix_target", "mix_times")


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float,
                   most: float) -> dict[str | None, float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and what
    it can't take is shared among the others by weight."""
    full: set[str | None] = set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        out = {s: most * sizes[s] if s in full else left * weights[s] / weight if weight else 0.0 for s in sizes}
        above = {s for s in sizes if s not in full and out[s] > most * sizes[s]}
        if not above:
            return out
        full |= above


def plan_flow(patterns: list[tuple[str, int, dict[str | None, int]]], targets: Mapping[str | None, float],
              most: int) -> dict[tuple[str, str | None], int]:
    """Words that each source takes from each group of texts.

    ``patterns`` holds a group's name, the words of its distinct texts, and the words
    of its rows by source.
    """
    graph, arcs = FlowGraph(), {}
    for name, distinct, held in patterns:
        for use, cost in enumerate(REPEAT_COSTS):
            last = use == len(REPEAT_COSTS) - 1
            graph.add("texts", ("group", name), most * sum(held.values()) if last else distinct, cost)
        for source, words in held.items():
            arcs[name, source] = graph.add(("group", name), ("source", source), most * words)
    for source, target in targets.items():
        graph.add(("source", source), "mix", round(target))
    graph.send("texts", "mix")
    return {key: graph.flow(arc) for key, arc in arcs.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", most: int = 3, seed: int = 11) -> DataFrame:
    """Choose how often the mix takes each document, so that sources meet their weights.

    The mix is as large as ``docs``; sizes are numbers of words. ``weights`` names every
    source (null for rows without one). A source's target is its share by weight, but
    at most ``most`` times its size. Returns the columns of ``docs`` with ``mix_size``,
    ``mix_source_size``, ``mix_target`` (both of the row's source) and ``mix_times``, whole
    uses of the row from 0 to ``most``.

    A text has as many uses as the flow gives its group, shared out among the sources that
    hold it and then among its copies there; which texts get the last use is a seeded random
    choice. What a source then lacks is given to its least used texts, and what it has too much
    is taken from the most used. Null and empty texts have size 0. An empty table gives no
    rows. Columns of ``docs`` that have the names of new ones are replaced.

    Driver memory grows with the number of sets of sources, of which at most ``MOST_SETS`` hold
    more than one source, and not with the documents.
    """
    names = docs.columns
    inner = {c: f"in_{k}" for k, c in enumerate(names)}
    docs = docs.toDF(*inner.values())
    id_col, text_col, source_col = inner[id_col], inner[text_col], inner[source_col]
    text, source = F.col(text_col), F.col(source_col)
    seeded = (F.xxhash64(F.lit(seed), F.col(id_col), text) / F.lit(2.0**64)) + 0.5
    marked = docs.select("*", word_count(text_col).alias("mix_size"), F.xxhash64(text).alias("__text"), seeded.alias("__draw"),
                         F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("__source"))
    rows = written(marked.select(F.col("__source").alias("source"), "mix_size", "__text", "__draw").where("mix_size > 0"), "sizes")
    by_key = {"=" + s if s is not None else "": s for s in weights}
    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("mix_size")).collect()}
    targets = source_targets(sizes, {k: weights[by_key[k]] for k in sizes}, sum(sizes.values()), most)

    held = _held(rows)
    levels = _levels(held, targets, most)
    taken = _taken(held, levels, targets, most, seed)
    uses = _uses_of_copies(rows, taken)

    spark = docs.sparkSession
    sources = spark.createDataFrame([(s, sizes[s], float(targets[s])) for s in sizes], "__source string, mix_source_size long, mix_target double")
    own = marked.join(F.broadcast(sources), "__source", "left").join(uses, ["__text", "__source", "__draw"], "left")
    if not uses.where("more > 0").isEmpty():  # equal rows of which only some get another use
        number = F.row_number().over(Window.partitionBy("__text", "__source", "__draw").orderBy("mix_size"))
        split = own.where("more > 0").withColumn("times", F.col("times") + (number <= F.col("more")).cast("long"))
        own = own.where("coalesce(more, 0) = 0").unionByName(split)
    return own.select(*[F.col(i).alias(c) for c, i in inner.items() if c not in NEW_COLUMNS], "mix_size", F.coalesce("mix_source_size", F.lit(0)).cast("long").alias("mix_source_size"),
                      F.coalesce("mix_target", F.lit(0.0)).alias("mix_target"), F.coalesce("times", F.lit(0)).cast("int").alias("mix_times"))


def _held(rows: DataFrame) -> DataFrame:
    """One row per text and source: its copies there and in all, and the group of its set of sources.

    One source of each text is its ``home``. Texts of rare sets belong to the group of
    their home alone, and elsewhere are only taken when the source lacks words.
    """
    pairs = rows.groupBy("__text", "source").agg(F.first("mix_size").alias("words"), F.count("*").alias("n"), F.min("__draw").alias("draw"))
    text = Window.partitionBy("__text")
    pairs = written(pairs.withColumns({"sources": F.array_sort(F.collect_list("source").over(text)), "copies": F.sum("n").over(text)}).withColumns({
        "home": F.col("source") == F.get("sources", F.pmod("__text", F.size("sources")).cast("int")), "set": F.to_json("sources")}), "pairs")
    sets = pairs.where("home and size(sources) > 1").groupBy("set").agg(F.sum("words").alias("all")).orderBy(F.desc("all"), "set").limit(MOST_SETS)
    known = F.col("all").isNotNull()
    return written(pairs.join(F.broadcast(sets), "set", "left").select(
        "__text", "source", "words", "n", "draw", "home", F.when(known, F.col("set")).otherwise(F.to_json(F.array("source"))).alias("group"),
        F.when(known, F.col("copies")).otherwise(F.col("n")).alias("copies"), (known | F.col("home")).alias("planned")), "held")


def fill_level(copies: Mapping[int, int], words: float, most: int) -> float:
    """Uses that each text gets for all to reach ``words``, if none has more than ``most`` a copy.

    ``copies`` holds the words of the distinct texts by their number of copies.
    """
    left, level, open_words = words, 0.0, sum(copies.values())
    for n in sorted(copies):
        if left <= (most * n - level) * open_words:
            return level + left / open_words
        left -= (most * n - level) * open_words
        level, open_words = float(most * n), open_words - copies[n]
    return level


def _levels(held: DataFrame, targets: Mapping[str, float], most: int) -> list[tuple[str, str, float, float, float]]:
    """For each group and source: uses of every text of the group, and the part of them that is the source's."""
    copies: dict[str, dict[int, int]] = {}
    for r in held.where("home").groupBy("group", "copies").agg(F.sum("words").alias("words")).collect():
        copies.setdefault(r["group"], {})[r["copies"]] = r["words"]
    supply: dict[str, dict[str, int]] = {}
    for r in held.groupBy("group", "source").agg(F.sum(F.col("words") * F.col("n")).alias("words")).collect():
        supply.setdefault(r["group"], {})[r["source"]] = r["words"]
    flows = plan_flow([(g, sum(copies.get(g, {}).values()), dict(sorted(supply[g].items()))) for g in sorted(supply)], targets, most)
    out = []
    for group, sources in supply.items():
        total, low = sum(flows[group, s] for s in sources), 0
        level = fill_level(copies.get(group, {}), total, most)
        for s in sorted(sources):
            high = low + flows[group, s]
            if total:
                out.append((group, s, level, low / total, high / total))
            low = high
    return out


def _taken(held: DataFrame, levels: list[tuple[str, str, float, float, float]], targets: Mapping[str, float], most: int, seed: int) -> DataFrame:
    """Add ``take``, how often each source uses each of its texts."""
    def draw(*of: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), *of) / F.lit(2.0**64) + 0.5

    spark = held.sparkSession
    plan = spark.createDataFrame(levels, "group string, source string, level double, low double, high double")
    uses = F.least(F.col("copies") * most, F.greatest(F.ceil(F.col("level") - draw("__text")), F.lit(0)))
    start = draw("__text", F.lit("start"))
    part = F.floor(uses * F.col("high") + start) - F.floor(uses * F.col("low") + start)
    taken = held.join(F.broadcast(plan), ["group", "source"], "left").withColumn(
        "take", F.when(F.col("planned"), F.least(F.coalesce(part, F.lit(0)), F.col("n") * most)).otherwise(0).cast("long"))
    taken = written(taken.select("__text", "source", "words", "n", "draw", "home", "take"), "taken")
    for _ in range(ROUNDS):
        found = taken.groupBy("source").agg(F.sum(F.col("words") * F.col("take")).alias("taken"),
                                            F.sum(F.when(F.col("take") < most * F.col("n"), F.col("words"))).alias("room"),
                                            F.sum(F.when(F.col("take") > 0, F.col("words"))).alias("used")).collect()
        lacks = {r["source"]: targets[r["source"]] - r["taken"] for r in found}
        if all(abs(lack) <= max(0.001 * targets[s], 1) for s, lack in lacks.items()):
            break
        steps = {r["source"]: max(1, math.floor(abs(lacks[r["source"]]) / ((r["room"] if lacks[r["source"]] > 0 else r["used"]) or 1))) for r in found}
        need = spark.createDataFrame([(s, float(abs(lack)), 1 if lack > 0 else -1, steps[s]) for s, lack in lacks.items()],
                                     "name string, need double, sign int, step long")
        total = F.least(F.sum("take").over(Window.partitionBy("__text")), F.lit(15))
        room = F.when(F.col("sign") > 0, most * F.col("n") - F.col("take")).otherwise(F.col("take"))
        rank = F.when(F.col("sign") > 0, total).otherwise(15 - total) * 2 + (~F.col("home")).cast("int")
        drawn = taken.withColumn("total", total).join(F.broadcast(need), F.col("source") == F.col("name")).withColumns({
            "change": F.least("step", room), "__key": F.when(room > 0, rank + draw("__text", "source"))})
        drawn = written(drawn.withColumns({"mix_size": F.col("words") * F.col("change"), "__draw": F.col("draw"), "slice": F.floor(F.col("__key") * SLICES)})
                        .drop("name", "need", "total"), "drawn")
        cuts = spark.createDataFrame([(s, *c) for s, c in _cuts(drawn, need.select("name", "need")).items()],
                                     "name string, cut double, more_text long, more_draw double")
        chosen = (F.col("__key") <= F.col("cut")) | (F.col("__key").isNotNull() & (F.col("__text") == F.col("more_text")))
        taken = written(drawn.join(F.broadcast(cuts), F.col("source") == F.col("name"), "left").withColumn(
            "take", F.col("take") + F.when(chosen, F.col("sign") * F.col("change")).otherwise(0)).select(*taken.columns), "taken")
    return taken


def _uses_of_copies(rows: DataFrame, taken: DataFrame) -> DataFrame:
    """Share the uses of a text in a source out among its copies there, in order of their draws.

    Returns ``times`` of the rows of each text, source and draw; ``more`` of them get one more.
    Copies are numbered in slices, so that a text with very many is not numbered in one task.
    """
    used = taken.where("take > 0")
    single = used.where("n = 1").select("__text", F.col("source").alias("__source"), F.col("draw").alias("__draw"), F.col("take").alias("times"), F.lit(0).cast("long").alias("more"))
    key = ["__text", "source"]
    copies = rows.groupBy(*key, "__draw").agg(F.count("*").alias("rows")).join(used.where("n > 1").select(*key, "n", "take"), key)
    copies = written(copies.withColumn("slice", F.floor(F.col("__draw") * F.ceil(F.col("n") / COPIES_A_SLICE))), "copies")
    before = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = copies.groupBy(*key, "slice").agg(F.sum("rows").alias("rows")).select(*key, "slice", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy(*key, "slice").orderBy("__draw").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("before") + F.coalesce(F.sum("rows").over(within), F.lit(0))
    more = F.greatest(F.least(F.col("take") % F.col("n") - first, F.col("rows")), F.lit(0))
    each = F.floor(F.col("take") / F.col("n")).cast("long")
    shared = copies.join(slices, [*key, "slice"]).withColumn("more", more).select(
        "__text", F.col("source").alias("__source"), "__draw", (each + (F.col("more") == F.col("rows")).cast("long")).alias("times"),
        F.when(F.col("more") < F.col("rows"), F.col("more")).otherwise(0).cast("long").alias("more"))
    return written(single.unionByName(shared), "uses")


def _cuts(drawn: DataFrame, need: DataFrame) -> dict[str | None, tuple[float | None, int | None, float | None]]:
    """Per source, the largest draw that still gets its last use, and one more document.

    Draws are summed in slices first; only the slice in which a source meets its need is
    sorted.
    """
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = drawn.where("slice is not null").groupBy("source", "slice").agg(F.sum("mix_size").alias("words"))
    before = slices.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    met = before.join(need, F.col("source").eqNullSafe(F.col("name"))).where("before <= need").groupBy("name", "need").agg(
        F.max(F.struct("slice", "before")).alias("last")).select("name", "need", F.col("last.slice").alias("last"), "last.before")
    edge = drawn.join(met, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("last")))
    by_key = Window.partitionBy("source").orderBy("__key", "__text")
    edge = edge.withColumn("sum", F.sum("mix_size").over(by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("before"))
    fits = F.when(F.col("sum") <= F.col("need"), F.struct(F.col("__key").alias("cut"), "sum"))
    # Before the edge slice everything is taken, so without a fit in it the cut is its lower end.
    found = edge.groupBy("source", "need", "last", "before").agg(F.max(fits).alias("fit")).select(
        F.col("source").alias("name"), F.coalesce("fit.cut", (F.col("last") - 0.0) / SLICES - 1e-12).alias("cut"),
        (F.col("need") - F.coalesce("fit.sum", "before")).alias("open"))
    found = written(found, "cuts")
    spare = drawn.join(found, F.col("source").eqNullSafe(F.col("name"))).where("__key > cut and abs(open - mix_size) < open")
    best = spare.groupBy("name").agg(F.min(F.struct(F.floor(F.col("__key") / 2), F.abs(F.col("open") - F.col("mix_size")), "__draw", "__text")).alias("best"))
    more = {r[0]: (r[1]["__text"], r[1]["__draw"]) for r in best.collect()}
    return {r["name"]: (r["cut"], *more.get(r["name"], (None, None))) for r in found.collect()}
