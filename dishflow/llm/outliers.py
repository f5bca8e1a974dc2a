"""Quality rules: robust multivariate outliers among text statistics.

Everything here is DataFrame expressions. Text statistics are transformed to
be roughly normal for clean prose; for each language and source the minimum
covariance determinant method estimates their centre and covariance from the
most central three quarters of the documents, and a document too far away in
Mahalanobis distance is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dishflow.llm.written import written

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
# Transformed statistics and the least standard deviation that each is given:
# most clean documents have no symbols or repeats at all, and a first one must
# not make a document an outlier. Each is small enough that its statistic can
# reject a document alone: symbols above about 6 %, repeats above about 49 %.
MEASURES: dict[str, tuple[str, float]] = {
    "log_words": ("ln(n_words)", 0.5),
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.04),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.16),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.117),
}
# Quantiles of the chi-squared distribution with five degrees of freedom.
CHI2_MEDIAN = 4.351
CHI2_ONE_IN_A_MILLION = 35.89
CENTRAL = 0.75
NEW_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept")
STEPS = 3


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""
    def spread(marks: Column) -> Column:
        marked = F.filter(marks, lambda m, i: (F.get(marks, i - 1)["h"].eqNullSafe(m["h"])) | (F.get(marks, i + 1)["h"].eqNullSafe(m["h"])))
        return _let(F.array_sort(F.transform(marked, lambda m: m["at"])), lambda at: F.aggregate(F.transform(
            at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3)))), F.lit(0), lambda s, n: s + n))

    def count(hashes: Column) -> Column:
        marks = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(F.array_sort(marks), spread))

    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words), F.lit(1))),
                          lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    return _let(windows, count)


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines`` (long)
    and drop the text. Null counts as empty."""
    text = F.coalesce(text_col, F.lit(""))
    bare = F.btrim(text, F.lit(SPACES))
    split = docs.withColumns({"__text": text, "__words": F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))})
    lines = F.filter(F.split("__text", "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.char_length("__text") - F.char_length(F.regexp_replace("__text", SYMBOLS, ""))).cast("long"),
        "__lines": _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": _repeat_words(F.col("__words")).cast("long"),
    }).withColumns({"n_lines": F.col("__lines.all").cast("long"), "n_dup_lines": (F.col("__lines.all") - F.col("__lines.distinct")).cast("long")}
                   ).drop("__text", "__words", "__lines", text_col)


def _median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, 10_000)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns of a model (see ``_model``)."""
    solved: list[Column] = []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _model(rows: DataFrame, names: list[str], floors: list[float]) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, as columns."""
    wide = rows.groupBy("group").agg(
        *[F.avg(n).alias(f"mean_{i}") for i, n in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])
    for i in range(len(names)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            wide = wide.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return wide.select("group", *[c for c in wide.columns if c.startswith(("mean_", "l_"))])


def quality_outliers(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                     least_group: int = 200, keep_text: bool = False) -> DataFrame:
    """Judge every document by fixed limits and by its distance from its group.

    Adds to the columns of ``docs`` (without the text, unless ``keep_text``)
    ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``base_failed`` (under
    50 words, or more than half of the words in repeated windows), ``distance`` (squared,
    null where ``base_failed``) and ``kept``.

    Groups are language and source; one with fewer than ``least_group`` documents to
    learn from is judged by a model of its whole language, or of all documents if the
    language has fewer too. Null and empty texts have no
    words and fail; a null language or source is a value like any other; an empty table
    gives no rows. Equal rows get equal verdicts. Columns of ``docs`` that have the names of
    new ones are replaced.
    """
    given = docs.withColumnsRenamed({c: f"in_{c}" for c in docs.columns})
    lang, source = F.col(f"in_{lang_col}"), F.col(f"in_{source_col}")
    kept_text = given.withColumn("kept_text", F.col(f"in_{text_col}")) if keep_text else given
    stats = text_statistics(kept_text, f"in_{text_col}")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    values = {name: F.when(~failed, F.expr(how)) for name, (how, _) in MEASURES.items()}
    stats = written(stats.withColumns({"base_failed": failed, "by_lang": F.to_json(F.struct(lang.alias("l"))),
                                       "by_source": F.to_json(F.struct(lang.alias("l"), source.alias("s"), F.lit(1).alias("x"))), **values}), "statistics")
    names, floors = list(MEASURES), [floor for _, floor in MEASURES.values()]

    counts = stats.where("not base_failed").groupBy("by_lang", "by_source").agg(F.count("*").alias("n"))
    large = {key: counts.groupBy(key).agg(F.sum("n").alias("n")).where(F.col("n") >= least_group).select(
        F.col(key), F.col(key).alias(f"own_{key}")) for key in ("by_lang", "by_source")}
    group = F.coalesce("own_by_source", "own_by_lang", F.lit("all"))
    groups = written(counts.drop("n").join(large["by_source"], "by_source", "left").join(large["by_lang"], "by_lang", "left")
                     .select("by_source", "by_lang", group.alias("group")), "groups")
    # A language that small sources are judged with is learned from its large sources too.
    learned = groups.select("by_source", F.explode(F.array("by_source", "by_lang", F.lit("all"))).alias("group")).join(
        groups.select("group").distinct(), "group", "left_semi")
    sound = stats.where("not base_failed").select("by_source", *names).join(written(learned, "learned"), "by_source")

    centre = written(sound.groupBy("group").agg(*[_median(n).alias(f"mean_{i}") for i, n in enumerate(names)]), "centre")
    spread = sound.join(centre, "group").groupBy("group").agg(
        *[F.first(f"mean_{i}").alias(f"mean_{i}") for i in range(len(names))],
        *[F.greatest(1.4826 * _median(F.abs(F.col(n) - F.col(f"mean_{i}"))), F.lit(floors[i])).alias(f"l_{i}_{i}") for i, n in enumerate(names)])
    model = written(spread.withColumns({f"l_{i}_{j}": F.lit(0.0) for i in range(len(names)) for j in range(i)}), "model")
    for _ in range(STEPS):
        near = sound.join(model, "group").select("group", *names, _distance(names).alias("d"))
        limit = near.groupBy("group").agg(F.percentile_approx("d", CENTRAL, 10_000).alias("limit"))
        model = written(_model(near.join(limit, "group").where("d <= limit"), names, floors), "model")
    # The covariance of the central part is too small for the whole; the median distance tells by how much.
    scale = sound.join(model, "group").groupBy("group").agg(F.greatest(_median(_distance(names)) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    judged = stats.join(groups.select("by_source", "group"), "by_source", "left").join(model.join(scale, "group"), "group", "left")
    distance = F.when(~F.col("base_failed"), _distance(names) / F.col("scale"))
    back = [F.col("kept_text" if c == text_col else f"in_{c}").alias(c) for c in docs.columns
            if (keep_text or c != text_col) and c not in NEW_COLUMNS]
    return judged.withColumn("distance", distance).select(
        *back, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CHI2_ONE_IN_A_MILLION)).alias("kept"))
