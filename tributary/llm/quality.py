"""Quality rules: robust outliers among text statistics, per language and source.

Every text is described by a few counts. Fixed rules reject what has too few
words or repeats itself. The rest is judged against its own language and
source: a minimum-covariance-determinant estimate finds the centre and spread
of the three quarters of texts that lie closest together, and a text is
rejected when its squared Mahalanobis distance from them is beyond
``MAX_DISTANCE``.

All of it is built-in column functions and aggregates. Groups are only ever
aggregated, never gathered, so a source with a third of all rows is no
special case. A language-source group of under ``MIN_ROWS`` texts is judged by the
estimate of its language over all sources. Where the language has too few texts as
well, distance rejects nothing.

A null text has no words and fails the fixed rules. Null languages and sources
form groups of their own. Repeated rows get the same verdict. An empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import BLANKS, rows_of, stored, text_mark, words_of

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED = 20        # per cent of words in repeated five-word windows
MIN_ROWS = 200
CORE = 0.75              # share of texts that the estimate rests on
STEPS = 4                # concentration steps; the determinant settles after two or three
MAX_DISTANCE = 40.0      # about the 1 - 4e-8 quantile of chi-squared with four degrees

# The vector judged by distance. Ratios are smoothed with PRIOR words' worth of
# ordinary text, so short texts are not outliers by chance, and each spread has
# a floor, so a group of near-identical texts does not reject its neighbours.
PRIOR = 50
FEATURES = ("word_length", "symbols", "dup_lines", "repeats")
FLOORS = {"word_length": 0.08, "symbols": 0.04, "dup_lines": 0.08, "repeats": 0.06}


def text_statistics(docs: DataFrame) -> DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of whole texts.

    Repeated words are those in five-word windows that the text holds twice or
    more, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", text.alias("text"), text_mark(F.col("text")).alias("mark"))
    lines = F.filter(F.split("text", "\n", -1), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id", "lang", "source", "mark",
        (F.length("text") - F.regexp_count("text", F.lit(BLANKS))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"),
        lines.alias("lines"))
    n = F.size("words")
    at = F.when(n >= WINDOW, F.sequence(F.lit(0), n - WINDOW)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(at, lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]))
    rows = rows.select(
        "doc_id", "lang", "source", "mark", "word_chars", "n_symbols",
        n.cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"), windows.alias("windows"))
    # Sorted by hash, equal windows lie side by side; their positions, sorted,
    # give the covered words without counting an overlap twice.
    has_repeat = F.size(F.array_distinct("windows")) < F.size("windows")
    pairs = F.array_sort(F.arrays_zip(F.col("windows").alias("h"), F.sequence(
        F.lit(0), F.size("windows") - 1).alias("i")))
    rows = rows.withColumn("sorted", F.when(has_repeat, pairs)).drop("windows")
    same = lambda k, j: F.get("sorted", k)["h"] == F.get("sorted", j)["h"]
    starts = F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda k: F.coalesce(
        same(k, k - 1), F.lit(False)) | F.coalesce(same(k, k + 1), F.lit(False)))
    rows = rows.withColumn("starts", F.when(F.col("sorted").isNotNull(), F.array_sort(
        F.transform(starts, lambda k: F.get("sorted", k)["i"])))).drop("sorted")
    covered = F.aggregate(
        F.zip_with(F.slice("starts", 2, F.greatest(F.size("starts"), F.lit(1))), F.col("starts"),
                   lambda after, here: F.least(F.coalesce(after - here, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, x: total + x)
    return rows.select("doc_id", "lang", "source", "mark", "n_words", "word_chars", "n_symbols",
                       "n_dup_lines", F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                       "n_lines")


def _features() -> dict[str, Column]:
    words = F.col("n_words") + PRIOR
    return {
        "word_length": F.log((F.col("word_chars") + 5.0 * PRIOR) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "dup_lines": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 5.0)),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _moments() -> list[Column]:
    """Mean of each feature and covariance of each pair, as partial aggregates."""
    means = [F.avg(f).alias(f"m_{f}") for f in FEATURES]
    return means + [F.covar_pop(f, g).alias(f"c_{f}_{g}")
                    for i, f in enumerate(FEATURES) for g in FEATURES[:i + 1]]


def _factored(model: DataFrame) -> DataFrame:
    """Cholesky factor ``l_*`` of each group's covariance, with the floors on its diagonal."""
    for i, f in enumerate(FEATURES):
        for j, g in enumerate(FEATURES[:i + 1]):
            inner = _total(F.col(f"l_{f}_{h}") * F.col(f"l_{g}_{h}") for h in FEATURES[:j])
            left = F.col(f"c_{f}_{g}") - inner
            model = model.withColumn(f"l_{f}_{g}", F.sqrt(F.greatest(left, F.lit(0.0)) + FLOORS[f] ** 2)
                                     if i == j else left / F.col(f"l_{g}_{g}"))
    return model.select("grp", *[c for c in model.columns if c[:2] in ("m_", "l_")])


def _total(terms) -> Column:
    return reduce(lambda a, b: a + b, terms, F.lit(0.0))


def squared_distance() -> Column:
    """Mahalanobis distance of a feature row joined to its model, by forward substitution."""
    solved: dict[str, Column] = {}
    for i, f in enumerate(FEATURES):
        inner = _total(F.col(f"l_{f}_{g}") * solved[g] for g in FEATURES[:i])
        solved[f] = (F.col(f) - F.col(f"m_{f}") - inner) / F.col(f"l_{f}_{f}")
    return _total(z * z for z in solved.values())


def robust_models(rows: DataFrame) -> DataFrame:
    """One minimum-covariance-determinant estimate per ``grp`` of the feature rows.

    Starts from the medians and the floors, then repeats concentration steps:
    take the CORE share of rows closest to the estimate and estimate again
    from them.
    """
    start = [F.percentile_approx(f, 0.5, 1000).alias(f"m_{f}") for f in FEATURES]
    flat = [F.lit(0.0).alias(f"c_{f}_{g}") for i, f in enumerate(FEATURES) for g in FEATURES[:i + 1]]
    model = rows.groupBy("grp").agg(*start).select("*", *flat)
    for step in range(STEPS):
        model = stored(_factored(model), f"quality-models-{step}")
        near = rows.join(model, "grp").select("grp", *FEATURES, squared_distance().alias("d"))
        edge = near.groupBy("grp").agg(F.percentile_approx("d", CORE, 1000).alias("edge"))
        model = (near.join(edge, "grp").where("d <= edge").groupBy("grp").agg(*_moments()))
    return stored(_factored(model), "quality-models")


def _groups(sound: DataFrame) -> DataFrame:
    """own, tongue and ``grp``, the estimate that judges each language-source group, or null."""
    sizes = sound.groupBy("own", "tongue").count()
    tongues = sizes.groupBy("tongue").agg(F.sum("count").alias("total"))
    return sizes.join(tongues, "tongue").select("own", "tongue", F.when(F.col("count") >= MIN_ROWS, F.col("own")).when(
        F.col("total") >= MIN_ROWS, F.col("tongue")).alias("grp"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts, base_failed and kept of every row, with its distance and ``mark``."""
    stats = stored(text_statistics(docs), "text-statistics")
    stats = stats.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                             | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    stats = stats.withColumns(_features())
    tongue = F.coalesce("lang", F.lit("\n"))
    own = F.concat_ws("\t", tongue, F.coalesce("source", F.lit("\n")))
    stats = stats.withColumn("own", own).withColumn("tongue", tongue)
    sound = stats.where("not base_failed")
    groups = stored(_groups(sound), "quality-groups")
    wide = groups.where("grp = tongue").select("tongue").distinct()
    feeds = groups.where("grp = own").select("own", "grp").union(
        groups.join(wide, "tongue").select("own", F.col("tongue").alias("grp")))
    models = robust_models(sound.join(feeds, "own").select("grp", *FEATURES))
    judged = stats.join(groups.select("own", "grp"), "own", "left").join(models, "grp", "left")
    judged = judged.withColumn("distance", squared_distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "distance", "mark")


def sound_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return rows_of(docs, quality_verdicts(docs).where("kept"))
