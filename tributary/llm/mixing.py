"""Mixing sources to target weights by iterative proportional fitting.

Texts are counted, in words, by source, language and topic. Raking scales the
counts until each source, language and topic holds its target share of the
mixture. A document is then sampled with a probability in proportion to the
scaling of its cell, so the expected sample has the target shares.

Without given targets, shares are tempered: small sources, languages and topics
are raised and large ones lowered, by the marginals of the counts to the power
``TEMPER``. Such targets always agree with each other.

Topics are clusters of hashed word counts, fitted on all documents.

Null sources and languages are levels of their own. A document without words
belongs to a cell like any other and has weight but no tokens. Rows that repeat an id share its
fate. An empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import rows_of, stored, text_mark, words_of

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
TEMPER = 0.7
TOPICS = 8
TOPIC_FEATURES = 256
SHARE = 0.5              # share of all tokens that the sample holds
SWEEPS = 5               # between two looks at the change
MOST_SWEEPS = 500
CELLS = 100_000          # in one partition while raking
TOLERANCE = 1e-2         # largest relative change of a cell in the last sweep


def with_topics(docs: DataFrame) -> DataFrame:
    """doc_id, mark, n_tokens, source, lang and topic of every row."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import HashingTF, Normalizer

    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), name("source"), name("lang"),
                       words_of(F.lower("text")).alias("words"))
    counts = HashingTF(inputCol="words", outputCol="counts", numFeatures=TOPIC_FEATURES)
    scale = Normalizer(inputCol="counts", outputCol="features")
    featured = stored(scale.transform(counts.transform(rows)).select(
        "doc_id", "mark", F.size("words").alias("n_tokens"), "source", "lang", "features"), "topic-features")
    named = ["doc_id", "mark", "n_tokens", "source", "lang"]
    if featured.isEmpty():
        return featured.select(*named, F.lit("0").alias("topic"))
    model = KMeans(k=TOPICS, seed=7, maxIter=10, featuresCol="features", predictionCol="cluster").fit(featured.select("features"))
    return model.transform(featured).select(*named, F.col("cluster").cast("string").alias("topic"))


def tempered_targets(cells: DataFrame, power: float = TEMPER) -> dict[str, DataFrame]:
    """Target share of each level of each margin: (level, target)."""
    mass = cells.withColumn("mass", F.pow("tokens", F.lit(power)))
    total = mass.agg(F.sum("mass")).first()[0] or 1.0
    return {m: stored(mass.groupBy(F.col(m).alias("level")).agg((F.sum("mass") / total).alias("target")), f"target-{m}")
            for m in MARGINS}


def raked(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """The cells with ``weight``, their share of the mixture after raking.

    One sweep scales the cells to each margin in turn. The targets join the cells once
    and travel with them, so a sweep is three sums over windows. Up to CELLS cells
    are one partition and need no shuffle; more are distributed, so a margin may have
    any number of levels. Where sweeps still change something after MOST_SWEEPS, a
    warning says how much.
    """
    total, number = cells.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    fitted = cells.withColumn("weight", F.col("tokens") / (total or 1.0))
    for m in MARGINS:
        fitted = fitted.join(targets[m].select(F.col("level").alias(m), F.col("target").alias(f"target_{m}")), m)
    change, sweeps = 1.0, 0
    while change >= TOLERANCE and sweeps < MOST_SWEEPS:
        fitted = fitted.coalesce(1 + number // CELLS)
        for _ in range(SWEEPS):
            fitted = fitted.withColumn("before", F.col("weight"))
            for m in MARGINS:
                have = F.sum("weight").over(Window.partitionBy(m))
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"target_{m}") / have)
        sweeps += SWEEPS
        fitted = stored(fitted, "raking")
        change = fitted.agg(F.max(F.abs(F.col("weight") / F.col("before") - 1))).first()[0] or 0.0
    if change >= TOLERANCE:
        log.warning("cells still change by %.3g after %d raking sweeps", change, sweeps)
    return fitted.select(*cells.columns, "weight")


def sampling_rates(cells: DataFrame, share: float = SHARE) -> DataFrame:
    """The raked cells with ``rate``, the probability of each of their documents.

    Rates are in proportion to weight over tokens, and at most 1; their common
    scale makes the expected sample hold ``share`` of all tokens. Where a cell would
    need its documents more than once, it stays below its target.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1.0
    lift = F.col("weight") * total / F.col("tokens")
    scales = [share * 1.1 ** k for k in range(150)]
    held = cells.agg(*[(F.sum(F.col("tokens") * F.least(F.lit(1.0), lift * s)) / total).alias(f"s{k}")
                       for k, s in enumerate(scales)]).first()
    held = [h or 0.0 for h in held]
    k = next((k for k, h in enumerate(held) if h >= share), len(scales) - 1)
    scale = scales[k]
    if k and held[k] > held[k - 1]:
        scale = scales[k - 1] + (share - held[k - 1]) / (held[k] - held[k - 1]) * (scales[k] - scales[k - 1])
    return cells.withColumn("rate", F.least(F.lit(1.0), lift * scale))


def mixture(docs: DataFrame, targets: dict[str, DataFrame] | None = None, share: float = SHARE, seed: int = 1) -> DataFrame:
    """Every row with its cell, raked weight, sampling rate and whether it is sampled."""
    rows = stored(with_topics(docs), "mixing-rows")
    # One more token than counted, so that a cell without words has a weight too.
    cells = stored(rows.groupBy(*MARGINS).agg((F.sum("n_tokens") + 1).cast("double").alias("tokens")), "mixing-cells")
    rated = stored(sampling_rates(raked(cells, targets or tempered_targets(cells)), share), "mixing-rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 32)) / float(1 << 32)
    return rows.join(rated.select(*MARGINS, "weight", "rate"), list(MARGINS)).select(
        "doc_id", *MARGINS, "n_tokens", "weight", "rate", (draw < F.col("rate")).alias("sampled"), "mark")


def sampled_rows(docs: DataFrame) -> DataFrame:
    """The sampled rows of ``docs``, with all their columns."""
    return rows_of(docs, mixture(docs).where("sampled"))
