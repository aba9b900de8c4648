"""Chat formatting: every participant's view of a conversation.

A dialogue of several speakers gives one training view per participant: that
speaker's turns become the assistant's and carry the loss, the others become
named users. System turns keep their role and are never trained on; a turn
whose speaker is null belongs to a user named "unknown", who gets no view.

A conversation is rendered whole. Only one of more than ``TURNS`` turns is cut
into parts of so many turns, each a sample of its own, so no row or group grows
with the number of rows under one id. Every later part begins with turns that are
repeated as context and not trained on: the last ``CONTEXT`` turns before it, and the
system turns of the first and of the latest earlier part that has any. A part gives a view
to those who speak in it, so the views grow with the turns, not with turns times speakers. Turns that repeat
exactly count once; different turns with one number are ordered by speaker and
text; turns without a number come first. A null text is an empty turn. Conversations without a named
speaker give no row, as does an empty table; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.shared import stored
from tributary.operators.ordering import number_rows

TURNS = 512
CONTEXT = 16
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """Text in which no marker can begin; ``unescaped`` restores it."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def in_parts(rows: DataFrame) -> DataFrame:
    """The distinct turns with ``part`` and ``repeated``, which marks a part's context.

    A part holds TURNS of a conversation's turns at most, besides its context.

    Only conversations that need a cut are sorted, all of them together.
    """
    whole = lambda df: df.withColumn("part", F.lit(0).cast("long")).withColumn("repeated", F.lit(False))
    sizes = rows.groupBy("conv_id").count().where(F.col("count") > TURNS)
    long = stored(sizes.select(F.col("conv_id").alias("long_id")), "long-conversations")
    if long.isEmpty():
        return whole(rows)
    is_long = rows.conv_id.eqNullSafe(long.long_id)
    order = [F.col(c) for c in ("conv_id", "turn", "speaker", "body")]
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = number_rows(rows.join(long, is_long, "left_semi"), order, tasks)
    first = placed.groupBy(F.col("conv_id").alias("long_id")).agg(F.min("seq").alias("first"))
    cut = placed.join(first, placed.conv_id.eqNullSafe(first.long_id)).select(
        *rows.columns, (F.col("seq") - F.col("first")).alias("place"))
    cut = stored(cut.withColumn("part", F.floor(F.col("place") / TURNS)), "cut-conversations")
    return whole(rows.join(long, is_long, "left_anti")).unionByName(
        cut.drop("place").withColumn("repeated", F.lit(False))).unionByName(_context(cut))


def _context(cut: DataFrame) -> DataFrame:
    """The turns that later parts repeat, each once in a part."""
    is_system = F.col("speaker").eqNullSafe("system")
    parts = cut.groupBy(F.col("conv_id").alias("conv"), F.col("part").alias("into")).agg(F.bool_or(is_system).alias("has"))
    earlier = Window.partitionBy("conv").orderBy("into").rowsBetween(Window.unboundedPreceding, -1)
    source = F.when(F.col("has"), F.col("into"))
    sources = parts.select("conv", "into", F.array(F.min(source).over(earlier), F.max(source).over(earlier)).alias("froms"))
    sources = sources.select("conv", "into", F.explode(F.array_distinct("froms")).alias("from")).where(F.col("from").isNotNull())
    system = cut.where(is_system).join(sources, cut.conv_id.eqNullSafe(sources.conv) & (cut.part == sources["from"]))
    latest = cut.where(F.col("place") % TURNS >= TURNS - CONTEXT).withColumn("into", F.col("part") + 1).join(
        parts.select("conv", F.col("into").alias("next")), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("into") == F.col("next")), "left_semi")
    columns = ["conv_id", "turn", "speaker", "body", F.col("into").alias("part"), F.lit(True).alias("repeated")]
    return system.select(*columns).union(latest.select(*columns)).distinct()


def perspective_views(turns: DataFrame) -> DataFrame:
    """conv_id, part, perspective, text, segments, n_turns and n_trained.

    ``turns`` has conv_id, turn, role and text. ``segments`` lists, in order,
    the length in characters of each stretch of ``text`` and whether the loss
    covers it; the lengths add up to the length of the text. ``n_turns`` does not
    count repeated turns.
    """
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").alias("speaker"),
        escaped(F.coalesce("text", F.lit(""))).alias("body")).distinct()
    samples = in_parts(rows).groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("turn", "speaker", "body", "repeated"))).alias("dialogue"))
    speaks = lambda t: ~t["repeated"] & t["speaker"].isNotNull() & (t["speaker"] != "system")
    views = samples.withColumn("perspective", F.explode(F.array_distinct(F.transform(F.filter("dialogue", speaks), lambda t: t["speaker"]))))
    own = lambda t: t["speaker"].eqNullSafe(F.col("perspective"))
    trained = lambda t: own(t) & ~t["repeated"]
    header = lambda t: F.when(own(t), F.lit("assistant")).when(
        t["speaker"] == "system", F.lit("system")).otherwise(
        F.concat(F.lit("user name="), escaped(F.coalesce(t["speaker"], F.lit("unknown")))))
    views = views.withColumn("stretches", F.flatten(F.transform("dialogue", lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), header(t), F.lit("\n")).alias("s"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["body"], F.lit(CLOSE)).alias("s"), trained(t).alias("trained")),
        F.struct(F.lit("\n").alias("s"), F.lit(False).alias("trained"))))))
    return views.select(
        "conv_id", "part", "perspective",
        F.array_join(F.transform("stretches", lambda x: x["s"]), "").alias("text"),
        F.transform("stretches", lambda x: F.struct(
            F.length(x["s"]).alias("length"), x["trained"].alias("trained"))).alias("segments"),
        F.size(F.filter("dialogue", lambda t: ~t["repeated"])).alias("n_turns"),
        F.size(F.filter("dialogue", trained)).alias("n_trained"))
