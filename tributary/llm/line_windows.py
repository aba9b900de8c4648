"""Line dedup: passages of three or more lines that an earlier text already has.

Every three consecutive non-blank lines form a window, and windows overlap. A
window seen before, in an earlier document or earlier in the same one, marks
its lines; the marked lines of a document are merged and removed. Order is by
doc_id, then by place. Each removed line survives in the first place where its
window stands, or in that of another repeated window that covers it there. A window
that overlaps its own first place leaves the shared lines alone.

Lines are compared without the white space around them. A null text counts as
empty, and texts of under three non-blank lines stay as they are. Rows that repeat id
and text count as one row and come out alike. An empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.shared import stored, text_mark

LINES = 3
EDGES = " \t\r\x0b\x0c"


def line_windows(docs: DataFrame) -> DataFrame:
    """doc_id, mark, first and last line number and a 128-bit hash of every window."""
    rows = docs.select("doc_id", text_mark(F.col("text")).alias("mark"), F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n", -1), lambda s: F.btrim(s, F.lit(EDGES))).alias("lines"))
    filled = F.filter(F.transform("lines", lambda s, i: F.struct(i.alias("i"), s.alias("s"))), lambda x: x["s"] != "")
    rows = rows.select("doc_id", "mark", filled.alias("lines")).where(F.size("lines") >= LINES)
    at = F.sequence(F.lit(0), F.size("lines") - LINES)
    text = lambda k: [F.get("lines", k + j)["s"] for j in range(LINES)]
    windows = F.transform(at, lambda k: F.struct(
        F.get("lines", k)["i"].alias("first"), F.get("lines", k + LINES - 1)["i"].alias("last"),
        F.xxhash64(*text(k)).alias("h1"), F.xxhash64(F.lit(1), *text(k)).alias("h2")))
    return rows.select("doc_id", "mark", F.inline(windows))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id, text without repeated passages, n_lines and n_removed of every row."""
    windows = stored(line_windows(docs), "line-windows")
    place = F.struct("doc_id", "mark", "first", "last")
    origin = windows.groupBy("h1", "h2").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n"))
    later = windows.join(origin.where("n > 1").drop("n"), ["h1", "h2"]).where(place != F.col("origin"))
    same_text = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("mark") == F.col("origin.mark"))
    first = F.when(same_text, F.greatest("first", F.col("origin.last") + 1)).otherwise(F.col("first"))
    spans = later.groupBy("doc_id", "mark").agg(F.collect_list(F.struct(first.alias("first"), "last")).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("id"), F.col("mark").alias("span_mark"), F.array_distinct(F.flatten(
        F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))).alias("covered"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_mark(F.col("text")).alias("mark"))
    rows = rows.join(spans, rows.doc_id.eqNullSafe(spans.id) & (rows.mark == spans.span_mark), "left")
    rows = rows.select("doc_id", "text", "covered", F.split("text", "\n", -1).alias("lines"))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("covered"))
    rows = rows.select("doc_id", "text", "lines", "covered", F.when(F.col("covered").isNotNull(), stays).alias("stays"))
    kept = F.array_join(F.transform("stays", lambda i: F.get("lines", i)), "\n")
    return rows.select("doc_id", F.coalesce(kept, F.col("text")).alias("text"), F.size("lines").alias("n_lines"),
                       F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"))
