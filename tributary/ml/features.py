"""Feature columns: numeric vectors and review n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Prefixes keep the three n-gram kinds apart in one vocabulary.
GRAM_KINDS = ("word1", "word2", "char3")

# White space collapsed before character 3-grams (the same class in Spark and
# in the Python scorer).
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"
WORD_RUN = "[\\p{L}\\p{Nd}]+"


def word_grams(lowered: Column) -> tuple[Column, Column]:
    """Word 1-grams and adjacent pairs joined by one space."""
    tokens = F.regexp_extract_all(lowered, F.lit(f"({WORD_RUN})"), 1)
    pairs = F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
                        lambda x, i: F.concat(tokens[i], F.lit(" "), x))
    return tokens, pairs


def char_trigrams(lowered: Column) -> Column:
    """All 3-character substrings after collapsing white-space runs and trimming."""
    squeezed = F.trim(F.regexp_replace(lowered, WHITE_SPACE + "+", " "))
    n = F.length(squeezed)
    return F.when(n >= 3, F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(squeezed, i, 3))
                  ).otherwise(F.array().cast("array<string>"))


def gram_arrays(text: Column) -> dict[str, Column]:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    w1, w2 = word_grams(lowered)
    return {"word1": w1, "word2": w2, "char3": char_trigrams(lowered)}


def text_grams(text: Column) -> Column:
    """One array of kind-prefixed grams ('word1:..', 'word2:..', 'char3:..')."""
    arrays = gram_arrays(text)

    def prefixer(kind):
        return lambda g: F.concat(F.lit(kind + ":"), g)
    return F.concat(*[F.transform(arrays[k], prefixer(k)) for k in GRAM_KINDS])


def ngram_counts(reviews: DataFrame, key: str = "review_id", text: str = "ReviewText") -> DataFrame:
    """One row per (key, kind, gram) with its number of occurrences."""
    arrays = gram_arrays(F.col(text))
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), arrays[k].alias("grams")) for k in GRAM_KINDS])
    per_kind = reviews.select(key, F.explode(kinds).alias("k")).select(key, "k.kind", F.explode("k.grams").alias("gram"))
    return per_kind.groupBy(key, "kind", "gram").agg(F.count(F.lit(1)).cast("int").alias("count"))


# Width of the hashed text features: whatever the corpus holds, the model has this many weights.
SLOTS = 1 << 16


def slots_sql(text: str, slots: int = SLOTS) -> str:
    """SQL for the hashed n-grams of the SQL expression ``text``, as numbers below ``slots``.

    The grams are those of :func:`text_grams`. Each goes to the slot its hash names,
    so there is no vocabulary to fit, and no gram is left out. Being SQL, it serves
    both the training rows and the body of a SQL function.
    """
    lowered = f"lower(coalesce({text}, ''))"
    words = f"regexp_extract_all({lowered}, r'({WORD_RUN})', 1)"
    squeezed = f"trim(regexp_replace({lowered}, r'[ \t\n\x0B\f\r]+', ' '))"
    return f"""transform(concat(
        transform({words}, w -> concat('word1:', w)),
        zip_with(slice({words}, 1, greatest(size({words}) - 1, 0)), slice({words}, 2, greatest(size({words}) - 1, 0)),
                 (v, w) -> concat('word2:', v, ' ', w)),
        transform(filter(sequence(0, greatest(length({squeezed}) - 2, 0)), i -> i > 0), i -> concat('char3:', substring({squeezed}, i, 3)))
    ), gram -> CAST(pmod(xxhash64(gram), {slots}) AS INT))"""
