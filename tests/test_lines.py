"""Token jobs over line events against a plain-Python reading of the same table."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from tributary.functions import text as tf
from tributary.plans import lines


def python_lines(data_dir):
    t = pq.read_table(os.path.join(data_dir, "line_events.parquet"), columns=["event_id", "body"])
    return [(e, b.decode("utf-8", errors="replace")) for e, b in
            zip(t.column("event_id").to_pylist(), t.column("body").to_pylist())]


def trimmed(line):
    toks = line.split(" ")
    if line == "":
        return [""]
    while toks and toks[-1] == "":
        toks.pop()
    return toks


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_split_tokens(spark, data_dir):
    want = sorted((e, i + 1, w) for e, line in python_lines(data_dir) for i, w in enumerate(line.split(" ")))
    got = sorted(tuple(r) for r in lines.split_tokens(spark, data_dir).collect())
    assert got == want


def test_split_tokens_trimmed(spark, data_dir):
    want = sorted((e, i + 1, w) for e, line in python_lines(data_dir) for i, w in enumerate(trimmed(line)))
    got = sorted(tuple(r) for r in lines.split_tokens_trimmed(spark, data_dir).collect())
    assert got == want


def test_token_frequencies_and_top(spark, data_dir):
    counts = collections.Counter(w for _, line in python_lines(data_dir) for w in line.split(" "))
    got = {r.word: r["count"] for r in lines.token_frequencies(spark, data_dir).collect()}
    assert got == dict(counts)
    top = lines.approx_top_words(spark, data_dir).collect()
    nonempty = sorted(((c, w) for w, c in counts.items() if w), key=lambda x: (-x[0], x[1]))
    assert len(top) == min(20, len(nonempty))
    twentieth = nonempty[min(20, len(nonempty)) - 1][0]
    for r in top:
        assert abs(r.approx_count - counts[r.word]) <= 0.01 * counts[r.word]
        assert counts[r.word] >= twentieth * 0.99


def test_decode_replaces_bad_bytes(spark):
    # Made-up byte strings, some deliberately invalid UTF-8.
    bodies = [b"a\xffb", b"caf\xc3\xa9", b"\xe2\x82", b"", b"\xf0\x9f\x99\x8f ok", b"x\xc3"]
    df = spark.createDataFrame([(bytearray(b),) for b in bodies], "body binary")
    got = [r.v for r in df.select(tf.decode_utf8("body").alias("v")).collect()]
    assert got == [b.decode("utf-8", errors="replace") for b in bodies]


def test_tokenizers_on_edge_lines(spark):
    # Made-up lines covering spaces, tabs and empties.
    samples = ["a  b ", " a", " ", "", "x\ty", "A\nB c", "  "]
    df = spark.createDataFrame([(s,) for s in samples], "v string")
    rows = df.select(tf.split_on_space("v").alias("a"), tf.split_on_space_trimmed("v").alias("b")).collect()
    for s, r in zip(samples, rows):
        assert r.a == s.split(" ")
        assert r.b == trimmed(s)
