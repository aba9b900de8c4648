"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut a text at
different places. Where an A and a B token end at the same byte, the tokens up to
there form a group; an A and a B token whose bytes overlap are linked. Over the
corpus, the links of an id pair tell how well the two vocabularies' entries match.

Neither vocabulary joins a word to the blank that follows it, so a text's tokens are
those of its words, each taken with the blank before it. Words recur: a worker
tokenises and aligns each word once and remembers it. Texts are read twice, first
to count links, then to look them up; no tokens are stored.

Links are counted by id pair over all documents. Then each document looks up its
links: the most frequent pairs in a compact broadcast table of fixed size, all others
by a join on the pair.

Texts that are null, empty, or whose tokens do not spell them (a normaliser may drop
or change characters) have no tokens. Rows that repeat an id are counted each. An
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.segmentation import BLANK
from tributary.llm.shared import parts_of, stored

# How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FREQUENT = 1 << 19       # id pairs in the broadcast table
REMEMBERED = 250_000     # words that a worker remembers
SHIFT = 32               # an id pair is one number: A's id, then B's
LONG_GAP = re.compile(r" (?!\S)")
GAP = re.compile(r"(?<=\S) (?=\S)")


def _byte_of() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary, reversed."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokenizers:
    """Both vocabularies: encoders, and the bytes of every entry."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        model = json.loads(bpe_json)["model"]
        if json.loads(bpe_json).get("normalizer"):
            raise ValueError("the byte-level vocabulary must not normalise texts")
        byte_of = _byte_of()
        self.bytes_a: list[bytes] = [b""] * (max(model["vocab"].values()) + 1)
        ranks = {}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        entries = set(byte_of) | {a + b for a, b in merged}
        for entry, i in model["vocab"].items():
            if entry in entries:
                self.bytes_a[i] = bytes(map(byte_of.__getitem__, entry))
                ranks[self.bytes_a[i]] = i
        order = [model["vocab"][a + b] for a, b in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary must number its entries in the order of its merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace(BLANK, " ").encode() for i in range(self.b.vocab_size())]
        self.size_a, self.size_b = (np.array(list(map(len, x)), np.int64) for x in (self.bytes_a, self.bytes_b))
        # A piece that goes on after a blank ties words together; texts then stay whole.
        self.apart = not any(BLANK in self.b.id_to_piece(i).lstrip(BLANK) for i in range(self.b.vocab_size()))
        # Ids as text with what may follow them: A's with , or | and B's with , or ; or the end of a word.
        self.written = [f"{i}{after}" for n, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;\n"))
                        for i in range(n) for after in ends]

    def words(self, text: str) -> list[str]:
        """Parts of a text that are tokenised alike alone and in place. One blank before each is left out.

        Where white space meets white space, it stays in one part.
        """
        if not text or not self.apart:
            return [text] if text else []
        return GAP.split(text) if LONG_GAP.search(" " + text) else text.split(" ")

    def encode(self, words: list[str]) -> list[tuple[list[int], list[int]]]:
        """Token ids of each word by both; none where the tokens do not spell the word."""
        out = []
        for word, b in zip(words, self.b.encode(words, num_threads=1)):
            # A's tokens always spell the word: every byte is an entry, and nothing is normalised.
            right = b"".join(map(self.bytes_b.__getitem__, b)) == (" " + word).encode()
            out.append((self.a.encode_ordinary(" " + word), b) if right else ([], []))
        return out


class Words(dict):
    """Word -> its number; tokenises and aligns what it has not met.

    ``groups`` has each word's groups as text, ``counts`` its tokens by A and by B and its
    groups. Its links are a stretch of ``pairs``, as id pairs; ``sizes`` has the length of each stretch.
    """

    def __init__(self, tokenizers: Tokenizers):
        super().__init__()
        self.tokenizers = tokenizers
        self.forget()

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        self.counts = np.empty((3, 0), np.int64)
        self.pairs, self.sizes = np.empty(0, np.int64), np.empty(0, np.int64)

    def numbered(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, and each text's offset in them. Texts that their tokens do not spell have none."""
        words = list(map(self.tokenizers.words, texts))
        size = np.array(list(map(len, words)), np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, size.sum())
        if self.new:
            self._align(self.new)
            self.new = []
        odd = np.append(0, np.cumsum(self.sizes[numbers] == 0))
        at = np.append(0, np.cumsum(size))
        whole = odd[at[1:]] == odd[at[:-1]]
        return numbers[np.repeat(whole, size)], np.append(0, np.cumsum(size * whole))

    def _align(self, words: list[str]) -> None:
        """Groups and links of new words."""
        t = self.tokenizers
        sides = list(zip(*t.encode(words)))
        n_a, n_b = (np.array(list(map(len, side)), np.int64) for side in sides)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in zip(sides, (n_a, n_b)))
        # Both sides spell the same bytes, so ends count from the start of the first word.
        end_a, end_b = np.cumsum(t.size_a[a]), np.cumsum(t.size_b[b])
        ends = np.zeros(t.size_a[a].sum() + 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 2
        last_a, last_b = ends[end_a] == 3, ends[end_b] == 3     # tokens that end a group
        to_a, to_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        n_groups = np.diff(np.append(0, np.cumsum(last_a))[np.append(0, np.cumsum(n_a))])
        # Between two neighbouring ends of either side lie the shared bytes of one link.
        ends = ends[ends > 0]
        of_a, of_b = ends & 1, ends >> 1
        pairs = a[np.cumsum(of_a) - of_a] << SHIFT | b[np.cumsum(of_b) - of_b]
        self.pairs, self.sizes = np.append(self.pairs, pairs), np.append(self.sizes, n_a + n_b - n_groups)
        self.counts = np.append(self.counts, [n_a, n_b, n_groups], axis=1)
        # Each group's ids lie together, A's before B's.
        after_b = last_b.astype(np.int64)
        after_b[np.cumsum(n_b)[n_b > 0] - 1] = 2
        mixed = np.empty(len(a) + len(b), np.int64)
        mixed[np.arange(len(a)) + np.repeat(to_b[:-1], np.diff(to_a))] = 2 * a + last_a
        mixed[np.arange(len(b)) + np.repeat(to_a[1:], np.diff(to_b))] = 2 * len(t.bytes_a) + 3 * b + after_b
        text = iter("".join(map(t.written.__getitem__, mixed.tolist())).split("\n"))
        self.groups += [next(text) if n else "" for n in n_a.tolist()]


def _stretches(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each low up to its high."""
    size = high - low
    return np.repeat(high - np.cumsum(size), size) + np.arange(size.sum())


_WORKER: dict[int, Words] = {}


def worker_words(files: tuple[str, bytes]) -> Words:
    """The worker's words, which outlive a task: Spark reuses Python workers."""
    key = hash(files)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Words(Tokenizers(*files))
    return _WORKER[key]


def _linked_pairs(docs: DataFrame, files, remembered: int) -> DataFrame:
    """Id pairs with their links in a stretch of the table."""
    def run(batches):
        import pyarrow as pa

        words = worker_words(files.value)
        used = np.zeros(0, np.int64)

        def counted():
            times = np.repeat(np.pad(used, (0, len(words) - len(used))), words.sizes)
            found, which = np.unique(words.pairs[times > 0], return_inverse=True)
            links = np.bincount(which, times[times > 0], len(found)).astype(np.int64)
            for k in range(0, len(found), 1 << 17):
                yield pa.RecordBatch.from_arrays([pa.array(x[k:k + (1 << 17)]) for x in (found, links)], ["pair", "links"])

        for batch in batches:
            for part in parts_of(batch, 0):
                numbers, _ = words.numbered(part.column(0).to_pylist())
                used = np.pad(used, (0, len(words) - len(used))) + np.bincount(numbers, minlength=len(words))
                if len(words) > remembered:
                    yield from counted()
                    words.forget()
                    used = np.zeros(0, np.int64)
        yield from counted()

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "pair long, links long")


def _looked_up(docs: DataFrame, files, frequent, remembered: int) -> DataFrame:
    """Each document's figures from the frequent pairs, and ``rest``: its links of other pairs."""
    def run(batches):
        import pyarrow as pa

        words = worker_words(files.value)
        known, links, best = frequent.value
        figures = np.zeros((3, 0), np.int64)                # of each word: links of its pairs, best pairs, other pairs

        def among(pairs):
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            return at, known[at] == pairs

        for batch in batches:
            for part in parts_of(batch, 2):
                numbers, at = words.numbered(part.column(2).to_pylist())
                starts = np.append(0, np.cumsum(words.sizes))
                if len(words) > figures.shape[1]:
                    new = starts[figures.shape[1]:]
                    place, held = among(words.pairs[new[0]:])
                    values = np.stack([links[place] * held, best[place] & held, ~held]).astype(np.int64)
                    sums = np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0)))[:, new - new[0]]
                    figures = np.append(figures, np.diff(sums, axis=1), axis=1)
                of_words = np.concatenate([words.counts[:, numbers], figures[:, numbers]])
                total = np.pad(np.cumsum(of_words, axis=1), ((0, 0), (1, 0)))[:, at]
                n_a, n_b, groups, count_sum, n_best, other = np.diff(total, axis=1)
                rest = [[]] * len(part)
                for d in np.flatnonzero(other).tolist():
                    odd = numbers[at[d]:at[d + 1]]
                    odd = odd[figures[2, odd] > 0]
                    pairs = words.pairs[_stretches(starts[odd], starts[odd + 1])]
                    rest[d] = pairs[~among(pairs)[1]]
                text = list(map(words.groups.__getitem__, numbers.tolist()))
                hashes = [hashlib.sha256(";".join(text[k:l]).encode()).hexdigest() if l > k else "" for k, l in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), *map(pa.array, (n_a, n_b, groups, n_a + n_b - groups, n_best, count_sum)),
                     pa.array(hashes, pa.string()), pa.array(rest, pa.list_(pa.int64()))],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rest"])
                if len(words) > remembered:
                    words.forget()
                    figures = figures[:, :0]

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                "count_sum long, groups_sha256 string, rest array<long>")


def pair_counts(linked: DataFrame) -> DataFrame:
    """pair, links, and best: no other pair with the same B id has more links."""
    counts = linked.groupBy("pair").agg(F.sum("links").alias("links"))
    entry = F.col("pair").bitwiseAND((1 << SHIFT) - 1)
    counts = stored(counts.withColumn("b", entry), "id-pairs")
    top = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(top, "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def alignment(docs: DataFrame, bpe_path: str, piece_path: str, frequent: int = FREQUENT,
              remembered: int = REMEMBERED) -> DataFrame:
    """Tokens, groups and links of every row, and how common its links are in the corpus.

    n_best counts the links whose pair is the most linked of its B id; count_sum adds
    up their pairs' links; groups_sha256 hashes the groups as ``a1,a2|b1;a3|b2,b3``.
    """
    context = docs.sparkSession.sparkContext
    with open(bpe_path, encoding="utf-8") as bpe, open(piece_path, "rb") as piece:
        files = context.broadcast((bpe.read(), piece.read()))
    pairs = stored(pair_counts(_linked_pairs(docs, files, remembered)), "pair-counts")
    top = pairs.orderBy(F.desc("links"), "pair").limit(frequent).toArrow()
    order = np.argsort(top["pair"].to_numpy())
    table = [top[c].to_numpy()[order] for c in ("pair", "links", "best")]
    if not len(order):
        table = [np.array([-1]), np.array([0]), np.array([False])]
    found = _looked_up(docs, files, context.broadcast(table), remembered)
    # A document without other links meets a pair of its own, which no pair equals.
    rest = found.withColumn("pair", F.explode_outer("rest")).withColumn("pair", F.coalesce("pair", -1 - F.col("row")))
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    return rest.join(pairs, "pair", "left").groupBy("row").agg(
        *[F.any_value(c).alias(c) for c in ["doc_id", *figures]],
        (F.any_value("n_best") + F.count_if("best")).alias("n_best"),
        (F.any_value("count_sum") + F.coalesce(F.sum("links"), F.lit(0))).alias("count_sum"),
        F.any_value("groups_sha256").alias("groups_sha256")).drop("row")
