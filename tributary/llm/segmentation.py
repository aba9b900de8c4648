"""SentencePiece encoding with sampled segmentations, and lossless decoding.

A word can be cut into vocabulary pieces in many ways; the pieces that fit form
a lattice. Forward filtering sums the probability of all ways to reach each
place of the word, backward sampling then draws one way from the end to the
start. Draws depend only on the row's key and the place in its text, so a row
always gets the same segmentation, however the data is partitioned.

No piece spans a blank, so words are independent and each worker keeps the
filtered lattices of the words it has met; sampling runs over all words of a
block of texts at once. Characters outside the vocabulary are written as byte
pieces, and so is the mark that stands for a blank. Decoding gives the text
back exactly.

Unigram models bring log-probabilities. BPE models only rank their pieces, so
a piece's probability is taken to fall with its rank, as 1 / rank.

A null or empty text has no pieces. Every row gives one row; rows that repeat
id and text get equal segmentations, a null id counts as 0. Extra columns are
ignored.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
BLOCK = 1_000_000        # characters sampled at once
NODES = 4_000_000        # lattice nodes a worker remembers

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit finaliser: evenly spread bits from counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Vocabulary:
    """Pieces of a SentencePiece model: probabilities, bytes, and a tree of their characters."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        parsed = proto.ModelProto()
        parsed.ParseFromString(model)
        ranked = parsed.trainer_spec.model_type == 2  # BPE
        self.bytes_of: list[bytes] = []
        self.byte_ids = [0] * 256
        chance = []
        steps: dict[int, int] = {}  # tree node and character, in one number -> next node
        piece_at = {}
        for i, p in enumerate(parsed.pieces):
            raw = p.piece.replace(BLANK, " ").encode()
            if p.type == 6:  # one byte
                raw = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[raw[0]] = i
            elif p.type == 1:
                node = 0
                for c in p.piece:
                    node = steps.setdefault(node << 21 | ord(c), len(steps) + 1)
                piece_at[node] = i
            self.bytes_of.append(raw)
            chance.append(-math.log(i + 1) if ranked else p.score)
        self.chance = np.array(chance)
        self.steps = np.array(sorted(steps))
        self.next = np.array([steps[k] for k in self.steps.tolist()])
        self.piece_at = np.full(len(steps) + 1, -1, np.int32)
        self.piece_at[list(piece_at)] = list(piece_at.values())

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode()

    def matches(self, chars: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that fits into ``chars``; ``ends``: where each character's word ends."""
        start = np.arange(len(chars))
        node, at, found = np.zeros(len(chars), np.int64), start, []
        while len(start):
            key = node << 21 | chars[at]
            k = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
            fits = self.steps[k] == key
            start, at, node = start[fits], at[fits] + 1, self.next[k[fits]]
            piece = self.piece_at[node]
            whole = piece >= 0
            found.append((start[whole], at[whole], piece[whole]))
            inside = at < ends[start]
            start, at, node = start[inside], at[inside], node[inside]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (start, at, node)


class Lattices(dict):
    """Word -> end node of its filtered lattice.

    Node n has the edges first[n], first[n] + 1, ...: each leads back to node
    ``back`` with piece ``piece``; ``upto`` is the cumulative probability.
    Every word starts at a node without edges. A character outside the
    vocabulary is an edge with piece -1 - character, written out as bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.first, self.back, self.piece = (np.empty(0, np.int32) for _ in range(3))
        self.upto = np.empty(0, np.float32)

    def learn(self, new: list[str]) -> None:
        """Filter the lattices of new words, all at once."""
        v = self.vocabulary
        raw = [w if w[:1] == "\n" else " " + w for w in new]
        chars = np.frombuffer("".join(raw).encode("utf-32-le"), np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        ends = np.cumsum(sizes)
        starts = ends - sizes
        # Pieces are matched against the blank's mark for a leading blank, and never for a mark in the text.
        shown = np.where(chars == ord(BLANK), 0, chars)
        shown[starts[chars[starts] == 32]] = ord(BLANK)
        start, end, piece = v.matches(shown, np.repeat(ends, sizes))
        known = np.zeros(len(chars), bool)
        known[start[end == start + 1]] = True
        odd = np.flatnonzero(~known)
        start, end = np.concatenate([start, odd]), np.concatenate([end, odd + 1])
        chance = np.concatenate([v.chance[piece], np.full(len(odd), v.chance[-1])])
        piece = np.concatenate([piece, -1 - chars[odd]])
        # One node before each character and one after each word.
        word = np.repeat(np.arange(len(new)), sizes)
        to, back = end + word[start], start + word[start]
        place = end - starts[word[start]]
        order = np.lexsort((back, to, place))
        to, back, piece, chance, place = to[order], back[order], piece[order], chance[order], place[order]
        score = np.full(len(chars) + len(new), -np.inf)
        score[starts + np.arange(len(new))] = 0.0
        upto = np.empty(len(to))
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):  # place by place, for all words
            heads = np.flatnonzero(np.diff(to[a:b], prepend=-1))
            spans = np.diff(heads, append=b - a)
            total = chance[a:b] + score[back[a:b]]
            top = np.maximum.reduceat(total, heads)
            part = np.exp(total - np.repeat(top, spans))
            mass = np.add.reduceat(part, heads)
            score[to[a:b][heads]] = top + np.log(mass)
            run = np.cumsum(part)
            before = run[heads] - part[heads]
            upto[a:b] = (run - np.repeat(before, spans)) / np.repeat(mass, spans)
            upto[a:b][heads + spans - 1] = 2.0  # the last edge takes what rounding leaves
        first = np.full(len(score), -1, np.int64)
        heads = np.flatnonzero(np.diff(to, prepend=-1))
        first[to[heads]] = heads + len(self.back)
        base = len(self.first)
        self.update(zip(new, (ends + np.arange(len(new)) + base).tolist()))
        self.first = np.concatenate([self.first, first.astype(np.int32)])
        self.back = np.concatenate([self.back, (back + base).astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece.astype(np.int32)])
        self.upto = np.concatenate([self.upto, upto.astype(np.float32)])


def words(text: str) -> list[str]:
    """Parts of a text that no piece spans: blank-led words, and lines' first words."""
    return text.replace("\n", " \n").split(" ") if text else []


def sample_block(texts: list[str], keys: np.ndarray, lattices: Lattices) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all texts in one array, and the offsets of each text in it."""
    if len(lattices.first) > NODES:
        lattices.forget()
    parts = [words(t) for t in texts]
    sizes = np.array([len(p) for p in parts])
    if new := [w for w in set().union(*parts) if w not in lattices]:
        lattices.learn(new)
    ends = np.fromiter((lattices[w] for p in parts for w in p), np.int32, sizes.sum())
    place = np.arange(len(ends), dtype=np.uint64) - np.repeat(np.cumsum(sizes) - sizes, sizes).astype(np.uint64)
    seeds = _mixed(np.repeat(keys, sizes) + place * GOLDEN)
    live, edge, drawn = np.arange(len(ends), dtype=np.int32), lattices.first[ends], []
    while len(live):
        seeds = seeds + GOLDEN
        u = (_mixed(seeds) >> np.uint64(40)).astype(np.float32) * np.float32(2.0 ** -24)
        low = np.flatnonzero(u >= lattices.upto[edge])
        while len(low):
            edge[low] += 1
            low = low[u[low] >= lattices.upto[edge[low]]]
        drawn.append((live, lattices.piece[edge]))
        edge = lattices.first[lattices.back[edge]]
        more = edge >= 0
        live, edge, seeds = live[more], edge[more], seeds[more]
    lengths = np.zeros(len(ends), np.int64)
    for where, _ in drawn:
        lengths[where] += 1
    after = np.cumsum(lengths)
    ids = np.empty(after[-1] if len(after) else 0, np.int32)
    for step, (where, found) in enumerate(drawn):  # drawn from the last piece to the first
        ids[after[where] - 1 - step] = found
    at = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(sizes)])]
    return _spelled(ids, at, lattices.vocabulary)


def _spelled(ids: np.ndarray, at: np.ndarray, v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The same pieces with the characters outside the vocabulary as byte pieces."""
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids, at
    kinds, which = np.unique(-1 - ids[odd], return_inverse=True)
    coded = [[v.byte_ids[b] for b in chr(c).encode()] for c in kinds.tolist()]
    count = np.ones(len(ids), np.int64)
    count[odd] = np.array([len(c) for c in coded])[which]
    start = np.concatenate([[0], np.cumsum(count)])
    out = np.repeat(ids, count)
    for k in range(4):
        held = np.array([c[k] if k < len(c) else -1 for c in coded])[which]
        has = held >= 0
        out[start[odd[has]] + k] = held[has]
    return out, start[at]


_WORKER: dict[int, Lattices] = {}


def worker_lattices(model: bytes) -> Lattices:
    """The worker's lattices, which outlive a task: Spark reuses Python workers."""
    key = hash(model)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = Lattices(Vocabulary(model))
    return _WORKER[key]


def blocks(texts: list[str]):
    """Ranges of consecutive texts with about BLOCK characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BLOCK:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def sampled_pieces(docs: DataFrame, model_path: str, seed: int = 1) -> DataFrame:
    """doc_id, piece_ids, n_pieces and lossless (decoding gives the text back) of every row."""
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches):
        import pyarrow as pa

        lattices = worker_lattices(model.value)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            keys = batch.column(2).to_numpy().view(np.uint64)
            for a, b in blocks(texts):
                ids, at = sample_block(texts[a:b], keys[a:b], lattices)
                flat = ids.tolist()
                same = [lattices.vocabulary.decode(flat[i:j]) == t for t, i, j in zip(texts[a:b], at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)),
                     pa.array(np.diff(at).astype(np.int32)), pa.array(same)],
                    ["doc_id", "piece_ids", "n_pieces", "lossless"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id"), F.lit(0))).alias("key"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, piece_ids array<int>, n_pieces int, lossless boolean")
