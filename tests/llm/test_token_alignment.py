"""Token alignment against a plain version over byte offsets."""

import hashlib
import random
from collections import Counter

from tokenizers import Tokenizer

from tributary.llm import token_alignment
from tributary.llm.jobs import tokenizer

TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "  two  blanks\n\nand lines\t", None, "", " ", "x" * 3000,
         "Ünïcödé 漢字 😀 <|endoftext|> </s>", "a ▁ mark", "cat", "é   odd", "the the the", "\x00 nul", "1234 5678,90"]


def plain(texts):
    """All figures from the overlap of byte ranges."""
    import sentencepiece

    a_model = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = token_alignment._byte_of()
    spans, links, out = [], Counter(), []
    for text in texts:
        found = []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            b = b_model.encode(text)
            for ids, spell in ((a, lambda i: bytes(byte_of[c] for c in a_model.id_to_token(i))),
                               (b, lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                                else b_model.id_to_piece(i).replace("▁", " ").encode())):
                at, side = 0, []
                for i in ids:
                    side.append((i, at, at + len(spell(i))))
                    at = side[-1][2]
                found.append((side, b"".join(map(spell, ids))))
        if not text or any(spelled != (" " + text).encode() for _, spelled in found):
            found = [([], b"")] * 2
        a, b = found[0][0], found[1][0]
        spans.append((a, b, [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]))
        links.update(spans[-1][2])
    most = Counter()
    for (_, y), n in links.items():
        most[y] = max(most[y], n)
    for a, b, pairs in spans:
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [f"{','.join(str(x[0]) for x in a if lo < x[2] <= hi)}|{','.join(str(y[0]) for y in b if lo < y[2] <= hi)}"
                  for lo, hi in zip([0, *ends], ends)]
        out.append((len(a), len(b), len(groups), len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return out


def test_alignment_matches_a_plain_version(spark):
    r = random.Random(3)
    words = ["".join(r.choice("aeioustrn") for _ in range(r.randint(1, 9))) for _ in range(80)]
    texts = TEXTS + [r.choice([" ", "\n", ". "]).join(r.choices(words, k=60)) for _ in range(30)]
    docs = spark.createDataFrame([(i if i else None, t, i, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, row int, pair string").repartition(3)
    want = plain(texts)
    for frequent, remembered in ((1 << 19, 400_000), (40, 50)):
        got = token_alignment.alignment(docs, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"), frequent, remembered)
        rows = {r.doc_id or 0: tuple(r)[1:] for r in got.collect()}
        assert [rows[i] for i in range(len(texts))] == want
    assert token_alignment.alignment(docs.limit(0), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")).count() == 0


def tokenizers():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as bpe, open(tokenizer("piece_bpe_32k.model"), "rb") as piece:
        return token_alignment.Tokenizers(bpe.read(), piece.read())


def test_a_word_is_tokenised_once():
    both, met = tokenizers(), []
    encode = both.encode
    both.encode = lambda words: met.extend(words) or encode(words)
    words = token_alignment.Words(both)
    words.numbered(["the cat sat", "the cat ran"])
    numbers, at = words.numbered(["ran the cat", "a ▁ mark", "sat"])
    assert met == ["the", "cat", "sat", "ran", "a", "▁", "mark"]
    assert numbers.tolist() == [3, 0, 1, 2] and at.tolist() == [0, 3, 3, 4]


def test_words_have_the_tokens_of_the_whole_text():
    both, r = tokenizers(), random.Random(5)
    for _ in range(3000):
        text = "".join(r.choices([" ", " ", "\n", "\t", "\u00a0", "\x1c", "\u2003", "a", "the", "'s", "7", ".", "é", "漢"], k=r.randint(1, 12)))
        [whole] = both.encode([text])
        parts = both.encode(both.words(text))
        assert [sum(side, []) for side in zip(*parts)] == list(whole), repr(text)
