"""Conversation repair against a plain search over all edits."""

import hashlib
from functools import lru_cache

from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm.conversation_repair import Conversation, cheapest_edits, repaired_turns, structure_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(codes):
    """(cost, edits) by trying every edit of every prefix: least cost, then first in ASCII order."""
    @lru_cache(maxsize=None)
    def best(i, last, inserted=0):
        options = [(0, "")] if i == len(codes) and last in ("", "a") else []
        if inserted < 2:
            options += [(5 + c, "I" + e) for r in FOLLOWS[last] if r != "s" for c, e in [best(i, r, inserted + 1)]]
        if i < len(codes):
            code = codes[i]
            options.append((2 + best(i + 1, last)[0], "D" + best(i + 1, last)[1]))
            price = 5 * code.isupper()
            for r in FOLLOWS[last] if code != "-" else "":
                c, e = best(i + 1, r)
                if r == code.lower():
                    options.append((price + c, "K" + e))
                elif r != "s":
                    options.append((1 + price + c, "R" + e))
        return min(options, default=(10 ** 9, ""))
    return best(0, "")


@settings(max_examples=500, deadline=None)
@given(st.text("suaoSUAO-", max_size=14))
def test_cheapest_edits_match_a_plain_search(codes):
    assert cheapest_edits(codes) == plain_repair(codes)


# Made-up turns: initials of roles; capitals are texts that break off.
@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["ua" * 3, "au" * 3, "uaua", "u", "a", "s", "o", "A", "U"]), max_size=7))
def test_settled_parts_join_to_the_cheapest_whole(parts):
    codes = "".join(parts)
    c = Conversation()
    role = {"u": "user", "a": "assistant", "s": "system", "o": "other"}
    edits = [e for i, x in enumerate(codes) for e in c.read(i, role[x.lower()], f"Turn {i}" + "." * x.islower(), False)]
    edits += c.end()
    assert (c.cost, "".join(e[0] for e in edits)) == plain_repair(codes)
    assert "".join(e[1][0] for e in edits if e[1]) == "" or edits[-1][1] != "user"


def test_report_and_turns(spark):
    # Invented dialogues with missing, empty, repeated, cut and misattributed turns.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, 0, "user", "Hi."), (2, 3, "user", "Hi."), (2, 4, "assistant", "Well"),
        (3, 0, "assistant", " \n"), (None, None, None, None), (None, 1, "user", "Why?"),
        (4, 1, "user", "A."), (4, 2, "user", "B."), (5, 0, "user", "Long. " * 200_000), (5, 1, "assistant", "Yes."),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, edit int")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in structure_report(turns, ids).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.\nassistant:Hello.")),
        2: (2, 0, 1, 1, 1, 6, "DDD", sha("")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        None: (0, 1, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 0, 0, 1, 1, "KR", sha("user:A.\nassistant:B.")),
        5: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "Long. " * 200_000 + "\nassistant:Yes.")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    kept = [(r.place, r.edit, r.role, r.text) for r in repaired_turns(turns).where("conv_id = 4").orderBy("place").collect()]
    assert kept == [(1, "K", "user", "A."), (2, "R", "assistant", "B.")]
    assert structure_report(turns.limit(0)).count() == 0
    assert structure_report(turns.limit(0), ids).count() == 2
