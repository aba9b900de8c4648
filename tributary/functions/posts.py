"""Post columns: term filters, hashtags, annotation domains and date text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms that mark a post as being about blood donation (matched whole and
# case-insensitively).
TRACKED_TERMS = ("blood", "plasma", "#blood", "#bloodrequired", "#BloodMatters",
                 "#BloodDrive", "#DonateBlood", "#Blood", "#NeedBlood")

# Substrings that mark a post as urgent (matched case-sensitively).
URGENCY_WORDS = ("urgent", "need", "emergency", "required")

# Hashtag whose posts feed the hashtag word count and the sequence log.
DEFAULT_HASHTAG = "#france"

_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_term_pattern(terms) -> str:
    """Regex matching any term, lower case, not inside a longer word.

    The character before and after a match must not be a letter, digit or
    underscore (or must be the start or end of the text).
    """
    uniq = sorted({t.lower() for t in terms}, key=lambda t: (-len(t), t))
    alternation = "|".join(re.escape(t) for t in uniq)
    return f"(?<!{_WORD_CHAR})(?:{alternation})(?!{_WORD_CHAR})"


def matches_any_term(text: Column | str, terms=TRACKED_TERMS) -> Column:
    """True when ``text``, compared case-insensitively, holds a whole term."""
    return F.lower(_col(text)).rlike(whole_term_pattern(terms))


def has_hashtag(text: Column | str, tag: str = DEFAULT_HASHTAG) -> Column:
    """True when ``text`` carries ``tag`` as a whole term, any case."""
    return matches_any_term(text, (tag,))


def contains_any(text: Column | str, needles=URGENCY_WORDS) -> Column:
    """Case-sensitive substring OR: 'needle' passes for 'need', 'Urgent' fails."""
    c = _col(text)
    cond = F.lit(False)
    for n in needles:
        cond = cond | c.contains(n)
    return cond


def hashtags(text: Column | str) -> Column:
    """Space-separated tokens that start with '#', in order, repeats kept."""
    return F.filter(F.split(_col(text), " ", -1), lambda w: w.startswith("#"))


def annotation_domains(annotations: Column | str) -> Column:
    """Distinct domain names, first appearance first, joined by ','; '' if none."""
    names = F.transform(_col(annotations), lambda a: a["domain"]["name"])
    kept = F.array_distinct(F.filter(names, lambda n: n.isNotNull()))
    return F.coalesce(F.array_join(kept, ","), F.lit(""))


def format_post_date(ts: Column | str) -> Column:
    """Java-style date text in UTC, e.g. 'Mon Mar 04 00:00:05 UTC 2024'.

    The instant is shifted to UTC wall-clock time first, so the text does not
    depend on the session time zone.
    """
    utc_wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.date_format(utc_wall, "EEE MMM dd HH:mm:ss 'UTC' yyyy")
