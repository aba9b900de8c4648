"""Text columns: UTF-8 decoding and space tokenizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(body: Column | str) -> Column:
    """Decode a binary column as UTF-8, each invalid sequence becoming U+FFFD."""
    return F.make_valid_utf8(F.col(body).cast("string") if isinstance(body, str) else body.cast("string"))


def split_on_space(text: Column | str) -> Column:
    """Tokens between single U+0020 characters, every empty token kept.

    ``'a  b '`` gives ``['a', '', 'b', '']``; ``''`` gives ``['']``. Tabs and
    newlines stay inside tokens and case is kept.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.split(c, " ", -1)


def split_on_space_trimmed(text: Column | str) -> Column:
    """As :func:`split_on_space`, then drop every trailing empty token.

    This is how the JVM's ``String.split`` tokenizes: ``' a'`` gives
    ``['', 'a']``, ``'a b '`` gives ``['a', '', 'b']``, an empty line gives
    ``['']`` and a non-empty line of spaces gives no token.
    """
    c = F.col(text) if isinstance(text, str) else text
    stripped = F.regexp_replace(c, " +$", "")
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
