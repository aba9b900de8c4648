"""Licence scan: known licence sentences, read in order, name the licence.

A text is cut into sentences, each is normalised (lower case, punctuation gone)
and looked up among the sentences that licences are made of. The identifiers
found, in order, are matched against licence rules; a rule that matches uses up
its sentences, so longer rules stand before the shorter ones they contain.

Some sentences have open slots: who or what is licensed, the verb, the holder whose
name may not be used, and how a licence's name and version are written. These are
brought to one form before the look-up. A sentence that denies or doubts a licence
("is not licensed under", "if ... is") keeps its form, so it names none.

"All rights reserved" also stands above many licences, so it counts only where
no licence is found.

Texts are read twice: with line breaks as blanks, since licence texts are
wrapped, and line by line, since notices often stand on a line of their own.
All of it is one pass of column functions without a shuffle. Null and empty
texts have no licence; every row gives one row, very long texts are read whole, and
extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How notices name a licence, without "the", "license", "version", "gnu" and the like.
NAMES = {
    "MIT": ["mit", "expat"],
    "Apache-2.0": ["apache 2.0", "apache 2", "apache software 2.0"],
    "BSD-2-Clause": ["bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"],
    "BSD-3-Clause": ["bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "MPL-2.0": ["mozilla public 2.0", "mpl 2.0"],
    "EPL-2.0": ["eclipse public 2.0", "epl 2.0"],
    "EPL-1.0": ["eclipse public 1.0", "epl 1.0"],
    "EUPL-1.2": ["european union public 1.2", "eupl 1.2"],
    "BSL-1.0": ["boost software 1.0", "bsl 1.0"],
    "Artistic-2.0": ["artistic 2.0"],
    "ISC": ["isc"],
    "Zlib": ["zlib"],
    "Unlicense": ["unlicense"],
    "WTFPL": ["wtfpl"],
    "CC0-1.0": ["cc0 1.0", "cc0 1.0 universal", "cc0", "creative commons zero 1.0 universal"],
}
for _code, _words, _versions in (("GPL", "general public", "23"), ("LGPL", "lesser general public", "3"),
                                 ("AGPL", "affero general public", "3")):
    for _v in _versions:
        _spoken = [f"{name} {v}" for name in (_words, _code.lower()) for v in (_v, f"{_v}.0")] + [f"{_code.lower()}v{_v}"]
        NAMES[f"{_code}-{_v}.0"] = _spoken + [f"{name} only" for name in _spoken]
        NAMES[f"{_code}-{_v}.0-or-later"] = [f"{name} or later" for name in _spoken]
NAMES["LGPL-2.1"] = ["lesser general public 2.1", "lgpl 2.1", "lgpl 2.1 only"]
NAMES["LGPL-2.1-or-later"] = ["lesser general public 2.1 or later", "lgpl 2.1 or later"]
_PARTS = {"by": "attribution", "sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives"}
for _code in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
    for _v in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_code.replace(' ', '-').upper()}-{_v}"] = [
            f"cc {_code} {_v}", f"creative commons {' '.join(_PARTS[c] for c in _code.split())} {_v}"]

# Normalised sentence -> identifier.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "neither the name of the holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-name",
    "this program is free software": "gpl-free",
    "this library is free software": "lgpl-free",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "gpl3-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "gpl2-terms",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version": "agpl3-terms",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-published",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation": "lgpl-published",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation": "agpl-published",
    "either version 3 of the license or at your option any later version": "version-3-or-later",
    "either version 2 of the license or at your option any later version": "version-2-or-later",
    "either version 2.1 of the license or at your option any later version": "version-2.1-or-later",
    "this source code form is subject to the terms of the mozilla public license v. 2.0": "mpl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "the origin of this software must not be misrepresented": "zlib-origin",
    "altered source versions must be plainly marked as such and must not be misrepresented as being the original software": "zlib-altered",
    "this work is marked with cc0 1.0 universal": "cc0-mark",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "all rights reserved": "reserved",
    **{f"licensed under {spoken}": f"notice-{name}" for name, names in NAMES.items() for spoken in names},
}

RESERVED = "All-Rights-Reserved"

# Licence and the sentences that, one after another, declare it.
RULES = [
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("Apache-2.0", ["notice-Apache-2.0", "apache-compliance"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-terms"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl3-terms"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-published", "version-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-published", "version-2-or-later"]),
    ("AGPL-3.0-or-later", ["gpl-free", "agpl-published", "version-3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-free", "lgpl-published", "version-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-published", "version-2.1-or-later"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("ISC", ["isc-grant"]),
    ("Zlib", ["zlib-origin", "zlib-altered"]),
    ("CC0-1.0", ["cc0-mark"]),
    ("Unlicense", ["unlicense-notice"]),
    *[(name, [f"notice-{name}"]) for name in NAMES],
    (RESERVED, ["reserved"]),
]

# Every known sentence holds one of these, so other texts need no look-up. Their
# words may stand apart by whatever a sentence may have between words.
CUES = "(?i)" + "|".join(cue.replace(" ", r"[^\p{L}\p{N}]+") for cue in (
    "licen[cs]e", "(?:released|distributed|published|available|provided|offered|covered) (?:to you )?under", "copyright notice",
    "this software", "free software", "original software", "source and binary", "marked with cc0", "public domain", "rights reserved"))

# The reservation often ends a copyright line without a full stop before it; "v. 2.0" ends nothing.
SENTENCE_END = r"(?<!\bv)[.!?;:]+(?=\s|$)|(?=\ball\s+rights\s+reserved\b)"

# Open slots of licence sentences, and the form that all ways to fill them are given.
SLOTS = [
    (r"\blicence", "license"),
    # "This file is released under the terms of the ..."; up to twelve words may say what is licensed.
    (r"^(?:(?:(?!(?:not|never|no|if|unless|was|were|formerly|previously)\b)[^ ]+ ){1,12}?(?:is|are) )?(?:also |dual |made |freely |hereby )*"
     r"(?:licensed|released|distributed|published|available|provided|offered|covered) (?:to you )?under (?:the )?(?:terms (?:and conditions )?of )?"
     r"(?:the |an? )?", "licensed under "),
    (r"^neither the names? of .{1,300}? nor the names of (?:its|their|any|other|the) ?(?:other )?contributors may|"
     r"^the names? of .{1,300}? may not", "neither the name of the holder nor the names of its contributors may"),
]
# Within a notice: what follows the licence's name, and words that some leave out.
NOTICE_SLOTS = [
    (r" (?:which (?:is available|accompanies)|see|found in|available at|http) .*$| the license$", ""),
    (r"\bor (?:at your option )?(?:any )?(?:later|newer)(?: version)?$", "or later"),
    (r" (?:the|license|version|gnu|international|unported|v\.?(?= ?\d))(?= |\d|$)", " "),
    (r" v\.? ?(?=\d)| {2,}", " "),
    (r" +$", ""),
]


def _filled(sentence: Column, slots: list[tuple[str, str]]) -> Column:
    """A normalised sentence with its open slots filled alike."""
    for pattern, form in slots:
        sentence = F.regexp_replace(sentence, pattern, form)
    return sentence


def _sentence_ids(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    cut = F.regexp_replace(F.lower(text), ends, "\u0001")
    plain = F.regexp_replace(cut, r"[^\p{L}\p{N}.\x01]+", " ")
    # A tag such as "SPDX-License-Identifier: MIT" is a notice in two pieces.
    plain = F.regexp_replace(plain, r"(?:^|(?<=\x01)) ?(?:spdx license identifier|license) ?\x01+ ?(?=[^\x01]{1,40}(?:\x01|$))(?!this |all |[^\x01]* under )",
                             "licensed under ")
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    sentences = F.filter(F.transform(F.split(plain, "\u0001"), lambda s: F.btrim(s, F.lit(" ."))), lambda s: s.rlike(CUES))
    sentences = F.transform(sentences, lambda s: _filled(s, SLOTS))
    sentences = F.transform(sentences, lambda s: F.when(s.startswith("licensed under "), _filled(s, NOTICE_SLOTS)).otherwise(s))
    ids = F.transform(sentences, lambda s: F.element_at(known, s))
    return F.filter(ids, lambda i: i.isNotNull())


def _licences(ids: Column) -> Column:
    """Licences whose rules match the identifiers, each rule using up what it matched."""
    wrap = lambda names: "".join(f"<{n}>" for n in names)
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(wrap(needs)).alias("needs"))
                      for name, needs in RULES])
    start = F.struct(F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("rest"),
                     F.array().cast("array<string>").alias("found"))
    step = lambda state, rule: F.struct(
        F.replace(state["rest"], rule["needs"], F.lit("|")).alias("rest"),
        F.when(F.contains(state["rest"], rule["needs"]), F.array_append(state["found"], rule["name"]))
        .otherwise(state["found"]).alias("found"))
    return F.aggregate(rules, start, step, lambda state: state["found"])


def licence_scan(docs: DataFrame) -> DataFrame:
    """doc_id, licences and the identifiers of the licence sentences of every row."""
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<string>")
    cued = text.rlike(CUES)
    read = docs.select(
        "doc_id", F.when(cued, _sentence_ids(text, SENTENCE_END + r"|\n\s*\n")).otherwise(none).alias("flowing"),
        F.when(cued, _sentence_ids(text, SENTENCE_END + r"|\n")).otherwise(none).alias("by_line"))
    found = F.array_union(_licences(F.col("flowing")), _licences(F.col("by_line")))
    granted = F.filter(found, lambda name: name != RESERVED)
    return read.select("doc_id", F.when(F.size(granted) > 0, granted).otherwise(found).alias("licences"),
                       F.when(F.size("flowing") >= F.size("by_line"), F.col("flowing"))
                       .otherwise(F.col("by_line")).alias("sentences"))
