"""Licences named in documents, recognised sentence by sentence.

Wrapped lines are joined into sentences, which are normalised and searched for
known licence wording, whatever stands before and after it; ordered rules over
the sequence of such wording then say which licence a document carries.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDER = r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )\b(?:released|licensed|distributed|available) under (?:the terms of )?(?:an? |the )?"
VERSION = r" ?(?:version |v ?)?"
# Names of licences, as they stand after "licensed under" or in a line that identifies a file's licence. Like all
# patterns here they read lower-case words joined by one space; where two begin together, the first counts.
NAMED = {
    "MIT": r"mit(?: license\b| or\b| and\b| ?$)",
    "Apache-2.0": r"apache(?: software)?(?: license)?" + VERSION + r"2(?: 0)?\b",
    "GPL-3.0": r"(?:gnu )?(?:general public license|gpl)" + VERSION + r"3\b",
    "GPL-2.0": r"(?:gnu )?(?:general public license|gpl)" + VERSION + r"2\b",
    "LGPL-3.0": r"(?:gnu )?(?:lesser general public license|lgpl)" + VERSION + r"3\b",
    "LGPL-2.1": r"(?:gnu )?(?:lesser general public license|lgpl)" + VERSION + r"2 1\b",
    "AGPL-3.0": r"(?:gnu )?(?:affero general public license|agpl)" + VERSION + r"3\b",
    "MPL-2.0": r"(?:mozilla public license|mpl)" + VERSION + r"2(?: 0)?\b",
    "ISC": r"isc(?: license\b| or\b| and\b| ?$)",
    "BSL-1.0": r"(?:boost software license|bsl 1 0)\b",
    "Unlicense": r"unlicense\b",
    "BSD-4-Clause": r"(?:bsd 4 clause|4 clause bsd|original bsd)\b",
    "BSD-3-Clause": r"(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "BSD-2-Clause": r"(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "CC-BY-NC-4.0": r"(?:cc by nc|creative commons attribution noncommercial) 4 0\b",
    "CC-BY-SA-4.0": r"(?:cc by sa|creative commons attribution sharealike) 4 0\b",
    "CC-BY-4.0": r"(?:cc by|creative commons attribution) 4 0\b",
}
FREE = r"\bfree software you can redistribute it and or modify it under the terms of the gnu "
PUBLISHED = r"(?: as published by the free software foundation)?(?: either)? version"
# Wording of the licence texts themselves and of their standard notices.
SENTENCES = {
    "mit-grant": r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software\b",
    "notice-kept": r"\bthe above copyright notice and this permission notice shall be included in all copies\b",
    "as-is": r"\bsoftware is provided as is\b",
    "apache-limits": r"\byou may not use this file except in compliance with the license\b",
    "apache-title": r"\bapache license version 2 0 january 2004\b",
    "gpl-3-title": r"\bgnu general public license version 3 29 june 2007\b",
    "gpl-2-title": r"\bgnu general public license version 2 june 1991\b",
    "lgpl-3-title": r"\bgnu lesser general public license version 3 29 june 2007\b",
    "lgpl-2-title": r"\bgnu lesser general public license version 2 1 february 1999\b",
    "agpl-3-title": r"\bgnu affero general public license version 3 19 november 2007\b",
    "gpl-3-free": FREE + "general public license" + PUBLISHED + r" 3\b",
    "gpl-2-free": FREE + "general public license" + PUBLISHED + r" 2\b",
    "gpl-free": FREE + r"general public license\b",
    "lgpl-3-free": FREE + "lesser general public license" + PUBLISHED + r" 3\b",
    "lgpl-2-free": FREE + "lesser general public license" + PUBLISHED + r" 2 1\b",
    "agpl-3-free": FREE + "affero general public license" + PUBLISHED + r" 3\b",
    "mpl-notice": r"\bthis source code form is subject to the terms of the mozilla public license\b",
    "mpl-title": r"^ ?mozilla public license version 2 0\b",
    "isc-grant": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice\b",
    "boost-grant": r"\bpermission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation\b",
    "boost-title": r"^ ?boost software license version 1 0\b",
    "unlicense": r"\bthis is free and unencumbered software released into the public domain\b",
    "bsd-grant": r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    "bsd-source": r"\bredistributions of source code must retain the above copyright notice\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce the above copyright notice\b",
    "bsd-adverts": r"\ball advertising materials mentioning features or use of this software must display the following acknowledge?ment\b",
    "bsd-names": r"\bmay (?:not )?be used to endorse or promote products\b",
}
# Sequences of sentences and the licence that they stand for; the longest rule comes first.
RULES = [
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "notice-kept", "as-is"), "MIT"),
    (("Apache-2.0", "apache-limits"), "Apache-2.0"),
    (("mit-grant",), "MIT"), (("apache-title",), "Apache-2.0"),
    (("gpl-3-title",), "GPL-3.0"), (("gpl-2-title",), "GPL-2.0"),
    (("gpl-3-free",), "GPL-3.0"), (("gpl-2-free",), "GPL-2.0"), (("gpl-free",), "GPL"),
    (("lgpl-3-title",), "LGPL-3.0"), (("lgpl-2-title",), "LGPL-2.1"), (("agpl-3-title",), "AGPL-3.0"),
    (("lgpl-3-free",), "LGPL-3.0"), (("lgpl-2-free",), "LGPL-2.1"), (("agpl-3-free",), "AGPL-3.0"),
    (("mpl-notice",), "MPL-2.0"), (("mpl-title",), "MPL-2.0"), (("isc-grant",), "ISC"),
    (("boost-grant",), "BSL-1.0"), (("boost-title",), "BSL-1.0"), (("unlicense",), "Unlicense"),
    *[((name,), name) for name in NAMED],
]
NAMES = [*SENTENCES, *NAMED]
ANY_NAME = "|".join(f"({pattern})" for pattern in NAMED.values())
KNOWN = re.compile("|".join(f"({pattern})" for pattern in SENTENCES.values()) + f"|{UNDER}(?:{ANY_NAME})")
IDENTIFIED = re.compile(rf"\b(?:{ANY_NAME})")
HINT = re.compile(r"licen[sc]|permission|redistribut|endorse|software|(?:released|distributed|available)\s+under")
# A line that identifies a file's licence is a sentence of its own.
IDENTIFIER = re.compile(r"spdx-license-identifier:[^\n]*")
# Sentences end at full stops and at lines without words; a single line break only wraps them.
BREAK = re.compile(r"(?<=[.!?])\s+|\n[^\w\n]*\n")
PUNCTUATION = re.compile(r"[\W_]+")


def wording(sentence: str) -> list[str]:
    """The known wording of a lower-case sentence, in order."""
    plain = PUNCTUATION.sub(" ", sentence).replace("licence", "license")
    if IDENTIFIER.match(sentence.lstrip()):
        return [list(NAMED)[m.lastindex - 1] for m in IDENTIFIED.finditer(plain)]
    return [NAMES[m.lastindex - 1] for m in KNOWN.finditer(plain)]


def licenses_of(text: str | None) -> list[str]:
    """The licences of a text in order of appearance, each once."""
    lowered = (text or "").lower()
    if not HINT.search(lowered):
        return []
    sentences = BREAK.split(IDENTIFIER.sub(r"\n\n\g<0>\n\n", lowered))
    names = [name for sentence in sentences if HINT.search(sentence) for name in wording(sentence)]
    out, at = [], 0
    while at < len(names):
        size, license_id = next(((len(r), i) for r, i in RULES if tuple(names[at : at + len(r)]) == r), (1, None))
        if license_id and license_id not in out:
            out.append(license_id)
        at += size
    return out


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, licenses), one row for each, repeated ones too.

    NULL, empty and unlicensed texts have an empty list.
    """

    @F.pandas_udf("array<string>")
    def named(texts: pd.Series) -> pd.Series:
        return pd.Series([licenses_of(t) for t in texts], dtype=object)

    return docs.select("doc_id", named("text").alias("licenses"))
