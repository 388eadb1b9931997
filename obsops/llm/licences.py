"""Finding licences in documents by their sentences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsops.llm.common import let, read_documents

# A sentence ends at a full stop, but for one after a single letter ("v. 2.0"), or at a
# line without letters and digits.  Sentences are compared in lower case, with runs of
# other characters than letters and digits as one space.  Line wraps, comment signs and
# quotes thus don't matter.  All entries are regular expressions that fit a part of a
# sentence, or its end with "$"; "license" also stands for "licence".
END = r"(?<![^\p{L}\p{N}]\p{L})[.!?]+(?=[^\p{L}\p{N}]|$)|\n[^\p{L}\p{N}\n]*(?=\n)"
# A word that each known sentence has.
CLUE = (r"(?i)licen[cs]e|permission|permitted|rights reserved|acknowledg|unencumbered|not evil|apache|bsd|gpl|gfdl|zlib"
        r"|cc0|creative commons|\b(?:mpl|epl|isc|cc)\b")

# What comes before a licence's name in a notice, unless the sentence denies it.
LEAD = (r"(?<!(?:\bnot|\bnever|\bnor|\blonger|\bcannot|n t) (?:yet |ever |officially |currently )?(?:be |been |being )?)"
        r"(?:(?:licensed|released|distributed|redistributed|published|available|provided|governed) "
        r"(?:to you )?(?:under|by) (?:the |an |a )?(?:terms (?:and conditions )?of (?:the |an |a )?)?"
        r"|licenses this file to you under the |spdx license identifier )")

_GNU = {"AGPL": ("affero general", "agpl", ("3",)), "LGPL": ("(?:lesser|library) general", "lgpl", ("2 1", "3", "2")),
        "GPL": ("general", "gpl", ("3", "2", "1"))}
_CREATIVE = {"BY-NC-SA": "attribution non ?commercial share ?alike", "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s",
             "BY-NC": "attribution non ?commercial", "BY-SA": "attribution share ?alike",
             "BY-ND": "attribution no ?deriv(?:ative)?s", "BY": "attribution"}


def _dotted(version: str) -> str:
    return version.replace(" ", ".") if " " in version else f"{version}.0"


def _names() -> dict[str, str]:
    """Licences and the names that notices give them; the first that fits counts."""
    names = {
        "Apache-2.0": r"apache(?: software)?(?: license)?(?: version)? (?:v ?)?2(?: 0)?",
        "MIT": r"(?:mit|expat|mit x11|mit expat)(?: open source| style)? license|(?<=identifier )mit",
        "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|three clause|new|modified|revised) bsd)(?: license)?",
        "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|two clause|simplified) bsd|freebsd)(?: license)?",
        "BSD": r"bsd(?: style)? license",
        "MPL-2.0": r"(?:mozilla public license|mpl)(?: version)? (?:v ?)?2 0",
        "GFDL": r"(?:gnu free documentation license|gfdl)",
        "EPL-2.0": r"(?:eclipse public license|epl)(?: version)? (?:v ?)?2 0",
        "EPL-1.0": r"(?:eclipse public license|epl)(?: version)? (?:v ?)?1 0",
        "BSL-1.0": r"boost software license|(?<=identifier )bsl 1 0",
        "ISC": r"isc license|(?<=identifier )isc",
        "Zlib": r"zlib(?: libpng)? license|(?<=identifier )zlib",
        "Unlicense": r"unlicense",
        "CC0-1.0": r"(?:cc0|creative commons (?:cc0|zero))(?: (?:v ?)?1 0)?",
    }
    for short, (kind, letters, versions) in _GNU.items():
        name = rf"(?:gnu {kind} public license|(?:gnu )?{letters})(?: {letters})?"
        names |= {f"{short}-{_dotted(v)}": rf"{name}(?: version| license version)? ?(?:v ?)?{v}" for v in versions}
        names[short] = name
    for short, name in _CREATIVE.items():
        either = rf"(?:cc {short.lower().replace('-', ' ')}|creative commons {name})"
        names |= {f"CC-{short}-{_dotted(v)}": rf"{either}(?: license)?(?: version)? (?:v ?)?{v}"
                  for v in ("4 0", "3 0", "2 5", "2 0", "1 0")}
    return names


def _sentences() -> dict[str, str]:
    """Sentences and titles of the licences' own texts and headers."""
    mit = (r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           r"documentation files the software to deal in the software without restriction including without limitation the "
           r"rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
           r"persons to whom the software is furnished to do so")
    isc = (r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
           r"granted")
    found = {
        "apache-terms": r"you may not use this file except in compliance with the license",
        "apache-address": r"https? www apache org licenses license 2 0",
        "apache-title": r"apache license version 2 0 january 2004",
        "mit-grant": rf"{mit} subject to the following conditions",
        "mit-0-grant": rf"{mit}$",
        "json-good": r"the software shall be used for good not evil",
        "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted "
                     r"provided that the following conditions are met",
        "bsd-advert": r"all advertising materials mentioning features or use of this software must display the following "
                      r"acknowledge?ment",
        "bsd-endorse": r"may be used to endorse or promote products derived from this software without specific prior "
                       r"written permission",
        "isc-grant": rf"{isc} provided that the above copyright notice and this permission notice appear in all copies",
        "0bsd-grant": rf"{isc}$",
        "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial "
                      r"applications and to alter it and redistribute it freely subject to the following restrictions",
        "bsl-title": r"boost software license version 1 0 august 17th 2003",
        "mpl-grant": r"this source code form is subject to the terms of the mozilla public license v 2 0",
        "mpl-title": r"^mozilla public license version 2 0$",
        "mpl1-grant": r"the contents of this file are subject to the mozilla public license version 1 1",
        "psf-title": r"python software foundation license version 2",
        "gfdl-title": r"gnu free documentation license version 1 \d (?:march 2000|november 2002|3 november 2008)",
        "epl2-title": r"^eclipse public license v 2 0$",
        "epl1-title": r"^eclipse public license v 1 0$",
        "unlicense-grant": r"this is free and unencumbered software released into the public domain",
        "cc0-title": r"cc0 1 0 universal",
        "reserved": r"all rights reserved",
    }
    dates = {"AGPL-3.0": "19 november 2007", "LGPL-3.0": "29 june 2007", "LGPL-2.1": "february 1999", "LGPL-2.0": "june 1991",
             "GPL-3.0": "29 june 2007", "GPL-2.0": "june 1991", "GPL-1.0": "february 1989"}
    for short, (kind, _, versions) in _GNU.items():
        grant = rf"modify it under the terms of (?:version \d )?(?:of )?(?:the )?gnu {kind} public license"
        by = "as published by the free software foundation"
        for v in versions:
            name = f"{short}-{_dotted(v)}"
            found[f"{name.lower()}-grant"] = rf"{grant} (?:version {v}(?: 0)? {by}|{by} (?:inc )?(?:either )?version {v})"
            found[f"{name.lower()}-title"] = rf"gnu {kind} public license version {v} {dates[name]}"
        found[f"{short.lower()}-grant"] = rf"{grant} {by}"
    for short, name in _CREATIVE.items():
        for v in ("4 0", "3 0"):
            found[f"cc-{short}-{_dotted(v)}-title".lower()] = (
                rf"(?:creative commons )?{name} {v} (?:international public license|unported creative commons)")
    return found


NAMES = _names()
SENTENCES = _sentences()


def _rules() -> list[tuple[str, list[str]]]:
    """Licence and the sentences that state it, in order.

    Rules are tried from the top; a sentence that a rule has used is gone for
    those below.  BSD texts differ by their conditions, and "All rights
    reserved" is a part of them.
    """
    bsd = {"BSD-4-Clause": ["bsd-grant", "bsd-advert", "bsd-endorse"], "BSD-3-Clause": ["bsd-grant", "bsd-endorse"],
           "BSD-2-Clause": ["bsd-grant"]}
    rules = [(name, [*start, *ids]) for name, ids in bsd.items() for start in (["reserved"], [])]
    rules += [("JSON", ["mit-grant", "json-good"]), ("Apache-2.0", ["apache-terms", "apache-address"])]
    own = {"apache": "Apache-2.0", "mit": "MIT", "mit-0": "MIT-0", "0bsd": "0BSD", "isc": "ISC", "zlib": "Zlib", "bsl": "BSL-1.0", "mpl": "MPL-2.0",
           "mpl1": "MPL-1.1", "psf": "PSF-2.0", "gfdl": "GFDL", "epl2": "EPL-2.0", "epl1": "EPL-1.0", "unlicense": "Unlicense", "cc0": "CC0-1.0"}
    spelt = own | {name.lower(): name for name in NAMES}
    rules += [(name, [f"{name.lower()}-notice"]) for name in NAMES]
    rules += [(spelt[x.rsplit("-", 1)[0]], [x]) for x in SENTENCES if x.endswith(("-grant", "-title")) and x != "bsd-grant"]
    return rules + [("All-Rights-Reserved", ["reserved"])]


RULES = _rules()


def _either(patterns) -> str:
    return "(?:" + "|".join(patterns) + ")"


def _spelt(pattern: str) -> str:
    return pattern.replace("license", "licen[cs]e")


def sentence_identifiers(sentence: Column) -> Column:
    """What a normalised sentence is known as: it may hold a licence's own sentence and several notices."""
    known = rf"(?<![^ ])(?:{_either(SENTENCES.values())}|{LEAD}{_either(NAMES.values())})(?![^ ])"

    def identifier(s: Column) -> Column:
        tests = [(x, rf"^(?:{p})$") for x, p in SENTENCES.items()]
        tests += [(f"{x.lower()}-notice", rf"^{LEAD}(?:{p})$") for x, p in NAMES.items()]
        return F.coalesce(*[F.when(s.rlike(_spelt(p)), F.lit(x)) for x, p in tests])

    return F.transform(F.regexp_extract_all(sentence, F.lit(_spelt(known)), F.lit(0)), identifier)


def known_sentences(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order."""
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{N}]+", " "))
    likely = F.filter(F.split(text, END), lambda s: s.rlike(CLUE))
    known = F.flatten(F.transform(likely, lambda s: let(plain(s), sentence_identifiers)))
    return F.when(text.rlike(CLUE), known).otherwise(F.array().cast("array<string>"))


def matched_licences(found: Column) -> Column:
    """Licences stated by a sequence of sentence identifiers, in the order of the rules."""
    rules = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{s}>" for s in ids)).alias("ids"))
                      for name, ids in RULES])
    start = F.struct(F.concat(F.lit(""), F.array_join(F.transform(found, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "")
                              ).alias("left"), F.array().cast("array<string>").alias("licences"))
    step = lambda acc, rule: F.when(
        F.contains(acc["left"], rule["ids"]),
        F.struct(F.replace(acc["left"], rule["ids"], F.lit("|")).alias("left"),
                 F.array_append(acc["licences"], rule["licence"]).alias("licences"))).otherwise(acc)
    return F.aggregate(rules, start, step, lambda acc: F.array_distinct(acc["licences"]))


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``sentences`` (identifiers in order) and ``licences`` of every document.

    Both are empty lists for null and empty texts and where no known sentence
    stands.  A sentence that stands several times is listed each time, its
    licence once.  Repeated rows are scanned alike; other columns are ignored.
    """
    found = docs.select("doc_id", let(F.coalesce("text", F.lit("")), known_sentences).alias("sentences"))
    return found.select("doc_id", "sentences", F.when(F.size("sentences") > 0, let(F.col("sentences"), matched_licences))
                        .otherwise(F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states."""
    return find_licences(read_documents(spark, data_dir))
