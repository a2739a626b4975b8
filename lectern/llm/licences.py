"""Licence notices, recognised sentence by sentence.

Texts are cut into paragraphs and these into sentences, across line breaks, as
notices are usually wrapped; a sentence that is not known is tried again from each
of its lines, as headings have no stop.
Known licence sentences have
identifiers; the identifiers found in a document, in order, are matched with
ordered rules, and each rule that fits names a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

THIS = r"((this|the) (file|work|software|code|program|project|library|package|repository|module|text) is )?"
# The usual notice of the GPL and its sisters; some write it as one sentence, some with semicolons.
FREE, AFFERO, LESSER = (
    r"(.* is free software )?you can redistribute it and or modify it under the terms of the gnu " + name + r"general public licen[sc]e"
    r"( as published by the free software foundation)?" for name in ("", "affero ", "(lesser|library) "))
# Known sentences: identifier and normalised wording as a pattern (lower case, single blanks, no punctuation).
SENTENCES = (
    ("apache2", THIS + r"licensed under the apache licen[sc]e version 2( 0)?( the licen[sc]e)?"),
    ("apache2-limit", r"you may not use this (file|work|software) except in compliance with the licen[sc]e"),
    ("mit", THIS + r"(released|licensed|distributed|available) under the (terms of the )?mit licen[sc]e"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy .*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies .*"),
    ("gpl", THIS + r"licensed under the gnu general public licen[sc]e version 3( 0)?"),
    ("gpl-free-3-later", FREE + r" (either )?version 3( 0)?( of the licen[sc]e)? or (at your option )?any later version"),
    ("gpl-free-2-later", FREE + r" (either )?version 2( 0)?( of the licen[sc]e)? or (at your option )?any later version"),
    ("gpl-free-3", FREE + r" version 3\b.*"),
    ("gpl-free-2", FREE + r" version 2\b.*"),
    ("gpl-free", FREE + r"( .*)?"),
    ("agpl-free-3-later", AFFERO + r" (either )?version 3( 0)?( of the licen[sc]e)? or (at your option )?any later version"),
    ("agpl-free", AFFERO + r"( .*)?"),
    ("agpl", THIS + r"licensed under the gnu affero general public licen[sc]e version 3( 0)?"),
    ("lgpl-free-3-later", LESSER + r" (either )?version 3( 0)?( of the licen[sc]e)? or (at your option )?any later version"),
    ("lgpl-free-2-1-later", LESSER + r" (either )?version 2 1( of the licen[sc]e)? or (at your option )?any later version"),
    ("lgpl-free", LESSER + r"( .*)?"),
    ("lgpl", THIS + r"licensed under the gnu lesser general public licen[sc]e version 3( 0)?"),
    ("gpl-2-1-later", r"either version 2 1( of the licen[sc]e)? or (at your option )?any later version"),
    ("gpl-later", r"either version 3( of the licen[sc]e)? or (at your option )?any later version"),
    ("gpl-2-later", r"either version 2( of the licen[sc]e)? or (at your option )?any later version"),
    ("cc-by-nc", THIS + r"licensed under (a )?(cc by nc|creative commons attribution noncommercial) 4 0.*"),
    ("cc-by-sa", THIS + r"licensed under (a )?(cc by sa|creative commons attribution sharealike) 4 0.*"),
    ("cc-by", THIS + r"licensed under (a )?(cc by|creative commons attribution) 4 0( international)?( licen[sc]e)?"),
    ("bsd-use", r"redistribution and use in source and binary forms with or without modification are permitted .*"),
    ("bsd-name", r"neither the name of .* may be used to endorse or promote products .*"),
    # The stop in "v. 2.0" ends the sentence; only version 2.0 has this wording.
    ("mpl", r"this source code form is subject to the terms of the mozilla public licen[sc]e( v(ersion)?)?( 2 0)?"),
    ("mpl-under", THIS + r"licensed under the mozilla public licen[sc]e version 2( 0)?"),
    ("isc", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"
            r" provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd", r"permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", r"(distributed|licensed) under the boost software licen[sc]e version 1 0"),
    ("cc0", r"to the extent possible under law .* waived all copyright and related or neighbou?ring rights to .*"),
    ("cc0-under", THIS + r"(licensed under|released under|dedicated to the public domain under) (the )?(cc0|creative commons zero)( 1 0)?( universal)?( licen[sc]e)?"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("reserved", r"all rights reserved"),
)
# Ordered rules: licence, and the identifiers that must follow each other (others may stand between).
# The first rule that uses a sentence takes it; later rules see only what is left.
RULES = (
    ("Apache-2.0", ("apache2", "apache2-limit")),
    ("Apache-2.0", ("apache2",)),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT", ("mit",)),
    ("AGPL-3.0-or-later", ("agpl-free-3-later",)),
    ("AGPL-3.0-or-later", ("agpl-free", "gpl-later")),
    # Without a version, any published one may be chosen.
    ("AGPL-1.0-or-later", ("agpl-free",)),
    ("AGPL-3.0", ("agpl",)),
    ("LGPL-3.0-or-later", ("lgpl-free-3-later",)),
    ("LGPL-2.1-or-later", ("lgpl-free-2-1-later",)),
    ("LGPL-2.1-or-later", ("lgpl-free", "gpl-2-1-later")),
    ("LGPL-3.0-or-later", ("lgpl-free", "gpl-later")),
    ("LGPL-2.0-or-later", ("lgpl-free",)),
    ("LGPL-3.0", ("lgpl",)),
    ("GPL-3.0-or-later", ("gpl-free-3-later",)),
    ("GPL-2.0-or-later", ("gpl-free-2-later",)),
    ("GPL-3.0", ("gpl-free-3",)),
    ("GPL-2.0", ("gpl-free-2",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-later")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2-later")),
    ("GPL-1.0-or-later", ("gpl-free",)),
    ("GPL-3.0", ("gpl",)),
    ("BSD-3-Clause", ("bsd-use", "bsd-name")),
    ("BSD-2-Clause", ("bsd-use",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("MPL-2.0", ("mpl",)),
    ("MPL-2.0", ("mpl-under",)),
    ("ISC", ("isc",)),
    ("0BSD", ("0bsd",)),
    ("BSL-1.0", ("boost",)),
    ("CC0-1.0", ("cc0",)),
    ("CC0-1.0", ("cc0-under",)),
    ("Unlicense", ("unlicense",)),
    ("LicenseRef-all-rights-reserved", ("reserved",)),
)
# Words of which every known sentence holds one: others are not normalised.
CUES = r"(?i)licen[sc]ed|licen[sc]e|permission|copyright|redistribut|endorse|rights\s+reserved|any\s+later\s+version|unencumbered|public\s+domain"
# Comment marks at the begin of a line.
MARKS = r"(?m)^[ \t]*(?:(?:[/*#;%!>|]+|--+|<!--|(?:rem|REM|dnl)\b)[ \t]*)+"
# Known sentences take fewer lines than this.
NOTICE_LINES = 16
# A sentence ends at an empty line or at a stop before white space.
SENTENCE_END = r"\r?\n[ \t\r]*\n\s*|(?<=[.!?;])\s+"


def normalise(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits as single blanks."""
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def sentence_id(sentence: Column) -> Column:
    """The identifier of a normalised sentence, or null."""
    found = F.lit(None).cast("string")
    for name, pattern in reversed(SENTENCES):
        found = F.when(sentence.rlike(f"^(?:[0-9]+ )?(?:{pattern})$"), F.lit(name)).otherwise(found)
    return found


def matched_rules(ids: Column) -> Column:
    """Licences of a sequence of identifiers written as ``<a><b>``, in rule order."""
    found, rest = [], ids
    for licence, sequence in RULES:
        pattern = "(.*?)".join(f"<{name}>" for name in sequence)
        found.append(F.when(rest.rlike(pattern), F.lit(licence)))
        rest = F.regexp_replace(rest, pattern, "".join(f"${i}" for i in range(1, len(sequence))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def find_licences(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Licences of every document and the sentences that name them.

    Returns the key, ``licences`` (in rule order) and ``notices`` (sentence
    number, identifier and wording).  A text that is null, empty or without a
    notice has empty lists; repeated rows stay; other columns are not read.
    """
    def identified(number: Column, wordings: Column) -> Column:
        """Those of the wordings that are known, with the number of their sentence."""
        plain = F.transform(F.filter(wordings, lambda w: w.rlike(CUES)), lambda w: F.struct(w.alias("wording"), normalise(w).alias("plain")))
        return F.filter(F.transform(plain, lambda s: F.struct(
            number.alias("sentence"), sentence_id(s["plain"]).alias("id"), s["wording"].alias("wording"))), lambda s: s["id"].isNotNull())

    def by_line(number: Column, lines: Column) -> Column:
        """What is known of the text from each line on, or else of the line alone."""
        return F.flatten(F.transform(lines, lambda line, i: F.slice(identified(
            number, F.array(F.array_join(F.slice(lines, i + 1, NOTICE_LINES), "\n"), line)), 1, 1)))

    sentences = F.split(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), MARKS, ""), SENTENCE_END)
    cued = F.filter(F.transform(sentences, lambda s, i: F.struct(i.alias("sentence"), s.alias("wording"))),
                    lambda s: s["wording"].rlike(CUES))
    whole = F.transform(F.when(F.col(text).rlike(CUES), cued), lambda s: F.struct(
        s.alias("s"), identified(s["sentence"], F.array(s["wording"])).alias("found")))
    known = F.flatten(F.transform(whole, lambda w: F.when(
        (F.size(w["found"]) > 0) | ~w["s"]["wording"].contains("\n"), w["found"]).otherwise(
        by_line(w["s"]["sentence"], F.split(w["s"]["wording"], r"\s*\n\s*")))))
    empty = F.from_json(F.lit("[]"), "array<struct<sentence:int,id:string,wording:string>>")
    noted = docs.select(key, F.coalesce(known, empty).alias("notices"))
    sequence = F.concat(F.lit(""), F.array_join(F.transform("notices", lambda s: F.concat(F.lit("<"), s["id"], F.lit(">"))), ""))
    return noted.withColumn("sequence", sequence).select(
        key, F.when(F.col("sequence") != "", matched_rules(F.col("sequence"))).otherwise(F.array().cast("array<string>")).alias("licences"),
        "notices")
