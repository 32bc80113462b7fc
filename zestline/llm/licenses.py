"""Licence notices in documents, recognised by their sentences.

Every known licence sentence has an identifier. The sentences of a text are
normalised and looked up, which turns a text into a short sequence of
identifiers, and a licence is reported where that sequence contains the
sequence of one of its rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-use": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                  "compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation, either version 3 of the "
                  "License, or (at your option) any later version.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; either version 2 of the "
                  "License, or (at your option) any later version.",
    "lgpl2.1-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                     "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the "
                     "License, or (at your option) any later version.",
    "lgpl3-later": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Lesser General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
    "agpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                   "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
                   "License, or (at your option) any later version.",
    # "v. 2.0." follows: a sentence ends at a full stop with a space after it.
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                  "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
                      "rights to this software to the public domain worldwide.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                  "and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
}

# Licences (SPDX names) and the sentence sequences that state them.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-use"]), ("Apache-2.0", ["apache-use", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-work"]), ("GPL-3.0-or-later", ["gpl3-later"]), ("GPL-2.0-or-later", ["gpl2-later"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]), ("CC-BY-4.0", ["cc-by"]), ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-4.0", ["cc-by-work"]), ("CC-BY-SA-4.0", ["cc-by-sa-work"]), ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-later"]), ("LGPL-3.0-or-later", ["lgpl3-later"]), ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("MPL-2.0", ["mpl2-terms"]), ("EPL-2.0", ["epl2-terms"]), ("CC0-1.0", ["cc0-dedication"]), ("Unlicense", ["unlicense-release"]),
    ("BSL-1.0", ["boost-notice"]), ("Zlib", ["zlib-grant"]),
]

# A source file may name its licence in one line; every licence above is known by its name too.
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier {name}" for name in dict.fromkeys(name for name, _ in RULES)}
RULES += [(name, [f"spdx-{name}"]) for name in dict.fromkeys(name for name, _ in RULES)]

# Every known sentence holds one of these, so texts without them need no splitting.
ANCHORS = "(?i)licen[sc]e|permi|redistribut|copyright|public domain"


def normalised(sentence: Column) -> Column:
    """Lower-cased letters and digits with single spaces, without a list marker in front.

    "This program is free software" goes too: a colon or a semicolon may follow it, and a colon ends a sentence.
    """
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
    return F.regexp_replace(words, "^(?:[0-9]|[a-c]) (?=redistribution|neither)|^.* is free software (?=you can )", "")


def without_comment_marks(text: Column) -> Column:
    """The text as it reads outside a source comment: lines of marks alone are blank.

    A copyright line often has no full stop, so a blank line after it ends it.
    """
    bare = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}\n]*+(?:(?:dnl|REM|rem)\b[^\p{L}\p{N}\n]*+)?", "")
    return F.regexp_replace(bare, r"(?im)^(copyright\b[^.:\n]*[0-9][^.:\n]*)$", "$1\n")


def known_sentences(text: Column) -> Column:
    """The identifiers of a text's known sentences, in order.

    Wrapped licence texts run over line ends; in prose each line may hold a
    notice, so the lines of an unknown sentence are looked up too.
    """
    names = F.create_map(*[part for name, wording in SENTENCES.items()
                           for part in (normalised(F.lit(wording)), F.array(F.lit(name)))])
    # Whoever's name may not be used for endorsement counts as the copyright holder: "Inc." would end the sentence.
    text = F.regexp_replace(without_comment_marks(text), r"(?is)(neither\s+the\s+name\s+of)\s.{1,200}?\s(nor\s+the\s+names)",
                            "$1 the copyright holder $2")
    sentences = F.filter(F.split(F.regexp_replace(text, "(?i)(SPDX-License-Identifier):", "$1"), r"(?<=[.:])\s+|\n\s*\n"), lambda words: words.rlike(ANCHORS))
    return F.array_compact(F.flatten(F.transform(sentences, lambda words: F.coalesce(
        F.try_element_at(names, normalised(words)),
        F.transform(F.split(words, "\n"), lambda line: F.get(F.try_element_at(names, normalised(line)), F.lit(0)))))))


def stated_licenses(found: Column) -> Column:
    """The longest rule that matches at each place of a sequence of sentence identifiers, each rule once."""
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, rule)).alias("sentences"))
                      for name, rule in sorted(RULES, key=lambda rule: -len(rule[1]))])
    return F.array_distinct(F.array_compact(F.transform(found, lambda _, at: F.get(F.filter(
        rules, lambda rule: F.slice(found, at + 1, F.size(rule["sentences"])) == rule["sentences"]), F.lit(0)))))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find the licences that documents state.

    Returns one row for each document and licence: doc_id, license (SPDX name)
    and sentences (the identifiers of the rule that matched). Where rules start
    with the same sentence, the longest that matches there counts, so a
    three-clause text is not a two-clause one too, and a document that holds both
    texts gives both. Documents without a known licence, and so NULL and empty
    texts, give no row; repeated rows give theirs once.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    found = texts.where(F.col("text").rlike(ANCHORS)).select("doc_id", known_sentences(F.col("text")).alias("found"))
    return found.select("doc_id", F.explode(stated_licenses(F.col("found"))).alias("own")) \
        .groupBy("doc_id", "own.license").agg(F.max("own.sentences").alias("sentences"))
