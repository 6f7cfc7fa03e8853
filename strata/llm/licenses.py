"""Licence scans by sentence rules.

Known licence sentences are looked for in the normalised text, each from a sentence's start to
a sentence's end. What is left of a document is the sequence of its known sentences, and a licence
is found where its own ordered sequence occurs in it. Everything is one column expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.shared import documents

#: Sentences of licence texts and notices, by name; … stands for any words, such as a holder's name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-notice": "Released under the MIT License",
    "mit-notice-2": "Licensed under the MIT License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "Neither the … may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-names-2": "The … may not be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-2": "Licensed under the Apache License 2.0",
    "artistic-title": "The \"Artistic License\"",
    "cc0-title": "CC0 1.0 Universal",
    "gfdl-1.2-title": "GNU Free Documentation License Version 1.2, November 2002",
    "gfdl-1.3-title": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "gpl-1-title": "GNU General Public License Version 1, February 1989",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl-2-title": "GNU Library General Public License Version 2, June 1991",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl-1.1-title": "Mozilla Public License Version 1.1",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "sample": "To do so, attach the following notices to the program",
    "sample-2": "To apply these terms, attach the following notices to the library",
    "gpl-1": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation",
    "gpl-2-only-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License",
    "gpl-2-only-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "gpl-3-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation",
    "gpl-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3",
    "lgpl-2": "you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl-2-lesser": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "lgpl-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "agpl-3": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "mpl-1.1": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
#: Licences by the ordered sentences that state them; any one rule is enough.
RULES = {
    "MIT": [["mit-grant", "mit-condition"], ["mit-notice"], ["mit-notice-2"]],
    "ISC": [["isc-grant"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names-2"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]],
    "Apache-2.0": [["apache-grant", "apache-use"], ["apache-notice"], ["apache-notice-2"], ["apache-title"]],
    "Artistic-1.0": [["artistic-title"]],
    "CC0-1.0": [["cc0-title"]],
    "GFDL-1.2": [["gfdl-1.2-title"]],
    "GFDL-1.3": [["gfdl-1.3-title"]],
    "GPL-1.0": [["gpl-1-title"]],
    "GPL-1.0-or-later": [["gpl-1"]],
    "GPL-2.0": [["gpl-2-title"], ["gpl-2-only"], ["gpl-2-only-2"], ["gpl-2-only-3"]],
    "GPL-2.0-or-later": [["gpl-2"]],
    "GPL-3.0-or-later": [["gpl-3"]],
    "GPL-3.0": [["gpl-3-title"], ["gpl-3-notice"], ["gpl-3-only"]],
    "LGPL-2.0": [["lgpl-2-title"]],
    "LGPL-2.1": [["lgpl-2.1-title"]],
    "LGPL-2.0-or-later": [["lgpl-2"], ["lgpl-2-lesser"]],
    "LGPL-2.1-or-later": [["lgpl-2.1"]],
    "LGPL-3.0-or-later": [["lgpl-3"]],
    "LGPL-3.0": [["lgpl-3-title"]],
    "AGPL-3.0": [["agpl-3-title"]],
    "AGPL-3.0-or-later": [["agpl-3"]],
    "MPL-1.1": [["mpl-1.1"], ["mpl-1.1-title"]],
    "MPL-2.0": [["mpl-2"], ["mpl-2-title"]],
    "CC-BY-4.0": [["cc-by"], ["cc-by-long"]],
    "CC-BY-SA-4.0": [["cc-by-sa"]],
    "CC-BY-NC-4.0": [["cc-by-nc"], ["cc-by-nc-long"]],
    "Unlicense": [["unlicense"]],
}
#: Every licence may also be named by its standard identifier.
for _name in RULES:
    for _suffix in ("", "-only"):
        SENTENCES[f"spdx-{_name}{_suffix}"] = f"SPDX-License-Identifier: {_name}{_suffix}"
        RULES[_name].append([f"spdx-{_name}{_suffix}"])
#: A notice behind the words that introduce a sample.
SAMPLE = r"\|sample(-2)?\|[^|]+(?=\|)"
#: What a text states that has no licence but this sentence.
RESERVED, RESERVED_SENTENCE = "all-rights-reserved", "reserved"
#: A licence whose sentences begin others' is left out where one of them is found.
LONGER = {"BSD-2-Clause": ["BSD-3-Clause", "BSD-4-Clause"]}

#: Marks at the end of a word and empty lines end a sentence.
SENTENCE_END = r"[.;:!?]+(?=\s|$)|\n\s*\n"
#: A line end before a capital ends a sentence too, unless a known sentence goes on there.
LINE_END = r"\n(?=\s*\p{Lu})"
#: A standard identifier is a sentence of its own, wherever it stands.
IDENTIFIER = r"(SPDX-License-Identifier:\s*[A-Za-z0-9.-]+)"
NOT_PLAIN = r"[^a-z0-9\x01\x02]+"


def sentence_pattern(sentence: str) -> str:
    """A pattern for a known sentence in plain text, where \\x01 is a sentence end and \\x02 a line end.

    Lines may be wrapped anywhere, and where the sentence has a mark, a text may have any other.
    """
    def between(gap: re.Match) -> str:
        if "…" in gap[0]:
            return r"(?:[ \x01\x02]+[a-z0-9]++){1,40}?[ \x01\x02]+"
        return r"[ \x01\x02]+" if re.search("[,.;:]", gap[0]) else r"[ \x02]+"

    return re.sub("[^a-z0-9]+", between, sentence.lower().rstrip('")'))


def known_sentences(text: Column) -> Column:
    """Names of the known licence sentences in a text, in their order."""
    patterns = {name: sentence_pattern(sentence) for name, sentence in SENTENCES.items()}
    longest_first = "|".join(sorted(patterns.values(), key=len, reverse=True))
    ended = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, IDENTIFIER, "\x01$1\x01"), SENTENCE_END, "\x01"), LINE_END, "\x02")
    plain = F.concat(F.lit("\x01"), F.regexp_replace(F.lower(ended), NOT_PLAIN, " "), F.lit("\x01"))
    found = F.regexp_extract_all(plain, F.lit(rf"[\x01\x02] ?({longest_first})(?= ?[\x01\x02])"), F.lit(1))
    return F.transform(found, lambda s: F.coalesce(*(F.when(F.rlike(s, F.lit(f"^{p}$")), F.lit(name)) for name, p in patterns.items())))


def _as_sequence(rule: list[str]) -> str:
    return f"|{'|'.join(rule)}|"


def stated_licenses(sentences: Column) -> Column:
    """The licences whose rules match the names of a text's known sentences."""
    rules = [(licence, _as_sequence(rule), [_as_sequence(r) for longer in LONGER.get(licence, []) for r in RULES[longer]])
             for licence in RULES for rule in RULES[licence]]
    rules.append((RESERVED, _as_sequence([RESERVED_SENTENCE]), [rule for _, rule, _ in rules]))
    table = F.array(*(F.struct(F.lit(licence).alias("licence"), F.lit(rule).alias("rule"), F.array(*map(F.lit, unless)).cast("array<string>").alias("unless"))
                      for licence, rule, unless in rules))
    sequence = F.regexp_replace(F.concat(F.lit("|"), F.array_join(sentences, "|"), F.lit("|")), SAMPLE, "")

    def matching(found: Column) -> Column:
        stated = F.filter(table, lambda r: F.contains(found, r["rule"]) & ~F.exists(r["unless"], lambda other: F.contains(found, other)))
        return F.array_distinct(F.transform(stated, lambda r: r["licence"]))

    # As an element of an array, the sequence is made once and not for every rule.
    return F.when(F.size(sentences) > 0, F.transform(F.array(sequence), matching)[0]).otherwise(F.array().cast("array<string>"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license_sentences`` and ``licenses`` per row of ``doc_id`` and ``text``.

    Both arrays are empty for null texts and where nothing is found. A rule's sentences must
    follow one another, with any other text between them. A notice that a licence's own text shows
    as a sample states nothing, and reserved rights are reported only where no licence is found.
    """
    found = docs.select("doc_id", F.coalesce(known_sentences(F.col("text")), F.array().cast("array<string>")).alias("license_sentences"))
    return found.select("doc_id", "license_sentences", stated_licenses(F.col("license_sentences")).alias("licenses"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(documents(spark, source_dir))
