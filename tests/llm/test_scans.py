"""Toxicity, language, repetition and licence scans."""

import itertools
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from strata.llm import language, licenses, repetition, toxicity


def labelled(spark, data_dir, size="sf0.1"):
    return spark.read.parquet(f"{data_dir}/{size}/labels.parquet").select("doc_id", "toxic")


def test_folding():
    assert toxicity.fold("1D10T, Сlоwn!  ＳＣＵＭ é".encode()) == " idiot clown scum é "
    assert toxicity.fold(b"") == " "


def test_exceptions_cancel_entries():
    lexicon = toxicity.Lexicon({" scun": 4.0, " scunthorpe ": 0.0})
    assert lexicon.density(toxicity.fold(b"Scunthorpe")) == 0
    assert lexicon.density(toxicity.fold(b"scunner")) > 0


def test_held_out_toxicity(spark, data_dir):
    found = toxicity.toxicity_scores(spark, f"{data_dir}/sf0.1").join(labelled(spark, data_dir), "doc_id").filter("held_out").toPandas()
    assert (found["predicted"] == found["toxic"]).mean() > 0.98
    assert found["score"].between(0, 1).all()


def test_toxicity_of_odd_documents(spark, odd_docs):
    lexicon = toxicity.learn_lexicon(odd_docs, spark.createDataFrame([(5, 0), (None, 1), (8, None)], "doc_id long, toxic int"))
    assert lexicon.weights == {}
    scored = toxicity.score_rows(odd_docs, lexicon, "civil")
    assert scored.columns == [*odd_docs.columns, "civil"]
    assert {r["civil"] for r in scored.collect()} == {0.0}


def test_held_out_languages(spark, data_dir):
    found = language.document_languages(spark, f"{data_dir}/sf0.01").toPandas()
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang").toPandas()
    both = found[found["held_out"]].merge(known.dropna(), on="doc_id")
    assert (both["lang_pred"] == both["lang"]).mean() > 0.98


def test_languages_of_odd_documents(spark, odd_docs):
    found = {r["doc_id"]: r["lang_pred"] for r in language.predict(odd_docs, language.learn_profiles(odd_docs)).collect()}
    assert [found[d] for d in (1, 2, 3, 5)] == ["und", "und", "und", "en"]
    assert {r["lang_pred"] for r in language.predict(odd_docs, language.learn_profiles(odd_docs.limit(0))).collect()} == {"und"}


def test_repeats_equal_brute_force():
    random = np.random.default_rng(3)
    for _ in range(60):
        words = random.integers(0, random.integers(1, 5), random.integers(0, 40)).tolist()
        def common(i, j):
            return sum(1 for _ in itertools.takewhile(lambda p: p[0] == p[1], zip(words[i:], words[j:], strict=False)))
        expected = [max((common(i, j) for j in range(len(words)) if i != j), default=0) for i in range(len(words))]
        longest = repetition.repeat_lengths(np.array(words, np.int64))
        assert longest.tolist() == expected
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert repetition.covered(longest, 8) == len(inside)


def test_quality_of_odd_documents(spark, odd_docs):
    found = {r["doc_id"]: r for r in repetition.judge(odd_docs).collect()}
    assert found[1]["n_words"] == 0 and found[1]["base_failed"] and not found[1]["kept"]
    assert found[4]["n_words"] == 120_000 and found[4]["kept"]
    counts = repetition.measure("a# b\n\n a# b\na# b\né".encode())
    assert counts[:5] == (7, 10, 3, 1, 0)


WRAPPED = """Some Tool

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
"""


BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """3. Neither the name of {} nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""


def test_licences(spark, odd_docs):
    own = licenses.SENTENCES
    texts = {1: WRAPPED, 2: "Text here\nLicensed under CC BY-NC 4.0.\nAll rights reserved.", 3: None, 4: "",
             5: f"{own['mit-condition']}. {own['mit-grant']}:", 6: BSD_3.format("the copyright holder")}
    found = {r["doc_id"]: r["licenses"] for r in licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: [], 6: ["BSD-3-Clause"]}
    assert licenses.find_licenses(odd_docs).filter("size(licenses) > 0").count() == 0


#: The usual notice, with a semicolon where others have a comma.
GPL_2 = """    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version.
"""


def licences_of(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licenses"] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


def test_licence_sentences_with_marks_and_line_ends_inside(spark):
    capital_first = WRAPPED.replace("whom the Software is\nfurnished", "whom the\nSoftware is furnished")
    assert "the\nSoftware is furnished" in capital_first
    one_word_a_line = "\n".join(WRAPPED.split())
    found = licences_of(spark, GPL_2, GPL_2.replace("Foundation;", "Foundation,"), capital_first, one_word_a_line,
                        "Some Tool\nReleased under the MIT License\nAll rights reserved", "It was never\nreleased under the MIT License")
    assert found == [["GPL-2.0-or-later"], ["GPL-2.0-or-later"], ["MIT"], ["MIT"], ["MIT"], []]


def test_bsd_licences_of_any_holder(spark):
    advertising = "3. All advertising materials mentioning features or use of this software\n   must display the following acknowledgement:\n"
    author = "3. The name of the author may not be used to endorse or promote products\n   derived from this software without specific prior written permission.\n"
    found = licences_of(spark, BSD_2, *map(BSD_3.format, ("the University", "Google Inc.", "the copyright holder")), BSD_2 + author,
                        BSD_3.format("the University").replace("3. Neither", advertising + "4. Neither"))
    assert found == [["BSD-2-Clause"], *[["BSD-3-Clause"]] * 4, ["BSD-4-Clause"]]


def test_weak_and_network_copyleft_notices(spark):
    def gnu(kind, version):
        return GPL_2.replace("GNU General", f"GNU {kind} General").replace("version 2", f"version {version}").replace("This program", "Some Tool")

    mpl = "  This Source Code Form is subject to the terms of the Mozilla Public\n  License, v. 2.0. If a copy of the MPL was not distributed with this\n  file, You can obtain one at http://mozilla.org/MPL/2.0/.\n"
    found = licences_of(spark, gnu("Library", "2"), gnu("Lesser", "2.1"), gnu("Lesser", "3"), gnu("Affero", "3"), mpl,
                        "      GNU LESSER GENERAL PUBLIC LICENSE\n           Version 3, 29 June 2007\n\n",
                        "The contents of this file are subject to the Mozilla Public License\nVersion 1.1 (the \"License\"); you may not use this file")
    assert found == [["LGPL-2.0-or-later"], ["LGPL-2.1-or-later"], ["LGPL-3.0-or-later"], ["AGPL-3.0-or-later"], ["MPL-2.0"], ["LGPL-3.0"], ["MPL-1.1"]]


def test_short_notices_and_identifiers(spark):
    only = "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License version 2 as\npublished by the Free Software Foundation."
    found = licences_of(spark, "Licensed under the Apache License 2.0", "# SPDX-License-Identifier: MIT\nimport x", "// SPDX-License-Identifier: GPL-2.0-only\n", only,
                        "/* SPDX-License-Identifier: GPL-2.0-or-later */", "All rights reserved.", "All rights reserved. Released under the MIT License.")
    assert found == [["Apache-2.0"], ["MIT"], ["GPL-2.0"], ["GPL-2.0"], ["GPL-2.0-or-later"], ["all-rights-reserved"], ["MIT"]]


STANDARD_TEXTS = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not STANDARD_TEXTS.is_dir(), reason="no standard licence texts on this machine")
def test_standard_texts_have_their_licence_only(spark):
    names = {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3",
             "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    own = {f: n for f, n in names.items() if (STANDARD_TEXTS / f).is_file()}
    found = licences_of(spark, *((STANDARD_TEXTS / f).read_text(errors="replace") for f in own))
    assert dict(zip(own, found, strict=True)) == {f: [n] for f, n in own.items()}
