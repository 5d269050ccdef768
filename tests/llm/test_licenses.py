import random

from starhouse.llm import licenses
from starhouse.llm.license_texts import NOTICES

PROSE = "Some plain words about the weather and the sea.\nMore of them follow here, and then a new line.\n"


def test_every_notice_is_found_in_prose():
    for name, texts in NOTICES.items():
        for text in texts:
            found = licenses.find_notices(PROSE + text + "\n" + PROSE)
            assert [(n.license, n.missing_words, n.added_words) for n in found] == [(name, [], [])]
            assert (PROSE + text)[found[0].first:found[0].end].split()[0] == text.split()[0].strip('"')


def test_changed_wording_is_told_and_mere_hints_are_left():
    text = NOTICES["MIT"][2].replace("free of charge", "free of any charge").upper()
    (notice,) = licenses.find_notices(PROSE + "Copyright (c) 2020 A. Body\n" + text)
    assert notice.license == "MIT" and notice.added_words == ["any"] and notice.missing_words == []
    assert licenses.find_notices("She lost her driving licence, and the copyright of the song. " + PROSE) == []


def test_sibling_licences_are_told_apart():
    header = NOTICES["GPL-3.0"][1]
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        header.replace("GNU", "GNU Affero"): ["AGPL-3.0"],
        header.replace("GNU", "GNU Lesser"): ["LGPL-3.0"],
        header.replace("version 3", "version 7"): [],
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
        NOTICES["BSD-2-Clause"][0].replace("holders", "owners"): ["BSD-2-Clause"],
        NOTICES["BSD-3-Clause"][2].replace("the copyright holder nor", "Some Body nor"): ["BSD-3-Clause"],
    }
    for text, names in texts.items():
        assert [n.license for n in licenses.find_notices(PROSE + text + "\n" + PROSE)] == names, text


def test_tags_and_short_forms():
    texts = {
        "// SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: GPL-2.0-only": "GPL-2.0",
        "/* SPDX-License-Identifier: CC-BY-SA-4.0 */": "CC-BY-SA-4.0", "Distributed under the MIT license": "MIT",
        "It is available under the Apache 2.0 license": "Apache-2.0", "Licensed under the EUPL, Version 1.2 only": "EUPL-1.2",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    for text, name in texts.items():
        assert [n.license for n in licenses.find_notices(PROSE + text + "\n" + PROSE)] == [name], text
    for text in ("SPDX-License-Identifier: EPL-2.0", "under the Apache 1.1 license", "under the fishing license"):
        assert licenses.find_notices(PROSE + text + "\n" + PROSE) == [], text


def test_against_every_notice_at_every_word():
    """Exact notices between prose: the longest one that starts at a word, from left to right."""
    known = [(t.words, t.license) for t in licenses.templates()]
    rng = random.Random(4)
    every = [t for texts in NOTICES.values() for t in texts]
    for _ in range(40):
        text = PROSE.join(["", *(t + "\n" for t in rng.sample(every, 4)), ""])
        words, at, wanted = [w.lower() for w in licenses.WORD.findall(text)], 0, []
        while at < len(words):
            here = max(((len(k), name) for k, name in known if words[at:at + len(k)] == k), default=(1, None))
            wanted += [here[1]] if here[1] else []
            at += here[0]
        assert [n.license for n in licenses.find_notices(text)] == wanted, text


def test_two_notices_in_one_text():
    text = PROSE.join(["", NOTICES["GPL-3.0"][0] + "\n", NOTICES["CC-BY-4.0"][0] + "\n", ""])
    assert [n.license for n in licenses.find_notices(text)] == ["GPL-3.0", "CC-BY-4.0"]


def test_odd_rows(odd_docs, no_docs):
    assert licenses.scan_licenses(odd_docs).count() == 0
    assert licenses.scan_licenses(no_docs).count() == 0


def test_documents_with_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = {r["doc_id"] for r in licenses.document_licenses(spark, sf001).collect()}
    assert found == {r["doc_id"] for r in docs.where("lower(text) like '%licensed under%' or text like '%MIT License%'").collect()}
