"""Licence rules: full texts, notices, gaps and texts that only mention one."""

from __future__ import annotations

from feedprep.llm.licences import SENTENCES, add_licences, known_sentences, match_rules


def found(text):
    return [m[0] for m in match_rules(known_sentences(text))]


def test_full_texts_and_notices():
    mit, bsd = (" ".join(SENTENCES[s][0] for s in names) for names in (("mit-grant", "mit-condition"), ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")))
    assert found("Copyright 2020 Someone\n\n" + mit.replace(", ", ",\n").replace("persons to", "persons\nto")) == ["MIT"]
    assert found(bsd) == ["BSD-3-Clause"]
    assert found(bsd[: bsd.index("Neither")]) == ["BSD-2-Clause"]
    assert found("an unfinished line\nReleased under the MIT License.\nmore") == ["MIT"]
    assert found("Text. LICENSED UNDER CC BY-NC 4.0! Text. Licensed under the Apache License, Version 2.0.") == ["CC-BY-NC-4.0", "Apache-2.0"]


def test_headers_of_further_licences():
    header = """/*
 * This {} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {}General Public License
 * as published by the Free Software Foundation{} either version {}
 * of the License, or (at your option) any later version.
 */"""
    assert found(header.format("program", "", ";", "2")) == ["GPL-2.0"]
    assert found(header.format("program", "", ",", "2")) == ["GPL-2.0"]
    assert found(header.format("library", "Lesser ", ";", "2.1")) == ["LGPL-2.1"]
    assert found(header.format("library", "Lesser ", ",", "3")) == ["LGPL-3.0"]
    assert found(header.format("program", "Affero ", ",", "3")) == ["AGPL-3.0"]
    assert found(header.format("program", "", ",", "3")) == ["GPL-3.0"]
    mozilla = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    assert found(mozilla) == ["MPL-2.0"]
    assert found("Text. This work is licensed under CC BY-SA 4.0. Text. Released under CC0 1.0.") == ["CC-BY-SA-4.0", "CC0-1.0"]
    for licence in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0"):
        assert found(f"# SPDX-License-Identifier: {licence}\nimport os") == [licence]


def test_order_and_gaps_matter():
    grant, condition = SENTENCES["mit-grant"][0], SENTENCES["mit-condition"][0]
    assert found(f"{condition} {grant}") == []
    assert found(f"{grant} One more. {condition}") == ["MIT"]
    assert found(grant + " Unrelated sentence." * 20 + condition) == []
    assert found("I read about the MIT License and the Apache License today.") == []


def test_odd_rows(make_docs):
    notice = "Released under the MIT License."
    docs = make_docs([(1, None), (2, ""), (3, "x " * 500_000 + ". " + notice), (None, notice), (3, notice), (3, notice)])
    got = [[m.licence for m in r.licences] for r in add_licences(docs).collect()]
    assert got == [[], [], ["MIT"], ["MIT"], ["MIT"], ["MIT"]]
    assert add_licences(make_docs([])).collect() == []
