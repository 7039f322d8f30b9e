"""Licence notices recognised from their sentences.

Licence texts are reused word for word, so each normalised sentence of a text
is looked up in a table of known licence sentences, and the resulting sequence
of identifiers is matched against rules: ordered lists of sentences that
together establish a licence. A full licence text needs all its sentences in
order, other sentences (a copyright line, a project name) may stand between
them, and a short notice is a rule of one sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.session import limit_batch_bytes
from feedprep.sources.tables import read_table

#: Known sentences of public licences and of notices that name them.
SENTENCES = {
    "mit-notice": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "This work is licensed under the MIT License.",
        "Distributed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    ],
    "apache-notice": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
        "This work is licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "apache-header": [
        'Licensed under the Apache License, Version 2.0 (the "License");',
    ],
    "apache-compliance": ["you may not use this file except in compliance with the License."],
    "gpl3-notice": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 3.",
        "This project is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "gpl-free-software": ["This program is free software:"],
    "gpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "by-nc-notice": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "by-notice": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    ],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    ],
    "bsd-names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "gpl2-notice": [
        "Licensed under the GNU General Public License, version 2.",
        "Released under the GNU General Public License, version 2.",
        "This project is licensed under the GNU General Public License, version 2.",
        "This work is licensed under the GNU General Public License, version 2.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ],
    "gpl2-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "you can redistribute it and/or modify it under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation.",
    ],
    "lgpl21-notice": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the GNU Lesser General Public License, version 2.1.",
        "This project is licensed under the GNU Lesser General Public License, version 2.1.",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-2.1-only",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "lgpl21-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "lgpl3-notice": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU Lesser General Public License, version 3.",
        "This project is licensed under the GNU Lesser General Public License, version 3.",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-3.0",
        "SPDX-License-Identifier: LGPL-3.0-only",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "lgpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "agpl3-notice": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU Affero General Public License, version 3.",
        "This project is licensed under the GNU Affero General Public License, version 3.",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "SPDX-License-Identifier: AGPL-3.0-only",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "agpl3-terms": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "gpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    ],
    "lgpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation;",
    ],
    "agpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation;",
    ],
    "version-2": [
        "either version 2 of the License, or (at your option) any later version.",
    ],
    "version-2.1": [
        "either version 2.1 of the License, or (at your option) any later version.",
    ],
    "version-3": [
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "mpl-notice": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "This project is licensed under the Mozilla Public License, version 2.0.",
        "This work is licensed under the Mozilla Public License, version 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "mpl-header": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    ],
    "mpl-copy": [
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "by-sa-notice": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "by-sa3-notice": [
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "SPDX-License-Identifier: CC-BY-SA-3.0",
    ],
    "cc0-notice": [
        "Licensed under CC0 1.0.",
        "Released under CC0 1.0.",
        "This work is licensed under CC0 1.0.",
        "This work is licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "bsd2-notice": [
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "bsd3-notice": [
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "isc-notice": [
        "SPDX-License-Identifier: ISC",
    ],
}


@dataclass(frozen=True)
class LicenceRule:
    licence: str
    sentences: tuple[str, ...]


#: Longer rules come first, so that a licence isn't taken for a shorter one.
RULES = (
    LicenceRule("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    LicenceRule("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    LicenceRule("MIT", ("mit-grant", "mit-condition")),
    LicenceRule("Apache-2.0", ("apache-header", "apache-compliance")),
    LicenceRule("GPL-3.0", ("gpl-free-software", "gpl3-terms")),
    LicenceRule("GPL-2.0", ("gpl-grant", "version-2")),
    LicenceRule("GPL-3.0", ("gpl-grant", "version-3")),
    LicenceRule("LGPL-2.1", ("lgpl-grant", "version-2.1")),
    LicenceRule("LGPL-3.0", ("lgpl-grant", "version-3")),
    LicenceRule("AGPL-3.0", ("agpl-grant", "version-3")),
    LicenceRule("MPL-2.0", ("mpl-header", "mpl-copy")),
    LicenceRule("ISC", ("isc-grant",)),
    LicenceRule("MIT", ("mit-notice",)),
    LicenceRule("Apache-2.0", ("apache-notice",)),
    LicenceRule("GPL-3.0", ("gpl3-notice",)),
    LicenceRule("CC-BY-NC-4.0", ("by-nc-notice",)),
    LicenceRule("CC-BY-4.0", ("by-notice",)),
    LicenceRule("GPL-2.0", ("gpl2-terms",)),
    LicenceRule("LGPL-2.1", ("lgpl21-terms",)),
    LicenceRule("LGPL-3.0", ("lgpl3-terms",)),
    LicenceRule("AGPL-3.0", ("agpl3-terms",)),
    LicenceRule("GPL-2.0", ("gpl2-notice",)),
    LicenceRule("LGPL-2.1", ("lgpl21-notice",)),
    LicenceRule("LGPL-3.0", ("lgpl3-notice",)),
    LicenceRule("AGPL-3.0", ("agpl3-notice",)),
    LicenceRule("MPL-2.0", ("mpl-notice",)),
    LicenceRule("CC-BY-SA-4.0", ("by-sa-notice",)),
    LicenceRule("CC-BY-SA-3.0", ("by-sa3-notice",)),
    LicenceRule("CC0-1.0", ("cc0-notice",)),
    LicenceRule("BSD-2-Clause", ("bsd2-notice",)),
    LicenceRule("BSD-3-Clause", ("bsd3-notice",)),
    LicenceRule("ISC", ("isc-notice",)),
)
#: Unknown sentences that may stand between two sentences of a rule.
GAP = 6

#: Where a sentence ends: closing punctuation before white space, or an empty line.
#: The colon of an SPDX line ends none.
END = re.compile(r"(?<=[.:;!?])(?<!SPDX-License-Identifier:)\s+|\n[^\S\n]*\n")
WORDS = re.compile(r"[^\W_]+")
LIST_MARK = re.compile(r"^(?:\d|[a-z]) (?=\w{4})")


def normalise(sentence: str) -> str:
    """Lower-cased words without punctuation and list numbers."""
    return LIST_MARK.sub("", " ".join(WORDS.findall(sentence.lower())))


KNOWN = {normalise(s): name for name, texts in SENTENCES.items() for s in texts}
LONGEST = max(len(s) for texts in SENTENCES.values() for s in texts) * 2


def known_sentences(text: str) -> list[tuple[int, str]]:
    """Position (counted in sentences) and identifier of known sentences. A
    sentence may run over several lines; if it is unknown as a whole, each of
    its lines is tried, since a notice often follows an unfinished line."""
    found, at = [], 0
    for sentence in END.split(text):
        at += 1
        if len(sentence) <= LONGEST and (name := KNOWN.get(normalise(sentence))):
            found.append((at, name))
        elif "\n" in sentence:
            for line in sentence.split("\n"):
                at += 1
                if len(line) <= LONGEST and (name := KNOWN.get(normalise(line))):
                    found.append((at, name))
    return found


def match_rules(found: list[tuple[int, str]]) -> list[tuple[str, int, int]]:
    """Licence, first and last sentence of each rule that the sequence
    establishes; every sentence serves one rule."""
    matches, used = [], set()
    for rule in RULES:
        for start in range(len(found)):
            places: list[int] = []
            for i in range(start, len(found)):
                if places and found[i][0] - found[places[-1]][0] > GAP + 1:
                    break
                if i not in used and found[i][1] == rule.sentences[len(places)]:
                    places.append(i)
                    if len(places) == len(rule.sentences):
                        break
                elif not places:
                    break
            if len(places) == len(rule.sentences):
                used.update(places)
                matches.append((rule.licence, found[places[0]][0], found[places[-1]][0]))
    return sorted(matches, key=lambda m: m[1])


FOUND = T.ArrayType(
    T.StructType([T.StructField("licence", T.StringType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())])
)


@F.arrow_udf(FOUND)
def licences_in(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("licence", pa.string()), ("first", pa.int32()), ("last", pa.int32())]))
    for texts in batches:
        rows = [[dict(zip(("licence", "first", "last"), m, strict=True)) for m in match_rules(known_sentences(t or ""))] for t in texts.to_pylist()]
        yield pa.array(rows, kind)


def add_licences(docs: DataFrame, name: str = "licences") -> DataFrame:
    """``docs`` with an array of the licences found in each whole text: their
    identifier and the first and last sentence that establish them.

    Null, empty and unlicensed texts have an empty array. Repeated rows are
    treated alike, and an empty table stays empty.
    """
    return limit_batch_bytes(docs).withColumn(name, licences_in(F.col("text").cast("string")))


def find_licences_job(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document: the distinct identifiers and all notices."""
    found = add_licences(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.array_sort(F.array_distinct("licences.licence")).alias("licence_ids"), "licences")
