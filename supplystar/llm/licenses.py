"""License notices in documents, found by fingerprints and confirmed by alignment.

Each template keeps the winnowed fingerprints of its word runs: the smallest
hash of every few consecutive runs. An inverted index from fingerprint to
template and place is small enough for every task. Where a document shares a
fingerprint, the template is aligned with the words around that place, within
a band of a few insertions and deletions, and the share of the template's
words that match in order is its coverage. Names, variants and versions must
all match, since a single one of these words makes it another license.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplystar.llm.decontamination import plain_words
from supplystar.llm.words import sliding_hashes, word_hashes

RUN_WORDS, WINNOW = 3, 3
BAND = 6
LEAST_COVERAGE = 0.8

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
EDITIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
GNU = (
    ("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
)
# Titles of licenses, as headings and sentences name them.
TITLES = (
    *((name, f"{title} License") for name, title in (
        ("MIT", "MIT"), ("ISC", "ISC"), ("Zlib", "zlib"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause"),
        ("Apache-2.0", "Apache 2.0"), ("MPL-2.0", "Mozilla Public 2.0"),
    )),
    *((f"Apache-{v}", f"Apache License {joint}{v}") for v in ("1.0", "1.1", "2.0") for joint in ("", "Version ")),
    *((f"MPL-{v}", f"Mozilla Public License {joint}{v}") for v in ("1.0", "1.1", "2.0") for joint in ("", "Version ")),
    *((f"EPL-{v}", f"Eclipse Public License {joint}{v}") for v in ("1.0", "2.0") for joint in ("", "Version ")),
    *((name, f"GNU {kind} Public License {joint}{v}") for name, kind, v in GNU for joint in ("v", "Version ")),
    ("BSL-1.0", "Boost Software License 1.0"),
)
NO_WARRANTY = (
    " THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES"
    " OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS"
)
MIT_OPENING = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    " associated documentation files (the \"Software\"), to deal in the Software without restriction"
)
MIT = (
    MIT_OPENING + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell"
    " copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
    + NO_WARRANTY + " OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR"
    " OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
ISC_OPENING = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies."
)
ISC = (
    ISC_OPENING + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL"
    " IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR"
    " CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,"
    " NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
ZLIB_OPENING = (
    "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held"
    " liable for any damages arising from the use of this software."
)
ZLIB = (
    ZLIB_OPENING + " Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter"
    " it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented;"
    " you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product"
    " documentation would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be"
    " misrepresented as being the original software. 3. This notice may not be removed or altered from any source distribution."
)
UNLICENSE_OPENING = "This is free and unencumbered software released into the public domain."
UNLICENSE = (
    UNLICENSE_OPENING + " Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code"
    " form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize"
    " copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain."
    " We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this"
    " dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law."
    + NO_WARRANTY + " BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING"
    " FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met"
)
BSD_CLAUSES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following"
    " disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_THIRD = (
    " Neither the name of the copyright holder nor the names of its contributors may be used"
    " to endorse or promote products derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT"
    " NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE"
    " COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES"
    " (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)"
    " HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)"
    " ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

NOTICES = (
    ("Unlicense", UNLICENSE_OPENING),
    *((f"Apache-{v}", f"Licensed under the Apache License, Version {v}.") for v in ("1.0", "1.1", "2.0")),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
     " http://www.apache.org/licenses/LICENSE-2.0"),
    *((f"MPL-{v}", f"subject to the terms of the Mozilla Public License, v. {v}.") for v in ("1.0", "1.1", "2.0")),
    *((f"MPL-{v}", f"Licensed under the Mozilla Public License, version {v}.") for v in ("1.0", "1.1", "2.0")),
    *((f"EPL-{v}", f"made available under the terms of the Eclipse Public License v {v}") for v in ("1.0", "2.0")),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {v}.") for name, kind, v in GNU),
    *((name, "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
       f" {kind} Public License as published by the Free Software Foundation, either version {v} of the License")
      for name, kind, v in GNU),
    *((f"CC-{code}-{v}", f"Licensed under CC {code} {v}.") for code in CREATIVE_COMMONS for v in EDITIONS),
    *((f"CC-{code}-{v}", f"This work is licensed under a Creative Commons {title} {v} {edition} License.")
      for code, title in CREATIVE_COMMONS.items() for v, edition in EDITIONS.items()),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)
TEXTS = (
    ("MIT", MIT_OPENING), ("MIT", MIT), ("ISC", ISC_OPENING), ("ISC", ISC), ("Zlib", ZLIB_OPENING), ("Zlib", ZLIB), ("Unlicense", UNLICENSE),
    ("BSD", BSD),  # the opening alone doesn't tell how many clauses follow
    ("BSD-2-Clause", BSD + BSD_CLAUSES + " This software is provided by"), ("BSD-2-Clause", BSD + BSD_CLAUSES + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD + BSD_CLAUSES + BSD_THIRD), ("BSD-3-Clause", BSD + BSD_CLAUSES + BSD_THIRD + BSD_DISCLAIMER),
)

# Titles, sentences and machine-readable lines that put works under common licenses, and license texts with their openings.
TEMPLATES = (
    *TITLES, *((name, f"{verb} under the {title}.") for name, title in TITLES for verb in ("Released", "Licensed")), *NOTICES, *TEXTS,
    *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in (*TITLES, *NOTICES, *TEXTS)) if name != "BSD"),
)

# Words that make a notice one of another license. Early Creative Commons titles say NoDerivs.
TELLING = {w: w for w in (
    b"mit", b"isc", b"zlib", b"bsd", b"apache", b"mozilla", b"eclipse", b"boost", b"lesser", b"affero", b"by", b"nc", b"sa", b"nd",
    b"attribution", b"noncommercial", b"sharealike", b"noderivatives", *(b"%d" % n for n in range(1, 10)),
)} | {b"noderivs": b"noderivatives"} | {b"v%d" % n: b"%d" % n for n in range(1, 10)}
# Names that tell one license from another where they stand alone, but may also follow a full name.
SHORT = {b"gpl", b"lgpl", b"agpl", b"mpl", b"epl", b"bsl", b"cc0", b"unlicense"}
TELLING |= {w: w for w in SHORT}


def telling(words: list[bytes]) -> list[bytes]:
    """The names, variants and versions among the words; a version's zero can be left out."""
    return [TELLING[w] for w in words if w in TELLING]


def fingerprints(hashes: np.ndarray) -> list[tuple[int, int]]:
    """(hash, place) of the smallest of each ``WINNOW`` consecutive word runs."""
    runs = sliding_hashes(hashes, min(RUN_WORDS, len(hashes)))
    width = min(WINNOW, len(runs))
    return sorted({(int(runs[i + (j := int(runs[i : i + width].argmin()))]), i + j) for i in range(len(runs) - width + 1)})


def align(template: list[bytes], words: list[bytes]) -> tuple[int, int, int]:
    """(matched, first, end): most template words found in order in ``words``, and where.

    ``words`` start ``BAND`` places before the expected start; the alignment
    stays within ``BAND`` places of the diagonal.
    """
    # best[j]: (matched, -first) of alignments that use words[:j]
    best = [(0, -j) for j in range(len(words) + 1)]
    end = [0] * (len(words) + 1)
    for i, wanted in enumerate(template):
        row, row_end = best[:], end[:]
        for j in range(max(1, i + 1), min(len(words), i + 1 + 2 * BAND) + 1):
            if words[j - 1] == wanted:
                matched, first = best[j - 1]
                found = (matched + 1, first if matched else -(j - 1))
                if found > row[j]:
                    row[j], row_end[j] = found, j
            if row[j - 1][0] > row[j][0]:
                row[j], row_end[j] = row[j - 1], row_end[j - 1]
        best, end = row, row_end
    at = max(range(len(best)), key=lambda j: (best[j][0], best[j][1], -j))
    return best[at][0], -best[at][1], end[at]


class LicenseIndex:
    """Templates by fingerprint."""

    def __init__(self, templates: Sequence[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [plain_words(text) for _, text in templates]
        self.telling = [telling(words) for words in self.words]
        self.places: dict[int, list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            for value, place in fingerprints(word_hashes(b" ".join(words))) if words else ():
                self.places.setdefault(value, []).append((t, place))
        self.values = np.array(sorted(self.places), np.uint64)
        # Templates shorter than a run have one fingerprint of their whole length.
        self.widths = sorted({min(len(words), RUN_WORDS) for words in self.words if words})

    def same_license(self, t: int, words: list[bytes], first: int, end: int) -> bool:
        """Whether the words found tell of the template's license; a version may go on after them."""
        if not self.telling[t]:
            return True
        goes_on = words[end - 1].isdigit() and words[end - 1] != b"0"
        found = telling(words[first : end + (goes_on and words[end : end + 1] != [] and words[end].isdigit())])
        return [w for w in found if w not in SHORT or w in self.telling[t]] == self.telling[t]

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first word, word after the last), in text order, without overlaps."""
        words = plain_words(text)
        hashes, starts = word_hashes(b" ".join(words)), set()
        for width in self.widths if len(words) else ():
            runs = sliding_hashes(hashes, width)
            at = np.minimum(np.searchsorted(self.values, runs), len(self.values) - 1)
            hits = np.flatnonzero(self.values[at] == runs)
            starts |= {(t, int(p) - place) for p in hits for t, place in self.places[int(runs[p])]}
        found, done = [], {}
        for t, start in sorted(starts):
            if start < done.get(t, start):
                continue  # within the notice found before
            low = max(0, start - BAND, done.get(t, 0))
            template = self.words[t]
            around = words[low : start + len(template) + BAND]
            if not {*self.telling[t]} <= {*telling(around)}:
                continue
            padding = [b""] * (low - start + BAND)
            matched, first, end = align(template, padding + around)
            coverage, shift = matched / len(template), low - len(padding)
            first, end = first + shift, end + shift
            if coverage >= LEAST_COVERAGE and self.same_license(t, words, first, end):
                done[t] = end
                unmatched = len(template) + end - first - 2 * matched
                found.append((coverage, matched - unmatched, first, end, self.names[t]))
        kept: list[tuple[str, float, int, int]] = []
        for coverage, _, first, end, name in sorted(found, key=lambda f: (-f[1], f[2], f[4])):
            if all(end <= a or first >= b for _, _, a, b in kept):
                kept.append((name, coverage, first, end))
        return sorted(kept, key=lambda k: k[2])


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, license, coverage, first_word, end_word): one row per notice found in a document.

    Places count the document's words (runs of letters, digits and non-ASCII
    characters, A-Z folded); ``end_word`` is the word after the last. Of
    notices that overlap, the one is reported that has the most matching words
    less those without a counterpart on either side. Texts
    that are null or hold no notice give no row; repeated rows report each.
    """
    index = LicenseIndex(templates)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *hit) for i, text in enumerate(batch["text"].to_pylist()) for hit in index.scan(text)]
            rows, names, coverage, first, end = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(coverage, pa.float64()),
                    pa.array(first, pa.int64()), pa.array(end, pa.int64()),
                ],
                ["id", "license", "coverage", "first_word", "end_word"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {id_type}, license string, coverage double, first_word bigint, end_word bigint")
