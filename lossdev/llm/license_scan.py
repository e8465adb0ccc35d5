"""Licence scan: notices matched against templates with optional and replaceable regions.

Template markup: ``<<optional>> ... <<end>>`` encloses wording that may be left out, and
``<<any N>>`` stands for up to N words of any kind, such as a name or a year. A template
is compiled into a small automaton over words; it accepts a passage only if all wording
outside those regions stands there exactly. Case and punctuation don't count. ``<<or>>``
parts templates that have one label. The wording is that of the published licences and of the
notices they ask for. Licences that stand in the files themselves (MIT, BSD, ISC, zlib, Boost)
are matched as whole texts: one that is cut short, or has terms put between, gets no label.

Fixed phrases are counted besides. A null or empty text has no words and no labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame

from lossdev.llm.components import in_small_batches

#: Label of each fixed phrase.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

GNU = "<<optional>> licensed <<end>> under the <<optional>> terms of the <<end>> gnu"
BY_FSF = "<<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>>"
CC = "<<optional>> licensed under <<end>> <<optional>> a <<end>> <<optional>> the <<end>> creative commons attribution"
NC, ND = ("noncommercial", "non commercial"), ("noderivs", "noderivatives", "no derivatives")


def creative_commons(*terms: tuple[str, ...]) -> str:
    """Template of the licence with these terms, each in any of its spellings. The version must follow them."""
    return " <<or>> ".join(f"{CC} {' '.join(words)} {version}" for words in product(*terms) for version in ("<<any 1>> 0", "2 5"))


AS_IS = """
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties
of merchantability fitness for a particular purpose and noninfringement in no event shall <<any 12>> be liable for any claim
damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software"""

MIT_TEXT = f"""
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
files the software to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this permission notice
<<optional>> including the next paragraph <<end>> shall be included in all copies or substantial portions of the software
{AS_IS}"""

BSD_CONDITIONS = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met <<any 1>> redistributions of source code must retain the above copyright notice this list of conditions and
the following disclaimer <<any 1>> redistributions in binary form must reproduce the above copyright notice this list of
conditions and the following disclaimer in the documentation and or other materials provided with the distribution"""

BSD_NAMES = """
<<any 1>> neither the name of <<any 12>> nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission"""

BSD_DISCLAIMER = """
this software is provided by <<any 12>> as is and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any 12>> be liable for
any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of
substitute goods or services loss of use data or profits or business interruption however caused and on any theory of
liability whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use of
this software even if advised of the possibility of such damage"""

ISC_TEXT = """
permission to use copy modify and <<optional>> or <<end>> distribute this software for any purpose with or without fee is
hereby granted provided that the above copyright notice and this permission notice appear in all copies the software is
provided as is and <<any 6>> disclaims all warranties with regard to this software including all implied warranties of
merchantability and fitness in no event shall <<any 6>> be liable for any special direct indirect or consequential damages or
any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other
tortious action arising out of or in connection with the use or performance of this software"""

ZLIB_TEXT = """
this software is provided as is without any express or implied warranty in no event will <<any 6>> be held liable for any
damages arising from the use of this software permission is granted to anyone to use this software for any purpose including
commercial applications and to alter it and redistribute it freely subject to the following restrictions <<any 1>> the origin
of this software must not be misrepresented you must not claim that you wrote the original software if you use this software
in a product an <<any 1>> in the product documentation would be appreciated but is not required <<any 1>> altered source
versions must be plainly marked as such and must not be misrepresented as being the original software <<any 1>> this notice
may not be removed or altered from any source distribution"""

BOOST_TEXT = """
permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying
documentation covered by this license the software to use reproduce display distribute execute and transmit the software and
to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all
subject to the following the copyright notices in the software and this entire statement including the above license grant
this restriction and the following disclaimer must be included in all copies of the software in whole or in part and all
derivative works of the software unless such copies or derivative works are solely in the form of machine executable object
code generated by a source language processor"""

#: Label and template of each notice and licence.
TEMPLATES = {
    "apache-2": "licensed under the apache license version 2 <<optional>> 0 <<end>> <<optional>> the license <<end>> <<or>> spdx license identifier apache 2 0",
    "mit": "<<optional>> this <<any 3>> is <<end>> <<optional>> released <<end>> <<optional>> licensed <<end>> under the mit license <<or>> the mit license mit <<or>> spdx license identifier mit",
    "mit-text": MIT_TEXT,
    "gpl-2": f"{GNU} general public license {BY_FSF} version 2 <<or>> {GNU} general public license v2 <<or>> spdx license identifier gpl 2 0",
    "gpl-3": f"{GNU} general public license {BY_FSF} version 3 <<or>> {GNU} general public license v3 <<or>> spdx license identifier gpl 3 0",
    "lgpl-2": f"{GNU} library general public license {BY_FSF} version 2 <<or>> spdx license identifier lgpl 2 0",
    "lgpl-2.1": f"{GNU} lesser general public license {BY_FSF} version 2 1 <<or>> spdx license identifier lgpl 2 1",
    "lgpl-3": f"{GNU} lesser general public license {BY_FSF} version 3 <<or>> spdx license identifier lgpl 3 0",
    "agpl-3": f"{GNU} affero general public license {BY_FSF} version 3 <<or>> spdx license identifier agpl 3 0",
    "mpl-1.1": "subject to the mozilla public license version 1 1 <<or>> spdx license identifier mpl 1 1",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0 <<or>> spdx license identifier mpl 2 0",
    "epl-2": "under the terms of the eclipse public license <<optional>> v <<end>> 2 0 <<or>> spdx license identifier epl 2 0",
    "isc": f"{ISC_TEXT} <<or>> spdx license identifier isc",
    "zlib": f"{ZLIB_TEXT} <<or>> spdx license identifier zlib",
    "boost-1": f"{BOOST_TEXT} <<or>> distributed under the boost software license version 1 0 <<or>> spdx license identifier bsl 1 0",
    "bsd-2": f"{BSD_CONDITIONS} {BSD_DISCLAIMER} <<or>> spdx license identifier bsd 2 clause",
    "bsd-3": f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER} <<or>> spdx license identifier bsd 3 clause",
    "cc-by": creative_commons(),
    "cc-by-sa": creative_commons(("sharealike", "share alike")),
    "cc-by-nd": creative_commons(ND),
    "cc-by-nc": f"licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by nc <<optional>> 4 0 <<end>> <<or>> {creative_commons(NC)}",
    "cc-by-nc-sa": creative_commons(NC, ("sharealike", "share alike")),
    "cc-by-nc-nd": creative_commons(NC, ND),
    "unlicense": "this is free and unencumbered software released into the public domain",
    "all-rights-reserved": "copyright <<optional>> c <<end>> <<any 8>> all rights reserved",
}

OUTPUT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"

# One byte for each byte of a UTF-8 text: A-Z in lower case, digits, a-z and all of non-ASCII stay, the rest parts words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
ANY = None


class TokenAutomaton:
    """States stand between words. ``step[i]`` is the word that leads from i to i + 1 (ANY: each word does),
    ``reach[i]`` the states that i reaches without a word."""

    def __init__(self, template: str):
        self.step: list[bytes | None] = []
        skips, opened = [], []
        for part in re.findall(r"<<[^>]*>>|\S+", template):
            at = len(self.step)
            if part == "<<optional>>":
                opened.append(at)
            elif part == "<<end>>":
                skips.append((opened.pop(), at))
            elif part.startswith("<<any"):
                count = int(part[5:-2])
                skips += [(at + k, at + k + 1) for k in range(count)]
                self.step += [ANY] * count
            else:
                self.step.append(part.encode())
        self.end = len(self.step)
        self.reach = [{i} for i in range(self.end + 1)]
        for a, b in sorted(skips, reverse=True):
            self.reach[a] |= self.reach[b]
        for i in range(self.end, -1, -1):
            self.reach[i] = set().union(*(self.reach[j] for j in self.reach[i] if j != i), self.reach[i])
        self.first = {self.step[i] for i in self.reach[0] if i < self.end}
        inside = {i for a, b in skips for i in range(a, b)}
        #: The words that each accepted passage holds, the longest first.
        self.needed = sorted({w for i, w in enumerate(self.step) if i not in inside}, key=lambda w: (-len(w), w))

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted passage that begins at ``start``, or ``start`` if none does."""
        states, best = self.reach[0], start
        for at in range(start, len(words)):
            states = set().union(*(self.reach[i + 1] for i in states if i < self.end and self.step[i] in (ANY, words[at])))
            if not states:
                break
            if self.end in states:
                best = at + 1
        return best


@lru_cache(maxsize=8)
def compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, TokenAutomaton]]:
    return [(label, TokenAutomaton(part)) for label, text in templates for part in text.split("<<or>>")]


def scan_text(text: str | None, phrases: Mapping[str, str], templates: tuple[tuple[str, str], ...]) -> tuple:
    """One text's values of ``OUTPUT``."""
    plain = (text or "").encode("utf-8", "replace").translate(WORD_BYTES)
    words = plain.split()
    starts, labels = [], set()
    joined = None
    for phrase, label in phrases.items():
        wanted = phrase.encode()
        if max(wanted.split(), key=len) in plain:
            joined = joined or b" " + b" ".join(words) + b" "
            at, counted, place = joined.find(b" " + wanted + b" "), 0, 0
            while at >= 0:
                place, counted = place + joined.count(b" ", counted, at), at
                starts.append(place)
                labels.add(label)
                at = joined.find(b" " + wanted + b" ", at + 1)
    found, covered, reached = set(labels), 0, 0
    spans = []
    for label, automaton in compiled(templates):
        if all(word in plain for word in automaton.needed):
            for at, word in enumerate(words):
                if (word in automaton.first or ANY in automaton.first) and (end := automaton.match(words, at)) > at:
                    found.add(label)
                    spans.append((at, end))
    for start, end in sorted(spans):
        covered += max(0, end - max(start, reached))
        reached = max(reached, end)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(labels)), ",".join(sorted(found)), covered / len(words) if words else 0.0,
    )


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """One row per document: ``key`` and

    n_words; n_base, first_word, last_word: places of the fixed phrases, and the first and last of
    them counted in words from 0; base_labels: the phrases' labels; labels: with the templates' labels;
    score: share of the words that belong to a notice.
    """
    phrases, listed = dict(phrases), tuple(templates.items())
    source = in_small_batches(docs.select(key, text))
    columns = [field.strip().split(" ")[0] for field in OUTPUT.split(",")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = dict(zip(columns, [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()], strict=True))
        for batch in batches:
            rows = [scan_text(x.as_py(), phrases, listed) for x in batch.column(1)]
            values = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], [key, *columns])

    return source.mapInArrow(scan, f"`{key}` {source.schema[key].dataType.simpleString()}, {OUTPUT}")
