import re

import pytest

from lossdev.llm import license_scan as s


def brute(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    hits = [(i, label) for phrase, label in s.PHRASES.items() for i in range(len(w)) if w[i : i + len(phrase.split())] == phrase.split()]
    return len(w), len(hits), min((i for i, _ in hits), default=None), max((i for i, _ in hits), default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_match_a_plain_search(spark, docs):
    texts = [r["text"] for r in docs.collect()] + ["Released under the MIT License.", "CC-BY-NC cc by nc CC BY\nNC 4.0 ü", "Apache License, Version 2.0", "apache license version 20"]
    rows = s.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in rows} == {i: brute(t) for i, t in enumerate(texts)}


def test_templates_accept_optional_and_replaced_wording_only():
    labels = lambda text: s.scan_text(text, s.PHRASES, tuple(s.TEMPLATES.items()))[5]
    assert labels("Licensed under the GNU General Public License, version 3.") == "gpl-3"
    assert labels("Licensed under the terms of the GNU General Public License version 3") == "gpl-3"
    assert labels("Licensed under the old GNU General Public License version 3") == ""
    assert labels("Copyright (c) 2020 Some Invented Company. All rights reserved.") == "all-rights-reserved"
    assert labels("Copyright " + "word " * 9 + "all rights reserved") == ""


GNU_NOTICE = """
# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU {} as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""


@pytest.mark.parametrize(("label", "notice"), [
    ("gpl-3", GNU_NOTICE.format(":", "General Public License", ",", 3)),
    ("gpl-2", GNU_NOTICE.format(";", "General Public License", ";", 2)),
    ("gpl-2", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("lgpl-2", GNU_NOTICE.format(";", "Library General Public License", ";", 2)),
    ("lgpl-2.1", GNU_NOTICE.format(";", "Lesser General Public License", ";", 2.1)),
    ("lgpl-3", GNU_NOTICE.format(":", "Lesser General Public License", ",", 3)),
    ("agpl-3", GNU_NOTICE.format(":", "Affero General Public License", ",", 3)),
    ("mpl-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.'),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("epl-2", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("apache-2", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-nd", "This work is licensed under the Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivs 2.5"),
    ("boost-1", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
    ("mit", "The MIT License (MIT)"),
    ("bsd-3", "// SPDX-License-Identifier: BSD-3-Clause"),
    ("gpl-2", "/* SPDX-License-Identifier: GPL-2.0-or-later */"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
])
def test_published_notices_get_their_label(label, notice):
    assert s.scan_text(notice, s.PHRASES, tuple(s.TEMPLATES.items()))[5] == label


MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do
so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
   the documentation and/or other materials provided with the distribution.{}
THIS SOFTWARE IS PROVIDED BY {} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
NAMES = """
3. Neither the name of the Invented Company nor the names of its contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_licence_texts_get_a_label_only_when_whole():
    labels = lambda text: s.scan_text(text, s.PHRASES, tuple(s.TEMPLATES.items()))[5]
    assert labels("Some code before. " + MIT + " And after.") == "mit-text"
    assert labels(MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "THE INVENTED COMPANY")) == "mit-text"
    assert labels(MIT.replace("without restriction", "for evaluation only")) == ""
    assert labels(MIT[: len(MIT) // 2]) == ""
    assert labels(BSD.format("", "THE COPYRIGHT HOLDERS AND CONTRIBUTORS")) == "bsd-2"
    assert labels(BSD.format(NAMES, "THE INVENTED COMPANY")) == "bsd-3"
    assert labels(BSD.format(" 3. No use at sea.", "THE COPYRIGHT HOLDERS")) == ""


def test_score_is_the_covered_share_and_empty_tables_work(none):
    assert s.scan_text("one two licensed under the gnu general public license version 3", s.PHRASES, tuple(s.TEMPLATES.items()))[6] == 9 / 11
    assert s.scan_licenses(none).count() == 0
