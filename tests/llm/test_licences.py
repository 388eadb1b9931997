"""Licences found in their published texts and in notices."""

import pytest

from obsops.llm.licences import find_licences

MIT = """\
The MIT License (MIT)

Copyright (c) 2015 holger krekel (rather uses bitbucket/hpk42)

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""

BSD = """\
Copyright (c) The Regents of the University of California.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED.  IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF
SUCH DAMAGE.
"""

APACHE = """\
   Copyright [yyyy] [name of copyright owner]

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software
   distributed under the License is distributed on an "AS IS" BASIS,
   WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
   See the License for the specific language governing permissions and
   limitations under the License.
"""

GPL = """\
    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def found(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in find_licences(rows).orderBy("doc_id").collect()]


@pytest.mark.parametrize("sign", ["", " * ", "# "])
def test_published_texts(spark, sign):
    texts = ["\n".join(sign + line for line in t.splitlines()) for t in (MIT, BSD, APACHE, GPL)]
    two_clauses = BSD[:BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE"):]
    assert found(spark, [*texts, two_clauses]) == [
        ["MIT"], ["BSD-3-Clause"], ["Apache-2.0"], ["GPL-3.0"], ["BSD-2-Clause"]]


def test_notices_within_sentences(spark):
    assert found(spark, [
        "This file is released under the MIT License.", "It is not released under the MIT License.",
        "// SPDX-License-Identifier: LGPL-2.1-or-later",
        "The photos are licensed under a Creative Commons Attribution-ShareAlike 4.0 International License, the code "
        "is available under the terms of the Mozilla Public License, v. 2.0."]) == [
        ["MIT"], [], ["LGPL-2.1"], ["MPL-2.0", "CC-BY-SA-4.0"]]


def test_texts_that_differ_by_a_sentence(spark):
    grant = MIT[MIT.index("Permission"):MIT.index(", subject")]
    isc = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted")
    assert found(spark, [
        MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS"),
        f"{grant}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\".", f"{isc}.",
        f"{isc}, provided that the above copyright notice and this permission notice appear in all copies."]) == [
        ["JSON"], ["MIT-0"], ["0BSD"], ["ISC"]]


def test_denied_notices(spark):
    assert found(spark, [
        "It was never released under the MIT License.", "It isn't licensed under the MIT License.",
        "It is no longer available under the GPL. It is released under the MIT License.",
        "Do not copy this. The code is licensed under Apache 2.0, its data isn't available under the MIT License."]) == [
        [], [], ["MIT"], ["Apache-2.0"]]


def test_long_and_missing_texts(spark):
    filler = "No licence is named here, nor any permission. " * 20_000
    assert found(spark, [None, "", f"{filler}It is released under the MIT License. {filler}"]) == [[], [], ["MIT"]]
