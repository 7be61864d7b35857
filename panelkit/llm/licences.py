"""Licence notices in texts, by likeness to templates.

A notice and a template are compared by the Dice coefficient of their sets of word pairs, without
case and punctuation. A template is compared with the runs of words, wherever they stand in a text,
whose number of word pairs allows the least coefficient. Words that tell licences of a family apart,
such as a version or "Lesser", must agree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import text as words_of

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General
    Public License as published by the {} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
#: Notices by SPDX identifier, as projects place them in their files.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""",
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
        DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
        CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC-text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-header": """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,
        or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0-text": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "all-rights-reserved": "All rights reserved.",
    "BSD-2-Clause": "under the BSD 2-Clause License",
    "BSD-3-Clause": "under the BSD 3-Clause License",
    "BSD": "under the BSD License",
    "BSD-2-Clause-text": _BSD + _BSD_DISCLAIMER,
    "BSD-3-Clause-text": _BSD + """Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission. """
        + _BSD_DISCLAIMER,
    "ISC": "under the ISC License",
    "GPL-2.0": "under the GNU General Public License, version 2",
    "GPL-2.0-header": _GNU.format("", "Free Software Foundation; either version 2"),
    "GPL-3.0-short": "under the GNU General Public License, version 3",
    "LGPL-2.1": "under the GNU Lesser General Public License, version 2.1",
    "LGPL-2.1-header": _GNU.format("Lesser ", "Free Software Foundation; either version 2.1"),
    "LGPL-3.0": "under the GNU Lesser General Public License, version 3",
    "LGPL-3.0-header": _GNU.format("Lesser ", "Free Software Foundation, either version 3"),
    "AGPL-3.0": "under the GNU Affero General Public License, version 3",
    "AGPL-3.0-header": _GNU.format("Affero ", "Free Software Foundation, either version 3"),
    "MPL-2.0-short": "under the Mozilla Public License, version 2.0",
    "EPL-2.0": "under the Eclipse Public License 2.0",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Zlib-text": """This software is provided 'as-is', without any express or implied warranty. In no event will the
        authors be held liable for any damages arising from the use of this software. Permission is granted to anyone
        to use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "under CC0 1.0 Universal",
    "CC0-1.0-text": """To the extent possible under law, the author has waived all copyright and related or neighboring
        rights to this work.""",
    "CC-BY-SA-4.0-text": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC-BY-NC-4.0-text": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0-text": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "CC-BY-NC-SA-4.0-text": """licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International
        License.""",
}
#: Words that change which licence is meant; so do all words with a digit that a template has.
TELLING = ("lesser", "affero", "endorse", "sa", "nc", "nd", "sharealike", "noncommercial", "noderivatives", "noderivs")
LEAST_DICE = 0.85


def word_pairs(words: np.ndarray) -> np.ndarray:
    """Hashes of neighbouring words."""
    return words_of.mix64(words[:-1] * np.uint64(3) + words[1:])


def _hashes(text: str) -> np.ndarray:
    return words_of.word_hashes(text, words_of.PUNCTUATION, words_of.LOWER)


class _Templates:
    """Templates with tables that tell, by a pair's top bits, which of up to 64 of them may hold it."""

    def __init__(self, texts: Mapping[str, str], least: float) -> None:
        words = {name: _hashes(text) for name, text in texts.items()}
        self.names, self.least = [n for n in words if len(words[n]) > 1], least
        self.pairs = [np.unique(word_pairs(words[name])) for name in self.names]
        self.may_hold = np.zeros((-(-len(self.names) // 64), 1 << 18), np.uint64)
        for k, held in enumerate(self.pairs):
            self.may_hold[k // 64, held >> 46] |= np.uint64(1 << k % 64)
        telling = _hashes(" ".join(TELLING))
        self.needed = [np.unique(np.concatenate([
            _hashes(" ".join(re.findall("[a-z]*[0-9][a-z0-9]*", texts[name].lower()))),
            np.intersect1d(words[name], telling)])) for name in self.names]
        self.barred = [np.setdiff1d(telling, words[name]) for name in self.names]
        size = np.array([len(held) for held in self.pairs])
        # Even if all of the smaller set is shared, the coefficient stays below `least` outside this range.
        self.fewest = np.ceil(size * least / (2 - least) - 1e-9).astype(int)
        self.longest = [int((len(words[name]) - 1) * (2 - least) / least + 1e-9) for name in self.names]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """(text, template, coefficient, first line, last line) of the likest run of words."""
        starts, ends, bounds = words_of.find_words(data, offsets, words_of.PUNCTUATION)
        hashes = words_of.hash_words(data, starts, ends)
        if len(hashes) < 2:
            return
        pairs = word_pairs(hashes)
        pairs_end = bounds[1:] - 1
        pairs_end = pairs_end[(pairs_end >= 0) & (pairs_end < len(pairs))]
        for block, may_hold in enumerate(self.may_hold):
            held = may_hold[pairs >> 46]
            held[pairs_end] = 0
            at = np.flatnonzero(held)
            held = held[at]
            for k in range(64 * block, min(64 * block + 64, len(self.names))):
                hits = at[held >> np.uint64(k % 64) & np.uint64(1) == 1]
                # Only where enough hits lie close together can a run be like the template.
                few = int(self.fewest[k])
                near = hits[:max(0, len(hits) - few + 1)]
                near = near[hits[few - 1:] - near < self.longest[k]]
                text = np.searchsorted(bounds, near, "right") - 1
                for row in np.unique(text).tolist():
                    a, b = int(bounds[row]), int(bounds[row + 1])
                    dice, first, last = self.likest(k, hashes[a:b], pairs[a:b - 1], near[text == row] - a)
                    if dice >= self.least - 1e-12:
                        lines = [int(np.count_nonzero(data[offsets[row]:starts[a + word]] == 10))
                                 for word in (first, last)]
                        yield row, self.names[k], dice, *lines

    def likest(self, k: int, words: np.ndarray, pairs: np.ndarray, firsts: np.ndarray) -> tuple[float, int, int]:
        """The best coefficient of template k over runs of words, with the first and last word.

        Of equal ones the first and shortest counts. A run that starts or ends with a pair that the
        template lacks is never better than without it, so runs start at the given hits.
        """
        best = (0.0, 0, 0)
        for first in firsts.tolist():
            run = pairs[first:first + self.longest[k]]
            new = np.zeros(len(run), bool)
            new[np.unique(run, return_index=True)[1]] = True
            shared = np.cumsum(new & np.isin(run, self.pairs[k]))
            dice = 2 * shared / (np.cumsum(new) + len(self.pairs[k]))
            held = words[first:first + len(run) + 1]
            for word in self.needed[k]:
                there = np.flatnonzero(held == word)
                dice[:max(0, there[0] - 1) if len(there) else None] = 0
            barred = np.flatnonzero(np.isin(held, self.barred[k]))
            if len(barred):
                dice[max(0, barred[0] - 1):] = 0
            last = int(dice.argmax())
            if dice[last] > best[0]:
                best = (float(dice[last]), first, first + last + 1)
        return best


def scan_licences(docs: DataFrame, templates: Mapping[str, str] | None = None, least_dice: float = LEAST_DICE,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence templates that a run of a text's words resembles.

    Returns the id column, licence, dice and the first and last line of the likest run, counted
    from 0. Null and empty texts have none; repeated rows give repeated results. Only the
    templates travel to the tasks, and no text is shuffled.
    """
    texts = TEMPLATES if templates is None else templates
    shared = _Templates(texts, least_dice)
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = source.select("id").schema.add("licence", "string").add("dice", "double") \
        .add("first_line", "long").add("last_line", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in words_of.blocks(batch.column(1)):
                found = list(shared.scan(words_of.LOWER[data], offsets))
                if found:
                    row, *rest = zip(*found, strict=True)
                    kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(np.array(row) + first)),
                         *(pa.array(x, t) for x, t in zip(rest, kinds, strict=True))], names=schema.names)

    return source.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def document_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
