"""License scan: where documents name or quote a license.

A license notice is written as a template. Its mandatory words must match
exactly and in order; `[ ... ]` encloses words that may be missing, and `{n}`
stands for up to n words of any kind (names, years, versions). Each template is
compiled into a token automaton, a table of states and the words that lead on,
which reads the words of a text from every place where the template's first
words stand. It stops at the first word that leads nowhere, so time grows with the text.

Short licenses are known by their whole wording, long ones by their notice or by the title
and first clause of their text. To require the whole wording of a long license, or to add
one, pass `templates` of your own: the published text is a template as it stands, once
`wording` has taken its words.

Besides, plain license names are found wherever their words stand consecutively.
Both work on lower-cased words of letters, digits and non-ASCII characters.

Defined results: a null or empty text has no words, no labels and score 0; repeated rows
give repeated results; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

MIT_GRANT = (
    "permission is hereby granted free of charge to any person obtaining a copy of {4} software and associated "
    "documentation files [the software] to deal in the software without restriction including without limitation "
    "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
    "permit persons to whom the software is furnished to do so "
)
MIT_CONDITION = (
    "subject to the following conditions the above copyright notice and this permission notice "
    "[including the next paragraph] shall be included in all copies or substantial portions of the software "
)
MIT_DISCLAIMER = (
    "the software is provided {2} without warranty of any kind express or implied including but not limited to the "
    "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {12} be "
    "liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from "
    "out of or in connection with the software or the use or other dealings in the software"
)
BSD_GRANT = (
    "redistribution and use [of this software] in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met {1} redistributions of source code must retain the above copyright "
    "notice this list of conditions and the following disclaimer {1} redistributions in binary form must reproduce the "
    "above copyright notice this list of conditions and the following disclaimer in the documentation and or other "
    "materials provided with the distribution "
)
BSD_ADVERTISING = (
    "{1} all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by {20} "
)
BSD_NAMES = (
    "{1} neither the name of {16} may be used to endorse or promote products derived from this software without "
    "specific prior written permission "
)
APACHE_CONDITIONS = (
    "{1} the end user documentation included with the redistribution if any must include the following acknowledgment "
    "this product includes software developed by {12} alternately this acknowledgment may appear in the software itself "
    "if and wherever such third party acknowledgments normally appear {1} the names {12} must not be used to endorse or "
    "promote products derived from this software without prior written permission for written permission please contact "
    "{6} products derived from this software may not be called {4} nor may {4} appear in their name without prior "
    "written permission of {6} "
)
BSD_DISCLAIMER = (
    "this software is provided {24} {1} or implied warranties including but not limited to the implied "
    "warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {24} be liable "
    "for any direct indirect incidental special exemplary or consequential damages including but not limited to "
    "procurement of substitute goods or services loss of use data or profits or business interruption however caused "
    "and on any theory of liability whether in contract strict liability or tort including negligence or otherwise "
    "arising in any way out of the use of this software even if advised of the possibility of such damage"
)
ISC_GRANT = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies "
ISC_DISCLAIMER = (
    "the software is provided {2} and {8} disclaims all warranties with regard to this software including all implied "
    "warranties of merchantability and fitness in no event shall {8} be liable for any special direct indirect or "
    "consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action of "
    "contract negligence or other tortious action arising out of or in connection with the use or performance of this software"
)

ZLIB = (
    "this software is provided {2} without any express or implied warranty in no event will {4} be held liable for any "
    "damages arising from the use of this software permission is granted to anyone to use this software for any purpose "
    "including commercial applications and to alter it and redistribute it freely subject to the following restrictions "
    "{1} the origin of this software must not be misrepresented you must not claim that you wrote the original software if "
    "you use this software in a product an acknowledgment in the product documentation would be appreciated but is not "
    "required {1} altered source versions must be plainly marked as such and must not be misrepresented as being the "
    "original software {1} this notice may not be removed or altered from any source distribution"
)
BOOST = (
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license the software to use reproduce display distribute execute and "
    "transmit the software and to prepare derivative works of the software and to permit third parties to whom the "
    "software is furnished to do so all subject to the following the copyright notices in the software and this entire "
    "statement including the above license grant this restriction and the following disclaimer must be included in all "
    "copies of the software in whole or in part and all derivative works of the software unless such copies or derivative "
    "works are solely in the form of machine executable object code generated by a source language processor the software "
    "is provided {2} without warranty of any kind express or implied including but not limited to the warranties of "
    "merchantability fitness for a particular purpose title and non infringement in no event shall {12} be liable for any "
    "damages or other liability whether in contract tort or otherwise arising from out of or in connection with the "
    "software or the use or other dealings in the software"
)
FSF_COPYING = "{40} everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed"

# Notices, and whole texts of short licenses, as their publishers word them, by the label they prove.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("gpl-2.0", "under the [terms of the] gnu general public license {12} version 2"),
    ("gpl-3.0", "under the [terms of the] gnu general public license {12} version 3"),
    ("lgpl-2.0", "under the [terms of the] gnu library general public license {12} version 2"),
    ("lgpl-2.1", "under the [terms of the] gnu lesser general public license {12} version 2 1"),
    ("lgpl-3.0", "under the [terms of the] gnu lesser general public license {12} version 3"),
    ("agpl-3.0", "under the [terms of the] gnu affero general public license {12} version 3"),
    ("mit-license", "under the [terms of the] mit license"),
    ("mit-license", MIT_GRANT + MIT_CONDITION + MIT_DISCLAIMER),
    ("mit-0", MIT_GRANT + MIT_DISCLAIMER),
    ("json", MIT_GRANT + MIT_CONDITION + "the software shall be used for good not evil " + MIT_DISCLAIMER),
    ("bsd-2-clause", BSD_GRANT + BSD_DISCLAIMER),
    ("bsd-3-clause", BSD_GRANT + BSD_NAMES + BSD_DISCLAIMER),
    ("bsd-4-clause", BSD_GRANT + BSD_ADVERTISING + BSD_NAMES + BSD_DISCLAIMER),
    ("apache-1.1", BSD_GRANT + APACHE_CONDITIONS + BSD_DISCLAIMER),
    ("isc", ISC_GRANT + ISC_CONDITION + ISC_DISCLAIMER),
    ("0bsd", ISC_GRANT + ISC_DISCLAIMER),
    ("zlib", ZLIB),
    ("bsl-1.0", BOOST),
    ("bsl-1.0", "distributed under the boost software license version 1 0"),
    ("apache-2.0", "apache license version 2 0 january 2004 {6} terms and conditions for use reproduction and distribution"),
    ("gpl-2.0", "gnu general public license version 2 june 1991 " + FSF_COPYING),
    ("gpl-3.0", "gnu general public license version 3 29 june 2007 " + FSF_COPYING),
    ("lgpl-2.1", "gnu lesser general public license version 2 1 february 1999 " + FSF_COPYING),
    ("lgpl-3.0", "gnu lesser general public license version 3 29 june 2007 " + FSF_COPYING),
    ("agpl-3.0", "gnu affero general public license version 3 19 november 2007 " + FSF_COPYING),
    ("mpl-2.0", "mozilla public license version 2 0 1 definitions 1 1 contributor means each individual or legal entity"),
    ("cc0-1.0", "cc0 1 0 universal {80} statement of purpose"),
    ("cc0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-4.0", "under [a] [the] cc by 4 0"),
    ("cc-by-nc-4.0", "under [a] [the] cc by nc 4 0"),
    ("cc-by-sa-4.0", "under [a] [the] cc by sa 4 0"),
    ("cc-by-4.0", "under a creative commons attribution 4 0 [international] license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)
ANY = b"*"


class TokenAutomaton:
    """States 0..n, the words that lead from each state to the next, and free steps."""

    def __init__(self, template: str):
        self.steps: list[dict[bytes, int]] = [{}]
        self.free: list[set[int]] = [set()]
        opened = None
        for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened = len(self.steps) - 1
            elif part == "]":
                self.free[opened].add(len(self.steps) - 1)
            elif part[0] == "{":
                first, last = len(self.steps) - 1, len(self.steps) - 1 + int(part[1:-1])
                for _ in range(last - first):
                    self._add(ANY)
                for state in range(first, last):
                    self.free[state].add(last)
            else:
                self._add(part.encode())
        self.accepts = len(self.steps) - 1
        self.first_words = b" " + re.match(r"[^\[{]+", template)[0].strip().encode() + b" "

    def _add(self, word: bytes) -> None:
        self.steps[-1][word] = len(self.steps)
        self.steps.append({})
        self.free.append(set())

    def _closed(self, states: set[int]) -> set[int]:
        """The states and all that free steps reach from them."""
        found, todo = set(states), list(states)
        while todo:
            new = self.free[todo.pop()] - found
            found |= new
            todo += new
        return found

    def accepts_prefix(self, words: list[bytes], start: int = 0) -> bool:
        """Whether the template matches a run of words that begins at `start`."""
        states = self._closed({0})
        for at in range(start, len(words)):
            if self.accepts in states or not states:
                break
            after = (self.steps[s].get(key) for s in states for key in (words[at], ANY))
            states = self._closed({s for s in after if s is not None})
        return self.accepts in states


def wording(text: str) -> str:
    """The words of a published license, as a template that requires all of them."""
    return b" ".join(text.encode("utf-8", "replace").translate(WORD_BYTES).split()).decode()


def places(text: bytes, phrase: bytes) -> Iterator[int]:
    """Where the phrase stands; both have a space before and after every word."""
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def word_numbers(line: bytes, found: Iterator[int]) -> Iterator[int]:
    """How many words stand before each of the rising places."""
    number = before = 0
    for at in found:
        number += line.count(b" ", before, at)
        before = at
        yield number


def scan(text: str | None, automata: list[tuple[str, TokenAutomaton]]) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    words = (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()
    line = b" " + b" ".join(words) + b" "
    named = {label: list(places(line, b" " + phrase.encode() + b" ")) for phrase, label in NAMES.items()}
    starts = [at for found in named.values() for at in found]
    base = sorted(label for label, found in named.items() if found)
    quoted = {
        label
        for label, automaton in automata
        if any(automaton.accepts_prefix(words, n) for n in word_numbers(line, places(line, automaton.first_words)))
    }
    return (
        len(words),
        len(starts),
        line.count(b" ", 0, min(starts)) if starts else None,
        line.count(b" ", 0, max(starts)) if starts else None,
        ",".join(base),
        ",".join(sorted({*base, *quoted})),
        1.0 if quoted else 0.5 if base else 0.0,
    )


COLUMNS = {
    "n_words": "BIGINT",
    "n_base": "BIGINT",
    "first_word": "BIGINT",
    "last_word": "BIGINT",
    "base_labels": "STRING",
    "labels": "STRING",
    "score": "DOUBLE",
}


def scan_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per document: its words, the places of license names, and all labels.

    score is 1 if a notice matches a template, 0.5 if a license is only named,
    and 0 otherwise. `templates` are pairs of a label and the wording that proves it.
    """
    automata = [(label, TokenAutomaton(template)) for label, template in templates]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([scan(text, automata) for text in batch["text"]], columns=list(COLUMNS), dtype=object)
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            for name in ("first_word", "last_word"):
                found[name] = found[name].astype("Int64")
            yield found

    schema = ", ".join(["doc_id BIGINT", *(f"{name} {kind}" for name, kind in COLUMNS.items())])
    return documents.select("doc_id", "text").mapInPandas(run, schema)


def license_scan(spark: SparkSession, base: str) -> DataFrame:
    """Which licenses the documents name or quote, and where."""
    return scan_licenses(spark.read.parquet(f"{base.rstrip('/')}/documents.parquet"))
