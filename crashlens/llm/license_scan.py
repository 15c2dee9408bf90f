"""Finding licence notices by templates whose optional and replaceable regions are marked up.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose words that may be missing;
``<<var;match="...">>`` stands for one word that matches the expression, or with
``.+`` for one or more words of any kind. All other wording is mandatory. Each
template is compiled into an automaton over words; a text is accepted where the
automaton can read it from some word on to its end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.words import FOLD

#: Phrases that name a licence wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_SUBJECT = '<<beginOptional>>this <<var;match="software|work|file|code|project|document|text|program">> is <<endOptional>>'
_GRANT = _SUBJECT + '<<var;match="licensed|released|distributed|published|available">> under <<beginOptional>>the terms of <<endOptional>>'

_ITEM = '<<beginOptional>><<var;match="[0-9]|[a-d]|i+">> <<endOptional>>'

_MIT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the rights to use
copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software
is furnished to do so subject to the following conditions
the above copyright notice and this permission notice <<beginOptional>>including the next paragraph <<endOptional>>shall be
included in all copies or substantial portions of the software
the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall <<var;match=".+">> be liable for any
claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in connection with
the software or the use or other dealings in the software"""

_BSD = f"""redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met
{_ITEM}redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
{_ITEM}redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution
<<beginOptional>>{_ITEM}all advertising materials mentioning features or use of this software must display the following
acknowledgement this product includes software developed by <<var;match=".+">><<endOptional>>
<<beginOptional>>{_ITEM}neither the name of <<var;match=".+">> nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission<<endOptional>>
this software is provided by <<var;match=".+">> as is and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall
<<var;match=".+">> be liable for any direct indirect incidental special exemplary or consequential damages including but not
limited to procurement of substitute goods or services loss of use data or profits or business interruption however caused and
on any theory of liability whether in contract strict liability or tort including negligence or otherwise arising in any way
out of the use of this software even if advised of the possibility of such damage"""

_GPL = """<<beginOptional>><<var;match="[^ ]+">> is free software <<endOptional>>you <<var;match="can|may">> redistribute it
and or modify it under the terms of the gnu general public license as published by the free software foundation
<<beginOptional>>either <<endOptional>>version 3<<beginOptional>> of the license<<endOptional>>
<<beginOptional>>or at your option any later version<<endOptional>>
<<beginOptional>><<var;match=".+">> distributed in the hope that it will be useful but without any warranty without even the
implied warranty of merchantability or fitness for a particular purpose see the gnu general public license for more
details<<endOptional>>"""

#: Notices by label, with their replaceable and optional regions.
TEMPLATES = [
    ("mit", _GRANT + "the mit license"),
    ("mit", _MIT),
    ("apache-2", _GRANT + "the apache license version 2<<beginOptional>> 0<<endOptional>>"),
    ("cc-by-nc", _GRANT + '<<beginOptional>>a <<endOptional>>cc by nc<<beginOptional>> <<var;match="[1-4]">> 0<<endOptional>>'),
    ("cc-by-nc", _GRANT + "a creative commons attribution noncommercial<<beginOptional>> 4 0 international<<endOptional>> license"),
    ("gpl-3", _GRANT + "the gnu general public license<<beginOptional>> as published by the free software foundation either<<endOptional>> version 3"),
    ("gpl-3", _GPL),
    ("bsd", _BSD),
    ("mpl-2", _SUBJECT + "subject to the terms of the mozilla public license v 2 0"),
]

_MARK = re.compile(r'<<(beginOptional|endOptional|var;[^>]*?match="([^"]*)"[^>]*)>>')
_ANY = re.compile(rb"")


class TemplateAutomaton:
    """The automaton of one template; its states are places in the wording, determinised as texts need them."""

    def __init__(self, label: str, markup: str):
        self.label = label
        self.tests: list[tuple[int, bytes | re.Pattern, int]] = []
        jumps: list[tuple[int, int]] = []
        opened, here, at, mandatory = [], 0, 0, []
        for mark in [*_MARK.finditer(markup), None]:
            for word in markup[at : mark.start() if mark else len(markup)].encode().translate(FOLD).split():
                self.tests.append((here, word, here + 1))
                here += 1
                if not opened:
                    mandatory.append(word)
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "beginOptional":
                opened.append(here)
            elif mark[1] == "endOptional":
                jumps.append((opened.pop(), here))
            else:
                several = mark[2] == ".+"
                self.tests.append((here, _ANY if several else re.compile(mark[2].encode()), here + 1))
                here += 1
                if several:
                    self.tests.append((here, _ANY, here))
        self.end, self.jumps = here, jumps
        self.anchor = max(mandatory, key=lambda w: (w not in (b"license", b"the", b"under"), len(w)))
        self.start = self._closed({0})
        self.moves: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}

    def _closed(self, states: set[int]) -> frozenset[int]:
        grown = True
        while grown:
            more = {b for a, b in self.jumps if a in states} - states
            states, grown = states | more, bool(more)
        return frozenset(states)

    def _move(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        to = {
            b for a, test, b in self.tests
            if a in states and (test == word if isinstance(test, bytes) else test is _ANY or test.fullmatch(word))
        }
        return self._closed(to)

    def accept(self, words: list[bytes], first: int) -> int:
        """Words of the longest notice that begins at ``first``; 0 if there is none."""
        states, longest = self.start, 0
        for k in range(first, len(words)):
            key = (states, words[k])
            to = self.moves.get(key)
            if to is None:
                to = self._move(*key)
                if to:  # dead ends aren't remembered, as any word can lead there
                    self.moves[key] = to
            states = to
            if not states:
                break
            if self.end in states:
                longest = k + 1 - first
        return longest

    def search(self, words: list[bytes]) -> int:
        """Words of the longest notice anywhere."""
        return max((self.accept(words, k) for k in range(len(words)) if self._move(self.start, words[k])), default=0)


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None, id_column: str = "doc_id"
) -> DataFrame:
    """Per row of ``docs``: the licences its text names or grants.

    ``n_words``; ``n_base``, the places of all ``phrases``, with the first and last
    of them as ``first_word`` and ``last_word`` (null if none); ``base_labels`` and
    ``labels``, of phrases alone and of phrases and templates, sorted and joined by
    commas (empty if none); ``score``, the largest share of a template's wording
    that an accepted notice has, 0.5 for a phrase outside any notice, else 0.
    A null text counts as empty. Repeated rows and null ids each get a row.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    kind = docs.schema[id_column].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [TemplateAutomaton(*t) for t in templates]
        wanted = [(phrase.encode().translate(FOLD).split(), label) for phrase, label in phrases.items()]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                folded = (text.as_py() or "").encode().translate(FOLD)
                words, places, base, found, score = folded.split(), [], set(), set(), 0.0
                for phrase, label in wanted:
                    if max(phrase, key=len) in folded:
                        here = [k for k, w in enumerate(words) if w == phrase[0] and words[k : k + len(phrase)] == phrase]
                        places += here
                        base |= {label} if here else set()
                for automaton in automata:
                    if automaton.anchor in folded:
                        n = automaton.search(words)
                        found |= {automaton.label} if n else set()
                        score = max(score, min(1.0, n / automaton.end))
                ends = (min(places), max(places)) if places else (None, None)
                labels = [",".join(sorted(x)) for x in (base, base | found)]
                rows.append((len(words), len(places), *ends, *labels, max(score, 0.5 if places else 0.0)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", *names])

    return docs.selectExpr(f"`{id_column}` AS id", "text").mapInArrow(
        scan,
        f"id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double",
    ).withColumnRenamed("id", id_column)
