"""Exact token counts from a finite-state transducer compiled from a byte-pair vocabulary.

Byte-pair merging has a property that makes counting sequential: the encoding of
every prefix of a word ends in exactly one token, namely the one that may stand
after the last token of what precedes it. So a deterministic machine can read a
word letter by letter. Its state holds, for each place where an unfinished token
may have begun, the position in the vocabulary's trie, the token that ends there
and the tokens counted since; its transitions carry the change in the number of
emitted tokens. States are built when a text first needs them.

White space returns the machine to its start, so what a stretch of text does to
*any* state is described by the text up to its first white space, the tokens
counted between, and the text after its last white space. Such maps compose
associatively; long texts are cut anywhere, mapped chunk by chunk, and combined
in a prefix scan.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.encoding import WHITE_SPACE, Memory, byte_letters, read_file

_END = "\n"  # stands after the last letter of a word in the trie; no vocabulary writes it
_FIRST_GAP = re.compile(f"[{WHITE_SPACE}]")


class WordTransducer:
    """``count(word)``: how many tokens a word gets, by merging rules with an end-of-word mark."""

    def __init__(self, vocabulary: dict[str, int], merges: list, end_mark: str, states: int = 1 << 18):
        self.end_mark, self.limit = end_mark, states
        self.rank = {}
        parts: dict[str, tuple[str, str, int]] = {}
        for order, merge in enumerate(merges):
            left, right = merge if isinstance(merge, (list, tuple)) else merge.split(" ")
            self.rank[left, right] = order
            parts.setdefault(left + right, (left, right, order))
        self.parts = parts
        self.trie: list[dict[str, int]] = [{}]
        self.token: list[str | None] = [None]
        for text in vocabulary:
            whole = bool(end_mark) and text.endswith(end_mark) and text != end_mark
            letters = [*(text[: -len(end_mark)] if whole else text)]
            if whole:
                letters[-1] += _END
            node = 0
            for letter in letters:
                if letter not in self.trie[node]:
                    self.trie[node][letter] = len(self.trie)
                    self.trie.append({})
                    self.token.append(None)
                node = self.trie[node][letter]
            self.token[node] = text
        self.edges = {False: Memory(lambda t: self._edge(t, 1), states), True: Memory(lambda t: self._edge(t, 0), states)}
        self.fits = Memory(lambda pair: self._fits(*pair), states)
        self._forget()

    def _forget(self) -> None:
        self.number = {((0, None, 0),): 0}
        self.states = [((0, None, 0),)]
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """What stands at an edge of a token while it is being merged: each part, and when it is merged away."""
        found, until = [(token, float("inf"))], self.parts.get(token)
        while until:
            found.append((until[side], until[2]))
            until = self.parts.get(until[side])
        return found

    def _fits(self, left: str, right: str) -> bool:
        """Whether two tokens stay apart: no merge across the border comes before those that made them."""
        for a, gone_a in self.edges[False][left]:
            for b, gone_b in self.edges[True][right]:
                order = self.rank.get((a, b))
                if order is not None and order < gone_a and order <= gone_b:
                    return False
        return True

    def _step(self, state: int, letter: str) -> tuple[int, int]:
        """The next state and the change in tokens, for one more letter."""
        going, last, change = [], None, 0
        for node, before, since in self.states[state]:
            node = self.trie[node].get(letter)
            if node is None:
                continue
            token = self.token[node]
            if last is None and token is not None and (before is None or self.fits[before, token]):
                last, change = token, 1 - since
            going.append((node, before, since))
        if last is None:
            raise KeyError(letter)
        after = (*((node, before, since + change) for node, before, since in going), (0, last, 0))
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        return self.number[after], change

    def count(self, word: str) -> int:
        if len(self.states) > self.limit:
            self._forget()
        state = total = 0
        letters = [*word]
        if self.end_mark:
            letters[-1] += _END
        for letter in letters:
            move = self.steps[state].get(letter)
            if move is None:
                move = self.steps[state][letter] = self._step(state, letter)
            state = move[0]
            total += move[1]
        return total


class ChunkMap(NamedTuple):
    """What a stretch of text does to the state before it; ``tail`` is None if it has no white space."""

    head: str
    tokens: int
    tail: str | None


class TokenCounter:
    """Counts a text's tokens in a vocabulary that drops white space and capitals and marks word ends.

    Words with letters outside the plain Latin range, marks and digits are split
    by the library's own rules first; special strings count as in the library.
    """

    def __init__(self, definition: bytes, memory: int = 1 << 20):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        library = Tokenizer.from_buffer(definition)
        spec = json.loads(definition)
        model = spec["model"]
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        if model["type"] != "BPE" or steps[0].get("behavior") != "Removed" or steps[-1].get("type") != "ByteLevel":
            raise ValueError("the vocabulary must be byte-level byte pairs that drop white space")
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.letters = byte_letters()
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")
        self.words = WordTransducer(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.plain = Memory(self._plain, memory // 2)
        self.pieces = Memory(self._piece, memory // 2)

    def _plain(self, word: str) -> int:
        return self.words.count(word.encode().decode("latin-1").translate(self.letters))

    def _piece(self, piece: str) -> int:
        """Tokens of a text without a space."""
        body = piece.rstrip(".,;:!?$%&*#")
        if body.isalpha() and max(body) <= chr(0x12F):
            return self.plain[body.lower()] + (self.plain[piece[len(body) :]] if len(body) < len(piece) else 0)
        total, at = 0, 0
        for special in [*self.special.finditer(piece), None]:
            between = piece[at : special.start() if special else len(piece)]
            if between:
                folded = self.normalizer.normalize_str(between)
                total += sum(self.words.count(word) for word, _ in self.splitter.pre_tokenize_str(folded))
            if special:
                total, at = total + 1, special.end()
        return total

    def chunk(self, text: str) -> ChunkMap:
        first = _FIRST_GAP.search(text)
        if first is None:
            return ChunkMap(text, 0, None)
        pieces = text[first.end() :].replace("\n", " ").split(" ")
        tail = pieces.pop()
        while _FIRST_GAP.search(tail):
            cut = _FIRST_GAP.search(tail)
            pieces.append(tail[: cut.start()])
            tail = tail[cut.end() :]
        return ChunkMap(text[: first.start()], sum(map(self.pieces.__getitem__, pieces)), tail)

    def then(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two neighbouring stretches; associative."""
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self.pieces[a.tail + b.head] + b.tokens, b.tail)

    def count(self, text: str | None, chunk_chars: int = 1 << 16) -> int:
        text = text or ""
        maps = [self.chunk(text[k : k + chunk_chars]) for k in range(0, len(text), chunk_chars)] or [self.chunk("")]
        while len(maps) > 1:  # neighbours are combined in pairs, as in a parallel scan
            maps = [self.then(*maps[k : k + 2]) if k + 1 < len(maps) else maps[k] for k in range(0, len(maps), 2)]
        head, tokens, tail = maps[0]
        return self.pieces[head] + tokens + (self.pieces[tail] if tail else 0)


_COUNTERS: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of UTF-8, ``n_tokens``, and whether these are more than ``limit``.

    ``vocabulary`` is the path of a tokenizer definition. A null text counts as
    empty, with 0 bytes and tokens; repeated rows and null ids each get a row.
    No data is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _COUNTERS:
            _COUNTERS[vocabulary] = TokenCounter(read_file(vocabulary))
        counter = _COUNTERS[vocabulary]
        for batch in batches:
            counts = pa.array((counter.count(t.as_py()) for t in batch["text"]), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["id"], batch["n_bytes"], counts], ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    counted = docs.selectExpr(
        f"`{id_column}` AS id", "CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes", "text"
    ).mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.selectExpr(f"id AS `{id_column}`", "n_bytes", "n_tokens", f"n_tokens > {int(limit)} AS over_limit")
