"""Token ids of whole texts with the ``tokenizers`` library, remembering what the words between spaces give.

Natural text repeats most of its words, and in the vocabularies handled here no
token reaches across the place where a space follows a visible character. So a
text is cut there, each distinct piece is encoded once, and the ids are joined.
Texts in which spaces and line ends follow each other are cut by the slower rule
"white space belongs to what follows". The result equals encoding the whole text.
"""

from __future__ import annotations

import json
import re
import string
import struct

import numpy as np
import pyarrow.fs as pafs

#: White space as the vocabularies' split patterns understand it.
WHITE_SPACE = "".join(
    map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)
_PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
_OPEN = re.compile(f"^$|^[{WHITE_SPACE}]|[{WHITE_SPACE}]$")
#: Punctuation that always forms tokens apart from a word before it (an apostrophe may not).
_TAIL = string.punctuation.replace("'", "")
#: Letters up to here have one form only and one small letter each.
_LAST_PLAIN = chr(0x12F)


def read_file(path: str) -> bytes:
    """The bytes of a small file, by local path or by the URI of a store that Arrow can open."""
    if "://" not in path:
        with open(path, "rb") as f:
            return f.read()
    store, inner = pafs.FileSystem.from_uri(path)
    with store.open_input_stream(inner, compression=None) as f:
        return f.read()


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Memory(dict):
    """Remembers what ``make`` returns for up to twice ``limit`` keys, and those asked for lately at least.

    Texts of more than ``LONGEST`` characters aren't remembered, so the limit bounds the memory taken as well.
    """

    LONGEST = 48

    def __init__(self, make, limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
            if isinstance(key, str) and len(key) > self.LONGEST:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """``encode(text)`` gives a text's ids as an array, equal to the library's without added special tokens.

    ``folded`` vocabularies drop white space and capitals; others keep a space as
    the first character of a word. A vocabulary whose splitting rule is not one of
    these two gets every text whole.
    """

    def __init__(self, definition: bytes, memory: int = 15 << 16):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(definition)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(definition)
        self.size = 1 + max(max(spec["model"]["vocab"].values()), *(t["id"] for t in spec["added_tokens"]), 0)
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        split = spec.get("pre_tokenizer") or {}
        steps = split.get("pretokenizers", [split])
        bytewise = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
        self.folded = bytewise and len(steps) == 2 and steps[0].get("invert") and steps[0].get("behavior") == "Removed"
        self.by_piece = self.folded or bytewise and len(steps) == 1 and steps[0].get("use_regex") and not spec["normalizer"]
        self.letters = byte_letters()
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.words = Memory(self._word, memory // 16)  # of words that punctuation follows
        self.after_space = Memory(self._after_space, memory)
        self.pieces = Memory(self._whole, memory // 4)

    def _whole(self, text: str) -> bytes:
        return self._packed(self.library.encode(text, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def _word(self, word: str) -> bytes:
        shown = word if word.isascii() and word.isalpha() else word.encode().decode("latin-1").translate(self.letters)
        return self._packed([t.id for t in self.library.model.tokenize(shown)])

    def _after_space(self, piece: str) -> bytes:
        """Ids of a piece and the space before it. A plain word is remembered as a piece only, not as a word too."""
        if piece.isalpha() and max(piece) <= _LAST_PLAIN:
            return self._word(piece.lower() if self.folded else " " + piece)
        return self._piece(piece, " ")

    def _piece(self, piece: str, before: str) -> bytes:
        """Ids of what stands between two spaces, with the space ``before`` it, if any.

        Raises ValueError if white space at an end of the piece joins that outside it.
        """
        body = piece.rstrip(_TAIL)
        if body.isalpha() and max(body) <= _LAST_PLAIN:
            word = self.words[body.lower() if self.folded else before + body]
            return word + self.pieces[piece[len(body) :]] if len(body) < len(piece) else word
        if _OPEN.search(piece):
            raise ValueError
        line, end, rest = piece.partition("\n")
        if end and not _OPEN.search(line) and not _OPEN.search(rest):
            return self._piece(line, before) + (b"" if self.folded else self.pieces[end]) + self._piece(rest, "")
        return self._whole(before + piece)

    def encode_bytes(self, text: str) -> bytes:
        if not self.by_piece:
            return self._whole(text)
        head, *rest = text.split(" ")
        try:
            return (self._piece(head, "") if head else b"") + b"".join(map(self.after_space.__getitem__, rest))
        except ValueError:
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def encode(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.encode_bytes(text or ""), dtype=self.dtype)


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str, memory: int = 15 << 16) -> TextEncoder:
    """The encoder of a vocabulary file that remembers about ``memory`` words, made once in each Python process."""
    if (path, memory) not in _ENCODERS:
        _ENCODERS[path, memory] = TextEncoder(read_file(path), memory)
    return _ENCODERS[path, memory]
