"""Token ids of whole texts, put together from the ids of words that a worker remembers."""

from __future__ import annotations

import re
import struct

from tokenizers import Tokenizer

from ratecraft.llm.tokens import PRE_TOKENS

# A blank between two characters that are no white space: byte-level encoders always start a new piece there.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
# Where this occurs, not every blank starts a word.
BLANK_RUN = re.compile(r"\s\s")
# Words that a worker remembers before it starts anew, and the longest of them.
REMEMBERED = 1_000_000
LONGEST = 60


def words_of(text: str) -> list[str]:
    """The text, cut at single blanks between words; the blanks are left out."""
    plain = text[:1] != " " != text[-1:] and not BLANK_RUN.search(text)
    return text.split(" ") if plain else WORD_START.split(text)


def byte_level_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}


class WordIds(dict):
    """Token ids of a blank and the word behind it, by word; a missing word is encoded and kept.

    Ids are little-endian unsigned 32-bit integers.  ``model`` is the file of a
    byte-level encoder whose special tokens hold no blank.  With
    ``plain_specials`` their strings inside a text are plain text.
    """

    def __init__(self, model: bytes, plain_specials: bool = False, remembered: int = REMEMBERED):
        super().__init__()
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_buffer(model)
        self.merge = self.tokenizer.model.tokenize
        self.alphabet = byte_level_alphabet()
        self.specials = [] if plain_specials else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of a text that the encoder doesn't cut before it merges characters."""
        packed = self.pieces.get(piece)
        if packed is None:
            ids = [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.alphabet))]
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(piece) <= LONGEST:
                if len(self.pieces) >= self.remembered:
                    self.pieces.clear()
                self.pieces[piece] = packed
        return packed

    def exact(self, text: str) -> bytes:
        """Ids of a text, without a blank before it."""
        if any(s in text for s in self.specials):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self._piece, PRE_TOKENS.findall(text)))

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            packed = self._piece(" " + word)
        elif word[:-1].isalpha() and word[-1] in ".,;:!?":
            packed = self._piece(" " + word[:-1]) + self._piece(word[-1])
        else:
            packed = self.exact(" " + word)
        if len(word) <= LONGEST:
            if len(self) >= self.remembered:
                self.clear()
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *rest = words_of(text)
        return b"".join([self.exact(first), *map(self.__getitem__, rest)])
