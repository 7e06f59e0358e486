"""Token ids of whole texts from a stored tokenizer, with a cache of encoded pieces.

Byte-level BPE splits a text before merging, and white space always starts a new piece. So
a text can be encoded piece by piece, and most pieces of a corpus repeat: each worker
keeps the ids of the pieces it has met lately and asks the tokenizer only for others.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

from tokenizers import Tokenizer

#: Unicode white space, as the tokenizers' split patterns mean it.
_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECE = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_CLOSING = ".,;:!?#$%&*|"
CACHED_PIECES = 1_000_000
GROUP_CHARS = 4_000_000


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as a visible character: printable ones as
    themselves, all others in order from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: chr(256 + k) for k, byte in enumerate(hidden)}


_LETTERS = _byte_letters()
_SPELLED = [_LETTERS.get(byte, chr(byte)) for byte in range(256)]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    return {_LETTERS.get(byte, chr(byte)): byte for byte in range(256)}


def groups_of(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` (null as empty) in runs of about ``chars`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size > chars:
            yield group
            group, size = [], 0
    if group:
        yield group


class _Pieces(dict):
    """Ids of pieces, as little-endian 32-bit integers, encoded when first asked for.

    What ``older`` pieces still know is taken over from them.
    """

    def __init__(self, tokenizer: Tokenizer, older: dict[str, bytes]):
        super().__init__()
        self._tokenizer, self._merges, self._older = tokenizer, tokenizer.model, older

    def renewed(self) -> _Pieces:
        """Empty pieces that take over from these, but no longer from the ones before."""
        self._older = {}
        return _Pieces(self._tokenizer, self)

    def __missing__(self, piece: str) -> bytes:
        if piece in self._older:
            self[piece] = encoded = self._older[piece]
            return encoded
        word = piece.rstrip(_CLOSING)
        latin = word.removeprefix(" ").isalpha() and (word.isascii() or max(word) < "\u0250")
        if latin and word != piece:  # letters and the marks after them are split from each other
            self[piece] = encoded = self[word] + self[piece[len(word) :]]
            return encoded
        if latin:  # a word of Latin letters is never split, so it can go to the merges directly
            if piece.isascii():
                spelled = piece.replace(" ", _LETTERS[32])
            else:
                spelled = "".join(map(_SPELLED.__getitem__, piece.encode()))
            ids = [token.id for token in self._merges.tokenize(spelled)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = encoded = struct.pack(f"<{len(ids)}I", *ids)
        return encoded


class PieceEncoder:
    """Encodes texts to little-endian 32-bit ids."""

    def __init__(self, path: str, cached_pieces: int = CACHED_PIECES):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._known = _Pieces(tokenizer, {})
        self._cached_pieces = cached_pieces

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            if len(self._known) > self._cached_pieces // 2:
                self._known = self._known.renewed()
            yield b"".join(map(self._known.__getitem__, _PIECE.findall(text or "")))


@lru_cache(maxsize=2)
def piece_encoder(path: str, cached_pieces: int = CACHED_PIECES) -> PieceEncoder:
    """The worker's encoder for a tokenizer file."""
    return PieceEncoder(path, cached_pieces)
