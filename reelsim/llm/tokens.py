"""Encoding whole texts to token ids, as packed little-endian bytes.

Byte-level BPE never merges across the boundary in front of a space that
follows or precedes a visible character.  A text is therefore cut at its
spaces, every distinct piece is encoded once per worker, and the ids of the
pieces are joined.  The ids equal those of encoding the text in one call.
Texts with spaces inside longer runs of white space are encoded in one call.

Control strings (such as an end-of-text mark) inside a text become their own
ids, as the tokenizers library does by default, or ordinary text on request.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import islice

import numpy as np
import regex
from tokenizers import Tokenizer

ID_DTYPE = np.dtype("<u4")
# Distinct pieces and words remembered per worker; beyond it a memory starts anew.
MEMORY_PIECES, MEMORY_WORDS = 1 << 19, 1 << 20
_INSIDE_WHITE_SPACE = re.compile(r"\s (?:\s|\Z)|\A (?:\s|\Z)")
# A space that such a match needs is followed by one of these or ends the text.
_WHITE_SPACE = [f" {c}" for c in map(chr, range(128)) if c.isspace()]
_WORDS = regex.compile(r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, all others for the letters from Ā on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class _Memory(dict):
    """Finds a missing value once."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer file.

    ``plain`` takes control strings inside a text as ordinary text."""

    def __init__(self, tokenizer_json: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = plain
        self.control = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitting = json.loads(tokenizer_json)["pre_tokenizer"] or {}
        self.usual_words = splitting.get("type") == "ByteLevel" and splitting.get("use_regex", True)
        self.pieces, self.words = _Memory(self._piece), _Memory(self._word)

    def _word(self, word: str) -> bytes:
        """The ids of one word, as the pre-tokenizer splits them."""
        if self.usual_words:
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        """The ids of a space and one piece, from those of its words, which repeat
        more often than the pieces (a word may end in a comma or a full stop)."""
        piece = f" {piece}"
        if self.usual_words:
            found = _WORDS.findall(piece)
        else:
            found = [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)]
        return b"".join([self.words[word] for word in found])

    def _in_one_call(self, text: str) -> bool:
        if any(mark in text for mark in self.control):
            return True
        if text.isascii() and text[-1] != " " and not any(pair in text for pair in _WHITE_SPACE):
            return False
        return bool(_INSIDE_WHITE_SPACE.search(text))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, ID_DTYPE).tobytes() for e in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The packed ids of every text; null counts as empty."""
        whole, cut = [], {}
        for k, text in enumerate(texts):
            if not text:
                continue
            if self._in_one_call(text):
                whole.append(k)
            else:
                cut[k] = text.split(" ")
        if len(self.pieces) > MEMORY_PIECES:
            self.pieces = _Memory(self._piece)
        if len(self.words) > MEMORY_WORDS:
            self.words = _Memory(self._word)
        out = [b""] * len(texts)
        for k, ids in zip(whole, self._ids([texts[k] for k in whole])):
            out[k] = ids
        heads = self._ids([parts[0] for parts in cut.values()])
        for (k, parts), head in zip(cut.items(), heads):
            out[k] = head + b"".join(map(self.pieces.__getitem__, islice(parts, 1, None)))
        return out


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, plain: bool = False) -> PieceEncoder:
    """One encoder per worker process and tokenizer."""
    return PieceEncoder(tokenizer_json, plain)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, read once where the job is started, so that
    workers need no access to the path."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
