"""Token ids of whole texts from a ``tokenizers`` file, with repeated words encoded once."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

# White space as the tokenizers' split patterns see it (Unicode White_Space).
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_RARE_SPACE = re.compile("[\\t\\v-\\r\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
_LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
_MOST_WORDS = 1_000_000

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the
# others, in order, as the characters from U+0100 on.
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_LETTERS = {b: chr(256 + i) for i, b in enumerate(_UNPRINTED)}


class TextEncoder:
    """Encodes texts as ``Tokenizer.encode`` does with ``add_special_tokens=False``.

    The split patterns of byte-level and word vocabularies never join text
    across the last white-space character before a word. So each word, with
    its leading space or line feed, is encoded once per worker and looked up
    afterwards. The table of known words is emptied when it reaches a million
    entries. A text that holds an added token, such as ``<|endoftext|>``, is encoded
    whole, since these tokens may span or cut words.
    """

    def __init__(self, path: str) -> None:
        # One thread per task: Spark runs a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 1 << 16 else np.dtype("<u4")
        self._code = "H" if self.dtype.itemsize == 2 else "I"
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._lower = self._tokenizer.normalizer is not None
        self._space = self._plain("a b")[len(self._plain("a")):] != self._plain("b")
        self._newline = self._plain("\n")
        self._marks = {mark: self._plain(mark) for mark in ",."}

    def _plain(self, piece: str) -> bytes:
        ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _word(self, word: str, spaced: bool) -> bytes:
        """Ids of one word; Latin letters go straight to the merge model."""
        if not _LATIN_WORD(word):
            return self._plain(" " + word if spaced else word)
        if self._lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        if spaced and self._space:
            word = _BYTE_LETTERS[32] + word
        return array(self._code, [token.id for token in self._model.tokenize(word)]).tobytes()

    def _learn(self, piece: str) -> bytes:
        """Ids of a piece: a word after a space, or a line feed and the word after it."""
        known = self._known
        if piece[-1:] in self._marks and piece[-2:-1].isalpha():
            # A comma or full stop after a letter is a token of its own.
            stem = known.get(piece[:-1]) or self._learn(piece[:-1])
            ids = stem + self._marks[piece[-1]]
        elif piece[:1] == "\n":
            ids = self._newline + (self._word(piece[1:], False) if len(piece) > 1 else b"")
        else:
            ids = self._word(piece, True)
        known[piece] = ids
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian ids of each text (``dtype``); a null text has none."""
        if len(self._known) > _MOST_WORDS:
            self._known.clear()
        return [self._text(text) if text else b"" for text in texts]

    def _text(self, text: str) -> bytes:
        for token in self._added:
            if token in text:
                return self._plain(text)
        text = "\n" + text
        if ("  " in text or "\n\n" in text or "\n " in text or " \n" in text or text[-1] == " "
                or _RARE_SPACE.search(text)):
            return b"".join([self._plain(p) for p in _PIECES.findall(text[1:])])
        pieces = text.replace("\n", " \n").split(" ")
        ids = list(map(self._known.get, pieces))
        ids[0] = b""
        at = -1
        for _ in range(ids.count(None)):
            at = ids.index(None, at + 1)
            ids[at] = self._known.get(pieces[at]) or self._learn(pieces[at])
        return b"".join(ids)[len(self._newline):]


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; later tasks reuse its known words."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(texts: pa.Array, path: str) -> tuple[list[bytes], np.dtype]:
    """Ids of an Arrow column of texts, and their type."""
    encoder = text_encoder(path)
    return encoder.encode(texts.to_pylist()), encoder.dtype
