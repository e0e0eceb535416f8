"""Token ids of whole texts, encoding each distinct piece of text once."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# Tokens of both public byte-pair vocabularies never cross these borders. Texts with other white space are
# encoded whole, as there the split depends on what follows.
_PIECE = re.compile(r" ?[^ \n]+|[ \n]+(?![^ \n])|[ \n]+")
_OTHER_SPACE = re.compile("[\t\x0b-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_UNEVEN = ("  ", " \n", "\n ", "\n\n", "\0")
_LETTERS = "".join(chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha())
_WORD = re.compile(rf"( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")  # no apostrophe: it may belong to the letters after it
_MOST_PIECES = 1_000_000
_RANKS_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    """The vocabulary, read once for all tasks of a Python worker: each reading takes some megabytes for good."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return tokenizer


class TextEncoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids, by a byte-pair vocabulary without special tokens.

    ``path`` is a vocabulary of the tokenizers library (.json) or a list of byte-level ranks (.tiktoken), which
    encodes faster. Natural text repeats its words, so this dictionary keeps pieces with their ids, up to a fixed
    number. Words of plain letters go to a .json vocabulary's model directly, which spares the bookkeeping of
    character places.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        if path.endswith(".tiktoken"):
            with open(path, "rb") as lines:
                ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
            self._ranks = tiktoken.Encoding(os.path.basename(path), pat_str=_RANKS_PATTERN, mergeable_ranks=ranks,
                                            special_tokens={})
            return
        self._ranks = None
        self._tokenizer = _tokenizer(path)
        self._model = self._tokenizer.model
        self._letters = str.maketrans({c: self._in_vocabulary(c) for c in _LETTERS + " "})

    def _in_vocabulary(self, char: str) -> str:
        if self._tokenizer.normalizer:
            char = self._tokenizer.normalizer.normalize_str(char)
        return "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(char))

    def _whole(self, text: str) -> bytes:
        if self._ranks:
            return array("I", self._ranks.encode_ordinary(text)).tobytes()
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, piece: str) -> bytes:
        word = None if self._ranks else _WORD.fullmatch(piece)
        if not word:
            ids = self._whole(piece)
        elif word[2]:
            ids = self[word[1]] + self[word[2]]
        else:
            ids = array("I", [t.id for t in self._model.tokenize(piece.translate(self._letters))]).tobytes()
        if len(self) >= _MOST_PIECES:
            self.clear()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids' bytes. They equal encoding the text in one piece."""
        if _OTHER_SPACE.search(text):
            return self._whole(text)
        if not text or text[-1] in " \n" or any(map(text.__contains__, _UNEVEN)):
            return b"".join(map(self.__getitem__, _PIECE.findall(text)))
        # every space starts a piece, and so does every word after a line's end
        return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").replace("\n", "\0\n\0").strip("\0").split("\0")))
