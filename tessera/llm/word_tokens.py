"""Encoding texts with a byte-level BPE vocabulary, one distinct word at a time.

A byte-level BPE never joins a space with the character before it, so the ids of a text are those
of its pieces cut before such spaces. Each distinct piece is encoded once by the tokenizers
library and then looked up. New pieces are encoded many at a time as one text, whose ids
are divided again by the bytes that each id stands for.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

# Pieces remembered before the memory starts anew.
REMEMBERED = 600_000
# Texts that are split and looked up together.
TEXTS_AT_ONCE = 500
# New pieces that are encoded as one text.
PIECES_AT_ONCE = 200

# Three white-space characters in a row can form one token that a cut at each space would divide.
_WIDE_SPACE = re.compile(r"\s\s\s")
_CUT = re.compile(r"(?<=\S) ")


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str, special_as_text: bool) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer and the bytes of text that each id stands for, kept for later tasks of a process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = special_as_text
    # A token's name has one character for each byte.
    vocabulary = tokenizer.get_vocab()
    id_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    id_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return tokenizer, id_bytes


class WordTokens:
    """Encodes texts to token ids, as bytes of little-endian 32-bit integers.

    A string such as ``<|endoftext|>`` inside a text becomes that special token, as the library has it by default,
    or ordinary text with ``special_as_text``.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False) -> None:
        self._tokenizer, self._id_bytes = load_tokenizer(tokenizer_json, special_as_text)
        special = [] if special_as_text else [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype="<u4").tobytes() for ids in self._ids(texts)]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces, each with the space before it."""
        new = pieces - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known, new = {}, pieces
        # White space at the end of a piece could join the space of the next one.
        open_ended = [piece for piece in new if not piece or piece[-1].isspace()]
        self._known.update(zip(open_ended, self._alone([" " + piece for piece in open_ended])))
        closed = list(new.difference(open_ended))
        texts = [" " + " ".join(closed[at : at + PIECES_AT_ONCE]) for at in range(0, len(closed), PIECES_AT_ONCE)]
        ids = np.fromiter(chain.from_iterable(self._ids(texts)), dtype="<u4")
        reached = np.cumsum(self._id_bytes[ids])
        wanted = np.cumsum([len(piece.encode()) + 1 for piece in closed], dtype=np.int64)
        ends = np.searchsorted(reached, wanted)
        if len(closed) and not (reached[-1] == wanted[-1] and np.array_equal(reached[ends], wanted)):
            raise ValueError("the vocabulary is not a byte-level one with all bytes")
        packed, ends = ids.tobytes(), ((ends + 1) * 4).tolist()
        self._known.update((piece, packed[a:b]) for piece, a, b in zip(closed, [0, *ends], ends))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text; null and empty texts have none."""
        coded: list[bytes] = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            cut = [self._pieces(text or "") for text in texts[at : at + TEXTS_AT_ONCE]]
            firsts = self._alone([pieces.pop(0) for pieces in cut])
            self._learn(set().union(*cut))
            coded += [first + b"".join(map(self._known.__getitem__, pieces)) for first, pieces in zip(firsts, cut)]
        return coded

    def _pieces(self, text: str) -> list[str]:
        """The text before the first cut, and every later piece without the space before it.

        A text with special tokens stays whole, since white space before one may form other tokens.
        """
        if self._special.search(text):
            return [text]
        return _CUT.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
