"""Token ids of whole texts, at a speed that suits whole corpora.

A byte-pair tokenizer never merges across white space or between a word and
the punctuation after it, so a text's ids are the ids of its pieces in order.
Pieces repeat: remembering their ids saves most of the tokenizer's work.
"""

from __future__ import annotations

import re
from array import array

from tokenizers import Tokenizer

# Unicode white space, and ASCII characters that are neither letters, digits
# nor white space.
SPACE = "\t-\r \x85\xa0  -     　"
MARKS = r"!-/:-@\[-`{-~"
# Letters whose lower case is one letter.
LATIN = "A-Za-zÀ-ÖØ-öø-įı-ž"
WORD = re.compile(f" ?[{LATIN}]+")
PIECES = re.compile(
    f" ?[{LATIN}]++(?![^{SPACE}{MARKS}])"  # a word before a space or a mark
    f"| ?[^{SPACE}]+"  # anything else up to white space
    f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"  # white space; its last one may open a word
)


class PieceIds(dict):
    """Little-endian 32-bit ids of text pieces, as bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        # Their strings in a text are ordinary text, not control ids.
        self.tokenizer.encode_special_tokens = True
        self.merge = self.tokenizer.model.tokenize
        letters = [chr(c) for c in range(0x180) if WORD.fullmatch(chr(c))]
        self.spelling = {ord(c): self._spell(c) for c in [" ", *letters]}

    def _spell(self, letter: str) -> str:
        """A character as the merge rules see it."""
        normalizer = self.tokenizer.normalizer
        plain = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def __missing__(self, piece: str) -> bytes:
        """Encode a new piece. A word is always one unit to the merge rules,
        so they are applied to it without the steps before."""
        if WORD.fullmatch(piece):
            ids = [token.id for token in self.merge(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        coded = array("I", ids).tobytes()
        if len(piece) <= 64:
            self[piece] = coded
        return coded


_LOADED: dict[str, PieceIds] = {}


def encode_texts(path: str, texts: list[str | None], end_id: int, most: int = 500_000) -> list[bytes]:
    """Ids of each text (null: empty) followed by ``end_id``, as little-endian
    32-bit integers. Each worker process keeps one tokenizer and the ids of
    ``most`` pieces between calls; beyond that it starts afresh."""
    known = _LOADED.get(path)
    if known is None:
        known = _LOADED[path] = PieceIds(path)
    end = array("I", [end_id]).tobytes()
    out = []
    for text in texts:
        if len(known) > most:
            known.clear()
        out.append(b"".join(map(known.__getitem__, PIECES.findall(text))) + end if text else end)
    return out
