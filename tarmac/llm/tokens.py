"""Token ids of whole texts, by a byte-level BPE vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

#: White space as the vocabulary's own splitter sees it.
_SPACE = "\t-\r \x85\xa0  -     　"
#: Letters of the Latin-1 range; ASCII punctuation after them always starts a new part.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word with the blank before it, a stretch with other characters, or a run of white space. The splitter of a
#: byte-level BPE always cuts at these places, so a text's ids are the ids of its parts, one after the other.
_PARTS = re.compile(
    f" ?[{_LETTERS}]+(?=[!-/:-@\\[-`{{-~{_SPACE}]|$)| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

#: Byte-level vocabularies write each byte as a letter: visible characters of Latin-1 as themselves, others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)).difference(_VISIBLE)))}

VOCABULARY = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class TextEncoder:
    """Turns a text into its token ids, as little-endian unsigned 32-bit integers.

    Words recur, so those met last are kept with their ids, in up to ``keep``
    characters.
    """

    def __init__(self, vocabulary: str, keep: int = 1 << 22):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.keep, self.kept = keep, 0
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> bytes:
        parts = _PARTS.findall(text or "")
        ids = list(map(self.known.get, parts))
        if None in ids:
            if self.kept > self.keep:
                self.known, self.kept = {}, 0
            self._learn({p for p in parts if p not in self.known})
            ids = map(self.known.__getitem__, parts)
        return b"".join(ids)

    def _learn(self, parts: set[str]) -> None:
        """Encode parts and keep them. Letters alone are one word, which needs no splitting: that halves the time."""
        self.kept += sum(map(len, parts))
        words = [p for p in parts if p.removeprefix(" ").isalpha()]
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            letters = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            self.known[word] = array("I", [t.id for t in tokenize(letters)]).tobytes()
        others = list(parts.difference(words))
        for part, e in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[part] = array("I", e.ids).tobytes()


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> TextEncoder:
    """One encoder for all tasks of a worker process, so that each finds the words of those before it."""
    return TextEncoder(vocabulary)
