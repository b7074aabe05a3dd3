"""Token ids of a lower-casing word vocabulary, word by word.

Such a vocabulary never joins characters across white space, so the ids of a
text are those of its words, one after the other.  Texts repeat their words;
each is encoded once and then looked up."""

from __future__ import annotations

import array
import json
import re

# Printable bytes stand for themselves in a byte-level vocabulary; the others
# take the code points from 256 on, in order.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
OTHERS = [byte for byte in range(256) if byte not in PRINTABLE]
BYTE_OF = {chr(byte): byte for byte in PRINTABLE} | {chr(256 + n): byte for n, byte in enumerate(OTHERS)}

# Words that need no Unicode normalisation: ASCII and the letters of Latin-1.
# Contractions, letter runs, single digits and symbol runs are encoded apart.
SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")
WORD_END = "\x00"  # simple words do not hold it


class WordIds(dict):
    """The encoder of one vocabulary file of the ``tokenizers`` library, and its
    memory: token ids by word, for up to ``keep`` words of usual length.

    Simple words go through the faster ``tiktoken`` with the same vocabulary,
    where a character that they do not hold marks the end of a word.  All other
    words go through ``tokenizers``."""

    def __init__(self, path: str, keep: int = 800_000):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        ranks = {}
        for token, rank in vocabulary.items():
            stem = token.removesuffix("</w>")
            ranks[bytes(map(BYTE_OF.__getitem__, stem)) + WORD_END.encode() * (stem != token)] = rank
        self.simple = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.keep = keep

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if SIMPLE.fullmatch(text) and "<|" not in text:
            ids = self.simple.encode_ordinary(WORD_END.join(PARTS.findall(text.lower())) + WORD_END)
        else:
            ids = self.full.encode(text, add_special_tokens=False).ids
        packed = array.array("I", ids).tobytes()
        if len(word) <= 64:
            self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a UTF-8 text, side by side."""
        out = []
        for part in slices(text):
            if len(self) > self.keep:
                self.clear()
            out.append(b"".join(map(self.__getitem__, part.split())))
        return b"".join(out)


def slices(text: bytes, size: int = 1 << 20) -> list[bytes]:
    """``text`` in parts of about ``size`` bytes, cut at spaces only, so that the
    list of words in memory stays small for a very long text."""
    if len(text) <= size:
        return [text]
    parts, start = [], 0
    while start < len(text):
        stop = text.find(b" ", start + size)
        stop = len(text) if stop < 0 else stop
        parts.append(text[start:stop])
        start = stop
    return parts
