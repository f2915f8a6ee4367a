"""Token ids of single words under a byte-level BPE tokenizers file with word ends."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Latin letters, digits and ASCII punctuation, in lower case, as the tokenizer splits them.
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[!-/:-@\\[-`{-~]+")
PLAIN = re.compile("[!-@\\[-~ß-öø-ɏ]*")
WORD_END = b" "  # no word holds one
SAMPLE = ("it's", "we'll've,", "'tis", "l'été's", "\"'s", "(736)", "10.2.33.4", "x$$$", "a,%%%", "me@mail-1.org", "straße.", "[a]_{b}\\c^`~|")


def byte_level_alphabet() -> dict[str, int]:
    """The bytes that the characters of a byte-level vocabulary stand for.

    Printable Latin-1 characters stand for themselves, the rest follow from U+0100 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(c): b for c, b in zip([*own, *range(256, 256 + len(rest))], own + rest)}


class WordEncoder:
    """Encodes words as the tokenizers library does.

    Words of Latin letters, digits and ASCII punctuation, which are nearly all, are merged by
    tiktoken from the same vocabulary, many words in a call and several times faster. Other
    words go through the library, and so do all if a sample of words and of the vocabulary
    shows that the two disagree for this file.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(tokenizer)
        self.model.encode_special_tokens = True
        self.merge, self.ids = self.merger(json.loads(tokenizer)["model"])
        if self.merge:
            words = [*SAMPLE, *(t.removesuffix("</w>") for t in list(self.model.get_vocab())[::40])]
            words = [w for w in words if PLAIN.fullmatch(w.lower())]
            if self.short([w.lower() for w in words]).to_pylist() != self.long(words).to_pylist():
                self.merge = None

    @staticmethod
    def merger(model: dict):
        import tiktoken

        if model.get("type") != "BPE" or model.get("end_of_word_suffix") != "</w>":
            return None, None
        alphabet = byte_level_alphabet()

        def data(token: str) -> bytes:
            text = token.removesuffix("</w>") if len(token) > 4 else token
            return bytes(alphabet[c] for c in text) + (WORD_END if text != token else b"")

        # A token's rank is the order in which it is merged; word ends are joined first.
        ranks = {bytes([b]): b for b in range(256)}
        for token in [*(c + "</w>" for c in alphabet), *("".join(pair) for pair in model["merges"])]:
            ranks.setdefault(data(token), len(ranks))
        ids = np.full(len(ranks), -1, np.int32)
        for token, number in model["vocab"].items():
            if all(c in alphabet for c in token) and (rank := ranks.get(data(token))) is not None:
                ids[rank] = number
        return tiktoken.Encoding("words", pat_str="\n|[^\n ]+ ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary, ids

    def short(self, words: list[str]) -> pa.ListArray:
        """Ids of plain words in lower case, all merged in one call: a line for each word."""
        ranks = np.array(self.merge(PIECE.sub(r"\g<0> ", "".join(w + "\n" for w in words))), np.int64)
        line = ranks == ord("\n")
        ends = np.flatnonzero(line) - np.arange(len(words))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(self.ids[ranks[~line]]))

    def long(self, words: list[str]) -> pa.ListArray:
        return pa.array([self.model.encode(w, add_special_tokens=False).ids for w in words], pa.list_(pa.int32()))

    def encode(self, words: list[str]) -> pa.ListArray:
        """The ids of each word. Words hold no ASCII white space."""
        if not self.merge:
            return self.long(words)
        lower = [w.lower() for w in words]
        plain = np.fromiter((PLAIN.fullmatch(w) is not None for w in lower), bool, len(words))
        coded = pa.concat_arrays([self.short([lower[k] for k in np.flatnonzero(plain)]), self.long([words[k] for k in np.flatnonzero(~plain)])])
        return coded.take(pa.array(np.argsort(np.argsort(~plain, kind="stable"))))


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """The encoder of a tokenizer file, built once for all tasks that a Python worker runs."""
    return WordEncoder(tokenizer)
