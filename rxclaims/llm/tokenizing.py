"""Byte-level BPE ids of whole texts, each distinct word encoded once.

The tokenizer's split pattern never joins a space to what stands before it,
and a space that is followed by a visible character always begins a new
match. Texts are therefore cut before such spaces; the ids of the cuts,
joined, are the ids of the text.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rxclaims.llm.text_batches import filled, remembered

#: Characters that the split pattern takes as white space.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
CUT = re.compile(f" (?=[^{WHITE}])")
#: A space before white space or the end of the text, where cutting at every space would be wrong.
LOOSE_SPACE = r" ([\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"


#: Punctuation that forms one match of the split pattern where it ends a cut; the apostrophe may begin a contraction.
CLOSING = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


#: Matches of at most so many letters recur in many cuts, and are remembered apart.
SHORT = 4


def byte_letters() -> dict[int, str]:
    """The visible character by which byte-level BPE files write each byte, by the byte as a code point."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes slices of texts with a byte-level BPE file of the tokenizers library.

    Special tokens in a text are ordinary text. At most about capacity
    distinct cuts are remembered between slices.
    """

    def __init__(self, path: str, capacity: int = 800_000) -> None:
        tokenizer = Tokenizer.from_file(path)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.letters = byte_letters()
        self.capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.short: dict[str, list[int]] = {}
        self.ids = array("I")
        self.starts = array("i", [0])

    def _pieces(self, cut: str) -> list[str]:
        """The matches of the split pattern in a cut, in the letters of the vocabulary."""
        if "\n" in cut:
            lines = cut.split("\n")
            if cut.removeprefix(" ").split("\n") == cut.split():
                return [piece for line in lines for piece in ("Ċ", *self._pieces(line))][1:]
            return [piece for piece, _ in self.split(cut)]
        word = cut.rstrip(CLOSING)
        bare = word[1:] if word[:1] == " " else word
        if not bare.isalpha():
            return [piece for piece, _ in self.split(cut)]
        closing = cut[len(word) :]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        elif len(bare) < len(word):
            word = "Ġ" + bare
        return [word, closing] if closing else [word]

    def _entries(self, cuts: list[str]) -> list[int]:
        """The place of each cut's ids; ids that aren't known yet are worked out."""
        known, ids, starts, tokenize, pieces, short = self.known, self.ids, self.starts, self.tokenize, self._pieces, self.short
        found = list(map(known.get, cuts))
        for at, entry in enumerate(found):
            if entry is None:
                cut = cuts[at]
                if (entry := known.get(cut)) is None:
                    for piece in pieces(cut) if cut else ():
                        if len(piece) > SHORT:
                            ids.extend([token.id for token in tokenize(piece)])
                        else:
                            if (own := short.get(piece)) is None:
                                own = short[piece] = [token.id for token in tokenize(piece)]
                            ids.extend(own)
                    entry = known[cut] = len(starts) - 1
                    starts.append(len(ids))
                found[at] = entry
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids begin and end; null is empty."""
        if len(self.known) > self.capacity:
            self._forget()
        texts = filled(texts)
        cuts = pc.split_pattern(texts, " ")
        loose = pc.match_substring_regex(texts, LOOSE_SPACE)
        if pc.any(loose).as_py():
            right = [CUT.split(t) for t in texts.filter(loose).to_pylist()]
            order = np.arange(len(texts))
            order[loose.to_numpy(zero_copy_only=False)] = np.arange(len(right)) + len(texts)
            cuts = pa.concat_arrays([cuts, pa.array(right, cuts.type)]).take(pa.array(order))
        flat = cuts.flatten()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(cuts).to_numpy(), dtype=np.int64)])
        first = ends[:-1]  # a text's first cut has no space before it
        later = np.ones(len(flat), bool)
        later[first] = False
        coded = flat.filter(pa.array(later)).dictionary_encode()
        spaced = pc.binary_join_element_wise("", coded.dictionary, " ").to_pylist()
        of_cut = np.empty(len(flat), np.int32)
        of_cut[later] = np.array(self._entries(spaced), np.int32)[coded.indices.to_numpy()]
        of_cut[first] = self._entries(flat.take(pa.array(first)).to_pylist())
        parts = pa.ListArray.from_arrays(pa.array(np.array(self.starts)), pa.array(np.array(self.ids))).take(pa.array(of_cut))
        stops = np.concatenate([[0], np.cumsum(pc.list_value_length(parts).to_numpy(), dtype=np.int64)])
        return parts.flatten().to_numpy(), stops[ends]


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this worker process, with what it remembers from earlier tasks."""
    return remembered(("encoder", path), lambda: TextEncoder(path))
