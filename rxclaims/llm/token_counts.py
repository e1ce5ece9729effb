"""Token counts of whole texts: byte-level BPE merges on arrays of many words at once.

Texts are cut before spaces, where the split pattern always begins a new
match, and each distinct cut is counted once. The matches of all new cuts lie
end to end in one ragged array of symbols. A round finds the lowest-ranked
pair of every match and merges all its occurrences at the same time; a match
is finished when none of its pairs has a rank. What survives are its tokens.

Merging all occurrences of a pair together gives what merging them one by one
gives, as a symbol's own merges always rank after the merge that makes it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxclaims.llm.text_batches import WordValues, filled, remembered, slices, sum_by_text
from rxclaims.llm.tokenizing import byte_letters

#: The rank of a pair that is never merged.
NEVER = np.iinfo(np.int32).max
#: First two bytes of characters that the split pattern takes as white space; others with these bytes just aren't cut at.
WIDE_WHITE = [b"\xe1\x9a", b"\xe2\x80", b"\xe2\x81", b"\xe3\x80"]
COUNTS = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class Merges:
    """The merges of a byte-level BPE vocabulary, looked up for arrays of pairs."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.size = max(vocabulary.values()) + 1
        letters = byte_letters()
        self.symbols = np.zeros(max(map(ord, letters.values())) + 1, np.int64)
        for letter in letters.values():
            self.symbols[ord(letter)] = vocabulary[letter]
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        made_at = dict(zip(self.made.tolist(), range(len(merges)), strict=True))
        if len(made_at) < len(merges) or any(made_at.get(vocabulary[part], -1) >= rank for rank, pair in enumerate(merges) for part in pair):
            raise ValueError("a symbol must be made by one merge, before it is merged itself")
        bits = max(16, int(len(pairs) * 4).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys, self.ranks = np.full((2, 1 << bits), -1, np.int64)
        self._place(pairs)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _place(self, pairs: np.ndarray) -> None:
        """Put each pair into the first free slot from its own onwards."""
        slots, self.reach = self._slots(pairs), 0
        left = np.arange(len(pairs))
        while len(left):
            at = (slots[left] + self.reach) % len(self.keys)
            free = self.keys[at] < 0
            self.keys[at[free]] = pairs[left[free]]  # of several pairs for one slot the last one stays
            self.ranks[at[free]] = left[free]
            left = left[self.keys[at] != pairs[left]]
            self.reach += 1

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, NEVER for those that aren't merged."""
        pairs = first * self.size + second
        found = np.full(len(pairs), NEVER, np.int64)
        at, open_ = self._slots(pairs), np.arange(len(pairs))
        for _ in range(self.reach):
            keys = self.keys[at]
            same = keys == pairs[open_]
            found[open_[same]] = self.ranks[at[same]]
            more = ~same & (keys >= 0)
            open_, at = open_[more], (at[more] + 1) % len(self.keys)
            if not len(open_):
                break
        return found

    def surviving(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols are left of each sequence once all merges are made.

        The sequences lie end to end in symbols; none is empty.
        """
        counts = np.ones(len(lengths), np.int64)
        which = np.arange(len(lengths))
        last = np.zeros(len(symbols), bool)
        last[np.cumsum(lengths) - 1] = True
        ranks = np.full(len(symbols), NEVER, np.int64)
        inner = np.flatnonzero(~last)
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(which):
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest < NEVER
            if not going.all():
                counts[which[~going]] = lengths[~going]
                kept = np.repeat(going, lengths)
                symbols, ranks, last = symbols[kept], ranks[kept], last[kept]
                which, lengths, lowest = which[going], lengths[going], lowest[going]
                if not len(which):
                    break
            hit = ranks == np.repeat(lowest, lengths)
            at = np.flatnonzero(hit)
            if (near := np.diff(at) == 1).any():  # a symbol repeated: of overlapping pairs every second one is merged
                begins = np.concatenate([[True], ~near])
                first = at[begins][np.cumsum(begins) - 1]
                hit[at[(at - first) % 2 == 1]] = False
                at = np.flatnonzero(hit)
            symbols[at] = self.made[ranks[at]]
            last[at] = last[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            lengths = lengths - np.add.reduceat(hit, np.cumsum(lengths) - lengths, dtype=np.int64)
            symbols, ranks, last = symbols[kept], ranks[kept], last[kept]
            at -= np.arange(len(at))  # where the merged symbols are now
            before = at[at > 0] - 1
            changed = np.concatenate([at, before[~last[before]]])
            ranks[changed] = NEVER
            changed = changed[~last[changed]]
            ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return counts


class TokenCounter:
    """Counts the tokens of texts as a byte-level BPE file of the tokenizers library gives them.

    The file's added tokens count as one each where a text holds their string.
    """

    def __init__(self, path: str, capacity: int = 600_000) -> None:
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        splitter, model, added = parts["pre_tokenizer"] or {}, parts["model"], parts["added_tokens"]
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        if not plain or parts["normalizer"] or model["type"] != "BPE" or model.get("ignore_merges") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} is no plain byte-level BPE file")
        self.merges = Merges(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.added = {t["content"] for t in added}
        longest_first = sorted((t.encode() for t in self.added), key=len, reverse=True)
        self.find_added = re.compile(b"|".join(map(re.escape, longest_first))).finditer if added else lambda _: iter(())
        self.values = WordValues(self.of_cuts, capacity)

    def of_cuts(self, cuts: list[str]) -> np.ndarray:
        """The number of tokens of each cut."""
        if not cuts:
            return np.zeros(0, np.int64)
        split, added = self.split, self.added
        matches = [[] if cut in added else [match for match, _ in split(cut)] for cut in cuts]
        numbers: dict[str, int] = {}
        flat = np.array([numbers.setdefault(m, len(numbers)) for each in matches for m in each], np.int64)
        counts = np.zeros(1, np.int64)
        if numbers:
            letters = np.frombuffer("".join(numbers).encode("utf-32-le"), np.uint32)
            lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
            counts = self.merges.surviving(self.merges.symbols[letters], lengths)
        ends = np.concatenate([[0], np.cumsum([len(each) for each in matches])])
        total = np.concatenate([[0], np.cumsum(counts[flat] if len(flat) else [], dtype=np.int64)])
        return total[ends[1:]] - total[ends[:-1]] + np.array([cut in added for cut in cuts])

    def cuts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The texts cut into pieces that can be counted apart, and where each text's pieces begin and end."""
        sizes = pa.compute.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        joined = b"".join(texts.cast(pa.binary()).to_pylist())
        data = np.frombuffer(joined + b"  ", np.uint8)
        follows = data[1:-1]
        begins = np.zeros(len(joined) + 1, bool)
        spaces = np.flatnonzero((data[:-2] == 0x20) & (follows > 0x20) & (follows != 0xC2))
        wide = data[spaces + 1].astype(np.uint16) << 8 | data[spaces + 2]
        begins[spaces[~np.isin(wide, [int.from_bytes(w, "big") for w in WIDE_WHITE])]] = True
        begins[edges[1:] - (sizes > 0)] = False  # what follows a text's last character is another text's
        for token in self.find_added(joined):
            start, end = token.span()
            text = np.searchsorted(edges, start, side="right") - 1
            if end <= edges[text + 1]:
                begins[max(start - 1, 0) : end] = False  # white space before it ends the text before it
                begins[[start, end]] = True
        begins[edges] = True
        at = np.flatnonzero(begins)
        pieces = pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(joined)])
        return pieces, np.searchsorted(at, edges)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; null is empty."""
        pieces, offsets = self.cuts(filled(texts))
        coded = pieces.dictionary_encode()
        return sum_by_text(self.values.of(coded.dictionary)[coded.indices.to_numpy()], offsets).astype(np.int64)


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Count the tokens of doc_id and text of documents with a byte-level BPE file of the tokenizers library.

    One row for each document, repeated ones included: the UTF-8 bytes of its
    text, its tokens, and whether these are more than limit. Nothing is
    truncated, padded or put around the text. A null text counts as empty, a
    missing doc_id stays null, and an empty table gives none. Other columns
    are not read.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = remembered(("counter", tokenizer), lambda: TokenCounter(tokenizer))
        for batch in slices(batches, "text"):
            texts = filled(batch.column("text"))
            tokens = counter.count(texts)
            columns = [batch.column("doc_id"), pa.compute.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(counts, COUNTS)
