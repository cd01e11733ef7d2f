"""Token counts of texts under a byte-level pair-merging tokenizer.

A word starts as one symbol per byte.  A heap holds the pairs of neighbouring
symbols by the rank of their merge, and a linked list the symbols that are left.
The pair with the lowest rank, the first one among equals, becomes one symbol
until no pair has a rank.  The count is the number of bytes less the number of
merges; no token is ever looked up.

Special strings inside a text count as one token each.  Null texts count as
empty ones and have no tokens.  Rows are counted one by one, so repeated rows
stay, and an empty table gives none.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: White space as the tokenizer sees it (Python's has four separators more).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with their punctuation, and white space.  No symbol spans two of them.
WORD = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: The parts of a word that are merged each on its own.
PART = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
#: Words remembered with their counts per Python process, and the longest of them.
KNOWN_WORDS, KNOWN_CHARS = 500_000, 64
#: Positions in a part of a word take so many bits.
POSITION_BITS = 40
POSITION = (1 << POSITION_BITS) - 1
#: Longer texts are read word by word instead of being split at once.
LONG_CHARS = 1 << 20


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the tokenizer's file: itself if
    it is printable, otherwise the next one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


class TokenCounter(dict):
    """Token counts of words and of their parts, remembered if they are short.
    ``merges`` has one pair a line, the earliest merge first."""

    def __init__(self, merges: str, specials: tuple[str, ...] = ()):
        bytes_of = {ord(letter): byte for byte, letter in byte_letters().items()}
        pairs = [tuple(symbol.translate(bytes_of) for symbol in pair.split(" ")) for pair in merges.split("\n")] if merges else []
        # A place in the heap is the rank of a merge and, in the lower bits, the position of its left symbol.
        self._places = {pair: rank << POSITION_BITS for rank, pair in enumerate(pairs)}
        longest_first = sorted(specials, key=len, reverse=True)
        self._specials = regex.compile("|".join(map(regex.escape, longest_first))) if specials else None

    def __missing__(self, word: str) -> int:
        parts = PART.findall(word)
        count = self.merged(word) if len(parts) == 1 else sum(map(self.__getitem__, parts))
        if len(word) <= KNOWN_CHARS:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def merged(self, part: str) -> int:
        """The symbols left of a word's part once no pair can be merged."""
        symbols = list(part if part.isascii() else part.encode("utf-8").decode("latin-1"))
        size = left_over = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        place_of = self._places.get
        # The place of the pair that starts at each symbol; -1 if it has none.
        places = [-1 if (place := place_of(pair)) is None else place + left for left, pair in enumerate(zip(symbols, symbols[1:]))]
        places.append(-1)
        waiting = [place for place in places if place >= 0]
        heapq.heapify(waiting)
        while waiting:
            place = heapq.heappop(waiting)
            left = place & POSITION
            if places[left] != place:
                continue  # one of the two has been merged since
            right = after[left]
            symbols[left] += symbols[right]
            places[right] = places[left] = -1
            left_over -= 1
            right = after[left] = after[right]
            if right < size:
                before[right] = left
                if (place := place_of((symbols[left], symbols[right]))) is not None:
                    places[left] = place + left
                    heapq.heappush(waiting, place + left)
            first = before[left]
            if first >= 0:
                places[first] = -1
                if (place := place_of((symbols[first], symbols[left]))) is not None:
                    places[first] = place + first
                    heapq.heappush(waiting, place + first)
        return left_over

    def count(self, text: str) -> int:
        """The number of tokens of a whole text."""
        parts = self._specials.split(text) if self._specials else [text]
        tokens = len(parts) - 1
        for part in parts:
            words = WORD.findall(part) if len(part) <= LONG_CHARS else (word[0] for word in WORD.finditer(part))
            tokens += sum(map(self.__getitem__, words))
        return tokens


@lru_cache(maxsize=2)
def _counter(merges: str, specials: tuple[str, ...]) -> TokenCounter:
    return TokenCounter(merges, specials)


def is_plain(definition: dict) -> bool:
    """Whether a tokenizer's file defines nothing beyond byte-level pair merging
    and special strings."""
    model, splitter = definition["model"], definition["pre_tokenizer"] or {}
    by_bytes = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
    changed = definition["normalizer"] or model.get("ignore_merges") or model.get("dropout")
    return bool(by_bytes and not changed and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in definition["added_tokens"]))


def read_merges(tokenizer_file: str) -> tuple[str, tuple[str, ...]]:
    """The merges, one a line, and the special strings of a tokenizer's file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = json.load(file)
    if not is_plain(definition):
        raise ValueError(f"{tokenizer_file} doesn't define a plain byte-level pair-merging tokenizer")
    pairs = (pair if isinstance(pair, str) else " ".join(pair) for pair in definition["model"]["merges"])
    return "\n".join(pairs), tuple(token["content"] for token in definition["added_tokens"])


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (the text's length in UTF-8) and
    ``n_tokens``."""
    merges, specials = read_merges(tokenizer_file)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_tokens")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(merges, specials)
        for batch in batches:
            texts = batch.column(1)
            tokens = pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, tokens], names=schema.fieldNames())

    return docs.select(id_col, text_col).mapInArrow(count, schema)
