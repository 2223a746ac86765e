"""Byte-pair encoding and decoding, sharing the work of common prefixes.

A byte-pair encoding has a useful property: the encoding of a word is the
encoding of some prefix plus one last token, and that token is the only one
that the merges leave standing next to the prefix's own last token.  So a word
is encoded symbol by symbol, keeping just the last token of every prefix.

The distinct words of a piece of text are visited in sorted order, which is a
depth-first walk of their trie: each word keeps the last tokens of the prefix
it shares with the word before it and only works out the rest.  Nothing of the
trie but the current path is held in memory.  The vocabulary tokens that end at a
letter are found from those that end, or may go on, at the letter before.

``Encoder`` reads the tokenizer files of the public ``tokenizers`` library that
describe a byte-level byte-pair encoding with an end-of-word mark.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.words import utf8

# Encoded words a task remembers before the older half goes.
REMEMBERED = 1 << 17
# Steps and pairs of tokens it remembers before it starts afresh.
WORKED_OUT = 1 << 18
# Bytes of text whose distinct words are encoded together.
SLICE = 1 << 19
NEVER = 1 << 60


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


class Apart(dict):
    """Whether merging keeps two tokens apart when they meet, by pair.

    It does unless a merge across the border comes before the merges that
    swallow both of its parts; of equal merges the leftmost comes first.
    """

    def __init__(self, ranks: dict[tuple[str, str], int]) -> None:
        super().__init__()
        self.ranks = ranks
        self.halves = {"".join(pair): pair for pair in reversed(ranks)}

    @cache
    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts at the left (0) or right (1) end of a token, largest first.

        Each comes with the rank of the merge that swallows it.
        """
        parts, swallowed = [], NEVER
        while token:
            parts.append((token, swallowed))
            halves = self.halves.get(token, ("", ""))
            swallowed = self.ranks.get(halves, NEVER)
            token = halves[side]
        return parts

    def __missing__(self, pair: tuple[str, str]) -> bool:
        self[pair] = not any(
            rank < swallowed_a and rank <= swallowed_b
            for a, swallowed_a in self.edge(pair[0], 1)
            for b, swallowed_b in self.edge(pair[1], 0)
            if (rank := self.ranks.get((a, b), NEVER)) < NEVER
        )
        return self[pair]

    def __hash__(self) -> int:
        return id(self)


class Encoder:
    """Encodes and decodes as the tokenizer described by ``spec`` does.

    Texts are put into composed form and lower case; white space only separates
    words.  The tokenizer's special tokens count as such inside texts.
    """

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self.end: str = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {number: token for token, number in (self.ids | self.special).items()}
        self.begins = {token[:stop] for token in self.ids for stop in range(1, len(token) + 1)}
        self.steps: dict[str, tuple[str, list[str]]] = {}
        self.final: dict[str, list[str]] = {}
        (split,) = [step for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"]
        self.pieces = regex.compile(split["pattern"]["Regex"] + r"|\n")
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else regex.compile(r"(?!)")
        self.letters = _byte_letters() | {ord(gap): gap for gap in " \n"}
        self.apart = Apart(self.ranks)
        # Token ids as packed 32-bit numbers, which take less memory than lists.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.names = pa.array([self.tokens.get(number, "") for number in range(max(self.tokens) + 1)], pa.string())

    def _step(self, text: str) -> tuple[str, list[str]]:
        """The longest end of ``text`` that begins a token, and the tokens that end there, longest first."""
        reach = next((text[start:] for start in range(len(text)) if text[start:] in self.begins), "")
        self.steps[text] = reach, [text[start:] for start in range(len(text)) if text[start:] in self.ids]
        return self.steps[text]

    def _last_step(self, text: str) -> list[str]:
        """The tokens that end a word in ``text``, longest first, without the end mark."""
        self.final[text] = [text[start:] for start in range(len(text)) if text[start:] + self.end in self.ids]
        return self.final[text]

    def encode_words(self, words: set[str]) -> dict[str, list[int]]:
        """Token ids of distinct words written in vocabulary letters."""
        found: dict[str, list[int]] = {}
        ids, apart, end, steps, final = self.ids, self.apart, self.end, self.steps, self.final
        # The path in the trie: per prefix its last token, where that starts, and
        # its longest end that may go on as a token.
        tokens: list[str] = []
        starts: list[int] = []
        reaches = [""]
        before = ""
        for word in sorted(words):
            last = len(word) - 1
            shared = 0
            for a, b in zip(word[:last], before[: len(tokens)]):
                if a != b:
                    break
                shared += 1
            del tokens[shared:], starts[shared:], reaches[shared + 1 :]
            reach = reaches[-1]
            for stop in range(shared + 1, last + 1):
                reach += word[stop - 1]
                reach, ending = steps.get(reach) or self._step(reach)
                for token in ending:
                    start = stop - len(token)
                    if not start or apart[tokens[start - 1], token]:
                        break
                tokens.append(token)
                starts.append(start)
                reaches.append(reach)
            reach += word[last]
            for token in final.get(reach) or self._last_step(reach):
                start = last + 1 - len(token)
                if not start or apart[tokens[start - 1], token + end]:
                    break
            numbers = [ids[token + end]]
            while start:
                numbers.append(ids[tokens[start - 1]])
                start = starts[start - 1]
            found[word] = numbers[::-1]
            before = word
        return found

    def _split(self, chunks: list[str]) -> list[list[str]]:
        """Per chunk without white space its words, written in vocabulary letters."""
        # Capital sigma always turns into the plain small one here.
        text = unicodedata.normalize("NFC", "\n".join(chunks)).replace("\u03a3", "\u03c3").lower()
        pieces = " ".join(self.pieces.findall(text)).encode().decode("latin-1").translate(self.letters)
        return [line.strip(" ").split(" ") for line in pieces.split("\n")]

    def _learn(self, chunks: set[bytes]) -> None:
        """Encode the chunks that are not remembered."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        for memory in (self.apart, self.steps, self.final):
            if len(memory) > WORKED_OUT:
                memory.clear()
        missing = [chunk for chunk in chunks if chunk not in self.known]
        self.known |= {chunk: self.older[chunk] for chunk in missing if chunk in self.older}
        new = [chunk.decode() for chunk in missing if chunk not in self.known]
        special = [chunk for chunk in new if self.marks.search(chunk)]
        if special:
            new = [*set(new).difference(special), *{part for chunk in special for part in self.marks.split(chunk)}]
        split = self._split(new)
        ids = self.encode_words({word for words in split for word in words if word})
        ids[""] = []
        for chunk, words in zip(new, split):
            self.known[chunk.encode()] = array("i", ids[words[0]] if len(words) == 1 else [i for word in words for i in ids[word]]).tobytes()
        for token, number in self.special.items():
            self.known[token.encode()] = array("i", [number]).tobytes()
        for chunk in special:
            parts = self.marks.split(chunk)
            self.known[chunk.encode()] = b"".join(self.known[part.encode()] for part in parts)

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Token ids of UTF-8 texts."""
        flat, counts = [np.empty(0, np.int32)], [0]
        at = 0
        while at < len(texts):
            chunks, size = [], 0
            while at < len(texts) and size < SLICE:
                chunks.append(texts[at].split())
                size += len(texts[at])
                at += 1
            self._learn(set(chain.from_iterable(chunks)))
            for text in chunks:
                flat.append(np.frombuffer(b"".join(map(self.known.__getitem__, text)), np.int32))
                counts.append(len(flat[-1]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), pa.array(np.concatenate(flat)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The tokens of each row joined by one space, special ones included."""
        names = self.names.take(ids.flatten())
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()], dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), names), " ")


@cache
def encoder(spec: str) -> Encoder:
    """The encoder of a tokenizer file's text; one per Python process."""
    return Encoder(json.loads(spec))


def read_spec(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file, read on the driver.

    ``path`` is a local file of the driver, or a URI that Spark can read.
    """
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, spec: Broadcast) -> Column:
    """Array of the token ids of a whole text; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def column(texts: pa.Array) -> pa.Array:
        return encoder(spec.value).encode(utf8(texts))

    return column(text)


def decode(ids: Column, spec: Broadcast) -> Column:
    """The text of an array of token ids; NULL gives an empty text."""

    @F.arrow_udf("string")
    def column(rows: pa.Array) -> pa.Array:
        return encoder(spec.value).decode(rows)

    return column(ids)


def round_trip(text: Column, spec: Broadcast) -> Column:
    """``ids`` as ``encode`` gives them and ``text`` as ``decode`` reads them back, in one go."""

    @F.arrow_udf("struct<ids: array<int>, text: string>")
    def column(texts: pa.Array) -> pa.Array:
        ids = encoder(spec.value).encode(utf8(texts))
        return pa.StructArray.from_arrays([ids, encoder(spec.value).decode(ids)], names=["ids", "text"])

    return column(text)
