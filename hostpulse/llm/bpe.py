"""Byte-pair encoding of texts by backtracking, and decoding.

An Aho-Corasick automaton finds, in one pass over a word, the tokens that start
at each place. The encoder takes the longest one that is compatible with the
token before it, and steps back where none is; a place once given up is never
tried again, so the work stays linear. Two tokens are compatible when merging
their joined text gives them back; then the result equals that of applying the
merges by rank. Verdicts on pairs and the ids of words are kept in tables.

The tokenizer's definition is the JSON file of a BPE model with word ends."""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hostpulse.llm.arrow import batched

#: Words encoded lately whose ids a worker keeps, and as many from before, the most
#: letters of such a word, and verdicts on pairs of tokens that it keeps.
WORDS_KEPT, LETTERS_KEPT, PAIRS_KEPT = 100_000, 40, 200_000
#: Places of a word for which the tokens that start there are held at once.
BLOCK = 4096
#: Texts with other characters are split by the tokenizers library itself, as
#: versions of Unicode differ on later ones, and languages on what white space is.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\u052f]")


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        model = data["model"]
        self._suffix = model["end_of_word_suffix"]
        self._letters = str.maketrans({chr(b): letter for b, letter in _byte_letters().items()})
        self._library = Tokenizer.from_str(definition)
        self._split = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._ids = {self._inner(token): i.to_bytes(4, "little") for token, i in model["vocab"].items()}
        self._ranks = {(self._inner(a), self._inner(b)): i for i, (a, b) in enumerate(model["merges"])}
        self._automaton = ahocorasick.Automaton()
        for token in self._ids:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._longest = max(map(len, self._ids))
        self._compatible: dict[tuple[str, str], bool] = {}
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._special = {t["content"]: t["id"].to_bytes(4, "little") for t in data["added_tokens"]}
        self._special_split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

    def _inner(self, token: str) -> str:
        """A token's text, with its last letter and the word end as one symbol."""
        if not token.endswith(self._suffix):
            return token
        token = token.removesuffix(self._suffix)
        return token[:-1] + chr(ord(token[-1]) + 0x1000)

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text, by applying merges in the order of rank."""
        parts = list(text)
        while True:
            ranks = [self._ranks.get(pair, len(self._ranks)) for pair in zip(parts, parts[1:])]
            if not ranks or (best := min(ranks)) == len(self._ranks):
                return parts
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, before: str, token: str) -> bool:
        pair = before, token
        if pair not in self._compatible:
            if len(self._compatible) >= PAIRS_KEPT:
                self._compatible.clear()
            self._compatible[pair] = self._merged(before + token) == [x for x in pair if x]
        return self._compatible[pair]

    def tokens(self, word: str) -> list[str]:
        """Tokens of a word that is written in inner symbols."""
        path = [token for _, token in self._automaton.iter_long(word)]
        known = self._compatible
        for pair in zip(["", *path], path):
            if not (known[pair] if pair in known else self._fits(*pair)):
                return self._backtrack(word)
        return path

    def _starting(self, word: str, first: int) -> list[list[str]]:
        """The tokens, short ones first, that start at each place of a block."""
        starting: list[list[str]] = [[] for _ in range(min(BLOCK, len(word) - first))]
        for last, token in self._automaton.iter(word[first : first + BLOCK + self._longest]):
            if (at := last + 1 - len(token)) < len(starting):
                starting[at].append(token)
        return starting

    def _backtrack(self, word: str) -> list[str]:
        given_up, known, path, before, at = set(), self._compatible, [], "", 0
        first, starting = 0, self._starting(word, 0)
        while at < len(word):
            if not first <= at < first + BLOCK:
                first = at - at % BLOCK
                starting = self._starting(word, first)
            for token in reversed(starting[at - first]):
                pair = before, token
                if at + len(token) not in given_up and (known[pair] if pair in known else self._fits(*pair)):
                    path.append(token)
                    before = token
                    at += len(token)
                    break
            else:
                given_up.add(at)
                at -= len(path.pop())
                before = path[-1] if path else ""
        return path

    def _keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= LETTERS_KEPT:
            if len(self._words) >= WORDS_KEPT:
                self._older, self._words = self._words, {}
            self._words[text] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if word in self._older:
            return self._keep(word, self._older[word])
        inner = self._inner(word.encode().decode("latin-1").translate(self._letters) + self._suffix)
        return self._keep(word, b"".join([self._ids[token] for token in self.tokens(inner)]))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, which can hold several words."""
        if chunk in self._older:
            return self._keep(chunk, self._older[chunk])
        words = self._split.findall(chunk)
        if len(words) == 1:
            return self._word(chunk)
        return self._keep(chunk, self._joined(words))

    def _joined(self, words: list[str]) -> bytes:
        return b"".join([self._words.get(word) or self._word(word) for word in words])

    def _encode_plain(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            text = self._library.normalizer.normalize_str(text)
            return self._joined([text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)])
        # A sigma at a word's end has no form of its own here.
        chunks = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower().split()
        words = self._words
        return b"".join([words.get(chunk) or self._chunk(chunk) for chunk in chunks])

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        pieces = self._special_split.split(text) if self._special_split else [text]
        return b"".join([self._special.get(piece) or self._encode_plain(piece) for piece in pieces])


class Decoder:
    """Token texts in one buffer, with the offset at which each begins."""

    def __init__(self, definition: str) -> None:
        data = json.loads(definition)
        tokens = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
        texts = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            texts[i] = token.encode() + b" "
        self._offsets = np.cumsum([0, *map(len, texts)])
        self._texts = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: bytes) -> str:
        ids = np.frombuffer(ids, "<u4")
        if not len(ids):
            return ""
        sizes = self._offsets[ids + 1] - self._offsets[ids]
        shift = self._offsets[ids] - np.cumsum(sizes) + sizes
        places = np.repeat(shift, sizes) + np.arange(sizes.sum())
        return self._texts[places].tobytes()[:-1].decode()


# Each Python worker builds its tables once and keeps them for later tasks.
@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


@functools.lru_cache(maxsize=1)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers) of every whole text; a null text counts as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(shared.value).encode
        for doc_ids, texts in batched(batches):
            ids = [encode_text(text or "") for text in texts]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array([len(x) // 4 for x in ids]), pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``n_tokens``, ``ids``) with the decoded ``text``."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode_ids = decoder(shared.value).decode
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = pa.array([decode_ids(ids.as_py()) for ids in part["ids"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["n_tokens"], part["ids"], texts], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, "doc_id long, n_tokens long, ids binary, text string")
