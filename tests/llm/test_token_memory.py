"""The token encoder's memory, and words of any length."""

import random
import resource

from tokenizers import Tokenizer

from hostpulse.llm import bpe
from hostpulse.llm.jobs import word_tokenizer

LETTERS = "abcdefghijklmnopqrstuvwxyzäéß"


def test_long_words_equal_the_library():
    draw = random.Random(3)
    definition = word_tokenizer()
    encoder, library = bpe.WordEncoder(definition), Tokenizer.from_str(definition)
    for letters in (LETTERS, "ab", "etaoin", "a"):
        word = "".join(draw.choices(letters, k=3 * bpe.BLOCK + 17))
        assert encoder.encode(word) == b"".join(i.to_bytes(4, "little") for i in library.encode(word, add_special_tokens=False).ids)


def test_memory_stays_within_a_bound():
    draw = random.Random(5)
    encoder = bpe.WordEncoder(word_tokenizer())
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    for _ in range(1000):
        encoder.encode(" ".join("".join(draw.choices(LETTERS, k=draw.randint(3, 12))) for _ in range(1000)))
    encoder.encode("".join(draw.choices(LETTERS, k=1_000_000)))
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 250_000  # KB
