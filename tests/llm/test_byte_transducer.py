"""The byte-level transducer against the encoding library, and the UTF-8 stream against Python's decoder."""

import hashlib
import random

import pytest
import tiktoken

from adpulse.llm import byte_transducer
from adpulse.llm.byte_bpe import SPLIT_PATTERN


@pytest.fixture(scope="module")
def path(vocabulary):
    return vocabulary("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_transducer.read_ranks(path), special_tokens={})


def test_random_strings(path, library):
    """Few different characters give many overlapping merges; rare ones need single bytes."""
    encoder, rng = byte_transducer.TextEncoder(path), random.Random(5)
    alphabets = ["ab", "abcde", "aAbB ", "éèàaeß", "日本語の", "аеио ", "01 .", "=-_ \n\x1c", "՘࢏\U00033479a1 "]
    for _ in range(5000):
        text = "".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
        assert encoder.ids(text) == library.encode_ordinary(text), text
    long = "xyx" * 100_000
    assert encoder.ids(long) == library.encode_ordinary(long)


def test_states_beyond_the_limit_are_worked_out_again(path, library, monkeypatch):
    monkeypatch.setattr(byte_transducer, "MAX_STATES", 20)
    encoder = byte_transducer.TextEncoder(path)
    text = "unverhofft kommt manchmal oftmals, antidisestablishmentarianism"
    assert encoder.ids(text) == library.encode_ordinary(text)


def test_stream_decoding_of_broken_characters(monkeypatch):
    monkeypatch.setattr(byte_transducer.Utf8Stream, "RUN", 3)  # characters reach over the ends of runs
    rng = random.Random(6)
    stream = byte_transducer.Utf8Stream({i: bytes([i]) for i in range(256)})
    for _ in range(5000):
        data = bytes(rng.choices([0x41, 0xE2, 0x82, 0xAC, 0xF0, 0x9F, 0x98, 0x80, 0xC3, 0xFF, 0xED, 0xA0, 0xF4, 0x90], k=10))
        assert stream.decode(list(data)) == data.decode(errors="replace")
