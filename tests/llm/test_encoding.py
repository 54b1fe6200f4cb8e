"""BPE encoding and decoding against the tokenizers library."""

import hashlib

from tokenizers import Tokenizer
from adpulse.llm.byte_bpe import ByteEncoder

# Made-up strings that stress case, accents, marks, repeats and control strings.
HARD = ["aaaaaaa aaaa aaa aa a", "ΑΣ ΟΔΟΣ Σ", "İstanbul ǅ ß ẞ", "été ́x", "a b c\x1cd\x85e", "''s 'S 'LL we'd've",
        "12345 ½ ² ٣", "x<|startoftext|>Y<|endoftext|>", "<|endoftext|", "\x00\x01 \x7f", "日本語のテキスト 🙂🙂🙂", "Don't!!!...???", "mississippi banana ananas", "\r\n\t"]


def test_very_long_white_space_is_encoded_whole(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    encoder, library = ByteEncoder(path), Tokenizer.from_file(path)
    run = " " * 600_000
    for text in (run, f"a{run}word\n{run}\nx", f"x{run}<|endoftext|>{run}\x1c b"):  # made up
        assert encoder.ids(text) == library.encode(text, add_special_tokens=False).ids
