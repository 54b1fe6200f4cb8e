"""Counts after edits against encoding the edited text as a whole."""

import random

from adpulse.llm import token_tree
from adpulse.llm.byte_bpe import ByteEncoder


def test_one_edit_in_text_without_spaces(vocabulary):
    encoder = ByteEncoder(vocabulary("byte_bpe_50k.json"), literal_specials=True)
    for sentence in ("今日は天気がいいので散歩に行きます。", "one\ttwo,three\n", "x=1;y2=[3];"):
        text = sentence * 2000
        tree = token_tree.TokenTree.of_leaves(token_tree.leaves_of(text, encoder))
        edited, tree, encoded = token_tree.edit(text, tree, 9000, 1, "q", encoder)
        assert tree.tokens[1] == len(encoder.ids(edited)) and encoded < 2000
