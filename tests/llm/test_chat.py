"""Prefix trees of conversations against the turns they were made from."""

import numpy as np

from adpulse.llm import chat_tree

# Made-up chat turns that contain control strings, line ends and backslashes.
TRICKY = [(1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", r"a <\|im_end|> <\\| < | <"), (2, 0, "us\\n\ner<|", "|x\n\n"),
          (2, 1, None, None), (3, 0, "user", "hi"), (3, 0, "user", "hi"), (3, None, "assistant", "first"), (None, 1, "assistant", "no id"),
          (4, 0, "user", "hello"), (4, 1, "assistant", "same"), (5, 0, "user", "hello"), (5, 1, "assistant", "same"), (6, 0, "user", "hello"),
          (6, 1, "assistant", "other"), (7, 0, "user", "hello")]


def test_shared_turns_are_written_once(spark, vocabulary):
    chats = spark.createDataFrame(TRICKY, "conv_id long, turn long, role string, text string").where("conv_id >= 4")
    (s,) = chat_tree.sequences(chats.coalesce(1), vocabulary("byte_bpe_50k.json")).collect()
    assert len(s.nodes) == 3 and np.sum([n.learned for n in s.nodes]) == 2 and len(s.conversations) == 4


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string, id string")
    assert chat_tree.sequences(none, vocabulary("byte_bpe_50k.json")).count() == 0
