"""Token counts that follow edits: only the text around an edit is encoded again.

A text is cut into leaves of whole pre-tokens, and a segment tree holds the characters
and tokens below each node.  An edit touches the leaves it overlaps plus those whose
border it could move; they are encoded again and the sums above them updated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.llm.byte_bpe import ByteEncoder

LEAF_CHARS = 512
# Where a pre-token always begins: at a single space between two other characters, and at white
# space or punctuation after a letter or digit (of common scripts, which every Unicode version knows).
_BORDER = re.compile(r"(?<=\S) (?=\S)|(?<=[0-9A-Za-zÀ-ÖØ-öø-ɏА-яぁ-ゖァ-ヺ一-龥가-힣])(?=[\s!-/:-@\[-`{-~、。，！？；：「」（）])")
TREE = T.StructType([T.StructField(n, T.ArrayType(T.IntegerType())) for n in ("chars", "tokens")])
EDITS = "array<struct<start:int,length:int,text:string>>"


class TokenTree:
    """Sums in heap order: node ``i`` has children ``2i`` and ``2i + 1``, the leaves fill the second half."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def of_leaves(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        width = 1 << max(0, len(leaves) - 1).bit_length()
        sums = []
        for k in (0, 1):
            heap = [0] * width + [leaf[k] for leaf in leaves] + [0] * (width - len(leaves))
            for i in range(width - 1, 0, -1):
                heap[i] = heap[2 * i] + heap[2 * i + 1]
            sums.append(heap)
        return cls(*sums)

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, place: int) -> tuple[int, int]:
        """Number and start of the leaf that holds the character at ``place``; the last one beyond the end."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, leaves: list[tuple[int, int]]) -> TokenTree:
        """Put ``leaves`` in the place of leaves ``first`` to ``last``."""
        if len(leaves) > last - first + 1:
            old = list(zip(self.chars, self.tokens))[self.width:]
            kept = [leaf for leaf in old[:first] if leaf[0]] + leaves + [leaf for leaf in old[last + 1:] if leaf[0]]
            return TokenTree.of_leaves(kept)
        leaves = leaves + [(0, 0)] * (last - first + 1 - len(leaves))
        self.chars[self.width + first:self.width + last + 1] = [c for c, _ in leaves]
        self.tokens[self.width + first:self.width + last + 1] = [t for _, t in leaves]
        low, high = (self.width + first) // 2, (self.width + last) // 2
        while low:
            for i in range(low, high + 1):
                self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
                self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]
            low, high = low // 2, high // 2
        return self


def leaves_of(text: str, encoder: ByteEncoder) -> list[tuple[int, int]]:
    """Characters and tokens of consecutive parts of the text, each ending at a pre-token border."""
    found, start = [], 0
    while start < len(text):
        border = _BORDER.search(text, start + LEAF_CHARS)
        end = border.start() if border else len(text)
        found.append((end - start, len(encoder.ids(text[start:end]))))
        start = end
    return found


def edit(text: str, tree: TokenTree, start: int, length: int, new: str, encoder: ByteEncoder) -> tuple[str, TokenTree, int]:
    """The edited text, its tree, and how many characters were encoded again."""
    start = min(max(start, 0), len(text))
    end = min(start + max(length, 0), len(text))
    edited = text[:start] + new + text[end:]
    if not text:
        return edited, TokenTree.of_leaves(leaves_of(edited, encoder)), len(edited)
    # A border stays one if the characters beside it, and those beside its space, are untouched.
    first, low = tree.leaf_at(max(start - 2, 0))
    last, high = tree.leaf_at(end)
    high += tree.chars[tree.width + last]
    if high <= end and high < len(text):
        last, high = tree.leaf_at(high)
        high += tree.chars[tree.width + last]
    part = edited[low:high + len(edited) - len(text)]
    return edited, tree.replace(first, last, leaves_of(part, encoder)), len(part)


def index(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_tree``, from which edits can be counted.  A NULL text counts as empty.

    Special tokens inside a text count as ordinary text.  A column already named
    ``token_tree`` is replaced.
    """
    docs = docs.drop("token_tree")
    schema = T.StructType(docs.schema.fields + [T.StructField("token_tree", TREE)])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file, literal_specials=True)
        for b in batches:
            trees = [TokenTree.of_leaves(leaves_of(t.as_py() or "", encoder)) for t in b.column(text_col)]
            yield b.append_column("token_tree", _tree_column(trees))

    return docs.mapInArrow(build, schema)


def _tree_column(trees: list[TokenTree]) -> pa.Array:
    kind = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])
    return pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], kind)


def apply_edits(indexed: DataFrame, tokenizer_file: str, text_col: str = "text", edits_col: str = "edits") -> DataFrame:
    """Applies each row's edits in order: new text and ``token_tree``, and ``encoded_chars`` that were encoded again.

    An edit replaces ``length`` characters from ``start`` by ``text``; places beyond the
    text are moved to its end.  NULL edits, and NULLs inside them, change nothing.  A column
    already named ``encoded_chars`` is replaced.
    """
    indexed = indexed.drop("encoded_chars")
    schema = T.StructType(indexed.schema.fields + [T.StructField("encoded_chars", T.LongType())])

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file, literal_specials=True)
        for b in batches:
            texts, trees, counts = [], [], []
            for value, sums, edits in zip(b.column(text_col), b.column("token_tree"), b.column(edits_col)):
                text, tree, encoded = value.as_py(), TokenTree(**sums.as_py()), 0
                for e in edits.as_py() or []:
                    if e:
                        text, tree, n = edit(text or "", tree, e["start"] or 0, e["length"] or 0, e["text"] or "", encoder)
                        encoded += n
                texts.append(text)
                trees.append(tree)
                counts.append(encoded)
            b = b.set_column(b.schema.get_field_index(text_col), text_col, pa.array(texts, b.schema.field(text_col).type))
            b = b.set_column(b.schema.get_field_index("token_tree"), "token_tree", _tree_column(trees))
            yield b.append_column("encoded_chars", pa.array(counts, pa.int64()))

    return indexed.mapInArrow(recount, schema)


def n_tokens(tree_col: str = "token_tree"):
    """Tokens of the whole text."""
    return F.get(F.col(f"{tree_col}.tokens"), F.lit(1)).cast("long")
