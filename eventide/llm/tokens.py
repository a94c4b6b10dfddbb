"""Exact token counts of every prefix of a text, by dynamic programming over its words.

With vocabularies whose pieces never run on from a word into the next space, a
text's encoding is the encodings of its space-led words in a row. The count
up to a word's end is the count up to its start plus the word's own tokens, so
one pass answers every question on truncation and budgets without encoding again.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.llm.text import per_text

SPACE = "▁"  # stands for a space in the vocabulary

# Distinct words kept per Python worker before its cache starts anew (about 40 MB).
CACHED_WORDS = 300_000

_WORDS = re.compile(" +[^ ]*")


class WordTokens(dict):
    """Tokens of space-led words by a SentencePiece model; remembered, since most words recur.

    Keys are words without their first space, which the model adds to any text.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces) or self.model.encode("a", out_type=str) == ["a"]:
            raise ValueError(f"{model_file}: words can't be counted one by one with this vocabulary")

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count = len(self.model.encode(word)) if word else 1
        return count

    def per_word(self, text: str) -> list[int]:
        """Tokens of each word in turn; a word has all spaces before it."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [word[1:] for word in _WORDS.findall(" " + text)]
        else:
            words = text.split(" ")
        return list(map(self.__getitem__, words))


def prefix_tokens(text: Column, tokenizer_dir: str, model: str) -> Column:
    """Array of longs: the number of tokens up to the end of each word of a text.

    The last element counts the whole text, without begin and end tokens; null
    and empty texts give an empty array. The model file must be readable at the
    same path on every worker.
    """
    path = os.path.join(tokenizer_dir, model)

    def prepare():
        import numpy as np

        words = WordTokens(path)
        return lambda text: np.cumsum(words.per_word(text.decode("utf-8", "replace")), dtype=np.int64)

    return per_text(prepare, "array<long>")(text)


def total_tokens(prefixes: Column) -> Column:
    return F.coalesce(F.try_element_at(prefixes, F.lit(-1)), F.lit(0).cast("long"))


def words_within(prefixes: Column, budget: int) -> Column:
    """How many leading words of a text fit into ``budget`` tokens."""
    return F.size(F.filter(prefixes, lambda n: n <= budget))
