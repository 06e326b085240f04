"""Number of unigram tokens in a text, without building the tokens.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character of a word.  The Viterbi recursion keeps the best score up to there and
how many pieces it took.  Ties follow the tokenizer: of equally good last pieces
the longest wins, and a character that is no piece counts as unknown at the
lowest score less 10.  Runs of unknown characters are one token, or one for
each UTF-8 byte if the vocabulary falls back to bytes.

Words begin at blanks, which the vocabulary writes as U+2581.  A task remembers
the counts of words it has met, up to ``REMEMBERED`` of them with at most
``LONGEST_REMEMBERED`` characters.

* Null and empty texts have no tokens.
* A word may have any length: only as many positions as the longest piece has characters are kept.
* Every row is counted, however often its text repeats.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
REMEMBERED = 500_000
LONGEST_REMEMBERED = 64


class PieceCounts(dict):
    """Number of pieces of each word; filled in when a word is first asked for."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.longest = max((len(piece) for piece, _ in pieces), default=0) or 1
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        self.byte_fallback = byte_fallback

    def __missing__(self, word: str) -> int:
        found = self.count(BLANK + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found

    def count(self, word: str) -> int:
        # position p is kept at p % size, until no piece can reach back to it
        size = self.longest + 1
        scores, counts, unknown = [0.0] * size, [0] * size, False
        matches = iter(self.automaton.iter(word) if len(self.automaton) else ())
        at, piece = next(matches, (-1, None))
        for end, letter in enumerate(word):
            best, count, known, shortest = None, 0, True, 0
            while at == end:
                shortest, score = piece
                start = (end + 1 - shortest) % size
                total = scores[start] + score
                if best is None or total > best:
                    best, count = total, counts[start] + 1
                at, piece = next(matches, (-1, None))
            if shortest != 1:
                total = scores[end % size] + self.unknown
                if best is None or total > best:
                    best, known = total, False
                    count = counts[end % size] + (len(letter.encode()) if self.byte_fallback else not unknown)
            scores[(end + 1) % size], counts[(end + 1) % size] = best, count
            unknown = not known
        return counts[len(word) % size]

    def tokens(self, text: str | None) -> int:
        if not text:
            return 0
        first, *rest = text.replace(" ", BLANK).split(BLANK)
        return sum(map(self.__getitem__, rest if not first and rest else [first, *rest]))


@lru_cache(maxsize=2)
def _counts(pieces: tuple[tuple[str, float], ...], byte_fallback: bool) -> PieceCounts:
    return PieceCounts(pieces, byte_fallback)


def token_count(text: Column, pieces: list[tuple[str, float]], session, byte_fallback: bool = True) -> Column:
    """Number of tokens of a text under the unigram vocabulary ``pieces`` (piece, log probability)."""
    shared = session.sparkContext.broadcast(tuple(pieces))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        known = _counts(shared.value, byte_fallback)
        return pd.Series([known.tokens(t) for t in texts], dtype="int64")

    return count(text)
