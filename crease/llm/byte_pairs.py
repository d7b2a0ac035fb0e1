"""Byte-pair encoding of single words, by dynamic programming over the word's prefixes.

A word's encoding is fixed by two facts.  Each prefix has exactly one possible
last token, and a sequence of tokens is the word's encoding exactly if every
two neighbours stay apart, that is, if encoding the two joined gives the same
two tokens back.  So one pass over the vocabulary strings found in the word,
each tested against the last token of the prefix before it, gives the exact
ids without merging anything.

A word is a string of symbols.  Where the vocabulary marks word ends with a
suffix, the last symbol and its marked form count as different symbols.
"""

from __future__ import annotations

import json

import ahocorasick

NEVER = float("inf")


class BytePairs:
    """The vocabulary and merges of a byte-pair model, from the text of its tokenizer.json."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        # The rank of each merge, and how each joined token came about.
        self.ranks: dict[tuple[str, str], int] = {}
        self.made_from: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(merges):
            joined = left + right
            self.ranks.setdefault((left, right), rank)
            self.made_from.setdefault(joined, (rank, left, right))
        self._apart: dict[tuple[str, str], bool] = {}
        self._right_edges: dict[str, list[tuple[str, float]]] = {}
        self._left_edges: dict[str, list[tuple[str, float]]] = {}
        self.whole = self._whole_tokens()
        self._matcher = None

    def symbols(self, word: str) -> list[str]:
        """The word's characters, the last one with the word-end suffix."""
        return [*word[:-1], word[-1] + self.suffix] if word else []

    def merge(self, word: str) -> list[str]:
        """The word's tokens by the definition: join the earliest merge, leftmost first, until none applies."""
        parts, rank = self.symbols(word), self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank((parts[at], parts[at + 1]), NEVER)
            if at:
                ranks[at - 1] = rank((parts[at - 1], parts[at]), NEVER)
        return parts

    def _edges(self, token: str, side: int) -> list[tuple[str, float]]:
        """The tokens that stand at one edge of `token` while it is built, each with the rank that ends it."""
        edges, end = [], NEVER
        while True:
            edges.append((token, end))
            if token not in self.made_from:
                return edges
            end, *parts = self.made_from[token]
            token = parts[side]

    def stays_apart(self, left: str, right: str, until: float = NEVER) -> bool:
        """True if no merge crosses the border between the two tokens before rank `until`.

        At any time one token ends at the border and one begins there.  Their
        merge would cross it if its turn comes while both still stand; on equal
        ranks the merge further left goes first.
        """
        if left not in self._right_edges:
            self._right_edges[left] = self._edges(left, 1)
        if right not in self._left_edges:
            self._left_edges[right] = self._edges(right, 0)
        for a, a_ends in self._right_edges[left]:
            for b, b_ends in self._left_edges[right]:
                rank = self.ranks.get((a, b), NEVER)
                if rank < a_ends and rank <= b_ends and rank < until:
                    return False
        return True

    def _whole_tokens(self) -> set[str]:
        """The vocabulary strings that, encoded alone, give one token: themselves.

        A merged token does so if both its parts do and nothing crosses their
        border before they are joined.
        """
        whole = {t for t in self.vocab if t not in self.made_from}
        for token, (rank, left, right) in self.made_from.items():  # parts come before what they make
            if left in whole and right in whole and self.stays_apart(left, right, rank):
                whole.add(token)
        return whole

    def _coded(self, symbols: list[str]) -> str:
        """One character for each symbol: marked last symbols move to a plane of their own."""
        if not self.suffix or not symbols:
            return "".join(symbols)
        return "".join(symbols[:-1]) + chr(0xF0000 + ord(symbols[-1][0]))

    def encode(self, word: str) -> list[str]:
        """The word's tokens from the unique last token of each prefix, equal to `merge(word)`."""
        if self._matcher is None:
            self._matcher = ahocorasick.Automaton()
            for token in self.whole:
                ends = self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix)
                plain = token[: -len(self.suffix)] if ends else token
                coded = self._coded(self.symbols(plain)) if ends else plain
                self._matcher.add_word(coded, (token, len(plain)))
            self._matcher.make_automaton()
        if word + self.suffix in self.whole:
            return [word + self.suffix]
        length = len(word)
        last: list[str | None] = [None] * (length + 1)
        back = [0] * (length + 1)
        apart = self._apart
        for end, (token, size) in self._matcher.iter(self._coded(self.symbols(word))):
            end += 1
            start = end - size
            if last[end] is not None or (start and last[start] is None):
                continue
            if start:
                pair = (last[start], token)
                fits = apart.get(pair)
                if fits is None:
                    if len(apart) > 1_000_000:
                        apart.clear()
                    fits = apart[pair] = self.stays_apart(*pair)
                if not fits:
                    continue
            last[end], back[end] = token, start
        tokens, end = [], length
        while end:
            tokens.append(last[end])
            end = back[end]
        return tokens[::-1]
