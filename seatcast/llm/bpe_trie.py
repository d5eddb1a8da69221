"""Batch byte-pair encoding of words using a prefix trie.

Until a merge crosses a position, everything to its left is merged as if the word ended there.
Appending a symbol therefore only affects the end of an encoding, so each prefix only needs to
store the merge history of its last token. A depth-first traversal passes that state from each trie
node to its children, encoding each shared prefix once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

WORDS_PER_TRIE = 20_000
NO_MERGE_RANK = sys.maxsize

# Merge history of a prefix's last token, as (token id, start position, rank of the merge that
# consumes it) tuples. The final entry is never merged.
State = list[tuple[int, int, int]]


class TrieEncoder:
    """Applies BPE merges by rank. The last symbol of a word is suffixed with ``word_suffix``."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self.inner_ids = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self.final_ids = {
            symbol: ids[symbol + word_suffix] for symbol in self.inner_ids
        }
        self.merges_by_right: dict[int, dict[int, tuple[int, int]]] = {}
        merge_ranks = {left + right: rank for rank, (left, right) in enumerate(merges)}
        for rank, (left, right) in enumerate(merges):
            if max(merge_ranks.get(left, -1), merge_ranks.get(right, -1)) > rank:
                raise ValueError(
                    f"The merge of {left!r} and {right!r} ranks before its parts"
                )
            self.merges_by_right.setdefault(ids[right], {})[ids[left]] = (
                rank,
                ids[left + right],
            )

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. Words must be distinct and non-empty."""
        sorted_words = sorted(words)
        for start in range(0, len(sorted_words), WORDS_PER_TRIE):
            yield from self._walk(
                _build_prefix_trie(sorted_words[start : start + WORDS_PER_TRIE])
            )

    def _walk(self, trie: dict) -> Iterator[tuple[str, list[int]]]:
        path: list[State] = [[]]
        stack = [iter(trie.items())]
        while stack:
            for symbol, child in stack[-1]:
                if symbol is None:
                    for word in child:
                        yield word, _backtrack_tokens(
                            path, self._extend(path, self.final_ids[word[-1]])
                        )
                else:
                    path.append(self._extend(path, self.inner_ids[symbol]))
                    stack.append(iter(child.items()))
                    break
            else:
                stack.pop()
                path.pop()

    def _extend(self, path: list[State], token: int) -> State:
        """Return the state after appending ``token``, given the states of all shorter prefixes."""
        state, start = [], len(path) - 1
        while merges_by_left := self.merges_by_right.get(token):
            for left, left_start, left_merge_rank in path[start]:
                merge = merges_by_left.get(left)
                if merge and merge[0] < left_merge_rank:
                    state.append((token, start, merge[0]))
                    token, start = merge[1], left_start
                    break
            else:
                break
        state.append((token, start, NO_MERGE_RANK))
        return state


def _build_prefix_trie(words: Iterable[str]) -> dict:
    """Build a nested-dict trie. Each word is stored under None at the node before its last symbol."""
    root: dict = {}
    for word in words:
        node = root
        for symbol in word[:-1]:
            node = node.get(symbol) or node.setdefault(symbol, {})
        node.setdefault(None, []).append(word)
    return root


def _backtrack_tokens(path: list[State], state: State) -> list[int]:
    """Reconstruct a word's token ids by backtracking from its final state."""
    tokens = []
    while state:
        token, start, _ = state[-1]
        tokens.append(token)
        state = path[start]
    return tokens[::-1]
