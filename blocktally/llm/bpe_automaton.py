"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

See Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024. Construction
starts from a single state that accepts any sequence of base symbols, then applies each merge rule
(`left`, `right`) -> `merged` in order:

- every state with an outgoing `left` arc gains a `merged` arc to the state reached after `right`;
- `left` arcs are then redirected to a new copy of their target state that has no `right` arc.

All arcs with the same label (a token id) share a target state, so states are identified by label.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

Merge = tuple[int, int, int]


class TokenAutomaton:
    """A tokenization DFA built from base token strings and ordered (left, right, merged) ids.

    Each state's row in the transition table stores the boundaries of the column ranges with no
    arcs. Columns are ordered so that an arc is adjacent to the arcs that later merges copy from it,
    which lets a merge remove them all as a single range.
    """

    def __init__(self, alphabet: Mapping[int, str], merges: Sequence[Merge]):
        token_texts = dict(alphabet)
        for left, right, merged in merges:
            if (
                merged in token_texts
                or left not in token_texts
                or right not in token_texts
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            token_texts[merged] = token_texts[left] + token_texts[right]
        self._column, self._rows = _apply_merges(list(alphabet), merges)
        token_texts = {token: token_texts[token] for token in self._rows}
        self._length = {token: len(text) for token, text in token_texts.items()}
        self._longest = _longest_prefix_tokens(token_texts)
        self._shorter = {
            token: self._longest.get(text[:-1]) for token, text in token_texts.items()
        }

    def has_arc(self, state: int, label: int) -> bool:
        """Return whether token `label` may follow token `state`."""
        return bisect_right(self._rows[state], self._column[label]) % 2 == 0

    def encode(self, word: str) -> list[int]:
        """Return the token ids for `word`, whose characters must all be in the alphabet.

        Uses longest-match search with backtracking. Each prefix has exactly one path through the
        automaton, so no position is visited twice and the runtime is linear in the word length.
        """
        path, position = [], 0
        while position < len(word):
            label = self._longest_label_at(word, position)
            while label is None or path and not self.has_arc(path[-1], label):
                if label is None:
                    label = path.pop()
                    position -= self._length[label]
                label = self._shorter[label]
            path.append(label)
            position += self._length[label]
        return path

    def _longest_label_at(self, word: str, start: int) -> int:
        end = start + 1
        while end < len(word) and word[start : end + 1] in self._longest:
            end += 1
        return self._longest[word[start:end]]


def _apply_merges(
    alphabet: list[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, array]]:
    """Build the transition table, returning each token's column and its target state's row.

    A merge that is always preempted by earlier merges is unreachable, so its token is omitted.
    """
    n_copies = dict.fromkeys([*alphabet, *(merged for _, _, merged in merges)], 1)
    for left, _, merged in reversed(merges):
        n_copies[left] += n_copies[merged]
    # A token's arc and its future copies occupy the column range [start_col, end_col).
    start_col, end_col, n_columns = {}, {}, 0
    for token in alphabet:
        start_col[token], n_columns = n_columns, n_columns + n_copies[token]
        end_col[token] = n_columns
    rows = dict.fromkeys(alphabet, array("H" if n_columns < 1 << 16 else "I"))
    for left, right, merged in merges:
        if (
            left not in rows
            or right not in rows
            or bisect_right(rows[left], start_col[right]) % 2
        ):
            continue
        rows[merged] = rows[right]
        rows[left] = _without_arcs(rows[left], start_col[right], end_col[right])
        end_col[merged] = end_col[left]
        start_col[merged] = end_col[left] = end_col[left] - n_copies[merged]
    return start_col, rows


def _without_arcs(row: array, start: int, end: int) -> array:
    """Return a copy of `row` with the arcs in the column range [start, end) removed."""
    low = bisect_left(row, start)
    high = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, low), (end, high)) if index % 2 == 0]
    return row[:low] + array(row.typecode, bounds) + row[high:]


def _longest_prefix_tokens(token_texts: Mapping[int, str]) -> dict[str, int]:
    """Map every prefix of each token's text to the longest token that the prefix starts with."""
    longest_match = {text: token for token, text in token_texts.items()}
    for text in token_texts.values():
        for end in range(2, len(text)):
            longest_match.setdefault(text[:end], longest_match[text[: end - 1]])
    return longest_match
