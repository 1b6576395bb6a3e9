"""Deterministic finite automaton (DFA) that accepts exactly the token sequences BPE can produce.

Based on Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
Construction starts from a single state with a self-loop per symbol. Each merge of `u` and `v` adds
a transition `uv` alongside every path `u`, `v`, and redirects the `u` transitions to a copy of
their target state that disallows `v`. Every word then matches exactly one path, whose labels are
the word's tokens.

A dense transition table would need one cell per state and token. However, all transitions on a
token share a target state, and a new token is allowed exactly where its left part was. With a
suitable column order, each merge therefore disallows one interval of a row, so rows are stored as
interval bounds.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

START_STATE = 0

# A merge rule as token IDs: (left, right, merged).
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class TokenAutomaton:
    """A compressed transition table with a prefix index for matching tokens against a word."""

    prefixes: dict[str, int]  # token prefix -> token ID, or -1 if not a complete token
    target: list[int]  # token ID -> target state of its transitions
    column: list[int]  # token ID -> column in the transition table
    row_start: list[int]  # state -> offset of its row in `closed`
    closed: (
        array  # bounds of the column intervals with no transition, stored row by row
    )

    def step(self, state: int, token: int) -> int | None:
        """Return the next state from `state` on `token`, or None if there is no transition."""
        start = self.row_start[state]
        end = self.row_start[state + 1]
        is_closed = bisect_right(self.closed, self.column[token], start, end) & 1
        return None if is_closed else self.target[token]

    def encode(self, word: str) -> list[int]:
        """Return the token IDs along the unique path that matches `word`.

        Longer tokens are tried first. Each prefix of the word also has a unique path, so no
        position is visited twice and the search runs in linear time.
        """
        prefixes = self.prefixes
        step = self.step
        length = len(word)
        path, candidates = [], []
        state, pos = START_STATE, 0
        while pos < length:
            depth = len(path)
            for end in range(pos + 1, length + 1):
                token = prefixes.get(word[pos:end])
                if token is None:
                    break
                if token >= 0:
                    candidates.append((state, token, end, depth))
            state = None
            while state is None:
                if not candidates:
                    raise ValueError(f"The vocabulary cannot spell {word[:40]!r}")
                source_state, token, pos, depth = candidates.pop()
                state = step(source_state, token)
            path[depth:] = (token,)
        return path


def compile_merges(
    symbols: Mapping[int, str], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the automaton from single-character base tokens and `merges` in priority order."""
    token_text = dict(symbols)
    for left, right, merged in merges:
        if left not in token_text or right not in token_text or merged in token_text:
            raise ValueError("Each merge must make a new token out of earlier ones")
        token_text[merged] = token_text[left] + token_text[right]
    vocab_size = max(token_text, default=0) + 1
    column, widths = _assign_columns(symbols, merges, vocab_size)

    typecode = "H" if vocab_size + 1 < 1 << 16 else "I"
    # Reserve a sentinel column, closed in every row, for tokens with no transitions.
    start_row = array(typecode, [vocab_size, vocab_size + 1])
    target_rows = dict.fromkeys(symbols, start_row)
    for (left, right, merged), width in zip(merges, widths):
        is_unreachable = left not in target_rows or right not in target_rows
        if is_unreachable or bisect_right(target_rows[left], column[right]) & 1:
            column[merged] = (
                vocab_size  # its parts are never adjacent after earlier merges
            )
            continue
        target_rows[merged] = target_rows[right]
        target_rows[left] = _close_columns(
            target_rows[left], column[right], column[right] + width
        )

    # States with identical rows are equivalent, so deduplicate them.
    states = {start_row.tobytes(): START_STATE}
    target = [START_STATE] * vocab_size
    row_start = [0, len(start_row)]
    closed = start_row[:]
    for token, row in target_rows.items():
        target[token] = states.setdefault(row.tobytes(), len(states))
        if len(row_start) == len(states):
            closed.extend(row)
            row_start.append(len(closed))

    reachable_vocab = {token_text[token]: token for token in target_rows}
    prefixes = {
        text[:end]: -1 for text in reachable_vocab for end in range(1, len(text))
    }
    return TokenAutomaton(prefixes | reachable_vocab, target, column, row_start, closed)


def _assign_columns(
    symbols: Mapping[int, str], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's column index and the number of columns each merge closes.

    Each token is followed by all tokens that extend it to the right, latest merge first. Closing
    `v` at a merge also closes its extensions from later merges, which occupy the next columns.
    """
    subtree_size = [1] * vocab_size
    parent_offset = [0] * vocab_size
    widths = []
    for left, right, merged in reversed(merges):
        parent_offset[merged] = subtree_size[left]
        subtree_size[left] += subtree_size[merged]
        widths.append(subtree_size[right])
    column, next_column = [0] * vocab_size, 0
    for symbol in symbols:
        column[symbol] = next_column
        next_column += subtree_size[symbol]
    for left, _, merged in merges:
        column[merged] = column[left] + parent_offset[merged]
    return column, widths[::-1]


def _close_columns(row: array, start: int, end: int) -> array:
    """Return a copy of `row` with the columns in [`start`, `end`) also closed."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return row[:lo] + array(row.typecode, bounds) + row[hi:]
