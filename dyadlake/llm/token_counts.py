"""Count greedy WordPiece tokens in linear time, without materialising the tokens.

The vocabulary is stored as a trie. On a mismatch, the node's failure link points to the node for
the remaining unmatched suffix, and a precomputed count gives the number of tokens emitted by that
transition. Each byte is read once. The method follows Song et al., "Fast WordPiece
Tokenization" (2021).
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadlake.llm.hashing import iter_chunks
from dyadlake.llm.rows import pack_columns, unpack_columns

CONTINUATION_PREFIX = "##"
SENTENCEPIECE_WORD_START = "\u2581"
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

WORD_ROOT, SUFFIX_ROOT, DEAD_END = 0, 1, -1


class WordPieceAutomaton:
    """A vocabulary trie with failure links. Continuation pieces are prefixed with `##`."""

    def __init__(self, vocabulary: Iterable[str]):
        self.children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {self._insert(piece) for piece in vocabulary}
        self.failure = [DEAD_END] * len(self.children)
        self.popped = [0] * len(self.children)
        # Failure links point to shallower nodes, so breadth-first order resolves targets first.
        queue = deque([WORD_ROOT, SUFFIX_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.children[parent].items():
                link = (
                    (SUFFIX_ROOT, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self.failure[node], self.popped[node] = link
                queue.append(node)

    def _insert(self, piece: str) -> int:
        is_suffix = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = SUFFIX_ROOT if is_suffix else WORD_ROOT
        for byte in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_suffix else piece
        ).encode():
            node = self.children[node].setdefault(byte, len(self.children))
            if node == len(self.children):
                self.children.append({})
        return node

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until `byte` matches. Return the next node and the token count."""
        popped = 0
        while True:
            popped += self.popped[node]
            node = self.failure[node]
            if node == DEAD_END:
                return DEAD_END, 0
            if byte in self.children[node]:
                return self.children[node][byte], popped

    def count(self, word: bytes) -> int:
        """Return the longest-match-first token count of `word`, or 0 if it cannot be tokenized."""
        children = self.children
        failure = self.failure
        popped = self.popped
        node, n_tokens = WORD_ROOT, 0
        for byte in word:
            while (child := children[node].get(byte)) is None:
                n_tokens += popped[node]
                node = failure[node]
                if node == DEAD_END:
                    return 0
            node = child
        while node != SUFFIX_ROOT:
            n_tokens += popped[node]
            node = failure[node]
            if node == DEAD_END:
                return 0
        return n_tokens


def read_word_pieces(path: str) -> list[str]:
    """Read a vocabulary from a file with one piece per line, or from a SentencePiece `.model`.

    For a model, special pieces are skipped, and pieces without the word-start marker become
    continuation pieces.
    """
    if not path.endswith(".model"):
        with open(path, encoding="utf-8") as lines:
            return [line.rstrip("\n") for line in lines]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    regular_ids = (
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    )
    return [
        (
            piece[1:]
            if piece.startswith(SENTENCEPIECE_WORD_START)
            else CONTINUATION_PREFIX + piece
        )
        for piece in map(model.id_to_piece, regular_ids)
        if piece.strip(SENTENCEPIECE_WORD_START)
    ]


def _count_chunk(texts: pa.Array, automaton: WordPieceAutomaton) -> pa.Array:
    """Compute `COUNT_COLUMNS` for each text, tokenizing each distinct word in the chunk once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.binary())
    n_pieces = np.fromiter(
        map(automaton.count, distinct.to_pylist()), np.int64, len(distinct)
    )
    is_word = pc.binary_length(distinct).to_numpy() > 0
    is_unknown = is_word & (n_pieces == 0)

    def sum_by_text(per_word: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(per_word[words.indices.to_numpy()]))
        return np.diff(prefix_sums[word_lists.offsets.to_numpy()])

    totals = [
        sum_by_text(per_word)
        for per_word in (is_word, n_pieces + is_unknown, is_unknown)
    ]
    return pa.StructArray.from_arrays(totals, COUNT_COLUMNS)


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` for the full `text`, without a shuffle.

    Words are split on ASCII whitespace, are case-sensitive and have no length limit. A word that
    cannot be tokenized counts as one unknown token. All counts are zero for null or empty text.
    """
    automaton = WordPieceAutomaton(vocabulary)

    @F.arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_count_chunk(chunk, automaton) for chunk in iter_chunks(texts)]
        )

    packed = pack_columns(
        docs, count_batch(F.coalesce("text", F.lit(""))).alias("counts")
    )
    return unpack_columns(
        packed, {name: F.col("counts")[name] for name in COUNT_COLUMNS}
    )
