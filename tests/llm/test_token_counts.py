"""Test WordPiece token counts against a backtracking search and the tokenizers library."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from dyadlake.llm import queries
from dyadlake.llm.token_counts import (
    COUNT_COLUMNS,
    WordPieceAutomaton,
    count_tokens,
    read_word_pieces,
)
from tests.llm.brute_force import greedy_piece_count
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    read_sample_rows,
)
from tests.support import column, records

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abéè", min_size=1, max_size=5)
)


@settings(max_examples=500, deadline=None)
@given(st.sets(PIECES, max_size=40), st.lists(st.text("abéè", min_size=1, max_size=12)))
def test_automaton_count_equals_greedy_longest_match(vocabulary, words):
    automaton = WordPieceAutomaton(vocabulary)
    for word in words:
        assert automaton.count(word.encode()) == greedy_piece_count(word, vocabulary)


def test_failure_transition_can_emit_multiple_tokens():
    automaton = WordPieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert list(map(automaton.count, [b"abcdz", b"abcdx", b"abcdy", b"abcd"])) == [
        4,
        1,
        3,
        0,
    ]


def test_sample_token_counts_match_tokenizers_library(spark, small_dir):
    pieces = [
        "[UNK]",
        *read_word_pieces(queries.tokenizer_file(queries.WORD_PIECE_VOCAB_FILE)),
    ]
    ids = {piece: token_id for token_id, piece in enumerate(pieces)}
    tokenizer = Tokenizer(
        models.WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    texts = [
        row["text"]
        for row in sorted(read_sample_rows(small_dir), key=lambda row: row["doc_id"])
    ]
    expected = [
        len(tokenizer.encode(text.split(), is_pretokenized=True)) for text in texts
    ]
    assert (
        column(queries.word_piece_counts(spark, small_dir), "n_tokens", "doc_id")
        == expected
    )


def test_edge_case_rows_are_counted_without_truncation(spark, tmp_path):
    (tmp_path / "pieces.txt").write_text("on\nx\n##xx\n##x\n##e\nabc\n")
    vocabulary = read_word_pieces(str(tmp_path / "pieces.txt"))
    rows = records(count_tokens(make_edge_case_df(spark), vocabulary))
    assert_input_preserved(rows, COUNT_COLUMNS)
    counts = {row["doc_id"]: [row[name] for name in COUNT_COLUMNS] for row in rows}
    assert counts[1] == counts[2] == counts[3] == [0, 0, 0]
    assert (counts[4], counts[-7], counts[9]) == ([1, 2, 0], [5, 5, 5], [1, 35_001, 0])
    assert counts[8][0] == 45_000


def test_empty_input_returns_no_rows(spark):
    assert records(count_tokens(make_documents_df(spark, []), [])) == []
