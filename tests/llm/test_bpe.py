"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import hashlib
import random
import string

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dyadlake.llm import columns, queries
from dyadlake.llm.bpe import BytePairEncoding, encode
from dyadlake.llm.word_split import SPLIT_PATTERN, split_words
from tests.llm.brute_force import make_tiktoken_encoder
from tests.llm.corpus import (
    assert_input_preserved,
    make_documents_df,
    make_edge_case_df,
    read_sample_rows,
)
from tests.support import assert_same_rows, records

FRAGMENTS = [
    *"'''   \n\t\x1c\x00\x85 　sStrevmld7²é世́\U0001f98a.",
    "'ll",
    "'re",
    "aaa",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.read(queries.tokenizer_file(queries.BPE_RANKS_FILE))


def assert_matches_tiktoken(encoded_df, encoding):
    reference_encoder = make_tiktoken_encoder(encoding)
    for row in records(
        encoded_df.withColumn("decoded", encoding.decode(F.col("token_ids")))
    ):
        assert row["token_ids"] == reference_encoder(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXTS, max_size=4))
def test_split_words_matches_split_pattern(texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    actual = [
        words[a:b].cast(pa.string()).to_pylist() for a, b in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_matches_tiktoken_on_sample_data(spark, small_dir, encoding):
    encoder = make_tiktoken_encoder(encoding)
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids := encoder(row["text"])),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }
        for row in read_sample_rows(small_dir)
    ]
    assert_same_rows(records(queries.byte_pair_round_trip(spark, small_dir)), expected)


@pytest.mark.parametrize(
    ("ranks", "max_shared_words"),
    [(queries.BPE_RANKS_FILE, 0), ("byte_bpe_multi_50k.tiktoken", 30)],
)
def test_adversarial_texts_match_tiktoken_for_any_shared_word_limit(
    spark, ranks, max_shared_words
):
    encoding = BytePairEncoding.read(queries.tokenizer_file(ranks))
    rng = random.Random(9)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(500)]
    texts += ["<|endoftext|>", "=" * 999, "ab" * 301 + "a"]
    texts += ["".join(rng.choices("aeh世", k=2000))]
    texts += [b" ".join(encoding.pieces[::7]).decode(errors="ignore")]
    encoded_df = encode(
        make_documents_df(spark, list(enumerate(texts))), encoding, max_shared_words
    )
    assert_matches_tiktoken(encoded_df, encoding)


def test_edge_case_rows_are_encoded_without_truncation(spark, encoding):
    encoded_df = encode(make_edge_case_df(spark), encoding)
    assert_input_preserved(records(encoded_df), ["token_ids"])
    assert_matches_tiktoken(encoded_df, encoding)


def test_very_long_words_match_tiktoken(spark, encoding):
    rng = random.Random(4)
    alphabets = [string.ascii_letters, string.digits, "acgt", "é世", "-=."]
    texts = [
        f"a {''.join(rng.choices(alphabet, k=100_000))} b" for alphabet in alphabets
    ]
    encoded_df = encode(make_documents_df(spark, list(enumerate(texts))), encoding)
    assert_matches_tiktoken(encoded_df, encoding)


def test_falls_back_to_plain_literals_when_compact_literals_fail(
    spark, encoding, monkeypatch
):
    monkeypatch.setattr(columns, "_as_one_block", lambda literal: None.missing)
    small_encoding = BytePairEncoding(encoding.pieces[:600])
    encoded_df = encode(
        make_documents_df(spark, [(1, "in the end, the é")]), small_encoding
    )
    assert_matches_tiktoken(encoded_df, small_encoding)


def test_empty_input_returns_no_rows(spark, encoding):
    assert records(encode(make_documents_df(spark, []), encoding)) == []
