"""Test the BPE automaton against naive merging, and the codec against the `tokenizers` library."""

import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorebox.llm import bpe, queries
from scorebox.llm.bpe_automaton import START_STATE, compile_merges
from scorebox.llm.tokenizing import library_encoder, get_tokenizer_path
from tests.llm.corpora import documents, sort_nulls_first, make_edge_case_rows
from tests.support.tables import rows_of, sorted_rows, read_table_rows

EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\u00a0",
        "\u2003",
    ),
    *(
        "'s",
        "'LL",
        "'",
        ".",
        ",",
        "...",
        "a",
        "the",
        "É",
        "e\u0301",
        "\u0301",
        "ΟΣ",
        "İ",
        "ß",
    ),
    *(
        "12",
        "½",
        "日本",
        "😀",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "<",
    ),
)
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join),
    min_size=1,
)


@pytest.fixture(
    scope="module",
    params=[queries.WORD_BPE_TOKENIZER_FILE, queries.PACKING_TOKENIZER_FILE],
)
def coders(request) -> tuple:
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return (
        bpe.BpeCodec(tokenizer_json),
        library_encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def reference_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def reference_bpe_encode(word: tuple[int, ...], merges: list[tuple]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if tokens[pos : pos + 2] == [left, right]:
                tokens[pos : pos + 2] = [merged]
            pos += 1
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_encoding_and_acceptance_match_reference_bpe(seed):
    rng = random.Random(seed)
    vocab = ["0", "1"]
    merges = []
    while len(merges) < 9:
        left, right = rng.choices(range(len(vocab)), k=2)
        if len(word := vocab[left] + vocab[right]) <= 5 and word not in vocab:
            merges.append((left, right, len(vocab)))
            vocab.append(word)

    automaton = compile_merges({0: "0", 1: "1"}, merges)

    for word in itertools.product([0, 1], repeat=9):
        assert automaton.encode("".join(map(str, word))) == reference_bpe_encode(
            word, merges
        )
    for tokens in itertools.product(range(len(vocab)), repeat=3):
        state = START_STATE
        for token in tokens:
            state = None if state is None else automaton.step(state, token)
        word = tuple(int(symbol) for token in tokens for symbol in vocab[token])
        assert (state is not None) == (
            reference_bpe_encode(word, merges) == list(tokens)
        )


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_codec_matches_tokenizers_library(coders, texts):
    codec, encode_by_word, tokenizer = coders

    ids = codec.encode(pa.array(texts))

    expected = [reference_round_trip(tokenizer, text) for text in texts]
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == expected
    assert encode_by_word(pa.array(texts)) == ids


def test_round_trip_handles_edge_cases_and_very_long_word(spark):
    path = get_tokenizer_path(queries.WORD_BPE_TOKENIZER_FILE)
    rows = [*make_edge_case_rows(), (1, "ha" * 50_000 + "a" * 999)]
    tokenizer = Tokenizer.from_file(path)

    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), path), path, keep=["doc_id", "ids"]
    )

    assert sorted_rows(decoded) == sort_nulls_first(
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_with_unknowns = np.array([10**6, 64, 10**6], "<u4").tobytes()
    df = spark.createDataFrame(
        [(1, None), (2, ids_with_unknowns)], "doc_id long, ids binary"
    )

    decoded = bpe.decode(df, get_tokenizer_path(queries.WORD_BPE_TOKENIZER_FILE))

    assert sorted_rows(decoded) == [(1, ""), (2, "a")]


def test_rejects_unsupported_tokenizer():
    config = json.loads(
        Path(get_tokenizer_path(queries.WORD_BPE_TOKENIZER_FILE)).read_bytes()
    )
    config["model"]["dropout"] = 0.1

    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.BpeCodec(json.dumps(config))


def test_empty_input_returns_no_rows(spark):
    assert bpe.round_trip(
        documents(spark, []), get_tokenizer_path(queries.WORD_BPE_TOKENIZER_FILE)
    ).isEmpty()


def test_sample_digests_match_tokenizers_library(spark, sample):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.WORD_BPE_TOKENIZER_FILE))

    digests = {
        doc_id: rest
        for doc_id, *rest in rows_of(queries.token_round_trip(spark, sample))
    }

    for row in read_table_rows(sample, "documents"):
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        hashes = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        assert digests.pop(row["doc_id"]) == [len(ids) // 4, *hashes]
    assert not digests
