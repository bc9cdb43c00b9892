import hashlib
import random
from collections import Counter
from functools import cache
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhouse.llm import bpe, queries
from ledgerhouse.llm.bpe_transducer import START, Transducer
from ledgerhouse.llm.pieces import PieceEncoder, resolve_tokenizer_path
from ledgerhouse.llm.utf8_stream import IncrementalUtf8Decoder
from tests.comparing import to_row_multiset, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    stored_rows,
)

MULTILINGUAL_VOCAB_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@cache
def ranks_of(name=queries.RANKS_FILE):
    return bpe.parse_ranks(Path(resolve_tokenizer_path(name)).read_bytes())


@cache
def library(name=queries.RANKS_FILE):
    return tiktoken.Encoding(
        name,
        pat_str=bpe.GPT2_PATTERN,
        mergeable_ranks=ranks_of(name),
        special_tokens={},
    )


@cache
def encoder(name):
    transducer = Transducer(ranks_of(name))
    return PieceEncoder(
        bpe.GPT2_PATTERN, lambda piece: transducer.encode(piece.encode())
    )


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, bpe.ID_TYPE).tolist()


def reference_bpe_encode(ranks, piece):
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(tokens)) if a + b in ranks
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [ranks[token] for token in tokens]


def test_document_encoding_matches_tiktoken_and_round_trips(spark, any_corpus):
    expected = Counter()
    for row in stored_rows(any_corpus):
        text = row["text"] or ""
        ids = np.array(library().encode_ordinary(text), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, text.encode())
        )
        expected[(row["doc_id"], len(ids), *digests)] += 1
    result_df = queries.bpe_round_trip(spark, any_corpus)
    assert result_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert to_row_multiset(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", [queries.RANKS_FILE, MULTILINGUAL_VOCAB_FILE])
def test_encoding_matches_tiktoken_on_random_and_edge_case_texts(name):
    rng = random.Random(0)
    tokens = list(ranks_of(name))
    for _ in range(3_000):
        text = b"".join(token.strip() for token in rng.choices(tokens, k=4)).decode(
            errors="ignore"
        )
        assert unpack_token_ids(encoder(name).encode(text)) == library(
            name
        ).encode_ordinary(text)
    for text in filter(None, EDGE_CASE_TEXTS):
        assert unpack_token_ids(encoder(name).encode(text)) == library(
            name
        ).encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits():
    # "'s" is pre-tokenized as one piece only after a letter or digit; this single merge makes that observable.
    ranks = BYTE_RANKS | {b"'s": 256}
    transducer = Transducer(ranks)
    piece_encoder = PieceEncoder(
        bpe.GPT2_PATTERN, lambda piece: transducer.encode(piece.encode())
    )
    reference_encoder = tiktoken.Encoding(
        "bytes", pat_str=bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    for start in range(0, len(characters), 500):
        text = "".join(
            f"{character}'s " for character in characters[start : start + 500]
        )
        assert unpack_token_ids(
            piece_encoder.encode(text)
        ) == reference_encoder.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(25))
def test_transducer_matches_reference_bpe_on_short_inputs(seed):
    rng, ranks = random.Random(seed), dict(BYTE_RANKS)
    sample = bytes(rng.choices(b"ab", k=300))
    for _ in range(14):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        left, right = rng.choice(list(pairwise(reference_bpe_encode(ranks, sample))))
        ranks[tokens_by_rank[left] + tokens_by_rank[right]] = len(ranks)
    transducer = Transducer(ranks)
    for piece in map(bytes, product(b"ab", repeat=9)):
        ids, state = transducer.feed(START, piece)
        assert unpack_token_ids(ids + transducer.finish(state)) == reference_bpe_encode(
            ranks, piece
        )


@pytest.mark.parametrize(
    "piece",
    [b"a" * 3_000, b"=" * 3_000, "".join(generate_text(0, 600).split()).encode()],
    ids="a=w",
)
def test_emits_tokens_incrementally_for_long_pieces(piece):
    transducer = Transducer(ranks_of())
    state = START
    ids = b""
    for byte in piece:
        emitted, state = transducer.feed(state, bytes([byte]))
        ids += emitted
        assert len(unpack_token_ids(transducer.finish(state))) <= 8
    assert unpack_token_ids(
        ids + transducer.finish(state)
    ) == library().encode_ordinary(piece.decode())


def test_cache_eviction_does_not_change_encoding():
    transducer = Transducer(ranks_of(), max_arcs=7)
    text = generate_text(0, 300)
    small_cache_encoder = PieceEncoder(
        bpe.GPT2_PATTERN, lambda piece: transducer.encode(piece.encode()), capacity=5
    )
    assert unpack_token_ids(
        small_cache_encoder.encode(text)
    ) == library().encode_ordinary(text)
    assert len(small_cache_encoder) <= 5


def test_token_unreachable_by_merges_matches_only_whole_piece():
    transducer = Transducer(BYTE_RANKS | {b"xyz": 256})
    assert unpack_token_ids(transducer.encode(b"xyz")) == [256]
    assert unpack_token_ids(transducer.encode(b"xyzxyz")) == list(b"xyzxyz")


def test_rejects_ranks_with_missing_bytes_or_invalid_merge_order():
    with pytest.raises(ValueError, match="256 bytes"):
        Transducer({b"a": 0})
    with pytest.raises(ValueError, match="merge order"):
        Transducer(BYTE_RANKS | {b"abc": 256, b"ab": 257}).encode(b"abcd")


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_streaming_decoder_emits_character_on_its_last_token():
    decoder = bpe.StreamingDecoder(ranks_of())
    ranks = ranks_of()
    assert [decoder.feed([ranks[bytes([byte])]]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]
    assert decoder.feed([]) == decoder.feed([ranks[b"\xe2"]]) == ""
    assert (decoder.finish(), decoder.finish()) == ("\ufffd", "")


def test_decode_handles_null_and_unknown_token_ids(spark):
    rows = [(1, None), (2, np.array([ranks_of()[b"a"], 2**32 - 1], "<u4").tobytes())]
    encoded_df = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    decoded_df = bpe.decode(encoded_df, resolve_tokenizer_path(queries.RANKS_FILE))
    assert to_row_multiset(decoded_df, "doc_id", "text") == {
        (1, ""): 1,
        (2, "a\ufffd"): 1,
    }


def test_replaces_invalid_utf8_bytes(spark):
    # The text is corrupted on purpose.
    malformed_df = make_documents_df(spark, [""]).selectExpr(
        "doc_id", "string(X'61FF62') AS text"
    )
    ranks_file = resolve_tokenizer_path(queries.RANKS_FILE)
    assert (
        bpe.decode(bpe.encode(malformed_df, ranks_file), ranks_file).first().text
        == "a\ufffdb"
    )
