import io
import struct
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from ledgerhouse.llm import queries
from ledgerhouse.llm.library_encoder import LibraryEncoder
from ledgerhouse.llm.pieces import resolve_tokenizer_path
from ledgerhouse.llm.seekable import CorruptFile, SeekableReader, SeekableWriter
from ledgerhouse.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import make_documents_df, generate_text, stored_rows

FRAMES = [b"first", b"", b"third " * 1_000]


@cache
def library(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def forgetful_encoder():
    return LibraryEncoder(
        library(queries.TOKENIZER_FILE).to_str(), end_id=2, capacity=50
    )


def reference_token_ids(text, name=queries.TOKENIZER_FILE, end_id=2):
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    )


def make_seekable_file(frames):
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for frame in frames:
        writer.add(frame)
    writer.finish(b"a note")
    return stream.getvalue()


def test_token_files_match_reference_ids_in_document_order(spark, any_corpus):
    rows = sorted(
        queries.token_files(spark, any_corpus).collect(), key=lambda row: row.start
    )
    encoded = [
        (row["doc_id"], reference_token_ids(row["text"]))
        for row in stored_rows(any_corpus)
    ]
    expected = Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in rows) == expected
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.text(
            " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000'sdAé中あ7.,!-\x00",
            max_size=30,
        ),
        max_size=4,
    )
)
def test_word_cache_with_eviction_matches_full_text_encoding(texts):
    expected = [reference_token_ids(text).astype("<u2").tobytes() for text in texts]
    assert forgetful_encoder().encode([text.encode() for text in texts]) == expected


def test_offsets_are_contiguous_across_shards(any_slicing, tmp_path):
    texts = [generate_text(seed, 30) for seed in range(120)]
    documents_df = make_documents_df(any_slicing, texts).repartition(5)
    write_token_files(
        documents_df,
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        2,
        shard_bytes=400,
    )
    assert len(list(tmp_path.glob("shards/*.zst"))) > 30
    rows = read_token_files(any_slicing, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.token_ids for row in rows] == [
        reference_token_ids(text).tobytes() for text in texts
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(reference_token_ids(text)) for text in texts),
    ][:-1]


def test_decompresses_only_requested_documents_from_committed_shards(spark, tmp_path):
    texts = [generate_text(seed) for seed in range(6)]
    write_token_files(
        make_documents_df(spark, texts),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        2,
    )
    shard_path = min(tmp_path.glob("shards/*.zst"))
    # Simulate an orphan file from a failed task attempt and a corrupt byte in the first document's frame.
    shard_path.with_name("00000000-000000-lost.zst").write_bytes(b"half a file")
    content = bytearray(shard_path.read_bytes())
    content[40] ^= 0xFF
    shard_path.write_bytes(content)

    requested_ids_df = spark.createDataFrame(
        [(4,), (4,), (2,), (99,), (None,)], "doc_id long"
    )
    rows = (
        read_token_files(spark, str(tmp_path), requested_ids_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.doc_id, row.token_ids) for row in rows] == [
        (i, reference_token_ids(texts[i]).tobytes()) for i in (2, 4)
    ]
    assert rows[0].start == len(reference_token_ids(texts[0])) + len(
        reference_token_ids(texts[1])
    )
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_files(spark, str(tmp_path)).collect()


def test_supports_other_tokenizers_and_32_bit_ids(spark, tmp_path):
    name = "word_bpe_49k.json"
    text = "Lower CASE,   please"
    output_uri = f"file://{tmp_path}/wide ids"
    write_token_files(
        make_documents_df(spark, [text]),
        output_uri,
        resolve_tokenizer_path(name),
        end_id=70_000,
    )
    assert (
        read_token_files(spark, output_uri).first().token_ids
        == reference_token_ids(text, name, 70_000).tobytes()
    )


def test_frames_support_random_access():
    reader = SeekableReader(io.BytesIO(make_seekable_file(FRAMES)))
    assert [reader.frame(i) for i in (2, 1, 0)] == FRAMES[::-1]
    assert (reader.sizes.tolist(), reader.note) == ([5, 0, 6_000], b"a note")


def test_file_is_valid_zstandard_with_standard_seek_table_footer():
    content = make_seekable_file(FRAMES)
    assert zstandard.ZstdDecompressor().stream_reader(
        content, read_across_frames=True
    ).read() == b"".join(FRAMES)
    assert struct.unpack("<IBI", content[-9:]) == (len(FRAMES) + 1, 0x80, 0x8F92EAB1)


def test_detects_corrupt_and_truncated_files():
    # The files are deliberately corrupted. A frame this short is stored uncompressed, so only the checksum catches it.
    reader = SeekableReader(
        io.BytesIO(make_seekable_file(FRAMES).replace(b"first", b"worst"))
    )
    with pytest.raises(CorruptFile, match="checksum"):
        reader.frame(0)
    for truncated in (
        b"",
        make_seekable_file(FRAMES)[:-1],
        make_seekable_file(FRAMES)[-20:],
    ):
        with pytest.raises(CorruptFile):
            SeekableReader(io.BytesIO(truncated))
