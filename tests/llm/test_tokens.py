import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import generate_text
from zonepulse.llm import word_encoder
from zonepulse.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from zonepulse.llm.plane_files import PlaneReader, PlaneWriter
from zonepulse.llm.queries import BYTE_BPE_RANK_FILE, WORD_BPE_FILE, get_vocabulary_path
from zonepulse.llm.word_encoder import WordEncoder

EDGE_CASE_FRAGMENTS = [
    *"aJs7.,'!é東。Σ̌  　\x1c\x85\t\r\n  🙂",
    "'ll",
    "<|endoftext|>",
    " word",
    " İx",
    " Ⅻa",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
)


@cache
def library_encoding():
    lines = map(
        bytes.split,
        Path(get_vocabulary_path(BYTE_BPE_RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library_tokenizer(name=WORD_BPE_FILE):
    return Tokenizer.from_file(get_vocabulary_path(name))


@cache
def encoder_of(name):
    return WordEncoder(library_tokenizer(name).to_str())


@cache
def cutting_often():
    return ByteBpe(get_vocabulary_path(BYTE_BPE_RANK_FILE), piece_chars=4)


@settings(max_examples=1000, deadline=None, database=None)
@given(edge_case_texts)
def test_chunking_preserves_token_ids(text):
    ids = cutting_often().encode(text)
    assert ids.tolist() == library_encoding().encode_ordinary(text)
    assert cutting_often().decode(ids) == text.encode()


def test_long_whitespace_run_round_trips():
    text = "a" + " " * 1_200_000 + "b"
    assert cutting_often().decode(cutting_often().encode(text)) == text.encode()


@pytest.mark.parametrize("name", [WORD_BPE_FILE, "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder_of(name).encode(pa.array(texts))
    expected = [
        library_tokenizer(name).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("prefixed", [False, True])
def test_word_encoder_handles_cache_overflow_and_full_text_fallback(
    monkeypatch, prefixed
):
    monkeypatch.setattr(word_encoder, "MAX_KNOWN_WORDS", 50)
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WORD_BPE_FILE))
    if prefixed:
        tokenizer.normalizer = normalizers.Prepend("start ")
    encoder = WordEncoder(tokenizer.to_str())
    for text in (generate_text(seed, 40, vocabulary=100) for seed in range(5)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("top", [1, 300, 2**32])
def test_plane_file_range_reads_round_trip(plane_bits, top):
    ids = np.random.default_rng(0).integers(0, top, 1000, np.uint32)
    stream = pa.BufferOutputStream()
    writer = PlaneWriter(stream, plane_bits, chunk_ids=77)
    writer.append([4, None], ids[:400], np.array([1, 399]))
    writer.append([9], ids[400:], np.array([600]))
    writer.finish()
    content = stream.getvalue()
    reader = PlaneReader(pa.BufferReader(content))
    assert (reader.doc_ids, reader.offsets.tolist()) == (
        [4, None, 9],
        [0, 1, 400, 1000],
    )
    for start, end in [(0, 1000), (76, 78), (77, 154), (999, 1000)]:
        assert reader.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError):
        PlaneReader(pa.BufferReader(content[:-1]))
