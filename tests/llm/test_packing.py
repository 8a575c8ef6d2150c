"""Tests for sequence packing against the tokenizer, and for cut points against a quadratic search."""

from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import make_corpus_df, make_edge_case_rows, generate_prose
from tests.support import assert_rows
from tests.support import settings as session_settings
from tillhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenization import (
    CachingEncoder,
    load_tokenizer,
    get_tokenizer_path,
)

EOS_ID = 1
EDGE_CASE_FRAGMENTS = [*"aB1.!'é× \n\t\u00a0\u2003\u0085😀", " ", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def tokenizer(path):
    return load_tokenizer(path)


def in_order(chunks_df):
    return sorted(
        chunks_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), max_size=30))
def test_cuts_have_minimum_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_costs = {0: 0}
    for end in positions[1:]:
        candidate_costs = (
            cost + 10 - (end - start)
            for start, cost in min_costs.items()
            if end - start <= 10
        )
        min_costs[end] = min(candidate_costs) + penalties[end]

    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1])
    assert all(0 < end - start <= 10 for start, end in pairwise(cuts))
    cost = sum(10 - (end - start) + penalties[end] for start, end in pairwise(cuts))
    assert cost == min_costs[positions[-1]]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_tokenizer(tokenizer, texts):
    encoder = CachingEncoder(tokenizer)
    encoder.encode(pa.array(texts[:1]))
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(offsets)
    ] == expected


def test_sequences_contain_every_token_once_in_order(spark, path, tokenizer):
    rows = make_edge_case_rows() + [
        (n * 1_000_003, generate_prose(n, 7 * n)) for n in range(60)
    ]
    packed_df = pack_documents(
        make_corpus_df(spark, rows), path, EOS_ID, PackingConfig(window=512), 20_000
    )
    chunks = in_order(packed_df)

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    chunk_iter = iter(chunks)
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            EOS_ID,
        ]
        position = 0
        while position < len(token_ids):
            chunk = next(chunk_iter)
            assert (chunk.doc_id, chunk.start, chunk.doc_tokens) == (
                doc_id,
                position,
                len(token_ids),
            )
            assert (
                np.frombuffer(chunk.ids, "<u4").tolist()
                == token_ids[position : position + chunk.length]
            )
            position += chunk.length
    assert next(chunk_iter, None) is None

    expected_sequences = []
    for sequence_id, sequence_chunks in groupby(
        chunks, lambda chunk: chunk.sequence_id
    ):
        sequence_chunks = list(sequence_chunks)
        *offsets, length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets and length <= 512
        padded_ids = b"".join(chunk.ids for chunk in sequence_chunks) + b"\7\0\0\0" * (
            512 - length
        )
        expected_sequences.append((sequence_id, padded_ids, length, offsets))
    assert_rows(assemble_sequences(packed_df, 7, 512), expected_sequences)


def test_splits_prose_at_sentence_boundaries_with_little_padding(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = make_corpus_df(spark, ((n, generate_prose(n, 400)) for n in range(200)))
    chunks = in_order(pack_documents(docs_df, path, EOS_ID))
    decode = load_tokenizer(path).decode

    non_final_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length < chunk.doc_tokens
    ]
    last_tokens = [
        decode(np.frombuffer(chunk.ids, "<u4")[-1:].tolist())
        for chunk in non_final_chunks
    ]
    assert np.mean([token in ".\n" for token in last_tokens]) > 0.9
    assert sum(c.length for c in chunks) > 0.97 * 2048 * len(
        {c.sequence_id for c in chunks}
    )


def test_packing_is_independent_of_partitioning_and_batch_size(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    docs_df = make_corpus_df(spark, enumerate(["word " * 99] * 400))
    chunks = in_order(pack_documents(docs_df, path, EOS_ID, block_bytes=5_000))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            in_order(
                pack_documents(docs_df.repartition(5), path, EOS_ID, block_bytes=5_000)
            )
            == chunks
        )


def test_empty_input(spark):
    assert pack_documents(
        make_corpus_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER), EOS_ID
    ).isEmpty()
