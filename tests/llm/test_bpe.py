"""Test that join-based encoding and decoding match the tokenizer exactly."""

import hashlib
import random

import pytest

from tests.llm.samples import (
    make_corpus_df,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, settings
from tillhouse.llm.bpe import decode_ids, encode_texts
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, token_digests
from tillhouse.llm.tokenization import load_tokenizer, get_tokenizer_path

SMALL_BATCHES_AND_NO_BROADCASTS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("common_words", [0, 50, 1_000_000])
def test_ids_and_decoded_texts_match_tokenizer(spark, common_words):
    rng = random.Random(1)
    path = get_tokenizer_path(WORD_TOKENIZER)
    fragments = [*"aZ9'.éΣİ\u0301 \n\u00a0\u2003😀", "'ll", "<|endoftext|>"]
    rows = make_edge_case_rows() + [
        (n, generate_prose(n, 50, "de") + generate_junk(n, 20)) for n in range(20)
    ]
    rows += [(n, "".join(rng.choices(fragments, k=30))) for n in range(100, 200)]
    tokenizer = load_tokenizer(path)
    expected = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in rows
    ]

    with settings(spark, SMALL_BATCHES_AND_NO_BROADCASTS):
        encoded_df = encode_texts(make_corpus_df(spark, rows), path, common_words)
        assert_rows(
            decode_ids(encoded_df.selectExpr("*", "ids AS copy"), path),
            [
                (n, ids, tokenizer.decode(ids, skip_special_tokens=False))
                for n, ids in expected
            ],
        )


def test_decoding_skips_unknown_ids_and_keeps_other_columns(spark):
    rows = [(None, 1, "old"), ([], None, None), ([0, None, 10**6, 1], 3, "old")]
    encoded_df = spark.createDataFrame(rows, "ids array<int>, row int, text string")
    decoded_df = decode_ids(encoded_df, get_tokenizer_path(WORD_TOKENIZER))
    assert_rows(decoded_df, [(1, ""), (None, ""), (3, '! "')])


def test_byte_level_tokenizer_decodes_but_is_rejected_for_encoding(spark):
    path = get_tokenizer_path(BYTE_TOKENIZER)
    text = "Twö  words 😀\n"
    encoded_df = spark.createDataFrame(
        [(load_tokenizer(path).encode(text).ids,)], "ids array<int>"
    )
    assert_rows(decode_ids(encoded_df, path), [(text,)])
    with pytest.raises(ValueError, match="white space"):
        encode_texts(make_corpus_df(spark, []), path)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    path = get_tokenizer_path(WORD_TOKENIZER)
    assert_rows(
        decode_ids(encode_texts(make_corpus_df(spark, rows), path), path),
        [(1, "")] * len(rows),
    )


def test_digests_are_computed_without_extra_udf_stage(spark, tmp_path, capsys):
    def compute_digests(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts = (
            " ".join(map(str, ids)),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    tokenizer = load_tokenizer(get_tokenizer_path(WORD_TOKENIZER))
    make_corpus_df(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = token_digests(spark, str(tmp_path))
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
    assert_rows(
        result_df,
        [(doc_id, *compute_digests(text)) for doc_id, text in make_edge_case_rows()],
    )
