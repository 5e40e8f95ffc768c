import json
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loanlake.llm import bpe, queries
from tests.compare import records
from tests.frames import frame, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_stored_texts,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    "a" * 1001,
    "!" * 64 + " ....... 1234",
    "it's  We'LL\n\n x",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return bpe.get_tokenizer_path(request.param)


def test_encode_and_decode_match_reference_tokenizer(spark, path):
    rng = random.Random(6)
    reference = Tokenizer.from_file(path)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(rng, 60_000),
                *(generate_text(rng, 50) for _ in range(30)),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        path,
        round_trip=True,
    )
    result = records(
        bpe.decode(encoded_df.withColumnRenamed("decoded", "in_same_pass"), path)
    )
    assert len(result) == len(rows)
    for row in result:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert (np.frombuffer(row["token_ids"], "<u4").tolist(), row["n_tokens"]) == (
            ids,
            len(ids),
        )
        assert (
            row["decoded"]
            == row["in_same_pass"]
            == reference.decode(ids, skip_special_tokens=False)
        )
    assert_columns_preserved(result)
    assert bpe.encode(documents(spark, []), path).count() == 0


def test_encode_matches_reference_for_arbitrary_text(path):
    codec = bpe.Codec(bpe.load_vocabulary(path))
    reference = Tokenizer.from_file(path)

    @settings(max_examples=600, deadline=None, database=None, derandomize=True)
    @given(
        st.text() | st.text(st.characters(max_codepoint=255)) | st.text("aeinst '\ń ")
    )
    def assert_matches_reference(text):
        (packed,) = codec.encode(pa.array([text]))
        assert (
            np.frombuffer(packed, "<u4").tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )

    assert_matches_reference()


def test_byte_level_round_trip_is_lossless_and_skips_unknown_ids():
    codec = bpe.Codec(bpe.load_vocabulary(bpe.get_tokenizer_path("byte_bpe_50k.json")))
    text = EDGE_CASE_ROWS[4][1] + "\r\n  " + EDGE_CASE_TEXTS[3]
    (packed,) = codec.encode_chunks([text.encode()]).values()
    assert codec.decode([packed, b"\xff\xff\xff\xff" + packed, b""]) == [text, text, ""]


def test_rejects_tokenizer_with_out_of_order_merges(tmp_path):
    config = json.loads(
        Path(bpe.get_tokenizer_path("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="later one"):
        bpe.load_vocabulary(str(tmp_path / "reversed.json"))


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_CHUNKS", 20)
    monkeypatch.setattr(bpe, "CHUNKS_AT_ONCE", 70)
    path = bpe.get_tokenizer_path(queries.TOKENIZER)
    rng = random.Random(1)
    codec = bpe.Codec(bpe.load_vocabulary(path))
    reference = Tokenizer.from_file(path)
    for _ in range(3):
        texts = [
            generate_text(rng, 50) + rng.choice(["", " ", " \n\t "]) for _ in range(5)
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in codec.encode(pa.array(texts))
        ] == expected


def test_decode_handles_null_ids_and_empty_input(spark, path):
    df = frame(spark, "token_ids binary, decoded int", [(None, 1), (b"", 2)])
    assert collect_sorted_rows(bpe.decode(df, path)) == [(None, ""), (b"", "")]
    assert bpe.decode(df.limit(0), path).count() == 0


def test_query_digests_match_reference_tokenizer(spark, corpus_dir):
    reference = Tokenizer.from_file(bpe.get_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in read_stored_texts(corpus_dir):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert collect_sorted_rows(queries.token_digests(spark, corpus_dir)) == sorted(
        expected, key=repr
    )
