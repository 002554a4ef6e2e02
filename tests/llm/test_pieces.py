import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from roadtide.llm import jobs, pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    preserves_colliding_columns,
    generate_text,
    with_colliding_columns,
)


@pytest.fixture(scope="module")
def model() -> bytes:
    return pieces.load_model()


@pytest.mark.parametrize("shared_chunks", [0, 12, 100_000])
def test_encode_and_decode_match_sentencepiece(spark, model, shared_chunks):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        " " * 19,
        "▁",
        "the",
        "é",
        "\n",
        "\r",
        "12",
        "🙂",
        "</s>",
        "ﬁ",
        "\ufffd",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 50_000, "cc")]
    docs_df = with_colliding_columns(
        frame(spark, [*enumerate(texts), (None, "the"), (0, texts[0])])
    )
    rows = pieces.decode(pieces.encode(docs_df, model, shared_chunks), model).collect()
    processor = SentencePieceProcessor(model_proto=model)
    assert len(rows) == len(texts) + 2 and preserves_colliding_columns(rows)
    for row in rows:
        assert row.ids == processor.encode(row.text or "")
        assert (
            row.decoded
            == processor.decode(row.ids)
            == (row.text or "").replace("▁", " ")
        )


def test_round_trip_report_contains_expected_digests(spark, model, folder, tables):
    processor = SentencePieceProcessor(model_proto=model)
    texts = {doc_id: text or "" for doc_id, text, *_ in tables[0]}
    for row in jobs.tokenizer_round_trip_report(spark, folder).collect():
        ids = processor.encode(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(processor.decode(ids).encode()).hexdigest()
        )


def test_encode_and_decode_handle_empty_or_null_input(spark, model):
    assert pieces.encode(frame(spark, []), model).collect() == []
    assert pieces.encode(frame(spark, [(1, None)]), model).first().ids == []
    assert (
        pieces.decode(frame(spark, [(None,)], "ids array<int>"), model).first().decoded
        == ""
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(model, tmp_path):
    # Deliberately corrupt the model by moving one piece's word boundary marker to the end.
    path = tmp_path / "crossing.model"
    path.write_bytes(model.replace("▁which".encode(), "which▁".encode(), 1))
    with pytest.raises(ValueError, match="cross"):
        pieces.load_model(str(path))
