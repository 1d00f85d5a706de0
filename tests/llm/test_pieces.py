"""Test that the transducer's encoding and decoding match the sentencepiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from creaseline.errors import ConfigurationError
from creaseline.llm import lattice, pieces, queries, word_memo
from creaseline.llm.corpus import read_table
from tests.builders import values
from tests.llm.corpora import documents, prose

FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 17,
    "\n",
    "\r",
    "\t",
    "\0",
    "the",
    "a",
    "aaa",
    "ing",
]
FRAGMENTS += ["é", "梦", "🏏", "▁", "<s>", "<0x41>", "...", "==", ");", "1", "23"]
# Characters that NFKC rewrites, composes or drops, plus complete and partial special tokens.
FRAGMENTS += [
    "ﬁ",
    "Ａ",
    "㌔",
    "e",
    "\u0301",
    "\u0323",
    "ｶ",
    "ﾞ",
    "\xa0",
    "¨",
    "\x01",
    "\u200b",
    "T",
]
SPECIAL_TOKENS = ["<|turn|>", "<|turn|>>", "<｜end▁of▁turn｜>"]
FRAGMENTS += [*SPECIAL_TOKENS, "<|tu"]


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


def variant(model_path: str, output_dir: Path, modify_model) -> str:
    model = ModelProto.FromString(Path(model_path).read_bytes())
    modify_model(model)
    (output_dir / "variant.model").write_bytes(model.SerializeToString())
    return str(output_dir / "variant.model")


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(count)]


def as_unigram(model: ModelProto) -> None:
    """Convert to unigram, scoring in multiples of 1/1024 to keep the library's float32 sums exact."""
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    rng = random.Random(2)
    for piece in model.pieces:
        if piece.type == piece.NORMAL:
            piece.score = -rng.randrange(1024, 9000) / 1024


def squeezing(model: ModelProto) -> None:
    model.normalizer_spec.remove_extra_whitespaces = True


def without_leading_space(model: ModelProto) -> None:
    model.normalizer_spec.add_dummy_prefix = False


def without_byte_fallback(model: ModelProto) -> None:
    model.trainer_spec.byte_fallback = False
    for piece in model.pieces:
        if piece.type == piece.BYTE:
            piece.type = piece.CONTROL


def with_markers(model: ModelProto) -> None:
    for token in SPECIAL_TOKENS:
        model.pieces.add(piece=token, type=ModelProto.SentencePiece.USER_DEFINED)


def load_normalizer_charsmap(name: str) -> bytes:
    serialized_model = SentencePieceNormalizer(rule_name=name).serialized_model_proto()
    return ModelProto.FromString(serialized_model).normalizer_spec.precompiled_charsmap


def with_nfkc(model: ModelProto) -> None:
    model.normalizer_spec.precompiled_charsmap = load_normalizer_charsmap("nmt_nfkc")


def folding_case(model: ModelProto) -> None:
    model.normalizer_spec.precompiled_charsmap = load_normalizer_charsmap("nfkc_cf")


def with_denormaliser(model: ModelProto) -> None:
    spec = model.denormalizer_spec
    spec.precompiled_charsmap = load_normalizer_charsmap("nfkc_cf")
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = (
        False
    )


def as_default_unigram_with_markers(model: ModelProto) -> None:
    for modify_model in (
        as_unigram,
        squeezing,
        with_nfkc,
        without_byte_fallback,
        with_markers,
    ):
        modify_model(model)


@pytest.mark.parametrize(
    "change",
    [
        id,
        as_unigram,
        squeezing,
        without_leading_space,
        without_byte_fallback,
        with_markers,
        with_nfkc,
        folding_case,
        with_denormaliser,
        as_default_unigram_with_markers,
    ],
)
def test_shortest_path_encoding_matches_sentencepiece(model_path, tmp_path, change):
    path = variant(model_path, tmp_path, change)
    texts = [*random_texts(1500), prose(1, 500)]
    reference = SentencePieceProcessor(path)
    transducer = pieces.PieceTransducer(path)
    encodings = transducer.encode(texts)
    assert encodings.to_pylist() == reference.encode(texts)
    assert transducer.decode(encodings) == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]


def test_decoding_random_ids_matches_sentencepiece(model_path):
    rng = random.Random(3)
    encodings = [rng.choices([*range(400), 0, 1, 2, 28705], k=5) for _ in range(2000)]
    decoded = pieces.PieceTransducer(model_path).decode(
        pa.array(encodings, pa.list_(pa.int32()))
    )
    assert decoded == SentencePieceProcessor(model_path).decode(encodings)


def test_cache_eviction_does_not_change_results(model_path, monkeypatch):
    monkeypatch.setattr(lattice, "REMEMBERED_ARCS", 50)
    monkeypatch.setattr(word_memo, "REMEMBERED_BYTES", 200)
    reference = SentencePieceProcessor(model_path)
    transducer = pieces.PieceTransducer(model_path)
    for text in random_texts(100):
        assert transducer.encode([text]).to_pylist() == [reference.encode(text)]


def test_rejects_unsupported_model_type(model_path, tmp_path):
    def as_word_model(model: ModelProto) -> None:
        model.trainer_spec.model_type = TrainerSpec.WORD

    with pytest.raises(ConfigurationError, match="words or characters as units"):
        pieces.PieceTransducer(variant(model_path, tmp_path, as_word_model))


def test_model_with_normalization_rules_runs_on_executors(spark, model_path, tmp_path):
    path = variant(model_path, tmp_path, as_default_unigram_with_markers)
    texts = random_texts(200)
    encoded = pieces.encode(documents(spark, enumerate(texts)), path)
    expected = SentencePieceProcessor(path).encode(texts)
    assert values(encoded, "doc_id", "piece_ids") == list(enumerate(expected))
    assert values(pieces.encode(documents(spark, [(1, None)]), path), "piece_ids") == [
        []
    ]


def test_edge_case_rows_round_trip(spark, model_path):
    long_text = prose(2, 50_000) + "a" * 100_000
    rows = [(1, None), (2, ""), (3, " a\n"), (3, " a\n"), (4, long_text), (None, "🏏")]
    encoded = pieces.encode(documents(spark, [*rows, (5, "a▁b")]), model_path)
    assert values(
        encoded.where("NOT lossless OR n_pieces = 0"), "doc_id", "lossless"
    ) == [
        (1, True),
        (2, True),
        (5, False),
    ]
    decoded = pieces.decode(encoded.where("lossless"), model_path)
    assert values(decoded) == [(doc_id, text or "") for doc_id, text in rows]


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model_path):
    rows = [(1, None), (2, []), (3, [None]), (4, [32000]), (5, [-1]), (6, [1, 264, 2])]
    encoded = spark.createDataFrame(rows, "doc_id bigint, piece_ids array<int>")
    decoded = values(pieces.decode(encoded, model_path))
    assert [text for _, text in decoded] == ["", "", None, None, None, "a"]


def test_empty_input_returns_no_rows(spark, model_path):
    assert pieces.decode(
        pieces.encode(documents(spark, []), model_path), model_path
    ).isEmpty()


def test_query_matches_sentencepiece_on_sample_data(spark, sample_dir, model_path):
    reference = SentencePieceProcessor(model_path)
    texts = values(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    actual = values(
        queries.piece_encoding(spark, sample_dir), "doc_id", "piece_ids", "lossless"
    )
    assert actual == [(doc_id, reference.encode(text), True) for doc_id, text in texts]
