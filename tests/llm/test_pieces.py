import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from pricepaths.llm.pieces import PieceModel, decoder, encode_texts, read_model

# Made up: ligatures, combining marks, wide letters, runs of spaces, byte pieces and space symbols.
TEXTS = [
    "", " ", "   ", "a", " a", "a ", "Hello  world", "ﬁne ½ é é 각", "x\n\n  y\t z ", "▁ a▁b", "𓀀𓀀 a\x00b",
    " 　 wide　 ", "<s> </s> <unk> <0x0A>", "ガギｶﾞ", "¨ ´a", "one" * 50, "1234 5 6.7", "​﻿z", "ﷺ ﷺ",
]


def with_rules(squeeze, rule):
    """The given model under other normalisation rules."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(read_model())
    if rule:
        rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
        spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = squeeze
    return spec.SerializeToString()


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
def test_ids_and_spans_match_the_library(squeeze, rule):
    model = with_rules(squeeze, rule)
    own, library = PieceModel(model), SentencePieceProcessor(model_proto=model)
    rng = random.Random(5)
    letters = "".join(TEXTS) + "     abcdefg"
    texts = TEXTS + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(1500)]
    for text in texts:
        ids, begins, ends = own.encode(text.encode())
        want = library.encode(text.encode(), return_type="offset_mapping")
        assert ids.tolist() == want["ids"], text
        assert list(zip(begins.tolist(), ends.tolist())) == want["offsets"], text


@pytest.mark.parametrize("rule", [None, "nmt_nfkc"])
def test_parts_do_not_change_the_result(rule):
    model = PieceModel(with_rules(rule is not None, rule))
    text = " ".join(TEXTS * 3).encode()
    whole = b"".join(part for part, _ in model.normalised(text))
    for size in (1, 2, 3, 7, 50):
        assert b"".join(part for part, _ in model.normalised(text, size)) == whole
    long = ("some words, " * 200_000 + "end").encode()
    ids, begins, ends = model.encode(long)
    assert len(long) > 2 << 20 and ids.tolist() == SentencePieceProcessor(model_proto=with_rules(rule is not None, rule)).encode(long.decode())
    assert (begins[1:] == ends[:-1]).all() and ends[-1] == len(long)


def test_documents_come_back_from_their_ids(spark, documents):
    rows = [*enumerate(TEXTS), (None, None), (3, "again"), (3, "again")]
    model = read_model()
    docs = documents(rows).withColumnRenamed("source", "pieces")
    out = encode_texts(docs, model)
    assert sorted(out.columns) == sorted(docs.columns)
    out = out.withColumn("decoded", decoder(docs, model)("pieces.ids")).collect()
    library = SentencePieceProcessor(model_proto=model)
    assert len(out) == len(rows)
    for r in out:
        assert r.pieces.ids == library.encode(r.text or "")
        assert r.decoded == (library.decode(r.pieces.ids) if r.pieces.ids else "")
    again = encode_texts(docs, model, keep=["doc_id"], decoded=True)
    assert again.columns == ["doc_id", "pieces"]
    assert sorted(r.pieces.decoded for r in again.collect()) == sorted(r.decoded for r in out)
    assert encode_texts(documents([]), model).count() == 0
