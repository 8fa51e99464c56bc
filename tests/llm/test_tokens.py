"""Encoders and what is built on them, against the tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm.pieces import CharacterMap, PieceEncoder, _message_fields, encode_pieces
from starmart.llm.token_counts import CACHE, count_tokens
from starmart.llm.token_files import BLOCK_IDS, TokenFileReader, TokenFileWriter, pack_ids, read_token_files, unpack_ids, write_token_files
from starmart.llm.tokens import TextTokenizer
from tests.llm.conftest import ODD_TEXTS

PARTS = [" ", "  ", "\n", "a", "the", "▁", "é", "1", ".", "'s", "<s>", "　", "|", "<|endoftext|>", "\t", "日", "\x1d", "Ab"]


def mixtures(count: int) -> list[str]:
    choose = random.Random(7)
    return [t or "" for t in ODD_TEXTS] + ["".join(choose.choices(PARTS, k=choose.randint(1, 12))) for _ in range(count)]


def test_pieces_equal_the_library_and_cover_the_text(pieces_model):
    encoder = PieceEncoder(pieces_model)
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
    for text in mixtures(4000):
        ids, spans = encoder.encode(text)
        assert ids.tolist() == library.encode(text), repr(text)
        if text:
            assert spans[0, 0] == 0 and spans[-1, 1] == len(text.encode())
            assert (spans[1:, 0] == spans[:-1, 1]).all()


def test_spans_name_the_source_of_each_piece(pieces_model):
    encoder = PieceEncoder(pieces_model)
    text = "The café is open"
    ids, spans = encoder.encode(text)
    shown = [text.encode()[a:b].decode() for a, b in spans]
    assert [encoder.library.id_to_piece(i) for i in ids.tolist()][1:] == [s.replace(" ", "▁") for s in shown][1:]


def test_character_map_normalises_as_the_library(pieces_model):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = dict(_message_fields(next(v for f, v in _message_fields(library.serialized_model_proto()) if f == 3)))
    encoder = PieceEncoder(pieces_model)
    encoder.characters, encoder.squeeze = CharacterMap(spec[2]), True
    for text in ["ＡＢ㌢ é ﬁx", "  a  b  ", "a\tb", "​ x", *mixtures(300)]:
        normal, source = encoder.normalise(text)
        assert normal == library.normalize(text)
        assert len(source) == len(normal.encode()) + 1 and (np.diff(source) >= 0).all()


def test_encode_round_trip(spark, odd_docs, no_docs, pieces_model):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
    found = {r.doc_id: r for r in encode_pieces(odd_docs, pieces_model).collect()}
    for i, text in enumerate(ODD_TEXTS * 2):
        ids = np.frombuffer(found[i].token_ids, "<u4").tolist()
        assert ids == library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i].decoded == library.decode(ids)
        assert len(found[i].spans) == 8 * len(ids)
    assert encode_pieces(no_docs, pieces_model).count() == 0


def test_byte_tokens_equal_the_library(byte_tokenizer):
    ours, library = TextTokenizer(byte_tokenizer), Tokenizer.from_str(byte_tokenizer.decode())
    assert ours.by_parts
    for text in mixtures(4000):
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_go_through_the_library():
    from starmart.llm.jobs import tokenizer_file

    ours = TextTokenizer(tokenizer_file("word_bpe_49k.json"))
    assert not ours.by_parts
    ids = ours.library.encode("Some  Words, here.", add_special_tokens=False).ids
    assert np.frombuffer(ours.encode("Some  Words, here."), "<u4").tolist() == ids


def test_counts_encode_new_contents_once(spark, odd_docs, no_docs, byte_tokenizer, pieces_model, tmp_path):
    library, cache = Tokenizer.from_str(byte_tokenizer.decode()), f"{tmp_path}/cache"
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD_TEXTS * 2)}

    def counts(docs, tokenizer=byte_tokenizer):
        return {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer, cache).collect()}

    assert counts(odd_docs.where("doc_id < 10")) == {i: n for i, n in expected.items() if i < 10}
    assert counts(odd_docs) == expected
    stored = spark.read.schema(CACHE).parquet(cache)
    assert stored.count() == len({t or "" for t in ODD_TEXTS})
    assert counts(odd_docs) == expected and stored.count() == spark.read.parquet(cache).count()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
    assert counts(odd_docs, pieces_model) == {i: (len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in enumerate(ODD_TEXTS * 2)}
    assert counts(no_docs) == {}


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001).astype("<u4")
    packed = pack_ids(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (unpack_ids(packed, width, 1001) == ids).all()


def test_file_opens_at_any_position(tmp_path):
    ids = np.random.default_rng(1).integers(0, 50257, 3 * BLOCK_IDS + 11).astype("<u4")
    writer, cuts = TokenFileWriter(f"{tmp_path}/ids.bin", 17), [0, 5, BLOCK_IDS + 3, BLOCK_IDS + 3, len(ids)]
    for key, (a, b) in enumerate(zip(cuts, cuts[1:])):
        writer.add(key, ids[a:b].tobytes())
    writer.close()
    reader = TokenFileReader(f"{tmp_path}/ids.bin")
    for a, b in [(0, 1), (BLOCK_IDS - 1, BLOCK_IDS + 1), (2 * BLOCK_IDS, len(ids)), (4, 4)]:
        assert (reader.ids(a, b) == ids[a:b]).all()
    assert [(k, s, len(i)) for k, s, i in reader.documents()] == [(k, a, b - a) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]


def test_token_files_hold_the_corpus_in_order(spark, odd_docs, no_docs, byte_tokenizer, tmp_path):
    library, start = Tokenizer.from_str(byte_tokenizer.decode()), 0
    write_token_files(odd_docs, byte_tokenizer, f"{tmp_path}/full", end_id=0)
    found = {r.doc_id: r for r in read_token_files(spark, f"{tmp_path}/full").collect()}
    for i, text in enumerate(ODD_TEXTS * 2):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, np.frombuffer(found[i].token_ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    write_token_files(no_docs, byte_tokenizer, f"{tmp_path}/none", end_id=0)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
