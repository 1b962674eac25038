import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from hydrant.llm import sentence_pieces, token_counts
from hydrant.llm.sentence_pieces import PieceModel, decode_texts, encode_texts
from hydrant.llm.token_counts import PieceCounter, count_tokens

from .conftest import ODD_TEXTS

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="needs tokenizer files")


def random_texts(n, size):
    rng = random.Random(8)
    letters = "aabehttn  \n\t'sé▁日Ｗ.,1<|>-\x1c "
    return ["".join(rng.choices(letters, k=rng.randint(1, size))) for _ in range(n)]


def test_counts_equal_the_tokenizer(docs_of):
    texts = ODD_TEXTS + random_texts(200, 80) + ["a  <|endoftext|> b<|endoftext|>", "don't  stop   now \n  x"]
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in count_tokens(docs_of(list(enumerate(texts))), path).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 512)
    assert count_tokens(docs_of([]), path).count() == 0


def test_counts_stay_right_when_the_cache_starts_anew(monkeypatch):
    monkeypatch.setattr(token_counts, "CACHE_SIZE", 4)
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = PieceCounter(file.read())
    for text in ("start alpha beta gamma", "start beta delta epsilon", "start delta one two three four five six", "a b"):
        assert counter.count([text], {}) == [len(counter.tokenizer.encode(text, add_special_tokens=False).ids)]


def test_ids_equal_the_model_and_decode_back(docs_of):
    texts = ODD_TEXTS + random_texts(200, 300)
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    encoded = encode_texts(docs_of(list(enumerate(texts))), path)
    for row in encoded.collect():
        text = texts[row.doc_id] or ""
        assert list(row.ids) == model.encode(text) and row.n_tokens == len(row.ids)
        assert row.exact == ("▁" not in text)
    decoded = {r.doc_id: r.text for r in decode_texts(encoded, path).collect()}
    assert decoded == {i: (text or "").replace("▁", " ") for i, text in enumerate(texts)}


def test_ids_are_committed_before_a_long_text_ends(monkeypatch):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    widths = []
    path = PieceModel._path
    monkeypatch.setattr(PieceModel, "_path", staticmethod(lambda last, back, base, end: (
        widths.append(len(last)), path(last, back, base, end))[1]))
    text = "somelongwordwithoutspaces" * 400
    assert "".join(model.search(text)) == text
    assert len(widths) > 50 and max(widths) < 4 * sentence_pieces.STEP


def test_every_text_is_decoded_to_check_it():
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = PieceModel(file.read())
    assert model.encode_checked("one text")[1]
    model.outputs = [b"?"] * len(model.outputs)
    assert not model.encode_checked("one text")[1]
