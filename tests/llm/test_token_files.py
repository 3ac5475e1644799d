import os

import numpy as np
from tokenizers import Tokenizer

from smogwatch.llm.token_files import WordTokenizer, decode_levels, encode_levels, token_at


def test_any_token_is_read_alone():
    ids = np.random.default_rng(1).choice([0, 2, 255, 256, 49_407, 70_000, 2**32 - 1], 3_000).astype("uint32")
    levels = encode_levels(ids)
    assert (decode_levels(levels) == ids).all()
    assert [token_at(levels, i) for i in range(len(ids))] == ids.tolist()
    assert len(decode_levels(encode_levels(ids[:0]))) == 0


def test_word_memory_gives_the_ids_of_whole_texts(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    texts = ["", " \n", "Don't STOP, it's 12,5 Été x", "é ́a a\x1cb", "the the " * 5_000]
    whole = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    with open(path, encoding="utf-8") as definition:
        coder = WordTokenizer(definition.read())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode(texts)] == whole
    assert coder.encode([None]) == [b""]


def test_marks_after_letters_are_remembered_apart(tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    with open(path, encoding="utf-8") as definition:
        coder = WordTokenizer(definition.read())
    text = "Word, word. WORD,\x0bword.'s word's wor\u0301d, a_b_ \u0130I, x,,,y " + "z" * 3_000 + "!"
    whole = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [np.frombuffer(ids, "<u4").tolist() for ids in coder.encode([text, text])] == [whole, whole]
    assert {"word", ",", "."} <= set(coder.known)
