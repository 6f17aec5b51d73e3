import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickcast.llm import token_files
from tickcast.llm.store import table
from tests.conftest import data_root


def expected(rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, result = 0, {}
    for doc, text in sorted(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        result[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    return result


def test_files_hold_every_text_in_order(spark, odd_documents, no_documents):
    documents = table(spark, os.path.join(data_root(), "sf0.01"), "documents")
    for frame in (documents, odd_documents, no_documents):
        found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.tokenized(frame).collect()}
        assert found == expected([(r.doc_id, r.text) for r in frame.collect()])


def test_words_share_the_ids_of_their_parts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        store = token_files.WordIds(file.read())
    encoded, tokenize = [], store._tokenize
    store._tokenize = lambda part: encoded.append(part) or tokenize(part)
    store.of("Prices, prices (PRICES) prices' prices's prices!")
    assert encoded.count("prices") == 1
    assert len(encoded) == len(set(encoded))


def test_ids_of_random_words_equal_those_of_the_tokenizer():
    # Made-up words: random characters, contractions and special tokens run together.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(path), np.random.default_rng(7)
    with open(path, encoding="utf-8") as file:
        store = token_files.WordIds(file.read(), most=1_000)
    bits = [*map(chr, range(128)), "'s", "'LL", "'re", "ing", "The", "<|endoftext|>", "<|ENDOFTEXT|>", "\u0130", *map(chr, range(0xC0, 0x100)), "e\u0301", "\u03a3", "\u00a0", "\u4e2d", " ", " "]
    for _ in range(20_000):
        text = "".join(rng.choice(bits, rng.integers(0, 12)))
        assert store.of(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), repr(text)


def test_slots_are_a_permutation_and_foreign_keys_are_rejected():
    keys = np.unique(np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 5_000))
    seeds = token_files.perfect_hash(keys)
    slot = token_files.slots(keys, seeds, len(keys))
    assert sorted(slot) == list(range(len(keys)))
    marks, places = np.zeros(len(keys), "<u4"), np.zeros((len(keys), 2), "<i8")
    marks[slot], places[slot, 0], places[slot, 1] = token_files.fingerprints(keys), np.arange(len(keys)), 1
    shard = {"fingerprints": marks.tobytes(), "places": places.tobytes(), "seeds": seeds.tobytes()}
    assert (token_files.lookup(shard, keys)[0] == np.arange(len(keys))).all()
    assert (token_files.lookup(shard, keys + 1)[0] == -1).mean() > 0.99
