import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_root
from tickcast.llm import alignment
from tickcast.llm.store import table


def groups_of(text, byte_level, pieces):
    """Groups of one text by a plain walk over both token lists."""
    raw = (" " + (text or "")).encode()
    byte_of = alignment.byte_of_character()
    a = [(i, bytes(byte_of[c] for c in byte_level.id_to_token(i))) for i in byte_level.encode(" " + text, add_special_tokens=False).ids] if text else []
    b = [(i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text or "")]
    if not text or b"".join(x for _, x in a) != raw or b"".join(x for _, x in b) != raw:
        return []
    found, own, at = [], ([], []), [0, 0]
    a, b = a[::-1], b[::-1]
    while a or b:
        side = int(at[0] > at[1] or not a)
        i, part = (a, b)[side].pop()
        own[side].append(i)
        at[side] += len(part)
        if at[0] == at[1]:
            found.append(own)
            own = ([], [])
    return found


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = [(doc, groups_of(text, byte_level, pieces)) for doc, text in rows]
    links = [Counter((a, b) for left, right in own for a in left for b in right) for _, own in found]
    counts = Counter(pair for own in links for pair in own)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    result = []
    for (doc, own), linked in zip(found, links):
        text = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in own)
        best = sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])
        total = sum(n * counts[pair] for pair, n in linked.items())
        digest = hashlib.sha256(text.encode()).hexdigest() if own else ""
        result.append((doc, sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), sum(linked.values()), best, total, digest))
    return sorted(result)


def test_summary_equals_a_plain_walk(spark, odd_documents, no_documents):
    # Made-up texts with special tokens' strings, byte pieces, long runs and text that one side changes.
    hard = ["<|endoftext|></s><s> x", "日本語 😀́", " " * 3_000, "ab" * 2_000, "\x00 a", "▁ a", "a\u0085b​", "\n\n  \t\tx ", "<0x41>"]
    hard = spark.createDataFrame([(i, text, 3, "x") for i, text in enumerate(hard)], "doc_id long, text string, n_a int, chunk string")
    for documents in (table(spark, os.path.join(data_root(), "sf0.001"), "documents"), odd_documents, no_documents, hard):
        got = sorted(tuple(r) for r in alignment.alignment_summary(documents).collect())
        assert got == expected([(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()])


def test_groups_are_listed_in_order(spark):
    rows = spark.createDataFrame([(1, "Tokenizers disagree, unfortunately: 12345."), (2, None), (3, "")], "doc_id int, text string")
    got = {r.doc_id: [(list(g.a), list(g.b)) for g in r.groups] for r in alignment.aligned_tokens(rows).collect()}
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert got == {1: [tuple(g) for g in groups_of("Tokenizers disagree, unfortunately: 12345.", byte_level, pieces)], 2: [], 3: []}


def test_wide_groups_are_counted_not_listed():
    """Made-up tokenizers that cut at no common byte, so that a text is one group."""
    left = alignment.Side(lambda text: [0] + [1] * 50_000 + [2], [b" a", b"ba", b"b"])
    right = alignment.Side(lambda text: [0] + [1] * 50_001, [b" ", b"ab"])
    own = alignment.align((left, right), ["ab" * 50_001])
    doc, pair, times = own.links()
    assert len(own.in_a) == 1 and times.sum() == 50_002 * 50_002 and len(pair) == 6
