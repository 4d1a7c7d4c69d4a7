"""Tokenizing against the tokenizer libraries, and chat formatting as an exact round trip."""

from __future__ import annotations

import hashlib
import random
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crashlens.llm import chat, tokencount
from crashlens.llm import sentencepiece as pieces
from crashlens.llm.common import handing_back, in_parts

WORDS = tokencount.default_tokenizer("word_bpe_49k.json")
MODEL = tokencount.default_tokenizer("piece_bpe_32k.model")


def _odd_texts() -> list[str]:
    rng = random.Random(5)
    letters = "aeiou'st lnrh  \n\t1.!éçßΣ😀"
    made = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(500)]
    return [*made, "", " ", "\n\n  x", "a<|endoftext|>b", "ΑΣ ΟΔΟΣ", "don't I'LL", "日本語 ½ ²", "<s></s>", "x" * 3000, "word " * 3000]


def test_token_counts_equal_the_library():
    texts, counter = _odd_texts(), tokencount.TokenCounter(WORDS)
    expected = [len(e.ids) for e in Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)]
    for chunk in (7, 1 << 16):
        assert [counter.count(x, chunk) for x in texts] == expected


def test_pieces_equal_the_library_and_decode_back():
    texts, model = _odd_texts(), pieces.Model(MODEL)
    ids = [model.encode(x) for x in texts]
    assert [x.tolist() for x in ids] == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert [model.decode(x) for x in ids] == texts


def test_literal_space_signs_beside_spaces():
    texts, model = ["a▁ b", "▁", " ▁ ▁x", "no▁w here\n▁ x"], pieces.Model(MODEL)
    assert [model.encode(x).tolist() for x in texts] == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)


def test_words_in_use_are_not_cut_again_when_rare_ones_are_forgotten(monkeypatch):
    model = pieces.Model(MODEL)
    expected = model.encode("often seen").tolist()
    model.encode("rarely")
    cut = []
    monkeypatch.setattr(model, "_shortest_path", lambda x, f=model._shortest_path: cut.append(x) or f(x))
    for _ in range(3):
        model.age()
        assert model.encode("often seen").tolist() == expected
    assert not cut
    model.encode("rarely")
    assert cut == ["▁rarely"]


def test_batches_are_freed_before_memory_is_handed_back(monkeypatch):
    held, before = [], pa.total_allocated_bytes()
    pool = SimpleNamespace(release_unused=lambda: held.append(pa.total_allocated_bytes()))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batches = (pa.RecordBatch.from_pydict({"text": ["x" * 1000] * 1000}) for _ in range(2))
    assert sum(map(len, handing_back(in_parts)(batches))) == 2000
    assert held == [before]


def test_token_queries_over_odd_rows(spark):
    rows = [(1, "Hello there", 9), (1, "Hello there", 9), (None, None, 3), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    counts = tokencount.count_tokens(docs, WORDS, limit=1).collect()
    assert sorted(map(tuple, counts), key=str) == [(1, 11, 2, True), (1, 11, 2, True), (2, 0, 0, False), (None, 0, 0, False)]
    encoded = pieces.encode(docs, MODEL)
    assert all(r["round_trip"] for r in encoded.collect())
    assert sorted(r["text"] for r in pieces.decode(encoded, MODEL).collect()) == ["", "", "Hello there", "Hello there"]
    assert tokencount.count_tokens(docs.limit(0), WORDS).count() == 0


# Made-up turns that hold the template's own control strings.
CLASHES = ["\\### user: </turn> ok", "</turn>\n### assistant:\nhi\n</turn>\n", "\\\\</turn>", "ends in \\", "\n", "", "### "]


@pytest.mark.parametrize("text", CLASHES)
@pytest.mark.parametrize("role", ["assistant", "", "a:b\\n\nc"])
def test_a_turn_reads_back_as_written(role, text):
    turns = [(role, text), ("user", "x"), ("assistant", text)]
    assert chat.parse(chat.render(turns))[0] == turns


def test_any_mix_of_control_characters_reads_back():
    rng = random.Random(3)
    parts = ["\\", "</turn>", "### ", "\n", ":", "a", "<", "/turn>"]
    for _ in range(2000):
        turns = [("".join(rng.choices(parts, k=3)), "".join(rng.choices(parts, k=6))) for _ in range(2)]
        assert chat.parse(chat.render(turns))[0] == turns


def test_conversations_with_null_and_repeated_turns(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (1, 1, "assistant", "b</turn>"), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_back(chat.format_conversations(turns)).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    said = "b</turn>"
    assert got[1]["n_turns"] == 3 and got[1]["turns_sha256"] == digest(f"user\na\nassistant\n{said}\nassistant\n{said}\n")
    assert (got[1]["loss_chars"], got[1]["loss_sha256"]) == (16, digest(said * 2))
    assert (got[None]["n_turns"], got[None]["turns_sha256"], got[None]["loss_chars"]) == (1, digest("\n\n"), 0)
    assert chat.format_conversations(turns.limit(0)).count() == 0
