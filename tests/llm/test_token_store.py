from __future__ import annotations

from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import token_store
from ledgerline.llm.queries import stored_token_ids, vocabulary
from ledgerline.llm.token_store import PerfectHash, TokenStore, read_token_store, write_token_store
from ledgerline.llm.word_tokens import WordTokens


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 62), 1 << 62, 5000))
    found = PerfectHash.of(keys)
    assert sorted(found.number(keys)) == list(range(len(keys)))
    assert (found.number(keys + 1) == -1).all()
    assert found.arrays["hash_bits"].nbytes < len(keys)
    assert list(PerfectHash.of(keys[:0]).number(keys[:3])) == [-1, -1, -1]


def test_documents_are_found_by_key(spark, scratch_dir):
    path = vocabulary("word_bpe_49k.json")
    texts = [(7, "Some words."), (7, "Others, too"), (3, None), (None, "no key"), (-5, "a b  café <|endoftext|> it's 42")]
    write_token_store(spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, ids string"), f"{scratch_dir}/store", path, 1)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    store = TokenStore(f"{scratch_dir}/store")
    for key in (7, 3, -5):
        assert sorted(x.tolist() for x in store.get(key)) == sorted(ids(t) for k, t in texts if k == key)
    assert store.get(4) == []
    assert read_token_store(spark, f"{scratch_dir}/store").count() == 5
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), f"{scratch_dir}/empty", path, 1)
    assert read_token_store(spark, f"{scratch_dir}/empty").count() == 0


def test_stored_ids_are_found_through_the_index(spark, scratch_dir, monkeypatch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "no key"), (7, "again")], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert stored_token_ids(spark, scratch_dir).count() == 52

    def write_damaged(docs, path, *args):
        """Makes up damage for the test: every key leads to another document."""
        write_token_store(docs, path, *args)
        for file in Path(path.removeprefix("file:")).glob("*.index"):
            with np.load(file) as index:
                arrays = dict(index)
            arrays["first_row"] = np.roll(arrays["first_row"], 1)
            with file.open("wb") as out:
                np.savez(out, **arrays)

    monkeypatch.setattr(token_store, "write_token_store", write_damaged)
    assert stored_token_ids(spark, scratch_dir).where("doc_id is not null").count() < 51


def test_same_ids_as_the_library(monkeypatch):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    tokens = WordTokens(path)
    monkeypatch.setattr(tokens.memo, "limit", 3)  # forgets, and meets words again
    texts = ["A, b. c.. d., e_. f", "ΑΣ ΌΣΟΣ. σς", "İzmir i̇ K Å ŉ ß ẞ ª ǅ 하 ét", "don't x2 <|endoftext|>, a.\nB,\tc", "", None, "A, b. c.. Élan élan."]
    for _ in range(2):
        got = [np.frombuffer(ids, "<u4").tolist() for ids in tokens.encode(texts)]
        assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
