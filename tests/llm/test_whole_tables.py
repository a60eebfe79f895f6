"""Each query over whole tables gives what plain Python works out document by document."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import queries as Q
from ledgerline.llm.byte_bpe import ByteBpe

from ..conftest import data_dir
from . import plain

FOLDERS = ["sf0.001", "odd"]


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def same(a, b):
    assert sorted(a, key=repr) == sorted(b, key=repr)


@pytest.fixture(params=FOLDERS)
def folder(request):
    return data_dir(request.param)


def documents(spark, folder):
    return rows(Q.table(spark, folder, "documents"), "doc_id", "text")


def test_url_verdicts(spark, folder):
    got = rows(Q.url_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict")
    want = [(i, *plain.url_verdict(url, Q.URL_RULES)) for i, url in rows(Q.table(spark, folder, "pages"), "page_id", "url")]
    same([r[:4] for r in got], [r[:4] for r in want])
    ruled = [r for r in want if r[3]]
    assert ruled and {r for r in got if r[3]} == set(ruled)
    assert {r[4] for r in got} <= {"allow", "block"}


def test_shared_lines(spark, folder):
    same(rows(Q.documents_without_shared_lines(spark, folder)), plain.without_shared_lines(documents(spark, folder), 10))


def test_near_duplicates(spark, folder):
    same(rows(Q.near_duplicate_documents(spark, folder)), plain.near_duplicates(documents(spark, folder), 3, 90))


def test_contamination(spark, folder):
    items = rows(Q.table(spark, folder, "benchmark"), "item_id", "text")
    same(rows(Q.contaminated_documents(spark, folder)), plain.contamination(documents(spark, folder), items, 10))


def test_personal_data(spark, folder):
    got = rows(Q.documents_with_personal_data(spark, folder))
    want = []
    for doc_id, text in documents(spark, folder):
        spans = plain.personal_data(text)
        counts = [sum(s[1] == kind for s in spans) for kind in ("email", "ip", "card", "phone")]
        want.append((doc_id, *counts, plain.sha(",".join(f"{k}:{a}:{b}" for a, k, b in spans))))
    same([r[:6] for r in got], want)
    assert sum(r[1] for r in got) and sum(r[2] for r in got)


def test_stored_token_ids(spark, folder):
    got = rows(Q.stored_token_ids(spark, folder))
    tokenizer = Tokenizer.from_file(Q.vocabulary("word_bpe_49k.json"))
    want = plain.stored_ids(documents(spark, folder), tokenizer, 1)
    same([(r[0], *r[2:]) for r in got], [(r[0], *r[2:]) for r in want])
    got.sort(key=lambda r: r[1])
    assert [r[0] for r in got] == [r[0] for r in want]
    assert [r[1] for r in got] == np.cumsum([0, *(r[2] for r in got)])[:-1].tolist()


def test_byte_tokens(spark, folder):
    got = rows(Q.byte_token_round_trip(spark, folder))
    path = Q.vocabulary("byte_bpe_multi_50k.tiktoken")
    ranks = {token: rank for rank, token in ByteBpe(path, Q.BYTE_BPE_PATTERN).tokens.items()}
    library = tiktoken.Encoding("own", pat_str=Q.BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for doc_id, text in documents(spark, folder):
        ids = library.encode_ordinary(text or "")
        want.append((doc_id, len(ids), plain.sha(",".join(map(str, ids))), plain.sha(text or "")))
    same(got, want)


def test_nearest_vectors(spark, folder):
    vectors = {i: np.array(v, float) for i, v in rows(Q.table(spark, folder, "embeddings"), "vec_id", "embedding") if i is not None and v}
    got = {}
    for query, rank, found, score in rows(Q.nearest_vectors(spark, folder)):
        got.setdefault(query, {})[rank] = (found, score)
    assert set(got) == {i for i in vectors if i % 20 == 0}
    for query, near in got.items():
        want = sorted(((-float(v @ vectors[query]), i) for i, v in vectors.items() if i != query))[:20]
        assert [near[r][0] for r in sorted(near)] == [i for _, i in want]
        assert np.allclose([near[r][1] for r in sorted(near)], [-s for s, _ in want], atol=1e-12)


def test_chat_transcripts(spark, folder):
    got = {r[0]: r[1:] for r in rows(Q.chat_transcripts(spark, folder))}
    want = plain.maximal_conversations(rows(Q.table(spark, folder, "conversations"), "conv_id", "turn", "role", "text"))
    assert got == {c: (len(t), "".join(f"<|{role}|>\n{text}\n" for role, text in t)) for c, t in want.items()}


def test_languages(spark):
    folder = data_dir("sf0.01")
    labels = dict(rows(Q.table(spark, folder, "documents"), "doc_id", "lang"))
    docs = rows(Q.document_languages(spark, folder), "doc_id", "lang", "text_lang", "declared")
    assert len(docs) == len(labels)
    assert np.mean([labels[d] == lang for d, lang, *_ in docs]) > 0.95
    assert np.mean([labels[d] == text for d, _, text, _ in docs]) > 0.95
    paged = [(labels[d] == lang) for d, lang, _, declared in docs if declared]
    assert len(paged) > 50 and np.mean(paged) > 0.98
    pages = rows(Q.page_languages(spark, folder), "declared", "lang")
    assert np.mean([d == lang for d, lang in pages]) > 0.98


def test_matching_documents(spark, folder):
    items = rows(Q.table(spark, folder, "benchmark"), "item_id", "text")
    same(rows(Q.matching_documents(spark, folder)), plain.best_matches(documents(spark, folder), items, 10))


def test_document_proofs(spark, folder):
    docs = rows(Q.table(spark, folder, "documents"), "doc_id", "source", "lang", "n_chars", "text")
    same(rows(Q.document_proofs(spark, folder)), plain.merkle_proofs(docs))
