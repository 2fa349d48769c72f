"""Token alignment, token counts and spelling variants against plain versions.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tracefold.llm import token_alignment, token_counts
from tracefold.llm.queries import aligned_tokens
from tracefold.llm.queries import token_counts as token_count_query
from tracefold.llm.spelling_variants import roots, spelling_variants, word_occurrences

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def _texts() -> list[str | None]:
    chance = random.Random(5)
    words = ["the", "Straße", "naïve", "token", "izers", "don't", "1234", "ΟΔΟΣ", "日本語", "👩‍💻", "x́", "՘", "--", "a▁b"]
    mixed = [" ".join(chance.choices(words[:-1], k=chance.randrange(1, 60))) for _ in range(30)]
    odd = [None, "", " ", "\n\t", "a▁b", "<|endoftext|> and <|startoftext|>", "<0x41><unk></s>", "x" * 20_000, "a\x1cb\x1f c"]
    return [*mixed, mixed[0], *odd, " ".join(chance.choices(words[:-1], k=4000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "own", 7, n) for n, text in enumerate(_texts())]
    schema = "doc_id long, text string, n_tokens string, pairs int, block long"
    return spark.createDataFrame([*rows, rows[3], (None, "without id", None, None, None)], schema).repartition(3)


def test_token_counts_match_the_library(docs, monkeypatch):
    library = Tokenizer.from_file(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    expected = sorted(
        (str(r["doc_id"]), len((r["text"] or "").encode()), len(library.encode(r["text"] or "", add_special_tokens=False).ids))
        for r in docs.collect()
    )
    got = token_counts.count_tokens(docs, limit=50).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in got) == expected
    assert all(r["over_limit"] == (r["n_tokens"] > 50) for r in got)
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_long_texts_are_counted_in_slices(monkeypatch):
    monkeypatch.setattr(token_counts, "SLICE_CHARS", 100)
    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    counter = token_counts.TokenCounter(content, frozenset(token_counts.whole_words(content)))
    for text in _texts():
        assert counter.count(text or "") == len(counter.counts.library.encode(text or "", add_special_tokens=False).ids)


def _plain_alignment(texts: list[str]) -> list[tuple]:
    """Each text's groups and links, by comparing the byte ranges of all its tokens."""
    first = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*visible}))}
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(n)) for n in a]
        pieces = [second.id_to_piece(n) for n in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(n) else p.replace("▁", " ").encode() for n, p in zip(b, pieces)]
        if b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append((0, 0, "", []))
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in bytes_a]).tolist(), np.cumsum([len(x) for x in bytes_b]).tolist()
        cuts, groups, links = sorted({*ends_a} & {*ends_b}), [], []
        for start, end in zip([0, *cuts], cuts):
            own_a = [(n, e - len(x), e) for n, e, x in zip(a, ends_a, bytes_a) if start < e <= end] if len(a) < 5000 else None
            own_b = [(n, e - len(x), e) for n, e, x in zip(b, ends_b, bytes_b) if start < e <= end]
            groups.append(",".join(str(n) for n, *_ in own_a) + "|" + ",".join(str(n) for n, *_ in own_b))
            links += [(x, y) for x, s, e in own_a for y, t, f in own_b if s < f and t < e]
        found.append((len(a), len(b), ";".join(groups), links))
    return found


def test_alignment_matches_byte_ranges(spark, docs, monkeypatch):
    texts = [text or "" for text in _texts()[:-1]] + ["ein Satz noch"]
    source = spark.createDataFrame([(n, x, "own") for n, x in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    plain = _plain_alignment(texts)
    holders = Counter(pair for *_, links in plain for pair in set(links))
    highest = Counter()
    for (a, _), count in holders.items():
        highest[a] = max(highest[a], count)
    got = {r["doc_id"]: r for r in token_alignment.add_link_counts(token_alignment.align_documents(source)).collect()}
    assert len(got) == len(texts)
    for n, (n_a, n_b, groups, links) in enumerate(plain):
        row = got[n]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (n_a, n_b, groups, len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(holders[pair] for pair in links)
        assert row["n_best"] == sum(holders[pair] == highest[pair[0]] for pair in links)
    assert token_alignment.add_link_counts(token_alignment.align_documents(docs)).count() == docs.count()
    assert token_alignment.add_link_counts(token_alignment.align_documents(docs.limit(0))).count() == 0


def test_lanes_of_long_texts_change_no_link():
    chance = np.random.default_rng(2)
    ends = [np.unique(np.append(chance.integers(1, 40_000, 9_000), [700, 701, 40_000])) for _ in range(2)]
    starts = np.searchsorted(ends[0], [0, 700, 701], "right")
    a, b, cut = token_alignment.merge_in_lockstep(*ends, starts)
    begin = [np.append(0, x[:-1]) for x in ends]
    expected = {(i, j) for i in range(len(ends[0])) for j in range(*np.searchsorted(ends[1], [begin[0][i], ends[0][i]], "right"))}
    expected |= {(i, np.searchsorted(ends[1], ends[0][i])) for i in range(len(ends[0]))}
    assert {*zip(a.tolist(), b.tolist())} == expected and len(a) == len(expected)
    assert sorted(ends[0][a[cut]]) == np.intersect1d(*ends).tolist()


def test_token_queries_return_digests(spark, docs, scratch):
    docs.select("doc_id", "text").write.parquet(f"{scratch}/documents.parquet")
    rows = aligned_tokens(spark, scratch).collect()
    assert len(rows) == docs.count()
    assert all((r["groups_sha256"] == "") == (r["n_a"] == 0) and len(r["groups_sha256"]) in (0, 64) for r in rows)
    assert token_count_query(spark, scratch).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    chance = random.Random(6)
    letters = "abcdéßÀ÷"
    base = ["".join(chance.choices(letters, k=chance.randrange(4, 9))) for _ in range(60)]
    words = []
    for word in base:
        for _ in range(4):
            at = chance.randrange(len(word))
            edit = chance.choice([word[:at] + word[at + 1 :], word[:at] + chance.choice(letters) + word[at:], word[:at] + chance.choice(letters) + word[at + 1 :], word])
            words += [edit] * chance.choice([1, 3, 3, 6, 12])
    n = {w: c for w, c in Counter(words).items() if len(w) >= 5 and c >= 3}
    form = {}
    for w in n:
        near = [v for v in n if _one_edit_apart(w, v)]
        best = min(near, key=lambda v: (-n[v], v), default=None)
        form[w] = (len(near), best if best and n[best] >= 2 * n[w] else None)

    def root(w: str) -> str:
        return root(form[w][1]) if form[w][1] else w

    expected = sorted((w, n[w], form[w][0], form[w][1], n.get(form[w][1]), root(w)) for w in n)
    rows = spark.createDataFrame([(w, 1) for w in [*words, None]], "word string, n int")
    assert sorted(map(tuple, spelling_variants(rows).collect())) == expected
    assert len({r[-1] for r in expected}) < len(expected) and any(r[3] and form[r[3]][1] for r in expected)
    assert spelling_variants(rows.limit(0)).count() == 0


def test_roots_of_long_chains(spark):
    chain = [(f"w{k:02}", f"w{k + 1:02}") for k in range(21)] + [("side", "w07")]
    got = {r["word"]: r["root"] for r in roots(spark.createDataFrame(chain, "word string, form string")).collect()}
    assert got == dict.fromkeys([w for w, _ in chain], "w21")


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Éa-b2C×d ΑΒ ÿZ_q"), (2, None), (3, ""), (None, "x")]
    found = word_occurrences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["word"]) for r in found) == [
        ("1", "b"), ("1", "c×d"), ("1", "q"), ("1", "Éa"), ("1", "ÿz"), ("None", "x")
    ]
