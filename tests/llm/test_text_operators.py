"""Text operators against plain versions of what they compute.  All texts are made up for the tests."""

from __future__ import annotations

import ipaddress
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tracefold.llm import toxicity
from tracefold.llm.bpe import encode_documents
from tracefold.llm.embedding_dedup import embedding_duplicates
from tracefold.llm.exact_dedup import drop_repeats, exact_duplicates
from tracefold.llm.license_scan import NOTICES, scan_licenses
from tracefold.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tracefold.llm.packing import pack_documents
from tracefold.llm.passage_dedup import remove_repeated_passages
from tracefold.llm.pseudonyms import replace_personal_data
from tracefold.llm.site_lines import drop_site_boilerplate
from tracefold.llm.tokenizer import library_encoding, rank_file

SCHEMA = "doc_id long, text string, _digest string, `group` long"
PASSAGE = " ".join(f"Passage {n} has word{n} other{n} and more{n}." for n in range(8))


def _texts() -> list[str | None]:
    chance = random.Random(4)
    words = [f"w{n}é" if n % 7 == 0 else f"w{n}" for n in range(900)]
    base = [" ".join(chance.choices(words, k=60)) for _ in range(12)]
    near = []
    for text in base[:6]:
        for _ in range(4):
            changed = text.split()
            changed[chance.randrange(60)] = "edited"
            near.append(" ".join(changed))
    return [*base, *near, base[0], base[0].upper(), "", None, "one two", "ONE two", "word " * 30_000, "x" * 50_000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "own", n) for n, text in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "without id", None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_duplicates_match_a_dictionary(docs, empty):
    rows = [(r["doc_id"], re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) for r in docs.collect()]
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    expected = sorted(
        (str(i), str(max((x for x in groups[t] if x is not None), default=None)), len(groups[t])) for i, t in rows
    )
    for bits in (1 << 27, 1):  # a filter that is far too small only costs shuffling
        got = exact_duplicates(docs, filter_bits=bits).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in got) == expected
    kept = drop_repeats(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert exact_duplicates(empty).count() == drop_repeats(empty).count() == 0


def test_near_duplicates_match_brute_force(docs, empty):
    sets = {}
    for r in docs.where("doc_id IS NOT NULL").collect():
        words = re.findall(r"\w+", (r["text"] or "").lower())
        sets[r["doc_id"]] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {a: {b for b in sets if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets}
    got = {r["doc_id"]: r for r in near_duplicates(docs.dropDuplicates(["doc_id"])).collect()}
    assert {i: got[i]["n_links"] for i in sets} == {i: len(links[i]) for i in sets}
    assert all(got[a]["class_id"] == got[b]["class_id"] for a in sets for b in links[a])
    kept = drop_near_duplicates(docs.dropDuplicates(["doc_id"]))
    assert kept.columns == docs.columns
    assert kept.count() == len({r["class_id"] for r in got.values()})
    assert near_duplicates(empty).count() == 0


def test_bpe_matches_the_library_and_decodes_exactly(docs, empty):
    encoding = library_encoding(rank_file())
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id IS NOT NULL").collect()}
    rows = encode_documents(docs).where("doc_id IS NOT NULL").collect()
    for row in rows:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoding.encode_ordinary(texts[row["doc_id"]])
        assert bytes(row["decoded"]).decode() == texts[row["doc_id"]]
    assert encode_documents(empty).count() == 0


def test_packing_covers_every_token_once(docs, empty):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs.dropDuplicates(["doc_id"]).coalesce(1)).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for r in docs.dropDuplicates(["doc_id"]).collect():
        own = sorted(by_doc[r["doc_id"]], key=lambda p: p["start"])
        ids = [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert b"".join(bytes(p["token_ids"]) for p in own) == struct.pack(f"<{len(ids)}I", *ids)
    padded = 0
    for sequence in by_sequence.values():
        at = 0
        for p in sorted(sequence, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == sequence[0]["sequence_length"] <= 1024
        padded += at & (at - 1) != 0
    assert padded <= 1
    assert pack_documents(empty).count() == 0


def test_packing_reads_end_of_text_markers_as_the_library_does(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b", "no <|endoftext| > here"]
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: np.frombuffer(r["token_ids"], "<u4").tolist() for r in pack_documents(source).collect()}
    assert got == {n: [*library.encode(x, add_special_tokens=False).ids, 0] for n, x in enumerate(texts)}


def test_toxicity_learns_held_out_texts_and_survives_missing_labels(spark, empty):
    chance = random.Random(1)
    words = [f"{a}{b}{c}" for a in "bcdfg" for b in "aeiou" for c in ("ren", "lin", "mot")]
    texts = [" ".join(chance.choices(words, k=50)) + (" zzgrumpf" if n % 3 == 0 else "") for n in range(300)]
    labels = [int(n % 3 == 0) for n in range(300)]
    model = toxicity.fit(texts[:200], labels[:200])
    rows = spark.createDataFrame([*enumerate(texts[200:]), (100, None), (101, "")], "doc_id long, text string")
    scores = {r["doc_id"]: r["s"] for r in rows.select("doc_id", toxicity.toxicity(model).alias("s")).collect()}
    assert [int(scores[n] >= 0.5) for n in range(100)] == labels[200:]
    assert scores[100] == scores[101] < 0.5
    constant = toxicity.train(empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert rows.where(toxicity.toxicity(constant) >= 0.5).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    texts = [
        "card 4111 1111 1111 1111, 4111111111111111; not 4111111111111112",
        "born 2000-02-29 or 12/31/1999, never 2023-02-30",
        "host 10.20.30.40 v999.1.1.1 mail a.b@x.example.com call +1 (555) 555-0100 or 555-555-0100.",
        None,
        "",
        "nothing to hide = 12",
    ]
    source = spark.createDataFrame([(n % 6, texts[n % 6]) for n in range(12)], "doc_id long, text string")
    got = {}
    for r in replace_personal_data(source, "key").collect():
        assert got.setdefault(r["doc_id"], r["text"]) == r["text"]
    cards = re.findall(r"\d[\d ]{14,}\d", got[0])
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    digits = [int(x) for x in reversed(cards[1])]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * x, 10)) for x in digits[1::2])) % 10 == 0 and got[0].endswith("4111111111111112")
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d or \d\d/\d\d/\d{4}, never 2023-02-30", got[1]) and "1999" not in got[1]
    phones = re.findall(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", got[2])
    assert len({re.sub(r"\D", "", x) for x in phones}) == 1 and "10.20.30.40" not in got[2] and "a.b@" not in got[2]
    assert (got[3], got[4], got[5]) == (None, "", "nothing to hide = 12")


def test_long_secrets_are_hidden_to_their_end(spark):
    secret = "".join(random.Random(2).choices("abcdefghijkmnpqrstuvwxyz23456789", k=5000))  # made up for the test
    source = spark.createDataFrame([(f"token={secret} end",)], "text string")
    got = replace_personal_data(source, "key").first()["text"]
    assert re.fullmatch(r"token=[a-z0-9]{5000} end", got)
    assert not any(secret[n : n + 12] in got for n in range(len(secret) - 11))


def test_phone_numbers_of_any_country_are_hidden(spark):
    numbers = [  # made up for the test
        "+49 30 12345678", "+33 1 23 45 67 89", "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958",
        "+442079460958", "+353 1 234 5678", "555 123 4567", "+1 555 123 4567", "+15551234567",
    ]
    source = spark.createDataFrame([(n, f"call {x}, 2 of 10 on") for n, x in enumerate(numbers)], "n int, text string")
    got = [r["text"][5:-12] for r in replace_personal_data(source, "key").orderBy("n").collect()]
    for number, new in zip(numbers, got, strict=True):
        code = re.match(r"\+(?:49|33|34|44|353|1)|", number)[0]
        assert new != number and new.startswith(code) and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
    digits = [re.sub(r"\(0\)|\D", "", x) for x in got]
    assert digits[3] == digits[4] == digits[5] and "1" + digits[7] == digits[8] == digits[9]
    followed = spark.createDataFrame([("+33 1 23 45 67 89 12 times",)], "text string")
    assert replace_personal_data(followed, "key").first()["text"] == f"{got[1]} 12 times"


def test_accounts_addresses_and_tokens_are_hidden(spark):
    found = [  # made up for the test
        "DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19", "2001:db8:85a3::8a2e:370:7334",
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "030 12345678", "020 7946 0958", "01 23 45 67 89", "+49 30 12345678",
        "api-key: k3yk3yk3yk3y", "access_token=abc123abc123", "Authorization: Bearer abcdefgh12345678.abc",
    ]
    clean = ["DE89 3704 0044 0532 0130 01", "at 10:20:30", "std::vector abc::def", "0.12345678901", "a bearer of telecommunications"]
    rows = [(n, f"see {x}, then") for n, x in enumerate([*found, *clean])]
    source = spark.createDataFrame(rows, "n int, text string")
    got = [r["text"][4:-6] for r in replace_personal_data(source, "key").orderBy("n").collect()]
    assert got[len(found) :] == clean

    def layout(text: str) -> str:
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))

    for old, new in zip(found, got, strict=False):
        assert new != old and layout(new) == layout(old)
    for account in got[:3]:
        plain = account.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert got[0].replace(" ", "") == got[1] and got[0][:2] == "DE"
    assert all(ipaddress.ip_address(x) for x in got[3:5])
    assert got[5][1:].replace(" ", "") == got[8][4:].replace(" ", "")
    assert replace_personal_data(source.limit(0), "key").count() == 0


def test_repeated_passages_stay_in_the_earliest_document_only(spark, empty):
    rows = [(2, f"Own start of two. {PASSAGE} Own end."), (1, f"First {PASSAGE} last."), (3, None), (4, ""), (None, PASSAGE)]
    source = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_passages(source).collect()}
    assert got[1]["text"] == rows[1][1] and got[None]["text"] == PASSAGE
    assert "Passage 5" not in got[2]["text"] and got[2]["text"].startswith("Own start") and got[2]["text"].endswith("Own end.")
    assert "".join(rows[0][1][s["start"] : s["end"]] for s in got[2]["kept"]) == got[2]["text"]
    assert got[3]["text"] == got[4]["text"] == ""
    assert remove_repeated_passages(empty).count() == 0


def _repeated_words(texts: dict[int, list[str]], least: int) -> dict[int, set[int]]:
    """Words of each text that lie in ``least`` words in a row which an earlier place has."""
    seen, found = set(), {}
    for doc, words in sorted(texts.items()):
        found[doc] = set()
        for at in range(len(words) - least + 1):
            window = tuple(words[at : at + least])
            if window in seen:
                found[doc].update(range(at, at + least))
            seen.add(window)
    return found


def test_passages_cut_anywhere_match_brute_force(spark):
    chance = random.Random(8)
    vocabulary = [f"w{n}" for n in range(4000)]
    passages = [chance.choices(vocabulary, k=size) for size in (51, 55, 60, 90, 400)]
    texts = {}
    for doc in range(60):  # without sentence ends or line breaks
        own = [chance.choices(vocabulary, k=chance.randrange(5, 60)) for _ in range(2)]
        texts[doc] = [*own[0], *passages[doc % 5], *own[1]]
    source = spark.createDataFrame([(n, " ".join(x)) for n, x in texts.items()], "doc_id long, text string").repartition(4)
    expected = _repeated_words(texts, 20)
    missed = excess = 0
    for r in remove_repeated_passages(source).collect():
        kept = [w for n, w in enumerate(texts[r["doc_id"]]) if n not in expected[r["doc_id"]]]
        left = r["text"].split()
        missed += sum((Counter(left) - Counter(kept)).values())
        excess += sum((Counter(kept) - Counter(left)).values())
    assert missed <= 0.01 * sum(map(len, expected.values())) and excess <= 3


def test_passages_without_spaces_and_odd_rows(spark):
    chance = random.Random(9)
    passage = "".join(chr(chance.randrange(0x4E00, 0x9F00)) for _ in range(80))
    rows = [
        (1, f"Erste Quelle: {passage} Ende"), (2, f"other words — {passage} then"), (2, f"other words — {passage} then"),
        (3, "a text of its own"), (3, f"second row of three {passage}"), (4, "word " * 20_000), (5, "…"), (6, "İ ΟΔΟΣ"),
    ]
    source = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, place string, digest long")
    got = remove_repeated_passages(source).collect()
    assert len(got) == len(rows)
    texts = sorted((r["doc_id"], r["text"]) for r in got)
    assert texts[:3] == [(1, rows[0][1]), (2, "other words — then"), (2, "other words — then")]
    assert texts[3:5] == [(3, "a text of its own"), (3, "second row of three ")]
    assert texts[6:] == rows[6:]


def test_near_duplicates_see_through_punctuation_of_any_script(spark):
    words = [f"wort{n}ß" for n in range(60)]
    texts = [" ".join(words), " — ".join(words), "\u00a0".join(words).upper().replace("SS", "ß"), " ".join(words[::-1])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in found} == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0)}


def test_embedding_links_match_brute_force(spark):
    chance = np.random.default_rng(3)
    base = chance.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + chance.normal(size=(30, 16)) * 0.1, base[:10], base[:5] * 3])
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None, 1.0]), (903, [float("nan")] * 16), (904, [1.0, 2.0]), (905, [])]
    got = {r["vec_id"]: r for r in embedding_duplicates(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    assert [got[n]["n_links"] for n in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[a]["component_id"] == got[b]["component_id"] for a, b in np.argwhere(links))
    assert all(got[n]["n_links"] == 0 and got[n]["kept"] for n, _ in odd)


def test_license_notices_are_found_whole(spark, empty):
    rows = [
        (1, "intro words here. Released under the MIT License. more words follow after it"),
        (2, "Licensed under the Apache License, Version 2.0."),
        (3, "The license was under discussion"),
        (4, None),
        (5, ""),
    ]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(1, "MIT"), (2, "Apache-2.0")]
    assert scan_licenses(empty).count() == 0


def test_every_notice_is_found_alone_at_the_end_and_in_the_middle(spark):
    before, after = (" ".join(f"{side}{k}" for k in range(9)) for side in ("before", "after"))
    notices = [(license, text) for license, texts in NOTICES.items() for text in texts]
    rows = [(k, x) for k, text in notices for x in (text, f"{before} {text}", f"{before} {text} {after}")]
    texts = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in scan_licenses(texts).collect())
    assert got == [(n, license) for n, (license, _) in enumerate(rows)]


def test_versions_and_short_forms_of_licenses_are_told_apart(spark):
    texts = {
        "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-SA 4.0": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License": "CC-BY-3.0",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "under the terms of the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "Released under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "Distributed under the BSD 2-Clause License": "BSD-2-Clause",
        "Released under the ISC License": "ISC",
    }
    source = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r["doc_id"], r["license"]) for r in scan_licenses(source).collect())
    assert got == list(enumerate(texts.values()))


def test_lines_common_on_a_site_are_dropped(spark):
    rows = [(n, f"http://a.example/{n}", f"<nav>Menu</nav><p>Text {n}</p><script>x</script>") for n in range(5)]
    rows += [(9, "http://b.example/", "<p>Menu</p>"), (10, None, "<p>Menu"), (11, "http://a.example/", None)]
    got = {r["page_id"]: r["text"] for r in drop_site_boilerplate(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{n: f"Text {n}" for n in range(5)}, 9: "Menu", 10: "Menu", 11: ""}


def test_pipeline_stages_keep_the_columns_of_documents(spark, scratch):
    rows = [(n, text, "en", "s", 0) for n, text in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
    packed = corpus_pipeline.run(spark, scratch)
    assert 0 < packed.select("doc_id").distinct().count() < len(rows)
