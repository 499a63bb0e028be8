"""Phrases, spelling variants and web archives against brute force over small rows.

All texts, pages and misspellings are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from pitchwise.llm import phrases, spelling, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(11)
    words = "New York River Stone the of and Éclair market prices rose again in late may".split()
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 60))) + rng.choice([". ", "\n", "", ", and so on;"])
             + "the new york stock market rose", rng.choice(["en", "fr", None])) for i in range(150)]
    return [*rows, rows[0], (200, None, "en"), (201, "", None), (202, " \t.,\r\n", "de"),
            (None, "of the " * 9000, "en"), (203, "a\xa0b  c\td.e", "fr")]


def docs_of(spark, rows):
    """Also has columns named like the operators' own."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, text string, lang string, f int, phrase string")


def best_phrases(rows, least: int, per_lang: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[at:] for at in range(size)]))
    found = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[at:at + size] for p, a in kept.items() for size in range(2, len(p))
                  for at in range(len(p) - size + 1) if 100 * a >= 80 * f[p[at:at + size]]}
        ranked = []
        for p, a in kept.items():
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:per_lang], 1)]
    return sorted(found)


def test_phrases_match_brute_force(spark, texts):
    expected = best_phrases(texts, 5, 40)
    assert len(expected) > 40
    found = phrases.collocations(spark, docs_of(spark, texts).repartition(3), least=5, per_lang=40)
    assert sorted(map(tuple, found.collect())) == expected
    assert phrases.collocations(spark, docs_of(spark, [])).count() == 0


def test_stripes_are_spelled_out_some_at_a_time():
    words = [f"w{n}" for n in range(phrases.STRIPES_TOGETHER + 500)]
    batch = pd.DataFrame({"lang": ["en", "en"], "text": [" ".join(words)] * 2})
    (known, by_lang), = phrases.numbered_texts([batch], 10**6)
    all_frequent = np.full((1 << phrases.CELL_BITS) // 8, 255, dtype=np.uint8)
    frames = [*phrases.partial_stripes("en", by_lang["en"], known.spelled, known.hashes(), all_frequent)]
    assert max(map(len, frames)) == phrases.STRIPES_TOGETHER
    found = Counter()
    for frame in frames[1:]:
        for prefix, nexts, counts in zip(frame["prefix"], frame["nexts"], frame["counts"]):
            found.update({f"{prefix} {word}".strip(): int(n) for word, n in zip(nexts, counts)})
    assert found == {" ".join(words[at:at + size]): 2 for size in range(1, 5) for at in range(len(words) - size + 1)}


def test_phrase_that_nearly_always_continues_is_dropped(spark):
    rows = [(i, "red green blue" if i < 8 else "red green", "en") for i in range(10)]
    found = {r["phrase"]: r["score"] for r in phrases.collocations(spark, docs_of(spark, rows), least=5).collect()}
    assert found == {"red green blue": 2_000_000 * 8 // 18}  # 8 of 10 is enough; the weaker cut is red | green blue


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    base = ["balloon", "ballooon", "successful", "naïveté", "garçonnet", "committee", "banana", "aaaaaaa", "aaaaaaaa"]
    counts = Counter({word: 1000 for word in base} | {"successsful": 50, "successssful": 3})
    for word in base:
        for _ in range(40):
            at, letter = rng.randrange(len(word) + 1), rng.choice("abné")
            counts[rng.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:],
                               word[:at] + letter + word[at + 1:]])] += rng.choice([1, 3, 20, 200])
    rows = spark.createDataFrame([(w, 1) for w, n in counts.items() for _ in range(n)] + [(None, 1)],
                                 "word string, n int")
    kept = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    links = {w: [v for v in kept if near(w, v)] for w in kept}
    best = {w: min(links[w], key=lambda v: (-kept[v], v), default=None) for w in kept}
    form = {w: v if v and kept[v] >= 10 * kept[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(links[w]), kept.get(form[w])) for w, n in kept.items()}
    found = spelling.spelling_variants(spark, rows).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)
    assert any(form[v] for v in form.values() if v)  # a chain of forms is among them
    assert spelling.spelling_variants(spark, rows.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Don't STOP-über×alles\nÉté2 Привет"), (2, None), (3, "")],
                                 "doc_id long, text string")
    found = [r["word"] for r in spelling.word_occurrences(docs).collect()]
    assert found == ["don", "t", "stop", "über×alles", "Été"]


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    return [(1, "http://a.example/", "<p>same</p>"), (2, "http://b.example/\r\nX: y", tricky), (3, None, "<p>same</p>"),
            (4, "http://c.example/ü", None), (5, "http://d.example/", ""), (6, "http://e.example/", "é" * 300_000),
            (7, "http://f.example/", "<p>same</p>"), (8, "http://g.example/", tricky + "\n"),
            (None, "http://h.example/", "<p>same</p>"), (9, "http://i.example/", "one"), (9, "http://i.example/", "one")]


def test_archives_keep_each_payload_once(spark, pages):
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    last = {}
    for page_id, _, html in pages:
        last[html or ""] = max(page_id or 0, last.get(html or "", 0))
    expected = []
    for page_id, _, html in pages:
        payload, original = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = (page_id or 0) != original
        expected.append((page_id or 0, len(payload), digest, "revisit" if again else "response", original if again else 0))
    found = warc.archived_pages(spark, rows).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                    "refers_to").na.fill(0, ["page_id", "refers_to"])
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    whole = warc.archived_pages(spark, rows, least_bytes=12).where("record_type = 'revisit'")
    assert whole.isEmpty()  # smaller payloads are all kept
    assert warc.archived_pages(spark, rows.limit(0)).count() == 0


def test_archives_give_back_pages_and_notice_damage(spark, pages, scratch):
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(spark, rows, f"{scratch}/archive", date="2024-05-01T12:00:00Z")
    read = warc.read_archives(spark, f"{scratch}/archive").where("payload is not null").collect()
    assert {r["payload"].decode() for r in read} == {html or "" for _, _, html in pages}
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
              b"Content-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nx\r\n\r\n")
    with pytest.raises(ValueError, match="damaged"):
        list(warc.parse_archive(gzip.compress(record)))
