"""Corpus operators against brute force, the tokenizer library and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchwise.llm import (bagminhash, language_id, mixing, packing, search, shards, spotsigs, token_counts,
                           toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, rank int"
WORDS = "river stone market letter garden window silver bridge winter basket candle forest ladder pepper".split()
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    base = [sentence(rng, rng.randrange(20, 90)) for _ in range(40)]
    near = [b.rsplit(" ", 1)[0] + " changed" for b in base[:8]]
    return [*base, *near, *[base[3]] * 5, None, "", " \n\t", "one", "it's <|endoftext|> 中文\r\n  ½", sentence(rng, 4000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also has null sources and languages and columns named like the operators' own."""
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 4 else None, None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_match_brute_force(spark, docs, texts):
    def bag(text):
        words = (text or "").lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else None

    bags, parent = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                parent = [parent[j] if p == parent[i] else p for p in parent]
    found = {r["doc_id"]: r["class_id"] for r in bagminhash.near_duplicates(spark, docs).collect()}
    groups = lambda classes: {frozenset(i for i in classes if classes[i] == c) for c in classes.values()}
    assert groups(found) == groups(dict(enumerate(parent)))
    assert bagminhash.near_duplicates(spark, docs.limit(0)).count() == 0


def test_edited_versions_of_one_text_are_one_class(spark):
    """Each version is like the original, but not like the other versions."""
    rng = random.Random(11)
    original = sentence(rng, 400).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 301):
        words = list(original)
        for at in rng.sample(range(3, 397), 7):
            words[at] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = bagminhash.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 301 and {r["class_id"] for r in found} == {0}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    left = {int(k): int(rng.integers(1, 9)) for k in rng.integers(1, 2**60, 60)}
    right = {k: v + (k % 3 == 0) for k, v in left.items() if k % 5}
    true = sum(min(left[k], right.get(k, 0)) for k in left) / sum(max(left[k], right.get(k, 0)) for k in left)
    agree = []
    for seed in range(20):
        keys = np.array([*left, *right], dtype=np.uint64) ^ np.uint64(seed << 40)
        owner = np.repeat([0, 1], [len(left), len(right)])
        a, b = bagminhash.signatures(keys, np.array([*left.values(), *right.values()]), owner, 2)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - true) < 0.03


def test_packing_is_gapless_and_keeps_the_librarys_ids(spark, docs, texts):
    rows = packing.pack_sequences(spark, docs, f"{TOKENIZERS}/word_bpe_49k.json", 256).collect()
    library = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    lengths = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    own, sequences = Counter(), {}
    for r in rows:
        own[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert own == lengths
    for places in sequences.values():
        ends = [0, *accumulate(n for _, n in sorted(places))]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    room: list[int] = []  # first fit, longest piece first, is no better
    for length in sorted((r["length"] for r in rows), reverse=True):
        at = next((i for i, free in enumerate(room) if free >= length), None)
        if at is None:
            room.append(256 - length)
        else:
            room[at] -= length
    assert len(sequences) <= len(room)


def test_mix_meets_its_targets(spark, docs):
    rows = mixing.mix_sources(spark, docs).collect()
    by_id = {r["doc_id"]: r["source"] for r in docs.select("doc_id", "source").collect()}
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[by_id[r["doc_id"]]] += r["taken"]
        target[by_id[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert math.isclose(sum(target.values()), sum(r["size"] for r in rows))
    assert rows and mixing.mixed_documents(spark, docs).columns == docs.columns
    assert mixing.target_sizes({"a": 10, "b": 100, None: 100}) == {"a": 30.0, "b": 120.0, None: 60.0}


def test_shards_hold_copies_together_within_the_smallest_capacity(spark, docs):
    rows = shards.shard_documents(spark, docs, 4).collect()
    of_text, sizes, slots = {}, Counter(), {}
    for r in rows:
        assert of_text.setdefault((r["text_crc32"], r["size"]), r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = [r["n"] for r in docs.groupBy(F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).agg(
        F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("n")).orderBy("h").collect()]
    assert max(sizes.values()) <= shards.smallest_capacity([0, *accumulate(groups)], 4)


@pytest.mark.parametrize("heavy", [0, 3, 10])
def test_shard_cuts_need_no_more_capacity_than_brute_force(spark, heavy):
    """The heaviest text holds up to a third of all bytes."""
    rng = random.Random(heavy)
    sizes = {rng.randrange(-2**63, 2**63): rng.randrange(1, 3000) for _ in range(20_000)}
    if heavy:
        sizes[rng.randrange(-2**63, 2**63)] = sum(sizes.values()) // heavy
    rows = spark.createDataFrame(list(sizes.items()), "hash long, size long")
    cuts = shards.cut_points(rows, 8)
    held = Counter()
    for value, size in sizes.items():
        held[sum(value >= cut for cut in cuts)] += size
    low, high = max(sizes.values()), sum(sizes.values())
    while low < high:  # smallest capacity for which filling one shard after the other needs at most eight
        middle, used, room = (low + high) // 2, 0, 0
        for _, size in sorted(sizes.items()):
            used, room = (used, room - size) if size <= room else (used + 1, middle - size)
        low, high = (low, middle) if used <= 8 else (middle + 1, high)
    assert max(held.values()) <= low


def test_search_adds_common_and_rare_terms_and_orders_copies_by_id():
    rng = random.Random(3)
    made_up = [" ".join(rng.choices(["the", "of", *(f"w{n}" for n in range(300))], [200, 90, *[1] * 300], k=40))
               for _ in range(500)]
    made_up += made_up[:40] * 3
    ids = rng.sample(range(10_000), len(made_up))
    counted = [search.term_counts(text) for text in made_up]
    frequency = Counter(term for terms, _ in counted for term in terms.tolist())
    queries = search.Queries([*zip(ids, made_up)][:70], frequency, len(ids))
    shard = search.Shard(ids, counted, queries.terms, 40.0)
    assert 0 < len(shard.common) < len(queries.terms)
    common = shard.common_scores(queries.each)
    for row, (terms, weights) in zip(common, queries.each):
        weight = dict(zip(queries.terms[terms].tolist(), weights))
        scores = {i: sum(weight.get(t, 0) * n * 2.2 / (n + 1.2) for t, n in zip(found.tolist(), counts.tolist()))
                  for i, (found, counts) in zip(ids, counted)}
        expected = sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:10]
        found, values = shard.best(terms, weights, 10, 0.0, row)
        assert found.tolist() == expected
        assert values == pytest.approx([scores[i] for i in expected])


def test_search_matches_brute_force(spark, docs, texts):
    split = [(t or "").lower().split() for t in texts]
    average = sum(map(len, split)) / len(split)
    df = Counter(w for words in split for w in set(words))

    def score(query, words):
        n = Counter(words)
        return sum(q * math.log(1 + (len(split) - df[w] + 0.5) / (df[w] + 0.5)) * n[w] * 2.2
                   / (n[w] + 1.2 * (0.25 + 0.75 * len(words) / average)) for w, q in Counter(query).items() if n[w])

    found = search.search(spark, docs, F.col("doc_id") % 10 == 0, k=5).collect()
    for q in range(0, len(texts), 10):
        best = sorted(((-round(s, 6), i) for i, w in enumerate(split) if (s := score(split[q], w)) > 0))[:5]
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(-round(r["score"], 6), r["doc_id"]) for r in own] == best


def test_fingerprints_survive_an_edit(docs, texts):
    rows = {r["doc_id"]: r for r in spotsigs.fingerprints(docs, rows_per_part=10).collect()}
    assert sorted(rows) == list(range(len(texts)))
    assert rows[3]["fingerprint"] == rows[48]["fingerprint"]
    assert all(rows[i]["near_edited"] > rows[i]["near_next"] for i in range(2, 40))
    previous = (texts[5][:len(texts[5]) - len(texts[5]) // 3] + texts[4][:len(texts[5]) // 3]).encode()
    assert rows[5]["edited_sha256"] == spotsigs.sha256(previous).hexdigest()


def test_fingerprints_of_lists_and_of_words_with_signs():
    rng = random.Random(5)
    plain = " ".join(f"the {sentence(rng, 3)} of {sentence(rng, 2)}" for _ in range(30))
    marked = " ".join(w + rng.choice(["!!", "&&&", ",", ""]) for w in plain.upper().split())
    assert spotsigs.signatures(marked).tolist() == spotsigs.signatures(plain).tolist()
    items = sentence(rng, 600).split()  # without any common word
    whole, edited = (spotsigs.signatures(" | ".join(x)) for x in (items, items[:400] + sentence(rng, 200).split()))
    assert len(whole) >= 600 // spotsigs.STRETCH and spotsigs.likeness(whole, edited) > 0.4
    assert len(spotsigs.signatures("!!! ???")) == 1


def test_like_documents_match_brute_force(spark, docs, texts):
    prints = [spotsigs.signatures(t or "") for t in texts]
    expected = {(i, j) for i in range(0, len(texts), 2) for j in range(len(texts))
                if i != j and len(prints[i]) and len(prints[j]) and spotsigs.likeness(prints[i], prints[j]) >= 0.4}
    found = spotsigs.like_documents(spark, docs, F.col("doc_id") % 2 == 0, least=0.4).collect()
    assert expected and sorted(expected) == sorted((r["query_id"], r["doc_id"]) for r in found)


def test_token_counts_equal_the_library(docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library, rng = Tokenizer.from_file(path), random.Random(7)
    counts = docs.select("doc_id", token_counts.token_count(path, F.col("text")).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counts} == {i: len(library.encode(t or "").ids) for i, t in enumerate(texts)}
    counter = token_counts.compiled(path)
    for _ in range(1500):
        text = "".join(rng.choice(" \n'srevlltmd aé1!\t中 the") for _ in range(rng.randrange(60)))
        whole = counter.count(text)
        maps = [counter.chunk_map(text[i:i + 7]) for i in range(0, len(text), 7)] or [counter.chunk_map("")]
        joined = maps[0]
        for part in maps[1:]:
            joined = counter.compose(joined, part)
        count, state = counter.read(joined.head, counter._state(""))
        rest = joined.count + counter.finish(joined.after) if joined.after is not None else 0
        assert whole == len(library.encode(text).ids) == count + counter.finish(state) + rest


def test_languages_and_texts_without_letters(spark):
    rng = random.Random(2)
    words = {"en": "the and of with this that which from there were".split(),
             "de": "der und das nicht mit eine auch werden über sich".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(table.where("doc_id < 40"))
    assert all(profiles.classify(t)[0] == lang for _, t, lang in rows[40:])
    assert profiles.classify(None) == profiles.classify("") == profiles.classify("12 %% 3") == ("und", 0.0)
    assert language_id.learn_profiles(table.limit(0)).classify("the")[0] == "und"


def test_every_document_counts_for_profiles_and_least_score(spark):
    # made up for the test: letters a and b fill the texts, and each text has a letter of its own
    own = [chr(0x4E00 + i) for i in range(3000)]
    rows = [(i, f"{c} ab", "en") for i, c in enumerate(own)] + [(9000, "ba", "de"), (9001, None, "de"), (9002, "c", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    profiles = language_id.learn_profiles(table, size=4000)
    assert set(map(ord, own)) <= set(profiles.grams.tolist())
    profiles = language_id.learn_profiles(table)
    scores = {lang: [profiles.classify(t)[1] for _, t, known in rows if t and known == lang] for lang in ("en", "de")}
    weights = [(s, 1 / len(of)) for of in scores.values() for s in of]
    middle = language_id.least_score(profiles, table) / language_id.NEAR_ENOUGH
    assert sum(w for s, w in weights if s < middle - 1e-4) <= 1 + 1e-6
    assert sum(w for s, w in weights if s > middle + 1e-4) <= 1 + 1e-6
    assert language_id.least_score(profiles, table.limit(0)) == 0.0


def test_toxicity_of_unseen_texts_and_spellings():
    rng = random.Random(4)
    clean = [sentence(rng, 40) for _ in range(160)]
    toxic = [f"{t} you {rng.choice(['numbskull', 'blockhead'])} {sentence(rng, 20)}" for t in clean[:80]]
    model = toxicity.fit(clean[80:140] + toxic[:60], np.repeat([0, 1], 60))
    assert np.mean([model.score(t) >= 0.5 for t in toxic[60:]]) > 0.9
    assert np.mean([model.score(t) < 0.5 for t in clean[140:]]) > 0.9
    assert model.words("numbskulls")[0] > model.words("mountain")[0]
    assert 0 <= model.score(None) == model.score("") < 0.5


def test_url_rules_come_before_the_learned_judgement(spark):
    urls = ["http://A.example.net/en/1", "http://x.example.net/de", "ftp://example.com/de/?q", "https://m.free-bets.example.org/en/7",
            "https://tidings.example.org/en/7", None, "no address", "http://example.net?x/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block"}
    model = url_filter.learn_addresses(url_filter.labelled_addresses(spark))
    rows = url_filter.judge_pages(pages, rules, model).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, None]
    assert [r["verdict"] for r in rows][:5] == ["allow", "block", "block", "block", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[7]["host"], rows[5]["host"]) == ("a.example.net", "/en/1", "example.net", "")
