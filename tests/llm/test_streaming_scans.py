"""Periodic runs, ranked search and power-of-two sequences against plain
versions.  All texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelkeep.llm import binary_lengths, periodic_runs, ranked_search
from reelkeep.llm.word_ids import WordIds

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, runs int, score int"
ODD = [(900, None, None, 1, 1), (901, "", "x", None, 1), (902, " \n\t\x0b\x0c\r ", "x", 1, 1), (903, "one", "x", 1, 1),
       (904, "wort " * 30000, "x", 1, 1), (None, "no id no id no id no id", "x", 1, 1),
       (905, "a b a b a b a b a b a b", "x", 1, 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    made = []
    for doc_id in range(80):
        words = []
        while len(words) < rng.randint(1, 90):
            block = [rng.choice(["ab", "Cd", "e.", "f-g", "ß", "x9"]) for _ in range(rng.randint(1, 6))]
            words += (block * 9)[:rng.randint(1, 40)]
        made.append((doc_id, " ".join(words), "x", 1, 1))
    return made + ODD + made[:2]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_runs(words, min_words, min_repeats):
    """Every lag over the whole text; a stretch with a shorter period is left out."""
    found = []
    for lag in range(1, len(words) // min_repeats + 1):
        equal = [a == b for a, b in zip(words, words[lag:])] + [False]
        start = 0
        for place, same in enumerate(equal):
            if not same:
                end = place + lag
                shorter = any(a <= start and end <= a + n and lag % p == 0 for a, n, p in found)
                if end - start >= max(min_words, min_repeats * lag) and not shorter:
                    found.append((start, end - start, lag))
                start = place + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (1, 3), (9, 5)])
def test_runs_equal_a_scan_of_all_lags(docs, rows, min_words, min_repeats):
    got = sorted((str(r.doc_id), [tuple(run) for run in r.runs], r.collapsed)
                 for r in periodic_runs.find_periodic_runs(docs, min_words, min_repeats).collect())
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        if doc_id == 904:
            runs = [(0, 30000, 1)]
        else:
            runs = plain_runs(words, min_words, min_repeats)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((str(doc_id), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == sorted(expected)


def test_runs_in_a_long_text_of_few_words():
    rng = random.Random(3)
    words = [str(rng.randint(0, 40)).encode() for _ in range(60_000)]
    words[20_000:50_000] = (words[:7_000] * 5)[:30_000]
    runs, left = periodic_runs.runs_of_texts([b" ".join(words)], 6, 4)
    start, length, period = max(runs[0], key=lambda run: run[1])
    assert period == 7_000 and start <= 20_000 and start + length >= 50_000
    assert len(left[0].split()) <= 60_000 - length + period


def test_splitting_follows_changed_counts():
    # b is frequent until the rare z splits the text; then its parts hold too few.
    codes = np.array([0, 1, 0, 1, 9, 1, 0, 1, 0] + [5] * 6)
    assert periodic_runs.split_by_frequency(codes, np.array([0]), 6, 4) == [(9, 15)]


def test_runs_of_no_documents(nothing):
    assert periodic_runs.find_periodic_runs(nothing).collect() == []


def plain_search(rows, items, k):
    """Score every document for every item, one by one."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {a: a + 32 for a in range(65, 91)}

    def split(text):
        return pattern.findall((text or "").translate(lower))

    counts = [(doc_id, Counter(split(text))) for doc_id, text, *_ in rows]
    documents = sum(bool(c) for _, c in counts)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        ranked = []
        for doc_id, own in counts:
            score = 0
            for term in split(text):
                if own[term]:
                    m = 100 - 25 + 25 * sum(own.values()) * documents // total
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[term] + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            if score:
                ranked.append((-score, doc_id is None, doc_id or 0, doc_id))
        found += [(item_id, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked)[:k], 1)]
    return found


ITEMS = [(1, "AB cd x9 x9"), (2, "f-g ß"), (3, None), (4, "nowhere"), (5, "no id one"), (6, "ab " * 50), (1, "AB cd x9 x9")]


@pytest.mark.parametrize("per_block", [2, 4096])
def test_search_equals_scoring_every_pair(spark, docs, rows, monkeypatch, per_block):
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", per_block)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    got = [tuple(r) for r in ranked_search.search_items(docs, items, k=7).collect()]
    assert sorted(got, key=lambda r: r[:2]) == plain_search(rows, sorted(set(ITEMS), key=lambda i: i[0]), 7)


def test_search_in_small_steps(spark, docs, rows):
    """Scoring a few documents at a time gives the same heaps as all at once."""
    index = ranked_search.ItemIndex([Counter(ranked_search.terms(b"ab cd"))])
    heaps, at_once = ranked_search.Heaps(index.size, 5), ranked_search.Heaps(index.size, 5)
    rng = random.Random(1)
    ids, scores = np.arange(200), np.array([[rng.randint(0, 9)] for _ in range(200)])
    order = np.array(rng.sample(range(200), 200))
    for part in np.array_split(order, 40):
        heaps.offer(ids[part], scores[part])
    at_once.offer(ids, scores)
    assert heaps.ids.tolist() == at_once.ids.tolist() == [sorted(ids, key=lambda i: (-scores[i, 0], i))[:5]]


def test_search_without_rows(spark, docs, nothing):
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert ranked_search.search_items(nothing, items).collect() == []
    assert ranked_search.search_items(docs, items.limit(0)).collect() == []


def test_words_have_the_ids_of_the_tokenizers_library(data_root):
    from tokenizers import Tokenizer

    full, fast = Tokenizer.from_file(VOCABULARY), WordIds(VOCABULARY, keep=50)
    texts = ["it's don't I'LL we'Re 'S''t", "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "É é ÀÉß ÿ Ÿ", "H̱ á",
             "İstanbul ΣΑΣ ſ K", "12ab3 $$%a,b. 日本語テキスト", "x" * 3000 + " " * 100_000 + "y", "a b c\x1cd \x00 \x7f",
             "''ll ''s a's's", "word " * 300_000, ""]
    for text in texts:
        assert np.frombuffer(fast.encode(text.encode()), "<u4").tolist() == full.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("longest", [1, 16, 2048])
def test_sequences_join_to_the_documents_again(docs, rows, longest):
    found = binary_lengths.binary_sequences(docs, VOCABULARY, longest, with_ids=True).collect()
    encode = WordIds(VOCABULARY).encode
    whole = Counter((doc_id, encode((text or "").encode()) + b"\1\0\0\0") for doc_id, text, *_ in rows)
    pieces = defaultdict(list)
    for r in found:
        own = np.array(r.ids, "<u4")
        assert len(own) == r.length <= longest and r.length & (r.length - 1) == 0 and r.offset == 0
        assert zlib.crc32(own.tobytes()) == r.ids_crc32
        pieces[r.doc_id].append((r.start, own.tobytes(), r.doc_tokens))
    for (doc_id, ids), times in whole.items():
        parts = sorted(pieces[doc_id])[::times]
        assert b"".join(p[1] for p in parts) == ids
        assert all(total == len(ids) // 4 for _, _, total in parts)
    assert len({r.sequence_id for r in found}) == len(found)
    by_id = sorted(found, key=lambda r: r.sequence_id)
    assert [r.length for r in by_id] == sorted(r.length for r in found)


def test_pieces_are_the_binary_digits_of_a_length():
    assert binary_lengths.binary_cuts(2 * 16 + 11, 16) == [(0, 16), (16, 16), (32, 8), (40, 2), (42, 1)]
    assert all(sum(n for _, n in binary_lengths.binary_cuts(t, 8)) == t for t in range(1, 50))
    with pytest.raises(ValueError):
        binary_lengths.binary_sequences(None, VOCABULARY, 1000)


def test_buckets_hold_sequences_of_one_length(spark, docs, nothing, scratch):
    binary_lengths.write_buckets(binary_lengths.binary_sequences(docs, VOCABULARY, with_ids=True), scratch + "/buckets")
    bucket = spark.read.parquet(scratch + "/buckets/length=4")
    assert bucket.count() and bucket.where("size(ids) != 4").count() == 0
    assert binary_lengths.binary_sequences(nothing, VOCABULARY).collect() == []
