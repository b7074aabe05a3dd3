"""Training-data operators against brute force on small tables.

All texts and pages are made up for the tests."""

import functools
import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelkeep.llm import (context_trees, decontamination, licences, main_text, near_duplicates, nearest, packing,
                          repeats, sharding, stages, toxicity)
from reelkeep.llm.common import Steps

SCHEMA = "doc_id long, text string, lang string, source string, id string, row int"
ODD = [(900, None, None, None, "x", 1), (901, "", "en", "a", None, None), (902, " \n\t ", "en", None, "x", 1),
       (903, "one", "en", "a", "x", 1), (904, "wort " * 3000, "de", "a", "x", 1), (None, "no id", "en", "a", "x", 1)]


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefg") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [words(rng, rng.randint(3, 120)) for _ in range(60)]
    shared = words(rng, 60)
    texts += [texts[0], texts[1] + " end", words(rng, 20) + " " + shared, shared + " " + words(rng, 9), shared * 3]
    made = [(i, t, "en", f"s{i % 3}", "x", 1) for i, t in enumerate(texts)]
    return made + ODD + [made[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing(docs, rows, nothing):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, folder, with_ids=True).toPandas()
    pieces = {}
    for r in got.sort_values("piece").itertuples():
        pieces.setdefault(r.doc_id if r.doc_id == r.doc_id else None, []).append(r)
        assert r.length == len(r.ids) <= 1024
        assert r.ids_crc32 == zlib.crc32(np.asarray(r.ids, dtype="<u4").tobytes())
    for doc_id, text, *_ in rows[1:-1]:
        ids = [i for r in pieces[doc_id] for i in r.ids]
        assert ids == bpe.encode(text or "", add_special_tokens=False).ids + [2]
    placed = got.sort_values(["sequence_id", "offset"])
    assert (placed.offset == placed.groupby("sequence_id").length.cumsum() - placed.length).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.pack_documents(nothing, folder).count() == 0


def test_pipeline_ends_in_token_ids(spark, monkeypatch):
    monkeypatch.setattr(packing, "FRAME_BYTES", 8192)
    made = [(i, f"text {i} " * 40 * i) for i in range(60)]
    docs = spark.createDataFrame(made, "doc_id long, text string").coalesce(1)
    got = stages.pack(spark, docs, "").toPandas().sort_values(["doc_id", "piece"])
    bpe = packing.encoder(os.environ["TOKENIZER_DIR"])
    texts = got.groupby("doc_id").ids.agg(lambda pieces: bpe.decode([int(i) for p in pieces for i in p][:-1]))
    assert texts.to_dict() == dict(made)


def test_packing_plan_fills_sequences():
    plan, sequences = packing.packing_plan({600: 10, 424: 10, 300: 4, 724: 4}, 1024)
    assert sequences == 14 and len(plan) == 4


def test_shards(docs, rows, nothing):
    got = sharding.shard_documents(docs, 8).toPandas()
    counts = got.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(got) == len(rows) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["count"] == counts["nunique"]).all() and (counts["count"] == counts["max"] + 1).all()
    assert sharding.shard_documents(nothing, 8).count() == 0


def test_hilbert_neighbours_touch():
    axes = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    order = np.argsort(sharding.hilbert_index(list(axes), 3))
    assert (np.abs(np.diff(axes[:, order], axis=1)).sum(axis=0) == 1).all()


def test_near_duplicates(docs, rows, nothing):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, words=3, percent=85).where("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_near_duplicates_over_one_template(spark):
    """Pairs are alike, but too unlike the rest of their family, so that no centre links them."""
    rng = random.Random(8)
    made = []
    for pair in range(150):
        places = rng.sample(range(0, 400, 4), 13)
        for side in range(2):
            text = [f"t{i}" for i in range(400)]
            for at in places[:3]:
                text[at] = f"p{pair}x{at}"
            for at in places[3 + 5 * side:8 + 5 * side]:
                text[at] = f"s{side}p{pair}x{at}"
            made.append((2 * pair + side, " ".join(text)))
    sets = {i: {tuple(t.split()[j:j + 3]) for j in range(398)} for i, t in made}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    assert len(set(group.values())) == 150
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == group


def test_unlike_texts_over_one_template_are_not_paired(spark, monkeypatch):
    """They share buckets, yet the pairs to compare must not grow with the square of their number."""
    rng = random.Random(3)
    made = []
    for i in range(300):
        text = [f"t{j}" for j in range(200)]
        for at in rng.sample(range(0, 200, 4), 9):
            text[at] = f"own{i}x{at}"
        made.append((i, " ".join(text)))
    compared, store = {}, near_duplicates.Steps.store

    def counted(self, df, name, compression=None):
        out = store(self, df, name, compression)
        compared[name] = out.count()
        return out

    monkeypatch.setattr(near_duplicates.Steps, "store", counted)
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), words=3, percent=85)
    assert got.where("kept").count() == 300
    assert compared["candidates"] > 0 and compared["candidates"] + compared["open-pairs"] < 3000


def test_rare_shingles_find_every_alike_pair(spark):
    rng = random.Random(5)
    sets = {i: set(rng.sample(range(60), rng.randint(1, 50))) for i in range(120)}
    for i in range(120, 240):
        sets[i] = set(list(sets[i - 120])[rng.randint(0, 4):]) | {rng.randrange(60)}
    group = {i: i % 150 for i in sets}
    texts = spark.createDataFrame([(i, g, list(group.values()).count(g)) for i, g in group.items()], "id long, group long, size long")
    found = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "id long, found array<long>")
    for percent in (50, 85):
        rare = near_duplicates.rare_shingles(texts, found, percent)
        got = {tuple(r) for r in near_duplicates.open_pairs(rare, texts.selectExpr("id a", "id b"), percent).collect()}
        alike = {(a, b) for b in sets for a in range(b) if group[a] != group[b]
                 and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
        assert alike and alike <= got


def test_bands_follow_the_threshold():
    assert near_duplicates.bands_for(85) == (32, 8)
    for percent in range(20, 100):
        bands, rows = near_duplicates.bands_for(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= near_duplicates.MISSED


def test_repeats(docs, rows, nothing):
    seen, expected = set(), {}
    for doc_id, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        expected[doc_id] = bytes(c for c, g in zip(data, gone) if not g)
    got = repeats.cut_repeats(docs).where("doc_id is not null").collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == expected
    assert repeats.cut_repeats(nothing).count() == 0


def plain_tree_score(training, text, depth):
    """log10 probability of a text by context-tree weighting, written as the definition reads."""
    def decisions(data):
        data = [*data.encode().lower(), 255]
        for i, byte in enumerate(data):
            before = tuple(data[i - k] if i >= k else 0 for k in range(1, depth + 1))
            for k in range(8):
                yield before, (k, byte >> 8 - k), byte >> 7 - k & 1

    counts = {}
    for data in training:
        for before, place, bit in decisions(data):
            for size in range(depth + 1):
                counts.setdefault((place, before[:size]), [0, 0])[bit] += 1

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    children = {}
    for place, context in counts:
        if context:
            children.setdefault((place, context[:-1]), []).append((place, context))

    @functools.cache
    def mixed(node):
        if len(node[1]) == depth:
            return own(node)
        return np.logaddexp(own(node), sum(mixed(c) for c in children[node])) - math.log(2)

    def one(place, before, size=0):
        node = (place, before[:size])
        if node not in counts:
            return None if size else 0.5
        estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        longer = one(place, before, size + 1) if size < depth else None
        if longer is None:
            return estimate
        weight = math.exp(own(node) - math.log(2) - mixed(node))
        return weight * estimate + (1 - weight) * longer

    return sum(math.log10(p if bit else 1 - p) for before, place, bit in decisions(text) for p in [one(place, before)])


@pytest.mark.parametrize("depth", [2, 5])
def test_scores(docs, rows, nothing, depth):
    got = context_trees.score_texts(docs, docs["doc_id"] % 5 != 1, depth, unit_bytes=3000, most_keys=900).toPandas()
    assert len(got) == len(rows) and (got.score < 0).all() and (got.base_score < 0).all()
    training = [r[1] or "" for r in rows if r[0] is not None and r[0] % 5 != 1]
    known = Counter(w for t in training for w in [*t.lower().split(), None])
    scale = known.total() + 0.5 * (len(known) + 1)
    assert set(got.train_tokens) == {known.total()}
    found = got.set_index("doc_id")
    for doc_id in (1, 2, 6, 61, 900, 901, 902, 903):
        text = next(r[1] for r in rows if r[0] == doc_id) or ""
        tokens, row = [*text.lower().split(), None], found.loc[doc_id]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in known for w in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((known[w] + 0.5) / scale) for w in tokens))
        assert row.score == pytest.approx(plain_tree_score(tuple(training), text, depth), rel=1e-6)
    assert context_trees.score_texts(nothing, nothing["doc_id"] > 0).count() == 0


def test_scores_without_training(docs):
    got = context_trees.score_texts(docs, docs["doc_id"] < 0).toPandas()
    assert np.allclose(got.bits_per_byte, 8) and (got.n_known == 0).all()


def test_probabilities_after_a_context_add_up(spark):
    runs = context_trees.byte_runs(b"abracadabra\xff", 3).astype(np.int64)
    seen = Counter(int(r) for r in runs)
    after = [ord("r") << 24 | ord("a") << 16 | ord("b") << 8 | b for b in range(256)]
    table = spark.createDataFrame([(r, float(seen[r])) for r in {*seen, *after}], "run long, n double")
    found = {r["run"]: r["log10"] for r in context_trees.run_probabilities(table, Steps(spark), 3, task_rows=50).collect()}
    assert len(found) == len({*seen, *after}) and abs(sum(10 ** found[r] for r in after) - 1) < 1e-9


def test_toxicity(spark, docs, nothing):
    rng = random.Random(1)
    made = [(i, words(rng, 30) + (" vilify" * 3 if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    known = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    index = toxicity.learn_examples(known, known)
    new = spark.createDataFrame([(1, "abc vilify vilify"), (2, "abc def"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(new, index).collect()}
    assert got[1] > 0.9 and got[2] < 0.1 and got[3] < 0.1
    assert toxicity.score_toxicity(docs, toxicity.learn_examples(nothing, known)).where("toxicity > 0").count() == 0


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    index = toxicity.ExampleIndex({f"t{i}": 1 + i / 9 for i in range(12)}, 1.0)
    index.build([(i, i % 2, {f"t{rng.randrange(12)}": rng.randint(1, 5) for _ in range(3)}) for i in range(600)])
    query = index.vector(toxicity.Counter({"t3": 2, "t7": 1}))
    exact = index.cosines(query, np.ones(index.blocks, dtype=bool))
    assert np.allclose(index.nearest(query, 9)[1], np.sort(exact)[::-1][:9])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    data = [(i, [float(x) for x in rng.normal(size=6)]) for i in range(150)]
    data += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, data[3][1])]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    usable = {i: np.floor(np.float32(v).astype(float) * 256) for i, v in data if i < 200 or i == 203}
    expected = {(q, n + 1, i, -int(s)) for q in usable if q % 50 == 0 for n, (s, i) in
                enumerate(sorted((-(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5])}
    got = nearest.nearest_by_product(frame, frame["vec_id"] % 50 == 0, pivots=8)
    assert {tuple(r) for r in got.collect()} == expected
    assert nearest.nearest_by_product(frame.limit(0), frame["vec_id"] % 50 == 0).count() == 0


def test_leaks(spark, docs, rows, nothing):
    items = spark.createDataFrame([(1, rows[2][1] + " " + rows[5][1]), (2, None), (3, "one"), (4, rows[20][1])],
                                  "item_id long, text string")
    hidden = spark.createDataFrame([(50, "Well. " + rows[2][1] + " " + rows[5][1] + " So it goes.")], "doc_id long, text string")
    found = decontamination.find_leaks(docs.select("doc_id", "text").union(hidden), items)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} >= {(50, 1), (903, 3), (20, 4)}
    assert decontamination.find_leaks(nothing, items).count() == 0


def test_licences(spark, docs):
    texts = spark.createDataFrame([(1, "Copyright 2020 A. Person\nRELEASED under the MIT licence"), (2, "A b.\nLicensed under CC BY-NC 4.0"),
                                   (3, "licensed"), (4, None)], "doc_id long, text string")
    got = {(r["doc_id"], r["licence"], r["whole"]) for r in licences.find_licences(texts, licences.known_licences(spark)).collect()}
    assert got == {(1, "MIT", True), (2, "CC-BY-NC-4.0", False)}
    assert licences.find_licences(docs, licences.known_licences(spark)).count() == 0


def test_whole_licences(spark):
    """Licence documents as they are found in projects; the owners are made up."""
    read = lambda name: (licences.TEXTS / name).read_text("utf-8")
    header = read("headers/Apache-2.0.txt")
    made = [("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 A. Person\n\n" + read("texts/MIT.txt")),
            ("MIT", "(c) 2021 B. Person\n" + " ".join(read("texts/MIT.txt").split()).replace(" copyright", "\ncopyright")),
            ("BSD-3-Clause", "Copyright 2019, C. Person\nAll rights reserved.\n\n" + read("texts/BSD-3-Clause.txt")
             .replace("name of the copyright holder", "name of C. Person")),
            ("Apache-2.0", read("texts/Apache-2.0.txt").split("APPENDIX:")[0]),
            ("Apache-2.0", read("texts/Apache-2.0.txt")), ("GPL-3.0-only", read("texts/GPL-3.0-only.txt"))]
    inside = [("Apache-2.0", "# Copyright 2020 D. Person\n#\n" + "".join(f"# {x}\n" for x in header.splitlines()) + "\nimport os\n"),
              ("Apache-2.0", header + "\nimport os\n")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(made + inside)], "doc_id long, text string")
    got = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert {(r["doc_id"], r["licence"]) for r in got if r["whole"]} == {(i, k) for i, (k, _) in enumerate(made)}
    assert {(r["doc_id"], r["licence"]) for r in got} >= {(len(made) + i, k) for i, (k, _) in enumerate(inside)}


def test_main_text(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>'
            '<div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One<b> two\n three<p>Four</article><footer>F</footer>')
    pages = [(1, "http://a.example/1", page), (2, None, None), (3, "http://b.example/", "<p>Plain<br>text")]
    # Boxes without a telling name, found because they recur on the host.
    pages += [(10 + i, f"http://c.example/{i}", f"<div><p>Same box</p></div><div><p>Own text {i}</p></div>") for i in range(8)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\nOne two three\nFour", 2: "", 3: "Plain text"} | {10 + i: f"Own text {i}" for i in range(8)}


def test_names_inside_an_article(spark):
    page = ('<article><div class="entry-header"><h1>Title</h1></div><section id="related-work"><p>Others</p></section>'
            '<p class="social-policy">Pensions <span class="ad">Buy <span>now</span></span> rise</p>'
            '<div class="signup-box"><p>Join us</p></div><div class="comments"><p>First!</p></div></article>')
    cards = ('<article><p>See this</p></article><article><p>And that</p></article>'
             '<div><p>The text of this page is longer than its previews.</p></div>')
    made = spark.createDataFrame([(1, None, page, 1), (2, None, cards, 1), (2, None, cards, 1), (3, None, "<p>a</p>" * 50_000, 1)],
                                 "page_id long, url string, html string, row int")
    got = sorted((r["page_id"], r["text"]) for r in main_text.extract_main_text(made).collect())
    longer = (2, "The text of this page is longer than its previews.")
    assert got == [(1, "Title\nOthers\nPensions rise"), longer, longer, (3, "\n".join("a" * 50_000))]
    assert main_text.extract_main_text(made.limit(0)).count() == 0


def test_recurring_boxes_inside_articles(spark):
    """A box without a telling name goes if different articles hold it, not if versions of one article do."""
    box, own = "<div class='x1'><p>Read our app</p></div>", "<div><p>Own words</p></div>"
    made = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1><p>Yes.</p>{box}<p>Text {i}</p></article>") for i in range(6)]
    made += [(10 + i, f"http://a.example/v{i}", f"<article><h1>Same</h1>{own}<p>Version {i}</p></article>") for i in range(6)]
    # Many pages of the host without the box: their number does not protect it.
    made += [(100 + i, f"http://a.example/o{i}", f"<article><h1>Other {i}</h1></article>") for i in range(60)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert got == ({i: f"Title {i}\nYes.\nText {i}" for i in range(6)} | {100 + i: f"Other {i}" for i in range(60)}
                   | {10 + i: f"Same\nOwn words\nVersion {i}" for i in range(6)})


def test_near_duplicate_stage_keeps_every_text(spark, docs, rows):
    """Repeated ids, missing ids and clashing column names lose no text."""
    long = words(random.Random(9), 80)
    made = [(1, long, "a", 5), (1, "another text under the same id", "b", 5), (2, long + " tail", "c", 5), (None, "no id", "d", 5),
            (None, "no id", "e", 5), (3, None, "f", 5), (3, "", "g", 5)]
    table = spark.createDataFrame(made, "doc_id long, text string, _id string, key int").coalesce(1)
    kept = stages.keep_one_of_near_duplicates(spark, table, "")
    assert kept.columns == table.columns
    assert sorted(r["_id"] for r in kept.collect()) == ["a", "b", "d", "f", "g"]


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full, fast = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.encoder(folder)
    space = " " * 1500
    for text in ["a<|endoftext|> b", "<|endoftext|><|endoftext|>", "<|ENDOFTEXT|>", space, "x" + space, space + "x", "x" + space + "\n",
                 "x" + space + "\ny", "x\n\n" + "\t" * 2000 + "don't" + space + "é", "a" + "\x1c" * 1200 + "b", "　" * 1100 + "x", ""]:
        assert fast.encode(text) == full.encode(text, add_special_tokens=False).ids
        assert fast.decode(fast.encode(text)) == text
    assert len(fast.encode("x" + " " * 1_000_000 + "y")) > 2
