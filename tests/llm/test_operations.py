"""Operations over training data against brute force, exact round trips and held-out accuracy.

Every table here is made up by the test. Each operation also gets nulls, empty texts, repeated
rows, an empty table and extra columns whose names it uses itself.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from arenaflow.llm import decontamination, html_text, near_duplicates, neighbours, packing, quality, repeats, sharding, token_counts, toxicity
from arenaflow.llm.texts import stored

DOCUMENTS = "doc_id long, text string, lang string, score double, bucket string"
COMMON = "the of and to in is that for it with".split()


def word(rng):
    return "".join(rng.choice("abcdefghijklmnoprstuvwé") for _ in range(rng.randint(2, 8)))


def prose(rng, n):
    return " ".join(rng.choice(COMMON) if rng.random() < 0.4 else word(rng) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    out = [prose(rng, rng.randint(1, 400)) for _ in range(50)]
    words = out[0].split() + prose(rng, 300).split()
    out.append(" ".join(words))
    for _ in range(25):  # near copies, some of which are linked only through others
        words = words[:]
        words[rng.randrange(len(words))] = word(rng)
        out.append(" ".join(words))
    out += [out[3], out[3], out[4].upper(), "x " * 300, "abc " * 9, "a b c", "a b c", "", None, "   ", "<|endoftext|>a  b \n c\n\n  d's I'll 12 ...", "é" * 400]
    out.append(out[60][:700] + " between " + out[61][-700:])
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, 0.5, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_match_all_pairs(spark, documents, texts, words):
    sets = [shingles(t, words) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if a and 100 * len(a & b) >= 80 * len(a | b)]
    group = list(range(len(sets)))
    for _ in sets:
        for i, j in links:
            group[i] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(spark, documents, words).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_blocks_of_a_bucket_cover_all_pairs(spark, documents, monkeypatch):
    whole = sorted(map(tuple, near_duplicates.near_duplicates(spark, documents, 4).collect()))
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    assert sorted(map(tuple, near_duplicates.near_duplicates(spark, documents, 4).collect())) == whole


def test_groups_hold_every_pair_that_may_still_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    component = {m: 0 if m < 11 else m // 2 for m in range(20)}  # a large component, pairs and a single one
    rows = spark.createDataFrame([(1, m, c) for m, c in component.items()] + [(2, 0, 0), (2, 1, 0)], "bucket long, member long, component long")
    groups = {}
    for r in near_duplicates.open_groups(rows).collect():
        groups.setdefault((r.bucket, r.one, r.two), []).append(r.member)
    assert {g[0] for g in groups} == {1}  # the second bucket is all joined
    met = {(a, b) for g in groups.values() for a in g for b in g}
    assert all((a, b) in met for a in component for b in component if a != b and (component[a], component[b]) != (0, 0))


def test_work_grows_with_the_size_of_a_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 10)

    def compared(n):
        """Sets sent to comparisons for a bucket of ``n`` near copies, three of which the first wave left out."""
        bucket = spark.range(n).selectExpr("1L AS bucket", "id AS member", "0L AS least", f"{n}L AS size", "if(id < 3, id, 3L) AS component")
        return near_duplicates.first_groups(bucket).count() + near_duplicates.open_groups(bucket).count()

    assert compared(2000) < 2.1 * compared(1000)


@pytest.mark.parametrize("crowded", [4000, 1])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings_match_brute_force(spark, documents, texts, keep_first, crowded):
    data, places = [(t or "").encode() for t in texts], {}
    for i, t in enumerate(data):
        for s in range(len(t) - 199):
            places.setdefault(t[s : s + 200], []).append((i, s))
    covered = [np.zeros(len(t), bool) for t in data]
    for found in places.values():
        for i, s in found if len(found) > 1 else ():
            covered[i][s : s + 200] = True
    spans = repeats.repeated_spans(spark, documents, 200, keep_first, crowded)
    got = {r.doc_id: r for r in repeats.digests(spans).collect()}
    assert len(got) == len(texts)
    if not keep_first:
        for i, (t, c) in enumerate(zip(data, covered)):
            left = bytes(np.frombuffer(t, np.uint8)[~c])
            runs = int((c & ~np.r_[False, c[:-1]]).sum()) if len(c) else 0
            assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(t), int(c.sum()), runs, hashlib.sha256(left).hexdigest())
    else:  # less is removed, and of two equal texts one stays
        assert 0 < sum(r.n_removed for r in got.values()) < sum(int(c.sum()) for c in covered)
        assert sorted(got[i].n_removed > 0 for i in (3, 76, 77)) in ([False, True, True], [True, True, True])


def test_text_without_repeats_keeps_characters_whole(spark, documents, texts):
    left = repeats.without_repeats(spark, documents)
    assert left.columns == documents.columns and left.count() == len(texts)
    again = repeats.digests(repeats.repeated_spans(spark, left, 200, False)).agg(F.sum("n_removed")).first()[0]
    assert again <= 800  # only strings that the removal itself brought together


def test_packing_is_an_exact_round_trip(spark, documents, texts):
    from tokenizers import Tokenizer

    coding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = {i: [*coding.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = packing.pack_documents(spark, documents, capacity=64).collect()
    built = {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(built.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 64
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        built[r.doc_id] += r.ids
    assert built == want
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64 and sum(filled.values()) > 0.9 * 64 * len(filled)


def test_toxicity_learns_from_every_labelled_text(spark):
    # Made-up words: each toxic text has a word that only two others share, so that a sample would miss most of them.
    rows = [(i, f"plain words of text {'bad' if i % 2 else 'good'}{i // 2 % 2000}", "en") for i in range(12_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = toxicity.fit(table, table.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    words = [toxicity.word_rows(np.frombuffer(f"bad{k}".encode(), np.uint8), np.array([0, len(f"bad{k}")]))[0][0] for k in range(2000)]
    assert (model.words[words] != 0).any(1).mean() > 0.98


def test_toxicity_shuffles_only_labelled_texts_and_keeps_parts_together(spark):
    texts = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("en").alias("lang"))
    texts = texts.unionByName(spark.createDataFrame([(None, "no id", "en"), (4, "text 4", "en")], "doc_id long, text string, lang string"))
    known = spark.range(0, 6000, 4).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic"))
    assert 1251 <= toxicity.maybe_labelled(texts, known).count() <= 1260
    for limit in ("-1", "10m"):  # whether the labels are shuffled or broadcast
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        try:
            rows = stored(spark, toxicity.labelled_words(texts, known, parts=7), "test-words").toPandas()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert sorted(rows.doc_id) == sorted([*range(0, 5000, 4), 4])
        assert rows.part.nunique() == 7 and rows.groupby("doc_id").part.nunique().max() == 1
    batches = pa.Table.from_pydict({"part": [3, 3, 3, 5, 5, 1], "x": range(6)}).to_batches(max_chunksize=2)
    assert [t.column("x").to_pylist() for t in toxicity._parts(iter(batches))] == [[0, 1, 2], [3, 4], [5]]


def test_training_takes_memory_for_the_words_of_its_part_alone():
    texts = [[5, 70000, 9], [], [5, 1 << 19]]
    rows = pa.table({"doc_id": [1, 2, 3], "toxic": [1, 0, 0], "words": pa.array(texts, pa.list_(pa.int32()))})
    counts = np.zeros((2, 1 << toxicity.HASH_BITS))
    counts[:, [5, 9, 70000, 1 << 19]] = 1
    state = toxicity.packed(toxicity.untrained(counts, np.array([2.0, 1.0])))
    known = toxicity.sparse(state)
    tracemalloc.start()
    got = toxicity._change(rows, known, len(state), 1 / 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4e6  # the embedding table has 32 MB
    whole = toxicity.packed(toxicity.train(toxicity.unpacked(state), [np.array(t, int) for t in texts], np.array([1.0, 0, 0]), 1 / 3)) - state
    at = np.flatnonzero(whole.any(1))
    assert got.column("row").to_pylist() == at.tolist()
    assert np.array_equal(np.stack([got.column(f"c{k}").to_numpy() for k in range(toxicity.DIMENSIONS)], 1), whole[at].astype(float) * 3)
    empty = rows.slice(1, 1)
    assert toxicity._change(empty, known, len(state), 1 / 3).num_rows > 0


def test_pieces_are_placed_without_moving_their_ids(spark, documents):
    plan = packing.pack_documents(spark, documents, capacity=64)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan and "ids" in plan


def test_hashing_takes_little_memory_for_long_batches(texts):
    text = " ".join(t or "" for t in texts)
    batch = pa.RecordBatch.from_pydict({"row_key": list(range(400)), "text": [text[:20_000]] * 400})  # 8 MB
    tracemalloc.start()
    assert sum(len(b) for b in repeats._stretches([batch], 200)) > 400
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_token_counts_match_the_tokenizer(spark, documents, texts):
    from tokenizers import Tokenizer

    coding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(documents, limit=100).collect()}
    counts = [len(coding.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got == {i: (len((t or "").encode()), n, n > 100) for i, (t, n) in enumerate(zip(texts, counts))}


def test_shards_fit_and_split_no_further_than_needed(spark, documents, texts):
    rows = sharding.shard_documents(spark, documents, limit=3000).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes, members = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.n_bytes
        members[r.shard] = members.get(r.shard, 0) + 1
        assert len(r.shard) == r.depth
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    assert all(size <= 3000 or members[shard] == 1 for shard, size in sizes.items())
    for shard in sizes:
        assert not shard or sum(size for s, size in sizes.items() if s.startswith(shard[:-1])) > 3000


def test_main_text_leaves_out_all_but_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookieNotice">We use cookies</div><article><header><h1>Big &amp; small</h1></header><p>First <b>bold</b>
    line.<p>Short.<div class="share-buttons">Share</div><aside>Related</aside><form>Mail <input></form></article>
    <section id="comments"><article>I disagree</article></section><footer>&copy; now</footer><script>var x = "</p>";</script></body>"""
    assert html_text.main_text(page) == "Big & small\n\nFirst bold line.\n\nShort."
    assert [html_text.main_text(t) for t in (None, "", "<nav>menu</nav>", "plain", "<p>one<p>two <b")] == ["", "", "", "plain", "one\n\ntwo"]


STORY = ["Title", *[f"Paragraph {i} " + "tells the story at length " * 8 + "." for i in range(3)], "Short.", "One more paragraph " + "of the same story " * 9 + ".", "The end."]
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(12)) + "</ul>"


@pytest.mark.parametrize("wrapper", ["form", 'div class="content has-sidebar"', 'article class="post category-social"'])
def test_wrappers_around_the_article_are_kept(wrapper):
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{t}</p>" for t in STORY[1:])
    page = f'<body><nav>Menu</nav><{wrapper}>{story}<div class="sidebar">Aside</div></{wrapper.split()[0]}><form>Mail</form></body>'
    assert html_text.main_text(page) == "\n\n".join(STORY)


def test_clusters_are_the_article_of_a_page_without_one():
    story = f"<h1>{STORY[0]}</h1>" + "".join(f"<p>{t}</p>" for t in STORY[1:])
    assert html_text.main_text(f"<body><div>{LINKS}</div><div>{story}</div><div>{LINKS}</div></body>") == "\n\n".join(STORY)
    comments = '<div id="comments">' + "<p>A reader's view, which is made up for this test and long.</p>" * 90 + "</div>"
    assert html_text.main_text(f"<body><article>{story}</article>{comments}</body>") == "\n\n".join(STORY)


def test_text_of_an_article_is_never_lost():
    """The pages are made up for the test."""
    story = "".join(f"<p>{x}</p>" for x in STORY)
    talk = "<div>" + "".join(f"<p>Reader {i} says a lot about many other things, at length and with great patience.</p>" for i in range(40)) + "</div>"
    assert html_text.main_text(f"<body><article><h1>Title</h1><p>Short news.</p></article>{talk}</body>") == "Title\n\nShort news."
    short = [f"Yes {i}." for i in range(6)]
    parts = "".join(f"<p>{x}</p>" for x in short)
    assert html_text.main_text(f"<body><div>{LINKS}</div><div>{story}{parts}{story}</div></body>") == "\n\n".join([*STORY, *short, *STORY])
    study = '<div class="search-results-study"><p>What the study found.</p></div>'
    assert html_text.main_text(f"<body><article>{story}{study}</article></body>") == "\n\n".join([*STORY, "What the study found."])


def test_neighbours_reach_most_of_the_nearest(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((3000, 16))
    x[5:400] = x[5]  # a large group of equal vectors, and ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(3000, None, 1), (3100, [0.0] * 16, 1), (3200, [float("nan")] * 16, 1), (3300, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, bucket int")
    got = {}
    for r in neighbours.search(spark, table).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    assert sorted(got) == list(range(0, 3000, 100))
    for q, found in got.items():
        distance = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), distance)) if i != q][:10]
        assert sorted(found) == list(range(1, 11)) and all(abs(s - distance[i]) < 1e-12 for i, s in found.values())
        hits += len(set(best) & {i for i, _ in found.values()})
    assert hits >= 270
    few = neighbours.search(spark, table.where("vec_id < 3")).collect()
    assert sorted((r["rank"], r.query_id) for r in few) == [(1, 0), (2, 0)]
    assert neighbours.search(spark, table.where("vec_id < 0")).count() == 0


def test_leaks_are_found_word_for_word_and_paraphrased(spark):
    rng = random.Random(9)
    items = [prose(rng, n) for n in (15, 30, 60, 150, 5)]
    changed = items[2].split()
    for i in range(0, 45, 6):
        changed[i] = word(rng)
    docs = [prose(rng, 200) for _ in range(40)]
    docs += [f"{prose(rng, 90)} {t} {prose(rng, 70)}" for t in (*items, re.sub("[a-z]+", lambda m: m[0].upper(), items[1]), " ".join(changed))] + [None, ""]
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(spark, table, benchmark).collect()}
    assert got == {(40, 0), (41, 1), (42, 2), (43, 3), (44, 4), (45, 1), (46, 2)}


def test_repeated_vectors_take_no_places(spark):
    x = np.random.default_rng(4).standard_normal((400, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    nearest = int(np.argsort(((x - x[0]) ** 2).sum(1))[1])
    schema = "vec_id long, embedding array<double>"
    once = neighbours.search(spark, spark.createDataFrame(rows, schema)).collect()
    repeated = spark.createDataFrame(rows * 2 + [rows[nearest]] * 11 + [(nearest, [0.5])], schema)
    assert sorted(map(tuple, neighbours.search(spark, repeated).collect())) == sorted(map(tuple, once))


def leaks_of(spark, docs, items):
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.leaked_items(spark, table, benchmark).collect()}


def with_change(rng, text):
    words = text.split()
    words[len(words) // 2] = word(rng) + "zz"
    return " ".join(words)


def test_leaks_are_found_with_many_items(spark):
    rng = random.Random(10)
    items = [prose(rng, 30) for _ in range(400)]
    docs = [f"{prose(rng, 60)} {with_change(rng, t)} {prose(rng, 60)}" for t in items]
    assert leaks_of(spark, docs, items) == {(i, i) for i in range(400)}


def test_paraphrases_are_found_by_the_surroundings_of_their_words(spark, monkeypatch):
    """Two made-up words stand for each of a topic's ideas, and the paraphrases take the other one."""
    rng = random.Random(13)
    common = [word(rng) + "q" for _ in range(60)]
    topics = [[(word(rng) + f"a{t}x{i}", word(rng) + f"b{t}x{i}") for i in range(30)] for t in range(30)]
    other = {a: b for topic in topics for pair in topic for a, b in (pair, pair[::-1])}

    def written_about(topic, n):
        return [rng.choice(common) if rng.random() < 0.5 else rng.choice(rng.choice(topic)) for _ in range(n)]

    items = [written_about(rng.choice(topics), rng.randint(20, 60)) for _ in range(150)]
    docs = [" ".join(w for _ in range(4) for w in written_about(rng.choice(topics), 50)) for _ in range(1500)]
    want = set()
    for i, item in enumerate(items):
        answer = len(item) - max(3, len(item) // 5)
        changed = [other[w] if n < answer and w in other and rng.random() < 0.8 else w for n, w in enumerate(item)]
        one, two = decontamination.read_items([(0, " ".join(item)), (1, " ".join(changed))]).words
        if decontamination.judged(one, two)[0]:
            want.add((len(docs), i))
        docs.append(" ".join(written_about(rng.choice(topics), 80) + changed + written_about(rng.choice(topics), 80)))
    texts = [" ".join(item) for item in items]
    assert len(want) > 100 and len(leaks_of(spark, docs, texts) & want) >= 0.9 * len(want)
    found = decontamination.latent_space

    def without_corpus(*args):
        space = found(*args)
        space.basis[:] = 0
        return space

    monkeypatch.setattr(decontamination, "latent_space", without_corpus)
    assert len(leaks_of(spark, docs, texts) & want) < 0.8 * len(want)


def test_ten_thousand_items_take_two_passes(spark, monkeypatch):
    rng = random.Random(14)
    items = [" ".join(f"w{rng.randrange(9999)}" for _ in range(25)) for _ in range(9000)]
    spaces, latent_space = [], decontamination.latent_space  # one pass builds the space, one searches in it
    monkeypatch.setattr(decontamination, "latent_space", lambda *a: spaces.append(1) or latent_space(*a))
    docs = [f"{prose(rng, 40)} {items[i]} {prose(rng, 40)}" for i in range(0, 9000, 300)]
    assert leaks_of(spark, docs, items) == {(d, 300 * d) for d in range(30)}
    assert len(spaces) == 1


def test_sums_of_groups():
    rng = np.random.default_rng(3)
    table = np.r_[rng.standard_normal((50, 3)), np.zeros((1, 3))]
    counts = np.array([1, 0, 4, 5, 70, 1, 0])
    index = rng.integers(0, 50, counts.sum())
    want = [table[part].sum(0) for part in np.split(index, np.cumsum(counts)[:-1])]
    assert np.allclose(decontamination.grouped_sums(table, index, counts), want)


def test_widely_spread_and_long_items_are_found(spark):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (30, 1000, 3, 12)]
    docs, want = [], set()
    for d in range(300):
        text = prose(rng, 150)
        if d % 3 == 0:
            text = f"{text} {with_change(rng, items[0]) if d % 2 else items[0]} {prose(rng, 90)}"
            want.add((d, 0))
        for i in (1, 2, 3):
            if d % 30 == i:
                text = f"{text} {with_change(rng, items[i]) if i == 1 else items[i]} {prose(rng, 90)}"
                want.add((d, i))
        docs.append(text)
    assert leaks_of(spark, docs, items) == want


def test_classifiers_hold_on_unseen_texts(spark):
    rng = random.Random(2)
    insults = ["grumblefink", "snotwaffle", "dunderclod"]  # invented words that stand for insults
    rows, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        text = prose(rng, rng.randint(20, 120)).split()
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, " ".join(text), "en"))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame([*rows, (600, None, None), (601, "", "xx")], "doc_id long, text string, lang string")
    known = spark.createDataFrame(labels[:450], "doc_id long, toxic int")
    model = toxicity.fit(table, known)
    got = {r.doc_id: r.score for r in toxicity.score_documents(table, model).collect()}
    assert len(got) == 602 and got[600] < 0.5 and got[601] < 0.5
    assert sum((got[i] >= 0.5) == (i % 3 == 0) for i in range(450, 600)) >= 142
    assert toxicity.without_toxic(table, toxicity.fit(table, known.where("toxic = 0"))).count() == 602


def test_quality_is_learned_without_labels(spark):
    rng = random.Random(3)
    good = [prose(rng, 80) + "." for _ in range(150)]
    bad = [" | ".join(word(rng) + "$$$" for _ in range(60)) for _ in range(25)] + [prose(rng, 60).upper().replace(" ", "!! ") for _ in range(25)]
    table = spark.createDataFrame([*enumerate(good + bad), (900, None), (901, "")], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in quality.score_documents(table, quality.fit(table)).collect()}
    assert sum(kept[i] for i in range(150)) >= 147 and sum(kept[i] for i in range(150, 200)) <= 3
    assert not kept[900] and not kept[901]


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    others = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert toxicity.score_documents(empty, toxicity.fit(empty, others)).collect() == []
    results = [
        near_duplicates.near_duplicates(spark, empty), repeats.without_repeats(spark, empty), packing.pack_documents(spark, empty), token_counts.count_tokens(empty),
        sharding.shard_documents(spark, empty), quality.score_documents(empty, quality.fit(empty)), toxicity.score_documents(empty, toxicity.fit(empty, labels)),
        decontamination.leaked_items(spark, empty, spark.createDataFrame([(1, "one two three")], "item_id long, text string")),
        html_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
