"""Corpus operators against small cases; all texts are made up for the tests."""

import io
import os
import random
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.llm import (
    decontamination, license_scan, near_duplicates, page_text, quality_rules, queries, repeated_passages, resharding,
    source_mix, token_records, toxicity,
)
from stockwise.llm.flow import Network

DOCUMENTS = "doc_id long, text string, source string"


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Missing, empty and repeated rows, a long text, and columns whose names the operators use themselves."""
    rows = [(1, prose(1, 80), "a"), (1, prose(1, 80), "a"), (2, None, None), (3, "", "b"), (None, "one word", "b"),
            (4, prose(2, 30_000), "a"), (5, "###\n\n|||", "c"), (None, None, "c")]
    return spark.createDataFrame(rows, DOCUMENTS).withColumns({"shard": F.lit(7), "size": F.lit("x"), "n": F.lit(1),
                                                                   "near_text_id": F.lit(0), "text_id": F.lit("y")})


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_flow_takes_the_cheap_arcs_first():
    net = Network()
    cheap, dear = net.add("s", "t", 3, 1), net.add("s", "m", 5, 2)
    net.add("m", "t", 4)
    net.solve("s", "t")
    assert (net.flow(cheap), net.flow(dear)) == (3, 4)


def test_severity_grows_with_toxic_words(spark, none):
    rows = [(i, prose(i, 60, 300) + " vile nasty" * (i % 4), "a") for i in range(400)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    labels = documents.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("toxic"))
    model = toxicity.fit_severity(documents.where("doc_id < 300"), labels)
    held_out = documents.where("doc_id >= 300").select("doc_id", toxicity.severity(F.col("text"), model).alias("s"))
    by_grade = {}
    for r in held_out.collect():
        by_grade.setdefault(r.doc_id % 4, []).append(r.s.expected_severity)
        assert (r.s.toxic_probability >= 0.5) == (r.doc_id % 4 > 0)
    means = [np.mean(by_grade[k]) for k in range(4)]
    assert means[0] < means[1] <= means[2] <= means[3]
    unlabelled = toxicity.fit_severity(none, labels)
    assert documents.where(toxicity.rejected(F.col("text"), unlabelled)).isEmpty()


def test_mix_meets_targets_and_repeats_at_most_thrice(spark, odd, none):
    rows = [(i, prose(i, 20), "big" if i % 10 else "small") for i in range(2000)]
    mix = source_mix.mix_sources(spark.createDataFrame(rows, DOCUMENTS), F.array("source"), {"big": 1, "small": 1})
    taken = {r.source: r.n for r in mix.documents.groupBy("source").agg(
        F.sum(F.col("mix_size") * F.col("mix_passes")).alias("n")).collect()}
    targets = {r.source: r.target for r in mix.sources.collect()}
    assert targets == {"small": 12_000.0, "big": 28_000.0}
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)
    assert mix.documents.agg(F.max("mix_passes")).first()[0] == 3
    assert source_mix.mix_sources(odd, F.array("source")).documents.count() == odd.count()
    assert source_mix.mix_sources(none, F.array("source")).documents.isEmpty()


def test_overlapping_sources_share_their_documents():
    taken = source_mix.route({("a",): 100, ("a", "b"): 100}, {"a": 100, "b": 100})
    assert taken == {("a",): 100, ("a", "b"): 100}


def test_notices_are_found_as_by_comparing_every_line(spark, odd, none):
    notice = next(iter(license_scan.NOTICES)).split()
    chosen = random.Random(5)
    lines = [" ".join(chosen.sample(notice, k)) + " extra" for k in range(len(notice) - 12, len(notice))]
    documents = spark.createDataFrame([(i, f"start\n{x}", "a") for i, x in enumerate(lines)], DOCUMENTS)
    found = documents.select("doc_id", license_scan.scan_licenses(documents, F.col("text"), phrases={}).alias("s"))
    words = {w for w in license_scan.folded_words(" ".join(notice).encode())}
    for r in found.collect():
        shared = words & set(license_scan.folded_words(lines[r.doc_id].encode()))
        assert bool(r.s.blocks) == (len(shared) >= 0.8 * len(words))
    for table in (odd, none):
        assert table.select(license_scan.scan_licenses(table, F.col("text"))).count() == table.count()


def test_wrapped_notices_are_found(spark):
    rows = []
    for i, notice in enumerate(license_scan.NOTICES):
        wrapped = "\n".join(f" * {x}" for x in textwrap.wrap(f"{notice}. {prose(i, 30)}", 75))
        rows.append((i, f"{prose(i, 40)}\n\n{wrapped}\n{notice}\n{wrapped}", "a"))
    rows.append((99, "\n".join(f"{w} {prose(1, 12)}" for w in next(iter(license_scan.NOTICES)).split()), "a"))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = documents.select("doc_id", license_scan.scan_licenses(documents, F.col("text"), phrases={}).alias("s"))
    for r in found.collect():
        if r.doc_id == 99:  # the words stand too far apart
            assert r.s.blocks == []
            continue
        notice, label = list(license_scan.NOTICES.items())[r.doc_id]
        lines = rows[r.doc_id][1].split("\n")
        second = lines.index(notice)
        own = [b for b, x in zip(r.s.blocks, r.s.block_labels) if x == label]
        assert own == [2, second, second + 1]


def test_quality_never_rises_with_symbols(spark, odd, none):
    rng = np.random.default_rng(3)
    x = rng.random((800, 2))
    good = (x[:, 0] < 0.5) ^ (rng.random(800) < 0.1)
    forest = quality_rules.fit_forest(x, good, np.array([-1, 0]))
    grid = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.3)])
    scores = forest.score(grid)
    assert (np.diff(scores) <= 1e-12).all() and scores[0] > 0 > scores[-1]
    kept = odd.select(quality_rules.quality(F.col("text"), None).alias("q")).collect()
    assert [r.q.n_words for r in kept] == [80, 80, 0, 0, 2, 30_000, 2, 0]
    assert none.select(quality_rules.quality(F.col("text"), None)).isEmpty()


def test_token_records_round_trip(spark, odd, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = token_records.write_records(odd, path, 1)
    index = token_records.with_global_start(token_records.offset_index(spark, folder)).orderBy("start").collect()
    tokenizer = token_records.Encoder(path).tokenizer
    texts = {(r.doc_id, r.text or "") for r in odd.collect()}
    assert len(index) == odd.count() and [r.doc_id for r in index] == [None, None, 1, 1, 2, 3, 4, 5]
    place = 0
    for r in index:
        with open(r.file.removeprefix("file:"), "rb") as file:
            doc_id, ids = token_records.read_record(file, r.offset, r.length)
        assert (doc_id, r.start) == (r.doc_id, place) and len(ids) == r.n_tokens
        assert any(list(ids) == tokenizer.encode(t, add_special_tokens=False).ids + [1] for d, t in texts if d == doc_id)
        place += len(ids)
    damaged = bytearray(token_records.framed(b"x" * 20) + b"\n")
    damaged[15] ^= 1
    with pytest.raises(ValueError):
        token_records.read_record(io.BytesIO(damaged), 0, len(damaged))
    assert token_records.offset_index(spark, token_records.write_records(none, path, 1)).isEmpty()


def test_benchmark_windows_are_found_exactly(spark, odd, none):
    item = prose(9, 25, 6).split()  # few different words, so that terms repeat
    texts = [prose(i, 300, 6) for i in range(30)] + [" ".join(["x", *item[3:13], "y"]), " ".join(item[:9])]
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "W1 w2"), (3, None), (4, "")], "item_id long, text string")
    found = decontamination.contamination(documents, decontamination.phrase_matches(documents, items))
    found = {r.doc_id: (r.n_hit, list(r["items"])) for r in found.collect()}
    windows = {tuple(item[i:i + 10]): "1" for i in range(16)} | {("w1", "w2"): "2"}
    for i, text in enumerate(texts):
        words, hit, which = text.split(), set(), set()
        for n in (2, 10):
            for k in range(len(words) - n + 1):
                if label := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    which.add(label)
        assert found.get(i, (0, [])) == (len(hit), sorted(which))
    assert decontamination.without_contaminated(odd, items).count() == odd.count()
    assert decontamination.without_contaminated(none, items).isEmpty()
    assert decontamination.without_contaminated(odd, items.limit(0)).count() == odd.count()
    near = spark.createDataFrame([(1, "rare b c d unusual"), (2, "rare " + "b " * 40 + "unusual")], "doc_id long, text string")
    pair = spark.createDataFrame([(7, "rare unusual")], "item_id long, text string")
    assert [r.doc_id for r in decontamination.proximity_matches(near, pair).collect()] == [1]


def test_repeated_passages_match_all_windows(spark, odd, none):
    passage = prose(50, 70)
    texts = [prose(i, 120) for i in range(20)] + [f"{prose(60 + i, i)} {passage} {prose(80 + i, 40)}" for i in range(5)]
    texts += [f"{prose(99, 30)} {' '.join(passage.split()[:45])} {prose(98, 30)}"]
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    spans = {r.doc_id: (r.first_word, r.end_word) for r in repeated_passages.repeated_passages(documents).collect()}
    assert spans == {20 + i: (i, i + 70) for i in range(5)}
    assert {(r.doc_id, r.end_word) for r in repeated_passages.repeated_passages(odd).collect()} == {(1, 80)}
    assert repeated_passages.repeated_passages(none).isEmpty()


def test_passages_that_end_in_a_common_line_are_found(spark):
    common = prose(7, 40)
    texts = [f"{prose(100 + i, 30, 10**6)} {common} {prose(5000 + i, 30, 10**6)}" for i in range(600)]
    for i in range(0, 60, 2):  # a pair shares 15 words before the common line, too
        texts[i + 1] = f"{prose(9000 + i, 15, 10**6)} {' '.join(texts[i].split()[15:70])} {prose(9500 + i, 30, 10**6)}"
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    spans = {r.doc_id: (r.first_word, r.end_word) for r in repeated_passages.repeated_passages(documents).collect()}
    assert spans == {i: (15, 70) for i in range(60)}


def test_passages_shared_by_few_and_by_many_match_counting_all_windows(spark):
    chosen = random.Random(3)
    stock = [prose(700 + i, 90, 10**6).split() for i in range(12)]
    texts = []
    for i in range(150):  # a few passages stand in most texts, others in two or three; some texts hold one twice
        words = prose(1000 + i, chosen.randrange(1, 40), 10**6).split()
        for _ in range(chosen.randrange(4)):
            source = stock[min(chosen.randrange(12), chosen.randrange(12), chosen.randrange(12))]
            start = chosen.randrange(50)
            words += source[start:start + chosen.randrange(30, 90)] + prose(chosen.randrange(10**6), 3, 10**6).split()
        texts.append(words)
    places = Counter(tuple(w[k:k + 50]) for w in texts for k in range(len(w) - 49))
    expected = set()
    for i, words in enumerate(texts):
        covered = {x for k in range(len(words) - 49) if places[tuple(words[k:k + 50])] > 1 for x in range(k, k + 50)}
        expected |= {(i, x) for x in covered}
    documents = spark.createDataFrame([(i, " ".join(w), "a") for i, w in enumerate(texts)], DOCUMENTS)
    found = repeated_passages.repeated_passages(documents).collect()
    assert {(r.doc_id, x) for r in found for x in range(r.first_word, r.end_word)} == expected
    assert len({r.doc_id for r in found}) > 30


def test_shards_differ_by_one_row_and_move_the_smallest(spark, odd, none):
    rows = [(i, "x" * (i % 50), "a") for i in range(500)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    size = resharding.document_bytes(F.col("text"))
    out = resharding.reshard(documents, F.when(F.col("doc_id") < 400, 0).otherwise(1), size, 3).collect()
    counts = Counter(r.shard for r in out)
    assert sorted(counts.values()) == [166, 167, 167] and len(out) == 500
    for shard, n in counts.items():
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(n))
    moved = [len(r.text) for r in out if r.shard != r.old_shard]
    stayed = [len(r.text) for r in out if r.shard == r.old_shard == 0]
    assert len(moved) == 400 - counts[0] and np.mean(moved) < np.mean(stayed)
    assert resharding.reshard(odd, F.lit(None), size, 3).count() == odd.count()
    assert resharding.reshard(none, F.lit(0), size, 3).isEmpty()
    folder, affected = resharding.rewrite_affected(resharding.reshard(documents, F.lit(0), size, 3))
    assert affected == [0, 1, 2] and spark.read.parquet(folder).count() == 500


def test_documents_are_read_back_from_the_new_shards(spark, sf_small, odd, none):
    listed = queries.even_shards(spark, sf_small)
    assert all("/shard=" in f for f in listed.inputFiles())
    documents = queries.table(spark, sf_small, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    assert listed.select("doc_id", "text_crc32").exceptAll(documents.select("doc_id", crc)).isEmpty()
    assert listed.count() == documents.count()
    size = resharding.document_bytes(F.col("text"))
    rows = spark.createDataFrame([(i, f"text {i}", "a") for i in range(9)], DOCUMENTS)
    old = F.when(F.col("doc_id") < 3, 0).when(F.col("doc_id") < 8, 1).otherwise(2)  # shard 0 stays as it is
    out = resharding.rewritten(rows, old, size, 3).collect()
    assert sorted((r.shard, r.slot) for r in out) == [(s, k) for s in range(3) for k in range(3)]
    assert {r.doc_id: r.text for r in out} == {i: f"text {i}" for i in range(9)}
    assert resharding.rewritten(odd, F.lit(None), size, 3).count() == odd.count()
    assert resharding.rewritten(none, F.lit(0), size, 3).isEmpty()


def test_page_text_drops_what_recurs_on_a_host(spark):
    page = ("<body><div class='cookie-notice'>Cookies?</div><div>Best shop in town</div><p>Story {0} &amp; more"
            "<p>Second\n part<br>of {0}</p><form>Name</form><script>x='</p>'</script></body>")
    marked = "<nav>Menu<article><h1>Title</h1><p>Body</p><div id=comments>Me too</div></article><footer>Us</footer>"
    rows = [(i, f"https://shop.example/{i}", page.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "https://a.example", marked), (22, "https://a.example", marked)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = [(r.page_id, r.text) for r in page_text.main_texts(pages).collect()]
    expected = [(i, f"Story {i} & more\n\nSecond part of {i}") for i in range(12)]
    assert sorted(texts) == expected + [(20, ""), (21, ""), (22, "Title\n\nBody"), (22, "Title\n\nBody")]


def test_near_duplicates_match_all_pairs(spark, odd, none):
    texts = []
    for group in range(12):
        words = prose(group, 100).split()
        for copy in range(6):
            edited = list(words)
            for k in range(copy // 2 + group % 3):
                edited[(7 + 31 * k + 13 * copy) % 100] = f"new{group}-{copy}-{k}"
            texts.append(" ".join(edited))
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    sets = [set(zip(*[near_duplicates.folded_words(t.encode())[k:] for k in range(5)])) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    assert classes == dict(enumerate(root))
    assert near_duplicates.first_of_each_class(documents).count() == len(set(root))
    assert near_duplicates.near_duplicate_classes(odd).count() == odd.count()
    assert near_duplicates.first_of_each_class(odd).count() == odd.count() - 1
    assert near_duplicates.near_duplicate_classes(none).isEmpty()


def test_signatures_agree_as_often_as_the_weighted_shingles_are_alike():
    rng = np.random.default_rng(1)
    shingles = rng.integers(1, 2**63, 130, dtype=np.uint64)
    weight = np.where(np.arange(130) < 100, 0.75, 1.0)
    a, b = np.r_[0:115], np.r_[0:100, 115:130]  # 100 common shingles of weight 0.75, 15 of their own of weight 1
    both = np.r_[a, b]
    held = near_duplicates.prob_min_hash(shingles[both], weight[both], np.repeat([0, 1], 115), 2, 20_000)
    assert np.mean(held[0] == held[1]) == pytest.approx(75 / 105, abs=0.015)


def test_common_wording_weighs_less(spark, none):
    rows = [(i, f"{prose(1, 40)} {prose(100 + i, 300, 10**6)}", "a") for i in range(800)]
    weights = near_duplicates.shingle_weights(spark.createDataFrame(rows, DOCUMENTS))
    of = lambda text: weights[near_duplicates.distinct_shingles(text.encode(), near_duplicates.WordHashes())
                              % near_duplicates.SLOTS]
    assert (of(prose(1, 40)) == near_duplicates.LEAST_WEIGHT).all() and of(prose(105, 300, 10**6)).mean() > 0.85
    assert (near_duplicates.shingle_weights(none) == 1).all()


def test_near_duplicates_among_texts_with_much_common_wording(spark):
    common = prose(1, 89)
    texts = [f"{common} {' '.join(f'pair{i // 2}-{k}' for k in range(2))} {' '.join(f'own{i}x{k}' for k in range(11))}"
             for i in range(400)]  # a pair shares 89 of 111 shingles, other texts 85 of 115
    documents = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], DOCUMENTS)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert classes == {i: i - i % 2 for i in range(400)}


def test_near_duplicates_that_differ_in_repeats_only(spark):
    rows = []
    for i in range(60):
        line = f"{prose(i, 30)} "
        rows += [(2 * i, line * 2 + prose(100 + i, 70), "a"), (2 * i + 1, line * 50 + prose(100 + i, 70), "a")]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert classes == {i: i - i % 2 for i in range(120)}


STORY = "<h2>Day</h2><p>" + "The long story of the day goes on &amp; on. " * 12 + "</p><p>It ends here.</p>"


@pytest.mark.parametrize("page", [
    "<div class='no-sidebar'>%s</div>", "<div id='content-sidebar-wrap'>%s</div>", "<div class='post has-related'>%s</div>",
    "<form action='x'>%s<input value='y'></form>", "<nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul>%s",
    "%s<article><h3>Teaser</h3><p>Read more</p></article>", "<div id='sidebar'><p>Links</p></div>%s",
    "<article>%s</article><div class='comments'><p>" + "What a comment. " * 90 + "</p></div>",
    "%s<div id='comments'>" + "<p>Nice words.</p>" * 200 + "</div>", "%s<footer>" + "All rights. " * 100 + "</footer>",
])
def test_marks_do_not_take_the_story_away(page):
    blocks, _ = page_text.read_page("<html><body>" + page % STORY + "</body></html>")
    assert blocks == ["Day", ("The long story of the day goes on & on. " * 12).strip(), "It ends here."]


def test_no_pages_give_no_texts(spark):
    assert page_text.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
