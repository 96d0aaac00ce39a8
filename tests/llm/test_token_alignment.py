"""Token alignment against a plain double loop over token bytes."""

import os
from collections import Counter

from stockwise.llm import token_alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, sizes):
    out, at = [], 0
    for i in ids:
        out.append((i, at, at + sizes[i]))
        at += sizes[i]
    return out


def plain_alignment(aligner, text):
    """Tokens of the whole text by both tokenizers, their groups as text and their links."""
    if not text:
        return 0, 0, "", Counter()
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    if not b"".join(aligner.bytes_a[i] for i in a) == (" " + text).encode() == b"".join(aligner.bytes_b[i] for i in b):
        return 0, 0, "", Counter()
    a, b = spans(a, aligner.lengths[0]), spans(b, aligner.lengths[1])
    links = Counter()
    for i, begin, end in a:
        for j, from_, to in b:
            if begin < to and from_ < end:
                links[i, j] += 1
    groups, begin = [], 0
    for cut in sorted({x[2] for x in a} & {x[2] for x in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in x if begin <= s and e <= cut) for x in (a, b)))
        begin = cut
    return len(a), len(b), ";".join(groups), links


TEXTS = [
    None, "", " ", "a", "The quick brown fox, it's 12345 jumps!", "two  spaces\tand\ttabs \n\n new  line ", " leading",
    "naïve café — 東京都に行く 🙂🙂 end", "▁a piece mark", "<|endoftext|> stays <0x41> text <s> </s>", "x" * 300,
    "non breaking   em space\x1c sep", "The quick brown fox, it's 12345 jumps!", "\n", "a ́b ﬁ",
]


def test_links_groups_and_counts_equal_a_double_loop(spark):
    aligner = token_alignment.Aligner(*FILES)
    rows = [(i, t, 7) for i, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, pairs int")
    aligned = token_alignment.alignments(documents, *FILES).cache()
    expected = {i: plain_alignment(aligner, t) for i, t, _ in rows}
    for r in aligned.collect():
        n_a, n_b, groups, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.groups) == (n_a, n_b, groups), TEXTS[r.doc_id]
        assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(r.pairs, r.times)} == links
        sizes = [[len(side.split(",")) for side in g.split("|")] for g in groups.split(";")] if groups else []
        assert (r.n_groups, r.n_group_links) == (len(sizes), sum(x * y for x, y in sizes))

    held = Counter(p for *_, links in expected.values() for p in links)
    highest = {}
    for (a, _), n in held.items():
        highest[a] = max(highest.get(a, 0), n)
    scored = token_alignment.with_link_scores(aligned, token_alignment.pair_counts(aligned))
    for r in scored.collect():
        links = expected[r.doc_id][3]
        assert r.count_sum == sum(n * held[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if held[p] == highest[p[0]])


def test_rare_pairs_are_joined_apart(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"one two {'three four' * (i % 3)}") for i in range(20)],
                                      "doc_id long, text string")
    aligned = token_alignment.alignments(documents, *FILES).cache()
    counts = token_alignment.pair_counts(aligned).cache()
    whole = sorted(token_alignment.with_link_scores(aligned, counts).collect())
    for most in (3, 0):
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", most)
        assert sorted(token_alignment.with_link_scores(aligned, counts).collect()) == whole


def test_parts_give_the_tokens_of_whole_texts(spark, sf_small):
    aligner = token_alignment.Aligner(*FILES, most=2_000)  # forgets its parts now and then
    texts = [r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for begin in range(0, len(texts), 20):
        found = aligner.align(texts[begin:begin + 20]).to_pylist()
        for text, row in zip(texts[begin:begin + 20], found):
            a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
            groups = [g.split("|") for g in row["groups"].split(";")] if row["groups"] else []
            assert [int(i) for g in groups for i in g[0].split(",")] == a
            assert [int(i) for g in groups for i in g[1].split(",")] == (aligner.b.encode(text) if text else [])


def test_an_empty_table_gives_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.alignments(none, *FILES)
    assert token_alignment.with_link_scores(aligned, token_alignment.pair_counts(aligned)).count() == 0
