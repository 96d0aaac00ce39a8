"""Licence phrases and notices against a plain search; all texts are made up around known licence wording."""

import random
import re
import time

from pyspark.sql import functions as F

from stockwise.llm import license_scan, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_phrases(text):
    """Number of words, and each place where the words of a phrase stand one after the other."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), found


def test_phrases_equal_a_plain_search(spark, tmp_path):
    chosen = random.Random(5)
    pieces = ["MIT License", "mit", "license", "CC-BY", "cc by", "Apache\nLicense", "GNU General Public License", "é", "0", "--"]
    texts = [" ".join(chosen.choices(pieces, k=chosen.randrange(30))) for _ in range(150)]
    texts += [None, "", "Mit license mit license", "MİT license", "cc by cc by cc"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in queries.license_findings(spark, str(tmp_path)).collect():
        n_words, found = plain_phrases(texts[r.doc_id])
        starts = [s for s, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            n_words, len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))


def test_short_notices_give_labels_that_no_phrase_gives(spark):
    texts = {"Released under the BSD 3-Clause License.": {"bsd"}, "Licensed under the GNU GPL v3 or later.": {"gpl"},
             "SPDX-License-Identifier: MPL-2.0": {"mpl"}, "We license nothing to anyone.": set(), "bsd sockets": set(),
             "Licensed under CC BY-NC 4.0.": {"cc-by", "cc-by-nc"}, "All rights\nreserved.": {"all-rights-reserved"}}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", license_scan.scan_licenses(rows, F.col("text"))["block_labels"].alias("labels"))
    assert {r.text: set(r.labels) for r in found.collect()} == texts


def test_phrase_search_is_linear():
    def seconds(n):
        words, began = [b"mit", b"license", b"x"] * n, time.process_time()
        assert len(license_scan.phrase_starts(words, {b" mit license ": "mit"})) == n
        return time.process_time() - began

    seconds(1_000)
    assert seconds(200_000) < 40 * max(seconds(20_000), 0.01)
