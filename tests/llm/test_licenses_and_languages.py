import re
from itertools import product

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import functions as F

from martwright.llm.languages import document_languages, fit, fit_on, label_documents, language_spans, marginals
from martwright.llm.licenses import NAMES, document_licenses, scan_licenses
from martwright.llm.words import distinct_shingles

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def names_by_hand(text):
    words = WORD.findall((text or "").encode().lower())
    found = sorted((i, label) for name, label in NAMES for i in range(len(words))
                   if words[i:i + len(name.split())] == name.encode().split())
    return (len(words), len(found), found[0][0] if found else None, found[-1][0] if found else None,
            ",".join(sorted({label for _, label in found})))


def test_names_in_all_documents(spark, sf001):
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    got = document_licenses(spark, sf001).collect()
    assert len(got) == len(texts) and any(r.n_base for r in got)
    for r in got:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == names_by_hand(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) or not r.base_labels


def test_templates_accept_optional_and_replaced_wording_only(spark):
    # Made up for the test.
    cases = [("Licensed under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
             ("licensed under the GNU General Public License as published by the Free Software Foundation; either version 3", "gpl,gpl-3.0"),
             ("licensed under the GNU General Public License as published by someone, version 3", "gpl"),
             ("Released under the terms of the MIT-License", "mit,mit-notice"), ("Released under MIT terms", ""),
             ("mit", ""), ("mit license mit license", "mit"), ("License. MIT", ""), ("", ""), (None, "")]
    docs = spark.createDataFrame([(None if i == 3 else i, t, 0) for i, (t, _) in enumerate(cases)], "doc_id long, text string, score int")
    assert sorted(r.labels for r in scan_licenses(docs).collect()) == sorted(labels for _, labels in cases)
    assert scan_licenses(docs.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""


def test_whole_licenses_are_needed(spark):
    # The changed conditions are made up for the test.
    two_clauses = BSD[:BSD.index("3. ")] + BSD[BSD.index("THIS SOFTWARE"):]
    cases = [(MIT, "mit-text"), (MIT.replace("NONINF", "NON-INF").replace('"Software"', "“Software”"), "mit-text"),
             (MIT.replace("THE SOFTWARE IS", "The Software shall be used on Sundays only. THE SOFTWARE IS"), ""), (MIT[:300], ""),
             (BSD, "bsd"), (two_clauses, "bsd"), (BSD.replace("3. Neither", "3. No sale is allowed. Neither"), ""), (BSD[:400], ""),
             (GPL, "gpl,gpl-3.0"), (GPL.replace("version 3", "version 2"), "gpl,gpl-2.0")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == [labels for _, labels in cases]


def test_marginals_equal_sums_over_all_paths():
    draw = np.random.default_rng(1)
    scores, moves = draw.normal(size=(1, 5, 3)), draw.normal(size=(3, 3))
    real = np.array([[True] * 4 + [False]])
    want, total = np.zeros((4, 3)), 0.0
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, p] for t, p in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        total += weight
        want[range(4), path] += weight
    assert np.allclose(marginals(scores, real, moves)[0][0, :4], want / total)


def test_held_out_documents_get_their_language(spark, sf001):
    got = document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = got.join(docs, "doc_id").where("held_out AND lang IS NOT NULL AND lang_pred <> 'und'")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert got.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_languages_are_learned_from_whole_texts(spark):
    # Made up for the test: every page opens with the same long banner.
    banner = "please accept all cookies before you read this page " * 20
    words = {"de": "der hund und die katze schlafen heute nicht ", "fr": "le chien et les chats dorment ici avec nous "}
    pages = spark.createDataFrame([(i, banner + words[lang] * 20, lang) for i in range(60) for lang in words], "doc_id long, text string, lang string")
    plain = spark.createDataFrame([(1, words["de"]), (2, words["fr"])], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in label_documents(plain, fit_on(pages)).collect()} == {1: "de", 2: "fr"}


def test_odd_texts_are_undetermined(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (3, "12 -- 4"), (3, "the words"), (3, "der die")], "doc_id long, text string")
    field = fit([("the words of the house " * 5, "en"), ("der die das haus wort " * 5, "de")] * 4)
    assert sorted(r.lang_pred for r in label_documents(docs, field).collect()) == ["de", "en", "und", "und", "und"]
    assert {r.lang_pred for r in label_documents(docs, fit([])).collect()} == {"und"}
    assert label_documents(docs.limit(0), field).count() == 0


def test_functions_sent_to_executors_stay_small(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    fit_on(docs)
    assert len(cloudpickle.dumps(distinct_shingles)) < 1 << 20


def test_texts_in_two_languages_are_cut_where_the_language_changes(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    field = fit_on(docs)
    samples = {r.lang: r.text for r in docs.where("length(text) > 2000").groupBy("lang").agg(F.min("text").alias("text")).collect()}
    words = {lang: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)[:100] for lang, text in samples.items()}
    pairs = [(a, b) for a in words for b in words if a != b and a and b]
    mixed = spark.createDataFrame([(i, " ".join(words[a] + words[b])) for i, (a, b) in enumerate(pairs)] + [(-1, None), (-2, " . ")],
                                  "doc_id long, text string")
    right, covered = 0, {}
    for r in language_spans(mixed, field).collect():
        own = [pairs[r.doc_id][place >= 100] for place in range(r.first_word, r.last_word + 1)]
        right += own.count(r.lang)
        covered.setdefault(r.doc_id, []).extend(range(r.first_word, r.last_word + 1))
    assert all(sorted(places) == list(range(200)) for places in covered.values()) and len(covered) == len(pairs)
    assert right > 0.9 * 200 * len(pairs)
    assert language_spans(mixed, fit([])).count() == language_spans(mixed.limit(0), field).count() == 0
