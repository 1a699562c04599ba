"""License scans against a plain word-by-word search, and the rules' order."""

import re
from re import _parser as sre

from pyspark.sql import functions as F

from lakeward.llm import jobs, license_scan

TEXTS = [
    "Released under the MIT License.", "licensed under the GNU Lesser General Public License, version 2.1 or later",
    "This work is licensed under the GNU General Public License, version 3.", "mit-license MIT LICENSE; Apache License apache license",
    "Licensed under CC BY-NC 4.0.", "general public license mit license general  public\tlicense", "permit license", "mit licenses", None, "",
    "é mit license é", "the MIT License", "general public general public license", "words without any" * 2_000, "license " * 3_000 + "mit license",
    "SPDX-License-Identifier: MIT License", "Public domain, mit Lizenz",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = sorted(
        (i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()
    )
    first, last = (places[0][0], places[-1][0]) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted({label for _, label in places}))


def test_phrases_equal_a_plain_search(spark, scratch):
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    out = {r.doc_id: r for r in jobs.license_labels(spark, scratch).collect()}
    for i, text in rows:
        r = out[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert out[0].labels == "mit" and out[0].score == 0.95
    assert out[1].labels == "gpl,lgpl-2.1"  # the longer name hides the rules' plain one, the phrase stays
    assert out[2].labels == "gpl,gpl-3.0" and out[4].labels == "cc-by-nc" and out[15].score == 1.0
    assert out[13].labels == "" and out[13].score == 0


def spelled(pattern):
    """Every text that a pattern of literals, choices and optional parts matches."""

    def texts(nodes):
        out = [""]
        for kind, value in nodes:
            if kind is sre.LITERAL:
                ends = [chr(value)]
            elif kind is sre.IN:
                ends = [chr(c) for k, v in value for c in (range(v[0], v[1] + 1) if k is sre.RANGE else [v])]
            elif kind is sre.BRANCH:
                ends = [text for branch in value[1] for text in texts(branch)]
            elif kind is sre.SUBPATTERN:
                ends = texts(value[3])
            else:
                ends = ["", *texts(value[2])]
            out = [start + end for start in out for end in ends]
        return out

    return sorted(set(texts(sre.parse(pattern))))


def labels(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i long, text string").repartition(8)
    found = rows.select("i", license_scan.scan(F.col("text"))["detections"]["label"].alias("labels")).collect()
    return [r.labels or [] for r in sorted(found)]


def test_every_spelling_of_every_rule_is_found_alone(spark):
    rules = license_scan.rules()
    assert len({pattern for _, _, pattern, _ in rules}) == len(rules) > 200
    cases = [(label, text) for label, _, pattern, _ in rules for text in spelled(pattern)]
    wrong = [(case, found) for case, found in zip(cases, labels(spark, [text for _, text in cases])) if found != [case[0]]]
    assert not wrong, wrong[:40]


def test_common_written_forms(spark):
    forms = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
        "GPLv3": "gpl-3.0", "GPL v2": "gpl-2.0", "LGPL-2.1": "lgpl-2.1", "AGPL v3": "agpl-3.0", "0BSD": "0bsd", "PSF license": "psf-2.0", "BSD-3-Clause": "bsd-3-clause",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by-sa", "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
        "placed in the public\ndomain": "public-domain", "All rights\nreserved": "all-rights-reserved", "licensed under MIT": "mit",
    }
    assert labels(spark, forms) == [[label] for label in forms.values()]
