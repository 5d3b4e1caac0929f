"""Test license detection and inheritance. The files and license notices are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from earshot.llm.license_templates import TEMPLATES
from earshot.llm.licenses import UNRECOGNIZED, scan_licenses
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import to_multiset, frame

FILE_SCHEMA = "doc_id long, path string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def run_license_scan(spark, files: dict, **scan_options) -> dict:
    rows = [(doc_id, path, text) for doc_id, (path, text) in enumerate(files.items())]
    results = scan_licenses(
        with_conflicting_columns(frame(spark, rows, FILE_SCHEMA)), **scan_options
    ).collect()
    assert len(results) == len(files)
    return {row.path: row for row in results}


def test_distinguishes_similar_licenses_in_wrapped_comments(spark):
    def make_source_file(license_text: str) -> str:
        comment = textwrap.indent(textwrap.fill(license_text, 100), "# ")
        return f"# Copyright 2020 Jo Example\n# All rights reserved.\n{comment}\n\nimport os\n"

    actual = run_license_scan(
        spark, {name: make_source_file(texts[-1]) for name, texts in TEMPLATES.items()}
    )
    assert {path: row.license for path, row in actual.items()} == {
        name: name for name in TEMPLATES
    }


def test_detects_notice_anywhere_and_ignores_incidental_mentions(spark):
    long_text = "\n".join(generate_words(100_000, seed=5))
    files = {
        "long": f"{long_text}\nlicenced under cc by-nc 4.0",
        "talk": "The bar lost its licence, and the rights of its staff were reserved for later.",
        "plain": "Nothing legal here.",
    }
    actual = {path: row.license for path, row in run_license_scan(spark, files).items()}
    assert actual == {"long": "CC-BY-NC-4.0", "talk": None, "plain": None}


@pytest.mark.usefixtures("no_broadcast")
def test_inherits_from_nearest_license_file(spark):
    files = {
        "a/LICENSE": MIT,
        "a/x.py": "",
        "a/own.py": APACHE,
        "a/b/c/deep.py": None,
        "a/vendor/COPYING.txt": APACHE,
        "/a//vendor/./lib/y.py": "",
        "a/vendored.py": "",
        "a/closed/Licence.md": "Ask us first.",
        "a/closed/z.py": "",
        "ab/x.py": "",
        "ab/license.py": MIT,
        "dual/LICENSE-MIT": MIT,
        "dual/LICENSE-APACHE": APACHE,
        "dual/LICENSE": "See the others.",
        "dual/x.rs": "",
        "top.py": "",
    }
    actual = {
        path: (row.license, row.origin, row.stated_in)
        for path, row in run_license_scan(spark, files).items()
    }
    inherited_mit = ("MIT", "inherited", "a/LICENSE")
    assert (
        actual["a/x.py"]
        == actual["a/b/c/deep.py"]
        == actual["a/vendored.py"]
        == inherited_mit
    )
    assert actual["a/LICENSE"] == ("MIT", "license file", "a/LICENSE")
    assert actual["a/own.py"] == ("Apache-2.0", "header", "a/own.py")
    assert actual["/a//vendor/./lib/y.py"] == (
        "Apache-2.0",
        "inherited",
        "a/vendor/COPYING.txt",
    )
    assert actual["a/closed/z.py"] == (UNRECOGNIZED, "inherited", "a/closed/Licence.md")
    assert actual["dual/x.rs"] == ("Apache-2.0", "inherited", "dual/LICENSE-APACHE")
    assert actual["ab/x.py"] == actual["top.py"] == (None, None, None)


def test_similarity_matches_tf_idf_cosine(spark):
    templates = {
        "one": ["share share this licence"],
        "two": ["keep this licence secret"],
    }

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text)
        return Counter([*words, *pairwise(words)])

    def vectorize(text: str) -> dict:
        doc_freq = Counter(
            term
            for (license_text,) in templates.values()
            for term in count_terms(license_text)
        )
        idf = {term: 1 + math.log(3 / (1 + count)) for term, count in doc_freq.items()}
        weights = {
            t: (1 + math.log(n)) * idf.get(t, 1) for t, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "please share this licence this licence"
    expected = sum(
        w * vectorize(templates["one"][0]).get(term, 0)
        for term, w in vectorize(text).items()
    )
    row = run_license_scan(spark, {"x": text}, templates=templates)["x"]
    assert (row.license, row.similarity) == ("one", pytest.approx(expected, abs=1e-6))


def test_handles_nulls_and_duplicate_rows(spark):
    rows = [(1, "LICENSE", MIT), (2, "x", None)] * 2 + [
        (None, None, None),
        (3, None, APACHE),
    ]
    actual = scan_licenses(frame(spark, rows, FILE_SCHEMA)).select("doc_id", "license")
    assert to_multiset(actual) == to_multiset(
        [(1, "MIT"), (2, "MIT")] * 2 + [(None, None), (3, "Apache-2.0")]
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [], FILE_SCHEMA)).isEmpty()
