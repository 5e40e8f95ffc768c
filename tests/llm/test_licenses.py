import random
import re
from itertools import product

import pytest

from loanlake.llm import queries
from loanlake.llm.licenses import scan_licenses
from loanlake.sql_definitions import load_sql
from tests.compare import assert_tables_equal, connect_duckdb, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

# The copyright holders are fictional.
BSD_TEMPLATE = """Copyright (c) 2031 Quill & Badger Ltd.
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * {}
 * THIS SOFTWARE IS PROVIDED BY QUILL & BADGER AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES"""
THIRD_CLAUSE = """3. Neither the name of Quill & Badger nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

CASES = {
    BSD_TEMPLATE.format(""): (["bsd-2-clause"], 1.0),
    BSD_TEMPLATE.format(THIRD_CLAUSE): (["bsd-3-clause"], 1.0),
    BSD_TEMPLATE.format("3. No commercial use is allowed."): ([], 0.0),
    BSD_TEMPLATE.format("").replace("are permitted", "are not permitted"): ([], 0.0),
    "RELEASED under\nthe MIT-License! All rights reserved": (
        ["all-rights-reserved", "mit"],
        1.0,
    ),
    "We discussed the MIT license.": (["mit"], 0.5),
    "Submit license plates; the MIT licenseé; the MİT license": ([], 0.0),
    "Licensed under the Apache License, Version 2.0.": (["apache", "apache-2.0"], 1.0),
    "Licensed under the Apache License, Version 1.1.": (["apache"], 0.5),
    "Distributed under the terms of the GNU Lesser General Public License v2.1": (
        ["gpl", "lgpl-2.1"],
        1.0,
    ),
    "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0"], 1.0),
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": (
        ["cc-by-sa-4.0"],
        1.0,
    ),
    "A notice does not run on into the next text: all rights": ([], 0.0),
    "reserved": ([], 0.0),
}


def test_handles_standard_notices_and_edge_case_rows(spark):
    long_text = (
        generate_text(random.Random(12), 400_000)
        + " This work is licensed under the GNU General Public License, version 3."
    )
    cases = {**CASES, long_text: (["gpl", "gpl-3.0"], 1.0)}
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS]), "licenses", "n_words"
    ).coalesce(1)
    result = records(scan_licenses(docs))
    assert len(result) == len(cases) + len(EDGE_CASE_ROWS)
    for row in result:
        assert (row["licenses"], row["license_score"]) == cases.get(
            row["text"], ([], 0.0)
        ), row["doc_id"]
        assert row["n_words"] == len(
            re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", row["text"] or "")
        )
    assert_columns_preserved(result)


def random_template(rng, depth=0):
    """Return random template markup and the equivalent regex for single-letter words."""
    markup, pattern = "", ""
    for kind in rng.choices(
        ["word", "optional", "free", "choice"],
        [3, depth < 2, 1, 1],
        k=rng.randint(1, 3),
    ):
        word = rng.choice("abc")
        min_length = rng.randint(0, 2)
        if kind == "optional":
            inner = random_template(rng, depth + 1)
            part = f"<<beginOptional>>{inner[0]}<<endOptional>>", f"(?:{inner[1]})?"
        elif kind == "free":
            part = (
                f'<<var;name="x";match=".{{{min_length},3}}">>',
                f".{{{min_length},3}}",
            )
        else:
            part = (
                (f'<<var;name="x";match="{word} b|c">>', f"(?:{word}b|c)")
                if kind == "choice"
                else (word, word)
            )
        markup = f"{markup} {part[0]}"
        pattern = pattern + part[1]
    return markup, pattern


def test_matches_brute_force_regex_search(spark):
    rng = random.Random(5)
    generated = {str(n): random_template(rng) for n in range(40)}
    templates = [
        (label, f"<<beginOptional>>b<<endOptional>> a {markup}")
        for label, (markup, _) in generated.items()
    ]
    docs = documents(
        spark,
        [(n, ", ".join(rng.choices("abcAd", k=rng.randint(0, 14)))) for n in range(60)],
    )
    for row in records(scan_licenses(docs, templates, names=())):
        letters, expected = row["text"].replace(", ", "").lower(), []
        for label, (_, pattern) in generated.items():
            candidate_spans = product(range(len(letters) + 1), repeat=2)
            spans = [
                (start, end)
                for start, end in candidate_spans
                if re.fullmatch(f"b?a{pattern}", letters[start:end])
            ]
            expected += [
                (label, s, e)
                for s, e in spans
                if sum(start <= s and e <= end for start, end in spans) == 1
            ]
        assert sorted(
            (m["label"], m["start"], m["end"]) for m in row["license_matches"]
        ) == sorted(expected)


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<b>>",
        'a <<var;match=".+">>',
        '<<var;match=".{1,2}">> a',
    ],
)
def test_rejects_invalid_markup(spark, markup):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("bad", markup)])


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_license_names_match_reference_sql(spark, sample_dir):
    result = queries.license_labels(spark, sample_dir)
    assert_tables_equal(
        result.drop("labels", "score"),
        connect_duckdb(sample_dir).sql(load_sql("license_names")).to_arrow_table(),
    )
    matched_rows = records(result.filter("n_base > 0"))
    assert matched_rows and all(
        set(row["base_labels"].split(",")) <= set(row["labels"].split(","))
        for row in matched_rows
    )
