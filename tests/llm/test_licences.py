"""Tests that licence notices are detected regardless of line wrapping and that incidental mentions are ignored.

The notices are synthetic, based on the wording of common licences.
"""

from itertools import product

import pytest
from pyspark.sql import functions as F

from logwake.llm import plans
from logwake.llm.licence_rules import RULES, SENTENCE_PATTERNS, LicenceRule
from logwake.llm.licences import scan_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    random_text,
    uses_python_udf,
    table,
)

BSD_GRANT = "Redistribution and use in source and binary forms are permitted provided that these conditions are met:"
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = "2. Redistributions in binary form must\n *    reproduce the above copyright notice."
ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must say who made it."
ENDORSEMENT_CLAUSE = "4. Our name may not be used to endorse or promote products derived from it without permission."
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software, subject to\n"
    "# the following conditions:\n#\n# The above copyright notice and this permission notice shall be\n# included."
)
GPL_NOTICE = (
    "You can redistribute it under the terms of the GNU General Public License as published by\n"
    "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
)

CASES = {
    f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE}": ["BSD-2-Clause"],
    f"Copyright 2020 Nobody. All rights reserved.\n{BSD_GRANT}\n{SOURCE_CLAUSE}\n{BINARY_CLAUSE}\n{ENDORSEMENT_CLAUSE}": [
        "BSD-3-Clause"
    ],
    f"{BSD_GRANT} {SOURCE_CLAUSE} {BINARY_CLAUSE} {ADVERTISING_CLAUSE} {ENDORSEMENT_CLAUSE}": [
        "BSD-4-Clause"
    ],
    f"{BSD_GRANT} {BINARY_CLAUSE} {SOURCE_CLAUSE}": ["unknown"],
    f"{BSD_GRANT} {SOURCE_CLAUSE} Redistributions for money must be approved. {BINARY_CLAUSE}": [
        "unknown"
    ],
    MIT: ["MIT"],
    GPL_NOTICE: ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public Licence v2.1.": ["LGPL-2.1"],
    "Released under GPLv3": ["GPL-3.0"],
    "Available under the GNU Affero General Public License.": ["AGPL"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "code\n// SPDX-License-Identifier: MIT OR Apache-2.0\nimport os": [
        "MIT",
        "Apache-2.0",
    ],
    "Title: x\nLicense: MIT\nAuthor: y": ["MIT"],
    "LICENSED UNDER CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
    "It has a Creative Commons Attribution-ShareAlike 3.0 licence.": ["CC-BY-SA-3.0"],
    "Shared under CC BY 4.0": ["CC-BY-4.0"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Distributed under the MPL 2.0.": ["MPL-2.0"],
    "Subject to the terms of the EPL-2.0.": ["EPL-2.0"],
    "Shared under CC\nBY-NC 4.0": ["CC-BY-NC-4.0"],
    "Covered by MPLv2": ["MPL-2.0"],
    "Governed by BSL-1.0": ["BSL-1.0"],
    "This map is in the public domain.": ["Public-Domain"],
    "Released under the MIT License. Released under the MIT License.": ["MIT"],
    "This file is not licensed under the MIT License.": ["unknown"],
    "Licensed under the Frobnicate Community Terms.": ["unknown"],
    "They studied at MIT, lost a driving licence and read about the Apache License.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row.licences
        for row in scan_licences(table(spark, list(CASES))).collect()
    }


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_detects_expected_licences(scanned, text):
    assert scanned[text] == CASES[text]


def test_keyword_prefilter_does_not_change_results(spark):
    grant_phrases = [
        "Under",
        "Under the",
        "Governed by",
        "Subject to",
        "Covered by",
        "Licence:",
        "License-Identifier:",
        "",
    ]
    licence_names = [
        *sorted({rule.licence for rule in RULES}),
        "MPLv2",
        "EPL2",
        "Creative Commons Zero",
    ]
    notices = [
        f"{phrase} {name}" for phrase, name in product(grant_phrases, licence_names)
    ]
    notices += [pattern for pattern in SENTENCE_PATTERNS.values() if "(" not in pattern]
    notices += [
        *CASES,
        "Free and unencumbered software released into the public",
        "Not distributed under those terms",
    ]
    documents_df = table(
        spark,
        [
            notice.replace(" ", separator)
            for notice, separator in product(notices, [" ", "\n * "])
        ],
    )
    assert collect_sorted_by_id(scan_licences(documents_df)) == collect_sorted_by_id(
        scan_licences(documents_df, cues=[""])
    )


def test_rules_reference_exactly_the_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} == set(SENTENCE_PATTERNS)


def test_supports_custom_sentence_patterns_and_rules(spark):
    sentence_patterns = {"keep": "keep this notice", "beer": "buy me a beer"}
    rules = [LicenceRule("Beerware", "permissive", ("keep", "beer"))]
    texts = ["Keep this notice. Buy me a beer!", "Buy me a beer. Keep this notice."]
    rows = collect_sorted_by_id(
        scan_licences(
            table(spark, texts), sentence_patterns, rules, cues=["notice", "beer"]
        )
    )
    assert [row.licence for row in rows] == ["Beerware", "unknown"]


def test_selects_most_restrictive_licence_at_end_of_very_long_text(spark):
    text = f"Released under the MIT License. {random_text(1, 200_000)}\nLicensed under CC BY-NC 4.0."
    result_df = scan_licences(table(spark, [text]))
    row = result_df.first()
    assert (row.licences, row.licence, row.family) == (
        ["MIT", "CC-BY-NC-4.0"],
        "CC-BY-NC-4.0",
        "restricted",
    )
    assert not uses_python_udf(result_df)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    documents_df = table(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"doc_id": F.lit(None), "licence": F.lit(1), "rest": F.lit(2)}
    )
    rows = (
        scan_licences(documents_df)
        .select("sentence_ids", "licences", "licence", "family", "rest")
        .collect()
    )
    assert rows == [([], [], None, "none", 2)] * 2 * len(EDGE_CASE_TEXTS)
    assert scan_licences(documents_df.limit(0)).collect() == []


def test_licence_scan_plan_detects_all_sample_notices(spark, data_dir, sample):
    licence_by_notice = {
        "licensed under the GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "under the Apache License, Version 2.0": "Apache-2.0",
    }
    expected = [
        {
            name
            for notice, name in licence_by_notice.items()
            if notice in document["text"]
        }
        for document in sample
    ]
    assert [
        set(row.licences)
        for row in collect_sorted_by_id(plans.licence_scan(spark, data_dir))
    ] == expected
    assert set().union(*expected) == set(licence_by_notice.values())
