import time

import pytest

from tests.support import assert_rows_equal
from workhorizon.llm.license_scan import MIN_MATCH_RATIO, LicenseScanner, scan_licenses
from workhorizon.llm.license_sentences import Passage
from workhorizon.llm.license_templates import (
    FULL_NOTICES,
    NAME,
    NOTICE,
    TEMPLATES,
    UNKNOWN_LICENSE,
    Template,
)
from workhorizon.llm.queries import document_licenses

FILLER = (
    "The public met under a general sense of duty to discuss the new version of the plan. "
    * 4
)
BSD_4_CLAUSE_NOTICE = FULL_NOTICES["BSD-4-Clause"].replace(
    "by Neither", "by Example Ltd. 4. Neither"
)
LICENSE_STATEMENT_CASES = {
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0-only", "MIT"],
    "/* SPDX-License-Identifier: (mit OR GPL-2.0+) */": ["GPL-2.0-or-later", "MIT"],
    "<!-- SPDX-License-Identifier: MIT-0-->": ["MIT-0"],
    "SPDX-License-Identifier: EPL-2.0.": ["EPL-2.0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "Apache-2.0 WITH LLVM-exception"
    ],
    "Licensed under the GNU General Public License, version 3 or later.": [
        "GPL-3.0-or-later"
    ],
    "Released under GPLv2+.": ["GPL-2.0-or-later"],
    "Distributed under the GNU GPL v2 only.": ["GPL-2.0-only"],
    "Licensed under the MIT-0 License.": ["MIT-0"],
    "Licensed under the terms of the\n# MIT license": ["MIT"],
    "License: MIT": ["MIT"],
    '{"name": "thing", "license": "ISC"}': ["ISC"],
    "The MIT License (MIT)\nCopyright 2020 Somebody": ["MIT"],
    "GNU General Public License v3.0": ["GPL-3.0"],
    "Text is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
    "Licensed under CC BY-NC 3.0.": ["CC-BY-NC-3.0"],
    "Dual-licensed under MIT or the Apache License 2.0.": ["Apache-2.0", "MIT"],
    """This library is free software; you can redistribute it and/or modify it under the terms of
    the GNU General Public License version 2 as published by the Free Software Foundation.""": [
        "GPL-2.0-only"
    ],
    f"{FULL_NOTICES['Apache-2.0']} Software distributed under the License varies.": [
        "Apache-2.0"
    ],
    "Photo by Ann, CC BY-SA 2.0": ["CC-BY-SA-2.0"],
    BSD_4_CLAUSE_NOTICE: ["BSD-4-Clause"],
    "Use it or not. Licensed under the MIT License.": ["MIT"],
    "It has no warranty and is licensed under the MIT License, not the GPLv3.": ["MIT"],
    "This is not licensed under the MIT License.": [],
    "It is no longer licensed under the MIT License.": [],
    "It isn't licensed under the MIT License.": [],
    "The MIT License is shorter than the Apache License 2.0.": [],
    "The table was reserved, and the fishing licence was released under protest.": [],
    "Licensed under the Apache License, Version 1.1.": [UNKNOWN_LICENSE],
    "Released under the Frobnitz License.": [UNKNOWN_LICENSE],
    "Licensed under the MIT License for non-commercial use.": [UNKNOWN_LICENSE],
    "Licensed under the MIT License and the GPL.": [UNKNOWN_LICENSE, "MIT"],
    FULL_NOTICES["MIT"].replace("and/or sell ", ""): [UNKNOWN_LICENSE],
    FULL_NOTICES["BSD-2-Clause"]
    + "\n3. It may be used on Sundays alone.": [UNKNOWN_LICENSE],
}


@pytest.fixture
def scan(with_clashing_columns, collect_intact):
    return lambda texts: collect_intact(
        scan_licenses(with_clashing_columns(list(enumerate(texts))))
    )


def test_sample_corpus_matches_substring_search(spark, folder, sample_docs):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = [
        (doc_id, ",".join(name for name, wording in notices.items() if wording in text))
        for doc_id, text in sample_docs
    ]
    assert_rows_equal(
        document_licenses(spark, folder).select("doc_id", "licenses"), expected
    )


def test_distinguishes_each_template_from_similar_licenses(scan):
    formats_by_kind = {NOTICE: ["{}"], NAME: ["Licensed under {}", "Released under {}"]}
    cases = [
        (fmt.format(template.wording), template.license)
        for template in TEMPLATES
        for fmt in formats_by_kind.get(template.kind, [])
    ]
    cases += [(f"SPDX-License-Identifier: {license}", license) for _, license in cases]
    rows = scan(f"{FILLER}{wording}\n{FILLER}" for wording, _ in cases)
    assert [row.licenses for row in rows] == [[license] for _, license in cases]


def test_reports_word_diffs_and_code_point_spans(scan):
    header = (
        FULL_NOTICES["MIT"]
        .replace("hereby ", "")
        .replace("any person", "any living person")
    )
    text = "😀 é\n * " + header.upper().replace("\n", "\n * ") + " All rights reserved."
    first, second = scan([text])[0].notices
    assert (first.license, first.missing_words, first.added_words) == (
        "MIT",
        ["hereby"],
        ["living"],
    )
    assert (first.start, text[second.start : second.end]) == (7, "All rights reserved")


def test_detection_uses_full_sentence_context(scan):
    assert {
        row.text: row.licenses for row in scan(LICENSE_STATEMENT_CASES)
    } == LICENSE_STATEMENT_CASES


def test_keyword_prefilter_and_ranking_match_exhaustive_scan(scan, sample_docs):
    exhaustive_scanner = LicenseScanner(
        TEMPLATES, min_saving=-1e9, min_agreement=MIN_MATCH_RATIO
    )
    texts = [
        f"{FILLER}{statement}\n\n{FILLER}" for statement in LICENSE_STATEMENT_CASES
    ]
    for row in scan(texts + [text for _, text in sample_docs[:250]]):
        passage = Passage(row.text)
        expected = exhaustive_scanner.notices(passage, range(len(passage.words)))
        assert [notice[:3] for notice in row.notices] == [
            notice[:3] for notice in expected
        ]


@pytest.mark.parametrize(
    "phrase", ["Released under the MIT License. ", "license permission mit "]
)
def test_scans_keyword_dense_text_in_linear_time(phrase):
    scanner = LicenseScanner(TEMPLATES, 0.4, MIN_MATCH_RATIO)

    def time_scan(repeats):
        passage = Passage(phrase * repeats)
        start = time.process_time()
        notices = list(scanner.notices(passage, range(len(passage.words))))
        assert len(notices) == repeats * ("under" in phrase)
        return time.process_time() - start

    assert time_scan(4000) < 25 * time_scan(400)


def test_handles_edge_case_documents(with_clashing_columns, collect_intact, odd_docs):
    docs = odd_docs + [(7, odd_docs[4][1] + " Released under the MIT licence")] * 2
    rows = collect_intact(scan_licenses(with_clashing_columns(docs)))
    assert [row.licenses for row in rows] == [[]] * len(odd_docs) + [["MIT"]] * 2
    assert scan_licenses(with_clashing_columns([])).collect() == []


def test_rejects_template_without_prefilter_keyword(with_clashing_columns):
    with pytest.raises(ValueError, match="Beerware"):
        scan_licenses(
            with_clashing_columns([]), [Template("Beerware", "Buy me a beer.")]
        )
