"""Tests for license detection using published notice text. The copyright holders are fictional."""

import re

from tallyhouse.llm import queries
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_data_dir, get_physical_plan, rows

BSD_2_CLAUSE_TEXT = """/* Copyright (c) 2019 Invented Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
NO_ENDORSEMENT_CLAUSE = " * 3. Neither the name of the holder nor of contributors may be used to endorse or promote products."
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_NOTICE = "# The above copyright notice and this permission notice shall be included in all copies."

LICENSE_CASES = {
    BSD_2_CLAUSE_TEXT: (["BSD-2-Clause"], "permissive"),
    BSD_2_CLAUSE_TEXT + NO_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT
    + "It may only be used on Sundays.\n"
    + MIT_NOTICE: (["unrecognised"], "unrecognised"),
    MIT_NOTICE + "\n" + MIT_GRANT: (["unrecognised"], "unrecognised"),
    "You can redistribute it under the terms of the GNU Lesser General Public\nLicense as published by the Free "
    "Software Foundation; either version 2.1 of the License, or (at your option) any later version.": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT OR Zlib": (
        ["Apache-2.0", "MIT", "Zlib"],
        "permissive",
    ),
    "SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": (
        ["GPL-2.0-or-later", "BSD-3-Clause"],
        "copyleft",
    ),
    "Dual licensed under the MIT License and the GPLv2.": (
        ["MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    "    Apache License\n    Version 2.0, January 2004\n\nTerms follow.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": (
        ["AGPL-3.0-only"],
        "copyleft",
    ),
    "The MIT License (MIT)\nCopyright (c) 2020 Invented Works": (["MIT"], "permissive"),
    "Distributed under the Boost Software License, Version 1.0.": (
        ["BSL-1.0"],
        "permissive",
    ),
    "TOUS DROITS RÉSERVÉS. Alle Rechte vorbehalten.": (
        ["all-rights-reserved"],
        "reserved",
    ),
    "The MIT License is short, and MIT and the GPL are often compared.": ([], "none"),
    "Distributed under the AGPLv3.": (["AGPL-3.0-only"], "copyleft"),
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": (
        ["CC-BY-NC-SA-3.0"],
        "non_commercial",
    ),
    "Text is available under CC BY-ND. Code is released under CC0.": (
        ["CC-BY-ND", "CC0-1.0"],
        "no_derivatives",
    ),
    "© 2020 Invented Works. All rights reserved.": (
        ["all-rights-reserved"],
        "reserved",
    ),
    "Licensed under the Invented Works Terms.": (["unrecognised"], "unrecognised"),
    "This file is not licensed under the MIT License.": ([], "none"),
    "They studied at MIT, read about the GPL and lost a driving license. Mit Dank.": (
        [],
        "none",
    ),
    generate_text(60_000, 1)
    + "\nReleased under the MIT License.\n" * 3: (["MIT"], "permissive"),
}


def test_detects_licenses_by_sentence_content_and_order(spark):
    docs = with_conflicting_columns(
        documents(spark, [*LICENSE_CASES, *EDGE_CASE_TEXTS]), "licenses", "usage"
    )
    scanned_df = scan_licenses(docs.union(docs))
    expected = [*LICENSE_CASES.values(), *[([], "none")] * len(EDGE_CASE_TEXTS)]
    expected_rows = [(doc_id, *finding) for doc_id, finding in enumerate(expected)]
    assert rows(scanned_df, "doc_id", "licenses", "usage") == sorted(expected_rows * 2)
    assert not re.search("Python|Exchange", get_physical_plan(scanned_df))


def test_reports_ids_of_matched_sentences(spark):
    [(sentence_ids,)] = rows(
        scan_licenses(documents(spark, [BSD_2_CLAUSE_TEXT])), "sentence_ids"
    )
    assert sentence_ids == [
        "COPYRIGHT",
        "ALL_RIGHTS",
        "BSD_GRANT",
        "BSD_SOURCE",
        "BSD_BINARY",
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_matches_reference_substring_search(spark):
    license_by_phrase = {
        "released under the mit license": "MIT",
        "licensed under the apache license version 2 0": "Apache-2.0",
        "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
        "licensed under the gnu general public license version 3": "GPL-3.0-only",
        "all rights reserved": "all-rights-reserved",
    }
    normalized_texts = {
        doc_id: re.sub(r"\W+", " ", text.lower())
        for doc_id, text in load_texts("sf0.01").items()
    }
    findings = rows(
        queries.license_findings(spark, get_data_dir("sf0.01")), "doc_id", "licenses"
    )
    assert len(findings) == len(normalized_texts) and {
        licenses for _, licenses in findings
    } >= set(license_by_phrase.values())
    for doc_id, licenses in findings:
        assert set(licenses.split(",")) - {""} == {
            name
            for phrase, name in license_by_phrase.items()
            if phrase in normalized_texts[doc_id]
        }
