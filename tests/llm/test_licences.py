"""Tests for licence detection. Notices follow the published licence wording, with fictional copyright holders."""

import textwrap

import pytest

from tests.llm import plain
from tests.support import bag, create_df, get_query_plan
from tillhouse.llm import queries
from tillhouse.llm.licence_rules import LICENCE_KEYWORDS, RULES, SENTENCE_PATTERNS
from tillhouse.llm.licences import scan_licences

COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Ltd. All rights reserved."
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice in the documentation.",
    "3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED.',
]
GNU_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public"
    " License as published by the Free Software Foundation, either version {} of the License, or (at your option) any"
    " later version."
)
GFDL_NOTICE = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
    " Documentation License, Version 1.3 or any later version published by the Free Software Foundation."
)


def format_as_comment(sentences, prefix):
    return textwrap.indent(textwrap.fill(" ".join(sentences), 60), prefix)


CASES = {
    format_as_comment([COPYRIGHT_NOTICE, *BSD], " * "): (
        ["BSD-3-Clause"],
        "permissive",
    ),
    format_as_comment([COPYRIGHT_NOTICE, *BSD[:3]], "// "): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    " ".join(
        [COPYRIGHT_NOTICE, "Copyright © The Examples.", "All rights reserved.", *BSD]
    ): (["BSD-3-Clause"], "permissive"),
    "  Apache License\n  Version 2.0, January 2004": (["Apache-2.0"], "permissive"),
    " ".join([BSD[0], BSD[2], BSD[1]]): ([], "unknown"),
    format_as_comment(MIT, "# "): (["MIT"], "permissive"),
    " ".join(MIT[::2]): (["MIT-0"], "permissive"),
    GNU_TEMPLATE.format("General", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_TEMPLATE.format("Lesser General", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    "SPDX-License-Identifier: AGPL-3.0-or-later": (["AGPL-3.0-or-later"], "copyleft"),
    GNU_TEMPLATE.format("General", 1): (["GPL-1.0-or-later"], "copyleft"),
    GNU_TEMPLATE.format("Library General", 2): (["LGPL-2.0-or-later"], "copyleft"),
    GFDL_NOTICE: (["GFDL-1.3-or-later"], "copyleft"),
    "The contents of this file are subject to the Mozilla Public License\nVersion 1.1.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "SPDX-License-Identifier: Artistic-2.0": (["Artistic-2.0"], "copyleft"),
    "This data is made available under the Open Database License (ODbL) v1.0.": (
        ["ODbL-1.0"],
        "copyleft",
    ),
    "Photo licensed under CC BY-NC-ND 2.5.": (["CC-BY-NC-ND-2.5"], "restricted"),
    "Licenced under GPLv3": (["GPL-3.0"], "copyleft"),
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Available under a Creative Commons Attribution-ShareAlike 4.0 licence.": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "menu | home\nReleased under the MIT License\nLicensed under CC BY-NC 4.0": (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    COPYRIGHT_NOTICE: (["LicenseRef-All-Rights-Reserved"], "restricted"),
    f"{COPYRIGHT_NOTICE} Licensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "Licensed under the Apache License, Version 2.5.": ([], "unknown"),
    "They compared the MIT License with others.": ([], "unknown"),
    "The cat sat under the table at MIT.": ([], "none"),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = scan_licences(plain.create_documents_df(spark, CASES)).collect()
    return {row["text"]: (row["licences"], row["licence_kind"]) for row in rows}


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_classifies_licence_notices(scanned, text):
    assert scanned[text] == CASES[text]


def test_licence_covers_any_number_of_preceding_copyright_notices(spark):
    expected = {}
    for count in (20, 21, 5_000):
        copyright_notices = [COPYRIGHT_NOTICE] * count
        expected[" ".join([*copyright_notices, *BSD])] = (
            ["BSD-3-Clause"],
            "permissive",
        )
        expected[" ".join([*copyright_notices, *MIT])] = (["MIT"], "permissive")
        expected[" ".join([*MIT, *copyright_notices])] = (
            ["LicenseRef-All-Rights-Reserved", "MIT"],
            "restricted",
        )
    rows = scan_licences(plain.create_documents_df(spark, expected)).collect()
    actual = {row["text"]: (row["licences"], row["licence_kind"]) for row in rows}
    assert [actual[text] for text in expected] == list(expected.values())


def test_rules_reference_known_patterns_and_every_pattern_contains_a_keyword():
    assert {name.rstrip("?") for rule in RULES for name in rule.sentences} <= set(
        SENTENCE_PATTERNS
    )
    assert all(
        any(keyword in pattern for keyword in LICENCE_KEYWORDS)
        for pattern in SENTENCE_PATTERNS.values()
    )


def test_detects_licences_in_sample_documents(spark, corpus):
    licence_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            licence
            for notice, licence in licence_by_notice.items()
            if notice in row["text"]
        )
        for row in plain.table(corpus, "documents")
    }
    assert (
        dict(
            queries.document_licences(spark, corpus)
            .select("doc_id", "licences")
            .collect()
        )
        == expected
    )
    assert set(licence_by_notice.values()) <= set(expected.values())


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        (3, notice),
        (3, notice),
        (4, "under " * 100_000 + notice),
    ]
    docs = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "7 AS scan", "0 AS licences"
    )
    result_df = scan_licences(docs)
    expected = [
        (1, 7, (), "none"),
        (2, 7, (), "none"),
        *((row[0], 7, ("MIT",), "permissive") for row in rows[2:]),
    ]
    assert bag(result_df.select("doc_id", "scan", "licences", "licence_kind")) == bag(
        expected
    )
    assert "Exchange" not in get_query_plan(
        result_df
    ) and "Python" not in get_query_plan(result_df)
    assert scan_licences(docs.limit(0)).isEmpty()
