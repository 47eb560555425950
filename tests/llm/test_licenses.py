import pytest

from barwright.llm import license_catalog
from barwright.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

# The notices quote public license texts; the copyright holders are fictional.
MIT = """# Copyright (c) 2020 Example Inc.
#
# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in the Software without restriction:
#
# The above copyright notice and this permission notice shall be
# included in all copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = [
    "Copyright 2001 A. Person. All rights reserved.",
    "Redistribution and use in source and binary forms, with or without modification, are allowed:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.",
    " * 3. Its name may not be used to endorse or promote products derived from this software.",
]
GNU = (
    "You can redistribute it and/or modify it under the terms of the GNU {}General Public License\n"
    "as published by the Free Software Foundation; either version {} of the License, or\n"
    "(at your option) any later version."
)
CASES = [
    (MIT, ["MIT"], "permissive"),
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:-1]), ["BSD-2-Clause"], "permissive"),
    ("\n".join(reversed(BSD[1:])), [], "unknown"),
    (GNU.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    ("Released under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "// SPDX-License-Identifier: AGPL-3.0-or-later",
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "some words\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Licence: Creative Commons Attribution-ShareAlike 3.0",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Licensed under ISC or MIT. License: GPL v2.",
        ["ISC", "MIT", "GPL-2.0-only"],
        "copyleft",
    ),
    ("RELEASED UNDER THE MIT LICENCE. " * 3, ["MIT"], "permissive"),
    (
        " ".join(generate_words(1, 200_000)) + " Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This page is covered by CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Content is governed by Creative Commons Attribution-NonCommercial 4.0.",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("This code is covered by the GPL v3.", ["GPL-3.0-only"], "copyleft"),
    ("All rights reserved.", ["LicenseRef-All-Rights-Reserved"], "reserved"),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("The driving licence was renewed.", [], "unknown"),
    ("Er kam mit dem Apache 2 under the bridge.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark) -> list:
    docs = documents(spark, [text for text, _, _ in CASES], ids=[None] * len(CASES))
    return scan_licenses(corpora.with_conflicting_columns(docs, "licenses")).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_notices(scanned, number):
    assert (scanned[number].licenses, scanned[number].license_kind) == CASES[number][1:]


def test_lists_sentence_ids_in_order_and_preserves_other_columns(scanned):
    assert scanned[0].sentence_ids == [
        "copyright",
        "mit_permission",
        "mit_notice",
        "as_is",
    ]
    assert corpora.preserves_conflicting_columns(scanned)


def test_keyword_prefilter_has_no_false_negatives(spark, monkeypatch):
    verbs = [
        "Licenced",
        "released",
        "distributed",
        "published",
        "available",
        "provided",
    ]
    verbs += ["modify\n * it", "GOVERNED", "covered", "subject"]
    names = [
        "CC-BY 4.0",
        "CC0",
        "Creative Commons Zero",
        "GPLv3+",
        "ISC",
        "MPL 2.0",
        "new BSD",
    ]
    grants = [f"It is {verb} by {name}." for verb in verbs for name in names]
    literal_patterns = [
        pattern for pattern in license_catalog.SENTENCES.values() if "(" not in pattern
    ]
    docs = documents(
        spark, [*grants, *literal_patterns, *(text for text, _, _ in CASES)]
    )
    filtered = corpora.collect_by_id(scan_licenses(docs).drop("text"))
    # The empty keyword matches every text, which disables the prefilter.
    monkeypatch.setattr(license_catalog, "KEYWORDS", ("",))
    assert filtered == corpora.collect_by_id(scan_licenses(docs).drop("text"))
    assert all(filtered[doc_id].licenses for doc_id in range(len(grants)))


def test_scan_uses_no_python_udfs_or_shuffles(spark):
    empty_df = scan_licenses(documents(spark, []))
    assert empty_df.isEmpty()
    assert not any(
        node in corpora.get_physical_plan(empty_df)
        for node in ("Python", "Arrow", "Exchange")
    )
