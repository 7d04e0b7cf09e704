"""License detection tests. The notices are synthesized from standard license phrases, some deliberately malformed."""

from loglantern.llm.licenses import scan_licenses
from tests.llm.support import documents, make_numbered_documents
from tests.support import values

BSD = [
    " * Redistribution and use in source and binary\n * forms, with or without modification, are permitted:",
    " * 1. Redistributions of source code must retain the above notice.",
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.",
    " * 3. Neither name may be used to endorse or promote products derived from this software.",
]
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.\n\n"
    "The above copyright notice and this permission notice shall be included in all copies."
)
GNU_HEADER = (
    "# You can redistribute it under the terms of the GNU Lesser General Public\n# License as published by the Free "
    "Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version."
)

CASES = [
    ("Some prose\nReleased under the MIT License.", ["MIT"], "permissive"),
    (
        "LICENCED!! UNDER!! THE!! APACHE!! LICENCE,!! VERSION!! 2.0.!!",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (GNU_HEADER, ["LGPL-2.1-or-later"], "copyleft"),
    ("// SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    (
        "Under a Creative Commons Attribution-ShareAlike 3.0 license.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "Code under MIT. Code under MIT. Text under CC BY-ND 4.0.",
        ["CC-BY-ND-4.0", "MIT"],
        "no_derivatives",
    ),
    ("All rights reserved.\n" + "\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:3]), ["BSD-2-Clause"], "permissive"),
    ("\n".join(BSD[2::-1]), [], "unknown"),
    (
        "\n".join([*BSD[:3], BSD[3].replace("Neither name may", "The name may not")]),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (MIT, ["MIT"], "permissive"),
    ("This work is in the public\ndomain.", ["Public-Domain"], "public_domain"),
    (
        "Filler text. " * 100_000 + "© Nobody. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    ("Distributed under the Made Up License.", [], "unknown"),
    ("They studied at MIT, under a tree, and later left.", [], "none"),
    ("They worked under MIT professors.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_from_sentences_and_their_order(spark):
    scanned = scan_licenses(make_numbered_documents(spark, [case[0] for case in CASES]))
    actual = sorted(values(scanned, "doc_id", "licenses", "category"))
    assert actual == [(doc_id, *case[1:]) for doc_id, case in enumerate(CASES)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    actual = values(
        scan_licenses(documents(spark, [(None, MIT)] * 2)), "doc_id", "sentence_ids"
    )
    assert actual == [(None, ["mit-permission", "mit-notice"])] * 2
    assert scan_licenses(documents(spark, [])).count() == 0
