"""Licenses with almost the same wording, each found as itself, and notices
against a plain search for their words."""

from __future__ import annotations

import pytest

from claimsight.llm.license_scan import NOTICES, license_notices

LGPL_HEADER = """This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version {} of the License, or (at your option) any later version."""

TEXTS = {
    "Shared under CC BY-SA 4.0 by its authors": ["CC-BY-SA-4.0"],
    "Text is available under the Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": ["CC-BY-ND-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License (CC BY-NC-SA 4.0)": ["CC-BY-NC-SA-4.0"],
    "License: CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
    "This work is licensed under a Creative Commons Attribution 3.0 International License.": [],
    LGPL_HEADER.format("2.1"): ["LGPL-2.1"],
    LGPL_HEADER.format("3"): ["LGPL-3.0"],
    LGPL_HEADER.replace("Lesser ", "").replace("library", "program").format("2"): ["GPL-2.0"],
    LGPL_HEADER.replace("Lesser ", "Affero ").format("3"): ["AGPL-3.0"],
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    "made available under the terms of the Eclipse Public License 2.0 which is available at": ["EPL-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
}


def test_licenses_of_one_family_are_told_apart(make_docs, prose):
    around = {i: f"{prose(40, i)}. {text}\n{prose(70, i + 50)}" for i, text in enumerate(TEXTS)}
    found: dict[int, set] = {i: set() for i in around}
    for row in license_notices(make_docs(list(around.items()))).collect():
        found[row["doc_id"]].add(row["license"])
    assert found == {i: set(names) for i, names in enumerate(TEXTS.values())}


@pytest.mark.parametrize("half", [0, 1])
def test_every_notice_is_found_as_its_own_license(make_docs, prose, half):
    texts = [(name, text) for name, all_texts in NOTICES.items() for text in all_texts][half::2]
    rows = [(i, f"{prose(25 + i, i)}. {text} {prose(30, i + 99)}") for i, (_, text) in enumerate(texts)]
    found = {}
    for row in license_notices(make_docs(rows)).collect():
        found.setdefault(row["doc_id"], set()).add(row["license"])
    assert found == {i: {name} for i, (name, _) in enumerate(texts)}


def test_empty_table(make_docs):
    assert license_notices(make_docs([])).collect() == []
