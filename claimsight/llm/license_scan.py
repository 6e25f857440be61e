"""License notices in texts, retrieved by MinHash over overlapping windows.

A notice with n words is looked for in windows of 2n words or more that overlap
by half, so one window holds all of it. The notice's word pairs are then at
least a quarter of the window's. Each of 32 hash functions is a band of one
row: the notice is retrieved where any least value of the window is its own,
which fails with a probability under 0.75^32, or 1 in 10,000. What is retrieved
is then checked exactly: the share of the notice's word pairs that the window
contains. Licenses with almost the same wording differ in a few telling words,
such as a version or "ShareAlike"; these must all agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.words import PUNCTUATION, mix, text_words, word_blocks

BANDS = 32
CONTAINMENT = 0.8

# Words by which licenses of one family differ. Versions differ in digits.
TELLING_WORDS = (
    "noncommercial", "nc", "sharealike", "sa", "noderivatives", "noderivs", "nd", "lesser", "affero", "lgpl", "agpl", "gpl",
)
DIGITS = tuple("0123456789")

_GPL_HEADER = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met:"
)


def _short(*names: str) -> tuple[str, ...]:
    """Common wordings around each name of a license."""
    return tuple(text.format(name) for name in names for text in ("under the {}", "License: {}"))


def _creative_commons(name: str, short: str) -> tuple[str, ...]:
    return (
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International",
        f"Licensed under CC {short} 4.0.",
        *_short(f"CC {short} 4.0"),
        f"SPDX-License-Identifier: CC-{short}-4.0",
    )


# Texts by which a license is recognised: short notices, standard file headers
# and the opening grant or conditions of full license texts.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        *_short("Apache License 2.0", "Apache 2.0 license", "Apache-2.0"),
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        *_short("MIT License"),
        "License: MIT",
        "The MIT License (MIT)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the GNU General Public License version 3",
        *_short("GPL-3.0", "GPLv3"),
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: GPL-3.0",
        _GPL_HEADER.format("program", "General Public", 3),
    ),
    "GPL-2.0": (
        "This program is licensed under the GNU General Public License, version 2.",
        "under the GNU General Public License version 2",
        *_short("GPL-2.0", "GPLv2"),
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "SPDX-License-Identifier: GPL-2.0",
        _GPL_HEADER.format("program", "General Public", 2),
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        *_short("LGPL-3.0", "LGPLv3"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "SPDX-License-Identifier: LGPL-3.0",
        _GPL_HEADER.format("program", "Lesser General Public", 3),
        _GPL_HEADER.format("library", "Lesser General Public", 3),
    ),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        *_short("LGPL-2.1", "LGPLv2.1"),
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "SPDX-License-Identifier: LGPL-2.1",
        _GPL_HEADER.format("program", "Lesser General Public", 2.1),
        _GPL_HEADER.format("library", "Lesser General Public", 2.1),
    ),
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3.",
        *_short("AGPL-3.0", "AGPLv3"),
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "SPDX-License-Identifier: AGPL-3.0",
        _GPL_HEADER.format("program", "Affero General Public", 3),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        *_short("Mozilla Public License 2.0", "MPL-2.0"),
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0",
        *_short("Eclipse Public License 2.0", "Eclipse Public License v2.0", "EPL-2.0"),
        "Eclipse Public License - v 2.0",
        "SPDX-License-Identifier: EPL-2.0",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        *_short("ISC License"),
        "License: ISC",
        "SPDX-License-Identifier: ISC",
    ),
    "BSD": (
        "Use of this source code is governed by a BSD-style license.",
        *_short("BSD License", "BSD 2-Clause", "BSD 3-Clause"),
        "License: BSD",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
        _BSD_CONDITIONS,
    ),
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related rights.",
        *_short("CC0 1.0"),
        "SPDX-License-Identifier: CC0-1.0",
    ),
}


def _functions() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    odd = draw.integers(0, 2**31, BANDS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return odd, draw.integers(0, 2**32, BANDS, dtype=np.uint32)


def word_pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])


def _least(pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per band the least value from each start to the next."""
    high = (pairs >> np.uint64(32)).astype(np.uint32)
    odd, shift = _functions()
    return np.stack([np.minimum.reduceat(high * a + b, starts) for a, b in zip(odd, shift)])


def half_window(words: int) -> int:
    """The power of two, 2 at least, that a notice of ``words`` words fits in."""
    return 1 << max(1, (max(words, 1) - 1).bit_length())


def without_overlaps(rows: set[tuple]) -> list[tuple]:
    """Of finds (text, notice, first, end, containment, pairs) whose words
    overlap, the one contained most, and the longest of these."""
    kept: dict[int, list[tuple]] = {}
    for row in sorted(rows, key=lambda r: (-r[4], -r[5], r)):
        others = kept.setdefault(row[0], [])
        if all(row[3] <= other[2] or other[3] <= row[2] for other in others):
            others.append(row)
    return sorted(row for others in kept.values() for row in others)


def places(pairs: np.ndarray, own: np.ndarray, containment: float) -> Iterator[tuple[float, int, int]]:
    """Each place of a notice with the sorted word pairs ``own``: its
    containment, and the first and last pair of the shortest stretch that holds
    as many of them."""
    which = np.minimum(np.searchsorted(own, pairs), len(own) - 1)
    found = [(int(at), int(which[at])) for at in np.flatnonzero(own[which] == pairs)]
    while (distinct := len({k for _, k in found})) >= containment * len(own):
        latest: dict[int, int] = {}
        best = None
        for at, k in found:
            latest.pop(k, None)
            latest[k] = at
            first = next(iter(latest.values()))
            if len(latest) == distinct and (best is None or at - first < best[1] - best[0]):
                best = first, at
        yield distinct / len(own), *best
        found = [(at, k) for at, k in found if not best[0] <= at <= best[1]]


def telling(words: np.ndarray) -> tuple[frozenset, frozenset]:
    """The telling words and the digits among some words, as hashes."""
    return tuple(
        frozenset(words[np.isin(words, text_words(" ".join(kind), PUNCTUATION))].tolist()) for kind in (TELLING_WORDS, DIGITS)
    )


def same_license(words: np.ndarray, own: tuple[frozenset, frozenset]) -> bool:
    """Whether a stretch of text has the telling words ``own`` of a notice. A
    notice without digits stands for every version."""
    found = telling(words)
    return found[0] == own[0] and (not own[1] or found[1] == own[1])


def _scan(notices: dict[str, tuple[str, ...]], containment: float):
    by_half: dict[int, list] = {}
    for name, text in ((name, text) for name, texts in notices.items() for text in texts):
        words = text_words(text, PUNCTUATION)
        if len(words) > 1:
            pairs = word_pairs(words)
            by_half.setdefault(half_window(len(words)), []).append(
                (name, np.unique(pairs), _least(pairs, np.array([0]))[:, 0], telling(words))
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for block in word_blocks(batch.column("text"), PUNCTUATION):
                if len(block.hashes) < 2:
                    continue
                pairs = word_pairs(block.hashes)
                counts = np.diff(block.offsets)
                smallest = None
                for half, among in sorted(by_half.items()):
                    # Where each half window begins, text by text.
                    halves = -(-np.maximum(counts - 1, 0) // half)
                    text_of = np.repeat(np.arange(len(counts)), halves)
                    if not len(text_of):
                        continue
                    nth = np.arange(len(text_of)) - np.repeat(np.cumsum(halves) - halves, halves)
                    starts = block.offsets[text_of] + nth * half
                    if smallest is None:
                        smallest = half, np.cumsum(halves) - halves, _least(pairs, starts)
                        least = smallest[2]
                    else:  # a larger half is several of the smallest
                        least = np.minimum.reduceat(smallest[2], smallest[1][text_of] + nth * (half // smallest[0]), axis=1)
                    # A window is a half and the next one of the same text.
                    paired = np.append(text_of[1:] == text_of[:-1], False)
                    following = np.append(least[:, 1:], least[:, -1:], axis=1)
                    least = np.where(paired, np.minimum(least, following), least)
                    for name, own, values, must in among:
                        for w in np.flatnonzero((least == values[:, None]).any(axis=0)):
                            text, start = text_of[w], starts[w]
                            end = min(start + 2 * half, block.offsets[text + 1])
                            origin = int(start - block.offsets[text])
                            for share, first, last in places(pairs[start : end - 1], own, containment):
                                if not same_license(block.hashes[start + first : start + last + 2], must):
                                    continue
                                rows.add((block.first + int(text), name, origin + first, origin + last + 2, share, len(own)))
            rows = without_overlaps(rows)
            ids = batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([r[1] for r in rows], pa.string()), pa.array([r[2] for r in rows], pa.int64()),
                 pa.array([r[3] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.float64())],
                ["doc_id", "license", "first_word", "end_word", "containment"],
            )

    return run


def license_notices(
    docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT
) -> DataFrame:
    """One row per notice found: doc_id, license, first_word and end_word (its
    place among the text's words, the end exclusive), containment.

    Words are runs of letters, digits and bytes beyond ASCII, A-Z lower-cased.
    Of notices whose words overlap, the one contained most is returned.
    Texts with fewer than two words, null ones among them, have no notice.
    Rows without a doc_id are left out; rows that repeat one each count. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(
        _scan(notices, containment),
        "doc_id long, license string, first_word long, end_word long, containment double",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
