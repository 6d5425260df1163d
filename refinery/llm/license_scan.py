"""Licence notices in texts, by the Dice coefficient of word bigrams.

A notice may stand anywhere in a text, so every window with as many words as a template is
a candidate for it. Templates whose size or number of shared bigrams bounds the coefficient
below the threshold are dropped before any window is compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.llm.text import plain_words

MIN_DICE = 0.8

_GRANTS = [f"{verb} under {terms}" for verb in ("licensed", "released", "distributed", "available", "published")
           for terms in ("", "the ", "a ", "the terms of the ")]
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = {"GPL": ["1.0", "2.0", "3.0"], "LGPL": ["2.1", "3.0"], "AGPL": ["3.0"]}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                     "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                     "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met")
_BSD_CLAUSES = (": 1. Redistributions of source code must retain the above copyright notice, this list of "
                "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
                "above copyright notice, this list of conditions and the following disclaimer in the "
                "documentation and/or other materials provided with the distribution.")


def _templates() -> dict[str, list[str]]:
    """Notices by SPDX identifier; by family (``GPL``, ``BSD``) where the wording leaves the rest open."""
    names = {"MIT": ["MIT License"], "ISC": ["ISC License"], "CC0-1.0": ["CC0 1.0", "CC0", "CC0 1.0 Universal"],
             "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
             "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0",
                         "Mozilla Public License 2.0"],
             "BSD": ["BSD License"]}
    for n, word in ((2, "Simplified"), (3, "New")):
        names[f"BSD-{n}-Clause"] = [f"BSD {n}-Clause License", f"{n}-Clause BSD License", f"{word} BSD License"]
    forms = {
        "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                'software and associated documentation files (the "Software"), to deal in the Software '
                "without restriction"],
        "ISC": [f"Permission to use, copy, modify, {also} distribute this software for any purpose with or "
                "without fee is hereby granted, provided that the above copyright notice and this permission "
                "notice appear in all copies." for also in ("and", "and/or")],
        "CC0-1.0": ["has waived all copyright and related or neighboring rights to"],
        "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                       "file except in compliance with the License."],
        "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
        "BSD": [_BSD],
        "BSD-2-Clause": [_BSD + _BSD_CLAUSES + " THIS SOFTWARE IS PROVIDED BY"],
        "BSD-3-Clause": [_BSD + _BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its "
                         "contributors may be used to endorse or promote products derived from this software "
                         "without specific prior written permission."],
    }
    for short, kind in _GNU.items():
        full = f"GNU {kind} Public License"
        names[short] = [full, f"GNU {short}", short]
        for version in _GNU_VERSIONS[short]:
            name, number = f"{short}-{version}", version.removesuffix(".0")
            numbers = {number, version}
            names[name] = [f"{base}{sep}{n}" for n in sorted(numbers) for base in names[short]
                           for sep in (" version ", " v", " ")] + [f"{short}v{n}" for n in sorted(numbers)]
            names[name] += [f"GNU {short}v{n}" for n in sorted(numbers)]
            header = ("This program is free software: you can redistribute it and/or modify it under the terms of "
                      f"the {full} as published by the Free Software Foundation")
            forms[name] = [f"This work is licensed under the {full}, version {number}.",
                           f"{header}, either version {number} of the License, or (at your option) any later version.",
                           f"{header}, version {number} of the License."]
    for short, kind in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            scope = {"4.0": "International", "3.0": "Unported"}.get(version, "Generic")
            full = f"Creative Commons {kind} {version}"
            names[f"CC-{short}-{version}"] = [f"CC {short} {version}", full, f"{full} {scope} License"]
            forms[f"CC-{short}-{version}"] = [f"This work is licensed under a {full} {scope} License."]
    for name, own in names.items():
        forms[name] = [*forms.get(name, []), *(grant + n for grant in _GRANTS for n in own),
                       f"SPDX-License-Identifier: {name}"]
    return forms


#: Usual notices and grants. "All rights reserved" grants nothing and is no licence.
TEMPLATES = _templates()


class TemplateIndex:
    """Templates as counted bigrams of word numbers."""

    def __init__(self, templates: dict[str, list[str]]):
        self.words: dict[bytes, int] = {}
        self.items: list[tuple[str, int, np.ndarray, np.ndarray]] = []
        texts = [(name, plain_words(text)) for name, forms in templates.items() for text in forms]
        for _, words in texts:
            for word in words:
                self.words.setdefault(word, len(self.words) + 1)
        self.base = len(self.words) + 1
        for name, words in texts:
            if len(words) > 1:
                numbers = [self.words[w] for w in words]
                bigrams = Counter(a * self.base + b for a, b in zip(numbers, numbers[1:]))
                keys = np.array(sorted(bigrams), np.int64)
                self.items.append((name, len(words) - 1, keys, np.array([bigrams[k] for k in keys.tolist()])))
        self.keys = np.unique(np.concatenate([np.zeros(1, np.int64), *(item[2] for item in self.items)]))
        self.sizes = np.array([item[1] for item in self.items], np.int64)
        self.times = np.zeros((len(self.keys), len(self.items)), np.int32)
        for i, (_, _, keys, times) in enumerate(self.items):
            self.times[np.searchsorted(self.keys, keys), i] = times

    def scan(self, text: str | None, min_dice: float) -> list[tuple[str, float, int, int]]:
        """Notices at or over the threshold: name, Dice, first word, words.

        Of windows that share half their words, the one with the most shared bigrams, less
        the template's other ones, is the notice: a longer wording tells more than a part of it.
        """
        numbers = np.array([self.words.get(w, 0) for w in plain_words(text)], np.int64)
        places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        found = numbers[places] * self.base + numbers[places + 1]
        slot = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        hit = self.keys[slot] == found
        places, found = places[hit], found[hit]
        if not len(places):
            return []
        present, counts = np.unique(slot[hit], return_counts=True)
        # A window of w bigrams shares at most what the whole text does: 2 shared / (w + size) must reach the bound.
        shared = np.minimum(self.times[present], counts[:, None]).sum(axis=0)
        windows = np.minimum(self.sizes, len(numbers) - 1)
        likely = 2 * np.minimum(shared, windows) >= min_dice * (windows + self.sizes)
        matches = []
        for i in np.flatnonzero(likely).tolist():
            name, size, keys, times = self.items[i]
            window = int(windows[i])
            which = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
            own = keys[which] == found
            at, which = places[own], which[own]
            # The best window can be taken to start at a shared bigram, or at the last place for one.
            starts = np.unique(np.minimum(at, len(numbers) - 1 - window))
            begins, ends = np.searchsorted(at, starts), np.searchsorted(at, starts + window)
            enough = 2 * (ends - begins) >= min_dice * (window + size)
            for start, a, b in zip(starts[enough].tolist(), begins[enough].tolist(), ends[enough].tolist()):
                same = int(np.minimum(np.bincount(which[a:b], minlength=len(keys)), times).sum())
                dice = 2 * same / (window + size)
                if dice >= min_dice:
                    matches.append((size - 2 * same, -dice, start, i, name, window + 1))
        taken, notices = np.zeros(len(numbers), bool), []
        for _, dice, start, _, name, n in sorted(matches):
            if 2 * taken[start:start + n].sum() < n:
                taken[start:start + n] = True
                notices.append((name, -dice, start, n))
        return notices


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                  min_dice: float = MIN_DICE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row and licence found in it: its best-matching window.

    Columns: doc_id, license, dice, first_word, n_words (positions among words without
    punctuation). Null, empty and one-word texts match nothing; of equal windows the first
    is reported.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates or TEMPLATES))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"]):
                best: dict[str, tuple[str, float, int, int]] = {}
                for hit in index.value.scan(value, min_dice):
                    if hit[0] not in best or hit[1] > best[hit[0]][1]:
                        best[hit[0]] = hit
                rows += [(key, *hit) for hit in best.values()]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "dice", "first_word", "n_words"]
                               ).astype({"doc_id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        scan, "doc_id long, license string, dice double, first_word int, n_words int")
