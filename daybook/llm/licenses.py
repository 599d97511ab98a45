"""Licence scan: which licence each file states, or takes over from a folder above.

Passages that speak of rights are compared with templates by TF-IDF cosine,
whatever their line breaks; terms weigh less the more files of the scan have
them. A passage must also have the name and version of the template's licence.
A file that is mostly licence text, or opens with the title of a long licence,
is a licence file and holds for its folder and those below it. A file without
a notice of its own gets the licence of the nearest folder above.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from daybook.llm.tables import documents
from daybook.llm.words import as_bytes
from daybook.sources.store import checkpointed


@dataclass(frozen=True)
class Template:
    """A usual passage of a licence; ``needed`` are the terms that tell the licence apart, ``title`` marks the opening of a long licence text."""

    licence: str
    needed: str
    text: str
    title: bool = False


# Names of the GNU and Creative Commons licences, from which their notices are built.
GNU = {"GPL": ("GNU General Public License", "general", ("2", "3")), "LGPL": ("GNU Lesser General Public License", "lesser", ("2.1", "3")), "AGPL": ("GNU Affero General Public License", "affero", ("3",))}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _gnu_templates() -> Iterator[Template]:
    for short, (name, word, versions) in GNU.items():
        for version in versions:
            licence, needed = f"{short}-{version}" + ".0" * ("." not in version), f"{word} {version}"
            yield Template(licence, needed, f"{name} Version {version}", title=True)
            yield Template(licence, needed, f"you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License")
            yield Template(licence, needed, f"This work is licensed under the {name}, version {version}.")
            yield Template(licence, f"{short.lower()}v{version}", f"Licensed under the {short}v{version}.")


def _creative_commons_templates() -> Iterator[Template]:
    for short, name in CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            yield Template(f"CC-{short}-{version}", f"{name.lower()} {version}", f"Creative Commons {name} {version} International License")
            yield Template(f"CC-{short}-{version}", f"{short.lower()} {version}", f"Licensed under CC {short} {version}.")


_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
)
TEMPLATES = (
    Template("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    Template("Apache-2.0", "apache 2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", "apache 2.0", "Apache License Version 2.0", title=True),
    Template("MPL-1.1", "mozilla 1.1", "Mozilla Public License Version 1.1", title=True),
    Template("MPL-2.0", "mozilla 2.0", "Mozilla Public License Version 2.0", title=True),
    Template("MPL-2.0", "mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("MPL-1.1", "mozilla 1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    Template("MIT", "permission charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    Template("MIT", "mit", "Released under the MIT License."),
    Template("ISC", "permission fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    Template("ISC", "isc", "Released under the ISC License."),
    *(Template("BSD-2-Clause", text.lower().split()[0], text) for text in _CONDITIONS),
    Template("BSD-3-Clause", "neither endorse", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    Template("BSD-2-Clause", "2-clause", "Released under the BSD 2-Clause License."),
    Template("BSD-3-Clause", "3-clause", "Released under the BSD 3-Clause License."),
    Template("CC0-1.0", "cc0", "Dedicated to the public domain under CC0 1.0 Universal."),
    Template("CC0-1.0", "cc0 universal", "CC0 1.0 Universal", title=True),
    Template("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    Template("proprietary", "all rights reserved", "All rights reserved."),
    Template("LGPL-2.0", "library 2", "GNU Library General Public License Version 2", title=True),
    *_gnu_templates(),
    *_creative_commons_templates(),
)
# A licence that consists of another and more: where both are found, it is the first.
REFINES = {"BSD-3-Clause": "BSD-2-Clause"}
# Copyright lines of all licences have these words, so they count only where nothing else is found.
WEAKEST = "proprietary"
_TERM = re.compile(rb"[a-z0-9]+(?:[.-][a-z0-9]+)*")
_IDENTIFIER = re.compile(rb"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+(?: (?:OR|AND|WITH) [A-Za-z0-9.+-]+)*)")
# A title stands among the first terms of a licence text.
_OPENING = 12


def terms(text: bytes) -> list[bytes]:
    return _TERM.findall(text.lower())


def _template_terms() -> set[bytes]:
    return {t for template in TEMPLATES for t in terms(template.text.encode())}


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of texts with each term of the templates; the empty term counts all texts."""
    wanted, counts = _template_terms(), Counter()
    for batch in batches:
        for text in as_bytes(batch.column(0)):
            counts.update(wanted.intersection(w.strip(b".,;:()") for w in set(text.lower().split())))
            counts[b""] += 1
    yield pa.RecordBatch.from_arrays([pa.array([t.decode() for t in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["term", "texts"])


def term_weights(files: DataFrame, text_col: str) -> dict[bytes, float]:
    """Inverse document frequency of the templates' terms over all files."""
    rows = files.select(F.col(text_col)).mapInArrow(_document_counts, "term string, texts bigint").groupBy("term").agg(F.sum("texts").alias("texts")).collect()
    counts = {r["term"].encode(): r["texts"] for r in rows}
    total = counts.get(b"", 0)
    return {t: 1 + math.log((1 + total) / (1 + counts.get(t, 0))) for t in _template_terms()}


def _vector(found: list[bytes], weights: dict[bytes, float]) -> dict[bytes, float]:
    """TF-IDF vector of length 1; terms that no template has weigh as much as the rarest."""
    rare = max(weights.values())
    vector = {t: n * weights.get(t, rare) for t, n in Counter(found).items()}
    length = math.sqrt(sum(v * v for v in vector.values())) or 1.0
    return {t: v / length for t, v in vector.items()}


class LicenceScanner:
    """Finds the passages of a text that match a template."""

    def __init__(self, weights: dict[bytes, float], min_cosine: float):
        self.weights, self.min_cosine = weights, min_cosine
        # A passage is lined up with a template by the rarest term that the template needs.
        self.by_term: dict[bytes, list[tuple]] = {}
        for template in TEMPLATES:
            found, needed = terms(template.text.encode()), template.needed.encode().split()
            anchor = max(needed, key=lambda t: (weights[t], t))
            self.by_term.setdefault(anchor, []).append((template, found.index(anchor), len(found), _vector(found, weights), frozenset(needed)))
        self.quick = re.compile(b"|".join(map(re.escape, sorted(self.by_term))), re.IGNORECASE)

    def matches(self, found: list[bytes]) -> Iterator[tuple[float, int, int, Template]]:
        """Cosine, first and last term, and template of every matching passage."""
        for at, term in enumerate(found):
            for template, offset, size, vector, needed in self.by_term.get(term, ()):
                start = max(0, at - offset)
                passage = found[start : at - offset + size]
                if needed.issubset(passage):
                    cosine = sum(v * vector.get(t, 0.0) for t, v in _vector(passage, self.weights).items())
                    if cosine >= self.min_cosine:
                        yield cosine, start, start + len(passage), template

    def scan(self, text: bytes) -> dict | None:
        """Licence of a text, the cosine of its best passage, the share of terms in matching passages, and whether it opens with a title."""
        stated = _IDENTIFIER.search(text)
        if not stated and not self.quick.search(text):
            return None
        found = terms(text)
        passages = sorted(self.matches(found), key=lambda m: (m[3].licence == WEAKEST, -round(m[0], 2), m[1], m[3].licence))
        if not passages:
            return {"licence": stated[1].decode(), "cosine": 1.0, "share": 0.0, "opens": False} if stated else None
        # "Licensed under the ..." is a notice, not a title.
        titles = [m for m in passages if m[3].title and m[1] < _OPENING and found[m[1] - 1 : m[1]] not in ([b"the"], [b"under"])]
        cosine, _, _, best = (titles or passages)[0]
        names = {m[3].licence for m in passages}
        licence = next((more for more, less in REFINES.items() if best.licence == less and more in names), best.licence)
        covered, end = 0, 0
        for _, a, b, _ in sorted(passages, key=lambda m: m[1]):
            covered, end = covered + max(0, b - max(a, end)), max(end, b)
        return {"licence": stated[1].decode() if stated else licence, "cosine": 1.0 if stated else min(cosine, 1.0), "share": covered / len(found), "opens": bool(titles)}


def stated_licence(text: Column | str, weights: dict[bytes, float], min_cosine: float) -> Column:
    """What :meth:`LicenceScanner.scan` finds in each text; null where it finds nothing."""

    def of(texts: pa.Array) -> pa.Array:
        scanner = LicenceScanner(weights, min_cosine)
        return pa.array([scanner.scan(t) for t in as_bytes(texts)], pa.struct([("licence", pa.string()), ("cosine", pa.float64()), ("share", pa.float64()), ("opens", pa.bool_())]))

    return arrow_udf(of, "struct<licence:string,cosine:double,share:double,opens:boolean>")(text)


def folder_of(path: Column) -> Column:
    """The folder of a path; files at the top are in the folder with the empty name."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(files: DataFrame, id_col: str, path_col: str, text_col: str, min_cosine: float = 0.6, min_share: float = 0.3) -> DataFrame:
    """Licence of every file: id, path, licence, cosine, origin (``stated``, ``inherited`` or null), licence_file.

    A file is a licence file if matching passages have at least ``min_share``
    of its terms, or if it opens with the title of a long licence. Where a
    folder has several, the best match holds, then the first path. An SPDX
    identifier goes before all passages. Null texts state nothing; files without a path inherit
    nothing. Repeated rows are all listed.
    """
    weights = term_weights(files, text_col)
    scanned = checkpointed(files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), folder_of(F.col(path_col)).alias("folder"), stated_licence(text_col, weights, min_cosine).alias("own")))
    order = F.struct((-F.round("own.cosine", 6)).alias("rank"), F.col("path").alias("licence_file"), F.col("own.licence").alias("licence"))
    holders = scanned.where((F.col("own.opens") | (F.col("own.share") >= min_share)) & F.col("path").isNotNull()).groupBy("folder").agg(F.min(order).alias("holder"))
    # Folders, not files, are joined with the folders above them.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    pairs = scanned.select("folder").where(F.col("folder").isNotNull()).distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = pairs.join(holders.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max_by("holder", F.length("above")).alias("holder"))
    stated = F.col("own").isNotNull()
    joined = scanned.join(nearest, "folder", "left")
    return joined.select(
        F.col("id").alias(id_col),
        "path",
        F.coalesce("own.licence", "holder.licence").alias("licence"),
        "own.cosine",
        F.when(stated, "stated").when(F.col("holder").isNotNull(), "inherited").alias("origin"),
        F.when(~stated, F.col("holder.licence_file")).alias("licence_file"),
    )


def document_licences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence of every document, in folders by source, language and hundreds of ids."""
    docs = documents(spark, tables_dir)
    path = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.floor(F.col("doc_id") / 100).cast("string"), F.col("doc_id").cast("string"))
    return file_licences(docs.select("doc_id", "text", path.alias("path")), "doc_id", "path", "text")
