"""Licences of files: statements matched to known texts by TF-IDF cosine, then inherited from parent folders.

Sentences, whole header blocks and whole licence files are compared with short notices,
headers and full texts of the known licences.  Words are weighed by how few licences use
them, so that names count and common phrases hardly do.  SPDX identifiers and reserved
rights are read by their form.  A file without a licence of its own takes that of the
nearest folder above it that has a licence file.  All work is joins and grouping.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from math import log
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.llm.tables import stored

# Names under which notices speak of each licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3 License", "GPL 3.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2 License", "GPL 2.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3 License", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3 License", "AGPL 3.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "MIT": ["MIT License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD-style license", "BSD 3-Clause License", "BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
_NOTICES = ("Licensed under the {}.", "This project is licensed under the {} - see the LICENSE file for details.")
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. "
    "You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_CC_OPENING = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
    "Creative Commons {} 4.0 International Public License (\"Public License\").")
# Usual headers and passages by licence identifier.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."],
    "GPL-3.0": [_GNU_HEADER.format(name="GNU General Public License", version=3)],
    "GPL-2.0": [_GNU_HEADER.format(name="GNU General Public License", version=2)],
    "LGPL-3.0": [_GNU_HEADER.format(name="GNU Lesser General Public License", version=3)],
    "AGPL-3.0": [_GNU_HEADER.format(name="GNU Affero General Public License", version=3)],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:"],
    # Both BSD licences begin so; the stricter one is assumed where no more is given.
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"],
    "CC-BY-4.0": [_CC_OPENING.format("Attribution")],
    "CC-BY-SA-4.0": [_CC_OPENING.format("Attribution-ShareAlike")],
    "CC-BY-NC-4.0": [_CC_OPENING.format("Attribution-NonCommercial")],
}
FULL_TEXTS = Path(__file__).with_name("licence_texts")
MIN_COSINE = 0.6
RESERVED = "LicenseRef-All-Rights-Reserved"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
_SPEAKS_OF_LICENCE = r"(?i)\b(?:licen[cs]ed?|permission\s+is\s+hereby\s+granted|redistribution\s+and\s+use\s+in\s+source)\b"
_ALL_RIGHTS_RESERVED = r"(?i)\ball\s+rights\s+(?:are\s+)?reserved\b"
_SPDX_PART = r"[A-Za-z0-9.+():-]*[A-Za-z0-9+)]"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_SPDX_PART}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_PART})*)"
_BETWEEN_BLOCKS = r"\n[ \t\r]*\n"
# A number after a full stop belongs to it, as in "v. 2.0".
_BETWEEN_SENTENCES = r"(?<=[.!?])\s++(?![0-9])"
_TERM = r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)?"
# What tells a file's licence, weakest first: the widest statement that matches counts.
_RESERVED, _SENTENCE, _BLOCK, _FILE, _IDENTIFIER = range(5)


def known_licences() -> dict[str, list[str]]:
    """Short notices, headers and full texts by licence identifier."""
    known = {licence: [notice.format(name) for name in names for notice in _NOTICES] + HEADERS.get(licence, [])
             for licence, names in NAMES.items()}
    for file in sorted(FULL_TEXTS.glob("*.txt")):
        known[file.stem].append(file.read_text("utf-8"))
    # The Affero licence is the general one under another name, but for its section on use over a network.
    general = (FULL_TEXTS / "GPL-3.0.txt").read_text("utf-8")
    known["AGPL-3.0"].append(general.replace("GNU General Public License", "GNU Affero General Public License")
                             .replace("GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE"))
    return known


def _weighed_templates(known: Mapping[str, Sequence[str]]) -> tuple[list[tuple[str, float]], list[tuple[str, int, str, float]]]:
    """The weight of each word of the known texts, and the words of each text with their share of its length."""
    templates = [(licence, Counter(re.findall(_TERM, text.lower()))) for licence, texts in known.items() for text in texts]
    users: dict[str, set[str]] = {}
    for licence, terms in templates:
        for term in terms:
            users.setdefault(term, set()).add(licence)
    idf = {term: log((len(known) + 1) / len(licences)) for term, licences in users.items()}
    shares = []
    for number, (licence, terms) in enumerate(templates):
        length = sum((n * idf[term]) ** 2 for term, n in terms.items()) ** 0.5
        shares += [(licence, number, term, n * idf[term] / length) for term, n in terms.items()]
    return list(idf.items()), shares


def match_statements(statements: DataFrame, known: Mapping[str, Sequence[str]] | None = None,
                     min_cosine: float = MIN_COSINE) -> DataFrame:
    """``statement_id, own_licence, cosine`` of the statements (``statement_id``, ``statement``) close enough to a known text.

    Of each licence's texts the closest counts.
    """
    known = known or known_licences()
    spark = statements.sparkSession
    idf, shares = _weighed_templates(known)
    # The known texts are fixed, so their words go to every task.
    weights = F.broadcast(spark.createDataFrame(idf, "term string, idf double"))
    reference = F.broadcast(spark.createDataFrame(shares, "own_licence string, template int, term string, share double"))
    words = F.regexp_extract_all(F.lower("statement"), F.lit(_TERM), F.lit(0))
    terms = (statements.select("statement_id", F.explode(words).alias("term"))
             .groupBy("statement_id", "term").agg(F.count(F.lit(1)).alias("n")))
    weight = F.col("n") * F.coalesce("idf", F.lit(log(len(known) + 1)))
    weighted = stored(terms.join(weights, "term", "left").select("statement_id", "term", weight.alias("weight")), "statement_terms")
    lengths = weighted.groupBy("statement_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    products = (weighted.join(reference, "term").groupBy("statement_id", "own_licence", "template")
                .agg(F.sum(F.col("weight") * F.col("share")).alias("product")))
    best = F.max(F.struct("cosine", "own_licence"))
    return (products.join(lengths, "statement_id").withColumn("cosine", F.least(F.lit(1.0), F.col("product") / F.col("length")))
            .where(F.col("cosine") >= min_cosine).groupBy("statement_id").agg(best.alias("best"))
            .select("statement_id", "best.own_licence", "best.cosine"))


def _statements(text: Column, is_licence_file: Column) -> Column:
    """What a text says of licences: sentences, also those cut by the end of a line, whole blocks, and a licence file as a whole."""
    def speaking(parts: Column, scope: int) -> Column:
        return F.transform(F.filter(parts, lambda part: part.rlike(_SPEAKS_OF_LICENCE)),
                           lambda part: F.struct(F.lit(scope).alias("scope"), part.alias("statement")))

    blocks = F.filter(F.split(text, _BETWEEN_BLOCKS), lambda block: block.rlike(_SPEAKS_OF_LICENCE))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_SPEAKS_OF_LICENCE))
    sentences = F.flatten(F.transform(F.concat(blocks, lines), lambda part: F.split(part, _BETWEEN_SENTENCES)))
    whole = F.when(is_licence_file, F.array(text)).otherwise(F.array().cast("array<string>"))
    found = F.concat(speaking(sentences, _SENTENCE), speaking(blocks, _BLOCK), speaking(whole, _FILE))
    return F.when(text.rlike(_SPEAKS_OF_LICENCE), F.array_distinct(found))


def scan_licences(files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text",
                  known: Mapping[str, Sequence[str]] | None = None, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per file: id, path, ``own_licence`` with its ``cosine``, ``licence`` in force and the folder it is ``inherited_from``.

    Paths are parted by ``/``.  A file may hold several statements: an SPDX identifier counts
    first and is given as written, then the widest match, then the closest, and of equal ones
    the last by name.  A file that only reserves all rights has the licence ``RESERVED``.
    Null texts hold no statement; files without a path inherit nothing.
    ``licence`` is null where neither the file nor a folder above it has one.  Ids must be
    unique.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    is_licence_file = F.coalesce(F.element_at(F.split(F.col(path_col), "/"), -1).rlike(LICENCE_FILE), F.lit(False))
    found = stored(files.select(
        F.col(id_col).alias("id"), F.col(path_col).alias("path"), is_licence_file.alias("is_licence_file"),
        F.when(text.contains("SPDX-License-Identifier:"), F.regexp_extract(text, _SPDX, 1)).alias("identifier"),
        text.rlike(_ALL_RIGHTS_RESERVED).alias("reserved"), _statements(text, is_licence_file).alias("statements")), "licence_statements")
    said = found.select("id", F.explode("statements").alias("said")).select(
        "id", "said.scope", "said.statement", F.unhex(F.sha2(F.col("said.statement").cast("binary"), 256)).alias("statement_id"))
    matched = match_statements(said.select("statement_id", "statement").distinct(), known, min_cosine)
    by_form = [(F.col("identifier") != "", _IDENTIFIER, F.col("identifier")), (F.col("reserved"), _RESERVED, F.lit(RESERVED))]
    all_found = said.join(matched, "statement_id").select("id", "scope", "cosine", "own_licence")
    for condition, scope, licence in by_form:
        all_found = all_found.unionByName(found.where(condition).select(
            "id", F.lit(scope).alias("scope"), F.lit(1.0).alias("cosine"), licence.alias("own_licence")))
    own = (all_found.groupBy("id").agg(F.max(F.struct("scope", "cosine", "own_licence")).alias("best"))
           .select("id", "best.own_licence", "best.cosine"))
    parts = F.split("path", "/")
    licensed = (found.select("id", "path", "is_licence_file").join(own, "id", "left")
                .withColumn("folder", F.array_join(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), "/")))
    licensed = stored(licensed, "licensed_files")

    declared = (licensed.where("is_licence_file and own_licence is not null")
                .groupBy(F.col("folder").alias("above")).agg(F.max(F.struct("cosine", "own_licence")).alias("best"))
                .select("above", F.col("best.own_licence").alias("folder_licence")))
    levels = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(levels)), lambda n: F.array_join(F.slice(levels, 1, n), "/"))
    folders = licensed.where("path is not null").select("folder").distinct().withColumn("above", F.explode(F.array_distinct(above)))
    nearest = Window.partitionBy("folder").orderBy(F.desc(F.length("above")))
    inherited = (folders.join(declared, "above").withColumn("nearest", F.row_number().over(nearest)).where("nearest = 1")
                 .select("folder", "folder_licence", F.col("above").alias("folder_above")))
    return (licensed.join(inherited, "folder", "left").select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), "own_licence", "cosine",
        F.coalesce("own_licence", "folder_licence").alias("licence"),
        F.when(F.col("own_licence").isNull(), F.col("folder_above")).alias("inherited_from")))
