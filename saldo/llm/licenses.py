"""Licence scan of file trees: notices compared with templates, then inheritance.

A file's licence notice is compared with the templates by the cosine of their
TF-IDF vectors.  Files without a notice of their own take the licence of the
nearest directory above them that holds a licence file.  The scan is made of
built-in functions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.session import cut_lineage

#: GNU licences: identifier, what stands before "General Public License", version.
GNU = (
    ("GPL-1.0", "", "1"),
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
)


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The usual notices of every GNU licence.  All have the same wordings, so that
    only name and version tell them apart."""
    for license, kind, version in GNU:
        name = f"GNU {kind}General Public License"
        yield license, f"This work is licensed under the {name}, version {version}."
        for terms in (f"; either version {version} of the License, or (at your option) any later version.", f"; version {version} of the License."):
            grant = f"This program is free software; you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation{terms}"
            yield license, grant
            for address in ("see https://www.gnu.org/licenses/.", "write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."):
                yield license, (
                    f"{grant} This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
                    f"implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should "
                    f"have received a copy of the {name} along with this program; if not, {address}"
                )


def _full_texts() -> Iterator[tuple[str, str]]:
    """The whole licences, from the files ``license_texts/<identifier>.txt``."""
    for file in sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        if file.name.endswith(".txt"):
            yield file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")


#: Licence and wording: short forms, file headers and full texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
    ),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice. Neither the "
        "name of the copyright holder nor the names of its contributors may be used to endorse or promote products.",
    ),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "MPL-1.1",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/ Software "
        'distributed under the License is distributed on an "AS IS" basis, WITHOUT WARRANTY OF ANY KIND, either express or implied. '
        "See the License for the specific language governing rights and limitations under the License.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    *_gnu_notices(),
    *_full_texts(),
)
#: Words that mark a line as part of a licence notice.
CUES = ("licen", "copyright", "warrant", "redistribut", "permission", "public domain", "spdx")


def notices(text: Column, whole: Column) -> Column:
    """What may be the licence notice of a text: the lines with a cue word, the
    paragraphs with one, as notices are often wrapped, and where ``whole`` is true
    the text itself.  Null if no line has a cue word."""

    def with_cue(parts: Column) -> Column:
        return F.array_join(F.filter(parts, lambda part: part.rlike("(?i)" + "|".join(CUES))), "\n")

    # Lines without letters and digits, such as a lone comment sign, end a paragraph.
    found = F.array(with_cue(F.split(text, "\n")), with_cue(F.split(text, r"\n[^\p{L}\p{N}]*\n")))
    # Most texts have no such word at all; a plain search for it is much cheaper.
    lower = F.lower(text)
    marked = lower.contains(CUES[0])
    for cue in CUES[1:]:
        marked = marked | lower.contains(cue)
    return F.when(marked, F.array_distinct(F.when(whole, F.array_append(found, text)).otherwise(found)))


def _term_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, term, tf) of the column ``text``; tf grows with the logarithm of the
    count, or else "the" and "of" would make all long texts alike."""
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda w: w != "")
    return rows.select(*keys, F.explode(words).alias("term")).groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def match_notices(found: DataFrame, templates: DataFrame) -> DataFrame:
    """(id, own_license, similarity): the template most similar to any notice of
    every row of ``found`` (id, notices), whose ids are distinct.

    ``templates`` is a small table (license, text).  A term weighs more the fewer
    of its licences use it, so a result doesn't depend on the other files.
    """
    licenses = templates.agg(F.count_distinct("license").alias("licenses"))
    rarest = F.log(F.col("licenses") + 1) + 1
    terms = _term_counts(templates.withColumn("template", F.xxhash64("license", "text")).distinct(), "template", "license")
    uses = terms.groupBy("term").agg(F.count_distinct("license").alias("uses"))
    terms = terms.join(uses, "term").crossJoin(licenses).withColumn("idf", rarest - F.log(F.col("uses") + 1))
    terms = terms.withColumn("v", F.col("tf") * F.col("idf"))
    norms = terms.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"))
    known = F.struct("template", "license", (F.col("v") / F.col("norm")).alias("v"))
    vocabulary = terms.join(norms, "template").groupBy("term", "idf").agg(F.collect_list(known).alias("known"))

    counts = _term_counts(found.select("id", F.posexplode("notices").alias("part", "text")), "id", "part")
    weights = counts.join(F.broadcast(vocabulary), "term", "left").join(F.broadcast(licenses)).withColumn("w", F.col("tf") * F.coalesce("idf", rarest))
    weights = weights.withColumn("norm", F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id", "part"))))
    shared = weights.select("id", "part", (F.col("w") / F.col("norm")).alias("w"), F.explode("known").alias("k"))
    cosine = shared.groupBy("id", "part", "k.template", "k.license").agg(F.round(F.sum(F.col("w") * F.col("k.v")), 9).alias("similarity"))
    best = cosine.groupBy("id").agg(F.max(F.struct("similarity", "license")).alias("best"))
    return best.select("id", F.col("best.license").alias("own_license"), "best.similarity")


def scan(files: DataFrame, templates: DataFrame, threshold: float = 0.6) -> DataFrame:
    """``files`` (path, text and any other columns) without the text, with
    own_license, similarity, license and inherited_from, which replace columns of
    the same names.

    ``own_license`` is that of the file's own notice, or of the whole text of a
    licence file, if it is at least ``threshold`` similar to a template.  ``license`` is the same or else that of
    the nearest ancestor directory, named by ``inherited_from``, with a licence
    file (LICENSE, LICENCE, COPYING or NOTICE, any ending).  Several licence
    files of one directory give its most similar one, then the first by name.
    Null and empty texts have no notice; a null path has no directory.
    """
    added = ("own_license", "similarity", "license", "inherited_from")
    file = F.struct(*[F.col(f"`{c}`") for c in files.columns if c != "text" and c not in added]).alias("file")  # its columns may have any name
    holds_licence = F.regexp_extract("path", "[^/]*$", 0).rlike(r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$")
    found = files.select(file, "path", notices(F.col("text"), holds_licence).alias("notices"))
    found = found.withColumn("id", F.when(F.col("notices").isNotNull(), F.xxhash64("notices")))
    own = match_notices(found.where("id is not null").select("id", "notices").dropDuplicates(["id"]), templates)
    # Stored, so that it is computed once and the join can split notices that many files share.
    own = cut_lineage(own.where(F.col("similarity") >= threshold), files.sparkSession, "notice_licenses")
    named = found.drop("notices").join(own, "id", "left").drop("id").withColumn("directory", F.regexp_replace("path", "[^/]*$", ""))
    held = named.where(holds_licence & F.col("own_license").isNotNull())
    held = held.groupBy(F.col("directory").alias("inherited_from")).agg(F.max_by("own_license", F.struct("similarity", "own_license")).alias("inherited"))
    above = named.where("directory is not null").select("directory").distinct()
    steps = F.split("directory", "/")
    above = above.select("directory", F.explode(F.transform(steps, lambda _, i: F.array_join(F.slice(F.concat(steps, F.array(F.lit(""))), F.lit(1), i), "/"))).alias("a"))
    above = above.select("directory", F.when(F.col("a") == "", "").otherwise(F.concat("a", F.lit("/"))).alias("inherited_from"))
    nearest = above.join(held, "inherited_from").groupBy("directory").agg(F.max_by(F.struct("inherited_from", "inherited"), F.length("inherited_from")).alias("up"))
    everything = named.join(nearest, "directory", "left")
    return everything.select(
        "file.*",
        "own_license",
        "similarity",
        F.coalesce("own_license", "up.inherited").alias("license"),
        F.when(F.col("own_license").isNull(), F.col("up.inherited_from")).alias("inherited_from"),
    )
