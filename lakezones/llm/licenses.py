"""Licences of files: notices matched to templates, and inherited from directories.

Wherever a file speaks of a licence, the line, the paragraph, the whole comment and the stretch from the
first such paragraph to the last are notices, so licence texts and headers are compared whole.  Templates are
full licence texts, standard headers, titles and SPDX tags.  Notices and templates are vectors of TF-IDF
weights over words, and a notice has the licence of the template at the largest cosine.
Files without a notice of their own take the licence file of the nearest directory above them.  A licence file
or a statement of a licence that matches nothing is "unknown" and stops that search.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakezones.llm.scratch import Scratch

_GNU = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more
details. You should have received a copy of the GNU {name} along with this {what}. If not, see
<https://www.gnu.org/licenses/>."""


def _gnu(name: str, version: str, what: str = "program") -> list[str]:
    """The standard header, whole and as its first paragraph, and titles."""
    header = _GNU.format(name=name, version=version, what=what)
    return [header, header.split(f" This {what} is distributed")[0], f"GNU {name} version {version}",
            f"This work is licensed under the GNU {name}, version {version}"]


NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License."""],
    "MIT": ["Released under the MIT License", "The MIT License"],
    "GPL-2.0": _gnu("General Public License", "2"),
    "GPL-3.0": _gnu("General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "library"),
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License",
                     "Redistribution and use in source and binary forms under the BSD 3-Clause License"],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
}
"""Short notices, titles and standard headers of common licences, by SPDX name."""

FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1",
              "LGPL-3.0", "MIT", "MPL-2.0")
"""Licences whose whole text lies in ``license_texts``."""


def standard_templates() -> dict[str, list[str]]:
    """All templates of each licence: its notices, its SPDX tags and its full text."""
    templates = {}
    for name, notices in NOTICES.items():
        tags = [name, f"{name}-only", f"{name}-or-later", f"{name}+"] if "GPL" in name else [name]
        full = [pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()] if name in FULL_TEXTS else []
        templates[name] = [*notices, *(f"SPDX-License-Identifier: {tag}" for tag in tags), *full]
    return templates


MIN_COSINE = 0.6
NOTICE = r"(?i)licen[cs]e|spdx|redistribut|permission is hereby|software is provided|creative commons|\bcc0\b"
CODE_LINE = r"(?m)^(?![ \t]*(?:#|//|/?\*|--|;|%)).*$"
"""A line that isn't a comment in any common language."""

STATEMENT = r"(?i)spdx-license-identifier:|licen[cs]ed (?:under|to you)|all rights reserved|\bproprietary\b"
"""What states terms of its own, known or not; other texts may just speak of licences."""

UNKNOWN = "unknown"

LICENSE_FILE = r"(?i)^(licen[cs]e|copying)(\..*)?$"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)"), lambda w: F.length(w) > 0)


def _counted(frame: DataFrame, key: list[str]) -> DataFrame:
    return frame.select(*key, F.explode(_words(F.col("text"))).alias("word")).groupBy(*key, "word").agg(
        F.count("*").alias("times"))


def _notices(text: Column) -> Column:
    """The parts of a text that speak of a licence, from single lines to all paragraphs between the first and the last."""
    paragraphs = F.split(text, r"(?:\r?\n[ \t#/*;%-]*){2,}")
    speaks = F.transform(paragraphs, lambda part: part.rlike(NOTICE))
    first = F.array_position(speaks, F.lit(True)).cast("int")
    last = (F.size(paragraphs) + 1 - F.array_position(F.reverse(speaks), F.lit(True))).cast("int")
    stretch = F.array_join(F.slice(paragraphs, first, last - first + 1), "\n")
    parts = F.concat(F.split(text, r"[\r\n]+"), paragraphs, F.split(text, CODE_LINE))
    return F.array_distinct(F.concat(F.filter(parts, lambda part: part.rlike(NOTICE)), F.array(stretch)))


def match_notices(notices: DataFrame, templates: Mapping[str, Sequence[str]], min_cosine: float) -> DataFrame:
    """(text, license, cosine) for each distinct notice text that is like enough to a template.

    Words weigh more the fewer templates have them; a word of none weighs most and counts in the
    notice's length, so long prose that merely mentions a licence matches nothing.  Ties go to the first
    name.  Equal notices are matched once, however many files carry them.
    """
    spark = notices.sparkSession
    rows = [(name, i, text) for name, texts in templates.items() for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "license string, template int, text string")
    terms = _counted(table, ["license", "template"])
    rare = F.log(F.lit(1.0 + len(rows)) / (1 + F.col("templates"))) + 1
    weights = terms.groupBy("word").agg(F.count("*").alias("templates")).select("word", rare.alias("idf"))
    unseen = F.log(F.lit(1.0 + len(rows))) + 1
    terms = terms.join(weights, "word").select("license", "template", "word", (F.col("times") * F.col("idf")).alias("weight"))
    lengths = terms.groupBy("license", "template").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("template_length"))
    texts = notices.select("text").distinct().withColumn("notice", F.xxhash64("text"))
    words = (_counted(texts, ["notice"]).join(F.broadcast(weights), "word", "left")
             .withColumn("weight", F.col("times") * F.coalesce("idf", unseen)).drop("idf"))
    sizes = words.groupBy("notice").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    dots = words.join(F.broadcast(terms.withColumnRenamed("weight", "template_weight")), "word").groupBy(
        "notice", "license", "template").agg(F.sum(F.col("weight") * F.col("template_weight")).alias("dot"))
    cosine = F.col("dot") / (F.col("length") * F.col("template_length"))
    best = (dots.join(F.broadcast(lengths), ["license", "template"]).join(sizes, "notice").withColumn("cosine", cosine)
            .where(F.col("cosine") >= min_cosine).groupBy("notice")
            .agg(F.min(F.struct((-F.col("cosine")).alias("worse"), "license")).alias("best")))
    return texts.join(best, "notice").select("text", "best.license", (-F.col("best.worse")).alias("cosine"))


def file_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] | None = None,
                  min_cosine: float = MIN_COSINE, path_column: str = "path", text_column: str = "text") -> DataFrame:
    """(path, license, cosine, inherited_from) for each distinct path of ``files``.

    ``templates`` holds the texts of each licence, by default ``standard_templates()``.  A file's own licence
    is that of its best notice, anywhere in its text; inherited_from is then null.  Licence files with any text and
    files that state terms have the licence "unknown" if no notice matches.
    Other files inherit from the licence file in the nearest directory above, or their own; without one
    the licence is null.  Paths are parts separated by "/"; a null path counts as an empty one.  Null and
    empty texts have no notice.  Rows with a repeated path are one file.  Other columns are ignored.
    """
    path = F.coalesce(F.col(path_column).cast("string"), F.lit(""))
    named = files.select(path.alias("path"), F.col(text_column).cast("string").alias("text"))
    with Scratch(files.sparkSession, "licenses") as scratch:
        notices = scratch.table(named.where(F.col("text").rlike(NOTICE)).select(
            "path", F.explode(_notices(F.col("text"))).alias("text")))
        matched = match_notices(notices, templates or standard_templates(), min_cosine)
        best = F.min(F.struct((-F.col("cosine")).alias("worse"), "license")).alias("best")
        known = scratch.table(notices.join(matched, "text").groupBy("path").agg(best).select(
            "path", "best.license", (-F.col("best.worse")).alias("cosine")))

        folder = F.regexp_replace("path", "/?[^/]*$", "")
        name = F.element_at(F.split("path", "/"), -1)
        states = F.col("text").rlike(STATEMENT) | (name.rlike(LICENSE_FILE) & F.col("text").rlike(r"\S"))
        unknown = named.where(states).select("path").distinct().join(known, "path", "left_anti")
        own = scratch.table(known.union(unknown.select("path", F.lit(UNKNOWN), F.lit(None).cast("double"))))
        sources = own.where(name.rlike(LICENSE_FILE)).withColumn("folder", folder).groupBy("folder").agg(
            F.min(F.struct("path", "license")).alias("source"))
        # directories, not files, look for the nearest licence above them
        paths = named.select("path").distinct().withColumn("folder", folder)
        parts = F.split("folder", "/")
        above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
            n.alias("depth"), F.concat_ws("/", F.slice(parts, 1, n)).alias("above")))
        nearest = (paths.select("folder").distinct().select("folder", F.explode(above).alias("a"))
                   .select("folder", "a.depth", "a.above")
                   .join(sources.withColumnRenamed("folder", "above"), "above").groupBy("folder")
                   .agg(F.max(F.struct("depth", "source")).alias("nearest")))
        nearest = scratch.table(nearest.select("folder", F.col("nearest.source.path").alias("from"),
                                               F.col("nearest.source.license").alias("given")))
        return scratch.result(
            paths.join(own, "path", "left").join(nearest, "folder", "left").select(
                "path", F.coalesce("license", "given").alias("license"), "cosine",
                F.when(F.col("license").isNull(), F.col("from")).alias("inherited_from")))
