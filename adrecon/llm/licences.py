"""Licence scans: texts reduced to a canonical form and looked up by digest among known licences.

The canonical form drops what differs between copies of the same licence: case,
punctuation, line breaks, copyright lines, names of holders and equivalent
spellings.  Whole licences are kept in the folder ``licence_texts``.  A whole
document is looked up, and so is each of its lines, because a licence is often
named in one line of a longer text.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrecon.llm.tables import written

#: Words that licences spell in more than one way, and the spelling that counts.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non infringement": "noninfringement", "merchantibility": "merchantability", "organisation": "organization",
    "favour": "favor", "acknowledgement": "acknowledgment", "whilst": "while", "per cent": "percent",
    "copyright owner": "copyright holder", "https": "http",
}

#: The names in texts that every project fills in for itself, and what stands for them.
FILLED_IN = {
    r"neither[^\p{L}]+the[^\p{L}]+names?[^\p{L}]+of\b[\s\S]{1,200}?\bnor[^\p{L}]+the[^\p{L}]+names?[^\p{L}]+of\b[\s\S]{1,200}?\bmay\b":
        "neither the name of the copyright holder nor the names of its contributors may",
    r"software[^\p{L}]+is[^\p{L}]+provided[^\p{L}]+by\b[\s\S]{1,200}?\bas[^\p{L}]+is\b": "software is provided by the copyright holders as is",
    r"in[^\p{L}]+no[^\p{L}]+event[^\p{L}]+shall\b[\s\S]{1,200}?\bbe[^\p{L}]+liable\b": "in no event shall the copyright holders be liable",
}

#: Licences whose copies often begin with a title, and the titles.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The BSD License", "BSD License"],
    "Zlib": ["zlib License", "The zlib License"], "Unlicense": ["The Unlicense"],
}

#: Passages that copies of a licence have in one of several wordings, in canonical form.
WORDINGS = [
    ("51 franklin st ", ["51 franklin street "]),
    ("51 franklin street fifth floor boston ma 02110 1301 usa",
     ["59 temple place suite 330 boston ma 02111 1307 usa", "675 mass ave cambridge ma 02139 usa", "http fsf org"]),
    ("write to the free software foundation inc http fsf org", ["see http www gnu org licenses"]),
    ("gnu lesser general public license instead of this license", ["gnu library general public license instead of this license"]),
    ("http www gnu org licenses why not lgpl html", ["http www gnu org philosophy why not lgpl html"]),
    ("ty coon", ["moe ghoul"]), ("copyright yyyy name of copyright holder ", [""]),
]

#: One-line notices of licences: name and text.
NOTICES = [
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."), ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"), ("GPL-3.0", "Released under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *[(licence, begin + name) for licence, names in {
        "BSD-2-Clause": ["the BSD 2-Clause License"], "BSD-3-Clause": ["the BSD 3-Clause License"],
        "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
        "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
        "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    }.items() for name in names for begin in ("Licensed under ", "Released under ", "This project is licensed under ", "This work is licensed under ")],
    *[(licence, f"SPDX-License-Identifier: {licence}{end}") for licence, ends in {
        "BSD-2-Clause": [""], "MPL-2.0": [""], "ISC": [""], "CC0-1.0": [""],
        **dict.fromkeys(("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"), ["", "-only", "-or-later"]),
    }.items() for end in ends],
]


def whole_licences() -> list[tuple[str, str]]:
    """Name and text of every licence in ``licence_texts``, with and without titles and numbers of clauses."""
    found = []
    for file in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")):
        text = file.read_text("utf-8")
        found += [(file.stem, text)]
        if file.stem in TITLES:
            found += [(file.stem, "\n".join([title, rights, body])) for title in ["", *TITLES[file.stem]]
                      for rights in ("", "All rights reserved.") for body in (text, re.sub(r"(?m)^ *\d\. ", "", text))]
    return found


KNOWN_LICENCES = [*whole_licences(), *NOTICES]


def canonical(text: Column) -> Column:
    """The text's canonical form; empty for null."""
    text = F.lower(F.coalesce(text, F.lit("")))
    lines = F.regexp_replace(text, r"(?m)^[^\p{L}\n©]*(copyright\b|©|\(c\))[^\n]*(\d{4}|©|\(c\)|all rights reserved)[^\n]*$", " ")
    claims = F.contains(text, F.lit("copyright")) | F.contains(text, F.lit("©")) | F.contains(text, F.lit("(c)"))
    for passage, counted in FILLED_IN.items():
        lines = F.regexp_replace(lines, passage, counted)
    text = F.regexp_replace(F.when(claims, lines).otherwise(text), r"[^\p{L}\p{N}]+", " ")
    text = F.concat(F.lit(" "), text, F.lit(" "))
    for spelling, counted in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {counted} "))
    return F.trim(text)


def known_digests(spark: SparkSession, licences: list[tuple[str, str]] | None = None) -> DataFrame:
    """``licence`` and ``known``, digests of its canonical text in every usual wording, for a given or the built-in list."""
    rows = spark.createDataFrame(licences or KNOWN_LICENCES, "licence string, text string").select("licence", canonical(F.col("text")).alias("text"))
    # Copies end with the instructions for use, with the terms, or with the line that closes the terms.
    terms = F.regexp_extract("text", r"^(.*) end of terms and conditions", 1)
    wordings = [F.when(terms != "", F.array("text", terms, F.concat(terms, F.lit(" end of terms and conditions")))).otherwise(F.array("text"))]
    wordings += [F.array("text", *[F.replace("text", F.lit(passage), F.lit(other)) for other in others]) for passage, others in WORDINGS]
    for wording in wordings:
        rows = rows.select("licence", F.explode(F.array_distinct(wording)).alias("text"))
    return rows.select("licence", F.sha2("text", 256).alias("known")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: the id, ``licence``, ``whole_text``, ``lines``.

    ``whole_text`` tells whether the entire document is that licence, ``lines``
    how many of its lines are.  Null and empty texts match nothing.  Rows that
    repeat an id count as one document.
    """
    known, _ = written(docs.sparkSession, known if known is not None else known_digests(docs.sparkSession), "known-licences")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.split("text", r"\n")
    # The lines, and after them the whole text; a text of one line is both.
    parts = rows.select("id", F.size(lines).alias("n"), F.posexplode(
        F.when(F.size(lines) > 1, F.concat(lines, F.array("text"))).otherwise(lines)).alias("at", "part"))
    # Without the coalesce the join would first filter out null digests, and so compute each one twice.
    digests = parts.select("id", (F.col("at") < F.col("n")).alias("is_line"),
                           ((F.col("at") == F.col("n")) | (F.col("n") == 1)).alias("is_whole"),
                           F.coalesce(F.sha2(canonical(F.col("part")), 256), F.lit("")).alias("digest"))
    found = digests.join(known, digests["digest"] == known["known"])
    return found.groupBy("id", "licence").agg(F.max("is_whole").alias("whole_text"),
                                              F.sum(F.col("is_line").cast("long")).alias("lines")) \
        .withColumnRenamed("id", id_col)
