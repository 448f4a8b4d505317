"""Licences of files: notices matched to templates by TF-IDF cosine, else inherited from a directory.

Every line that speaks of a licence or of rights is a notice, and so is the
whole text of a licence file.  Notices are compared with the templates as sparse
TF-IDF vectors, by joining on their terms.  A file without a notice of its own
takes the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.shared import stored, work_folder

#: Usual notices of common licences, in their customary words.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy."],
    "BSD-3-Clause": ["Released under the BSD License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Released under the Simplified BSD License."],
    "ISC": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3.", "Licensed under GPL v3."],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2.", "Licensed under GPL v2."],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.", "Licensed under LGPL v3."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Licensed under LGPL v2.1."],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.", "Licensed under AGPL v3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
                     "Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
                     "Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
                     "Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
                        "Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
                        "Licensed under CC BY-NC-ND 4.0."],
    "CC0-1.0": ["This work is licensed under a Creative Commons CC0 1.0 Universal License.", "Licensed under CC0 1.0."],
    "Proprietary": ["All rights reserved."],
}
NOTICE = r"(?i)\b(licen[cs]e[ds]?|copyright|rights reserved|spdx|permission is hereby granted|redistribution and use)\b"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: The least cosine at which a notice names a template's licence.
LEAST_COSINE = 0.5
#: Longer notices are compared in overlapping windows of so many terms, near the shortest and longest wordings.
WINDOW_TERMS = (12, 32)
#: The tag that names a licence by its short identifier.
TAG = r"spdx-license-identifier:\s*([\p{L}\p{N}.+-]+?)(?:-only|-or-later)?(?![\p{L}\p{N}.+-])"

#: A window without any of these words is no part of a notice.
KEY_WORDS = r"\b(granted|licen[cs]e[ds]?|copyright|rights|permission|redistribution|tag:)"


def _terms(text: Column) -> Column:
    """The words of a notice; a licence tag is one term, so that no two tags are alike."""
    text = F.lower(text)
    tags = F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda name: F.concat(F.lit("tag:"), name))
    return F.concat(tags, F.filter(F.split(F.regexp_replace(text, TAG, " "), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda t: t != ""))


def _windows(terms: Column) -> Column:
    """A notice's terms whole if they are few, and in overlapping windows."""
    def cut(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(terms) - size // 2, F.lit(1)), F.lit(size // 4))
        return F.when(F.size(terms) > size, F.transform(starts, lambda start: F.slice(terms, start, size)))

    none = F.array().cast("array<array<string>>")
    whole = F.when((F.size(terms) > 0) & (F.size(terms) <= WINDOW_TERMS[-1]), F.array(terms))
    windows = F.concat(*[F.coalesce(part, none) for part in (whole, *map(cut, WINDOW_TERMS))])
    return F.filter(windows, lambda window: F.concat_ws(" ", window).rlike(KEY_WORDS))


def _folder(path: Column) -> Column:
    """The directory of a path, empty for the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, path_col: str = "path",
                  text_col: str = "text", least: float = LEAST_COSINE) -> DataFrame:
    """``(path, licence, cosine, declared_in)`` of every distinct path.

    ``declared_in`` is the file that holds the notice: the path itself, or the
    licence file of the nearest directory above.  Files with neither have nulls.
    Of equally close templates the first by name counts, and of several licence
    files in a directory the closest match.  Null paths are left out; a null text
    holds no notice; other columns are not read.
    """
    spark = files.sparkSession
    files = files.where(F.col(path_col).isNotNull()).select(F.col(path_col).alias("path"), F.coalesce(text_col, F.lit("")).alias("text"))
    whole = F.col("path").rlike(LICENCE_FILE)
    notices = files.select("path", F.explode(F.concat(
        F.when(whole, F.array("text")).otherwise(F.array().cast("array<string>")),
        F.filter(F.split("text", r"\R"), lambda line: line.rlike(NOTICE)))).alias("line")) \
        .select("path", _terms(F.col("line")).alias("terms")) \
        .select("path", F.explode(_windows(F.col("terms"))).alias("terms")).select("path", F.array_sort("terms").alias("terms")) \
        .select("path", F.sha2(F.concat_ws(" ", "terms"), 256).alias("notice"), "terms")
    folder = work_folder(spark, "licences")
    notices = stored(notices, f"{folder}/notices")
    # Files repeat a few notices; each distinct one is compared once, with its count of files kept for the weights.
    distinct = notices.groupBy("notice").agg(F.count("*").alias("files"), F.any_value("terms").alias("terms"))
    notices_of = [(name, notice) for name, wordings in (templates or TEMPLATES).items()
                  for notice in [*wordings, f"SPDX-License-Identifier: {name}"]]
    asked = spark.createDataFrame(notices_of, "licence string, template string") \
        .select("licence", "template", F.explode(_terms(F.col("template"))).alias("term")).groupBy("licence", "template", "term") \
        .agg(F.count("*").alias("tf"))

    terms = distinct.select("notice", "files", F.explode("terms").alias("term")).groupBy("notice", "files", "term").agg(F.count("*").alias("tf"))
    terms = stored(terms, f"{folder}/terms")
    known = terms.groupBy("term").agg(F.sum("files").alias("df"))
    total = notices.agg(F.count("*").alias("total"))
    idf = F.log((F.col("total") + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    weighted = terms.join(known, "term").crossJoin(total).select("notice", "term", (F.col("tf") * idf).alias("w"))
    asked = asked.join(known, "term", "left").crossJoin(total).select("licence", "template", "term", (F.col("tf") * idf).alias("v"))
    lengths = weighted.groupBy("notice").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    asked_lengths = asked.groupBy("template").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("asked_length"))
    matched = weighted.join(asked, "term").groupBy("notice", "licence", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot")) \
        .join(lengths, "notice").join(asked_lengths, "template") \
        .select("notice", "licence", (F.col("dot") / F.col("length") / F.col("asked_length")).alias("cosine")) \
        .where(F.col("cosine") >= least) \
        .groupBy("notice").agg(F.min(F.struct((-F.round("cosine", 12)).alias("far"), "licence")).alias("best"))

    own = stored(notices.select("path", "notice").join(matched, "notice").groupBy("path").agg(F.min("best").alias("best")), f"{folder}/own")
    folders = own.where(F.col("path").rlike(LICENCE_FILE)).groupBy(_folder(F.col("path")).alias("folder")) \
        .agg(F.min(F.struct("best", "path")).alias("above"))
    paths = files.select("path").distinct().join(own, "path", "left")
    parts = F.split(_folder(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.concat_ws("/", F.slice(parts, 1, n)).alias("folder")))
    # Files of one directory inherit alike, so directories are looked up, not files.
    homes = paths.where(F.col("best").isNull()).select(_folder(F.col("path")).alias("home"), F.explode(above).alias("up")).distinct() \
        .join(folders, F.col("up.folder") == F.col("folder")).groupBy("home").agg(F.max_by("above", "up.depth").alias("above"))
    found = paths.join(homes, F.col("best").isNull() & (_folder(F.col("path")) == F.col("home")), "left")
    best = F.coalesce("best", "above.best")
    return found.select("path", best["licence"].alias("licence"), (-best["far"]).alias("cosine"),
                        F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("above.path")).alias("declared_in"))
