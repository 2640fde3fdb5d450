"""Finding licence notices in documents.

Documents are read in overlapping windows a little longer than the templates of
a size class. Of a window only those 5-word shingles count that some template of
the class has, and windows with too few of them for any template are passed over,
which nearly all are. The rest and the templates get MinHash values; each value is
a band, and one equal band makes a window a candidate. A template of which four
fifths lie in a window has a similarity of at least 0.45 with it, so that 12 bands
miss fewer than one in a thousand. Candidates are then checked exactly: at least
0.8 of the template's shingles must stand in the window. Notices of sister licences
differ in a word or two, so of matches that overlap only the best ones count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.llm.decontamination import BREAKS
from cartwise.llm.tables import lower_ascii, read_documents

SHINGLE = 5
BANDS = 12
CONTAINMENT = 0.8
#: Each size class of templates, and each window beyond it, is longer by this factor.
GROWTH = 1.25
#: Up to so many template shingles are sent to every task as a set; beyond it they are joined.
MAX_LISTED_SHINGLES = 20_000

#: SPDX name, full name, and version in SPDX and in notices.
GNU_LICENSES = [("GPL", "General Public License", "2.0", "2"), ("GPL", "General Public License", "3.0", "3"),
                ("LGPL", "Library General Public License", "2.0", "2"),
                ("LGPL", "Lesser General Public License", "2.1", "2.1"),
                ("LGPL", "Lesser General Public License", "3.0", "3"),
                ("AGPL", "Affero General Public License", "3.0", "3")]
#: Usual licence notices by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    # Standard headers. They are cut so that another version or licence of a family has less than CONTAINMENT of them.
    *((f"{short}-{version}", f"terms of the GNU {name} as published by the Free Software Foundation; either version "
                             f"{spoken} of the License, or")
      for short, name, version, spoken in GNU_LICENSES),
    *((f"{short}-{version}", f"terms of the GNU {name} version {spoken} as published by the Free Software Foundation")
      for short, name, version, spoken in GNU_LICENSES),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    # Whole licences, by a passage that no other one has: the texts of a family are too much alike to compare as a whole.
    ("GPL-2.0", "contains or is derived from the Program or any part thereof, to be licensed as a whole at no charge"),
    ("GPL-3.0", "The GNU General Public License is a free, copyleft"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
                "Rights (defined below) upon the creator"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("BSD-2-Clause", "documentation and/or other materials provided with the distribution. This software is provided by the"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
                     "software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "for any purpose with or without fee is hereby granted. The software is provided"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]


def _words() -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce("text", F.lit(""))), BREAKS), "")


def _shingle(at: Column) -> Column:
    return F.xxhash64(*(F.get("words", at + k) for k in range(SHINGLE)))


def _places() -> Column:
    """Where shingles start."""
    last = F.size("words") - SHINGLE
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _bands(shingles: Column) -> Column:
    def least(band: int) -> Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band))))

    return F.array(*(F.struct(F.lit(band).alias("band"), least(band).alias("value")) for band in range(BANDS)))


def _size_class(size: Column) -> Column:
    """The number of a template's size class; class c holds sizes up to GROWTH ** c."""
    return F.ceil(F.log(size.cast("double")) / math.log(GROWTH) - 1e-9).cast("int")


def _best_at_each_place(found: DataFrame) -> DataFrame:
    """Of matches that overlap, those with the largest containment."""
    text = ["doc_id", "text_key"]
    before = Window.partitionBy(*text).orderBy("start", "end", "license_id").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") >= F.max("end").over(before), F.lit(True))
    places = found.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(
        Window.partitionBy(*text).orderBy("start", "end", "license_id").rowsBetween(Window.unboundedPreceding, 0)))
    best = F.max("containment").over(Window.partitionBy(*text, "place"))
    return places.withColumn("best", best).where("containment = best")


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, license_id, start_word, containment): the best place of each licence in each document.

    templates has license_id and text; those under 5 words can't be found. Where
    notices of several licences match, the best match counts, or all that are
    equally good. A document without a notice has no row, nor has a null or short
    text. Repeated rows give one. Other columns are ignored.
    """
    known = (templates.select("license_id", _words().alias("words"))
             .select("license_id", F.array_distinct(F.transform(_places(), _shingle)).alias("template"))
             .where(F.size("template") > 0).withColumn("class", _size_class(F.size("template"))))
    sought = known.select("class", F.explode("template").alias("s")).distinct()
    few = sought.select("s").distinct().limit(MAX_LISTED_SHINGLES + 1).collect()
    least = known.groupBy("class").agg(F.min(F.size("template")).alias("least"))
    places = _places()
    if len(few) <= MAX_LISTED_SHINGLES:
        places = F.filter(places, lambda at: _shingle(at).isin([r["s"] for r in few])) if few else F.array().cast("array<int>")
        sought, known, least = F.broadcast(sought), F.broadcast(known), F.broadcast(least)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _words().alias("words"))
    hits = texts.select("doc_id", "text_key", F.explode(F.transform(places, lambda at: F.struct(
        at.alias("at"), _shingle(at).alias("s")))).alias("hit")).select("doc_id", "text_key", "hit.*").join(sought, "s")

    size = F.floor(F.pow(F.lit(GROWTH), "class") + 1e-6)
    step = F.greatest(F.lit(1), F.floor(size * (GROWTH - 1)))
    # Window w starts at w * step and is size + step - 1 long: a template fits wherever it starts before the next window.
    first = F.greatest(F.lit(0), F.floor((F.col("at") - size + 1) / step))
    windows = (hits.select("*", F.explode(F.sequence(first, F.floor(F.col("at") / step))).alias("window"))
               .groupBy("doc_id", "text_key", "class", "window").agg(F.collect_set(F.struct("at", "s")).alias("hits"))
               .join(least, "class").withColumn("shingles", F.array_distinct("hits.s"))
               .where(F.size("shingles") >= CONTAINMENT * F.col("least")))
    banded = windows.select("*", F.explode(_bands(F.col("shingles"))).alias("b")).select(
        "doc_id", "text_key", "class", "window", "hits", "b.*")
    bands = known.select("license_id", "template", "class", F.explode(_bands(F.col("template"))).alias("b")).select(
        "license_id", "template", "class", "b.*")
    own = F.filter("hits", lambda hit: F.array_contains("template", hit["s"]))
    found = (banded.join(bands, ["class", "band", "value"]).withColumn("own", own).select(
        "doc_id", "text_key", "license_id", F.array_min("own.at").alias("start"),
        (F.array_max("own.at") + SHINGLE).alias("end"),
        (F.size(F.array_distinct("own.s")) / F.size("template")).alias("containment"))
        .where(F.col("containment") >= CONTAINMENT).distinct())
    best = F.max(F.struct("containment", (-F.col("start")).alias("before")))
    return _best_at_each_place(found).groupBy("doc_id", "text_key", "license_id").agg(best.alias("best")).select(
        "doc_id", "license_id", (-F.col("best.before")).alias("start_word"), F.col("best.containment").alias("containment"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the whole documents table."""
    templates = spark.createDataFrame(NOTICES, "license_id string, text string")
    return find_licenses(read_documents(spark, data_dir, "doc_id", "text"), templates)
