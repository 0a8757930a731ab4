"""License statements in documents, found by MinHash bands over overlapping windows.

Texts and license templates are seen as runs of three words (shingles).  Windows
of ``WINDOW`` words start every ``WINDOW / 2`` words, so any statement of up to
that many words lies whole in one of them; longer templates are looked up by
parts of that length.  Each window has ``BANDS`` bands of one MinHash value, the
least of its shingle hashes after a change of bits.  The shortest template (5
words) shares 3 of 8 shingles with its window, so it is missed with a chance of
(1 - 3/8)^BANDS, below 1 %; longer ones share more, and have several parts.

Documents that share a band with a template are compared exactly: a license is
reported if the document holds at least ``CONTAINED`` of the template's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.llm.common import read_documents

WINDOW = 10
BANDS = 10
CONTAINED = 0.8

# License names and statements as they are commonly written.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]


def shingles(text: str) -> Column:
    """Hashes of all runs of three words, in order; words are letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # Hash the words once; a run is then a sum of three numbers.
    hashes = F.transform(words, lambda w: F.xxhash64(w) % (1 << 40))
    runs = F.arrays_zip(hashes.alias("a"), F.slice(hashes, 2, 1 << 30).alias("b"), F.slice(hashes, 3, 1 << 30).alias("c"))
    sums = F.transform(runs, lambda x: x["a"] * 1000003 + x["b"] * 10007 + x["c"])
    # Without their sign, since a negative hash would be the least in every order.
    return F.filter(F.transform(sums, lambda h: h.bitwiseAND(F.lit((1 << 63) - 1))), lambda h: h.isNotNull())


def _bands(runs: Column) -> Column:
    """For each window its least hash under each of ``BANDS`` orders, with the order's number mixed in."""
    half = WINDOW // 2
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(runs)), F.lit(half))
    window = F.transform(starts, lambda at: F.slice(runs, at, WINDOW - 2))
    orders = [((k + 1) * 0x9E3779B97F4A7C15) % (1 << 63) for k in range(BANDS)]

    def least(runs_of_window: Column, order: int) -> Column:
        return F.array_min(F.transform(runs_of_window, lambda h: h.bitwiseXOR(F.lit(order))))

    return F.flatten(F.transform(window, lambda w: F.array(*[least(w, order) for order in orders])))


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(doc_id, license, contained): the licenses stated in each document.

    ``contained`` is the largest share of a template's shingles.  Texts that are
    null or have fewer than three words state none.  A repeated row or id gives
    a row each time; other columns than ``doc_id`` and ``text`` are not used.
    """
    spark = docs.sparkSession
    # explode(array(x)) computes x once, however often it is used after.
    known = (spark.createDataFrame(templates, "license string, statement string")
             .select("license", F.explode(F.array(shingles("statement"))).alias("template")))
    parts = known.withColumn("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("template"), F.lit(WINDOW // 2)), lambda at: F.slice("template", at, WINDOW // 2 - 2))))
    bands = parts.select("license", "template", F.explode(_bands(F.col("part"))).alias("band")).distinct()
    # As many values as the given templates have: the list is part of the plan.
    values = [r["band"] for r in bands.select("band").distinct().collect()]
    found = (docs.select("doc_id", F.explode(F.array(shingles("text"))).alias("runs"))
             .where(F.size("runs") > 0)
             .select("doc_id", "runs", F.explode(F.array(F.array_distinct(F.filter(_bands(F.col("runs")), lambda b: b.isin(values))))).alias("hits"))
             .where(F.size("hits") > 0))
    compared = (found.withColumn("row", F.monotonically_increasing_id()).withColumn("band", F.explode("hits"))
                .join(F.broadcast(bands), "band")
                .withColumn("contained", F.size(F.array_intersect("runs", "template")) / F.size(F.array_distinct("template"))))
    return (compared.where(F.col("contained") >= CONTAINED).groupBy("row", "doc_id", "license")
            .agg(F.max("contained").alias("contained")).drop("row"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses stated in the documents of ``folder``."""
    return find_licenses(read_documents(spark, folder))
