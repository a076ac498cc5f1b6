"""License notices in texts, found by MinHash bands over their five-word shingles.

Templates are cut into passages. A text window as long as a passage, at any shingle, retrieves
it if both have the same lowest shingle in one of the bands; each band orders shingles by a hash
of its own. An exact copy agrees in every band. A window that shares 80 % of its shingles with the
passage agrees in two thirds of the bands, so it is missed once in 10**9 times; one that shares
half of them, once in 3,000 times.

A license is found where the retrieved windows of a stretch of text hold most of its template's
shingles. Licenses share much of their wording, so of those found in the same words only the
one that explains most of them counts. Everything is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsebay.llm.tables import written

#: Words in a shingle.
SHINGLE = 5
#: Share of a template's shingles that a text must hold.
CONTAINED = 0.8
#: Orders of the shingles, each by its own hash; one agreement retrieves a passage.
BANDS = 20
#: Most shingles in a passage of a template.
PASSAGE = 32
#: Shingles of a text handled at once.
PIECE = 128
#: Passages' signature shingles that every task holds.
HELD = 500_000

#: Common notices by SPDX identifier, as they stand at the head of works and files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Identifier, name and version of the GNU licenses, whose file headers differ in these only.
_GNU = [("GPL-1.0", "General", "1"), ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"),
        ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
        ("AGPL-3.0", "Affero General", "3")]
for _license, _name, _version in _GNU:
    _terms = f"redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    NOTICES += [
        (_license, f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, "
                   "or (at your option) any later version"),
        (_license, f"{_terms} as published by the Free Software Foundation, version {_version} of the License"),
        (_license, f"{_terms} version {_version} as published by the Free Software Foundation"),
    ]


def full_texts() -> list[tuple[str, str]]:
    """Identifier and whole text of common licenses."""
    folder = files("pulsebay.llm") / "license_texts"
    return sorted((file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir())


def notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NOTICES + full_texts(), "license string, text string")


def shingle_hashes(text: Column) -> Column:
    """Hashes of all five-word shingles in order; words are lower-case letters and digits."""
    words = F.split(F.btrim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), " ")

    def hashed(all_words: Column) -> Column:
        places = F.when(F.size(all_words) >= SHINGLE, F.sequence(F.lit(0), F.size(all_words) - SHINGLE))
        return F.transform(places, lambda i: F.xxhash64(*(F.get(all_words, i + k) for k in range(SHINGLE))))

    # The one-element array binds the words, so that they are split once and not for each shingle.
    return F.coalesce(F.element_at(F.transform(F.array(words), hashed), 1), F.array().cast("array<bigint>"))


def _lowest_in_a_window(near: Column, hash: Column, span: Column, band: Column) -> Column:
    """Whether ``hash``, in the middle of ``near``, has the band's lowest value in some window of ``span`` shingles."""
    lower = F.transform(near, lambda other: F.xxhash64(band, other) < F.xxhash64(band, hash))

    def free(side: Column) -> Column:
        """Shingles before the first lower one."""
        first = F.array_position(side, True)
        return F.when(first > 0, first - 1).otherwise(span - 1)

    return free(F.reverse(F.slice(lower, 1, span - 1))) + free(F.slice(lower, span + 1, span - 1)) + 1 >= span


def _passages(templates: DataFrame) -> DataFrame:
    """Templates cut into even passages of at most ``PASSAGE`` shingles."""
    whole = (templates.where("license is not null").select("license", shingle_hashes(F.col("text")).alias("parts")).distinct()
             .withColumn("length", F.size("parts")).where("length > 0")
             .withColumn("cut", F.ceil(F.col("length") / F.ceil(F.col("length") / PASSAGE)).cast("int")))
    cuts = F.transform(F.sequence(F.lit(1), "length", "cut"), lambda i: F.slice("parts", i, F.col("cut")))
    return whole.select("license", F.xxhash64("license", "parts").alias("template"), "length",
                        F.size(F.array_distinct("parts")).alias("whole"), F.posexplode(cuts).alias("passage", "part"))


def _signatures(passages: DataFrame) -> DataFrame:
    """The shingle with the lowest value of each band, for every passage; ``bands`` are those it is lowest in."""
    values = F.transform("part", lambda x: F.struct(F.xxhash64("band", x).alias("value"), x.alias("hash")))
    return (passages.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
            .groupBy("template", "passage", F.size("part").alias("span"), F.array_min(values)["hash"].alias("hash"))
            .agg(F.collect_list("band").alias("bands")))


def _pieces(documents: DataFrame) -> DataFrame:
    """Shingles of texts in pieces of ``PIECE``, with ``PASSAGE`` neighbours (null beyond the text) on both sides."""
    edge = F.array_repeat(F.lit(None).cast("long"), PASSAGE)

    def cut(line: Column) -> Column:
        starts = F.when(F.size(line) > 2 * PASSAGE, F.sequence(F.lit(1), F.size(line) - 2 * PASSAGE, F.lit(PIECE)))
        return F.transform(starts, lambda i: F.slice(line, i, PIECE + 2 * PASSAGE))

    line = F.array(F.concat(edge, shingle_hashes(F.col("text")), edge))  # bound once, as in shingle_hashes
    return documents.select("id", F.xxhash64("text").alias("body"),
                            F.posexplode(F.element_at(F.transform(line, cut), 1)).alias("number", "piece"))


def retrieve(documents: DataFrame, passages: DataFrame, signatures: DataFrame) -> DataFrame:
    """Text windows that agree with a passage in a band, with the shingles ``held`` there and their places.

    A window agrees if its lowest shingle is the passage's, so the signatures' few shingles are looked up
    first, and only the windows around them are compared. Tasks hold ``HELD`` signatures at a time; more take
    further passes over the texts."""
    near = F.slice("piece", F.col("step") + PASSAGE + 2 - F.col("span"), 2 * F.col("span") - 1)
    shingles = _pieces(documents).select("*", F.posexplode(F.slice("piece", PASSAGE + 1, PIECE)).alias("step", "hash"))
    passes = max(1, -(-signatures.count() // HELD))
    shares = [signatures.where(F.pmod("hash", F.lit(passes)) == share) for share in range(passes)]
    hits = (reduce(DataFrame.unionByName, [shingles.join(F.broadcast(share), "hash") for share in shares])
            .select("id", "body", "template", "passage", "hash", "span", "bands", near.alias("near"),
                    (F.col("number") * PIECE + F.col("step")).alias("at"))
            .where(F.exists("bands", lambda band: _lowest_in_a_window(F.col("near"), F.col("hash"), F.col("span"), band))))
    placed = F.transform("near", lambda x, i: F.struct((F.col("at") - F.col("span") + 1 + i).alias("at"), x.alias("hash")))
    return hits.join(passages, ["template", "passage"]).select(
        "id", "body", "license", "template", "length", "whole", "at",
        F.filter(placed, lambda one: F.array_contains("part", one["hash"])).alias("held"))


def find_licenses(documents: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``license`` and ``contained`` (share of the template's shingles) for each license found.

    ``templates`` has ``license`` and ``text``; texts under five words match nothing, nor do null
    ones. Rows that repeat a key are reported once."""
    passages = written(_passages(templates), "license-passages")
    signatures = written(_signatures(passages), "license-signatures")
    rows = documents.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    # Stretches overlap by half, so a notice lies whole in one of them, also with some words added.
    half = F.ceil(F.col("length") * 1.25) + 2
    number = F.floor(F.col("at") / half)
    inside = F.filter(F.array_distinct(F.flatten(F.collect_set("held"))),
                      lambda one: F.floor(one["at"] / half).between(F.col("stretch"), F.col("stretch") + 1))
    found = (retrieve(rows, passages, signatures).withColumn("stretch", F.explode(F.array(number - 1, number)))
             .groupBy("id", "body", "license", "template", "length", "whole", "stretch").agg(inside.alias("held"))
             .select("id", "body", "license", F.size(F.array_distinct("held.hash")).alias("size"), "whole",
                     F.col("held.at").alias("places"))
             .withColumn("contained", F.col("size") / F.col("whole")).where(F.col("contained") >= CONTAINED))

    def explained(one: Column, other: Column) -> Column:
        more = (other["size"] > one["size"]) | (other["size"] == one["size"]) & (other["contained"] > one["contained"])
        same_words = F.size(F.array_intersect(one["places"], other["places"])) * 2 >= F.size(one["places"])
        return (other["license"] != one["license"]) & more & same_words

    best = (found.groupBy("id", "body").agg(F.collect_list(F.struct("license", "size", "contained", "places")).alias("all"))
            .select("id", F.explode(F.filter("all", lambda one: ~F.exists("all", lambda other: explained(one, other)))).alias("one")))
    return (best.groupBy("id", F.col("one.license").alias("license")).agg(F.max("one.contained").alias("contained"))
            .withColumnRenamed("id", key))
