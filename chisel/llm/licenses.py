"""Finding licence notices in documents and naming their licence family.

A logistic regression on word n-grams tells each paragraph's family or that it is no
licence text. It learns from half of all ordinary paragraphs, and its threshold is set on
the other half, so that almost none of them passes. What it names must then contain nearly all of one of
the family's templates; licences go on after their opening, and notices name authors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chisel.llm.storage import stored

# What notices call the licences of each family.
NAMES = {
    "apache": ["the Apache License", "the Apache 2.0 License", "Apache License 2.0", "Apache 2.0"],
    "mit": ["the MIT License", "MIT License", "an MIT License", "the Expat License"],
    "gpl": ["the GNU General Public License", "the GNU GPL", "the GPL", "the GPLv2", "the GPLv3"],
    "lgpl": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "bsd": ["the BSD License", "a BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License", "the New BSD License"],
    "isc": ["the ISC License"],
    "unlicense": ["the Unlicense"],
    "creative-commons": ["a Creative Commons", "the Creative Commons", "CC BY 3.0", "CC BY 4.0", "CC BY-SA 3.0", "CC BY-SA 4.0",
                         "CC BY-NC 4.0", "CC BY-ND 4.0"],
    "mozilla": ["the Mozilla Public License", "the MPL"],
}

# How notices go on to the name.
VERBS = ["licensed", "released", "distributed", "published", "available", "provided"]
WAYS = ["under", "under the terms of"]

# Openings of the licences themselves, and of the notices that they ask for.
OPENINGS = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
TEMPLATES = {family: [f"{verb} {way} {name}" for verb in VERBS for way in WAYS for name in names] + OPENINGS.get(family, [])
             for family, names in NAMES.items()}

# A licence that is denied: the words from the negation to the verb are left out of comparisons.
DENIAL = rf"(?i)(?:\b(?:not|never|no longer|cannot)|n['’]t)\s+(?:\w+\s+){{0,2}}?(?:{'|'.join(VERBS)})\b"
UNKNOWN = "unknown"

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# Every template has one of these in so many places that no text without them can be similar.
MARKS = r"(?i)licen[sc]|permi|redistribut|software|\b[al]?gpl|\bmpl\b|under (?:the terms of )?(?:a |the )?(?:cc|creative|apache)\b"

# What all ordinary paragraphs together weigh at most, so that the templates count beside any number of them.
ORDINARY_WEIGHT = 2000.0
PASSING_SHARE = 0.001
OPENING_WEIGHT = 1.0


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}.]*[\p{L}\p{N}]"), F.lit(0))


def _shingles(words: Column) -> Column:
    """Distinct runs of words; fewer words than a run count as one."""
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))),
        lambda at: F.xxhash64(F.slice(words, at, SHINGLE_WORDS))))


def _phrase(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _paragraphs(documents: DataFrame) -> DataFrame:
    """Lines and wrapped paragraphs that may be notices: ``(doc_id, line, paragraph, whole, words)``.

    A paragraph ends at a blank line or with a line that ends a sentence. ``whole`` has its
    first line and hash, also for each of its lines.
    """
    def cut(lines: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(1), F.size(lines)), lambda i: (i == F.size(lines)) | lines[i - 1].rlike(
            r"^\s*$|[.!?][\"')\]]*\s*$") | F.get(lines, i).rlike(r"^\s*$"))
        return F.zip_with(F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1)), ends, lambda start, end: F.struct(
            start.alias("start"), F.slice(lines, start + 1, end - start).alias("lines")))

    lines = F.transform(F.array(F.split("text", "\n")), cut)[0]
    found = (documents.where(F.col("text").rlike(MARKS)).select("doc_id", F.explode(lines).alias("p"))
             .select("doc_id", F.col("p.start").alias("start"), F.col("p.lines").alias("lines"),
                     F.array_join("p.lines", "\n").alias("joined")).where(F.col("joined").rlike(MARKS)))
    alone = F.transform("lines", lambda t, i: F.struct((F.col("start") + i).alias("line"), t.alias("paragraph")))
    both = F.array_distinct(F.concat(F.array(F.struct(F.col("start").alias("line"), F.col("joined").alias("paragraph"))), alone))
    return (found.select("doc_id", F.struct("start", F.xxhash64("joined").alias("hash")).alias("whole"),
                         (F.size("lines") > 1).alias("wrapped"), F.posexplode(both).alias("place", "one"))
            .select("doc_id", "one.*", "whole", (F.col("wrapped") & (F.col("place") == 0)).alias("joined"))
            .where(F.col("paragraph").rlike(MARKS)).withColumn("words", _words(F.col("paragraph"))).where(F.size("words") > 0))


def _with_grams(rows: DataFrame) -> DataFrame:
    """Add ``grams``: the words and word pairs of ``words``."""
    return NGram(n=2, inputCol="words", outputCol="pairs").transform(rows).withColumn("grams", F.concat("words", "pairs"))


def _vectorizer(templates: DataFrame) -> CountVectorizerModel:
    """Turns ``grams`` into sparse ``features``: which grams of the templates a paragraph has."""
    known = _with_grams(templates).select(F.explode("grams").alias("gram")).distinct()
    return CountVectorizerModel.from_vocabulary(sorted(row.gram for row in known.collect()), "grams", "features").setBinary(True)


def _ordinary_paragraphs(documents: DataFrame, vectorizer: CountVectorizerModel) -> DataFrame:
    """Features of every line that has words but no mark of a licence: ``(features, learn)``.

    Such lines are certain to be ordinary. Equal ones are all learnt from, or none is.
    """
    lines = (documents.select(F.explode(F.split("text", "\n")).alias("paragraph"))
             .where(F.col("paragraph").rlike(r"[\p{L}\p{N}]") & ~F.col("paragraph").rlike(MARKS + "|copyright"))
             .select(_words(F.col("paragraph")).alias("words")))
    return vectorizer.transform(_with_grams(lines)).select("features", (F.pmod(F.xxhash64("words"), F.lit(2)) == 0).alias("learn"))


def _classifier(templates: DataFrame, ordinary: DataFrame, vectorizer: CountVectorizerModel):
    """Fitted model and its class names; the last one is :data:`UNKNOWN`."""
    names = [*TEMPLATES, UNKNOWN]
    number = reduce(lambda c, i: c.when(F.col("family") == names[i], float(i)), range(1, len(names)),
                    F.when(F.col("family") == names[0], 0.0))
    # Wordings lose their first or last word in turn, so that no single one decides.
    variants = templates.select("family", "weight", F.explode(F.array(
        "words", F.slice("words", 2, 1000), F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(1))))).alias("words"))
    wordings = vectorizer.transform(_with_grams(variants)).select(number.alias("label"), "features", "weight")
    weight = min(1.0, ORDINARY_WEIGHT / max(1, ordinary.count()))
    examples = wordings.unionByName(ordinary.select(
        F.lit(float(len(names) - 1)).alias("label"), "features", F.lit(weight).alias("weight")))
    return LogisticRegression(regParam=0.0001, maxIter=60, family="multinomial", weightCol="weight").fit(examples), names


def license_notices(documents: DataFrame) -> DataFrame:
    """Licence paragraphs of ``(doc_id, text)``: ``doc_id, line, family, probability, similarity, paragraph``.

    ``line`` is the paragraph's first line, from 0. A notice that fits a line is given as that
    line, one that is wrapped as its paragraph. ``similarity`` is the share of a template that
    the paragraph contains. Null and empty texts give no rows, repeated rows give repeated ones.
    """
    spark = documents.sparkSession
    # A family's notices weigh as much together as the opening of its licence.
    weights = {t: OPENING_WEIGHT / (1 if t in OPENINGS.get(f, []) else len(ts)) for f, ts in TEMPLATES.items() for t in ts}
    templates = spark.createDataFrame([(f, t, weights[t]) for f, ts in TEMPLATES.items() for t in ts],
                                      "family string, template string, weight double")
    templates = templates.withColumn("words", _words(F.col("template")))
    vectorizer = _vectorizer(templates)
    ordinary = stored(_ordinary_paragraphs(documents, vectorizer), "ordinary-paragraphs")
    model, names = _classifier(templates, ordinary.where("learn"), vectorizer)

    def judged(rows: DataFrame) -> DataFrame:
        return (model.transform(rows)
                .withColumn("odds", F.slice(vector_to_array("probability"), 1, len(names) - 1))
                .withColumn("likely", F.array_max("odds")))

    passing = judged(ordinary.where("not learn")).approxQuantile("likely", [1 - PASSING_SHARE], 0.0001)
    threshold = max([0.5, *passing])
    family = F.element_at(F.array(*map(F.lit, names)), F.array_position("odds", F.col("likely")).cast("int"))
    named = judged(vectorizer.transform(_with_grams(_paragraphs(documents)))).where(F.col("likely") > threshold).select(
        "doc_id", "line", "paragraph", "words", "whole", "joined", family.alias("family"), F.col("likely").alias("probability"))
    wordings = F.broadcast(templates.groupBy(F.col("family").alias("of_family"))
                           .agg(F.collect_list(_shingles(F.col("words"))).alias("wordings"),
                                F.collect_list(_phrase(F.col("words"))).alias("phrases")))
    stated = _words(F.regexp_replace("paragraph", DENIAL, " ; "))
    # A whole template is looked for as a phrase, since some are shorter than a shingle.
    similarity = F.when(F.exists("phrases", lambda p: _phrase(F.col("stated")).contains(p)), 1.0).otherwise(
        F.array_max(F.transform("wordings", lambda w: F.size(F.array_intersect(w, _shingles(F.col("stated")))) / F.size(w))))
    return (named.join(wordings, F.col("family") == F.col("of_family"))
            .withColumn("stated", stated).withColumn("similarity", similarity)
            .where(F.col("similarity") >= MIN_SIMILARITY)
            .withColumn("by_line", F.max(~F.col("joined")).over(Window.partitionBy("doc_id", "whole", "family")))
            .where("not (joined and by_line)")
            .select("doc_id", "line", "family", "probability", "similarity", "paragraph"))
