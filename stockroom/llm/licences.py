"""Licence statements in documents, by a classifier trained on their wording.

Paragraphs are described by the words and word pairs that they share with
licence texts and by how many other words they have, and sorted by logistic
regression into licence families or none.  All paragraphs take part in
training; those described alike are one weighted example.  The probability
from which a family is believed is set on all of them too, each judged by a
model that has not seen it.  A prediction is confirmed by how many word
triples of a reference text of the family the paragraph has.  Training and
scoring are Spark ML and SQL expressions throughout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored

# Reference wording of each family: its usual notices and the opening of its terms.
REFERENCES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products",
    ],
    "Creative Commons": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "Licensed under the MIT license. See LICENSE in the project root for license information.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}
FAMILIES = ["none", *REFERENCES]

# Weight of a reference text: at least this many paragraphs, and this share of the background.
REFERENCE_WEIGHT = 20.0
REFERENCE_SHARE = 0.005
# Share of background paragraphs that may pass the threshold.
FALSE_ALARMS = 0.001
# Share of the reference's word triples that confirms a prediction.
CONFIRMED = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _joined(left: Column, right: Column) -> Column:
    """Each word (or run) with the one beside it; the last, which has none, is left out."""
    both = F.zip_with(left, right, lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(both, lambda run: run.isNotNull())


def _pairs(words: Column) -> Column:
    return _joined(words, F.slice(words, 2, F.size(words) + 1))


def _triples(words: Column) -> Column:
    return _joined(_pairs(words), F.slice(words, 3, F.size(words) + 1))


def _featured(paragraphs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Adds ``words``, ``terms`` (the words and pairs in ``vocabulary``) and ``others`` (the magnitude of the number of other words)."""

    def known(terms: Column) -> Column:
        return F.filter(terms, lambda term: term.isin(vocabulary))

    words = paragraphs.withColumn("words", _words(F.col("paragraph"))).withColumn("known_words", known(F.col("words")))
    terms = F.array_sort(F.array_distinct(F.concat("known_words", known(_pairs(F.col("words"))))))
    others = F.floor(F.log2(1 + F.size("words") - F.size("known_words"))).cast("double")
    return words.withColumns({"terms": terms, "others": others}).drop("known_words")


def _references(spark: SparkSession) -> DataFrame:
    """family and paragraph of every reference text."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("paragraph")) for family, texts in REFERENCES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def paragraphs_of(documents: DataFrame) -> DataFrame:
    """Lines that hold a word: doc_id, place (from 0) and paragraph."""
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "paragraph"))
    return lines.where(F.trim("paragraph") != "")


def _vocabulary(spark: SparkSession) -> list[str]:
    """Words and word pairs of the reference texts."""
    words = _words(F.col("paragraph"))
    terms = _references(spark).select(F.explode(F.concat(words, _pairs(words))).alias("term"))
    return terms.agg(F.array_sort(F.collect_set("term"))).first()[0]


def background_profiles(background: DataFrame) -> DataFrame:
    """How often each description occurs among paragraphs without licence: terms, others and weight.

    Every row of ``background`` (column ``paragraph``) counts, except those
    with a word triple of a reference text.
    """
    spark = background.sparkSession
    runs = _references(spark).select(F.explode(_triples(_words(F.col("paragraph")))).alias("run")).distinct()
    known = [row["run"] for row in runs.collect()]
    # A known triple holds known pairs, so paragraphs without any need no triples.
    pairs = F.size(F.filter("terms", lambda term: term.contains(" ")))
    licence = F.when(pairs > 0, F.exists(_triples(F.col("words")), lambda run: run.isin(known))).otherwise(False)
    described = _featured(background, _vocabulary(spark)).select("terms", "others", licence.alias("licence"))
    return described.groupBy("terms", "others").agg(F.count_if(~F.col("licence")).cast("double").alias("weight")).where("weight > 0")


def _fit(references: DataFrame, background: DataFrame, vocabulary: list[str]) -> PipelineModel:
    paragraphs = background.agg(F.coalesce(F.sum("weight"), F.lit(0.0))).first()[0]
    weight = F.lit(max(REFERENCE_WEIGHT, REFERENCE_SHARE * paragraphs))
    negative = background.select(F.lit(0.0).alias("label"), "weight", "terms", "others")
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="counts").setBinary(True)
    stages = [
        counts,
        VectorAssembler(inputCols=["counts", "others"], outputCol="features"),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, maxIter=25),
    ]
    return Pipeline(stages=stages).fit(references.select("label", weight.alias("weight"), "terms", "others").unionByName(negative))


def train(background: DataFrame) -> tuple[PipelineModel, float]:
    """Fit the classifier; returns it with the probability from which a family is believed.

    All rows of ``background`` (column ``paragraph``) stand for text without
    licence, except those with a word triple of a reference text.  For the
    threshold each half of them is judged by a model of the other half.
    """
    spark = background.sparkSession
    vocabulary = _vocabulary(spark)
    half_of = F.pmod(F.xxhash64("terms", "others"), F.lit(2))
    profiles = stored(background_profiles(background).withColumn("half", half_of), "licence-background")
    # References count whole and as their halves, since notices are often cut.
    words = F.split("paragraph", " ")
    half = F.ceil(F.size(words) / 2).cast("int")
    cuts = F.array("paragraph", F.array_join(F.slice(words, F.lit(1), F.greatest(half, F.lit(4))), " "), F.array_join(F.slice(words, F.greatest(F.size(words) - half, F.lit(1)), half + 1), " "))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    positive = _references(spark).select(label.cast("double").alias("label"), F.explode(cuts).alias("paragraph"))
    positive = stored(_featured(positive, vocabulary).select("label", "terms", "others"), "licence-references")
    licensed = 1 - vector_to_array("probability")[0]
    judged = [
        _fit(positive, profiles.where(F.col("half") != part), vocabulary).transform(profiles.where(F.col("half") == part)).select(licensed.alias("licensed"), "weight")
        for part in (0, 1)
    ]
    # Paragraphs by probability in steps of 1/10,000, from the highest down to one half.
    step = F.floor(F.col("licensed") * 10_000)
    steps = judged[0].unionByName(judged[1]).groupBy(F.greatest(step, F.lit(4_999)).alias("step")).agg(F.sum("weight").alias("weight"))
    counted = steps.orderBy(F.desc("step")).collect()
    allowed, believed = FALSE_ALARMS * sum(row["weight"] for row in counted), 0.5
    for row in counted:
        allowed -= row["weight"]
        if allowed < 0:
            believed = max(0.5, row["step"] / 10_000)
            break
    return _fit(positive, profiles, vocabulary), believed


def licence_statements(documents: DataFrame) -> DataFrame:
    """Paragraphs that state a licence.

    Returns doc_id, place (line number from 0), family, probability,
    ``overlap`` (largest share of a reference text's word triples) and
    ``confirmed``.  A paragraph that speaks of a licence but is like no
    reference text has family ``unknown``.  NULL and empty texts have none.
    """
    spark = documents.sparkSession
    model, believed = train(paragraphs_of(documents))
    scored = model.transform(_featured(paragraphs_of(documents), _vocabulary(spark))).withColumn("chances", vector_to_array("probability"))
    found = scored.where(1 - F.col("chances")[0] >= believed).withColumn("best", F.col("prediction").cast("int"))
    families = F.array(*map(F.lit, FAMILIES))
    runs = _references(spark).select(F.col("family").alias("like"), _triples(_words(F.col("paragraph"))).alias("runs"))
    runs = runs.where(F.size("runs") > 0).agg(F.collect_list(F.struct("like", "runs")).alias("references"))
    alike = F.transform(
        F.filter("references", lambda r: r["like"] == F.col("family")),
        lambda r: F.size(F.array_intersect(r["runs"], F.col("own"))) / F.size(F.array_distinct(r["runs"])),
    )
    judged = (
        found.select("doc_id", "place", families[F.col("best")].alias("family"), (1 - F.col("chances")[0]).alias("probability"), _triples(F.col("words")).alias("own"))
        .crossJoin(F.broadcast(runs))
        .withColumn("overlap", F.coalesce(F.array_max(alike), F.lit(0.0)))
    )
    confirmed = F.col("overlap") >= CONFIRMED
    return judged.select(
        "doc_id", "place", F.when(confirmed, F.col("family")).otherwise("unknown").alias("family"), "probability", "overlap", confirmed.alias("confirmed")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return licence_statements(read(spark, root, "documents"))
