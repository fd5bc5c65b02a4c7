"""Find license phrases and notices by votes on alignment diagonals."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockyard.llm.common import stored
from stockyard.llm.grams import word_grams
from stockyard.llm.tokens import ALPHANUMERIC, Words

GRAM_WORDS = 2


@dataclass(frozen=True)
class Template:
    """Wording that marks a license.  ``exact`` wording must stand word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = [
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
]

#: What the Creative Commons licenses add to attribution.
CC_TERMS = {"nc": "NonCommercial", "sa": "ShareAlike", "nd": "NoDerivatives",
            "nc-sa": "NonCommercial-ShareAlike", "nc-nd": "NonCommercial-NoDerivatives"}

#: Opening sentences of common licenses and their usual short notices.
NOTICES = [
    Template("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use"
                       " this file except in compliance with the License."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification,"
                    " are permitted provided that the following conditions are met"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    *[Template(f"cc-by-{code}", f"This work is licensed under a Creative Commons Attribution-{name} 4.0"
                                " International License") for code, name in CC_TERMS.items()],
    *[Template(f"cc-by-{code}", f"licensed under CC BY-{code.upper()} 4.0") for code in CC_TERMS],
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the"
                    " terms of the GNU General Public License as published by the Free Software Foundation"),
    *[Template(label, f"This program is free software: you can redistribute it and/or modify it under the"
                      f" terms of the GNU {name} General Public License as published by the Free Software Foundation")
      for label, name in (("agpl", "Affero"), ("lgpl", "Lesser"))],
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with"
                    " or without fee is hereby granted"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
                    " software and associated documentation files (the Software), to deal in the Software"
                    " without restriction"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
]


def template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """The templates' word-pair hashes with their positions."""
    words = Words(pa.array([t.text for t in templates]), ALPHANUMERIC)
    gram, word = words.grams(GRAM_WORDS)
    row = words.row[word]
    return spark.createDataFrame(
        [(int(g), int(r), int(w - words.first[r]), int(words.first[r + 1] - words.first[r]),
          templates[r].label, templates[r].exact)
         for g, r, w in zip(gram.view("int64"), row, word)],
        "gram long, template int, template_at int, template_words int, label string, exact boolean")


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None, coverage: float = 0.8,
                  slack: int = 3) -> tuple[DataFrame, DataFrame]:
    """Texts with their word counts, and the license wording found in them.

    The first result has ``row``, ``doc_id`` and ``n_words`` for every row of
    ``docs``; the second ``row``, ``label``, ``exact``, ``first_word``,
    ``last_word`` and ``score`` for each verified span.  A null or empty text has
    no words and no spans; repeated rows are scanned alike; extra columns are
    ignored.

    Every word pair of a text looks up the templates.  Pairs at the same
    distance from their places in a template lie on one diagonal and vote for
    the same alignment.  Diagonals up to ``slack`` words apart, as dropped or
    inserted words leave them, are merged.  An exact template needs all its
    votes on one diagonal; another needs the share ``coverage`` of them, within
    a span not much longer than itself.  Notices that differ in a word or two
    can all match one place; the best match stays.
    """
    if templates is None:
        templates = PHRASES + NOTICES
    known = template_grams(docs.sparkSession, templates)
    votes = (word_grams(docs, GRAM_WORDS, all_words=True)
             .join(F.broadcast(known), "gram", "left")
             .groupBy("row", "doc_id", "template", "template_words", "label", "exact",
                      (F.col("at") - F.col("template_at")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.min("at").alias("low"), F.max("at").alias("high")))
    votes = stored(votes, "license-votes")
    texts = votes.groupBy("row", "doc_id").agg((F.max("high") + 1).cast("long").alias("n_words"))

    found = votes.where("template is not null")
    exact = (found.where("exact").where(F.col("votes") == F.col("template_words") - GRAM_WORDS + 1)
             .select("row", "label", "exact", F.col("low").alias("first_word"),
                     (F.col("high") + GRAM_WORDS - 1).alias("last_word"), F.lit(1.0).alias("score")))
    along = Window.partitionBy("row", "template").orderBy("diagonal", "low")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    merged = (found.where("not exact").withColumn("new", apart.cast("int"))
              .withColumn("group", F.sum("new").over(along))
              .groupBy("row", "template", "template_words", "label", "exact", "group")
              .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")))
    pairs = F.col("template_words") - GRAM_WORDS + 1
    near = (merged.where((F.col("votes") >= pairs * coverage)
                         & (F.col("high") - F.col("low") < pairs + 2 * slack))
            .select("row", "label", "exact", "template_words", F.col("low").alias("first_word"),
                    (F.col("high") + GRAM_WORDS - 1).alias("last_word"),
                    F.least(F.lit(1.0), F.col("votes") / pairs).alias("score")))
    in_text = Window.partitionBy("row").orderBy("first_word", "last_word")
    furthest = F.max("last_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    best = F.max(F.struct("score", "template_words", "label", "exact", "first_word", "last_word"))
    near = (near.withColumn("new", F.coalesce(F.col("first_word") > furthest, F.lit(True)).cast("int"))
            .withColumn("place", F.sum("new").over(in_text))
            .groupBy("row", "place").agg(best.alias("best"))
            .select("row", "best.label", "best.exact", "best.first_word", "best.last_word", "best.score"))
    return texts, exact.unionByName(near)
