"""Licence notices in texts, found through a positional index of rare words.

Of every known notice, the words that the fewest files contain are its entries
in the index, each with its position. In a file only such words are looked up.
Each gives a place where the notice would have to start, and the place counts
if other entries of the notice agree on it. Then the notice's mandatory key
phrase must stand there word for word, and the share of all its words at their
relative positions scores the match.

Agreement is tested by looking at the positions where the other entries would
stand, so the work grows with the number of rare words in a file and never with
its square. Everything happens inside a row, by SQL functions: no join, no
shuffle and no group of rows that could grow.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: Entries of a whole notice in the index, and how many of them must agree on a place.
ENTRIES, AGREEING = 6, 2


@dataclass(frozen=True)
class Notice:
    """A licence's label, its usual notice, and the phrase of it that must be there.

    The phrase alone is enough, unless the notice is ``whole``: then words all over the notice are looked up.
    """

    label: str
    text: str
    phrase: str
    whole: bool = False

    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    def phrase_at(self) -> int:
        words, phrase = self.words(), self.phrase.split()
        return next(k for k in range(len(words)) if words[k:k + len(phrase)] == phrase)

    def entries(self, files: dict[str, int]) -> list[tuple[str, int]]:
        """The rarest words with their positions, rarest first. Words that no file contains cannot be looked up and come last."""
        first, words = (0, self.words()) if self.whole else (self.phrase_at(), self.phrase.split())
        rarest = sorted(set(words), key=lambda word: (word not in files, files.get(word, 0), word))
        return [(word, first + words.index(word)) for word in rarest[:ENTRIES if self.whole else AGREEING]]


#: The four licences that count as base labels.
BASE = (
    Notice("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    Notice("apache", "licensed under the apache license version 2 0", "apache license"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by"),
    Notice("mit", "released under the mit license", "mit license"),
)
MORE = (
    Notice("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           "redistribution and use in source and binary forms"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software released into the public domain"),
)
#: Notices that need not name their licence, and the standard headers of source files.
WHOLE = tuple(Notice(label, text, phrase, whole=True) for label, phrase, text in (
    ("apache", "in compliance with the license",
     "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
     "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "source code must retain the above copyright notice",
     "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
     "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
     "following disclaimer."),
    ("bsl", "to any person or organization obtaining a copy",
     "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
     "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the "
     "Software, and to prepare derivative works of the Software"),
    ("gpl", "published by the free software foundation",
     "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
     "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("isc", "for any purpose with or without fee is hereby granted",
     "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies."),
    ("mit", "to deal in the software without restriction",
     "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
     "is furnished to do so, subject to the following conditions"),
    ("mpl", "a copy of the mpl was not distributed with this file",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
     "with this file, You can obtain one at http://mozilla.org/MPL/2.0/"),
    ("zlib", "held liable for any damages arising from the use of this software",
     "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
     "damages arising from the use of this software."),
))


def words_of(text: Column) -> Column:
    """Words of a text, A-Z in small letters; null has none."""
    small = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(small, F.lit(WORD), F.lit(0))


def files_with(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, int]:
    """For each word of a small vocabulary, the number of texts that contain it."""
    found = docs.select(F.explode_outer(F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {row.word: row.n for row in found.groupBy("word").agg(F.count("word").alias("n")).collect()}


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _entry(notice: Notice, entries: list[tuple[str, int]], own: int) -> Column:
    """What the index holds for one rare word of a notice."""
    others = [F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(rank < own).alias("rarer"))
              for rank, (word, at) in enumerate(entries) if rank != own]
    return F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.whole).alias("whole"), F.lit(entries[own][1]).alias("at"),
        F.array(*others).cast("array<struct<word:string,at:int,rarer:boolean>>").alias("others"),
        F.lit(notice.phrase_at()).alias("phrase_at"), _strings(notice.phrase.split()).alias("phrase"), _strings(notice.words()).alias("full"))


def scan(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = BASE + MORE + WHOLE) -> DataFrame:
    """Add ``n_words`` and ``notices``, the places of every notice whose key phrase is there.

    A place has the notice's label, whether it is a ``whole`` notice, the word its
    key phrase starts at (from 0), and the share of the notice's words found at
    their positions. Null and empty texts have no words and no places. Other
    columns stay; those named ``n_words``, ``notices`` or ``_words`` are replaced.
    """
    files = files_with(docs, sorted({word for notice in notices for word in notice.words()}), text)
    index: dict[str, list[Column]] = {}
    for notice in notices:
        if not files.keys() >= set(notice.phrase.split()):
            continue  # no file can hold the key phrase
        entries = notice.entries(files)
        for own, (word, _) in enumerate(entries):
            index.setdefault(word, []).append(_entry(notice, entries, own))
    if not index:
        none = F.array().cast("array<struct<label:string,whole:boolean,word:int,share:double>>")
        return docs.withColumn("n_words", F.size(words_of(F.col(text))).cast("long")).withColumn("notices", none)
    postings = F.create_map(*[x for word, entries in index.items() for x in (F.lit(word), F.array(*entries))])

    def places(words: Column, hit: Column) -> Column:
        def stands(word: Column, at: Column) -> Column:
            return F.coalesce(F.get(words, at) == word, F.lit(False))

        def counts(entry: Column) -> Column:
            start = hit - entry.at
            agreeing = F.filter(entry.others, lambda other: stands(other.word, start + other.at))
            phrase = start + entry.phrase_at
            # The rarest of the agreeing words reports the place; the others would repeat it.
            return (F.size(agreeing) >= F.least(F.size(entry.others), F.lit(AGREEING - 1))) & ~F.exists(agreeing, lambda other: other.rarer) \
                & F.when(phrase >= 0, F.slice(words, phrase + 1, F.size(entry.phrase)) == entry.phrase).otherwise(False)

        def place(entry: Column) -> Column:
            there = F.filter(entry.full, lambda word, k: stands(word, hit - entry.at + k))
            return F.struct(entry.label.alias("label"), entry.whole.alias("whole"), (hit - entry.at + entry.phrase_at).alias("word"),
                            (F.size(there) / F.size(entry.full)).alias("share"))

        return F.transform(F.filter(postings[F.get(words, hit)], counts), place)

    rare = F.transform(F.col("_words"), lambda word, k: F.when(word.isin(list(index)), k))
    return docs.withColumn("_words", words_of(F.col(text))) \
        .withColumn("n_words", F.size("_words").cast("long")) \
        .withColumn("notices", F.flatten(F.transform(F.array_compact(rare), lambda hit: places(F.col("_words"), hit)))) \
        .drop("_words")


def licensed_documents(spark, folder: str) -> DataFrame:
    """Licence labels of every document, with the places of the base licences' phrases."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.filter("notices", lambda place: ~place.whole & place.label.isin([notice.label for notice in BASE]))
    return found.select("doc_id", "n_words", "notices", base.alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").cast("long").alias("first_word"), F.array_max("base.word").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("notices.label")), ",").alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"))
