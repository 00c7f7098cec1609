"""Find license statements in texts with ordered signature rules.

A text is reduced to lower-case words.  Rules are regular expressions over
those words, some hundreds of them, each tied to the word it begins with.  A
first pass over the text looks for words without which no rule can hold; most
texts end there.  In the others, the rules that begin with a word are tried
where it stands.  Of the rules that hold in one place the first in order wins,
and a detection inside an earlier, longer one is dropped: in "licensed under
the MIT License" the bare name isn't a second finding.

A few base phrases are reported on their own as well, with their places.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans import table

#: What separates words after lower-casing: all of ASCII but digits and a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Name as words (a regular expression that begins with a plain word), label, versions.
NAMES = [
    ("apache(?: software)?(?: license)?", "apache", ["1 0", "1 1", "2 0"]),
    ("mit(?: expat)? license", "mit", []),
    ("expat license", "mit", []),
    ("x11 license", "x11", []),
    ("isc license", "isc", []),
    ("bsd license", "bsd", []),
    ("bsd (?:2 clause|simplified) license", "bsd-2-clause", []),
    ("simplified bsd license", "bsd-2-clause", []),
    ("bsd (?:3 clause|new|revised) license", "bsd-3-clause", []),
    ("new bsd license", "bsd-3-clause", []),
    ("bsd 4 clause license", "bsd-4-clause", []),
    ("gnu general public license", "gpl", ["1", "2", "3"]),
    ("gnu gpl", "gpl", ["1", "2", "3"]),
    ("gpl", "gpl", ["1", "2", "3"]),
    ("gnu (?:lesser|library) general public license", "lgpl", ["2", "2 1", "3"]),
    ("gnu lgpl", "lgpl", ["2", "2 1", "3"]),
    ("lgpl", "lgpl", ["2", "2 1", "3"]),
    ("gnu affero general public license", "agpl", ["3"]),
    ("affero general public license", "agpl", ["1", "3"]),
    ("agpl", "agpl", ["1", "3"]),
    ("gnu free documentation license", "gfdl", ["1 1", "1 2", "1 3"]),
    ("mozilla public license", "mpl", ["1 0", "1 1", "2 0"]),
    ("eclipse public license", "epl", ["1 0", "2 0"]),
    ("eclipse distribution license", "edl", ["1 0"]),
    ("common public license", "cpl", ["1 0"]),
    ("common development and distribution license", "cddl", ["1 0", "1 1"]),
    ("european union public licen[cs]e", "eupl", ["1 0", "1 1", "1 2"]),
    ("ibm public license", "ipl", ["1 0"]),
    ("apple public source license", "apsl", ["1 0", "2 0"]),
    ("artistic license", "artistic", ["1 0", "2 0"]),
    ("academic free license", "afl", ["2 1", "3 0"]),
    ("open software license", "osl", ["2 1", "3 0"]),
    ("boost software license", "bsl", ["1 0"]),
    ("microsoft public license", "ms-pl", []),
    ("microsoft reciprocal license", "ms-rl", []),
    ("sil open font license", "ofl", ["1 0", "1 1"]),
    ("php license", "php", ["3 0", "3 01"]),
    ("python software foundation license", "psf", ["2"]),
    ("postgresql license", "postgresql", []),
    ("openssl license", "openssl", []),
    ("zlib(?: libpng)? license", "zlib", []),
    ("ruby license", "ruby", []),
    ("vim license", "vim", []),
    ("w3c(?: software)? license", "w3c", []),
    ("university of illinois ncsa open source license", "ncsa", []),
    ("latex project public license", "lppl", ["1 2", "1 3"]),
    ("do what the fuck you want to public license", "wtfpl", ["2"]),
    ("server side public license", "sspl", ["1"]),
    ("business source license", "busl", ["1 1"]),
    ("elastic license", "elastic", ["2 0"]),
    ("open database license", "odbl", ["1 0"]),
    ("open data commons attribution license", "odc-by", ["1 0"]),
    ("cecill(?: free software)? license", "cecill", ["2 0", "2 1"]),
    ("open government licen[cs]e", "ogl", ["1 0", "2 0", "3 0"]),
    ("cc0", "cc0", ["1 0"]),
]
#: Parts of Creative Commons licenses, as a code, in words, and in labels.
COMMONS = [
    ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s", "cc-by-nc-nd"),
    ("by nc sa", "attribution non ?commercial share ?alike", "cc-by-nc-sa"),
    ("by nc", "attribution non ?commercial", "cc-by-nc"),
    ("by nd", "attribution no ?deriv(?:ative)?s", "cc-by-nd"),
    ("by sa", "attribution share ?alike", "cc-by-sa"),
    ("by", "attribution", "cc-by"),
]
COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]
#: Statements without a license's name.
STATEMENTS = [
    ("public domain dedication", "public-domain"),
    ("dedicated to the public domain", "public-domain"),
    ("released into the public domain", "public-domain"),
    ("no rights reserved", "public-domain"),
    ("some rights reserved", "some-rights-reserved"),
    ("all rights (?:are )?reserved", "reserved"),
    ("copyright (?:c )?(?:19|20)[0-9]{2}", "copyright"),
    ("copyrighted material", "copyright"),
    ("permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistribution and use in source and binary forms with or without modification", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
]
#: Names that say nothing on their own, but do after "licensed under".
SHORT_NAMES = ["mit", "bsd", "isc", "x11", "zlib", "artistic", "unlicense"]
#: Identifiers of "SPDX-License-Identifier: ..." lines, as words, with their labels.
SPDX_IDENTIFIERS = [
    ("0bsd", "0bsd"), ("afl 3 0", "afl-3.0"), ("agpl 3 0", "agpl-3"), ("apache 1 1", "apache-1.1"), ("apache 2 0", "apache-2.0"),
    ("artistic 2 0", "artistic-2.0"), ("bsd 2 clause", "bsd-2-clause"), ("bsd 3 clause", "bsd-3-clause"),
    ("bsd 4 clause", "bsd-4-clause"), ("bsl 1 0", "bsl-1.0"), ("busl 1 1", "busl-1.1"), ("cc0 1 0", "cc0-1.0"),
    ("cddl 1 0", "cddl-1.0"), ("epl 1 0", "epl-1.0"), ("epl 2 0", "epl-2.0"), ("eupl 1 2", "eupl-1.2"), ("gpl 2 0", "gpl-2"),
    ("gpl 3 0", "gpl-3"), ("isc", "isc"), ("lgpl 2 1", "lgpl-2.1"), ("lgpl 3 0", "lgpl-3"), ("mit", "mit"), ("mpl 1 1", "mpl-1.1"),
    ("mpl 2 0", "mpl-2.0"), ("ms pl", "ms-pl"), ("ncsa", "ncsa"), ("ofl 1 1", "ofl-1.1"), ("postgresql", "postgresql"),
    ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("zlib", "zlib"),
]
#: One of these is in all that names a license; "apache" alone may be anything.
GATE = (r" (?:licen[sc]ed?|copyright(?:ed)?|reserved|cc|(?:cc0|[la]?gpl)(?:v?[0-9]+)?|domain|permission|redistribution|"
        r"creative|apache(?: software)?(?: version)? ?v?[12] [01]|"
        r"(?:released|distributed|published|available|covered) under) ")
LONGEST = 20


def signature_rules() -> list[tuple[str, str, str, float]]:
    """(first word, expression, label, certainty), in the order in which they are tried.

    Statements come first, then notices ("under the terms of ..."), then bare names;
    in each group, longer versions stand before shorter ones, and names without one last."""
    names = [(name, label, v) for name, label, versions in NAMES for v in [*versions, ""]]
    for code, words, label in COMMONS:
        names += [(f"{start}{name}(?: international)?", label, v) for v in [*COMMONS_VERSIONS, ""]
                  for start, name in (("cc ", code), ("creative commons ", words))]
    versioned, bare = [], []
    for name, label, v in sorted(names, key=lambda n: -len(n[2])):
        e = name + (f"(?: license)?(?: version)? ?v?{v}" if v else "(?: license)?")
        label = f"{label}-{v.replace(' ', '.')}" if v else label
        versioned.append((e, label))
        first = re.match("[a-z0-9]+", e)[0]
        # In "GPLv3" and "GPL3", name and version are one word.
        joined = [start for start in (f"{first}v{v}", f"{first}{v}") if v and re.fullmatch(e, start)]
        bare += [(start.split()[0], e, label, 0.7) for start in [first, *joined]]
    rules = [(e.split()[0], e, label, 0.9) for e, label in STATEMENTS]
    rules += [("spdx", f"spdx license identifier {words}(?: only| or later)?", label, 1.0) for words, label in SPDX_IDENTIFIERS]
    rules += [("licensed", f"licensed under (?:the )?(?:terms of (?:the )?)?{name}", name, 0.9) for name in SHORT_NAMES]
    under = "under (?:the )?(?:terms of (?:the )?)?(?:an? )?"
    rules += [("under", under + e, label, 1.0) for e, label in versioned]
    return rules + bare


def find_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` of every row.

    ``n_base`` counts the places of base phrases, ``first_word`` and
    ``last_word`` are the first and last word at which one starts (null without
    any).  ``labels`` are those of all detections, base phrases included, sorted
    and joined by commas; ``score`` is the certainty of the surest (0 without
    any).  Null and empty texts have no words.  Rows don't affect one another,
    and further columns are not read."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    plain = docs.select("doc_id", F.trim(F.regexp_replace(F.coalesce(lower, F.lit("")), SEPARATORS, " ")).alias("plain"))
    gated = plain.select(
        "doc_id",
        F.when(F.col("plain") == "", 0).otherwise(
            F.length("plain") - F.length(F.replace("plain", F.lit(" "), F.lit(""))) + 1).cast("long").alias("n_words"),
        F.when(F.concat(F.lit(" "), "plain", F.lit(" ")).rlike(GATE), F.split("plain", " ")).alias("words"))

    by_word: dict[str, list] = {}
    for first, expression, label, certainty in signature_rules():
        by_word.setdefault(first, []).append({"expression": f"^{expression} ", "label": label, "certainty": certainty})
    # One constant of JSON text is far quicker to plan than thousands of literals.
    lists = F.from_json(F.lit(json.dumps(by_word)),
                        "map<string, array<struct<expression: string, label: string, certainty: double>>>")
    starts = sorted({*by_word, *(p.split()[0] for p in BASE_PHRASES)})

    places = F.filter(F.transform("words", lambda w, i: F.when(w.isin(starts), i)), lambda i: i.isNotNull())
    windows = F.transform(places, lambda i: F.struct(
        i.alias("at"), F.concat(F.array_join(F.slice("words", i + 1, LONGEST), " "), F.lit(" ")).alias("text")))
    placed = gated.select("doc_id", "n_words", windows.alias("windows"))

    def base_label(window: Column) -> Column:
        return F.coalesce(*[F.when(window["text"].startswith(p + " "), label) for p, label in BASE_PHRASES.items()])

    def detection(window: Column) -> Column:
        tried = F.element_at(lists, F.substring_index(window["text"], " ", 1))
        rule = F.get(F.filter(tried, lambda r: F.regexp_like(window["text"], r["expression"])), F.lit(0))
        found = F.regexp_substr(window["text"], rule["expression"])
        return F.struct(window["at"].alias("at"), rule["label"].alias("label"), rule["certainty"].alias("certainty"),
                        (window["at"] + F.size(F.split(found, " ")) - 1).alias("end"))

    found = placed.select(
        "doc_id", "n_words",
        F.filter(F.transform("windows", lambda w: F.struct(w["at"].alias("at"), base_label(w).alias("label"))),
                 lambda b: b["label"].isNotNull()).alias("base"),
        F.filter(F.transform("windows", detection), lambda d: d["label"].isNotNull()).alias("detections"))

    # Detections come in the order of their places, so one reach tells what lies inside another.
    nothing = F.struct(F.lit(0).alias("reach"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    kept = F.aggregate("detections", nothing, lambda a, d: F.when(d["end"] <= a["reach"], a).otherwise(F.struct(
        d["end"].alias("reach"), F.array_union(a["labels"], F.array(d["label"])).alias("labels"),
        F.greatest(a["score"], d["certainty"]).alias("score"))))
    joined = lambda labels: F.coalesce(F.array_join(F.array_sort(F.array_distinct(labels)), ","), F.lit(""))
    base_labels = F.transform("base", lambda b: b["label"])
    return found.withColumn("kept", kept).select(
        "doc_id", "n_words",
        F.greatest(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.get("base", F.lit(0))["at"].cast("long").alias("first_word"),
        F.get("base", F.size("base") - 1)["at"].cast("long").alias("last_word"),
        joined(base_labels).alias("base_labels"),
        joined(F.concat(base_labels, F.col("kept.labels"))).alias("labels"),
        F.coalesce(F.greatest(F.col("kept.score"), F.when(F.size("base") > 0, 0.7)), F.lit(0.0)).alias("score"))


def licenses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """License statements in all ``documents``."""
    return find_licenses(spark.read.parquet(table(data_dir, "documents")))
