"""License mentions in documents, found by ordered signature rules.

Texts are compared as words: lower case, everything between words one space.
Each rule is a regular expression with a keyword that must occur before the
expression is tried, and a priority.  Of overlapping detections the one that
contains the other stays, and of those that only overlap the one of higher
priority.  A detection gives way only to one that stays itself.  Only native
expressions are used.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases whose every place counts, and their labels.
BASE_PHRASES = {"gnu general public license": "gpl", "apache license": "apache",
                "cc by": "cc-by", "mit license": "mit"}

#: (label, priority, keyword, expression over words with single spaces).
#: A "#" stands for each version in VERSIONS of the label.
RULES = [
    ("gpl", 50, "gnu", "gnu (?:general public license|gpl)"),
    ("gpl-#", 80, "general public", "(?:gnu )?general public license (?:as published by the free software foundation (?:either )?)?(?:v|version )#"),
    ("gpl-#", 70, "gpl", "gplv? ?#"),
    ("gpl-#-or-later", 90, "general public", "general public license (?:v|version )# or (?:at your option )?any later version"),
    ("gpl-#-only", 90, "general public", "general public license (?:v|version )# only"),
    ("lgpl", 60, "lesser general", "(?:gnu )?lesser general public license"),
    ("lgpl", 60, "library general", "(?:gnu )?library general public license"),
    ("lgpl-#", 85, "lesser general", "lesser general public license (?:v|version )#"),
    ("lgpl-#", 70, "lgpl", "lgplv? ?#"),
    ("agpl", 60, "affero", "(?:gnu )?affero general public license"),
    ("agpl-#", 85, "affero", "affero general public license (?:v|version )#"),
    ("gfdl", 60, "free documentation", "(?:gnu )?free documentation license"),
    ("gfdl-#", 85, "free documentation", "free documentation license (?:v|version )#"),
    ("apache", 50, "apache", "apache (?:software )?license"),
    ("apache-#", 80, "apache", "apache (?:software )?license (?:v|version )?#"),
    ("apache-#", 75, "apache", "apache #"),
    ("mit", 50, "mit", "(?:the )?mit license"),
    ("mit", 50, "expat", "(?:the )?expat license"),
    ("mit", 85, "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit-0", 80, "mit no attribution", "mit no attribution license"),
    ("isc", 50, "isc license", "(?:the )?isc license"),
    ("isc", 80, "permission to use copy", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", 50, "bsd", "bsd (?:style )?license"),
    ("bsd-#-clause", 75, "clause", "(?:bsd # clause(?: bsd)?|# clause bsd)(?: license)?"),
    ("bsd", 80, "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", 50, "mozilla public", "mozilla public license"),
    ("mpl-#", 80, "mozilla public", "mozilla public license (?:v|version )?#"),
    ("epl", 50, "eclipse public", "eclipse public license"),
    ("epl-#", 80, "eclipse public", "eclipse public license (?:v|version )?#"),
    ("eupl", 50, "european union public", "european union public licen[cs]e"),
    ("eupl-#", 80, "european union public", "european union public licen[cs]e (?:v|version )?#"),
    ("artistic", 50, "artistic license", "artistic license"),
    ("artistic-#", 80, "artistic license", "artistic license (?:v|version )?#"),
    ("boost", 50, "boost software", "boost software license"),
    ("zlib", 50, "zlib", "zlib (?:libpng )?license"),
    ("unlicense", 50, "unlicense", "(?:the )?unlicense"),
    ("unlicense", 80, "unencumbered", "free and unencumbered software released into the public domain"),
    ("wtfpl", 50, "do what the", "do what the \\S+ you want to public license"),
    ("python", 50, "python software", "python software foundation license"),
    ("postgresql", 50, "postgresql license", "postgresql license"),
    ("openssl", 50, "openssl license", "openssl license"),
    ("odbl", 50, "open database", "open (?:data commons open )?database license"),
    ("ofl", 50, "open font", "(?:sil )?open font license"),
    ("public-domain", 40, "public domain", "(?:in|into|to) the public domain"),
    ("cc0", 60, "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0", 60, "creative commons zero", "creative commons zero"),
    ("cc", 30, "creative commons", "creative commons(?: licen[cs]e)?"),
    ("cc-by", 50, "cc by", "cc by"),
    ("cc-by", 60, "attribution", "creative commons attribution"),
    ("cc-by-#", 80, "cc by", "cc by #"),
    ("cc-by-#", 85, "attribution", "creative commons attribution (?:v|version )?#"),
    ("cc-by-sa", 70, "cc by", "cc by sa"),
    ("cc-by-sa-#", 85, "cc by", "cc by sa #"),
    ("cc-by-sa", 75, "attribution", "creative commons attribution share ?alike"),
    ("cc-by-sa-#", 90, "attribution", "creative commons attribution share ?alike (?:v|version )?#"),
    ("cc-by-nc", 70, "cc by", "cc by nc"),
    ("cc-by-nc-#", 85, "cc by", "cc by nc #"),
    ("cc-by-nc", 75, "attribution", "creative commons attribution non ?commercial"),
    ("cc-by-nc-#", 90, "attribution", "creative commons attribution non ?commercial (?:v|version )?#"),
    ("cc-by-nd", 70, "cc by", "cc by nd"),
    ("cc-by-nd-#", 85, "cc by", "cc by nd #"),
    ("cc-by-nc-sa", 80, "cc by", "cc by nc sa"),
    ("cc-by-nc-sa-#", 90, "cc by", "cc by nc sa #"),
    ("cc-by-nc-nd", 80, "cc by", "cc by nc nd"),
    ("cc-by-nc-nd-#", 90, "cc by", "cc by nc nd #"),
    ("proprietary", 40, "all rights reserved", "all rights reserved"),
    ("proprietary", 60, "proprietary", "proprietary and confidential"),
    ("gpl", 60, "you should have received", "you should have received a copy of the gnu general public license"),
    ("gpl", 60, "free software you can", "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", 65, "you should have received", "you should have received a copy of the gnu lesser general public license"),
    ("gpl-#", 85, "gnu org licenses", "gnu org licenses (?:old licenses )?gpl #"),
    ("lgpl-#", 85, "gnu org licenses", "gnu org licenses (?:old licenses )?lgpl #"),
    ("agpl-#", 70, "agpl", "agplv? ?#"),
    ("apache-#", 85, "apache org licenses", "apache org licenses license #"),
    ("apache", 55, "unless required by applicable", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("mit", 80, "opensource org licenses", "opensource org licenses mit"),
    ("mit", 55, "the software is provided", "the software is provided as is without warranty of any kind express or implied"),
    ("bsd-3-clause", 85, "neither the name", "neither the names? of (?:\\S+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4-clause", 85, "all advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("mpl-#", 90, "this source code form", "this source code form is subject to the terms of the mozilla public license v #"),
    ("zlib", 80, "this software is provided", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("json", 80, "the software shall be used", "the software shall be used for good not evil"),
    ("perl", 60, "under the same terms as", "under the same terms as perl(?: itself)?"),
    ("cc-by-#", 85, "creativecommons org", "creativecommons org licenses by #"),
    ("cc-by-sa-#", 85, "creativecommons org", "creativecommons org licenses by sa #"),
    ("cc-by-nc-#", 85, "creativecommons org", "creativecommons org licenses by nc #"),
    ("cc-by-nd-#", 85, "creativecommons org", "creativecommons org licenses by nd #"),
    ("cc-by-nc-sa-#", 85, "creativecommons org", "creativecommons org licenses by nc sa #"),
    ("cc-by-nc-nd-#", 85, "creativecommons org", "creativecommons org licenses by nc nd #"),
    ("cc0", 85, "creativecommons org", "creativecommons org publicdomain zero"),
    ("eula", 50, "end user", "end user licen[cs]e agreement"),
]

#: Names of further licenses; a name that VERSIONS lists may have a version behind it.
NAMES = {
    "aal": "attribution assurance license", "afl": "academic free license",
    "anti-996": "anti 996 license", "apl": "adaptive public license",
    "apsl": "apple public source license", "arphic": "arphic public license",
    "beerware": "beer(?: )?ware license", "blueoak": "blue oak model license",
    "busl": "business source license", "bzip2": "bzip2 license",
    "cal": "cryptographic autonomy license", "catosl": "computer associates trusted open source license",
    "cddl": "common development and distribution license",
    "cdla": "community data license agreement", "cecill": "cecill(?: [abc])? (?:free software )?licen[cs]e",
    "cern-ohl": "cern open hardware licen[cs]e", "cnri": "cnri (?:open source )?(?:python )?license",
    "commons-clause": "commons clause license", "confluent": "confluent community license",
    "cpal": "common public attribution license", "cpl": "common public license",
    "cua": "cua office public license", "curl": "curl license", "dsl": "design science license",
    "ecl": "educational community license", "ecos": "ecos license",
    "edl": "eclipse distribution license", "efl": "eiffel forum license",
    "elastic": "elastic license", "entessa": "entessa public license",
    "erlang": "erlang public license", "fair": "fair license", "fal": "free art license",
    "frameworx": "frameworx (?:open )?license", "fsfap": "gnu all permissive license",
    "ftl": "freetype (?:project )?license", "gust": "gust font license",
    "hippocratic": "hippocratic license", "hpnd": "historical permission notice and disclaimer",
    "icu": "icu license", "imagemagick": "imagemagick license", "info-zip": "info zip license",
    "intel": "intel open source license", "interbase": "interbase public license",
    "ipa": "ipa font license", "ipl": "ibm public license", "jabber": "jabber open source license",
    "json": "json license", "jython": "jython license", "libpng": "libpng license",
    "libtiff": "libtiff license", "liliq": "licence libre du qu[eé]bec",
    "llama": "llama (?:\\d )*community license", "lppl": "latex project public license",
    "lucent": "lucent public license", "miros": "miros licen[cs]e",
    "motosoto": "motosoto (?:open source )?license", "ms-pl": "microsoft public license",
    "ms-rl": "microsoft reciprocal license", "mulan-psl": "mulan permissive software license",
    "mulan-publ": "mulan public license", "multics": "multics license",
    "naumen": "naumen public license", "ncsa": "ncsa open source license",
    "netcdf": "netcdf license", "ngpl": "nethack general public license",
    "nokia": "nokia open source license", "npl": "netscape public license",
    "nposl": "non profit open software license", "ntp": "ntp license",
    "oclc": "oclc research public license", "odc-by": "open data commons attribution license",
    "ogl": "open government licen[cs]e", "open-content": "open content license",
    "open-game": "open game license", "opl": "open publication license",
    "oracle-bcl": "oracle binary code license", "oracle-otn": "oracle technology network license",
    "oset": "oset public license", "osl": "open software license",
    "pddl": "public domain dedication and licen[cs]e", "php": "php license",
    "polyform": "polyform (?:noncommercial|small business|free trial|internal use|shield|perimeter|strict) license",
    "ppl": "peer production license", "qpl": "q public license", "rail": "creativeml open(?: )?rail m license",
    "real": "realnetworks public source license", "ricoh": "ricoh source code public license",
    "rpl": "reciprocal public license", "rsal": "redis source available license",
    "ruby": "ruby license", "saxpath": "saxpath license", "sendmail": "sendmail license",
    "sgi-b": "sgi free software license", "shl": "solderpad hardware licen[cs]e",
    "simpl": "simple public license", "sissl": "sun industry standards source license",
    "sleepycat": "sleepycat license", "smlnj": "standard ml of new jersey license",
    "spl": "sun public license", "sspl": "server side public license",
    "tapr-ohl": "tapr open hardware license", "tcl": "tcl(?: tk)? license",
    "ucl": "upstream compatibility license", "ufl": "ubuntu font licen[cs]e",
    "unicode": "unicode license", "upl": "universal permissive license", "vim": "vim license",
    "vsl": "vovida software license", "w3c": "w3c software (?:notice and )?license",
    "watcom": "sybase open watcom public license", "wxwindows": "wxwindows library licen[cs]e",
    "x11": "x11 license", "xfree86": "xfree86 license", "xinetd": "xinetd license",
    "zend": "zend (?:engine )?license", "zpl": "zope public license",
}

#: Versions that exist of each family.
VERSIONS = {"gpl": ["1", "2", "3"], "lgpl": ["2", "2.1", "3"], "agpl": ["1", "3"],
            "gfdl": ["1.1", "1.2", "1.3"], "apache": ["1.0", "1.1", "2.0"],
            "bsd": ["0", "1", "2", "3", "4"], "mpl": ["1.0", "1.1", "2.0"],
            "epl": ["1.0", "2.0"], "eupl": ["1.0", "1.1", "1.2"], "artistic": ["1.0", "2.0"],
            "cc": ["1.0", "2.0", "2.5", "3.0", "4.0"], "afl": ["1.1", "1.2", "2.0", "2.1", "3.0"],
            "apsl": ["1.0", "1.1", "1.2", "2.0"], "busl": ["1.0", "1.1"], "cddl": ["1.0", "1.1"],
            "ecl": ["1.0", "2.0"], "elastic": ["1.0", "2.0"], "lppl": ["1.0", "1.1", "1.2", "1.3"],
            "ogl": ["1.0", "2.0", "3.0"], "osl": ["1.0", "1.1", "2.0", "2.1", "3.0"],
            "php": ["3.0", "3.01"], "rpl": ["1.1", "1.5"], "sspl": ["1"], "zpl": ["1.1", "2.0", "2.1"]}

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_GATE = (" (?:licen[cs]e|unlicense|cc by|cc0|creative commons|creativecommons|public domain|gnu"
         "|[al]?gpl\\S*|apache|clause|all rights reserved|proprietary|permission|redistribution"
         "|unencumbered|spdx|opensource|warranty|endorse|advertising|evil|perl) ")


def signature_rules() -> list[tuple[str, int, str, str]]:
    """All rules, one for each version, with identifiers of the SPDX form."""
    named = []
    for label, name in NAMES.items():
        keyword = re.split(r" ?(?:\S\?|[(\[])", name)[0]
        named.append((label, 50, keyword, name))
        if label in VERSIONS:
            named.append((f"{label}-#", 80, keyword, f"{name} (?:v|version )?#"))
    out = []
    for label, priority, keyword, pattern in RULES + named:
        for version in VERSIONS[label.split("-")[0]] if "#" in label else [""]:
            words = version.replace(".0", "(?: 0)?", version.endswith(".0")).replace(".", " ")
            out.append((label.replace("#", version), priority, keyword,
                        pattern.replace("#", words)))
    labels = {label for label, *_ in out}
    return out + [(label, 100, "spdx", "spdx license identifier "
                   + label.replace("-", " ").replace(".", " ")) for label in sorted(labels)]


def license_words(text: Column) -> Column:
    """The words of a text between single spaces, with one at either end."""
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _places(words: Column, pattern: Column) -> Column:
    """(start, end) of every match, counted in words from 0; the end is exclusive."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    between = F.split(words, whole)
    found = F.regexp_extract_all(words, whole, F.lit(0))

    def spaces(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    # A match's start is the number of spaces before it, less the first one.
    steps = F.zip_with(between, found, lambda gap, match: F.struct(
        spaces(gap).alias("gap"), spaces(match).alias("inner")))
    return F.aggregate(
        F.filter(steps, lambda s: s["inner"].isNotNull()),
        F.struct(F.lit(-1).alias("at"),
                 F.array().cast("array<struct<start:int,end:int>>").alias("found")),
        lambda state, s: F.struct(
            (state["at"] + s["gap"] + s["inner"]).alias("at"),
            F.array_append(state["found"], F.struct(
                (state["at"] + s["gap"]).cast("int").alias("start"),
                (state["at"] + s["gap"] + s["inner"] + 1).cast("int").alias("end")))
            .alias("found")),
        lambda state: state["found"])


def _resolved(detections: Column, kind: str) -> Column:
    """Detections without those that a remaining one contains or outranks.

    ``detections`` come sorted by start.  Stretches of overlapping ones are
    resolved by themselves: a detection is as strong as the strongest that it
    contains, so the containing one comes first; from the strongest on, each
    stays that overlaps none before it.
    """
    def gather(groups: Column, new: Column) -> Column:
        last = F.try_element_at(groups, F.lit(-1))
        apart = last.isNull() | (new["start"] >= F.array_max(F.transform(last, lambda d: d["end"])))
        return F.when(apart, F.array_append(groups, F.array(new))).otherwise(F.array_append(
            F.slice(groups, F.lit(1), F.size(groups) - 1), F.array_append(last, new)))

    def settle(group: Column) -> Column:
        ranked = F.array_sort(F.transform(group, lambda d: F.struct(
            F.array_min(F.transform(
                F.filter(group, lambda e: (e["start"] >= d["start"]) & (e["end"] <= d["end"])),
                lambda e: e["rank"])).alias("strength"),
            d["length"].alias("length"), d.alias("detection"))))
        return F.aggregate(
            F.transform(ranked, lambda r: r["detection"]), F.array().cast(kind),
            lambda kept, new: F.when(
                F.exists(kept, lambda k: (k["start"] < new["end"]) & (new["start"] < k["end"])),
                kept).otherwise(F.array_append(kept, new)))

    groups = F.aggregate(detections, F.array().cast(f"array<{kind}>"), gather)
    return F.flatten(F.transform(groups, lambda g: F.when(F.size(g) == 1, g).otherwise(
        F.array_sort(settle(g)))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_words, places (start and end, in words, of the base
    phrases), base_labels and detections (start, end, priority and label of
    the signature rules after overlaps are resolved).  Null and empty texts
    have no words and empty lists.
    """
    words = F.col("words")
    phrases = F.array(*[F.struct(F.lit(p).alias("phrase"), F.lit(label).alias("label"))
                        for p, label in BASE_PHRASES.items()])
    by_keyword: dict[str, list[dict]] = {}
    for label, priority, keyword, pattern in signature_rules():
        by_keyword.setdefault(f" {keyword}", []).append(
            {"rank": -priority, "label": label, "pattern": pattern})
    # One constant; building it rule by rule takes seconds.
    rules = F.from_json(
        F.lit(json.dumps([{"keyword": k, "rules": some} for k, some in by_keyword.items()])),
        "array<struct<keyword:string,rules:array<struct<rank:int,label:string,pattern:string>>>>")
    kind = "array<struct<start:int,length:int,rank:int,label:string,end:int,priority:int>>"

    def detect(rule: Column) -> Column:
        return F.transform(_places(words, rule["pattern"]), lambda at: F.struct(
            at["start"].alias("start"), (at["start"] - at["end"]).alias("length"),
            rule["rank"].alias("rank"), rule["label"].alias("label"), at["end"].alias("end"),
            (-rule["rank"]).alias("priority")))

    gated = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    tried = F.filter(F.flatten(F.transform(gated, lambda r: r["rules"])), lambda r: F.rlike(
        words, F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    based = F.filter(phrases, lambda p: F.contains(
        words, F.concat(F.lit(" "), p["phrase"], F.lit(" "))))
    gate = words.rlike(_GATE)
    return (docs.select("doc_id", license_words(F.col("text")).alias("words"))
            .withColumn("n_words", (F.length("words") - F.length(
                F.replace("words", F.lit(" "), F.lit(""))) - 1).cast("long"))
            .withColumn("based", F.when(gate, based))
            .withColumn("tried", F.when(gate, tried))
            .select("doc_id", "n_words",
                    F.coalesce(F.flatten(F.transform("based", lambda p: _places(words, p["phrase"]))),
                               F.array().cast("array<struct<start:int,end:int>>")).alias("places"),
                    F.coalesce(F.array_sort(F.transform("based", lambda p: p["label"])),
                               F.array().cast("array<string>")).alias("base_labels"),
                    F.coalesce(F.array_sort(F.flatten(F.transform("tried", detect))),
                               F.array()).cast(kind).alias("found"))
            .select("doc_id", "n_words", "places", "base_labels",
                    F.transform(_resolved(F.col("found"), kind), lambda d: F.struct(
                        d["start"].alias("start"), d["end"].alias("end"),
                        d["priority"].alias("priority"), d["label"].alias("label")))
                    .alias("detections")))
