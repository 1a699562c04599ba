"""License scans by ordered signature rules, in Spark expressions only.

Rules are regular expressions over the lower-case words of a text, joined by
single blanks. A rule runs only where every word occurs that all its matches
have, and a text without any such word is not searched. Detections are sorted by place, then longest
first, then by rule priority; one that lies inside another already kept is
dropped, so "lesser general public license" is not also plain GPL.

Null texts are empty: no words, no detections, score 0. Equal detections of two
rules count once, for the rule that stands first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # all ASCII but letters and digits

# Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Signatures of each license, in order of priority. {3.0} stands for a version: "3", "v3", "version 3.0".
# Words outside brackets are in every match; a rule runs only where all of them occur.
SIGNATURES = [
    ("agpl-3.0", ["(?:gnu )?affero general public license(?:{3.0})?", "agpl(?:{3.0})?", "agplv3(?: 0)?", "agpl3"]),
    ("lgpl-2.1", ["(?:gnu )?lesser general public license{2.1}", "lgpl{2.1}", "lgplv2 1", "lgpl2 1"]),
    ("lgpl-3.0", ["(?:gnu )?lesser general public license{3.0}", "lgpl{3.0}", "lgplv3(?: 0)?", "lgpl3"]),
    ("lgpl-2.0", ["(?:gnu )?library general public license(?:{2.0})?", "lgpl{2.0}", "lgplv2(?: 0)?", "lgpl2"]),
    ("lgpl", ["(?:gnu )?lesser general public license", "lgpl"]),
    ("gpl-3.0", ["(?:gnu )?general public license{3.0}", "gpl{3.0}", "gplv3(?: 0)?", "gpl3"]),
    ("gpl-2.0", ["(?:gnu )?general public license{2.0}", "gpl{2.0}", "gplv2(?: 0)?", "gpl2"]),
    ("gpl-1.0", ["(?:gnu )?general public license{1.0}", "gpl{1.0}", "gplv1(?: 0)?"]),
    ("gpl", ["(?:gnu )?general public license", "gnu gpl"]),
    ("gfdl", ["(?:gnu )?free documentation license(?:{1.1}|{1.2}|{1.3})?", "gfdl(?:{1.1}|{1.2}|{1.3})?"]),
    ("apache-2.0", ["apache (?:software )?license{2.0}", "apache{2.0}", "asl{2.0}", "www apache org licenses license 2 0"]),
    ("apache-1.1", ["apache (?:software )?license{1.1}", "apache{1.1}"]),
    ("apache-1.0", ["apache (?:software )?license{1.0}", "apache 1 0"]),
    ("apache", ["apache (?:software )?license"]),
    ("mit-0", ["mit no attribution(?: license)?", "mit 0(?: license)?"]),
    ("mit", ["mit license", "mit x11 license", "mit licensed", "expat license", "opensource org licenses mit", "permission is hereby granted free of charge to any person obtaining a copy"]),
    ("x11", ["x11 license"]),
    ("bsd-4-clause", ["(?:original|4 clause|four clause) bsd license", "bsd 4 clause(?: license)?", "all advertising materials mentioning features or use of this software must display"]),
    ("bsd-3-clause", ["(?:new|revised|modified|3 clause|three clause) bsd license", "bsd 3 clause(?: license)?", "may be used to endorse or promote products derived from this software without specific prior written permission"]),
    ("bsd-2-clause", ["(?:simplified|freebsd|2 clause|two clause) bsd license", "bsd 2 clause(?: license)?"]),
    ("0bsd", ["zero clause bsd(?: license)?", "0bsd", "bsd zero clause(?: license)?"]),
    ("bsd", ["bsd (?:style )?license", "bsd licensed", "redistribution and use in source and binary forms with or without modification"]),
    ("isc", ["isc license", "permission to use copy modify and or distribute this software for any purpose"]),
    ("mpl-2.0", ["mozilla public license{2.0}", "mpl{2.0}", "mplv2(?: 0)?", "mozilla org mpl 2 0"]),
    ("mpl-1.1", ["mozilla public license{1.1}", "mpl{1.1}"]),
    ("mpl-1.0", ["mozilla public license{1.0}", "mpl 1 0"]),
    ("mpl", ["mozilla public license"]),
    ("epl-2.0", ["eclipse public license{2.0}", "epl{2.0}", "eclipse org legal epl 2 0"]),
    ("epl-1.0", ["eclipse public license(?:{1.0})?", "epl{1.0}", "eclipse org legal epl v10"]),
    ("edl-1.0", ["eclipse distribution license(?:{1.0})?"]),
    ("cddl-1.1", ["common development and distribution license{1.1}", "cddl{1.1}"]),
    ("cddl-1.0", ["common development and distribution license(?:{1.0})?", "cddl(?:{1.0})?"]),
    ("cpl-1.0", ["common public license(?:{1.0})?", "cpl 1 0"]),
    ("cpal-1.0", ["common public attribution license(?:{1.0})?", "cpal 1 0"]),
    ("ipl-1.0", ["ibm public license(?:{1.0})?", "ipl 1 0"]),
    ("eupl-1.1", ["european union public licen[cs]e{1.1}", "eupl{1.1}"]),
    ("eupl-1.2", ["european union public (?:licen[cs]e)(?:{1.2})?", "eupl(?:{1.2})?"]),
    ("cc0-1.0", ["cc0(?: 1 0)?(?: universal)?", "creative commons zero(?:{1.0})?", "creativecommons org publicdomain zero 1 0"]),
    ("cc-by-nc-nd", ["creative commons {by} {nc} {nd}{cc}", "cc {by} {nc} {nd}{cc}", "creativecommons org licenses by nc nd"]),
    ("cc-by-nc-sa", ["creative commons {by} {nc} {sa}{cc}", "cc {by} {nc} {sa}{cc}", "creativecommons org licenses by nc sa"]),
    ("cc-by-nc", ["creative commons {by} {nc}{cc}", "cc {by} {nc}{cc}", "creativecommons org licenses by nc"]),
    ("cc-by-nd", ["creative commons {by} {nd}{cc}", "cc {by} {nd}{cc}", "creativecommons org licenses by nd"]),
    ("cc-by-sa", ["creative commons {by} {sa}{cc}", "cc {by} {sa}{cc}", "creativecommons org licenses by sa"]),
    ("cc-by", ["creative commons {by}{cc}", "cc {by}{cc}", "creativecommons org licenses by"]),
    ("bsl-1.0", ["boost software license(?:{1.0})?", "bsl 1 0", "boost org license 1 0 txt"]),
    ("busl-1.1", ["business source license(?:{1.1})?", "busl 1 1"]),
    ("sspl-1.0", ["server side public license(?:{1.0})?", "sspl(?:{1.0})?"]),
    ("elastic-2.0", ["elastic license(?:{2.0})?", "elastic 2 0"]),
    ("zlib", ["zlib(?: libpng)? license", "altered source versions must be plainly marked as such"]),
    ("libpng", ["libpng license", "png reference library license"]),
    ("artistic-2.0", ["artistic license{2.0}", "artistic 2 0"]),
    ("artistic-1.0", ["artistic license(?:{1.0})?", "artistic 1 0"]),
    ("psf-2.0", ["python software foundation license(?:{2.0})?", "psf license", "psf 2 0"]),
    ("python-2.0", ["python license{2.0}", "python 2 0 license"]),
    ("php-3.01", ["php license(?: version| v)? 3 01", "php 3 01"]),
    ("php-3.0", ["php license(?:{3.0})?"]),
    ("ruby", ["ruby license"]),
    ("perl", ["same terms as perl itself"]),
    ("postgresql", ["postgresql (?:licen[cs]e)"]),
    ("ofl-1.1", ["(?:sil )?open font license(?:{1.0}|{1.1})?", "ofl 1 1", "scripts sil org ofl"]),
    ("ms-pl", ["microsoft public license", "ms pl"]),
    ("ms-rl", ["microsoft reciprocal license", "ms rl"]),
    ("unlicense", ["(?:the )?unlicense", "this is free and unencumbered software released into the public domain", "unlicense org"]),
    ("wtfpl", ["wtfpl", "do what the fuck you want to public license"]),
    ("odbl-1.0", ["open (?:data commons )?(?:open )?database license(?:{1.0})?", "odbl(?:{1.0})?"]),
    ("odc-by-1.0", ["open data commons attribution license(?:{1.0})?", "odc by(?:{1.0})?"]),
    ("pddl-1.0", ["public domain dedication and license(?:{1.0})?", "pddl(?:{1.0})?"]),
    ("cdla-permissive", ["community data license agreement permissive(?:{1.0}|{2.0})?", "cdla permissive(?:{1.0}|{2.0})?"]),
    ("cdla-sharing-1.0", ["community data license agreement sharing(?:{1.0})?", "cdla sharing(?:{1.0})?"]),
    ("ogl-uk-3.0", ["open government licen[cs]e(?:{3.0})?", "ogl uk 3 0"]),
    ("etalab-2.0", ["licence ouverte(?:{2.0})?", "etalab 2 0"]),
    ("afl-3.0", ["academic free license(?:{3.0})?", "afl 3 0"]),
    ("osl-3.0", ["open software license(?:{3.0})?", "osl 3 0"]),
    ("ecl-2.0", ["educational community license(?:{2.0})?", "ecl 2 0"]),
    ("ncsa", ["university of illinois ncsa open source license", "ncsa open source license"]),
    ("upl-1.0", ["universal permissive license(?:{1.0})?", "upl 1 0"]),
    ("cecill-2.1", ["cecill(?: free software)?(?: license)?(?: agreement)?{2.1}"]),
    ("cecill-b", ["cecill b(?: license)?"]),
    ("cecill-c", ["cecill c(?: license)?"]),
    ("mulanpsl-2.0", ["mulan permissive software license(?:{2.0})?", "mulanpsl 2 0"]),
    ("blueoak-1.0.0", ["blue oak model license(?: 1 0 0)?", "blueoak 1 0 0"]),
    ("openssl", ["openssl license"]),
    ("curl", ["curl license"]),
    ("vim", ["vim license"]),
    ("beerware", ["beerware license", "beer ware license", "you can buy me a beer in return"]),
    ("json", ["the software shall be used for good not evil"]),
    ("lppl-1.3c", ["latex project public license(?: version| v)?(?: 1 3c)?", "lppl 1 3c"]),
    ("qpl-1.0", ["q public license(?:{1.0})?", "qpl 1 0"]),
    ("sleepycat", ["sleepycat license"]),
    ("w3c", ["w3c software (?:notice and )?license"]),
    ("zpl-2.1", ["zope public license(?:{2.1})?", "zpl 2 1"]),
    ("openrail", ["openrail(?: m)? license", "open rail(?: m)? license", "creativeml open rail m", "creativeml openrail m"]),
    ("llama", ["llama (?:2 |3 )?community license"]),
    ("public-domain", ["(?:dedicated to|released into|placed in) the public domain"]),
    ("all-rights-reserved", ["all rights reserved"]),
]
# Names that are common words or too short, so they count only after an SPDX tag or "licensed under".
BARE = {
    "mit": "mit", "isc": "isc", "zlib": "zlib", "x11": "x11", "bsd": "bsd", "gpl": "gpl", "apache": "apache", "mpl": "mpl", "postgresql": "postgresql",
    "ncsa": "ncsa", "ruby": "ruby", "curl": "curl", "vim": "vim", "openssl": "openssl", "json": "json", "libpng": "libpng", "beerware": "beerware", "w3c": "w3c",
}
PARTS = {
    "by": "(?:by|attribution)", "nc": "(?:nc|non ?commercial)", "nd": "(?:nd|no ?deriv(?:ative|atives|s))", "sa": "(?:sa|share ?alike)", "cc": "(?: [1-4] [05])?",
}
TAG, GRANT = "spdx license identifier", "(?:licensed|released|distributed|available|published|redistributed) under(?: the)?(?: terms of)?(?: the)?"
TERMS = "(?:subject to|governed by|terms of|covered by)(?: the)?"
SENTENCE_WORDS = 8  # signatures this long are sentences of a license's own text


def _written_out(signature: str) -> str:
    """The regular expression of a signature, its versions and Creative Commons terms filled in."""

    def part(found: re.Match) -> str:
        if found[1] in PARTS:
            return PARTS[found[1]]
        major, minor = found[1].split(".")
        return f"(?: (?:v(?:ersion)? ?)?{major}{'(?: 0)?' if minor == '0' else f' {minor}'})"

    return re.sub(r"\{([a-z]+|\d\.\d)\}", part, signature)


def _fixed_words(pattern: str) -> list[str]:
    """Words that every match of a pattern has: those outside brackets."""
    while (inner := re.sub(r"\([^()]*\)\??", "", pattern)) != pattern:
        pattern = inner
    return sorted({word for word in pattern.split() if re.fullmatch(r"[a-z0-9]*[a-z][a-z0-9]*", word)})


def rules() -> list[tuple[str, list[str], str, float]]:
    """All rules in order of priority: label, words that must occur, pattern, confidence without a grant before it."""
    named = [(label, _written_out(signature)) for label, signatures in SIGNATURES for signature in signatures]
    bare = [(label, f"{before} {name}") for name, label in BARE.items() for before in (TAG, GRANT)]
    return [(label, _fixed_words(p), p, 0.95 if len(_fixed_words(p)) >= SENTENCE_WORDS else 0.7) for label, p in named + bare]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _places(text: Column, pattern: Column) -> Column:
    """Matches of a pattern in blank-separated words: ``first``, ``last`` (word numbers) and ``found``."""
    marked = F.split(F.regexp_replace(text, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit("\x01$0")), " ")
    starts = F.filter(F.transform(marked, lambda word, at: F.when(F.startswith(word, F.lit("\x01")), at - 1)), lambda at: at.isNotNull())
    found = F.regexp_extract_all(text, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")), F.lit(0))
    place = lambda at, words: F.struct(at.alias("first"), (at + F.size(F.split(words, " ")) - 1).alias("last"), words.alias("found"))
    return F.zip_with(starts, found, place)


def _detections(text: Column, known: Column) -> Column:
    """Kept detections of all rules in a text of blank-separated words; ``known`` are the rules' words it has."""
    table = F.array(
        *(
            F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"), F.array(*map(F.lit, words)).alias("words"), F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure"))
            for rank, (label, words, pattern, sure) in enumerate(rules())
        )
    )
    sure = lambda rule, found: (
        F.when(F.startswith(found, F.lit(TAG)), 1.0).when(found.rlike(f"^{GRANT} "), 0.95).when(found.rlike(f"^{TERMS} "), F.greatest(rule["sure"], F.lit(0.85))).otherwise(rule["sure"])
    )
    detection = lambda rule: lambda p: F.struct(
        p["first"].alias("first"), (-p["last"]).alias("until"), rule["rank"].alias("rank"), rule["label"].alias("label"), sure(rule, p["found"]).alias("sure")
    )
    runs = F.filter(table, lambda rule: F.forall(rule["words"], lambda word: F.array_contains(known, word)))
    pattern = lambda rule: F.concat(F.lit(f"(?:(?:{TAG}|{GRANT}|{TERMS}) )?(?:"), rule["pattern"], F.lit(")"))
    hits = F.flatten(F.transform(runs, lambda rule: F.transform(_places(text, pattern(rule)), detection(rule))))
    kind = "struct<first:int,until:int,rank:int,label:string,sure:double>"
    none = F.struct(F.lit(-1).alias("end"), F.array().cast(f"array<{kind}>").alias("kept"))
    keep = lambda state, hit: F.when(-hit["until"] <= state["end"], state).otherwise(
        F.struct((-hit["until"]).alias("end"), F.concat(state["kept"], F.array(hit)).alias("kept"))
    )
    kept = F.aggregate(F.array_sort(hits.cast(f"array<{kind}>")), none, keep, lambda state: state["kept"])
    return F.transform(kept, lambda d: F.struct(d["label"].alias("label"), d["first"].alias("first"), (-d["until"]).alias("last"), d["sure"].alias("confidence")))


def scan(text: Column) -> Column:
    """License findings of a text column.

    A struct of ``phrases`` (places of ``PHRASES``: first, last, found) and
    ``detections`` (label, first, last, confidence); word numbers start at 0.
    """
    words = F.translate(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), BETWEEN_WORDS, " "), UPPER, LOWER)
    phrases = F.lit("|".join(PHRASES))
    keywords = F.array(*map(F.lit, sorted({word for _, words, _, _ in rules() for word in words})))
    search = lambda w, known: F.struct(_places(w, phrases).alias("phrases"), _detections(w, known).alias("detections"))
    return _let(words, lambda w: _let(F.array_intersect(F.split(w, " "), keywords), lambda known: F.when(F.size(known) > 0, search(w, known))))


def word_count(text: Column) -> Column:
    """Number of words (runs of letters, digits and non-ASCII characters)."""
    return F.coalesce(F.regexp_count(text, F.lit(BETWEEN_WORDS.replace("[", "[^").removesuffix("+") + "+")), F.lit(0)).cast("long")
