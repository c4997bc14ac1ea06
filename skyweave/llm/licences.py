"""Licence scans by canonical digest: texts that say the same have the same digest.

The canonical form has no case, punctuation, copyright lines or spelling variants. The
digest of a whole text is joined with those of known licences, and so are the digests of
its single lines that name a licence. All of it runs inside Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings that make no difference, as they stand once punctuation is gone.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "sub licence": "sublicense", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "merchantibility": "merchantability", "recognise": "recognize", "copyright owner": "copyright holder",
    "https": "http", "programme": "program",
}

#: One-line notices, by the licence that they name.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}

#: Titles that usually stand above a licence's text, which is stored without one.
TITLES = {
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "BSD-0-Clause License", "0BSD"),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Apache License Version 2.0, January 2004",
                   "Apache License Version 2.0", "Apache License"),
    "Artistic-1.0-Perl": ('The "Artistic License"', "Artistic License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "Modified BSD License", "BSD License"),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal"),
    "GFDL-1.2-only": ("GNU Free Documentation License Version 1.2, November 2002",),
    "GFDL-1.3-only": ("GNU Free Documentation License Version 1.3, 3 November 2008",),
    "GPL-1.0-only": ("GNU General Public License Version 1, February 1989",),
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991", "The GNU General Public License (GPL) Version 2, June 1991"),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007",),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "LGPL-2.0-only": ("GNU Library General Public License Version 2, June 1991",),
    "LGPL-2.1-only": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0-only": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "MIT"),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"),
    "Unlicense": ("The Unlicense", "Unlicense"),
}

#: Where the terms end in licences that go on with advice on how to apply them.
LAST_TERM = "END OF TERMS AND CONDITIONS"
#: A line in that advice to be filled in; once it is, it's a copyright line like any other.
BLANK_OWNER = "Copyright [yyyy] [name of copyright owner]"

_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright[ \t]*(?:\(c\)|©|[0-9])|\(c\)[ \t]*[0-9]|©|all rights reserved[^\p{L}\p{N}\n]*$)[^\n]*$")


def known_licences() -> dict[str, str]:
    """The licence texts that come with the library, by their usual short name."""
    return {path.stem: path.read_text() for path in sorted(Path(__file__).with_name("licences").glob("*.txt"))}


def usual_forms(text: str) -> list[str]:
    """A licence's text as it is passed on: whole, with its owner filled in, and without advice after the terms."""
    terms, last, _ = text.partition(LAST_TERM)
    return list(dict.fromkeys([text, text.replace(BLANK_OWNER, ""), terms + last, terms]))


def canonical(text: Column) -> Column:
    without = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(without, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, usual in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null for a null text or one without a letter or digit."""
    return F.sha2(F.nullif(canonical(text), F.lit("")).cast("binary"), 256)


def scan_licences(docs: DataFrame, texts: Mapping[str, str], notices: Mapping[str, str] = NOTICES,
                  text: str = "text", scan: str = "licences", titles: Mapping[str, tuple[str, ...]] = TITLES) -> DataFrame:
    """All rows and columns of `docs`, and a struct `licences` of `digest`, `whole_text` and `notices`.

    `whole_text` is the licence whose text the document is, with or without one of its `titles`,
    else null; of several with one canonical form the first name. `notices` lists the licences that single lines name, and is
    empty without one and for a null text. Known texts are given by the caller and few.
    """
    spark, key, value = docs.sparkSession, "__licence_digest", "__licence_name"
    def digests(known: list[tuple[str, str, tuple[str, ...]]]) -> dict[str, str]:
        rows = F.array(*[F.struct(F.lit(body).alias("body"), F.lit(name).alias("name"), F.array(*map(F.lit, ("", *above))).alias("titles"))
                         for body, name, above in known])
        titled = spark.range(1).select(F.explode(rows).alias("r")).select("r.body", "r.name", F.explode("r.titles").alias("title"))
        found = titled.groupBy(digest(F.concat_ws("\n", "title", "body")).alias(key)).agg(F.min("name").alias(value))
        return {row[key]: row[value] for row in found.collect()}

    lines = digests([(line, name, ()) for line, name in notices.items()])
    whole = digests([(form, name, titles.get(name, ())) for name, body in texts.items() for form in usual_forms(body)])
    known = F.array(*[F.struct(F.lit(k).alias(key), F.lit(name).alias(value)) for k, name in whole.items()])
    named = F.create_map(*[F.lit(x) for pair in lines.items() for x in pair])
    candidates = F.filter(F.split(F.col(f"`{text}`"), "\n"), lambda line: line.rlike("(?i)licen[cs]e"))
    found = F.array_sort(F.array_distinct(F.array_compact(F.transform(candidates, lambda line: named[digest(line)]))))
    own = docs.withColumn(key, digest(F.col(f"`{text}`")))
    joined = own.join(F.broadcast(spark.range(1).select(F.inline(known))), key, "left")
    return joined.withColumn(scan, F.struct(
        F.col(key).alias("digest"), F.col(value).alias("whole_text"),
        F.coalesce(found, F.array().cast("array<string>")).alias("notices"))).drop(key, value)


def document_licences(docs: DataFrame) -> DataFrame:
    """Each document's canonical digest, the licence it is a copy of, and the licences its lines name."""
    return scan_licences(docs.select("doc_id", "text"), known_licences()).select("doc_id", "licences.*")
