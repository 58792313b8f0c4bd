"""Recognise licence texts by their digest.

A text is brought to a canonical form in which two copies of a licence are equal:
lower case, one spelling for words that are written in several ways, no copyright
lines, and only letters and digits.  The digest of that form is looked up among
the digests of known licences.  Three kinds of whole texts are looked up: a
document, its parts between blank lines, and its single lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as equal: the first is written as the second.
EQUIVALENT = [
    ("licence", "license"), ("sublicence", "sublicense"), ("organisation", "organization"),
    ("merchantibility", "merchantability"), ("noninfringement", "non infringement"),
    ("favour", "favor"), ("acknowledgement", "acknowledgment"), ("whilst", "while"),
    ("per cent", "percent"), ("http://", "https://"),
]

_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions: The above copyright notice and this permission notice shall be included in all copies "
    "or substantial portions of the Software.")
_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT "
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
    "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
    "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE "
    "OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted")
_ISC_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
    "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: {0} Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. {1} Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
_BSD_NAMES = (
    "{2} Neither the name of %s nor the names of its contributors may be used to endorse or promote products derived "
    "from this software without specific prior written permission. ")
_BSD_AS_IS = (
    "THIS SOFTWARE IS PROVIDED BY THE %s \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED "
    "TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT "
    "SHALL THE %s BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR "
    "BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF "
    "THE POSSIBILITY OF SUCH DAMAGE.")


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with the usual titles, numberings and parties."""
    holders = [("COPYRIGHT HOLDERS AND CONTRIBUTORS", party) for party in (
        "COPYRIGHT HOLDER OR CONTRIBUTORS", "COPYRIGHT OWNER OR CONTRIBUTORS", "COPYRIGHT HOLDERS OR CONTRIBUTORS")]
    parties = [*holders, ("REGENTS AND CONTRIBUTORS", "REGENTS OR CONTRIBUTORS")]
    names = ["the copyright holder", "the copyright holders", "the University"]
    kinds = [("BSD-2-Clause", "2", "Simplified", "")] + [("BSD-3-Clause", "3", "New", _BSD_NAMES % n) for n in names]
    return [(licence, head + reserved + (_BSD + clause).format(*numbers) + _BSD_AS_IS % party)
            for licence, count, word, clause in kinds for party in parties for numbers in ("***", "123")
            for head in ("", f"BSD {count}-Clause License ", f"The BSD {count}-Clause License ", f"{word} BSD License ")
            for reserved in ("", "All rights reserved. ")]


# How notices begin, and the names they give to each licence.
_OPENINGS = [f"{what}{verb} under " for what, verbs in (
    ("", ("Licensed", "Released", "Distributed", "Available", "Published")),
    *((f"This {work} is ", ("licensed", "released", "distributed", "available", "published")) for work in (
        "work", "software", "project", "program", "code", "file", "document", "article", "text", "content", "package")),
) for verb in verbs]


def _names() -> list[tuple[str, str]]:
    names = [("MIT", n) for n in ("MIT License", "MIT")]
    names += [("ISC", "ISC License"), ("0BSD", "0BSD"), ("Unlicense", "Unlicense")]
    names += [("Apache-2.0", n) for n in (
        "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0", "Apache License v2.0")]
    names += [(f"BSD-{n}-Clause", f"BSD {n}-Clause{end}") for n in "23" for end in ("", " License")]
    for short, full, versions in (("GPL", "General Public License", "23"), ("AGPL", "Affero General Public License", "3"),
                                  ("LGPL", "Lesser General Public License", ("2.1", "3"))):
        for v in versions:
            licence = f"{short}-{v if '.' in v else v + '.0'}"
            for n in {v, licence.partition("-")[2]}:
                names += [(licence, f"{name}{version}{n}") for name in (f"GNU {full}", f"GNU {short}", short)
                          for version in (" version ", " v", " ")]
    names += [("MPL-2.0", n) for n in ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0")]
    names += [("CC0-1.0", n) for n in ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License")]
    for short, full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for v, area in (("4.0", "International"), ("3.0", "Unported")):
            names += [(f"CC-{short}-{v}", n) for n in (
                f"CC {short} {v}", f"CC {short} {v} License", f"Creative Commons {full} {v} License",
                f"Creative Commons {full} {v} {area} License", f"Creative Commons {full} {v} {area}")]
    return names


def _notices() -> list[tuple[str, str]]:
    """One-line notices: sentences, and tags with the identifier."""
    return ([(licence, f"{opening}{article}{name}") for licence, name in _names() for opening in _OPENINGS
             for article in ("", "the ", *["a "] * name.startswith("Creative"))]
            + [(licence, f"SPDX-License-Identifier: {licence}{end}") for licence in {n[0] for n in _names()}
               for end in (("", "-only", "-or-later") if "GPL" in licence else ("",))])


#: Digests of the canonical form of long licences, with and without the advice that follows their terms.
LONG_TEXTS = {
    "Apache-2.0":
        "0ef653a06afcf15897e9a119ddecc3c0 17c3dafeedfc8485350be27914cc2081 334c9bf3d13614e131ac6b766e367ef1 "
        "38e44de29c6fcf2dac7363be3ed01295 71e366da1206e5c84534324376a986da beac64b516ee89b5c121f8071e9dd261 "
        "cfbe535d67173cd7e35782e1c7a3f260 e6bb6f4b48b139b3eb4cda4078645aa0",
    "Artistic-1.0-Perl":
        "766b40a2fe319df851013e536905567f",
    "BSL-1.0":
        "b61f3e44caed62445171d097b3a2a895",
    "BlueOak-1.0.0":
        "d001f17056d237249793f8c7d30192cc",
    "CC0-1.0":
        "c50672af8a1a16bc61170ece7fa5bd88",
    "GFDL-1.2":
        "8a6d33b545beacd4aa03a22dd106898a",
    "GFDL-1.3":
        "0a0a2311b7d1e64ac5aa07783f612cd1",
    "GPL-1.0":
        "3b4b391caa7e7385f7bd0a879fc27512 920c9b492dd87297467adfed0009188d d3e60f1f237c68de556837deba063e76",
    "GPL-2.0":
        "51872540afdbc6ef74892c07014936f5 7cab117d2a969ab6d58ba15eb956b45a 905c69ec137de64c9d4a1ba2a5f1e0bb "
        "eac8c6bafb2895daf2bea3c7d070d9bb",
    "GPL-3.0":
        "09bf4012f780364150686e842febba36 3a645f4b02784d90ad307b82ac75a447 922503d4c082d336784f266707f15204 "
        "b5df00737cf26130c7d5c1e07cc5bc9c",
    "LGPL-2.0":
        "6b99b3a94ef27feee74648faecf52b01 ee7c5d7a67a20a03973884603b6c6478 fad7325e032a8b0869ce8a8d363d11db",
    "LGPL-2.1":
        "0078a239be16c539542998147a52a811 20ceec9035c670cb28b3b49c3a1d8430 3152aaf6623a3baffbf7334b03dc212c",
    "LGPL-3.0":
        "3dc77fe01fad042db24b945c344d4eed",
    "MPL-1.1":
        "ac155e1d6947dbf2940161fc0d3b96e3",
    "MPL-2.0":
        "cdf630f8129234c75ab50ed40b2f173c",
    "Unlicense":
        "3b14b10fdc4b01e7c1b9328ba351889f",
}

#: Licence texts and notices known from the start: (identifier, text).
KNOWN = [
    ("MIT", f"MIT License\n{_PERMISSION}\n{_AS_IS}"),
    ("MIT", f"{_PERMISSION}\n{_AS_IS}"),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies.\n"
            f"{_ISC_AS_IS}"),
    ("0BSD", f"{_ISC}.\n{_ISC_AS_IS}"),
    *_bsd_texts(),
    *_notices(),
    ("all-rights-reserved", "All rights reserved."),
]


# A line that names a copyright holder, not one where a sentence of the licence goes on with the word.
_HOLDER = (
    r"(?m)^[\s/*#;-]*(?:copyright\b(?![,.;:]|\s+(?:notices?|holders?|owners?|laws?|licenses?|licences?|interests?|"
    r"statements?|permissions?|treaty|and|or|on|in|to|for|is|as|does|disclaimers?)\b)|\(c\)|©)[^\n]*(?:\n|$)")


def canonical(text: Column) -> Column:
    """The form in which copies of a licence are equal; lines of a copyright holder fall away."""
    text = F.regexp_replace(F.lower(text), _HOLDER, "")
    for written, same in EQUIVALENT:
        text = F.replace(text, F.lit(written), F.lit(same))
    return F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def digest(text: Column) -> Column:
    return F.md5(canonical(text))


def known_digests(spark: SparkSession, known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """``digest, licence`` of known texts and of the long licences."""
    rows = spark.createDataFrame(known, "licence string, text string")
    long_texts = spark.createDataFrame(
        [(d, licence) for licence, digests in LONG_TEXTS.items() for d in digests.split()], "digest string, licence string")
    return (rows.select(digest(F.col("text")).alias("digest"), "licence").union(long_texts)
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, licence, notices`` for every distinct id and text of ``docs``.

    ``licence`` names the licence whose text the whole document is, or is null.
    ``notices`` lists, sorted, those that a part or line of it is, the whole text aside.  Null and
    empty texts match nothing.  Rows that share both id and text give as many rows.
    ``known`` may have any size; Spark broadcasts it when it is small.
    """
    parts = F.split("text", r"\n[ \t\r]*\n")
    units = F.array_except(F.concat(parts, F.split("text", "\n")), F.array("text"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("md5", F.md5("text"))
    looked_up = rows.select(
        "doc_id", "md5", F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("unit"))),
            F.transform(units, lambda u: F.struct(F.lit(False).alias("whole"), u.alias("unit"))))).alias("u"))
    found = (looked_up.select("doc_id", "md5", "u.whole", digest(F.col("u.unit")).alias("digest"))
             .join(known, "digest", "left"))
    per_text = found.groupBy("doc_id", "md5").agg(
        F.sum(F.col("whole").cast("int")).alias("copies"),
        F.max(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"))
    return (per_text.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select("doc_id", "licence", "notices"))
