"""Licence files found by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, spelling and the
copyright line. The canonical form drops all of these, so one equality join on its
digest finds whole texts that are a known licence. Everything is a DataFrame
expression, and texts never leave their task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word: (found, canonical).
SPELLINGS = [
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("authorisation", "authorization"),
    ("authorised", "authorized"), ("centre", "center"), ("favour", "favor"), ("honour", "honor"), ("https", "http"),
    ("initialise", "initialize"), ("labour", "labor"), ("licence", "license"), ("licences", "licenses"),
    ("licenced", "licensed"), ("merchantibility", "merchantability"), ("modelled", "modeled"),
    ("organisation", "organization"), ("organisations", "organizations"), ("owner", "holder"), ("owners", "holders"),
    ("programme", "program"), ("realise", "realize"), ("recognised", "recognized"), ("redistributions", "redistribution"),
    ("sublicence", "sublicense"), ("unlicence", "unlicense"), ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
]

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Public licence texts, by SPDX identifier.
KNOWN = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

""" + AS_IS,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

""" + AS_IS,
    "Unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as
a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all
present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE
FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <http://unlicense.org/>""",
    "BSD-2-Clause": BSD_START + BSD_END,
    "BSD-3-Clause": BSD_START + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
""" + BSD_END,
    "Zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution.""",
}

# Digests of the canonical forms of long licences as published, whole, and without the advice that follows the terms.
DIGESTS = [
    ("Apache-2.0", "98d1daef46ab1ed2ff297cc712d8cdb3e6f2d49bf60699ed6549287155ed6dda"),
    ("Apache-2.0", "0e9f198249aed4f882ce93a1ab63bdccd9c734cf63245d66baf6a6d7446aade1"),
    ("Apache-2.0", "919724c326a94e5665107a6814627fc8dfb7c6cf87a356aa1daec3b0e673063b"),
    ("GPL-1.0", "9e12a40a9b22c45d116f19e1746b08ea0b853519de3e03ceb780f2a36d5f388c"),
    ("GPL-1.0", "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc"),
    ("GPL-1.0", "89f75ffda938e788be38679f9f83e317c2a03398fccf03ee60505d44d1bf9f70"),
    ("GPL-2.0", "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-2.0", "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34"),
    ("GPL-2.0", "6d332dc4c3c5293a73c6c9da402f9bbc970b3bb1eb472f577e00580573469808"),
    ("GPL-3.0", "093bb37bff6533bc1f91f57d671e3e2cc9e4e27afc1293808fddc861a6d15329"),
    ("GPL-3.0", "ad4a8c0f86b40eeaec03087f95684ff7965ffea480d1a58d4d7d9cb5ea929725"),
    ("GPL-3.0", "a3befc99a52b31d6651d10d3a5453a64872b0c7adfec0f91a471a9df284d545d"),
    ("LGPL-2.1", "c3acda00b8ee9c98becbe30fce8f159cc6a985b3b9dc521e37d9ab2f241463b2"),
    ("LGPL-2.1", "21ab10a618f74a48ffcb6704df5fe40782e7250fc3d8d57a7463f7a1f69fe4d3"),
    ("LGPL-2.1", "0a606f0962e31b4ee5d60d0680b6be7ff496290fadeb9eb4ba92a8664ebf075d"),
    ("LGPL-3.0", "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-2.0", "95f6a0d094cf3da6a140310541c7b576789031b600469b70877b34f97918e4c9"),
    ("CC0-1.0", "de4b88a2c819a4661af54f735069ed878216da8b4992b919b84afa18cfc0e54c"),
]

# Titles that short licences are published with, or without, in canonical form.
TITLES = [
    "mit license", "the mit license", "mit license mit", "the mit license mit", "mit expat license", "expat license",
    "isc license", "the isc license", "isc license isc", "zlib license", "the zlib license", "zlib libpng license",
    "bsd 2 clause license", "the bsd 2 clause license", "simplified bsd license",
    "bsd 2 clause simplified license", "bsd 3 clause license", "the bsd 3 clause license", "new bsd license", "modified bsd license", "revised bsd license",
    "bsd 3 clause new or revised license", "bsd license", "the bsd license", "bsd zero clause license",
    "zero clause bsd license", "0bsd license", "the unlicense", "unlicense",
]

#: A line that only says who holds the copyright: its sign or word, then a year, a holder or both.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n(©]*(?:copyright\b(?! (?:holder|owner|notice))|\(c\)|©)[^\n]*$|^\W*all rights reserved\W*$"


def canonical(text: Column) -> Column:
    """Lower-cased words joined by blanks, without the usual title of a short licence and copyright lines, one spelling
    for each word; null stays null."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\r\n?", "\n"), COPYRIGHT_LINE, " ")
    same = F.create_map(*[F.lit(x) for pair in SPELLINGS for x in pair])
    words = F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    joined = F.array_join(F.transform(words, lambda w: F.coalesce(F.try_element_at(same, w), w)), " ")
    return F.regexp_replace(joined, f"^(?:{'|'.join(TITLES)}) (?=permission |redistribution |this )", "")


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """(license_id, digest) of the licences in ``texts``, or of all those named here."""
    def table(entries: dict | list) -> DataFrame:
        pairs = entries.items() if isinstance(entries, dict) else entries
        return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(k).alias("license_id"), F.lit(v).alias("text")) for k, v in pairs])))

    form = canonical(F.col("text"))
    found = table(KNOWN if texts is None else texts).filter(F.length(form) > 0).select("license_id", F.sha2(form, 256).alias("digest"))
    return (found if texts is not None else found.unionByName(table(DIGESTS).withColumnRenamed("text", "digest"))).distinct()


def find_licenses(docs: DataFrame, licenses: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, license_id, digest) for each row whose whole text is one of ``licenses`` (license_id, digest).

    Other rows are absent, null and empty texts among them. Repeated rows are listed
    as often as they occur. Licences with the same canonical text are all listed.
    Other columns are not read.
    """
    form = canonical(F.col(text_col))
    return docs.select(F.col(id_col), F.sha2(form, 256).alias("digest")).join(licenses, "digest") \
        .select(id_col, "license_id", "digest")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Every document that is a known licence as a whole."""
    return find_licenses(spark.read.parquet(f"{base}/documents.parquet"), known_licenses(spark))
