"""Texts that are a known licence as a whole, found by canonical digest.

A text is brought to a canonical form: lower case, without copyright lines and
the title at its start, with one spelling for equivalent words, and with single
blanks for punctuation and white space.  Its digest is looked up among those of
known licences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Lines that differ between copies of one licence: who holds the copyright, and since when.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n©]*+(?:copyright\s*+(?:\(c\)|©|[0-9<\[{])|\(c\)\s|©|all rights reserved).*+$"

# Lines before the licence proper: its title, such as "The MIT License (MIT)", and holders without (c) or a year.
# Only at the start, as wrapped lines further down may begin with "copyright holders" too.
TITLE_WORD = (r"(?:licen[cs]e|agreement|version|v?[0-9]++(?:\.[0-9]++)*+|clause|mit|expat|x11|isc|0?bsd|zlib|libpng|apache"
              r"|gnu|[al]?gpl|gfdl|mpl|cc0|general|lesser|library|affero|public|free|documentation|mozilla|artistic"
              r"|boost|software|open|source|new|simplified|revised|modified)(?![\p{L}\p{N}])")
HEADING = (r"(?m)\G[^\p{L}\p{N}]*+(?:(?=[^\p{L}\n]*+\p{L})(?:the\s++)?+(?:" + TITLE_WORD + r"[^\p{L}\p{N}\n]*+){1,16}+"
           r"|copyright(?![\p{L}\p{N}]).*+)(?=\R|\z)")

# Spellings that are equivalent in licences: variant, canonical.
SPELLINGS = (
    ("licence", "license"), ("sub-license", "sublicense"), ("acknowledgement", "acknowledgment"),
    ("favour", "favor"), ("fulfilment", "fulfillment"), ("judgement", "judgment"),
    ("non-commercial", "noncommercial"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
    ("http://", "https://"),
)

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Short public licences by identifier.
KNOWN = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
""" + _AS_IS,
    "0BSD": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
""" + _AS_IS,
    "BSD-2-Clause": _BSD + _BSD_END,
    "BSD-3-Clause": _BSD + """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission.
""" + _BSD_END,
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

#: Digests of further licences, and of usual wordings of those above.  Copies of one licence differ in addresses,
#: numbering, or whether they end with advice on how to apply it.
DIGESTS = {
    "Apache-2.0": """
        5e4e1752decf1f180d8c9ebfc8a4613af0e0f16ad439154a4230c20ab548ebac
        252de6a365dc61b001bbaa22e9462b7d726d4faabae5fe79cdfd11c187959a4f
        bc92f399630659d959a3b485a4dd653ff8f6a120210606ef84b1b1686a29bdea
        55505c5f62016ebce842fb2b411c856ec3a158f424f13f7b6e2d9bf1e364f04f
        e47169f5373d2c2c040dc633e0115b78bcb866e357cd4917779fbad1f3fa8387
        cf05ab4a83b0c2e7f8039bdf50d9f3575b87da3c7d2a74edf3725a21d1e0c1ee
    """,
    "Artistic-1.0-Perl": """
        08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702
    """,
    "BSD-2-Clause": """
        7be8178e4e9d0dea6ff4b04bd52bd086d7ea8386a5a6e09760df916bae5d42d2
        986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74
        032f33a9fad178d38ba062bc5f6e47fde5eb48f13d4c8895fe1360e806c83a69
        6091119410d6d441128c7514a97969723030816ec99a6b3939b6c4dfbe349d7e
    """,
    "BSD-3-Clause": """
        21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651
        53075742228962c7ea381b8242c64602fa32e7b8f52facb6d13ee4f9c596ddfa
    """,
    "BSL-1.0": """
        5fcf89bde8c0c2deb999f4cc626e1aebf90e80fdc5cd334dae008152ef4a1ded
    """,
    "BlueOak-1.0.0": """
        6cffa606d4960a0fadb3c8161a99b92c53dbe7b999697a5e26d35cfdc1d80f3d
    """,
    "CC-BY-SA-4.0": """
        4dd2d8faa991a43111f73718974d1a9133ba1453cd76d174da75d163e35fa974
    """,
    "CC0-1.0": """
        96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f
    """,
    "GFDL-1.2": """
        5d50b1d75b72aeb70d4066e47ea73f92a95bdc7a5db0c674a4f54394111bc3b6
    """,
    "GFDL-1.3": """
        67a97f593c41b9a69d9e3f058a58ec91da5f9d4364f26bd470d38bf3091edc68
    """,
    "GPL-1.0": """
        9132a605811c9f9a51621da0e0708f46e408e3507a3c1a9d16a5f48291082b8c
    """,
    "GPL-2.0": """
        29507662ad31f55a5ac02f26a5d8cca21add440b2dff4a9ce97e458a0ca43f7f
        c0bd966a4c7cdc3d2cf2da46301da5087d1c5cf53147d25879f15ded80a0e715
        c6df828a3fb4e4444ca037572b93f5665652777a311e377c9df9e7cb504b0d96
        4dc0807b7e19250d56719469d1caccb2d20dd40bd917a7ed538e0423c158c697
    """,
    "GPL-3.0": """
        25c090443e3540e3493172ea88c9181108effea290e12e68da7dcd1c51b4cd7a
        8eec1d5aa631e46cf067f3a96843951b6bb0d73e85ee189162f8126fd3f4861d
    """,
    "ISC": """
        88b7717fcdd81146db5806f169a2882599b1b6575d65b88971edaa913b7dbfa4
        280d76b420aeff51730e96577a2466120c91213f03dd50d60107078c498c5b29
        30fe7ddd14f7f6d7bce47da437bac0dc1a88496b90a9be0b1bad8404b114c011
    """,
    "LGPL-2.0": """
        f17ebefdba4ae01060494f3396c1bc854578b6eaafaa6fe8abcf7a94e7fc2a6e
        0cf5a27dd7ae3a49dcec6cce7892953e2f7643c5b20e68d657cb173f0ec5f2c9
    """,
    "LGPL-2.1": """
        50866b22e296e073a398813dc84c4c9dec94ed1ee7d617c063eb6851a562b9d4
        9d005a2e1465d7f8ca31cc221767d8d5059c00ef7342952fc42175a90d4f370c
    """,
    "LGPL-3.0": """
        e1c7b25e9116bcad127297bbfb82e6a89822822ba6bfa3af9eae995aad877765
    """,
    "MPL-1.1": """
        721896e8090220f2909b0178374f1db7363ed7c1d8ec2c01c5f17a3ca7654a71
    """,
    "MPL-2.0": """
        f29410a4b9cf7ada059b5029550f39fe3cbfc5504fdab2a0b727735754430394
    """,
    "OFL-1.1": """
        a4915a2dcd67c648b73ad8364858cba28bbfb700e62ca5847e2c30544066e01a
        fc0685d2ac39e7e38035e1a2176f4af9a2928ee80c382ac703dfdfc91496c6e7
    """,
    "Unicode-3.0": """
        53113a39b79251016cf92b8348f303cee44e4faee1f232536754abc669dd32c8
    """,
    "Unlicense": """
        8d3909f4543649cfba0b0b1fc765c67acf3736106a78237ea2972f83eaa7dd3e
    """,
}


def canonical(text: Column | str) -> Column:
    """The canonical form of a whole text; null stays null."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), COPYRIGHT_LINE, ""), HEADING, "")
    for variant, usual in SPELLINGS:
        out = F.replace(out, F.lit(variant), F.lit(usual))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]++", " "))


def digest(text: Column | str) -> Column:
    """Digest of the canonical form."""
    return F.sha2(canonical(text).cast("binary"), 256)


def known_licenses(spark: SparkSession, texts: dict[str, str] | None = None) -> DataFrame:
    """Digests of known licences, or of the given texts: license, digest."""
    rows = spark.createDataFrame(list((texts or KNOWN).items()), "license string, text string")
    own = rows.select("license", digest("text").alias("digest"))
    if texts:
        return own
    more = [(name, one) for name, digests in DIGESTS.items() for one in digests.split()]
    return own.unionAll(spark.createDataFrame(more, "license string, digest string"))


def scan(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's digest and the licence its whole text is: key, digest, license.

    ``license`` is null for other texts.  Null texts have a null digest; texts
    without letters or digits have the digest of the empty text.  Of several
    licences with one canonical form the first by name is given.
    """
    one = known.groupBy("digest").agg(F.min("license").alias("license"))
    return docs.select(F.col(key), digest(text).alias("digest")).join(one, "digest", "left").select(key, "digest", "license")
