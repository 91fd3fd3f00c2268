"""Licence scan: known licence sentences, then ordered rules over their identifiers.

Texts are freed from comment signs, cut into sentences and normalised (lower case, words and numbers
only).  A table maps
known sentences to identifiers; rules name the sequences of identifiers that a licence shows in
this order, with anything between them.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that licence notices use, in normalised form, by SPDX identifier.
NAMES = {
    "MIT": ["mit license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu gpl version 2", "gpl 2 0", "gplv2"],
    "GPL-3.0": ["gnu general public license version 3", "gnu gpl version 3", "gpl 3 0", "gplv3"],
    "LGPL-2.1": ["gnu lesser general public license version 2 1", "lgpl 2 1", "lgplv2 1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "lgpl 3 0", "lgplv3"],
    "AGPL-3.0": ["gnu affero general public license version 3", "agpl 3 0", "agplv3"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["cc by nd 4 0", "creative commons attribution noderivatives 4 0 international license"],
}

# A notice is "[subject is] [verb] under [article] [name]"; normalising leaves "under [name]".
NOTICE_START = (
    "^(?:(?:this|the) (?:work|file|software|project|program|code|text|content) is )?"
    "(?:licensed|released|distributed|published|(?:made )?available) under (?:the terms of the |the |a )?"
)

# Licences that file headers of the Free Software Foundation name, each "or any later version".
GNU_TERMS = {
    "GPL-2.0-or-later": ("general", "2"),
    "GPL-3.0-or-later": ("general", "3"),
    "LGPL-2.0-or-later": ("library general", "2"),
    "LGPL-2.1-or-later": ("lesser general", "2 1"),
    "LGPL-3.0-or-later": ("lesser general", "3"),
    "AGPL-3.0-or-later": ("affero general", "3"),
}
GNU_SENTENCE = (
    "you can redistribute it and or modify it under the terms of the gnu {} public license as published by the free software foundation "
    "either version {} of the license or at your option any later version"
)

# Further licences that an SPDX line may name.
SPDX_ONLY = ["0BSD", "Artistic-2.0", "BSL-1.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2", "ISC", "MIT-0", "MPL-1.1", "MS-PL", "OFL-1.1", "PostgreSQL", "Python-2.0", "Unlicense", "WTFPL", "Zlib"]

# Sentences of full licence texts and file headers, in normalised form.
TEXT_SENTENCES = {
    "all rights reserved": "rights_reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_names",
    "under apache license version 2 0 the license": "apache_grant",
    "you may not use this file except in compliance with the license": "apache_compliance",
    "this program is free software": "gnu_free",
    "this source code form is subject to the terms of the mozilla public license v": "mpl_terms",
    "if a copy of the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0": "mpl2_copy",
    "if a copy of the mpl was not distributed with this file you can obtain one at https mozilla org mpl 2 0": "mpl2_copy",
}

# Licence, and the identifiers it shows in this order.  Of the rules with one first identifier
# only the first that fits counts.
RULES = [
    ("MIT", ["mit_grant", "mit_notice"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Apache-2.0", ["apache_grant", "apache_compliance"]),
    ("MPL-2.0", ["mpl_terms", "mpl2_copy"]),
    *((name, [f"notice:{name}"]) for name in [*GNU_TERMS, *NAMES, *SPDX_ONLY]),
    ("LicenseRef-all-rights-reserved", ["rights_reserved"]),
]


def known_sentences() -> dict[str, str]:
    notices = {f"under {name}": f"notice:{licence}" for licence, names in NAMES.items() for name in names}
    terms = {GNU_SENTENCE.format(*words): f"notice:{licence}" for licence, words in GNU_TERMS.items()}
    tags = {licence: licence for licence in [*GNU_TERMS, *NAMES, *SPDX_ONLY]}
    tags |= {f"{licence}-only": licence for licence in NAMES if "GPL" in licence}
    lines = {f"spdx license identifier {re.sub('[^a-z0-9]+', ' ', tag.lower())}": f"notice:{licence}" for tag, licence in tags.items()}
    return notices | terms | lines | TEXT_SENTENCES


# A line break, but not behind one of these: there a sentence goes on, whatever the next line begins with.
LINE_BREAK = r"\n(?<!(?:,|\b(?:the|under|[Vv]ersion|GNU|General|Lesser|Library|Affero|Public|Free|Mozilla|Apache|Free Software))[ \r]{0,2}\n)"
# Each licence of an SPDX expression, without exceptions to it.
SPDX_TERM = r"(?i)(?:SPDX-License-Identifier:|(?!\A)\G[ \t]++(?:OR|AND)\b)[ \t(]*+([a-z0-9.-]++)(\+?)(?:[ \t]++WITH[ \t]++[a-z0-9.-]++)?\)*+"


def without_comment_signs(text: Column) -> Column:
    """Text without the signs that begin comment lines.  Where such lines follow other lines, an empty
    line keeps them apart.  A star counts as such a sign only in texts with a comment that "/*" opens;
    else it is a bullet."""

    def strip(signs: str) -> Column:
        apart = F.regexp_replace(text, rf"(?m)^(?![ \t]*+(?:{signs}))([^\n]*+)\n(?=[ \t]*+(?:{signs}))", "$1\n\n")
        return F.regexp_replace(apart, rf"(?m)^[ \t]*+(?:{signs})", "")

    plain = r"#++|//++|--++|;++|%++"
    return F.when(text.contains("/*"), strip(rf"{plain}|/?\*++/?")).when(text.rlike(rf"(?m)^[ \t]*+(?:{plain})"), strip(plain)).otherwise(text)


def spdx_apart(text: Column) -> Column:
    """Text with each licence of its SPDX lines as a sentence of its own."""
    named = F.regexp_replace(text, SPDX_TERM, "\u0001SPDX-License-Identifier $1$2\u0001")
    return F.when(text.contains("SPDX"), F.regexp_replace(named, "\\+\u0001", "-or-later\u0001")).otherwise(text)


def sentences(text: Column) -> Column:
    """Normalised sentences.  One ends at . ; : ! ? before white space, at an empty line, and at a
    line break before a capital, a digit or a bullet, but not where a line merely wraps, nor before
    "either version", which follows a semicolon in some notices and a comma in others."""
    ends = rf"[.;:!?]++(?=\s|\z)(?!\s++either\s++version\b)|\n(?=[ \t\r]*+\n)|{LINE_BREAK}(?=\s*+[\p{{Lu}}0-9*#/-])"
    broken = F.regexp_replace(spdx_apart(without_comment_signs(text)), ends, "\u0001")
    plain = F.regexp_replace(F.lower(broken), "[^a-z0-9\u0001]++", " ")
    return F.transform(F.split(plain, "\u0001"), lambda s: F.regexp_replace(F.trim(s), NOTICE_START, "under "))


def follows(ids: Column, needed: list[str]) -> Column:
    """Whether ``needed`` stand in ``ids`` in this order, with anything between them."""
    if len(needed) == 1:
        return F.array_contains(ids, needed[0])

    def step(found: Column, own: Column) -> Column:
        awaited = F.element_at(F.array(*map(F.lit, [*needed, ""])), found + 1)
        return found + (own == awaited).cast("int")

    return F.aggregate(ids, F.lit(0), step) == len(needed)


def licences_in(ids: Column) -> Column:
    """Licences whose rule fits the sentence identifiers ``ids``."""
    groups: dict[str, Column] = {}
    for licence, needed in RULES:
        fits = follows(ids, needed)
        before = groups.get(needed[0])
        groups[needed[0]] = F.when(fits, F.lit(licence)) if before is None else before.when(fits, F.lit(licence))
    found = F.array_distinct(F.array_compact(F.array(*groups.values())))
    return F.when(F.size(ids) > 0, found).otherwise(F.array().cast("array<string>"))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``sentence_ids``, the known licence sentences of ``text`` in order, and ``licences``, the
    licences that they amount to.

    NULL and empty texts, and texts without licence sentences, get empty arrays.  Repeated rows are
    scanned alike; other columns stay, and columns of these two names are replaced.  An empty table
    gives an empty table.
    """
    table = known_sentences()
    ids = F.create_map(*(F.lit(x) for pair in table.items() for x in pair))
    known = F.filter(sentences(F.coalesce(F.col(text), F.lit(""))), lambda s: s.isin(list(table)))
    found = docs.withColumn("sentence_ids", F.transform(known, lambda s: ids[s]))
    return found.withColumn("licences", licences_in(F.col("sentence_ids")))
