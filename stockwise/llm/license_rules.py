"""Signatures of software and content licences.

``LICENSES`` has, per licence, its label, a keyword that a text must contain before the
pattern is tried, and a pattern for its name. ``SENTENCES`` has wording of licence texts and
file headers. Patterns apply to lower-case text; a blank in a pattern stands for any white
space.
"""

from __future__ import annotations

LICENSES = (
    ("mit", "mit", r"(?:mit|expat) licen[cs]e"),
    ("mit-0", "mit", r"mit(?: no attribution|-0)(?: licen[cs]e)?"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[cs]e,?(?: version)? 1\.1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[cs]e,?(?: version| v)? ?2(?:\.0)?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("gpl-1.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v)?1(?:\.0)?\b"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v)?2(?:\.0)?\b"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v)?3(?:\.0)?\b"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e"),
    ("gpl-2.0", "gpl", r"\b(?:gnu )?gpl ?-?v?2(?:\.0)?\b"),
    ("gpl-3.0", "gpl", r"\b(?:gnu )?gpl ?-?v?3(?:\.0)?\b"),
    ("lgpl-2.0", "library general", r"(?:gnu )?library general public licen[cs]e"),
    ("lgpl-2.1", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? (?:version |v)?2\.1"),
    ("lgpl-3.0", "lesser general", r"(?:gnu )?lesser general public licen[cs]e,? (?:version |v)?3"),
    ("lgpl", "lesser general", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lgpl", "lgpl", r"\blgpl(?:v| ?-?)?[23]?(?:\.[01])?\b"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?:,? (?:version |v)?3)?"),
    ("agpl-3.0", "agpl", r"\bagpl(?:v| ?-?)?3?(?:\.0)?\b"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2-clause|two-clause|freebsd)(?: bsd)? licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3-clause|three-clause) bsd licen[cs]e"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4-clause|four-clause) bsd licen[cs]e"),
    ("0bsd", "bsd", r"(?:zero-clause bsd|0bsd|bsd zero clause)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"\bbsd(?:-style)? licen[cs]e"),
    ("isc", "isc", r"\bisc licen[cs]e"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e,?(?: version| v)? ?1\.1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e,?(?: version| v)? ?2(?:\.0)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e,?(?: -)?(?: version| v)? ?1\.0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e,?(?: -)?(?: version| v)? ?2\.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", "common public", r"common public licen[cs]e"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("osl-3.0", "open software", r"open software licen[cs]e"),
    ("afl-3.0", "academic free", r"academic free licen[cs]e"),
    ("artistic", "artistic", r"artistic licen[cs]e(?: 2\.0)?"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e"),
    ("busl-1.1", "business source", r"business source licen[cs]e"),
    ("sspl-1.0", "server side", r"server side public licen[cs]e"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e"),
    ("zlib", "zlib", r"\bzlib(?:/libpng)? licen[cs]e"),
    ("libpng", "libpng", r"\blibpng licen[cs]e"),
    ("psf-2.0", "python", r"python(?: software foundation)? licen[cs]e"),
    ("php", "php", r"\bphp licen[cs]e"),
    ("ruby", "ruby", r"\bruby licen[cs]e"),
    ("openssl", "openssl", r"\bopenssl licen[cs]e"),
    ("postgresql", "postgresql", r"\bpostgresql licen[cs]e"),
    ("unlicense", "unlicense", r"\bthe unlicense\b"),
    ("wtfpl", "what the f", r"do what the f\w+ you want to public licen[cs]e"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e"),
    ("upl-1.0", "universal permissive", r"universal permissive licen[cs]e"),
    ("vim", "vim", r"\bvim licen[cs]e"),
    ("w3c", "w3c", r"\bw3c(?: software)?(?: notice and)? licen[cs]e"),
    ("odbl-1.0", "open database", r"open (?:data commons open )?database licen[cs]e"),
    ("ogl", "open government", r"open government licen[cs]e"),
    ("rail", "rail", r"\b(?:open)?rail(?:-m)? licen[cs]e"),
    ("llama", "llama", r"\bllama \d(?:\.\d)? community licen[cs]e"),
    ("cc0-1.0", "cc0", r"\bcc0(?: 1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "nc-nd", r"\b(?:cc|creative commons)[ -]by-nc-nd(?: \d\.\d)?"),
    ("cc-by-nc-sa", "nc-sa", r"\b(?:cc|creative commons)[ -]by-nc-sa(?: \d\.\d)?"),
    ("cc-by-nc", "by-nc", r"\b(?:cc|creative commons)[ -]by-nc(?: \d\.\d)?"),
    ("cc-by-nd", "by-nd", r"\b(?:cc|creative commons)[ -]by-nd(?: \d\.\d)?"),
    ("cc-by-sa", "by-sa", r"\b(?:cc|creative commons)[ -]by-sa(?: \d\.\d)?"),
    ("cc-by", "by", r"\b(?:cc|creative commons)[ -]by(?: \d\.\d)?\b"),
    ("cc-by-nc-sa", "noncommercial", r"attribution-noncommercial-sharealike"),
    ("cc-by-nc-nd", "noncommercial", r"attribution-noncommercial-noderiv\w*"),
    ("cc-by-nc", "noncommercial", r"attribution-noncommercial"),
    ("cc-by-sa", "sharealike", r"attribution-sharealike"),
    ("cc-by-nd", "noderiv", r"attribution-noderiv\w*"),
    ("creative-commons", "creative commons", r"creative commons(?: \w+)? licen[cs]e"),
)

SENTENCES = (
    ("mit", "permission is hereby", r"permission is hereby granted, free of charge, to any person"),
    ("mit", "above copyright", r"the above copyright notice and this permission notice shall be included"),
    ("apache-2.0", "apache.org", r"apache\.org/licenses/license-2\.0"),
    ("apache-2.0", "this file except", r"you may not use this file except in compliance with the licen[cs]e"),
    ("bsd", "redistributions of", r"redistributions of source code must retain the above copyright"),
    ("bsd-3-clause", "neither the name", r"neither the name of .{1,80}? nor the names of its contributors"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features"),
    ("isc", "permission to use", r"permission to use, copy, modify, and/or distribute this software"),
    ("gpl", "free software", r"this program is free software[:;] you can redistribute it"),
    ("gpl", "gnu.org", r"gnu\.org/licenses/gpl(?:-\d\.\d)?"),
    ("lgpl", "gnu.org", r"gnu\.org/licenses/lgpl(?:-\d\.\d)?"),
    ("agpl-3.0", "gnu.org", r"gnu\.org/licenses/agpl(?:-\d\.\d)?"),
    ("mpl-2.0", "mozilla.org", r"mozilla\.org/mpl/2\.0"),
    ("cc0-1.0", "publicdomain", r"creativecommons\.org/publicdomain/zero"),
    ("creative-commons", "creativecommons.org", r"creativecommons\.org/licenses/[a-z-]+/\d\.\d"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("zlib", "as-is", r"provided 'as-is', without any express or implied warranty"),
    ("bsl-1.0", "boost.org", r"boost\.org/license_1_0"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|in) the public domain"),
    ("proprietary", "all rights", r"all rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary licen[cs]e)"),
)

GRANT = (r"(?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by) "
         r"(?:the )?(?:terms (?:and conditions )?of )?(?:the )?")
SPDX = r"spdx-licen[cs]e-identifier:"


def rules() -> list[tuple[str, str, list[tuple[str, str, int]]]]:
    """Groups of rules: a keyword and a pattern that occur wherever a rule of the group does, and
    the rules with label, pattern and priority (higher wins). There are machine-readable tags,
    grants that name a licence, wording of licence texts, and names alone."""
    found = [("spdx", SPDX, [(label, rf"{SPDX} {label.replace('.', '[.]')}\b\S*", 4)
                             for label in dict.fromkeys(label for label, _, _ in LICENSES)])]
    found += [(word, name, [(label, GRANT + name, 3), (label, name, 1)])
              for label, word, name in LICENSES]
    found += [(word, sentence, [(label, sentence, 2)]) for label, word, sentence in SENTENCES]

    def spaced(pattern: str) -> str:
        return pattern.replace(" ", r"\s+").replace(r"\s+?", r"\s*")

    return [(word, spaced(sign), [(label, spaced(pattern), priority)
                                  for label, pattern, priority in group])
            for word, sign, group in found]
