"""License detection rules, listed in tie-breaking order.

Patterns match whole words in normalized text (lowercased words separated by single spaces), so "GPL-2.0" becomes
``gpl 2 0``. Every match must contain the rule's keyword at the start of a word. Labels follow lowercase SPDX
identifiers; a bare family name means the version is unknown.
"""

from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Strength of the evidence that a license applies."""

    MENTION = 1
    NAME = 2
    LINK = 3
    WORDING = 4
    TAG = 5


class Rule(NamedTuple):
    """A license signature. A rule without a label is never reported and only suppresses the matches it contains."""

    label: str | None
    priority: Priority
    keyword: str
    pattern: str


MENTION, NAME, LINK, WORDING, TAG = Priority

_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?later(?: version)?"
_FSF = "(?:as published by the free software foundation (?:inc )?(?:either )?)?"
_GPL = "general public licen[cs]e"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_SPDX = "spdx license identifier"

_SIGNATURES = [
    # Suppress false positives: negations and unrelated uses of license names.
    (
        None,
        TAG,
        "not ",
        r"not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:\S+ ){1,4}?licen[cs]e",
    ),
    (None, TAG, "not covered", r"not covered by (?:the )?(?:\S+ ){1,4}?licen[cs]e"),
    (
        None,
        TAG,
        "incompatible with",
        r"incompatible with (?:the )?(?:gnu )?(?:[al]?gpl(?: ?v?\d)?|\S+ licen[cs]e)",
    ),
    (None, TAG, "gpl compatible", "(?:gnu )?gpl compatible"),
    (
        None,
        TAG,
        "public domain name",
        "(?:in the )?public domain names?(?: system| servers?)?",
    ),
    (None, TAG, "not in the public", "(?:is |are )?not in the public domain"),
    (None, TAG, "cc by ", "cc by (?:e ?mail|mail|fax|default|mistake|accident)"),
    # GNU licenses.
    ("agpl-3.0-or-later", TAG, _SPDX, f"{_SPDX} agpl 3 0 or later"),
    ("agpl-3.0", TAG, _SPDX, f"{_SPDX} agpl 3 0(?: only)?"),
    (
        "agpl-3.0-or-later",
        WORDING,
        "affero",
        f"(?:gnu )?affero {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? (?:of the license )?{_OR_LATER}",
    ),
    (
        "agpl-3.0",
        NAME,
        "affero",
        f"(?:gnu )?affero {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-1.0", NAME, "affero", f"affero {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("agpl", NAME, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl-3.0", LINK, "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    (
        "agpl-3.0",
        WORDING,
        "remote network",
        f"remote network interaction use with the gnu {_GPL}",
    ),
    (
        "agpl-3.0-or-later",
        MENTION,
        "agpl",
        f"(?:gnu )?agpl ?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", MENTION, "agpl", f"(?:gnu )?agpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("agpl", MENTION, "agpl", "gnu agpl|agpl licen[cs]ed?"),
    ("lgpl-3.0-or-later", TAG, _SPDX, f"{_SPDX} lgpl 3 0 or later"),
    ("lgpl-3.0", TAG, _SPDX, f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-2.1-or-later", TAG, _SPDX, f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-2.1", TAG, _SPDX, f"{_SPDX} lgpl 2 1(?: only)?"),
    (
        "lgpl-3.0-or-later",
        WORDING,
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? (?:of the license )?{_OR_LATER}",
    ),
    (
        "lgpl-2.1-or-later",
        WORDING,
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}2 1 (?:of the license )?{_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        NAME,
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", NAME, "lesser", f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION_PREFIX}2 1"),
    (
        "lgpl-2.0-or-later",
        WORDING,
        "library general",
        f"(?:gnu )?library {_GPL} {_FSF}{_VERSION_PREFIX}2 of the license {_OR_LATER}",
    ),
    (
        "lgpl-2.0",
        NAME,
        "library general",
        f"(?:gnu )?library {_GPL}(?: {_FSF}{_VERSION_PREFIX}2(?: 0)?)?",
    ),
    ("lgpl", NAME, "lesser", f"(?:gnu )?lesser (?:{_GPL}|gpl)"),
    ("lgpl-2.1", LINK, "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", LINK, "gnu org", "gnu org licenses lgpl(?: 3 0)?"),
    ("lgpl-3.0", MENTION, "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", MENTION, "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2 1"),
    ("lgpl-2.0", MENTION, "lgpl", f"(?:gnu )?lgpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl", MENTION, "lgpl", "gnu lgpl|lgpl licen[cs]ed?"),
    ("gpl-3.0-or-later", TAG, _SPDX, f"{_SPDX} gpl 3 0 or later"),
    ("gpl-3.0", TAG, _SPDX, f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-2.0-or-later", TAG, _SPDX, f"{_SPDX} gpl 2 0 or later"),
    ("gpl-2.0", TAG, _SPDX, f"{_SPDX} gpl 2 0(?: only)?"),
    (
        "gpl-3.0-or-later",
        WORDING,
        "general public",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)? (?:of the license )?{_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        WORDING,
        "general public",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)? (?:of the license )?{_OR_LATER}",
    ),
    (
        "gpl-3.0",
        NAME,
        "general public",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?|version 3 of the gnu {_GPL}",
    ),
    (
        "gpl-2.0",
        NAME,
        "general public",
        f"(?:gnu )?{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?|version 2 of the gnu {_GPL}",
    ),
    ("gpl-1.0", NAME, "general public", f"(?:gnu )?{_GPL} {_FSF}version 1(?: 0)?"),
    ("gpl", NAME, "general public", f"(?:gnu )?{_GPL}"),
    ("gpl", NAME, "gnu public", "gnu public licen[cs]e"),
    ("gpl", NAME, "licence publique", "licence publique générale(?: gnu)?"),
    ("gpl", NAME, "licencia p", "licencia pública general(?: de)?(?: gnu)?"),
    ("gpl-3.0", LINK, "gnu org", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", LINK, "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl", LINK, "gnu org", "gnu org (?:licenses|copyleft) gpl"),
    (
        "gpl-3.0",
        WORDING,
        "free copyleft",
        "is a free copyleft license for software and other kinds of works",
    ),
    (
        "gpl-3.0-or-later",
        MENTION,
        "gpl",
        f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-2.0-or-later",
        MENTION,
        "gpl",
        f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)? {_OR_LATER}",
    ),
    ("gpl-3.0", MENTION, "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0", MENTION, "gpl", f"(?:gnu )?gpl ?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl", MENTION, "gpl", "gnu gpl|gpl licen[cs]ed?"),
    (
        "gfdl-1.3",
        NAME,
        "free documentation",
        f"(?:gnu )?free documentation licen[cs]e {_VERSION_PREFIX}1 3",
    ),
    (
        "gfdl-1.2",
        NAME,
        "free documentation",
        f"(?:gnu )?free documentation licen[cs]e {_VERSION_PREFIX}1 2",
    ),
    ("gfdl", NAME, "free documentation", "(?:gnu )?free documentation licen[cs]e"),
    ("gfdl", NAME, "freie dokumentation", "gnu lizenz für freie dokumentation"),
    (
        "gfdl",
        WORDING,
        "invariant sections",
        "with no invariant sections no front cover texts",
    ),
    ("gfdl", LINK, "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    (
        "classpath-exception-2.0",
        NAME,
        "classpath exception",
        "classpath exception(?: 2 0)?",
    ),
    ("gcc-exception-3.1", NAME, "gcc runtime", "gcc runtime library exception"),
    # Apache.
    ("apache-2.0", TAG, _SPDX, f"{_SPDX} apache 2 0"),
    (
        "apache-2.0",
        WORDING,
        "apache licen",
        f"licen[cs]ed under the apache licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        WORDING,
        "apache software",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-1.1",
        WORDING,
        "apache software",
        "includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        NAME,
        "apache ",
        f"apache (?:software |public )?licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-1.1",
        NAME,
        "apache ",
        f"apache (?:software )?licen[cs]e {_VERSION_PREFIX}1 1",
    ),
    (
        "apache-1.0",
        NAME,
        "apache ",
        f"apache (?:software )?licen[cs]e {_VERSION_PREFIX}1 0",
    ),
    ("apache-2.0", NAME, "apache ", f"apache {_VERSION_PREFIX}2(?: 0)? licen[cs]ed?"),
    ("apache", NAME, "apache ", "apache (?:software |style )?(?:licen[cs]ed?|lizenz)"),
    ("apache", NAME, "apache", "licenc(?:e|ia) apache"),
    ("apache-2.0", LINK, "apache org", "apache org licenses license 2 0"),
    ("llvm-exception", NAME, "llvm exception", "with llvm exceptions?"),
    # MIT and MIT-style licenses.
    ("mit-0", TAG, _SPDX, f"{_SPDX} mit 0"),
    ("mit", TAG, _SPDX, f"{_SPDX} mit"),
    (
        "mit",
        WORDING,
        "free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        WORDING,
        "substantial portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "mit",
        WORDING,
        "mit licen",
        "(?:licen[cs]ed|released|distributed) under (?:the terms of )?the mit licen[cs]e",
    ),
    ("mit-0", NAME, "mit no attribution", "mit no attribution(?: licen[cs]e)?"),
    ("mit", NAME, "mit licen", "mit licen[cs]ed?"),
    ("mit", NAME, "mit style", "mit style licen[cs]e"),
    ("mit", NAME, "expat licen", "expat licen[cs]e"),
    ("mit", NAME, "mit lizenz", "(?:der|die|einer) mit lizenz"),
    ("mit", NAME, "licenc", "(?:sous|la|bajo) licenc(?:e|ia) mit"),
    ("mit", LINK, "opensource org", "opensource org licenses? mit(?: license)?"),
    ("x11", NAME, "x11 licen", "(?:mit )?x11 licen[cs]e"),
    (
        "x11",
        WORDING,
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("isc", TAG, _SPDX, f"{_SPDX} isc"),
    ("isc", NAME, "isc licen", "isc licen[cs]ed?"),
    (
        "isc",
        WORDING,
        "or without fee",
        "for any purpose with or without fee is hereby granted provided that the above",
    ),
    (
        "0bsd",
        WORDING,
        "or without fee",
        "with or without fee is hereby granted the software is provided",
    ),
    ("ncsa", NAME, "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e"),
    ("json", WORDING, "not evil", "the software shall be used for good not evil"),
    (
        "hpnd",
        NAME,
        "historical permission",
        "historical permission notice and disclaimer",
    ),
    # BSD.
    ("bsd-3-clause", TAG, _SPDX, f"{_SPDX} bsd 3 clause"),
    ("bsd-2-clause", TAG, _SPDX, f"{_SPDX} bsd 2 clause"),
    ("0bsd", TAG, _SPDX, f"{_SPDX} 0bsd"),
    (
        "bsd",
        WORDING,
        "binary forms",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-4-clause",
        WORDING,
        "advertising materials",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsd-3-clause",
        WORDING,
        "endorse or",
        "be used to endorse or promote products derived from this software",
    ),
    ("bsd-3-clause-clear", NAME, "clear", "clear bsd licen[cs]e|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        NAME,
        "bsd",
        "(?:bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd)(?: licen[cs]e)?",
    ),
    (
        "bsd-3-clause",
        NAME,
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-3-clause", NAME, "bsd licen", "(?:new|modified|revised) bsd licen[cs]e"),
    (
        "bsd-2-clause",
        NAME,
        "bsd",
        "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: licen[cs]e)?",
    ),
    ("bsd-2-clause", NAME, "freebsd licen", "freebsd licen[cs]e"),
    (
        "0bsd",
        NAME,
        "zero clause",
        "(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd", NAME, "bsd", "bsd (?:style |like )?(?:licen[cs]ed?|lizenz)"),
    ("bsd-3-clause", LINK, "opensource org", "opensource org licenses? bsd 3 clause"),
    (
        "bsd-2-clause",
        LINK,
        "opensource org",
        "opensource org licenses? bsd (?:2 clause|license)",
    ),
    # Weak copyleft licenses from companies, foundations and governments.
    ("mpl-2.0", TAG, _SPDX, f"{_SPDX} mpl 2 0"),
    (
        "mpl-2.0",
        WORDING,
        "mpl was",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "mpl-2.0",
        NAME,
        "mozilla public",
        f"mozilla public licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        NAME,
        "mozilla public",
        f"mozilla public licen[cs]e {_VERSION_PREFIX}1 1",
    ),
    ("mpl", NAME, "mozilla public", "mozilla public licen[cs]e"),
    ("mpl-2.0", LINK, "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-2.0", MENTION, "mpl", f"mpl ?{_VERSION_PREFIX}2 0"),
    ("npl", NAME, "netscape public", "netscape public licen[cs]e"),
    ("epl-2.0", TAG, _SPDX, f"{_SPDX} epl 2 0"),
    (
        "epl-2.0",
        NAME,
        "eclipse public",
        f"eclipse public licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        NAME,
        "eclipse public",
        f"eclipse public licen[cs]e {_VERSION_PREFIX}1(?: 0)?",
    ),
    ("epl", NAME, "eclipse public", "eclipse public licen[cs]e"),
    ("epl-2.0", LINK, "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", LINK, "eclipse org", "eclipse org legal epl v10"),
    ("bsd-3-clause", NAME, "eclipse distribution", "eclipse distribution licen[cs]e"),
    ("cpl-1.0", NAME, "common public", "common public licen[cs]e"),
    ("cpal-1.0", NAME, "common public", "common public attribution licen[cs]e"),
    ("ipl-1.0", NAME, "ibm public", "ibm public licen[cs]e"),
    (
        "cddl-1.1",
        NAME,
        "common development",
        f"common development and distribution licen[cs]e (?:cddl )?{_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1.0",
        NAME,
        "common development",
        f"common development and distribution licen[cs]e (?:cddl )?{_VERSION_PREFIX}1 0",
    ),
    (
        "cddl",
        NAME,
        "common development",
        "common development and distribution licen[cs]e",
    ),
    ("spl-1.0", NAME, "sun public", "sun public licen[cs]e"),
    ("apsl", NAME, "apple public", "apple public source licen[cs]e"),
    ("ms-pl", NAME, "microsoft p", "microsoft (?:public|permissive) licen[cs]e"),
    ("ms-rl", NAME, "microsoft reciprocal", "microsoft reciprocal licen[cs]e"),
    ("qpl-1.0", NAME, "q public", "q public licen[cs]e"),
    ("erlpl-1.1", NAME, "erlang public", "erlang public licen[cs]e"),
    (
        "eupl-1.2",
        NAME,
        "european union public",
        f"european union public licen[cs]e (?:eupl )?{_VERSION_PREFIX}1 2",
    ),
    ("eupl", NAME, "european union public", "european union public licen[cs]e"),
    ("eupl-1.2", MENTION, "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("eupl-1.1", MENTION, "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("cecill-b", NAME, "cecill b", "(?:licence )?cecill b(?: license)?"),
    ("cecill-c", NAME, "cecill c", "(?:licence )?cecill c(?: license)?"),
    (
        "cecill",
        NAME,
        "cecill",
        "licence (?:de logiciel libre )?cecill|cecill (?:free software )?license",
    ),
    (
        "osl-3.0",
        NAME,
        "open software",
        f"open software licen[cs]e {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("osl", NAME, "open software", "open software licen[cs]e"),
    ("rpl", NAME, "reciprocal public", "reciprocal public licen[cs]e"),
    (
        "mulanpsl-2.0",
        NAME,
        "mulan p",
        f"mulan (?:psl|permissive software licen[cs]e) {_VERSION_PREFIX}2",
    ),
    # Other permissive licenses.
    (
        "afl-3.0",
        NAME,
        "academic free",
        f"academic free licen[cs]e {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("afl", NAME, "academic free", "academic free licen[cs]e"),
    ("ecl", NAME, "educational community", "educational community licen[cs]e"),
    (
        "artistic-2.0",
        NAME,
        "artistic licen",
        f"artistic licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("artistic", NAME, "artistic licen", "(?:perl|clarified) artistic licen[cs]e"),
    ("artistic", WORDING, "perl itself", "under the same terms as perl itself"),
    ("bsl-1.0", TAG, _SPDX, f"{_SPDX} bsl 1 0"),
    ("bsl-1.0", NAME, "boost software", "boost software licen[cs]e"),
    ("bsl-1.0", LINK, "boost org", "boost org license 1 0"),
    ("zlib", TAG, _SPDX, f"{_SPDX} zlib"),
    ("zlib", NAME, "zlib ", "zlib (?:libpng )?licen[cs]e"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("psf-2.0", NAME, "python software", "python software foundation licen[cs]e"),
    ("php", NAME, "php licen", "the php licen[cs]e"),
    ("ruby", WORDING, "terms as ruby", "under the same terms as ruby"),
    ("postgresql", NAME, "postgresql licen", "postgresql licen[cs]e"),
    ("openssl", NAME, "openssl licen", "openssl licen[cs]e"),
    (
        "openssl",
        WORDING,
        "openssl project",
        "includes software developed by the openssl project",
    ),
    ("oldap", NAME, "openldap public", "openldap public licen[cs]e"),
    ("zpl", NAME, "zope public", "zope public licen[cs]e"),
    ("upl-1.0", NAME, "universal permissive", "universal permissive licen[cs]e"),
    ("blueoak-1.0.0", NAME, "blue oak", "blue oak model licen[cs]e"),
    ("lppl", NAME, "latex project", "latex project public licen[cs]e"),
    (
        "w3c",
        NAME,
        "w3c ",
        "w3c (?:software (?:and document )?(?:notice and )?|document )licen[cs]e",
    ),
    ("unicode", NAME, "unicode ", "unicode (?:inc )?licen[cs]e(?: agreement| v3)?"),
    ("sleepycat", NAME, "sleepycat", "sleepycat (?:public )?licen[cs]e"),
    ("nasa-1.3", NAME, "nasa open", "nasa open source agreement"),
    (
        "ofl-1.1",
        NAME,
        "open font",
        f"(?:sil )?open font licen[cs]e {_VERSION_PREFIX}1 1",
    ),
    ("ofl", NAME, "open font", "(?:sil )?open font licen[cs]e"),
    ("ofl", LINK, "sil org", "scripts sil org ofl"),
    ("ubuntu-font-1.0", NAME, "ubuntu font", "ubuntu font licen[cs]e"),
    ("beerware", NAME, "beer", "beer ?ware licen[cs]e"),
    ("beerware", WORDING, "a beer in", "you can buy me a beer in return"),
    ("wtfpl", MENTION, "wtfpl", "wtfpl"),
    (
        "fsfap",
        WORDING,
        "without royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    # Creative Commons.
    ("cc-by-nc-nd", NAME, _CC, f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", NAME, _CC, f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", NAME, _CC, f"{_CC} {_NC}"),
    ("cc-by-nd", NAME, _CC, f"{_CC} {_ND}"),
    ("cc-by-sa", NAME, _CC, f"{_CC} {_SA}"),
    ("cc-by", NAME, _CC, _CC),
    ("cc-by-nc-nd", NAME, "cc by ", "cc by nc nd"),
    ("cc-by-nc-sa", NAME, "cc by ", "cc by nc sa"),
    ("cc-by-nc", NAME, "cc by ", "cc by nc"),
    ("cc-by-nd", NAME, "cc by ", "cc by nd"),
    ("cc-by-sa", NAME, "cc by ", "cc by sa"),
    ("cc-by", NAME, "cc by ", "cc by (?:[1-4] [05]|licen[cs]e)"),
    ("cc-by", MENTION, "cc by ", "cc by"),
    ("cc-by-nc-nd", LINK, "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", LINK, "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", LINK, "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", LINK, "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", LINK, "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", LINK, "creativecommons", "creativecommons org licenses by"),
    (
        "cc-by-sa",
        NAME,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", NAME, "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        NAME,
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        NAME,
        "attribution pas",
        "attribution pas d(?: |’)utilisation commerciale",
    ),
    ("cc-by-sa", NAME, "compartir", "(?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-nc", NAME, "atribución no", "atribución no ?comercial"),
    ("cc", MENTION, "creative commons", "creative commons (?:licen[cs]ed?|lizenz)"),
    ("cc", MENTION, "some rights", "some rights reserved"),
    # Public domain.
    ("cc0-1.0", TAG, _SPDX, f"{_SPDX} cc0 1 0"),
    ("cc0-1.0", NAME, "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", NAME, "commons zero", "creative commons zero"),
    ("cc0-1.0", LINK, "creativecommons", "creativecommons org publicdomain zero"),
    (
        "cc0-1.0",
        WORDING,
        "waived all",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("unlicense", TAG, _SPDX, f"{_SPDX} unlicense"),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("unlicense", NAME, "unlicense", "the unlicense|unlicense org"),
    ("public-domain", LINK, "creativecommons", "creativecommons org publicdomain mark"),
    (
        "public-domain",
        WORDING,
        "public domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        MENTION,
        "public domain",
        "in the public domain|public domain mark",
    ),
    ("public-domain", MENTION, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", MENTION, "domaine public", "dans le domaine public"),
    ("public-domain", MENTION, "dominio p", "(?:de|en el) dominio público"),
    # Data and model licenses.
    ("odbl-1.0", NAME, "open database", "open database licen[cs]e"),
    (
        "odc-by-1.0",
        NAME,
        "open data commons",
        "open data commons attribution licen[cs]e",
    ),
    (
        "pddl-1.0",
        NAME,
        "domain dedication",
        "public domain dedication (?:and )?licen[cs]e",
    ),
    (
        "cdla-permissive",
        NAME,
        "community data",
        "community data license agreement permissive",
    ),
    (
        "cdla-sharing-1.0",
        NAME,
        "community data",
        "community data license agreement sharing",
    ),
    ("ogl", NAME, "open government", "open government licen[cs]e"),
    ("etalab-2.0", NAME, "licence ouverte", "licence ouverte(?: open licence)?"),
    ("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    ("openrail", NAME, "openrail", "openrail(?: m)?(?: licen[cs]e)?"),
    ("openrail", NAME, "open rail", "open rail m(?: licen[cs]e)?"),
    ("opubl-1.0", NAME, "open publication", "open publication licen[cs]e"),
    ("lal", NAME, "art li", "free art licen[cs]e|licence art libre"),
    # Source-available, restricted-use and proprietary licenses.
    ("busl-1.1", NAME, "business source", "business source licen[cs]e"),
    ("sspl-1.0", NAME, "server side public", "server side public licen[cs]e"),
    (
        "elastic-2.0",
        NAME,
        "elastic licen",
        f"elastic licen[cs]e {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("fsl-1.1", NAME, "functional source", "functional source licen[cs]e"),
    ("commons-clause", NAME, "commons clause", "commons clause(?: license condition)?"),
    ("polyform-noncommercial-1.0.0", NAME, "polyform", "polyform non ?commercial"),
    ("polyform-small-business-1.0.0", NAME, "polyform", "polyform small business"),
    ("hippocratic", NAME, "hippocratic licen", "hippocratic licen[cs]e"),
    (
        "non-commercial",
        MENTION,
        "only",
        f"for (?:personal (?:and |or )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "no-text-mining",
        WORDING,
        "data mining",
        r"text and data mining (?:\S+ ){0,8}?(?:prohibited|reserved)",
    ),
    ("all-rights-reserved", NAME, "all rights", "all rights (?:are )?reserved"),
    ("all-rights-reserved", NAME, "alle rechte", "alle rechte vorbehalten"),
    ("all-rights-reserved", NAME, "tous droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        NAME,
        "los derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", NAME, "i diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", NAME, "os direitos", "todos os direitos reservados"),
    ("all-rights-reserved", NAME, "alle rechten", "alle rechten voorbehouden"),
    (
        "all-rights-reserved",
        WORDING,
        "no part of",
        r"no part of this \S+ may be reproduced",
    ),
    (
        "proprietary",
        WORDING,
        "proprietary",
        "proprietary (?:and )?confidential|confidential (?:and )?proprietary",
    ),
    (
        "proprietary",
        WORDING,
        "unauthori",
        r"unauthori[sz]ed (?:copying|reproduction) (?:\S+ ){0,9}?prohibited",
    ),
    ("proprietary", NAME, "end user licen", "end user licen[cs]e agreement"),
]

RULES = [Rule(*signature) for signature in _SIGNATURES]
