"""Detection rules for software, content and data licences, and for other rights statements.

Patterns are regular expressions over normalized text: lower-case words separated by single spaces,
without punctuation, so ``GPL-2.0`` becomes ``gpl 2 0``. They match whole words only, and every
match must contain the rule's keyword as a word. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple

# Rule priorities, from least to most specific: a licence family's short name; its full name; one
# of its variants; a versioned variant; an excerpt from the licence text or standard notice; and a
# machine-readable identifier or URL.
MENTION, NAME, VARIANT, VERSION, WORDING, TAG = range(1, 7)

CONFIDENCE = {
    MENTION: 0.5,
    NAME: 0.7,
    VARIANT: 0.8,
    VERSION: 0.9,
    WORDING: 0.95,
    TAG: 1.0,
}


class LicenseRule(NamedTuple):
    """A pattern-based rule for detecting a licence."""

    label: str
    priority: int
    keyword: str
    pattern: str


_LICENSE = "licen[cs]e"
_UNDER = (
    "(?:licen[cs]ed|released|distributed|available) under (?:the terms of )?(?:the )?"
)
_SPDX = "spdx license identifier"
_GPL = f"general public {_LICENSE}"
_CC = "creative commons attribution"
_CC_SITE = "creativecommons org licenses"
_OSI_SITE = "opensource org licenses?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_GPL_NOTICE = f"gnu {_GPL} as published by the free software foundation"
_ANY_LATER = "or (?:at your option )?(?:any )?later(?: version)?"


def _version_pattern(version: str) -> str:
    """Build a regex matching a version's common formats, such as ``2``, ``v2.0`` and ``version 2``."""
    major, minor = version.split(".")
    return f"(?:version |ver |v ?)?{major}" + (
        "(?: 0)?" if minor == "0" else f" {minor}"
    )


# Reports count every match of these three literal phrases, even if another detection overlaps it.
BASE_RULES = [
    LicenseRule("cc-by", NAME, "cc", "cc by"),
    LicenseRule("gpl", NAME, "general", "general public license"),
    LicenseRule("reserved", NAME, "reserved", "all rights reserved"),
]

_GNU = [
    ("gpl", MENTION, "gpl", "(?:gnu )?gpl"),
    ("gpl", NAME, "gnu", f"gnu (?:general )?public {_LICENSE}"),
    ("gpl", NAME, "gnu", "licence publique générale gnu"),
    ("gpl", NAME, "gnu", "licencia pública general (?:de )?gnu"),
    ("gpl", NAME, "gnu", "allgemeinen? öffentlichen? gnu lizenz"),
    ("gpl-1.0", VERSION, "general", f"{_GPL} {_version_pattern('1.0')}"),
    ("gpl-2.0", VERSION, "general", f"{_GPL} (?:gpl )?{_version_pattern('2.0')}"),
    ("gpl-2.0", VERSION, "gpl", f"gpl {_version_pattern('2.0')}"),
    ("gpl-2.0", VERSION, "gplv2", "gplv2"),
    ("gpl-2.0", VERSION, "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", TAG, "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-2.0", TAG, "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-2.0-or-later", VERSION, "gpl", f"gpl {_version_pattern('2.0')} {_ANY_LATER}"),
    (
        "gpl-2.0-or-later",
        VERSION,
        "general",
        f"{_GPL} {_version_pattern('2.0')} {_ANY_LATER}",
    ),
    ("gpl-2.0-or-later", WORDING, "gnu", f"{_GPL_NOTICE} either version 2"),
    ("gpl-2.0-or-later", TAG, "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", VERSION, "general", f"{_GPL} (?:gpl )?{_version_pattern('3.0')}"),
    ("gpl-3.0", VERSION, "gpl", f"gpl {_version_pattern('3.0')}"),
    ("gpl-3.0", VERSION, "gplv3", "gplv3"),
    ("gpl-3.0", WORDING, "copyleft", f"gnu {_GPL} is a free copyleft license"),
    ("gpl-3.0", TAG, "gnu", "gnu org licenses gpl 3 0"),
    ("gpl-3.0", TAG, "spdx", f"{_SPDX} gpl 3 0"),
    ("gpl-3.0-or-later", VERSION, "gpl", f"gpl {_version_pattern('3.0')} {_ANY_LATER}"),
    (
        "gpl-3.0-or-later",
        VERSION,
        "general",
        f"{_GPL} {_version_pattern('3.0')} {_ANY_LATER}",
    ),
    ("gpl-3.0-or-later", WORDING, "gnu", f"{_GPL_NOTICE} either version 3"),
    ("gpl-3.0-or-later", TAG, "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl", MENTION, "lgpl", "lgpl"),
    ("lgpl", VARIANT, "general", f"(?:lesser|library) {_GPL}"),
    (
        "lgpl-2.0",
        VERSION,
        "library",
        f"library {_GPL} {_version_pattern('2.0')}(?: {_ANY_LATER})?",
    ),
    (
        "lgpl-2.1",
        VERSION,
        "lesser",
        f"lesser {_GPL} {_version_pattern('2.1')}(?: {_ANY_LATER})?",
    ),
    ("lgpl-2.1", VERSION, "lgpl", f"lgpl {_version_pattern('2.1')}"),
    ("lgpl-2.1", VERSION, "lgplv2", "lgplv2 1"),
    ("lgpl-2.1", TAG, "spdx", f"{_SPDX} lgpl 2 1"),
    (
        "lgpl-3.0",
        VERSION,
        "lesser",
        f"lesser {_GPL} {_version_pattern('3.0')}(?: {_ANY_LATER})?",
    ),
    ("lgpl-3.0", VERSION, "lgpl", f"lgpl {_version_pattern('3.0')}"),
    ("lgpl-3.0", VERSION, "lgplv3", "lgplv3"),
    ("lgpl-3.0", TAG, "spdx", f"{_SPDX} lgpl 3 0"),
    ("agpl", MENTION, "agpl", "agpl"),
    ("agpl", VARIANT, "affero", f"affero (?:gpl|{_GPL})"),
    (
        "agpl-3.0",
        VERSION,
        "affero",
        f"affero (?:gpl|{_GPL}) {_version_pattern('3.0')}(?: {_ANY_LATER})?",
    ),
    ("agpl-3.0", VERSION, "agpl", f"agpl {_version_pattern('3.0')}"),
    ("agpl-3.0", VERSION, "agplv3", "agplv3"),
    ("agpl-3.0", TAG, "spdx", f"{_SPDX} agpl 3 0"),
    ("gfdl", MENTION, "gfdl", "gfdl"),
    ("gfdl", NAME, "gnu", f"gnu (?:fdl|free documentation {_LICENSE})"),
    ("gfdl", NAME, "gnu", "gnu lizenz für freie dokumentation"),
    (
        "gfdl",
        WORDING,
        "invariant",
        "with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "gfdl-1.2",
        VERSION,
        "documentation",
        f"free documentation {_LICENSE} {_version_pattern('1.2')}",
    ),
    (
        "gfdl-1.3",
        VERSION,
        "documentation",
        f"free documentation {_LICENSE} {_version_pattern('1.3')}",
    ),
    ("classpath-exception", NAME, "classpath", "classpath exception"),
    ("gcc-exception", NAME, "gcc", "gcc runtime library exception"),
    (
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
]

_CREATIVE_COMMONS = [
    ("cc", MENTION, "commons", "creative commons"),
    ("cc", MENTION, "reserved", "some rights reserved"),
    ("cc-by", NAME, "commons", _CC),
    (
        "cc-by",
        NAME,
        "commons",
        "creative commons (?:namensnennung|paternité|attribuzione)",
    ),
    (
        "cc-by",
        NAME,
        "commons",
        "creative commons (?:atribución|reconocimiento|atribuição)",
    ),
    ("cc-by", TAG, "creativecommons", f"{_CC_SITE} by [1-4] [05]"),
    ("cc-by-2.0", VERSION, "cc", f"cc by {_version_pattern('2.0')}"),
    ("cc-by-2.5", VERSION, "cc", f"cc by {_version_pattern('2.5')}"),
    ("cc-by-3.0", VERSION, "cc", f"cc by {_version_pattern('3.0')}"),
    (
        "cc-by-3.0",
        VERSION,
        "commons",
        f"{_CC} (?:{_LICENSE} )?{_version_pattern('3.0')}",
    ),
    ("cc-by-4.0", VERSION, "cc", f"cc by {_version_pattern('4.0')}"),
    (
        "cc-by-4.0",
        VERSION,
        "commons",
        f"{_CC} (?:{_LICENSE} )?{_version_pattern('4.0')}",
    ),
    ("cc-by-sa", VARIANT, "cc", "cc by sa"),
    ("cc-by-sa", VARIANT, "attribution", f"attribution {_SA}"),
    (
        "cc-by-sa",
        VARIANT,
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", VARIANT, "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-sa", VARIANT, "atribución", "atribución compartir ?igual"),
    ("cc-by-sa", TAG, "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by-nc", VARIANT, "cc", "cc by nc"),
    ("cc-by-nc", VARIANT, "attribution", f"attribution {_NC}"),
    ("cc-by-nc", VARIANT, "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        VARIANT,
        "commerciale",
        "attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-nc", VARIANT, "atribución", "atribución no ?comercial"),
    ("cc-by-nc", TAG, "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", VARIANT, "cc", "cc by nd"),
    ("cc-by-nd", VARIANT, "attribution", f"attribution {_ND}"),
    ("cc-by-nd", VARIANT, "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ("cc-by-nd", VARIANT, "attribution", "attribution pas de modification"),
    ("cc-by-nd", VARIANT, "atribución", "atribución sin ?derivadas"),
    ("cc-by-nd", TAG, "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-nc-sa", VARIANT, "cc", "cc by nc sa"),
    ("cc-by-nc-sa", VARIANT, "attribution", f"attribution {_NC} {_SA}"),
    (
        "cc-by-nc-sa",
        VARIANT,
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe",
    ),
    ("cc-by-nc-sa", VARIANT, "atribución", "atribución no ?comercial compartir ?igual"),
    ("cc-by-nc-sa", TAG, "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc-nd", VARIANT, "cc", "cc by nc nd"),
    ("cc-by-nc-nd", VARIANT, "attribution", f"attribution {_NC} {_ND}"),
    (
        "cc-by-nc-nd",
        VARIANT,
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung",
    ),
    ("cc-by-nc-nd", VARIANT, "atribución", "atribución no ?comercial sin ?derivadas"),
    ("cc-by-nc-nd", TAG, "creativecommons", f"{_CC_SITE} by nc nd"),
    ("cc0-1.0", VARIANT, "cc0", "(?:creative commons )?cc0"),
    ("cc0-1.0", VARIANT, "zero", "(?:creative commons|cc) zero"),
    (
        "cc0-1.0",
        WORDING,
        "waived",
        "waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0-1.0", TAG, "creativecommons", "creativecommons org publicdomain zero"),
]

_PERMISSIVE = [
    ("mit", NAME, "mit", f"mit (?:x11 |style )?{_LICENSE}d?"),
    ("mit", NAME, "mit", f"{_UNDER}mit"),
    ("mit", NAME, "mit", "(?:licence|licencia|licenza|licença) mit"),
    ("mit", NAME, "lizenz", "unter der mit lizenz"),
    ("mit", NAME, "expat", f"expat {_LICENSE}"),
    (
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person",
    ),
    ("mit", TAG, "opensource", f"{_OSI_SITE} mit"),
    ("mit", TAG, "spdx", f"{_SPDX} mit"),
    ("mit-0", VARIANT, "attribution", "mit no attribution"),
    (
        "x11",
        WORDING,
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("apache", NAME, "apache", f"apache (?:software |public )?{_LICENSE}"),
    ("apache", NAME, "apache", "(?:licence|licencia) apache|apache lizenz"),
    (
        "apache-1.1",
        VERSION,
        "apache",
        f"apache (?:software )?{_LICENSE} {_version_pattern('1.1')}",
    ),
    (
        "apache-2.0",
        VERSION,
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_version_pattern('2.0')}",
    ),
    ("apache-2.0", VERSION, "apache", f"apache {_version_pattern('2.0')} {_LICENSE}d?"),
    ("apache-2.0", VERSION, "apache", f"{_UNDER}apache {_version_pattern('2.0')}"),
    (
        "apache-2.0",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under one",
    ),
    ("apache-2.0", TAG, "apache", "apache org licenses license 2 0"),
    ("apache-2.0", TAG, "spdx", f"{_SPDX} apache 2 0"),
    ("llvm-exception", NAME, "llvm", "with llvm exceptions?"),
    ("bsd", NAME, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("bsd", NAME, "bsd", "(?:licence|licencia) bsd|bsd lizenz"),
    (
        "bsd",
        WORDING,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    ("0bsd", VARIANT, "0bsd", "0bsd"),
    ("0bsd", VARIANT, "bsd", "zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", VARIANT, "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", VARIANT, "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", VARIANT, "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-2-clause", TAG, "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", VARIANT, "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", VARIANT, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        WORDING,
        "endorse",
        "be used to endorse or promote products derived from",
    ),
    ("bsd-3-clause", TAG, "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", VARIANT, "bsd", f"bsd (?:4|four) clause|original bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features",
    ),
    ("isc", NAME, "isc", f"isc {_LICENSE}d?"),
    ("isc", WORDING, "hereby", "for any purpose with or without fee is hereby granted"),
    ("isc", TAG, "spdx", f"{_SPDX} isc"),
    ("zlib", NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    (
        "zlib",
        WORDING,
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("libpng", NAME, "libpng", f"libpng {_LICENSE}"),
    ("bsl-1.0", NAME, "boost", f"boost software {_LICENSE}"),
    ("bsl-1.0", TAG, "boost", "boost org license 1 0 txt"),
    ("python-2.0", NAME, "python", f"python software foundation {_LICENSE}"),
    ("python-2.0", NAME, "psf", f"psf {_LICENSE}"),
    ("php", NAME, "php", f"the php {_LICENSE}"),
    ("ruby", NAME, "ruby", f"ruby (?:s )?{_LICENSE}|under the same terms as ruby"),
    ("perl", WORDING, "perl", "under the same terms as perl itself"),
    ("artistic", NAME, "artistic", f"{_UNDER}(?:perl )?artistic {_LICENSE}"),
    (
        "artistic-2.0",
        VERSION,
        "artistic",
        f"artistic {_LICENSE} {_version_pattern('2.0')}",
    ),
    ("postgresql", NAME, "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", NAME, "openssl", f"openssl {_LICENSE}"),
    (
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    ("oldap", NAME, "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", NAME, "ncsa", f"ncsa open source {_LICENSE}"),
    ("afl", NAME, "academic", f"academic free {_LICENSE}"),
    ("ecl", NAME, "educational", f"educational community {_LICENSE}"),
    ("upl-1.0", NAME, "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", NAME, "oak", f"blue oak model {_LICENSE}"),
    ("mulanpsl", NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("zpl", NAME, "zope", f"zope public {_LICENSE}"),
    (
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software|document) (?:notice and |and document )?{_LICENSE}",
    ),
    ("unicode", NAME, "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("hpnd", NAME, "disclaimer", "historical permission notice and disclaimer"),
    ("ms-pl", NAME, "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ftl", NAME, "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("wtfpl", NAME, "wtfpl", "wtfpl"),
    ("beerware", NAME, "beer", f"beer ware {_LICENSE}"),
]

_RECIPROCAL = [
    ("mpl", NAME, "mozilla", f"mozilla public {_LICENSE}"),
    (
        "mpl-1.1",
        VERSION,
        "mozilla",
        f"mozilla public {_LICENSE} {_version_pattern('1.1')}",
    ),
    ("mpl-1.1", VERSION, "mpl", f"mpl {_version_pattern('1.1')}"),
    (
        "mpl-2.0",
        VERSION,
        "mozilla",
        f"mozilla public {_LICENSE} {_version_pattern('2.0')}",
    ),
    ("mpl-2.0", VERSION, "mpl", f"mpl {_version_pattern('2.0')}"),
    (
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    ("mpl-2.0", TAG, "mpl", f"(?:mozilla org|{_SPDX}) mpl 2 0"),
    ("npl", NAME, "netscape", f"netscape public {_LICENSE}"),
    ("epl", NAME, "eclipse", f"eclipse public {_LICENSE}"),
    (
        "epl-1.0",
        VERSION,
        "eclipse",
        f"eclipse public {_LICENSE} {_version_pattern('1.0')}",
    ),
    ("epl-1.0", TAG, "eclipse", "eclipse org legal epl v10"),
    (
        "epl-2.0",
        VERSION,
        "eclipse",
        f"eclipse public {_LICENSE} {_version_pattern('2.0')}",
    ),
    ("epl-2.0", TAG, "epl", f"(?:eclipse org legal|{_SPDX}) epl 2 0"),
    ("cddl", MENTION, "cddl", "cddl"),
    ("cddl", NAME, "distribution", f"common development and distribution {_LICENSE}"),
    ("cpl-1.0", NAME, "common", f"common public {_LICENSE}"),
    ("cpal-1.0", NAME, "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", NAME, "ibm", f"ibm public {_LICENSE}"),
    ("eupl", MENTION, "eupl", "eupl"),
    ("eupl", NAME, "european", f"european union public {_LICENSE}"),
    ("eupl-1.1", VERSION, "eupl", f"eupl {_version_pattern('1.1')}"),
    ("eupl-1.2", VERSION, "eupl", f"eupl {_version_pattern('1.2')}"),
    ("cecill", NAME, "cecill", "cecill"),
    ("cecill-b", VARIANT, "cecill", "cecill b"),
    ("cecill-c", VARIANT, "cecill", "cecill c"),
    ("osl", NAME, "software", f"open software {_LICENSE}"),
    ("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", NAME, "reciprocal", f"reciprocal public {_LICENSE}"),
    ("apsl", NAME, "apple", f"apple public source {_LICENSE}"),
    ("lppl", NAME, "latex", f"latex project public {_LICENSE}"),
    ("erlpl-1.1", NAME, "erlang", f"erlang public {_LICENSE}"),
    ("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("nasa-1.3", NAME, "nasa", "nasa open source agreement"),
]

_DATA_AND_MEDIA = [
    ("odbl-1.0", MENTION, "odbl", "odbl"),
    ("odbl-1.0", NAME, "database", f"open database {_LICENSE}"),
    ("odc-by-1.0", NAME, "commons", f"open data commons attribution {_LICENSE}"),
    ("odc-by-1.0", MENTION, "odc", "odc by"),
    ("pddl-1.0", VARIANT, "dedication", f"public domain dedication and {_LICENSE}"),
    ("cdla", NAME, "community", f"community data {_LICENSE} agreement"),
    (
        "cdla-permissive",
        VARIANT,
        "permissive",
        f"(?:cdla|data {_LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", VARIANT, "sharing", f"(?:cdla|data {_LICENSE} agreement) sharing"),
    ("ogl", NAME, "government", f"open government {_LICENSE}"),
    ("ogl-canada", VARIANT, "government", f"open government {_LICENSE} canada"),
    (
        "ogl-uk-3.0",
        VERSION,
        "government",
        f"open government {_LICENSE} {_version_pattern('3.0')}",
    ),
    ("opl-uk", NAME, "parliament", f"open parliament {_LICENSE}"),
    ("etalab", NAME, "ouverte", "licence ouverte"),
    ("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    ("nlod", NAME, "norwegian", f"norwegian {_LICENSE} for open government data"),
    ("ofl", NAME, "font", f"open font {_LICENSE}"),
    ("ofl-1.1", VERSION, "font", f"open font {_LICENSE} {_version_pattern('1.1')}"),
    ("lal", NAME, "art", f"free art {_LICENSE}|licence art libre"),
    ("opubl", NAME, "publication", f"open publication {_LICENSE}"),
    ("openrail", NAME, "openrail", "openrail"),
    ("openrail", NAME, "rail", f"open rail (?:m|{_LICENSE})"),
]

_PUBLIC_DOMAIN = [
    ("public-domain", NAME, "domain", "(?:is|are|remains?) in the public domain"),
    (
        "public-domain",
        NAME,
        "domain",
        "(?:released|placed) in(?:to)? the public domain",
    ),
    ("public-domain", NAME, "domain", "public domain (?:mark|dedication)"),
    ("public-domain", NAME, "copyright", "no known copyright(?: restrictions)?"),
    ("public-domain", NAME, "reserved", "no rights reserved"),
    ("public-domain", NAME, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", NAME, "domaine", "(?:est|sont) dans le domaine public"),
    ("public-domain", NAME, "dominio", "(?:es de|está en el) dominio público"),
    ("public-domain", TAG, "creativecommons", "creativecommons org publicdomain mark"),
    (
        "us-government-work",
        NAME,
        "government",
        "work of the (?:u s|united states) government",
    ),
    ("unlicense", NAME, "unlicense", "the unlicense|unlicense org"),
    (
        "unlicense",
        WORDING,
        "unencumbered",
        "unencumbered software released into the public",
    ),
]

_RESTRICTED = [
    ("busl-1.1", NAME, "business", f"business source {_LICENSE}"),
    ("sspl-1.0", NAME, "server", f"server side public {_LICENSE}"),
    ("elastic", NAME, "elastic", f"elastic {_LICENSE}"),
    ("fsl", NAME, "functional", f"functional source {_LICENSE}"),
    (
        "polyform",
        NAME,
        "polyform",
        "polyform (?:noncommercial|strict|shield|small business)",
    ),
    ("commons-clause", NAME, "commons", "commons clause"),
    ("json", WORDING, "evil", "the software shall be used for good not evil"),
    ("reserved", NAME, "vorbehalten", "alle rechte (?:sind )?vorbehalten"),
    ("reserved", NAME, "droits", "tous (?:les )?droits (?:sont )?r[eéÉ]serv[eéÉ]s"),
    ("reserved", NAME, "derechos", "todos los derechos (?:están )?reservados"),
    ("reserved", NAME, "derechos", "reservados todos los derechos"),
    ("reserved", NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", NAME, "direitos", "todos os direitos reservados"),
    ("reserved", NAME, "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", NAME, "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("reserved", NAME, "защищены", "[вВ]се права защищены"),
    ("no-copying", WORDING, "reproduced", "no part of this [a-z]+ may be reproduced"),
    (
        "no-copying",
        WORDING,
        "redistributed",
        "not be published(?: [a-z]+){0,3} redistributed",
    ),
    (
        "no-copying",
        NAME,
        "prohibited",
        "(?:copying|reproduction)(?: [a-z]+){0,8} prohibited",
    ),
    (
        "no-copying",
        NAME,
        "interdite",
        "reproduction (?:est )?(?:strictement )?interdite",
    ),
    ("no-copying", NAME, "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "no-copying",
        NAME,
        "nachdruck",
        "nachdruck (?:auch auszugsweise )?(?:verboten|nur mit)",
    ),
    (
        "no-mining",
        NAME,
        "mining",
        "reserved (?:including those )?for text and data mining",
    ),
    ("no-mining", NAME, "train", "not be used to train (?:ai|artificial intelligence)"),
    (
        "non-commercial",
        MENTION,
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    ("proprietary", NAME, "proprietary", "proprietary and confidential"),
    ("proprietary", NAME, "proprietary", "confidential and proprietary"),
    ("proprietary", NAME, "agreement", f"end user {_LICENSE} agreement"),
]

_FAMILIES = [
    _GNU,
    _CREATIVE_COMMONS,
    _PERMISSIVE,
    _RECIPROCAL,
    _DATA_AND_MEDIA,
    _PUBLIC_DOMAIN,
    _RESTRICTED,
]

RULES = BASE_RULES + [LicenseRule(*entry) for family in _FAMILIES for entry in family]
