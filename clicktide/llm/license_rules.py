"""Detection rules for the license scan.

Each pattern is a regular expression matched against normalized text: lowercased words joined by
single spaces, so ``CC BY-NC 4.0`` becomes ``cc by nc 4 0``. An ``@`` marks the keyword that must be
present for the rule to be evaluated. A match extends at most ``CONTEXT_WORDS`` words on either side
of the keyword.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

CONTEXT_WORDS = 16

# Rule priorities, also used as confidence percentages.
PRIORITY_IDENTIFIER = 100
PRIORITY_LICENSE_TEXT = 90
PRIORITY_FULL_NAME = 80
PRIORITY_FAMILY = 60
PRIORITY_RIGHTS_RESERVED = 40
PRIORITY_HINT = 20


@dataclass(frozen=True)
class Rule:
    """A pattern, the label it assigns and the priority used to resolve overlapping detections."""

    label: str
    priority: int
    pattern: str

    @property
    def keyword(self) -> str:
        keywords = re.findall(r"@(\w+)", self.pattern)
        if len(keywords) != 1:
            raise ValueError(f"mark exactly one keyword in {self.pattern!r}")
        return keywords[0]

    @property
    def regex(self) -> str:
        """The pattern as a whole-word regex. In Java, ``(?i)`` applies to ASCII letters only."""
        return f"(?i) (?:{self.pattern}) "


def _parse_rules(priority: int, table: str) -> tuple[Rule, ...]:
    lines = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return tuple(Rule(label, priority, pattern) for label, pattern in lines)


# The most common license statements. Listed first, and counted in reports even when suppressed.
BASE_RULES = _parse_rules(
    PRIORITY_FULL_NAME,
    """
    mit             under the @mit license
    apache-2        @apache license version 2
    cc-by-nc        @cc by nc
    """,
)

_SPDX_TAGS = r"""
    mit             @spdx license identifier mit
    mit-0           @spdx license identifier mit 0
    apache-2        @spdx license identifier apache 2 0
    bsd-0           @spdx license identifier 0bsd
    bsd-2           @spdx license identifier bsd 2 clause
    bsd-3           @spdx license identifier bsd 3 clause
    bsd-4           @spdx license identifier bsd 4 clause
    isc             @spdx license identifier isc
    gpl-2           @spdx license identifier gpl 2 0
    gpl-3           @spdx license identifier gpl 3 0
    lgpl-2          @spdx license identifier lgpl 2 [01]
    lgpl-3          @spdx license identifier lgpl 3 0
    agpl-3          @spdx license identifier agpl 3 0
    mpl-2           @spdx license identifier mpl 2 0
    epl-1           @spdx license identifier epl 1 0
    epl-2           @spdx license identifier epl 2 0
    boost           @spdx license identifier bsl 1 0
    zlib            @spdx license identifier zlib
    unlicense       @spdx license identifier unlicense
    cc0             @spdx license identifier cc0 1 0
"""

_LICENSE_URLS = r"""
    cc-by           @creativecommons org licenses by \d \d
    cc-by-sa        @creativecommons org licenses by sa
    cc-by-nd        @creativecommons org licenses by nd
    cc-by-nc        @creativecommons org licenses by nc
    cc-by-nc-sa     @creativecommons org licenses by nc sa
    cc-by-nc-nd     @creativecommons org licenses by nc nd
    cc0             @creativecommons org publicdomain zero
    public-domain   @creativecommons org publicdomain mark
    apache-2        @apache org licenses license 2 0
    mit             @opensource org licenses? mit(?: license)?
    bsd-2           @opensource org licenses? bsd 2 clause
    bsd-3           @opensource org licenses? bsd 3 clause
    isc             @opensource org licenses? isc
    gpl-2           @gnu org licenses (?:old licenses )?gpl 2 0
    gpl-3           @gnu org licenses gpl 3 0
    lgpl-2          @gnu org licenses (?:old licenses )?lgpl 2 [01]
    lgpl-3          @gnu org licenses lgpl 3 0
    agpl-3          @gnu org licenses agpl(?: 3 0)?
    gfdl            @gnu org (?:licenses|copyleft) fdl
    mpl-2           @mozilla org mpl 2 0
    epl-1           @eclipse org legal epl v10
    epl-2           @eclipse org legal epl (?:2 0|v20)
    boost           @boost org license 1 0
    unlicense       @unlicense org
    odbl            @opendatacommons org licenses odbl
    odc-by          @opendatacommons org licenses by
    pddl            @opendatacommons org licenses pddl
    ofl             scripts sil org @ofl
    ogl-uk          @nationalarchives gov uk doc open government licence
"""

_LICENSE_TEXTS = r"""
    mit             permission is @hereby granted free of charge to any person obtaining a copy
    mit             shall be included in all copies or @substantial portions of the software
    boost           is @hereby granted free of charge to any person or organization obtaining
    isc             distribute this software for any purpose with or without fee is @hereby granted
    hpnd            and its documentation for any purpose and without fee is @hereby granted
    postgresql      without fee and without a written agreement is @hereby granted
    apache-2        licensed to the @apache software foundation asf under one or more contributor
    apache-2        unless required by @applicable law or agreed to in writing software distributed
    bsd             @redistribution and use in source and binary forms with or without modification
    bsd-3           may (?:not )?be used to @endorse or promote products derived from this software
    bsd-4           all advertising materials @mentioning features or use of this software
    zlib            the origin of this software must not be @misrepresented
    zlib            altered source versions must be @plainly marked as such
    unlicense       this is free and @unencumbered software released into the public domain
    json            the software shall be used for good not @evil
    beerware        you can buy me a @beer in return
    mpl-2           if a copy of the @mpl was not distributed with this file
    gpl-2           @gnu general public license as published by (?:\S+ ){4,5}version 2
    gpl-3           @gnu general public license as published by (?:\S+ ){4,5}version 3
    lgpl-2          @gnu (?:lesser|library) general public license as (?:\S+ ){6,7}version 2
    lgpl-3          @gnu lesser general public license as (?:\S+ ){6,7}version 3
    agpl-3          gnu @affero general public license as (?:\S+ ){6,7}version 3
    gfdl            with no @invariant sections no front cover texts and no back cover texts
    fsf-permissive  are permitted in any medium without @royalty provided the copyright notice
    cc0             (?:has|have) @waived all copyright and related or neighbou?ring rights
    ofl             neither the @font software nor any of its individual components
    unicode         to any person obtaining a copy of the @unicode data files
    openssl         includes software developed by the @openssl project
    php             this product includes @php software freely available
    ietf-trust      subject to bcp 78 and the @ietf trust s legal provisions
"""

_SOFTWARE_NAMES = r"""
    mit             @mit licen[cs]ed?
    mit             (?:licen[cs]ed|released|distributed|available) under (?:the )?@mit
    mit             licen[cs]e @mit
    mit             @expat licen[cs]e
    mit-0           @mit no attribution
    x11             @x11 licen[cs]e
    apache-1        @apache (?:software )?licen[cs]e (?:version |v ?)?1 [01]
    apache-2        @apache (?:software |public )?licen[cs]e (?:version |v ?)?2(?: 0)?
    apache-2        @apache v?2(?: 0)? licen[cs]ed?
    apache-2        (?:under|licen[cs]e) (?:the )?@apache v?2(?: 0)?
    bsd-0           (?:zero|0) clause @bsd
    bsd-0           @bsd zero clause
    bsd-2           @bsd (?:2|two) clause
    bsd-2           (?:2 clause|two clause|simplified) @bsd
    bsd-2           @freebsd licen[cs]e
    bsd-3           @bsd (?:3|three) clause
    bsd-3           (?:3|three) clause @bsd
    bsd-3           (?:new|modified|revised) @bsd licen[cs]e
    bsd-4           @bsd (?:4|four) clause
    bsd-4           (?:4 clause|four clause|original) @bsd licen[cs]e
    isc             @isc licen[cs]e
    gpl-1           @gnu general public licen[cs]e (?:version |v ?)1
    gpl-2           @gnu general public licen[cs]e (?:gpl )?(?:version |v ?)?2
    gpl-2           version 2 of the @gnu general public licen[cs]e
    gpl-2           @gpl (?:version |v ?)?2
    gpl-2           @gplv2
    gpl-3           @gnu general public licen[cs]e (?:gpl )?(?:version |v ?)?3
    gpl-3           version 3 of the @gnu general public licen[cs]e
    gpl-3           @gpl (?:version |v ?)?3
    gpl-3           @gplv3
    lgpl-2          @lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)?2
    lgpl-2          @gnu library general public licen[cs]e
    lgpl-2          @lgpl (?:version |v ?)?2
    lgpl-2          @lgplv2
    lgpl-3          @lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)?3
    lgpl-3          @lgpl (?:version |v ?)?3
    lgpl-3          @lgplv3
    agpl-3          @affero (?:general public licen[cs]e|gpl) (?:version |v ?)?3
    agpl-3          @agpl (?:version |v ?)?3
    agpl-3          @agplv3
    mpl-1           @mozilla public licen[cs]e (?:version |v ?)?1 [01]
    mpl-1           @mpl v?1 [01]
    mpl-2           @mozilla public licen[cs]e (?:version |v ?)?2
    mpl-2           @mpl v?2 0
    epl-1           @eclipse public licen[cs]e (?:version |v ?)?1
    epl-1           @epl v?1 0
    epl-2           @eclipse public licen[cs]e (?:version |v ?)?2
    epl-2           @epl v?2 0
    bsd-3           @eclipse distribution licen[cs]e
    cddl            common development and distribution @license
    cddl            @cddl (?:v?1 [01]|licen[cs]e)
    cpl             common public @license
    eupl            european union public @licence
    eupl            @eupl (?:v ?)?1 [012]
    artistic-1      @artistic licen[cs]e (?:version |v ?)?1
    artistic-2      @artistic licen[cs]e (?:version |v ?)?2
    perl            under the same terms as @perl itself
    boost           @boost software licen[cs]e
    zlib            @zlib (?:libpng )?licen[cs]e
    unlicense       the @unlicense
    wtfpl           @wtfpl
    psf             @python software foundation licen[cs]e
    php             @php licen[cs]e (?:version |v ?)?3
    ruby            @ruby (?:s )?licen[cs]e
    postgresql      @postgresql licen[cs]e
    openssl         @openssl licen[cs]e
    ncsa            @ncsa open source licen[cs]e
    ms-pl           @microsoft public licen[cs]e
    ms-rl           @microsoft reciprocal licen[cs]e
    afl             academic free @license
    osl             open software @license
    ecl             educational community @license
    upl             universal @permissive licen[cs]e
    lppl            @latex project public licen[cs]e
    cecill          @cecill (?:[bc] )?(?:licen[cs]e|v?2)
    mulan           @mulan (?:permissive software licen[cs]e|psl)
    blue-oak        blue oak model @license
    sspl            server side public @license
    busl            business source @license
    elastic         @elastic licen[cs]e (?:version |v ?)?2
    polyform-nc     @polyform noncommercial
    commons-clause  @commons clause licen[cs]e condition
    openrail        @creativeml (?:open rail|openrail)
"""

_CONTENT_NAMES = r"""
    cc-by           @cc by (?:\d \d|licen[cs]e)
    cc-by           (?:under|licen[cs]e) (?:an? |the )?@cc by(?! (?:nc|nd|sa) )
    cc-by-sa        @cc by sa
    cc-by-nd        @cc by nd
    cc-by-nc-sa     @cc by nc sa
    cc-by-nc-nd     @cc by nc nd
    cc-by           creative @commons attribution
    cc-by-sa        creative @commons attribution share ?alike
    cc-by-nd        creative @commons attribution no ?deriv\w*
    cc-by-nc        creative @commons attribution non ?commercial
    cc-by-nc-sa     creative @commons attribution non ?commercial share ?alike
    cc-by-nc-nd     creative @commons attribution non ?commercial no ?deriv\w*
    cc-by           creative @commons namensnennung
    cc-by-sa        creative @commons namensnennung weitergabe unter gleichen bedingungen
    cc-by-nd        creative @commons namensnennung keine bearbeitung(?:en)?
    cc-by-nc        creative @commons namensnennung nicht ?kommerziell
    cc-by-sa        creative @commons attribution partage dans les mêmes conditions
    cc-by-nd        creative @commons attribution pas de modification
    cc-by-nc        creative @commons attribution pas d[ ’]utilisation commerciale
    cc-by           creative @commons (?:atribución|reconocimiento)
    cc-by-sa        creative @commons (?:atribución|reconocimiento) compartir ?igual
    cc-by-nd        creative @commons (?:atribución|reconocimiento) sin ?(?:obra ?)?derivadas?
    cc-by-nc        creative @commons (?:atribución|reconocimiento) no ?comercial
    cc0             @cc0 (?:1 0|universal|licen[cs]e|public domain)
    cc0             under (?:a |the )?@cc0
    cc0             creative @commons (?:zero|cc0)
    gfdl            @gnu free documentation licen[cs]e
    gfdl            @gfdl
    ofl             open @font licen[cs]e
    odbl            open database @license
    odbl            @odbl
    odc-by          open data @commons attribution licen[cs]e
    pddl            public domain @dedication and licen[cs]e
    cdla-permissive community data license agreement @permissive
    cdla-sharing    community data @license agreement sharing
    ogl-uk          open government @licence
    etalab          @licence ouverte
    dl-de           @datenlizenz deutschland
    free-art        free art @license
    free-art        @licence art libre
"""

_FAMILIES = r"""
    apache          @apache (?:software )?licen[cs]ed?
    bsd             @bsd (?:style )?licen[cs]ed?
    gpl             @gnu (?:general )?public licen[cs]e
    gpl             (?:under the|gnu) @gpl
    gpl             @gpl licen[cs]ed?
    lgpl            @lesser general public licen[cs]e
    lgpl            (?:under the|gnu) @lgpl
    agpl            @affero general public licen[cs]e
    agpl            (?:under the|gnu) @agpl
    mpl             @mozilla public licen[cs]e
    epl             @eclipse public licen[cs]e
    artistic        under the (?:terms of the )?@artistic licen[cs]e
    cc              creative @commons (?:licen[cs]ed?|lizenz)
    cc              (?:licence|licencia) creative @commons
    public-domain   (?:released|placed|dedicated|put) (?:in|into|to) the public @domain
    public-domain   this (?:work|file|code|text|image) is in the public @domain
    public-domain   @gemeinfrei
    public-domain   dans le @domaine public
    public-domain   (?:de|en el) @dominio público
"""

_RIGHTS_RESERVED_NOTICES = r"""
    proprietary     all rights @reserved
    proprietary     alle rechte @vorbehalten
    proprietary     tous @droits réservés
    proprietary     todos los @derechos reservados
    proprietary     tutti i @diritti riservati
    proprietary     todos os @direitos reservados
    proprietary     alle rechten @voorbehouden
    proprietary     @proprietary and confidential
    proprietary     confidential and @proprietary
    proprietary     unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,8}@prohibited
    proprietary     no part of this (?:\S+ ){1,3}may be @reproduced
    proprietary     may not be (?:\S+ ){0,4}@redistributed
    proprietary     end user @license agreement
    non-commercial  for (?:personal (?:and )?)?non @commercial (?:use|purposes) only
    non-commercial  not for @commercial use
    research-only   for (?:academic|research|educational) @purposes only
    no-training     (?:may|must) not be used (?:to train|for training) (?:\S+ ){0,3}@models
    no-training     text and data @mining (?:\S+ ){0,6}(?:reserved|prohibited)
"""

_HINTS = r"""
    unspecified     @licensed under(?: \S+){1,2}
    unspecified     @licenced under(?: \S+){1,2}
    unspecified     some rights @reserved
    unspecified     see (?:the )?@license (?:file|txt|md)
    unspecified     @spdx license identifier
    copyright       @copyright (?:c |© )?(?:19|20)\d\d
"""

RULES = (
    *BASE_RULES,
    *_parse_rules(PRIORITY_IDENTIFIER, _SPDX_TAGS),
    *_parse_rules(PRIORITY_IDENTIFIER, _LICENSE_URLS),
    *_parse_rules(PRIORITY_LICENSE_TEXT, _LICENSE_TEXTS),
    *_parse_rules(PRIORITY_FULL_NAME, _SOFTWARE_NAMES),
    *_parse_rules(PRIORITY_FULL_NAME, _CONTENT_NAMES),
    *_parse_rules(PRIORITY_FAMILY, _FAMILIES),
    *_parse_rules(PRIORITY_RIGHTS_RESERVED, _RIGHTS_RESERVED_NOTICES),
    *_parse_rules(PRIORITY_HINT, _HINTS),
)
