"""Signatures of licenses, as patterns over lower-case words with single spaces.

``FAMILIES`` names the licenses: label, the keyword that gates its rules, and
a pattern for its name.  Every name gives three rules, from strong to weak: a
license tag, a licensing statement, and a mere mention.  ``NOTICES`` holds
sentences from license texts and headers, which are stronger still.
"""

from __future__ import annotations

from typing import NamedTuple

NOTICE, TAG, STATEMENT, MENTION = range(4)
SCORES = {NOTICE: 1.0, TAG: 0.95, STATEMENT: 0.9, MENTION: 0.6}


class Rule(NamedTuple):
    """Lower ``priority`` wins; ``base`` rules are reported wherever they match."""

    priority: int
    label: str
    keyword: str
    pattern: str
    base: bool = False


BASE = [
    Rule(MENTION, "mit", "mit", "mit license", True),
    Rule(MENTION, "apache", "apache", "apache license", True),
    Rule(MENTION, "gpl", "general", "general public license", True),
]

FAMILIES = [row.split(" | ") for row in """
mit | mit | mit licen[cs]e
mit | expat | expat licen[cs]e
mit-0 | mit | mit (?:no attribution|0)(?: licen[cs]e)?
apache-1.1 | apache | apache (?:software )?(?:licen[cs]e )?(?:version )?1 1
apache-2.0 | apache | apache (?:software )?(?:licen[cs]e )?(?:version )?v?2(?: 0)?
gpl-1.0 | gnu | (?:gnu )?(?:general public licen[cs]e|gpl) (?:version |v)?1(?: 0)?
gpl-2.0 | general | (?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v)?2(?: 0)?(?: only| or later)?
gpl-3.0 | general | (?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)?
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v)?3(?: 0)?(?: only| or later)?
lgpl-2.0 | library | (?:gnu )?library general public licen[cs]e
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v)?2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e (?:version |v)?3(?: 0)?
lgpl | lgpl | (?:gnu )?lgpl(?: (?:version |v)?[23](?: [01])?)?
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: (?:version |v)?3(?: 0)?)?
agpl-3.0 | agpl | (?:gnu )?agpl(?: (?:version |v)?3(?: 0)?)?
gfdl | documentation | (?:gnu )?free documentation licen[cs]e(?: (?:version |v)?1 [123])?
bsd-2-clause | bsd | (?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?
0bsd | 0bsd | 0bsd(?: licen[cs]e)?
0bsd | zero | (?:zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
bsd | berkeley | berkeley software distribution licen[cs]e
isc | isc | isc licen[cs]e
mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v)?1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: (?:version |v)?2(?: 0)?)?
mpl-2.0 | mpl | mpl (?:version |v)?2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e (?:version |v)?1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: (?:version |v)?2(?: 0)?)?
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: (?:version |v)?1(?: 0)?)?
cddl-1.0 | cddl | cddl(?: (?:version |v)?1 [01])?
cddl-1.0 | distribution | common development and distribution licen[cs]e
cpl-1.0 | common | common public licen[cs]e(?: (?:version |v)?1(?: 0)?)?
cpal-1.0 | attribution | common public attribution licen[cs]e
eupl-1.2 | european | european union public licen[cs]e(?: (?:version |v)?1 [012])?
eupl-1.2 | eupl | eupl(?: (?:version |v)?1 [012])?
artistic-1.0 | artistic | artistic licen[cs]e (?:version |v)?1(?: 0)?
artistic-2.0 | artistic | artistic licen[cs]e(?: (?:version |v)?2(?: 0)?)?
afl-3.0 | academic | academic free licen[cs]e(?: (?:version |v)?[123](?: [0-9])?)?
osl-3.0 | open | open software licen[cs]e(?: (?:version |v)?[123](?: [0-9])?)?
bsl-1.0 | boost | boost software licen[cs]e(?: (?:version |v)?1(?: 0)?)?
busl-1.1 | business | business source licen[cs]e(?: (?:version |v)?1 1)?
sspl-1.0 | server | server side public licen[cs]e(?: (?:version |v)?1)?
elastic-2.0 | elastic | elastic licen[cs]e(?: (?:version |v)?2(?: 0)?)?
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by | cc | cc by(?: [1234] [05])?
cc-by-sa | cc | cc by sa(?: [1234] [05])?
cc-by-nd | cc | cc by nd(?: [1234] [05])?
cc-by-nc | cc | cc by nc(?: [1234] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1234] [05])?
cc-by-nc-nd | cc | cc by nc nd(?: [1234] [05])?
cc-by | commons | creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-sa | commons | creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nd | commons | creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nc | commons | creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
odbl-1.0 | database | open (?:data commons open )?database licen[cs]e
odc-by-1.0 | commons | open data commons attribution licen[cs]e
pddl-1.0 | dedication | public domain dedication and licen[cs]e
unlicense | unlicense | unlicense
wtfpl | wtfpl | wtfpl
zlib | zlib | zlib(?: libpng)? licen[cs]e
libpng | libpng | libpng licen[cs]e
openssl | openssl | openssl licen[cs]e
php-3.01 | php | php licen[cs]e(?: (?:version |v)?3(?: 0| 01)?)?
python-2.0 | python | (?:python software foundation|python) licen[cs]e(?: (?:version |v)?2(?: 0)?)?
ruby | ruby | ruby(?: s)? licen[cs]e
perl | perl | same terms as perl(?: itself)?
postgresql | postgresql | postgresql licen[cs]e
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?: (?:version |v)?1 1)?
ms-pl | microsoft | microsoft public licen[cs]e
ms-rl | microsoft | microsoft reciprocal licen[cs]e
apsl-2.0 | apple | apple public source licen[cs]e
ipl-1.0 | ibm | ibm public licen[cs]e
qpl-1.0 | q | q public licen[cs]e
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
upl-1.0 | universal | universal permissive licen[cs]e
vim | vim | vim licen[cs]e
w3c | w3c | w3c (?:software (?:notice and )?)?licen[cs]e
x11 | x11 | x11 licen[cs]e
zpl-2.1 | zope | zope public licen[cs]e
cecill-2.1 | cecill | cecill(?: [abc])?(?: licen[cs]e)?
mulan-psl-2.0 | mulan | mulan (?:permissive software|psl)(?: licen[cs]e)?
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[cs]e)?
proprietary | proprietary | proprietary licen[cs]e
""".strip().split("\n")]

NOTICES = [row.split(" | ") for row in """
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | software | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that
bsd-3-clause | endorse | neither the name of .{1,80}? nor the names of its contributors may be used to endorse or promote products
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
apache-2.0 | apache | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | unless | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl-3.0 | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license
bsl-1.0 | boost | distributed under the boost software license version 1 0
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
unlicense | unencumbered | this is free and unencumbered software released into the public domain
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
gfdl | documentation | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
public-domain | domain | (?:dedicated to|released into|placed in|in) the public domain
all-rights-reserved | reserved | all rights reserved
""".strip().split("\n")]

_GIVEN = r"(?:licen[cs]ed|released|distributed|available|provided|published|covered|free) (?:to you )?(?:under|by) (?:the )?(?:terms (?:of|and conditions of) (?:the )?)?(?:gnu )?"

RULES = [
    *BASE,
    *(Rule(NOTICE, label, keyword, pattern) for label, keyword, pattern in NOTICES),
    *(Rule(TAG, label, keyword, f"(?:spdx )?licen[cs]e (?:identifier |type |id )?{name}") for label, keyword, name in FAMILIES),
    *(Rule(STATEMENT, label, keyword, _GIVEN + name) for label, keyword, name in FAMILIES),
    *(Rule(MENTION, label, keyword, name) for label, keyword, name in FAMILIES),
]
