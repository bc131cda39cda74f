"""Signature rules for licence texts, in priority order.

Each line of ``RULES`` is ``level | label | keyword | pattern``.  Patterns match
the lower-cased words of a text joined by single blanks, so punctuation and line
breaks do not matter: "GPL-2.0-only" reads "gpl 2 0 only".  A rule runs only on
texts that hold its keyword as a word.  Levels: 4 full notices and clauses, 3
named licences with version, 2 identifiers and addresses, 1 bare mentions.
"""

RULES = r"""
4 | mit | granted | permission is hereby granted free of charge to any person obtaining a copy of this software
4 | mit | software | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
4 | isc | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
4 | 0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted(?! provided)
4 | bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted
4 | bsd-3-clause | endorse | neither the name of .{1,200}? may be used to endorse or promote products
4 | bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
4 | apache-2 | licensed | licensed under the apache license version 2 0 the license you may not use this file except in compliance
4 | apache-2 | apache | you may obtain a copy of the license at (?:https? )?www apache org licenses license 2 0
4 | apache-1.1 | apache | the names apache.{0,80}? must not be used to endorse or promote products
4 | gpl-2+ | gnu | gnu general public license as published by the free software foundation either version 2 of the license or
4 | gpl-3+ | gnu | gnu general public license as published by the free software foundation either version 3 of the license or
4 | gpl-2 | gnu | gnu general public license as published by the free software foundation version 2
4 | gpl-3 | gnu | gnu general public license as published by the free software foundation version 3
4 | lgpl-2.1+ | gnu | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or
4 | lgpl-3+ | gnu | gnu lesser general public license as published by the free software foundation either version 3 of the license or
4 | agpl-3+ | gnu | gnu affero general public license as published by the free software foundation either version 3 of the license or
4 | mpl-2 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
4 | mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
4 | epl-1 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
4 | epl-2 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
4 | cddl-1 | distribution | subject to the terms of the common development and distribution license
4 | unlicense | unencumbered | this is free and unencumbered software released into the public domain
4 | wtfpl | fuck | you just do what the fuck you want to
4 | zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented
4 | bsl-1 | boost | distributed under the boost software license version 1 0
4 | cc0-1 | waived | has waived all copyright and related or neighboring rights
4 | openssl | openssl | this product includes software developed by the openssl project
4 | artistic-2 | artistic | under the terms of the artistic license 2 0
4 | ofl-1.1 | sil | this font software is licensed under the sil open font license version 1 1
4 | python-2 | python | this license agreement is between the python software foundation
4 | x11 | consortium | except as contained in this notice the name of the x consortium shall not be used
4 | ncsa | ncsa | university of illinois ncsa open source license
4 | gfdl-1.3 | gnu | gnu free documentation license version 1 3 or any later version
4 | gfdl-1.2 | gnu | gnu free documentation license version 1 2 or any later version
4 | proprietary | confidential | confidential and proprietary (?:information )?of
4 | proprietary | reproduced | no part of this (?:publication|work|document|book) may be reproduced
4 | proprietary | unauthorized | unauthorized (?:copying|reproduction|distribution) of this (?:file|work|software) .{0,60}?is (?:strictly )?prohibited
4 | cc-by-nc-sa | noncommercial | creative commons attribution noncommercial sharealike
4 | cc-by-nc-nd | noncommercial | creative commons attribution noncommercial no ?deriv(?:ative)?s
4 | cc-by-nc | noncommercial | creative commons attribution noncommercial(?! sharealike| no ?deriv)
4 | cc-by-nc-sa | commercial | creative commons attribution non commercial share ?alike
4 | cc-by-nc-nd | commercial | creative commons attribution non commercial no ?deriv(?:ative)?s
4 | cc-by-nc | commercial | creative commons attribution non commercial(?! share| no ?deriv)
4 | cc-by-sa | creative | creative commons attribution share ?alike
4 | cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s
4 | cc-by | creative | creative commons attribution(?! non| share| no ?deriv)
4 | cc0-1 | cc0 | cc0 1 0 universal
3 | apache-2 | apache | apache (?:software )?licen[cs]e (?:version |v )?2(?: 0)?
3 | apache-2 | apache | apache licen[cs]e v2(?: 0)?
3 | apache-1.1 | apache | apache (?:software )?licen[cs]e (?:version |v )?1 1
3 | apache-1 | apache | apache (?:software )?licen[cs]e (?:version |v )?1 0
3 | gpl-3+ | gnu | gnu general public licen[cs]e (?:version |v )?3(?: 0)? or (?:any )?later
3 | gpl-2+ | gnu | gnu general public licen[cs]e (?:version |v )?2(?: 0)? or (?:any )?later
3 | gpl-3 | gnu | gnu general public licen[cs]e (?:version |v )?3(?: 0)?
3 | gpl-2 | gnu | gnu general public licen[cs]e (?:version |v )?2(?: 0)?
3 | gpl-1 | gnu | gnu general public licen[cs]e (?:version |v )?1(?: 0)?
3 | gpl-3 | gnu | gnu gpl ?v?(?:ersion)? ?3
3 | gpl-2 | gnu | gnu gpl ?v?(?:ersion)? ?2
3 | lgpl-3 | gnu | gnu lesser general public licen[cs]e (?:version |v )?3(?: 0)?
3 | lgpl-2.1 | gnu | gnu lesser general public licen[cs]e (?:version |v )?2 1
3 | lgpl-2 | gnu | gnu library general public licen[cs]e (?:version |v )?2(?: 0)?
3 | agpl-3 | affero | (?:gnu )?affero general public licen[cs]e (?:version |v )?3(?: 0)?
3 | agpl-1 | affero | affero general public licen[cs]e (?:version |v )?1(?: 0)?
3 | gfdl-1.3 | documentation | gnu free documentation licen[cs]e (?:version |v )?1 3
3 | gfdl-1.2 | documentation | gnu free documentation licen[cs]e (?:version |v )?1 2
3 | gfdl-1.1 | documentation | gnu free documentation licen[cs]e (?:version |v )?1 1
3 | mpl-2 | mozilla | mozilla public licen[cs]e (?:version |v )?2(?: 0)?
3 | mpl-1.1 | mozilla | mozilla public licen[cs]e (?:version |v )?1 1
3 | mpl-1 | mozilla | mozilla public licen[cs]e (?:version |v )?1 0
3 | epl-2 | eclipse | eclipse public licen[cs]e (?:version |v )?2(?: 0)?
3 | epl-1 | eclipse | eclipse public licen[cs]e (?:version |v )?1(?: 0)?
3 | eupl-1.2 | union | european union public licen[cs]e (?:version |v )?1 2
3 | eupl-1.1 | union | european union public licen[cs]e (?:version |v )?1 1
3 | cpl-1 | common | common public licen[cs]e (?:version |v )?1 0
3 | cpal-1 | attribution | common public attribution licen[cs]e (?:version |v )?1 0
3 | cddl-1.1 | development | common development and distribution licen[cs]e (?:version |v )?1 1
3 | cddl-1 | development | common development and distribution licen[cs]e (?:version |v )?1 0
3 | artistic-2 | artistic | artistic licen[cs]e (?:version |v )?2(?: 0)?
3 | artistic-1 | artistic | artistic licen[cs]e (?:version |v )?1(?: 0)?
3 | bsl-1 | boost | boost software licen[cs]e
3 | busl-1.1 | business | business source licen[cs]e (?:version |v )?1 1
3 | sspl-1 | side | server side public licen[cs]e
3 | elastic-2 | elastic | elastic licen[cs]e (?:version |v )?2(?: 0)?
3 | osl-3 | open | open software licen[cs]e (?:version |v )?3 0
3 | afl-3 | academic | academic free licen[cs]e (?:version |v )?3 0
3 | afl-2.1 | academic | academic free licen[cs]e (?:version |v )?2 1
3 | ecl-2 | educational | educational community licen[cs]e (?:version |v )?2 0
3 | ms-pl | microsoft | microsoft public licen[cs]e
3 | ms-rl | microsoft | microsoft reciprocal licen[cs]e
3 | apsl-2 | apple | apple public source licen[cs]e (?:version |v )?2 0
3 | ipl-1 | ibm | ibm public licen[cs]e
3 | lppl-1.3 | latex | latex project public licen[cs]e
3 | ofl-1.1 | font | (?:sil )?open font licen[cs]e
3 | odbl-1 | database | open (?:data commons open )?database licen[cs]e
3 | odc-by-1 | commons | open data commons attribution licen[cs]e
3 | pddl-1 | domain | public domain dedication and licen[cs]e
3 | ogl-3 | government | open government licen[cs]e (?:version |v )?3 0
3 | ogl-2 | government | open government licen[cs]e (?:version |v )?2 0
3 | ogl-1 | government | open government licen[cs]e
3 | etalab-2 | ouverte | licence ouverte(?: open licence)?
3 | cecill-2.1 | cecill | cecill (?:free software licen[cs]e )?(?:version |v )?2 1
3 | cecill-b | cecill | cecill b
3 | cecill-c | cecill | cecill c
3 | bsd-2-clause | bsd | (?:simplified|freebsd|2 clause|two clause) bsd licen[cs]e
3 | bsd-3-clause | bsd | (?:modified|revised|new|3 clause|three clause) bsd licen[cs]e
3 | bsd-4-clause | bsd | (?:original|old|4 clause|four clause) bsd licen[cs]e
3 | bsd-2-clause | bsd | bsd (?:2|two) clause
3 | bsd-3-clause | bsd | bsd (?:3|three) clause
3 | bsd-4-clause | bsd | bsd (?:4|four) clause
3 | 0bsd | bsd | (?:zero|0) clause bsd
3 | upl-1 | universal | universal permissive licen[cs]e
3 | vim | vim | vim licen[cs]e
3 | php-3.01 | php | php licen[cs]e (?:version |v )?3 0?1?
3 | ruby | ruby | ruby licen[cs]e
3 | postgresql | postgresql | postgresql licen[cs]e
3 | zlib | zlib | zlib(?: libpng)? licen[cs]e
3 | wtfpl | wtfpl | wtfpl(?: version 2)?
3 | beerware | beerware | beerware(?: licen[cs]e)?
3 | beerware | beer | the beer ware licen[cs]e
3 | openrail | openrail | openrail ?m?
3 | llama-2 | llama | llama 2 community licen[cs]e
3 | llama-3 | llama | llama 3(?: \d)? community licen[cs]e
2 | cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
2 | cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
2 | cc-by-nc | cc | cc by nc(?: [1-4] [05])?
2 | cc-by-sa | cc | cc by sa(?: [1-4] [05])?
2 | cc-by-nd | cc | cc by nd(?: [1-4] [05])?
2 | cc-by | cc | cc by(?: [1-4] [05])?(?! nc| sa| nd)
2 | cc0-1 | cc0 | cc0(?: 1 0)?
2 | cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa
2 | cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd
2 | cc-by-nc | creativecommons | creativecommons org licenses by nc(?! sa| nd)
2 | cc-by-sa | creativecommons | creativecommons org licenses by sa
2 | cc-by-nd | creativecommons | creativecommons org licenses by nd
2 | cc-by | creativecommons | creativecommons org licenses by(?! nc| sa| nd)
2 | cc0-1 | creativecommons | creativecommons org publicdomain zero
2 | public-domain | creativecommons | creativecommons org publicdomain mark
2 | mit | spdx | spdx license identifier mit
2 | apache-2 | spdx | spdx license identifier apache 2 0
2 | isc | spdx | spdx license identifier isc
2 | bsd-2-clause | spdx | spdx license identifier bsd 2 clause
2 | bsd-3-clause | spdx | spdx license identifier bsd 3 clause
2 | gpl-2 | spdx | spdx license identifier gpl 2 0(?: only)?
2 | gpl-2+ | spdx | spdx license identifier gpl 2 0 or later
2 | gpl-3 | spdx | spdx license identifier gpl 3 0(?: only)?
2 | gpl-3+ | spdx | spdx license identifier gpl 3 0 or later
2 | lgpl-2.1 | spdx | spdx license identifier lgpl 2 1
2 | lgpl-3 | spdx | spdx license identifier lgpl 3 0
2 | agpl-3 | spdx | spdx license identifier agpl 3 0
2 | mpl-2 | spdx | spdx license identifier mpl 2 0
2 | epl-2 | spdx | spdx license identifier epl 2 0
2 | unlicense | spdx | spdx license identifier unlicense
2 | bsl-1 | spdx | spdx license identifier bsl 1 0
2 | gpl-2+ | gpl | gpl (?:v )?2 0 or later
2 | gpl-3+ | gpl | gpl (?:v )?3 0 or later
2 | gpl-2 | gpl | gpl (?:version |v )?2(?: 0)?(?: only)?
2 | gpl-3 | gpl | gpl (?:version |v )?3(?: 0)?(?: only)?
2 | gpl-2 | gplv2 | gplv2
2 | gpl-3 | gplv3 | gplv3
2 | lgpl-2.1 | lgpl | lgpl (?:version |v )?2 1
2 | lgpl-3 | lgpl | lgpl (?:version |v )?3(?: 0)?
2 | lgpl-3 | lgplv3 | lgplv3
2 | agpl-3 | agpl | agpl (?:version |v )?3(?: 0)?
2 | agpl-3 | agplv3 | agplv3
2 | mpl-2 | mpl | mpl (?:version |v )?2(?: 0)?
2 | apache-2 | apache | www apache org licenses license 2 0
2 | mit | opensource | opensource org licenses mit
2 | apache-2 | opensource | opensource org licenses apache 2 0
2 | bsd-3-clause | opensource | opensource org licenses bsd 3 clause
2 | bsd-2-clause | opensource | opensource org licenses bsd 2 clause
2 | isc | opensource | opensource org licenses isc
2 | gpl | gnu | www gnu org licenses gpl(?: [123] 0)?
2 | lgpl | gnu | www gnu org licenses lgpl(?: [23] [01])?
2 | agpl-3 | gnu | www gnu org licenses agpl(?: 3 0)?
2 | gfdl | gnu | www gnu org licenses fdl(?: 1 [123])?
2 | mpl-2 | mozilla | mozilla org mpl 2 0
2 | epl | eclipse | www eclipse org legal epl
2 | unlicense | unlicense | unlicense org
1 | mit | mit | (?:the )?mit licen[cs]e
1 | mit | mit | licen[cs]ed under (?:the )?mit
1 | mit | expat | expat licen[cs]e
1 | isc | isc | isc licen[cs]e
1 | x11 | x11 | x11 licen[cs]e
1 | bsd | bsd | bsd(?: style)? licen[cs]e
1 | apache | apache | apache licen[cs]e
1 | gpl | gnu | gnu general public licen[cs]e
1 | gpl | gpl | (?:gnu )?gpl(?: licen[cs]ed?)?
1 | lgpl | gnu | gnu lesser general public licen[cs]e
1 | lgpl | lgpl | (?:gnu )?lgpl
1 | agpl | affero | affero general public licen[cs]e
1 | agpl | agpl | agpl
1 | gfdl | documentation | gnu free documentation licen[cs]e
1 | mpl | mozilla | mozilla public licen[cs]e
1 | epl | eclipse | eclipse public licen[cs]e
1 | cddl | cddl | cddl
1 | artistic | artistic | artistic licen[cs]e
1 | cc | creative | creative commons licen[cs]e
1 | unlicense | unlicense | the unlicense
1 | public-domain | domain | (?:released |placed |dedicated )(?:in|into|to) the public domain
1 | copyleft | copyleft | copyleft(?: licen[cs]e)?
1 | proprietary | proprietary | proprietary (?:software )?licen[cs]e
1 | proprietary | reserved | copyright .{1,80}? all rights reserved
1 | permissive | attribution | free (?:for|to) (?:reuse|use) with attribution
"""


def signature_rules() -> list[tuple[int, str, str, str]]:
    """The rules as (level, label, keyword, pattern), in order of priority."""
    return [(int(level), label, keyword, pattern) for level, label, keyword, pattern in
            (line.split(" | ", 3) for line in RULES.strip().splitlines())]
