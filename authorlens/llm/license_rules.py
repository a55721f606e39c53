r"""Signature rules of software and content licences.

Rules match the words of a text in lower case, joined by one blank, so
"CC BY-NC 4.0" reads ``cc by nc 4 0``. Each line holds a label, a keyword and
a pattern; the label may use groups of the pattern. Sections go from the
surest evidence to the weakest, each with its certainty from 0 to 1.
"""

RULES = r"""
# identifier 1.0
gpl-\1.0-only | spdx | spdx license identifier gpl ([123]) 0(?: only)?
gpl-\1.0-or-later | spdx | spdx license identifier gpl ([123]) 0 or later
lgpl-\1.\2-only | spdx | spdx license identifier lgpl ([23]) ([01])(?: only)?
lgpl-\1.\2-or-later | spdx | spdx license identifier lgpl ([23]) ([01]) or later
agpl-\1.0-only | spdx | spdx license identifier agpl ([13]) 0(?: only)?
agpl-\1.0-or-later | spdx | spdx license identifier agpl ([13]) 0 or later
apache-\1.\2 | spdx | spdx license identifier apache ([12]) ([01])
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
bsd-\1-clause | spdx | spdx license identifier bsd ([1234]) clause
0bsd | spdx | spdx license identifier 0bsd
isc | spdx | spdx license identifier isc
mpl-\1.\2 | spdx | spdx license identifier mpl ([12]) ([01])
epl-\1.0 | spdx | spdx license identifier epl ([12]) 0
eupl-1.\1 | spdx | spdx license identifier eupl 1 ([012])
cddl-1.\1 | spdx | spdx license identifier cddl 1 ([01])
bsl-1.0 | spdx | spdx license identifier bsl 1 0
zlib | spdx | spdx license identifier zlib
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
artistic-\1.0 | spdx | spdx license identifier artistic ([12]) 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
postgresql | spdx | spdx license identifier postgresql
python-2.0 | spdx | spdx license identifier (?:python|psf) 2 0
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-\1.\2 | spdx | spdx license identifier cc by ([1234]) ([05])
cc-by-sa-\1.\2 | spdx | spdx license identifier cc by sa ([1234]) ([05])
cc-by-nc-\1.\2 | spdx | spdx license identifier cc by nc ([1234]) ([05])
cc-by-nd-\1.\2 | spdx | spdx license identifier cc by nd ([1234]) ([05])
cc-by-nc-sa-\1.\2 | spdx | spdx license identifier cc by nc sa ([1234]) ([05])
cc-by-nc-nd-\1.\2 | spdx | spdx license identifier cc by nc nd ([1234]) ([05])

# notice 0.98
gpl-\1.0-or-later | gnu general | under the terms of the gnu general public license as published by the free software foundation either version ([123])(?: 0)? of the license or at your option any later version
lgpl-\1.\2-or-later | gnu lesser | under the terms of the gnu lesser general public license as published by the free software foundation either version ([23])(?: ([01]))? of the license or at your option any later version
lgpl-2.0-or-later | gnu library | under the terms of the gnu library general public license as published by the free software foundation either version 2(?: 0)? of the license or at your option any later version
agpl-3.0-or-later | gnu affero | under the terms of the gnu affero general public license as published by the free software foundation either version 3(?: 0)? of the license or at your option any later version
gpl-\1.0-only | gnu general | under the terms of the gnu general public license(?: as published by the free software foundation)? version ([123])(?: 0)?(?: only)?
gfdl-1.\1 | gnu free | under the terms of the gnu free documentation license version 1 ([123])
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | the above copyright notice and this permission | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
0bsd | permission to use | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)
hpnd | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose(?: and)?(?: without fee)? is hereby granted
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | neither the name | neither the name of(?: \S+){1,12} nor the names of(?: \S+){1,4} may be used to endorse or promote products derived from this software
bsd-4-clause | all advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
apache-2.0 | apache | licensed under the apache license version 2 0(?: the license)? you may not use this file except in compliance with the license
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
epl-\1.0 | eclipse | (?:made available|under the terms of) (?:under )?(?:the terms of )?the eclipse public license v(?:ersion)? ?([12]) ?0
cddl-1.0 | common development | subject to the terms of the common development and distribution license
eupl-1.\1 | licensed under | licensed under the eupl version 1 ([012])
cpl-1.0 | common public | under the terms of the common public license(?: v(?:ersion)? ?1 0)?
zlib | this software is provided as | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib | the origin of this | the origin of this software must not be misrepresented
bsl-1.0 | boost | distributed under the boost software license version 1 0
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
wtfpl | you just do | you just do what the fuck you want to
ofl-1.1 | sil open | this font software is licensed under the sil open font license version 1 1
psf-2.0 | python software foundation | this license agreement is between the python software foundation
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
curl | daniel stenberg | copyright(?: \S+){0,6} daniel stenberg(?: \S+){0,12} permission to use copy modify
vim | vim | vim is charityware
beerware | beer ware | the beer ware license
cc0-1.0 | to the extent possible | to the extent possible under law(?: \S+){1,12} waived all copyright and related or neighboring rights
proprietary | confidential | (?:this|the)(?: \S+){1,6} (?:is|are|contains?) (?:the )?(?:confidential|proprietary)(?: and (?:confidential|proprietary))? (?:property|information|trade secrets?) of
proprietary | unauthorized | unauthorized (?:copying|use|reproduction|distribution)(?: \S+){1,12} (?:is )?(?:strictly )?prohibited

# address 0.95
gpl-\1.0 | gnu org | gnu org licenses(?: old licenses)? gpl ([123]) 0
lgpl-\1.\2 | gnu org | gnu org licenses(?: old licenses)? lgpl ([23]) ([01])
agpl-3.0 | gnu org | gnu org licenses agpl 3 0
gfdl-1.\1 | gnu org | gnu org licenses fdl 1 ([123])
apache-2.0 | apache org | apache org licenses license 2 0
mpl-\1.\2 | mozilla org | mozilla org mpl ([12]) ([01])
epl-\1.0 | eclipse org | eclipse org legal epl v?([12])0
bsl-1.0 | boost org | boost org license 1 0
unlicense | unlicense org | unlicense org
wtfpl | wtfpl net | wtfpl net
ofl-1.1 | scripts sil org | scripts sil org ofl
cc0-1.0 | creativecommons org | creativecommons org publicdomain zero 1 0
pddc | creativecommons org | creativecommons org publicdomain mark 1 0
cc-by-\1.\2 | creativecommons org | creativecommons org licenses by ([1234]) ([05])
cc-by-sa-\1.\2 | creativecommons org | creativecommons org licenses by sa ([1234]) ([05])
cc-by-nc-\1.\2 | creativecommons org | creativecommons org licenses by nc ([1234]) ([05])
cc-by-nd-\1.\2 | creativecommons org | creativecommons org licenses by nd ([1234]) ([05])
cc-by-nc-sa-\1.\2 | creativecommons org | creativecommons org licenses by nc sa ([1234]) ([05])
cc-by-nc-nd-\1.\2 | creativecommons org | creativecommons org licenses by nc nd ([1234]) ([05])
odbl-1.0 | opendatacommons org | opendatacommons org licenses odbl
odc-by-1.0 | opendatacommons org | opendatacommons org licenses by
pddl-1.0 | opendatacommons org | opendatacommons org licenses pddl
ogl-uk-\1.0 | nationalarchives | nationalarchives gov uk doc open government licence version ([123])
mit | opensource org | opensource org licenses? mit(?: license)?
isc | opensource org | opensource org licenses? isc
bsd-\1-clause | opensource org | opensource org licenses? bsd ([23]) clause

# version 0.9
gpl-\1.0-or-later | gnu general | gnu general public licen[cs]e(?: gpl)? v(?:ersion)? ?([123])(?: 0)? (?:or|and) (?:any )?later
gpl-\1.0 | gnu general | gnu general public licen[cs]e(?: gpl)? v(?:ersion)? ?([123])(?: 0)?
lgpl-\1.\2 | gnu lesser | gnu lesser general public licen[cs]e(?: lgpl)? v(?:ersion)? ?([23]) ([01])
lgpl-3.0 | gnu lesser | gnu lesser general public licen[cs]e(?: lgpl)? v(?:ersion)? ?3
lgpl-2.0 | gnu library | gnu library general public licen[cs]e(?: lgpl)? v(?:ersion)? ?2(?: 0)?
agpl-\1.0 | affero | (?:gnu )?affero general public licen[cs]e(?: agpl)? v(?:ersion)? ?([13])(?: 0)?
gfdl-1.\1 | gnu free | gnu free documentation licen[cs]e(?: gfdl)? v(?:ersion)? ?1 ([123])
gpl-\1.0-or-later | gpl | gpl ?v? ?([123])(?: 0)? or (?:any )?later
gpl-\1.0 | gpl | gpl ?v? ?([123])(?: 0)?
lgpl-\1.\2 | lgpl | lgpl ?v? ?([23]) ([01])
lgpl-3.0 | lgpl | lgpl ?v? ?3
agpl-3.0 | agpl | agpl ?v? ?3(?: 0)?
apache-\1.\2 | apache | apache(?: software)? licen[cs]e(?: v(?:ersion)?)? ?([12]) ([01])
apache-2.0 | apache | apache ?2(?: 0)? licen[cs]e
bsd-2-clause | bsd 2 | bsd 2 clause(?: licen[cs]e)?
bsd-2-clause | simplified bsd | simplified bsd(?: licen[cs]e)?
bsd-2-clause | 2 clause | 2 clause bsd(?: licen[cs]e)?
bsd-2-clause | two clause | two clause bsd(?: licen[cs]e)?
bsd-2-clause | freebsd | freebsd licen[cs]e
bsd-3-clause | bsd 3 | bsd 3 clause(?: licen[cs]e)?
bsd-3-clause | 3 clause | 3 clause bsd(?: licen[cs]e)?
bsd-3-clause | three clause | three clause bsd(?: licen[cs]e)?
bsd-3-clause | new bsd | new bsd(?: licen[cs]e)?
bsd-3-clause | modified bsd | modified bsd(?: licen[cs]e)?
bsd-4-clause | bsd 4 | bsd 4 clause(?: licen[cs]e)?
bsd-4-clause | original bsd | original bsd(?: licen[cs]e)?
mpl-\1.\2 | mozilla public | mozilla public licen[cs]e(?: mpl)?(?: v(?:ersion)?)? ?([12]) ([01])
mpl-\1.\2 | mpl | mpl ?v? ?([12]) ([01])
epl-\1.0 | eclipse public | eclipse public licen[cs]e(?: epl)?(?: v(?:ersion)?)? ?([12])(?: 0)?
epl-\1.0 | epl | epl ?v? ?([12]) 0
eupl-1.\1 | european union public | european union public licen[cs]e(?: eupl)?(?: v(?:ersion)?)? ?1 ([012])
cddl-1.\1 | cddl | cddl ?v?(?:ersion)? ?1 ([01])
artistic-\1.0 | artistic | artistic licen[cs]e(?: v(?:ersion)?)? ?([12])(?: 0)?
bsl-1.0 | boost software | boost software licen[cs]e(?: v(?:ersion)?)? ?1 0
busl-1.1 | business source | business source licen[cs]e(?: v(?:ersion)?)? ?1 1
elastic-2.0 | elastic licen | elastic licen[cs]e(?: v(?:ersion)?)? ?2(?: 0)?
sspl-1.0 | server side public | server side public licen[cs]e(?: sspl)?(?: v(?:ersion)?)?(?: 1)?
ofl-1.1 | sil open font | sil open font licen[cs]e(?: ofl)?(?: v(?:ersion)?)? ?1 1
afl-\1.\2 | academic free | academic free licen[cs]e(?: v(?:ersion)?)? ?([123]) ([012])
osl-\1.\2 | open software licen | open software licen[cs]e(?: v(?:ersion)?)? ?([123]) ([01])
cecill-\1.\2 | cecill | cecill(?: licen[cs]e)?(?: v(?:ersion)?)? ?([12]) ([01])
odbl-1.0 | open database | open database licen[cs]e(?: odbl)?(?: v(?:ersion)?)?(?: 1 0)?
ogl-uk-\1.0 | open government | open government licen[cs]e(?: v(?:ersion)?)? ?([123])(?: 0)?
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by-nc-sa-\1.\2 | cc by nc | cc by nc sa(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nc-nd-\1.\2 | cc by nc | cc by nc nd(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nc-\1.\2 | cc by nc | cc by nc(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-sa-\1.\2 | cc by sa | cc by sa(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nd-\1.\2 | cc by nd | cc by nd(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-\1.\2 | cc by | cc by(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nc-sa-\1.\2 | creative commons | creative commons attribution non ?commercial share ?alike(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nc-nd-\1.\2 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nc-\1.\2 | creative commons | creative commons attribution non ?commercial(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-sa-\1.\2 | creative commons | creative commons attribution share ?alike(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-nd-\1.\2 | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: v(?:ersion)?)? ?([1234]) ([05])
cc-by-\1.\2 | creative commons | creative commons attribution(?: v(?:ersion)?)? ?([1234]) ([05])

# name 0.7
lgpl | gnu lesser | gnu lesser general public licen[cs]e
lgpl | gnu library | gnu library general public licen[cs]e
agpl | affero | (?:gnu )?affero general public licen[cs]e
gfdl | gnu free | gnu free documentation licen[cs]e
gpl | gnu gpl | gnu gpl
gpl | gpl | gpl licen[cs]ed?
apache | apache | apache software licen[cs]e
mit | licen | licen[cs]ed under (?:the )?mit
mit | expat | expat licen[cs]e
bsd | bsd | bsd(?: style)? licen[cs]ed?
isc | isc | isc licen[cs]e
mpl | mozilla public | mozilla public licen[cs]e
epl | eclipse public | eclipse public licen[cs]e
eupl | european union public | european union public licen[cs]e
cddl | common development | common development and distribution licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
wtfpl | do what the | do what the fuck you want to public licen[cs]e
psf | python software foundation | python software foundation licen[cs]e
ruby | ruby licen | ruby licen[cs]e
php | php licen | php licen[cs]e
postgresql | postgresql | postgresql licen[cs]e
openssl | openssl | openssl licen[cs]e
artistic | artistic | (?:perl )?artistic licen[cs]e
ofl | open font | open font licen[cs]e
cecill | cecill | cecill(?: [abc])?(?: licen[cs]e)?
cc-by-nc-sa | cc by nc | cc by nc sa
cc-by-nc-nd | cc by nc | cc by nc nd
cc-by-nc | cc by nc | cc by nc
cc-by-sa | cc by sa | cc by sa
cc-by-nd | cc by nd | cc by nd
creative-commons | creative commons | creative commons licen[cs]ed?
commons-clause | commons clause | commons clause(?: licen[cs]e)?

# hint 0.4
public-domain | public domain | (?:in|into|to) the public domain
public-domain | public domain | public domain (?:software|work|dedication)
proprietary | all rights | all rights reserved
see-licence-file | licen | (?:see|refer to) (?:the )?(?:accompanying )?licen[cs]e(?: txt| md)?(?: file)? for (?:more )?(?:details|information)
open-source | open source | (?:under|using) an open source licen[cs]e
"""

# Phrases whose every place is reported, whatever other rules find there.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PHRASE_CERTAINTY = 0.7
