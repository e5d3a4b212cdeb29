"""License detection patterns, derived from the licenses' own notices and texts.

Each rule has the format ``label  keywords  pattern``. The pattern is a regular expression applied to
the text's lowercased words joined by single spaces, so "GPL-2.0+" is normalized to ``gpl 2 0``. It matches
whole words only, and runs only on texts that contain one of the rule's comma-separated keywords as a word.

Rules are listed in priority order: tiers go from the strongest evidence to the weakest, and rules
within a tier go from the most specific to the most general.
"""

# SPDX license identifiers.
IDENTIFIER_RULES = r"""
mit-0            spdx  spdx licen[sc]e identifier mit 0
mit              spdx  spdx licen[sc]e identifier mit
apache-2-llvm    spdx  spdx licen[sc]e identifier apache 2 0 with llvm exception
apache-2         spdx  spdx licen[sc]e identifier apache 2 0
apache-1.1       spdx  spdx licen[sc]e identifier apache 1 1
agpl-3           spdx  spdx licen[sc]e identifier agpl 3 0( only| or later)?
lgpl-3           spdx  spdx licen[sc]e identifier lgpl 3 0( only| or later)?
lgpl-2.1         spdx  spdx licen[sc]e identifier lgpl 2 1( only| or later)?
lgpl-2           spdx  spdx licen[sc]e identifier lgpl 2 0( only| or later)?
gpl-3            spdx  spdx licen[sc]e identifier gpl 3 0( only| or later)?
gpl-2            spdx  spdx licen[sc]e identifier gpl 2 0( only| or later)?
bsd-4-clause     spdx  spdx licen[sc]e identifier bsd 4 clause
bsd-3-clause     spdx  spdx licen[sc]e identifier bsd 3 clause
bsd-2-clause     spdx  spdx licen[sc]e identifier bsd 2 clause
0bsd             spdx  spdx licen[sc]e identifier 0bsd
mpl-2            spdx  spdx licen[sc]e identifier mpl 2 0
epl-2            spdx  spdx licen[sc]e identifier epl 2 0
epl-1            spdx  spdx licen[sc]e identifier epl 1 0
isc              spdx  spdx licen[sc]e identifier isc
zlib             spdx  spdx licen[sc]e identifier zlib
bsl-1            spdx  spdx licen[sc]e identifier bsl 1 0
unlicense        spdx  spdx licen[sc]e identifier unlicense
cc0              spdx  spdx licen[sc]e identifier cc0 1 0
proprietary      spdx  spdx licen[sc]e identifier (unlicensed|licenseref proprietary)
"""

# License URLs.
URL_RULES = r"""
cc-by-nc-nd      creativecommons  creativecommons org licenses by nc nd
cc-by-nc-sa      creativecommons  creativecommons org licenses by nc sa
cc-by-nc         creativecommons  creativecommons org licenses by nc
cc-by-nd         creativecommons  creativecommons org licenses by nd
cc-by-sa         creativecommons  creativecommons org licenses by sa
cc-by            creativecommons  creativecommons org licenses by
cc0              creativecommons  creativecommons org publicdomain zero
public-domain    creativecommons  creativecommons org publicdomain mark
apache-2         apache           apache org licenses license 2 0
apache-1.1       apache           apache org licenses license 1 1
agpl-3           gnu              gnu org licenses agpl( 3 0)?
lgpl-2.1         gnu              gnu org licenses (old licenses )?lgpl 2 1
lgpl-3           gnu              gnu org licenses lgpl 3 0
gpl-2            gnu              gnu org licenses (old licenses )?gpl 2 0
gpl-3            gnu              gnu org licenses gpl 3 0
gfdl             gnu              gnu org (licenses|copyleft) fdl
mpl-2            mozilla          mozilla org (en us )?mpl 2 0
mpl-1.1          mozilla          mozilla org (en us )?mpl (mpl )?1 1
epl-2            eclipse          eclipse org legal epl (2 0|v20)
epl-1            eclipse          eclipse org legal epl v10
mit              opensource       opensource org licenses? mit( license)?
mit              mit              mit license org
bsd-3-clause     opensource       opensource org licenses? bsd 3 clause
bsd-2-clause     opensource       opensource org licenses? bsd 2 clause
isc              opensource       opensource org licenses? isc
bsl-1            boost            boost org license 1 0 txt
odbl             opendatacommons  opendatacommons org licenses odbl
odc-by           opendatacommons  opendatacommons org licenses by
pddl             opendatacommons  opendatacommons org licenses pddl
ofl              sil              scripts sil org ofl
ofl              openfontlicense  openfontlicense org
ogl-uk           nationalarchives nationalarchives gov uk doc open government licence
unlicense        unlicense        unlicense org
wtfpl            wtfpl            wtfpl net
lppl             lppl             latex project org lppl
php              php              php net license 3 01?
"""

# Excerpts from the license texts.
LICENSE_TEXT_RULES = r"""
ncsa             furnished        to deal with the software without restriction( \S+){1,40} furnished to do so
x11              consortium       the name of the x consortium shall not be used in advertising
bsl-1            organization     permission is hereby granted free of charge to any person or organization obtaining
ofl              font             free of charge to any person obtaining a copy of the font software
unicode          unicode          to any person obtaining a copy of (the )?unicode data files
mit              granted          permission is hereby granted free of charge to any person obtaining a copy of this
mit              substantial      permission notice shall be included in all copies or substantial portions
isc              fee              with or without fee is hereby granted provided that the above copyright notice
0bsd             fee              with or without fee is hereby granted the software is provided as is
postgresql       fee              for any purpose without fee and without a written agreement is hereby granted
hpnd             fee              and its documentation for any purpose and without fee is hereby granted
openssl          openssl          this product includes software developed by the openssl project
apache-1.1       apache           this product includes software developed by the apache software foundation
bsd-4-clause     redistribution   redistribution and use( \S+){1,120} all advertising materials( \S+){0,80}
bsd-3-clause     redistribution   redistribution and use in source( \S+){1,160} to endorse or promote products
bsd-2-clause     redistribution   redistribution and use in source( \S+){1,80} in binary form must reproduce
zlib             misrepresented   the origin of this software must not be misrepresented
unlicense        unencumbered     this is free and unencumbered software released into the public domain
apache-2         reproduction     terms and conditions for use reproduction and distribution
mpl-2            mozilla          source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1          mozilla          this file are subject to the mozilla public license version 1 1
cddl             distribution     this file are subject to the terms of the common development and distribution license
agpl-3           affero           the gnu affero general public license is a free copyleft license
gpl-3            copyleft         the gnu general public license is a free copyleft license
lgpl-3           lesser           gnu lesser general public license incorporates the terms( \S+){0,11}
gfdl             invariant        with (no|the) invariant sections( \S+){0,20} front cover texts
classpath        independent      give you permission to link this library with independent modules
cc0              waived           has waived all copyright and related or neighbou?ring rights
cc0              dedicated        dedicated all copyright and related and neighbou?ring rights( \S+){0,8} public domain
json             evil             the software shall be used for good not evil
beerware         beer             you think this stuff is worth it you can buy me a beer in return
fsfap            royalty          with or without modification are permitted in any medium without royalty
blessing         blessing         in place of a legal notice here is a blessing
artistic-1       perl             (redistribute|modify) (it|this \S+) under the same terms as (the )?perl
ms-pl            governs          this license governs use of the accompanying software
"""

# Full license names and versions.
NAME_RULES = r"""
apache-2-llvm    llvm             apache licen[sc]e (version |v ?)?2 0 with llvm exceptions?
apache-2         apache           apache (software )?licen[sc]e (version |v ?)?2( 0)?
apache-2         apache           apache v?2( 0)? (software )?licen[sc]ed?
apache-1.1       apache           apache (software )?licen[sc]e (version |v ?)?1 1
agpl-3           affero           (gnu )?affero general public licen[sc]e( \S+){0,9}? (version |v ?)3
agpl-3           affero           version 3 of the gnu affero general public licen[sc]e
agpl             affero           (gnu )?affero (general public licen[sc]e|gpl)
lgpl-3           lesser           (gnu )?lesser general public licen[sc]e( \S+){0,9}? (version |v ?)3
lgpl-2.1         lesser           (gnu )?lesser general public licen[sc]e( \S+){0,9}? (version |v ?)2 1
lgpl-2           lesser,library   (gnu )?(lesser|library) general public licen[sc]e( \S+){0,9}? (version |v ?)2
lgpl-2.1         lesser           version 2 1 of the gnu lesser general public licen[sc]e
lgpl             lesser,library   (gnu )?(lesser|library) general public licen[sc]e
gpl-3            general          (gnu )?general public licen[sc]e( (?!version )\S+){0,9}? (version |v ?)3
gpl-2            general          (gnu )?general public licen[sc]e( (?!version )\S+){0,9}? (version |v ?)2
gpl-1            general          (gnu )?general public licen[sc]e( (?!version )\S+){0,9}? (version |v ?)1
gpl-3            gnu              version 3 of the gnu general public licen[sc]e
gpl-2            gnu              version 2 of the gnu general public licen[sc]e
gpl              gnu              gnu (general )?public licen[sc]e
gpl              publique         licence publique générale gnu
gpl              pública          licencia pública general (de )?gnu
gfdl             documentation    gnu free documentation licen[sc]e
gfdl             dokumentation    gnu lizenz für freie dokumentation
gfdl             documentation    licence de documentation libre gnu
gfdl             documentación    licencia de documentación libre (de )?gnu
cc-by-nc-nd      attribution      (creative commons )?attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa      attribution      (creative commons )?attribution non ?commercial share ?alike
cc-by-nc         attribution      (creative commons )?attribution non ?commercial
cc-by-nd         attribution      (creative commons )?attribution no ?deriv(s|atives|ative works)
cc-by-sa         attribution      (creative commons )?attribution share ?alike
cc-by-nc-nd      namensnennung    (creative commons )?namensnennung nicht ?kommerziell keine bearbeitung(en)?
cc-by-nc-sa      namensnennung    (creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc         namensnennung    (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd         namensnennung    (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa         namensnennung    (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by            namensnennung    creative commons (lizenz )?namensnennung
cc-by-nc-nd      commerciale      (creative commons )?attribution pas d(’| )utilisation commerciale pas de modif\S+
cc-by-nc-sa      commerciale      (creative commons )?attribution pas d(’| )utilisation commerciale partage
cc-by-nc         commerciale      (creative commons )?attribution pas d(’| )utilisation commerciale
cc-by-nd         attribution      (creative commons )?attribution pas de modifications?
cc-by-sa         partage          (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc-nd      atribución       (creative commons )?atribución no ?comercial sin ?derivadas
cc-by-nc-sa      atribución       (creative commons )?atribución no ?comercial compartir ?igual
cc-by-nc         atribución       (creative commons )?atribución no ?comercial
cc-by-nd         atribución       (creative commons )?atribución sin ?derivadas
cc-by-sa         atribución       (creative commons )?atribución compartir ?igual
cc-by            atribución       creative commons atribución
cc-by-nc-nd      reconocimiento   (creative commons )?reconocimiento no ?comercial sin ?obra ?derivada
cc-by-nc-sa      reconocimiento   (creative commons )?reconocimiento no ?comercial compartir ?igual
cc-by-nc         reconocimiento   (creative commons )?reconocimiento no ?comercial
cc-by-nd         reconocimiento   (creative commons )?reconocimiento sin ?obra ?derivada
cc-by-sa         reconocimiento   (creative commons )?reconocimiento compartir ?igual
cc-by            reconocimiento   creative commons reconocimiento
cc0              commons          creative commons (zero|cc0|public domain dedication)
mit-0            mit              mit no attribution( licen[sc]e)?
mit              mit,expat        (mit|expat)( x11| style)? licen[sc]ed?
mit              mit              (licence|licencia|licenza) mit|der mit lizenz
bsd-4-clause     bsd              (4|four) clause bsd( licen[sc]e)?|original bsd licen[sc]e
bsd-3-clause     bsd              (3|three) clause bsd( licen[sc]e)?|(new|modified|revised) bsd licen[sc]e
bsd-2-clause     bsd,freebsd      (2|two) clause bsd( licen[sc]e)?|(simplified bsd|freebsd) licen[sc]e
0bsd             bsd              zero clause bsd( licen[sc]e)?|bsd zero clause
bsd              bsd              bsd (style |like )?licen[sc]ed?
mpl-2            mozilla          mozilla public licen[sc]e (version |v ?)?2( 0)?
mpl-1.1          mozilla          mozilla public licen[sc]e (version |v ?)?1 1
mpl              mozilla          mozilla public licen[sc]e
epl-2            eclipse          eclipse public licen[sc]e (version |v ?)?2( 0)?
epl-1            eclipse          eclipse public licen[sc]e (version |v ?)?1( 0)?
epl              eclipse          eclipse public licen[sc]e
edl              eclipse          eclipse distribution licen[sc]e
apache           apache           apache (software )?licen[sc]e
eupl             european         european union public licen[sc]e
cddl             distribution     common development and distribution licen[sc]e
cpal             attribution      common public attribution licen[sc]e
cpl              common           common public licen[sc]e
ipl              ibm              ibm public licen[sc]e
artistic-2       artistic         artistic licen[sc]e (version |v ?)?2( 0)?
artistic-1       artistic         artistic licen[sc]e (version |v ?)?1( 0)?|perl artistic licen[sc]e
afl              academic         academic free licen[sc]e
osl              software         open software licen[sc]e (version |v ?)?[123]
ecl-2            educational      educational community licen[sc]e
bsl-1            boost            boost software licen[sc]e
busl             business         business source licen[sc]e
sspl             server           server side public licen[sc]e
elastic-2        elastic          elastic licen[sc]e (version |v ?)?2( 0)?
polyform         polyform         polyform (noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause   clause           commons clause licen[sc]e condition
ms-pl            microsoft        microsoft public licen[sc]e
ms-rl            microsoft        microsoft reciprocal licen[sc]e
apsl             apple            apple public source licen[sc]e
upl              permissive       universal permissive licen[sc]e
mulan            mulan            mulan (permissive software licen[sc]e|psl)
blue-oak         oak              blue oak model licen[sc]e
ncsa             ncsa             ncsa open source licen[sc]e
psf              python           python software foundation licen[sc]e
php              php              php licen[sc]e (version |v ?)?3
ruby             ruby             same terms as ruby|ruby licen[sc]e
postgresql       postgresql       postgresql licen[sc]e
openssl          openssl          openssl licen[sc]e
openldap         openldap         openldap public licen[sc]e
zpl              zope             zope public licen[sc]e
qpl              q                q public licen[sc]e
sleepycat        sleepycat        sleepycat (public )?licen[sc]e
vim              vim              vim licen[sc]e
w3c              w3c              w3c software (and document )?(notice and )?licen[sc]e
zlib             zlib             zlib( libpng)? licen[sc]e
isc              isc              isc licen[sc]ed?
lppl             latex            latex project public licen[sc]e
ofl              font             (sil )?open font licen[sc]e
nasa             nasa             nasa open source agreement
odbl             database         open database licen[sc]e
odc-by           commons          open data commons attribution licen[sc]e
pddl             dedication       public domain dedication and licen[sc]e
cdla-permissive  community        community data licen[sc]e agreement permissive
cdla-sharing     community        community data licen[sc]e agreement sharing
ogl-canada       government       open government licen[sc]e canada
ogl-uk           government       open government licen[sc]e
etalab           ouverte          licence ouverte
dl-de            datenlizenz      datenlizenz deutschland
free-art         art              free art licen[sc]e|licence art libre
open-publication publication      open publication licen[sc]e
cern-ohl         cern             cern (open hardware licen[sc]e|ohl)
openrail         rail,openrail    (creativeml|bigscience|bigcode) open ?rail
hippocratic      hippocratic      hippocratic licen[sc]e
unlicense        unlicense        the unlicense
beerware         beer,beerware    beer ?ware licen[sc]e
"""

# Abbreviated license names.
ABBREVIATION_RULES = r"""
cc-by-nc-nd      cc               cc by nc nd
cc-by-nc-sa      cc               cc by nc sa
cc-by-nc         cc               cc by nc
cc-by-nd         cc               cc by nd
cc-by-sa         cc               cc by sa
cc-by            cc               cc by ([1-4] [05]|licen[sc]ed?)|under (a |the )?cc by(?! (nc|nd|sa)( |$))
cc0              cc0,cc           cc0|cc zero
agpl-3           agpl,agplv3      agpl ?v?3( 0)?
lgpl-3           lgpl,lgplv3      lgpl ?v?3( 0)?
lgpl-2.1         lgpl,lgplv2      lgpl ?v?2 1
gpl-3            gpl,gplv3,gpl3   (gnu )?gpl ?v?3( 0)?
gpl-2            gpl,gplv2,gpl2   (gnu )?gpl ?v?2( 0)?
gpl              gpl              gnu gpl|gpl licen[sc]ed?
apache-2         apache           (under (the )?|licen[sc]e )apache v?2( 0)?
bsd-3-clause     bsd              bsd 3 clause
bsd-2-clause     bsd              bsd 2 clause
mpl-2            mpl,mplv2        mpl ?v?2( 0)?
epl-2            epl              epl v?2 0
eupl             eupl             eupl v?1 [012]
cddl             cddl             cddl v?1 [01]
cecill           cecill           cecill( [bc]| v?2)?
gfdl             gfdl,fdl         gfdl|gnu fdl
odbl             odbl             odbl
wtfpl            wtfpl            wtfpl
"""

# Rights statements that do not name a specific license.
HINT_RULES = r"""
public-domain    domain           (released|placed|dedicated) (in|into|to) the public domain
public-domain    domain           this (work|file|code|software|text|image) is in the public domain
public-domain    gemeinfrei       (ist|sind) gemeinfrei
creative-commons commons          creative commons
no-ai-training   training,train   (may|must|shall) not be used (to train|for training)( \S+){0,3} (ai|models?)
non-commercial   commercial,noncommercial  for (personal (and |or )?)?non ?commercial (use|purposes) only
proprietary      proprietary      proprietary and confidential|confidential and proprietary
proprietary      prohibited       unauthori[sz]ed (copying|reproduction|distribution)( \S+){0,12} prohibited
rights-reserved  reproduced       no part of this \S+ may be reproduced
rights-reserved  reserved         all rights reserved
rights-reserved  vorbehalten      alle rechte vorbehalten
rights-reserved  réservés         tous droits réservés
rights-reserved  reservados       todos (los derechos|os direitos) reservados
rights-reserved  riservati        tutti i diritti (sono )?riservati
rights-reserved  voorbehouden     alle rechten voorbehouden
"""

# Rule tables, each paired with the confidence that a match is a license statement.
RULE_TIERS = [
    (1.0, IDENTIFIER_RULES),
    (0.97, URL_RULES),
    (0.95, LICENSE_TEXT_RULES),
    (0.9, NAME_RULES),
    (0.8, ABBREVIATION_RULES),
    (0.5, HINT_RULES),
]
