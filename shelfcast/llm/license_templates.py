"""Text of common licences and licence notices, in SPDX licence template markup."""

# (label, template) pairs for phrases that name a licence family.
NAME_TEMPLATES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

OPTIONAL_VERSION = "<<beginOptional>>version<<endOptional>>"
HOLDER_VAR = '<<var;name="holder";original="the copyright holder";match=".+">>'
BULLET_VAR = '<<var;name="bullet";original="1.";match=".{0,4}">>'
SOFTWARE_VAR = '<<var;name="software";original="Software";match="software|materials">>'
GPL_TEMPLATE = """GNU General Public License <<beginOptional>>as published by the Free Software Foundation<<endOptional>>
    <<beginOptional>>either<<endOptional>>"""
CC_BY_VAR = (
    '<<var;name="family";original="CC BY";match="CC BY|Creative Commons Attribution">>'
)
BSD_TEMPLATE = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that
    the following conditions are met:
    {BULLET_VAR} Redistributions of source code must retain the <<beginOptional>>above<<endOptional>> copyright notice,
    this list of conditions and the following disclaimer.
    {BULLET_VAR} Redistributions in binary form must reproduce the <<beginOptional>>above<<endOptional>> copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution."""

# (label, template) pairs for notices and grants that identify a specific licence or restriction.
NOTICE_TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights <<beginOptional>>are<<endOptional>> reserved"),
    (
        "apache-2.0",
        f'Apache <<beginOptional>>Software<<endOptional>> License, {OPTIONAL_VERSION} <<var;match="2\\.0|v2">>',
    ),
    (
        "bsd-2-clause",
        f'{BSD_TEMPLATE} THIS SOFTWARE IS PROVIDED BY {HOLDER_VAR} "AS IS"',
    ),
    (
        "bsd-3-clause",
        f"""{BSD_TEMPLATE} {BULLET_VAR} Neither the name of {HOLDER_VAR} nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    ("cc-by-nc", f'{CC_BY_VAR} <<var;match="NC|NonCommercial|Non-Commercial">>'),
    (
        "cc-by-nd",
        f"""{CC_BY_VAR} <<beginOptional>><<var;match="NC|NonCommercial">><<endOptional>>
        <<var;match="ND|NoDerivs|NoDerivatives">>""",
    ),
    (
        "cc-by-sa",
        f"""{CC_BY_VAR} <<beginOptional>><<var;match="NC|NonCommercial">><<endOptional>>
        <<var;match="SA|ShareAlike|Share-Alike">>""",
    ),
    ("cc0-1.0", "CC0 1.0 <<beginOptional>>Universal<<endOptional>>"),
    ("gpl-2.0", f'{GPL_TEMPLATE} <<var;name="version";match="version 2|v2">>'),
    ("gpl-3.0", f'{GPL_TEMPLATE} <<var;name="version";match="version 3|v3">>'),
    (
        "isc",
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    (
        "lgpl",
        'GNU <<var;name="kind";original="Lesser";match="Lesser|Library">> General Public License',
    ),
    (
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="files";original="this software and associated documentation files";match=".+">>
        (the "{SOFTWARE_VAR}"), to deal in the {SOFTWARE_VAR} without restriction, including without limitation the rights to
        use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the {SOFTWARE_VAR}, and to permit
        persons to whom the {SOFTWARE_VAR} <<var;match="is|are">> furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the {SOFTWARE_VAR}.""",
    ),
    (
        "mpl-2.0",
        'Mozilla Public License, <<beginOptional>><<var;match="v|version">><<endOptional>> 2.0',
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
