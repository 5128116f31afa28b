"""Names, notices and grant clauses of common public licenses, in the ``templates`` markup."""

# Maps each license name that a text may mention to its label.
MENTIONS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Identifiers recognised in an SPDX tag. Each identifier is also used as the label.
_SPDX_IDENTIFIERS = (
    "agpl-3.0",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "cc0-1.0",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "lgpl-2.1",
    "lgpl-3.0",
    "mit",
    "mpl-2.0",
    "unlicense",
)
# GNU licenses: label -> (name qualifier, version).
_GNU_LICENSES = {
    "gpl-2.0": ("", "2"),
    "gpl-3.0": ("", "3"),
    "lgpl-2.1": ("Lesser", "2.1"),
    "lgpl-3.0": ("Lesser", "3"),
    "agpl-3.0": ("Affero", "3"),
}
# Creative Commons licenses: short code -> full name, followed by the versions in use.
_CREATIVE_COMMONS_LICENSES = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

_LICENSED_UNDER_TEMPLATE = """<<var;name="verb";match="licensed|released|distributed|published|available">>
    <<beginOptional>>to you<<endOptional>> under <<beginOptional>>the
    <<beginOptional>>terms of the<<endOptional>><<endOptional>>"""

_SOFTWARE_VARIABLE = '<<var;name="subject";match="software|materials|work">>'

_MIT_TEMPLATE = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
    <<var;name="files";match=".+">> to deal in the {_SOFTWARE_VARIABLE} without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
    and/or sell copies of the {_SOFTWARE_VARIABLE}, and to permit persons to whom the {_SOFTWARE_VARIABLE}
    <<var;name="verb";match="is|are">> furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice <<beginOptional>>(including the next
    paragraph)<<endOptional>> shall be included in all copies or substantial portions of the
    {_SOFTWARE_VARIABLE}."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
    software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies."""

_BULLET_VARIABLE = '<<var;name="bullet";match=".{0,1}">>'

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    {_BULLET_VARIABLE} Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    {_BULLET_VARIABLE} Redistributions in binary form must reproduce the above copyright notice, this list
    of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET_VARIABLE} Neither the name of <<var;name="holder";match=".+">> nor the names
    of <<var;name="whose";match="its|their|the">> contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_UNLICENSE_TEMPLATE = """This is free and unencumbered software released into the public domain. Anyone is
    free to copy, modify, publish, use, compile, sell, or distribute this software"""


def _version(version: str) -> str:
    return f'<<var;name="version";match="version {version}|v. {version}|v{version}|{version}">>'


def _build_gnu_notices(qualifier: str, version: str) -> list[str]:
    name = f"GNU {qualifier} General Public License"
    return [
        f"{_LICENSED_UNDER_TEMPLATE} {name} {_version(version)}",
        f"""you can redistribute it and/or modify it under the terms of the {name} as published by
        the Free Software Foundation, <<beginOptional>>either<<endOptional>> version {version}""",
    ]


def _build_creative_commons_notice(code: str, version: str) -> str:
    name_pattern = f"CC {code}|Creative Commons {code}|Creative Commons {_CREATIVE_COMMONS_LICENSES[code]}"
    name_template = (
        f'<<beginOptional>>a<<endOptional>> <<var;name="name";match="{name_pattern}">>'
    )
    return f"{_LICENSED_UNDER_TEMPLATE} {name_template} {version}"


# (label, template) pairs.
TEMPLATES = (
    ("mit", _MIT_TEMPLATE),
    ("mit", f"{_LICENSED_UNDER_TEMPLATE} MIT License"),
    ("isc", _ISC_TEMPLATE),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    ("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    ("unlicense", _UNLICENSE_TEMPLATE),
    ("apache-2.0", f"{_LICENSED_UNDER_TEMPLATE} Apache License, {_version('2.0')}"),
    (
        "mpl-2.0",
        f"subject to the terms of the Mozilla Public License, {_version('2.0')}",
    ),
    *(
        (label, notice)
        for label, parts in _GNU_LICENSES.items()
        for notice in _build_gnu_notices(*parts)
    ),
    *(
        (f"cc-{code}-{version}", _build_creative_commons_notice(code, version))
        for code in _CREATIVE_COMMONS_LICENSES
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_IDENTIFIERS),
)
