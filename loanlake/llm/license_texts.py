"""Default license names and standard notice templates for the license scanner."""

from __future__ import annotations

# (label, phrase) pairs for matching a license by name.
LICENSE_NAMES = (
    ("mit", "MIT license"),
    ("apache", "Apache license"),
    ("gpl", "General Public License"),
)


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _replaceable(name: str, pattern: str) -> str:
    return f'<<var;name="{name}";match="{pattern}">>'


_SUBJECT = _replaceable("subject", ".{1,6}")
_HOLDER = _replaceable("holder", ".{1,15}")
_ADDRESS = _replaceable("address", ".{1,12}")
_BULLET = _replaceable("bullet", ".{0,1}")
_LICENSE = _replaceable("spelling", "license|licence")
_LICENSED_UNDER = f"""{_replaceable("verb", "licensed|licenced|released|distributed|published|available")} under
    {_optional("the terms of")} {_optional(_replaceable("article", "the|a|an"))}"""


def _version_template(version: str) -> str:
    return _replaceable(
        "version", f"version {version}|v {version}|v{version}|{version}"
    )


def _gnu_templates(label: str, name: str, version: str) -> tuple[tuple[str, str], ...]:
    notice = f"""is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public
        License as published by the Free Software Foundation, {_optional("either")} version {version}
        {_optional("of the License")} {_optional("or (at your option) any later version")}"""
    return (label, notice), (
        label,
        f"{_LICENSED_UNDER} GNU {name} Public {_LICENSE} {_version_template(version)}",
    )


def _creative_commons_template(abbreviation: str, full_name: str) -> tuple[str, str]:
    name = _replaceable("name", f"CC {abbreviation}|Creative Commons {full_name}")
    return (
        f"cc-{abbreviation.lower()}-4.0",
        f"{_LICENSED_UNDER} {name} 4.0 {_optional('International')} {_optional(_LICENSE)}",
    )


def _bsd_template(extra_clause: str) -> str:
    return f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {_BULLET} Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. {extra_clause}
        THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES"""


_NO_ENDORSEMENT = f"""{_BULLET} Neither the name of {_HOLDER} nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of {_SUBJECT}
    {_optional('and associated documentation files')} (the "Software"), to deal in the Software without restriction,
    including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
    conditions: The above copyright notice and this permission notice {_optional("(including the next paragraph)")}
    shall be included in all copies or substantial portions of the Software.
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND"""

_ISC = f"""Permission to use, copy, modify, and {_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES"""

_APACHE_TERMS = f"""(the "License"); you may not use {_SUBJECT} except in compliance with the License."""

_MOZILLA = f"""This Source Code Form is subject to the terms of the Mozilla Public License, {_version_template("2.0")}.
    {_optional("If a copy of the MPL was not distributed with this file")}"""

_UNLICENSE = f"""This is free and unencumbered software released into the public domain.
    {_optional(f"For more information, please refer to {_ADDRESS} org")}"""

# (label, template) pairs. A label may have several templates, such as the full notice and its common short form.
TEMPLATES = (
    ("mit", _MIT),
    ("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache {_LICENSE} {_version_template('2.0')} {_optional(_APACHE_TERMS)}",
    ),
    ("bsd-2-clause", _bsd_template("")),
    ("bsd-3-clause", _bsd_template(_NO_ENDORSEMENT)),
    ("isc", _ISC),
    ("mpl-2.0", _MOZILLA),
    ("unlicense", _UNLICENSE),
    *_gnu_templates("gpl-2.0", "General", "2"),
    *_gnu_templates("gpl-3.0", "General", "3"),
    *_gnu_templates("lgpl-2.1", "Lesser General", "2.1"),
    *_gnu_templates("lgpl-3.0", "Lesser General", "3"),
    *_gnu_templates("agpl-3.0", "Affero General", "3"),
    ("cc0-1.0", f"{_LICENSED_UNDER} CC0 {_optional('1.0')} {_optional('Universal')}"),
    _creative_commons_template("BY", "Attribution"),
    _creative_commons_template("BY-SA", "Attribution-ShareAlike"),
    _creative_commons_template("BY-ND", "Attribution-NoDerivatives"),
    _creative_commons_template("BY-NC", "Attribution-NonCommercial"),
    _creative_commons_template("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    _creative_commons_template("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("all-rights-reserved", "All rights reserved."),
)
