"""Built-in license templates keyed by SPDX identifier: short notices and distinctive excerpts."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_NO_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)


def _notice_templates(name: str) -> tuple[str, ...]:
    prefixes = ("Licensed", "Released", "This work is licensed")
    return tuple(f"{prefix} under {name}." for prefix in prefixes)


def _gnu_templates(name: str, version: str) -> tuple[str, ...]:
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        f" the {name} as published by the Free Software Foundation, either version {version} of the"
        " License, or (at your option) any later version."
    )
    return (
        header,
        f"{name} Version {version}",
        *_notice_templates(f"the {name}, version {version}"),
    )


def _creative_commons_templates(code: str, terms: str) -> tuple[str, ...]:
    return *_notice_templates(f"CC {code} 4.0"), *_notice_templates(
        f"Creative Commons {terms} 4.0 International"
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
        *_notice_templates("the Apache License, Version 2.0"),
    ),
    "BSD-2-Clause": (_BSD, *_notice_templates("the BSD 2-Clause License")),
    "BSD-3-Clause": (
        _BSD + _NO_ENDORSEMENT,
        *_notice_templates("the BSD 3-Clause License"),
    ),
    "CC-BY-4.0": _creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-SA-4.0": _creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    "GPL-2.0": _gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _gnu_templates("GNU General Public License", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        *_notice_templates("the ISC License"),
    ),
    "LGPL-2.1": _gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu_templates("GNU Lesser General Public License", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
        *_notice_templates("the MIT License"),
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        *_notice_templates("the Mozilla Public License Version 2.0"),
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    ALL_RIGHTS_RESERVED: (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
}
