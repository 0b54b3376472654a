"""Notice templates for common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """One variant of a license notice. ``license`` is the SPDX id where one exists.

    One or more phrases in square brackets distinguish it from similar templates and must match
    verbatim. For the header of a full license text, ``closing`` holds that text's final words;
    everything in between is part of the notice, even if it mentions other licenses. For an SPDX
    tag, ``license`` is None because the license ids follow the tag.
    """

    license: str | None
    wording: str
    closing: str = ""


SPDX_TAG = Template(None, "[SPDX-License-Identifier]:")

_END_OF_TERMS = "End of terms and conditions"

_BSD_CLAUSES = """
    [Redistribution and use in source and binary forms], with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse or promote products] derived from this software without specific prior written
    permission."""

_WORDINGS = (
    ("MIT", "Released under the [MIT License]."),
    (
        "MIT",
        """[Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("Apache-2.0", "Licensed under the [Apache License], Version [2.0]."),
    ("BSD-2-Clause", "Licensed under the [BSD 2-Clause] License."),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("BSD-3-Clause", "Licensed under the [BSD 3-Clause] License."),
    ("BSD-3-Clause", _BSD_CLAUSES + _BSD_ENDORSEMENT),
    (
        "ISC",
        """[Permission to use, copy, modify], and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    ("MPL-2.0", "Licensed under the [Mozilla Public License], Version [2.0]."),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0].",
    ),
    (
        "Unlicense",
        "This is [free and unencumbered software] released into the public domain.",
    ),
    ("CC0-1.0", "Dedicated to the public domain under [CC0] 1.0."),
    ("CC0-1.0", "Licensed under [CC0] 1.0."),
    ("All-Rights-Reserved", "[All rights reserved]."),
)

# GNU licenses as (SPDX id, name, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Titles and closing words of full texts that mention other licenses or repeat their own name.
_FULL_TEXTS = (
    ("Apache-2.0", "[Apache License] [Version 2.0, January 2004]", _END_OF_TERMS),
    ("GPL-2.0", "[GNU General Public License] [Version 2, June 1991]", _END_OF_TERMS),
    (
        "GPL-3.0",
        "[GNU General Public License] [Version 3, 29 June 2007]",
        _END_OF_TERMS,
    ),
    (
        "AGPL-3.0",
        "[GNU Affero General Public License] [Version 3, 19 November 2007]",
        _END_OF_TERMS,
    ),
    (
        "LGPL-2.0",
        "[GNU Library General Public License] [Version 2, June 1991]",
        _END_OF_TERMS,
    ),
    (
        "LGPL-2.1",
        "[GNU Lesser General Public License] [Version 2.1, February 1999]",
        _END_OF_TERMS,
    ),
    (
        "LGPL-3.0",
        "[GNU Lesser General Public License] [Version 3, 29 June 2007]",
        "to choose that version for the Library",
    ),
    (
        "MPL-2.0",
        "[Mozilla Public License] [Version 2.0 1. Definitions]",
        "as defined by the Mozilla Public License, v. 2.0",
    ),
)

# Creative Commons licenses as (abbreviation, full name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)


def _build_templates() -> tuple[Template, ...]:
    template_specs = [*_WORDINGS, *_FULL_TEXTS]
    for spdx_id, name, version in _GNU_LICENSES:
        grant = f"""This program is free software: you can redistribute it and/or modify it under
            the terms of the [{name}] as published by the Free Software Foundation, either
            [version {version}] of the License, or (at your option) any later version."""
        template_specs.append(
            (spdx_id, f"Licensed under the [{name}], [version {version}].")
        )
        template_specs.append((spdx_id, grant))
    for abbreviation, full_name in _CREATIVE_COMMONS:
        spdx_id = f"CC-{abbreviation}-4.0"
        template_specs.append((spdx_id, f"Licensed under [CC {abbreviation} 4.0]."))
        template_specs.append(
            (spdx_id, f"Licensed under a [Creative Commons {full_name} 4.0] License.")
        )
    return *(Template(*fields) for fields in template_specs), SPDX_TAG


TEMPLATES = _build_templates()
