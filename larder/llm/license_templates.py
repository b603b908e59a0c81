"""License notice templates used by the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and its match criteria.

    A match must contain all ``key_phrases`` and at least the fraction ``least_score`` of the total
    word weight of ``text``. A ``literal`` template must match word for word, and its occurrences
    are counted.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    least_score: float = 0.75
    literal: bool = False


def phrase_template(label: str, text: str, literal: bool = False) -> LicenseTemplate:
    return LicenseTemplate(label, text, (text,), 1.0, literal)


def _gnu_templates(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    notice = f"""is free software: you can redistribute it and/or modify it under the terms of the
        {name} as published by the Free Software Foundation, either version {version} of the
        License, or (at your option) any later version."""
    mention = phrase_template(label, f"{name}, version {version}")
    return mention, LicenseTemplate(
        label, notice, (name, f"version {version}"), least_score=0.6
    )


def _creative_commons_template(label: str, terms: str) -> LicenseTemplate:
    notice = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return LicenseTemplate(
        label, notice, (f"Creative Commons {terms} 4.0",), least_score=0.6
    )


# Short references to public licenses, followed by the opening text of their standard notices.
TEMPLATES = (
    phrase_template("mit", "under the MIT license", literal=True),
    phrase_template("apache-2", "Apache License, Version 2", literal=True),
    phrase_template("cc-by-nc", "CC BY-NC", literal=True),
    phrase_template("cc-by-sa", "CC BY-SA"),
    phrase_template("all-rights-reserved", "All rights reserved"),
    phrase_template("mit", "SPDX-License-Identifier: MIT"),
    phrase_template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    phrase_template("bsd", "SPDX-License-Identifier: BSD"),
    phrase_template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    phrase_template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        """you may not use this file except in compliance with the License. You may obtain a copy
        of the License at http://www.apache.org/licenses/LICENSE-2.0""",
        ("except in compliance", "apache.org/licenses/LICENSE-2.0"),
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice""",
        ("source and binary forms", "are permitted provided"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        ("with or without fee is hereby granted",),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
    *_gnu_templates("gpl-2", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-3", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3", "GNU Affero General Public License", "3"),
    _creative_commons_template("cc-by", "Attribution"),
    _creative_commons_template("cc-by-sa", "Attribution-ShareAlike"),
    _creative_commons_template("cc-by-nc", "Attribution-NonCommercial"),
)
