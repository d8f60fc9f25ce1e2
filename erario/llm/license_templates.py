"""Templates for detecting licence notices, in their official or commonly used wording."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice whose ``key_phrases`` must match verbatim. If there are none, the full text must match.

    A match is rejected if a word in ``not_before`` follows the last key phrase, as that marks a more specific notice.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    not_before: tuple[str, ...] = ()


BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Maps each label to its GNU licence name and version.
_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}

# Maps each label to the full names of its Creative Commons conditions.
_CREATIVE_COMMONS = {
    "cc-by-sa": "ShareAlike",
    "cc-by-nd": "NoDerivatives",
    "cc-by-nc": "NonCommercial",
    "cc-by-nc-sa": "NonCommercial ShareAlike",
    "cc-by-nc-nd": "NonCommercial NoDerivatives",
}
_CC_CONDITIONS = (
    "sa",
    "nd",
    "nc",
    "sharealike",
    "share",
    "noderivatives",
    "noderivs",
    "noncommercial",
    "non",
)


def _gnu_notices(
    label: str, name: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    header = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} "
        f"as published by the Free Software Foundation, either {version} of the License"
    )
    return LicenseTemplate(label, f"{name}, {version}"), LicenseTemplate(
        label, header, (name, version)
    )


def _creative_commons_notices(
    label: str, conditions: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    full_name = f"Creative Commons Attribution {conditions}"
    return LicenseTemplate(label, label, not_before=_CC_CONDITIONS), LicenseTemplate(
        label, full_name, not_before=_CC_CONDITIONS
    )


TEMPLATES = (
    *BASE_TEMPLATES,
    *(
        notice
        for label, (name, version) in _GNU_LICENSES.items()
        for notice in _gnu_notices(label, name, version)
    ),
    *(
        notice
        for label, conditions in _CREATIVE_COMMONS.items()
        for notice in _creative_commons_notices(label, conditions)
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution", not_before=_CC_CONDITIONS),
    LicenseTemplate("cc0-1.0", "CC0 1.0"),
    LicenseTemplate("mit", "under the MIT License", ("MIT License",)),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2.0", "under the Apache License, Version 2.0", ("Apache License", "2.0")
    ),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "mpl-2.0",
        "terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("Redistribution and use", "are permitted"),
    ),
    LicenseTemplate("bsd", "under the BSD License", ("BSD", "License")),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("Permission to use", "with or without fee"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
