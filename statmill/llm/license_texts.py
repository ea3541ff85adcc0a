"""Templates for common license notices.

The text comes from each license's own public notice. Variants that differ only by name or version
are generated from a shared format string.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. A license may have several templates.

    `marks` are required phrases that distinguish it from similar licenses and must match word for
    word. An `is_family` template is unversioned and is superseded by any versioned match of the
    same family in the document.
    """

    license: str
    text: str
    marks: tuple[str, ...] = ()
    is_family: bool = False


# (identifier, name qualifier, versions) for each GNU license.
_GNU_LICENSES = (
    ("GPL", "", ("1", "2", "3")),
    ("LGPL", "Library", ("2",)),
    ("LGPL", "Lesser", ("2", "2.1", "3")),
    ("AGPL", "Affero", ("3",)),
)
_GNU_GRANT = (
    "{name} as published by the Free Software Foundation, either version {version}"
)
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {grant} of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the "
    "implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for "
    "more details. You should have received a copy of the {name} along with this program"
)
# Creative Commons license codes, names and versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{no_changes}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{no_changes}",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_CLAUSES = (
    f"{_BSD_GRANT}: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: This product includes software developed by the copyright holder."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission"
)


def _exact_match_template(
    identifier: str, text: str, is_family: bool = False
) -> Template:
    """Build a template for a short notice that must match word for word."""
    return Template(identifier, text, (text,), is_family)


def _gnu_templates() -> Iterator[Template]:
    for family, qualifier, versions in _GNU_LICENSES:
        name = f"GNU {qualifier} General Public License"
        yield _exact_match_template(family, name, is_family=True)
        for version in versions:
            identifier = f"{family}-{float(version)}"
            grant = _GNU_GRANT.format(name=name, version=version)
            yield Template(
                identifier, _GNU_NOTICE.format(name=name, grant=grant), (grant,)
            )
            for text in (
                grant,
                grant.replace("either ", ""),
                f"{name}, version {version}",
            ):
                yield _exact_match_template(identifier, text)
            yield _exact_match_template(identifier, f"{name} v{version}")


def _creative_commons_templates() -> Iterator[Template]:
    for (code, name), version in product(_CC_LICENSES.items(), _CC_VERSIONS):
        full_name = name.format(
            no_changes="NoDerivatives" if version == "4.0" else "NoDerivs"
        )
        for text in (f"CC {code} {version}", f"Creative Commons {full_name} {version}"):
            yield _exact_match_template(f"CC-{code}-{version}", text)
    yield _exact_match_template("CC0-1.0", "CC0 1.0 Universal")


def _other_templates() -> Iterator[Template]:
    yield _exact_match_template("MIT", "under the MIT License")
    yield Template("MIT", _MIT_GRANT)
    # MIT-0 and 0BSD are MIT and ISC without the condition, so the disclaimer follows the grant.
    ending = "furnished to do so. THE SOFTWARE IS PROVIDED"
    text = f"{_MIT_GRANT}, and to permit persons to whom the Software is {ending}"
    yield Template("MIT-0", text, (ending,))
    yield Template(
        "0BSD", f"{_ISC_GRANT}. THE SOFTWARE IS", ("granted. THE SOFTWARE IS",)
    )
    yield Template("ISC", _ISC_GRANT)

    yield Template("BSD", _BSD_GRANT, is_family=True)
    yield Template("BSD-2-Clause", _BSD_CLAUSES)
    yield Template(
        "BSD-3-Clause", f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT}", ("endorse or promote",)
    )
    text = f"{_BSD_CLAUSES} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT}"
    yield Template("BSD-4-Clause", text, ("All advertising materials",))

    for version in ("1.0", "1.1", "2.0"):
        yield _exact_match_template(
            f"Apache-{version}", f"Apache License, Version {version}"
        )
        yield _exact_match_template(
            f"Apache-{version}", f"Apache Software License, Version {version}"
        )
        yield _exact_match_template(
            f"MPL-{version}", f"Mozilla Public License, v. {version}"
        )
        yield _exact_match_template(
            f"MPL-{version}", f"Mozilla Public License Version {version}"
        )
    text = "This is free and unencumbered software released into the public domain"
    yield Template("Unlicense", text)


def _with_spdx_tags(templates: list[Template]) -> Iterator[Template]:
    yield from templates
    for identifier in dict.fromkeys(t.license for t in templates if not t.is_family):
        yield _exact_match_template(
            identifier, f"SPDX-License-Identifier: {identifier}"
        )


STANDARD_TEMPLATES = (
    *_with_spdx_tags(
        [*_gnu_templates(), *_creative_commons_templates(), *_other_templates()]
    ),
    _exact_match_template("proprietary", "All rights reserved"),
)
