"""Default licence name and notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text and the label assigned to files that match it.

    Attributes:
        key_phrases: parts of ``text`` that must appear in the file word for word. If empty, the
            entire text is required.
    """

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _make_name_templates(label: str, *phrases: str) -> tuple[Template, ...]:
    return tuple(Template(phrase, label, phrase) for phrase in phrases)


# Names of the three most common licence families.
FAMILY_NAME_TEMPLATES = (
    *_make_name_templates("mit", "mit license"),
    *_make_name_templates("apache", "apache license"),
    *_make_name_templates("gpl", "general public license"),
)

# Other short phrases that identify a licence, or the lack of one, on their own.
OTHER_NAME_TEMPLATES = (
    *_make_name_templates(
        "lgpl", "lesser general public license", "library general public license"
    ),
    *_make_name_templates("agpl", "affero general public license"),
    *_make_name_templates("mpl", "mozilla public license"),
    *_make_name_templates("epl", "eclipse public license"),
    *_make_name_templates("bsd", "bsd license", "bsd 2-clause", "bsd 3-clause"),
    *_make_name_templates("isc", "isc license"),
    *_make_name_templates(
        "cc-by", "cc by 3.0", "cc by 4.0", "creative commons attribution 4.0"
    ),
    *_make_name_templates(
        "cc-by-sa", "cc by-sa", "creative commons attribution-sharealike"
    ),
    *_make_name_templates(
        "cc-by-nd", "cc by-nd", "creative commons attribution-noderivatives"
    ),
    *_make_name_templates(
        "cc-by-nc", "cc by-nc", "creative commons attribution-noncommercial"
    ),
    *_make_name_templates("cc0", "cc0 1.0"),
    *_make_name_templates("mit", "spdx-license-identifier: mit"),
    *_make_name_templates("apache", "spdx-license-identifier: apache"),
    *_make_name_templates("gpl", "spdx-license-identifier: gpl"),
    *_make_name_templates("all-rights-reserved", "all rights reserved"),
)

# Opening sentences of the standard licence notices, which often appear slightly reworded.
NOTICE_TEMPLATES = (
    Template(
        "mit notice",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache 2.0 notice",
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache", "2.0"),
    ),
    *(
        Template(
            f"gpl {version} {kind}",
            f"gpl-{version}.0",
            wording.format(version),
            ("gnu general public license", f"version {version}"),
        )
        for version in (2, 3)
        for kind, wording in (
            ("statement", "licensed under the GNU General Public License, version {}"),
            (
                "notice",
                "This program is free software: you can redistribute it and/or modify it under the"
                " terms of the GNU General Public License as published by the Free Software"
                " Foundation, either version {} of the License, or (at your option) any later"
                " version",
            ),
        )
    ),
    Template(
        "bsd notice",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc notice",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "zlib notice",
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely, subject to the following"
        " restrictions",
        ("permission is granted to anyone", "redistribute it freely"),
    ),
    Template(
        "unlicense notice",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
