"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that names or grants a licence.

    Attributes:
        label: Label reported for a match.
        text: Template text. Braces mark key phrases, which must match word for word.
        min_percent: Minimum percentage of the template's words that must match.
        drift: Maximum distance, in words, of a word or key phrase from its expected position.
    """

    label: str
    text: str
    min_percent: int = 80
    drift: int = 4


# Licence names, matched as exact phrases anywhere in the text.
NAMES = (
    Template("gpl", "{GNU General Public License}", 100, 0),
    Template("apache", "{Apache License}", 100, 0),
    Template("cc-by", "{CC BY}", 100, 0),
    Template("mit", "{MIT License}", 100, 0),
)

# Standard notices and grant clauses of common licences, plus names that identify a version or variant.
NOTICES = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}',
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to {endorse or promote products} derived from this software "
        "without specific {prior written permission}.",
    ),
    Template(
        "zlib",
        "{Permission is granted to anyone} to use this software for any purpose, including commercial applications, "
        "and to {alter it and redistribute it freely}",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "{GNU General Public} License as published by the Free Software Foundation",
    ),
    Template(
        "lgpl",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "{Lesser General Public} License as published by the Free Software Foundation",
    ),
    Template(
        "agpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "{Affero General Public} License as published by the Free Software Foundation",
    ),
    Template(
        "gpl-2.0",
        "{GNU General Public} License as published by the Free Software Foundation, {version 2}",
    ),
    Template(
        "gpl-3.0",
        "{GNU General Public} License as published by the Free Software Foundation, {version 3}",
    ),
    Template("gpl-2.0", "under the {GNU General Public} License, {version 2}", 75, 1),
    Template("gpl-3.0", "under the {GNU General Public} License, {version 3}", 75, 1),
    Template("apache-2.0", "Licensed under the {Apache} License, {Version 2.0}", 60, 1),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public} License, v. {2.0}.",
    ),
    Template(
        "epl", "are made available under the terms of the {Eclipse Public} License"
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
    Template("cc0", "{CC0} 1.0 Universal Public Domain Dedication", 55, 2),
    Template(
        "cc-by",
        "This work is licensed under a {Creative Commons Attribution} 4.0 International License.",
        60,
    ),
    Template(
        "cc-by-sa",
        "licensed under a {Creative Commons Attribution-ShareAlike} License",
        60,
    ),
    Template(
        "cc-by-nc",
        "licensed under a {Creative Commons Attribution-NonCommercial} License",
        60,
    ),
    Template(
        "cc-by-nd",
        "licensed under a {Creative Commons Attribution-NoDerivatives} License",
        60,
    ),
    Template("cc-by-sa", "Licensed under {CC BY-SA} 4.0", 55, 2),
    Template("cc-by-nc", "Licensed under {CC BY-NC} 4.0", 55, 2),
    Template("cc-by-nd", "Licensed under {CC BY-ND} 4.0", 55, 2),
    Template("all-rights-reserved", "{All rights reserved}", 100, 0),
)
