"""Case-insensitive provider filtering that supports predicate pushdown.

``upper(csp) = 'AWS'`` cannot be pushed down to a file source, so every row would be decoded. A list of literals can be:
Parquet and ORC check it against each row group's min/max statistics and dictionaries, and skip groups that cannot
match. The predicate built here therefore lists the case variants before applying the exact comparison.
"""

from collections import defaultdict
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from spend_outlook.settings import normalize_provider

# Each letter at least doubles the number of variants. Beyond this limit, only a prefix of the name is expanded.
_MAX_CASE_VARIANTS = 64


def is_provider(provider: str) -> Column:
    """Return a predicate matching uppercased ``csp`` to the provider. It is not trimmed, and null never matches."""
    name = normalize_provider(provider)
    csp = F.col("csp")
    full_variants, prefixes = get_case_variants(name)
    pushdown_filters = ([csp.isin(full_variants)] if full_variants else []) + [
        csp.startswith(prefix) for prefix in prefixes
    ]
    return reduce(or_, pushdown_filters) & (F.upper(csp) == name)


def get_case_variants(name: str) -> tuple[list[str], list[str]]:
    """Return (full variants, prefixes) that together cover every string that uppercases to ``name``.

    Expansion stops at the first non-ASCII character, since Python and the JVM may use different Unicode versions.
    """
    # Maps each partial variant to the remaining suffix of the name.
    variants = {"": name}
    while any(variants.values()) and all(
        suffix[:1].isascii() for suffix in variants.values()
    ):
        expanded = {variant: "" for variant, suffix in variants.items() if not suffix}
        for variant, suffix in variants.items():
            for character in _characters_by_uppercase().get(suffix[:1], ()):
                if suffix.startswith(character.upper()):
                    expanded[variant + character] = suffix.removeprefix(
                        character.upper()
                    )
        if len(expanded) > _MAX_CASE_VARIANTS:
            break
        variants = expanded
    full_variants = sorted(
        variant for variant, suffix in variants.items() if not suffix
    )
    return full_variants, sorted(variants.keys() - full_variants)


@cache
def _characters_by_uppercase() -> dict[str, list[str]]:
    """Map each ASCII character to those whose uppercase starts with it, e.g. S to s, S, U+017F, U+00DF and U+FB06."""
    characters = defaultdict(list)
    for character in map(chr, range(0x10000)):
        if (first_upper := character.upper()[0]).isascii():
            characters[first_upper].append(character)
    return dict(characters)
