"""Brute-force Python reference for license matching that checks every contiguous sequence of text units."""

import re

from barloom.llm.licenses import HOLDER_DELIMITERS, MAX_HOLDER_LENGTH, SPELLING_VARIANTS

_LEADING_PUNCTUATION = r"(?:[^\w©]|_)*"
_COPYRIGHT = (
    _LEADING_PUNCTUATION
    + r"(copyright[ \t:]*(\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*\d{4}|©)"
)
_LIST_MARKER = r"^[\W_]*(\d\d?|[a-z]|[ivx]{2,4})[.)](?=[ \t])"


def extract_units(lines: list[str]) -> list[str]:
    units = []
    for sentence in (
        part
        for line in lines
        for part in re.split(r"[.!?:][ \t]", re.sub(_LIST_MARKER, "", line))
    ):
        for variant, canonical in SPELLING_VARIANTS.items():
            sentence = sentence.replace(variant, canonical)
        units.append("".join(filter(str.isalnum, sentence)))
    return list(filter(None, units))


def normalization_variants(text: str | None) -> list[list[str]]:
    text = (text or "").lower()
    for delimiters in HOLDER_DELIMITERS.items():
        prefix, suffix = (r"\W+".join(phrase.split()) for phrase in delimiters)
        text = re.sub(
            rf"({prefix}).{{1,{MAX_HOLDER_LENGTH}}}?\b({suffix})\b",
            r"\1 \2",
            text,
            flags=re.DOTALL,
        )
    lines = text.split("\n")
    body_units = extract_units(
        [line for line in lines if not re.match(_COPYRIGHT, line)]
    )
    return [
        [unit for unit in body_units if unit != "allrightsreserved"],
        body_units,
        extract_units(lines),
    ]


def canonicalize(text: str) -> str:
    return "".join(next(filter(None, normalization_variants(text)), []))


def reference_license_scan(
    text: str | None, license_ids_by_text: dict[str, set[str]]
) -> tuple[list[str], bool]:
    """Return the matched license IDs and whether the entire text matches a license.

    `license_ids_by_text` maps each canonical text to its license IDs.
    """
    matched_ids, is_full_match = set(), False
    for units in normalization_variants(text):
        is_full_match |= "".join(units) in license_ids_by_text
        for start in range(len(units)):
            for end in range(start + 1, len(units) + 1):
                matched_ids |= license_ids_by_text.get("".join(units[start:end]), set())
    return sorted(matched_ids), is_full_match
