"""Word shape features for PII tagging."""

from __future__ import annotations

import re
from functools import lru_cache

# Leading and trailing characters to strip from a word.
PUNCTUATION = "\"'`“”‘’«»()[]{}<>.,;:!?*#$%&|="

# Context words that indicate PII, or a non-sensitive value with the same shape.
_CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame señor señora",
    "greeting": "dear hi hello sincerely regards signed",
    "name": "name nom nombre author contact patient customer",
    "street": "street road avenue lane drive boulevard rd ave blvd",
    "phone": "phone tel telephone mobile call fax",
    "birth": "born birth dob birthday",
    "identity": "ssn passport",
    "account": "iban account card",
    "secret": "token password passwd secret key api_key apikey bearer",
    "at": "at",
    "dot": "dot",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "harmless": "version release page isbn order invoice commit checksum sha256 md5",
}
_WORD_TO_CUE = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1+")


class _ShapeTranslationTable(dict):
    """`str.translate` table mapping digits to `9`, uppercase to `A` and other letters to `a`."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        symbol = "9" if char.isdigit() else "A" if char.isupper() else char
        self[code_point] = "a" if char.isalpha() and symbol != "A" else symbol
        return self[code_point]


_SHAPE_TABLE = _ShapeTranslationTable()


def word_features(word: str) -> tuple[str, ...]:
    """Return low-cardinality shape and cue features for a word containing no whitespace."""
    name, separator, _ = word.strip(PUNCTUATION).partition("=")
    cue = _WORD_TO_CUE.get(name.lower(), "")
    # For very long words, only the prefix and suffix are informative.
    truncated = word if len(word) <= 96 else word[:48] + word[-48:]
    return _shape_features(truncated.translate(_SHAPE_TABLE), cue and cue + separator)


@lru_cache(maxsize=2**14)
def _shape_features(shape: str, cue: str) -> tuple[str, ...]:
    stripped = shape.strip(PUNCTUATION)
    if not stripped:
        return (f"sign:{shape[0]}",)
    prefix, _, suffix = shape.partition(stripped)
    short_shape = _REPEATED_CHAR_PATTERN.sub(r"\1", stripped)
    features = [f"outline:{short_shape if len(short_shape) <= 7 else 'intricate'}"]
    features += [f"lead:{prefix[-1]}"] if prefix else []
    features += [f"trail:{suffix[0]}"] if suffix else []
    features += [f"cue:{cue}{'()' if prefix and suffix else ''}"] if cue else []
    if "9" in stripped and "a" not in stripped.lower():
        features.append(f"digits:{stripped[:20]}")
    elif not stripped.isalpha():
        char_types = "".join(sorted(set(stripped) & set("Aa9@:/.")))
        features += [
            f"has:{char_types}:{min(len(stripped) // 8, 4)}",
            *(f"has:{char_type}" for char_type in char_types),
        ]
    return tuple(features)
