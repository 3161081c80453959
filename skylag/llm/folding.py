"""Text normalization that folds obfuscated spellings of a word into one canonical form."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВьΒ",
    "c": "сСϲ",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏł",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟø",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Leetspeak digit substitutions. "1" can mean "i" or "l", so all three map to the same letter.
DIGIT_LETTERS = str.maketrans("01l345789", "oiieastbg")
# Symbol-to-letter substitutions, applied only within words.
SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LOWERED_TO_LATIN = {
    ord(chr(code).lower()): letter for code, letter in _TO_LATIN.items()
}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?:(?<=[@$])(?=\w)|(?<=\w!)(?=[a-z]))")


class _SkeletonTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        normalized = unicodedata.normalize(
            "NFKD", chr(code).translate(_TO_LATIN)
        ).translate(_TO_LATIN)
        normalized = (
            normalized.casefold().translate(_LOWERED_TO_LATIN).translate(DIGIT_LETTERS)
        )
        base_chars = (
            char
            for char in normalized
            if unicodedata.category(char) not in ("Mn", "Mc", "Cf")
        )
        self[code] = "".join(char if char.isalnum() else " " for char in base_chars)
        return self[code]


_SKELETON_TABLE = _SkeletonTable()


def folded_words(text: str) -> list[str]:
    """Split text into words, folding case and look-alikes and removing accents and invisible characters."""
    substituted = _SYMBOL_IN_WORD.sub(lambda match: SYMBOL_LETTERS[match[0]], text)
    return substituted.translate(_SKELETON_TABLE).split()
