"""Stemming and ASCII folding of a single lowercase word, the last two steps of text analysis.

Stemming follows the English (Porter2) algorithm of M. F. Porter, "Snowball: a language for
stemming algorithms", 2001. The tables below are that algorithm's word and suffix lists.
"""

import re
import unicodedata

_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = frozenset("sky news howe atlas cosmos bias andes".split())
_INVARIANT_AFTER_STEP_1A = frozenset(
    "inning outing canning herring earring proceed exceed succeed".split()
)

_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    **dict.fromkeys(["izer", "ization"], "ize"),
    **dict.fromkeys(["ational", "ation", "ator"], "ate"),
    **dict.fromkeys(["alism", "aliti", "alli"], "al"),
    "fulness": "ful",
    **dict.fromkeys(["ousli", "ousness"], "ous"),
    **dict.fromkeys(["iveness", "iviti"], "ive"),
    **dict.fromkeys(["biliti", "bli"], "ble"),
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    **dict.fromkeys(["icate", "iciti", "ical"], "ic"),
    **dict.fromkeys(["ful", "ness", "ative"], ""),
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffix rules that apply only when preceded by one of these letters.
_REQUIRED_PRECEDING_LETTERS = {
    "ogi": tuple("l"),
    "li": tuple("cdeghkmnrt"),
    "ion": tuple("st"),
}

_VOWEL = re.compile("[aeiouy]")
_SYLLABLE_END = re.compile("[aeiouy][^aeiouy]")
_FIXED_PREFIX = re.compile("gener|commun|arsen")
_SHORT_SYLLABLE = re.compile("([^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")

# Latin letters whose ASCII form cannot be derived from their Unicode decomposition or name,
# plus the combining dot produced by lowercasing a dotted capital I.
_ASCII_REPLACEMENTS = {"ß": "ss", "ð": "d", "þ": "th", "ŋ": "n", "ĸ": "q", "\u0307": ""}
_LATIN_NAME = re.compile(r"LATIN .*?\b([A-Z]{1,2})(?: WITH .*| BAR| DIGRAPH)?")


def _region_after(word: str, start: int) -> int:
    syllable = _SYLLABLE_END.search(word, start)
    return syllable.end() if syllable else len(word)


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_tense_suffix(word: str, r1: int) -> str:
    suffix_match = re.search("(eed|ed|ing)(ly)?$", word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    is_short = len(base) <= r1 and _SHORT_SYLLABLE.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, rules: dict[str, str], region: int) -> str:
    """Apply the rule for the longest matching suffix, if that suffix lies within the region."""
    for start in range(max(len(word) - 7, 0), len(word) - 1):
        base, suffix = word[:start], word[start:]
        if suffix in rules:
            applies = start >= region and base.endswith(
                _REQUIRED_PRECEDING_LETTERS.get(suffix, "")
            )
            return base + rules[suffix] if applies else word
    return word


def stem(word: str) -> str:
    if len(word) < 3 or word in _INVARIANT:
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]
    word = re.sub("(^|[aeiouy])y", r"\1Y", word)
    prefix = _FIXED_PREFIX.match(word)
    r1 = prefix.end() if prefix else _region_after(word, 0)
    r2 = _region_after(word, r1)

    word = _strip_plural_suffix(word)
    if word in _INVARIANT_AFTER_STEP_1A:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_tense_suffix(word, r1))
    word = _replace_suffix(word, _STEP_2, r1)
    word = _replace_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4, r2)

    base = word[:-1]
    can_drop_e = len(base) >= r2 or (
        len(base) >= r1 and not _SHORT_SYLLABLE.search(base)
    )
    if (word.endswith("e") and can_drop_e) or (word.endswith("ll") and len(base) >= r2):
        word = base
    return word.replace("Y", "y")


def _fold_letter(letter: str) -> str:
    if letter in _ASCII_REPLACEMENTS:
        return _ASCII_REPLACEMENTS[letter]
    name = unicodedata.name(letter, "")
    if "LATIN" not in name:
        return letter
    decomposed = (
        unicodedata.normalize("NFKD", letter).encode("ascii", "ignore").decode()
    )
    name_match = _LATIN_NAME.fullmatch(name)
    return decomposed or (name_match[1].lower() if name_match else letter)


def fold_to_ascii(word: str) -> str:
    """Convert Latin letters to their ASCII equivalents, leaving other scripts unchanged."""
    return word if word.isascii() else "".join(map(_fold_letter, word))
