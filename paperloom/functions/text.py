"""Text cleaning and tokenisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the separators U+001C to U+001F.
_SPACES = r"\t-\r\x1c-\x1f\x85\p{Z}"
# ASCII control characters.
_CONTROLS = r"\x00-\x1f\x7f"
# Characters allowed in terms: letters and digits of any script.
_TERM_CHARACTERS = r"\p{L}\p{N}"


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, rf"\A[{_SPACES}]+|(?<![{_SPACES}])[{_SPACES}]+\z", "")


def clean(text: Column) -> Column:
    """Strip and collapse whitespace, then remove control characters; null becomes ``''``.

    Control characters are removed last, so one surrounded by spaces leaves a double space.
    """
    collapsed = F.trim(F.regexp_replace(or_empty(text), f"[{_SPACES}]+", " "))
    return F.regexp_replace(collapsed, f"[{_CONTROLS}]", "")


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~or_empty(text).rlike(f"[^{_SPACES}]")


def is_invisible(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace and control characters."""
    return ~or_empty(text).rlike(f"[^{_SPACES}{_CONTROLS}]")


def has_terms(text: Column) -> Column:
    return or_empty(text).rlike(f"[{_TERM_CHARACTERS}]")


def title_and_abstract() -> Column:
    """Concatenate the ``title`` and ``abstract`` columns with a space."""
    return F.concat_ws(" ", "title", "abstract")


def encoder_input(title: Column, abstract: Column) -> Column:
    """Format a cleaned title and abstract as the sentence pair that BERT-style encoders expect."""
    return F.concat(title, F.lit(" [SEP] "), abstract)


def _lowercase_words(text: Column, separator: str) -> Column:
    # Lowercase last because it can add a combining mark, which must not split a term.
    return F.lower(
        F.regexp_replace(or_empty(text), f"[^{_TERM_CHARACTERS}]+", separator)
    )


def terms(text: Column) -> Column:
    """Split the text into lowercase alphanumeric tokens, keeping order and duplicates."""
    return F.array_remove(F.split(_lowercase_words(text, " "), " "), "")


def trigrams(text: Column) -> Column:
    """Return distinct character trigrams, padding each term with two spaces before, one after."""
    padded = F.concat(F.lit("  "), _lowercase_words(text, "  "), F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit("(?=(  [^ ]|.[^ ].))."), 1)
    )


def normal_keyword(keyword: Column) -> Column:
    """Normalise a keyword for comparison by stripping whitespace and lowercasing."""
    return F.lower(strip(keyword))


def normalize_keywords(keywords: Column) -> Column:
    """Normalise and deduplicate a keyword list, dropping nulls and blanks."""
    normalized = F.array_compact(F.transform(keywords, normal_keyword))
    return F.array_distinct(F.array_remove(normalized, ""))


def translate_word(word: Column, dictionary: Mapping[str, str]) -> Column:
    """Look up the word in the dictionary by exact match. Return null if missing."""
    entries = F.map_from_arrays(
        F.lit(list(dictionary)), F.lit(list(dictionary.values()))
    )
    return F.try_element_at(entries, word)
