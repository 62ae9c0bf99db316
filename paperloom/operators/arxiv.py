"""Parse entries from arXiv Atom feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import text
from paperloom.functions.ids import article_id
from paperloom.functions.xml_paths import (
    XmlSelector,
    attribute,
    first,
    leading_text,
    whole_text,
)
from paperloom.operators.records import well_formed_records

SOURCE = "arxiv"
JOURNAL = "arXiv preprint"

# Maps known category codes to human-readable keywords.
CATEGORY_KEYWORDS = {
    "cs.LG": "machine learning",
    "cs.AI": "artificial intelligence",
    "cs.CL": "natural language processing",
    "cs.CV": "computer vision",
    "q-bio.GN": "genomics",
    "q-bio.BM": "biomolecules",
    "q-bio.NC": "neurons and cognition",
    "stat.ML": "statistical machine learning",
}

_CATEGORY_SELECTORS = {"categories": attribute("category", "term")}


def article_picks(whole_texts: bool = False) -> dict[str, XmlSelector]:
    """Return the XML selectors for ``article_fields``. By default, text is truncated at inline markup."""
    text_selector = whole_text if whole_texts else leading_text
    return {
        "ids": leading_text("id"),
        "titles": text_selector("title"),
        "summaries": text_selector("summary"),
        "published": leading_text("published"),
        "names": leading_text("author/name"),
        "dois": attribute("link[@title='doi']", "href"),
        **_CATEGORY_SELECTORS,
    }


def native_id(entry: Column) -> Column:
    """Extract the arXiv id from the entry URL, keeping the version as a suffix such as ``_v2``."""
    url = text.strip(first(entry["ids"]))
    versioned_id = F.replace(
        F.substring_index(url, "/abs/", -1), F.lit("v"), F.lit("_v")
    )
    return F.when(url.contains("/abs/"), versioned_id).otherwise(url)


def _category_columns(entry: Column) -> dict[str, Column]:
    categories = F.array_remove(entry["categories"], "")
    keywords = F.transform(
        categories, lambda code: text.translate_word(code, CATEGORY_KEYWORDS)
    )
    return {"arxiv_categories": categories, "keywords": F.array_compact(keywords)}


def article_fields(entry: Column) -> dict[str, Column]:
    """Map a parsed entry to article fields."""
    return {
        "id": article_id(SOURCE, native_id(entry)),
        "arxiv_id": native_id(entry),
        "title": text.clean(first(entry["titles"])),
        "abstract": text.clean(first(entry["summaries"])),
        "authors": F.array_remove(F.transform(entry["names"], text.strip), ""),
        "publication_date": F.substring(text.strip(first(entry["published"])), 1, 10),
        "doi": first(entry["dois"]),
        "journal": F.lit(JOURNAL),
        **_category_columns(entry),
    }


def category_keywords(polls: DataFrame) -> DataFrame:
    """Extract each entry's categories and map the known ones to keywords."""
    entries = well_formed_records(polls, SOURCE, _CATEGORY_SELECTORS)
    return entries.withColumns(_category_columns(F.col("parts"))).drop("parts")
