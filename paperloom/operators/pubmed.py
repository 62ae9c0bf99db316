"""Parsers for PubMed responses: id searches and ``PubmedArticle`` records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions import json_values, text, xml_paths
from paperloom.functions.ids import article_id
from paperloom.functions.xml_paths import (
    XmlSelector,
    child_texts,
    first,
    leading_text,
    whole_text,
)
from paperloom.operators.partitioning import lookup
from paperloom.operators.records import well_formed_records
from paperloom.sources.scratch import materialize

SOURCE = "pubmed"

# Month names as they appear in a PubDate.
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

# XML selectors for the fields extracted from each record.
_ID_SELECTORS = {"pmids": leading_text(".//PMID")}
_TEXT_SELECTORS = {
    "titles": leading_text(".//ArticleTitle"),
    "sections": leading_text(".//AbstractText"),
}
_WHOLE_TEXT_SELECTORS = {
    "titles": whole_text(".//ArticleTitle"),
    "sections": whole_text(".//AbstractText"),
}
_MARKUP_SELECTORS = {
    "title_children": xml_paths.child_count(".//ArticleTitle"),
    "section_children": xml_paths.child_count(".//AbstractText"),
}
_JOURNAL_SELECTORS = {
    "journals": leading_text(".//Journal/Title"),
    "abbreviations": leading_text(".//ISOAbbreviation"),
}
_DATE_SELECTORS = {
    "issue_dates": child_texts(".//PubDate", "Year", "Month", "Day"),
    "online_dates": child_texts(".//ArticleDate", "Year", "Month", "Day"),
}
_DETAIL_SELECTORS = {
    "authors": child_texts(".//Author", "LastName", "ForeName"),
    "keywords": leading_text(".//Keyword"),
    "descriptors": leading_text(".//MeshHeading/DescriptorName"),
    "dois": leading_text(".//ArticleId[@IdType='doi']"),
}


def native_id(parts: Column) -> Column:
    """Return the record's first PMID; later ones belong to papers that it comments on."""
    return text.strip(first(parts["pmids"]))


def _texts(parts: Column) -> dict[str, Column]:
    sections = F.transform(F.array_remove(parts["sections"], ""), text.clean)
    return {
        "title": text.clean(first(parts["titles"])),
        "abstract": F.array_join(sections, " "),
    }


def _detail_columns(parts: Column) -> dict[str, Column]:
    def format_full_name(author: Column) -> Column:
        return text.strip(F.concat_ws(" ", author["LastName"], author["ForeName"]))

    def clean_values(values: Column) -> Column:
        return F.transform(F.array_remove(values, ""), text.strip)

    named_authors = F.filter(parts["authors"], lambda author: author["LastName"] != "")
    return {
        "authors": F.transform(named_authors, format_full_name),
        "keywords": clean_values(parts["keywords"]),
        "mesh_terms": clean_values(parts["descriptors"]),
        "doi": first(parts["dois"]),
    }


def _publication_date_struct(parts: Column) -> Column:
    """Return a struct of the unvalidated date string and the XML element it came from."""

    def pad_date_part(part: Column) -> Column:
        return F.coalesce(
            F.when(F.length(part) < 2, F.lpad(part, 2, "0")), part, F.lit("01")
        )

    def with_source(date: Column, element: str) -> Column:
        return F.struct(
            date.alias("publication_date"), F.lit(element).alias("date_source")
        )

    def format_date(date: Column, month: Column) -> Column:
        return F.concat_ws(
            "-", date["Year"], pad_date_part(month), pad_date_part(date["Day"])
        )

    issue_date = F.get(parts["issue_dates"], 0)
    online_date = F.get(parts["online_dates"], 0)
    month_numbers = {name: str(number) for number, name in enumerate(_MONTHS, start=1)}
    issue_month = F.coalesce(
        text.translate_word(issue_date["Month"], month_numbers), issue_date["Month"]
    )
    return (
        F.when(
            issue_date["Year"] != "",
            with_source(format_date(issue_date, issue_month), "PubDate"),
        )
        .when(
            online_date["Year"] != "",
            with_source(format_date(online_date, online_date["Month"]), "ArticleDate"),
        )
        .otherwise(with_source(F.lit(""), "none"))
    )


def article_picks(whole_texts: bool = False) -> dict[str, XmlSelector]:
    """Return selectors for ``article_fields``. By default, text stops at markup such as ``<i>``."""
    text_selectors = _WHOLE_TEXT_SELECTORS if whole_texts else _TEXT_SELECTORS
    return {
        **_ID_SELECTORS,
        **text_selectors,
        **_JOURNAL_SELECTORS,
        **_DATE_SELECTORS,
        **_DETAIL_SELECTORS,
    }


def article_fields(parts: Column) -> dict[str, Column]:
    """Return the article columns derived from a parsed record."""
    journal = F.nullif(first(parts["journals"]), F.lit(""))
    return {
        "id": article_id(SOURCE, native_id(parts)),
        "pmid": native_id(parts),
        "journal": text.clean(F.coalesce(journal, first(parts["abbreviations"]))),
        "publication_date": _publication_date_struct(parts)["publication_date"],
        **_texts(parts),
        **_detail_columns(parts),
    }


def publication_dates(polls: DataFrame) -> DataFrame:
    """Return each record's journal issue date, falling back to its online publication date."""
    dates_df = well_formed_records(polls, SOURCE, _DATE_SELECTORS).withColumn(
        "date", _publication_date_struct(F.col("parts"))
    )
    return dates_df.select("poll_id", "record_no", "date.*")


def extract_details(polls: DataFrame) -> DataFrame:
    """Extract each record's authors, keywords, MeSH terms and first DOI."""
    records = well_formed_records(polls, SOURCE, _DETAIL_SELECTORS)
    return records.withColumns(_detail_columns(F.col("parts"))).drop("parts")


def texts_with_markup(polls: DataFrame) -> DataFrame:
    """Extract titles and abstracts, including text in inline markup, with a ``has_markup`` flag."""
    parts = F.col("parts")
    child_counts = F.concat(
        F.slice(parts["title_children"], 1, 1), parts["section_children"]
    )
    columns = {
        **_texts(parts),
        "has_markup": F.exists(child_counts, lambda count: count > 0),
    }
    records = well_formed_records(
        polls, SOURCE, {**_WHOLE_TEXT_SELECTORS, **_MARKUP_SELECTORS}
    )
    return records.withColumns(columns).drop("parts")


def search_result_ids(polls: DataFrame) -> DataFrame:
    """Return the PMIDs from each poll's search response, ranked in PubMed's relevance order."""
    response = json_values.parse(F.col("search_json"))
    ids = F.try_variant_get(response, "$.esearchresult.idlist", "array<string>")
    return (
        polls.filter(F.col("source") == SOURCE)
        .select("poll_id", "query_text", F.posexplode(ids).alias("index", "pmid"))
        .filter(F.col("pmid").isNotNull())
        .select("poll_id", (F.col("index") + 1).alias("rank"), "query_text", "pmid")
    )


def resolve_ids(polls: DataFrame, archive: DataFrame) -> DataFrame:
    """Count records per poll and requested PMID, and flag PMIDs seen in any poll or the archive."""
    received = (
        well_formed_records(polls, SOURCE, _ID_SELECTORS)
        .filter(F.size("parts.pmids") > 0)
        .select("poll_id", native_id(F.col("parts")).alias("pmid"))
        .withColumn("requested", F.lit(False))
    )
    requested = search_result_ids(polls).select(
        "poll_id", "pmid", F.lit(True).alias("requested")
    )
    poll_counts = materialize(
        received.unionByName(requested)
        .groupBy("poll_id", "pmid")
        .agg(
            F.max("requested").alias("requested"),
            F.count_if(~F.col("requested")).alias("records"),
        )
    )
    landed_ids = poll_counts.filter(F.col("records") > 0).select(
        "pmid", F.lit(True).alias("found")
    )
    archived_ids = archive.filter(F.col("source") == SOURCE).select(
        "pmid", F.lit(True).alias("archived")
    )
    id_status = (
        landed_ids.unionByName(archived_ids, allowMissingColumns=True)
        .groupBy("pmid")
        .agg(F.max("found").alias("found"), F.max("archived").alias("archived"))
    )
    return (
        lookup(poll_counts.filter("requested"), id_status, ["pmid"], "left")
        .fillna({"found": False, "archived": False})
        .select("poll_id", "pmid", "records", "found", "archived")
    )
