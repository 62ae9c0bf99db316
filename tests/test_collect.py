"""Tests for ingesting raw API responses, checked against a DOM-based reference parser."""

import json
import re
from collections import Counter
from xml.dom.expatbuilder import parseString
from xml.parsers.expat import ExpatError

import pytest

from paperloom import schemas
from paperloom.operators import articles
from paperloom.plans import collect
from tests.brute_force import clean, parse_date
from tests.helpers import (
    NOW,
    Tables,
    assert_same_rows,
    assert_matches_sql,
    group_rows,
    only,
    collect_rows,
    stopped_before_writing,
)

# Expected keyword for each arXiv category, defined independently of the library's mapping.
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

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def children(node, name=None):
    elements = [
        child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
    ]
    return [child for child in elements if name in (None, child.tagName)]


def extract_text(node, whole=False):
    text = ""
    for child in node.childNodes:
        if child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
            text += child.data
        elif child.nodeType == child.ELEMENT_NODE:
            if not whole:
                break
            text += extract_text(child, whole)
    return text


def first_text(nodes, default="", whole=False):
    return extract_text(nodes[0], whole) if nodes else default


def parse_pubmed_date(find):
    for element in ("PubDate", "ArticleDate"):
        for node in find(element)[:1]:
            month, day = (
                first_text(children(node, part), "01") for part in ("Month", "Day")
            )
            if element == "PubDate" and month in MONTHS:
                month = str(MONTHS.index(month) + 1)
            if year := first_text(children(node, "Year")):
                return {
                    "publication_date": f"{year}-{month:0>2}-{day:0>2}",
                    "date_source": element,
                }
    return {"publication_date": "", "date_source": "none"}


def parse_pubmed_record(root, whole):
    find = root.getElementsByTagName

    def find_with_parent(parent, name):
        return [node for node in find(name) if node.parentNode.tagName == parent]

    def extract_texts(nodes, normalize, whole=False):
        return [
            normalize(text) for node in nodes if (text := extract_text(node, whole))
        ]

    pmid = first_text(find("PMID")).strip()
    names = [
        [first_text(children(a, n)) for n in ("LastName", "ForeName")]
        for a in find("Author")
    ]
    return {
        "native_id": pmid,
        "pmid": pmid,
        "title": clean(first_text(find("ArticleTitle"), whole=whole)),
        "abstract": " ".join(extract_texts(find("AbstractText"), clean, whole)),
        "has_markup": any(
            map(children, find("ArticleTitle")[:1] + find("AbstractText"))
        ),
        "journal": clean(
            first_text(find_with_parent("Journal", "Title"))
            or first_text(find("ISOAbbreviation"))
        ),
        "authors": [" ".join(name).strip() for name in names if name[0]],
        "keywords": extract_texts(find("Keyword"), str.strip),
        "mesh_terms": extract_texts(
            find_with_parent("MeshHeading", "DescriptorName"), str.strip
        ),
        "doi": first_text(
            [n for n in find("ArticleId") if n.getAttribute("IdType") == "doi"]
        ),
        **parse_pubmed_date(find),
    }


def parse_atom_entry(root):
    def get_text(name):
        return first_text(children(root, name)).strip()

    _, separator, suffix = get_text("id").rpartition("/abs/")
    native_id = suffix.replace("v", "_v") if separator else suffix
    codes = [
        code
        for node in children(root, "category")
        if (code := node.getAttribute("term"))
    ]
    links = [
        node for node in children(root, "link") if node.getAttribute("title") == "doi"
    ]
    names = (
        first_text(children(author, "name")).strip()
        for author in children(root, "author")
    )
    return {
        "native_id": native_id,
        "arxiv_id": native_id,
        "title": clean(get_text("title")),
        "abstract": clean(get_text("summary")),
        "journal": "arXiv preprint",
        "authors": list(filter(None, names)),
        "publication_date": get_text("published")[:10],
        "doi": links[0].getAttribute("href") if links else "",
        "arxiv_categories": codes,
        "keywords": list(filter(None, map(CATEGORY_KEYWORDS.get, codes))),
    }


def parse_record(source, tag, fragment, whole):
    match = re.match(rf"<{tag}/>|.*?</{tag}\s*>", fragment, re.DOTALL)
    try:
        root = parseString(match[0] if match else "", namespaces=False).documentElement
    except ExpatError:
        return {"reason": "malformed"}
    fields = (
        parse_pubmed_record(root, whole)
        if source == "pubmed"
        else parse_atom_entry(root)
    )
    required = {"no_id": fields["native_id"], "no_title": fields["title"]}
    required["blank_title"] = fields["title"].strip()
    return {
        **dict.fromkeys(articles.FIELDS),
        **articles.DEFAULTS,
        **fields,
        "id": f"{source}_{re.sub('[./]', '_', fields['native_id'])}",
        "reason": next(
            (reason for reason, value in required.items() if not value), None
        ),
    }


def records(tables, *sources, whole=False):
    """Parse every record in the poll responses and attach its poll metadata."""
    tags = {"pubmed": "PubmedArticle", "arxiv": "entry"}
    return [
        {
            **parse_record(poll["source"], tag, fragment, whole),
            **poll,
            "record_no": record_no,
            "collected_at": poll["fetched_at"],
        }
        for poll in tables.rows("polls")
        if poll["source"] in (sources or tags) and (tag := tags[poll["source"]])
        for record_no, fragment in enumerate(
            re.split(rf"(?=<{tag}\b)", poll["body"] or "")
        )
        if record_no
    ]


def filter_valid(rows):
    return [row for row in rows if row["reason"] is None]


def assert_columns_match(df, expected):
    assert_same_rows(collect_rows(df), only(expected, *df.columns))


@pytest.mark.parametrize(
    ("job", "source"),
    [(collect.collect_pubmed, "pubmed"), (collect.collect_arxiv, "arxiv")],
)
def test_every_record_is_published_or_quarantined(spark, data, out, job, source):
    expected = records(data, source)
    assert_columns_match(job(spark, data.path, out), filter_valid(expected))

    published = group_rows(
        data.stored(spark, out, schemas.PUBLISHED_ARTICLES), "origin_id", "record_no"
    )
    assert len(published) == len(filter_valid(expected))
    for row in filter_valid(expected):
        [message] = published[row["poll_id"], row["record_no"]]
        article = {key: row[name] for name, key in articles.MESSAGE_KEYS.items()}
        article["collected_at"] = f"{row['fetched_at']:%Y-%m-%dT%H:%M:%S.%f}"
        assert message["key"] == row["id"]
        assert json.loads(message["value"]) == article
        assert "\\u00e9" not in message["value"].lower()
    quarantined = data.stored(spark, out, schemas.QUARANTINED_RECORDS)
    assert len(quarantined) == len(expected) - len(published)
    assert all(row["reason"] and row["xml"] for row in quarantined)


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (collect.pubmed_dates, "pubmed"),
        (collect.pubmed_details, "pubmed"),
        (collect.pubmed_markup_text, "pubmed"),
        (collect.category_keywords, "arxiv"),
    ],
)
def test_extracts_fields_from_well_formed_records(spark, data, job, source):
    expected = records(data, source, whole=job is collect.pubmed_markup_text)
    assert_columns_match(
        job(spark, data.path), [row for row in expected if row["reason"] != "malformed"]
    )


def test_unified_articles(spark, data):
    assert_columns_match(
        collect.unified_articles(spark, data.path), filter_valid(records(data))
    )


def test_parser_rejects(spark, data):
    expected = [row for row in records(data) if row["reason"]]
    assert_columns_match(collect.parser_rejects(spark, data.path), expected)


def test_search_id_lists(spark, data):
    assert_matches_sql(collect.search_id_lists, spark, data)


def test_fetch_by_ids(spark, data):
    record_counts = Counter(
        (row["poll_id"], row.get("pmid")) for row in records(data, "pubmed")
    )
    fetched_pmids = {pmid for _, pmid in record_counts}
    archived_pmids = {
        row["pmid"] for row in data.rows("articles_raw") if row["source"] == "pubmed"
    }
    expected = [
        {
            "poll_id": poll_id,
            "pmid": pmid,
            "records": record_counts[poll_id, pmid],
            "found": pmid in fetched_pmids,
            "archived": pmid in archived_pmids,
        }
        for poll_id, pmid in group_rows(
            data.expected(collect.search_id_lists), "poll_id", "pmid"
        )
    ]
    assert_columns_match(collect.fetch_by_ids(spark, data.path), expected)


def test_collection_cycle(spark, data):
    polls = data.rows("polls")
    records_by_poll = group_rows(records(data), "poll_id")

    def aggregate_polls(level, run_id, query_text, poll_group):
        reason_counts = Counter(
            r["reason"]
            for poll in poll_group
            for r in records_by_poll.get(poll["poll_id"], [])
        )
        fetch_times = [poll["fetched_at"] for poll in poll_group]
        return {
            "level": level,
            "run_id": run_id,
            "query_text": query_text,
            "polls": len(poll_group),
            "collected": reason_counts[None] + reason_counts["blank_title"],
            "sent": reason_counts[None],
            "failed": 0,
            "skipped": reason_counts["blank_title"],
            "start_time": min(fetch_times, default=None),
            "end_time": max(fetch_times, default=None),
        }

    expected = [
        aggregate_polls("all", None, None, polls),
        *(
            aggregate_polls("run", run_id, None, group)
            for run_id, group in group_rows(polls, "run_id").items()
        ),
        *(
            aggregate_polls("query", *key, group)
            for key, group in group_rows(polls, "run_id", "query_text").items()
        ),
    ]
    assert_columns_match(collect.collection_cycle(spark, data.path), expected)


def new_silver_rows(tables):
    archived_ids = {row["id"] for row in tables.rows("articles_raw")}
    rows = []
    for article_id, copies in group_rows(filter_valid(records(tables)), "id").items():
        if article_id not in archived_ids:
            earliest = min(
                copies,
                key=lambda row: (row["fetched_at"], row["poll_id"], row["record_no"]),
            )
            combined = f"{clean(earliest['title'])} [SEP] {clean(earliest['abstract'])}"
            parsed = {"publication_date": parse_date(earliest["publication_date"])}
            rows.append(
                {**earliest, **parsed, "copies": len(copies), "text_combined": combined}
            )
    return rows


def test_polls_to_silver(spark, data):
    assert_columns_match(
        collect.polls_to_silver(spark, data.path), new_silver_rows(data)
    )


def test_polls_to_silver_resumes_without_duplicates(spark, awkward, out):
    expected = new_silver_rows(awkward)
    with stopped_before_writing(schemas.ARTICLES_RAW):
        collect.polls_to_silver(spark, awkward.path, out)
    assert_columns_match(collect.polls_to_silver(spark, awkward.path, out), expected)
    assert collect.polls_to_silver(spark, awkward.path, out).isEmpty()

    def count_rows(spec):
        return len(awkward.stored(spark, out, spec))

    assert count_rows(schemas.PUBLISHED_ARTICLES) == len(filter_valid(records(awkward)))
    assert count_rows(schemas.ARTICLES_SILVER) == len(expected)
    assert count_rows(schemas.ARTICLES_RAW) == len(awkward.rows("articles_raw")) + len(
        expected
    )
    log_counts = Counter(
        (row["stage"], row["status"])
        for row in awkward.stored(spark, out, schemas.JOB_LOGS)
        if (row["spark_job_id"] or "").startswith("job-")
    )
    assert log_counts[("bronze", "success")] == log_counts[("silver", "running")] == 3
    assert (log_counts[("silver", "error")], log_counts[("silver", "success")]) == (
        1,
        2,
    )


def test_oversized_article_is_valid_but_not_published(spark, tmp_path, out):
    template = (
        "<PubmedArticle><PMID>{}</PMID><ArticleTitle>{}</ArticleTitle></PubmedArticle>"
    )
    body = template.format(1, "Role of <i>ABC1</i> in yeast") + template.format(
        2, "試" * 3_500_000
    )
    poll = {
        "poll_id": 1,
        "run_id": 1,
        "source": "pubmed",
        "fetched_at": NOW,
        "body": body,
    }
    tables = Tables.create(tmp_path / "data", polls=[poll])

    assert (
        collect.collect_pubmed(spark, tables.path, out, whole_texts=True).count() == 2
    )

    counts = {"sender": "pubmed", "collected": 2, "sent": 1, "failed": 1, "skipped": 0}
    assert tables.stored(spark, out, schemas.DELIVERY_REPORTS) == [counts]
    [message] = tables.stored(spark, out, schemas.PUBLISHED_ARTICLES)
    assert json.loads(message["value"])["title"] == "Role of ABC1 in yeast"
    [quarantined] = tables.stored(spark, out, schemas.QUARANTINED_RECORDS)
    assert (quarantined["record_no"], quarantined["reason"]) == (2, "too_large")
