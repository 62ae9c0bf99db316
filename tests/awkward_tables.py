"""Generate small test tables with edge cases, ties and hot keys.

All data is synthetic, including the malformed text, accounts and tokens.
"""

import json
import math
from random import Random

import numpy as np

from tests.helpers import NOW, hours_ago

ARTICLE_IDS = [f"a{i:03}" for i in range(180)]
USER_IDS = [f"u{i:02}" for i in range(70)]
HOT_ARTICLE = ARTICLE_IDS[7]
HOT_USER = USER_IDS[3]
CATEGORIES = ["cs.LG", "q-bio.GN", "cs.CV", "stat.ML"]
TOPIC_WORDS = [
    "learning learns networks Gradient neural training".split(),
    "genome GENOMES sequencing génome reads variants".split(),
    "image images pixels Straße vision cameras".split(),
    "bayesian priors sampling κ-means posterior 試料".split(),
]
COMMON_WORDS = "the of and study results 2024 generously 𝒳ray".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " 　\x1f",
    "\x01 \x02",
    "a \x00 b",
    "?!",
    " tab\tand\x85line\n ",
    "é" * 513,
]
EDGE_CASE_DATES = (
    "2024-02-29|2023-02-29|2024-02|2024|2022-01-01|2023-01-01|2020-01-01|2024-12-31|2025-01-01|"
    "1708387200000|12345|123456789012345|2024-2-3|2024-13|0000| 2024|2024\n|2024-Autumn-01|"
).split("|")
KEYWORDS = [
    "genomics",
    " Genomics\xa0",
    "machine learning",
    "Genome",
    "optics",
    "",
    " ",
    None,
]


def _maybe(random: Random, value, probability: float = 0.9):
    return value if random.random() < probability else None


def _random_list_or_none(random: Random, values: list, max_size: int) -> list | None:
    return _maybe(random, random.choices(values, k=random.randint(0, max_size)))


def _prose(random: Random, topic: int, num_words: int) -> str:
    return " ".join(random.choices(TOPIC_WORDS[topic] * 2 + COMMON_WORDS, k=num_words))


def _generate_articles(random: Random) -> list[dict]:
    rows = []
    for i, article_id in enumerate(
        [*ARTICLE_IDS, "", "x" * 256, "pubmed_3", "é", "𝒳", "￮"]
    ):
        topic = i % 4
        title = "Note from the editors" if i % 6 == 0 else _prose(random, topic, 5)
        rows.append(
            {
                "id": article_id,
                "source": random.choice(
                    ["pubmed", "arxiv"] * 8 + ["s2orc", "PubMed", "", None]
                ),
                "title": random.choice(EDGE_CASE_TEXTS) if i % 7 == 1 else title,
                "abstract": random.choice(
                    [*EDGE_CASE_TEXTS, *[_prose(random, topic, 25)] * 30]
                ),
                "authors": _random_list_or_none(
                    random, ["Doe A", "Roe B", "doe a", "", None], 4
                ),
                "keywords": _random_list_or_none(
                    random, KEYWORDS + TOPIC_WORDS[topic], 5
                ),
                "mesh_terms": _random_list_or_none(
                    random, ["Humans", "Yeasts", None], 3
                ),
                "publication_date": _maybe(random, random.choice(EDGE_CASE_DATES)),
                "journal": random.choice(
                    ["arXiv preprint"] * 4 + ["J Ex", "", None, "j" * 501]
                ),
                "doi": random.choice(["10.1/x", f"10.1/{i}", "", None]),
                "citations_count": random.choice([None, 0, 4, 5, 500, 501]),
                "reference_ids": _random_list_or_none(
                    random, [*ARTICLE_IDS, *[HOT_ARTICLE] * 90, None, "gone"], 4
                ),
                "pmid": random.choice([None, "", "hot", "hot", "9", f"p{i}"]),
                "arxiv_id": random.choice(
                    [None, None, "", "_v1", "9", "9_v2_v3", f"x{i}_v1"]
                ),
                "arxiv_categories": random.choice(
                    [[CATEGORIES[topic], "x"]] * 9 + [[], [None], None]
                ),
                "language": _maybe(random, "en"),
                "collected_at": _maybe(random, hours_ago(random.randrange(12) * 1464)),
                "processing_status": random.choice(
                    ["raw", "silver", "gold", "error", "Raw", None]
                ),
            }
        )
    for i, row in enumerate(random.sample(rows, 40)):
        row.update(pmid=f"chain{i // 2}", arxiv_id=f"chain{(i + 1) // 2}_v{i}")
    rows[20]["reference_ids"] = [ARTICLE_IDS[21], ARTICLE_IDS[20], ARTICLE_IDS[22]]
    rows[21]["reference_ids"] = [ARTICLE_IDS[20], ARTICLE_IDS[22]]
    return rows


def _generate_vector(seed: int, topic: int) -> list[float]:
    centroid = np.random.default_rng(topic).normal(size=768)
    return (
        np.round(4 * (centroid + np.random.default_rng(100 + seed).normal(size=768)))
        / 16
    ).tolist()


EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0] * 384,
    [0.0] * 768,
    *(
        [1.0] * 767 + [invalid_value]
        for invalid_value in (math.nan, math.inf, -math.inf, None)
    ),
]


def _generate_vectors(random: Random) -> list[dict]:
    rows = []
    for i, article_id in enumerate([*ARTICLE_IDS[:165], "unknown"]):
        for model, probability in (
            ("biobert", 1),
            ("scibert", 0.3),
            ("pubmedbert", 0.03),
        ):
            if random.random() < probability:
                vector = _generate_vector(0 if i % 4 == 0 else i, i % 4)
                rows.append(
                    {
                        "article_id": article_id,
                        "embedding_model": model,
                        "embedding": vector,
                        "computed_at": _maybe(
                            random, hours_ago(random.randrange(3)), 0.7
                        ),
                    }
                )
    for row, vector in zip(rows[30::9], EDGE_CASE_VECTORS):
        row["embedding"] = vector
    for article_id, value in (("plus", 3e38), ("minus", -3e38), ("faint", 1e-40)):
        rows.append(
            {
                "article_id": article_id,
                "embedding_model": "biobert",
                "embedding": [value] * 768,
            }
        )
    return rows


def _generate_queries() -> list[dict]:
    texts = [
        None,
        "",
        "the of",
        "LEARNING learning",
        "genome sequencing",
        "génome",
        "strasse",
    ]
    texts += [
        '"neural"-(networks)?',
        "genomcs",
        "試料",
        "𝒳ray",
        "note editors",
        "note editors",
    ]
    vectors = [
        *(_generate_vector(900 + i, i % 4) for i in range(7)),
        *EDGE_CASE_VECTORS,
    ]
    models = ["biobert", "scibert", "pubmedbert", None, "other", *["biobert"] * 10]
    return [
        {
            "query_id": i,
            "query_text": text,
            "embedding_model": model,
            "query_vector": vector,
        }
        for i, (text, model, vector) in enumerate(zip(texts, models, vectors))
    ]


def _generate_rating(random: Random, user_id: str, article_id: str) -> float:
    user_bias, item_bias = (
        Random(seed).choice([0, 0.5, 1.5]) for seed in (user_id, article_id)
    )
    return 1 + user_bias + item_bias + random.choice([0, 0.5, 1])


def _generate_interactions(random: Random) -> list[dict]:
    pairs = [(HOT_USER, article_id) for article_id in ARTICLE_IDS * 3]
    pairs += [(HOT_USER, f"only-hot-{i:02}") for i in range(70)]
    for user_id in USER_IDS[4:8]:
        pairs += [
            (user_id, article_id) for article_id in random.sample(ARTICLE_IDS, 85)
        ]
    for i, user_id in enumerate([*USER_IDS[8:60], "deleted"]):
        candidate_ids = ARTICLE_IDS[i % 4 :: 4] + [HOT_ARTICLE] * 20
        pairs += [
            (user_id, article_id)
            for article_id in random.choices(candidate_ids, k=random.randint(1, 30))
        ]
    actions = (
        ["read"] * 4
        + ["rating"] * 4
        + ["download", "bookmark", "skip", "Read", "read "]
    )
    rows = [
        {
            "user_id": user_id,
            "article_id": article_id,
            "action_type": random.choice(actions),
            "rating": _maybe(
                random, _generate_rating(random, user_id, article_id), 0.7
            ),
            "duration_seconds": random.choice([None, -1, 30]),
            "event_time": _maybe(random, hours_ago(12 * random.randrange(70))),
        }
        for user_id, article_id in pairs
    ]
    rows += [
        {"user_id": USER_IDS[0], "article_id": "plus", "action_type": "read"},
        {"user_id": USER_IDS[0], "article_id": "minus", "action_type": "read"},
        {"user_id": USER_IDS[1], "article_id": HOT_ARTICLE, "action_type": "skip"},
        {"user_id": USER_IDS[2], "article_id": HOT_ARTICLE, "action_type": "rating"},
        {"user_id": "", "article_id": "", "action_type": "read", "event_time": NOW},
    ]
    random.shuffle(rows)
    return [{"id": f"i{i}", **row} for i, row in enumerate(rows)]


def _generate_account_fields(random: Random, fill_rate: float) -> dict:
    return {
        "prenom": _maybe(
            random, random.choice(["Sam", "Kim", "", "p" * 256]), fill_rate
        ),
        "institution": _maybe(
            random, random.choice(["Uni", "i" * 500, "i" * 501]), fill_rate
        ),
        "domaines": _maybe(
            random, _random_list_or_none(random, KEYWORDS, 4), fill_rate
        ),
        "is_active": _maybe(random, random.random() < 0.8, fill_rate),
    }


def _generate_users(random: Random) -> list[dict]:
    return [
        {
            "id": user_id,
            "email": f"{user_id}@example.org",
            "nom": "Doe",
            "created_at": _maybe(random, hours_ago(900)),
            "updated_at": _maybe(random, hours_ago(800)),
            "last_login": _maybe(random, hours_ago(5)),
            **_generate_account_fields(random, 0.9),
        }
        for user_id in USER_IDS
    ]


def _generate_user_changes(random: Random) -> list[dict]:
    emails = [
        None,
        "u01@example.org",
        "U01@example.org",
        *(f"n{i}@example.org" for i in range(9)),
    ]
    user_ids_by_change_type = {
        "signup": ["u02", *(f"new{i}" for i in range(9))],
        "update": [*USER_IDS[:6], *[HOT_USER] * 6, "nobody"],
        "delete": [HOT_USER, "u09", "deleted", "nobody"],
    }
    rows = []
    for i in range(160):
        change_type = random.choice(
            ["signup"] * 5 + ["update"] * 4 + ["delete", "Delete"]
        )
        rows.append(
            {
                "change_id": i,
                "change_type": change_type,
                "user_id": random.choice(
                    user_ids_by_change_type.get(change_type, USER_IDS)
                ),
                "email": random.choice(emails),
                "nom": random.choice(["Roe", "Poe", "", "n" * 255, "n" * 256, None]),
                "changed_at": hours_ago(random.randrange(5)),
                **_generate_account_fields(random, 0.4),
            }
        )
    return random.sample(rows + rows[::4], 200)


def _generate_pubmed_record(random: Random) -> str:
    def make_element(tag: str, *texts: str | None) -> str:
        text = random.choice(texts)
        return "" if text is None else f"<{tag}>{text}</{tag}>" if text else f"<{tag}/>"

    def make_date(tag: str) -> str:
        year = make_element("Year", "2024", "2023", " ", "", None)
        month = make_element(
            "Month", "Feb", "Dec", "jan", "Autumn", "7", "11", "", None
        )
        return make_element(
            tag, *[year + month + make_element("Day", "5", "30", "", None)] * 3, None
        )

    def make_repeated(factory) -> str:
        return "".join(factory() for _ in range(random.randrange(4)))

    base_texts = [
        "Plain  text",
        "a &#127; b",
        "p &lt; 0.05 &amp; é",
        "Role of <i>X</i> in Y",
        "a<!--c-->b",
    ]
    text_variants = [
        *base_texts * 3,
        "<b>Bold</b> start",
        "<![CDATA[<raw>]]>",
        "&#127; &#127;",
        "\xa0",
        "",
        None,
    ]
    names = ["Doe", " Roe ", " ", "", None]
    return (
        random.choice(
            ["<PubmedArticle>", '<PubmedArticle\n Status="x" xmlns="urn:any">']
        )
        + make_element("PMID", *"123456789", "1", "1", "1", " 1.2/3\n", " ", "", None)
        + f"<Article><Journal>{make_date('PubDate')}{make_element('Title', 'J  Ex', ' ', '', None)}"
        + f"{make_element('ISOAbbreviation', 'J Abbr', None)}</Journal>{make_date('ArticleDate')}"
        + make_element("ArticleTitle", *text_variants)
        + f"<Abstract>{make_repeated(lambda: make_element('AbstractText', *text_variants))}</Abstract>"
        + make_repeated(
            lambda: make_element(
                "Author",
                make_element("LastName", *names) + make_element("ForeName", *names),
            )
        )
        + f"</Article><OtherAbstract>{make_element('AbstractText', 'Autre', None)}</OtherAbstract>"
        + make_repeated(lambda: make_element("Keyword", *names, "<i>k</i>"))
        + make_repeated(
            lambda: make_element("MeshHeading", make_element("DescriptorName", *names))
        )
        + '<ArticleId IdType="pubmed">1</ArticleId>'
        + random.choice(
            [
                "",
                '<ArticleId IdType="doi"> 10.1/a</ArticleId>',
                '<ArticleId IdType="doi"/>',
            ]
        )
        + make_element(
            "Cited",
            '<ArticleId IdType="doi">10.1/cited</ArticleId><PMID>77</PMID>',
            None,
        )
        + random.choice(
            ["</PubmedArticle>"] * 9 + ["</PubmedArticle >", "", " & </PubmedArticle>"]
        )
    )


def _generate_atom_entry(random: Random) -> str:
    urls = ["http://x/abs/2401.1v1"] * 3 + [
        " http://x/abs/solv-int/99v2 ",
        "http://x/abs/a/abs/bv",
    ]
    fragment_choices = [
        ["<entry>", '<entry xml:lang="en">'],
        [*(f"<id>{url}</id>" for url in [*urls, "v.1", "http://x/abs/", ""]), ""],
        ["<title> Folding\n at  scale</title>"] * 6
        + ["<title>\x7f \x7f</title>", "<title/>", ""],
        ["<summary> a \x7f b </summary>", "<summary>x<b>y</b></summary>", ""],
        [
            "<published> 2024-01-03T09:00:00Z</published>",
            "<published>2024</published>",
            "",
        ],
        ["<author><name> Sam Doe </name></author><author><name/></author>" * 2, ""],
        [
            '<link title="DOI" href="no"/><link title="doi" href="d1"/>'
            '<link title="doi" href="d2"/>',
            "",
        ],
        ['<arxiv:primary_category term="cs.AI"/>', ""],
        [
            '<category term="cs.LG"/><category term="cs.lg"/><category term=""/><category/>'
            * 2,
            "",
        ],
        ["</entry>"] * 9 + ["", "<open></entry>"],
    ]
    return "".join(map(random.choice, fragment_choices))


def _generate_polls(random: Random) -> list[dict]:
    search_responses = [
        *[
            '{"esearchresult": {"idlist": ["1", "2", null, "2", " 3", 4, "77", "404", "hot"]}}'
        ]
        * 6,
        '{"esearchresult": {"idlist": "1"}}',
        '{"esearchresult": {"idlist": ["1"',
        '{"esearchresult": {"idlist": ["1"]}} trailing',
        '[{"esearchresult": {"idlist": ["1"]}}]',
        None,
    ]
    polls = [
        ("pubmed", None),
        ("pubmed", "<html>Service unavailable</html>"),
        (
            "pubmed",
            "<PubmedArticle/><PubmedBookArticle><PMID>404</PMID></PubmedBookArticle>",
        ),
        ("arxiv", ""),
        ("PubMed", _generate_pubmed_record(random)),
        ("arxiv", _generate_pubmed_record(random)),
    ]
    for num_records in (60, 1, 0, 9, 9, 9, 9, 9, 9, 9):
        records = "".join(_generate_pubmed_record(random) for _ in range(num_records))
        document = (
            f'<?xml version="1.0"?><PubmedArticleSet>{records}</PubmedArticleSet>'
        )
        entries = "".join(_generate_atom_entry(random) for _ in range(num_records))
        polls += [
            ("pubmed", document * (2 if num_records == 1 else 1)),
            ("arxiv", f"<feed>{entries}</feed>"),
        ]
    return [
        {
            "poll_id": i,
            "run_id": i // 9,
            "source": source,
            "query_text": random.choice(["genomics", "Genomics", ""]),
            "fetched_at": hours_ago(random.choice([1, 2, 2.00001])),
            "search_json": search_responses[i % len(search_responses)],
            "body": body,
        }
        for i, (source, body) in enumerate(polls)
    ]


TIMESTAMP_STRINGS = [
    "2025-06-20T10:00:00",
    "2025-03-09T02:30:00.25",
    "2025-06-20T10:00:00.123456Z",
    "2025-06-20T10:00:00+05:30",
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    12,
    12.0,
    2**31,
    -3,
    5,
    True,
    "12",
    [],
    ["a", None],
    [1, "cs.LG"],
    {"id": "x"},
]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "12",
    '"text"',
    '[{"id": "a"}]',
    '{"id": "cut',
    '{"id": "a"} x',
    "{}{}",
]


def _fuzz_message(random: Random, message: dict) -> str:
    for key in random.sample(sorted(message), random.choice([0, 0, 1, 1, 2])):
        message[key] = random.choice(
            [*EDGE_CASE_VALUES, "2025-02-30T00:00:00", "2025-06-20", "z" * 256]
        )
        if random.random() < 0.25:
            del message[key]
    return json.dumps(
        message, ensure_ascii=random.random() < 0.5, indent=random.choice([None, 1])
    )


def _generate_messages(random: Random) -> list[dict]:
    def make_article() -> dict:
        topic = random.randrange(4)
        return {
            "id": random.choice(
                [*ARTICLE_IDS[:12], *(f"new{i}" for i in range(40)), *["hot"] * 25]
            ),
            "source": random.choice(
                ["pubmed", "arxiv", "s2orc", "manual"] * 3 + ["ARXIV"]
            ),
            "title": random.choice(
                [_prose(random, topic, 4)] * 9 + [" \x1c", "\x01", "the"]
            ),
            "abstract": _prose(random, topic, random.choice([0, 12, 12])),
            "authors": ["Doe A"],
            "references": ["a001"],
            "journal": "J Ex",
            "citations_count": 3,
            "pmid": "1",
            "publication_date": "2024-05",
            "arxiv_categories": [CATEGORIES[topic]],
            "collected_at": random.choice(TIMESTAMP_STRINGS),
            "processing_status": random.choice(["raw", "gold", "done"]),
            "venue": {"title": "Nested", "ID": 1},
            "TITLE": "Another key",
        }

    def make_interaction() -> dict:
        return {
            "id": random.choice(
                ["i1", "retry", "retry", *[f"m{random.randrange(200)}"] * 6]
            ),
            "user_id": random.choice([*USER_IDS[:6], *[HOT_USER] * 4, "nobody"]),
            "article_id": random.choice(ARTICLE_IDS),
            "action_type": random.choice(["read", "rating", "a" * 50]),
            "rating": random.choice([None, 1, 4.5, 5.0, 5.0, 0.5]),
            "duration_seconds": 30,
            "recommended_by": "hybrid",
            "timestamp": random.choice(TIMESTAMP_STRINGS),
            "client": {"timestamp": "nested}"},
        }

    messages = []
    for topic, factory in (
        ("articles.raw", make_article),
        ("users.interactions", make_interaction),
    ):
        payloads = [
            *(_fuzz_message(random, factory()) for _ in range(260)),
            *NON_OBJECT_PAYLOADS,
            " { }\n",
        ]
        messages += [(topic, payload) for payload in payloads + payloads[:15]]
    messages.append(("other", json.dumps(make_article())))
    random.shuffle(messages)
    return [
        {
            "message_id": i,
            "topic": topic,
            "batch_id": _maybe(random, i // 100),
            "msg_key": "ignored",
            "msg_value": payload,
            "sent_at": hours_ago(random.choice([-1, 3.00001, 168, 168.001, 400])),
        }
        for i, (topic, payload) in enumerate(messages)
    ]


def _generate_sessions(random: Random) -> list[dict]:
    return [
        {
            "id": f"s{i}",
            "user_id": random.choice([HOT_USER, "u09", "u10", "deleted"]),
            "token": f"made-up-{i}",
            "is_active": _maybe(random, random.random() < 0.8),
            "created_at": _maybe(random, hours_ago(9)),
            "expires_at": hours_ago(random.choice([-1, 0, 1])),
            "revoked_at": _maybe(random, hours_ago(-5), 0.2),
        }
        for i in range(50)
    ]


def _generate_recommendation_logs(random: Random) -> list[dict]:
    candidate_ids = [*ARTICLE_IDS[:40], *[HOT_ARTICLE] * 8, None]
    return [
        {
            "id": f"r{i}",
            "user_id": random.choice(
                [*USER_IDS[:16], *[HOT_USER] * 12, None, "deleted"]
            ),
            "results_ids": random.choices(
                candidate_ids, k=random.choice([0, 3, 10, 30])
            ),
            "algorithm": random.choice(["hybrid", "collaborative"]),
            "embedding_model": _maybe(random, "biobert", 0.5),
            "alpha_value": _maybe(random, 0.5, 0.5),
            "results_count": 10,
            "latency_ms": _maybe(
                random, random.choice([5, 2**31 - 1, random.randrange(900)])
            ),
            "logged_at": _maybe(random, hours_ago(12 * random.randrange(75))),
        }
        for i in range(300)
    ]


def _generate_job_logs(random: Random) -> list[dict]:
    return [
        {
            "spark_job_id": _maybe(
                random, random.choice(["hot", f"j{random.randrange(30)}"])
            ),
            "stage": random.choice(["bronze", "silver", "gold", "Gold", None]),
            "status": random.choice(
                ["running", "running", "success", "error", "ERROR", None]
            ),
            "logged_at": _maybe(
                random, hours_ago(random.choice([1, 1.01, 720, 720.01]))
            ),
        }
        for _ in range(300)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    terms = [
        ("Genomics ", "bio"),
        ("genomics", "bio"),
        ("genome", "bio"),
        ("genome", "Zoo"),
    ]
    terms += [
        (" ", "blank"),
        ("optics", "physics"),
        ("machine learning", "ai"),
        ("neural", "ai"),
    ]
    return {
        "polls": _generate_polls(random),
        "topic_messages": _generate_messages(random),
        "articles_raw": _generate_articles(random),
        "article_vectors": _generate_vectors(random),
        "app_users": _generate_users(random),
        "user_changes": _generate_user_changes(random),
        "interactions": _generate_interactions(random),
        "login_sessions": _generate_sessions(random),
        "recommendation_logs": _generate_recommendation_logs(random),
        "job_logs": _generate_job_logs(random),
        "search_queries": _generate_queries(),
        "domain_terms": [
            {"term": term, "domain": domain} for term, domain in terms * 2
        ],
    }
