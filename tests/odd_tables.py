"""Small input tables of edge-case values. All data is synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

NBSP = "\N{NO-BREAK SPACE}"
THIN = "\N{THIN SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
BLANKS = [None, "", " ", f"{NBSP}\t"]

STATES = ["north"] * 4 + [
    "south",
    "south",
    "east",
    "North",
    "",
    "_odd/one: 100% é+~*",
    "007",
]
TITLES = [
    *BLANKS,
    *["Salt Road"] * 12,
    *(
        "salt  road",
        f"{NBSP}SALT{THIN}ROAD\n",
        "Salt Roads",
        "Salt Toads",
        "Malt Toads",
        "Road Salt",
        "The Salt Road",
    ),
    *(
        "Salt Road 1",
        "Salt Road 2",
        "Salt Roads 2",
        "Salt",
        "Silt",
        "X",
        " X ",
        "🕯",
        "🕯🕯",
        "ｚ",
        "Écrit",
        "ÉCRIT",
    ),
    *(
        "The Ember Series: One",
        "the ember  series: one",
        "The Ember Series: Two: More",
        "Series: One",
        "A Series:",
    ),
    *(
        "Harbor Digest, June 2018",
        "Harbor Digest May/June 2019",
        "Harbor Digest #4",
        "#4",
        "Mayday May",
        "A-B",
    ),
    *(
        'Say "Salt',
        "“Salt” Road”",
        "Salt Road by Nora Quill",
        "Salt Road;",
        "back\\slash\\",
        "NA",
        "a\r\nb\rc",
    ),
    "long " * 600,
]
AUTHORS = [
    *BLANKS * 2,
    *("Nora Quill", "nora  quill", "NORA QUILL", "Quill, Nora"),
    *("Nora Quill and Ivo Penn", "Ivo Penn&Ada Rook;Ada Rook"),
    *(
        "Lone Hand",
        "; &",
        "and",
        "Ed and and Al",
        '"Ivo Penn"',
        "Ivo Penn, Published 2011",
        "Maya Quill",
        "Penn, Jr.,",
    ),
]
DATES = [
    *BLANKS,
    "2019",
    "2021",
    "1999",
    "2100",
    "2019-03-07",
    "2020-02-29",
    "2021-02-29",
    "2024-12-31",
    "2925-01-01",
]
DATES += ["0000-01-01", "2021-2-3", " 2019", "2019\n", "3/7/2021", "٢٠١٩", "N/A"]
REVIEW_DATES = [
    *DATES,
    "03/07/2019",
    "13/5/2020",
    "3.8.2019",
    "march  9, 2019",
    "MAY 31, 2020",
]
REVIEW_DATES += ["June 31, 2020", "43831"]
TYPES = [
    *BLANKS,
    "book",
    "BOOK",
    "Magazine",
    " periodical",
    "newsletter",
    "unknown",
    "all",
]
REASONS = [
    *BLANKS,
    "Maps",
    "maps (p. 4); MAPS",
    "Nudity ; ;Weapons;",
    "(note)",
    "a (b (c) d) e",
]
REASONS += ["x (1; 2) y", "B1 - A\nB"]
DECISIONS = [
    *BLANKS,
    "Denied",
    f"{NBSP}REJECTED",
    "banned",
    "Approved",
    "allowed ",
    "overturned",
    "pending",
    "de nied",
]
ENTRIES = [
    *BLANKS,
    *(
        "Salt Road, by Nora Quill, published June 2011",
        "Salt Road, May/June 2011 reprint",
        "Lot 123456",
        "Lot 2011 \n",
    ),
    *(
        "Harbor No.14",
        "Harbor No. 14",
        "piano.4",
        "issues",
        "ISSUE_",
        "éissue",
        "𝐀issue",
        "Volume ٣\nthen #",
        "#٤",
    ),
    *("Dismay ٢٠١١", "6.3.2011\nmore", "Salt ,, 6/3/2011"),
    *("Knowledge", "nib", "NIB x", "ÉLAN (un)tied", "a+b", "it's \\d"),
]
KEYWORDS = [
    "Ledge",
    "LEDGE",
    "edge",
    "NIB ",
    "Élan",
    "(Un)",
    "a+b",
    "",
    "'s \\d",
    "never.seen",
]
LINES = [
    *[
        "",
        "• Salt Road, Ivo Penn, June 3,",
        "  wrapped",
        "wrapped,",
        "2011",
        "2024",
        "    o Volume, Penn",
    ]
    * 3,
    *(
        " \r",
        WIDE,
        "•",
        "• 2022",
        f"{NBSP}• X",
        "     • Deep",
        "     • o deeper",
        "oops",
        "on file",
        "o 2020",
        "1999",
    ),
    *(
        "• The Ember Series: Nora Quill",
        "• Frost SERIES by Ivo Penn\r",
        "• : series",
        "• Series, May 3 2011",
        "series",
    ),
    *("\to\tTab", "  o ", "  o", "• Miniseries", "• Ledge Digest, June 2018", "Page 3"),
]


def random_pages(rng, n_docs):
    """Generate short pages for each document, including page number gaps, duplicate rows and null text."""
    pages = []
    for doc_id in range(n_docs):
        for page_no in rng.sample(range(-1, 14), rng.randint(1, 12)):
            text = (
                None
                if rng.random() < 0.05
                else "\n".join(rng.choices(LINES, k=rng.choice([1, 1, 2, 5])))
            )
            pages += [(doc_id, page_no, text)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(pages)
    return pages


def edge_case_tables():
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp():
        return datetime(2024, 1, 30, tzinfo=UTC) + timedelta(
            hours=11 * rng.randrange(8)
        )

    def random_record_fields():
        return (
            choice(TITLES),
            choice(AUTHORS),
            choice(DATES),
            choice(TYPES),
            choice(REASONS),
        )

    def random_review_fields():
        return (
            choice(TITLES),
            choice(AUTHORS),
            choice(REVIEW_DATES),
            choice(TYPES),
            choice(DECISIONS),
            choice(REASONS),
        )

    operations = ["upsert", "upsert", "delete", "comment", "DELETE"]
    corrections = [
        (
            n,
            rng.randrange(-5, 20),
            choice(operations),
            choice(STATES),
            *random_record_fields(),
            random_timestamp(),
        )
        for n in range(80)
    ]
    reviews = [
        (n % 7, n, choice(STATES), *random_review_fields(), random_timestamp())
        for n in range(600)
    ]
    submitted = [
        (
            n,
            n % 25,
            choice([None, *range(9)]),
            choice(STATES),
            *random_record_fields(),
            random_timestamp(),
        )
        for n in range(600)
    ]
    # Add a title that is listed by only one state and allowed by that state and two others.
    for n, state in enumerate(["north", "south", "south", "east"], 600):
        submitted.append(
            (
                n,
                n % 2,
                n,
                "north",
                "Only Here",
                None,
                None,
                None,
                None,
                random_timestamp(),
            )
        )
        reviews.append(
            (
                1,
                n,
                state,
                "only here",
                None,
                None,
                None,
                "allowed",
                None,
                random_timestamp(),
            )
        )
    # Add exact and partial duplicates of one document.
    original_records = [record for record in submitted if record[1] == 7]
    for doc_id in range(25, 29):
        submitted += [
            (1000 * doc_id + n, doc_id, *record[2:])
            for n, record in enumerate(original_records[doc_id % 2 * 3 :])
        ]
    file_names = [
        "a b (1).txt",
        "A.TXT",
        "a.csv",
        "a.pdf",
        "txt",
        "a.txt.bak",
        "_a/b.txt",
        ".txt",
        "é" * 300 + ".txt",
    ]
    file_contents = [
        None,
        b"",
        b"\xff\xfe",
        BOM.encode(),
        f"{BOM}{BOM}• A\r\n\f\f  • Bb\f".encode(),
        b"plain",
    ]
    boundary_pages = [
        (900, 2**31 - 1, "end"),
        (900, -(2**31), "2020\n• Start"),
        (900, 70_000, "middle"),
        (901, 1, "Whole"),
    ]
    return {
        "prison_systems": [
            ("north", "North", "received", date(2024, 3, 1)),
            ("south", "South", "requested", date(2023, 1, 1)),
            ("west", "West", "received", None),
            ("far", "Far", None, None),
        ],
        "periodical_keywords": [(keyword,) for keyword in KEYWORDS],
        "deliveries": [
            (
                n,
                choice([None, 1, 1, 2, 3, 4]),
                choice(STATES),
                f"list{n}.csv",
                random_timestamp(),
            )
            for n in range(3, 30)
        ],
        "source_files": [
            (n - 5, choice(STATES), choice(file_names), choice(file_contents))
            for n in range(70)
        ],
        "list_pages": random_pages(rng, 40) + boundary_pages,
        "review_rows": reviews + rng.sample(reviews, 60),
        "submitted_records": submitted,
        "record_corrections": corrections + rng.sample(corrections, 15),
        "entry_texts": list(enumerate(ENTRIES * 2 + TITLES)),
        "entry_labels": [
            (n, choice(["book", "periodical", "Book"]), None, n % 4 == 0)
            for n in range(-4, 70, 2)
        ],
        "flagged_titles": [
            (
                n,
                choice([*TITLES, "road", "?!", "salt unheard"]),
                choice([None, None, "north", "", "far"]),
                None,
                random_timestamp(),
            )
            for n in range(120)
        ],
    }
