"""Small input tables for tests. All reviews, names and malformed lines are synthetic."""

import json
import random
from collections import namedtuple
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.types import ArrayType

from reviewlake.schemas import (
    BIGINT,
    RAW_AUTHORS,
    RAW_REVIEWS,
    REVIEW_CHANGES,
    STRING,
    make_schema,
)
from tests.support import make_arrow_table

BOOKS = make_schema(
    book_id=STRING,
    title=STRING,
    language_code=STRING,
    author_id=STRING,
    authors=ArrayType(STRING),
    author_name=STRING,
)
LINES = make_schema(line_id=BIGINT, file_name=STRING, raw_line=STRING)
SCHEMAS = {
    "reviews": RAW_REVIEWS,
    "books": BOOKS,
    "authors": RAW_AUTHORS,
    "review_changes": REVIEW_CHANGES,
    "bronze_reviews": LINES,
    "bronze_books": LINES,
    "bronze_authors": LINES,
}

# Daylight saving time starts a few hours after this in the test session's time zone.
FEED_START = datetime(2025, 3, 9, tzinfo=UTC)

Review = namedtuple(
    "Review",
    RAW_REVIEWS.names,
    defaults=["b1", "u1", "4", "long enough text", "0", "2020-01-01"],
)
Book = namedtuple("Book", BOOKS.names, defaults=[None] * 5)


def make_change(
    change_id: int,
    change_type: str,
    offset_minutes: float,
    review: Review,
    delay_minutes: float = 0,
) -> tuple:
    """Build a change feed row with an event time ``offset_minutes`` after ``FEED_START``."""
    changed_at = FEED_START + timedelta(minutes=offset_minutes)
    return (
        change_id,
        change_type,
        changed_at,
        changed_at + timedelta(minutes=delay_minutes),
        *review,
    )


def make_reviews_from_shelves(
    shelves: Iterable[tuple[object, Iterable[object]]],
) -> list[Review]:
    """Build one review per user and book from ``(user_id, book_ids)`` pairs."""
    return [
        Review(f"{user_id}-{book_id}", str(book_id), str(user_id))
        for user_id, book_ids in shelves
        for book_id in book_ids
    ]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


EDGE_AUTHORS = [
    ("a1", "Ada Reed"),
    ("a2", "  bo LIN "),
    ("a3", "Sam Poe"),
    ("a4", "Sam Poe"),
]
EDGE_BOOKS = [
    Book("b1", " the SEA ", "eng", "a1", ["a1", "a2"], "Ada Reed"),
    Book("b2", "Dunes", None, "a2", ["a2", "a2"], "bo LIN"),
    Book("b3", "Orphan", "", "a9", ["a9", None], "Sam Poe"),
    Book("b4", "Unlinked", "fre", None, [], None),
    Book("b5", "Unread", "spa", "a3", None, "ada reed"),
]
EDGE_REVIEWS = [
    Review(
        "r01",
        "b1",
        "u1",
        "5",
        "  A Fine  Long Read ",
        "3",
        "Tue Mar 05 23:30:00 -0800 2019",
    ),
    Review(
        "r01",
        "b1",
        "u1",
        "5",
        "  A Fine  Long Read ",
        "3",
        "Tue Mar 05 23:30:00 -0800 2019",
    ),
    Review("r02", "b1", "u2", "4.7", "0123456789", None, "2019-03-07"),
    Review("r03", "b2", "u1", "1", "line one\nline two", "-1", "junk"),
    Review("r03", "b2", "u1", "2", "a second version", "0", None),
    Review("r04", "b3", "u3", "3", "author is missing", "0", None),
    Review("r05", "b4", "u3", "3", "book has no link", "0", None),
    Review("r06", "b9", "u3", "3", "book is unknown", "0", None),
    Review("r07", "b2", "u4", "0", "invalid twin row", "0", None),
    Review("r07", "b2", "u4", "2", "the valid twin row", "x", None),
    Review(None),
    Review("r08", book_id=None),
    Review("r09", user_id=None),
    Review("r10", rating=None),
    Review("r11", rating="6"),
    Review("r12", rating="abc"),
    Review("r13", review_text=" 123456789 "),
    Review("r14", review_text="   "),
    Review("r15", review_text=None),
    Review("r16", "b2", "", "3", "empty user key", "1", None),
]

_EDGE_IDS = [None, "", " ", "01", " 1", "～", "\U0001f4da"]
_EDGE_RATINGS = [
    None,
    "",
    "0",
    "6",
    "4.7",
    " 4",
    "+4",
    "04",
    "3,5",
    "５",
    "4294967299",
    "4\n",
    "4.",
]
_EDGE_VOTES = [None, "", "-1", "3.0", ".5", "1,204", "2147483647", "2147483648"]
_EDGE_TEXTS = [
    None,
    "",
    "    ",
    " 123456789 ",
    "\t" * 10,
    "\U0001f60d" * 9,
    "\U0001f60d" * 10,
    " the same old text ",
]
_WORDS = [
    "Good",
    "dull",
    "ÉLAN",
    "книга",
    "本",
    "",
    "a\tb",
    "line\nbreak",
    "no\xa0break",
    'say "so"',
    "x" * 70,
]
_EDGE_DATES = [
    None,
    "",
    " ",
    "2019-02-30",
    "0000-00-00",
    "7/3/19",
    "Tue Ma",
    "1969-12-31T23:59:59Z",
    " 2024-01-01 ",
]
_DATES = [
    "2023-11-01",
    "2023-12-01",
    "2023-12-01T00:00:01Z",
    "2023-12-31T23:59:59Z",
    "Sun Dec 31 23:30:00 -0800 2023",
    "Mon Jan 1 00:30:00 +0100 2024",
    "2022-12-15",
    "2023-01-15",
]
_KNOWN_NAMES = ["Ada Reed", " Ada  Reed ", "Ada Réed", "Bo Lin", "X", "ÉVA ØST"]
_NAMES = [*_KNOWN_NAMES, "ada reed", "Ada Red", "Ada Reeds", "Bo Lim", "Y"]


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all seven tables from low-cardinality values, so nulls, duplicates, ties and conflicts co-occur."""
    rng = random.Random(seed)

    def pick(common_values: list, edge_values: list):
        return rng.choice(edge_values if rng.random() < 0.15 else common_values)

    def random_id(cardinality: int) -> str | None:
        return pick(
            [str(number) for number in range(cardinality)] + ["1"] * (cardinality // 2),
            _EDGE_IDS,
        )

    def random_review(id_cardinality: int) -> Review:
        return Review(
            random_id(id_cardinality),
            random_id(24),
            random_id(24),
            pick(list("12345"), _EDGE_RATINGS),
            pick(
                [
                    " ".join(rng.choices(_WORDS, k=rng.randint(2, 9))),
                    "the same old text",
                ],
                _EDGE_TEXTS,
            ),
            pick(["0", "0", "1", "2", "17"], _EDGE_VOTES),
            pick(_DATES, _EDGE_DATES),
        )

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def to_bronze_rows(name: str, records: list[dict]) -> list[tuple]:
        serialized = [
            json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in records
        ]
        empty_records = ["", " \t", "{}", "null"]
        lines = [
            pick(
                [line], [line[:-3], line + " x", f"[{line}]", line * 2, *empty_records]
            )
            for line in serialized
        ]
        return [
            (line_id, f"{name} {rng.randint(0, 3)}=%.json", line)
            for line_id, line in enumerate(lines)
        ]

    reviews = [random_review(900) for _ in range(900)]
    variants = [
        review._replace(n_votes=pick(["5"], [None]), rating=f"{review.rating}.5")
        for review in reviews[:60]
    ]
    reviews = add_duplicates(reviews + variants)
    books = add_duplicates(
        [
            Book(
                pick([str(rng.randrange(22))], _EDGE_IDS),
                pick(
                    ["the SEA-wall", " Dunes ", "dunes", "élan  (vital, #2)"],
                    [None, "", "  "],
                ),
                pick(["eng", "spa"], [None, "", "ENG", "Unknown"]),
                random_id(20),
                pick(
                    [[random_id(40) for _ in range(rng.randint(1, 3))]],
                    [None, [], [None]],
                ),
                pick(_NAMES, [None, "", " "]),
            )
            for _ in range(36)
        ]
    )
    author_ids = [pick([str(rng.randrange(18))], _EDGE_IDS) for _ in range(24)]
    authors = add_duplicates(
        [(author_id, pick(_KNOWN_NAMES, [None, "", " "])) for author_id in author_ids]
    )

    changes, latest = [], reviews[0]
    for change_id in rng.sample(range(400), 400):
        existing = rng.choice(reviews)
        latest = rng.choice(
            [
                random_review(60),
                existing,
                latest,
                latest._replace(rating=rng.choice("15")),
            ]
        )
        offset_minutes = rng.choice(
            [0, 30, 60, 90.001, 360, 1440, 1470, 1440.001, 3000]
        ) + rng.choice([0, 0, 29.5])
        change_type = pick(
            ["create", "edit", "edit", "create", "delete"], ["DELETE", "restore"]
        )
        changes.append(
            make_change(
                change_id,
                change_type,
                offset_minutes,
                latest,
                rng.choice([0, 60, 60.001, -5, 9000]),
            )
        )

    def to_book_record(book: Book) -> dict:
        entries = book.authors and [
            {"author_id": author, "role": "Editor"} if author else None
            for author in book.authors
        ]
        authors_field = pick([entries], ["someone", [1], {}])
        return {
            "book_id": book.book_id,
            "title": book.title,
            "authors": authors_field,
            "pages": 1.5,
        }

    def to_review_record(review: Review) -> dict:
        return review._asdict() | pick([{}], [{"rating": 4.5}, {"book_id": 1}])

    return {
        "reviews": reviews,
        "books": books,
        "authors": authors,
        "review_changes": add_duplicates(changes),
        "bronze_reviews": to_bronze_rows(
            "reviews", [to_review_record(review) for review in reviews]
        ),
        "bronze_books": to_bronze_rows(
            "books", [to_book_record(book) for book in books]
        ),
        "bronze_authors": to_bronze_rows(
            "authors",
            [{"name": name, "author_id": author_id} for author_id, name in authors],
        ),
    }
