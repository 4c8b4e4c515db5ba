"""Small input tables with key skew (about a third of the rows share one key), nulls, duplicates and malformed values.

All titles, names and corrupt lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelkin.plans.inputs import DEFAULT_SEEDS
from reelkin.schemas import TABLE_SCHEMAS
from reelkin.sources.files import to_struct_type

SKEWED_TITLE = DEFAULT_SEEDS[0]
TITLES = [
    *DEFAULT_SEEDS,
    *(f"The Tide {n}" for n in range(24)),
    *(
        "",
        " ",
        "the tide 1",
        "The-Tide 2!",
        'Say "No", Twice',
        "Été",
        "Été",
        "夜の橋",
        "＊ Star",
        "🎬 War",
        "a\\b",
    ),
]
PEOPLE = [
    "Ann Lee",
    "ann lee",
    "Bo Kim",
    "Cy Oh",
    "Di Fox",
    "Zoë Ray",
    "李安",
    " ",
    "",
    None,
    *(f"Extra {n}" for n in range(40)),
]
TAGS = ["Drama", "Drama", "drama", "War", "Sci-Fi", "Road\tTrip", "Ann Lee", "", None]
PATTERNS = [
    "the",
    "",
    None,
    "tide 1",
    "^the .*2$",
    "(war|star)",
    "ÉTÉ",
    "夜",
    "[tide",
    "*",
    "a\\\\b",
    "nothing",
    "^.{1,3}$",
]

# One hour before the daylight saving transition in New York, when clocks skip from 02:00 to 03:00.
START_TIME = datetime(2025, 3, 9, 1)


def generate_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def random_title() -> str:
        return SKEWED_TITLE if rng.random() < 0.33 else rng.choice(TITLES)

    def random_list(pool: list, max_size: int) -> list:
        return rng.choices(pool, k=rng.randint(0, max_size))

    def to_dirty_json_array(entries: list[dict]) -> str | None:
        text = json.dumps(
            [maybe_null(entry) for entry in entries],
            indent=rng.choice([None, 1]),
            ensure_ascii=rng.random() < 0.5,
        )
        return rng.choice(
            [
                None,
                "",
                text[:-1],
                json.dumps(entries[0] if entries else {}),
                *[text] * 12,
            ]
        )

    def random_tags() -> str | None:
        return to_dirty_json_array(
            [
                {"id": rng.choice([7, "seven"]), "name": name}
                for name in random_list(TAGS, 4)
            ]
        )

    def make_details() -> tuple:
        return (
            maybe_null(" Tag,\n line "),
            random_tags(),
            random_tags(),
            maybe_null('A "plot"\\'),
            maybe_null(date(rng.randint(1950, 2020), 1, 1)),
            90,
            6.5,
            None,
        )

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(
            minutes=5 * rng.randrange(60), microseconds=rng.choice([0, 0, 1])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=5) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def to_dirty_json_line(record: dict) -> str | None:
        text = json.dumps(record)
        return rng.choice(
            [None, " ", "[]", text[:-2], text + text, f"[{text}]", *[text] * 60]
        )

    def make_credit(film_id: int) -> tuple:
        cast = [
            {"id": 1, "name": name, "order": 3, "job": "Lead"}
            for name in random_list(PEOPLE, 5)
        ]
        crew = [
            {
                "job": rng.choice(["Director", "Director", "director", None]),
                "name": name,
            }
            for name in random_list(PEOPLE[:10], 3)
        ]
        return (
            film_id,
            maybe_null(random_title()),
            to_dirty_json_array(cast),
            to_dirty_json_array(crew),
        )

    def make_listing(n: int) -> tuple:
        film_id = maybe_null(rng.choice([3, rng.randrange(70), rng.randrange(70)]))
        return (
            n,
            film_id,
            maybe_null(random_title()),
            *make_details(),
            START_TIME + timedelta(n % 3),
            START_TIME + timedelta(rng.randrange(30)),
        )

    def make_doc(n: int) -> tuple:
        cast = maybe_null(random_list(PEOPLE, 7))
        directors = maybe_null(random_list(PEOPLE, 2))
        return (
            f"{n:024x}",
            maybe_null(random_title()),
            maybe_null(random_list(TAGS, 3)),
            maybe_null("A war\nof tides."),
            cast,
            directors,
            maybe_null("p.jpg"),
            1999,
        )

    def make_doc_line(n: int) -> tuple:
        oid = rng.choice([{"$oid": "ab"}, {"$oid": "cd"}, {"$oid": 5}, "ab", None])
        return (
            n,
            "docs.jsonl",
            to_dirty_json_line(
                {
                    "title": rng.choice([random_title(), 1917]),
                    "_id": oid,
                    "genres": rng.choice(["War", random_list(TAGS, 3)]),
                }
            ),
        )

    def make_pair_line(n: int) -> tuple:
        score = rng.choice([*range(6), *[2.5] * 30, "3", True])
        file_index = rng.choice([0, rng.randrange(20), rng.randrange(20)])
        return (
            n,
            f"{file_index}.jsonl",
            START_TIME + timedelta(file_index % 3),
            to_dirty_json_line(
                {
                    "title_i": random_title(),
                    "title_j": random_title(),
                    "cosine_similarity": score,
                }
            ),
        )

    def make_request(n: int) -> tuple:
        return (
            n,
            maybe_null(rng.choice([1, rng.randrange(8), rng.randrange(8)])),
            random_timestamp(),
            random_timestamp(),
        )

    def make_basket() -> list:
        return [
            rng.choice(
                [random_title(), random_title(), random_title(), maybe_null("Unlisted")]
            )
            for _ in range(rng.choice([0, 1, 2, 2, 3, 3, 4, 12]))
        ]

    def make_pair() -> tuple:
        return (
            random_title(),
            rng.choice([*TITLES, "Unlisted"]),
            float(int(rng.expovariate(0.7))),
            START_TIME - timedelta(rng.randrange(3)),
        )

    return {
        "films": [
            (n, maybe_null(random_title()), maybe_null("f.jpg"), *make_details())
            for n in [*range(60), 2**40]
        ],
        "film_credits": add_duplicates(
            [make_credit(film_id) for film_id in [*range(3, 68), 2**40]]
        ),
        "film_listings": add_duplicates([make_listing(n) for n in range(70)]),
        "film_docs": [make_doc(n) for n in range(60)],
        "doc_lines": [make_doc_line(n) for n in range(80)],
        "stored_pairs": add_duplicates([make_pair() for _ in range(500)]),
        "pair_lines": [make_pair_line(n) for n in range(120)],
        "search_requests": add_duplicates(
            [
                (
                    *make_request(n),
                    rng.choice(PATTERNS),
                    rng.choice([None, 0, 1, 2, -1, 99]),
                )
                for n in range(90)
            ]
        ),
        "basket_requests": add_duplicates(
            [
                (*make_request(n), rng.choice(["stage", "generate"]), make_basket())
                for n in range(160)
            ]
        ),
    }


def write_part(
    data_dir: Path, name: str, rows: list[tuple], part_index: int = 0
) -> None:
    """Write one Parquet part file to a table's directory."""
    schema = to_arrow_schema(to_struct_type(TABLE_SCHEMAS[name]))
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        data_dir / f"{name}.parquet" / f"part-{part_index}.parquet",
    )
