"""Test tables sampled from small pools of edge cases to produce many ties and unusual combinations.

All values are synthetic, and many are intentionally malformed.
"""

import random
from pathlib import Path

from filmsieve.schema import RAW_COLUMNS
from filmsieve.sources.tables import TABLE_SCHEMAS
from tests.builders import HEADER, add_parquet_file, update

_NBSP = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
_ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"
_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_EDGE_CASE_COUNTS = [
    None,
    "",
    "99",
    "1,234",
    "-500",
    "120.0",
    " 300\t",
    "1e3",
    "2147483647",
    "2147483648",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    _WIDE_SPACE,
    "a A a, b",
    f"a{_NBSP}b\x1fc{_ZERO_WIDTH}d",
    'one\nline "more"',
    "雪山 a\x85b",
]
_EDGE_CASE_VALUES = {
    "title": [
        None,
        "",
        "?!",
        "The Film",
        f"the{_NBSP}film.",
        "É",
        "é",
        "\N{FILM FRAMES}",
        "ｚ",
    ],
    "year": [
        None,
        "",
        "N/A",
        "1899",
        "1900",
        "2026",
        "2027",
        "2015年",
        "2015.0",
        "２０１５",
        "+2016",
    ],
    "rating_score": [
        None,
        "",
        ".",
        "0",
        "10",
        "10.1",
        "8.5/10",
        "8.075",
        "-6",
        "1e0",
        "NaN",
        "7.",
    ],
    "rating_count": _EDGE_CASE_COUNTS,
    "collect_count": _EDGE_CASE_COUNTS,
    "genres": [
        None,
        "",
        " ",
        "Unknown",
        "a/Unknown",
        "a,b,a",
        f"{_NBSP}b\t/ c d,",
        "a/b/c/e",
    ],
    "countries": [
        None,
        "",
        "Unknown",
        "X,",
        "X, Y,X",
        "X/中国",
        "中国香港,Y, Unknown",
        "\tX,Z",
    ],
    "directors": [
        None,
        "",
        "Unknown",
        "A, B",
        "B/A/B",
        "C//",
        " Unknown/D",
        f"A{_NBSP}",
    ],
    "summary": _EDGE_CASE_TEXTS,
}
_TYPICAL_VALUES = {
    "title": ["The Film", "Other"],
    "year": ["1999", "2010", "2014", "2015", "2016"],
    "rating_score": ["3.5", "5.9", "6.0", "8.0", "8.5", "9.1"],
    "rating_count": ["100", "200", "300", "5000"],
    "collect_count": ["7"],
    "genres": ["a", "b", "a/b"],
    "countries": ["X", "中国"],
    "directors": ["A", "B", "E"],
    "summary": ["a plot", "another plot"],
}

CSV_FILES = {
    "empty.csv": "",
    "header only.csv": HEADER,
    "mixed+line%20ends.csv": (
        f"{HEADER}\r\n"
        '1,"A, ""B""",1994.0,8.5,200,1,g,c,d,"one\r\ntwo\n\nthree"\n'
        "\r\n\n"
        "2,short,2001,7,100\r\n"
        "3,long,2001,9,100,1,g,c,d,s,\r\n"
        '3,long,2001,9,100,1,g,c,d,s,"x\ny"\n'
        ",,,,,,,,,\r\n"
        f"{HEADER}\n"
        '#4, padded ,"",\\,"\\",,,,,""\r\n'
        "  \n"
        "5,雪山,2031,11.5,100,,,,,last"
    ),
    "long field.csv": f'{HEADER}\n6,t,2001,5,100,,,,,"'
    + 'word, ""x""\n' * 5000
    + '",extra\n',
}
PARSER_STRESS_FILES = {
    "returns.csv": f'{HEADER}\r\n"\r",,2001,8,100,1,g,c,d,"end\r"\r\n2,"a\r",\n3,"b\r"',
    "wide.csv": f"{HEADER}\n4,{'x,' * 21_000}\r\n5,after\n",
}

ARCHIVE_FILES = {
    "empty.csv": "",
    "lacks.csv": "movie_id,Title,year\n1,a,2000\n",
    "marked.csv": f'{_BOM}"movie_id",{",".join(RAW_COLUMNS[1:-1])}\r\n1,"a\nb",2000\r\n\r\n',
    "reversed.csv": f"runtime,other,{','.join(reversed(RAW_COLUMNS))},title\n"
    + '90,x,"s, ""t""",d,c,g,1,2,3,2000,first,7,second,surplus',
}


def _random_values(rng: random.Random) -> dict:
    return {
        name: rng.choice(
            _EDGE_CASE_VALUES[name] if rng.random() < 0.4 else typical_values
        )
        for name, typical_values in _TYPICAL_VALUES.items()
    }


def _random_movie_id(rng: random.Random, film_count: int) -> str | None:
    regular_id = str(rng.randrange(film_count))
    return rng.choices([regular_id, "hot", None, "", " 1", "01"], [60, 33, 4, 1, 1, 1])[
        0
    ]


def generate_raw_records(count: int = 1200) -> list[dict]:
    """Generate records with a hot key (a third of the ids), exact duplicates and all-null rows."""
    rng = random.Random(1)
    records = [
        {"movie_id": _random_movie_id(rng, count // 2), **_random_values(rng)}
        for _ in range(count)
    ]
    records += rng.choices(records, k=count // 10) + [dict.fromkeys(RAW_COLUMNS)] * 2
    rng.shuffle(records)
    return records


def generate_deliveries(count: int = 600) -> list[dict]:
    """Generate an out-of-order feed with duplicates, tied crawl times and boundary-value delays."""
    rng = random.Random(2)
    rows = []
    for update_id in range(count):
        crawled = 6 * rng.randrange(70) + rng.choice([0, 0, 0, -0.001, 2.5])
        received = crawled + rng.choice([0, 0, 1, 1.001, 24, 24.001, 168])
        movie_id = rng.choice(
            [
                _random_movie_id(rng, 60),
                _random_movie_id(rng, 60),
                f"new{rng.randrange(30)}",
            ]
        )
        crawled_or_none = crawled if rng.random() < 0.97 else None
        rows.append(
            update(
                update_id,
                movie_id,
                crawled_or_none,
                received,
                rng.random() < 0.15,
                **_random_values(rng),
            )
        )
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def write_tables(folder: Path, **overrides: list[dict]) -> str:
    """Write each table as three Parquet files and return the parent folder."""
    lines = [text for text in _EDGE_CASE_TEXTS if text is not None] * 2
    tables = {
        "raw_movies": generate_raw_records(),
        "movie_updates": generate_deliveries(),
        "movie_files": [
            {"file_name": n, "content": text} for n, text in CSV_FILES.items()
        ],
        "archive_files": [
            {"file_name": n, "content": text} for n, text in ARCHIVE_FILES.items()
        ],
        "film_plots": [
            {"plot_id": index, "movie_id": row["movie_id"], "plot": row["summary"]}
            for index, row in enumerate(generate_raw_records())
        ],
        "text_lines": [
            {"line_id": index, "file_name": "a.txt", "line_text": line}
            for index, line in enumerate(lines)
        ],
        **overrides,
    }
    for name, rows in tables.items():
        for part in range(3):
            add_parquet_file(
                folder / f"{name}.parquet", rows[part::3], TABLE_SCHEMAS[name]
            )
    return str(folder)
