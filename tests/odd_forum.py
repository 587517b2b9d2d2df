"""A small forum dataset with nulls, duplicates, hot keys, extreme values and malformed lines.

All data is synthetic, including the names and the deliberately corrupted text.
"""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from threadtone.forum import TABLES

NEW_YEARS_EVE_EPOCH = 1_546_214_400
DST_START_EPOCH = 1_552_201_200
EXTREME_TIMES = [
    None,
    0,
    -1,
    -62_135_596_800,
    -62_135_596_801,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
    4_701_974_400,
    -12_219_724_800,
]
STORY_IDS = [
    "pinned",
    "s1",
    "s2",
    "007",
    "7",
    "",
    " s3",
    'a,"b"',
    "x\ny",
    "é😀",
    "Ｚ",
    "#9",
    "\\",
]
FLAIRS = [
    None,
    "",
    "Texas",
    "Texas",
    "Ohio",
    "Ohio ",
    "texas",
    "District of Columbia",
    "Puerto Rico",
]
SCORES = [None, 1, 1, 1, 0, -3, 2, 40_000, 2**40]
WORDS = [
    "good",
    "great",
    "GOOD",
    "bad",
    "awful",
    "not",
    "the",
    "plan",
    "plan.",
    "a_b",
    "a",
    "b",
    ",",
    "**very**",
    "É",
    "😀",
    "Ｚ",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "[deleted]",
    "?!...",
    "&gt; good",
    " &gt; good",
    "> bad",
    "great /s",
    "&gt;/s",
    "good /S",
    "see /r/science",
    "awww. so good. Yes",
    "[good](https://x.example/a) plan",
    "www.x.example/p good www.y.example bad",
    "a b\u001fgood bad\r\nplan\tthe",
    "İ ΟΔΟΣ ß",
    "good " * 3000,
    "bad " * 3000,
    "a b",
    "a_b",
    "unknown words only here",
    "_*_",
]
EDGE_CASE_JSON_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "{}",
    '[{"id":"in_array"}]',
    '{"id":"cut","body":"go',
    '{"id":"two"}{"id":"objects"}',
    '{"id":"two"},{"id":"objects"}',
    '{"id":"tail"} x',
    '{"id":"closed"}]',
    '{"id":"closed"},1] x',
    "{'id':'single'}",
    '{"id":"comma",}',
    '{"id":"nan","score":NaN}',
    '{"id":"zero","score":01}',
    '{"id":"tab","body":"a\tb"}',
    '{"id":""}',
    '{"id":null,"body":"good"}',
    '{"id":7,"body":"bad"}',
    '{"ID":"upper"}',
    '{"id":"f","score":1.0}',
    '{"id":"e","score":1e2}',
    '{"id":"t","score":true}',
    '{"id":"big","score":9223372036854775808}',
    '{"id":"big","score":"9223372036854775808"}',
    '{"id":"min","score":-9223372036854775808}',
    '{"id":"q","score":"-007"}',
    '{"id":"q","score":"+7"}',
    '{"id":"q","score":" 7"}',
    '{"id":"q","score":"7\\n"}',
    '{"id":"q","score":""}',
    '{"id":"q","score":"٧"}',
    '{"id":"n","body":7,"title":7}',
    '{"id":"o","body":{"text":"x"},"title":["x"]}',
    ' \t{"id" : "spaced" , "body" : ""} \t',
    '{"\\u0069d":"escaped","body":"\\ud83d\\ude00 a\\/b\\n","title":"\\"x\\"\\r\\n"}',
    '{"id":"nested","extra":{"score":"x","id":5},"a.b":[],"é":1e999,"Score":"x"}',
]
LABELS = [
    "1",
    "-1",
    "0",
    None,
    "",
    "1.0",
    "+1",
    " 1",
    "-1.00 ",
    "\t1\n",
    "01",
    "1d",
    "1e0",
    "x",
    "−1",
    "-99",
    "0.5",
    "1.00000000000000000001",
    '"1"',
    "1,0",
]
LABEL_FILES = {
    "plain.csv": [
        "Input_id,labeldem,labelgop,labeldjt",
        "c1,1,0,-1",
        "c1,1,0,-1",
        "",
        "c2",
        ",,,",
    ],
    "reordered.csv": [
        " ",
        'bad"header',
        "LabelDjt,note,INPUT_ID,labeldjt",
        '1,"a, ""b""",c3,-1',
        ' 1,,"c4",0,9',
        '"",x,""""',
        '1,"open,c5',
        '1,x"y,c6',
        '"1"x,,c7',
        "LabelDjt,note,INPUT_ID,labeldjt",
    ],
    "_odd name/é.csv": ['"labeldem"," input_id"', '"1","c8"', "#1,c9"],
    "header_only.csv": ["input_id,labeldjt"],
    "all_bad.csv": ['"', 'a"b'],
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all forum tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def make_model_catalog() -> dict[str, list[tuple]]:
    """Build catalog rows for two weighted models and a blank one.

    Weights are binary fractions, so floating-point sums are exact in any order.
    """
    weights = {
        "good": (1.0, -0.5),
        "great": (1.0, -0.25),
        "bad": (-0.5, 1.0),
        "awful": (-1.0, 1.0),
        "not_good": (-2.0, 1.5),
        "not_very_good": (-1.5, 0.75),
        "a_b": (0.5, 0.5),
        "a b": (0.25, 0.0),
        "": (0.125, -0.125),
        "é": (0.5, 0.5),
        "😀": (0.5, 0.5),
        "ｚ": (0.5, 0.5),
        "i̇": (2.0, 0.0),
        "οδος": (0.0, 2.0),
        "plan": (0.0, -0.0625),
    }
    current_weights = [(term, "current", *pair) for term, pair in weights.items()]
    previous_weights = [("good", "previous", 0.5, 0.0), ("the", "previous", 0.25, 0.25)]
    return {
        "saved_models": [
            ("current", -2.0, -1.0),
            ("previous", -1.75, -1.5),
            ("blank", 0.0, 0.0),
        ],
        "saved_weights": current_weights + previous_weights,
    }


def write_edge_case_forum(data_dir: Path) -> str:
    rng = random.Random(7)

    def random_timestamp() -> int | None:
        if rng.random() < 0.12:
            return rng.choice(EXTREME_TIMES)
        base_epoch = rng.choice([NEW_YEARS_EVE_EPOCH, DST_START_EPOCH])
        return (
            base_epoch
            + rng.choice([1800, 1800, 86_400]) * rng.randint(-20, 20)
            + rng.randint(-1, 1)
        )

    def random_fetch_time(created_at: int | None) -> int | None:
        if created_at is None or abs(created_at) > 2**62 or rng.random() < 0.1:
            return random_timestamp()
        return created_at + rng.choice([-1, 0, 60, 60, 60, 86_400, 86_401, 9_000_000])

    def random_text() -> str | None:
        if rng.random() < 0.3:
            return rng.choice(EDGE_CASE_TEXTS)
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 8)))

    def make_comment(index: int) -> tuple:
        story_id = (
            "pinned"
            if rng.random() < 0.33
            else rng.choice([*STORY_IDS, "missing", "late"])
        )
        link_id = rng.choice(
            [f"t3_{story_id}"] * 12 + [f"😀x_{story_id}", story_id, None]
        )
        parent_id = rng.choice(
            [f"t1_c{index - 1}"] * 6 + [f"t1_c{index + 1}", "t3_s1", "t3", None]
        )
        author = rng.choice([None, "", "[deleted]", "ann", "ann", "Ann", "bo"])
        comment_id = None if rng.random() < 0.03 else f"c{index}"
        created_at = random_timestamp()
        flair = rng.choice(FLAIRS)
        score = rng.choice(SCORES)
        return (
            comment_id,
            random_text(),
            link_id,
            created_at,
            flair,
            score,
            author,
            parent_id,
            random_fetch_time(created_at),
        )

    def make_story(story_id: str | None) -> tuple:
        created_at = random_timestamp()
        return (
            story_id,
            random_text(),
            rng.choice(SCORES),
            created_at,
            random_fetch_time(created_at),
        )

    def make_duplicates(rows: list[tuple], count: int) -> list[tuple]:
        """Sample rows and return exact duplicates and edited copies with unchanged timestamps."""
        sampled_rows = rng.choices(rows, k=count)
        return sampled_rows[::2] + [
            (row[0], random_text(), *row[2:]) for row in sampled_rows[1::2]
        ]

    def make_archive_lines(table: str, rows: list[tuple]) -> list[tuple]:
        lines = [
            json.dumps(dict(zip(TABLES[table].names, row))) for row in rows
        ] + EDGE_CASE_JSON_LINES
        rng.shuffle(lines)
        return [
            (index, f"part_{index % 3}.json", line) for index, line in enumerate(lines)
        ]

    def random_label() -> str | None:
        return rng.choice(LABELS if rng.random() < 0.4 else LABELS[:3])

    isolated_comment = (
        "lone",
        "good",
        "t3_quiet",
        NEW_YEARS_EVE_EPOCH,
        None,
        1,
        "bo",
        "t3_quiet",
        NEW_YEARS_EVE_EPOCH,
    )
    comments = [make_comment(index) for index in [*range(500), *range(60)]] + [
        (None,) * 9
    ]
    comments += [*make_duplicates(comments, 60), isolated_comment]
    stories = [
        make_story(story_id)
        for story_id in [*STORY_IDS, "pinned", "s1", "s1", "quiet", "unused", None]
    ]
    stories += make_duplicates(stories, 6)
    crawled_comments = [
        make_comment(index) for index in range(440, 560)
    ] + make_duplicates(comments, 40)
    crawled_comments.append(
        ("lone", "good /s", *isolated_comment[2:-1], NEW_YEARS_EVE_EPOCH + 1)
    )
    crawled_stories = [
        make_story(story_id) for story_id in ["late", *STORY_IDS[:6]]
    ] + make_duplicates(stories, 6)

    labeled_ids = [f"c{rng.randrange(520)}" for _ in range(300)] + [None, "C1", " c1"]
    crawled_labels = [f"c{index},{rng.choice(LABELS[:3])}" for index in range(440, 560)]
    label_files = {**LABEL_FILES, "crawl.csv": ["input_id,labeldjt", *crawled_labels]}
    label_lines = [
        (name, line) for name, lines in label_files.items() for line in lines
    ]
    label_lines = [(index, *line) for index, line in enumerate(label_lines)]
    rng.shuffle(label_lines)
    regions = ["Texas", "Texas", "Utah", "ohio", "District of Columbia", "Puerto Rico"]
    return write_tables(
        data_dir,
        forum_comments=comments,
        submissions=stories,
        labeled_data=[
            (comment_id, random_label(), random_label(), random_label())
            for comment_id in labeled_ids
        ],
        comment_lines=make_archive_lines("forum_comments", crawled_comments),
        submission_lines=make_archive_lines("submissions", crawled_stories),
        label_lines=label_lines,
        map_regions=list(enumerate(regions)),
        **make_model_catalog(),
    )
