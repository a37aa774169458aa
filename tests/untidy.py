"""Small test tables with many edge cases. All names, messages and corrupted values are synthetic.

Each topic is skewed, with a hot key holding a third of its records. One record is redelivered many times,
offset gaps span the chunks of the ordered scans, and ids and readings reach both int64 limits.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MIDNIGHT = datetime(2025, 3, 15, tzinfo=UTC)
LOWEST, HIGHEST = -(2**63), 2**63 - 1

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_KAFKA_RECORD_SCHEMA = pa.schema(
    {
        "rec_key": pa.string(),
        "rec_value": pa.string(),
        "topic": pa.string(),
        "rec_partition": pa.int32(),
        "rec_offset": pa.int64(),
        "rec_time": _TIMESTAMP_TYPE,
    }
)
_TEXT_LINE_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
_PARTITION_FIELDS = {"topic": pa.string(), "rec_partition": pa.int32()}
SCHEMAS = {
    "job_messages": _KAFKA_RECORD_SCHEMA,
    "text_messages": _KAFKA_RECORD_SCHEMA,
    "reading_messages": _KAFKA_RECORD_SCHEMA,
    "text_lines": _TEXT_LINE_SCHEMA,
    "follower_lines": _TEXT_LINE_SCHEMA,
    "user_lines": _TEXT_LINE_SCHEMA,
    "people": pa.schema(
        {
            "person_id": pa.int64(),
            "person_name": pa.string(),
            "person_position": pa.string(),
        }
    ),
    "relationships": pa.schema(
        {"src_id": pa.int64(), "dst_id": pa.int64(), "relation": pa.string()}
    ),
    "offset_ranges": pa.schema(
        {
            "range_id": pa.int64(),
            **_PARTITION_FIELDS,
            "from_offset": pa.int64(),
            "until_offset": pa.int64(),
        }
    ),
    "offset_commits": pa.schema(
        {
            "commit_id": pa.int64(),
            "group_name": pa.string(),
            **_PARTITION_FIELDS,
            "next_offset": pa.int64(),
        }
    ),
    "search_terms": pa.schema({"term": pa.string()}),
}

IDS = [*range(-3, 30), 2**53 + 1, 2**53 + 2, HIGHEST, LOWEST]
WORDS = "dog Dog dogma good good, ÉTÉ été e\u0301 жук 🜁 ｚ a\tb a\u00a0b 7% .* \\ @ann @ann, @bo @ x@ann".split(
    " "
)
MALFORMED_READINGS = [
    None,
    "",
    "5",
    "5_",
    "5__",
    "_a",
    " 5_a",
    "5 _a",
    "5.0_a",
    "5\n_a",
    "５_a",
    "+_a",
    f"{HIGHEST + 1}_a",
]
IRREGULAR_READINGS = [
    "+05__x",
    "007_r1_more",
    "-0_r2",
    f"{HIGHEST}_top",
    f"{HIGHEST - 1}_r3",
    f"{LOWEST}_bottom",
    "3_\n",
]
IRREGULAR_EDGE_LINES = [
    "",
    " \t",
    "# 1 2",
    "7 ",
    " 1 2",
    " 1",
    "1,2",
    "1 2x",
    "+7 003 extra",
    "1\u00a02",
    f"1 {2**63}",
    "40 40",
]
IRREGULAR_NAME_LINES = [
    "",
    ",",
    ",x",
    "id,name",
    "5,",
    "5,,",
    "5,,x",
    " 5,ab",
    "+05,ann,x",
    '6,"bo',
    f"{2**63},big",
    "7",
    "99,cy",
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name. Each topic's rows are in a valid delivery order."""
    rng = random.Random(seed)

    def generate_text() -> str:
        return " ".join(rng.choices([*WORDS, "", ""], k=rng.randrange(7)))

    def generate_job_message() -> str | None:
        fields = [
            rng.choice(["job-sm", "job-sm", "subjob-sm", "JOB-SM", "job-lg", ""]),
            rng.choice(["start", "start", "beat", "done", "fail", "fail ", "failed"]),
            rng.choice(["r1", "r1", "r2", "r3", "", f"r{rng.randrange(60)}"]),
            *rng.choices(["q-a", "jobjob", "", "line\nbreak", " "], k=3),
        ]
        return rng.choice(
            [",".join(fields[: rng.randrange(1, 7)])] * 9 + [None, "", ",,"]
        )

    def generate_reading() -> str | None:
        valid_reading = f"{rng.randrange(-20, 40)}_r{rng.choice([1, 1, 2, 3, 4])}"
        return rng.choice(
            [valid_reading] * 6
            + [rng.choice(MALFORMED_READINGS), rng.choice(IRREGULAR_READINGS)]
        )

    def generate_edge() -> tuple[int, int]:
        vertex_ids = rng.choice([IDS[:8], IDS[6:16], IDS[20:26], IDS[-6:]])
        return rng.choice(
            [
                (0, rng.choice(IDS[:20])),
                *[(rng.choice(vertex_ids), rng.choice(vertex_ids))] * 3,
            ]
        )

    node_keys = ["hot"] * 5 + [None, "", "a", "A", " a", "b", "c", "d", "e", "🜁"]
    sender_keys = ["0"] * 5 + [
        None,
        "",
        "1",
        "01",
        "+1",
        "2",
        "5",
        "-3",
        str(HIGHEST),
        "nobody",
    ]
    job_rows = _generate_topic_rows(rng, "job_status", node_keys, generate_job_message)
    text_rows = _generate_topic_rows(
        rng,
        "notes",
        sender_keys,
        lambda: rng.choice(
            [generate_text(), generate_text(), generate_text(), "same", "same", None]
        ),
    )
    reading_rows = _generate_topic_rows(rng, "gauges", node_keys, generate_reading)
    job_rows.append(
        ("gone", "job-sm,beat,r9", "job_status", 9, 0, MIDNIGHT - timedelta(minutes=5))
    )
    partition_offsets = [
        (topic, partition, offset)
        for _, _, topic, partition, offset, _ in job_rows + text_rows + reading_rows
    ]
    partition_offsets += [("vanished", 0, 5), ("notes", 77, 0)] * 20

    user_lines = [f"{rng.choice(IDS)},{rng.choice(['ann', 'bo', ' di'])}" for _ in IDS]
    names = [None, "", "Ann", "ann", " Bo", "ｚ", "🜁"]
    positions = [
        None,
        "postdoc",
        "postdoc",
        "postdoc",
        "Postdoc",
        "faculty",
        "doctoral",
    ]
    relations = [None, "", "mentor", "mentor", "Mentor", "peer"]
    return {
        "job_messages": job_rows,
        "text_messages": text_rows,
        "reading_messages": reading_rows,
        "text_lines": [
            *_generate_line_rows(rng, [generate_text() for _ in range(150)]),
            ("blank.txt", 1, "  "),
        ],
        "follower_lines": _generate_line_rows(
            rng,
            [rng.choice(" \t").join(map(str, generate_edge())) for _ in range(170)]
            + IRREGULAR_EDGE_LINES,
        ),
        "user_lines": _generate_line_rows(rng, user_lines + IRREGULAR_NAME_LINES),
        "people": [
            (rng.choice([*IDS, 77]), rng.choice(names), rng.choice(positions))
            for _ in range(60)
        ],
        "relationships": [(*generate_edge(), rng.choice(relations)) for _ in range(170)]
        + [(50, 50, "mentor")],
        "offset_ranges": [
            (
                range_id,
                topic,
                partition,
                offset - 3,
                offset + rng.choice([-9, -3, 5, 10**6]),
            )
            for range_id, (topic, partition, offset) in enumerate(
                rng.choices(partition_offsets, k=50)
            )
        ],
        "offset_commits": [
            (
                commit_id,
                rng.choice(["prefixer", "Prefixer", "other"]),
                topic,
                partition,
                offset + rng.choice([0, 1, 10**12]),
            )
            for commit_id, (topic, partition, offset) in enumerate(
                rng.choices(partition_offsets, k=70)
            )
        ],
        "search_terms": [
            (term,)
            for term in [
                *WORDS,
                "dog",
                None,
                "",
                " ",
                "good dog",
                "é",
                "absent",
                "a/b=c",
            ]
        ],
    }


def _generate_topic_rows(
    rng: random.Random, topic: str, keys: list, generate_value
) -> list[tuple]:
    offsets = [0, 0, 16_380, 2**32 - 5]
    current_time = MIDNIGHT - timedelta(seconds=200)
    rows = [("hot", generate_value(), topic, 8, offset, None) for offset in (3, 4)]
    for _ in range(300):
        partition = rng.choice([0, 0, 1, 2, 3])
        offsets[partition] += rng.choice([1] * 9 + [2, 70, 20_000, 5_000_000])
        current_time += timedelta(
            microseconds=rng.choice(
                [0, 0, 1, 999, 250_000, 10**6] * 8 + [10**7, 3 * 10**7, 4 * 10**7]
            )
        )
        lateness = rng.choice(
            [timedelta(0)] * 20
            + [timedelta(seconds=s) for s in (10, 30, 31, 45_000, 2 * 10**9)]
        )
        event_time = None if rng.random() < 0.08 else current_time - lateness
        key, value, event_time = rng.choice(
            [(rng.choice(keys), generate_value(), event_time)] * 12
            + [(*rows[-1][:2], rows[-1][5])]
        )
        rows.append((key, value, topic, partition, offsets[partition], event_time))
        rows += [rng.choice(rows)] * rng.choice([0] * 60 + [1] * 6 + [25])
    return rows


def _generate_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    rng.shuffle(lines)
    return [
        (rng.choice(["a.txt", "a.txt", "b.txt", "c.txt"]), 1 + 999 * index, line)
        for index, line in enumerate(lines)
    ]


def write_tables(base_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Append one Parquet part file to each table's directory."""
    for table_name, rows in rows_by_table.items():
        schema, table_dir = (
            SCHEMAS[table_name],
            Path(base_dir) / f"{table_name}.parquet",
        )
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        # Write to a temporary file, then rename it so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
