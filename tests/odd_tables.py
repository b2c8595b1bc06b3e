"""Small input tables of edge-case rows. All data, including the malformed text and JSON, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from casemart.model import REVIEW_FIELDS
from casemart.sources.datasets import SCHEMAS

ARROW_TYPES = {
    "array<float>": pa.list_(pa.float32()),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
START_TIME = datetime(2022, 2, 1, 23, 30, tzinfo=UTC)
DELTA_LOADS = (2, 7)

LEXICON = {
    "necessary": 2,
    "effective": 3,
    "failure": -2,
    "náuseas": -1,
    "never": -1,
    "plain": 0,
    "two words": 3,
}

YEARS = ["2016", "2018", "2017", " 2016", "02016", "2000", "0", "999999999"]
INVALID_YEARS = ["1234567890", "+2016", "2016\n", "２０１６", "", None]
FIELD_VALUES = [
    None,
    "Unspecified",
    "",
    "  ",
    " Heart ",
    "heart",
    "Heart\t",
    "Heart ",
    "Hearts",
    "😀",
    "￮",
    "x" * 260,
]
PHRASES = [
    "Heart failure was noted.",
    "No surgery complications!",
    "It is not really all that effective?!",
    "Neurology AND surgery: necessary, never necessary.",
    'She said "náuseas", twice\\.',
    "Plain\nNÁUSEAS x² 頭痛",
    "Two words.",
]
TEXTS = [None, "", "   ", "...", "A.B.", "NULL ", "heart " * 3000]

REQUEST_COLUMNS = ["[]", '"Findings"', '["findings"]', "[null]", '[["Findings"]]', "{}"]
REQUEST_LIMITS = [
    "1",
    "0",
    "-3",
    "2.0",
    "1e1",
    '"5"',
    "true",
    "2147483647",
    "2147483648",
]
REQUESTS = [
    None,
    "",
    "null",
    "[1]",
    '"heart"',
    '{"query": "heart"',
    '{"query": "heart"} extra',
    '{"query": "heart"}]',
    "{'query': 'heart'}",
    "{}",
    '{"query": 5}',
    '{"query": " ?! "}',
    '{"Query": "heart"}',
    ' {"query": "é", "columns": null, "filter": null, "limit": null}\n',
    *(f'{{"query": "heart", "columns": {c}}}' for c in REQUEST_COLUMNS),
    *(
        f'{{"query": "heart AND failure", "columns": ["Report_Year"], "filter": {f}}}'
        for f in (
            '{"@eq": {"Report_Year": "2016"}}',
            '{"@eq": {"Diagnosis_Category": ""}}',
            '{"@eq": {"Report_Year": 2016}}',
            '{"@eq": {"Report_Year": null}}',
            '{"@eq": {"Findings": "x"}}',
            '{"@eq": {"Report_Year": "2016", "Diagnosis_Category": "Heart"}}',
            '{"@eq": {"Report_Year": "2016"}, "@ne": null}',
            '{"@eq": {}}',
            '{"@eq": "x"}',
            "{}",
            "[]",
        )
    ),
    *(f'{{"query": "surgery", "limit": {n}}}' for n in REQUEST_LIMITS),
]
SEARCH_HIT = {
    "Findings": 'A "b"\n',
    "Diagnosis_Category": None,
    "Report_Year": " 02016",
    "@scores": {"text_match": 2},
}
EDGE_CASE_SEARCH_HIT = {
    "findings": "x",
    "Report_Year": "FY16",
    "@scores": {"cosine_similarity": -1e-3},
    "more": [1],
}
RESPONSES = [
    None,
    '{"error": "busy"}',
    '{"results": []}',
    '{"results": null}',
    '{"Results": [{}]}',
    json.dumps({"results": [SEARCH_HIT, {}, None, EDGE_CASE_SEARCH_HIT]}),
    json.dumps({"results": [SEARCH_HIT]})[:-1],
    json.dumps({"results": [SEARCH_HIT]}) + "}",
]


def write(output_dir: Path, empty: bool = False) -> str:
    """Write every input table to ``output_dir`` as Parquet, with edge-case rows unless ``empty`` is set."""
    for name, rows in _tables(random.Random(7)).items():
        columns = (
            column.split() for column in SCHEMAS[name].replace("`", "").split(", ")
        )
        schema = pa.schema({column: ARROW_TYPES[dtype] for column, dtype in columns})
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _tables(rng: random.Random) -> dict[str, list[dict]]:
    # Row ids are only unique per table. The data is skewed: one id, text and vector each fill about a third of rows.
    history = [_generate_review(rng) | {"row_id": row_id} for row_id in range(-5, 195)]
    deltas = [
        _generate_review(rng)
        | {
            "row_id": n,
            "load_no": rng.choice(DELTA_LOADS),
            "landed_at": START_TIME - timedelta(minutes=n * n),
        }
        for n in range(90)
    ]
    common_vector = _generate_vector(rng)
    invalid_vectors = [None, [], [0.0] * 32, common_vector[:31], [*common_vector, 1.0]]
    invalid_vectors += [
        [invalid_value, *common_vector[1:]]
        for invalid_value in (None, math.nan, -math.inf)
    ]
    vectors = [*invalid_vectors, [2 * x for x in common_vector]]
    vectors += [
        rng.choice([common_vector, _generate_vector(rng), _generate_vector(rng)])
        for _ in range(185)
    ]
    queries = [None, "?!", " AND ", "and", "heart", "HEART, heart failure"]
    queries += ["heart and x²", "surgery AND 頭痛", "unknown AND heart"]
    calls = [
        {
            "call_id": n,
            "called_at": START_TIME,
            "request_json": request,
            "response_json": RESPONSES[n % len(RESPONSES)],
        }
        for n, request in enumerate(REQUESTS)
    ]
    files = _files(rng)
    cases = [row | {"load_no": 0} for row in history] + [
        row | {"row_id": 1000 + row["row_id"]} for row in deltas
    ]
    return {
        "review_history": history,
        "review_deltas": deltas,
        "staged_files": files + files[::3],
        "finding_vectors": [
            {"row_id": n, "embedding": vector} for n, vector in enumerate(vectors, 4)
        ],
        "finding_ratings": [
            {"row_id": rng.randrange(60), "tone": rng.choice([-1, 0, 1, 5, None])}
            for _ in range(120)
        ],
        "saved_searches": [
            {
                "search_id": n,
                "query_text": queries[n % len(queries)],
                "filter_year": rng.choice([None, None, "2016", " 2016", "1900"]),
                "filter_category": rng.choice([None, None, None, "Heart", ""]),
                "embedding": rng.choice(
                    [
                        common_vector,
                        _generate_vector(rng),
                        _generate_vector(rng),
                        rng.choice(invalid_vectors),
                    ]
                ),
            }
            for n in range(36)
        ],
        "case_findings": cases,
        "concept_questions": [
            {
                "question_id": n,
                "query_text": query,
                "filter_year": [None, "2016", "1900"][n // len(queries)],
            }
            for n, query in enumerate(queries * 3)
        ],
        "search_calls": calls + calls[::4],
        "sentiment_lexicon": [
            {"term": term, "weight": weight} for term, weight in LEXICON.items()
        ],
    }


def _generate_review(rng: random.Random) -> dict:
    def sample_value(typical_values: list, edge_cases: list) -> object:
        return rng.choice(typical_values if rng.random() < 0.7 else edge_cases)

    return {
        field: sample_value(["Heart", "Bones"], FIELD_VALUES) for field in REVIEW_FIELDS
    } | {
        "reference_id": sample_value(
            ["PENDING", f"SAM-{rng.randrange(80)}"],
            [None, "", " SAM-1", "sam-1", str(rng.random()) * 3],
        ),
        "report_year": sample_value(YEARS[:3], YEARS + INVALID_YEARS),
        "determination": sample_value(
            ["Upheld", "Overturned"], [None, " Overturned ", "upheld", "Withdrawn"]
        ),
        "findings": sample_value(
            [PHRASES[0], " ".join(rng.choices(PHRASES, k=rng.randint(1, 6)))], TEXTS
        ),
    }


def _generate_vector(rng: random.Random) -> list[float]:
    return [rng.gauss(0, 1) for _ in range(32)]


def _files(rng: random.Random) -> list[dict]:
    names = [
        "plain.csv",
        "_hidden.csv",
        ".dot",
        "a b+c%20d.csv",
        "x:y[1]*.csv.gz",
        "é😀.csv",
    ]
    names += ["base64~eg==.csv", "PLAIN.csv", "z"]
    files = []
    for n, name in enumerate(names):
        newline = ("\n", "\r\n")[n % 2]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=newline,
            quoting=csv.QUOTE_ALL if n % 4 == 1 else csv.QUOTE_MINIMAL,
        )
        null_tokens = ["NULL", "null", ""]
        records = [
            [
                value or rng.choice(null_tokens)
                for value in _generate_review(rng).values()
            ]
            for _ in range(14)
        ]
        records += [[], [" "], [""], [None] * 11]
        records += [
            ["#", *records[0][1:]],
            records[1][:10],
            [*records[2], ""],
            records[3],
        ]
        rng.shuffle(records)
        writer.writerows(
            [["any", "header\nat all"] if n % 3 else REVIEW_FIELDS, *records]
        )
        content = buffer.getvalue().removesuffix(newline) + newline * (n % 3)
        files.append(
            {
                "file_name": name,
                "load_no": (0, *DELTA_LOADS)[n // 3],
                "content": content,
            }
        )
    files.append({"file_name": "header.csv", "load_no": 0, "content": "a,b"})
    files.append({"file_name": "none.csv", "load_no": 7, "content": ""})
    return [file | {"landed_at": START_TIME} for file in files]
