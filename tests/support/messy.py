"""Generate a small synthetic catalogue with far more data quality issues than a real one.

Keys are drawn from small pools so that every join encounters null, empty, duplicate and unmatched keys.
"""

import itertools
import json
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from linkloom.model import LINK_TABLES, ROOT_TABLE, ROOT_COLUMNS, SOURCE_TABLES

# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
TEXTS = [
    "a",
    "B",
    "b ",
    "é",
    "～",
    "📚",
    'say "hi"',
    "x,y|z",
    "tab\tend\t",
    "two\n\nlines",
    "cr\r\nlf",
    "c:\\",
    "\x01",
]
DATES = [
    *(
        "00000",
        "00059",
        "00060",
        "00061",
        "42000",
        "45000",
        "99999",
        "2019",
        "0007",
        "123456",
        "45000\n",
    ),
    *(
        " 45000",
        "٤٥٠٠٠",
        "2014-01-01",
        "2023-12-31",
        "2020-02-29",
        "2021-02-29",
        "0000-01-01",
        "2018-13-45",
    ),
]
NAMES = [
    "Uni A",
    "uni  a",
    "Lab B",
    "LAB B\t",
    "École C",
    "ÉCOLE C",
    "Unit D",
    "Unit E",
    " ",
]
KEYWORDS = [
    *["open data"] * 4,
    "Open-Data",
    "\u00a0open data\ufeff",
    "c#",
    "a--b",
    "x",
    "y",
    "!!!",
    "～",
    "📚",
]
GROUP_TITLES = ["Group 1", "Group 2", "Uni A"]


def _make_keys(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


_VALUE_POOLS = {
    ("uuid_rda", "uuid_resource"): _make_keys("r", 50),
    ("uuid_individual", "uuid_rda_member"): _make_keys("i", 20),
    ("uuid_institution",): _make_keys("n", 9),
    ("uuid_workflow", "uuid_adoptionstate"): _make_keys("w", 4),
    ("pid", "lod_pid"): _make_keys("l", 6),
    ("uuid_relation", "uuid_relationtype"): _make_keys("t", 3),
    ("uuid_pathway",): _make_keys("p", 4),
    ("organisationtypeid", "uuid_orgtype", "institutionroleid"): _make_keys("o", 4),
    ("uuid_workinggroup", "uuid_interestgroup", "uuid_group"): _make_keys("g", 6),
    ("dc_date", "lasttouch"): DATES,
    ("english_name", "parent_institution", "institution"): NAMES,
    ("keyword",): KEYWORDS,
    ("title", "group", "group_title"): [
        *GROUP_TITLES,
        'Group 1"',
        "Group 1!",
        "Group 1\n",
    ],
    ("country",): ["NL", "DE", "nl", "JP", "BR"],
    ("type",): ["open", "open", "closed"],
    ("status",): ["confirmed", "confirmed", "Confirmed"],
}
_POOL_BY_COLUMN = {
    column: pool for columns, pool in _VALUE_POOLS.items() for column in columns
}
_ROW_COUNTS = {
    ROOT_TABLE: 70,
    "individual": 22,
    "institutions": 12,
    "individual_resource": 110,
    "subject_resource": 220,
}

# Rows for one resource that matches the default search filters.
_FILTER_MATCH_ROWS = {
    ROOT_TABLE: ("r1", "Found", "42000"),
    "subject_resource": ("r1", "open data"),
    "resource_rights": ("r1", "l1", "confirmed"),
    "rights": ("l1", "Licence", "open"),
    "individual_resource": ("r1", "unlisted"),
    "individual_institution": ("unlisted", "n1"),
    "institutions": ("n1", "Uni A"),
    "institution_country": ("n1", "NL"),
}

# Intentionally unusual or malformed JSON bodies.
EDGE_CASE_BODIES = [
    "",
    "null",
    "plain text",
    '"text"',
    '[{"title":"a","keywords":["x"]}]',
    '{"title":"a","keywords":["x"',
    '{"title":"a","keywords":["x"]} and more',
    "{'title':'a','keywords':['x']}",
    "{}",
    ' {"Title":"a","KEYWORDS":["x"],"pid":null,"dc_date":2019,"dc_type":["a"],"dc_language":{"a":true}}\n',
    '{"keywords":["", null, 1, 1.5e3, true, ["x"], {"a":"b"}, "\\u00e9\\n", "2020-99-99"],"rights":"x"}',
    '{"workflows":[{"uuid_workflow":1},{"UUID_WORKFLOW":"w"},"w",null,{"uuid_workflow":""}],"pathways":[]}',
    '{"relations":{"uuid_relation":"t"},"keywords":"[\\"x\\"]","a":{"b":[[{"c":[1,"x",{}]}]]},"a.b":{"c":null},"":1}',
]


def generate_messy_data_sets(seed: int) -> dict[str, list[tuple]]:
    """Generate input rows for ``write_catalogue``, keyed by source table or data set name."""
    rng = random.Random(seed)
    tables = _tables(rng)
    for table, row in _FILTER_MATCH_ROWS.items():
        tables[table] += [row, row]
    files, records = _archive(rng)
    return {
        **tables,
        "resource_links": [("RESOURCE_WORKFLOW", "r1", "w1")],
        "export_files": files,
        "export_records": records,
        "indexed_documents": _generate_index_rows(rng, tables[ROOT_TABLE]),
        "resource_updates": _generate_updates(
            rng, lambda: _generate_row(rng, ROOT_TABLE), 80
        ),
        "node_updates": _generate_updates(rng, lambda: _generate_node_edit(rng), 24),
    }


def _generate_row(rng: random.Random, table: str) -> tuple:
    def generate_value(column: str) -> str | None:
        value = rng.choice(_POOL_BY_COLUMN.get(column, TEXTS))
        dirty_values = [
            None,
            "",
            *([value.upper(), f" {value}"] if table in LINK_TABLES else []),
        ]
        return rng.choice(dirty_values) if rng.random() < 0.12 else value

    return tuple(map(generate_value, SOURCE_TABLES[table]))


def _tables(rng: random.Random) -> dict[str, list[tuple]]:
    tables = {}
    for table, columns in SOURCE_TABLES.items():
        default_count = (
            70 if "uuid_resource" in columns else 16 if table in LINK_TABLES else 5
        )
        rows = [
            _generate_row(rng, table)
            for _ in range(_ROW_COUNTS.get(table, default_count))
        ]
        tables[table] = rows + rng.choices(rows, k=len(rows) // 8 + 1)
    return tables


def _archive(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    files = []
    records = [(0, -1, "of,an,unlisted,file")]

    def add_file(
        folder: str, name: str, header: str | None, raw_records: list[str]
    ) -> None:
        files.append((len(files), folder, name, header))
        records.extend(
            (3 * i, files[-1][0], text)
            for i, text in enumerate(raw_records, len(records))
        )

    current_tables = _tables(rng)
    modified_tables = {
        table: current_tables[table][3:] + [_generate_row(rng, table)]
        for table in (ROOT_TABLE, "individual", "subject_resource")
    }
    for folder, tables in (
        ("current", current_tables),
        ("previous", current_tables | modified_tables),
    ):
        for table, rows in tables.items():
            extension, delimiter = rng.choice(
                [(".csv", ","), (".tsv", "\t"), (".psv", "|")]
            )
            column_order = rng.sample(
                range(len(SOURCE_TABLES[table])), len(SOURCE_TABLES[table])
            )
            column_names = [
                _random_name_variant(rng, name) for name in SOURCE_TABLES[table]
            ]
            header, *raw_records = (
                _format_record(rng, [row[i] for i in column_order], delimiter)
                for row in (column_names, *rows)
            )
            extra_records = (
                ["", "  ", f"{raw_records[0]}{delimiter}surplus"]
                if folder == "current" and table == ROOT_TABLE
                else []
            )
            add_file(
                folder,
                _random_name_variant(rng, table) + extension,
                rng.choice(["", "\ufeff"]) + header,
                raw_records + extra_records,
            )

    notes = ["-1,x,45000,1.5,2,3,", "07,,00060,2,,,"]
    add_file(
        "current", "Notes (é) [1].v2.csv", 'No#,"DC\nDate",dc date,A,a,b!,b?', notes
    )
    add_file("current", "_hidden.tsv", "a\tb", ["a\tb", "\t", " 1 \t 2 "])
    add_file("current", "twin.psv", "new", ["1234567890123456789"])
    add_file("current", "Twin.csv", '"open', ['"broken'])
    add_file("current", "nothing.csv", "term,dc_date", [])
    add_file("previous", "twin.csv", "old", ["1", "2"])
    add_file("previous", "legacy.csv", "nr,dc_date", ["1,45000", "1,45000"])
    malformed_records = [
        'a,"b',
        'c",d',
        '"a"x,b',
        "a,b\nc,d",
        "a\r,b",
        "one",
        "",
        '"",""',
        'a"b,c',
        "a,b,c",
        ' "a" , "b" ',
    ]
    add_file("external", "damaged.csv", "dc_date,Dc Date", malformed_records)
    add_file("external", "nameless.csv", "!!!,dc_date", malformed_records)
    for name, header in {
        "a.CSV": "a",
        ".csv": "a",
        " .csv": "a",
        "b.csv": None,
        "c.csv": " ",
        "d.csv": '"a',
    }.items():
        add_file("mailbox", name, header, ["1"])
    add_file("", "Resource.csv", "id,Keywords,rights", ["1,2,3"])
    add_file("2024", "\u00a0İnstitutions-X.tsv", "dc_date", DATES)
    return files, records


def _random_name_variant(rng: random.Random, name: str) -> str:
    return rng.choice(
        [name, name.upper(), name.title().replace("_", " "), name.replace("_", "-")]
    )


def _format_record(rng: random.Random, cells: list[str | None], delimiter: str) -> str:
    def format_cell(cell: str) -> str:
        needs_quotes = cell != cell.strip(" ") or any(
            char in cell for char in f"{delimiter}\r\n"
        )
        padding = rng.choice(["", "", " "])
        quoted = '"' + cell.replace('"', '""') + '"'
        return (
            padding + (quoted if needs_quotes or rng.random() < 0.2 else cell) + padding
        )

    return delimiter.join(format_cell(cell or "") for cell in cells)


def _generate_index_rows(rng: random.Random, resources: list[tuple]) -> list[tuple]:
    bodies = {
        row[0]
        or "": json.dumps(
            dict(zip(ROOT_COLUMNS, row), keywords=rng.sample(KEYWORDS, 2))
        )
        for row in resources[:45]
    }
    return list(
        (bodies | dict(zip(bodies, EDGE_CASE_BODIES)) | {"withdrawn": "{}"}).items()
    )


def _generate_node_edit(rng: random.Random) -> tuple:
    table = rng.choice(["individual", "individual", "institutions", "Individual"])
    return table, *_generate_row(rng, "individual"), *_generate_row(rng, "institutions")


def _generate_updates(
    rng: random.Random, row_factory: Callable[[], tuple], count: int
) -> list[tuple]:
    start = datetime(2024, 3, 1, tzinfo=UTC)
    timestamps = (
        start + timedelta(hours=rng.choice([0, 12, 23, 24, 47, 900]))
        for _ in range(count)
    )
    updates = [
        (update_id, timestamp, *row_factory())
        for update_id, timestamp in zip(itertools.count(1, 2), timestamps)
    ]
    return updates + rng.choices(updates, k=count // 4)
