"""Edge-case and empty test datasets, both derived from the smallest dataset.

All rows, settings and malformed files here are synthetic test data.
"""

import json
import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

DATA_TABLES = (
    "households",
    "individuals",
    "visits",
    "export_files",
    "manual_corrections",
    "staged_records",
)
CONTROL_TABLES = (
    "forms",
    "dataset_configs",
    "expectations",
    "cleaning_rules",
    "staged_files",
    "publish_commands",
)

TEXTS = [
    *(None, "", " ", "\u00a0\t", "nan", " None ", "N/A", "none", "\u3000M\u2003", "m"),
    *(
        "a" + " " * 700 + "b",
        "d'ulm-ÉLK 2nd",
        "ЖОР эль",
        "井 water",
        "it's ${x} \\ 100%",
    ),
    *("bore hole", "wood stove", "line\nbreak\n"),
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2025-02-30T10:00:00Z",
    "2025-03-09 02:30:00",
    "2025-12-31T23:59:59.999999Z",
    "2025-1-2 10:00:00",
    " 2025-01-02T10:00:00",
    "2025-01-02T10:00:00\n",
    "2025-01-02T24:00:00",
    "2025-01-02T10:00:60",
    "2025-01-02T10:00:00.1234567",
    "2025-01-02T10:00:00+01:00",
    "2025-01-02",
    "2025-07-01 00:00:00",
    "2024-12-29T08:00:00.5",
]
NUMERIC_STRINGS = [
    *(
        None,
        "",
        " 12 ",
        "+1e2",
        "-.5",
        "5.",
        "12,5",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
    ),
    *("٣", "\u00a040", "forty", "-0", "112.0"),
]
DOUBLES = [None, math.nan, -0.0, 0.0, -1.0, 90.0, -180.0, 120.0, 4500.0, 4500.5, -0.03]
INTEGERS = [None, -9, 0, 1, 11, 31, 2**31 - 1]
HOUSEHOLD_IDS = [None, -1, 7, 7, 8, 2**53 + 1, 2**53]

EDGE_CASES_BY_COLUMN = {
    "households": {
        "submissiondate": TIMESTAMP_STRINGS,
        "household_id": HOUSEHOLD_IDS,
        "instanceid": ["uuid:a", "uuid:A", " uuid:a", "", "nan", "uuid:b"],
    },
    "individuals": {
        "respondent_id": [None, -5, *range(900_000, 900_030)],
        "household_id": HOUSEHOLD_IDS,
        "submissiondate": TIMESTAMP_STRINGS,
        "hours_worked": NUMERIC_STRINGS,
        "interview_date": [
            *(
                None,
                "",
                "2025-1-2",
                "2025-02-29",
                "2024-02-29",
                "02/01/2025",
                "2/1/2025",
            ),
            *(
                "31/04/2025",
                "02/01/2025\n",
                " 2025-01-02",
                "2025-01-02 10:00",
                "25-01-02",
            ),
        ],
        "area_code": [None, "", "-9", "+", "B17", " 12 ", "1234567", "é🙂"],
        "phone": [
            None,
            "",
            "000-0000",
            "123456",
            *(f"555 010 {n:02d}" for n in range(30)),
        ],
    },
    "visits": {"household_id": HOUSEHOLD_IDS},
}
EDGE_CASES_BY_TYPE = {
    "string": TEXTS,
    "double": DOUBLES,
    "int32": INTEGERS,
    "int64": INTEGERS,
    "timestamp[us]": [None, datetime(2025, 3, 9, 2, 30), datetime(2025, 9, 1)],
}

CSV_BODIES = [
    "\ufeffa/Household_ID,household_id,meta/instanceID,observations\r\n\r\n"
    '3.0,4,u1,"x,""y""\r\nz"\r\n1e2,,u2\r\n',
    "a/Household_ID,household_id,meta/instanceID,observations\n"
    '3.5,1, ,5" pipe\n9007199254740993,"NA",u1,"N/A"\n""\n',
    "num_household_members,instanceid,x,X,x_2,,nan,col,Field_7,1234,??\n"
    "2147483648,u3,TRUE,1,1.5,a,,,b, 7 ,9223372036854775808",
    'instanceid\n"never closed\n',
    "instanceid\nu4,too long\n",
    "instanceid,household_id\n",
    " \n\u00a0\n",
    "\ufeff",
    "",
    None,
]
RECORDS = [
    {
        "b": {"household_id": 5},
        "a": {"Household_ID": None},
        "meta": {"instanceID": " u5 "},
    },
    {
        "b": {"household_id": "6.0"},
        "observations": "N/A",
        "head_gender": " None",
        "x": {},
        "?": True,
    },
    {
        "water_source": ["well", "rain"],
        "household_income_last_month": 1e22,
        "x": {"y": {"z": "é🙂"}},
    },
    {
        "instanceId": "u6",
        "submitterId": 1.5,
        "createdAt": " 2025-01-02 10:00:00 ",
        "deviceid": "wrong case",
    },
    {},
]
JSON_BODIES = [
    json.dumps({"value": RECORDS}),
    json.dumps(RECORDS),
    '{"value": []}',
    "[]",
    '{"value": [{}, 1]}',
    '{"value": {}}',
    "[null]",
    "[] trailing",
    "null",
    "",
    None,
]

RULES = [
    (
        "household_rules",
        "num_children_6_17",
        "clamp",
        "min=0.9;max=9.7;junk;max=8.2",
        None,
        1,
    ),
    (
        "household_rules",
        "head_education_level",
        "manual",
        "head_gender=male;num_household_members=1.0",
        "a'b\\$1",
        0,
    ),
    (
        "household_rules",
        "head_gender",
        "manual",
        "head_education_level=a'b\\$1",
        "M",
        9,
    ),
    (
        "household_rules",
        "num_children_under_5",
        "manual",
        "household_id=9007199254740993",
        "3.9",
        1,
    ),
    (
        "household_rules",
        "num_children_under_5",
        "manual",
        "household_id=7",
        "3000000000",
        1,
    ),
    ("household_rules", "observations", "regex_replace", "regex=(unclosed", "x", 1),
    ("household_rules", "observations", "regex_replace", "regex=(a)", r"\2", 1),
    ("household_rules", "household_id", "upper", None, None, 1),
    ("household_rules", "Head_Gender", "upper", None, None, 1),
    ("individual_rules", "hours_worked", "manual", "hours_worked=100", "99.5", 0),
    (
        "individual_rules",
        "occupation",
        "manual",
        "interview_date=2025-01-02",
        "second day",
        0,
    ),
    ("individual_rules", "interview_date", "manual", None, "2025-6-1", 9),
    ("individual_rules", "interview_date", "clamp", "min=0", None, 9),
    ("individual_rules", "area_code", "clamp", "min=", None, 9),
    (
        "default_rules",
        "enumerator",
        "manual",
        "submission_date=2025-09-01T00:00:00Z",
        "Night Shift",
        9,
    ),
]
CHECKS = [
    (
        "household_suite",
        "values_to_be_in_set",
        "num_household_members",
        {"value_set": ["1", "2.0", " 3", "4", "x"]},
    ),
    (
        "individual_suite",
        "values_to_be_between",
        "hours_worked",
        {"min_value": 0, "max_value": 99, "severity": "critical"},
    ),
    (
        "individual_suite",
        "values_to_be_between",
        "age",
        {"min_value": 0.5, "max_value": 99, "severity": "Odd one"},
    ),
    ("individual_suite", "values_to_be_unique", "age", {"mostly": 0.01}),
    (
        "visit_suite",
        "values_to_be_between",
        "submission_date",
        {"min_value": 0, "max_value": 1},
    ),
    (
        "visit_suite",
        "values_to_be_in_set",
        "submission_date",
        {"value_set": ["2025-09-01 00:00:00"], "mostly": 0.01},
    ),
    ("review_suite", "values_to_be_between", "household_id", {"min_value": 0}),
    ("review_suite", "values_to_be_in_set", "head_gender", {}),
    ("review_suite", "values_to_not_be_null", "HOUSEHOLD_ID", {}),
]
CORRECTIONS = [
    ("water_source", "household_id=7.0", "first", "true", None),
    ("water_source", " household_id = 7 ;note", "loses to no priority", "TRUE", 9),
    (
        "water_source",
        "household_id=8;household_id=7;instanceid=uuid:a",
        "narrow",
        "TRUE",
        None,
    ),
    ("household_id", "household_id=9007199254740993", "-2.9", "TRUE", 1),
    ("num_children_6_17", "household_income_last_month=0", "1e1", "TRUE", 1),
    ("num_children_6_17", "household_id=7", "2147483648", "TRUE", 1),
    ("head_gender", "instanceid=", "a=b", "TRUE", 1),
    ("head_gender", "household_id=seven", "male", "TRUE", 1),
    ("head_gender", "head_gender=male", "male", "TRUE", 0),
    ("head_gender", "household_id=7", "", "TRUE", 1),
    ("head_gender", "household_id=7", "male", " TRUE", 1),
    (None, "household_id=7", "male", "TRUE", 1),
    ("head_gender", "=7", "male", "TRUE", 1),
]
COMMANDS = [
    ("2025-12-02_09-00-00", "publish", None, None),
    ("2025-12-02_09-00-00", "publish", None, True),
    ("2025-12-03_09-00-00", "Publish", None, True),
    ("2025-12-04_09-00-00", "rollback", "2025-12-02_09-00-00", None),
]


def write_empty(source, target):
    for name in (*DATA_TABLES, *CONTROL_TABLES):
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in DATA_TABLES else table,
            f"{target}/{name}.parquet",
        )


def write_awkward(source, target):
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source}/{name}.parquet")
        for name in (*DATA_TABLES, *CONTROL_TABLES)
    }
    extra_rows = {
        name: _make_edge_case_rows(tables[name].schema, overrides, rng)
        for name, overrides in EDGE_CASES_BY_COLUMN.items()
    }
    extra_rows |= _make_edge_case_settings()
    extra_rows["export_files"] = _make_edge_case_files(
        sorted(set(tables["export_files"]["run_ts"].to_pylist()))
    )
    extra_rows["staged_records"] = [
        {
            "staged_file_id": file_id,
            "instanceid": rng.choice([None, "u1", "u2"]),
            "payload": rng.choice("ab"),
        }
        for file_id in [1, 3, 7, 11, 14, 18, 22, 999] * 3
    ]
    for name, table in tables.items():
        rows_with_ids = [
            {table.column_names[0]: 70_000 + i, **row}
            for i, row in enumerate(extra_rows.get(name, []))
        ]
        rows = (
            table.to_pylist()
            + rows_with_ids
            + (rows_with_ids[:20] if name in EDGE_CASES_BY_COLUMN else [])
        )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target}/{name}.parquet"
        )


def _make_edge_case_rows(schema, overrides, rng):
    columns = [field for field in schema if field.name != "visit_id"]
    choices = {
        field.name: overrides.get(field.name, EDGE_CASES_BY_TYPE[str(field.type)])
        for field in columns
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(120)
    ]


def _make_edge_case_files(run_timestamps):
    files = [("household_odd", "csv", body) for body in CSV_BODIES]
    files += [
        ("household_odd", kind, body)
        for kind in ("table", "list")
        for body in JSON_BODIES
    ]
    files += [("../odd: name*", "csv", body) for body in CSV_BODIES[:3]]
    files += [
        ("clinic_exit", "table", JSON_BODIES[0]),
        ("clinic_exit", "xml", "<data/>"),
    ]
    files += [("community_profile", "list", "[{}]"), ("", "csv", CSV_BODIES[2])]
    return [
        {"run_ts": run_ts, "form_id": form_id, "export_kind": kind, "body": body}
        for run_ts, run_files in (
            (run_timestamps[1], files[1:]),
            (run_timestamps[-1], files),
        )
        for form_id, kind, body in run_files
    ]


def _make_edge_case_settings():
    rule_columns = (
        "rule_set",
        "variable",
        "rule_type",
        "parameters",
        "new_value",
        "priority",
    )
    correction_columns = ("variable", "parameters", "new_value", "active", "priority")
    return {
        "forms": [
            {"form_id": name}
            for name in ("household_odd", "../odd: name*", "visits", "")
        ],
        "dataset_configs": [
            {
                "config_name": "odd",
                "file_pattern": "[!a-z]?/odd: name[*].csv",
                "required": True,
            },
            {
                "config_name": "unset",
                "file_pattern": "",
                "validation_suite": "review_suite",
                "required": True,
            },
        ],
        "expectations": [
            {
                "suite": suite,
                "expectation_type": f"expect_column_{kind}",
                "column_name": column,
                **options,
            }
            for suite, kind, column, options in CHECKS
        ],
        "cleaning_rules": [
            {**dict(zip(rule_columns, row)), "active": "TRUE", "note": "🙂" * 51}
            for row in RULES
        ],
        "manual_corrections": [
            dict(zip(correction_columns, row)) for row in CORRECTIONS
        ],
        "publish_commands": [
            dict(zip(("issued_ts", "command", "target_ts", "forced"), row))
            for row in COMMANDS
        ],
    }
