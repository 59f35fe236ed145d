"""Reference parsers for export files. CSV is parsed character by character."""

import json
import re
from collections import Counter
from functools import cache

from tests.plain import values
from tests.plain.tables import Table, group_by, load

CSV_NULLS = (None, "", "N/A", "NA", "None", "nan")


def read_csv(body):
    """Parse CSV text into rows, header first. Return None if it is blank or malformed."""
    text = body.removeprefix("\ufeff")
    rows = []
    fields = [""]
    state = "line start"
    pos = 0
    while pos < len(text):
        character, pair = text[pos], text[pos : pos + 2]
        pos += 2 if pair == ('""' if state == "quoted" else "\r\n") else 1
        if state == "quoted":
            if character == '"' and pair != '""':
                state = "plain"
            else:
                fields[-1] += character
        elif character == "\n" or pair == "\r\n":
            rows += [] if state == "line start" else [fields]
            fields, state = [""], "line start"
        elif character == ",":
            fields, state = [*fields, ""], "field start"
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            fields[-1], state = fields[-1] + character, "plain"
    rows += [] if state == "line start" else [fields]
    if (
        state == "quoted"
        or not values.strip(text)
        or max(map(len, rows)) > len(rows[0])
    ):
        return None
    return rows


def flatten_json(node, prefix=""):
    flattened = {}
    for key, value in node.items():
        if isinstance(value, dict):
            flattened |= flatten_json(value, f"{prefix}{key}/")
        else:
            flattened[prefix + key] = (
                value if isinstance(value, str | None) else json.dumps(value)
            )
    return flattened


def read_json(kind, body):
    """Parse a JSON page into flattened records. Return None if it is malformed."""
    try:
        page = json.loads(body, parse_int=str, parse_float=str)
        records = page["value"] if kind == "table" else page
        return (
            [flatten_json(record) for record in records]
            if isinstance(records, list)
            else None
        )
    except (ValueError, TypeError, KeyError, AttributeError):
        return None


@cache
def files(data_dir):
    """Return all files in ID order, adding ``header`` and ``records`` (None if unreadable)."""
    parsed = []
    for file in sorted(
        load(data_dir, "export_files").rows, key=lambda file: file["file_id"]
    ):
        header = records = None
        if file["body"] is not None and file["export_kind"] in ("table", "list"):
            records = read_json(file["export_kind"], file["body"])
        elif (
            file["body"]
            and file["export_kind"] == "csv"
            and (rows := read_csv(file["body"]))
        ):
            header = tuple(rows[0])
            records = [row + [None] * (len(header) - len(row)) for row in rows[1:]]
        parsed.append({**file, "header": header, "records": records})
    return parsed


def list_run_timestamps(data_dir):
    return sorted({file["run_ts"] for file in files(data_dir)})


def latest_files(data_dir):
    latest = list_run_timestamps(data_dir)[-1:]
    return [file for file in files(data_dir) if file["run_ts"] in latest]


def readable(candidates, kind):
    return [
        f for f in candidates if f["export_kind"] == kind and f["records"] is not None
    ]


def csv_exports(data_dir):
    groups = group_by(
        readable(files(data_dir), "csv"),
        lambda f: (f["run_ts"], f["form_id"], f["header"]),
    )
    return [
        {
            **export_files[0],
            "export_id": export_files[0]["file_id"],
            "files": len(export_files),
            "records": [record for file in export_files for record in file["records"]],
        }
        for export_files in groups.values()
    ]


def csv_columns(data_dir):
    """Yield one entry per CSV export and column position, with the column's values in ``cells``."""
    for export in csv_exports(data_dir):
        for index, name in enumerate(export["header"]):
            cells = [record[index] for record in export["records"]]
            non_blank_count = sum(bool(values.strip(cell)) for cell in cells)
            profile = {"cells": cells, "records": len(cells), "filled": non_blank_count}
            yield {**export, "position": index + 1, "original_name": name, **profile}


def select_best_export(form_files):
    """Summarise a form's files from one run, using the first fully readable export kind."""
    for kind in ("csv", "table", "list"):
        candidates = [file for file in form_files if file["export_kind"] == kind]
        if candidates and candidates == readable(form_files, kind):
            submissions = sum(len(file["records"]) for file in candidates)
            return {
                "status": "success" if submissions else "no_data",
                "export_kind": kind,
                "files": len(candidates),
                "submissions": submissions,
                "size_bytes": sum(len(file["body"].encode()) for file in candidates),
            }
    empty_summary = {"export_kind": None, "files": 0, "submissions": 0, "size_bytes": 0}
    return {"status": "error" if form_files else "no_data", **empty_summary}


def staged_datasets(data_dir, run_ts):
    """Return a table per form from the run's CSV files that share its first readable header."""
    datasets = {}
    for export in csv_exports(data_dir):
        if export["run_ts"] == run_ts and export["form_id"] not in datasets:
            names = [name.lower() for name in export["header"]]
            rows = [
                {name: csv_text(record[names.index(name)]) for name in names}
                for record in export["records"]
            ]
            datasets[export["form_id"]] = Table(dict.fromkeys(names, "string"), rows)
    return datasets


def csv_text(cell):
    return None if cell in CSV_NULLS else cell


def normalize_json_cell(cell):
    return (
        None if values.strip(cell) in (None, "", "nan", "None") else values.strip(cell)
    )


def last_key(path):
    return path.rsplit("/", 1)[-1]


def sanitize_name(path):
    return "".join(
        c if c.isalnum() or c in "-_" else "_" for c in last_key(path)
    ).strip("_")


def is_unnamed(header):
    name = values.strip(header)
    generic = re.fullmatch(
        r"\d{1,3}|(field|var|col)_?\d*", name, re.ASCII | re.IGNORECASE
    )
    return (
        name in ("", "nan") or name.startswith(("Unnamed", "Column")) or bool(generic)
    )


def deduplicate_names(names):
    seen = Counter()
    for name in names:
        seen[name and name.lower()] += 1
        count = seen[name and name.lower()]
        yield name if name is None or count == 1 else f"{name}_{count}"
