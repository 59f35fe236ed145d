"""Test the ingest queries against a pure Python reference implementation."""

from collections import Counter, defaultdict
from itertools import zip_longest

from fieldcheck.queries import ingest
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal
from tests.plain import exports, tables, values
from tests.plain.tables import group_by, load


def filter_household_files(files):
    return [file for file in files if file["form_id"].startswith("household")]


def enumerate_records(files):
    for file in files:
        for record_no, record in enumerate(file["records"], 1):
            yield {**file, "record_no": record_no}, record


def get_field_value(name, fields):
    return next(
        (cell for path, cell in fields if exports.last_key(path).lower() == name), None
    )


def count_submissions(files):
    by_kind = (exports.readable(files, kind) for kind in ("csv", "table", "list"))
    return max(
        sum(len(file["records"]) for file in kind_files) for kind_files in by_kind
    )


def is_sparse(column, min_fill_percent):
    return (
        column["filled"] == 0
        or column["filled"] * 100 < min_fill_percent * column["records"]
    )


def test_ingests_each_form_from_best_export(spark, data_dir):
    by_form = group_by(exports.latest_files(data_dir), lambda file: file["form_id"])
    expected = [
        form | exports.select_best_export(by_form[form["form_id"]])
        for form in load(data_dir, "forms").rows
    ]
    assert_rows_equal(ingest.ingest_all_forms(spark, data_dir), expected)


def test_dry_run_counts_largest_export_of_selected_forms(spark, data_dir):
    by_form = group_by(exports.latest_files(data_dir), lambda file: file["form_id"])
    selected = [
        {**form, "submissions": count_submissions(by_form[form["form_id"]])}
        for form in load(data_dir, "forms").rows
        if form["form_id"] in ("household_baseline", "water_points", "clinic_exit")
    ]
    total = sum(form["submissions"] for form in selected)
    assert_rows_equal(
        ingest.ingest_dry_run(spark, data_dir),
        [{**f, "total_submissions": total} for f in selected],
    )


def test_counts_submissions_per_run_and_form(spark, data_dir):
    by_run_form = group_by(
        exports.files(data_dir), lambda file: (file["run_ts"], file["form_id"])
    )
    expected = [(*key, count_submissions(files)) for key, files in by_run_form.items()]
    assert_rows_equal(ingest.form_submission_counts(spark, data_dir), expected)


def test_parses_csv_into_typed_rows_and_quarantines_corrupt_files(
    spark, data_dir, tmp_path
):
    files = [
        f
        for f in filter_household_files(exports.latest_files(data_dir))
        if f["export_kind"] == "csv"
    ]
    expected = [
        source
        | {
            name: values.parse_value(
                exports.csv_text(get_field_value(name, zip(source["header"], record))),
                dtype,
            )
            for name, dtype in load(data_dir, "households").types.items()
        }
        for source, record in enumerate_records(exports.readable(files, "csv"))
    ]
    assert_rows_equal(
        ingest.ingest_csv_exports(spark, data_dir, str(tmp_path)), expected
    )
    quarantine_df = Warehouse(spark, str(tmp_path)).read_across(
        "household_csv_quarantine", ["as_of"]
    )
    corrupt = [file for file in files if file["records"] is None]
    assert_rows_equal(
        quarantine_df.filter("reason IS NOT NULL").select("file_id", "body"), corrupt
    )


def test_parses_nested_pages_into_typed_rows(spark, data_dir):
    files = exports.readable(filter_household_files(exports.files(data_dir)), "table")
    expected = [
        source
        | {
            name: values.parse_value(
                exports.normalize_json_cell(
                    get_field_value(name, sorted(record.items()))
                ),
                dtype,
            )
            for name, dtype in load(data_dir, "households").types.items()
        }
        for source, record in enumerate_records(files)
    ]
    assert_rows_equal(ingest.ingest_table_pages(spark, data_dir), expected)


def test_parses_submission_lists_into_typed_rows(spark, data_dir):
    types = {"submitterId": "bigint", "createdAt": "timestamp_ntz"}
    expected = [
        source
        | {
            key.lower(): values.parse_value(
                exports.normalize_json_cell(record.get(key)), types.get(key, "string")
            )
            for key in (
                "instanceId",
                "submitterId",
                "deviceId",
                "createdAt",
                "reviewState",
            )
        }
        for source, record in enumerate_records(
            exports.readable(exports.files(data_dir), "list")
        )
    ]
    assert_rows_equal(ingest.ingest_submission_lists(spark, data_dir), expected)


def test_run_summary_logs_each_run_once(spark, data_dir, tmp_path):
    expected = []
    for run_ts, files in group_by(
        exports.files(data_dir), lambda file: file["run_ts"]
    ).items():
        forms = [
            exports.select_best_export(group)
            for group in group_by(files, lambda f: f["form_id"]).values()
        ]
        statuses = [form["status"] for form in forms]
        totals = [
            sum(form[metric] for form in forms)
            for metric in ("submissions", "size_bytes")
        ]
        expected.append(
            (
                run_ts,
                len(forms),
                *map(statuses.count, ("success", "no_data", "error")),
                *totals,
            )
        )
    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_run_summary(spark, data_dir, str(tmp_path)), expected
        )


def test_merge_deduplicates_submissions_and_is_idempotent(spark, data_dir, tmp_path):
    files = exports.readable(exports.files(data_dir), "csv")
    records = [
        source
        | {
            "instanceid": get_field_value("instanceid", zip(source["header"], record)),
            "household_ref": get_field_value(
                "household_id", zip(source["header"], record)
            )
            or None,
        }
        for source, record in enumerate_records(
            sorted(files, key=lambda file: file["run_ts"])
        )
    ]
    latest_run_by_form = {
        file["form_id"]: file["run_ts"]
        for file in sorted(files, key=lambda f: f["run_ts"])
    }
    expected = [
        {
            **versions[-1],
            "first_run_ts": versions[0]["run_ts"],
            "last_run_ts": versions[-1]["run_ts"],
            "runs_seen": len({version["run_ts"] for version in versions}),
            "vanished": latest_run_by_form[form_id] > versions[-1]["run_ts"],
        }
        for (form_id, instanceid), versions in group_by(
            records, lambda r: (r["form_id"], r["instanceid"])
        ).items()
        if values.strip(instanceid)
    ]
    for _ in range(2):
        assert_rows_equal(
            ingest.merge_export_runs(spark, data_dir, str(tmp_path)), expected
        )


def test_routes_datasets_by_first_matching_config(spark, data_dir):
    names = {form["form_id"] for form in load(data_dir, "forms").rows} | set(
        tables.DATASETS
    )
    expected = [
        (n, tables.suite_name(data_dir, n), tables.rule_set_name(data_dir, n))
        for n in names
    ]
    assert_rows_equal(ingest.dataset_routing(spark, data_dir), expected)


def test_required_datasets_are_present_only_when_non_empty(spark, data_dir):
    received_forms = {
        file["form_id"] for file in exports.latest_files(data_dir) if file["records"]
    }
    expected = []
    for config in load(data_dir, "dataset_configs").rows:
        if config["required"]:
            count = sum(tables.fits(config, name) for name in received_forms)
            expected.append({**config, "arrived_forms": count, "present": count > 0})
    assert_rows_equal(ingest.required_datasets(spark, data_dir), expected)


def test_sanitizes_and_deduplicates_headers(spark, data_dir):
    expected = []
    for export in exports.csv_exports(data_dir):
        headers = list(enumerate(export["header"], 1))
        names = exports.deduplicate_names(
            (
                None
                if exports.is_unnamed(header)
                else exports.sanitize_name(header) or f"field_{position}"
            )
            for position, header in headers
        )
        expected += [
            (export["export_id"], *header, name is None, name)
            for header, name in zip(headers, names)
        ]
    assert_rows_equal(ingest.normalize_headers(spark, data_dir), expected)


def test_renames_or_drops_unnamed_columns(spark, data_dir):
    unnamed = [
        c
        for c in exports.csv_columns(data_dir)
        if exports.is_unnamed(c["original_name"])
    ]
    expected = [
        {**c, "dropped": True, "column_name": None} for c in unnamed if is_sparse(c, 5)
    ]
    for dense_columns in group_by(
        (c for c in unnamed if not is_sparse(c, 5)), lambda c: c["export_id"]
    ).values():
        for ordinal, column in enumerate(dense_columns, 1):
            name = f"field_{column['position']}_unnamed_{ordinal}"
            expected.append({**column, "dropped": False, "column_name": name})
    assert_rows_equal(ingest.repair_unnamed_columns(spark, data_dir), expected)


def test_reports_and_drops_sparse_columns(spark, data_dir, tmp_path):
    columns = [
        {**column, "dropped": is_sparse(column, 2)}
        for column in exports.csv_columns(data_dir)
    ]
    assert_rows_equal(
        ingest.drop_sparse_columns(spark, data_dir, str(tmp_path)), columns
    )
    records = []
    for export_id, group in group_by(
        columns, lambda column: column["export_id"]
    ).items():
        dense_columns = [column for column in group if not column["dropped"]]
        header = [column["original_name"] for column in dense_columns]
        records += [
            (export_id, header, [c["cells"][i] for c in dense_columns])
            for i in range(group[0]["records"])
        ]
    stored_df = Warehouse(spark, str(tmp_path)).read("dense_records")
    assert_rows_equal(stored_df.select("export_id", "header", "fields"), records)


def test_schema_inference_considers_every_value(spark, data_dir):
    expected = []
    for column in exports.csv_columns(data_dir):
        texts = [cell for cell in column["cells"] if cell not in exports.CSV_NULLS]
        dtype = values.inferred_type(texts)
        has_nulls = len(texts) < column["records"]
        expected.append(
            {
                **column,
                "inferred_type": dtype,
                "value_count": len(texts),
                "has_nulls": has_nulls,
            }
        )
    assert_rows_equal(ingest.infer_export_schema(spark, data_dir), expected)


def test_compares_household_headers_with_expected_columns(spark, data_dir):
    schema_cols = list(load(data_dir, "households").types)
    expected = []
    for export in filter_household_files(exports.csv_exports(data_dir)):
        header = [name.lower() for name in export["header"]]
        mismatches = (
            i for i, (a, b) in enumerate(zip_longest(header, schema_cols), 1) if a != b
        )
        expected.append(
            {
                **export,
                "success": header == schema_cols,
                "first_difference": next(mismatches, None),
                "missing_count": len(set(schema_cols) - set(header)),
                "unexpected_count": len(set(header) - set(schema_cols)),
            }
        )
    assert_rows_equal(ingest.expect_columns_match(spark, data_dir), expected)


def test_flattens_pages_into_cells_for_all_forms(spark, data_dir):
    pages = exports.readable(exports.latest_files(data_dir), "table")
    expected = []
    for files in group_by(pages, lambda file: file["form_id"]).values():
        records = list(enumerate_records(files))
        filled = [
            path
            for _, record in records
            for path, text in record.items()
            if values.strip(text)
        ]
        dense_paths = [
            path
            for path in sorted(set(filled))
            if filled.count(path) * 50 >= len(records)
        ]
        for path, name in zip(
            dense_paths,
            exports.deduplicate_names(
                exports.sanitize_name(p) or "field" for p in dense_paths
            ),
        ):
            expected += [
                {
                    **source,
                    "path": path,
                    "column_name": name,
                    "cell_value": exports.normalize_json_cell(record.get(path)),
                }
                for source, record in records
            ]
    assert_rows_equal(ingest.flatten_export_pages(spark, data_dir), expected)


def test_reconciles_submissions_across_export_kinds(spark, data_dir):
    kinds = ("csv", "table", "list")
    files = [file for file in exports.files(data_dir) if file["records"] is not None]
    export_keys = {
        (file["run_ts"], file["form_id"], file["export_kind"]) for file in files
    }
    submission_counts = defaultdict(Counter)
    for file, record in enumerate_records(files):
        fields = (
            zip(file["header"], record) if file["header"] else sorted(record.items())
        )
        if instanceid := exports.normalize_json_cell(
            get_field_value("instanceid", fields)
        ):
            submission_counts[file["run_ts"], file["form_id"], instanceid][
                file["export_kind"]
            ] += 1
    expected, last_answered_ts = [], {}
    for (run_ts, *key), by_kind in sorted(submission_counts.items()):
        counts = [
            by_kind[k] if (run_ts, key[0], k) in export_keys else None for k in kinds
        ]
        status = (
            "no_answers"
            if set(by_kind) == {"list"}
            else "partial" if 0 in counts else "complete"
        )
        if status != "no_answers":
            last_answered_ts[tuple(key)] = run_ts
        expected.append(
            (run_ts, *key, *counts, status, last_answered_ts.get(tuple(key)))
        )
    assert_rows_equal(ingest.reconcile_submissions(spark, data_dir), expected)


def test_detects_schema_drift_from_first_export(spark, data_dir):
    def is_compatible(text, dtype):
        inferred = values.inferred_type([text])
        return dtype in (None, "string", inferred) or (inferred, dtype) == (
            "bigint",
            "double",
        )

    by_run = defaultdict(lambda: defaultdict(list))
    for column in exports.csv_columns(data_dir):
        name = column["original_name"]
        if column["header"].index(name) + 1 == column["position"]:
            texts = filter(exports.csv_text, column["cells"])
            by_run[column["form_id"], column["run_ts"]][name] += texts
    expected, schemas = [], {}
    for (form_id, run_ts), by_column in sorted(by_run.items()):
        types = {name: values.inferred_type(texts) for name, texts in by_column.items()}
        frozen_schema = schemas.setdefault(form_id, types)
        for name in frozen_schema | types:
            texts, dtype = by_column.get(name, []), frozen_schema.get(name)
            observed = types[name] if texts else None
            staged = sum(is_compatible(t, dtype) for t in texts)
            drift = "same" if observed in (None, dtype) else "retyped"
            drift = "added" if dtype is None else drift if name in types else "dropped"
            counts = (staged, len(texts) - staged)
            expected.append((form_id, run_ts, name, dtype, observed, drift, *counts))
    assert_rows_equal(ingest.freeze_export_schemas(spark, data_dir), expected)
