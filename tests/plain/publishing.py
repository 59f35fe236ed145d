"""Reference implementation that replays publish and rollback commands in order."""

from tests.plain.tables import group_by, load


def staged_files(data_dir):
    records = group_by(
        load(data_dir, "staged_records").rows, lambda row: row["staged_file_id"]
    )
    return [
        {**file, "rows": records[file["staged_file_id"]]}
        for file in load(data_dir, "staged_files").rows
    ]


def latest_file_per_dataset(files):
    by_dataset = group_by(files, lambda file: file["dataset"])
    return {
        name: max(group, key=lambda file: file["run_ts"])
        for name, group in by_dataset.items()
    }


def replay_commands(data_dir):
    """Return the state after each command and the staged files still pending at the end."""
    pending, backups, states = staged_files(data_dir), {}, []
    live_version, live = None, {}
    for command in sorted(
        load(data_dir, "publish_commands").rows, key=lambda row: row["command_id"]
    ):
        success, backup_version, issued_ts = False, None, command["issued_ts"]
        if command["command"] == "publish":
            latest = latest_file_per_dataset(
                file for file in pending if file["run_ts"] <= issued_ts
            )
            if success := bool(command["forced"]) or any(
                file["rows"] for file in latest.values()
            ):
                if backup_version := live_version:
                    backups[issued_ts] = live_version, live
                live_version, live = issued_ts, latest
                pending = [file for file in pending if file["run_ts"] > issued_ts]
        elif command["command"] == "rollback" and (
            success := command["target_ts"] in backups
        ):
            live_version, live = backups[command["target_ts"]]
        states.append(
            {
                **command,
                "success": success,
                "live": live,
                "live_version": live_version,
                "live_datasets": len(live),
                "live_records": sum(len(file["rows"]) for file in live.values()),
                "backup_version": backup_version,
            }
        )
    return states, pending
