"""Builders for test match files. All teams, players and scores are fictional."""

import datetime
import json
import os
from pathlib import Path

FIRST_ARRIVAL = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)


def ball(
    batter="Ann", bowler="Zoe", runs=0, non_striker="Bea", out=None, **extras
) -> dict:
    """Build a delivery. `out` is the batter's dismissal kind; `extras` maps extra types to runs."""
    extra_runs = sum(filter(None, extras.values()))
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": non_striker,
        "runs": {"batter": runs, "extras": extra_runs, "total": runs + extra_runs},
        **({"extras": extras} if extras else {}),
        **({"wickets": [{"kind": out, "player_out": batter}]} if out else {}),
    }


def innings(team: str, overs: dict[int, list[dict]], **fields) -> dict:
    """Build an innings. `overs` maps each zero-based over number to its deliveries."""
    over_records = [
        {"over": number, "deliveries": balls} for number, balls in overs.items()
    ]
    return {"team": team, "overs": over_records, **fields}


def match(*match_innings: dict, teams=("Owls", "Yaks"), runs=4, **info) -> str:
    """Return a match as a JSON string. By default the first team scores `runs` off one ball."""
    defaults = {
        "match_type": "T20",
        "gender": "female",
        "team_type": "international",
        "dates": ["2025-02-27"],
        "event": {"name": "Cup"},
        "teams": teams,
        "toss": {"winner": teams[0], "decision": "bat"},
        "players": {teams[0]: ["Ann", "Bea"], teams[1]: ["Zoe"]},
    }
    match_innings = match_innings or [innings(teams[0], {0: [ball(runs=runs)]})]
    return json.dumps({"info": defaults | info, "innings": match_innings})


def upload(filename: str, content: str | None, minute: int = 0) -> dict:
    """Build a `landing_files` row."""
    arrived_at = FIRST_ARRIVAL + datetime.timedelta(minutes=minute)
    return {"filename": filename, "content": content, "arrived_at": arrived_at}


def write_uploads(folder: Path, *uploads: dict) -> str:
    """Write `uploads` to `folder`, setting each file's modification time to its `arrived_at`."""
    for row in uploads:
        path = folder / row["filename"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(row["content"], encoding="utf-8")
        os.utime(path, (row["arrived_at"].timestamp(),) * 2)
    return str(folder)
