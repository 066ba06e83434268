"""A small landed data set built by the tests: three polls, ten rows.

Assets: ``alpha`` and ``beta`` in every poll (``beta`` renamed in the last),
``stale`` only in the first, ``dust`` with tiny prices and no cap, and
``twin`` sharing a name with ``alpha``. The names, prices and times are made up
for the tests.
"""

from __future__ import annotations

from pathlib import Path

HEADER = "id,symbol,name,current_price,market_cap,total_volume,price_change_percentage_24h,last_updated,collected_at"

POLLS = {
    "2024-12-31 23:55:07": [
        "alpha,alp,Alpha,100,2000000000000,5000,1.5,2024-12-31T23:54:30.000Z,2024-12-31 23:55:07",
        "beta,bet,Beta,10,3000000000,400,-2,2024-12-31T23:54:31.000Z,2024-12-31 23:55:07",
        "stale,dup,Stale,5,999999,30,99,2024-12-31T23:54:32.000Z,2024-12-31 23:55:07",
    ],
    "2025-01-01 00:00:08": [
        "alpha,alp,Alpha,110,2200000000000.0,5100,10,2024-12-31T23:59:30.000Z,2025-01-01 00:00:08",
        "beta,bet,Beta,9,2700000000.0,410,-10,2024-12-31T23:59:31.000Z,2025-01-01 00:00:08",
        'dust,dup,"Dust, Inc",1.23e-05,,,,2024-12-31T23:59:32.000Z,2025-01-01 00:00:08',
    ],
    "2025-01-01 00:05:09": [
        "alpha,alp,Alpha,121,2420000000000,5200,21,2025-01-01T00:04:30.000Z,2025-01-01 00:05:09",
        "beta,bet,Beta Renamed,8,2400000000,420,-20,2025-01-01T00:04:31.000Z,2025-01-01 00:05:09",
        'dust,dup,"Dust, Inc",1.25e-05,,,,2025-01-01T00:04:32.000Z,2025-01-01 00:05:09',
        "twin,twn,Alpha,2.675,2400000000,1,-20,2025-01-01T00:04:33.000Z,2025-01-01 00:05:09",
    ],
}


def write_poll(folder: Path, name: str, lines: list[str], header: str = HEADER) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name}.csv"
    path.write_text(header + "\n" + "\n".join(lines) + "\n")
    return path


def write_polls(folder: Path, which: list[int] | None = None) -> Path:
    """Write the chosen polls (all by default) as one CSV file each."""
    for i, (_, lines) in enumerate(POLLS.items()):
        if which is None or i in which:
            write_poll(folder, f"poll{i}", lines)
    return folder
