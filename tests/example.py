"""Small synthetic raw feeds whose expected results were calculated by hand."""

from __future__ import annotations

import json
from pathlib import Path

CONFIRMED = """\
Province/State,Country/Region,Lat,Long,1/22/20,1/23/20,1/24/20,1/25/20
Georgia,US,33,-84,10,40,100,160
Hubei,China,30,112,90,120,200,260
"King County, WA",US,48,-122,1,5,5,20
Shanghai,China,32,122,0,10,,30
Washington,US,47,-121,20,30,60,50
"Washington, D.C.",US,39,-77,0,0,2,3
,Georgia,42,43,0,1,1,4
,"Korea, South",36,128,50,120,90,130
"""
DEATHS = """\
state,country,lat,long,2020-01-24,2020-01-25
"King County, WA",US,48,-122,1.0,3.0
Washington,US,47,-121,2.0,7.0
"""
RECOVERED = "state,country,lat,long,20200122\n"

TESTS = [
    {"state": state, "date": day, "positive": positive, "total": total}
    for state, day, positive, total in [
        ("WA", 20200305, 180, 900),
        ("NY", 20200305, 300, 1000),
        ("WA", 20200301, 50, 200),
        ("GU", 20200303, 3, 20),
        ("WA", 20200303, 120, 500),
        ("NY", 20200303, 100, 400),
        ("WA", 20200302, None, 300),
    ]
]


def write_example_feeds(output_dir: Path, **overrides: str | None) -> str:
    """Write the four feeds. Keyword arguments override a feed's content; ``None`` omits it."""
    feeds = {"conf": CONFIRMED, "death": DEATHS, "recovered": RECOVERED}
    feeds |= {"tests": json.dumps(TESTS, indent=1)} | overrides
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in feeds.items():
        if text is not None:
            (output_dir / f"{name}.{'json' if name == 'tests' else 'csv'}").write_text(
                text
            )
    return str(output_dir)
