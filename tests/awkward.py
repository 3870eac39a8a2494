"""Small edge-case tables for the tests. All data, including the malformed CSV lines, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np

NAN = float("nan")
HOUR = timedelta(hours=1)
# DST transitions in the test session's time zone skip 01:00 on 2018-03-25 and 2019-03-31.
LAST_HOUR = datetime(2018, 3, 26, 12)
FIRST_REPORT_TIME = datetime(2019, 3, 27, 22, 30)

VALID_TIMESTAMP = "2019-12-28 20:15:00"
EDGE_CASE_INCIDENT_LINES = [
    "",
    " ",
    ",,,,,,,,,",
    "incident_date,to_road,affected_roads,cause,category,magnitude,length,delay,latitude,longitude",
    f"{VALID_TIMESTAMP},,,,,,,,,",
    f'"{VALID_TIMESTAMP}","","","","","","","","",""',
    f"{VALID_TIMESTAMP},a,b,c,d,e,120,-0,1.5,-2.25",
    f'{VALID_TIMESTAMP}.000000,"a",b,c,d,e,"120.0",0.0,01.50,-2.25',
    f"{VALID_TIMESTAMP}.5, a ,b\\,#c,\t,e,1,2,3,4",
    f'{VALID_TIMESTAMP},"a, ""b""","""",",",""",""",e,1,2,3,4',
    f'{VALID_TIMESTAMP},"{"long, " * 3000}{2 * chr(34) * 3000}",,,,,1,2,3,4',
    f'{VALID_TIMESTAMP},"open,b,c,d,e,1,2,3,4',
    f'{VALID_TIMESTAMP},st"ray,b,c,d,e,1,2,3,4',
    f'{VALID_TIMESTAMP},"a"x,b,c,d,e,1,2,3,4',
    f'{VALID_TIMESTAMP}, "a",b,c,d,e,1,2,3,4',
    f"{VALID_TIMESTAMP},a,b,c,d,e,1,2,3",
    f"{VALID_TIMESTAMP},a,b,c,d,e,1,2,3,4,",
    *(
        f"{time},a,b,c,d,e,1,2,3,x"
        for time in (
            *(
                "2019-02-30 10:00:00",
                "2019-12-28 24:00:00",
                "2019-12-28 10:00:60",
                "0000-01-01 00:00:00",
            ),
            *(
                "2019-12-28T10:00:00",
                "2019-12-28",
                "2019-12-8 10:00:00",
                "2019-12-28 10:00:00Z",
            ),
            *(
                f"{VALID_TIMESTAMP}.",
                f"{VALID_TIMESTAMP}.1234567",
                f" {VALID_TIMESTAMP}",
            ),
        )
    ),
    *(
        f"{VALID_TIMESTAMP},a,b,c,d,e,1,2,3,{number}"
        for number in (
            "1e3",
            "+1",
            ".5",
            "5.",
            " 1",
            "NaN",
            "-",
            "４２",
            '"1,5"',
            "1d",
            "4\r",
            "4 ",
        )
    ),
    "2019-12-27 03:00:00,before the calendar,,,,,1,2,3,4",
    "2019-12-31 23:59:59.999999,last instant,,,,,1,2,3,4",
    "2020-01-01 00:00:00,after the calendar,,,,,1,2,3,4",
]


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    hourly_counts = _make_hourly_counts(rng)
    rows_by_table = {
        "events": _make_events(rng),
        "incidents": _with_duplicates(rng, _make_incidents(rng)),
        "incident_lines": _make_incident_lines(rng),
        "hourly_counts": hourly_counts,
        "temperatures": _with_duplicates(rng, _make_temperatures(rng)),
        "temperature_lines": _make_temperature_lines(rng),
        "labeled_grids": _make_labeled_grids(rng),
        "training_runs": _make_training_runs(),
        "training_log": _with_duplicates(rng, _make_training_log(rng)),
        "forecast_log": _with_duplicates(rng, _make_forecast_log(rng, hourly_counts)),
        "zone_models": _make_zone_models(),
        "saved_models": _make_saved_models(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def month_start(month_offset: int) -> date:
    """Return the first day of the month ``month_offset`` months after January 1860."""
    return date(1860 + month_offset // 12, month_offset % 12 + 1, 1)


def _with_duplicates(rng, rows):
    """Duplicate 10% of the rows, and add skew by repeating one row until it is about a third of the table."""
    return rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * (len(rows) // 2)


def _maybe_missing(rng, value, missing_rate=0.1):
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _make_events(rng):
    values = [1.5, -2.25, 7.0, None, NAN, math.inf, -math.inf]
    times = [
        None,
        *(datetime(1969, 12, 31, 18) + timedelta(minutes=47 * i * i) for i in range(9)),
    ]
    return [
        (i // 2, rng.choice(times), None, "click", rng.choice(values), None)
        for i in range(60)
    ]


def _make_incidents(rng):
    roads = [
        None,
        "",
        "EN612-2 (N740)",
        "n12 Lane",
        "N４２ Way",
        "N007",
        "N",
        "Plain Street",
    ]
    magnitudes = [
        "Moderate",
        "Major",
        "Minor",
        "Undefined",
        "Unknown Delay",
        "major",
        "Minor ",
        "",
        None,
    ]
    rows = []
    for i in range(420):
        time = FIRST_REPORT_TIME + timedelta(
            minutes=0 if i % 3 == 0 else rng.randrange(13_000)
        )
        arrival = time + timedelta(days=rng.choice([0, 0, 0, 2, 16]))
        text_fields = (
            *(
                rng.choice(roads),
                rng.choice([None, None, "", "N1", "N1,N2"]),
                rng.choice([None, "two\nlines"]),
            ),
            *(rng.choice(["Jam", "jam", "", None]), rng.choice(magnitudes)),
        )
        measures = (
            rng.choice([rng.randrange(40), 9000]) if i % 9 == 0 else rng.randrange(40)
        ), rng.randrange(-1, 9)
        measures = [
            _maybe_missing(rng, float(value))
            for value in (*measures, rng.gauss(41, 0.1), -8.1)
        ]
        city = rng.choice(["Big", "Big", "big", "Café", "Café", "", None])
        rows.append(
            (
                i if i % 3 == 0 else i // 3 * 3,
                city,
                time,
                arrival,
                *text_fields,
                *measures,
            )
        )
    dst_gap_time = datetime(2019, 3, 31, 1, 30)
    rows.append((1000, "Blank", dst_gap_time, dst_gap_time, *[None] * 7, NAN, None))
    # 1/32 is 3.125% and 31/32 is 96.875%; both are rounding ties at two decimal places.
    for i in range(32):
        text_fields = None, None, None, "Jam", "Minor" if i else "Major"
        rows.append(
            (
                2000 + i,
                "Tie",
                dst_gap_time,
                dst_gap_time,
                *text_fields,
                0.1,
                0.1,
                0.1,
                -8.1,
            )
        )
    return list({row[:1] + row[2:3]: row for row in rows}.values())


def _make_incident_lines(rng):
    def make_valid_line():
        time = datetime(2019, 12, 27, 12) + timedelta(minutes=30 * rng.randrange(220))
        return f"{time},Some Road (N{rng.randrange(3)}),,,Jam,Minor,{rng.choice(['', 5, 7.5])},{rng.randrange(3)},1,2"

    files = [
        ("Big", EDGE_CASE_INCIDENT_LINES),
        (
            "Big",
            EDGE_CASE_INCIDENT_LINES[4:11] + [make_valid_line() for _ in range(150)],
        ),
        (' Odd, "name" ', [make_valid_line() for _ in range(40)]),
        ("Late", [f"2020-01-05 10:00:00,1,,,,,{'9' * 18},{'9' * 19},-3,4.0"]),
        ("Broken", ["only", "bad lines"]),
        ("Silent", []),
    ]
    return [
        (file_id, line_no, city, line)
        for file_id, (city, lines) in enumerate(files)
        for line_no, line in enumerate(
            [f"{VALID_TIMESTAMP},a header,,,,,1,2,3,4", *lines], 1
        )
    ]


def _make_hourly_counts(rng):
    def sample_daily_cycle(hour):
        return round(max(0.0, 9 + 8 * math.sin(hour * math.pi / 12) + rng.gauss(0, 2)))

    random_walk = np.cumsum(np.random.default_rng(1).integers(-3, 4, 400)) + 200
    series_specs = [
        (n, sample_daily_cycle)
        for n in (1, 3, 4, 10, 50, 51, 55, 57, 69, 70, 129, 130, 131, 1400)
    ]
    series_specs += [
        (140, lambda hour: 0),
        (140, lambda hour: 7),
        (150, lambda hour: 3 * hour),
    ]
    series_specs += [
        (150, lambda hour: hour % 5),
        (150, lambda hour: 40 * (hour == 1)),
        (400, random_walk.__getitem__),
    ]
    rows = []
    for series_id, (n, count_fn) in enumerate(series_specs):
        for hour in range(n):
            if n < 1000 or hour not in (200, 201, 1390):
                value = float(count_fn(hour))
                measures = (
                    (rng.random() * 900, rng.random() * 1e-5, 41 + 1 / 3, -1.2345e8)
                    if value
                    else (0.0,) * 4
                )
                rows.append(
                    (series_id, LAST_HOUR - (n - 1 - hour) * HOUR, value, *measures)
                )
    sparse_times = [datetime(1969, 1, 1) + timedelta(days=40 * i) for i in range(140)]
    return rows + [
        (-5, time, float(rng.randrange(30)), 1.0, 2.0, 3.0, 4.0)
        for time in sparse_times
    ]


def _make_temperatures(rng):
    def make_seasonal_values(month):
        average = round(
            10
            + 7 * math.sin(month * math.pi / 6)
            + rng.gauss(0, 0.5)
            + 50 * (month == 77),
            2,
        )
        values = average, 0.3, average + 5, 0.2, average - 5, 0.1, 14.0, 0.05
        return [_maybe_missing(rng, value, 0.004) for value in values]

    zones = {
        1: [
            (month, make_seasonal_values(month)) for month in range(2040) if month % 97
        ],
        2: [(month, make_seasonal_values(month)) for month in range(130)],
        3: [(month, [11.1] * 8) for month in range(30)],
        4: [(month, [None, *make_seasonal_values(month)[1:]]) for month in range(14)],
        5: [(month, [rng.choice([None, NAN]) for _ in range(8)]) for month in range(4)],
        6: [(0, [0.0] * 8), (1, [-0.0] * 8)],
    }
    for zone, n in ((7, 1), (8, 12), (9, 13), (10, 14), (11, 16)):
        zones[zone] = [
            (month, [month % 5 + 0.5] * 6 + [None, NAN]) for month in range(n)
        ]
    return [
        (zone, month_start(month), *values)
        for zone, rows in zones.items()
        for month, values in rows
    ]


def _make_temperature_lines(rng):
    def make_valid_line(month):
        return f"{month_start(month)}," + ",".join(
            rng.choice(["", "1.5", '"-2"', str(month)]) for _ in range(8)
        )

    bad_lines = [
        "",
        "dt,a,b,c,d,e,f,g,h",
        "1860-02-30,1,2,3,4,5,6,7,8",
        "1860-02-01,1,2,3",
        "1860-02-01,x,2,3,4,5,6,7,8",
    ]
    bad_lines += [
        "1860-2-01,1,2,3,4,5,6,7,8",
        "1860-02-01 00:00:00,1,2,3,4,5,6,7,8",
        ",1,2,3,4,5,6,7,8",
    ]
    files = [
        (2, date(2020, 5, 1)),
        (2, date(2020, 5, 1)),
        (2, date(2020, 1, 1)),
        (99, date(2020, 1, 1)),
    ]
    return [
        (file_id, line_no, zone, published, text)
        for file_id, (zone, published) in enumerate(files)
        for line_no, text in enumerate(
            [
                "header",
                "1860-03-01,,,,,,,,",
                *bad_lines,
                *(make_valid_line(rng.randrange(120, 140)) for _ in range(15)),
            ],
            1,
        )
    ]


def _make_labeled_grids(rng):
    def make_image(label):
        return [
            [rng.randrange(60) + 195 * ((8 * r + c) % 10 == label) for c in range(8)]
            for r in range(8)
        ]

    rows = [(i * 7 - 100, make_image(i % 9), i % 9) for i in range(150)]
    blank = [[0] * 8] * 8
    edge_cases = [
        (rows[0][1], None),
        (None, 3),
        (None, None),
        (blank, 1),
        (blank, 2),
        ([[255] * 8] * 8, 0),
    ]
    return rows + [(2**62 + i, *sample) for i, sample in enumerate(edge_cases)]


def _make_training_runs():
    defaults = {
        "family": "lstm_model",
        "obs": 80,
        "ml": 2,
        "n": 20,
        "f": "tanh",
        "am": 0.2,
        "opt": "adam",
    }
    overrides = [
        {},
        {},
        {},
        {"f": "Tanh"},
        {"obs": None},
        {"obs": None},
        {"opt": None},
        {"family": "LSTM_model"},
    ]
    overrides += [
        {"am": dropout}
        for dropout in (0.0, 1.0, 0.25, 0.0001, 0.1 + 0.2, 1e7, None, NAN)
    ]
    return [
        (
            run_id,
            *(defaults | override).values(),
            10,
            1000,
            datetime(2019, 1, 2 - (run_id == 2)),
        )
        for run_id, override in enumerate(overrides)
    ]


def _make_training_log(rng):
    rows = [
        (run_id, fold, epoch, phase, batch, rng.choice([1, 7, 1000]))
        + (
            _maybe_missing(rng, rng.choice([0.4, 0.5, 0.6]), 0.3),
            _maybe_missing(rng, rng.random()),
        )
        for run_id in range(4)
        for fold in range(2)
        for epoch in (1, 4, 5, 10, 11, 15, 20, 5000, 10_000)
        for phase in ("train", "validation")[: 1 + bool(run_id)]
        for batch in (0, 1, 9000)[: rng.randrange(4)]
    ]
    tied_rows = [
        (9, 0, 5 * (i + 1), "validation", 0, 3, loss, 0.1)
        for i, loss in enumerate((0.5, 0.5 - 1e-14, 0.6))
    ]
    return rows + tied_rows


def _make_forecast_log(rng, hourly_counts):
    rows = []
    for series_id in (3, 4, 13, 14, 77):
        holdout_hours = sorted(row[1] for row in hourly_counts if row[0] == series_id)[
            -50:
        ] or [LAST_HOUR]
        for run_id in (0, 1, 2, 4, 7, 500):
            for time in (holdout_hours[0] - HOUR, *holdout_hours, LAST_HOUR + HOUR):
                key = (run_id, series_id, time)
                logged_at = datetime(2019, 1, 1)
                rows.append(
                    (*key, 1, 3.0 if run_id < 2 else rng.random() * 20, logged_at)
                )
                if run_id == 7 and rng.random() < 0.1:
                    rows.append(
                        (*key, 1, _maybe_missing(rng, 5.0, 0.5), logged_at + HOUR)
                    )
                if rng.random() < 0.2:
                    rows.append((*key, 1, 1e30, logged_at - HOUR))
                    rows.append((*key, 3, _maybe_missing(rng, rng.random()), logged_at))
    return rows + [(3, 13, LAST_HOUR, 2, None, datetime(2019, 1, 1))]


def _make_layers(seed, *shapes, spread=0.5):
    rng = np.random.default_rng(seed)
    layers = []
    for kind, inputs, outputs in shapes:
        width = 4 * outputs if kind.startswith("lstm") else outputs
        w, u = (
            rng.normal(0, spread, (n_rows, width)).tolist()
            for n_rows in (inputs, outputs)
        )
        b = rng.uniform(0, 1, width).tolist()
        layers.append(
            {"kind": kind, "w": w, "u": u if width > outputs else None, "b": b}
        )
    return layers


CNN_SHAPES = (("conv", 30, 16), ("dense", 64, 16), ("dense", 16, 1))


def _make_zone_models():
    model_specs = [
        (1, 1, 0.0, 20.0),
        (5, 1, 5.0, 12.0),
        (2, 3, 11.1, 11.1),
        (3, 9, -1.0, 1.0),
        (4, 404, 0.0, 1.0),
    ]
    return [
        (*row, _make_layers(row[0], *CNN_SHAPES, spread=0.05)) for row in model_specs
    ]


def _make_saved_models():
    bilstm_shapes = [
        ("lstm", 1, 3),
        ("lstm_back", 1, 3),
        ("lstm", 6, 2),
        ("lstm_back", 6, 2),
    ]
    model_specs = [
        ("lstm_model", 60, 4, 50, 2, [("lstm", 1, 2), ("dense", 2, 1)]),
        ("lstm_model", 60, 4, 50, 2, [("lstm", 1, 3), ("lstm", 3, 4), ("dense", 4, 1)]),
        ("lstm_model", 7, 0, 3, 10, [("lstm", 1, 3), ("lstm", 3, 3), ("dense", 3, 1)]),
        ("bi_lstm_model", 5, 0, 3, 10, [*bilstm_shapes, ("dense", 4, 1)]),
        (
            "cnn_lstm_model",
            80,
            1,
            3,
            10,
            [("conv", 1, 2), ("lstm", 40, 3), ("lstm", 3, 3), ("dense", 3, 1)],
        ),
        (
            "multi_lstm_model",
            20,
            0,
            3,
            10,
            [("lstm", 2, 3), ("lstm", 3, 3), ("dense", 3, 1)],
        ),
        (
            "temperature_lstm",
            12,
            0,
            4,
            25,
            [("lstm", 6, 4), ("dense", 4, 5), ("dense", 5, 1)],
        ),
        ("temperature_cnn", 12, 0, 16, 25, CNN_SHAPES),
        ("temperature_cnn", 12, 0, 16, 25, CNN_SHAPES),
        ("mlp", 1, 0, 16, 6, [("dense", 64, 16), ("dense", 16, 32), ("dense", 32, 10)]),
    ]
    # The MLP weights are large enough to overflow a naive softmax.
    return [
        (
            model_id,
            family,
            obs,
            middle_layers,
            neurons,
            "tanh",
            0.2,
            "adam",
            epochs,
            1000,
        )
        + (_make_layers(model_id, *shapes, spread=4.0 if family == "mlp" else 0.3),)
        for model_id, (
            family,
            obs,
            middle_layers,
            neurons,
            epochs,
            shapes,
        ) in enumerate(model_specs, 2**40)
    ]
