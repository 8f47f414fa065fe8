"""Small input tables for tests. All symbols, prices, files and feedback texts are synthetic."""

import datetime as dt
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from pricepanel.defaults import FEATURE_NAMES

STRING = pa.string()
DATE = pa.date32()
TIMESTAMP = pa.timestamp("us")
INT = pa.int32()
LONG = pa.int64()
DOUBLE = pa.float64()
NODE = pa.struct(
    {
        "tree_no": INT,
        "node_no": INT,
        "feature": STRING,
        "threshold": DOUBLE,
        "gain": DOUBLE,
        "leaf_value": DOUBLE,
    }
)

TABLE_SCHEMAS = {
    "price_ticks": dict(
        tick_id=LONG,
        stock=STRING,
        quoted_at=TIMESTAMP,
        utc_offset_minutes=INT,
        price=DOUBLE,
        published_at=TIMESTAMP,
    ),
    "watchlist": dict(symbol=STRING, added_on=DATE),
    "raw_prices": dict(trade_date=DATE, stock=STRING, close_price=DOUBLE),
    "price_revisions": dict(
        revision_id=LONG,
        fetched_at=TIMESTAMP,
        trade_date=DATE,
        stock=STRING,
        close_price=DOUBLE,
    ),
    "csv_files": dict(file_id=LONG, folder=STRING, file_name=STRING, file_text=STRING),
    "backtest_files": dict(file_id=LONG, file_name=STRING, file_text=STRING),
    "forecast_log": dict(
        forecast_id=LONG,
        trade_date=DATE,
        stock=STRING,
        forecast=DOUBLE,
        model_type=STRING,
        run_date=DATE,
    ),
    "backtest_points": dict(
        trade_date=DATE,
        stock=STRING,
        model_type=STRING,
        training_date=DATE,
        actual=DOUBLE,
        forecast=DOUBLE,
    ),
    "saved_models": dict(
        model_id=LONG,
        stock=STRING,
        model_type=STRING,
        base_score=DOUBLE,
        tree_weight=DOUBLE,
        nodes=pa.list_(NODE),
    ),
    "model_versions": dict(
        run_id=STRING,
        registry=STRING,
        stock=STRING,
        version_no=LONG,
        current_stage=STRING,
        created_at=TIMESTAMP,
        model_id=LONG,
        run_params=pa.list_(pa.struct({"param_key": STRING, "param_value": STRING})),
        run_metrics=pa.list_(pa.struct({"metric_key": STRING, "metric_value": DOUBLE})),
    ),
    "param_grid": dict(
        candidate_id=LONG,
        model_type=STRING,
        n_estimators=INT,
        max_depth=INT,
        learning_rate=DOUBLE,
    ),
    "chart_requests": dict(
        request_id=LONG,
        requested_at=TIMESTAMP,
        symbol=STRING,
        model_type=STRING,
        start_date=DATE,
        short_window=STRING,
        long_window=STRING,
    ),
    "feedback_notes": dict(sent_at=TIMESTAMP, feedback=STRING),
}

EDGE_CASE_NUMBERS = (None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.25, 0.004)
LAST_DAY = dt.date(2021, 3, 17)
NOON = dt.datetime(2021, 3, 17, 12)
PARAM_GRID = [
    (4, "xgb", 5, 2, 0.5),
    (2, "xgb", 8, 4, None),
    (9, "xgb", 5, 2, 0.5),
    (5, "et", 6, 3, None),
    (6, "et", 4, 6, 0.1),
]

FEEDBACK = [
    None,
    "",
    " ",
    "null",
    "NULL",
    "plain",
    "plain",
    "Date,Feedback",
    "#hash",
    "word " * 5000,
    ' padded, with "quotes" ',
    '"',
    '""',
    '"a',
    'a"',
    '",',
    ',"',
    '"\n"',
    "\\",
    '\\"',
    "\\\\",
    "a\\",
    "\n",
    "\r",
    "\r\n",
    "a\rb\nc\r\nd\n\re",
    "\t",
    "a\N{LINE SEPARATOR}b\x85c",
    "nul\0inside",
    "\N{LATIN SMALL LETTER E WITH ACUTE} e\N{COMBINING ACUTE ACCENT} \U0001f4c8",
    "\N{ZERO WIDTH NO-BREAK SPACE}mark",
]


def write_tables(folder, **tables) -> str:
    """Write lists of row tuples as Parquet input tables. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.pop(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), f"{folder}/{name}.parquet"
        )
    assert not tables
    return str(folder)


def day(offset: int) -> dt.date:
    return LAST_DAY + dt.timedelta(offset)


def weekdays(count: int, end_date: dt.date = LAST_DAY) -> list[dt.date]:
    """Return the last ``count`` weekdays on or before ``end_date``, in ascending order."""
    dates_desc = (
        end_date - dt.timedelta(days_ago) for days_ago in range(2 * count + 3)
    )
    return [date for date in dates_desc if date.weekday() < 5][:count][::-1]


def series(stock: str, closes, end_date: dt.date = LAST_DAY) -> list[tuple]:
    """Build price rows with the given closes on consecutive business days."""
    return [
        (date, stock, close)
        for date, close in zip(weekdays(len(closes), end_date), closes)
    ]


def walk(count: int, seed: int, start_price: float = 20.0) -> list[float]:
    rng, closes = random.Random(seed), [start_price]
    while len(closes) < count:
        closes.append(closes[-1] * math.exp(rng.gauss(0, 0.015)))
    return closes


def _maybe_corrupt(rng, value, probability=0.04):
    return rng.choice(EDGE_CASE_NUMBERS) if rng.random() < probability else value


def _add_duplicates(rng, rows):
    """Duplicate 10% of the rows, add skew by repeating one row to fill a third of the table, then shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10)
    rows += [rng.choice(rows)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _prices(rng):
    rows = []
    for i, count in enumerate(
        (1, 2, 3, 4, 5, 6, 7, 10, 11, 14, 17, 19, 20, 23, 24, 30, 31, 63, 64)
    ):
        rows += series(f"LEN{count}.SA", walk(count, rng.random()), day(-(i % 4)))
    for i in range(5):
        closes = [
            _maybe_corrupt(rng, close)
            for close in walk(260, rng.random(), 5.0 + 30 * i)
        ]
        rows += [
            row
            for row in series(f"WALK{i}.SA", closes, day(-9 * (i == 4)))
            if rng.random() < 0.95
        ]
    rows += (
        series("FLAT.SA", [0.1] * 90)
        + series("ZERO.SA", [0.0] * 40)
        + series("VOID.SA", [None, math.nan] * 5)
    )
    rows += series("LINE.SA", [float(i) for i in range(70)]) + series(
        "MINUS.SA", walk(80, rng.random(), -7.0)
    )
    rows += series(
        "HALF.SA", [rng.choice((1.005, 0.125, 2.675, 1.115)) for _ in range(70)]
    )
    rows += series("STEPS.SA", [1.1 + 0.1 * (i // 18 % 3) for i in range(150)])
    rows += series("walk0.sa", walk(25, rng.random()))
    rows += [
        (day(-4 - days_ago), "ALL", close)
        for days_ago, close in enumerate(walk(40, rng.random()))
    ]
    return [row for row in rows if row[0] != day(-100)]


def _ticks(rng):
    rows = []
    for stock, utc_offset, count, days in (
        ("WALK0.SA", -180, 900, 45),
        ("WALK1.SA", 720, 300, 45),
        ("WALK2.SA", 345, 120, 4000),
        ("OFF.SA", -480, 60, 6),
    ):
        for price in walk(count, rng.random()):
            # Timestamps around 02:00 cover the daylight saving time gap and overlap.
            quoted_at = NOON - dt.timedelta(
                days=rng.randrange(days),
                minutes=rng.choice((0, 570, 599, 600, rng.randrange(1440))),
            )
            delay = dt.timedelta(
                seconds=rng.choice((0.1, 1, 2, 3, 3600, 3600.000001, 200_000, -90_000))
            )
            rows.append(
                (
                    stock,
                    quoted_at,
                    utc_offset,
                    _maybe_corrupt(rng, round(price, 3)),
                    quoted_at + delay,
                )
            )
    tick_ids = rng.sample(range(-100, 3000), len(rows) - 2) + [2**63 - 1, -(2**63)]
    return [(tick_id, *row) for tick_id, row in zip(tick_ids, rows)]


def _generate_tree(rng, tree_no, base_price, node_no=0):
    if node_no > 14 or rng.random() < 0.25:
        return [(tree_no, node_no, None, None, None, rng.gauss(0, 0.3))]
    feature = rng.choice(FEATURE_NAMES)
    threshold = (
        base_price * rng.uniform(0.8, 1.2) + 1e-4
        if feature.startswith("close")
        else float(rng.randint(1, 4))
    )
    split_node = (
        tree_no,
        node_no,
        feature,
        threshold,
        rng.choice((0.0, rng.random())),
        None,
    )
    return [
        split_node,
        *_generate_tree(rng, tree_no, base_price, 2 * node_no + 1),
        *_generate_tree(rng, tree_no, base_price, 2 * node_no + 2),
    ]


def _generate_malformed_csvs(rng):
    """Generate ``csv_files`` rows with malformed CSV content."""
    values_by_column = {
        "date": ["2021-03-01"] * 8
        + [
            "2020-02-29 00:00:00-03:00",
            " 2021-03-02 ",
            "2021-02-30",
            "2021-3-1",
            "",
            "0000-01-01",
            "Date",
        ],
        "stock": ["AAA.SA"] * 6 + [" aaa.sa", "", " ", '"Q"', "A\tB"],
        "model_type": ["xgb", "ET", ""],
        "run_date": ["2021-03-01", "", "2021-13-01", "2021-03-01 10:00"],
    }
    numeric_values = ["1.5"] * 5 + [
        "",
        "NaN",
        "nan",
        "inf",
        "-2e3",
        "+.5",
        "7.",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "1,5",
        "\t1",
        "n/a",
        ".",
    ]
    headers_by_folder = {
        "raw": [
            "DATE,STOCK,CLOSE",
            ",Date,Stock,Close",
            " close , date,stock,CLOSE",
            "Date,Stock",
            "",
        ],
        "output": [
            "DATE,STOCK,CLOSE_LAG_1,CLOSE_LAG_2,CLOSE_MA_3,FORECAST,MODEL_TYPE,RUN_DATE",
            "stock,date,Forecast,MODEL_TYPE",
            "DATE,FORECAST",
        ],
    }
    files = []
    for folder, headers in headers_by_folder.items():
        files += [
            (folder, "same.csv", text)
            for text in (None, "", "\n", headers[0], headers[0] + "\r\n")
        ]
        for header in headers * 2:
            columns = [name.strip().lower() for name in header.split(",")]
            lines = [
                ",".join(
                    rng.choice(values_by_column.get(name, numeric_values))
                    for name in columns
                )
                for _ in range(40)
            ]
            lines = rng.sample([*lines, "", " ", header, "2021-03-01", "a\rb"], 45)
            files.append(
                (
                    folder,
                    "../same.csv",
                    rng.choice(("\n", "\r\n")).join([header, *lines])
                    + rng.choice(("", "\n", "\r")),
                )
            )
    return [(file_id, *file) for file_id, file in enumerate(files, start=-3)]


def _generate_malformed_reports(rng):
    """Generate ``backtest_files`` rows with malformed backtest reports."""
    dates = ["2021-03-01"] * 12 + [
        "2020-02-29 00:00:00",
        " 2021-03-02 ",
        "2021-02-30",
        "",
    ]
    values_by_column = {
        "date": dates,
        "training_date": dates,
        "stock": ["AAA.SA"] * 8 + [" aaa.sa", " "],
        "model": ["XGBRegressor", "extratreesregressor", "Ridge", ""],
        "class": ["Testing", "testing", ""],
    }
    numeric_values = ["1.5"] * 40 + [
        "",
        "NaN",
        "inf",
        "-INF",
        "+inf",
        "-2e3",
        "+.5",
        "1e999",
        "1,5",
        "n/a",
    ]
    full_header = "Date,Actual,Price,MAPE,MAE,WAPE,RMSE,Model,Stock,Training_Date,Class"
    texts = [None, "", full_header]
    reordered_header = "stock, price ,actual,training_date,date,price"
    incomplete_header = "Date,Actual,Price,Stock"
    for header in (
        full_header,
        f",{full_header.upper()}",
        reordered_header,
        incomplete_header,
    ):
        columns = [name.strip().lower() for name in header.split(",")]
        lines = [
            ",".join(
                rng.choice(values_by_column.get(name, numeric_values))
                for name in columns
            )
            for _ in range(60)
        ]
        texts.append(
            rng.choice(("\n", "\r\n")).join(
                [header, *lines, "", header, "2021-03-01,1"]
            )
        )
    return [(file_id, "report.csv", text) for file_id, text in enumerate(texts)]


def generate_dirty_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate schema-valid input tables with duplicates, ties, gaps, constant series and numeric edge cases."""
    rng = random.Random(seed)
    prices = _prices(rng)
    base_prices = {
        stock: close
        for _, stock, close in prices
        if close is not None and math.isfinite(close)
    } | {"GHOST.SA": 5.0}
    stocks = sorted(base_prices)

    def sample_price(stock, relative_stddev=0.02):
        return _maybe_corrupt(
            rng, base_prices[stock] * rng.gauss(1, relative_stddev), 0.08
        )

    forecasts = [
        (
            day((run_offset or -5) + lead_days),
            stock,
            sample_price(stock),
            model_type,
            run_offset and day(run_offset),
        )
        for stock in stocks
        for model_type in ("XGB", "xgb", "ET", "Lgb")
        for run_offset in (None, -15, -12, -9, -7, -4, -2, -1)
        if rng.random() < 0.8
        for lead_days in (-1, 0, 1, 1, 2, 3, 5)
        if rng.random() < 0.8
    ]
    backtest_points = [
        (
            day(training_offset - days_ago),
            stock,
            model_type,
            day(training_offset),
            sample_price(stock, 0.005),
            (
                base_prices[stock]
                if training_offset == -21
                else sample_price(stock, 0.005)
            ),
        )
        for stock in stocks
        for model_type in ("XGB", "ET", "xgb")
        for training_offset in (-400, -28, -21, -14, -7, 0)
        if rng.random() < 0.8
        for days_ago in range(rng.choice((1, 2, 5, 5, 5)))
    ]
    models = []
    for model_id, stock in enumerate(rng.choices(stocks, k=120)):
        nodes = [
            node
            for tree_no in range(rng.randint(1, 5))
            for node in _generate_tree(rng, tree_no, base_prices[stock])
        ]
        models.append(
            (
                model_id,
                stock,
                rng.choice(("xgb", "XGB", "et")),
                base_prices[stock],
                rng.random(),
                rng.sample(nodes, len(nodes)),
            )
        )

    def sample_entries(keys, values):
        return rng.choice(
            (
                None,
                [],
                *(
                    [(rng.choice(keys), rng.choice(values)) for _ in range(4)]
                    for _ in range(6)
                ),
            )
        )

    versions = [
        (
            f"{registry}-{stock}-{version_no}",
            registry,
            stock,
            version_no,
            rng.choice(
                (
                    "None",
                    "Staging",
                    "Staging",
                    "Production",
                    "Production",
                    "Archived",
                    "production",
                )
            ),
            NOON,
            rng.choice((None, 999, *rng.sample(range(120), 4))),
            sample_entries(
                ("max_depth", "learning_rate", "n_estimators", "MAX_DEPTH", None),
                ("3", " 0.10", "", None),
            ),
            sample_entries(
                ("MAPE", "MAPE", "mape", "RMSE", None),
                (0.001, 0.01, 0.01, 0.5, None, math.nan, math.inf),
            ),
        )
        for registry in ("validation", "inference", "Inference")
        for stock in stocks
        for version_no in rng.sample(range(1, 12), rng.randint(0, 5))
    ]
    revisions = [
        (
            revision_id,
            NOON + dt.timedelta(hours=rng.randrange(3)),
            day(rng.randint(-12, 2)),
            stock,
            rng.choice((sample_price(stock), base_prices[stock] + 1e-4)),
        )
        for revision_id, stock in enumerate(rng.choices(stocks[::2], k=300))
    ]
    revisions += [
        (1000 + i, NOON, *row) for i, row in enumerate(rng.sample(prices, 40))
    ]
    windows = (
        None,
        None,
        "1",
        "2",
        "3",
        " 5 ",
        "015",
        "15",
        "40",
        "999999999",
        "1234567890",
        "0",
        "-1",
        "2.5",
        "",
        "５",
        "7\n",
    )
    requests = [
        (
            request_id,
            NOON - dt.timedelta(hours=rng.randrange(2000)),
            rng.choice(
                ("walk0",) * 8
                + (
                    "WALK1",
                    "Steps",
                    "half",
                    "minus",
                    "void",
                    "len3",
                    " walk0",
                    "WALK0.SA",
                    "ção",
                    "",
                    None,
                )
            ),
            rng.choice((None, None, "xgb", "xgb", "et", "et", "XGB", "")),
            rng.choice((None, day(-300), day(-30), day(5))),
            rng.choice(windows[:6] * 5 + windows),
            rng.choice(windows[:10] * 3 + windows),
        )
        for request_id in range(250)
    ]
    return {
        "price_ticks": _add_duplicates(rng, _ticks(rng)),
        "watchlist": [
            (symbol, None)
            for symbol in (
                None,
                "",
                "  ",
                " walk0.sa ",
                "\tOFF.SA",
                "NOBODY.SA",
                *stocks,
            )
        ],
        "raw_prices": _add_duplicates(rng, prices),
        "price_revisions": _add_duplicates(rng, revisions),
        "csv_files": _generate_malformed_csvs(rng),
        "forecast_log": [
            (forecast_id, *row)
            for forecast_id, row in enumerate(rng.sample(forecasts, len(forecasts)))
        ],
        "backtest_points": _add_duplicates(rng, backtest_points),
        "saved_models": models,
        "model_versions": versions,
        "param_grid": PARAM_GRID,
        "chart_requests": _add_duplicates(rng, requests),
        "feedback_notes": [
            (dt.datetime(2021, 3, 14, 2, 30, 0, 7 * (i // 2)), text)
            for i, text in enumerate(FEEDBACK, start=1)
        ],
        "backtest_files": _generate_malformed_reports(rng),
    }
