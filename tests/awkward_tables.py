"""Small input tables covering edge cases. All data, including the corrupted text, is synthetic."""

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keyloom.schemas import LEFT_MEASURES, MEASURES, RIGHT_MEASURES

NAN, INF = float("nan"), float("inf")
FIRST_DAY = dt.date(2024, 2, 27)
EXTREME_IDS = [0, -1, 2**53 + 1, 2**53 + 2, 2**63 - 1, -(2**63)]
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "  padded\t",
        "NA",
        "N/A",
        "NaN",
        "null",
        "NULL",
        "na",
        "#comment",
        "a;b",
        "a,b|c",
    ),
    *('"', '""', 'say "hi"', "back\\slash", "ends in \\", '\\"'),
    *("two\nlines", "crlf\r\ninside", "cr\ronly", "\n", "\r", "ends in cr\r", "\n\nx"),
    *(
        "é",
        "e\u0301",
        "🌿",
        "\ufeffmark",
        "line\u2028break",
        "nul\x00byte",
        "long " * 9000,
    ),
]
HEADER = ["ID", *(name.upper() for name in MEASURES)]

LONG = pa.int64()
TEXT = pa.string()
DOUBLE = pa.float64()
DATE = pa.date32()
TIME = pa.timestamp("us")


def write(output_dir: Path, empty: bool = False) -> str:
    """Write every table to ``output_dir`` as Parquet. If ``empty`` is true, write the schemas with no rows."""
    builders = (
        *(
            left_numbers,
            right_numbers,
            keyed_numbers,
            daily_changes,
            base_csv_lines,
            daily_files,
        ),
        *(
            fixed_width_lines,
            export_files,
            documents,
            events,
            customer,
            orders,
            lineitem,
        ),
    )
    for builder in builders:
        columns, rows = builder(random.Random(builder.__name__))
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        pq.write_table(
            table.slice(0, 0) if empty else table,
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)


def _random_integers(rng, count):
    return [rng.choice([0, 0, 1, 2, 99, -7, 2**40, None]) for _ in range(count)]


def _random_extract(rng, measures):
    ids = [
        *EXTREME_IDS,
        None,
        None,
        *[7] * 40,
        *(rng.randrange(1, 150) for _ in range(110)),
    ]
    rng.shuffle(ids)
    rows = [
        (label * 3 - 5, key, *_random_integers(rng, 10))
        for label, key in enumerate(ids)
    ]
    return dict.fromkeys(("row_label", "id", *measures), LONG), rows


def left_numbers(rng):
    return _random_extract(rng, LEFT_MEASURES)


def right_numbers(rng):
    return _random_extract(rng, RIGHT_MEASURES)


def keyed_numbers(rng):
    edge_cases = [[0] * 20, [None] * 20, [0] * 19 + [None], [1, -1] + [0] * 18]
    rows = [
        (
            key,
            rng.choice([None, index]),
            *(
                rng.choice(edge_cases)
                if rng.random() < 0.4
                else _random_integers(rng, 20)
            ),
        )
        for index, key in enumerate([*EXTREME_IDS, *range(1, 100)])
    ]
    return dict.fromkeys(("id", "row_index", *MEASURES), LONG), rows


def _random_landing_time(rng, day):
    return dt.datetime.combine(day, dt.time(21, 40)) + dt.timedelta(
        minutes=rng.choice([0, 0, 139, 140, 290, 9000])
    )


def daily_changes(rng):
    in_range = [
        0.0,
        -0.0,
        0.4,
        0.5,
        -0.5,
        2.5,
        -2.5,
        0.49999999999999994,
        2.0**52 + 1,
        -(2.0**63),
        2.0**63 - 1024,
    ]
    padding = [1.0] * 18
    batches = [
        [(3, [0.0, None, *padding]), (3, [-0.0, NAN, *padding])],
        [(4, [None, 1.0, *padding]), (4, [1.0, None, *padding])],
        [(5, [1.2, 1.0, *padding]), (5, [1.3, 1.0, *padding])],
        [(None, [INF, 1.0, *padding]), (6, [1.0] * 20), (6, [2.0] * 20)],
        *(
            [(8, [NAN, overflow, *padding]), (9, [1.0] * 20)]
            for overflow in (INF, -INF, 2.0**63, -(2.0**63) - 2048)
        ),
    ]
    for _ in range(60):
        choices = rng.choice([[0.0, 0.4], [*in_range, None, NAN]])
        keys = [
            rng.choice(
                [7, 7, rng.randrange(140), rng.randrange(140), rng.choice(EXTREME_IDS)]
            )
            for _ in range(6)
        ]
        values = {key: [rng.choice(choices) for _ in MEASURES] for key in keys}
        batches.append(
            [(key, values[key]) for key in keys]
            + [(None, [0.0] * 20)] * (rng.random() < 0.1) * 2
        )
    rows = []
    for batch_id, lines in enumerate(batches):
        day = FIRST_DAY + dt.timedelta(days=rng.choice([0, 1, 2, 3, 6, 9, 12, 13]))
        for line_no, (key, values) in enumerate(lines, start=1):
            row_date = day - dt.timedelta(days=rng.random() < 0.05)
            rows += [
                (
                    batch_id,
                    line_no,
                    row_date,
                    _random_landing_time(rng, day),
                    key,
                    *values,
                )
            ] * rng.choice([1, 1, 1, 2, 9])
    all_rejected_date = FIRST_DAY + dt.timedelta(days=4)
    rows.append(
        (
            500,
            1,
            all_rejected_date,
            _random_landing_time(rng, all_rejected_date),
            None,
            *[0.0] * 20,
        )
    )
    rng.shuffle(rows)
    columns = {
        "batch_id": LONG,
        "line_no": LONG,
        "batch_date": DATE,
        "landed_at": TIME,
        "id": LONG,
    }
    return columns | dict.fromkeys(MEASURES, DOUBLE), rows


def base_csv_lines(rng):
    valid_values = [
        "0",
        "-0",
        "007",
        "42",
        "-5",
        "9" * 18,
        "",
        "NA",
        "N/A",
        "NaN",
        "null",
    ]
    invalid_values = [
        "+5",
        " 5",
        "5 ",
        "-",
        "9" * 19,
        "1.0",
        "na",
        "７",
        '"5"',
        "5\r",
        "5\n",
        "1,2",
    ]
    rows = []
    for file_id, name in enumerate(
        [
            "numbers1_a.csv",
            "numbers1",
            "numbers2_b.csv",
            "Numbers1.csv",
            "x/numbers2.csv",
        ]
    ):
        for line_no in range(-1, 70):
            key = rng.choice(
                [
                    str(rng.randrange(120)),
                    f"0{rng.randrange(120)}",
                    rng.choice(valid_values),
                ]
            )
            fields = [
                rng.choice(["3", "", "label", "9" * 19, "4\n"]),
                key,
                *rng.choices(valid_values, k=10),
            ]
            for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
                fields[rng.choice([1, 5, 11])] = rng.choice(invalid_values)
            line = rng.choices(
                [",".join(fields), ",".join(fields[:7]), "", " "], [20, 1, 1, 1]
            )[0]
            rows.append((file_id, line_no, name, line))
    return {
        "file_id": LONG,
        "line_no": LONG,
        "file_name": TEXT,
        "line_text": TEXT,
    }, rows


def make_upload_text(lines, header=HEADER, line_sep="\n"):
    """Build a daily CSV file's text. Each line gives an ``ID`` and the leading measures; the rest default to 1.0."""
    rows = [dict(zip(HEADER, line)) for line in lines]
    return line_sep.join(
        [
            ",".join(header),
            *(",".join(row.get(name, "1.0") for name in header) for row in rows),
        ]
    )


def daily_files(rng):
    equal = [
        ("12", "12.0"),
        ("0.0", "-0.000"),
        ("007.50", "7.5"),
        ("NA", ""),
        ("100.0", "100"),
        ("-0.50", "-00.5"),
    ]
    unequal = [
        ("1.2", "1.3"),
        ("0", ""),
        ("10.0", "1.0"),
        ("1.05", "1.5"),
        ("0.5", "-0.5"),
        ("1", f"1.{1:020}"),
    ]
    texts = [
        *(
            "",
            "\n\r\n",
            make_upload_text([]),
            make_upload_text([("1",)], HEADER[:-1]),
            make_upload_text([("1",)], [*HEADER, "A"]),
        ),
        make_upload_text([("1",)], [name.lower() for name in HEADER]),
        make_upload_text([("1",)], [*HEADER[:-1], "A"]),
        make_upload_text([("x",), ("1",)]) + ",extra",
        make_upload_text([("1",)]) + "\r",
        make_upload_text([("1",)]) + "\n \n",
        *(
            make_upload_text([(key, "junk")])
            for key in ("", "NA", "1.0", "9" * 19, " 1")
        ),
        *(
            make_upload_text([("1", "2"), ("1", value)])
            for value in ("1.", ".5", "1e3", "9" * 16, "inf", " 1", "+1", "nan")
        ),
        *(
            make_upload_text([(f"2{n}", left), (f"02{n}", right)])
            for n, (left, right) in enumerate(equal + unequal)
        ),
    ]
    values = [
        "0.0",
        "17.0",
        "2.5",
        "-2.5",
        "-0.4",
        "2." + "4" + "9" * 19,
        "9" * 15 + ".5",
        "",
        "N/A",
        "null",
        "NaN",
    ]
    for _ in range(30):
        header = (
            rng.sample([*HEADER, "", "", "extra"], k=len(HEADER) + 3)
            if rng.random() < 0.5
            else ["", *HEADER]
        )
        lines = [
            (str(key), *rng.choices(values, k=20))
            for key in {7, -3, *rng.sample(range(140), 5)}
        ]
        line_sep = rng.choice(["\n", "\r\n", "\n\n"])
        texts.append(
            rng.choice(["", "\n"])
            + make_upload_text(lines + lines[:1], header, line_sep)
        )
    rows = []
    for file_id, text in enumerate(texts + texts[-3:]):
        day = FIRST_DAY + dt.timedelta(days=rng.choice([0, 1, 4, 12]))
        rows.append(
            (
                file_id,
                day,
                _random_landing_time(rng, day),
                f"feed_{rng.randrange(12)}/new_data_{day}.csv",
                text,
            )
        )
    return {
        "file_id": LONG,
        "batch_date": DATE,
        "landed_at": TIME,
        "file_name": TEXT,
        "file_text": TEXT,
    }, rows


def _random_fixed_width_file(rng, n_lines):
    names = ["ID", *(name.upper() for name in LEFT_MEASURES), "tag"]
    names = rng.choice(
        [names, names[::-1], names[:-1], [*names, "A", ""], names[:4] + names[5:]]
    )
    width = rng.choice([4, 9, 19])
    sep = rng.choice([" ", "\t", "   "])
    lines = [sep.join(name.rjust(width) for name in names)]
    for line_no in range(1, n_lines):
        numbers = [
            str(rng.randrange(140)),
            "7",
            "-4",
            "",
            "NA",
            "1x",
            *["12345678"] * (line_no > 100),
        ]
        tags = ["a b", "🌿🌿", "e\u0301", "null", "", "\u00a0x"]
        line = sep.join(
            rng.choice(tags if name == "tag" else numbers).rjust(width)
            for name in names
        )
        lines.append(
            rng.choices(
                [line, line.rstrip(" "), line[:11], "", " \t"], [12, 4, 1, 1, 1]
            )[0]
        )
    return lines


def fixed_width_lines(rng):
    files = [
        dict(enumerate(_random_fixed_width_file(rng, rng.choice([1, 2, 30, 120]))))
        for _ in range(14)
    ]
    files += [
        {1: " 1  2", 2: "33  4"},
        {0: " ", 100: "late 5"},
        {-1: "wide wide wide", 0: "ID", 7: " 5\r"},
        {0: ""},
    ]
    rows = [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files)
        for line_no, text in lines.items()
    ]
    rng.shuffle(rows)
    return {"file_id": LONG, "line_no": LONG, "line_text": TEXT}, rows


def _random_delimited_file(rng, sep):
    pools = {
        "ID": rng.choice(
            [["1", "-20", "007", "NA"], ["1", "9" * 19], ["1", " 2", "3\n"]]
        ),
        "A": rng.choice([["5", ""], ["", "null"], ["1", "true"]]),
        "ratio": rng.choice([["1.5", "2", "-3e-2", "1E+400"], ["1.", ".5", "1"]]),
        "active": rng.choice([["True", "FALSE", "false", "N/A"], ["true", "tRue"]]),
        "note": EDGE_CASE_TEXTS,
        "": ["0"],
    }
    header = rng.choice(
        [
            list(pools),
            list(pools)[::-1],
            [*pools, "ID", "a", "ID.6"],
            list(pools)[1:],
            ["note"],
        ]
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=sep, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    )
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 12])):
        record = [rng.choice(pools.get(name, ["8"])) for name in header]
        writer.writerow(
            rng.choices(
                [record, record[:2], [*record, "surplus"], [], [""]], [12, 1, 1, 1, 1]
            )[0]
        )
    text = rng.choice(["", "\n\r\n"]) + buffer.getvalue()
    return rng.choice([text, text.removesuffix("\r\n"), text.replace("\r\n", "\n")])


def export_files(rng):
    files = [
        ("empty.csv", None, ""),
        ("blank.fwf", None, " \n\t\n"),
        ("late.fwf", None, "\n" * 100 + "ID\n 1\n"),
    ]
    files += [
        (name, None, "ID,A\n1,2\n")
        for name in ("a.CSV", "a.txt", "a.csv.tmp", "sv", "", "a_csv", "csv")
    ]
    files += [("lone_cr.csv", ",", 'ID,ratio,note\n1,2,a\rb\n"1",2,c\rd\n')]
    files += [("long.csv", ",", "ID,A\n" + "1,2\n" * 2500)]
    for _ in range(40):
        sep = rng.choice([None, ",", ";", "|", "\t", ":", ""])
        files.append(
            (
                "some.csv",
                sep,
                _random_delimited_file(rng, sep if sep in (";", "|", "\t") else ","),
            )
        )
    for _ in range(8):
        lines = [""] * rng.choice([0, 3]) + _random_fixed_width_file(
            rng, rng.choice([1, 10, 120])
        )
        files.append(("some.fwf", ";", rng.choice(["\n", "\r\n"]).join(lines)))
    rows = [(file_id - 1, *file) for file_id, file in enumerate(files)]
    return {"file_id": LONG, "file_name": TEXT, "sep": TEXT, "file_text": TEXT}, rows


def documents(rng):
    texts = [*EDGE_CASE_TEXTS, None]
    rows = [
        (doc_id, text, *rng.choices(texts, k=2), rng.choice([None, 5]))
        for doc_id, text in enumerate(texts * 2)
    ]
    return {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    }, rows


# Local times that fall in a DST gap or overlap in some time zone, plus the bounds of the usual timestamp range.
EDGE_CASE_TIMESTAMPS = [
    *(
        dt.datetime(2024, 3, 10, 2, 30),
        dt.datetime(2024, 11, 3, 1, 30),
        dt.datetime(2024, 11, 3, 5, 30),
    ),
    *(
        dt.datetime(2024, 3, 31, 2, 30),
        dt.datetime(2024, 10, 27),
        dt.datetime(1900, 1, 1, 0, 0, 0, 1),
    ),
    dt.datetime(9999, 12, 30, 23, 59, 59, 999999),
    None,
]


def events(rng):
    event_types = ["click", "Click", "click ", "é", "e\u0301", "", None]
    pools = (
        [1, 2],
        EDGE_CASE_TIMESTAMPS[:2] + [None],
        [1, 2, 3, None],
        event_types,
        [NAN, None, -1.0, INF],
        [None, "", "\uffff", "🌿"],
    )
    rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(500)]
    return {
        "event_id": LONG,
        "ts": TIME,
        "user_id": LONG,
        "event_type": TEXT,
        "value": DOUBLE,
        "props": TEXT,
    }, rows


def customer(rng):
    pools = (
        [*EDGE_CASE_TEXTS, None],
        [1, None],
        [NAN, None, 0.1, -1e300],
        ["", None, "x "],
    )
    rows = [
        (key, *(rng.choice(pool) for pool in pools))
        for key in rng.sample(range(-5, 60), 40)
    ]
    columns = {
        "c_custkey": LONG,
        "c_name": TEXT,
        "c_nationkey": pa.int32(),
        "c_acctbal": DOUBLE,
        "c_mktsegment": TEXT,
    }
    return columns, rows


def orders(rng):
    pools = (
        [None, *range(70)],
        ["", None, "O "],
        [NAN, None, 0.1, 1e-300],
        EDGE_CASE_TIMESTAMPS,
        [*EDGE_CASE_TEXTS, None],
    )
    rows = [
        (key, *(rng.choice(pool) for pool in pools))
        for key in [*EXTREME_IDS, *range(1, 120)]
    ]
    columns = {
        "o_orderkey": LONG,
        "o_custkey": LONG,
        "o_orderstatus": TEXT,
        "o_totalprice": DOUBLE,
    }
    return columns | {"o_orderdate": TIME, "o_orderpriority": TEXT}, rows


def lineitem(rng):
    rows = [(rng.randrange(20), rng.choice([0, 1, 2, None])) for _ in range(80)]
    return {"l_orderkey": LONG, "l_linenumber": pa.int32()}, rows
