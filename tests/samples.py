"""Builders for small test datasets. All airports, carriers, tickets and corrupt files are synthetic."""

import csv
import io
import random
import warnings
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airlattice import schemas

TABLE_SCHEMAS = {
    "market_data": schemas.MARKET,
    "market_staging": schemas.STAGED_MARKET,
    "airport_codes": schemas.AIRPORT,
    "airlines": schemas.AIRLINE,
    "survey_archives": schemas.ARCHIVE,
    "landing_files": schemas.LANDED_FILE,
    "lookup_files": schemas.LOOKUP_FILE,
    "csv_deliveries": schemas.DELIVERED_FILE,
}
HEADER = (
    "ItinID,MktID,MktCoupons,Year,Quarter,OriginAirportID,DestAirportID,AirportGroup,TkCarrier,OpCarrier,"
    "Passengers,MktFare,MktMilesFlown,NonStopMiles"
).split(",")
NOON = datetime(2020, 7, 1, 12)

_EVOLVING_FILES = [
    (
        2,
        b"ItinID,Gate,Tax.Paid,Late,Note,NOTE,Never\n1,007,-0,,1.50,1,\n2,8,123456789012345678,,2,,\nNA,x,,,,,\n",
    ),
    (
        5,
        b"Tax.Paid,ItinID,gate,File_Id,Column_Name,[a`b]\n0.10,4,1.0,5,6,1234567890123456789\n",
    ),
    (9, 'ItinID,Gate,Late,Note,"é, x"\n5,B7,3, 4,"""\\\n"\n'.encode()),
    (11, b"Year,Gate,Other\n1,2,3\n"),
]


def make_frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_market(mktid: int, **overrides: object) -> dict:
    defaults = {
        "itinid": mktid,
        "year": 2019,
        "quarter": 1,
        "originairportid": 1,
        "destairportid": 2,
        "opcarrier": "UA",
    }
    return defaults | {"mktid": mktid} | overrides


def staged(row_id: int, mktid: int, hour: int = 0, **overrides: object) -> dict:
    return (
        make_market(
            mktid, row_id=row_id, load_id=hour, loaded_at=NOON + timedelta(hours=hour)
        )
        | overrides
    )


def make_zip(
    members: dict[str, bytes] | list[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members.items() if isinstance(members, dict) else members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_zip_with_bad_checksum(members: dict[str, bytes]) -> bytes:
    """Build a ZIP archive with an extra final member, note.txt, that fails its CRC check."""
    return make_zip(
        members | {"note.txt": b"as published"}, zipfile.ZIP_STORED
    ).replace(b"as published", b"as tampered!")


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree(root: Path | str) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate low-cardinality tables so that nulls, ties, duplicates and key collisions are common."""
    rng = random.Random(seed)
    choice = rng.choice
    codes = [
        None,
        "",
        "AAA",
        "AAA ",
        "aaa",
        "BBB",
        "CCC",
        "DDD",
        "EEE",
        "FFF",
        "G|G",
        "HHH",
        "ÅÅÅ",
        "￮",
        "😀",
    ]
    carriers = [
        "UA",
        "UA",
        "UA",
        "WN",
        "WN",
        "DL",
        "AA",
        "AS",
        "UA ",
        "ua",
        "NA",
        "a/b",
        "",
        "UA\n",
        None,
    ]
    dates = [
        None,
        None,
        date(2016, 12, 31),
        date(2018, 1, 1),
        date(2018, 4, 2),
        date(2019, 3, 31),
        date(2019, 7, 1),
    ]

    def make_random_market() -> dict:
        return {
            "itinid": rng.randrange(500) + 2**53,
            "mktid": rng.randrange(900),
            "mktcoupons": choice([None, 0, 1, 1, 2, 9]),
            "year": choice([2014, 2016, 2017, 2018, 2019, 2019, 2020]),
            "quarter": choice([1, 1, 2, 2, 3, 4, 4, 0, 5]),
            "originairportid": choice([None, 1, 1, 1, 1, 2, 2, 99, *range(1, 15)]),
            "destairportid": choice([None, 2, 2, 2, 1, 1, -7, *range(1, 15)]),
            "airportgroup": choice(
                [
                    None,
                    "",
                    "A",
                    "A:B",
                    "B:A",
                    "A::B",
                    "A:B:A:B",
                    "A:A",
                    "A:B:",
                    'x,"y":z\r\n',
                    "😀:A",
                ]
            ),
            "tkcarrier": choice(carriers),
            "opcarrier": choice(carriers),
            "passengers": choice([None, -1, 0, 1, 1, 1, 2, 3, 2**31 - 1]),
            "mktfare": choice(
                [
                    None,
                    -0.07,
                    0.0,
                    99.9,
                    100.0,
                    100.1,
                    100.1,
                    100.3,
                    100.29,
                    25_000_000.01,
                ]
            ),
            "mktmilesflown": choice(
                [None, None, -3.0, 0.0, 1.0, 499.0, 500.0, 500.0, 1001.0, 20_000_000.0]
            ),
            "nonstopmiles": choice([None, -900.0, 0.0, 500.0, 700.0]),
        }

    markets = [make_random_market() for _ in range(1200)]
    markets += rng.choices(markets, k=100) + [
        make_market(1000, year=2011, originairportid=None, destairportid=99)
    ]
    loads = [
        rng.choices(markets, k=3)
        + [make_random_market() for _ in range(rng.randrange(12))]
        for _ in range(25)
    ]
    loads += [
        loads[0][::-1],
        loads[0],
        loads[1][:2],
        loads[2] + loads[2][:1],
        [markets[0] | {"opcarrier": "ZZ"}],
    ]
    timestamps = [
        NOON + timedelta(hours=choice([0, 0, 11, 12, 36, 900])) for _ in loads
    ]
    staged_rows = [
        row | {"load_id": i, "loaded_at": timestamps[i]}
        for i, rows in enumerate(loads)
        for row in rows
    ]
    rng.shuffle(staged_rows)

    airports = [
        {
            "airport_seq_id": seq_id,
            "airport_id": rng.randrange(1, 14),
            "airport": choice(codes),
            "display_airport_name": choice(
                [None, "", "North", 'South "Field", a|b', "Été-"]
            ),
            "display_city_market_name_full": choice([None, "Town", "-Town"]),
            "city_market_id": choice([None, 1, 2, 3, 4]),
            "latitude": choice([None, -90.0, 0.0, 51.5, 51.5001]),
            "longitude": choice([None, -179.5, 10.0, 179.5, 179.5]),
            "airport_start_date": choice(dates),
            "airport_thru_date": choice(dates),
        }
        for seq_id in rng.sample(range(100), 24)
    ]
    for seq_id, airport_id in enumerate([1, 1, 1, 2], 100):
        airports.append(
            airports[0]
            | {"airport_seq_id": seq_id, "airport_id": airport_id, "airport": "BBB"}
        )
    airlines = [
        ("UA", "One / Two"),
        ("UA", "One / Two"),
        ("UA", "Early"),
        ("UA", None),
        ("WN", None),
        (None, "Nobody"),
    ]
    airlines += [("DL", 'Três, "Quatro"\nfive: 100% '), ("AS", "Long é" * 90)]
    airlines += [("NA", "One / Two"), ("a/b", ""), ("", ".")]

    csv_files = _make_edge_case_csv_files(rng, markets)
    archives = [
        make_zip({f"a{i}.csv": content, "readme.html": b"same"})
        for i, content in enumerate(csv_files)
    ]
    archives += [
        None,
        b"",
        b"<html>busy</html>",
        archives[0][:-9],
        make_zip_with_bad_checksum({"good.csv": csv_files[0]}),
    ]
    archives += [
        make_zip({}),
        make_zip({"only/": b""}),
        make_zip({"up.CSV": csv_files[0], "in/": b"", "in/b.csv": csv_files[1]}),
    ]
    periods = [
        (2019, 1),
        (2019, 2),
        (2012, 4),
        (2019, 1),
        (2020, 1),
        (2019, 1),
        (2019, 3),
    ]
    archive_rows = [
        dict(zip(("year", "quarter"), periods[i % 7]))
        | {
            "archive_name": f"a{i}.zip",
            "published_at": choice(timestamps),
            "content": content,
        }
        for i, content in enumerate(archives)
    ]
    path_templates = [
        "data/2019/x{}.csv",
        "data/_x{}.csv",
        "_h/.x{}.csv",
        "a b/c=d/e:f [{}]*.csv",
        "old.csv/%41{}.csv",
    ]
    landing_files = {
        path_templates[i % 5].format(i): content for i, content in enumerate(csv_files)
    }
    landing_files |= {
        "data/x.CSV": csv_files[0],
        "data/x.csv.tmp": csv_files[0],
        "data/2019/a1.csv": csv_files[0],
    }
    landing_files |= {
        "data/2019/a0.zip": archives[0][:50],
        "data/2012/a2.zip": archives[2],
        "data/2019/A3.zip": b"other",
    }
    landing_files |= {
        "data/2019/a3.csv": csv_files[3][:9],
        "data/2020/a4.csv": b"",
        "data/2019/readme.html": b"same, and more",
    }
    return {
        "market_data": markets,
        "market_staging": [
            row | {"row_id": row_id} for row_id, row in enumerate(staged_rows)
        ],
        "airport_codes": airports,
        "airlines": [dict(zip(schemas.AIRLINE.names, airline)) for airline in airlines],
        "survey_archives": archive_rows,
        "landing_files": [
            {"file_path": path, "modified_at": choice(timestamps), "content": content}
            for path, content in landing_files.items()
        ],
        "lookup_files": [
            {
                "file_id": i * 7 % 23,
                "lookup": lookup,
                "published_at": choice(timestamps),
                "content": content,
            }
            for i, (lookup, content) in enumerate(_make_edge_case_lookup_files(rng))
        ],
        "csv_deliveries": [
            {"file_id": i, "load_no": load_no, "content": content}
            for i, (load_no, content) in enumerate(
                [*zip(cycle([9, 2, 5]), csv_files), *_EVOLVING_FILES]
            )
        ],
    }


def _make_edge_case_lookup_files(rng: random.Random) -> list[tuple[str, bytes]]:
    def make_lookup_csv(**choices: list[str]) -> bytes:
        header = rng.sample(list(choices), len(choices))
        records = (
            [rng.choice(choices[name]) for name in header] + [""] * (rng.random() < 0.1)
            for _ in range(30)
        )
        return "\r\n".join(map(",".join, [header, *records])).encode()

    numbers = ["", "NA", *map(str, range(12))]
    names = ["", "NA", "07", "7", '"a,""b""\nc"', "é ", "É"]
    dates = ["", "2019-02-28"] * 6 + [
        "2019-02-29",
        "2019-2-1",
        "2019-02-01T00",
        "0000-01-01",
        "1582-10-10",
    ]
    keys = {"AIRPORT_SEQ_ID": numbers, "Airport_Id": numbers}
    airports = [
        make_lookup_csv(
            **keys, AIRPORT=names, LATITUDE=numbers, AIRPORT_THRU_DATE=dates, X=names
        )
        for _ in range(4)
    ]
    carriers = [
        make_lookup_csv(Code=names + numbers, Description=names) for _ in range(4)
    ]
    return [
        *zip(
            cycle(["airports"]),
            [
                *airports,
                make_lookup_csv(AIRPORT_SEQ_ID=numbers),
                make_lookup_csv(AIRPORT_ID=numbers),
                b"",
            ],
        ),
        *zip(
            cycle(["carriers"]),
            [*carriers, b"Code\nZZ\n07\n", b"Code,Description\n", b"<html>busy</html>"],
        ),
        ("Carriers", b"Code\nYY\n"),
    ]


def _make_edge_case_csv_files(rng: random.Random, markets: list[dict]) -> list[bytes]:
    def make_market_csv(line_ending: str) -> bytes:
        header = rng.sample([*HEADER, "Remarks", "BulkFare", ""], 17)[
            : rng.choice([17, 17, 15])
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for row in rng.choices(markets, k=60):
            row = row | {
                "remarks": rng.choice(["", "NA", " a ", 'b,"c"', "d\\", "e\n\nf"]),
                "bulkfare": 0,
            }
            fields = [row.get(name.lower()) for name in header]
            if rng.random() < 0.2:
                fields[rng.randrange(len(fields))] = rng.choice(
                    ["NA", "1O", "NaN", "1e999", "12d", "1.5", "3" * 11]
                )
            writer.writerow(
                rng.choices(
                    [fields, fields[:-1], [*fields, ""], [], header], [20, 1, 1, 1, 1]
                )[0]
            )
        return buffer.getvalue().encode()

    return [
        *(
            make_market_csv(line_ending)
            for line_ending in ("\n", "\r\n", "\n", "\r", "\n")
        ),
        b"\xef\xbb\xbf" + make_market_csv("\r\n"),
        b"",
        b"\xef\xbb\xbf\r\n\n",
        b"\n\nItinID,Year,\n",
        b"MktID,Year\n1,2019\n",
        b'ItinID,Remarks\n1,5" disk\n2,"shut"tail\n"",""\n3,"never shut\n4,swallowed\n',
        b"Year,ItinID,MktFare\nx,y,1\n-2019,+7,.5\n2019,9223372036854775808,1e3",
    ]
