"""Fuzz tests checking that corrupt files and invalid polygons never fail a job. All corruption is synthetic."""

import io
import math
import random
import tracemalloc
import zipfile

import pyarrow as pa
import pytest

from ampatlas.operators.boundaries import inspect_geometries
from ampatlas.operators.repair import repair_features
from ampatlas.schemas import REGISTER_HEADERS
from tests import brute_force
from tests.builders import (
    make_zip_archive,
    make_region_attributes,
    box,
    make_draft_features_df,
    make_landed_files_df,
    make_population_sheets,
    make_shapefile,
    values,
    wkb,
    workbook,
)

REGISTER_CSV = (
    f'{",".join(REGISTER_HEADERS)}\r\n'.encode()
    + b'1,"Hall, ""A""",High St,Zap,2,AC,7,-33,150,,2000,\r\n' * 9
)
BOUNDARIES_ZIP = make_zip_archive(
    make_shapefile(
        [
            (
                make_region_attributes("101"),
                [box(0, 0, 9, 9)[::-1], box(1, 1, 2, 2), box(3, 3, 4, 4)],
            )
        ]
        * 2
    )
)
WORKBOOK = workbook(
    make_population_sheets({101: 10}, 10)
    | {"Notes": '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'},
    "<si><t>a</t></si>",
)


def corrupt_bytes(rng, content: bytes) -> bytes:
    corrupted = bytearray(content)
    for _ in range(rng.randint(1, 3)):
        corrupted[rng.randrange(len(corrupted))] = rng.choice(
            [*b'\0\xff\x7f"\r\n-9', rng.randrange(256)]
        )
    return bytes(
        corrupted[: rng.randrange(len(corrupted))] if rng.random() < 0.1 else corrupted
    )


def corrupt_archive(rng, content: bytes) -> bytes:
    """Corrupt the raw archive bytes, or corrupt one member and repack it with a valid checksum."""
    if rng.random() < 0.3:
        return corrupt_bytes(rng, content)
    with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
        members = {name: zip_file.read(name) for name in zip_file.namelist()}
    target_name = rng.choice(list(members))
    return make_zip_archive(
        members | {target_name: corrupt_bytes(rng, members[target_name])}
    )


def test_corrupt_wkb_status_matches_brute_force(spark):
    rng = random.Random(11)
    valid_wkb = wkb([[box(0, 0, 9, 9), box(1, 1, 4, 4)], [box(2, 2, 3, 3)]])
    corrupted_wkbs = [corrupt_bytes(rng, valid_wkb) for _ in range(2000)]
    inspected_df = inspect_geometries(
        make_draft_features_df(
            spark, [{"geometry_wkb": data} for data in corrupted_wkbs]
        )
    )
    assert values(inspected_df, "status", order="feature_id") == [
        brute_force.classify_validity(data) for data in corrupted_wkbs
    ]


def test_random_geometries_are_repaired_or_unchanged(spark):
    rng = random.Random(12)

    def make_random_ring():
        points = [
            (rng.randrange(6), rng.choice([*range(6)] * 5 + [math.nan]))
            for _ in range(rng.randrange(9))
        ]
        return points + points[:1]

    geometries = [
        wkb([[make_random_ring() for _ in range(rng.randrange(3))] for _ in range(2)])
        for _ in range(500)
    ]
    rows = (
        repair_features(
            make_draft_features_df(
                spark, [{"geometry_wkb": data} for data in geometries]
            )
        )
        .orderBy("feature_id")
        .collect()
    )
    for row, original in zip(rows, geometries, strict=True):
        assert row.status_after == brute_force.classify_validity(row.geometry_wkb)
        assert (row.geometry_wkb == original) == (row.outcome != "repaired")
    assert sum(row.outcome == "repaired" for row in rows) > len(rows) / 2
